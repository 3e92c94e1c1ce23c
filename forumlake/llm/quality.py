"""Quality filters that reject very short or repetitive texts.

A word-level suffix array is built for each text. The longest common prefixes (LCP) of adjacent
suffixes give the maximal repeats of any length and at any distance, which fixed-size n-gram counts
cannot do.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.tasks import Columns, text_bytes, with_computed_columns
from forumlake.llm.words import Words, split_words

# Characters that are typical of markup and spam.
SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "repeat_chars long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A repeat is ``min_repeat_words`` or more words that recur in sequence."""

    min_words: int = 10
    min_repeat_words: int = 5
    max_repeated_words_percent: int = 20
    max_repeated_chars_percent: int = 30
    max_longest_repeat: int = 200


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's ``text``. Requires no shuffle.

    - ``n_words``, ``word_chars``: number of words, split on ASCII whitespace, and their code points.
    - ``n_symbols``: number of characters that are in ``SYMBOLS``.
    - ``n_dup_lines``: number of non-blank lines that duplicate an earlier line.
    - ``repeat_spans``: word ranges covered by repeats, including first occurrences.
    - ``n_repeat_words``, ``repeat_chars``: number of words and code points in those ranges.
    - ``longest_repeat``: length of the longest repeat, in words.
    - ``base_failed``: the text has too few words or too many repeated words.
    - ``kept``: the text passes the base checks and the repeated character and repeat length limits.

    Null text is treated as empty, so all its metrics are 0 and it is rejected. Long text is not
    truncated. Rows are evaluated independently, so duplicates get the same result and empty input
    gives empty output. Other columns pass through, including nulls, unless an output column has the
    same name.
    """
    compute = partial(_compute_metrics, min_repeat=rules.min_repeat_words)
    with_metrics = with_computed_columns(docs, text_bytes(), compute, _METRICS_SCHEMA)
    base_failed = (F.col("n_words") < rules.min_words) | (
        100 * F.col("n_repeat_words")
        > rules.max_repeated_words_percent * F.col("n_words")
    )
    is_repetitive = (F.col("longest_repeat") > rules.max_longest_repeat) | (
        100 * F.col("repeat_chars")
        > rules.max_repeated_chars_percent * F.col("word_chars")
    )
    return with_metrics.withColumns(
        {"base_failed": base_failed, "kept": ~base_failed & ~is_repetitive}
    )


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with only their original columns."""
    evaluated = evaluate_quality(docs.select("text", F.struct("*").alias("row")), rules)
    return evaluated.where("kept").select("row.*")


def _compute_metrics(texts: pa.Array, min_repeat: int) -> Columns:
    words = split_words(texts)
    vocab_bytes, vocab_bounds = arrays.from_binary(words.distinct)
    char_counts = arrays.segment_sums(vocab_bytes & 0xC0 != 0x80, vocab_bounds)[
        words.codes
    ]
    symbol_counts = arrays.segment_sums(
        np.isin(vocab_bytes, list(SYMBOLS)), vocab_bounds
    )[words.codes]

    # A repeat is maximal unless it is a suffix of the repeat that starts one word earlier.
    repeat_lengths = _longest_repeat_lengths(words)
    starts = np.flatnonzero(
        (repeat_lengths >= min_repeat) & (np.diff(repeat_lengths, prepend=0) >= 0)
    )
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(
        longest,
        np.searchsorted(words.bounds, starts, "right") - 1,
        repeat_lengths[starts],
    )

    starts, ends = arrays.merge_spans(starts, starts + repeat_lengths[starts])
    span_bounds = np.searchsorted(starts, words.bounds)
    text_starts = words.bounds[arrays.segment_ids(span_bounds)]
    spans = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    char_offsets = arrays.lengths_to_bounds(char_counts)
    return {
        "n_words": np.diff(words.bounds),
        "word_chars": np.diff(char_offsets[words.bounds]),
        "n_symbols": arrays.segment_sums(symbol_counts, words.bounds),
        "n_dup_lines": _count_duplicate_lines(texts),
        "n_repeat_words": arrays.segment_sums(ends - starts, span_bounds),
        "repeat_chars": arrays.segment_sums(
            char_offsets[ends] - char_offsets[starts], span_bounds
        ),
        "longest_repeat": longest,
        "repeat_spans": arrays.to_lists(spans, span_bounds),
    }


def _longest_repeat_lengths(words: Words) -> np.ndarray:
    """Return the length of the longest repeat starting at each word, within that word's text.

    This is the depth of the innermost LCP interval containing the suffix or, equivalently, the
    larger of its LCPs with its two neighbours in the suffix array.
    """
    # Give each text a disjoint alphabet and its own sentinel, so one sort handles the whole batch.
    sentinel = len(words.distinct)
    tokens = np.insert(words.codes, words.bounds[1:], sentinel)
    text_ids = arrays.segment_ids(words.bounds + np.arange(len(words.bounds)))
    suffixes, lcp = _build_suffix_array(text_ids * (sentinel + 1) + tokens)
    repeat_lengths = np.empty(len(tokens), np.int64)
    repeat_lengths[suffixes] = np.maximum(lcp, np.roll(lcp, -1))
    return repeat_lengths[tokens != sentinel]


def _build_suffix_array(tokens: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, built by prefix doubling, and each suffix's LCP with its predecessor.

    The final token must be unique. Each pass sorts only the suffixes that are still tied.
    """
    num_tokens = len(tokens)
    suffixes = np.arange(num_tokens)
    tied = np.arange(num_tokens, dtype=np.int32)
    keys = tokens
    rank, passes = np.zeros(num_tokens, np.int32), []
    while len(tied):
        order = arrays.stable_argsort(keys)
        suffixes[tied] = suffixes[tied[order]]
        is_group_start = arrays.is_run_start(keys[order])
        rank = rank.copy()
        rank[suffixes[tied]] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        prefix_len = 1 << len(passes)
        passes.append((prefix_len, rank, tied[~is_group_start]))
        tied = tied[~(is_group_start & np.roll(is_group_start, -1))]
        keys = (
            rank[suffixes[tied]].astype(np.int64) * num_tokens
            + rank[suffixes[tied] + prefix_len]
        )

    lcp = np.zeros(num_tokens, np.int64)
    for prefix_len, rank, indices in reversed(passes):
        matched_len = lcp[indices]
        same_rank = (
            rank[suffixes[indices] + matched_len]
            == rank[suffixes[indices - 1] + matched_len]
        )
        lcp[indices] = matched_len + prefix_len * same_rank
    return suffixes, lcp


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines = pc.split_pattern(texts.cast(pa.binary()), b"\n")
    encoded = lines.flatten().dictionary_encode()
    trimmed = pc.ascii_trim_whitespace(encoded.dictionary.view(pa.string()))
    codes = encoded.indices.to_numpy()
    num_distinct = len(encoded.dictionary)
    has_word = pc.binary_length(trimmed).to_numpy()[codes] > 0
    keys = np.sort(
        (arrays.segment_ids(lines.offsets.to_numpy()) * num_distinct + codes)[has_word]
    )
    return np.bincount(
        keys[~arrays.is_run_start(keys)] // num_distinct, minlength=len(texts)
    )
