from __future__ import annotations

import random
from collections import Counter

from forumlake.llm.quality import QualityRules, evaluate_quality, filter_by_quality
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
    split_words,
)
from tests.support import create_df, collect_sorted_rows


def find_repeated_ngram_starts(words: list[str], width: int) -> list[int]:
    ngrams = [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]
    counts = Counter(ngrams)
    return [i for i, ngram in enumerate(ngrams) if counts[ngram] > 1]


def compute_expected_metrics(text: str | None) -> dict:
    words = split_words(text)
    covered = {
        start + offset
        for start in find_repeated_ngram_starts(words, 5)
        for offset in range(5)
    }
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(covered),
        "repeat_chars": sum(len(words[i]) for i in covered),
        "base_failed": len(words) < 10 or 100 * len(covered) > 20 * len(words),
        "covered": covered,
    }


def test_metrics_match_brute_force_ngram_counts(spark):
    rng = random.Random(1)
    texts = EDGE_CASE_TEXTS + [
        "".join(
            rng.choice(["a", "bé", "#"][:vocab_size]) + rng.choice("  \n")
            for _ in range(length)
        )
        for vocab_size in (1, 2, 3)
        for length in range(0, 120, 3)
    ]
    for doc_id, row in collect_by_id(
        evaluate_quality(create_documents_df(spark, texts))
    ).items():
        row["covered"] = {
            i for span in row["repeat_spans"] for i in range(span["start"], span["end"])
        }
        expected = compute_expected_metrics(texts[doc_id])
        assert {name: row[name] for name in expected} == expected
        words = split_words(texts[doc_id])
        longest_repeat = row["longest_repeat"]
        assert not find_repeated_ngram_starts(words, max(longest_repeat + 1, 5))
        assert longest_repeat == 0 or find_repeated_ngram_starts(words, longest_repeat)


def test_each_threshold_rejects_independently(spark):
    passage = generate_text(1, 201)
    long_words = " ".join(letter * 60 for letter in "abcde")
    texts = {
        "clean": generate_text(2, 300),
        "short": generate_text(3, 9),
        "long repeat": f"{passage} {generate_text(4, 3000)} {passage}",
        "heavy repeat": f"{long_words} {generate_text(5, 90)} {long_words}",
        "light repeat": f"a b c d e {generate_text(6, 90)} a b c d e",
    }
    docs = create_documents_df(spark, texts.values())
    results = collect_sorted_rows(
        evaluate_quality(docs), "doc_id", "base_failed", "kept"
    )
    assert [row[1:] for row in results] == [
        (False, True),
        (True, False),
        (False, False),
        (False, False),
        (False, True),
    ]
    assert collect_sorted_rows(
        filter_by_quality(docs, QualityRules(max_longest_repeat=201)), "doc_id"
    ) == [(0,), (2,), (4,)]


def test_repeats_are_per_document_and_long_text_is_not_truncated(spark):
    passage = generate_text(7, 10)
    texts = [passage, passage, f"{passage} {generate_text(8, 250_000)} {passage}"]
    evaluated = evaluate_quality(create_documents_df(spark, texts, partitions=1))
    assert collect_sorted_rows(evaluated, "doc_id", "n_repeat_words") == [
        (0, 0),
        (1, 0),
        (2, 20),
    ]


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [
        (None, generate_text(1, 20), None),
        *[(1, generate_text(2, 20), "a")] * 2,
        (2, None, None),
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "kept n_words row"
    )
    evaluated = evaluate_quality(docs)
    assert len(set(evaluated.columns)) == len(evaluated.columns)
    assert collect_sorted_rows(evaluated, "doc_id", "kept", "row") == [
        (None, True, "clutter"),
        *[(1, True, "clutter")] * 2,
        (2, False, "clutter"),
    ]
    assert collect_sorted_rows(filter_by_quality(docs)) == collect_sorted_rows(
        docs.where("text IS NOT NULL")
    )


def test_empty_table(spark):
    assert evaluate_quality(create_documents_df(spark, [])).count() == 0
