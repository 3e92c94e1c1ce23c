"""Pack tokenised documents into training sequences with little padding.

Uses shortest-pack-first histogram packing (Krell et al., 2021). The plan is computed from the
length histogram alone, so its size does not grow with the corpus. Spark then assigns each piece a
slot in the plan by its rank among the pieces of the same length.
"""

from __future__ import annotations

from collections.abc import Mapping
from heapq import heappop, heappush
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays, tokens
from forumlake.llm.tasks import Columns, arrow_schema, text_bytes, with_computed_columns
from forumlake.plans.ordering import number_rows
from forumlake.plans.staging import stage

SEQUENCE_TOKENS = 4096

_PIECES_SCHEMA = (
    "doc_tokens long, pieces array<struct<start: long, length: long, ids: binary>>"
)
_SLOTS_SCHEMA = (
    "slot_length long, first_rank long, end_rank long, repeats long, first_sequence long, "
    "first_offset long"
)


class PackingPattern(NamedTuple):
    """A layout of (length, repeats) ``runs``, and the number of ``sequences`` that use it."""

    filled: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def plus(self, length: int, repeats: int, sequences: int) -> PackingPattern:
        """Return a pattern for ``sequences`` sequences with ``repeats`` more pieces of ``length``."""
        runs = dict(self.runs)
        runs[length] = runs.get(length, 0) + repeats
        return PackingPattern(
            self.filled + length * repeats, tuple(runs.items()), sequences
        )


def tokenize_and_split(
    docs: DataFrame,
    sequence_tokens: int = SEQUENCE_TOKENS,
    tokenizer: str | None = None,
    end_id: int = tokens.END_ID,
) -> DataFrame:
    """Tokenise each ``text``, append ``end_id`` and split it only if it exceeds one sequence.

    Returns one row per piece: ``doc_id``, ``start`` within the document, ``length``, ``ids`` as
    little-endian unsigned 32-bit integers, and ``doc_tokens``. Other columns are dropped.

    A null or empty text yields one piece containing only ``end_id``. A long text yields full-length
    pieces and a remainder. Every row is processed, even if its ``doc_id`` is null or duplicated.
    """
    tokenizer_broadcast = tokens.broadcast_tokenizer(docs.sparkSession, tokenizer)

    def tokenize_batch(texts: pa.Array) -> Columns:
        ids, bounds = tokens.encode_documents(texts, tokenizer_broadcast.value, end_id)
        piece_counts = -(-np.diff(bounds) // sequence_tokens)
        starts = (
            arrays.concat_ranges(np.zeros_like(piece_counts), piece_counts)
            * sequence_tokens
        )
        piece_bounds = np.append(
            np.repeat(bounds[:-1], piece_counts) + starts, len(ids)
        )
        pieces = pa.StructArray.from_arrays(
            [starts, np.diff(piece_bounds), arrays.to_binary(ids, piece_bounds)],
            ["start", "length", "ids"],
        )
        return {
            "doc_tokens": np.diff(bounds),
            "pieces": arrays.to_lists(pieces, arrays.lengths_to_bounds(piece_counts)),
        }

    texts = docs.select("doc_id", "text")
    tokenized = with_computed_columns(
        texts, text_bytes(), tokenize_batch, _PIECES_SCHEMA, tokens.CHUNK_BYTES
    )
    return tokenized.select("doc_id", F.inline("pieces"), "doc_tokens")


def pack_pieces(pieces: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both contiguous from 0.

    ``pieces`` needs ``doc_id``, ``start`` and a ``length`` from 1 to ``sequence_tokens``; any other
    length raises ``ValueError``. Pieces of equal length are ordered by a hash of ``doc_id`` and
    ``start``, regardless of partitioning. Duplicate rows each get their own slot, and empty input
    gives empty output. Other columns pass through, unless an output column has the same name.
    """
    keys = ["length", "doc_id", "start"]
    piece_id = F.monotonically_increasing_id().alias("piece")
    staged = stage(pieces.select(*keys, piece_id, F.struct("*").alias("row")))

    valid_length = F.when(F.col("length").between(1, sequence_tokens), F.col("length"))
    histogram = dict(staged.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces are not 1 to {sequence_tokens} tokens long"
        )
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(plan_patterns(histogram, sequence_tokens))
    )

    order = [F.xxhash64("doc_id", "start"), "doc_id", "start", "piece"]
    ranked = number_rows(staged.select(*keys, "piece"), order, "rank", ["length"])
    join_condition = F.expr(
        "length = slot_length AND rank >= first_rank AND rank < end_rank"
    )
    assignments = ranked.join(F.broadcast(slots), join_condition).selectExpr(
        "piece",
        "first_sequence + (rank - first_rank) DIV repeats AS sequence_id",
        "first_offset + (rank - first_rank) % repeats * length AS offset",
    )
    row = F.col("row").withField("sequence_id", F.col("sequence_id"))
    packed = staged.join(assignments, "piece").select(
        row.withField("offset", F.col("offset"))
    )
    return packed.toDF("row").select("row.*")


def assemble_sequences(
    packed: DataFrame, sequence_tokens: int = SEQUENCE_TOKENS, pad_id: int = 0
) -> DataFrame:
    """Build each sequence from its pieces: ``doc_ids``, ``lengths`` and the padded ``ids``.

    ``packed`` comes from :func:`pack_pieces`, so each sequence has unique offsets and a bounded
    number of pieces. Null or duplicate ``doc_id`` values are preserved, and empty input gives empty
    output. Other columns are dropped.
    """
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
    )
    padded = F.rpad(ids, 4 * sequence_tokens, F.lit(pad_id.to_bytes(4, "little")))
    sequences = packed.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    return sequences.select(
        "sequence_id", "pieces.doc_id", "pieces.length", padded
    ).toDF("sequence_id", "doc_ids", "lengths", "ids")


def plan_patterns(
    histogram: Mapping[int, int], sequence_tokens: int
) -> list[PackingPattern]:
    """Assign lengths, longest first, to the least-filled sequences with enough free capacity.

    New sequences are opened only when no existing one has capacity, and take as many pieces of that
    length as fit. Each length adds at most two patterns, for at most ``2 * sequence_tokens`` in all.
    """
    pattern_heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining:
            if pattern_heap and pattern_heap[0].filled + length <= sequence_tokens:
                pattern, repeats = heappop(pattern_heap), 1
            else:
                repeats = min(sequence_tokens // length, remaining)
                pattern = PackingPattern(0, (), remaining // repeats)
            n_used = min(pattern.sequences, remaining)
            heappush(pattern_heap, pattern.plus(length, repeats, n_used))
            if n_used < pattern.sequences:
                heappush(
                    pattern_heap, pattern._replace(sequences=pattern.sequences - n_used)
                )
            remaining -= n_used * repeats
    return sorted(pattern_heap, reverse=True)


def _build_slot_table(patterns: list[PackingPattern]) -> pa.Table:
    """Map each run of each pattern to the range of piece ranks that fill it.

    A pattern's runs have distinct lengths, so it has fewer than ``sqrt(2 * sequence_tokens)`` runs.
    """
    schema, slots = arrow_schema(_SLOTS_SCHEMA), []
    next_rank: dict[int, int] = {}
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank.get(length, 1)
            end_rank = next_rank[length] = first_rank + repeats * pattern.sequences
            slots.append(
                dict(
                    zip(
                        schema.names,
                        (length, first_rank, end_rank, repeats, sequence_id, offset),
                    )
                )
            )
            offset += length * repeats
        sequence_id += pattern.sequences
    return pa.Table.from_pylist(slots, schema)
