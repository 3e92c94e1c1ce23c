from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from forumlake.llm import jobs
from forumlake.llm.packing import (
    PackingPattern,
    assemble_sequences,
    tokenize_and_split,
    pack_pieces,
    plan_patterns,
)
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows


def validate_and_get_sequence_sizes(packed) -> list[int]:
    """Assert that sequence IDs and offsets are contiguous, and return tokens per sequence."""
    sizes = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        assert offset == sizes[sequence_id]
        sizes[sequence_id] += length
    assert list(sizes) == list(range(len(sizes)))
    return list(sizes.values())


def test_plan_uses_worst_fit_placement():
    assert plan_patterns({7: 1, 6: 2, 3: 1, 2: 2}, 10) == [
        PackingPattern(9, ((7, 1), (2, 1)), 1),
        PackingPattern(9, ((6, 1), (3, 1)), 1),
        PackingPattern(8, ((6, 1), (2, 1)), 1),
    ]
    assert plan_patterns({2: 10**12}, 10) == [PackingPattern(10, ((2, 5),), 2 * 10**11)]


@pytest.mark.parametrize("scale", [1, 1000, 10**9])
def test_plan_places_all_pieces_with_bounded_pattern_count(scale):
    rng = random.Random(scale)
    histogram = {
        length: rng.randint(1, scale * (513 - length)) for length in range(1, 513)
    }
    patterns = plan_patterns(histogram, 512)
    placed_counts = Counter()
    for pattern in patterns:
        assert (
            pattern.filled
            == sum(length * repeats for length, repeats in pattern.runs)
            <= 512
        )
        placed_counts.update(
            {length: repeats * pattern.sequences for length, repeats in pattern.runs}
        )
    assert placed_counts == histogram
    assert len(patterns) <= 2 * 512


def compute_expected_packing(lengths: list[int], capacity: int) -> list[list[int]]:
    """Pack by worst-fit decreasing, filling each new sequence with equal-length pieces first."""
    sequences, last_opened = [], None
    for length in sorted(lengths, reverse=True):
        if (
            last_opened
            and last_opened[0] == length
            and sum(last_opened) + length <= capacity
        ):
            last_opened.append(length)
        elif sequences and min(map(sum, sequences)) + length <= capacity:
            min(
                sequences, key=lambda seq: (sum(seq), list(Counter(seq).items()))
            ).append(length)
        else:
            sequences.append(last_opened := [length])
    return sorted(sequences)


@pytest.mark.parametrize("longest", [20, 64])
def test_matches_sequential_packing(cluster_like, longest):
    lengths = random.Random(longest).choices(range(1, longest + 1), k=900)
    rows = [(doc_id, 0, length) for doc_id, length in enumerate(lengths)]
    packed = pack_pieces(
        create_df(cluster_like, "doc_id bigint, start bigint, length bigint", rows), 64
    )
    sequences = defaultdict(list)
    for sequence_id, _, length in collect_sorted_rows(
        packed, "sequence_id", "offset", "length"
    ):
        sequences[sequence_id].append(length)
    assert sorted(sequences.values()) == compute_expected_packing(lengths, 64)


def test_pieces_and_sequences_contain_each_token_exactly_once(cluster_like):
    texts = [
        *EDGE_CASE_TEXTS,
        *(generate_text(seed, seed % 25) for seed in range(300)),
        "a " * 63,
        "a " * 64,
    ]
    packed = pack_pieces(
        tokenize_and_split(create_documents_df(cluster_like, texts), 64), 64
    )
    sizes = validate_and_get_sequence_sizes(packed)
    assert max(sizes) <= 64 and sum(sizes) > 0.97 * 64 * len(sizes)

    by_document = defaultdict(bytes)
    by_sequence = defaultdict(bytes)
    for doc_id, start, ids in collect_sorted_rows(packed, "doc_id", "start", "ids"):
        assert 4 * start == len(by_document[doc_id])
        by_document[doc_id] += ids
    expected = [np.array(library_ids(text) + [2], "<u4").tobytes() for text in texts]
    assert list(by_document.values()) == expected
    for sequence_id, _, ids in collect_sorted_rows(
        packed, "sequence_id", "offset", "ids"
    ):
        by_sequence[sequence_id] += ids
    assert collect_sorted_rows(
        assemble_sequences(packed, 64, pad_id=7), "sequence_id", "ids"
    ) == [
        (sequence_id, (ids + b"\7\0\0\0" * 64)[:256])
        for sequence_id, ids in by_sequence.items()
    ]


def test_job_splits_long_document_at_sequence_length(spark, tmp_path):
    create_documents_df(spark, [generate_text(1, 3000)]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    ids = np.array(library_ids(generate_text(1, 3000)) + [2], "<u4")
    pieces = {start: ids[start : start + 4096] for start in range(0, len(ids), 4096)}
    assert collect_sorted_rows(
        jobs.sequence_packing(spark, str(tmp_path)).drop("sequence_id")
    ) == [
        (0, start, len(piece), zlib.crc32(piece), len(ids), 0)
        for start, piece in pieces.items()
    ]


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "a", None), *[(1, "a", "x")] * 3]
    pieces = tokenize_and_split(
        with_extra_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows), "pieces start length"
        ),
        4,
    )
    packed = pack_pieces(with_extra_columns(pieces, "piece rank row offset"), 4)
    assert validate_and_get_sequence_sizes(packed) == [4, 4]
    assert collect_sorted_rows(packed, "doc_id", "rank") == [
        (row[0], "clutter") for row in rows
    ]
    doc_ids_df = assemble_sequences(packed, 4).selectExpr("explode(doc_ids)")
    assert (
        collect_sorted_rows(doc_ids_df) == [(None,), (1,), (1,), (1,)]
        and assemble_sequences(packed.limit(0)).isEmpty()
    )


def test_rejects_oversized_piece(spark):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(tokenize_and_split(create_documents_df(spark, ["a b c d e"]), 8), 4)


def test_empty_table(spark):
    assert pack_pieces(tokenize_and_split(create_documents_df(spark, []))).count() == 0
