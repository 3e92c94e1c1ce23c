from __future__ import annotations

import zlib
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pyarrow as pa
import pytest

from forumlake.llm import jobs, tokens
from forumlake.llm.huffman import HuffmanCode, compute_code_lengths
from forumlake.llm.token_files import read_token_files, write_token_files
from tests.llm import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    library_ids,
    generate_text,
)
from tests.support import create_df, collect_sorted_rows


@pytest.mark.parametrize("max_bits", [3, 4, 5, 7])
def test_code_lengths_are_optimal_within_max_bits(max_bits):
    counts = np.array([55, 21, 13, 5, 3, 2, 1, 1])
    candidates = combinations_with_replacement(range(1, max_bits + 1), len(counts))
    min_cost = min(
        counts @ candidate
        for candidate in candidates
        if sum(0.5**length for length in candidate) <= 1
    )
    lengths = compute_code_lengths(counts, max_bits)
    assert (counts @ lengths, (0.5**lengths).sum()) == (min_cost, 1)
    assert lengths.max() <= max_bits


def test_rejects_insufficient_max_bits():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, np.int64), 3)


def test_codes_are_canonical():
    code = HuffmanCode(np.array([9, 4, 7, 5]), np.array([3, 3, 1, 2]))
    bits, checkpoints = code.encode(np.array([7, 5, 4, 9]), block_tokens=2)
    assert (
        f"{int.from_bytes(bits[:2], 'big'):016b}"
        == "0" + "10" + "110" + "111" + "0" * 7
    )
    assert checkpoints.tolist() == [0, 3]


def test_blocks_decode_independently():
    ids = np.random.default_rng(0).zipf(1.3, 6400) % 200_000
    unique_ids, counts = np.unique(ids, return_counts=True)
    code = HuffmanCode(unique_ids, compute_code_lengths(counts, 11))
    bits, checkpoints = code.encode(ids, block_tokens=64)
    for block, expected in enumerate(ids.reshape(-1, 64)):
        assert (
            code.decode(bits, checkpoints[[block]], 64)[0].tolist() == expected.tolist()
        )


def test_encoding_is_correct_after_word_cache_reset(monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 2000)
    encode = tokens.library_encoder(support.library().to_str())
    for text in [
        f"{generate_text(0, 10)} {generate_text(seed, 25)}" for seed in range(8)
    ]:
        assert encode(pa.array([text.encode()]))[0].tolist() == library_ids(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_round_trip_across_multiple_parts_and_frames(cluster_like, tmp_path, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 30_000),
        *(generate_text(seed, seed) for seed in range(100)),
    ]
    rows = [
        (None, "no id", None),
        (-5, "again", "a"),
        (-5, "again", "a"),
        (-5, "later", "b"),
    ]
    rows += [(7 * i, text, None) for i, text in enumerate(texts)]
    docs = support.with_extra_columns(
        create_df(cluster_like, DOCUMENT_SCHEMA, rows[::-1]), "part start ids"
    )
    path = str(tmp_path / "corpus")
    tokenizer_path = support.get_tokenizer_path(name)
    write_token_files(docs, path, tokenizer_path, block_tokens=50, frame_tokens=1000)

    expected_ids = [
        np.array(library_ids(text, tokenizer_path) + [2], "<u4") for _, text, _ in rows
    ]
    starts = accumulate(map(len, expected_ids), initial=0)
    assert collect_sorted_rows(read_token_files(cluster_like, path)) == [
        (row[0], start, len(ids), ids.tobytes())
        for row, start, ids in zip(rows, starts, expected_ids)
    ]
    frames = collect_sorted_rows(
        cluster_like.read.parquet(f"{path}/frames"), "part", "bits"
    )
    assert len(frames) > len({part for part, _ in frames}) > 1
    assert sum(len(bits) for _, bits in frames) < 1.5 * sum(map(len, expected_ids))


@pytest.mark.parametrize("texts", [[], [None], ["", "Some words."]])
def test_job_handles_empty_and_small_tables(spark, tmp_path, texts):
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_ids = [np.array(library_ids(text) + [2], "<u4") for text in texts]
    assert collect_sorted_rows(jobs.token_files(spark, str(tmp_path))) == [
        (i, i, len(ids), zlib.crc32(ids)) for i, ids in enumerate(expected_ids)
    ]
