from __future__ import annotations

import os
import random
import re
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

from forumlake.llm import jobs, suffix_sort
from forumlake.llm.passages import remove_duplicate_passages
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows, work_done

REPORT_COLUMNS = ("doc_id", "n_bytes", "n_removed", "n_spans", "kept_bytes")


def compute_expected_cleaned_rows(texts, width: int = 200) -> list[tuple]:
    texts = [(text or "").encode() for text in texts]
    counts = Counter(
        text[i : i + width] for text in texts for i in range(len(text) - width + 1)
    )
    rows = []
    for doc_id, text in enumerate(texts):
        removal_mask = bytearray(len(text))
        for i in range(len(text) - width + 1):
            if counts[text[i : i + width]] > 1:
                removal_mask[i : i + width] = b"\1" * width
        kept_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        rows.append(
            (
                doc_id,
                len(text),
                sum(removal_mask),
                len(re.findall(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return rows


def get_final_plan(executed_df) -> str:
    return (
        executed_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def build_corpus() -> list[str | None]:
    passage = generate_text(1, 70)
    ascii_text = generate_text(2, 400).encode("ascii", "ignore").decode()
    return [
        *EDGE_CASE_TEXTS,
        *(
            f"{generate_text(seed, seed % 30)} {passage} {generate_text(seed + 99, seed % 7)}"
            for seed in range(3, 60)
        ),
        *(replace_random_words(generate_text(200, 150), seed, 4) for seed in range(30)),
        *(f"{sep}{ascii_text[:199]}{sep}{ascii_text[300:500]}{sep}" for sep in "12"),
        *(ascii_text[600:700], ascii_text[700:800], ascii_text[600:800]),
        *(ascii_text[900:1100], ascii_text[1100:1300], ascii_text[900:1300]),
        *(
            f"{ascii_text[1400:1650]} twice {ascii_text[1400:1650]}",
            "z" * 200,
            "y" * 201,
        ),
    ]


@pytest.mark.parametrize("max_anchor_count", [5, 16_384])
def test_matches_brute_force_window_counts(cluster_like, max_anchor_count):
    docs = create_documents_df(cluster_like, build_corpus())
    cleaned = remove_duplicate_passages(
        docs, max_anchor_count=max_anchor_count, block_bytes=15_000
    )
    assert collect_sorted_rows(
        cleaned, *REPORT_COLUMNS
    ) == compute_expected_cleaned_rows(build_corpus())


def test_multi_stage_shuffle_preserves_results_and_scans_text_once(
    cluster_like, tmp_path
):
    create_documents_df(cluster_like, build_corpus()).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    docs = jobs.read_table(cluster_like, str(tmp_path))
    cleaned = remove_duplicate_passages(
        docs, max_anchor_count=3, block_bytes=12_000, fan_out=3
    )
    report = cleaned.select(*REPORT_COLUMNS)
    assert sorted(report.collect()) == compute_expected_cleaned_rows(build_corpus())
    assert get_final_plan(report).count("FileScan") == 1


@pytest.mark.parametrize("width", [1, 13, 16])
def test_random_two_letter_texts_with_many_near_matches(spark, width):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(80)] + [
        "abc"
    ]
    cleaned = remove_duplicate_passages(
        create_documents_df(spark, texts), width, 150, block_bytes=2000
    )
    assert collect_sorted_rows(
        cleaned, *REPORT_COLUMNS
    ) == compute_expected_cleaned_rows(texts, width)


def test_job_does_not_truncate_long_text(spark, tmp_path):
    long_text = generate_text(1, 50_000)
    texts = [long_text, long_text[30_000:70_000], long_text[-300:]]
    create_documents_df(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert collect_sorted_rows(jobs.passage_dedup(spark, str(tmp_path))) == [
        (*row[:-1], sha256(row[-1]).hexdigest())
        for row in compute_expected_cleaned_rows(texts)
    ]


def test_texts_are_shuffled_once(cluster_like, sample_dir):
    cleaned = jobs.passage_dedup(cluster_like, sample_dir)
    cleaned.collect()
    assert get_final_plan(cleaned).count("FileScan") == 1


def test_large_duplicate_group_is_resolved_within_blocks(spark):
    texts = [generate_text(1, 300)] * 3000
    with work_done(spark) as metrics:
        cleaned = remove_duplicate_passages(
            create_documents_df(spark, texts), max_anchor_count=1000
        )
        assert collect_sorted_rows(cleaned, "text") == [("",)] * 3000
    # Each row is shuffled twice by the test input itself, once to its block, and once as a span.
    assert metrics["shuffled"] < 4 * 3000 + 1000


def test_splitting_multibyte_character_leaves_valid_utf8(spark):
    # In UTF-8, "é" shares its last byte with "ĩ" and its first byte with "è".
    cleaned = remove_duplicate_passages(
        create_documents_df(spark, ["<é shared é>", "[ĩ shared è]"]), 8
    )
    assert collect_sorted_rows(cleaned, "text", "kept_bytes", "n_removed") == [
        ("<>", b"<\xc3\xa9>", 10),
        ("[]", b"[\xc4\xa8]", 10),
    ]


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    rows = [(None, "0123456789", None), *[(1, "abcdefghij", "a")] * 2, (2, None, None)]
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "row block key n_bytes"
    )
    cleaned = remove_duplicate_passages(docs, 10)
    assert cleaned.columns[: len(docs.columns)] == docs.columns
    assert collect_sorted_rows(cleaned, "doc_id", "text", "n_bytes", "block") == [
        (None, "0123456789", 10, "clutter"),
        *[(1, "", 10, "clutter")] * 2,
        (2, None, 0, "clutter"),
    ]


def test_empty_table(spark):
    assert remove_duplicate_passages(create_documents_df(spark, [])).count() == 0


def test_suffix_sort_retries_on_hash_collision(monkeypatch):
    attempts, mergesort = [], suffix_sort._mergesort

    def collide_on_first_attempt(suffixes, hashes, groups):
        attempts.append(mergesort(suffixes, hashes if attempts else hashes % 2, groups))
        return attempts[-1]

    monkeypatch.setattr(suffix_sort, "_mergesort", collide_on_first_attempt)
    suffixes = np.random.default_rng(0).integers(0, 3, (500, 7), np.uint16)
    order, lcp = suffix_sort.sort_suffixes(suffixes, np.array([0, 1, 130, 500]))
    rows = suffixes.tolist()
    expected = rows[:1] + sorted(rows[1:130]) + sorted(rows[130:])
    assert len(attempts) == 2
    assert suffixes[order].tolist() == expected
    assert lcp.tolist() == [
        0 if i in (0, 1, 130) else len(os.path.commonprefix(expected[i - 1 : i + 1]))
        for i in range(500)
    ]
