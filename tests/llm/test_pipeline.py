from __future__ import annotations

import numpy as np
import pytest

import corpus_pipeline
from forumlake.plans.staging import stage
from tests.llm.support import (
    replace_random_words,
    library_ids,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def table(spark, texts):
    rows = [
        (
            doc_id,
            text,
            None,
            f"site{doc_id}" if doc_id else None,
            len(text) if text else None,
        )
        for doc_id, text in texts
    ]
    return create_df(spark, DOCUMENT_SCHEMA, rows)


def test_each_stage_cleans_documents_and_preserves_schema(spark):
    passage = f"[{generate_text(9, 60)}]"
    long_text = generate_text(8, 40_000)
    texts = [
        *[(0, None), (1, ""), (2, "too short"), (3, "again and again " * 30)],
        *(
            (doc_id, f"{generate_text(doc_id, 30)}\nAll rights reserved.")
            for doc_id in range(10, 15)
        ),
        *[
            (20, generate_text(20, 200)),
            (20, generate_text(20, 200)),
            (21, replace_random_words(generate_text(20, 200), 1, 2)),
        ],
        *[
            (30, f"{generate_text(30, 90)}1{passage}"),
            (31, f"{passage}2{generate_text(31, 90)}"),
            (32, passage),
        ],
        *[(40, long_text), (None, generate_text(41, 30))],
    ]
    docs = with_extra_columns(
        table(spark, texts), "row original kept n_lines n_bytes component_id"
    )
    input_dtypes, ids_by_stage = docs.dtypes, []
    for _, transform in corpus_pipeline.STAGES[:-1]:
        docs = stage(transform(spark, docs, ""))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )

    clean_ids = [None, 10, 11, 12, 13, 14]
    assert ids_by_stage == [
        [*clean_ids, 20, 20, 21, 30, 31, 32, 40],
        [*clean_ids, 20, 20, 21, 30, 31, 32, 40],
        [*clean_ids, 20, 30, 31, 32, 40],
        [*clean_ids, 20, 30, 31, 40],
    ]
    expected_texts = [
        generate_text(41, 30),
        *(generate_text(doc_id, 30) for doc_id in range(10, 15)),
        generate_text(20, 200),
    ]
    expected_texts += [
        f"{generate_text(30, 90)}1",
        f"2{generate_text(31, 90)}",
        long_text,
    ]
    assert collect_sorted_rows(docs, "doc_id", "text", "n_chars", "n_bytes") == [
        (doc_id, text, len(text), "clutter")
        for doc_id, text in zip(ids_by_stage[-1], expected_texts)
    ]


def test_run_packs_cleaned_documents(spark, tmp_path):
    texts = [(1, generate_text(1, 50)), (2, generate_text(1, 50)), (3, "short")]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    packed = corpus_pipeline.run(spark, str(tmp_path))
    ids = np.array(library_ids(generate_text(1, 50)) + [2], "<u4").tobytes()
    assert collect_sorted_rows(packed, "doc_id", "sequence_id", "offset", "ids") == [
        (1, 0, 0, ids)
    ]


def test_keeps_one_copy_of_document_duplicated_across_sources(spark, tmp_path):
    article = f"{generate_text(1, 30)}\n{generate_text(2, 30)}"
    texts = [
        (doc_id, f"{article if doc_id < 8 else generate_text(doc_id, 30)}\nShare this!")
        for doc_id in range(1, 12)
    ]
    table(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    expected_texts = {1: article} | {
        doc_id: generate_text(doc_id, 30) for doc_id in range(8, 12)
    }
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, str(tmp_path)), "doc_id", "ids"
    ) == [
        (doc_id, np.array(library_ids(text) + [2], "<u4").tobytes())
        for doc_id, text in expected_texts.items()
    ]


@pytest.mark.parametrize(
    ("name", "ids"),
    [
        ("quality_rules", [None, 3, 3]),
        ("line_dedup", [None, 3, 3]),
        ("jaccard_join", [None, 1, 2, 3]),
        ("suffix_array_dedup", [None]),
        ("packing", [None, 1, 2, 3, 3]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, ids):
    texts = [
        (None, generate_text(1, 30)),
        (1, None),
        (2, ""),
        *[(3, generate_text(3, 60))] * 2,
    ]
    docs = with_extra_columns(
        table(spark, texts), "row original ids length offset sequence_id start"
    )
    result = dict(corpus_pipeline.STAGES)[name](spark, docs, "")
    assert collect_sorted_rows(result, "doc_id") == [(doc_id,) for doc_id in ids]


def test_empty_table(spark, tmp_path):
    table(spark, []).write.parquet(str(tmp_path / "documents.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
