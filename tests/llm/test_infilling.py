from __future__ import annotations

import re
from hashlib import sha256

import pytest

from forumlake.llm import jobs, sql
from forumlake.llm.infilling import Sentinels, apply_fim, restore_text
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows

UNIT_PATTERNS = {"character": r".", "word": r"\S+\s*|\s+", "line": r"[^\n]*\n|[^\n]+"}
RESULT_COLUMNS = ("doc_id", "output", "form", "n_units", "prefix_units", "middle_units")


def compute_expected_infilling(
    doc_id, text, unit="character", seed=1, marks=Sentinels(), percents=(90, 20)
):
    text = text or ""
    units = re.findall(UNIT_PATTERNS[unit], text, re.DOTALL | re.ASCII)
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    hash_values = [int(digest[offset : offset + 8], 16) for offset in (0, 8, 16, 24)]
    if (
        not text
        or any(sentinel in text for sentinel in marks)
        or hash_values[2] % 100 >= percents[0]
    ):
        return doc_id, text, "plain", len(units), None, None
    middle_start, middle_end = sorted(
        value % (len(units) + 1) for value in hash_values[:2]
    )
    segments = {
        "p": [marks.prefix, *units[:middle_start]],
        "m": [marks.middle, *units[middle_start:middle_end]],
        "s": [marks.suffix, *units[middle_end:]],
    }
    fim_format = "spm" if hash_values[3] % 100 < percents[1] else "psm"
    output = "".join(piece for key in fim_format for piece in segments[key])
    return (
        doc_id,
        output,
        fim_format,
        len(units),
        middle_start,
        middle_end - middle_start,
    )


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.fill_in_middle(spark, sample_dir).toArrow()
    expected = run_reference_sql(sql.FILL_IN_MIDDLE, sample_dir)
    assert (actual.column_names, collect_sorted_rows(actual)) == (
        expected.column_names,
        collect_sorted_rows(expected),
    )


@pytest.mark.parametrize("unit", UNIT_PATTERNS)
def test_matches_python_reference_and_round_trips(spark, unit):
    sentinel_like_texts = [
        "a<P>b",
        "<S>",
        "x<M>",
        "<<<P",
        "S>>M><",
        "<<<>>>",
        "P><S",
        "<p>",
    ]
    texts = [*EDGE_CASE_TEXTS, *sentinel_like_texts] * 12
    result = apply_fim(create_documents_df(spark, texts), unit)
    result = result.withColumn("again", restore_text("output", "form")).toArrow()
    assert collect_sorted_rows(result, *RESULT_COLUMNS) == [
        compute_expected_infilling(*doc, unit) for doc in enumerate(texts)
    ]
    assert collect_sorted_rows(result, "doc_id", "again") == [
        (doc_id, text or "") for doc_id, text in enumerate(texts)
    ]
    assert set(result["form"].to_pylist()) == {"plain", "psm", "spm"}


def test_supports_custom_sentinels_rates_and_seed(spark):
    sentinels = Sentinels("«pre»", "«suf»", "«mid»")
    texts = ["a <P> b «mi", "«suf»", "d»é«"] * 20
    result_df = apply_fim(
        create_documents_df(spark, texts), "character", 100, 50, 7, sentinels
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        compute_expected_infilling(*doc, seed=7, marks=sentinels, percents=(100, 50))
        for doc in enumerate(texts)
    ]
    assert result_df.where(
        restore_text("output", "form", sentinels) == result_df["text"]
    ).count() == len(texts)


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("", "a", "b"), ("|p|", "|s|", "|m|")]
)
def test_rejects_ambiguous_sentinels(spark, marks):
    with pytest.raises(ValueError, match="sentinel"):
        apply_fim(create_documents_df(spark, []), sentinels=Sentinels(*marks))


def test_round_trips_invalid_utf8(spark):
    # Synthetic byte sequence that is deliberately invalid UTF-8.
    docs_df = spark.range(20).selectExpr(
        "id AS doc_id", "string(X'80BF61C3FF62E282') AS text"
    )
    result_df = apply_fim(docs_df)
    assert (
        result_df.where(restore_text("output", "form") == result_df["text"]).count()
        == 20
    )


def test_handles_edge_case_rows_and_column_name_collisions(spark):
    rows = [
        (None, "no id at all", None),
        (-5, "negative", "a"),
        *[(1, "twice over", "a")] * 2,
    ]
    rows.append((2**40, generate_text(1, 300_000), "b"))
    result_df = apply_fim(
        with_extra_columns(
            create_df(spark, DOCUMENT_SCHEMA, rows), "form output one_cut"
        )
    )
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS, "one_cut") == [
        (*compute_expected_infilling(doc_id, text), "clutter")
        for doc_id, text, _ in rows
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_tables_without_text(spark, texts):
    result_df = apply_fim(create_documents_df(spark, texts, 1))
    assert collect_sorted_rows(result_df, *RESULT_COLUMNS) == [
        compute_expected_infilling(*doc) for doc in enumerate(texts)
    ]
