from __future__ import annotations

import random
from collections import defaultdict

import pytest

from forumlake.llm import jobs, sql
from forumlake.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    create_documents_df,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows


def test_job_matches_reference_sql(spark, sample_dir):
    expected = run_reference_sql(sql.LINE_DEDUP, sample_dir)
    assert collect_sorted_rows(
        jobs.line_dedup(spark, sample_dir)
    ) == collect_sorted_rows(expected)


def test_removes_lines_by_distinct_site_count_and_preserves_edge_case_rows(
    cluster_like,
):
    rows = [
        (1, "Cookies!\nfirst\n\nOur motto\nCookies!", "a"),
        (2, "second\n\n \tCookies!\r\nOur motto", "b"),
        *[(3, "Cookies!", "")] * 2,
        (3, "Our motto\n\ncookies!", "a"),
        (None, "Our motto\nCookies!\n", None),
        (5, None, "c"),
        (6, "", "d"),
    ]
    docs_df = with_extra_columns(
        create_df(cluster_like, DOCUMENT_SCHEMA, rows), "key row line lines cut n_lines"
    )
    cleaned_df = remove_boilerplate(docs_df, min_sites=3)
    assert cleaned_df.columns == [*docs_df.columns, "n_removed_lines"]
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "n_lines", "n_removed_lines"
    ) == [
        (None, "Our motto\n", 3, 1),
        (1, "first\n\nOur motto", 5, 2),
        (2, "second\n\nOur motto", 4, 1),
        *[(3, "", 1, 1)] * 2,
        (3, "Our motto\n\ncookies!", 3, 0),
        (5, None, 0, 0),
        (6, "", 1, 0),
    ]


@pytest.mark.parametrize("min_texts", [1, 4])
def test_matches_python_reference(cluster_like, min_texts):
    rng = random.Random(0)
    lines = [
        "",
        " ",
        *(f"{pad}line {i}{pad}" for i in range(250) for pad in ("", "\t")),
    ]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(9))) for _ in range(200)]
    texts += rng.choices(texts[:20], k=150)
    rows = [
        (doc_id, text, rng.choice([None, *"aaaabcdefgh"]))
        for doc_id, text in enumerate(texts)
    ]
    sites_by_line = defaultdict(set)
    texts_by_line = defaultdict(set)
    for _, text, site in rows:
        for line in filter(None, map(str.strip, text.split("\n"))):
            sites_by_line[line] |= {site} - {None}
            texts_by_line[line].add(text)
    boilerplate = {
        line
        for line in sites_by_line
        if len(sites_by_line[line]) >= 4 and len(texts_by_line[line]) >= min_texts
    }
    cleaned_df = remove_boilerplate(
        create_df(cluster_like, DOCUMENT_SCHEMA, rows), 4, min_texts=min_texts
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (
            doc_id,
            "\n".join(
                line for line in text.split("\n") if line.strip() not in boilerplate
            ),
        )
        for doc_id, text, _ in rows
    ]


def test_threshold_is_exact_despite_approximate_sketches(spark):
    lines_df = spark.range(2980, 3020).selectExpr(
        "id AS line",
        "id AS key",
        "explode(sequence(10000 * id + 1, 10001 * id)) AS site",
    )
    assert collect_sorted_rows(find_boilerplate_lines(lines_df, 3000)) == [
        (i,) for i in range(3000, 3020)
    ]


def test_handles_document_with_many_lines(spark):
    unique_lines = [f"line {i}" for i in range(100_000)]
    cleaned_df = remove_boilerplate(
        create_documents_df(spark, ["\nfooter\n".join(unique_lines), "footer"]),
        min_sites=2,
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, "\n".join(unique_lines)),
        (1, ""),
    ]
    assert collect_sorted_rows(cleaned_df.where("text != ''"), "doc_id") == [(0,)]


def test_empty_table(spark):
    assert remove_boilerplate(create_documents_df(spark, [])).count() == 0
