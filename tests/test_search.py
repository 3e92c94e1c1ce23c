"""Tests for question search against brute-force BM25 scoring. All questions are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from math import log

import pytest

from forumlake import Store
from forumlake.jobs import search as jobs
from forumlake.operators.search import find_top_matches, build_index
from tests.support import (
    GARDEN_TABLES,
    create_df,
    collect_sorted_rows,
    work_done,
    write_data_dir,
)

SEARCH_SCHEMA = "search BIGINT, words STRING"


def compute_expected_ranking(
    texts: list[str], queries: list[str], count: int
) -> list[tuple]:
    docs = [Counter(text.split()) for text in texts]
    doc_freqs = Counter(term for doc in docs for term in doc)
    avg_doc_length = sum(doc.total() for doc in docs) / len(docs)

    def compute_bm25(doc: Counter, query_terms: set[str]) -> float:
        return sum(
            log(1 + (len(docs) - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5))
            * (
                2.2
                * doc[term]
                / (doc[term] + 1.2 * (0.25 + 0.75 * doc.total() / avg_doc_length))
            )
            for term in query_terms & doc.keys()
        )

    rows = []
    for query_id, query in enumerate(queries):
        scores = [compute_bm25(doc, set(query.split())) for doc in docs]
        top_ids = sorted(
            range(len(docs)), key=lambda doc_id: (-round(scores[doc_id], 6), doc_id)
        )[:count]
        ranked_ids = enumerate((doc_id for doc_id in top_ids if scores[doc_id]), 1)
        rows += [
            (query_id, rank, doc_id, pytest.approx(scores[doc_id], rel=1e-12))
            for rank, doc_id in ranked_ids
        ]
    return rows


def generate_zipf_texts(
    seed: int, count: int, max_length: int, vocab_size: int = 600
) -> list[str]:
    """Generate Zipf-distributed texts, where the n-th word has a relative frequency of 1 / n."""
    rng = random.Random(seed)
    ranks = range(1, vocab_size)
    words = [f"w{rank}" for rank in ranks]
    weights = [1 / rank for rank in ranks]
    lengths = [rng.randint(0, max_length) for _ in range(count)]
    return [" ".join(rng.choices(words, weights, k=length)) for length in lengths]


def build_index_from_texts(spark, texts):
    return build_index(
        create_df(spark, "questions", [(*row, "", 1) for row in enumerate(texts)])
    )


@pytest.mark.parametrize("count", [1, 5, 30])
def test_top_matches_equal_brute_force_ranking(cluster_like, count):
    texts = [*generate_zipf_texts(1, 700, 40), *["w500 w2 w2", "w2 w500 w2"] * 150]
    random.Random(0).shuffle(texts)
    queries = [
        *generate_zipf_texts(2, 80, 25),
        *generate_zipf_texts(3, 2, 2000),
        "w500",
        "w1",
        "w1",
        "unknown",
    ]
    queries_df = create_df(cluster_like, SEARCH_SCHEMA, enumerate(queries))
    matches_df = find_top_matches(
        build_index_from_texts(cluster_like, texts), queries_df, count
    )
    assert matches_df.columns == ["search", "place", "question_id", "score"]
    assert collect_sorted_rows(matches_df) == compute_expected_ranking(
        texts, queries, count
    )


def test_tokenizer_supports_unicode_and_lowercases_only_ascii(spark):
    texts = ["École", "école", "e\u0301cole", "don't-STOP_x٣", "漢字🙂かな"]
    queries = ["ÉCOLE", "E\u0301COLE", "stop, X٣!", "かな", "cole", "🙂", None]
    matches_df = find_top_matches(
        build_index_from_texts(spark, texts),
        create_df(spark, SEARCH_SCHEMA, enumerate(queries)),
    )
    assert collect_sorted_rows(matches_df, "search", "question_id") == [
        (0, 0),
        (1, 2),
        (2, 3),
        (3, 4),
    ]


def test_common_terms_and_duplicates_produce_few_candidate_pairs(spark):
    texts = [f"how {text}" for text in generate_zipf_texts(4, 4000, 30, 5000)] + [
        "how help me"
    ] * 2000
    queries = [f"how {text}" for text in generate_zipf_texts(5, 400, 8, 5000)] + [
        "help me"
    ] * 200
    index = build_index_from_texts(spark, texts)
    queries_df = create_df(spark, SEARCH_SCHEMA, enumerate(queries))
    with work_done(spark) as io_stats:
        assert find_top_matches(index, queries_df).count() == 5 * len(queries)
    assert io_stats["shuffled"] < 0.1 * len(texts) * len(queries)


def test_search_uses_stored_index_until_rebuilt(spark, tmp_path):
    out_dir = str(tmp_path / "out")
    question_saves = [(9, None, None, "Basil, roses?", "", 1)] * 2
    questions_dir = write_data_dir(
        tmp_path / "first", {"questions": GARDEN_TABLES["questions"]}
    )
    saves_dir = write_data_dir(tmp_path / "later", {"question_saves": question_saves})

    def run_search() -> list[tuple]:
        return collect_sorted_rows(
            jobs.search_questions(spark, saves_dir, out_dir), "place", "question_id"
        )

    jobs.index_questions(spark, questions_dir, out_dir)
    write_data_dir(tmp_path / "first", {"questions": [(4, "Roses", "or basil?", 1)]})
    assert run_search() == [(1, 3), (2, 1)]
    jobs.index_questions(spark, questions_dir, out_dir)
    assert run_search() == [(1, 4), (2, 3), (3, 1)]
    assert Store(spark, out_dir).read("question_matches").count() == 3
