from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest
from pyspark.sql import functions as F

from forumlake.llm import jobs, sql
from forumlake.llm.search import search
from forumlake.llm.search_index import Segment, read_index, write_index
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    run_reference_sql,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows, work_done

QUERY_SCHEMA = "item_id bigint, text string"


def tokenize_terms(text: str | None) -> list[bytes]:
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def compute_expected_ranking(docs, queries, count=50, k1=20, b=50) -> list[tuple]:
    term_freqs = [
        (doc_id, Counter(tokenize_terms(text)))
        for doc_id, text in docs
        if tokenize_terms(text)
    ]
    doc_freqs = Counter(term for _, tf in term_freqs for term in tf)
    total_terms = sum(tf.total() for _, tf in term_freqs)

    def bm25_score(tf: Counter, terms: set[bytes]) -> int:
        length_norm = 100 - b + b * tf.total() * len(term_freqs) // total_terms
        return sum(
            floor(1000 * log((2 * len(term_freqs) + 2) / (2 * doc_freqs[term] + 1)))
            * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term in terms & tf.keys()
        )

    rows = []
    for item_id, text in queries:
        terms = set(tokenize_terms(text))
        top_k = sorted((-bm25_score(tf, terms), doc_id) for doc_id, tf in term_freqs)[
            :count
        ]
        rows += [
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, doc_id) in enumerate(top_k, 1)
            if neg_score
        ]
    return rows


def generate_zipf_texts(seed: int, count: int, max_words: int) -> list[str]:
    """Generate Zipf-distributed texts, sampling the n-th vocabulary word with weight 1 / n."""
    rng, ranks = random.Random(seed), range(1, 400)
    words = [f"W{rank}" for rank in ranks]
    weights = [1 / rank for rank in ranks]
    lengths = [rng.randint(1, max_words) for _ in range(count)]
    return [" ".join(rng.choices(words, weights, k=length)) for length in lengths]


def test_job_matches_reference_sql(spark, sample_dir):
    actual = jobs.ranked_search(spark, sample_dir).toArrow()
    expected = run_reference_sql(sql.RANKED_SEARCH, sample_dir)
    assert (actual.column_names, collect_sorted_rows(actual)) == (
        expected.column_names,
        collect_sorted_rows(expected),
    )
    assert actual.schema.types == expected.schema.types


@pytest.mark.parametrize(
    ("count", "k1", "b"), [(1, 20, 50), (10, 12, 75), (2000, 0, 0)]
)
def test_matches_exhaustive_scoring_across_segments_and_blocks(
    cluster_like, tmp_path, count, k1, b
):
    texts = [*EDGE_CASE_TEXTS, *generate_zipf_texts(1, 600, 60), *["w3 w9 w200"] * 300]
    random.Random(0).shuffle(texts)
    queries = list(
        enumerate(
            [*EDGE_CASE_TEXTS, *generate_zipf_texts(2, 25, 30), "w200", "unheard of"]
        )
    )
    path = str(tmp_path / "index")
    write_index(
        create_documents_df(cluster_like, texts),
        path,
        k1,
        b,
        paired_terms=40,
        segment_bytes=5000,
    )
    queries_df = create_df(cluster_like, QUERY_SCHEMA, queries)
    index = read_index(cluster_like, path)
    results = search(index, queries_df, count, block_bytes=4000 + 300 * count)
    assert collect_sorted_rows(results) == compute_expected_ranking(
        list(enumerate(texts)), queries, count, k1, b
    )


def test_joint_maxima_are_exact_for_arbitrary_weights(spark, tmp_path):
    docs = create_documents_df(spark, generate_zipf_texts(3, 300, 40), 1)
    index = write_index(docs, str(tmp_path / "index"), paired_terms=60)
    segment = Segment(index.toArrow().to_batches()[0])
    terms = np.random.default_rng(0).permutation(len(segment.terms))
    weights = np.random.default_rng(1).integers(1, 9000, len(terms))
    scores = np.zeros((len(terms), 300), np.int64)
    for row, term, weight in zip(scores, terms, weights):
        doc_indices, impacts = segment.postings(term)
        row[doc_indices] = weight * impacts
    left, right, maxima = segment.joint_maxima(terms, weights)
    joint_scores = (
        (scores[left] + scores[right]) * (scores[left] > 0) * (scores[right] > 0)
    )
    assert len(maxima) == 60 * 59 // 2 and (maxima == joint_scores.max(axis=1)).all()


def count_postings_read(spark, base_dir, texts, queries) -> list[int]:
    """Count the postings read with term-pair score bounds, then with single-term bounds only."""
    queries_df = create_df(spark, QUERY_SCHEMA, enumerate(queries))
    counts = []
    expected = compute_expected_ranking(
        list(enumerate(texts)), list(enumerate(queries)), 5
    )
    for paired_terms in (256, 0):
        path = str(base_dir / str(paired_terms))
        counter = spark.sparkContext.accumulator(0)
        docs = create_df(
            spark, "doc_id bigint, text string", enumerate(texts)
        ).coalesce(1)
        index = write_index(docs, path, paired_terms=paired_terms, segment_bytes=30_000)
        assert (
            collect_sorted_rows(search(index, queries_df, 5, postings_read=counter))
            == expected
        )
        counts.append(counter.value)
    return counts


def test_term_pair_bounds_prune_more_than_single_term_bounds(spark, tmp_path):
    texts = generate_zipf_texts(4, 4000, 30)
    queries = generate_zipf_texts(5, 40, 20)
    doc_freqs = Counter(term for text in texts for term in set(tokenize_terms(text)))
    total_postings = sum(
        doc_freqs[term] for text in queries for term in set(tokenize_terms(text))
    )
    with_pairs, without_pairs = count_postings_read(spark, tmp_path, texts, queries)
    assert with_pairs < without_pairs < total_postings / 2


def test_disjoint_posting_lists_are_pruned_together(spark, tmp_path):
    # In a longer text, the rare term scores more than either common term but less than their sum.
    texts = [*["rare a a a a"] * 5, *["left", "right", "other", "other"] * 100]
    with_pairs, without_pairs = count_postings_read(
        spark, tmp_path, texts, ["rare left right"]
    )
    assert with_pairs == 3 * 5 and without_pairs > 100


def test_search_in_waves_preserves_ties_and_reduces_reads_and_shuffle(
    cluster_like, tmp_path
):
    # Each file gets its own task and contains duplicates that tie at the top-k cutoff.
    cluster_like.conf.set("spark.sql.files.openCostInBytes", "1g")
    texts = [*generate_zipf_texts(6, 6000, 30), *["w3 w9 w200"] * 400]
    random.Random(0).shuffle(texts)
    queries = [
        (None, "w9 w200"),
        *enumerate([*generate_zipf_texts(7, 40, 10), "w399", "unheard"]),
    ]
    docs = create_df(
        cluster_like, "doc_id bigint, text string", enumerate(texts)
    ).repartition(32)
    write_index(docs, f"{tmp_path}/index", paired_terms=20)
    # File names are random, so derive `draw` from the part number to keep the test deterministic.
    part_number = F.substring("_metadata.file_name", 6, 5).cast("int")
    index = read_index(cluster_like, f"{tmp_path}/index").withColumn(
        "draw", part_number / 32
    )
    expected = compute_expected_ranking(list(enumerate(texts)), queries, 20)
    costs = []
    for first_wave_files in (32, 2):
        counter = cluster_like.sparkContext.accumulator(0)
        queries_df = create_df(cluster_like, QUERY_SCHEMA, queries)
        with work_done(cluster_like) as metrics:
            results = search(
                index,
                queries_df,
                20,
                postings_read=counter,
                first_wave_files=first_wave_files,
            )
        assert collect_sorted_rows(results) == expected
        costs.append((counter.value, metrics["shuffled"]))
    single_wave_cost, multi_wave_cost = np.array(costs)
    assert (multi_wave_cost < single_wave_cost).all()


def test_filtering_index_by_draw_prunes_files(spark, tmp_path):
    index = write_index(
        create_documents_df(spark, generate_zipf_texts(8, 40, 5)), f"{tmp_path}/index"
    )
    min_row, *other_rows = collect_sorted_rows(index, "draw")
    with work_done(spark) as metrics:
        assert (
            len(collect_sorted_rows(index.where(F.col("draw") <= min_row[0]), "n_docs"))
            == 1
        )
    assert other_rows and metrics["read"] == 1


def test_edge_case_rows_and_column_name_collisions(spark, tmp_path):
    long_text = f"{generate_text(1, 200_000)} needle"
    docs = [
        (-1, "a needle"),
        *[(2, "Needle, thread")] * 2,
        (2**40, long_text),
        (5, None),
    ]
    rows = [(doc_id, text, None) for doc_id, text in [*docs, (None, "needle")]]
    index = write_index(
        with_extra_columns(create_df(spark, DOCUMENT_SCHEMA, rows), "n terms"),
        f"{tmp_path}/index",
    )
    queries = [
        (None, "needle"),
        (1, "thread"),
        (1, "a"),
        (1, "a"),
        (2, None),
        (3, long_text),
    ]
    results = search(
        index,
        with_extra_columns(
            create_df(spark, QUERY_SCHEMA, queries), "term rank doc_id score"
        ),
    )
    merged_queries = [(None, "needle"), (1, "a thread"), (3, long_text)]
    assert collect_sorted_rows(results) == compute_expected_ranking(
        docs, merged_queries
    )
    assert search(index, create_df(spark, QUERY_SCHEMA, [])).count() == 0


@pytest.mark.parametrize("texts", [[], [None, "", "?!"]])
def test_corpus_without_terms_returns_no_results(spark, tmp_path, texts):
    index = write_index(create_documents_df(spark, texts), str(tmp_path / "index"))
    assert search(index, create_df(spark, QUERY_SCHEMA, [(1, "anything")])).count() == 0
