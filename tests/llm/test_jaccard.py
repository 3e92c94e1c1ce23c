from __future__ import annotations

import random
from itertools import combinations

import numpy as np
import pytest

from forumlake.llm import arrays, jaccard, jobs, sql
from forumlake.llm.jaccard import cluster_by_jaccard, deduplicate_by_jaccard
from forumlake.llm.signature_tree import find_similar_pairs, build_token_bitmaps
from tests.llm import support
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows, work_done


def compute_expected_links(sets: list[set], percent: int) -> list[tuple[int, int]]:
    return [
        (a, b)
        for (a, set_a), (b, set_b) in combinations(enumerate(sets), 2)
        if set_a and 100 * len(set_a & set_b) >= percent * len(set_a | set_b)
    ]


def compute_expected_clusters(texts, width: int = 5, percent: int = 80) -> list[tuple]:
    tokenized = [(text or "").encode().lower().split() for text in texts]
    sets = [
        {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for words in tokenized
    ]
    links = compute_expected_links(sets, percent)
    components = support.find_connected_components(range(len(sets)), links)
    return [
        (i, len(sets[i]), components[i], sum(i in link for link in links))
        for i in components
    ]


def build_corpus() -> list[str | None]:
    base = generate_text(1, 120)
    chain = generate_text(2, 400).split()
    footer = generate_text(3, 60)
    boundary_words = generate_text(4, 14).split()
    texts = [
        *EDGE_CASE_TEXTS * 2,
        *(replace_random_words(base, seed, seed % 4) for seed in range(90)),
        *(" ".join(chain[i : i + 100]) for i in range(0, 300, 8)),
        *(f"{generate_text(seed, seed % 20)} {footer}" for seed in range(100, 140)),
        *(" ".join(boundary_words[:length]) for length in (14, 12, 9)),
        *("Few Words Here", "few\twords\nhere ", "few words", "ÉCOLE", "école"),
    ]
    random.Random(0).shuffle(texts)
    return texts


def test_job_matches_reference_sql(spark, sample_dir):
    expected = support.run_reference_sql(sql.JACCARD_CLASSES, sample_dir)
    assert collect_sorted_rows(
        jobs.jaccard_join(spark, sample_dir)
    ) == collect_sorted_rows(expected)


@pytest.mark.parametrize(("words", "percent"), [(5, 80), (2, 45)])
def test_matches_brute_force_across_trees_and_blocks(cluster_like, words, percent):
    docs = create_documents_df(cluster_like, build_corpus())
    clusters = cluster_by_jaccard(
        docs, words, percent, tree_leaves=16, block_bytes=20_000
    )
    assert collect_sorted_rows(clusters) == compute_expected_clusters(
        build_corpus(), words, percent
    )


def test_clusters_are_unchanged_without_link_counts(spark):
    clusters = cluster_by_jaccard(
        create_documents_df(spark, build_corpus()), count_links=False, tree_leaves=16
    )
    assert collect_sorted_rows(clusters) == [
        row[:3] for row in compute_expected_clusters(build_corpus())
    ]


def test_clusters_are_unchanged_with_multi_stage_shingle_counting(spark):
    clusters = cluster_by_jaccard(
        create_documents_df(spark, build_corpus()), block_bytes=20_000, fan_out=4
    )
    assert collect_sorted_rows(clusters) == compute_expected_clusters(build_corpus())


@pytest.mark.parametrize("percent", [30, 80, 100])
def test_tree_traversal_finds_all_similar_pairs(percent):
    rng = random.Random(percent)
    sets = [
        set(rng.sample(range(i % 9 * 6, i % 9 * 6 + 9), i % 8 + 1)) for i in range(300)
    ]
    sizes = np.array([len(tokens) for tokens in sets])
    bitmaps = build_token_bitmaps(
        np.concatenate([list(tokens) for tokens in sets]),
        arrays.lengths_to_bounds(sizes),
    )
    small, large = np.arange(7), np.arange(7, 300)
    group_pairs = [(small, small), (small, large), (large, large)]
    pairs = np.hstack(
        [find_similar_pairs(bitmaps, sizes, *sides, percent) for sides in group_pairs]
    )
    assert sorted(map(tuple, np.sort(pairs.T).tolist())) == compute_expected_links(
        sets, percent
    )


def test_shuffle_volume_is_linear_for_near_duplicates(spark):
    words = generate_text(1, 120).split()
    texts = [
        " ".join([*words[: i % 120], str(i), *words[i % 120 + 1 :]])
        for i in range(3000)
    ]
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            cluster_by_jaccard(create_documents_df(spark, texts), tree_leaves=8)
        )
    assert actual == [(i, 116, 0, 2999) for i in range(3000)]
    assert metrics["shuffled"] < 50 * 3000


@pytest.mark.parametrize(("passages", "most_copies"), [(10, 100), (5, 3 * 4000)])
def test_common_passages_do_not_inflate_set_replication(
    spark, monkeypatch, passages, most_copies
):
    original_fn = jaccard._invitations
    replica_counts = []

    def counting_spy(*args):
        replica_counts.append((replicas := original_fn(*args)).count())
        return replicas

    monkeypatch.setattr(jaccard, "_invitations", counting_spy)
    rng = random.Random(0)
    pool = [generate_text(seed, 200 // passages) for seed in range(1000)]
    texts = [" ".join(rng.sample(pool, passages)) for _ in range(4000)]
    clusters = cluster_by_jaccard(
        create_documents_df(spark, [*texts, replace_random_words(texts[0], 1, 2)])
    )
    assert collect_sorted_rows(clusters.where("n_links > 0")) == [
        (doc_id, 196, 0, 1) for doc_id in (0, 4000)
    ]
    assert replica_counts[0] < most_copies


@pytest.mark.parametrize("percent", [50, 80])
def test_size_and_position_filters_preserve_all_links(cluster_like, percent):
    cluster_like.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(percent)
    words = generate_text(1, 90).split()
    windows = [
        words[start : start + rng.randint(1, 30)]
        for start in rng.choices(range(80), k=500)
    ]
    texts = [
        " ".join(word for word in window if rng.random() < 0.95) for window in windows
    ]
    clusters = cluster_by_jaccard(create_documents_df(cluster_like, texts), 1, percent)
    assert collect_sorted_rows(clusters) == compute_expected_clusters(texts, 1, percent)


def test_deduplication_breaks_id_and_text_ties_deterministically(spark):
    rows = [(1, "same text", source) for source in ("b", None, "c", "a")]
    rows += [(2, "other text", source) for source in ("c", "a", None)]
    deduplicated = deduplicate_by_jaccard(create_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_sorted_rows(deduplicated, "doc_id", "source") == [(1, "a"), (2, "a")]


def test_long_texts_are_not_truncated(spark):
    prefix = generate_text(1, 60_000)
    texts = [
        f"{prefix} {generate_text(n_words, n_words)}"
        for n_words in (5000, 5001, 40_000)
    ]
    assert collect_sorted_rows(
        cluster_by_jaccard(create_documents_df(spark, texts))
    ) == compute_expected_clusters(texts)


def test_null_ids_duplicate_rows_and_column_name_collisions(spark):
    text = generate_text(1, 30)
    rows = [
        (None, text, None),
        *[(4, text, "a")] * 2,
        (5, text.upper(), None),
        (6, text, "b"),
    ]
    docs = with_extra_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), "block row id size copy component_id"
    )
    assert collect_sorted_rows(cluster_by_jaccard(docs)) == [
        (None, 26, None, 0),
        *[(4, 26, 4, 2)] * 2,
        (5, 26, 5, 0),
        (6, 26, 4, 2),
    ]
    deduplicated = deduplicate_by_jaccard(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "row") == [
        (doc_id, "clutter") for doc_id in (None, 4, 5)
    ]


def test_empty_table(spark):
    assert cluster_by_jaccard(create_documents_df(spark, [])).count() == 0
