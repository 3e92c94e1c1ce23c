from __future__ import annotations

import random
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from forumlake.llm import jobs
from forumlake.llm.propagation import ShardLimits, propagate_labels
from forumlake.llm.sharding import assign_shards
from forumlake.plans.graph import symmetrize_edges
from tests.llm.support import (
    DOCUMENT_SCHEMA,
    collect_by_id,
    create_documents_df,
    generate_text,
    with_extra_columns,
)
from tests.support import create_df, collect_sorted_rows


def assert_balanced_and_contiguous(rows, n_shards: int, slack: float = 0.01):
    rows_by_shard = defaultdict(list)
    for row in rows:
        rows_by_shard[row["shard"]].append(row)
    assert set(rows_by_shard) <= set(range(n_shards))
    sizes = [row["size"] for row in rows]
    for shard_rows in map(rows_by_shard.__getitem__, range(n_shards)):
        assert sorted(row["slot"] for row in shard_rows) == list(range(len(shard_rows)))
        assert sum(row["size"] for row in shard_rows) <= sum(sizes) / n_shards * (
            1 + slack
        ) + max(sizes)
        assert sum(row["size"] for row in shard_rows) >= sum(sizes) / n_shards * (
            1 - slack
        ) - max(sizes)


def test_job_colocates_duplicates_in_balanced_shards(spark, sample_dir):
    assignments = collect_by_id(jobs.balanced_shards(spark, sample_dir))
    assert_balanced_and_contiguous(assignments.values(), 24)
    shards_by_text = defaultdict(set)
    for doc_id, text in collect_sorted_rows(
        jobs.read_table(spark, sample_dir), "doc_id", "text"
    ):
        row = assignments[doc_id]
        text_bytes = text.encode()
        assert (row["size"], row["text_crc32"]) == (
            len(text_bytes) + 8,
            zlib.crc32(text_bytes),
        )
        assert (row["law"], row["grown_shard"]) == ("bytes", None)
        shards_by_text[text].add(row["shard"])
    assert all(len(shards) == 1 for shards in shards_by_text.values())


def test_oversized_group_split_is_independent_of_input_partitioning(spark):
    texts = [generate_text(0 if i % 3 == 0 else i // 3 + 1, 20) for i in range(600)]
    assignments = collect_by_id(
        assign_shards(create_documents_df(spark, texts), 6, slack=0.1, max_passes=2)
    )
    assert_balanced_and_contiguous(assignments.values(), 6, slack=0.1)
    assert assignments == collect_by_id(
        assign_shards(create_documents_df(spark, texts, 1), 6, slack=0.1, max_passes=2)
    )


def test_label_propagation_colocates_communities(spark):
    ids = list(range(480))
    random.Random(0).shuffle(ids)
    links = [pair for i in range(0, 240, 6) for pair in combinations(ids[i : i + 6], 2)]
    links_df = create_df(
        spark, "a bigint, b bigint", [*links, links[0], (1, 1), (1, 9999), (None, 2)]
    )
    docs = create_documents_df(spark, [generate_text(seed, 10) for seed in range(480)])

    def compute_edge_cut(max_passes: int) -> int:
        assignments = collect_by_id(
            assign_shards(docs, 4, links_df, max_passes=max_passes)
        )
        assert_balanced_and_contiguous(assignments.values(), 4)
        return sum(assignments[a]["shard"] != assignments[b]["shard"] for a, b in links)

    assert compute_edge_cut(0) > len(links) / 2
    assert compute_edge_cut(30) == 0


def test_full_shards_swap_documents(spark):
    texts = [generate_text(i // 2, 5) for i in range(4000)]
    assignments = collect_by_id(
        assign_shards(create_documents_df(spark, texts), 4, slack=0.002, max_passes=1)
    )
    assert_balanced_and_contiguous(assignments.values(), 4, slack=0.002)
    assert (
        sum(
            assignments[i]["shard"] == assignments[i + 1]["shard"]
            for i in range(0, 4000, 2)
        )
        > 1600
    )


def count_shards_per_group(spark, group_sizes: list[int]) -> list[int]:
    """Assign groups of duplicate texts to 24 shards, and count the shards that each group spans."""
    texts = [
        f"{group:0200}" for group, size in enumerate(group_sizes) for _ in range(size)
    ]
    random.Random(0).shuffle(texts)
    assignments = collect_by_id(assign_shards(create_documents_df(spark, texts)))
    assert_balanced_and_contiguous(assignments.values(), 24)
    shard_counts = Counter(
        text
        for text, _ in {
            (doc_text, assignments[doc_id]["shard"])
            for doc_id, doc_text in enumerate(texts)
        }
    )
    return [count for _, count in sorted(shard_counts.items())]


@pytest.mark.parametrize(
    ("groups", "size"), [(480, 10), (96, 50), (2400, 3), (2501, 7)]
)
def test_evenly_distributable_groups_are_not_split(spark, groups, size):
    assert count_shards_per_group(spark, [size] * groups) == [1] * groups


def test_mixed_size_groups_span_few_shards(spark):
    # Each shard holds 500 documents, so the first group needs eight shards.
    shard_counts = count_shards_per_group(
        spark, [4000, *[450] * 8, *[130] * 10, *[2] * 1000, *[1] * 1100]
    )
    assert shard_counts[0] <= 10 and shard_counts[1:] == [1] * (len(shard_counts) - 1)


def test_near_capacity_groups_leave_no_shard_underfilled(spark):
    assert (
        sum(
            n_shards > 1
            for n_shards in count_shards_per_group(spark, [*[505] * 23, 385])
        )
        <= 13
    )


def count_cross_shard_links(links, shard_by_node) -> int:
    return sum(shard_by_node[a] != shard_by_node[b] for a, b in links)


@pytest.mark.parametrize("seed", range(3))
def test_finds_minimum_bisection_of_small_graph(spark, seed):
    rng = random.Random(seed)
    pairs = combinations(range(14), 2)
    links = [(a, b) for a, b in pairs if rng.random() < (0.12 if (a + b) % 2 else 0.7)]
    docs = create_documents_df(spark, [f"{i:02}" for i in range(14)])
    assignments = assign_shards(docs, 2, create_df(spark, "a bigint, b bigint", links))
    shard_by_node = dict(collect_sorted_rows(assignments, "doc_id", "shard"))
    bisections = (
        [node in half for node in range(14)] for half in combinations(range(14), 7)
    )
    assert sum(shard_by_node.values()) == 7
    assert count_cross_shard_links(links, shard_by_node) == min(
        count_cross_shard_links(links, bisection) for bisection in bisections
    )


@pytest.mark.parametrize(
    ("start", "limits", "loads", "links_cut"),
    [
        # Both shards are full, so the misplaced leaves of each star graph can only move by swapping.
        (
            "(node DIV 10 + int(node % 10 > 6)) % 2",
            ShardLimits(100, 100, 200),
            [100, 100],
            0,
        ),
        # All hubs are in one shard with spare capacity, but the other must keep its minimum load.
        ("int(node % 10 > 5)", ShardLimits(70, 200, 200), [130, 70], 70),
    ],
)
def test_label_propagation_respects_min_and_max_load(
    cluster_like, start, limits, loads, links_cut
):
    links = [(node - node % 10, node) for node in range(200) if node % 10]
    edges = symmetrize_edges(create_df(cluster_like, "a bigint, b bigint", links))
    nodes = edges.groupBy("node").agg(F.count("*").alias("degree"))
    nodes = nodes.selectExpr("*", "1L AS size", f"int({start}) AS shard")
    assignments, actual_loads = propagate_labels(nodes, edges, 2, limits)
    assert (
        actual_loads,
        count_cross_shard_links(
            links, dict(collect_sorted_rows(assignments, "node", "shard"))
        ),
    ) == (loads, links_cut)


def test_edge_case_rows_and_column_name_collisions(cluster_like):
    rows = [(None, "é", None), (None, "é", "a"), *[(1, "é", "a")] * 2, (2, "é", "b")]
    rows += [(3, None, "c"), (4, "", "c"), (5, "x" * 2_000_000, "c")]
    docs = with_extra_columns(
        create_df(cluster_like, DOCUMENT_SCHEMA, rows), "size shard slot digest node"
    )
    assignments = assign_shards(docs, 3).toArrow()
    assert_balanced_and_contiguous(assignments.to_pylist(), 3)
    assert collect_sorted_rows(assignments, "doc_id", "size") == [
        (doc_id, len((text or "").encode()) + 8) for doc_id, text, _ in rows
    ]


def test_empty_table(spark):
    assert assign_shards(create_documents_df(spark, [])).count() == 0
