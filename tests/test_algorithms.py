"""Test the distributed algorithms against brute-force results on adversarial inputs."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations, pairwise

import pytest
from pyspark.sql import functions as F

from forumlake.operators import threads
from forumlake.plans import forest, graph, joins, ordering, overlap, pagerank
from forumlake.plans.near_copies import NearDuplicateSearch
from tests.support import create_df, collect_sorted_rows

NODE_SCHEMA = "id BIGINT, parent_id BIGINT"
LINK_SCHEMA = "a BIGINT, b BIGINT"
MEMBERSHIP_SCHEMA = "item BIGINT, member BIGINT"


@pytest.fixture
def rng():
    return random.Random(3)


@pytest.fixture
def grouped_rows(rng):
    """Return (group, position, amount) rows, heavily skewed toward one group."""
    positions = rng.sample(range(-(10**15), 10**15), 400)
    return [
        (rng.choice([5, 5, 5, rng.randrange(30)]), position, rng.randint(-3, 3))
        for position in positions
    ]


def test_row_numbers_and_running_totals_span_partitions(cluster_like, grouped_rows):
    counts, sums, expected = Counter(), Counter(), []
    for group, position, amount in sorted(grouped_rows):
        counts[group] += 1
        sums[group] += amount
        expected.append((group, position, amount, counts[group], sums[group]))
    df = create_df(cluster_like, "grp BIGINT, at BIGINT, amount BIGINT", grouped_rows)
    numbered_df = ordering.number_rows(df, ["at"], "number", ["grp"])
    totals_df = ordering.running_totals(
        numbered_df, {"total": F.col("amount")}, ["at"], ["grp"]
    )
    assert collect_sorted_rows(totals_df) == expected


def test_top_k_is_unchanged_above_window_group_limit_threshold(
    cluster_like, grouped_rows
):
    df = create_df(cluster_like, "grp BIGINT, at BIGINT, amount BIGINT", grouped_rows)
    rows_with_group_limit = collect_sorted_rows(
        ordering.top_k_per_group(df, ["grp"], [F.desc("at")], 7)
    )
    cluster_like.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", "5")
    assert (
        collect_sorted_rows(ordering.top_k_per_group(df, ["grp"], [F.desc("at")], 7))
        == rows_with_group_limit
    )


def test_tiled_join_matches_plain_join(cluster_like, grouped_rows, monkeypatch):
    monkeypatch.setattr(joins, "TILE_ROWS", 7)
    left = create_df(cluster_like, "key BIGINT, a BIGINT, b BIGINT", grouped_rows[:40])
    right = create_df(
        cluster_like, "key BIGINT, c BIGINT, d BIGINT", grouped_rows[20:90] * 2
    )
    assert collect_sorted_rows(
        joins.tiled_join(left, right, "key")
    ) == collect_sorted_rows(left.join(right, "key"))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join_with_nulls_and_mixed_types(spark, how):
    left = create_df(
        spark, "a INT, b STRING", [(1, "x"), (1, "x"), (1, None), (None, "x"), (2, "x")]
    )
    right = create_df(
        spark, "a BIGINT, b STRING, c INT", [(1, "x", 5), (1, None, 6), (None, "x", 7)]
    )
    join_keys = ["a", "b"]
    assert collect_sorted_rows(
        joins.skew_join(left, right, join_keys, how)
    ) == collect_sorted_rows(left.join(right, join_keys, how))


@pytest.fixture
def parents(rng):
    """Return a node-to-parent map of chains, cycles with descendants, and a wide tree.

    Chain and cycle lengths are chosen to fall around the traversal's stride boundaries.
    """
    unused_ids = iter(rng.sample(range(-500, 5000), 2000))
    parent_by_node = {}

    def add_chain(parent, length):
        for _ in range(length):
            parent_by_node[node := next(unused_ids)] = parent
            parent = node
        return parent

    for length in (1, 2, 3, 4, 5, 8, 9, 15, 16, 17, 64, 65):
        add_chain(None, length)
        add_chain(next(unused_ids), length)
        cycle_start = next(unused_ids)
        parent_by_node[cycle_start] = add_chain(cycle_start, length - 1)
        add_chain(cycle_start, 70 - length)
    hub = add_chain(None, 3)
    for _ in range(300):
        add_chain(rng.choice([hub, rng.choice(list(parent_by_node))]), 1)
    return parent_by_node


def trace_ancestors(parents, node):
    """Return the path from ``node`` through its ancestors, and whether it reaches a cycle."""
    path = []
    while node in parents and node not in path:
        path.append(node)
        node = parents[node]
    return path, node in path


def is_on_cycle(parents, node):
    return parents[trace_ancestors(parents, node)[0][-1]] == node


def test_find_roots(spark, parents):
    expected = []
    for node in parents:
        path, has_cycle = trace_ancestors(parents, node)
        status = "rooted" if parents[path[-1]] is None else "dangling"
        acyclic_row = (node, status, path[-1], len(path) - 1, sum(path))
        expected.append(
            (node, "cyclic", None, None, None) if has_cycle else acyclic_row
        )
    roots_df = forest.find_roots(
        create_df(spark, NODE_SCHEMA, parents.items()), weight=F.col("id")
    )
    assert collect_sorted_rows(roots_df) == sorted(expected)


def test_compute_subtree_stats(spark, parents):
    distances = defaultdict(list)
    for node in parents:
        for distance, ancestor in enumerate(trace_ancestors(parents, node)[0]):
            distances[ancestor].append(distance)
    expected = [
        (
            (node, None, None)
            if is_on_cycle(parents, node)
            else (node, len(depths), max(depths))
        )
        for node, depths in sorted(distances.items())
    ]
    stats_df = forest.compute_subtree_stats(
        create_df(spark, NODE_SCHEMA, parents.items())
    )
    assert collect_sorted_rows(stats_df, "id", "size", "height") == expected


def test_find_cycles(spark, parents):
    expected = [
        (node, min(trace_ancestors(parents, node)[0]))
        for node in parents
        if is_on_cycle(parents, node)
    ]
    assert collect_sorted_rows(
        forest.find_cycles(create_df(spark, NODE_SCHEMA, parents.items()))
    ) == sorted(expected)


def test_find_cycles_fully_traverses_single_long_cycle(spark):
    cycle_df = create_df(
        spark, NODE_SCHEMA, [(node, (node + 1) % 100) for node in range(100)]
    )
    assert collect_sorted_rows(forest.find_cycles(cycle_df)) == [
        (node, 0) for node in range(100)
    ]


def test_display_order_is_depth_first(cluster_like, parents):
    paths = [trace_ancestors(parents, node) for node in parents]
    preorder_paths = sorted(path[::-1] for path, has_cycle in paths if not has_cycle)
    position_and_depth = {
        path[-1]: (position, len(path) - 1)
        for position, path in enumerate(preorder_paths, 1)
    }
    replies_df = create_df(
        cluster_like,
        "replies",
        [(node, "", parent, 7, 1) for node, parent in parents.items()],
    )
    expected = [
        (node, 7, *position_and_depth.get(node, (None, None)))
        for node in sorted(parents)
    ]
    assert collect_sorted_rows(threads.display_order(replies_df)) == expected


def test_connected_components_of_path_star_and_pairs(spark, rng):
    nodes = rng.sample(range(-1000, 10**6), 460)
    path, star = nodes[:300], nodes[300:440]
    pairs = list(zip(nodes[440::2], nodes[441::2]))
    edges = [*pairwise(path), *((star[0], leaf) for leaf in star[1:]), *pairs]
    expected = [
        (node, min(component), len(component))
        for component in (path, star, *pairs)
        for node in component
    ]
    assert collect_sorted_rows(
        graph.connected_components(create_df(spark, LINK_SCHEMA, edges))
    ) == sorted(expected)


def test_community_detection_recovers_loosely_connected_cliques(spark, rng):
    nodes = rng.sample(range(1000), 30)
    cliques = [nodes[start : start + 6] for start in range(0, 30, 6)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(left[0], right[1]) for left, right in pairwise(cliques[:4])]
    expected = [(node, min(clique), 6) for clique in cliques for node in clique]
    assert collect_sorted_rows(
        graph.detect_communities(create_df(spark, LINK_SCHEMA, edges))
    ) == sorted(expected)


def test_community_detection_continues_after_low_gain_level(spark):
    cliques = [range(start, start + 220) for start in range(0, 880, 220)]
    edges = [pair for clique in cliques for pair in combinations(clique, 2)]
    edges += [(user, user + 1000) for user in range(880)]
    communities_df = graph.detect_communities(create_df(spark, LINK_SCHEMA, edges))
    assert set(collect_sorted_rows(communities_df, "lowest", "size")) == {
        (clique[0], 440) for clique in cliques
    }


def test_hub_merges_all_positive_gain_neighbors_at_once(spark, monkeypatch):
    levels = []
    original_final_groups = graph._final_groups
    monkeypatch.setattr(
        graph,
        "_final_groups",
        lambda mappings: levels.extend(mappings) or original_final_groups(mappings),
    )
    # Each user has one edge to the hub and one to a partner node of its own.
    edges_df = spark.range(1, 90_001).selectExpr(
        "explode(array(0, -id)) AS a", "id AS b"
    )
    sizes = Counter(
        size
        for _, size in collect_sorted_rows(
            graph.detect_communities(edges_df).drop("node").distinct()
        )
    )
    # Merging the k-th pair (volume 3) into the hub increases modularity as long as
    # 3 * (90,000 + 3 * (k - 1)) < 360,000.
    assert sizes == {1 + 2 * 10_000: 1, 2: 80_000}
    assert len(levels) <= 3


def test_no_community_merge_would_increase_modularity(cluster_like, rng):
    # Preferential attachment produces hubs with a wide range of degrees.
    edges = [(0, 1)]
    for node in range(2, 400):
        edges += {
            (rng.choice(rng.choice(edges)), node) for _ in range(rng.choice([1, 1, 2]))
        }
    community_by_node = dict(
        collect_sorted_rows(
            graph.detect_communities(create_df(cluster_like, LINK_SCHEMA, edges)),
            "node",
            "lowest",
        )
    )
    volumes = Counter(
        community_by_node[endpoint] for edge in edges for endpoint in edge
    )
    edge_counts = Counter(
        tuple(sorted((community_by_node[a], community_by_node[b]))) for a, b in edges
    )
    assert all(
        count * 2 * len(edges) <= volumes[a] * volumes[b]
        for (a, b), count in edge_counts.items()
        if a != b
    )


def test_pagerank_with_salted_sources(cluster_like, rng, monkeypatch):
    monkeypatch.setattr(pagerank, "EDGES_PER_SLICE", 3)
    monkeypatch.setattr(pagerank, "ITERATIONS_PER_STAGE", 2)
    weights = {
        (rng.choice([9, rng.randrange(15)]), rng.randrange(8, 25)): n
        for n in range(1, 80)
    }
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = [1 / 30] * 30
    for _ in range(3):
        contributions = [
            sum(score for node, score in enumerate(scores) if not out_weights[node])
            / 30
        ] * 30
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = [0.15 / 30 + 0.85 * contribution for contribution in contributions]

    edges = [(*endpoints, weight) for endpoints, weight in weights.items()]
    edges = create_df(
        cluster_like, "source BIGINT, target BIGINT, weight BIGINT", edges
    )
    ranks_df = pagerank.pagerank(cluster_like.range(30).toDF("node"), edges, 0.85, 3)
    assert [score for _, score in collect_sorted_rows(ranks_df)] == pytest.approx(
        scores, rel=1e-12
    )


def create_memberships_df(spark, sets):
    return create_df(
        spark,
        MEMBERSHIP_SCHEMA,
        [(item, member) for item in sets for member in sets[item]],
    )


@pytest.mark.parametrize("max_light_degree", [1, 6, 40, 1000])
def test_nearest_sets_are_exact_for_any_light_degree_limit(
    spark, rng, max_light_degree
):
    probabilities = [1, 1, 0.9, 0.5, 0.3, 0.3, *[0.1] * 10, *[0.03] * 60]
    sets = {
        item: {
            member
            for member, probability in enumerate(probabilities)
            if rng.random() < probability * scale
        }
        for item, scale in enumerate([0.3, 1, 1, 2] * 25)
    }
    sets |= {item: {0, 1} for item in range(100, 112)}
    expected = []
    for item, members in sets.items():
        candidates = [
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in sets.items()
            if other != item and len(members & other_members) >= 2
        ]
        for rank, (neg_jaccard, other, num_shared) in enumerate(
            sorted(candidates)[:3], 1
        ):
            expected.append((item, rank, other, num_shared, -neg_jaccard))
    nearest_df = overlap.find_nearest_sets(
        create_memberships_df(spark, sets), 3, 2, max_light_degree
    )
    assert collect_sorted_rows(nearest_df) == expected


def test_near_duplicate_search_includes_pairs_at_threshold(spark, rng):
    sets = {}
    for size in (9, 10, 12, 15, 16, 20, 25, 32, 40, 60):
        base = rng.sample(range(60), size)
        for _ in range(12):
            extras = rng.sample(range(90), rng.randrange(3))
            sets[len(sets)] = frozenset([*base[rng.randrange(size // 4) :], *extras])
    eligible_sets = {
        item: members for item, members in sets.items() if len(members) >= 10
    }
    canonical_ids = {members: item for item, members in reversed(eligible_sets.items())}
    expected = [
        (
            *sorted([canonical_ids[left], canonical_ids[right]]),
            len(left & right),
            len(left & right) / len(left | right),
        )
        for left, right in combinations(canonical_ids, 2)
        if 5 * len(left & right) >= 4 * len(left | right)
    ]

    search = NearDuplicateSearch(create_memberships_df(spark, sets), Fraction(4, 5), 10)

    assert any(pair[3] == 0.8 for pair in expected)
    assert sorted(
        (*sorted(row[:2]), *row[2:]) for row in collect_sorted_rows(search.pairs())
    ) == sorted(expected)
    expected_copies = [
        (item, canonical_ids[members]) for item, members in eligible_sets.items()
    ]
    assert collect_sorted_rows(search.copies, "item", "original") == expected_copies
    group_ids = {item: item for item in canonical_ids.values()}
    while unmerged_pairs := [
        (a, b) for a, b, *_ in expected if group_ids[a] != group_ids[b]
    ]:
        for a, b in unmerged_pairs:
            group_ids[a] = group_ids[b] = min(group_ids[a], group_ids[b])
    assert collect_sorted_rows(search.groups()) == sorted(group_ids.items())
