"""Tests for shuffle volume and correctness on edge-case rows. All data is synthetic."""

from __future__ import annotations

from random import Random

import pytest

from forumlake import FOLLOWS, LIKES, USERS, Forum
from forumlake.operators import metrics, relations, summaries
from forumlake.plans import overlap, sizing
from forumlake.plans.joins import skew_join
from forumlake.plans.reducing import reduce_and_join
from tests.support import (
    create_df,
    create_garden_forum,
    collect_sorted_rows,
    work_done,
    write_data_dir,
)

NUM_EDGES = 40_000


def compute_expected_neighbors(sets, count: int, min_shared: int) -> list[tuple]:
    expected = []
    for item, members in sets.items():
        scored = sorted(
            (
                -len(members & other_members) / len(members | other_members),
                other,
                len(members & other_members),
            )
            for other, other_members in sets.items()
            if other != item and len(members & other_members) >= min_shared
        )
        for rank, (neg_jaccard, other, num_shared) in enumerate(scored[:count], 1):
            expected.append((item, rank, other, num_shared, -neg_jaccard))
    return expected


def create_memberships_df(spark, sets, *extra_rows):
    rows = [(item, member) for item in sets for member in sets[item]]
    return create_df(spark, "item BIGINT, member BIGINT", [*rows, *extra_rows])


def test_candidates_outside_top_k_are_pruned_before_shuffle(cluster_like):
    rng = Random(1)
    sets = {
        item: set(rng.sample(range(60), rng.randrange(5, 50))) for item in range(600)
    }
    with work_done(cluster_like) as task_metrics:
        actual = collect_sorted_rows(
            overlap.find_nearest_sets(create_memberships_df(cluster_like, sets), 5, 2)
        )
    assert actual == compute_expected_neighbors(sets, 5, 2)
    # Memberships are shuffled up to four times, plus a few candidate neighbors per top-k result.
    assert task_metrics["shuffled"] < 4 * sum(map(len, sets.values())) + 20 * len(
        actual
    )


@pytest.mark.parametrize(
    ("fineness", "min_shared", "max_light_degree"),
    [(1, 1, 1000), (3, 2, 1000), (3, 2, 100)],
)
def test_coarse_bands_preserve_all_neighbors_and_ties(
    spark, monkeypatch, fineness, min_shared, max_light_degree
):
    monkeypatch.setattr(overlap, "_BAND_FINENESS", fineness)
    rng = Random(2)
    sets = {
        item: set(rng.sample(range(40), rng.randrange(1, 25))) for item in range(200)
    }
    sets |= {item: sets[item] | {-1} for item in range(120)}
    sets |= {item: set(range(100, 130)) for item in range(200, 212)}
    sets |= {212: set(range(200, 218)), 213: {200, 201}}
    memberships_df = create_memberships_df(
        spark, sets, (None, 1), (1, None), (None, None)
    )
    actual_df = overlap.find_nearest_sets(
        memberships_df, 3, min_shared, max_light_degree
    )
    assert collect_sorted_rows(actual_df) == compute_expected_neighbors(
        sets, 3, min_shared
    )


@pytest.fixture
def hints_only(cluster_like):
    """Return a session that allows broadcast hints but never broadcasts a table automatically."""
    cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1")
    return cluster_like


def create_synthetic_forum(
    spark, user_id: str = "id % 1009", question_id: str = "id % 1013"
) -> Forum:
    """Create 1,000 users, questions and replies, and many edges with keys derived from their id."""
    foreign_key_exprs = [f"{user_id} AS user_id", f"{question_id} AS question_id"]
    edges_df = spark.range(NUM_EDGES, numPartitions=4).selectExpr(
        "id", *foreign_key_exprs
    )
    id_exprs = [
        f"id AS {name}" for name in ("author_id", "parent_id", "user_id", "question_id")
    ]
    text_exprs = [f"'' AS {name}" for name in ("fname", "lname", "title", "body")]
    entities_df = spark.range(1000, numPartitions=1).selectExpr(
        "id", *id_exprs, *text_exprs
    )
    return Forum(
        lambda table: (edges_df if table in (LIKES, FOLLOWS) else entities_df).select(
            table.columns
        )
    )


def test_likes_are_deduplicated_without_extra_shuffle(cluster_like):
    with work_done(cluster_like) as task_metrics:
        actual = collect_sorted_rows(
            metrics.liked_pairs(create_synthetic_forum(cluster_like))
        )
    pairs = [(i % 1009, i % 1013, i, 1) for i in range(NUM_EDGES)]
    assert actual == sorted(pair for pair in pairs if max(pair[:2]) < 1000)
    assert task_metrics["shuffled"] < 2.2 * NUM_EDGES


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_reduce_and_join_handles_nulls_duplicate_ids_and_empty_inputs(hints_only, how):
    key_pairs = [(i % 7 or None, i % 300) for i in range(3000)] + [
        (1, 7),
        (2, None),
    ] * 500
    key_pairs += [(3, -(2**63))] * 500
    likes_df = create_df(
        hints_only, LIKES.name, [(i // 2, *pair) for i, pair in enumerate(key_pairs)]
    )
    ids = [None, -(2**63), 7, 8, *range(250)]
    lookup_df = create_df(
        hints_only, "question_id BIGINT, at BIGINT", zip(ids, range(len(ids)))
    )
    for left_df, right_df in [
        (likes_df, lookup_df),
        (likes_df.limit(0), lookup_df),
        (likes_df, lookup_df.limit(0)),
    ]:
        actual_df = reduce_and_join(
            left_df, metrics.collapse_repeats, right_df, "question_id", how
        )
        expected_df = skew_join(
            metrics.collapse_repeats(left_df), right_df, "question_id", how
        )
        assert actual_df.columns == expected_df.columns and collect_sorted_rows(
            actual_df
        ) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot_key", ["7", "NULL"])
def test_reduce_and_join_bounds_task_size_on_hot_key(
    cluster_like, monkeypatch, hot_key
):
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", 4000)
    forum = create_synthetic_forum(
        cluster_like, f"if(id % 5 = 0, {hot_key}, id % 1009)", "id"
    )
    users_df = forum.users.selectExpr("id AS user_id")
    with work_done(cluster_like) as task_metrics:
        actual_df = reduce_and_join(
            forum.likes, metrics.collapse_repeats, users_df, "user_id", "left"
        )
        assert len(collect_sorted_rows(actual_df)) == NUM_EDGES
    assert 0 < task_metrics["busiest"] < 4000


LIKER_TABLES = {
    USERS.name: [
        *((i, "Ari", None) for i in range(500)),
        (7, "Bo", ""),
        (None, "Cam", ""),
    ],
    LIKES.name: [
        *((i, i % 509 or None, i % 20_011 or None) for i in range(NUM_EDGES)),
        *[(1, 7, 1)] * 3,
    ],
}


def verify_and_measure_likers_lookup(spark, data_dir, question_ids: range):
    forum = Forum.read(spark, write_data_dir(data_dir, LIKER_TABLES))
    with work_done(spark) as task_metrics:
        actual = collect_sorted_rows(
            relations.likers_of_question(forum, [None, *question_ids, *question_ids])
        )
    likes_df = forum.likes.where(
        forum.likes.question_id.between(question_ids[0], question_ids[-1])
    )
    expected_df = likes_df.selectExpr("question_id", "user_id AS id").join(
        forum.users, "id"
    )
    assert actual and actual == collect_sorted_rows(
        expected_df, "question_id", *USERS.columns
    )
    return task_metrics


@pytest.mark.parametrize("broadcast_limit", ["-1", "1k"])
def test_large_lookup_scans_likes_once(cluster_like, tmp_path, broadcast_limit):
    cluster_like.conf.set(
        "spark.sql.adaptive.autoBroadcastJoinThreshold", broadcast_limit
    )
    task_metrics = verify_and_measure_likers_lookup(
        cluster_like, tmp_path, range(12_000)
    )
    assert task_metrics["read"] < 2 * NUM_EDGES


def test_selective_lookup_does_not_shuffle_unmatched_users(cluster_like, tmp_path):
    task_metrics = verify_and_measure_likers_lookup(cluster_like, tmp_path, range(5))
    assert task_metrics["shuffled"] < len(LIKER_TABLES[USERS.name]) / 5


@pytest.mark.parametrize("question_id", ["id % 1013", "if(id % 5 = 0, 7, id % 1013)"])
def test_user_summary_shuffles_each_follow_and_like_once(hints_only, question_id):
    forum = create_synthetic_forum(hints_only, question_id=question_id)
    with work_done(hints_only) as task_metrics:
        actual = collect_sorted_rows(
            summaries.user_summary(forum), "num_followed", "num_liked"
        )
    expected_count = forum.likes.where("user_id < 1000 AND question_id < 1000").count()
    assert [sum(column) for column in zip(*actual)] == [expected_count, expected_count]
    assert task_metrics["shuffled"] < 1.4 * (2 * NUM_EDGES)


def test_user_summary_preserves_null_keys_and_duplicate_ids(spark, cluster_like):
    edge_case_rows = {
        "users": [(1, "Ari", None), (4, "Dee", "Lake"), (None, "No", "One")],
        "questions": [(3, None, None, None)],
        "question_followers": [(8, None, 1), (9, 99, 1), (10, 1, None)],
        "question_likes": [(15, 1, None), (15, 1, None), (16, None, 1), (17, 2, 99)],
    }
    for session in (spark, cluster_like):
        assert collect_sorted_rows(
            summaries.user_summary(create_garden_forum(session, **edge_case_rows))
        ) == [
            (None, "No", "One", 0, 0, 0, 0, None),
            (1, "Ari", None, 1, 1, 2, 4, 6 / 5),
            (1, "Ari", "Stone", 1, 1, 2, 4, 6 / 5),
            (2, "Bo", "Rivers", 1, 1, 3, 2, 1.0),
            (3, "Cam", "Fields", 1, 1, 2, 10, 10 / 3),
            (4, "Dee", "Lake", 0, 0, 0, 0, None),
        ]
