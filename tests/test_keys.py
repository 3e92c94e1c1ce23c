"""Tests that every key filtering strategy returns the same rows as a plain join."""

from __future__ import annotations

import numpy as np
import pytest

from forumlake import LIKES, QUESTIONS, Forum
from forumlake.jobs import lookups as lookup_jobs
from forumlake.jobs.catalog import JOBS
from forumlake.operators import lookups, metrics, relations
from forumlake.plans import bloom, keys
from forumlake.plans.joins import broadcast_limit
from tests.support import create_df, create_garden_forum, collect_sorted_rows, work_done

EXTREME_IDS = [-(2**63), 2**63 - 1, -1, 0, 2**32]
LOOKUP_JOBS = [
    name for name, job in JOBS.items() if job.__module__ == lookup_jobs.__name__
]


@pytest.fixture(params=["listed", "broadcast", "packed", "filtered"])
def session(request, cluster_like, monkeypatch):
    """Return a session configured to force the parametrized key filtering strategy."""
    if request.param != "listed":
        monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    if request.param == "broadcast":
        cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1m")
    if request.param == "packed":
        force_bitmap_encoding(cluster_like, monkeypatch)
    return cluster_like


def force_bitmap_encoding(session, monkeypatch) -> None:
    session.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr(lookups, "MAX_BROADCAST_REQUEST_BYTES", 1)
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(keys, "_BITMAP_BYTES_PER_KEY", 1000)


def test_filter_by_ids_handles_duplicates_nulls_and_extreme_ids(session):
    rows = [(key,) for key in [*EXTREME_IDS, None, *range(0, 3000, 3), *[7] * 50]]
    requested_ids = [
        *EXTREME_IDS[:3],
        None,
        7,
        7,
        *range(0, 200, 2),
        *range(2500, 2600),
    ]
    df = create_df(session, "key BIGINT", rows)
    expected = sorted(
        row for row in rows if row[0] is not None and row[0] in requested_ids
    )
    for ids in (
        iter(requested_ids),
        create_df(session, "id BIGINT", [(key,) for key in requested_ids]),
    ):
        assert collect_sorted_rows(lookups.filter_by_ids(df, "key", ids)) == expected


def test_int_column_matches_numpy_ids_without_overflow(session):
    df = create_df(session, "key INT", [(key,) for key in range(-50, 50)])
    assert collect_sorted_rows(
        lookups.filter_by_ids(df, "key", np.array([-3, 4, 2**32 + 5]))
    ) == [(-3,), (4,)]


def test_null_only_keys_return_no_rows(session):
    null_ids_df = create_df(session, "id BIGINT", [(None,)])
    assert relations.likers_of_question(
        create_garden_forum(session), null_ids_df
    ).isEmpty()
    assert (
        keys.StagedKeys(null_ids_df, -1)
        .select(create_garden_forum(session).users, "id")
        .isEmpty()
    )


def test_resolved_keys_are_reusable_across_relations_and_metrics(spark, session):
    extra_rows = {
        "replies": [(4, "Hello?", 99, 1, 1)],
        "question_followers": [(8, 99, 2)],
    }
    ids = lookups.resolve_keys(
        session, create_df(session, "id BIGINT", [(1,), (2,), (4,)])
    )
    relation_funcs = (relations.reply_parent, relations.user_followed_questions)
    for compute in (*relation_funcs, metrics.num_likes, metrics.average_karma):
        expected = [
            row
            for row in collect_sorted_rows(
                compute(create_garden_forum(spark, **extra_rows))
            )
            if row[0] != 3
        ]
        assert (
            collect_sorted_rows(
                compute(create_garden_forum(session, **extra_rows), ids)
            )
            == expected
        )


def test_dense_ids_above_broadcast_threshold_avoid_table_shuffle(cluster_like):
    cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1k")
    df = cluster_like.range(-100_000, 100_000, 1, 2)
    ids_df = df.where("xxhash64(id) % 5 = 0")
    with work_done(cluster_like) as io_stats:
        actual = collect_sorted_rows(lookups.filter_by_ids(df, "id", ids_df))
    assert actual == collect_sorted_rows(ids_df)
    # Deduplication shuffles the ids twice, and each of four tasks shuffles its part of every bitmap.
    assert io_stats["shuffled"] <= 2 * len(actual) + 4 * (200_000 // 512 + 2)


@pytest.mark.parametrize(
    ("step", "most_bytes", "is_packed"),
    [(3, 1 << 20, True), (3, 5000, False), (500, 1 << 30, False)],
)
def test_bitmaps_are_used_only_for_dense_keys_within_size_limit(
    cluster_like, monkeypatch, step, most_bytes, is_packed
):
    cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1000")
    monkeypatch.setattr(keys, "MAX_BITMAP_BYTES", most_bytes)
    staged_keys = keys.StagedKeys(cluster_like.range(0, 20_000 * step, step), 1000)
    result_df = staged_keys.select(cluster_like.range(3000), "id")
    assert collect_sorted_rows(result_df) == [(key,) for key in range(0, 3000, step)]
    assert (
        "_words" in result_df._jdf.queryExecution().executedPlan().toString()
    ) == is_packed


def test_recent_ids_skip_earlier_files_of_sorted_table(session, tmp_path):
    session.range(0, 200_000, 1, 20).write.parquet(f"{tmp_path}/sorted")
    ids = lookups.resolve_keys(session, session.range(195_000, 199_000))
    df = session.read.parquet(f"{tmp_path}/sorted")
    with work_done(session) as io_stats:
        assert lookups.filter_by_ids(df, "id", ids).count() == 4000
    assert io_stats["read"] <= 10_000 + 2 * 4000


@pytest.fixture(scope="module")
def interleaved(spark, tmp_path_factory) -> str:
    """Write questions to 100 files with interleaved ids, so min/max statistics cannot skip any."""
    path = str(tmp_path_factory.mktemp("interleaved") / "questions")
    ids_df = spark.range(0, 20_000, 1, 100).selectExpr(
        "id % 200 * 100 + id div 200 AS id"
    )
    ids_df.selectExpr(
        "id", "string(id) AS title", "'' AS body", "id AS author_id"
    ).write.parquet(path)
    return path


SPARSE_IDS = [500 * i + 7 + i % 2 for i in range(40)]


def test_sparse_ids_read_text_columns_only_from_matching_files(session, interleaved):
    forum = Forum.of({QUESTIONS: session.read.parquet(interleaved)})
    result_df = lookups.find_questions_by_author(forum, SPARSE_IDS)
    with work_done(session) as io_stats:
        assert collect_sorted_rows(result_df) == [
            (key, str(key), "", key) for key in SPARSE_IDS
        ]
    assert io_stats["read"] <= 2 * 200 + 3 * len(SPARSE_IDS)
    assert lookups.find_questions_by_author(
        forum, [-key for key in SPARSE_IDS]
    ).isEmpty()


def test_id_requests_and_edge_target_lookups_prune_files(cluster_like, interleaved):
    likes_df = create_df(
        cluster_like, LIKES.name, [(key, 1, key) for key in SPARSE_IDS]
    )
    tables = {QUESTIONS: cluster_like.read.parquet(interleaved), LIKES: likes_df}
    forum = Forum(
        lambda table: tables.get(table, create_garden_forum(cluster_like)[table])
    )
    requests_df = likes_df.selectExpr("'questions' AS table_name", "string(id) AS arg")
    result_dfs = lookups.answer_id_requests(
        forum, requests_df
    ), relations.questions_liked_by_user(forum, 1)
    for result_df in result_dfs:
        with work_done(cluster_like) as io_stats:
            assert collect_sorted_rows(result_df, "id", "title") == [
                (key, str(key)) for key in SPARSE_IDS
            ]
        assert io_stats["read"] <= 2 * 200 + 3 * len(SPARSE_IDS)


def test_union_returns_matches_from_every_scan(spark, interleaved):
    union_df = spark.read.parquet(interleaved).union(spark.read.parquet(interleaved))
    assert lookups.filter_by_ids(union_df, "id", SPARSE_IDS).count() == 2 * len(
        SPARSE_IDS
    )


def test_rejects_non_integer_ids(spark):
    with pytest.raises(TypeError):
        # Synthetic SQL injection payload.
        lookups.filter_by_ids(spark.range(3), "id", ["1) OR (1 = 1"])


@pytest.mark.parametrize(
    ("filter_bytes", "most_false"), [(1 << 20, 0.006), (15_000, 0.12)]
)
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(
    cluster_like, monkeypatch, filter_bytes, most_false
):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", filter_bytes)
    df = cluster_like.range(0, 220_000, 1, 2).selectExpr("id", "string(id % 7) AS kind")
    with work_done(cluster_like) as io_stats:
        filtered_df = bloom.apply_bloom_filter(
            df, df.where("id % 11 = 0"), ["id", "kind"], 20_000
        )
        ids = filtered_df.toArrow()["id"].to_numpy()
    assert filtered_df.columns == df.columns and (ids % 11 == 0).sum() == 20_000
    assert len(ids) - 20_000 < most_false * 200_000
    assert io_stats["shuffled"] <= 2 * (min(filter_bytes, 30_000) // 64 + 1)


def test_skips_bloom_filter_that_would_be_saturated(spark, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_FILTER_BYTES", 64)
    df = spark.range(1000)
    assert bloom.apply_bloom_filter(df, df, ["id"], 1000) is df


def test_broadcast_limit_follows_session_config(cluster_like):
    assert broadcast_limit(cluster_like) == -1
    cluster_like.conf.set("spark.sql.autoBroadcastJoinThreshold", "2m")
    assert broadcast_limit(cluster_like) == 2 << 20
    for setting, limit in [("3kb", 3 << 10), ("-1", -1)]:
        cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", setting)
        assert broadcast_limit(cluster_like) == limit
