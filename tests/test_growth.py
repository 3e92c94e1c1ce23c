"""Test that task size and shuffle volume stay bounded as tables grow, using synthetic data."""

from __future__ import annotations

from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from forumlake import LIKES, Forum
from forumlake.jobs.catalog import JOBS
from forumlake.operators import constraints, saves, search, threads
from forumlake.plans import overlap, sizing
from forumlake.plans.staging import stage
from forumlake.sources import feeds
from tests.support import (
    GARDEN_TABLES,
    assert_matches_sql,
    create_df,
    collect_sorted_rows,
    work_done,
    write_data_dir,
)
from tests.test_plans import get_final_plan, get_physical_plan
from tests.test_search import (
    SEARCH_SCHEMA,
    build_index_from_texts,
    compute_expected_ranking,
    generate_zipf_texts,
)
from tests.test_streams import edge_call

ROWS_PER_TASK = 1000


@pytest.fixture
def small_tasks(cluster_like, monkeypatch):
    """Return a session with two shuffle partitions and a target of 1,000 rows per task."""
    monkeypatch.setattr(sizing, "ROWS_PER_TASK", ROWS_PER_TASK)
    cluster_like.conf.set("spark.sql.shuffle.partitions", "2")
    return cluster_like


def test_sizing_preserves_rows_and_original_session_conf(small_tasks):
    original_conf = small_tasks.conf.getAll
    df = small_tasks.range(10 * ROWS_PER_TASK)
    sized_df = sizing.with_sized_session(df)
    assert (
        collect_sorted_rows(sized_df) == collect_sorted_rows(df)
        and small_tasks.conf.getAll == original_conf
    )
    assert sized_df.sparkSession.conf.get("spark.sql.shuffle.partitions") == "10"
    for key in ("spark.sql.session.timeZone", "spark.sql.autoBroadcastJoinThreshold"):
        assert sized_df.sparkSession.conf.get(key) == original_conf[key]
    assert (
        sizing.with_sized_session(sized_df) is sized_df
        and sizing.with_sized_session(df, ROWS_PER_TASK) is df
    )


def test_search_shuffles_only_top_k_candidates(spark):
    texts = generate_zipf_texts(6, 3000, 40, 200)
    queries = generate_zipf_texts(7, 300, 12, 200)
    index = search.WordIndex(*map(stage, build_index_from_texts(spark, texts)))
    with work_done(spark) as metrics:
        actual = collect_sorted_rows(
            search.find_top_matches(
                index, create_df(spark, SEARCH_SCHEMA, enumerate(queries))
            )
        )
    assert actual == compute_expected_ranking(texts, queries, 5)
    assert (
        metrics["shuffled"]
        < 20 * len(queries) + 400 * spark.sparkContext.defaultParallelism
    )


def test_sharded_and_batched_search_preserves_matches_and_ties(
    cluster_like, monkeypatch
):
    monkeypatch.setattr(search, "SHARD_POSTINGS", 1500)
    monkeypatch.setattr(search, "BLOCK_ENTRIES", 700)
    texts = [*generate_zipf_texts(8, 600, 40), *(f"tie only{i}" for i in range(200))]
    queries = [
        *generate_zipf_texts(9, 80, 25),
        *generate_zipf_texts(3, 2, 2000),
        "tie",
        "only7",
        "unknown",
    ]
    queries_df = create_df(cluster_like, SEARCH_SCHEMA, enumerate(queries))
    matches_df = search.find_top_matches(
        build_index_from_texts(cluster_like, texts), queries_df
    )
    assert collect_sorted_rows(matches_df) == compute_expected_ranking(
        texts, queries, 5
    )


def test_search_supports_index_with_one_row_per_posting(spark):
    texts = generate_zipf_texts(8, 50, 20)
    queries = generate_zipf_texts(9, 10, 5)
    index = build_index_from_texts(spark, texts)
    postings_df = index.wordings.select(
        F.explode("shares").alias("word", "share"), "question_id"
    )
    queries_df = create_df(spark, SEARCH_SCHEMA, enumerate(queries))
    matches_df = search.find_top_matches(
        index._replace(postings=postings_df), queries_df
    )
    assert collect_sorted_rows(matches_df) == compute_expected_ranking(
        texts, queries, 5
    )


def test_set_pairs_sharing_one_member_are_not_shuffled(cluster_like):
    # Each item is a grid cell whose members are its row and column, so 212,400 pairs share exactly
    # one member. An extra member gives items 0 and 1 an overlap of two.
    grid = [
        (item, member)
        for item in range(3600)
        for member in (item // 60, 60 + item % 60)
    ]
    memberships_df = create_df(
        cluster_like, "item BIGINT, member BIGINT", [*grid, (0, -1), (1, -1)]
    )
    with work_done(cluster_like) as metrics:
        actual = collect_sorted_rows(overlap.find_nearest_sets(memberships_df, 5, 2))
    assert actual == [(0, 1, 1, 2, 0.5), (1, 1, 0, 2, 0.5)]
    assert metrics["shuffled"] < 10 * len(grid)


def test_nearest_sets_are_exact_with_mixed_width_encodings(spark):
    # Each pair of sets shares two members, and 100 of the pairs also share a third.
    members_expr = "explode(sequence(0, if(id % 700 < 2, 2, 1))) AS nth"
    sets_df = spark.range(70_000).selectExpr("id", members_expr)
    memberships_df = sets_df.selectExpr("id AS item", "id DIV 2 * 3 + nth AS member")
    nearest_df = overlap.find_nearest_sets(memberships_df, 5, 2)
    assert collect_sorted_rows(nearest_df) == [
        (item, 1, item ^ 1, 2 + (item % 700 < 2), 1.0) for item in range(70_000)
    ]


def test_light_degree_limit_stops_before_pair_count_doubles():
    assert (
        overlap._choose_light_degree_limit({2: 10**6, 600: 2 * 10**6, 9000: 10**8})
        == 600
    )
    assert overlap._choose_light_degree_limit({2: 10, 600: 179_710}) == 2


def test_indexing_scales_tasks_with_word_count(small_tasks):
    texts = generate_zipf_texts(10, 1500, 40, 5000)
    with work_done(small_tasks) as metrics:
        words_df, *_ = map(stage, build_index_from_texts(small_tasks, texts))
    num_postings = sum(len(set(text.split())) for text in texts)
    assert (
        sum(count for (count,) in collect_sorted_rows(words_df, "num_questions"))
        == num_postings
    )
    assert metrics["busiest"] < 4 * ROWS_PER_TASK


def create_mostly_root_replies(spark):
    """Return threads of ten replies each, in which only the last reply has a parent."""
    parent_expr = "if(id % 10 = 9, id - 1, NULL) AS parent_id"
    return spark.range(10 * ROWS_PER_TASK).selectExpr(
        "id", parent_expr, "id DIV 10 AS question_id"
    )


def test_subtree_sizes_avoids_null_parent_skew(small_tasks):
    with work_done(small_tasks) as metrics:
        actual = collect_sorted_rows(
            threads.subtree_sizes(create_mostly_root_replies(small_tasks))
        )
    assert actual == [(i, *[int(i % 10 == 8)] * 3) for i in range(10 * ROWS_PER_TASK)]
    assert metrics["busiest"] < 4 * ROWS_PER_TASK


def test_display_order_avoids_null_parent_skew(small_tasks):
    with work_done(small_tasks) as metrics:
        actual = collect_sorted_rows(
            threads.display_order(create_mostly_root_replies(small_tasks))
        )
    assert actual == [
        (i, i // 10, i % 10 + 1, i % 10 // 9) for i in range(10 * ROWS_PER_TASK)
    ]
    assert metrics["busiest"] < 4 * ROWS_PER_TASK


@pytest.fixture(scope="module")
def busy_dir(tmp_path_factory):
    """Write the gardening forum with a large likes table and many save calls that insert more."""
    ids = range(1, 10 * ROWS_PER_TASK)
    tables = GARDEN_TABLES | dict.fromkeys(
        ["user_saves", "question_saves", "reply_saves"], []
    )
    tables["question_likes"] = [(i, i, i) for i in ids]
    tables["edge_saves"] = [(*edge_call(i)[:4], i, i % 4) for i in ids]
    return write_data_dir(tmp_path_factory.mktemp("busy"), tables)


def assert_correct_with_bounded_tasks(spark, job_name: str, data_dir: str) -> None:
    original_conf = spark.conf.getAll
    with work_done(spark) as metrics:
        result = JOBS[job_name](spark, data_dir).toArrow()
    assert_matches_sql(result, job_name, data_dir)
    assert (
        0 < metrics["busiest"] < 4 * ROWS_PER_TASK
        and spark.conf.getAll == original_conf
    )


def test_trending_stream_scales_tasks_with_backlog(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(
        small_tasks, "stream_trending_questions", busy_dir
    )


def test_save_health_stream_scales_tasks_with_backlog(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(small_tasks, "stream_save_health", busy_dir)


def test_save_job_scales_tasks_with_table_size(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(small_tasks, "save", busy_dir)


def test_save_outcomes_scales_tasks_with_table_size(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(small_tasks, "save_outcomes", busy_dir)


def test_foreign_key_check_scales_tasks_with_key_count(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(small_tasks, "check_foreign_keys", busy_dir)


def test_integrity_audit_scales_tasks_with_table_size(small_tasks, busy_dir):
    assert_correct_with_bounded_tasks(small_tasks, "integrity_audit", busy_dir)


@pytest.fixture(scope="module")
def splittable_dir(busy_dir, tmp_path_factory):
    """Copy ``busy_dir``, writing each table as a single Parquet file with small row groups."""
    data_dir = tmp_path_factory.mktemp("splittable")
    for table_path in Path(busy_dir).iterdir():
        pq.write_table(
            pq.read_table(table_path),
            data_dir / table_path.name,
            row_group_size=ROWS_PER_TASK // 2,
        )
    return str(data_dir)


def verify_and_measure_job(spark, job_name: str, data_dir: str):
    with work_done(spark) as metrics:
        result = JOBS[job_name](spark, data_dir).toArrow()
    assert_matches_sql(result, job_name, data_dir)
    return metrics


def test_save_outcomes_reads_large_files_in_small_splits(small_tasks, splittable_dir):
    metrics = verify_and_measure_job(small_tasks, "save_outcomes", splittable_dir)
    assert 0 < metrics["most_sent"] < 4 * ROWS_PER_TASK


def test_save_outcomes_does_not_shuffle_text_columns(cluster_like, tmp_path):
    bodies = [Random(seed).randbytes(5000).hex() for seed in range(200)]
    calls = [
        (seq, None, seq % 9 or None, "Why?", body, 1)
        for seq, body in enumerate([*bodies, None])
    ]
    save_logs = {log.name: [] for log in feeds.SAVE_LOGS} | {
        "question_saves": calls + calls[:20]
    }
    metrics = verify_and_measure_job(
        cluster_like,
        "save_outcomes",
        write_data_dir(tmp_path, GARDEN_TABLES | save_logs),
    )
    assert 0 < metrics["shuffled_bytes"] < sum(map(len, bodies)) / 10


def test_resolve_saves_uses_shuffled_hash_joins(cluster_like, busy_dir):
    calls = feeds.read_save_calls(cluster_like, busy_dir, feeds.SAVE_LOGS)
    plan = get_physical_plan(
        saves.resolve_saves(Forum.read(cluster_like, busy_dir), calls)
    )
    assert plan.count("ShuffledHashJoin") == 2 and "SortMergeJoin" not in plan


def test_dataframe_save_scales_tasks_with_table_size(small_tasks, busy_dir):
    likes_df = Forum.read(small_tasks, busy_dir).likes
    calls_df = likes_df.selectExpr(
        "id AS seq", "id", "user_id + 1 AS user_id", "question_id"
    )
    with work_done(small_tasks) as metrics:
        actual = collect_sorted_rows(saves.save(likes_df, calls_df, LIKES))
    assert actual == [(i, i + 1, i) for i in range(1, 10 * ROWS_PER_TASK)]
    assert 0 < metrics["busiest"] < 4 * ROWS_PER_TASK


@pytest.mark.parametrize("name", ["integrity_audit", "check_foreign_keys"])
def test_integrity_checks_read_large_files_in_small_splits(
    small_tasks, splittable_dir, name
):
    assert (
        0
        < verify_and_measure_job(small_tasks, name, splittable_dir)["most_sent"]
        < 4 * ROWS_PER_TASK
    )


def test_find_violations_does_not_buffer_hot_key_rows(cluster_like, tmp_path):
    hot_key_rows = {
        "question_likes": [*((i, 1, 1) for i in range(100, 3000)), (3000, 1, 77)],
        "replies": [*((i, "", 1, 1, 1) for i in range(100, 3000)), (3000, "", 1, 2, 1)],
    }
    write_data_dir(tmp_path, GARDEN_TABLES)
    violations_df = constraints.find_violations(
        Forum.read(cluster_like, write_data_dir(tmp_path, hot_key_rows))
    )
    plan = get_final_plan(violations_df)
    assert "Sort" not in plan and "BuildLeft" not in plan
    assert collect_sorted_rows(violations_df) == [
        ("foreign_key", "question_likes", "question_id", 3000),
        ("same_question", "replies", "parent_id", 3000),
    ]
