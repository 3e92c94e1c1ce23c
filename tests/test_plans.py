"""Tests for physical plan properties that query results alone cannot verify."""

from __future__ import annotations

import re
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from forumlake import FOLLOWS, LIKES, QUESTIONS, REPLIES, USERS, Forum, Store
from forumlake.operators import (
    estimates,
    lookups,
    metrics,
    rankings,
    relations,
    summaries,
)
from forumlake.plans import keys
from forumlake.plans.joins import skew_join
from forumlake.plans.near_copies import NearDuplicateSearch
from forumlake.schema import EDGE_TABLES
from forumlake.sources import feeds
from forumlake.streaming import counters
from tests.support import collect_sorted_rows, work_done


@pytest.fixture
def forum(cluster_like, sample_dir):
    cluster_like.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return Forum.read(cluster_like, sample_dir)


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df) -> str:
    """Execute a DataFrame and return its final adaptive query execution (AQE) plan."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


def get_pushed_filters(df) -> str:
    return " ".join(
        re.findall(r"PushedFilters: (\[.*?\]), ReadSchema", get_physical_plan(df))
    )


def test_lookups_push_filters_down_to_scan(forum):
    string_lookup_df = lookups.find_by_column(forum, REPLIES, "parent_id", " 070")
    assert "EqualTo(parent_id,70)" in get_pushed_filters(string_lookup_df)
    assert "In(id, [7,8])" in get_pushed_filters(
        lookups.find_by_id(forum, QUESTIONS, [7, 8])
    )
    assert "EqualTo(question_id,7)" in get_pushed_filters(
        relations.likers_of_question(forum, 7)
    )


def test_relation_id_filter_is_pushed_to_both_join_sides(forum):
    filters = get_pushed_filters(relations.user_authored_replies(forum, 7))
    assert "EqualTo(id,7)" in filters and "EqualTo(user_id,7)" in filters


def test_save_log_filters_are_pushed_down_to_scan(spark, sample_dir):
    inserts_df = feeds.read_feed(spark, sample_dir, feeds.EDGE_SAVES).where(
        "id IS NULL"
    )
    assert "IsNull(id)" in get_pushed_filters(inserts_df)


def test_num_likes_prunes_text_columns(forum):
    schemas = set(
        re.findall(
            r"ReadSchema: struct<(.*?)>", get_final_plan(metrics.num_likes(forum))
        )
    )
    assert schemas == {"id:bigint", "user_id:bigint,question_id:bigint"}


def test_top_n_uses_partial_aggregation_and_avoids_global_sort(forum):
    plan = get_final_plan(rankings.most_liked_questions(forum))
    assert "partial_count" in plan and "TakeOrderedAndProject" in plan
    assert "rangepartitioning" not in plan


def test_follower_feed_limits_groups_before_shuffle_without_forcing_broadcast(forum):
    plan = get_final_plan(summaries.follower_feed(forum))
    assert len(re.findall(r"WindowGroupLimit .* Partial", plan)) == 3
    assert "Broadcast" not in plan


@pytest.fixture
def numbers(cluster_like):
    """Return an id range in a session where AQE splits skewed partitions of a few kilobytes."""
    cluster_like.conf.set("spark.sql.shuffle.partitions", "16")
    cluster_like.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    cluster_like.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    return cluster_like.range(30_000, numPartitions=4)


def test_heavily_duplicated_edge_triggers_skew_joins(numbers):
    key_exprs = [
        f"if(id % 3 = 0, 7, id) AS {column}" for column in ("user_id", "question_id")
    ]
    users_df = numbers.selectExpr("id", "'' AS fname", "'' AS lname")
    forum = Forum.of(
        {USERS: users_df, LIKES: numbers.selectExpr("xxhash64(id) AS id", *key_exprs)}
    )
    plan = get_final_plan(relations.likers_of_question(forum, numbers))
    assert plan.count("skew=true") == 2


def test_bitmap_filtered_edges_shuffle_once_with_skew_join(numbers):
    numbers.sparkSession.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1k")
    key_exprs = [
        f"if(id % 3 = 0, 7, id) AS {column}" for column in ("user_id", "question_id")
    ]
    users_df = numbers.selectExpr("id", "'' AS fname", "'' AS lname")
    forum = Forum.of(
        {USERS: users_df, LIKES: numbers.selectExpr("xxhash64(id) AS id", *key_exprs)}
    )
    likers_df = relations.likers_of_question(forum, numbers)
    plan = get_final_plan(likers_df)
    assert plan.count("SortMergeJoin") == plan.count("skew=true") == 1
    assert likers_df.count() == 30_000


@pytest.mark.parametrize(
    "link", [relations.user_authored_replies, relations.reply_author]
)
def test_hot_user_triggers_skew_join_in_relations_with_many_ids(numbers, link):
    users_df = numbers.selectExpr("id", "'' AS fname", "'' AS lname")
    replies_df = numbers.selectExpr(
        "id", "md5(string(id))", "id", "id", "if(id % 3 = 0, 7, id)"
    )
    forum = Forum.of({USERS: users_df, REPLIES: replies_df.toDF(*REPLIES.columns)})
    assert "skew=true" in get_final_plan(link(forum, numbers))


def get_max_join_input_rows(plan) -> int:
    """Return the maximum number of rows shuffled into one side of any join in an executed plan."""

    def visit(node, is_join_input: bool) -> int:
        name = node.nodeName()
        if name == "AdaptiveSparkPlan":
            return visit(node.executedPlan(), is_join_input)
        if name.endswith("QueryStage"):
            return visit(node.plan(), is_join_input)
        if name == "ReusedExchange":
            return visit(node.child(), is_join_input)
        num_rows = 0
        if name.endswith("Exchange") and is_join_input:
            num_rows = node.metrics().apply("shuffleRecordsWritten").value()
        is_join_input = (
            "Join" in name or is_join_input and not name.endswith("Exchange")
        )
        children = (node.children().apply(i) for i in range(node.children().size()))
        return max([num_rows, *(visit(child, is_join_input) for child in children)])

    return visit(plan, False)


@pytest.mark.parametrize(
    "report",
    [
        metrics.num_likes,
        summaries.question_summary,
        summaries.user_summary,
        summaries.unanswered_questions,
        estimates.author_reach,
        counters.update_like_counts,
    ],
)
def test_heavily_duplicated_edge_is_aggregated_before_joins(numbers, tmp_path, report):
    key_exprs = [
        "if(id % 3 = 0, 7, id % 500) AS user_id",
        "if(id % 3 = 0, 7, id % 499) AS question_id",
    ]
    edges_df = numbers.selectExpr("id", *key_exprs)
    small_ids_df = numbers.where("id < 500")
    text_exprs = [f"'' AS {name}" for name in ("fname", "lname", "title", "body")]
    entities_df = small_ids_df.selectExpr(
        "id", "id AS author_id", "id AS parent_id", *key_exprs, *text_exprs
    )
    forum = Forum(
        lambda table: (edges_df if table in (LIKES, FOLLOWS) else entities_df).select(
            table.columns
        )
    )
    if report is counters.update_like_counts:
        result_df = report(Store(numbers.sparkSession, str(tmp_path)), forum, edges_df)[
            0
        ].rows
    else:
        result_df = report(forum)
    result_df.collect()
    # Each edge table has 20,001 distinct pairs. author_reach unions both tables and the replies.
    distinct_pairs = 2 * 20_001 + 500 if report is estimates.author_reach else 20_001
    assert (
        0
        < get_max_join_input_rows(result_df._jdf.queryExecution().executedPlan())
        <= distinct_pairs
    )


@pytest.mark.parametrize(
    "answer", [lookups.answer_id_requests, lookups.answer_column_requests]
)
def test_few_distinct_requests_avoid_full_table_shuffle(
    cluster_like, forum, monkeypatch, answer
):
    requests_df = cluster_like.range(200_000, numPartitions=2).selectExpr(
        "if(id % 3 = 0, 'replies', 'question_likes') AS table_name",
        "'id' AS column_name",
        "string(id % 50) AS arg",
    )
    with work_done(cluster_like) as io_stats:
        rows = collect_sorted_rows(answer(forum, requests_df))
    assert rows and io_stats["shuffled"] <= 2 * 100

    monkeypatch.setattr(lookups, "MAX_BROADCAST_REQUEST_BYTES", 1000)
    with work_done(cluster_like) as io_stats:
        shuffled_df = answer(forum, requests_df)
        broadcast_joins = re.findall(r"Broadcast\w+Join.*", get_final_plan(shuffled_df))
    assert (
        all("_filter_block" in join for join in broadcast_joins)
        and collect_sorted_rows(shuffled_df) == rows
    )
    assert io_stats["shuffled"] <= 5 * 100 + len(rows)


# Maps each finder to the table and key columns it looks up.
FINDERS = {
    lookups.answer_name_requests: (USERS, "fname", "lname"),
    lookups.find_questions_by_author: (QUESTIONS, "author_id"),
    lookups.find_replies_by_question: (REPLIES, "question_id"),
    lookups.find_replies_by_user: (REPLIES, "user_id"),
    relations.followers_of_question: (FOLLOWS, "question_id"),
    relations.questions_followed_by_user: (FOLLOWS, "user_id"),
    relations.likers_of_question: (LIKES, "question_id"),
    relations.questions_liked_by_user: (LIKES, "user_id"),
}


def create_repeated_lookup_calls(forum, table, *columns):
    """Return 200,000 lookup requests that cycle through 40 existing keys."""
    sampled_keys = (
        forum[table].select(*columns).distinct().orderBy(F.xxhash64(*columns)).head(40)
    )
    requests_df = forum[table].sparkSession.range(200_000, numPartitions=2)
    key_index = (F.col("id") % len(sampled_keys)).cast("int")
    return requests_df.select(
        *(
            F.lit([key[column] for key in sampled_keys])[key_index].alias(column)
            for column in columns
        )
    )


@pytest.mark.parametrize("find", FINDERS)
def test_finders_avoid_table_shuffle_for_few_distinct_keys(cluster_like, forum, find):
    requests_df, (table, *_) = (
        create_repeated_lookup_calls(forum, *FINDERS[find]),
        FINDERS[find],
    )
    # Allow broadcasts based on runtime statistics only, so no full table is broadcast.
    cluster_like.conf.set("spark.sql.adaptive.autoBroadcastJoinThreshold", "1m")
    cluster_like.conf.set("spark.sql.sources.fileCompressionFactor", "1e6")
    with work_done(cluster_like) as io_stats:
        rows = collect_sorted_rows(find(forum, requests_df), "id")
    num_target_ids = len(set(rows)) if table in EDGE_TABLES else 0
    assert rows and io_stats["shuffled"] <= 3 * 40 + 2 * num_target_ids


@pytest.mark.parametrize("find", FINDERS)
def test_finders_shuffle_only_matching_rows_without_request_broadcast(
    cluster_like, forum, monkeypatch, find
):
    requests_df, (table, *_) = (
        create_repeated_lookup_calls(forum, *FINDERS[find]),
        FINDERS[find],
    )
    expected = collect_sorted_rows(find(forum, requests_df))
    monkeypatch.setattr(keys, "MAX_LISTED_KEYS", 0)
    monkeypatch.setattr(lookups, "MAX_BROADCAST_REQUEST_BYTES", 0)
    with work_done(cluster_like) as io_stats:
        assert collect_sorted_rows(find(forum, requests_df)) == expected
    # An edge is shuffled to join the requests and again to join its target.
    # The target's id and then the target row are also shuffled.
    shuffles_per_row = 4.5 if table in EDGE_TABLES else 1
    assert (
        io_stats["shuffled"]
        <= 7 * 40 + shuffles_per_row * len(expected) + 0.02 * forum[table].count()
    )


def test_in_list_filter_skips_files_between_ids(cluster_like, tmp_path):
    columns = ["id", "string(id) AS title", "'' AS body", "id AS author_id"]
    cluster_like.range(0, 200_000, 1, 20).selectExpr(*columns).write.parquet(
        f"{tmp_path}/sorted"
    )
    likes_df = cluster_like.range(12).selectExpr(
        "id", "1L AS user_id", "id % 2 * 199000 + id"
    )
    questions_df = cluster_like.read.parquet(f"{tmp_path}/sorted")
    forum = Forum.of({QUESTIONS: questions_df, LIKES: likes_df.toDF(*LIKES.columns)})
    with work_done(cluster_like) as io_stats:
        assert (
            len(collect_sorted_rows(relations.questions_liked_by_user(forum, 1))) == 12
        )
    assert io_stats["read"] <= 2 * 10_000 + 100


def test_near_duplicate_shuffle_scales_linearly_with_group_size(cluster_like):
    def count_shuffled_rows(num_accounts: int) -> int:
        likes_df = cluster_like.range(num_accounts).selectExpr(
            "id AS item", "explode(array_append(sequence(-20L, -1L), id)) AS member"
        )
        with work_done(cluster_like) as io_stats:
            groups_df = NearDuplicateSearch(likes_df, Fraction(4, 5), 10).groups()
            assert collect_sorted_rows(groups_df, "lowest") == [(0,)] * num_accounts
        return io_stats["shuffled"]

    assert count_shuffled_rows(2000) < 2.2 * count_shuffled_rows(1000)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_splits_hot_key_between_aggregations(numbers, how):
    skewed_df = numbers.selectExpr(
        "if(id % 3 = 0, 7, id) AS key", "xxhash64(id) AS payload"
    )
    lookup_df = numbers.selectExpr("id % 500 AS key").groupBy("key").count()

    def get_join_plan(join_func):
        return get_final_plan(
            join_func(skewed_df, lookup_df, "key", how).groupBy("key").max()
        )

    assert "skew=true" in get_join_plan(skew_join)
    assert "skew=true" not in get_join_plan(type(skewed_df).join)
