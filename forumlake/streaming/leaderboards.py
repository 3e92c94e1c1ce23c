"""Incrementally maintained top-k leaderboards.

Counts only increase, so the new top k is computed from the previous top k and the counts that the
micro-batch changed. No other question needs to be re-ranked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.plans.ordering import top_k_per_group, top_k_rows
from forumlake.plans.staging import stage
from forumlake.schema import LIKES, QUESTIONS
from forumlake.sources.forum import Forum
from forumlake.sources.store import Change, Merge, Replace, Store
from forumlake.streaming.state import (
    increment_totals,
    summarize_deliveries,
    with_running_counts,
)

MOST_FOLLOWED = "most_followed"
TRENDING = "trending_questions"
WINDOW_LIKERS = "window_likers"

TREND_WINDOW = "24 hours"
TREND_SLIDE = "6 hours"
WINDOWS_PER_LIKE = 4


def update_most_followed(
    store: Store, forum: Forum, counts: DataFrame, length: int = 10
) -> list[Change]:
    """Recompute the leaderboard from the ``num_followers`` of questions that gained followers."""
    candidates = (
        counts.join(forum.ids(QUESTIONS, "question_id"), "question_id")
        .union(store.read_or_empty(MOST_FOLLOWED, like=counts).select(counts.columns))
        .groupBy("question_id")
        .agg(F.max("num_followers").alias("num_followers"))
    )
    top_k = top_k_rows(candidates, [F.desc("num_followers"), "question_id"], length)
    with_titles = top_k.join(
        forum.questions.withColumnRenamed("id", "question_id"), "question_id"
    )
    return [
        Replace(
            MOST_FOLLOWED,
            with_titles.select("place", "question_id", "title", "num_followers"),
        )
    ]


def track_window_likers(edge_saves: DataFrame) -> DataFrame:
    """Track running like counts per sliding window, question and user."""
    new_likes = edge_saves.where(
        (F.col("table_name") == LIKES.name) & F.col("id").isNull()
    )
    windowed_likes = new_likes.dropna(
        subset=["saved_at", "user_id", "question_id"]
    ).select(
        F.window("saved_at", TREND_WINDOW, TREND_SLIDE)["start"].alias("window_start"),
        "question_id",
        "user_id",
    )
    return with_running_counts(windowed_likes)


def update_trending(
    store: Store, forum: Forum, likers: DataFrame, length: int = 5
) -> list[Change]:
    """Count the new likers in a batch of :func:`track_window_likers` and re-rank their windows."""
    key = ["window_start", "question_id"]
    increments = (
        summarize_deliveries(likers).where("is_new").selectExpr(*key, "1 AS num_likers")
    )
    totals = increment_totals(store, WINDOW_LIKERS, increments, key)
    valid_totals = totals.join(forum.ids(QUESTIONS, "question_id"), "question_id")
    counts = stage(valid_totals.select(totals.columns))
    previous_top_k = store.read_or_empty(TRENDING, like=counts).select(counts.columns)
    candidates = (
        counts.unionByName(
            previous_top_k.join(
                counts.select("window_start").distinct(), "window_start"
            )
        )
        .groupBy(key)
        .agg(F.max("num_likers").alias("num_likers"))
    )
    top_k = top_k_per_group(
        candidates, ["window_start"], [F.desc("num_likers"), "question_id"], length
    )
    ranking = top_k.select("window_start", "place", "question_id", "num_likers")
    return [
        Merge(WINDOW_LIKERS, counts, key),
        Merge(TRENDING, ranking, ["window_start", "place"]),
    ]
