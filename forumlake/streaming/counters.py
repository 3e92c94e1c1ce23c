"""Running counts. Each micro-batch upserts only the rows whose counts changed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import switch_on_table, has_required_values
from forumlake.operators.metrics import count_per_question
from forumlake.schema import EDGE_TABLES, QUESTIONS, USERS
from forumlake.sources.forum import Forum
from forumlake.sources.store import Change, Merge, Store
from forumlake.streaming.state import (
    increment_totals,
    summarize_deliveries,
    with_running_counts,
)

LIKE_COUNTS = "num_likes"
KARMA = "average_karma"
SAVE_HEALTH = "save_health"


def build_initial_like_counts(forum: Forum) -> DataFrame:
    """Return a like count of zero for every question."""
    return forum.ids(QUESTIONS, "question_id").selectExpr("*", "0L AS num_likes")


def update_like_counts(store: Store, forum: Forum, likes: DataFrame) -> list[Change]:
    """Add a batch of likes to the per-question counts, ignoring unknown users and questions."""
    increments = count_per_question(likes, forum, "num_likes")
    totals = increment_totals(store, LIKE_COUNTS, increments, ["question_id"])
    valid_totals = totals.join(forum.ids(QUESTIONS, "question_id"), "question_id")
    return [Merge(LIKE_COUNTS, valid_totals, ["question_id"])]


def build_initial_karma(forum: Forum) -> DataFrame:
    """Return the initial karma table, with zero counts for every user."""
    users = forum.ids(USERS, "user_id")
    return _with_average_karma(
        users.selectExpr("*", "0L AS num_likes", "0L AS num_questions")
    )


def track_like_counts(likes: DataFrame) -> DataFrame:
    """Track running counts per (user, question) to detect a user's first like of a question."""
    return with_running_counts(likes.select("user_id", "question_id"))


def update_karma(store: Store, forum: Forum, batch: DataFrame) -> list[Change]:
    """Update the karma of existing users from a batch of :func:`track_like_counts`."""
    increments = summarize_deliveries(batch).selectExpr(
        "user_id", "deliveries AS num_likes", "int(is_new) AS num_questions"
    )
    totals = increment_totals(store, KARMA, increments, ["user_id"])
    valid_totals = totals.join(forum.ids(USERS, "user_id"), "user_id")
    return [Merge(KARMA, _with_average_karma(valid_totals), ["user_id"])]


def track_hourly_call_counts(edge_saves: DataFrame) -> DataFrame:
    """Label each timestamped call with its UTC hour, table and kind, and track its delivery count."""
    is_valid = switch_on_table(
        {table: has_required_values(table) for table in EDGE_TABLES}
    ).eqNullSafe(True)
    kind = (
        F.when(~is_valid, "rejected")
        .when(F.isnull("id"), "inserts")
        .otherwise("updates")
    )
    hour_start = F.window("saved_at", "1 hour")["start"].alias("hour_start")
    timed_calls = edge_saves.dropna(subset="saved_at")
    return with_running_counts(
        timed_calls.select("seq", hour_start, "table_name", kind.alias("kind"))
    )


def update_health(store: Store, batch: DataFrame) -> list[Change]:
    """Add a batch of :func:`track_hourly_call_counts` to the hourly counts."""
    kinds = ("inserts", "updates", "rejected")
    increments = summarize_deliveries(batch).selectExpr(
        *("hour_start", "table_name", "int(is_new) AS num_calls"),
        *(f"int(is_new AND kind = '{kind}') AS num_{kind}" for kind in kinds),
        "deliveries - int(is_new) AS num_repeats",
    )
    key = ["hour_start", "table_name"]
    return [
        Merge(SAVE_HEALTH, increment_totals(store, SAVE_HEALTH, increments, key), key)
    ]


def _with_average_karma(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "average_karma", F.try_divide("num_likes", "num_questions")
    )
