"""User retention, with cohorts defined by the first day of activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.values import switch_on_table, has_required_values
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES

# Tables whose inserts count as user activity, mapped to their user id column.
_ACTOR_COLUMNS = {
    QUESTIONS: "author_id",
    REPLIES: "user_id",
    FOLLOWS: "user_id",
    LIKES: "user_id",
}

_SECONDS_PER_DAY = 86_400


def active_days(calls: DataFrame) -> DataFrame:
    """Return distinct ``user_id`` and UTC ``day`` pairs from valid, timestamped insert calls."""
    is_valid_insert = F.isnull("id") & switch_on_table(
        {table: has_required_values(table) for table in _ACTOR_COLUMNS}
    )
    user_id = switch_on_table(
        {table: F.col(column) for table, column in _ACTOR_COLUMNS.items()}
    )
    day = F.date_from_unix_date(F.floor(F.unix_seconds("saved_at") / _SECONDS_PER_DAY))
    return (
        calls.where(is_valid_insert)
        .select(user_id, day)
        .toDF("user_id", "day")
        .dropna()
        .distinct()
    )


def cohort_retention(activity_df: DataFrame) -> DataFrame:
    """Compute daily active users and retention per cohort from :func:`active_days` output.

    Each window partition has at most one row per day, regardless of user activity or cohort size.
    """
    cohort_day = F.min("day").over(Window.partitionBy("user_id"))
    counts = (
        activity_df.withColumn("cohort_day", cohort_day)
        .groupBy("cohort_day", F.datediff("day", "cohort_day").alias("days_since"))
        .agg(F.count("*").alias("num_active"))
    )
    # Every user in a cohort is active on its first day, so the maximum is the cohort size.
    cohort_size = (
        F.max("num_active").over(Window.partitionBy("cohort_day")).alias("cohort_size")
    )
    cohorts_df = counts.select("cohort_day", "days_since", cohort_size, "num_active")
    return cohorts_df.withColumn(
        "retention", F.col("num_active") / F.col("cohort_size")
    )
