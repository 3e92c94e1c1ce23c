"""Sessionization: group each user's calls into sessions separated by an inactivity gap."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.plans.combining import DELETED_COLUMN
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import stage
from forumlake.schema import LIKES
from forumlake.sources.store import Append, Change, Merge, Store
from forumlake.streaming.state import build_range_overlap_filter

SESSIONS = "user_sessions"
# History tables. Both are append-only, so each of their files covers a time range.
SESSION_CALLS = "session_calls"
SESSION_SPANS = "session_spans"

# A longer gap than this starts a new session.
MAX_GAP = timedelta(minutes=30)

_GAP_MICROS = MAX_GAP // timedelta(microseconds=1)
_SESSION_KEY = ["user_id", "started_at"]


def select_timed_calls(edge_saves: DataFrame) -> DataFrame:
    """Filter to calls with a user and a timestamp, and select the columns used for sessionization."""
    is_like = (F.col("table_name") == LIKES.name).alias("is_like")
    timed_calls = edge_saves.dropna(subset=["user_id", "saved_at"])
    return timed_calls.select("seq", "user_id", "saved_at", "question_id", is_like)


def sessionize(calls: DataFrame) -> DataFrame:
    """Deduplicate the output of :func:`select_timed_calls` and group it into sessions.

    Calls are bucketed into time slots of length ``MAX_GAP``, so a user's slot never spans two
    sessions. The window functions then run over at most 48 slots per user per day, regardless of
    call volume.
    """
    slot = F.window("saved_at", f"{MAX_GAP.total_seconds():.0f} seconds")["start"]
    bucketed_calls = calls.distinct().select("*", slot.alias("slot"))
    slot_bounds = bucketed_calls.groupBy("user_id", "slot").agg(
        F.min("saved_at").alias("first_at"), F.max("saved_at").alias("last_at")
    )
    user_window = Window.partitionBy("user_id").orderBy("slot")
    gap = F.unix_micros("first_at") - F.unix_micros(F.lag("last_at").over(user_window))
    is_new_session = gap.isNull() | (gap > _GAP_MICROS)
    session_starts = slot_bounds.withColumn(
        "opened_at", F.when(is_new_session, F.col("first_at"))
    ).select(
        "user_id", "slot", F.max("opened_at").over(user_window).alias("started_at")
    )
    return (
        skew_join(bucketed_calls, session_starts, ["user_id", "slot"])
        .groupBy(_SESSION_KEY)
        .agg(
            F.max("saved_at").alias("ended_at"),
            F.count("*").alias("num_calls"),
            F.count_if("is_like").alias("num_like_calls"),
            F.count_distinct("question_id").alias("num_questions"),
        )
    )


def update_sessions(store: Store, calls: DataFrame) -> list[Change]:
    """Merge a batch of :func:`select_timed_calls` into the stored sessions.

    Only the sessions affected by a new call are recomputed, and only their time ranges are read
    from the history. A late call may move a session's start or merge two sessions; the rows of
    superseded sessions are deleted.
    """
    if SESSIONS in store:
        affected_spans = stage(_find_affected_spans(store, calls))
        history = store.read(SESSION_CALLS).where(
            build_range_overlap_filter(affected_spans.drop("user_id"), "at", "at")
        )
        previous_calls = skew_join(history, affected_spans, "user_id").where(
            "at BETWEEN start AND end"
        )
        sessions = stage(sessionize(calls.union(previous_calls.select(calls.columns))))
        previous_keys = affected_spans.select(
            "user_id", F.timestamp_micros("start").alias("started_at")
        )
        changes = sessions.join(previous_keys, _SESSION_KEY, "full").withColumn(
            DELETED_COLUMN, F.isnull("ended_at")
        )
    else:
        changes = sessions = stage(sessionize(calls))
    calls_with_micros = calls.withColumn("at", F.unix_micros("saved_at"))
    spans = sessions.select(
        "user_id", F.unix_micros("started_at"), F.unix_micros("ended_at")
    )
    return [
        Append(SESSION_CALLS, calls_with_micros.sortWithinPartitions("at")),
        Append(
            SESSION_SPANS,
            spans.toDF("user_id", "start", "end").sortWithinPartitions("start"),
        ),
        Merge(SESSIONS, changes, _SESSION_KEY),
    ]


def _find_affected_spans(store: Store, calls: DataFrame) -> DataFrame:
    """Find the ``start`` and ``end`` of the sessions within ``MAX_GAP`` of a new call.

    Outdated spans of a session may also match. They are harmless, as its current span contains them.
    """
    saved_at_micros = F.unix_micros("saved_at")
    search_ranges = calls.groupBy(
        "user_id", F.floor(saved_at_micros / _GAP_MICROS).alias("slot")
    ).agg(
        (F.min(saved_at_micros) - _GAP_MICROS).alias("low"),
        (F.max(saved_at_micros) + _GAP_MICROS).alias("high"),
    )
    search_ranges = stage(search_ranges)
    spans = store.read(SESSION_SPANS).where(
        build_range_overlap_filter(search_ranges.select("low", "high"), "start", "end")
    )
    overlapping_spans = skew_join(spans, search_ranges, "user_id").where(
        "end >= low AND start <= high"
    )
    return overlapping_spans.groupBy("user_id", "start").agg(F.max("end").alias("end"))
