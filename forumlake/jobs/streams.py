"""Streaming jobs that read new files from an input directory and maintain an output table.

By default a job processes the available data and returns its table. Rerun it with the same
``out_dir`` to process only new data, or set a trigger interval in ``pace`` to keep it running. Each
stream needs its own output directory.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from forumlake.jobs.output import commit_and_read, writing_to
from forumlake.operators.metrics import count_by
from forumlake.schema import FOLLOWS, LIKES, REPLIES
from forumlake.sources.feeds import EDGE_SAVES, REPLY_SAVES, read_stream
from forumlake.sources.forum import Forum
from forumlake.streaming import counters, leaderboards, notifications, replies, sessions
from forumlake.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream


def stream_num_likes(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each question's count of likes from existing users in ``num_likes``."""
    forum = Forum.read(spark, data_dir)
    likes = read_stream(spark, data_dir, LIKES, pace.files_per_batch)
    with writing_to(spark, out_dir) as store:
        if counters.LIKE_COUNTS not in store:
            commit_and_read(
                store, counters.LIKE_COUNTS, counters.build_initial_like_counts(forum)
            )
        process_batch = partial(counters.update_like_counts, store, forum)
        run_stream(likes, likes.rows, store, process_batch, pace)
    return store.read(counters.LIKE_COUNTS)


def stream_average_karma(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Maintain each user's ratio of likes given to questions liked in ``average_karma``."""
    forum = Forum.read(spark, data_dir)
    likes = read_stream(spark, data_dir, LIKES, pace.files_per_batch)
    like_counts = counters.track_like_counts(likes.rows)
    with writing_to(spark, out_dir) as store:
        if counters.KARMA not in store:
            commit_and_read(store, counters.KARMA, counters.build_initial_karma(forum))
        process_batch = partial(counters.update_karma, store, forum)
        run_stream(likes, like_counts, store, process_batch, pace, tallies_per_row=1)
    return store.read(counters.KARMA)


def stream_most_followed(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write the ten most followed questions to ``most_followed`` after each micro-batch."""
    forum = Forum.read(spark, data_dir)
    follows = read_stream(spark, data_dir, FOLLOWS, pace.files_per_batch)
    follower_counts = count_by(follows.rows, "question_id", "num_followers")
    with writing_to(spark, out_dir) as store:
        process_batch = partial(leaderboards.update_most_followed, store, forum)
        run_stream(follows, follower_counts, store, process_batch, pace)
    return store.read(leaderboards.MOST_FOLLOWED)


def stream_trending_questions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write the top five questions by liker count per one-day window to ``trending_questions``."""
    forum = Forum.read(spark, data_dir)
    calls = read_stream(spark, data_dir, EDGE_SAVES, pace.files_per_batch)
    likers = leaderboards.track_window_likers(calls.rows)
    with writing_to(spark, out_dir) as store:
        process_batch = partial(leaderboards.update_trending, store, forum)
        run_stream(
            calls, likers, store, process_batch, pace, leaderboards.WINDOWS_PER_LIKE
        )
    return store.read(leaderboards.TRENDING)


def stream_save_health(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Count hourly inserts, updates, rejects and duplicates of edge saves in ``save_health``."""
    calls = read_stream(spark, data_dir, EDGE_SAVES, pace.files_per_batch)
    hourly_counts = counters.track_hourly_call_counts(calls.rows)
    with writing_to(spark, out_dir) as store:
        process_batch = partial(counters.update_health, store)
        run_stream(calls, hourly_counts, store, process_batch, pace, tallies_per_row=1)
    return store.read(counters.SAVE_HEALTH)


def stream_user_sessions(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Sessionize each user's follow and like calls into ``user_sessions``."""
    calls = read_stream(spark, data_dir, EDGE_SAVES, pace.files_per_batch)
    timestamped_calls = sessions.select_timed_calls(calls.rows)
    with writing_to(spark, out_dir) as store:
        run_stream(
            calls,
            timestamped_calls,
            store,
            partial(sessions.update_sessions, store),
            pace,
        )
    return store.read(sessions.SESSIONS)


def stream_reply_notifications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Write ``notifications`` for authors whose questions or replies receive a reply."""
    forum = Forum.read(spark, data_dir)
    reply_stream = read_stream(spark, data_dir, REPLIES, pace.files_per_batch)
    enriched_replies = notifications.with_parent_state(reply_stream.rows)
    with writing_to(spark, out_dir) as store:
        run_stream(
            reply_stream,
            enriched_replies,
            store,
            partial(notifications.notify, store, forum),
            pace,
        )
    return store.read(notifications.NOTIFICATIONS)


def stream_save_replies(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Merge ``reply_saves`` into a copy of ``replies``; rejects go to ``rejected_reply_saves``."""
    calls = read_stream(spark, data_dir, REPLY_SAVES, pace.files_per_batch)
    enriched_calls = replies.with_subject_state(calls.rows)
    with writing_to(spark, out_dir) as store:
        if REPLIES.name not in store:
            store.commit(
                *replies.build_initial_tables(Forum.read(spark, data_dir).replies)
            )
        run_stream(
            calls,
            enriched_calls,
            store,
            partial(replies.merge_reply_saves, store),
            pace,
        )
    return store.read(REPLIES.name)
