"""Reporting jobs: counts, rankings and summary tables for the forum's pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.jobs.output import commit_and_read, writing_to
from forumlake.operators import metrics, rankings, retention, summaries
from forumlake.sources import feeds
from forumlake.sources.forum import Forum


def num_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the likes from existing users for each question."""
    return metrics.num_likes(Forum.read(spark, data_dir))


def average_karma(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average number of likes given per question they liked."""
    return metrics.average_karma(Forum.read(spark, data_dir))


def karma_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's average number of likes received per question they asked."""
    return metrics.karma_received(Forum.read(spark, data_dir))


def most_followed_questions(
    spark: SparkSession, data_dir: str, n: int = 10
) -> DataFrame:
    """List the top ``n`` questions by follow count."""
    return rankings.most_followed_questions(Forum.read(spark, data_dir), n)


def most_liked_questions(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """List the top ``n`` questions by like count."""
    return rankings.most_liked_questions(Forum.read(spark, data_dir), n)


def full_question_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all liked or followed questions by like count and by follow count."""
    return rankings.full_question_ranking(Forum.read(spark, data_dir))


def top_questions_per_author(
    spark: SparkSession, data_dir: str, n: int = 3
) -> DataFrame:
    """List each author's ``n`` most liked questions, to show on their profile."""
    return rankings.top_questions_per_author(Forum.read(spark, data_dir), n)


def unanswered_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List unanswered questions with their follower counts."""
    return summaries.unanswered_questions(Forum.read(spark, data_dir))


def question_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``question_summary``: the author and counts shown on each question's page."""
    summary_df = summaries.question_summary(Forum.read(spark, data_dir))
    with writing_to(spark, out_dir) as store:
        return commit_and_read(store, "question_summary", summary_df)


def user_summary(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write ``user_summary``: the counts and karma shown on each user's profile."""
    summary_df = summaries.user_summary(Forum.read(spark, data_dir))
    with writing_to(spark, out_dir) as store:
        return commit_and_read(store, "user_summary", summary_df)


def follower_feed(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n: int = 10
) -> DataFrame:
    """Write ``follower_feed``: the latest replies by others to the questions each user follows."""
    feed_df = summaries.follower_feed(Forum.read(spark, data_dir), n)
    with writing_to(spark, out_dir) as store:
        return commit_and_read(store, "follower_feed", feed_df)


def user_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cohort retention by the day of each user's first question, reply, follow or like."""
    save_logs = [feeds.QUESTION_SAVES, feeds.REPLY_SAVES, feeds.EDGE_SAVES]
    calls_df = feeds.read_save_calls(spark, data_dir, save_logs)
    return retention.cohort_retention(retention.active_days(calls_df))
