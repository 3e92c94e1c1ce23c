"""Like counts and karma metrics. Duplicate likes are included in the counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.lookups import (
    Ids,
    resolve_keys,
    filter_by_optional_ids,
    filter_existing_references,
)
from forumlake.plans.joins import skew_join
from forumlake.schema import QUESTIONS, USERS
from forumlake.sources.forum import Forum


def count_by(df: DataFrame, key: str, count_column: str) -> DataFrame:
    """Return the row count per ``key`` as ``count_column``."""
    return df.groupBy(key).agg(F.count("*").alias(count_column))


def collapse_repeats(edges: DataFrame) -> DataFrame:
    """Deduplicate follows or likes by user and question, with min ``id`` and ``num_rows``."""
    return edges.groupBy("user_id", "question_id").agg(
        F.min("id").alias("id"), F.count("*").alias("num_rows")
    )


def count_per_question(edges: DataFrame, forum: Forum, count_column: str) -> DataFrame:
    """Count each question's follows or likes from existing users as ``count_column``.

    Duplicates are pre-aggregated because a join cannot spread the identical rows of a hot
    user-question pair across tasks.
    """
    pairs = filter_existing_references(collapse_repeats(edges), "user_id", forum, USERS)
    return pairs.groupBy("question_id").agg(F.sum("num_rows").alias(count_column))


def liked_pairs(forum: Forum) -> DataFrame:
    """Return likes whose user and question exist, deduplicated by :func:`collapse_repeats`."""
    pairs = filter_existing_references(
        forum.likes, "user_id", forum, USERS, reduce=collapse_repeats
    )
    return filter_existing_references(pairs, "question_id", forum, QUESTIONS)


def question_authors(forum: Forum) -> DataFrame:
    """Return ``question_id`` and ``author_id`` of every question."""
    return forum.questions.select(F.col("id").alias("question_id"), "author_id")


def num_likes(forum: Forum, question_ids: Ids | None = None) -> DataFrame:
    """Count each question's likes from existing users, defaulting to 0."""
    question_ids = resolve_keys(forum.likes.sparkSession, question_ids)
    likes = filter_by_optional_ids(forum.likes, "question_id", question_ids)
    counts = count_per_question(likes, forum, "num_likes")
    questions = filter_by_optional_ids(
        forum.ids(QUESTIONS, "question_id"), "question_id", question_ids
    )
    return questions.join(counts, "question_id", "left").fillna(0, ["num_likes"])


def average_karma(forum: Forum, user_ids: Ids | None = None) -> DataFrame:
    """Compute each user's average likes *given* per liked question, or null if they gave none.

    Likes of missing questions are included. For likes received, see :func:`karma_received`.
    """
    user_ids = resolve_keys(forum.likes.sparkSession, user_ids)
    karma = (
        filter_by_optional_ids(forum.likes, "user_id", user_ids)
        .groupBy("user_id")
        .agg((F.count("*") / F.count_distinct("question_id")).alias("average_karma"))
    )
    users = filter_by_optional_ids(forum.ids(USERS, "user_id"), "user_id", user_ids)
    return users.join(karma, "user_id", "left")


def karma_received(forum: Forum) -> DataFrame:
    """Count the likes each user's questions received from existing users, including self-likes.

    ``likes_per_question`` is null for users with no questions.
    """
    authors = question_authors(forum)
    likes = filter_existing_references(forum.likes, "user_id", forum, USERS)
    likes_received = (
        skew_join(likes, authors, "question_id", row_id="id")
        .groupBy("author_id")
        .agg(
            F.count("*").alias("likes_received"),
            F.count_if(F.col("user_id") == F.col("author_id")).alias("self_likes"),
        )
    )
    return (
        forum.ids(USERS, "author_id")
        .join(count_by(authors, "author_id", "num_questions"), "author_id", "left")
        .join(likes_received, "author_id", "left")
        .fillna(0, ["num_questions", "likes_received", "self_likes"])
        .withColumn(
            "likes_per_question", F.try_divide("likes_received", "num_questions")
        )
        .withColumnRenamed("author_id", "user_id")
    )
