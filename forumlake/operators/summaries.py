"""Summary tables for the forum's pages. Activity is aggregated to one row per id before joining."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.lookups import filter_existing_references
from forumlake.operators.metrics import collapse_repeats, count_by, count_per_question
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import top_k_per_group
from forumlake.plans.reducing import reduce_and_join
from forumlake.schema import QUESTIONS, USERS
from forumlake.sources.forum import Forum


def question_summary(forum: Forum) -> DataFrame:
    """Return each question with its author's name and its like, follower and reply counts.

    Likes and follows are counted only if their user exists; replies are always counted.
    """
    authors = forum.users.toDF("author_id", "author_fname", "author_lname")
    questions = forum.questions.select(
        F.col("id").alias("question_id"), "title", "author_id"
    )
    like_stats = (
        filter_existing_references(
            collapse_repeats(forum.likes), "user_id", forum, USERS
        )
        .groupBy("question_id")
        .agg(F.sum("num_rows").alias("num_likes"), F.count("*").alias("num_likers"))
    )
    reply_stats = forum.replies.groupBy("question_id").agg(
        F.count("*").alias("num_replies"),
        F.count_if(F.col("parent_id").isNull()).alias("num_root_replies"),
        F.max("id").alias("last_reply_id"),
    )
    return (
        skew_join(questions, authors, "author_id", "left")
        .join(like_stats, "question_id", "left")
        .join(
            count_per_question(forum.follows, forum, "num_followers"),
            "question_id",
            "left",
        )
        .join(reply_stats, "question_id", "left")
        .fillna(
            0,
            [
                "num_likes",
                "num_likers",
                "num_followers",
                "num_replies",
                "num_root_replies",
            ],
        )
    )


def user_summary(forum: Forum) -> DataFrame:
    """Return each user with their question, reply, follow and like counts and average karma.

    Follows and likes are counted only if their question exists; replies and karma skip that check.
    """
    existing_questions = forum.ids(QUESTIONS, "question_id").withColumn(
        "is_known", F.lit(True)
    )
    like_stats = (
        reduce_and_join(
            forum.likes, collapse_repeats, existing_questions, "question_id", "left"
        )
        .groupBy("user_id")
        .agg(
            F.sum(F.when(F.col("is_known"), F.col("num_rows"))).alias("num_liked"),
            F.avg("num_rows").alias("average_karma"),
        )
    )
    authors = forum.questions.select(F.col("author_id").alias("user_id"))
    follow_counts = (
        filter_existing_references(
            forum.follows, "question_id", forum, QUESTIONS, reduce=collapse_repeats
        )
        .groupBy("user_id")
        .agg(F.sum("num_rows").alias("num_followed"))
    )
    return (
        forum.users.withColumnRenamed("id", "user_id")
        .join(count_by(authors, "user_id", "num_questions"), "user_id", "left")
        .join(count_by(forum.replies, "user_id", "num_replies"), "user_id", "left")
        .join(follow_counts, "user_id", "left")
        .join(like_stats, "user_id", "left")
        .fillna(0, ["num_questions", "num_replies", "num_followed", "num_liked"])
    )


def questions_with_answer_state(forum: Forum) -> DataFrame:
    """Add ``num_replies`` and ``unanswered`` (nobody but the author replied) to each question.

    The min and max replier ids are enough to decide this, so replies are aggregated before joining.
    """
    reply_stats = forum.replies.groupBy(F.col("question_id").alias("id")).agg(
        F.count("*").alias("num_replies"),
        F.min("user_id").alias("lowest"),
        F.max("user_id").alias("highest"),
    )
    author = F.col("author_id")
    only_author_replied = (F.col("lowest") == author) & (F.col("highest") == author)
    return forum.questions.join(reply_stats, "id", "left").select(
        *QUESTIONS.columns,
        F.zeroifnull("num_replies").alias("num_replies"),
        F.coalesce(only_author_replied, F.lit(True)).alias("unanswered"),
    )


def unanswered_questions(forum: Forum) -> DataFrame:
    """Return questions with no replies from other users, and how many other users follow them."""
    unanswered = (
        questions_with_answer_state(forum)
        .where("unanswered")
        .withColumnsRenamed({"id": "question_id", "num_replies": "num_own_replies"})
    )
    authors = unanswered.select("question_id", "author_id")
    follows = skew_join(collapse_repeats(forum.follows), authors, "question_id")
    non_author_follows = filter_existing_references(
        follows.where("user_id != author_id"), "user_id", forum, USERS
    )
    follower_counts = count_by(non_author_follows, "question_id", "num_waiting")
    return (
        unanswered.select("question_id", "title", "author_id", "num_own_replies")
        .join(follower_counts, "question_id", "left")
        .fillna(0, ["num_waiting"])
    )


def follower_feed(forum: Forum, length: int = 10) -> DataFrame:
    """Return, for each user, the ``length`` latest replies by others on questions they follow.

    To avoid joining followers to whole threads, each question is first pruned to ``length`` replies
    per replier, then to the latest ``2 * length`` of those. Excluding a follower's own replies
    removes at most ``length`` of these candidates, so the result is still exact.
    """
    newest_first = [F.desc("reply_id")]
    replies = forum.replies.select(
        F.col("id").alias("reply_id"),
        "question_id",
        F.col("user_id").alias("replier_id"),
    )
    latest_per_replier = top_k_per_group(
        replies, ["question_id", "replier_id"], newest_first, length
    )
    candidates = (
        top_k_per_group(latest_per_replier, ["question_id"], newest_first, 2 * length)
        .drop("place")
        .join(forum.ids(QUESTIONS, "question_id"), "question_id")
    )
    follows = filter_existing_references(
        forum.follows.drop("id").distinct(), "user_id", forum, USERS
    )
    followed_replies = skew_join(follows, candidates, "question_id")
    replies_by_others = followed_replies.where(F.col("replier_id") != F.col("user_id"))
    return top_k_per_group(replies_by_others, ["user_id"], newest_first, length).select(
        "user_id", "place", "reply_id", "question_id", "replier_id"
    )
