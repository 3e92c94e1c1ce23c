"""Recommend the users most likely to answer a question, based on its topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.learning.topics import NUM_TOPICS
from forumlake.operators.lookups import filter_existing_references
from forumlake.operators.metrics import question_authors
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import top_k_per_group, top_k_rows
from forumlake.schema import USERS
from forumlake.sources.forum import Forum

# Weight of the per-topic answer share in a score. The rest goes to the forum-wide share.
TOPIC_WEIGHT = 0.8

# Sentinel topic for questions with no words.
_NO_TOPIC = -1


def get_question_repliers(forum: Forum) -> DataFrame:
    """Return distinct (question, replier) pairs where both exist, excluding the question's author."""
    pairs = forum.replies.select("question_id", "user_id").distinct()
    non_author_pairs = skew_join(pairs, question_authors(forum), "question_id").where(
        F.col("user_id") != F.col("author_id")
    )
    return filter_existing_references(
        non_author_pairs.drop("author_id"), "user_id", forum, USERS
    )


def count_answers_by_topic(answers: DataFrame, questions: DataFrame) -> DataFrame:
    """Count each user's answers per ``topic`` of the ``questions`` they answered."""
    return (
        skew_join(answers, questions.fillna(_NO_TOPIC, ["topic"]), "question_id")
        .groupBy("topic", "user_id")
        .agg(F.count("*").alias("num_answers"))
    )


def suggest_repliers(
    questions: DataFrame,
    answer_counts: DataFrame,
    count: int = 10,
    topic_weight: float = TOPIC_WEIGHT,
    num_topics: int = NUM_TOPICS,
) -> DataFrame:
    """Suggest ``count`` users, excluding the author, per ``question_id, author_id, topic`` row.

    The score is a weighted average of the user's share of answers in the topic and overall, both
    from :func:`count_answers_by_topic`. A ``topic_weight`` of 0 suggests the most active users.
    """
    topic_totals = answer_counts.groupBy("topic").agg(
        F.sum("num_answers").alias("topic_answers")
    )
    topic_shares = answer_counts.join(F.broadcast(topic_totals), "topic").select(
        "topic",
        "user_id",
        (F.col("num_answers") / F.col("topic_answers")).alias("topic_share"),
    )
    total_answers = answer_counts.agg(F.sum("num_answers")).scalar()
    overall_shares = (
        answer_counts.groupBy("user_id")
        .agg(F.sum("num_answers").alias("num_answers"))
        .select("user_id", (F.col("num_answers") / total_answers).alias("share"))
    )
    # Users with no answers in a topic can only reach its top k if they are the most active overall.
    fallback_candidates = top_k_rows(
        overall_shares, [F.desc("share"), "user_id"], count + 1
    ).select(
        F.explode(F.sequence(F.lit(_NO_TOPIC), F.lit(num_topics - 1))),
        "user_id",
        F.lit(0.0),
    )
    score = topic_weight * F.col("topic_share") + (1 - topic_weight) * F.col("share")
    scored = (
        topic_shares.union(fallback_candidates)
        .groupBy("topic", "user_id")
        .agg(F.max("topic_share").alias("topic_share"))
        .join(overall_shares, "user_id")
        .withColumn("score", score)
    )
    # Collect one row per topic, with one extra candidate in case the author is among them.
    top_candidates = (
        top_k_per_group(scored, ["topic"], [F.desc("score"), "user_id"], count + 1)
        .groupBy("topic")
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "user_id", "score"))).alias(
                "users"
            )
        )
    )
    non_authors = F.filter("users", lambda user: user["user_id"] != F.col("author_id"))
    return (
        questions.fillna(_NO_TOPIC, ["topic"])
        .join(F.broadcast(top_candidates), "topic")
        .select(
            "question_id",
            F.posexplode(F.slice(non_authors, 1, count)).alias("at", "pick"),
        )
        .select(
            "question_id",
            (F.col("at") + 1).alias("place"),
            "pick.user_id",
            "pick.score",
        )
    )
