"""User interaction graphs built from replies and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.operators.lookups import filter_existing_references
from forumlake.operators.metrics import collapse_repeats, count_by, question_authors
from forumlake.plans import graph
from forumlake.plans.joins import skew_join
from forumlake.plans.pagerank import pagerank
from forumlake.plans.staging import stage
from forumlake.schema import USERS
from forumlake.sources.forum import Forum

_USER_PAIR_COLUMNS = ["from_user_id", "to_user_id"]


def reply_interactions(forum: Forum) -> DataFrame:
    """Count replies, distinct questions and reverse-direction replies per directed user pair.

    A reply's recipient is its parent's author or, for a top-level reply, the question's author.
    """
    top_level = forum.replies.where(F.col("parent_id").isNull())
    replies_to_authors = skew_join(top_level, question_authors(forum), "question_id")
    interactions = _replies_to_repliers(forum).union(
        replies_to_authors.select("user_id", "author_id", "question_id")
    )
    pairs = interactions.groupBy(_USER_PAIR_COLUMNS).agg(
        F.count("*").alias("num_replies"),
        F.count_distinct("question_id").alias("num_questions"),
    )
    pair_window = Window.partitionBy(
        F.least(*_USER_PAIR_COLUMNS), F.greatest(*_USER_PAIR_COLUMNS)
    )
    reverse_count = F.sum("num_replies").over(pair_window) - F.col("num_replies")
    return _filter_valid_user_pairs(pairs, forum).withColumn(
        "num_replies_back", reverse_count
    )


def conversation_links(forum: Forum) -> DataFrame:
    """Return one undirected edge per user pair where one replied directly to the other's reply."""
    pairs = (
        _replies_to_repliers(forum)
        .select(F.least(*_USER_PAIR_COLUMNS), F.greatest(*_USER_PAIR_COLUMNS))
        .distinct()
    )
    return _filter_valid_user_pairs(pairs.toDF(*_USER_PAIR_COLUMNS), forum).toDF(
        "a", "b"
    )


def conversation_groups(forum: Forum) -> DataFrame:
    """Return the lowest id and size of each user's connected component of conversation links."""
    components = graph.connected_components(conversation_links(forum))
    return (
        forum.ids(USERS, "node")
        .join(components, "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.coalesce("lowest", "node").alias("group_id"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
        )
    )


def user_communities(forum: Forum) -> DataFrame:
    """Return each user's degree and the lowest user id in their densely connected community."""
    edges = stage(conversation_links(forum))
    return (
        forum.ids(USERS, "node")
        .join(
            count_by(graph.symmetrize_edges(edges), "node", "num_links"), "node", "left"
        )
        .join(graph.detect_communities(edges), "node", "left")
        .select(
            F.col("node").alias("user_id"),
            F.zeroifnull("num_links").alias("num_links"),
            F.coalesce("lowest", "node").alias("community_id"),
        )
    )


def user_reputation(
    forum: Forum, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Score users by PageRank, with edges from each user to the authors of questions they liked.

    Edge weight is the number of distinct questions liked; duplicates and self-likes are ignored.
    """
    authors = filter_existing_references(
        question_authors(forum), "author_id", forum, USERS
    )
    weights = (
        skew_join(collapse_repeats(forum.likes), authors, "question_id")
        .where(F.col("user_id") != F.col("author_id"))
        .groupBy(F.col("user_id").alias("source"), F.col("author_id").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    edges = filter_existing_references(weights, "source", forum, USERS)
    scores = pagerank(forum.ids(USERS, "node"), edges, damping, iterations)
    return scores.withColumnRenamed("node", "user_id")


def _replies_to_repliers(forum: Forum) -> DataFrame:
    parents = forum.replies.select("id", "user_id").toDF("parent_id", "to_user_id")
    nested_replies = skew_join(forum.replies, parents, "parent_id")
    return nested_replies.select(
        F.col("user_id").alias("from_user_id"), "to_user_id", "question_id"
    )


def _filter_valid_user_pairs(pairs: DataFrame, forum: Forum) -> DataFrame:
    """Keep the pairs of two different users that both exist."""
    pairs = pairs.where(F.col("from_user_id") != F.col("to_user_id"))
    for user_col in _USER_PAIR_COLUMNS:
        pairs = filter_existing_references(pairs, user_col, forum, USERS)
    return pairs
