"""Bulk relationship lookups between users, questions and replies, implemented as joins.

Each result contains the source id followed by the columns of the target row. If there is no
target, to-many lookups return no row and to-one lookups return null target columns. Duplicate
follows and likes each produce a row.

``ids`` filters the source rows and is pushed down to every table scan: edges are filtered by those
ids, and targets by the ids that the remaining edges reference. Shuffle volume therefore scales
with the result size rather than the table sizes. Targets are joined unfiltered only when they are
small relative to both the ids and the edges, which avoids a second scan of the edges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.lookups import (
    Ids,
    resolve_keys,
    filter_by_optional_ids,
    filter_by_ids,
)
from forumlake.plans.joins import estimated_bytes, skew_join
from forumlake.plans.keys import prefilter_referenced_rows
from forumlake.sources.forum import Forum

# Maximum target bytes per requested id for an unfiltered join. Affects performance only.
_TARGET_BYTES_PER_ID = 256
# Approximate number of bytes that can be scanned for the cost of shuffling and sorting one byte.
_SCANNED_PER_SHUFFLED = 10


def followers_of_question(forum: Forum, question_ids: Ids) -> DataFrame:
    """Return the users who follow each given question, without checking that it exists."""
    return _join_edge_targets_for_ids(
        question_ids, forum.follows, "question_id", "user_id", forum.users
    )


def questions_followed_by_user(forum: Forum, user_ids: Ids) -> DataFrame:
    """Return the questions each given user follows, without checking that the user exists."""
    return _join_edge_targets_for_ids(
        user_ids, forum.follows, "user_id", "question_id", forum.questions
    )


def likers_of_question(forum: Forum, question_ids: Ids) -> DataFrame:
    """Return the users who liked each given question, without checking that it exists."""
    return _join_edge_targets_for_ids(
        question_ids, forum.likes, "question_id", "user_id", forum.users
    )


def questions_liked_by_user(forum: Forum, user_ids: Ids) -> DataFrame:
    """Return the questions each given user liked, without checking that the user exists."""
    return _join_edge_targets_for_ids(
        user_ids, forum.likes, "user_id", "question_id", forum.questions
    )


def user_authored_questions(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the questions written by each user."""
    return _lookup_to_many(forum.users, ids, forum.questions, "author_id")


def user_authored_replies(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the replies written by each user."""
    return _lookup_to_many(forum.users, ids, forum.replies, "user_id")


def user_followed_questions(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the questions followed by each user."""
    return _lookup_many_to_many(
        forum.users, ids, forum.follows, "user_id", "question_id", forum.questions
    )


def question_author(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the author of each question."""
    return _lookup_to_one(forum.questions, ids, "author_id", forum.users)


def question_replies(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the replies to each question, at any depth."""
    return _lookup_to_many(forum.questions, ids, forum.replies, "question_id")


def question_follower_users(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the users who follow each question."""
    return _lookup_many_to_many(
        forum.questions, ids, forum.follows, "question_id", "user_id", forum.users
    )


def reply_author(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the author of each reply."""
    return _lookup_to_one(forum.replies, ids, "user_id", forum.users)


def reply_question(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the question that each reply belongs to."""
    return _lookup_to_one(forum.replies, ids, "question_id", forum.questions)


def reply_parent(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the direct parent of each reply."""
    return _lookup_to_one(forum.replies, ids, "parent_id", forum.replies)


def reply_children(forum: Forum, ids: Ids | None = None) -> DataFrame:
    """Return the direct children of each reply."""
    return _lookup_to_many(forum.replies, ids, forum.replies, "parent_id")


def _lookup_to_many(
    sources: DataFrame, ids: Ids | None, targets: DataFrame, foreign_key: str
) -> DataFrame:
    """Return targets whose ``foreign_key`` references a source. Reads only the sources' ids."""
    source_ids = sources.select(F.col("id").alias(foreign_key))
    if keys := resolve_keys(sources.sparkSession, ids):
        # The ids are already unique; distinct() keeps the two joins from sharing a shuffle.
        source_ids = keys.select(source_ids, foreign_key).distinct()
        targets = keys.thin(targets, foreign_key)
    matched_df = skew_join(targets, source_ids, foreign_key, "left_semi")
    return matched_df.select(F.col(foreign_key).alias("source_id"), "*")


def _lookup_to_one(
    sources: DataFrame, ids: Ids | None, foreign_key: str, targets: DataFrame
) -> DataFrame:
    id_pairs = (
        filter_by_optional_ids(sources, "id", ids)
        .select("id", foreign_key)
        .toDF("source_id", "target_id")
    )
    if ids is not None:
        targets = prefilter_referenced_rows(targets, "id", id_pairs.select("target_id"))
    keyed_targets = targets.withColumn("target_id", F.col("id"))
    return skew_join(id_pairs, keyed_targets, "target_id", "left").drop("target_id")


def _lookup_many_to_many(
    sources: DataFrame,
    ids: Ids | None,
    edges: DataFrame,
    source_key: str,
    target_key: str,
    targets: DataFrame,
) -> DataFrame:
    """Join sources to targets through the ``edges`` junction table."""
    if ids is None:
        return _join_edge_targets(
            _lookup_to_many(sources, None, edges, source_key),
            "source_id",
            target_key,
            targets,
        )
    existing_ids = filter_by_ids(sources, "id", ids).select("id")
    return _join_edge_targets_for_ids(
        existing_ids, edges, source_key, target_key, targets
    ).withColumnRenamed(source_key, "source_id")


def _join_edge_targets_for_ids(
    ids: Ids, edges: DataFrame, source_key: str, target_key: str, targets: DataFrame
) -> DataFrame:
    """Apply :func:`_join_edge_targets` to the edges whose ``source_key`` is in ``ids``."""
    keys = resolve_keys(edges.sparkSession, [] if ids is None else ids)
    rescan_cost = estimated_bytes(edges) // _SCANNED_PER_SHUFFLED
    max_unfiltered_bytes = min(keys.count * _TARGET_BYTES_PER_ID, rescan_cost)
    filtered_targets = prefilter_referenced_rows(
        targets,
        "id",
        keys.thin(edges, source_key).select(target_key),
        max_unfiltered_bytes,
    )
    return _join_edge_targets(
        keys.select(edges, source_key), source_key, target_key, filtered_targets
    )


def _join_edge_targets(
    edges: DataFrame, source_key: str, target_key: str, targets: DataFrame
) -> DataFrame:
    """Join edges to targets on ``target_key``, returning ``source_key`` and the target columns."""
    edge_keys = edges.select(source_key, target_key, "id").toDF(
        source_key, "id", "edge_id"
    )
    return skew_join(edge_keys, targets, "id", row_id="edge_id").drop("edge_id")
