"""Notifications about new replies, for the authors of the question and of the parent reply."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.lookups import filter_existing_references
from forumlake.operators.metrics import question_authors
from forumlake.plans.combining import union_all, union_labelled
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import stage
from forumlake.schema import USERS
from forumlake.sources.forum import Forum
from forumlake.sources.store import Append, Change, Store
from forumlake.streaming.state import build_range_overlap_filter

NOTIFICATIONS = "notifications"
# Replies that arrived before their parent. A parent arrives only once, so no deletes are needed.
EARLY_REPLIES = "early_replies"


def with_parent_state(replies: DataFrame) -> DataFrame:
    """Union a stream of replies with a state row for each reply or parent reply in a batch.

    State rows have a null ``id``. They come from Spark's keyed state, so a batch costs one lookup
    per reply. Each holds the author of ``parent_id`` as ``recipient_id``, if that reply has arrived,
    and the id range of its children.
    """
    reply_refs = replies.selectExpr(
        "stack(2, id, user_id, NULL, parent_id, NULL, id) AS (parent_id, author_id, child_id)"
    )
    parent_state = (
        reply_refs.dropna(subset="parent_id")
        .groupBy("parent_id")
        .agg(
            F.max("author_id").alias("recipient_id"),
            F.min("child_id").alias("first_child"),
            F.max("child_id").alias("last_child"),
        )
    )
    return union_all([replies.drop("body"), parent_state])


def notify(store: Store, forum: Forum, batch: DataFrame) -> list[Change]:
    """Append the notifications triggered by a batch of :func:`with_parent_state`.

    A reply that arrives before its parent is buffered, and the parent's author is notified in the
    batch that contains the parent. Self-notifications and unknown recipients are dropped.
    """
    replies = batch.dropna(subset="id").select(
        "id", "parent_id", "question_id", "user_id"
    )
    parent_state = batch.where("id IS NULL AND first_child IS NOT NULL")
    children = replies.dropna(subset="parent_id")
    if EARLY_REPLIES in store:
        new_parents = stage(
            parent_state.join(replies.selectExpr("id AS parent_id"), "parent_id")
        )
        range_filter = build_range_overlap_filter(
            new_parents.select("first_child", "last_child"), "id", "id"
        )
        early_replies = store.read(EARLY_REPLIES).where(range_filter)
        children = children.union(
            skew_join(early_replies, new_parents, "parent_id", "left_semi")
        )
    parent_recipients = parent_state.select("parent_id", "recipient_id")
    parent_notifications = stage(
        skew_join(children, parent_recipients, "parent_id", "left")
    )
    question_recipients = question_authors(forum).withColumnRenamed(
        "author_id", "recipient_id"
    )
    question_notifications = skew_join(replies, question_recipients, "question_id")

    notifications = (
        union_labelled(
            {"question": question_notifications, "parent": parent_notifications},
            "reason",
        )
        .where(F.col("recipient_id") != F.col("user_id"))
        .select(F.col("id").alias("reply_id"), "reason", "recipient_id", "question_id")
    )
    pending_replies = parent_notifications.where(F.col("recipient_id").isNull()).drop(
        "recipient_id"
    )
    return [
        Append(
            NOTIFICATIONS,
            filter_existing_references(notifications, "recipient_id", forum, USERS),
        ),
        Append(EARLY_REPLIES, pending_replies.sortWithinPartitions("id")),
    ]
