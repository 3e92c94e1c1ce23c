"""Operations on reply trees. A parent may be missing, on another question, or part of a cycle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.metrics import count_by
from forumlake.plans.forest import find_roots, find_cycles, compute_subtree_stats
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import running_totals
from forumlake.plans.sizing import with_sized_session
from forumlake.plans.staging import stage


def roots_and_depths(replies: DataFrame) -> DataFrame:
    """Return each reply's root reply and its depth below that root.

    ``status`` is ``rooted``, ``dangling`` if the root's parent is missing, or ``cyclic``
    for a reply on or below a cycle, whose root and depth are null.
    """
    return find_roots(replies).select(
        "id", "status", "root_id", F.col("depth").cast("int")
    )


def subtree_sizes(replies: DataFrame) -> DataFrame:
    """Return each reply's child count, descendant count and subtree height.

    A reply that is its own ancestor has null ``num_descendants`` and ``height``.
    """
    child_counts = count_by(
        replies.select(F.col("parent_id").alias("id")), "id", "num_children"
    )
    subtree_stats = compute_subtree_stats(replies.select("id", "parent_id"))
    return subtree_stats.join(child_counts, "id", "left").select(
        "id",
        F.zeroifnull("num_children").alias("num_children"),
        (F.col("size") - 1).alias("num_descendants"),
        F.col("height").cast("int"),
    )


def find_reply_cycles(replies: DataFrame) -> DataFrame:
    """Return the replies that are their own ancestors, with their cycle's lowest id and length."""
    members = find_cycles(replies)
    return skew_join(members, count_by(members, "cycle_id", "cycle_length"), "cycle_id")


def display_order(replies: DataFrame) -> DataFrame:
    """Number each question's replies in depth-first preorder, siblings by id, with their depth.

    A reply whose parent is not on the same question is shown at the top level. Replies on or
    below a cycle are unreachable, and have null ``place`` and ``depth``.

    A reply's offset from its parent is one plus the subtree sizes of its earlier siblings. Its
    position is the sum of the offsets on its path to the root, so no sequential traversal is needed.
    """
    nodes = stage(_clear_invalid_parents(replies).drop("reason"))
    subtree_stats = compute_subtree_stats(nodes).where(F.col("size").isNotNull())
    siblings = subtree_stats.withColumns(
        {
            "is_top": F.col("parent_id").isNull(),
            "under": F.coalesce("parent_id", "question_id"),
        }
    )
    cumulative_sizes = running_totals(
        siblings, {"size_so_far": F.col("size")}, ["id"], ["is_top", "under"]
    )
    offset = F.col("size_so_far") - F.col("size") + 1
    offsets = stage(cumulative_sizes.select("id", "parent_id", offset.alias("offset")))
    positions = find_roots(offsets, F.col("offset")).where(F.col("status") == "rooted")
    return nodes.join(positions, "id", "left").select(
        "id", "question_id", F.col("total").alias("place"), F.col("depth").cast("int")
    )


def find_broken_links(replies: DataFrame) -> DataFrame:
    """Return the replies whose ``parent_id`` must be cleared to make every thread a valid tree.

    Adds the ``reason``: ``missing_parent``, ``other_question``, or ``cycle`` for the oldest reply
    of each cycle that remains once the first two are fixed.
    """
    nodes = stage(_clear_invalid_parents(replies))
    oldest_in_cycle = find_cycles(nodes).where(F.col("id") == F.col("cycle_id"))
    invalid_links = nodes.dropna(subset="reason").select("id", "reason")
    return replies.join(
        invalid_links.union(oldest_in_cycle.select("id", F.lit("cycle"))), "id"
    )


def _clear_invalid_parents(replies: DataFrame) -> DataFrame:
    """Null out each ``parent_id`` that matches no reply on the same question; add a ``reason``."""
    parents = replies.select("id", "question_id").toDF(
        "parent_id", "parent_question_id"
    )
    is_same_question = F.col("question_id") == F.col("parent_question_id")
    is_missing = F.col("parent_id").isNotNull() & is_same_question.isNull()
    reason = F.when(is_missing, "missing_parent").when(
        ~is_same_question, "other_question"
    )
    return skew_join(
        with_sized_session(replies), parents, "parent_id", "left", nulls_by="id"
    ).select(
        "id",
        F.when(is_same_question, F.col("parent_id")).alias("parent_id"),
        "question_id",
        reason.alias("reason"),
    )
