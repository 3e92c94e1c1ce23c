"""Find the orphaned rows that must be deleted to restore referential integrity."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.plans.forest import find_roots
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import stage
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES, USERS, Table
from forumlake.sources.forum import Forum


def mark_orphans(forum: Forum) -> dict[Table, DataFrame]:
    """Return each table with ``direct`` and ``orphaned`` flag columns added.

    ``direct`` is true if one of the row's own foreign keys references a missing row. ``orphaned``
    is true for those rows and for all rows that transitively depend on them. Reply cycles whose
    foreign keys are all valid are not orphaned.
    """
    users = _flag_orphans(forum.users, {})
    questions = _flag_orphans(forum.questions, {"author_id": users})
    parent_tables = {"user_id": users, "question_id": questions}
    return {
        USERS: users,
        QUESTIONS: questions,
        FOLLOWS: _flag_orphans(forum.follows, parent_tables),
        REPLIES: _flag_orphaned_replies(forum.replies, parent_tables),
        LIKES: _flag_orphans(forum.likes, parent_tables),
    }


def _flag_orphans(df: DataFrame, parent_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Flag orphans by joining each foreign key to its already flagged parent table."""
    flagged_df = df.withColumns({"direct": F.lit(False), "orphaned": F.lit(False)})
    for foreign_key, parent_df in parent_tables.items():
        parent_flags = parent_df.select(
            F.col("id").alias(foreign_key), F.col("orphaned").alias("_lost")
        )
        is_missing = F.col(foreign_key).isNotNull() & F.col("_lost").isNull()
        flags = {
            "direct": F.col("direct") | is_missing,
            "orphaned": F.col("orphaned")
            | is_missing
            | F.col("_lost").eqNullSafe(True),
        }
        flagged_df = (
            skew_join(flagged_df, parent_flags, foreign_key, "left")
            .withColumns(flags)
            .drop("_lost")
        )
    return flagged_df


def _flag_orphaned_replies(
    replies: DataFrame, parent_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Flag replies by their own foreign keys, then propagate ``orphaned`` to their descendants.

    Orphaned replies are detached from their parents and become roots, so a reply is orphaned if
    and only if its root is.
    """
    reply_keys = replies.drop("body")
    flagged_df = stage(
        _flag_orphans(
            reply_keys, {**parent_tables, "parent_id": _flag_orphans(reply_keys, {})}
        )
    )
    pruned_edges = flagged_df.select(
        "id", F.when(~F.col("orphaned"), F.col("parent_id")).alias("parent_id")
    )
    orphaned_roots = flagged_df.where("orphaned").select(
        F.col("id").alias("root_id"), "direct"
    )
    orphans = skew_join(find_roots(pruned_edges), orphaned_roots, "root_id").select(
        "id",
        (F.col("direct") & (F.col("id") == F.col("root_id"))).alias("direct"),
        F.lit(True).alias("orphaned"),
    )
    return replies.join(stage(orphans), "id", "left").fillna(
        False, ["direct", "orphaned"]
    )
