"""Incremental upserts to the replies table from save calls that may be late or duplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import has_required_values
from forumlake.operators.saves import insert_with_ids
from forumlake.plans.combining import union_all
from forumlake.plans.staging import stage
from forumlake.schema import REPLIES
from forumlake.sources.store import Append, Change, Merge, Replace, Store
from forumlake.streaming.state import build_range_overlap_filter

REJECTED = "rejected_reply_saves"
# The ids in the initial snapshot, sorted for lookups, and the highest id assigned so far.
EDITABLE_IDS = "editable_reply_ids"
MAX_REPLY_ID = "highest_reply_id"


def build_initial_tables(replies: DataFrame) -> list[Change]:
    """Initialize the stream's tables from a snapshot of the existing replies."""
    ids = replies.select("id")
    return [
        Replace(REPLIES.name, _with_origin(replies, "stored", "id")),
        Replace(EDITABLE_IDS, ids.repartitionByRange("id").sortWithinPartitions("id")),
        Replace(MAX_REPLY_ID, _get_max_id(ids)),
    ]


def with_subject_state(calls: DataFrame) -> DataFrame:
    """Union a stream of calls with a row from Spark's keyed state for each ``subject`` in a batch.

    ``subject`` is the reply id for a valid edit and ``seq`` for any other call. Its state row holds
    the latest ``seq`` as ``newest`` and the running row count as ``deliveries``.
    """
    is_edit = has_required_values(REPLIES) & F.isnotnull("id")
    subject = F.when(is_edit, F.col("id")).otherwise(F.col("seq"))
    calls = calls.withColumns({"is_edit": is_edit, "subject": subject})
    subject_state = calls.groupBy("is_edit", "subject").agg(
        F.max("seq").alias("newest"), F.count("*").alias("deliveries")
    )
    return union_all([calls, subject_state])


def merge_reply_saves(store: Store, batch: DataFrame) -> list[Change]:
    """Merge a batch of :func:`with_subject_state` into the replies table without scanning it.

    A late edit never overwrites a newer one, and a duplicate insert is not assigned a second id.
    Only replies in the initial snapshot can be edited, since the id of a new reply depends on
    arrival order.
    """
    calls = batch.dropna(subset="seq").drop("newest", "deliveries", "subject")
    subject_state = batch.dropna(subset="newest").selectExpr(
        "newest AS seq", "deliveries"
    )
    latest_calls = calls.groupBy(calls.columns).count().join(subject_state, "seq")
    calls_to_apply = stage(
        latest_calls.where("is_edit OR count = deliveries").select(calls.columns)
    )

    edits = calls_to_apply.where("is_edit")
    non_edits = calls_to_apply.where("NOT is_edit").drop("is_edit")
    editable_ids = store.read(EDITABLE_IDS).where(
        build_range_overlap_filter(edits.select("id", "id"), "id", "id")
    )
    updated_rows = _with_origin(edits.join(editable_ids, "id"), "stored", "id")
    max_id_df = store.read(MAX_REPLY_ID)
    new_rows = insert_with_ids(max_id_df, non_edits.where(has_required_values(REPLIES)))
    rejected = non_edits.where(~has_required_values(REPLIES)).withColumn(
        "reason", F.lit("null_value")
    )
    return [
        Merge(
            REPLIES.name,
            updated_rows.union(_with_origin(new_rows, "inserted", "seq")),
            ["id"],
        ),
        Replace(MAX_REPLY_ID, _get_max_id(max_id_df.union(new_rows.select("id")))),
        Append(REJECTED, rejected),
    ]


def _get_max_id(ids: DataFrame) -> DataFrame:
    return ids.agg(F.max("id").alias("id"))


def _with_origin(df: DataFrame, origin: str, origin_key: str) -> DataFrame:
    return df.select(
        F.lit(origin).alias("origin"),
        F.col(origin_key).alias("origin_key"),
        *REPLIES.columns,
    )
