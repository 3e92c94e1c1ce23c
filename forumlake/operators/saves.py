"""Inserts and updates for any table. Calls are ordered by ``seq``, regardless of row order.

These functions only compute the resulting rows; a job is responsible for committing them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import switch_on_table, has_required_values
from forumlake.operators.constraints import check_not_null, require_no_violations
from forumlake.plans.combining import (
    DELETED_COLUMN,
    latest_per_key,
    union_all,
    union_labelled,
    upsert,
)
from forumlake.plans.joins import with_hash_join_hint, skew_join
from forumlake.plans.ordering import number_rows, running_totals
from forumlake.plans.sizing import move_to_session, with_sized_session, count_total_rows
from forumlake.schema import Table

# Deduplication key for calls. Rows with the same key are duplicate deliveries.
CALL_KEY = ["feed", "seq"]


def max_id(df: DataFrame) -> Column:
    """Return the maximum ``id`` in ``df``, or 0 if there is none, as a scalar subquery."""
    return df.agg(F.coalesce(F.max("id"), F.lit(0))).scalar()


def insert_with_ids(stored_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Deduplicate new rows by ``seq`` and assign ids in that order after the maximum stored id."""
    deduped_df = new_df.drop("id").dropDuplicates(["seq"])
    numbered_df = number_rows(
        deduped_df.withColumn("_base", max_id(stored_df)), ["seq"], "_number"
    )
    return numbered_df.select(
        (F.col("_base") + F.col("_number")).alias("id"), *deduped_df.columns
    )


def update_by_id(stored_df: DataFrame, updates: DataFrame, table: Table) -> DataFrame:
    """Overwrite each stored row with its latest update that has all required values.

    Other updates are ignored. Adds ``applied_seq`` (null if no update was applied) and ``changed``
    (true if any value changed).
    """
    values = F.struct(*table.value_columns)
    valid_updates = updates.where(F.col("id").isNotNull() & has_required_values(table))
    latest_updates = latest_per_key(
        valid_updates.select("id", "seq", values.alias("edit")), ["id"], "seq"
    )
    new_values = F.coalesce("edit", values)
    return stored_df.join(latest_updates, "id", "left").select(
        "id",
        *(new_values[name].alias(name) for name in table.value_columns),
        F.col("seq").alias("applied_seq"),
        (new_values != values).alias("changed"),
    )


def resolve_saves(
    stored_tables: Mapping[Table, DataFrame],
    calls: DataFrame,
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Determine each call's outcome as if each table's calls were applied in ``seq`` order.

    ``calls`` has ``feed``, ``seq``, ``table_name``, ``id`` and the target tables' value columns.
    Each call is returned once, with its ``outcome``:

    * ``rejected``: the table is unknown or a required value is null; see ``reason``.
    * ``inserted``: the call had no id, and ``id`` is now set to the table's next id.
    * ``updated``: the id is already stored or was assigned by an earlier call.
    * ``ignored``: the id does not exist at that point. An unknown id is never inserted.

    ``keep`` lists the value columns to return and defaults to all of them. The others are
    validated during the scan and dropped before any sort or shuffle.

    Calls are not replayed sequentially. New ids are consecutive, so the only prior state a call
    depends on is the number of inserts so far, which is computed as a running total.
    """
    calls = with_sized_session(
        calls, count_total_rows([*stored_tables.values(), calls])
    )
    is_complete = switch_on_table(
        {table: has_required_values(table) for table in stored_tables}
    )
    reason = F.when(is_complete.isNull(), "unknown_table").when(
        ~is_complete, "null_value"
    )
    output_columns = (
        calls.columns if keep is None else [*CALL_KEY, "table_name", "id", *keep]
    )
    columns_to_drop = set(calls.columns) - {*output_columns, "reason"}
    validated_df = (
        calls.withColumn("reason", reason)
        .drop(*columns_to_drop)
        .dropDuplicates(CALL_KEY)
    )
    is_insert = F.col("reason").isNull() & F.col("id").isNull()
    insert_counts_df = running_totals(
        validated_df,
        {"_inserts": is_insert.cast("bigint")},
        ["seq", "feed"],
        ["table_name"],
    ).withColumn(
        "_base",
        switch_on_table({table: max_id(df) for table, df in stored_tables.items()}),
    )
    running_max_id = F.col("_base") + F.col("_inserts")
    numbered_df = insert_counts_df.withColumns(
        {
            "_is_new": is_insert,
            "id": F.when(is_insert, running_max_id).otherwise(F.col("id")),
        }
    )

    was_inserted_earlier = (F.col("id") > F.col("_base")) & (
        F.col("id") <= running_max_id
    )
    outcome = (
        F.when(F.col("reason").isNotNull(), "rejected")
        .when(F.col("_is_new"), "inserted")
        .when(F.col("_is_stored") | was_inserted_earlier, "updated")
        .otherwise("ignored")
    )
    existing_ids = with_hash_join_hint(
        _find_existing_target_ids(stored_tables, calls), calls.sparkSession
    )
    resolved_calls = skew_join(numbered_df, existing_ids, ["table_name", "id"], "left")
    return resolved_calls.select(*output_columns, outcome.alias("outcome"), "reason")


def mark_superseded(resolved_calls: DataFrame, receipts: DataFrame) -> DataFrame:
    """Mark late-arriving updates as ``superseded`` so they cannot overwrite newer writes.

    ``receipts`` contains the resolved calls from previous runs.
    """
    join_keys = ["id", "table_name"]
    last_writes = (
        receipts.where(_is_applied())
        .groupBy(join_keys)
        .agg(F.max("seq").alias("_last_seq"))
    )
    is_stale = (F.col("outcome") == "updated") & (F.col("seq") < F.col("_last_seq"))
    outcome = F.when(is_stale, "superseded").otherwise(F.col("outcome"))
    joined_df = skew_join(resolved_calls, last_writes, join_keys, "left")
    return joined_df.withColumn("outcome", outcome).select(resolved_calls.columns)


def get_saved_rows(resolved_calls: DataFrame, table: Table) -> DataFrame:
    """Return the final state of each row of ``table`` that resolved calls inserted or updated."""
    return latest_per_key(
        _get_applied_calls(resolved_calls, table), ["id"], "seq"
    ).drop("seq")


def build_row_history(
    stored_df: DataFrame, resolved_calls: DataFrame, table: Table
) -> DataFrame:
    """Return the full history of every row, with ``version`` starting at 1.

    Each version is valid from ``from_seq`` (null for the originally stored row) to ``to_seq``
    (null for the current version). The next version is found by a self-join on the version number,
    which avoids a skewed window partition for frequently updated rows.
    """
    stored_df = move_to_session(stored_df, resolved_calls.sparkSession)
    row_states = union_all(
        [stored_df, _get_applied_calls(resolved_calls, table)]
    ).withColumnRenamed("seq", "from_seq")
    versions = number_rows(
        row_states, [F.asc_nulls_first("from_seq")], "version", ["id"]
    )
    next_versions = versions.dropna(subset="from_seq").select(
        "id", (F.col("version") - 1).alias("version"), F.col("from_seq").alias("to_seq")
    )
    return versions.join(next_versions, ["id", "version"], "left").select(
        "id", "version", "from_seq", "to_seq", *table.value_columns
    )


def save(
    stored_df: DataFrame, calls: DataFrame, table: Table, strict: bool = False
) -> DataFrame:
    """Return the table with ``calls`` applied: calls without an id insert, the others update.

    A call that lacks a required value is skipped or, with ``strict``, raises ``ConstraintError``.
    """
    if strict:
        require_no_violations(
            check_not_null(calls, table), f"calls to {table.name} lack required values"
        )
    labelled_calls = calls.withColumns(
        {"feed": F.lit(table.name), "table_name": F.lit(table.name)}
    )
    resolved_calls = resolve_saves({table: stored_df}, labelled_calls)
    return upsert(
        move_to_session(stored_df, resolved_calls.sparkSession),
        get_saved_rows(resolved_calls, table),
        ["id"],
    )


def recount_likes(
    counts: DataFrame, likes: DataFrame, saved_likes: DataFrame
) -> DataFrame:
    """Return the rows of ``counts`` that change when ``saved_likes`` is upserted into ``likes``.

    ``counts`` has ``question_id``, ``likes_before`` and ``likes_after``; only ``likes_after`` is
    updated. A question is flagged for deletion if both counts are zero.
    """
    overwritten_likes = likes.join(saved_likes.select("id"), "id", "left_semi")
    increments = saved_likes.select("question_id", F.lit(1).alias("change"))
    decrements = overwritten_likes.select("question_id", F.lit(-1).alias("change"))
    net_changes = (
        increments.union(decrements)
        .groupBy("question_id")
        .agg(F.sum("change").alias("change"))
    )
    likes_before = F.zeroifnull("likes_before")
    likes_after = F.zeroifnull("likes_after") + F.col("change")
    return (
        net_changes.where(F.col("change") != 0)
        .join(counts, "question_id", "left")
        .select(
            "question_id",
            likes_before.alias("likes_before"),
            likes_after.alias("likes_after"),
            (likes_before + likes_after == 0).alias(DELETED_COLUMN),
        )
    )


def _is_applied() -> Column:
    return F.col("outcome").isin("inserted", "updated")


def _get_applied_calls(resolved_calls: DataFrame, table: Table) -> DataFrame:
    applied_calls = resolved_calls.where(
        (F.col("table_name") == table.name) & _is_applied()
    )
    return applied_calls.select(*table.columns, "seq")


def _find_existing_target_ids(
    stored_tables: Mapping[Table, DataFrame], calls: DataFrame
) -> DataFrame:
    """Find the stored ids that ``calls`` reference. Small batches avoid shuffling the tables."""
    join_keys = ["table_name", "id"]
    stored_ids = union_labelled(
        {table.name: df.select("id") for table, df in stored_tables.items()},
        "table_name",
    )
    matched_ids = stored_ids.join(
        with_hash_join_hint(calls.select(join_keys).distinct(), calls.sparkSession),
        join_keys,
    )
    return matched_ids.withColumn("_is_stored", F.lit(True))
