"""Constraint checks. Each returns the violating rows, so an empty result means the check passed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import switch_on_table, missing_required_columns
from forumlake.plans.combining import union_all, union_labelled
from forumlake.plans.joins import with_hash_join_hint, skew_join
from forumlake.plans.sizing import (
    move_to_session,
    with_sized_session,
    sized_session,
    count_total_rows,
)
from forumlake.plans.staging import stage
from forumlake.schema import REPLIES, Field, Table
from forumlake.sources.forum import Forum

RULE_COLUMNS = ["rule", "table_name", "column_name"]


class ConstraintError(ValueError):
    """Raised when a write would violate a not-null or primary key constraint."""


def check_not_null(df: DataFrame, table: Table) -> DataFrame:
    """Return the ``id`` and ``column_name`` of every null in a required column."""
    return df.select(
        "id", F.explode(missing_required_columns(table)).alias("column_name")
    )


def check_calls_not_null(calls_df: DataFrame, tables: tuple[Table, ...]) -> DataFrame:
    """Return the not-null violations in save calls to ``tables``, one row per call and column."""
    missing_columns = switch_on_table(
        {table: missing_required_columns(table) for table in tables}
    )
    violations_df = calls_df.select(
        "table_name", "seq", F.explode(missing_columns).alias("column_name"), "id"
    )
    return violations_df.distinct()


def check_primary_key(
    incoming_df: DataFrame, existing_df: DataFrame | None = None
) -> DataFrame:
    """Return the ids that occur more than once across ``incoming_df`` and ``existing_df``."""
    ids_df = incoming_df.select("id", F.lit(False).alias("is_stored")).dropna(
        subset="id"
    )
    if existing_df is not None:
        ids_df = ids_df.union(existing_df.select("id", F.lit(True)))
    id_counts_df = ids_df.groupBy("id").agg(
        F.count("*").alias("num_rows"), F.bool_or("is_stored").alias("is_stored")
    )
    return id_counts_df.where(F.col("num_rows") > 1)


def check_foreign_keys(forum: Forum) -> DataFrame:
    """Return every non-null foreign key that has no match in the referenced table.

    Each task holds only its partition of the referenced ids, however skewed the foreign keys are.
    """
    table_dfs = list(forum.values())
    session = sized_session(table_dfs[0].sparkSession, count_total_rows(table_dfs))

    def find_orphaned_keys(table: Table, field: Field) -> DataFrame:
        keys_df = _label_violations(forum[table], table, field).select(
            "table_name", "column_name", "id", F.col(field.name).alias("missing_id")
        )
        referenced_df = with_hash_join_hint(
            forum.ids(forum.table(field.refers_to), "missing_id"), session
        )
        return skew_join(
            keys_df.dropna(subset="missing_id"),
            referenced_df,
            "missing_id",
            "left_anti",
        )

    violations_df = union_all(
        find_orphaned_keys(table, field)
        for table in forum
        for field in table.values
        if field.refers_to
    )
    return move_to_session(violations_df, session)


def check_lengths(forum: Forum) -> DataFrame:
    """Return every string whose length in code points exceeds its column's declared width."""

    def find_length_violations(table: Table, field: Field) -> DataFrame:
        num_chars = F.length(field.name).cast("bigint")
        violations_df = _label_violations(forum[table], table, field).where(
            num_chars > field.width
        )
        return violations_df.select(
            "table_name", "column_name", "id", num_chars.alias("num_chars")
        )

    return union_all(
        find_length_violations(table, field)
        for table in forum
        for field in table.values
        if field.width
    )


def check_same_question(forum: Forum) -> DataFrame:
    """Return the replies whose parent belongs to a different question."""
    replies_df = with_sized_session(forum.replies)
    parents_df = replies_df.select(
        F.col("id").alias("parent_id"), F.col("question_id").alias("parent_question_id")
    )
    mismatched_df = skew_join(
        replies_df,
        with_hash_join_hint(parents_df, replies_df.sparkSession),
        "parent_id",
    ).where(F.col("question_id") != F.col("parent_question_id"))
    violations_df = _label_violations(
        mismatched_df, REPLIES, REPLIES.field("parent_id")
    )
    return violations_df.select("table_name", "column_name", "id")


def double_posts(df: DataFrame, table: Table) -> DataFrame:
    """Return the ``id`` of each duplicate row, with the lowest matching id as ``original_id``.

    Rows are compared by a SHA-256 digest of all columns except ``id``, to avoid shuffling text.
    """
    digest = F.unhex(F.sha2(F.to_json(F.struct(*table.value_columns)), 256))
    digests_df = stage(df.select("id", digest.alias("digest")))
    originals_df = (
        digests_df.groupBy("digest")
        .agg(F.min("id").alias("original_id"), F.count("*").alias("num_rows"))
        .where(F.col("num_rows") > 1)
    )
    duplicates_df = skew_join(digests_df, originals_df, "digest").where(
        F.col("id") != F.col("original_id")
    )
    return duplicates_df.select("id", "original_id")


def find_violations(forum: Forum) -> DataFrame:
    """Return the ``id`` of every row that violates a constraint not enforced on write."""
    violations_by_rule = {
        "foreign_key": check_foreign_keys(forum),
        "length": check_lengths(forum),
        "same_question": check_same_question(forum),
    }
    return union_labelled(violations_by_rule, "rule").select(*RULE_COLUMNS, "id")


def summarize_violations(forum: Forum, violations_df: DataFrame) -> DataFrame:
    """Count the output of :func:`find_violations` per rule, including rules with no violations."""
    counts_df = violations_df.groupBy(RULE_COLUMNS).agg(
        F.count("*").alias("num_violations"), F.min("id").alias("first_id")
    )
    rules_df = union_all(_rules_with_row_count(forum, table) for table in forum)
    return rules_df.join(counts_df, RULE_COLUMNS, "left").fillna(0, ["num_violations"])


def require_no_violations(violations_df: DataFrame, message: str) -> None:
    """Raise :class:`ConstraintError` with a few example rows if ``violations_df`` is not empty."""
    examples = violations_df.take(3)
    if examples:
        raise ConstraintError(
            f"{message}, for example {[row.asDict() for row in examples]}"
        )


def _label_violations(df: DataFrame, table: Table, field: Field) -> DataFrame:
    return df.withColumns(
        {"table_name": F.lit(table.name), "column_name": F.lit(field.name)}
    )


def _rules_with_row_count(forum: Forum, table: Table) -> DataFrame:
    rules = [("foreign_key", field.name) for field in table.values if field.refers_to]
    rules += [("length", field.name) for field in table.values if field.width]
    if table == REPLIES:
        rules.append(("same_question", "parent_id"))
    literals = [
        F.lit(value) for rule, column in rules for value in (rule, table.name, column)
    ]
    row_count_df = forum[table].agg(F.count("*").alias("num_rows"))
    return row_count_df.select(
        F.stack(F.lit(len(rules)), *literals).alias(*RULE_COLUMNS), "num_rows"
    )
