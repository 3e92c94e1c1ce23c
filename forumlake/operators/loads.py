"""Bulk loads of raw text rows, in batches that are accepted or rejected atomically.

Validation records each row's error code, if any, in ``fault``. A batch with an invalid row is
rejected, and all its rows get the first error in ``seq`` order as their ``reason``. Rejected rows
do not consume ids. Orphaned foreign keys and over-length strings do not fail validation; the audit
reports them.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import any_of, switch_on_table, parse_field
from forumlake.operators.constraints import check_primary_key
from forumlake.operators.saves import max_id
from forumlake.plans.combining import union_all, upsert
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import number_rows
from forumlake.schema import ID, QUESTIONS, TABLES, USERS, Field, Table, require_columns
from forumlake.sources.forum import Forum

IMPORT_BATCH_KEY = ["batch_no", "table_name"]

# Imported questions supply the author's first name in place of this column.
_AUTHOR_FIELD = QUESTIONS.field("author_id")


@dataclass(frozen=True)
class LoadResult:
    """The accepted rows with their ids, and the original rows of rejected batches.

    ``seen`` holds the ``seq`` and ``batch_no`` of all processed rows, so later loads can skip them.
    """

    accepted: DataFrame
    rejected: DataFrame
    seen: DataFrame


@dataclass(frozen=True)
class ImportResult:
    """The forum built from the accepted import rows, and the original rows of rejected batches."""

    forum: Forum
    rejected: DataFrame


def conform_to_schema(
    raw_df: DataFrame,
    table: Table,
    column_mapping: Mapping[str, str] | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Rename, cast and reorder raw columns to match ``table``, placing the ``keep`` columns first.

    ``column_mapping`` maps table columns to raw column names where they differ. An invalid integer
    becomes null and sets ``unreadable``. A missing raw column raises ``ValueError``.
    """
    string_cols = _raw_string_columns(raw_df, table, column_mapping)
    return raw_df.select(
        *keep,
        *_cast_columns(string_cols),
        _has_unparseable_value(string_cols).alias("unreadable"),
    )


def bulk_load(
    existing_df: DataFrame,
    raw_df: DataFrame,
    table: Table,
    column_mapping: Mapping[str, str] | None = None,
    closed_batches_df: DataFrame | None = None,
) -> LoadResult:
    """Validate raw rows, which have ``seq`` and ``batch_no``, for appending to an existing table.

    A row is invalid if a required value is null, a value cannot be parsed, or its id already exists
    in the table or on another input row. Accepted rows without an id are numbered after the highest
    existing or accepted id. Late rows, whose ``batch_no`` is in ``closed_batches_df``, are rejected.
    """
    string_cols = _raw_string_columns(raw_df, table, column_mapping)
    deduped_df = raw_df.dropDuplicates(["seq"]).withColumn(
        "_id", parse_field(ID, string_cols[ID])
    )
    explicit_id = F.col("_id").alias("id")
    duplicate_ids_df = check_primary_key(
        deduped_df.select(explicit_id), existing_df
    ).select(F.col("id").alias("_id"), F.lit("duplicate_id").alias("fault"))
    validated_df = skew_join(deduped_df, duplicate_ids_df, "_id", "left").withColumn(
        "fault", F.coalesce(_value_error_code(string_cols), "fault")
    )
    is_accepted = F.col("reason").isNull()
    with_reason_df = _with_rejection_reason(
        validated_df, ["batch_no"], closed_batches_df
    )
    needs_id = is_accepted & F.col("_id").isNull()
    numbered_df = number_rows(
        with_reason_df.withColumn("_new", needs_id), ["seq"], "_number", ["_new"]
    )

    used_ids_df = existing_df.select("id").union(
        numbered_df.where(is_accepted).select(explicit_id)
    )
    final_id = F.coalesce("_id", max_id(used_ids_df) + F.col("_number"))
    value_cols = _cast_columns({field: string_cols[field] for field in table.values})
    return LoadResult(
        accepted=numbered_df.where(is_accepted).select(
            final_id.alias("id"), *value_cols
        ),
        rejected=numbered_df.where(~is_accepted).select(
            *raw_df.columns, "fault", "reason"
        ),
        seen=numbered_df.select("seq", "batch_no"),
    )


def insert_with_lookup(
    users_df: DataFrame,
    questions_df: DataFrame,
    import_df: DataFrame,
    closed_batches_df: DataFrame | None = None,
) -> LoadResult:
    """Convert imported questions into new rows for ``questions_df``, keeping each row's ``seq``.

    The author resolves to the lowest id in ``users_df`` whose first name matches exactly.
    """
    new_questions_df = _with_value_errors(import_df).where(_targets_table(QUESTIONS))
    validated_df = _resolve_authors(new_questions_df, users_df)
    with_reason_df = _with_rejection_reason(
        validated_df, ["batch_no"], closed_batches_df
    ).dropDuplicates(["seq"])
    numbered_df = _assign_accepted_ids(
        with_reason_df.withColumn("_base", max_id(questions_df))
    )
    new_id = F.col("_base") + F.col("id")
    return LoadResult(
        accepted=numbered_df.where("accepted").select(
            new_id.alias("id"),
            "seq",
            *_cast_columns(_import_string_columns(QUESTIONS)),
            "author_id",
        ),
        rejected=numbered_df.where("not accepted").select(
            *import_df.columns, "fault", "reason"
        ),
        seen=numbered_df.select("seq", "batch_no"),
    )


def validate_import(import_df: DataFrame) -> DataFrame:
    """Report whether :func:`import_forum` would accept each batch, with any rejection reason."""
    validated_df = (
        _with_import_errors(import_df)
        .select(*IMPORT_BATCH_KEY, "seq", "fault")
        .distinct()
    )
    bad_seq = F.when(F.col("fault").isNotNull(), F.col("seq"))
    return validated_df.groupBy(IMPORT_BATCH_KEY).agg(
        F.count("*").alias("num_rows"),
        F.count("fault").alias("num_bad_rows"),
        (F.count("fault") == 0).alias("accepted"),
        F.min(bad_seq).alias("first_bad_seq"),
        F.min_by("fault", bad_seq).alias("reason"),
    )


def import_forum(import_df: DataFrame) -> ImportResult:
    """Build a new forum from rows of ``table_name`` and ``vals`` (all column values except the id).

    Each table's accepted rows get sequential ids from 1 in ``seq`` order. A question references its
    author by first name, which resolves to the first accepted user with that name.
    """
    with_reason_df = _with_rejection_reason(
        _with_import_errors(import_df), IMPORT_BATCH_KEY
    )
    numbered_df = _assign_accepted_ids(with_reason_df.dropDuplicates(["seq"]))

    def get_accepted_rows(table: Table) -> DataFrame:
        typed_cols = {
            field.name: parse_field(field, col)
            for field, col in _import_string_columns(table).items()
        }
        return numbered_df.where(F.col("accepted") & _targets_table(table)).withColumns(
            typed_cols
        )

    table_dfs = {table: get_accepted_rows(table) for table in TABLES}
    table_dfs[QUESTIONS] = _resolve_authors(table_dfs[QUESTIONS], table_dfs[USERS])
    rejected_df = numbered_df.where("not accepted").select(
        *import_df.columns, "fault", "reason"
    )
    return ImportResult(Forum.of(table_dfs), rejected_df)


def _raw_string_columns(
    raw_df: DataFrame, table: Table, column_mapping: Mapping[str, str] | None
) -> dict[Field, Column]:
    source_names = {
        field: (column_mapping or {}).get(field.name, field.name)
        for field in table.fields
    }
    require_columns(
        raw_df.columns, source_names.values(), f"the input for {table.name}"
    )
    return {field: F.col(name).cast("string") for field, name in source_names.items()}


def _import_string_column(table: Table, field: Field) -> Column:
    return F.get("vals", table.values.index(field))


def _import_string_columns(table: Table) -> dict[Field, Column]:
    """Return the columns read directly from an import row, which excludes a question's author."""
    return {
        field: _import_string_column(table, field)
        for field in table.values
        if field != _AUTHOR_FIELD
    }


def _cast_columns(string_cols: Mapping[Field, Column]) -> list[Column]:
    return [
        parse_field(field, col).alias(field.name) for field, col in string_cols.items()
    ]


def _has_unparseable_value(string_cols: Mapping[Field, Column]) -> Column:
    return any_of(
        col.isNotNull() & parse_field(field, col).isNull()
        for field, col in string_cols.items()
        if field.is_integer
    )


def _value_error_code(string_cols: Mapping[Field, Column]) -> Column:
    has_missing_value = any_of(
        col.isNull() for field, col in string_cols.items() if field.required
    )
    return F.when(has_missing_value, "null_value").when(
        _has_unparseable_value(string_cols), "not_integer"
    )


def _targets_table(table: Table) -> Column:
    return F.col("table_name").eqNullSafe(table.name)


def _with_value_errors(import_df: DataFrame) -> DataFrame:
    """Add a ``fault`` column with the row-level validation errors, which need no lookup."""
    expected_size = switch_on_table(
        {table: F.lit(len(table.values)) for table in TABLES}
    )
    error_code = (
        F.when(expected_size.isNull(), "unknown_table")
        .when(~F.array_size("vals").eqNullSafe(expected_size), "wrong_size")
        .when(
            _targets_table(QUESTIONS)
            & _import_string_column(QUESTIONS, _AUTHOR_FIELD).isNull(),
            "null_value",
        )
        .otherwise(
            switch_on_table(
                {
                    table: _value_error_code(_import_string_columns(table))
                    for table in TABLES
                }
            )
        )
    )
    return import_df.withColumn("fault", error_code)


def _resolve_authors(questions_df: DataFrame, users_df: DataFrame) -> DataFrame:
    """Look up ``author_id`` by first name, flagging unmatched questions as ``unknown_author``."""
    author_lookup_df = users_df.groupBy("fname").agg(F.min("id").alias("author_id"))
    with_fname_df = questions_df.withColumn(
        "fname", _import_string_column(QUESTIONS, _AUTHOR_FIELD)
    )
    author_error = F.when(F.col("author_id").isNull(), "unknown_author")
    resolved_df = skew_join(with_fname_df, author_lookup_df, "fname", "left")
    return resolved_df.withColumn("fault", F.coalesce("fault", author_error)).drop(
        "fname"
    )


def _with_import_errors(import_df: DataFrame) -> DataFrame:
    """Add ``fault`` from all validations, checking authors against this import's accepted users."""
    validated_df = _with_value_errors(import_df)
    accepted_users_df = (
        _with_rejection_reason(
            validated_df.where(_targets_table(USERS)), IMPORT_BATCH_KEY
        )
        .where(F.col("reason").isNull())
        .select(F.col("seq").alias("id"), *_cast_columns(_import_string_columns(USERS)))
    )
    questions_df = _resolve_authors(
        validated_df.where(_targets_table(QUESTIONS)), accepted_users_df
    ).drop("author_id")
    return union_all([validated_df.where(~_targets_table(QUESTIONS)), questions_df])


def _with_rejection_reason(
    validated_df: DataFrame,
    batch_key: list[str],
    closed_batches_df: DataFrame | None = None,
) -> DataFrame:
    """Add the rejection ``reason`` of each row's batch, or null if the batch is accepted."""
    invalid_df = validated_df.where(F.col("fault").isNotNull())
    reasons_df = invalid_df.groupBy(batch_key).agg(
        F.min_by("fault", "seq").alias("reason")
    )
    if closed_batches_df is not None:
        closed_reasons_df = closed_batches_df.select(
            *batch_key, F.lit("batch_closed").alias("reason")
        ).distinct()
        reasons_df = upsert(reasons_df, closed_reasons_df, batch_key)
    return skew_join(validated_df, reasons_df, batch_key, "left")


def _assign_accepted_ids(df: DataFrame) -> DataFrame:
    """Add an ``accepted`` flag and a sequential ``id``, from 1, for each table's accepted rows."""
    flagged_df = df.withColumn("accepted", F.col("reason").isNull())
    target_table = F.when(F.col("accepted"), F.col("table_name")).otherwise("")
    return number_rows(
        flagged_df.withColumn("_into", target_table), ["seq"], "id", ["_into"]
    )
