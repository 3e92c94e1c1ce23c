"""Row lookups by id, name or any column value.

Id arguments accept a single id, a list, or a single-column DataFrame of any size. A DataFrame is
evaluated eagerly to choose a filtering strategy for the table scan; see
:mod:`forumlake.plans.keys`. To reuse it across lookups, pass it to :func:`resolve_keys` first.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.functions.values import any_of, parse_field, parse_integer
from forumlake.plans.combining import union_all, union_labelled
from forumlake.plans.joins import skew_join
from forumlake.plans.keys import Keys, StagedKeys, integer_keys
from forumlake.plans.reducing import Reduce, reduce_and_join
from forumlake.schema import MIXED_COLUMNS, Field, Table
from forumlake.sources.forum import Forum

Ids = int | Iterable[int] | DataFrame | Keys

# Broadcast deduplicated string requests up to this size to avoid shuffling the stored rows.
MAX_BROADCAST_REQUEST_BYTES = 64 << 20


def resolve_keys(spark: SparkSession, ids: Ids | None) -> Keys | None:
    """Evaluate ``ids`` once and return reusable lookup keys. ``None`` is returned unchanged."""
    if ids is None or isinstance(ids, Keys):
        return ids
    if isinstance(ids, str):
        raise TypeError("ids are integers; find_by_column takes a value as text")
    return integer_keys(spark, ids if isinstance(ids, DataFrame | Iterable) else [ids])


def filter_by_ids(rows: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Return each row whose ``column`` is in ``ids`` exactly once. ``None`` matches nothing."""
    return resolve_keys(rows.sparkSession, [] if ids is None else ids).select(
        rows, column
    )


def filter_by_optional_ids(rows: DataFrame, column: str, ids: Ids | None) -> DataFrame:
    """Apply :func:`filter_by_ids`, or return all rows if ``ids`` is ``None``."""
    return rows if ids is None else filter_by_ids(rows, column, ids)


def filter_existing_references(
    rows: DataFrame,
    column: str,
    forum: Forum,
    table: Table,
    reduce: Reduce | None = None,
) -> DataFrame:
    """Return the rows whose ``column`` references an existing row in ``table``.

    If given, ``reduce`` first aggregates by ``column`` and any other keys, in the same shuffle.
    """
    ids = forum.ids(table, column)
    if reduce:
        return reduce_and_join(rows, reduce, ids, column, "left_semi")
    return skew_join(rows, ids, column, "left_semi")


def union_all_tables(forum: Forum) -> DataFrame:
    """Union all five tables, adding ``table_name`` and filling missing columns with null."""
    union_df = union_labelled(
        {table.name: forum[table] for table in forum}, "table_name"
    )
    return union_df.select("table_name", *MIXED_COLUMNS)


def find_by_id(forum: Forum, table: Table, ids: Ids) -> DataFrame:
    """Find rows of any table by primary key."""
    return filter_by_ids(forum[table], "id", ids)


def find_by_column(forum: Forum, table: Table, column: str, value: object) -> DataFrame:
    """Find the rows whose ``column`` equals ``value``, which is first converted to a string.

    Strings must match exactly. On an integer column ``"07"`` matches 7, while ``"2.0"`` and
    ``"abc"`` match nothing. ``None`` never matches.
    """
    string_value = F.lit(None if value is None else str(value)).cast("string")
    return forum[table].where(
        F.col(column) == parse_field(table.field(column), string_value)
    )


def find_users_by_name(forum: Forum, fname: str, lname: str) -> DataFrame:
    """Find every user with exactly this first and last name."""
    return forum.users.where((F.col("fname") == fname) & (F.col("lname") == lname))


def find_questions_by_author(forum: Forum, author_ids: Ids) -> DataFrame:
    """Find questions by author id, without checking that the authors exist."""
    return filter_by_ids(forum.questions, "author_id", author_ids)


def find_replies_by_question(forum: Forum, question_ids: Ids) -> DataFrame:
    """Find replies at any depth by question id, without checking that the questions exist."""
    return filter_by_ids(forum.replies, "question_id", question_ids)


def find_replies_by_user(forum: Forum, user_ids: Ids) -> DataFrame:
    """Find replies by user id, without checking that the users exist."""
    return filter_by_ids(forum.replies, "user_id", user_ids)


def answer_name_requests(forum: Forum, requests: DataFrame) -> DataFrame:
    """Return the distinct users whose ``fname`` and ``lname`` match a request."""
    name_columns = ["fname", "lname"]
    request_keys = StagedKeys(
        requests.select(name_columns), MAX_BROADCAST_REQUEST_BYTES
    )
    return request_keys.select(forum.users, *name_columns)


def answer_id_requests(forum: Forum, requests: DataFrame) -> DataFrame:
    """Return the distinct rows matching a request's ``table_name`` and string id, ``arg``."""
    valid_requests = requests.where(
        F.col("table_name").isin([table.name for table in forum])
    )
    ids = valid_requests.select("table_name", parse_integer(F.col("arg")).alias("id"))
    request_keys = StagedKeys(
        ids, MAX_BROADCAST_REQUEST_BYTES, tables=F.collect_set("table_name")
    )

    def find_matches(table: Table) -> DataFrame:
        df = forum[table].withColumn("table_name", F.lit(table.name))
        is_requested = table.name in request_keys.totals["tables"]
        return (
            request_keys.select(df, "table_name", "id") if is_requested else df.limit(0)
        )

    return union_all(find_matches(table) for table in forum).select(
        "table_name", *MIXED_COLUMNS
    )


def answer_column_requests(forum: Forum, requests: DataFrame) -> DataFrame:
    """Run a :func:`find_by_column` lookup for each distinct ``(table_name, column_name, arg)``.

    Returns one row per request and match. The requested columns are unpivoted, so one scan and
    one join per table serve all requests. Both join keys are numeric: ``slot`` is the column's
    index, and ``key`` is the integer value or the hash of the string value.
    """
    request_columns = ["table_name", "column_name", "arg"]
    table_fields = [(table, field) for table in forum for field in table.fields]
    qualified_names = [[table.name, field.name] for table, field in table_fields]
    is_integer = F.get(F.lit([field.is_integer for _, field in table_fields]), "slot")
    join_key = F.when(is_integer, parse_integer(F.col("arg"))).otherwise(
        F.xxhash64("arg")
    )
    indexed_df = requests.select(
        *request_columns,
        _choice_index(qualified_names, F.array("table_name", "column_name")),
    )
    keyed_df = indexed_df.withColumn("key", join_key)
    request_keys = StagedKeys(
        keyed_df, MAX_BROADCAST_REQUEST_BYTES, slots=F.collect_set("slot")
    )
    requested_slots = sorted(request_keys.totals["slots"])

    def find_matches(table: Table) -> DataFrame:
        fields = {
            slot: table_fields[slot][1]
            for slot in requested_slots
            if table_fields[slot][0] == table
        }
        is_hash_collision = any_of(
            (F.col("column_name") == field.name)
            & ~F.col(field.name).eqNullSafe(F.col("arg"))
            for field in fields.values()
            if not field.is_integer
        )
        return request_keys.join(_cells(forum[table], fields), ["key", "slot"]).where(
            ~is_hash_collision
        )

    return union_all(find_matches(table) for table in forum).select(
        *request_columns, *MIXED_COLUMNS
    )


def _choice_index(choices: Sequence, value: Column) -> Column:
    """Return the zero-based index of ``value`` in ``choices`` as ``slot``, or null if not found."""
    position = F.nullifzero(F.array_position(F.lit(choices), value))
    return (position - 1).cast("int").alias("slot")


def _cells(rows: DataFrame, fields: Mapping[int, Field]) -> DataFrame:
    """Unpivot ``fields`` into ``slot`` and ``key`` columns, keeping the original columns."""
    if not fields:
        return rows.limit(0).selectExpr("0 AS slot", "0L AS key", "*")
    stack_args = ", ".join(
        f"{slot}, {field.name if field.is_integer else f'xxhash64({field.name})'}"
        for slot, field in fields.items()
    )
    return rows.selectExpr(f"stack({len(fields)}, {stack_args}) AS (slot, key)", "*")
