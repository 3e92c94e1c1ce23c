"""Generate SQL statements that rebuild the application database from the forum tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.schema import ID, QUESTIONS, REPLIES, Field, Table

# Column name overrides for the application schema.
APPLICATION_COLUMN_NAMES = {
    QUESTIONS: {"author_id": "author"},
    REPLIES: {"parent_id": "parent", "question_id": "question", "user_id": "user"},
}


def create_statement(table: Table) -> str:
    """Build a ``CREATE TABLE`` statement, omitting foreign keys since references may dangle."""

    def build_column_definition(field: Field) -> str:
        string_type = f"VARCHAR({field.width})" if field.width else "TEXT"
        sql_type = "INTEGER" if field.is_integer else string_type
        constraint = (
            " PRIMARY KEY" if field == ID else " NOT NULL" if field.required else ""
        )
        return f"{_application_column_name(table, field)} {sql_type}{constraint}"

    return f"CREATE TABLE {table.name} ({', '.join(map(build_column_definition, table.fields))});"


def insert_statements(df: DataFrame, table: Table) -> DataFrame:
    """Return each row's ``id`` and its SQL insert ``statement``. Does not shuffle."""
    column_list = ", ".join(
        _application_column_name(table, field) for field in table.fields
    )
    values = F.concat_ws(", ", *map(_sql_literal, table.fields))
    statement = F.concat(
        F.lit(f"INSERT INTO {table.name} ({column_list}) VALUES ("), values, F.lit(");")
    )
    return df.select("id", statement.alias("statement"))


def _application_column_name(table: Table, field: Field) -> str:
    return APPLICATION_COLUMN_NAMES.get(table, {}).get(field.name, field.name)


def _sql_literal(field: Field) -> Column:
    value, quote = F.col(field.name), F.lit("'")
    if not field.is_integer:
        value = F.concat(quote, F.replace(value, quote, F.lit("''")), quote)
    return F.coalesce(value.cast("string"), F.lit("NULL"))
