"""Column expressions for parsing and validating row values."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from forumlake.schema import Field, Table

# An optional sign and ASCII digits, with plain spaces allowed around them.
INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"


def parse_integer(text: Column) -> Column:
    """Parse a 64-bit integer, or return null. Stricter than a cast, which also accepts tabs."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_field(field: Field, text: Column) -> Column:
    """Parse ``text`` as the type of ``field``. String fields are returned unchanged."""
    return parse_integer(text) if field.is_integer else text


def missing_required_columns(table: Table) -> Column:
    """Return an array of the required column names of ``table`` that are null in the row."""
    missing_names = [
        F.when(F.col(name).isNull(), name) for name in table.required_columns
    ]
    return F.array_compact(F.array(*missing_names).cast("array<string>"))


def has_required_values(table: Table) -> Column:
    """Return true if all required columns of ``table`` are non-null in the row."""
    return ~any_of(F.col(name).isNull() for name in table.required_columns)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine the conditions with OR, returning false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def switch_on_table(exprs_by_table: Mapping[Table, Column]) -> Column:
    """Select the expression matching the row's ``table_name``, or null if none matches."""
    table_name = F.col("table_name")
    return F.coalesce(
        *(
            F.when(table_name == table.name, expr)
            for table, expr in exprs_by_table.items()
        )
    )


def has_multiple_values(value: Column) -> Column:
    """Aggregate to true if ``value`` has at least two distinct non-null values."""
    return F.min(value) != F.max(value)
