"""Schemas of the five forum tables, shared by reads, writes and validation."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType

INTEGER = LongType()
TEXT = StringType()


@dataclass(frozen=True)
class Field:
    """A table column. Writes enforce ``required``; ``width`` and ``refers_to`` are only audited."""

    name: str
    type: DataType
    required: bool = True
    width: int | None = None
    refers_to: str | None = None

    @property
    def is_integer(self) -> bool:
        return self.type == INTEGER


# The primary key of every table. It is generated for new rows that omit it.
ID = Field("id", INTEGER, required=False)


@dataclass(frozen=True)
class Table:
    """A table definition: the primary key ``id`` followed by the non-key columns in ``values``."""

    name: str
    values: tuple[Field, ...]

    @property
    def fields(self) -> tuple[Field, ...]:
        return (ID, *self.values)

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def value_columns(self) -> list[str]:
        return [field.name for field in self.values]

    @property
    def required_columns(self) -> list[str]:
        return [field.name for field in self.values if field.required]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    def field(self, name: str) -> Field:
        """Return the column called ``name``, or raise ``ValueError``."""
        for field in self.fields:
            if field.name == name:
                return field
        raise ValueError(
            f"{self.name} has no column {name!r}; it has {', '.join(self.columns)}"
        )


USERS = Table(
    "users",
    (
        Field("fname", TEXT, width=255),
        Field("lname", TEXT, width=255),
    ),
)
QUESTIONS = Table(
    "questions",
    (
        Field("title", TEXT, width=255),
        Field("body", TEXT, width=1023),
        Field("author_id", INTEGER, refers_to="users"),
    ),
)
FOLLOWS = Table(
    "question_followers",
    (
        Field("question_id", INTEGER, refers_to="questions"),
        Field("user_id", INTEGER, refers_to="users"),
    ),
)
REPLIES = Table(
    "replies",
    (
        Field("body", TEXT, width=1023),
        Field("parent_id", INTEGER, required=False, refers_to="replies"),
        Field("question_id", INTEGER, refers_to="questions"),
        Field("user_id", INTEGER, refers_to="users"),
    ),
)
LIKES = Table(
    "question_likes",
    (
        Field("user_id", INTEGER, refers_to="users"),
        Field("question_id", INTEGER, refers_to="questions"),
    ),
)

TABLES = (USERS, QUESTIONS, FOLLOWS, REPLIES, LIKES)
EDGE_TABLES = (FOLLOWS, LIKES)

# Column order for results that combine rows from all five tables.
MIXED_COLUMNS = (
    "id",
    "fname",
    "lname",
    "title",
    "body",
    "author_id",
    "parent_id",
    "question_id",
    "user_id",
)


def require_columns(
    actual: Sequence[str], expected: Iterable[str], source: str
) -> None:
    """Raise ``ValueError`` listing any expected columns that are missing from ``source``."""
    missing = [name for name in expected if name not in actual]
    if missing:
        raise ValueError(
            f"{source} lacks {', '.join(missing)}; it has {', '.join(actual)}"
        )
