"""A container for the five forum tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans.sizing import sized_session, count_total_rows
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, REPLIES, TABLES, USERS, Table
from forumlake.sources.files import read_validated
from forumlake.sources.store import Store


class Forum(Mapping[Table, DataFrame]):
    """Maps each table to its DataFrame, which ``loader`` loads lazily on first access."""

    def __init__(
        self, loader: Callable[[Table], DataFrame], tables: Iterable[Table] = TABLES
    ):
        self._load = cache(loader)
        self._tables = {table.name: table for table in tables}

    @classmethod
    def read(cls, spark: SparkSession, data_dir: str) -> Forum:
        """Read a directory of ``<table>.parquet`` datasets, or the output directory of a job."""
        store = Store(spark, data_dir)

        def load_table(table: Table) -> DataFrame:
            if table.name in store:
                return store.read(table.name).select(table.columns)
            return read_validated(
                spark, f"{data_dir}/{table.name}.parquet", table.schema
            )

        return cls(load_table)

    @classmethod
    def read_sized(
        cls, spark: SparkSession, data_dir: str, sizing_tables: Iterable[Table] = TABLES
    ) -> Forum:
        """Read a directory in a session sized for the total row count of ``sizing_tables``.

        File splits are determined by the session that opened the files, so sizing a DataFrame
        afterwards would not change the size of its scan partitions.
        """
        forum = cls.read(spark, data_dir)
        session = sized_session(
            spark, count_total_rows(forum[table] for table in sizing_tables)
        )
        return forum if session is spark else cls.read(session, data_dir)

    @classmethod
    def of(cls, tables: Mapping[Table, DataFrame]) -> Forum:
        """Wrap existing DataFrames for any set of tables. Each must have its declared columns."""
        return cls(lambda table: tables[table].select(table.columns), tables)

    def __getitem__(self, table: Table) -> DataFrame:
        return self._load(table)

    def __iter__(self) -> Iterator[Table]:
        return iter(self._tables.values())

    def __len__(self) -> int:
        return len(self._tables)

    @property
    def users(self) -> DataFrame:
        return self[USERS]

    @property
    def questions(self) -> DataFrame:
        return self[QUESTIONS]

    @property
    def follows(self) -> DataFrame:
        return self[FOLLOWS]

    @property
    def replies(self) -> DataFrame:
        return self[REPLIES]

    @property
    def likes(self) -> DataFrame:
        return self[LIKES]

    def table(self, name: str) -> Table:
        return self._tables[name]

    def ids(self, table: Table, alias: str) -> DataFrame:
        """Return the primary keys of a table as a single column named ``alias``."""
        return self[table].select(F.col("id").alias(alias))
