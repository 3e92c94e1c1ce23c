"""External input feeds: save call logs, bulk loads and lookup requests.

The first column of a feed is its sequence number. Delivery is at least once and unordered,
so rows that share a sequence number are duplicates.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.plans.combining import union_all
from forumlake.plans.sizing import count_total_rows
from forumlake.schema import EDGE_TABLES, QUESTIONS, REPLIES, USERS, Table
from forumlake.sources.files import FileStream, read_validated


@dataclass(frozen=True)
class Feed:
    """An input dataset, stored as ``<name>.parquet`` in a data directory."""

    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names


@dataclass(frozen=True)
class SaveLog(Feed):
    """A feed of full rows to save to ``tables``. If there are several, each call names its target."""

    tables: tuple[Table, ...]


USER_SAVES = SaveLog(
    "user_saves",
    "seq BIGINT, saved_at TIMESTAMP, id BIGINT, fname STRING, lname STRING",
    (USERS,),
)
QUESTION_SAVES = SaveLog(
    "question_saves",
    "seq BIGINT, saved_at TIMESTAMP, id BIGINT, title STRING, body STRING, author_id BIGINT",
    (QUESTIONS,),
)
REPLY_SAVES = SaveLog(
    "reply_saves",
    "seq BIGINT, saved_at TIMESTAMP, id BIGINT, "
    "body STRING, parent_id BIGINT, question_id BIGINT, user_id BIGINT",
    (REPLIES,),
)
EDGE_SAVES = SaveLog(
    "edge_saves",
    "seq BIGINT, saved_at TIMESTAMP, table_name STRING, id BIGINT, "
    "user_id BIGINT, question_id BIGINT",
    EDGE_TABLES,
)
SAVE_LOGS = (USER_SAVES, QUESTION_SAVES, REPLY_SAVES, EDGE_SAVES)

IMPORT_ROWS = Feed(
    "import_rows",
    "seq BIGINT, batch_no BIGINT, table_name STRING, vals ARRAY<STRING>",
)
RAW_REPLIES = Feed(
    "raw_replies",
    "seq BIGINT, batch_no BIGINT, "
    "id_text STRING, body STRING, parent_text STRING, question_text STRING, user_text STRING",
)
LOOKUP_CALLS = Feed(
    "lookup_calls",
    "call_id BIGINT, finder STRING, user_id BIGINT, question_id BIGINT, "
    "table_name STRING, column_name STRING, arg STRING, fname STRING, lname STRING",
)

# Maps columns of the replies table to their names in the text export, where they differ.
RAW_REPLY_COLUMN_NAMES = {
    "id": "id_text",
    "parent_id": "parent_text",
    "question_id": "question_text",
    "user_id": "user_text",
}


def read_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed with its declared schema, validating that every file has those columns."""
    return read_validated(
        spark, f"{data_dir}/{feed.name}.parquet", StructType.fromDDL(feed.schema)
    )


def count_rows(spark: SparkSession, data_dir: str, feeds: Iterable[Feed]) -> int:
    """Count the rows of several feeds, including duplicates, without reading any column."""
    return count_total_rows(
        spark.read.schema(feed.schema).parquet(f"{data_dir}/{feed.name}.parquet")
        for feed in feeds
    )


def read_save_calls(
    spark: SparkSession, data_dir: str, logs: Iterable[SaveLog]
) -> DataFrame:
    """Union several save logs, tagging each call with its ``feed`` and target ``table_name``.

    ``table_name`` is null if the log is not allowed to write to the ``requested_table``.
    """

    def read_with_target_table(log: SaveLog) -> DataFrame:
        allowed_tables = [table.name for table in log.tables]
        requested_table = (
            F.col("table_name") if len(allowed_tables) > 1 else F.lit(allowed_tables[0])
        )
        return read_feed(spark, data_dir, log).withColumns(
            {
                "feed": F.lit(log.name),
                "requested_table": requested_table,
                "table_name": F.when(
                    requested_table.isin(allowed_tables), requested_table
                ),
            }
        )

    return union_all(read_with_target_table(log) for log in logs)


def read_stream(
    spark: SparkSession, data_dir: str, source: Feed | Table, files_per_batch: int
) -> FileStream:
    """Open a feed or an append-only table as a file stream."""
    schema = (
        StructType.fromDDL(source.schema) if isinstance(source, Feed) else source.schema
    )
    return FileStream(spark, data_dir, source.name, schema, files_per_batch)
