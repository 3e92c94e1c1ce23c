"""Scale the number of tasks with the input size so that each task stays small.

Spark shuffles into a fixed number of partitions, and sizes partitions, file splits and broadcasts
by compressed bytes. Rows of a few ids take 10 to 100 times that in a sort or hash table, so large
inputs are processed in a copy of the session with limits derived from the row count. The caller's
session is not modified, and any of its settings that are already stricter are preserved.
"""

from __future__ import annotations

from collections.abc import Iterable
from contextlib import suppress
from math import ceil

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from forumlake.plans.combining import union_all
from forumlake.plans.joins import broadcast_limit, get_size_setting
from forumlake.plans.staging import get_staged_path

# Target number of narrow rows for a task to sort or aggregate. Affects only cost.
ROWS_PER_TASK = 500_000

# Inputs of up to this many tasks' worth of rows fit in memory regardless of partitioning.
_FEW_TASKS = 4
_COMPRESSED_ROW_BYTES = 16


def with_sized_session(rows: DataFrame, num_rows: int | None = None) -> DataFrame:
    """Return ``rows`` in the :func:`sized_session` for ``num_rows`` (default: ``rows.count()``).

    DataFrames derived or staged from the result stay in that session. A join or union runs in
    the session of its left side.
    """
    session = sized_session(
        rows.sparkSession, rows.count() if num_rows is None else num_rows
    )
    return move_to_session(rows, session)


def move_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Bind ``rows`` to ``session``, which must be its current session or a copy of it."""
    if session is rows.sparkSession:
        return rows
    if path := get_staged_path(rows):
        # Re-read the files, since split sizes come from the session that opened them.
        return session.read.schema(rows.schema).parquet(path)
    return session.createDataFrame([], rows.schema).limit(0).union(rows)


def sized_session(spark: SparkSession, num_rows: int) -> SparkSession:
    """Return a copy of ``spark`` with :func:`sized_settings`, or ``spark`` itself if none apply."""
    overrides = sized_settings(spark, num_rows)
    if not overrides:
        return spark
    new_session = spark.newSession()
    for name, value in (
        spark.conf.getAll | overrides
    ).items() - new_session.conf.getAll.items():
        # The session config may include application-level settings, which cannot be set at runtime.
        with suppress(AnalysisException):
            new_session.conf.set(name, value)
    return new_session


def sized_settings(spark: SparkSession, num_rows: int) -> dict[str, str]:
    """Return the config overrides that keep tasks small in stages of ``num_rows`` rows."""
    if num_rows <= _FEW_TASKS * ROWS_PER_TASK:
        return {}
    task_bytes = ROWS_PER_TASK * _COMPRESSED_ROW_BYTES
    limits = {
        "spark.sql.files.maxPartitionBytes": task_bytes,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": task_bytes,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": 2 * task_bytes,
        # A row may compress to less than one byte on disk.
        "spark.sql.autoBroadcastJoinThreshold": ROWS_PER_TASK // 2,
    }
    overrides = {
        name: limit
        for name, limit in limits.items()
        if get_size_setting(spark, name) > limit
    }
    if "spark.sql.autoBroadcastJoinThreshold" in overrides:
        # AQE uses actual runtime sizes, so it keeps its existing threshold.
        overrides["spark.sql.adaptive.autoBroadcastJoinThreshold"] = broadcast_limit(
            spark
        )
    if (
        not 0
        < int(spark.conf.get("spark.sql.files.maxRecordsPerFile"))
        <= ROWS_PER_TASK
    ):
        overrides["spark.sql.files.maxRecordsPerFile"] = ROWS_PER_TASK
    num_partitions = ceil(num_rows / ROWS_PER_TASK)
    if int(spark.conf.get("spark.sql.shuffle.partitions")) < num_partitions:
        overrides["spark.sql.shuffle.partitions"] = num_partitions
    initial_partitions_key = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
    if (
        int(spark.conf.get(initial_partitions_key, None) or num_partitions)
        < num_partitions
    ):
        overrides[initial_partitions_key] = num_partitions
    return {name: str(value) for name, value in overrides.items()}


def sized_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the shuffle partition count for ``num_rows`` rows, at least the session's setting."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        ceil(num_rows / ROWS_PER_TASK),
    )


def count_total_rows(dfs: Iterable[DataFrame]) -> int:
    """Count the rows of several DataFrames in one job. Plain table scans read no columns."""
    return union_all(df.select() for df in dfs).count()
