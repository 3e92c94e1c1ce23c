"""Helpers for building test inputs and comparing results."""

from __future__ import annotations

from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from forumlake import TABLES, Forum
from forumlake.jobs import sql
from forumlake.sources import feeds

FEEDS = (*feeds.SAVE_LOGS, feeds.IMPORT_ROWS, feeds.RAW_REPLIES, feeds.LOOKUP_CALLS)
SCHEMAS = {feed.name: feed.schema for feed in FEEDS} | {
    table.name: ", ".join(
        f"{field.name} {field.type.simpleString()}" for field in table.fields
    )
    for table in TABLES
}
ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}

# A small synthetic gardening forum. One (user, question) like appears eight times.
GARDEN_TABLES = {
    "users": [(1, "Ari", "Stone"), (2, "Bo", "Rivers"), (3, "Cam", "Fields")],
    "questions": [
        (1, "When do I prune roses?", "Mine are overgrown.", 2),
        (2, "Why are my leaves yellow?", "I water daily.", 3),
        (3, "Which soil suits basil?", "It grows indoors.", 1),
    ],
    "question_followers": [
        (1, 1, 1),
        (2, 1, 2),
        (3, 1, 3),
        (4, 2, 1),
        (5, 2, 2),
        (6, 3, 2),
        (7, 3, 3),
    ],
    "replies": [
        (1, "In late winter. ", None, 1, 1),
        (2, "Even after a frost?", 1, 1, 3),
        (3, "That's too much water.", None, 2, 2),
    ],
    "question_likes": [
        *[(1, 1, 1), (2, 1, 2), (3, 1, 3), (4, 2, 1), (5, 2, 2)],
        *[(like_id, 3, 2) for like_id in range(6, 14)],
        (14, 3, 3),
    ],
}


def create_cluster_like_session(spark):
    """Return a non-UTC session with auto-broadcast joins and partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "4")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


def create_arrow_table(schema: str, rows) -> pa.Table:
    fields = [column.split() for column in SCHEMAS.get(schema, schema).split(", ")]
    arrow_schema = pa.schema(
        [(name, ARROW_TYPES[dtype.lower()]) for name, dtype in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark, schema: str, rows):
    """Build a DataFrame. ``schema`` is a DDL string or the name of a table or feed."""
    return spark.createDataFrame(create_arrow_table(schema, rows))


def create_garden_forum(spark, **extra_rows) -> Forum:
    """Return the gardening forum with extra rows appended to the named tables."""
    return Forum(
        lambda table: create_df(
            spark,
            table.name,
            GARDEN_TABLES[table.name] + extra_rows.get(table.name, []),
        )
    )


def write_data_dir(data_dir: Path, tables) -> str:
    """Append one Parquet file to each named table or feed in a data directory."""
    for name, rows in tables.items():
        table_dir = data_dir / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            create_arrow_table(name, rows),
            table_dir / f"{len(list(table_dir.iterdir()))}.parquet",
        )
    return str(data_dir)


def collect_sorted_rows(result, *columns) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table in sorted order, nulls first."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    table = table.select(list(columns)) if columns else table
    rows = [
        tuple(_list_to_tuple(value) for value in row.values())
        for row in table.to_pylist()
    ]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def run_duckdb_query(data_dir: str, query: str) -> pa.Table:
    """Run a SQL query in DuckDB over the tables in a data directory."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                conn.read_parquet(str(files)).create_view(name)
        return conn.sql(query).to_arrow_table()


def assert_matches_sql(result, job_name: str, data_dir: str) -> None:
    """Assert that a job's column names and rows, including duplicates, match its reference SQL."""
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_duckdb_query(data_dir, sql.get_job_queries()[job_name])
    assert actual.column_names == expected.column_names
    if any(pa.types.is_floating(dtype) for dtype in actual.schema.types):
        assert collect_sorted_rows(actual) == [
            tuple(map(_approx_if_float, row)) for row in collect_sorted_rows(expected)
        ]
    else:
        actual_counts = Counter(collect_sorted_rows(actual))
        expected_counts = Counter(collect_sorted_rows(expected))
        assert (
            list(actual_counts - expected_counts)[:5],
            list(expected_counts - actual_counts)[:5],
        ) == ([], [])


@contextmanager
def work_done(spark):
    """Yield a dict that is filled on exit with metrics for the stages run inside the block.

    ``read`` and ``shuffled`` are the total input and shuffle write records, and ``shuffled_bytes``
    is the total shuffle write size. ``busiest`` and ``most_sent`` are the maximum shuffle read
    and shuffle write records of any single task.
    """
    scala_context = spark.sparkContext._jsc.sc()
    metrics = Counter()
    max_quantile = spark.sparkContext._gateway.new_array(spark._jvm.double, 1)
    max_quantile[0] = 1.0

    def run_marker_stage() -> int:
        spark.sparkContext.setJobGroup(job_group := uuid4().hex, "")
        spark.range(1).toArrow()
        scala_context.clearJobGroup()
        scala_context.listenerBus().waitUntilEmpty()
        tracker = spark.sparkContext.statusTracker()
        return tracker.getJobInfo(tracker.getJobIdsForGroup(job_group)[0]).stageIds[0]

    start_stage_id = run_marker_stage()
    yield metrics
    for stage_id in range(start_stage_id + 1, run_marker_stage()):
        if spark.sparkContext.statusTracker().getStageInfo(stage_id):
            stage_data = scala_context.statusStore().lastStageAttempt(stage_id)
            metrics.update(
                read=stage_data.inputRecords(),
                shuffled=stage_data.shuffleWriteRecords(),
            )
            metrics.update(shuffled_bytes=stage_data.shuffleWriteBytes())
            task_summary = scala_context.statusStore().taskSummary(
                stage_id, stage_data.attemptId(), max_quantile
            )
            if task_summary.isDefined():
                max_records_read = (
                    task_summary.get().shuffleReadMetrics().readRecords().head()
                )
                metrics["busiest"] = max(metrics["busiest"], max_records_read)
                max_records_written = (
                    task_summary.get().shuffleWriteMetrics().writeRecords().head()
                )
                metrics["most_sent"] = max(metrics["most_sent"], max_records_written)


def precompute_in_parallel(request, func):
    """Submit ``func(**params)`` for every selected test that uses the requesting fixture.

    Small Spark jobs spend most of their time waiting, so running them concurrently speeds up the
    suite considerably. Yields a function that takes a test's parameters and waits for its result.
    """
    cases = dict.fromkeys(
        frozenset(test.callspec.params.items())
        for test in request.session.items
        if test.module is request.module and request.fixturename in test.fixturenames
    )
    with ThreadPoolExecutor(max_workers=8) as pool:
        futures = {case: pool.submit(func, **dict(case)) for case in cases}
        yield lambda **params: futures[frozenset(params.items())].result()
        pool.shutdown(cancel_futures=True)


def _approx_if_float(value):
    return pytest.approx(value, rel=1e-9) if isinstance(value, float) else value


def _list_to_tuple(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return tuple(value) if isinstance(value, list) else value
