"""Shared helpers for jobs that write output."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans.joins import skew_join
from forumlake.plans.staging import get_shared_folder, stage_and_measure, staging_scope
from forumlake.schema import Table
from forumlake.sources.forum import Forum
from forumlake.sources.store import Replace, Store

logger = logging.getLogger(__name__)


@contextmanager
def writing_to(spark: SparkSession, out_dir: str | None) -> Iterator[Store]:
    """Open a job's output store. Data staged inside the block is released on exit."""
    store = Store(
        spark, out_dir or f"{get_shared_folder(spark)}/forumlake-output-{uuid4().hex}"
    )
    logger.info("writing to %s, which is at version %d", store.path, store.version)
    with staging_scope(spark):
        yield store


def commit_and_read(store: Store, table_name: str, df: DataFrame) -> DataFrame:
    """Overwrite a table with ``df`` and read it back."""
    store.commit(Replace(table_name, df))
    return store.read(table_name)


def get_or_copy_tables(
    store: Store, forum: Forum, tables: Iterable[Table]
) -> dict[Table, DataFrame]:
    """Read ``tables`` from the store, first copying any missing ones from ``forum``."""
    tables = list(tables)
    writes = [
        Replace(table.name, forum[table]) for table in tables if table.name not in store
    ]
    if writes:
        store.commit(*writes)
    return {table: store.read(table.name) for table in tables}


def filter_unprocessed(
    store: Store, tracking_table: str, df: DataFrame, key_columns: Sequence[str]
) -> DataFrame | None:
    """Drop rows already recorded in ``tracking_table``; return ``None`` if that leaves no rows."""
    if tracking_table not in store:
        return df
    pending_df = skew_join(
        df, store.read(tracking_table).select(*key_columns), key_columns, "left_anti"
    )
    pending_df, counts = stage_and_measure(pending_df, rows=F.count("*"))
    logger.info("%d rows are not in %s yet", counts["rows"], tracking_table)
    return pending_df if counts["rows"] else None
