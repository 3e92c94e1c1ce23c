"""Combining DataFrames: unions, last-write-wins deduplication and upserts."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Optional boolean tombstone column: when true, the change deletes its key instead of writing it.
DELETED_COLUMN = "_deleted"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding each one's name in a leading column called ``label_col``."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def latest_per_key(df: DataFrame, key_cols: Sequence[str], order_col: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest ``order_col``.

    Uses an aggregate rather than a window, so hot keys are partially aggregated before the shuffle.
    """
    value_cols = [name for name in df.columns if name not in key_cols]
    latest = df.groupBy(*key_cols).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest")
    )
    return latest.select(*key_cols, "_latest.*")


def upsert(target: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Merge ``changes``, which must have at most one row per non-null key, into ``target``."""
    unchanged = target.join(changes.select(*key_cols), list(key_cols), "left_anti")
    if DELETED_COLUMN in changes.columns:
        changes = changes.where(~F.col(DELETED_COLUMN).eqNullSafe(True))
    return unchanged.select(target.columns).union(changes.select(target.columns))
