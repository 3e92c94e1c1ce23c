"""Streaming state helpers for deduplication, running totals and data skipping."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import any_of
from forumlake.plans.combining import union_all
from forumlake.sources.store import Store

# Maximum number of ranges in a filter on stored history.
_MAX_RANGES = 32


def with_running_counts(stream: DataFrame) -> DataFrame:
    """Union a stream with the running count of each distinct row in a batch.

    ``dropDuplicates`` would send all duplicates of a hot key to one task, whereas a count is
    pre-aggregated before the shuffle. Use :func:`summarize_deliveries` on each resulting micro-batch.

    Each file split is repartitioned first, as it may hold more rows than one task can aggregate.
    """
    repartitioned = stream.repartition(F.spark_partition_id(), *stream.columns)
    running_counts = repartitioned.groupBy(stream.columns).agg(
        F.count("*").alias("_so_far")
    )
    return union_all([stream, running_counts])


def summarize_deliveries(batch: DataFrame) -> DataFrame:
    """Deduplicate a batch, adding each row's ``deliveries`` count and ``is_new`` if not seen before."""
    deliveries = F.count_if(F.isnull("_so_far"))
    return batch.groupBy(batch.drop("_so_far").columns).agg(
        deliveries.alias("deliveries"), (deliveries == F.max("_so_far")).alias("is_new")
    )


def build_range_overlap_filter(
    spans: DataFrame, low_column: str, high_column: str
) -> Column:
    """Build a filter for rows whose range ``low_column`` to ``high_column`` may overlap a span.

    ``spans`` has two integer columns: the lower and upper bounds. Spans are merged into a few literal
    ranges, so that Parquet statistics can be used to skip history the micro-batch does not affect.
    """
    spans = spans.toDF("low", "high")
    min_low, max_low = spans.agg(F.min("low"), F.max("low")).first()
    if min_low is None:
        return F.lit(False)
    bucket = F.expr(f"low DIV {(max_low - min_low) // _MAX_RANGES + 1}")
    ranges = spans.groupBy(bucket).agg(F.min("low"), F.max("high")).collect()
    return any_of(
        (F.col(high_column) >= start) & (F.col(low_column) <= end)
        for _, start, end in ranges
    )


def increment_totals(
    store: Store, table: str, increments: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return updated totals for the keys in ``increments``, whose other columns are amounts to add."""
    sum_exprs = [
        F.sum(name).alias(name) for name in increments.columns if name not in key
    ]
    batch_totals = increments.groupBy(*key).agg(*sum_exprs)
    if table not in store:
        return batch_totals
    stored_totals = store.read(table).join(batch_totals, list(key), "left_semi")
    return (
        batch_totals.union(stored_totals.select(batch_totals.columns))
        .groupBy(*key)
        .agg(*sum_exprs)
    )
