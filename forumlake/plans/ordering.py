"""Top-k, row numbering and running totals that never sort a whole group in one task.

``order_by`` must have no ties within a group, so that retried tasks produce the same output.
``group_by`` columns must not be null.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from forumlake.plans.staging import stage

Order = Sequence[Column | str]

# Spark only applies a window group limit before the shuffle for limits up to this setting.
_GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def top_k_rows(rows: DataFrame, order_by: Order, count: int) -> DataFrame:
    """Return the top ``count`` rows, with their 1-based rank in ``place``.

    Each task computes a local top-k, so only those rows are merged and only the result is ranked.
    """
    top_rows = rows.orderBy(*order_by).limit(count)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order_by)))


def top_k_per_group(
    rows: DataFrame, group_by: Sequence[str], order_by: Order, count: int
) -> DataFrame:
    """Return the top ``count`` rows of each group, with their 1-based rank in ``place``.

    Each task emits at most ``count`` rows per group, regardless of the group's size.
    """
    if count <= int(rows.sparkSession.conf.get(_GROUP_LIMIT_SETTING)):
        rank = F.row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
        return rows.withColumn("place", rank).where(F.col("place") <= count)
    top_rows = number_rows(rows, order_by, "place", group_by).where(
        F.col("place") <= count
    )
    return top_rows.withColumn("place", F.col("place").cast("int"))


def number_rows(
    rows: DataFrame, order_by: Order, output_column: str, group_by: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive 1-based row numbers in ``output_column``, per group or globally.

    The rows are range-partitioned and sorted, so a large group spans many partitions. A row's
    number is its position in its partition plus its group's row count in all preceding partitions.
    """
    partitioned = stage(
        rows.repartitionByRange(*group_by, *order_by)
        .sortWithinPartitions(*group_by, *order_by)
        .withColumns(
            {"_slice": F.spark_partition_id(), "_at": F.monotonically_increasing_id()}
        )
    )
    partition_stats = partitioned.groupBy("_slice", *group_by).agg(
        F.count("*").alias("_size"), F.min("_at").alias("_start")
    )
    offset = (
        F.coalesce(F.sum("_size").over(_preceding_slices_window(group_by)), F.lit(0))
        - F.col("_start")
        + 1
    )
    # Staging exposes the offsets' true size, so with few groups the join does not shuffle the rows.
    offsets = stage(partition_stats.select("_slice", *group_by, offset.alias("_shift")))
    joined = partitioned.join(offsets, ["_slice", *group_by])
    return joined.select(
        *rows.columns, (F.col("_at") + F.col("_shift")).alias(output_column)
    )


def running_totals(
    rows: DataFrame,
    amounts: Mapping[str, Column],
    order_by: Order,
    group_by: Sequence[str] = (),
) -> DataFrame:
    """Add a cumulative sum of each named amount per group, including the current row.

    Uses range partitioning like :func:`number_rows`. Only a partition's first group can start in an
    earlier one, so there is at most one carry-over row per partition, and those are broadcast.
    """
    partitioned = stage(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", F.spark_partition_id()
        )
    )
    subtotals = partitioned.groupBy("_slice", *group_by).agg(
        *(F.sum(amount).alias(name) for name, amount in amounts.items())
    )
    preceding_window = _preceding_slices_window(group_by)
    offset = F.struct(
        *(F.sum(name).over(preceding_window).alias(name) for name in amounts)
    )
    offsets = subtotals.select(
        "_slice",
        *group_by,
        F.when(F.count("*").over(preceding_window) > 0, offset).alias("_carry"),
    ).dropna(subset="_carry")

    partition_window = Window.partitionBy("_slice", *group_by).orderBy(*order_by)
    running_window = partition_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = [
        (
            F.zeroifnull(F.col("_carry")[name]) + F.sum(amount).over(running_window)
        ).alias(name)
        for name, amount in amounts.items()
    ]
    joined = partitioned.join(F.broadcast(offsets), ["_slice", *group_by], "left")
    return joined.select(*rows.columns, *totals)


def _preceding_slices_window(group_by: Sequence[str]) -> WindowSpec:
    window = Window.partitionBy(*group_by).orderBy("_slice")
    return window.rowsBetween(Window.unboundedPreceding, -1)
