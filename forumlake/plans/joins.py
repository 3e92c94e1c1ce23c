"""Join helpers that keep partitions balanced when join keys are skewed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Approximate maximum number of matches per row in one task of a many-to-many join.
TILE_ROWS = 500


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    row_id: str | None = None,
    nulls_by: str | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to ``lookup``, which has few rows per key.

    Adaptive query execution (AQE) broadcasts ``lookup`` if it is small at runtime, and otherwise
    splits skewed partitions of ``rows`` across tasks. However, it silently skips the split when the
    join shares its shuffle with an adjacent aggregate or window on the same key. Joining on an
    expression equivalent to the key gives the join its own shuffle, which can be split.

    AQE detects skew by compressed size, and identical rows compress to almost nothing. If those may
    be common, set ``row_id`` to a unique column to carry through the shuffle even if it is unused.

    A ``left`` join keeps rows with a null key and would send them all to one task. If those are
    common, set ``nulls_by`` to a column of the first key's type to distribute them by instead.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. The columns of ``rows`` come
    first, in their original order.
    """
    first_key, *other_keys = [on] if isinstance(on, str) else on
    lookup_keys = {key: f"_lookup_{key}" for key in (first_key, *other_keys)}
    left_key_expr = (
        f"coalesce({first_key}, {nulls_by})"
        if nulls_by
        else f"greatest({first_key}, {first_key})"
    )
    conditions = [
        f"{first_key} IS NOT NULL",
        f"{left_key_expr} = greatest({lookup_keys[first_key]}, {lookup_keys[first_key]})",
        *(f"{key} = {lookup_keys[key]}" for key in other_keys),
    ]
    if row_id:
        # Always true, but references both sides, so the column cannot be pruned before the join.
        conditions.append(f"hash({row_id}, {lookup_keys[first_key]}) % 2 < 2")
    joined = rows.join(
        lookup.withColumnsRenamed(lookup_keys), F.expr(" AND ".join(conditions)), how
    )
    return joined.drop(*lookup_keys.values()) if how in ("inner", "left") else joined


def with_hash_join_hint(lookup: DataFrame, spark: SparkSession) -> DataFrame:
    """Hint a shuffle hash join that builds on ``lookup`` and streams the other side unsorted.

    The hash table cannot spill, so ``lookup`` must have few rows per key and ``spark`` must have
    enough shuffle partitions. A lookup estimated to fit the broadcast threshold is still broadcast.
    """
    if estimated_bytes(lookup) <= get_size_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return lookup
    return lookup.hint("shuffle_hash")


def tiled_join(rows: DataFrame, right: DataFrame, on: str) -> DataFrame:
    """Run a salted inner join of two DataFrames that may both have many rows per key.

    AQE detects skew by input size, which says little about the output of a many-to-many join. Each
    key in ``right`` is therefore salted into tiles of about ``TILE_ROWS`` rows, and ``rows`` is
    replicated to every tile of its key. Keys with few matches have one tile and are not replicated.
    """
    tile_counts = right.groupBy(on).agg(
        F.ceil(F.count("*") / TILE_ROWS).alias("_tiles")
    )
    salt = F.pmod(F.xxhash64(*right.columns), F.col("_tiles"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_tiles") - 1))
    salted = skew_join(right, tile_counts, on).select(
        *right.columns, salt.alias("_tile")
    )
    replicated = skew_join(rows, tile_counts, on).select(
        *rows.columns, all_salts.alias("_tile")
    )
    return skew_join(
        repartition_for_fanout(replicated, replicated.columns), salted, [on, "_tile"]
    ).drop("_tile")


def repartition_for_fanout(rows: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Repartition explicitly so AQE does not coalesce rows that are about to fan out."""
    return rows.repartition(
        int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), *partition_by
    )


def repartition_if_small(rows: DataFrame) -> DataFrame:
    """Repartition a table across all cores if it fits in a single input partition."""
    spark = rows.sparkSession
    if (
        estimated_bytes(rows)
        > spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    ):
        return rows
    return rows.repartition(spark.sparkContext.defaultParallelism)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the size estimate Spark uses to plan joins; for a table, its total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def broadcast_limit(spark: SparkSession) -> int:
    """Return the session's adaptive broadcast threshold in bytes, or -1 if it is disabled."""
    config_key = "spark.sql.adaptive.autoBroadcastJoinThreshold"
    if spark.conf.get(config_key, None) is None:
        return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return get_size_setting(spark, config_key)


def get_size_setting(spark: SparkSession, name: str) -> int:
    """Return a size setting such as ``"64m"`` in bytes, or -1 if it is negative."""
    value = spark.conf.get(name)
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    return -1 if value.startswith("-") else java_utils.byteStringAsBytes(value)
