"""Aggregate and join in a single shuffle, with skew handling for hot keys."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.plans.joins import (
    broadcast_limit,
    estimated_bytes,
    with_hash_join_hint,
    get_size_setting,
    skew_join,
)
from forumlake.plans.sizing import sized_partitions, count_total_rows

# Cap on the number of hot keys, regardless of table size. Spark's freqItems finds no rarer keys.
MAX_HOT_KEYS = 10_000

Reduce = Callable[[DataFrame], DataFrame]


def reduce_and_join(
    df: DataFrame, reduce_fn: Reduce, lookup: DataFrame, on: str, how: str = "inner"
) -> DataFrame:
    """Compute ``skew_join(reduce_fn(df), lookup, on, how)`` with one shuffle instead of two.

    ``reduce_fn`` must group by columns that include the integer column ``on``, so rows partitioned
    by ``on`` can be aggregated and joined without another shuffle. Hot keys would skew those
    partitions, so their rows are partitioned by the full grouping key instead, and their few
    matching lookup rows are replicated to every task.

    The key column is scanned eagerly to detect hot keys. Which keys are hot affects only cost.
    """
    spark = df.sparkSession
    if estimated_bytes(lookup) <= get_size_setting(
        spark, "spark.sql.autoBroadcastJoinThreshold"
    ):
        return skew_join(reduce_fn(df), lookup, on, how)
    # A task holds its groups twice, in the partial and in the final aggregate.
    num_partitions = sized_partitions(spark, 2 * count_total_rows([df, lookup]))
    is_hot = _is_hot_key(df, on, num_partitions)
    hot_joined = _join_hot_keys(
        reduce_fn(df.where(is_hot)), lookup.where(is_hot), on, how, num_partitions
    )
    cold_groups = reduce_fn(df.where(~is_hot).repartition(num_partitions, on))
    return hot_joined.unionByName(
        cold_groups.join(with_hash_join_hint(lookup, spark), on, how)
    )


def _join_hot_keys(
    groups: DataFrame, lookup: DataFrame, on: str, how: str, num_partitions: int
) -> DataFrame:
    """Broadcast the small ``lookup``, or use a salted join if the session disables broadcasts."""
    if broadcast_limit(groups.sparkSession) > 0:
        return skew_join(groups, F.broadcast(lookup), on, how)
    salted = groups.withColumn(
        "_salt", F.pmod(F.xxhash64(*groups.columns), F.lit(num_partitions))
    )
    replicated = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), F.lit(num_partitions - 1)))
    )
    return skew_join(salted, replicated, [on, "_salt"], how).drop("_salt")


def _is_hot_key(df: DataFrame, key: str, num_partitions: int) -> Column:
    """Match nulls and keys with over a quarter of a partition's rows. May have false positives."""
    (frequent_keys,) = df.freqItems(
        [key], 1 / min(4 * num_partitions, MAX_HOT_KEYS)
    ).first()
    in_list = ", ".join(f"{value}L" for value in sorted(set(frequent_keys) - {None}))
    return F.isnull(key) | F.expr(f"{key} IN ({in_list})" if in_list else "false")
