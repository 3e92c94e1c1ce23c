"""Weighted PageRank by power iteration over a fixed sparse matrix.

Each score is a base shared by all nodes plus a bonus that only nodes with incoming edges have. The
vector stores the bonuses, and the base under a null id. Teleportation and dangling nodes both
contribute to the base, so no iteration needs a global sum first. All edges from nodes that have
only the base are aggregated into one matrix entry per target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.plans.combining import union_all
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import release, stage, stage_and_measure

# Approximate sizes of a source's salted slices and of the cached matrix partitions.
EDGES_PER_SLICE = 100_000
EDGES_PER_PARTITION = 2_000_000

# Checkpoint interval: at most this many iterations are recomputed after an executor is lost.
ITERATIONS_PER_STAGE = 5


def pagerank(
    nodes: DataFrame, edges: DataFrame, damping: float, iterations: int
) -> DataFrame:
    """Compute a ``score`` for each ``node`` from edges with ``source``, ``target`` and ``weight``.

    Scores start uniform and always sum to 1; dangling nodes distribute theirs across all nodes.
    The matrix is partitioned once, and an iteration shuffles only the vector and its partial sums.
    """
    num_nodes = nodes.count()
    edges, counts = stage_and_measure(edges, edges=F.count("*"))
    if not counts["edges"]:
        return nodes.select(
            "node", F.try_divide(F.lit(1), F.lit(num_nodes)).alias("score")
        )

    entries, vector = _build_matrix_and_initial_vector(edges, num_nodes, damping)
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    matrix = (
        stage(_with_sender_key(entries))
        .repartition(
            max(parallelism, counts["edges"] // EDGES_PER_PARTITION), "sender", "slice"
        )
        .sortWithinPartitions("sender", "slice")
        .persist()
    )
    try:
        for completed in range(0, iterations, ITERATIONS_PER_STAGE):
            previous_vector = vector
            for _ in range(min(ITERATIONS_PER_STAGE, iterations - completed)):
                vector = _multiply(matrix, vector)
            vector = stage(vector)
            if completed:
                release(previous_vector)
    finally:
        matrix.unpersist()

    base = vector.where("node IS NULL").select("value").scalar()
    score = base + F.zeroifnull("value")
    return nodes.join(vector, "node", "left").select("node", score.alias("score"))


def _build_matrix_and_initial_vector(
    edges: DataFrame, num_nodes: int, damping: float
) -> tuple[DataFrame, DataFrame]:
    """Return the transition matrix and the initial vector.

    Each matrix entry holds the ``factor`` from one ``slice`` of a ``source`` to a ``node``. It also
    holds that node's number of ``slices``, so the next iteration can replicate its value to each.
    """
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    node_stats, totals = stage_and_measure(
        endpoints.groupBy("node").agg(
            F.sum("weight").alias("sent"),
            (F.count("weight") < F.count("*")).alias("is_target"),
            (F.floor(F.count("weight") / EDGES_PER_SLICE) + 1).alias("slices"),
        ),
        senders=F.count("sent"),
        targets=F.count_if("is_target"),
    )
    base_slices = F.lit(totals["targets"] // EDGES_PER_SLICE + 1).cast("bigint")
    base_columns = [
        F.lit(None).cast("bigint").alias("node"),
        base_slices.alias("slices"),
    ]

    # Each edge propagates a fraction of the base, and of its source's bonus if it has one.
    carries_bonus = F.explode(F.array_distinct(F.array(F.lit(False), "is_target")))
    num_slices = F.when(F.col("carries_bonus"), F.col("slices")).otherwise(base_slices)
    edge_entries = (
        skew_join(edges, node_stats.withColumnRenamed("node", "source"), "source")
        .withColumn("carries_bonus", carries_bonus)
        .groupBy(
            F.when(F.col("carries_bonus"), F.col("source")).alias("source"),
            F.pmod(F.xxhash64("target"), num_slices).alias("slice"),
            F.col("target").alias("node"),
        )
        .agg(F.sum(damping * F.col("weight") / F.col("sent")).alias("factor"))
    )
    # Score that is not propagated along edges is distributed uniformly, so it goes to the base.
    teleport_probability = F.when(F.col("sent").isNull(), 1.0).otherwise(1 - damping)
    bonus_to_base = node_stats.where("is_target").select(
        F.col("node").alias("source"),
        *base_columns,
        (teleport_probability / num_nodes).alias("factor"),
    )
    base = edges.sparkSession.range(1, numPartitions=1).select(*base_columns)
    base_to_base = base.withColumn(
        "factor", F.lit(1 - damping * totals["senders"] / num_nodes)
    )

    target_entries = skew_join(
        edge_entries, node_stats.select("node", "slices"), "node"
    )
    entries = union_all([target_entries, bonus_to_base, base_to_base]).fillna(
        0, ["slice"]
    )
    return entries, base.withColumn("value", F.lit(1 / num_nodes))


def _with_sender_key(rows: DataFrame) -> DataFrame:
    """Build a non-null join key from ``source`` and ``slice``. The base gets negative slices."""
    key_exprs = {
        "sender": "coalesce(source, 0)",
        "slice": "if(source IS NULL, -1 - slice, slice)",
    }
    return rows.withColumns(
        {name: F.expr(expr) for name, expr in key_exprs.items()}
    ).drop("source")


def _multiply(matrix: DataFrame, vector: DataFrame) -> DataFrame:
    salted_vector = vector.selectExpr(
        "node AS source", "explode(sequence(0, slices - 1)) AS slice", "value"
    )
    return (
        matrix.join(_with_sender_key(salted_vector), ["sender", "slice"])
        .groupBy("node", "slices")
        .agg(F.expr("sum(factor * value) AS value"))
    )
