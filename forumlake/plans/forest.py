"""Traversals of ``(id, parent_id)`` rows, to any depth, with missing parents and cycles allowed.

All three use pointer jumping. Each iteration follows the previous iteration's pointers ``STRIDE``
times, so a chain of depth d takes log(d) iterations, and only unfinished rows enter the next one.
A tree is never collected into a single task, regardless of its size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.plans.combining import union_all
from forumlake.plans.joins import skew_join
from forumlake.plans.sizing import with_sized_session
from forumlake.plans.staging import release, stage_and_measure

STRIDE = 4


def find_roots(nodes: DataFrame, weight: Column | None = None) -> DataFrame:
    """Follow each node's parent pointers until the parent is null or missing.

    Returns ``id``; ``status``, one of ``rooted``, ``dangling`` and ``cyclic``; ``root_id``, the
    last node reached; ``depth``, the distance to it; and ``total``, the sum of ``weight`` over the
    path, including both endpoints. The last three are null for nodes on or below a cycle.
    """
    # A path runs from ``id`` up to ``top`` over ``length`` nodes; ``next`` is the parent of ``top``.
    paths = with_sized_session(nodes).select(
        "id",
        F.col("id").alias("top"),
        F.col("parent_id").alias("next"),
        F.lit(1).cast("bigint").alias("length"),
        (F.lit(0) if weight is None else weight).cast("bigint").alias("total"),
    )
    # The paths that terminated in each iteration: at a root, or at a node outside its input.
    terminated = []
    while True:
        extended = paths
        for _ in range(STRIDE - 1):
            extended = _extend_paths(extended, paths)
        extended, counts = stage_and_measure(
            extended, rows=F.count("*"), open=F.count_if("open")
        )
        terminated.append(extended.where("not open"))
        paths = extended.where("open")
        # The topmost row of any finite path terminates in this iteration. If none did, all are cyclic.
        if counts["open"] in (0, counts["rows"]):
            break

    # Starting with the deepest, complete each path by appending the shallower path it points to.
    resolved = terminated.pop()
    for shallower in reversed(terminated):
        resolved = shallower.union(_extend_paths(resolved, shallower))
    acyclic = resolved.select(
        "id",
        F.when(F.col("next").isNull(), "rooted").otherwise("dangling").alias("status"),
        F.col("top").alias("root_id"),
        (F.col("length") - 1).alias("depth"),
        "total",
    )
    return union_all([acyclic, paths.select("id", F.lit("cyclic").alias("status"))])


def compute_subtree_stats(nodes: DataFrame) -> DataFrame:
    """Add each node's subtree ``size`` (including itself) and ``height``; both null on a cycle.

    At the start of an iteration, a row aggregates its descendants fewer than ``jump_distance``
    levels down, and ``next`` is its ancestor ``jump_distance`` levels up. Propagating these values
    to the ancestors at the next multiples of ``jump_distance`` counts every descendant once.
    """
    nodes = with_sized_session(nodes, STRIDE * nodes.count())
    active = nodes.select(
        "id",
        F.col("parent_id").alias("next"),
        F.lit(1).cast("bigint").alias("size"),
        F.lit(0).cast("bigint").alias("height"),
    )
    finished = []
    jump_distance, prev_num_growing = 1, None
    while True:
        aggregated = _propagate_to_ancestors(active, jump_distance)
        jump_distance *= STRIDE
        is_growing = F.col("height") == jump_distance - 1
        aggregated, counts = stage_and_measure(
            aggregated, active=F.count("next"), growing=F.count_if(is_growing)
        )
        finished.append(aggregated.where(F.col("next").isNull()))
        active = aggregated.where(F.col("next").isNotNull())
        # Each iteration completes some remaining finite subtrees, so no progress means only cycles.
        if counts["active"] == 0 or counts["growing"] == prev_num_growing:
            break
        prev_num_growing = counts["growing"]

    partial_stats = union_all([*finished, active.withColumn("on_cycle", is_growing)])
    is_acyclic = F.count_if("on_cycle") == 0
    totals = partial_stats.groupBy("id").agg(
        F.when(is_acyclic, F.sum("size")).alias("size"),
        F.when(is_acyclic, F.max("height")).alias("height"),
    )
    return nodes.join(totals, "id")


def find_cycles(nodes: DataFrame) -> DataFrame:
    """Return the ``id`` of each node on a cycle, with the cycle's lowest id as ``cycle_id``.

    Each iteration prunes rows with no successor or no predecessor, and extends the path over which
    ``lowest`` is the minimum id. At convergence, exactly the nodes on cycles remain.
    """
    paths = nodes.select(
        "id", F.col("parent_id").alias("next"), F.col("id").alias("lowest")
    )
    prev_num_rows, to_release = None, []
    while True:
        referenced_ids = paths.select(F.col("next").alias("id")).distinct()
        extended = paths.join(referenced_ids, "id").withColumn(
            "lowest_before", F.col("lowest")
        )
        successors = paths.toDF("next", "onward_next", "onward_lowest")
        for _ in range(STRIDE - 1):
            extended = skew_join(extended, successors, "next").select(
                "id",
                F.col("onward_next").alias("next"),
                F.least("lowest", "onward_lowest").alias("lowest"),
                "lowest_before",
            )
        extended, counts = stage_and_measure(
            extended,
            rows=F.count("*"),
            lowered=F.count_if(F.col("lowest") < F.col("lowest_before")),
        )
        release(*to_release)
        paths = extended.drop("lowest_before")
        to_release = [extended]
        if counts["rows"] in (0, prev_num_rows) and counts["lowered"] == 0:
            return paths.select("id", F.col("lowest").alias("cycle_id"))
        prev_num_rows = counts["rows"]


def _extend_paths(paths: DataFrame, suffixes: DataFrame) -> DataFrame:
    """Append to each path the path in ``suffixes`` that starts at its ``next`` node, if any."""
    suffix = F.struct("top", "next", "length", "total").alias("rest")
    suffixes_by_start = suffixes.select(F.col("id").alias("next"), suffix)
    joined = skew_join(paths, suffixes_by_start, "next", "left", nulls_by="id")
    return joined.selectExpr(
        "id",
        "coalesce(rest.top, top) AS top",
        "if(rest IS NULL, next, rest.next) AS next",
        "length + coalesce(rest.length, 0) AS length",
        "total + coalesce(rest.total, 0) AS total",
        "rest.next IS NOT NULL AS open",
    )


def _propagate_to_ancestors(active: DataFrame, jump_distance: int) -> DataFrame:
    """Merge each row's stats into ancestors at multiples of ``jump_distance``; advance ``next``."""
    ancestors = active.withColumnsRenamed({"id": "up0", "next": "up1"})
    for step in range(1, STRIDE):
        pointers = active.select("id", "next").toDF(f"up{step}", f"up{step + 1}")
        ancestors = skew_join(ancestors, pointers, f"up{step}", "left", nulls_by="up0")
    target_ids = F.posexplode(F.array(*(f"up{step}" for step in range(STRIDE))))
    contributions = ancestors.select(
        target_ids.alias("step", "id"), "size", "height", f"up{STRIDE}"
    )
    return (
        contributions.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(
            F.max(F.when(F.col("step") == 0, F.col(f"up{STRIDE}"))).alias("next"),
            F.sum("size").alias("size"),
            F.max(F.col("height") + F.col("step").cast("bigint") * jump_distance).alias(
                "height"
            ),
        )
    )
