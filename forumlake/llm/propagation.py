"""Balanced label propagation (Ugander and Backstrom, 2013) with lower and upper shard size bounds.

In each pass, nodes propose moving to the shard that holds most of their neighbours. Moves are
queued by gain and admitted as long as no shard exceeds its capacity or drops below its floor.
Outgoing moves free capacity for incoming ones, so full shards can swap nodes.

Rows are processed with built-in DataFrame functions only. Only per-shard and per-queue-segment
aggregates are collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import count, islice
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import running_totals
from forumlake.plans.staging import release, stage, stage_and_measure

# Quotas are computed from per-segment totals: about this many segments, plus the shard count
# squared. Swaps balance well as long as a segment is smaller than a shard's slack.
_MAX_QUEUE_SEGMENTS = 150_000


class ShardLimits(NamedTuple):
    """Minimum and maximum shard size, and the ``total`` size to distribute across shards.

    ``total`` may exceed the combined size of the nodes. The remainder has no edges and is assigned
    later, so it can fill shards that are below the floor.
    """

    floor: int
    capacity: int
    total: int

    def reserve(self, loads: Sequence[int]) -> int:
        """Return the size left unassigned after filling every shard to the floor."""
        return self.total - sum(max(load, self.floor) for load in loads)

    def leeway(self, loads: Sequence[int]) -> tuple[list[int], list[int]]:
        """Return the maximum net inflow and outflow allowed for each shard."""
        reserve_per_shard = max(self.reserve(loads), 0) // len(loads)
        max_inflow = [max(self.capacity - load, 0) for load in loads]
        return max_inflow, [
            max(load - self.floor, 0) + reserve_per_shard for load in loads
        ]


class _QueueSegment(NamedTuple):
    """Nodes from one ``source`` shard within a contiguous range of a ``target`` shard's queue."""

    claimed: int
    source: int
    target: int
    size: int


def propagate_labels(
    nodes: DataFrame,
    edges: DataFrame,
    num_shards: int,
    limits: ShardLimits,
    max_passes: int | None = None,
) -> tuple[DataFrame, list[int]]:
    """Reassign nodes to shards to reduce the edge cut, until convergence or ``max_passes``.

    ``nodes`` has the columns ``node``, ``shard``, ``size`` and ``degree``. ``edges`` lists each edge
    in both directions, as ``node`` and ``other``. Returns the staged nodes and the load of each
    shard. Every move reduces the edge cut, which guarantees termination.
    """
    nodes, loads = _stage_with_shard_sizes(nodes, num_shards)
    no_swap_mode = was_idle = False
    for seed in islice(count(), max_passes):
        max_inflow, max_outflow = limits.leeway(loads)
        # Rejected proposals would block other moves indefinitely. After a rejection, nodes
        # therefore propose only moves that need no swap, until those are exhausted too.
        unbounded = [limits.total] * num_shards
        proposals = _propose_moves(
            nodes,
            edges,
            *((max_inflow, max_outflow) if no_swap_mode else (unbounded, unbounded)),
        )
        proposals, metrics = stage_and_measure(proposals, size=F.sum("size"))
        admitted = segments = []
        if metrics["size"]:
            queues = _build_move_queues(proposals, edges, seed)
            segments = _summarize_queues(
                queues, step=metrics["size"] * num_shards // _MAX_QUEUE_SEGMENTS + 1
            )
            if admitted := _admit_segments(segments, max_inflow, max_outflow):
                prev_nodes = nodes
                nodes, loads = _stage_with_shard_sizes(
                    _apply_moves(nodes, queues, admitted, num_shards), num_shards
                )
                release(prev_nodes)
            release(queues)
        release(proposals)
        if not admitted and (was_idle or not no_swap_mode and not segments):
            break
        was_idle = not admitted
        no_swap_mode = bool(admitted) if no_swap_mode else len(admitted) < len(segments)
    return nodes, loads


def long_array(values: Sequence[int]) -> Column:
    return F.expr(f"array({', '.join(map(str, values))})").cast("array<long>")


def broadcast_pairs(spark: SparkSession, pairs: Mapping[int, int]) -> DataFrame:
    """Convert a small integer mapping to a two-column DataFrame with a broadcast join hint."""
    exploded = F.inline(
        F.arrays_zip(long_array(list(pairs)), long_array(list(pairs.values())))
    )
    return F.broadcast(spark.range(1, numPartitions=1).select(exploded))


def _propose_moves(
    nodes: DataFrame,
    edges: DataFrame,
    max_inflow: Sequence[int],
    max_outflow: Sequence[int],
) -> DataFrame:
    """Return each node's best ``target`` shard within the flow limits, if ``gain`` is positive."""
    neighbours = nodes.select("node", "shard", "degree").toDF(
        "other", "target", "crowd"
    )
    votes = (
        skew_join(edges, neighbours, "other")
        .groupBy("node", "target")
        .agg(F.count("*").alias("votes"), F.max("crowd").alias("crowd"))
    )
    is_current_shard = F.col("target") == F.col("shard")
    fits = F.col("size") <= F.least(
        F.get(long_array(max_inflow), "target"), F.get(long_array(max_outflow), "shard")
    )
    candidate = F.struct("votes", F.xxhash64("node", "target"), "target", "crowd")
    best_targets = (
        votes.join(nodes, "node")
        .groupBy(nodes.columns)
        .agg(
            F.sum(F.when(is_current_shard, F.col("votes")).otherwise(0)).alias("held"),
            F.max(F.when(~is_current_shard & fits, candidate)).alias("offer"),
        )
    )
    gain = (F.col("offer.votes") - F.col("held")).alias("gain")
    return best_targets.select(
        *nodes.columns, "offer.target", "offer.crowd", gain
    ).where("gain > 0")


def _build_move_queues(proposals: DataFrame, edges: DataFrame, seed: int) -> DataFrame:
    """Queue the non-conflicting moves by target shard, with their cumulative size as ``claimed``."""
    # Moving to a shard that a neighbour is leaving gains nothing, so defer the higher-degree node.
    priority = F.struct(
        "degree", F.xxhash64("node", F.lit(seed)), "node", "shard", "target"
    )
    priorities = proposals.select("node", priority)
    conflicts = skew_join(edges, priorities.toDF("node", "own"), "node")
    conflicts = skew_join(conflicts, priorities.toDF("other", "theirs"), "other").where(
        "theirs < own AND (own.target = theirs.shard OR theirs.target = own.shard)"
    )
    moves = stage(
        proposals.join(conflicts.select("node").distinct(), "node", "left_anti")
    )

    # Break ties on gain in favour of small groups, which can be fully co-located.
    sort_keys = [F.desc("gain"), "crowd", "node"]
    queues = stage(
        running_totals(moves, {"claimed": F.col("size")}, sort_keys, ["target"])
    )
    release(moves)
    return queues


def _summarize_queues(queues: DataFrame, step: int) -> list[_QueueSegment]:
    """Aggregate each queue into ``step``-byte segments per source shard, in queue order."""
    grouped = queues.groupBy("shard", "target", F.expr(f"claimed DIV {step}"))
    totals = grouped.agg(F.max("claimed").alias("claimed"), F.sum("size").alias("size"))
    return sorted(
        map(
            _QueueSegment._make,
            totals.select("claimed", "shard", "target", "size").collect(),
        )
    )


def _admit_segments(
    segments: list[_QueueSegment], max_inflow: Sequence[int], max_outflow: Sequence[int]
) -> list[_QueueSegment]:
    """Drop segments from the queue tails until each shard's net flow fits, and return the rest."""
    incoming = [[] for _ in max_inflow]
    outgoing = [[] for _ in max_inflow]
    net_flow = [0] * len(max_inflow)
    for segment in segments:
        incoming[segment.target].append(segment)
        outgoing[segment.source].append(segment)
        net_flow[segment.target] += segment.size
        net_flow[segment.source] -= segment.size
    admitted = set(segments)
    pending_shards = list(range(len(max_inflow)))
    while pending_shards:
        shard = pending_shards.pop()
        while not -max_outflow[shard] <= net_flow[shard] <= max_inflow[shard]:
            segment = (incoming if net_flow[shard] > 0 else outgoing)[shard].pop()
            if segment in admitted:
                admitted.remove(segment)
                net_flow[segment.target] -= segment.size
                net_flow[segment.source] += segment.size
                pending_shards += segment.source, segment.target
    return sorted(admitted)


def _apply_moves(
    nodes: DataFrame, queues: DataFrame, admitted: list[_QueueSegment], num_shards: int
) -> DataFrame:
    """Apply the queued moves up to the last admitted segment of each (source, target) pair."""
    quotas = {
        segment.source * num_shards + segment.target: segment.claimed
        for segment in admitted
    }
    routes = broadcast_pairs(nodes.sparkSession, quotas).toDF("route", "quota")
    is_admitted = F.expr(f"shard * {num_shards}L + target = route AND claimed <= quota")
    moves = queues.join(routes, is_admitted).select("node", "target")
    joined = nodes.join(moves, "node", "left")
    return joined.withColumn("shard", F.coalesce("target", "shard")).drop("target")


def _stage_with_shard_sizes(
    nodes: DataFrame, num_shards: int
) -> tuple[DataFrame, list[int]]:
    """Stage the nodes and return them with the total size of each shard."""
    nodes = stage(nodes)
    loads = dict(nodes.groupBy("shard").sum("size").collect())
    return nodes, [loads.get(shard, 0) for shard in range(num_shards)]
