"""Partition documents into equal-sized shards, co-locating linked documents where they fit.

Balanced label propagation moves linked documents towards their neighbours' shards; see
:mod:`.propagation`. With random initialization it stalls with most groups split, because no single
move is an improvement. The first pass therefore labels each document with its group and assigns
groups to shards. Unlinked documents are then used to even out the shard sizes.

Rows are processed only with built-in DataFrame functions. The driver collects only per-shard and
per-slice sums, and the sizes of a bounded number of groups.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from heapq import heapreplace
from itertools import accumulate
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm.propagation import (
    ShardLimits,
    broadcast_pairs,
    long_array,
    propagate_labels,
)
from forumlake.llm.tasks import text_bytes
from forumlake.plans.graph import symmetrize_edges, detect_communities
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import running_totals
from forumlake.plans.staging import release, stage, stage_and_measure

SHARDS = 24

# Storage overhead per document in bytes, in addition to its text.
RECORD_OVERHEAD = 8

# A group is large if at most this many of its size fill a shard, which bounds the number of them.
_MAX_LARGE_GROUPS = 64


def assign_shards(
    docs: DataFrame,
    shards: int = SHARDS,
    links: DataFrame | None = None,
    slack: float = 0.01,
    max_passes: int | None = None,
) -> DataFrame:
    """Assign each row a 0-based ``shard`` and a randomly ordered, 0-based ``slot`` within it.

    Returns ``doc_id``, ``size`` (text bytes plus ``RECORD_OVERHEAD``), ``text_crc32`` for verifying
    a stored copy, ``shard`` and ``slot``. Other columns are dropped.

    Each shard's size differs from the mean by at most ``slack`` times the mean, plus one document.
    Groups are split if needed to meet this bound. ``links`` has two ID columns, ``a`` and ``b``; by
    default, documents with identical text are linked. Duplicate links and links to unknown
    documents are ignored. Passes run until no document can move, unless ``max_passes`` is given; 0
    assigns shards at random.

    Null text is treated as empty, and long texts are never split. Linked rows with the same
    ``doc_id`` move as one document but each get a slot; a null ``doc_id`` has no links. Ties are
    broken by hash, so the result is independent of partitioning. Empty input gives an empty result.
    """
    text = text_bytes()
    rows, totals = stage_and_measure(
        docs.select(
            "doc_id",
            (F.octet_length(text).cast("long") + RECORD_OVERHEAD).alias("size"),
            F.crc32(text).alias("text_crc32"),
            F.unhex(F.md5(text)).alias("digest"),
        ),
        size=F.zeroifnull(F.sum("size")),
    )
    mean_load = totals["size"] / shards
    min_load = min(ceil(mean_load * (1 - slack)), int(mean_load))
    limits = ShardLimits(
        min_load, max(int(mean_load * (1 + slack)), ceil(mean_load)), totals["size"]
    )

    sizes = rows.groupBy(F.col("doc_id").alias("node")).agg(F.sum("size").alias("size"))
    edges, groups = (
        _build_duplicate_graph(rows)
        if links is None
        else _build_link_graph(links, sizes)
    )
    if max_passes == 0:
        groups = groups.withColumn("group", F.col("node"))
    grouped = stage(groups.join(sizes, "node"))
    remaining_passes = max_passes and max_passes - 1
    nodes, loads = propagate_labels(
        _place(grouped, shards, limits), edges, shards, limits, remaining_passes
    )

    joined = skew_join(
        rows, nodes.select(F.col("node").alias("doc_id"), "shard"), "doc_id", "left"
    )
    joined = stage(joined.drop("digest"))
    unlinked = _distribute_rows(
        joined.where(F.isnull("shard")).drop("shard"), limits.total - sum(loads), loads
    )
    assigned = stage(joined.dropna(subset="shard").union(unlinked))
    release(rows, edges, grouped, nodes, joined)
    with_slots = _shuffled_running_totals(
        assigned, assigned.columns, F.lit(1), F.col("shard"), shards
    )
    return with_slots.withColumnRenamed("before", "slot")


def _build_duplicate_graph(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Link each document to the lowest ``doc_id`` with the same text, as a star, not a clique.

    Returns the staged directed edges, and each ``node`` with its ``degree``, its hub as ``group``,
    and its affinity to that group as ``hold``: intra-group links minus inter-group links.
    """
    digests = rows.groupBy("digest").agg(
        F.min("doc_id").alias("hub"), F.count("*").alias("copies")
    )
    links = skew_join(rows, digests.where("copies > 1"), "digest").select(
        "hub", "doc_id"
    )
    edges = _stage_directed_edges(links.toDF("a", "b"))
    hub = F.least("node", F.min("other")).alias("group")
    nodes = edges.groupBy("node").agg(F.count("*").alias("degree"), hub)
    return edges, nodes.withColumn("hold", F.col("degree"))


def _build_link_graph(
    links: DataFrame, sizes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Like :func:`_build_duplicate_graph` for any links; each ``group`` is a detected community."""
    for endpoint in ("a", "b"):
        links = skew_join(
            links, sizes.select(F.col("node").alias(endpoint)), endpoint, "left_semi"
        )
    edges = _stage_directed_edges(links.select("a", "b"))
    groups = detect_communities(edges.where("node < other").toDF("a", "b")).select(
        "node", "lowest"
    )
    labelled = skew_join(edges, groups.toDF("node", "group"), "node")
    labelled = skew_join(labelled, groups.toDF("other", "other_group"), "other")
    affinity = F.expr("sum(if(`group` = other_group, 1, -1)) AS hold")
    return edges, labelled.groupBy("node", "group").agg(
        F.count("*").alias("degree"), affinity
    )


def _stage_directed_edges(links: DataFrame) -> DataFrame:
    return stage(
        symmetrize_edges(links).where(F.col("node") != F.col("other")).distinct()
    )


def _place(nodes: DataFrame, num_shards: int, limits: ShardLimits) -> DataFrame:
    """Replace each node's ``group`` with an initial ``shard`` assignment.

    Large groups are assigned whole to the least-loaded shard, if they fit. All other nodes are
    sorted by group and range-partitioned by shard quota. Only groups that span a quota boundary are
    split, and they lose their lowest-affinity nodes.
    """
    groups = nodes.groupBy("group").agg(F.sum("size").alias("weight"))
    groups, totals = stage_and_measure(groups, size=F.zeroifnull(F.sum("weight")))
    large_groups = groups.where(
        F.col("weight") >= limits.total / (num_shards * _MAX_LARGE_GROUPS)
    )
    weights = dict(large_groups.select(F.xxhash64("group"), "weight").collect())
    shard_by_group, loads = _assign_groups_to_shards(weights, num_shards, limits)
    overflow_size = sum(weights.values()) - sum(loads)

    shard_lookup = broadcast_pairs(nodes.sparkSession, shard_by_group).toDF(
        "lot", "home"
    )
    joined = nodes.withColumn("lot", F.xxhash64("group")).join(
        shard_lookup, "lot", "left"
    )
    pending = joined.where("home IS NULL OR home < 0")
    order = [F.isnull("home"), "lot", F.desc("hold"), "node"]
    pending = running_totals(pending, {"end": F.col("size")}, order)
    shard_order = sorted(range(num_shards), key=loads.__getitem__)
    quotas = _allocate_overflow_quotas(
        sorted(loads), overflow_size, totals["size"], limits.total
    )
    assigned = pending.withColumn(
        "home",
        F.get(long_array(shard_order), _quota_index(F.expr("end - size"), quotas)),
    )
    release(groups)
    all_nodes = joined.where("home >= 0").unionByName(assigned.drop("end"))
    return all_nodes.select(
        "node", "degree", "size", F.col("home").cast("int").alias("shard")
    )


def _assign_groups_to_shards(
    weights: Mapping[int, int], num_shards: int, limits: ShardLimits
) -> tuple[dict[int, int], list[int]]:
    """Greedily assign groups, largest first, to the least-loaded shard.

    Returns each group's shard, or -1 if it does not fit, and the resulting shard loads.
    """
    shard_by_group = dict.fromkeys(weights, -1)
    reserve = limits.reserve([0] * num_shards)
    loads = [0] * num_shards
    load_heap = [(0, shard) for shard in range(num_shards)]
    for group in sorted(weights, key=lambda g: (weights[g], g), reverse=True):
        old_load, shard = load_heap[0]
        new_load = old_load + weights[group]
        excess = max(new_load, limits.floor) - max(old_load, limits.floor)
        if new_load <= limits.capacity and excess <= reserve:
            shard_by_group[group], loads[shard], reserve = (
                shard,
                new_load,
                reserve - excess,
            )
            heapreplace(load_heap, (new_load, shard))
    return shard_by_group, loads


def _allocate_overflow_quotas(
    loads: Sequence[int], overflow_size: int, linked_size: int, total_size: int
) -> list[int]:
    """Compute each shard's quota of the unassigned nodes, given ``loads`` in ascending order.

    Large groups that did not fit (``overflow_size``) come first and fill one shard at a time, so
    they span few shards. The small groups then balance the remaining load.
    """
    new_loads = []
    for load, headroom in zip(
        loads, _compute_balanced_quotas(loads, total_size - sum(loads))
    ):
        new_loads.append(load + min(headroom, overflow_size))
        overflow_size -= min(headroom, overflow_size)
    small_quotas = _compute_balanced_quotas(new_loads, linked_size - sum(new_loads))
    return [
        new - old + quota for old, new, quota in zip(loads, new_loads, small_quotas)
    ]


def _compute_balanced_quotas(loads: Sequence[int], amount: int) -> list[int]:
    """Split ``amount`` into quotas that raise the least-loaded shards to the same level."""
    prefix_sums = accumulate(sorted(loads))
    target_load = min(
        -(-(amount + total) // count) for count, total in enumerate(prefix_sums, 1)
    )
    return [max(target_load - load, 0) for load in loads]


def _quota_index(offset: Column, quotas: Sequence[int]) -> Column:
    """Return the index of the quota containing a row's midpoint, given its start ``offset``."""
    boundaries = long_array(list(accumulate(quotas))[:-1])
    return F.array_size(
        F.filter(boundaries, lambda end: end <= offset + F.expr("size DIV 2"))
    )


def _distribute_rows(
    rows: DataFrame, total_size: int, loads: Sequence[int]
) -> DataFrame:
    """Randomly assign rows totalling ``total_size`` so as to even out the least-loaded shards."""
    with_offsets = _shuffled_running_totals(
        rows, rows.columns, F.col("size"), F.lit(0), groups=1
    )
    shard = _quota_index(F.col("before"), _compute_balanced_quotas(loads, total_size))
    return with_offsets.select(*rows.columns, shard.alias("shard"))


def _shuffled_running_totals(
    rows: DataFrame, key_cols: Sequence[str], amount: Column, group: Column, groups: int
) -> DataFrame:
    """Add ``before``, the exclusive running total of ``amount`` within each ``group``.

    Rows are ordered by a hash of ``key_cols``. Equal-width hash ranges give balanced slices without
    sampling, a few per shuffle partition.
    """
    num_slices = (
        4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")) // groups
        + 1
    )
    key_hash = F.shiftrightunsigned(F.xxhash64(*key_cols), 32)
    sliced = rows.withColumn(
        "slice",
        (group * num_slices + F.shiftright(key_hash * num_slices, 32)).cast("int"),
    )
    slice_totals = dict(sliced.groupBy("slice").agg(F.sum(amount)).collect())
    offsets = [0] * (groups * num_slices)
    for i in range(len(offsets)):
        offsets[i] = (
            offsets[i - 1] + slice_totals.get(i - 1, 0) if i % num_slices else 0
        )
    slice_window = Window.partitionBy("slice").orderBy(key_hash, *key_cols)
    preceding_sum = F.sum(amount).over(
        slice_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    running_total = F.get(long_array(offsets), "slice") + F.zeroifnull(preceding_sum)
    return sliced.select(*rows.columns, running_total.alias("before"))
