"""Exact set similarity join for near-duplicates, over distinct ``item`` and ``member`` rows.

Uses prefix filtering: with members ordered by ascending frequency, two similar sets must share
several members of their prefixes. Members are hashed into buckets, few enough that three of the
shared members fall into the same one. Sets are joined on these triples (Wang et al., 2016), which
unrelated sets rarely share, and a set has about as many triples as members. Identical sets are
deduplicated by size and a 128-bit fingerprint, so each is searched only once.
"""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.plans.graph import connected_components
from forumlake.plans.joins import skew_join, tiled_join
from forumlake.plans.ordering import number_rows
from forumlake.plans.overlap import compute_similarities
from forumlake.plans.staging import stage, stage_and_measure

_ELEMENTS_PER_KEY = 3
# A set's bucket count is its required overlap divided by this, rounded to a power of two.
_SHARED_PER_BUCKET = 6


class NearDuplicateSearch:
    """Find sets of at least ``min_size`` members whose Jaccard similarity meets ``threshold``.

    ``copies`` lists each ``item`` with its ``size``, and the representative (``original``) and
    count (``num_copies``) of its group of identical sets.
    """

    def __init__(
        self, memberships: DataFrame, threshold: Fraction, min_size: int
    ) -> None:
        self._memberships = stage(memberships)
        self._threshold = threshold
        self.copies = stage(_group_identical_sets(self._memberships, min_size))
        self._sizes = self.copies.where("item = original").select("item", "size")
        deduplicated = skew_join(self._memberships, self._sizes, "item")
        degrees = deduplicated.groupBy("member").agg(F.count("*").alias("degree"))
        with_degrees = skew_join(deduplicated, degrees, "member")
        ranked = number_rows(with_degrees, ["degree", "member"], "rank", ["item"])
        key_width = min(_ELEMENTS_PER_KEY, ceil(threshold * max(min_size, 1)))
        self._keys = stage(
            _filter_shared_keys(_keys(ranked.where("degree > 1"), threshold, key_width))
        )

    def pairs(self) -> DataFrame:
        """Return ``item``, ``other``, ``shared`` and ``similarity`` for each pair of originals."""
        larger, smaller = _split_join_sides(self._keys)
        return stage(
            self._similar(
                stage(_filter_pairs_by_size(tiled_join(larger, smaller, "key")))
            )
        )

    def groups(self) -> DataFrame:
        """Label each ``original`` with the ``lowest`` one in its component of similar sets.

        Avoids enumerating all pairs. Each set is first compared with one representative per key,
        and then only with the sets that this first pass left in a different group.
        """
        seed_pairs = (
            self._keys.where("item != first")
            .selectExpr("item", "first AS other")
            .distinct()
        )
        groups = self._joined(
            self._sizes.selectExpr("item", "item AS group"), seed_pairs
        )

        larger, smaller = _split_join_sides(skew_join(self._keys, groups, "item"))
        key_groups = smaller.select("key", "group").distinct()
        cross_group = tiled_join(larger, key_groups, "key").where(
            "group != other_group"
        )
        composite_key = F.struct("key", "group")
        probes = cross_group.withColumn("key", composite_key).drop("group")
        candidates = tiled_join(probes, smaller.withColumn("key", composite_key), "key")
        return self._joined(groups, _filter_pairs_by_size(candidates)).toDF(
            "original", "lowest"
        )

    def _similar(self, candidates: DataFrame) -> DataFrame:
        scored = compute_similarities(candidates, self._memberships, self._sizes)
        return scored.where(F.col("similarity") >= float(self._threshold))

    def _joined(self, groups: DataFrame, candidates: DataFrame) -> DataFrame:
        """Merge the groups of candidate pairs that meet the similarity threshold."""
        candidates, counts = stage_and_measure(candidates, pairs=F.count("*"))
        if not counts["pairs"]:
            return groups
        edges = skew_join(self._similar(candidates), groups.toDF("item", "a"), "item")
        edges = (
            skew_join(edges, groups.toDF("other", "b"), "other")
            .select("a", "b")
            .distinct()
        )
        components = connected_components(edges).selectExpr("node AS group", "lowest")
        regrouped = skew_join(groups, components, "group", "left")
        return stage(regrouped.selectExpr("item", "coalesce(lowest, group) AS group"))


def _group_identical_sets(memberships: DataFrame, min_size: int) -> DataFrame:
    fingerprint = F.struct(
        *(F.bit_xor(F.xxhash64(F.lit(seed), "member")) for seed in (1, 2))
    )
    sets = (
        memberships.groupBy("item")
        .agg(F.count("*").alias("size"), fingerprint.alias("fingerprint"))
        .where(F.col("size") >= min_size)
    )
    originals = sets.groupBy("size", "fingerprint").agg(
        F.min("item").alias("original"), F.count("*").alias("num_copies")
    )
    return skew_join(sets, originals, ["size", "fingerprint"]).drop("fingerprint")


def _keys(ranked: DataFrame, threshold: Fraction, key_width: int) -> DataFrame:
    """Generate a join ``key`` for every ``key_width`` same-bucket members of a set's prefix.

    A pair uses the bucket count of its smaller set, so each set gets keys for every bucket count
    its matches may have. ``as_smaller`` marks the keys used to match larger sets, which must
    overlap a greater fraction of it.
    """

    def min_overlap(size: Column, ratio: Fraction) -> Column:
        return F.ceil(size * ratio.numerator / ratio.denominator)

    def bucket_bits(size: Column) -> Column:
        return (
            F.length(F.bin(F.floor(min_overlap(size, threshold) / _SHARED_PER_BUCKET)))
            - 1
        )

    def in_prefix(rank_column: str, ratio: Fraction) -> Column:
        return (
            F.col(rank_column)
            <= size - min_overlap(size, ratio) + (key_width - 1) * num_buckets + 1
        )

    size = F.col("size")
    num_buckets = F.expr("shiftleft(1L, bits)")
    bit_counts = F.explode(
        F.sequence(bucket_bits(min_overlap(size, threshold)), bucket_bits(size))
    )
    rows = (
        ranked.withColumn("bits", bit_counts)
        .where(in_prefix("rank", threshold))
        .groupBy(
            "item",
            "size",
            "bits",
            F.pmod(F.xxhash64("member"), num_buckets).alias("colour"),
        )
        .agg(F.sort_array(F.collect_list(F.struct("rank", "member"))).alias("rarer"))
    )
    for i in range(key_width):
        rows = rows.select("*", F.posexplode("rarer").alias("at", f"pick{i}"))
        rows = rows.withColumn("rarer", F.slice("rarer", 1, F.col("at"))).drop("at")
    in_index_prefix = in_prefix("pick0.rank", 2 * threshold / (1 + threshold))
    return rows.select(
        *("item", "size"),
        min_overlap(size, threshold).alias("needed"),
        F.xxhash64("bits", *(f"pick{i}.member" for i in range(key_width))).alias("key"),
        (in_index_prefix & (F.col("bits") == bucket_bits(size))).alias("as_smaller"),
    )


def _filter_shared_keys(keys: DataFrame) -> DataFrame:
    """Keep keys that can match two sets, adding their minimum ``as_smaller`` item as ``first``."""
    keys = stage(keys)
    key_stats = keys.groupBy("key").agg(
        F.min(F.when(F.col("as_smaller"), F.col("item"))).alias("first"),
        F.count("*").alias("sets"),
    )
    return skew_join(
        keys, key_stats.where("sets > 1").select("key", "first").dropna(), "key"
    )


def _split_join_sides(keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split keys into the larger-set (renamed to ``other``) and smaller-set sides of the join."""
    renames = {"item": "other", "size": "other_size", "group": "other_group"}
    larger = keys.drop("as_smaller", "first").withColumnsRenamed(renames)
    return larger, keys.where("as_smaller").drop("as_smaller", "first", "needed")


def _filter_pairs_by_size(candidates: DataFrame) -> DataFrame:
    """Return distinct pairs where ``item`` is the smaller set but large enough to match."""
    is_smaller = F.array("size", "item") < F.array("other_size", "other")
    return (
        candidates.where(is_smaller)
        .where("size >= needed")
        .select("item", "other")
        .distinct()
    )
