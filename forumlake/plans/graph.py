"""Grouping the nodes of a graph by contracting it, level after level.

Undirected ``links`` have the columns ``a`` and ``b``, one row per pair. No step gathers a node's
neighbours, so a hub is no more than a hot join key.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import running_totals
from forumlake.plans.staging import release, stage, stage_and_measure


def both_ways(links: DataFrame) -> DataFrame:
    """List each link from both of its ends, as ``node`` and ``other``."""
    ends = F.stack(F.lit(2), "a", "b", "b", "a").alias("node", "other")
    return links.select(
        ends, *(name for name in links.columns if name not in ("a", "b"))
    )


def connected_components(links: DataFrame) -> DataFrame:
    """Give each linked ``node`` the ``lowest`` node and the ``size`` of its component.

    Each level merges nodes that agree on a nearby leader and goes on with the contracted graph.
    Leaders are picked by a hash that changes with the level, so the graph shrinks by a constant
    factor each time, be it a star or a path.
    """
    links, counts = stage_and_measure(_unit_weights(links), links=F.count("*"))
    levels = []
    while counts["links"] or not levels:
        levels.append(stage(_nearby_leaders(links, seed=len(levels))))
        between = _contract(links, levels[-1]).where(F.col("a") != F.col("b"))
        spent, (links, counts) = links, stage_and_measure(between, links=F.count("*"))
        release(spent)
    return _final_groups(levels)


def communities(links: DataFrame) -> DataFrame:
    """Give each linked ``node`` the ``lowest`` node and the ``size`` of its community.

    Greedy modularity clustering, many merges at a time: each level merges neighbouring communities
    and contracts the graph, until no merge of two would gain anything. Only integers are summed and
    ties are broken by a hash, so the result does not depend on the partitioning.
    """
    links, counts = stage_and_measure(_unit_weights(links), links=F.count("*"))
    ends = 2 * counts["links"]
    division, levels = _rate(links, ends), []
    while division.can_gain:
        # Merges that each gain may lose together. Those that a host admits in turn never do.
        for choose in (_agreed_merges, partial(_admitted_merges, ends=ends)):
            merges = stage(choose(division.picks))
            merged = _rate(stage(_contract(division.links, merges)), ends)
            if merged.score > division.score:
                break
            release(merges, merged.links, merged.picks)
        else:
            break
        release(division.links, division.picks)
        division = merged
        levels.append(merges)
    return _final_groups(
        levels or [stage(division.picks.selectExpr("node", "node AS into"))]
    )


class _Division(NamedTuple):
    """A contracted graph. ``score`` is its modularity times the squared number of link ends."""

    links: DataFrame
    picks: DataFrame
    score: int
    can_gain: bool


def _rate(links: DataFrame, ends: int) -> _Division:
    volume = F.col("volume").cast("decimal(18, 0)")
    picks, sums = stage_and_measure(
        _best_partners(links, ends),
        inside=F.zeroifnull(F.sum("inside")),
        squares=F.zeroifnull(F.sum(volume * volume)),
        picking=F.count_if(F.col("pick") != F.col("node")),
    )
    score = sums["inside"] * ends - int(sums["squares"])
    return _Division(links, picks, score, sums["picking"] > 0)


def _unit_weights(links: DataFrame) -> DataFrame:
    return links.select("a", "b", F.lit(1).cast("bigint").alias("weight"))


def _nearby_leaders(links: DataFrame, seed: int) -> DataFrame:
    """Send each node ``into`` its first neighbour by hash, or into that one's first neighbour."""
    first = F.min_by("other", F.xxhash64("other", F.lit(seed)))
    firsts = both_ways(links).groupBy("node").agg(first.alias("near"))
    near_leads = F.xxhash64("near", F.lit(seed)) < F.xxhash64("far", F.lit(seed))
    return skew_join(firsts, firsts.toDF("near", "far"), "near").select(
        "node", F.when(near_leads, F.col("near")).otherwise(F.col("far")).alias("into")
    )


def _best_partners(links: DataFrame, ends: int) -> DataFrame:
    """Give each community its ``volume`` of link ends, those ``inside`` it, and its ``pick``.

    The pick is the neighbour with which it would gain most modularity, or else itself. ``bond`` is
    the weight of the link to that neighbour.
    """
    arcs = both_ways(links)
    volumes = arcs.groupBy("node").agg(F.sum("weight").cast("double"))
    for end in ("node", "other"):
        arcs = skew_join(arcs, volumes.toDF(end, f"{end}_volume"), end)
    is_loop = F.col("node") == F.col("other")
    gain = F.col("weight") - F.col("node_volume") * F.col("other_volume") / ends
    appeal = F.when(~is_loop & (gain > 0), F.struct(gain, F.xxhash64("other")))
    return arcs.groupBy("node").agg(
        F.sum("weight").alias("volume"),
        F.sum(F.when(is_loop, F.col("weight")).otherwise(0)).alias("inside"),
        F.coalesce(F.max_by("other", appeal), "node").alias("pick"),
        F.max_by("weight", appeal).alias("bond"),
    )


def _agreed_merges(picks: DataFrame) -> DataFrame:
    """Decide what each community merges ``into``.

    Two that pick each other merge, and one that nobody picked joins its pick. The others wait for
    the next level, which keeps long chains from fusing at once.
    """
    picks = picks.select("node", "pick")
    picked = picks.select(
        F.col("pick").alias("node"), F.lit(True).alias("is_picked")
    ).distinct()
    chains = picks.join(picked, "node", "left")
    chains = skew_join(chains, picks.toDF("pick", "second"), "pick")
    chains = skew_join(chains, picks.toDF("second", "third"), "second")
    into = (
        F.when(F.col("is_picked") & (F.col("second") != F.col("node")), F.col("node"))
        .when(F.col("third") == F.col("pick"), F.least("pick", "second"))
        .otherwise(F.col("pick"))
    )
    return chains.select("node", into.alias("into"))


def _admitted_merges(picks: DataFrame, ends: int) -> DataFrame:
    """Let each host take in as many of the communities that picked it as gain together.

    Suitors queue by their bond per volume, and one is admitted if it gains even against the volume
    of all before it. So a hub takes in one level all that it can bear. A community only courts a
    larger one, and only one that courts nobody is a host.
    """
    hosts = picks.select("node", "volume").toDF("pick", "host_volume")
    courting = skew_join(picks, hosts, "pick").where(
        "volume < host_volume OR volume = host_volume AND xxhash64(node) < xxhash64(pick)"
    )
    suitors = stage(
        skew_join(courting, courting.selectExpr("node AS pick"), "pick", "left_anti")
    )
    order = [(F.col("bond") / F.col("volume")).desc(), "node"]
    queued = running_totals(suitors, {"queued": F.col("volume")}, order, ["pick"])
    met = F.expr("host_volume + queued - volume").cast("decimal(18, 0)")
    admitted = queued.where(
        F.col("bond").cast("decimal(18, 0)") * ends > F.col("volume") * met
    )
    merges = picks.select("node").join(admitted, "node", "left")
    return merges.select("node", F.coalesce("pick", "node").alias("into"))


def _contract(links: DataFrame, merges: DataFrame) -> DataFrame:
    """Move both ends of each link ``into`` their new nodes, adding up parallel links."""
    for end in ("a", "b"):
        links = skew_join(links, merges.toDF(end, f"new_{end}"), end)
    return links.groupBy(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).agg(F.sum("weight").alias("weight"))


def _final_groups(levels: list[DataFrame]) -> DataFrame:
    """Follow the staged merges of all levels, the smallest first, and name the resulting groups."""
    members = levels[-1]
    for merges in reversed(levels[:-1]):
        followed = skew_join(merges, members.toDF("into", "final"), "into", "left")
        members = followed.select("node", F.coalesce("final", "into").alias("into"))
    members = stage(members)
    release(*levels)
    groups = members.groupBy("into").agg(
        F.min("node").alias("lowest"), F.count("*").alias("size")
    )
    return skew_join(members, groups, "into").drop("into")
