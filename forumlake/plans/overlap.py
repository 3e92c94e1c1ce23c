"""Exact top-k Jaccard similarity search over sets given as distinct ``item``, ``member`` rows.

Sets are never collected into arrays. Similarity bounds prune candidate pairs, and joins compute the
overlap of the rest. If many heavy (high-degree) members each belong to a different large fraction
of the sets, the bounds are loose: the number of pairs examined then grows almost quadratically with
the number of sets, although few of them have their overlap computed.

``item`` and ``other`` identify a pair of sets. A set has ``size`` members, ``heavy`` of them heavy.
"""

from __future__ import annotations

from itertools import accumulate
from math import ceil, comb

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.plans.joins import skew_join, repartition_for_fanout, tiled_join
from forumlake.plans.ordering import number_rows, running_totals, top_k_per_group
from forumlake.plans.sizing import with_sized_session
from forumlake.plans.staging import stage, stage_and_measure

# Members in at most this many sets are light: all their pairs are enumerated. Affects only cost.
MAX_LIGHT_DEGREE = 500

# Number of sort orders over heavy-member signatures used to find good initial neighbours.
_NUM_SAMPLE_ORDERINGS = 8

_MAX_SHORT_RANK = 0xFFFF

# Ranks in a band differ by up to one part in this many. All 64-bit ranks fit in 44,000 bands.
_BAND_FINENESS = 1000

_PAIR_COLUMNS = ["item", "size", "heavy", "other", "other_size", "other_heavy"]


def find_nearest_sets(
    memberships: DataFrame,
    count: int,
    min_shared: int,
    max_light_degree: int | None = None,
) -> DataFrame:
    """Find each set's ``count`` most similar sets among those sharing ``min_shared`` members.

    Returns ``item``, ``place``, ``other``, ``shared`` and ``similarity``; ties go to the lower
    ``other``. Overlaps on light members are counted directly, which gives each set a similarity
    threshold. Heavy members are expanded only for pairs that could reach that threshold.

    If ``max_light_degree`` is not set, members above ``MAX_LIGHT_DEGREE`` are also treated as light
    as long as that at most doubles the pairs to count, which is far cheaper than the heavy path.
    """
    memberships = with_sized_session(stage(memberships))
    degrees = stage(memberships.groupBy("member").agg(F.count("*").alias("degree")))
    # Safe to collect: n memberships have fewer than sqrt(2 n) distinct degrees.
    histogram = sorted(degrees.groupBy("degree").count().collect())
    cumulative_pairs = dict(
        zip(dict(histogram), accumulate(n * comb(degree, 2) for degree, n in histogram))
    )
    degree_limit = (
        _choose_light_degree_limit(cumulative_pairs)
        if max_light_degree is None
        else max_light_degree
    )

    is_heavy = F.col("degree").isNotNull()
    classified = skew_join(
        memberships,
        stage(degrees.where(F.col("degree") > degree_limit)),
        "member",
        "left",
    )
    classified = classified.dropna(subset=["item", "member"])
    sizes, totals = stage_and_measure(
        classified.groupBy("item").agg(
            F.count("*").alias("size"), F.count_if(is_heavy).alias("heavy")
        ),
        sets=F.count("*"),
        heavy=F.sum("heavy"),
    )
    largest_first = [F.desc("size"), F.desc("item")]
    ranked = stage(
        number_rows(sizes.where(F.col("size") >= min_shared), largest_first, "rank")
    )
    light = skew_join(classified.where(~is_heavy), ranked, "item")
    overlaps = _count_light_overlaps(
        light, totals["sets"], _num_pairs(cumulative_pairs, degree_limit), min_shared
    )
    bands = _summarize_bands(
        overlaps.where(F.col("shared") >= min_shared), ranked, count
    )
    candidates = _prune_candidates(overlaps.where(F.col("heavy") == 0), bands, count)
    if totals["heavy"]:
        ordered_ranks = F.greatest("rank", "other_rank"), F.least("rank", "other_rank")
        canonical_pairs = candidates.select(*ordered_ranks, "shared")
        pairs = (
            overlaps.where(F.col("heavy") > 0)
            .drop("heavy")
            .union(canonical_pairs.distinct())
        )
        heavy = skew_join(classified.where(is_heavy), sizes, "item")
        pairs = _symmetrize_pairs(
            _add_heavy_overlaps(
                _resolve_ranks_to_sets(pairs, ranked), heavy, count, min_shared
            )
        )
    else:
        pairs = _resolve_ranks_to_sets(candidates, ranked)
    top_k = _top_k_similar(pairs, count, min_shared)
    return top_k.select("item", "place", "other", "shared", "similarity")


def compute_similarities(
    pairs: DataFrame, memberships: DataFrame, sizes: DataFrame
) -> DataFrame:
    """Compute ``shared`` and ``similarity`` per pair. Cost scales with the size of ``item``."""
    pairs = _with_sizes(_count_shared(pairs, memberships), sizes)
    return pairs.select(
        "item", "other", "shared", _jaccard(F.col("shared")).alias("similarity")
    )


def _jaccard(shared: Column) -> Column:
    return shared / (F.col("size") + F.col("other_size") - shared)


def _rename_as_other(rows: DataFrame) -> DataFrame:
    """Rename the columns that describe ``item`` to their ``other`` equivalents."""
    renames = {"item": "other", "member": "member"}
    return rows.toDF(*(renames.get(name, f"other_{name}") for name in rows.columns))


def _with_sizes(pairs: DataFrame, sizes: DataFrame) -> DataFrame:
    return skew_join(skew_join(pairs, sizes, "item"), _rename_as_other(sizes), "other")


def _swap_sides_if(pairs: DataFrame, condition: Column) -> DataFrame:
    """Swap the ``item`` and ``other`` ids and size columns in rows that match ``condition``."""
    swaps = {"item": "other", "size": "other_size", "heavy": "other_heavy"}
    swaps |= {opposite: name for name, opposite in swaps.items()}
    return pairs.withColumns(
        {
            name: F.when(condition, F.col(opposite)).otherwise(F.col(name))
            for name, opposite in swaps.items()
        }
    )


def _symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    doubled = pairs.withColumn("_back", F.explode(F.lit([False, True])))
    return _swap_sides_if(doubled, F.col("_back")).drop("_back")


def _top_k_similar(pairs: DataFrame, count: int, min_shared: int) -> DataFrame:
    eligible = pairs.where(F.col("shared") >= min_shared)
    scored = eligible.withColumn("similarity", _jaccard(F.col("shared")))
    return top_k_per_group(scored, ["item"], [F.desc("similarity"), "other"], count)


def _count_shared(pairs: DataFrame, memberships: DataFrame) -> DataFrame:
    """Count the members of ``item`` also found in ``other``. ``item`` should be the smaller set."""
    memberships = memberships.select("item", "member")
    probes = tiled_join(pairs.select("item", "other"), memberships, "item")
    matches = skew_join(
        probes, _rename_as_other(memberships), ["other", "member"], "left_semi"
    )
    return matches.groupBy("item", "other").agg(F.count("*").alias("shared"))


def _num_pairs(cumulative_pairs: dict[int, int], degree_limit: int) -> int:
    return max(
        (pairs for degree, pairs in cumulative_pairs.items() if degree <= degree_limit),
        default=0,
    )


def _choose_light_degree_limit(cumulative_pairs: dict[int, int]) -> int:
    """Choose the maximum light degree from the cumulative pair count at each degree."""
    pair_budget = 2 * _num_pairs(cumulative_pairs, MAX_LIGHT_DEGREE)
    return max(
        (degree for degree, pairs in cumulative_pairs.items() if pairs <= pair_budget),
        default=0,
    )


def _count_light_overlaps(
    light: DataFrame, num_sets: int, num_pairs: int, min_shared: int
) -> DataFrame:
    """Count shared light members per pair of ranks that can reach ``min_shared``, one row per pair.

    Each light member has a posting list of its sets, largest first, so list length is bounded. Each
    set receives the prefix of the list that precedes it, encoded in a few bytes per rank. All
    co-occurrences of a pair are therefore aggregated in the smaller set's task, where the many
    pairs that co-occur only once are filtered out. ``rank`` and ``heavy`` refer to the smaller set.
    """
    posting_lists = stage(
        repartition_for_fanout(light.select("member", "rank", "heavy"), ["member"])
        .groupBy("member")
        .agg(F.sort_array(F.collect_list(F.struct("rank", "heavy"))).alias("sets"))
        .select("sets")
    )
    # The largest sets are shuffled most often, so their ranks get two-byte ``short`` codes.
    width = max(ceil(num_sets.bit_length() / 8), 2)
    is_short = f"it.rank <= {_MAX_SHORT_RANK}"
    hex_ranks = f"transform(sets, it -> lpad(hex(it.rank), if({is_short}, 4, {2 * width}), '0'))"
    offset = f"at * {width} - least(at, short) * {width - 2}"
    # An aggregated count takes half the memory of a join row.
    prefixes = (
        with_sized_session(posting_lists, num_pairs // 2)
        .withColumn("codes", F.expr(f"unhex(array_join({hex_ranks}, ''))"))
        .withColumn("short", F.expr(f"size(filter(sets, it -> {is_short}))"))
        .selectExpr("codes", "short", "posexplode(sets) AS (at, own)")
        .where("at > 0")
        .selectExpr(
            "own.*",
            "least(at, short) AS short",
            f"substring(codes, 1, {offset}) AS codes",
        )
    )
    last_index = f"int((length(codes) + short * {width - 2}) DIV {width}) - 1"
    code = F.expr(f"substring(codes, 1 + {offset}, if(at < short, 2, {width})) AS code")
    overlaps = (
        repartition_for_fanout(prefixes, ["rank"])
        .selectExpr("*", f"explode(sequence(0, {last_index})) AS at")
        .groupBy("rank", "heavy", code)
        .agg(F.count("*").alias("shared"))
        .where(F.col("shared") + F.col("heavy") >= min_shared)
        .selectExpr(
            "rank", "bigint(conv(hex(code), 16, 10)) AS other_rank", "shared", "heavy"
        )
    )
    return stage(overlaps, reader=light.sparkSession)


def _rank_band(rank_col: str) -> Column:
    return F.floor(_BAND_FINENESS * F.log(rank_col))


def _with_bands(pairs: DataFrame, bands: DataFrame) -> DataFrame:
    """Add band statistics for both ranks of each pair, broadcasting them to avoid a shuffle."""
    banded = pairs.withColumns(
        {"band": _rank_band("rank"), "other_band": _rank_band("other_rank")}
    )
    return banded.join(F.broadcast(bands), "band").join(
        F.broadcast(_rename_as_other(bands)), "other_band"
    )


def _summarize_bands(overlaps: DataFrame, ranked: DataFrame, count: int) -> DataFrame:
    """Compute each rank band's set size range (``least``, ``most``) and similarity ``floor``.

    Every set in a band has ``count`` neighbours with a similarity of at least ``floor``, which is
    null if any set has fewer. Only larger neighbours are considered: they were counted in the set's
    own task and are co-located, so little more than ``count`` rows per set are shuffled.
    """
    band = _rank_band("rank").alias("band")
    set_count = F.count("*").alias("sets")
    band_sizes = stage(
        ranked.groupBy(band).agg(
            set_count, F.min("size").alias("least"), F.max("size").alias("most")
        )
    )
    lower_bound = F.expr("shared / (most + other_most - shared) AS floor")
    scored = _with_bands(overlaps, band_sizes).select("rank", lower_bound)
    top_k = top_k_per_group(scored, ["rank"], [F.desc("floor")], count)
    kth_best = top_k.where(F.col("place") == count)
    thresholds = kth_best.groupBy(band).agg(set_count, F.min("floor").alias("floor"))
    return stage(band_sizes.join(thresholds, ["band", "sets"], "left"))


def _prune_candidates(overlaps: DataFrame, bands: DataFrame, count: int) -> DataFrame:
    """Return the top-k candidates for each ``rank``, given pairs with complete overlap counts.

    Candidates that cannot reach the threshold of the set's band are dropped before any shuffle.
    Among candidates with equal overlap, the smallest sets are the most similar, and ties go to the
    lower id. That is descending rank order, so set sizes are not needed.
    """
    both_directions = "array(struct(rank, other_rank), struct(other_rank AS rank, rank AS other_rank))"
    upper_bound = F.expr("shared / greatest(least + other_least - shared, shared)")
    candidates = (
        _with_bands(overlaps.selectExpr(f"inline({both_directions})", "shared"), bands)
        .where(upper_bound >= F.zeroifnull("floor"))
        .select("rank", "other_rank", "shared")
    )
    return top_k_per_group(
        candidates, ["rank", "shared"], [F.desc("other_rank")], count
    ).drop("place")


def _resolve_ranks_to_sets(pairs: DataFrame, ranked: DataFrame) -> DataFrame:
    """Replace both ranks of each pair with the corresponding set ids and sizes."""
    joined = skew_join(
        skew_join(pairs, _rename_as_other(ranked), "other_rank"), ranked, "rank"
    )
    return joined.select(*_PAIR_COLUMNS, "shared")


def _add_heavy_overlaps(
    light_pairs: DataFrame, heavy: DataFrame, count: int, min_shared: int
) -> DataFrame:
    """Return one row, with the total overlap, for each pair that could be in either set's top k.

    ``light_pairs`` holds the pairs that share light members; ``heavy`` holds the heavy memberships.
    """
    max_shared = F.col("shared") + F.least("heavy", "other_heavy")
    light_pairs = _symmetrize_pairs(stage(light_pairs.where(max_shared >= min_shared)))
    tail_columns = {
        "tail_size": F.lit(1),
        "tail_hash": F.xxhash64("member").cast("decimal(20, 0)"),
    }
    signatures = stage(_build_signatures(heavy))
    tails = running_totals(heavy, tail_columns, [F.desc("degree"), "member"], ["item"])
    tails = stage(skew_join(tails, signatures.select("item", "signature"), "item"))

    sampled = _count_shared(stage(_sample_neighbour_pairs(signatures)), tails)
    sampled = _symmetrize_pairs(_with_sizes(sampled, signatures.drop("signature")))
    known_overlaps = (
        light_pairs.unionByName(sampled)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
    kth_best = _top_k_similar(known_overlaps, count, min_shared).where(
        F.col("place") == count
    )
    thresholds = stage(kth_best.select("item", F.col("similarity").alias("floor")))

    light_candidates = skew_join(light_pairs, thresholds, "item", "left").where(
        _jaccard(max_shared) >= F.zeroifnull("floor")
    )
    heavy_candidates = _generate_heavy_candidates(
        tails.where(F.col("tail_size") >= min_shared), thresholds, count
    )
    combined = light_candidates.select(*_PAIR_COLUMNS, "shared")
    combined = combined.union(heavy_candidates.select(*_PAIR_COLUMNS, F.lit(0)))
    needs_swap = F.array("heavy", "item") > F.array("other_heavy", "other")
    candidates = stage(
        _swap_sides_if(combined, needs_swap)
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max("shared").alias("light_shared"))
    )
    heavy_overlaps = _count_shared(candidates.where(F.col("heavy") > 0), tails)
    return candidates.join(heavy_overlaps, ["item", "other"], "left").select(
        *_PAIR_COLUMNS, (F.col("light_shared") + F.zeroifnull("shared")).alias("shared")
    )


def _build_signatures(heavy: DataFrame) -> DataFrame:
    """Build a 64-bit bitmap of each set's heavy members. The top 64 by degree get distinct bits."""
    members = heavy.select("member", "degree").distinct()
    bit_positions = number_rows(members, [F.desc("degree"), "member"], "bit").drop(
        "degree"
    )
    signature = F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS signature")
    return (
        skew_join(heavy, bit_positions, "member")
        .groupBy("item", "size", "heavy")
        .agg(signature)
    )


def _sample_neighbour_pairs(signatures: DataFrame) -> DataFrame:
    """Pair each set with its neighbours in several sort orders, each led by a masked signature."""
    replicated = signatures.withColumn(
        "turn", F.explode(F.lit(list(range(_NUM_SAMPLE_ORDERINGS))))
    )
    sort_keys = [
        F.col("signature").bitwiseAND(F.xxhash64("turn")),
        "signature",
        "size",
        "item",
    ]
    numbered = number_rows(replicated, sort_keys, "at", ["turn"])
    left = numbered.select("turn", "at", F.struct("heavy", "item").alias("one"))
    right = left.selectExpr(
        "turn", "explode(array(at - 1, at - 2)) AS at", "one AS two"
    )
    pair_exprs = ["least(one, two).item AS item", "greatest(one, two).item AS other"]
    return left.join(right, ["turn", "at"]).selectExpr(*pair_exprs).distinct()


def _generate_heavy_candidates(
    tails: DataFrame, thresholds: DataFrame, count: int
) -> DataFrame:
    """Generate top-k candidates among the pairs that share only heavy members.

    A set's tail at a member is that member plus all its heavier members. Such a pair shares nothing
    outside the two tails at its lightest common member, which bounds its similarity. Among sets
    with the same tail the smallest are the most similar, so keeping ``count + 1`` is enough.
    Members that belong to every set therefore produce a few pairs per set instead of a cross join.

    Each member's sets are bucketed by size (``shelf``), and a set is joined only to the buckets
    that could reach its threshold. The Hamming distance between the signatures then tightens the
    bound: each differing bit implies a member that the pair does not share.
    """
    columns = ["member", "item", "size", "heavy", "tail_size", "signature"]
    tail_key = ["member", "tail_size", "tail_hash"]
    bucket = F.xxhash64(
        "member", *(F.floor(12 * F.log(name)) for name in ("size", "tail_size"))
    )
    indexed = top_k_per_group(tails, tail_key, ["size", "item"], count + 1)
    indexed = stage(_rename_as_other(indexed.select(*columns, bucket.alias("shelf"))))
    bucket_stats = indexed.groupBy("member", "other_shelf").agg(
        F.min("other_size").alias("other_size"),
        F.max("other_tail_size").alias("other_tail_size"),
    )

    threshold = F.zeroifnull("floor")
    tail_bound = F.least("tail_size", "other_tail_size")
    probes = skew_join(tails.select(columns), thresholds, "item", "left").where(
        F.col("tail_size") / F.col("size") >= threshold
    )
    min_union = F.col("size") + F.greatest(F.col("other_size") - tail_bound, F.lit(0))
    bucket_probes = skew_join(probes, bucket_stats, "member").where(
        tail_bound / min_union >= threshold
    )
    bucket_probes = bucket_probes.drop("member", "other_size", "other_tail_size")
    signature_bound = F.expr(
        "(heavy + other_heavy - bit_count(signature ^ other_signature)) DIV 2"
    )
    can_reach_threshold = _jaccard(F.least(tail_bound, signature_bound)) >= threshold
    pairs = tiled_join(bucket_probes, indexed, "other_shelf")
    return pairs.where((F.col("item") != F.col("other")) & can_reach_threshold)
