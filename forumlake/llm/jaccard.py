"""An exact similarity join of documents on their sets of word n-grams, or shingles.

1. Count every shingle across the corpus. A document with too many unique shingles cannot match any
   other, which prunes most documents. Identical sets are deduplicated.
2. Partition the remaining sets into signature trees of bounded size, co-locating likely matches.
3. Apply prefix and positional filtering (Xiao et al., 2008): two sets can only match if they share
   one of their rarest shingles, and if enough shingles follow it in both. Spark joins on those
   shingles, carrying only ids and sizes, to find the candidate tree pairs. Only then is a full set
   shuffled, and only to the tree pairs where it is a candidate.
4. Traverse the two trees of each pair together; see :mod:`.signature_tree`.

A group of near-duplicates too large for one tree is split across several. Its sets that are close
enough to the group's consensus set form a clique, so their trees need not be compared. The other
sets are compared with every tree of the group: that part is quadratic, but evenly distributed over
tasks. When links are not counted, a set only needs to match the group's most central set.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from forumlake.llm import arrays, classes
from forumlake.llm.blocks import BLOCK_BYTES, MAX_FAN_OUT, CorpusBlocks, HashCounter
from forumlake.llm.signature_tree import find_similar_pairs, build_token_bitmaps
from forumlake.llm.tasks import Columns, iter_sorted_groups, with_shuffle_cleanup
from forumlake.llm.words import split_words
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import release, stage

SHINGLE_WORDS = 5
MIN_SIMILARITY_PERCENT = 80

# A set with more shingles than this counts as multiple leaves when sizing a tree.
_SHINGLES_PER_LEAF = 256
# Tree size is capped at one task's share of the sets to avoid stragglers, but not below this.
_MIN_TREE_LEAVES = 64

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_PROFILE_DETAIL_COLUMNS = ("shared", "rarest", "home", "anchor")
_PROFILE_SCHEMA = (
    "id long, size long, digest binary, shared array<long>, rarest array<long>, home long, "
    "anchor long"
)


def cluster_by_jaccard(
    docs: DataFrame,
    words: int = SHINGLE_WORDS,
    min_percent: int = MIN_SIMILARITY_PERCENT,
    count_links: bool = True,
    tree_leaves: int = 1024,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Cluster documents by linking those with a shingle Jaccard similarity >= ``min_percent``.

    Returns ``doc_id``, ``n_shingles``, ``component_id`` (the lowest id in the connected component)
    and, with ``count_links``, ``n_links`` (the number of directly linked rows) for each row. Other
    columns are dropped. ``tree_leaves``, ``block_bytes`` and ``fan_out`` only limit work per task.

    A-Z are lower-cased, words are split on ASCII whitespace, and shingles are compared by a 64-bit
    hash. A text of fewer than ``words`` words is one shingle; long texts are not truncated. Rows
    with a null text, no words or a null ``doc_id`` are never linked. Duplicate rows are treated as
    copies of each other and are all returned. Empty input gives empty output.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100")
    blocks = CorpusBlocks(docs, [F.col("doc_id").cast("long")], block_bytes)
    hash_counter = HashCounter(blocks.count, fan_out)
    hash_counts = hash_counter.take(
        blocks, lambda rows: _build_shingle_sets(rows["text"], words)[0]
    )
    profile_block = partial(
        _profile_shingle_sets, census=hash_counter, words=words, percent=min_percent
    )
    profiles = stage(
        with_shuffle_cleanup(blocks.apply(profile_block, _PROFILE_SCHEMA, hash_counts)),
        docs.sparkSession,
    )
    sets = classes.deduplicate_by_digest(profiles, "size", *_PROFILE_DETAIL_COLUMNS)
    sets = stage(with_shuffle_cleanup(sets), docs.sparkSession)
    sets_per_partition = sets.count() // int(
        docs.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    max_leaves = min(tree_leaves, max(sets_per_partition, _MIN_TREE_LEAVES))
    hot_bucket_sets = _profile_hot_buckets(sets, tree_leaves // 4)
    cliques = (_filter_close_to_centre if count_links else _filter_linked_to_pivot)(
        hot_bucket_sets, min_percent
    )
    cliques = stage(cliques.select("digest", "node", "copies", "clique"))

    candidates = _invitations(_assign_trees(sets, cliques, max_leaves), min_percent)
    candidate_sets = skew_join(
        candidates, sets.drop("rarest", "home", "anchor"), "digest"
    ).drop("digest")
    partitioned = candidate_sets.repartition("low", "high").sortWithinPartitions(
        "low", "high"
    )
    links = partitioned.mapInArrow(
        partial(_compare_tree_pairs, percent=min_percent), classes.LINK_SUMMARY_SCHEMA
    )
    links = links.union(classes.summarize_clique_links(cliques))
    labelled = classes.assign_components(
        profiles.select("id", "size", "digest"), sets, links
    )
    release(profiles, sets, cliques)
    result = labelled.selectExpr(
        "id AS doc_id", "size AS n_shingles", "component_id", "n_links"
    )
    return result if count_links else result.drop("n_links")


def deduplicate_by_jaccard(docs: DataFrame, **options: int) -> DataFrame:
    """Keep the row with the lowest id in each cluster found by :func:`cluster_by_jaccard`.

    The schema is unchanged. Among rows with the same ``doc_id``, the one whose text sorts last is
    kept; ties go to the first by its other columns as JSON. All rows with a null id are kept.
    """
    representatives = cluster_by_jaccard(docs, count_links=False, **options).where(
        "doc_id = component_id"
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        representatives, "doc_id", "left_semi"
    )
    order = [F.desc("row.text"), F.to_json(F.col("row").dropFields("text"))]
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy(*order))
    deduplicated = rows.withColumn("copy", row_number).where("copy = 1").select("row.*")
    return deduplicated.union(docs.where(F.isnull("doc_id")))


def _profile_hot_buckets(sets: DataFrame, crowd: int) -> DataFrame:
    """Label the sets near a hot bucket with its key, as ``clique``, and compare them to its centre.

    A bucket is hot if more than ``crowd`` sets share its ``home`` key. Its centre consists of the
    shingles found in most of those sets, so it is at most twice their size. ``central`` is the size
    of the centre, and ``inside`` is the size of a set's intersection with it.
    """
    hot_buckets = (
        sets.groupBy("home")
        .agg(F.count("*").alias("sets"))
        .where(F.col("sets") > crowd)
    )
    consensus = stage(
        skew_join(sets, hot_buckets, "home")
        .select(
            F.col("home").alias("clique"), "sets", F.explode("shared").alias("home")
        )
        .groupBy("clique", "sets", "home")
        .count()
        .where(f"2 * count > sets AND clique != {classes.NO_CLIQUE}")
    )
    centres = consensus.groupBy("clique").agg(F.collect_list("home").alias("centre"))
    # A set that lacks the bucket's key shingle still joins it if its own key is in the centre.
    largest_clique = F.max_by("clique", F.struct("sets", "clique")).alias("clique")
    assigned_sets = skew_join(
        sets, consensus.groupBy("home").agg(largest_clique), "home"
    )
    overlap = F.array_size(F.array_intersect("shared", "centre")).cast("long")
    overlap_columns = {"inside": overlap, "central": F.array_size("centre")}
    return (
        skew_join(assigned_sets, centres, "clique")
        .withColumns(overlap_columns)
        .drop("centre")
    )


def _filter_close_to_centre(crowds: DataFrame, percent: int) -> DataFrame:
    """Keep the sets close enough to the centre that any two of them are guaranteed to match."""
    min_overlap = 2 * F.col("inside") - F.col("central")
    return crowds.where((100 + percent) * min_overlap >= percent * 2 * F.col("size"))


def _filter_linked_to_pivot(crowds: DataFrame, percent: int) -> DataFrame:
    """Keep the sets that match the most central set, and so belong to one connected component."""
    centrality = F.struct(F.expr("inside / (size + central - inside)"), "digest")
    pivot = F.max_by(F.struct("size", "shared"), centrality).alias("pivot")
    overlap = F.array_size(F.array_intersect("shared", "pivot.shared")).cast("long")
    with_pivot = skew_join(crowds, crowds.groupBy("clique").agg(pivot), "clique")
    return with_pivot.where(
        (100 + percent) * overlap >= percent * F.expr("size + pivot.size")
    )


def _assign_trees(sets: DataFrame, cliques: DataFrame, tree_leaves: int) -> DataFrame:
    """Add ``clique`` and ``tree`` to each set, and drop its ``shared`` shingles."""
    sets = sets.drop("shared").join(
        cliques.select("digest", "clique"), "digest", "left"
    )
    sets = sets.withColumn("anchor", F.coalesce("clique", "anchor"))
    sets = sets.fillna(classes.NO_CLIQUE, ["clique"])
    group_keys = ["anchor", "clique"]
    total_leaves = (
        F.sum(F.greatest("size", F.lit(_SHINGLES_PER_LEAF))) / _SHINGLES_PER_LEAF
    )
    tree_counts = sets.groupBy(group_keys).agg(
        F.ceil(total_leaves / tree_leaves).alias("trees")
    )
    tree_id = F.xxhash64(*group_keys, F.pmod(F.xxhash64("digest"), F.col("trees")))
    return skew_join(sets, tree_counts, group_keys).withColumn("tree", tree_id)


def _invitations(planted: DataFrame, percent: int) -> DataFrame:
    """List the candidate tree pairs (``low``, ``high``) in which each set might have a match.

    The overlap of two sets is bounded by the number of shingles either has from their rarest common
    shingle onwards. So each shingle of a set has a ``reach``: the size of the largest set that can
    match if this is their first common shingle. The smaller of two matching sets needs a reach of
    at least its own size, which only its ``early`` shingles have.
    """
    min_overlap = f"(size * {percent} + 99) DIV 100"
    postings = (
        planted.withColumn("left", F.expr(f"{min_overlap} - 1 + array_size(rarest)"))
        .select("*", F.posexplode("rarest").alias("place", "shingle"))
        .withColumn(
            "reach", F.expr(f"{100 + percent} * (left - place) DIV {percent} - size")
        )
        .select("digest", "clique", "tree", "shingle", "size", "reach")
        .withColumn("early", F.col("reach") >= F.col("size"))
    )
    join_keys = ["shingle", "host_clique", "host_early"]
    tree_index = (
        postings.groupBy("shingle", "clique", "early", "tree")
        .agg(F.count("*"), F.min("size"), F.max("reach"))
        .toDF(*join_keys, "host", "holders", "host_size", "host_reach")
    )
    # Filter on the distinct join keys first, so trees under a pruned key are never paired.
    probes = skew_join(
        postings, tree_index.select(join_keys).distinct(), "shingle"
    ).where(
        f"(early OR host_early) AND (clique != host_clique OR clique = {classes.NO_CLIQUE})"
    )
    return (
        skew_join(probes, tree_index, join_keys)
        .where("host != tree OR host_early != early OR holders > 1")
        .where("host_size <= reach AND size <= host_reach")
        .selectExpr(
            "digest", "tree", "least(tree, host) AS low", "greatest(tree, host) AS high"
        )
        .distinct()
    )


def _compare_tree_pairs(
    batches: Iterable[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Find the similar sets in each tree pair of a partition, and yield their link summaries."""
    for candidates in iter_sorted_groups(batches, ["low", "high"]):
        tree_ids = candidates["tree"].to_numpy()
        left, right = (
            np.flatnonzero(tree_ids == candidates[key][0].as_py())
            for key in ("low", "high")
        )
        if len(left) and len(right):
            bitmaps = build_token_bitmaps(*arrays.from_lists(candidates["shared"]))
            pairs = find_similar_pairs(
                bitmaps, candidates["size"].to_numpy(), left, right, percent
            )
            if pairs.size:
                yield from classes.summarize_links(candidates, *pairs).to_batches()


def _profile_shingle_sets(
    rows: pa.Table, answers: pa.Table, census: HashCounter, words: int, percent: int
) -> Columns:
    """Profile each shingle set in a block. Sets that cannot match get only ``id`` and ``size``."""
    shingles, bounds = _build_shingle_sets(rows["text"], words)
    counts = census.counts(shingles, answers)
    sizes = np.diff(bounds)
    min_overlap = -(-sizes * percent // 100)
    has_id = rows["doc_id"].is_valid().to_numpy()
    is_candidate = (
        has_id & (sizes > 0) & (arrays.segment_sums(counts > 1, bounds) >= min_overlap)
    )

    details = {
        name: [None] * len(rows) for name in ("digest", *_PROFILE_DETAIL_COLUMNS)
    }
    for row in np.flatnonzero(is_candidate):
        hashes, doc_freqs = (
            values[bounds[row] : bounds[row + 1]] for values in (shingles, counts)
        )
        by_rarity = np.argsort(doc_freqs, kind="stable")
        # A match lacks at most size - min_overlap shingles, so it shares one of any longer prefix.
        prefix = by_rarity[: sizes[row] - min_overlap[row] + 1]
        # Near-duplicates usually share their minimum hash once edits and boilerplate are excluded.
        median_freq = doc_freqs[by_rarity[len(hashes) // 2]]
        typical_hashes = hashes[
            (2 * doc_freqs > median_freq) & (doc_freqs < 2 * median_freq)
        ]
        # Most of a set's candidates share its most frequent prefix shingles. Co-locating them in
        # one tree lets a single tree pair cover them all.
        frequent_prefix = prefix[2 * doc_freqs[prefix] > doc_freqs[prefix[-1]]]
        details["anchor"][row] = hashes.view(np.int64)[frequent_prefix[0]]
        details["digest"][row] = xxhash.xxh3_128_digest(hashes)
        details["shared"][row] = hashes[doc_freqs > 1].view(np.int64)
        details["rarest"][row] = hashes[prefix[doc_freqs[prefix] > 1]].view(np.int64)
        details["home"][row] = typical_hashes.view(np.int64)[0]
    return {"id": rows["doc_id"], "size": sizes, **details}


def _build_shingle_sets(
    texts: pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingle hashes of each text in ascending order, and their bounds."""
    words = split_words(
        pc.ascii_lower(arrays.combine_chunks(texts).cast(pa.binary()).view(pa.string()))
    )
    vocabulary = words.distinct.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )

    # Zero padding after each text completes a short text's shingle and separates adjacent texts.
    padded = np.insert(
        word_hashes[words.codes], np.repeat(words.bounds[1:], width - 1), 0
    )
    hashes = np.zeros(len(padded) - width + 1, np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 32) * _HASH_MULTIPLIER + padded[
            offset : offset + len(hashes)
        ]

    lengths = np.diff(words.bounds)
    counts = np.maximum(lengths - width + 1, lengths > 0)
    hashes = hashes[
        arrays.concat_ranges(arrays.lengths_to_bounds(lengths + width - 1)[:-1], counts)
    ]
    bounds = arrays.lengths_to_bounds(counts)
    for start, end in pairwise(bounds.tolist()):
        hashes[start:end].sort()
    is_new = arrays.is_run_start(hashes)
    is_new[bounds[:-1][counts > 0]] = True
    return hashes[is_new], arrays.lengths_to_bounds(is_new)[bounds]
