"""Near-duplicate detection for embeddings by cosine similarity.

Each distinct vector is assigned to one inverted list of a product-quantised (IVF-PQ) index, and
probes its nearest lists as a query. Table lookups on the members' PQ codes prune nearly all
candidates, and the rest are compared exactly. Each code stores its quantisation error, so pruning
never drops a true match: a pair is missed only if neither vector probes the other's list.

Oversized lists are split into tiles. Vectors within half the threshold angle of a pivot member form
a clique and need no pairwise comparison, so a large cluster of near duplicates takes linear time.
"""

from __future__ import annotations

from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays, classes
from forumlake.llm.quantizer import NUM_SUBSPACES, Quantizer, normalize_vectors
from forumlake.llm.tasks import Columns, with_computed_columns
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import release, stage

# Members and queries per tile of an oversized list, as multiples of the target list size.
_TILE_MEMBERS = 2
_TILE_QUERIES = 8

# Rounding tolerances for the single-precision lookup tables and the double-precision cosines.
_APPROX_TOLERANCE = 1e-3
_EXACT_TOLERANCE = 1e-12

_INDEX_ENTRY_SCHEMA = "probes array<long>, codes binary, error float"


def embedding_classes(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    recall: float = 0.97,
    list_members: int = 256,
    sample_rows: int = 32_768,
) -> DataFrame:
    """Link rows whose ``embedding`` cosine similarity (double precision) is ``min_cosine`` or more.

    Returns ``vec_id``, ``n_links`` (the number of other rows linked directly), ``component_id``
    (the lowest id in the connected component) and ``kept`` (whether the row has that id) for each
    row. Other columns are dropped.

    There are no false positives. An index is fitted on at most ``sample_rows`` vectors and covers
    all vectors without truncation; very different dimensionalities get separate indexes. The number
    of probes is tuned to reach ``recall`` on trial pairs exactly at the threshold; see
    :meth:`.Quantizer.fit`. This is an estimate, which :func:`.recall.measure_recall` can verify.
    Identical vectors are always found.

    A row is kept and has no links if its ``vec_id`` is null, or if its vector is null, empty, zero
    or has a null or non-finite component. Vectors of different dimensionality are never linked.
    Repeated rows count as duplicates of each other and are all returned. Empty input gives empty
    output.
    """
    if not (0 < min_cosine <= 1 and 0 < recall <= 1):
        raise ValueError("min_cosine and recall must be above 0 and at most 1")
    digest = F.when(
        is_valid_embedding(), F.unhex(F.md5(F.col("embedding").cast("string")))
    )
    rows = vectors.select(F.col("vec_id").cast("long"), digest, "embedding")
    rows = stage(rows.toDF("id", "digest", "embedding"))
    nodes = stage(classes.deduplicate_by_digest(rows, "embedding"))

    # Dimensionalities that round up to the same power of two share an index, giving at most 32.
    dim = F.array_size("embedding")
    dim_bucket = F.ceil(F.log2(F.greatest(dim, F.lit(NUM_SUBSPACES))))
    link_summaries = vectors.sparkSession.createDataFrame(
        [], classes.LINK_SUMMARY_SCHEMA
    ).limit(0)
    staged_dfs = [rows, nodes]
    for bucket_id, count, max_dim in (
        nodes.groupBy(dim_bucket).agg(F.count("*"), F.max(dim)).collect()
    ):
        bucket_nodes = nodes.where(dim_bucket == bucket_id)
        num_lists = ceil(count / list_members)
        sample = _sample_vectors(bucket_nodes, sample_rows, count)
        index = Quantizer.fit(*sample, num_lists, min_cosine, recall, max_dim)
        indexed = stage(
            with_computed_columns(
                bucket_nodes,
                F.col("embedding"),
                partial(_encode_index_entries, index=index),
                _INDEX_ENTRY_SCHEMA,
            )
        )
        staged_dfs.append(indexed)
        link_summaries = link_summaries.union(
            _search_inverted_lists(indexed, index, min_cosine, list_members)
        )
    labelled = classes.assign_components(rows.drop("embedding"), nodes, link_summaries)
    release(*staged_dfs)
    return labelled.selectExpr(
        "id AS vec_id", "n_links", "component_id", "id <=> component_id AS kept"
    )


def is_valid_embedding() -> Column:
    """Return whether a row has a non-null id and a finite, non-zero vector."""
    return (
        F.isnotnull("vec_id")
        & F.forall("embedding", lambda value: F.abs(value) < float("inf"))
        & F.exists("embedding", lambda value: value != 0)
    )


def _sample_vectors(
    nodes: DataFrame, sample_size: int, total_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample vectors deterministically by digest, so the index does not depend on partitioning."""
    hash_bucket = F.pmod(F.xxhash64("digest"), F.lit(total_count))
    sampled = (
        nodes.where(hash_bucket < sample_size).orderBy("digest").limit(sample_size)
    )
    return arrays.from_lists(sampled.select("embedding").toArrow()["embedding"])


def _search_inverted_lists(
    nodes: DataFrame, index: Quantizer, min_cosine: float, list_members: int
) -> DataFrame:
    """Compare each list's members with its queries, tile by tile, and return the link summaries."""
    cliques = stage(
        _find_cliques(nodes, min_cosine, crowd=_TILE_MEMBERS * list_members)
    )
    probes = (
        nodes.join(cliques.select("digest", "clique"), "digest", "left")
        .fillna(classes.NO_CLIQUE, ["clique"])
        .select("digest", "clique", F.posexplode("probes").alias("choice", "list"))
    )
    grid_sizes = probes.groupBy("list", "clique").agg(
        F.ceil(F.count_if(F.col("choice") == 0) / (_TILE_MEMBERS * list_members)).alias(
            "rows"
        ),
        F.ceil(F.count("*") / (_TILE_QUERIES * list_members)).alias("columns"),
    )
    grids = stage(
        grid_sizes.selectExpr("list", "clique AS row_clique", "rows")
        .join(
            grid_sizes.selectExpr("list", "clique AS column_clique", "columns"), "list"
        )
        .where(
            f"rows > 0 AND (row_clique != column_clique OR row_clique = {classes.NO_CLIQUE})"
        )
    )
    tile_keys = ["list", "row_clique", "column_clique", "row", "column"]

    def assign_tiles(
        probes: DataFrame, hash_axis: str, replicate_axis: str
    ) -> DataFrame:
        """Hash each probe to one row or column of its grids and replicate it to each tile there."""
        clique_col = f"{hash_axis}_clique"
        return (
            skew_join(
                probes.withColumnRenamed("clique", clique_col),
                grids,
                ["list", clique_col],
            )
            .withColumn(hash_axis, F.pmod(F.xxhash64("digest"), F.col(f"{hash_axis}s")))
            .withColumn(
                replicate_axis,
                F.explode(F.sequence(F.lit(0), F.col(f"{replicate_axis}s") - 1)),
            )
            .select("digest", *tile_keys, F.lit(hash_axis == "row").alias("is_member"))
        )

    # Join the vectors last, so that each is replicated once per tile and in a single shuffle.
    assignments = assign_tiles(probes.where("choice = 0"), "row", "column").union(
        assign_tiles(probes, "column", "row")
    )
    return (
        assignments.join(nodes, "digest")
        .drop("digest")
        .withColumn("probes", F.expr("if(is_member, probes, slice(probes, 1, 1))"))
        .withColumn("dimensions", F.array_size("embedding"))
        .groupBy(*tile_keys, "dimensions")
        .applyInArrow(
            lambda rows: _search_tile(rows, index, min_cosine),
            classes.LINK_SUMMARY_SCHEMA,
        )
        .union(classes.summarize_clique_links(cliques))
    )


def _find_cliques(nodes: DataFrame, min_cosine: float, crowd: int) -> DataFrame:
    """Find the vectors within half the threshold angle of an oversized list's pivot.

    A list is oversized if it has more than ``crowd`` members. Its pivot is a pseudo-random member.
    """
    assigned = nodes.withColumn("clique", F.get("probes", 0))
    oversized_lists = assigned.groupBy("clique").count().where(F.col("count") > crowd)
    pivots = skew_join(assigned, oversized_lists, "clique").groupBy("clique")
    pivots = stage(pivots.agg(F.min_by("embedding", "digest").alias("pivot")))

    def dot(left_col: str, right_col: str) -> Column:
        products = F.zip_with(left_col, right_col, lambda a, b: a.cast("double") * b)
        return F.aggregate(products, F.lit(0.0), lambda total, product: total + product)

    norm_product = F.sqrt(dot("embedding", "embedding")) * F.sqrt(dot("pivot", "pivot"))
    cosine = F.nanvl(F.try_divide(dot("embedding", "pivot"), norm_product), F.lit(0.0))
    candidates = skew_join(
        nodes.withColumn("clique", F.explode("probes")), pivots, "clique"
    )
    clique_members = candidates.where(
        cosine > sqrt((1 + min_cosine) / 2) + _EXACT_TOLERANCE
    )
    return clique_members.groupBy("digest", "node", "copies").agg(
        F.min("clique").alias("clique")
    )


def _encode_index_entries(embeddings: pa.Array, index: Quantizer) -> Columns:
    vectors = normalize_vectors(*arrays.from_lists(embeddings), index.width)
    probes = index.nearest_lists(vectors)
    codes, error = index.encode(vectors - index.centre(probes[:, 0]))
    row_bounds = np.arange(len(vectors) + 1)
    return {
        "probes": arrays.to_lists(probes.ravel(), row_bounds * index.probes),
        "codes": arrays.to_binary(codes.ravel(), row_bounds * NUM_SUBSPACES),
        "error": error,
    }


def _search_tile(tile: pa.Table, index: Quantizer, min_cosine: float) -> pa.Table:
    """Find and summarise the links between the list members and the queries in one tile."""
    is_member = tile["is_member"].to_numpy()
    members = np.flatnonzero(is_member)
    queries = np.flatnonzero(~is_member)
    vectors = normalize_vectors(*arrays.from_lists(tile["embedding"]), index.width)
    residuals = vectors[queries] - index.centre(tile["list"][0].as_py())
    codes = arrays.from_binary(tile["codes"])[0].reshape(-1, NUM_SUBSPACES)[members]
    search_radius = (
        sqrt(2 - 2 * min_cosine) + tile["error"].to_numpy()[members] + _APPROX_TOLERANCE
    )
    is_match = (
        index.squared_distances(codes, residuals) <= np.square(search_radius)[:, None]
    )

    # If two vectors probe each other's lists, compare them only where the query has the lower id.
    (probes, bounds), ids = arrays.from_lists(tile["probes"]), tile["node"].to_numpy()
    query_lists, query_list_index = np.unique(
        probes[bounds[queries]], return_inverse=True
    )
    probes_query_list = np.zeros((len(members), len(query_lists)), bool)
    for probe_rank in range(index.probes):
        probes_query_list |= probes[bounds[members] + probe_rank, None] == query_lists
    is_match &= ~probes_query_list[:, query_list_index] | (
        ids[queries] < ids[members, None]
    )

    for member in np.flatnonzero(is_match.any(axis=1)):
        candidates = np.flatnonzero(is_match[member])
        is_match[member, candidates] = (
            vectors[queries[candidates]] @ vectors[members[member]] >= min_cosine
        )
    member, query = np.nonzero(is_match)
    return classes.summarize_links(tile, members[member], queries[query])
