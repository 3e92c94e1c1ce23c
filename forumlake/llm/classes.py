"""Clustering of near duplicates from per-task links, without materialising all the pairs.

Before any search, exact duplicates are collapsed into one ``node``, identified by their lowest id.
For each linked node, a task then emits only the number of rows it links to and the ``leader``
(lowest node) of its task-local connected component. A large group known to be fully connected, a
``clique``, skips the search entirely: its link counts are derived from its size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.plans.graph import connected_components
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import release, stage

LINK_SUMMARY_SCHEMA = "node long, leader long, links long"
NO_CLIQUE = -1


def deduplicate_by_digest(df: DataFrame, *content_cols: str) -> DataFrame:
    """Collapse rows with the same non-null ``digest`` into one ``node`` with a ``copies`` count.

    The columns in ``content_cols`` must be functionally dependent on the digest.
    """
    return (
        df.dropna(subset="digest")
        .groupBy("digest")
        .agg(
            F.min("id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in content_cols),
        )
    )


def summarize_links(nodes: pa.Table, src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Return the link count and component leader of each linked node.

    ``src`` and ``dst`` are row indices into ``nodes`` and must list each link only once.
    """
    node_ids, node_index = np.unique(nodes["node"].to_numpy(), return_inverse=True)
    copies = nodes["copies"].to_numpy()
    link_counts = np.zeros(len(node_ids), np.int64)
    np.add.at(link_counts, node_index[src], copies[dst])
    np.add.at(link_counts, node_index[dst], copies[src])

    leader = np.arange(len(node_ids))
    src = node_index[src]
    dst = node_index[dst]
    while len(src):
        np.minimum.at(leader, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(leader[leader], leader):
            leader = leader[leader]
        is_unmerged = leader[src] != leader[dst]
        src = leader[src[is_unmerged]]
        dst = leader[dst[is_unmerged]]
    has_links = link_counts > 0
    return pa.table(
        {
            "node": node_ids[has_links],
            "leader": node_ids[leader[has_links]],
            "links": link_counts[has_links],
        }
    )


def summarize_clique_links(members: DataFrame) -> DataFrame:
    """Return link summaries for nodes that link to every other node in the same ``clique``."""
    cliques = members.groupBy("clique").agg(
        F.min("node").alias("leader"), F.sum("copies").alias("rows")
    )
    joined = skew_join(members, cliques, "clique")
    return joined.selectExpr("node", "leader", "rows - copies AS links")


def assign_components(
    df: DataFrame, nodes: DataFrame, link_summaries: DataFrame
) -> DataFrame:
    """Replace each row's ``digest`` with ``n_links`` and ``component_id``, and stage the result.

    ``nodes`` comes from :func:`deduplicate_by_digest`, and ``link_summaries`` is the union of all
    :func:`summarize_links` and :func:`summarize_clique_links` outputs.
    """
    link_summaries = stage(link_summaries)
    spanning_edges = (
        link_summaries.where("node != leader").select("leader", "node").distinct()
    )
    components = connected_components(spanning_edges.toDF("a", "b"))
    degrees = link_summaries.groupBy("node").agg(F.sum("links").alias("links"))
    labels = (
        nodes.select("digest", "node", "copies")
        .join(degrees, "node", "left")
        .join(components, "node", "left")
        .select(
            "digest",
            (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
            F.coalesce("lowest", "node").alias("component_id"),
        )
    )
    singletons = df.where(F.isnull("digest")).withColumns(
        {"n_links": F.lit(0).cast("long"), "component_id": F.col("id")}
    )
    labelled = stage(
        skew_join(df, labels, "digest").unionByName(singletons).drop("digest")
    )
    release(link_summaries)
    return labelled
