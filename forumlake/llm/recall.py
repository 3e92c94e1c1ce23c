"""Recall measurement for approximate embedding search, using brute force as the ground truth."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.embeddings import is_valid_embedding
from forumlake.llm.quantizer import normalize_vectors
from forumlake.llm.tasks import Columns, with_computed_columns

_MAX_CELLS_PER_CHUNK = 1 << 22


class RecallStats(NamedTuple):
    found_links: int
    true_links: int

    @property
    def share(self) -> float:
        return self.found_links / self.true_links if self.true_links else 1.0


def measure_recall(
    vectors: DataFrame,
    search_results: DataFrame,
    min_cosine: float = 0.95,
    sample_every: int = 20,
    block_bytes: int = 32 << 20,
) -> RecallStats:
    """Count the found and true links of rows whose ``vec_id`` is divisible by ``sample_every``.

    ``search_results`` is the output of :func:`.embedding_classes` for ``vectors``, and edge-case
    rows are treated as they are there. Sampled rows are broadcast in blocks of about
    ``block_bytes`` and compared with all rows. The cost is quadratic in the table size, so increase
    ``sample_every`` for large tables.
    """
    valid_vectors = vectors.where(is_valid_embedding())
    is_sampled = F.col("vec_id") % sample_every == 0
    sample = valid_vectors.where(is_sampled).groupBy("embedding").count()
    sample_bytes, num_sampled = sample.agg(
        8 * F.sum(F.array_size("embedding")), F.sum("count")
    ).first()
    num_blocks = ceil((sample_bytes or 0) / block_bytes)
    num_matches = 0
    for block_id in range(num_blocks):
        block = sample.where(
            F.pmod(F.xxhash64("embedding"), F.lit(num_blocks)) == block_id
        ).toArrow()
        counts = block["count"].to_numpy()
        broadcast_block = vectors.sparkSession.sparkContext.broadcast(
            {
                rows.shape[1]: (rows, counts[indices])
                for indices, rows in _group_by_dimension(block["embedding"])
            }
        )
        compute = partial(_count_matches, block=broadcast_block, min_cosine=min_cosine)
        match_counts = with_computed_columns(
            valid_vectors, F.col("embedding"), compute, "matches long"
        )
        num_matches += match_counts.agg(F.sum("matches")).first()[0]
        broadcast_block.destroy()
    found_links = (
        search_results.where(is_sampled).agg(F.zeroifnull(F.sum("n_links"))).first()[0]
    )
    # Subtract each sampled row's self-match.
    return RecallStats(found_links, num_matches - (num_sampled or 0))


def _group_by_dimension(
    embeddings: pa.Array | pa.ChunkedArray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices and L2-normalised vectors for each distinct embedding dimension."""
    dims = pc.list_value_length(embeddings).to_numpy()
    for dim in np.unique(dims):
        indices = np.flatnonzero(dims == dim)
        yield indices, normalize_vectors(
            *arrays.from_lists(embeddings.take(indices)), dim
        )


def _count_matches(
    embeddings: pa.Array, block: Broadcast, min_cosine: float
) -> Columns:
    matches = np.zeros(len(embeddings), np.int64)
    for indices, rows in _group_by_dimension(embeddings):
        queries, counts = block.value.get(rows.shape[1], (rows[:0], matches[:0]))
        chunk_size = _MAX_CELLS_PER_CHUNK // (len(queries) + 1) + 1
        for start in range(0, len(rows), chunk_size):
            chunk = slice(start, start + chunk_size)
            matches[indices[chunk]] = (rows[chunk] @ queries.T >= min_cosine) @ counts
    return {"matches": matches}
