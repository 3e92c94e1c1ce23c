"""Corpus-wide hash counting without creating a Spark row per hash.

Documents are hash-partitioned into blocks of bounded size. Each block sends its distinct hashes as
packed arrays to the buckets that own them, and receives their corpus-wide counts in response. Each
hash therefore adds only a few bytes to the shuffle.

The fan-in and fan-out of every block and bucket are capped. When the number of blocks exceeds the
cap, hashes are routed through relays, each of which pre-aggregates the counts from a subset of
blocks for a subset of buckets. This keeps the packed arrays large, and bounds the rows that a
single task receives for a hot key that occurs in every document.

All passes over the blocks in one query reuse the same shuffle, so the texts are shuffled only once.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.tasks import Columns, arrow_schema, ship_library, text_bytes

# A task needs about 40 times the block size in memory.
BLOCK_BYTES = 3 << 20

# Maximum fan-in and fan-out of a block, relay or bucket. With the default block size, hashes go
# directly to their buckets for up to 50 GB of text, and through one relay for up to 800 TB.
MAX_FAN_OUT = 16_384

# Per-row overhead added to the text size when sizing blocks.
_ROW_BYTES = 32

# A relay's id is the ``bucket`` of its incoming requests and the ``block`` of its outgoing ones.
_COUNT_REQUEST_SCHEMA = "bucket int, block int, keys binary, counts binary"
_COUNT_RESPONSE_SCHEMA = "block int, bucket int, counts binary"


class CorpusBlocks:
    """Corpus texts and ``extra_columns``, partitioned into blocks of about ``block_bytes``."""

    def __init__(
        self, docs: DataFrame, extra_columns: list[Column], block_bytes: int
    ) -> None:
        ship_library(docs.sparkSession)
        total_bytes = (
            docs.agg(F.sum(F.octet_length(text_bytes()) + _ROW_BYTES)).first()[0] or 1
        )
        self.count = ceil(total_bytes / block_bytes)
        block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(self.count)).cast("int")
        self._rows = docs.select(
            block.alias("block"), text_bytes().alias("text"), *extra_columns
        )

    def apply(
        self,
        func: Callable[..., Columns],
        schema_ddl: str,
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Apply ``func`` to each block and return its output with the schema ``schema_ddl``.

        ``func`` receives the block's rows, sorted by text so the order is the same in every pass.
        If ``side_input`` is given, its rows for that ``block`` are passed as a second argument.
        """
        schema = arrow_schema(schema_ddl)

        def process_block(rows: pa.Table, *side_tables: pa.Table) -> pa.Table:
            return pa.table(dict(func(rows.sort_by("text"), *side_tables)), schema)

        # Re-project to avoid ambiguous columns when the side input derives from an earlier pass.
        blocks = self._rows.toDF(*self._rows.columns).groupBy("block")
        if side_input is None:
            return blocks.applyInArrow(lambda rows: process_block(rows), schema_ddl)
        cogrouped = blocks.cogroup(
            side_input.toDF(*side_input.columns).groupBy("block")
        )
        return cogrouped.applyInArrow(
            lambda rows, side_rows: process_block(rows, side_rows), schema_ddl
        )


class HashCounter:
    """Counts 64-bit hashes across all blocks, using a given number of buckets.

    A hash is keyed by its bucket and its low 32 bits. On a rare key collision the counts are
    summed, so a count may be an overestimate but never an underestimate.
    """

    def __init__(self, num_buckets: int, fan_out: int = MAX_FAN_OUT) -> None:
        if fan_out < 2:
            raise ValueError("fan_out must be at least 2")
        num_hops = next(n for n in count(1) if fan_out**n >= num_buckets)
        branching_factor = next(n for n in count(1) if n**num_hops >= num_buckets)
        self._buckets = num_buckets
        # Number of buckets covered by a single receiver at each hop.
        self._reaches = [branching_factor**hop for hop in reversed(range(num_hops))]

    def take(
        self,
        blocks: CorpusBlocks,
        extract_hashes: Callable[..., np.ndarray],
        side_input: DataFrame | None = None,
    ) -> DataFrame:
        """Count the hashes from ``extract_hashes``; return the responses as a block side input."""

        def build_requests(rows: pa.Table, *side_tables: pa.Table) -> Columns:
            keys, counts = np.unique(
                self.keys(extract_hashes(rows, *side_tables)), return_counts=True
            )
            return _questions(keys, counts, rows["block"][0].as_py(), self._reaches[0])

        return _answers(
            blocks.apply(build_requests, _COUNT_REQUEST_SCHEMA, side_input),
            *self._reaches,
        )

    def counts(self, hashes: np.ndarray, responses: pa.Table) -> np.ndarray:
        """Look up the count of each hash. ``hashes`` must be the full set the block requested."""
        keys = self.keys(hashes)
        order = arrays.stable_argsort(keys)
        counts = np.empty(len(keys), np.int64)
        counts[order] = np.repeat(
            _decode_counts(responses), np.diff(arrays.run_bounds(keys[order]))
        )
        return counts

    def keys(self, hashes: np.ndarray) -> np.ndarray:
        """Convert hashes to keys made up of the bucket followed by the hash's low 32 bits."""
        return (((hashes >> 32) % self._buckets) << 32 | hashes & 0xFFFFFFFF).view(
            np.int64
        )


class _KeyAggregator:
    """Groups the count requests received by one relay or bucket by key."""

    def __init__(self, questions: pa.Table, reach: int) -> None:
        self._questions = questions
        self._keys, self._bounds = arrays.from_binary(
            questions["keys"], _get_key_dtype(reach)
        )
        self._order = arrays.stable_argsort(self._keys)
        self._runs = arrays.run_bounds(self._keys[self._order])

    def ask_on(self, reach: int) -> Columns:
        """Build the requests for the next hop, with one entry per distinct key."""
        distinct_keys = self._keys[self._order[self._runs[:-1]]]
        return _questions(
            distinct_keys, self._sums(), self._questions["bucket"][0].as_py(), reach
        )

    def answer(self, next_hop_responses: pa.Table | None = None) -> pa.Table:
        """Build a response to each request, from ``next_hop_responses`` or else the local sums."""
        totals = (
            self._sums()
            if next_hop_responses is None
            else _decode_counts(next_hop_responses)
        )
        counts = np.empty(len(self._keys), np.uint32)
        counts[self._order] = np.repeat(totals, np.diff(self._runs))
        routing_columns = self._questions.select(["block", "bucket"])
        return routing_columns.append_column(
            "counts", arrays.to_binary(counts, self._bounds)
        )

    def _sums(self) -> np.ndarray:
        counts, _ = arrays.from_binary(self._questions["counts"], np.uint32)
        return arrays.segment_sums(counts[self._order], self._runs).clip(max=0xFFFFFFFF)


def _questions(
    keys: np.ndarray, counts: np.ndarray, sender: int, reach: int
) -> Columns:
    """Pack keys, sorted ascending, into one request row per range of ``reach`` buckets.

    Each range has as many receivers as buckets, and senders are assigned to them round-robin.
    """
    range_ids = (keys >> 32) // reach
    bounds = arrays.run_bounds(range_ids)
    return {
        "bucket": range_ids[bounds[:-1]] * reach + sender % reach,
        "block": np.full(len(bounds) - 1, sender),
        "keys": arrays.to_binary(keys.astype(_get_key_dtype(reach)), bounds),
        "counts": arrays.to_binary(counts.astype(np.uint32), bounds),
    }


def _answers(questions: DataFrame, reach: int, *onward: int) -> DataFrame:
    """Compute one hop's responses, first forwarding its requests through the ``onward`` hops."""
    grouped = questions.groupBy("bucket")
    if not onward:
        return grouped.applyInArrow(
            lambda rows: _KeyAggregator(rows, reach).answer(), _COUNT_RESPONSE_SCHEMA
        )
    schema = arrow_schema(_COUNT_REQUEST_SCHEMA)
    forwarded = (
        questions.toDF(*questions.columns)
        .groupBy("bucket")
        .applyInArrow(
            lambda rows: pa.table(
                _KeyAggregator(rows, reach).ask_on(onward[0]), schema
            ),
            _COUNT_REQUEST_SCHEMA,
        )
    )
    cogrouped = grouped.cogroup(_answers(forwarded, *onward).groupBy("block"))
    return cogrouped.applyInArrow(
        lambda rows, responses: _KeyAggregator(rows, reach).answer(responses),
        _COUNT_RESPONSE_SCHEMA,
    )


def _decode_counts(responses: pa.Table) -> np.ndarray:
    """Unpack the counts from one sender's responses, in key order."""
    return arrays.from_binary(responses.sort_by("bucket")["counts"], np.uint32)[0]


def _get_key_dtype(reach: int) -> type:
    """Return the key dtype. The last hop omits the bucket bits, since the receiver implies them."""
    return np.uint32 if reach == 1 else np.int64
