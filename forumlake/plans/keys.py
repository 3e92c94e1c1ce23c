"""Filter a large table by a set of keys without shuffling the non-matching rows.

Spark estimates the size of a key DataFrame from its source files. Given a large log with few
distinct keys, it would start shuffling the whole table before discovering how few there are. The
keys are therefore measured first, and their count determines how the table scan is filtered:

- A few integers are pushed down as an ``IN`` filter, so Parquet can skip non-matching data.
- Key sets that fit the broadcast threshold are broadcast.
- Larger sets of ids are broadcast as bitmaps, if they are dense enough.
- All others use a Bloom filter. Only the rows that pass it are shuffled and joined to the keys.

All four strategies return the same rows. Integer keys that are not inlined still push down their
min/max range, which skips most of a table appended in id order when only recent rows are requested.
If a table has far more files than keys, files without a match are pruned; see :mod:`.skipping`.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import cached_property
from heapq import nlargest
from itertools import pairwise
from operator import index

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, StringType

from forumlake.plans.bitmap import (
    BLOCK_BYTES,
    filter_by_bitmaps,
    block_index,
    to_bitmaps,
)
from forumlake.plans.bloom import apply_bloom_filter
from forumlake.plans.joins import broadcast_limit, estimated_bytes, skew_join
from forumlake.plans.skipping import prune_to_matching_files
from forumlake.plans.staging import stage_and_measure

MAX_LISTED_KEYS = 10_000
# Maximum total bitmap size, enough for any subset of 500 million consecutive ids.
MAX_BITMAP_BYTES = 128 << 20

# Above this size per key, broadcasting bitmaps costs more than the shuffle it avoids.
_BITMAP_BYTES_PER_KEY = 16
# Estimated size of a broadcast row, excluding its string columns.
_ROW_BYTES = 64
# Parquet only checks the min and max of an IN list, so up to this many range filters are added.
_MAX_RANGES = 32


class ListedKeys:
    """Up to ``MAX_LISTED_KEYS`` integer keys, inlined in the query plan as literals."""

    def __init__(self, values: Iterable[int]) -> None:
        self._values = sorted(map(index, values))
        self.count = len(self._values)

    def select(self, rows: DataFrame, column: str) -> DataFrame:
        """Return the rows whose ``column`` matches a key."""
        if not self._values:
            return rows.where(F.lit(False))
        filtered = rows.where(
            f"{column} IN ({', '.join(f'{key}L' for key in self._values)})"
        )
        ranges = self._ranges()
        span = self._values[-1] - self._values[0]
        if 2 * sum(high - low for low, high in ranges) < span:
            predicates = (
                f"{column} >= {low}L AND {column} <= {high}L" for low, high in ranges
            )
            filtered = filtered.where(" OR ".join(predicates))
        return prune_to_matching_files(filtered, filtered, self.count)

    def thin(self, rows: DataFrame, column: str) -> DataFrame:
        """Prefilter the rows without a shuffle. For inlined keys, the result is exact."""
        return self.select(rows, column)

    def _ranges(self) -> list[tuple[int, int]]:
        """Return ranges that cover all keys and exclude the widest gaps between them."""
        gaps = nlargest(
            _MAX_RANGES - 1, pairwise(self._values), key=lambda gap: gap[1] - gap[0]
        )
        bounds = sorted(
            [
                self._values[0],
                *(bound for gap in gaps for bound in gap),
                self._values[-1],
            ]
        )
        return list(zip(bounds[::2], bounds[1::2]))


class StagedKeys:
    """A staged key set of any size: the distinct rows of ``keys`` that contain no nulls.

    The keys are broadcast if they fit in ``broadcast_bytes``. Larger sets whose last column is an
    integer may still be broadcast as bitmaps, unless the session disables broadcasts. ``totals``
    holds the results of any additional aggregates over the keys, computed in the same pass.
    """

    def __init__(self, keys: DataFrame, broadcast_bytes: int, **totals: Column) -> None:
        first_field = keys.schema[0]
        if isinstance(first_field.dataType, IntegralType):
            totals |= {
                "lowest": F.min(first_field.name),
                "highest": F.max(first_field.name),
            }
        *group_columns, last_column = keys.columns
        if isinstance(keys.schema[last_column].dataType, IntegralType):
            totals["bitmaps"] = F.approx_count_distinct(
                F.xxhash64(*group_columns, block_index(last_column))
            )
        self._keys, self.totals = stage_and_measure(
            keys.dropna().distinct(),
            count=F.count("*"),
            size=_total_bytes(keys),
            **totals,
        )
        self.count: int = self.totals["count"]
        self._broadcast_bytes = broadcast_bytes
        self._is_small = self.totals["size"] <= broadcast_bytes

    def listed_if_few(self) -> Keys:
        """Convert single-column integer keys to :class:`ListedKeys` if there are few enough."""
        if self.count > MAX_LISTED_KEYS:
            return self
        return ListedKeys(key for (key,) in self._keys.collect())

    def select(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Return the rows whose ``columns``, one per key column, match a key."""
        return self._confirmed(self.thin(rows, *columns), columns)

    def thin(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Filter like :meth:`select` but without a shuffle, so false positives may remain."""
        keys = self._keys.toDF(*columns)
        if "lowest" in self.totals:
            min_key = self.totals["lowest"]
            max_key = self.totals["highest"]
            rows = rows.where(F.col(columns[0]).between(min_key, max_key))
        if self._is_small:
            candidates = skew_join(rows, F.broadcast(keys), columns, "left_semi")
        elif self._bitmaps is not None:
            candidates = filter_by_bitmaps(rows, self._bitmaps, columns)
        else:
            candidates = apply_bloom_filter(rows, keys, columns, self.count)
        return prune_to_matching_files(
            candidates, self._confirmed(candidates, columns), self.count
        )

    def join(self, rows: DataFrame, on: Sequence[str]) -> DataFrame:
        """Inner-join ``rows`` to the keys using the columns in ``on``."""
        if self._is_small:
            return skew_join(rows, F.broadcast(self._keys), on)
        return skew_join(
            apply_bloom_filter(rows, self._keys, on, self.count), self._keys, on
        )

    def _confirmed(self, candidates: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Remove Bloom filter false positives."""
        if self._is_small or self._bitmaps is not None:
            return candidates
        return skew_join(candidates, self._keys.toDF(*columns), columns, "left_semi")

    @cached_property
    def _bitmaps(self) -> DataFrame | None:
        """Encode the keys as bitmaps if both the estimated and actual size are within the limit."""
        if (
            broadcast_limit(self._keys.sparkSession) <= 0
            or "bitmaps" not in self.totals
        ):
            return None
        break_even_bytes = max(
            self._broadcast_bytes, self.count * _BITMAP_BYTES_PER_KEY
        )
        limit = min(break_even_bytes, MAX_BITMAP_BYTES)
        if self.totals["bitmaps"] * (_ROW_BYTES + BLOCK_BYTES) > limit:
            return None
        bitmaps = to_bitmaps(self._keys)
        size = _total_bytes(bitmaps) + F.count("*") * BLOCK_BYTES
        bitmaps, totals = stage_and_measure(bitmaps, size=size)
        return bitmaps if totals["size"] <= limit else None


Keys = ListedKeys | StagedKeys


def integer_keys(spark: SparkSession, values: Iterable[int | None] | DataFrame) -> Keys:
    """Build a key set from integers or a one-column DataFrame, ignoring nulls and duplicates."""
    if isinstance(values, DataFrame):
        keys = values.toDF("key").select(F.col("key").cast("bigint"))
        # Fetch one extra key to detect overflow. This is cheaper than staging a small key set.
        first_keys = keys.dropna().distinct().take(MAX_LISTED_KEYS + 1)
        if len(first_keys) <= MAX_LISTED_KEYS:
            return ListedKeys(key for (key,) in first_keys)
    else:
        distinct_keys = {index(value) for value in values if value is not None}
        if len(distinct_keys) <= MAX_LISTED_KEYS:
            return ListedKeys(distinct_keys)
        keys = spark.createDataFrame(
            pa.table({"key": pa.array(distinct_keys, pa.int64())})
        )
    return StagedKeys(keys, broadcast_limit(spark))


def prefilter_referenced_rows(
    rows: DataFrame, column: str, foreign_keys: DataFrame, max_unfiltered_bytes: int = 0
) -> DataFrame:
    """Prefilter a table for a join of its unique ``column`` to ``foreign_keys``, one column of ids.

    Almost all unreferenced rows are dropped. A small result is marked for broadcast, so the other
    side of the join is not shuffled either. Filtering is skipped if the whole table is small enough
    to broadcast, or is at most ``max_unfiltered_bytes``, in which case the join may shuffle it.
    """
    limit = broadcast_limit(rows.sparkSession)
    if estimated_bytes(rows) <= limit:
        return F.broadcast(rows)
    if estimated_bytes(rows) <= max_unfiltered_bytes:
        return rows
    keys = StagedKeys(foreign_keys, limit).listed_if_few()
    # An exact filter would share its shuffle with the join, preventing AQE from splitting hot keys.
    filtered = keys.thin(rows, column)
    if keys.count * _ROW_BYTES > max(limit, 0):
        return filtered
    filtered, totals = stage_and_measure(filtered, size=_total_bytes(filtered))
    return F.broadcast(filtered) if totals["size"] <= limit else filtered


def _total_bytes(rows: DataFrame) -> Column:
    string_columns = [
        field.name for field in rows.schema if isinstance(field.dataType, StringType)
    ]
    row_bytes = sum(
        (F.zeroifnull(F.octet_length(name)) for name in string_columns),
        F.lit(_ROW_BYTES),
    )
    return F.zeroifnull(F.sum(row_bytes))
