"""A Bloom filter stored as a small table, for filtering rows before any shuffle.

It is a split-block filter (Putze et al., 2007): a key hashes to one block of eight 64-bit words and
sets one bit in each. The filter is therefore built by an ordinary distributed aggregation, and a
probe is one lookup in a broadcast join, whose table is shared by the tasks of an executor.

Spark's built-in runtime filter is not a substitute: it is merged in a single task, is limited to
a few million keys, and is only planned when the keys come directly from a filtered scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Gives a false positive rate of about 1 in 250.
BITS_PER_KEY = 12
# Size limit, reached at 90 million keys. Beyond that, each key gets fewer bits.
MAX_FILTER_BYTES = 128 << 20
# Below this, the false positive rate would exceed one third.
_MIN_BITS_PER_KEY = 4

_WORD_INDEXES = range(8)
_BLOCK_BITS = 64 * len(_WORD_INDEXES)


def apply_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: Sequence[str], count: int
) -> DataFrame:
    """Keep rows whose ``on`` columns match one of the ``count`` keys, plus a few false positives.

    ``rows`` are not shuffled. If there are too many keys for a useful filter, all rows are kept.
    """
    num_bits = min(count * BITS_PER_KEY, 8 * MAX_FILTER_BYTES)
    if num_bits < count * _MIN_BITS_PER_KEY:
        return rows
    # Cast to the key types, because equal values of different types hash differently.
    key_cols = [F.col(name).try_cast(keys.schema[name].dataType) for name in on]
    hash_cols = {
        "_block": F.pmod(
            F.xxhash64(*key_cols), F.lit(max(1, ceil(num_bits / _BLOCK_BITS)))
        ),
        "_bits": F.xxhash64(*key_cols, F.lit(1)),
    }
    masks = {
        f"_word{i}": f"shiftleft(1L, int(shiftright(_bits, {6 * i}) & 63))"
        for i in _WORD_INDEXES
    }
    blocks = (
        keys.withColumns(hash_cols)
        .groupBy(F.col("_block").alias("_filter_block"))
        .agg(*(F.expr(f"bit_or({mask}) AS {word}") for word, mask in masks.items()))
    )
    conditions = [
        "_block = _filter_block",
        *(f"({word} & {mask}) != 0" for word, mask in masks.items()),
    ]
    hashed_rows = rows.withColumns(hash_cols)
    return hashed_rows.join(
        F.broadcast(blocks), F.expr(" AND ".join(conditions)), "left_semi"
    ).drop(*hash_cols)
