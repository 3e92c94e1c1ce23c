"""An exact id set stored as a small table of bitmaps, for filtering rows before any shuffle.

Ids are assigned sequentially, so large id sets are dense. Each row of the table covers 512
consecutive ids with one bit each, and empty ranges have no row. This is up to 256 times smaller
than broadcasting the ids. Unlike a Bloom filter it has no false positives, so matching rows need
no shuffle to be verified.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WORD_INDEXES = range(8)
BLOCK_BYTES = 8 * len(_WORD_INDEXES)


def block_index(id_col: str) -> Column:
    """Return the index of the bitmap block that contains an id."""
    return F.shiftright(F.col(id_col).cast("bigint"), 9)


def to_bitmaps(keys: DataFrame) -> DataFrame:
    """Pack the last column, which holds integers, into bitmaps grouped by the other columns."""
    *group_cols, id_col = keys.columns
    word_index, bit_index = _place(id_col)
    mask = F.call_function("shiftleft", F.lit(1).cast("bigint"), bit_index)
    words = (
        F.bit_or(F.when(word_index == i, mask).otherwise(0)) for i in _WORD_INDEXES
    )
    return keys.groupBy(*group_cols, block_index(id_col).alias("_block")).agg(
        F.array(*words).alias("_words")
    )


def filter_by_bitmaps(
    df: DataFrame, bitmaps: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``on`` values are in ``bitmaps``, which must be small enough to broadcast."""
    *group_cols, id_col = on
    join_keys = {
        f"_bitmap_{i}": key
        for i, key in enumerate([*map(F.col, group_cols), block_index(id_col)])
    }
    word_index, bit_index = _place(id_col)
    conditions = [F.col(name) == value for name, value in join_keys.items()]
    is_set = F.bit_get(F.get("_words", word_index), bit_index) == 1
    return df.join(
        F.broadcast(bitmaps.toDF(*join_keys, "_words")),
        [*conditions, is_set],
        "left_semi",
    )


def _place(id_col: str) -> tuple[Column, Column]:
    """Return an id's word index within its block, and its bit index within that word."""
    offset = F.col(id_col).bitwiseAND(8 * BLOCK_BYTES - 1).cast("int")
    return F.shiftright(offset, 6), offset.bitwiseAND(63)
