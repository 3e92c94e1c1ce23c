"""Fill-in-the-middle (FIM) transform for training causal models to infill (Bavarian et al., 2022).

Each text is split at two random positions and the middle span is moved to the end. Sentinel tokens
mark the parts, ordered as prefix, suffix, middle (``psm``) or suffix, prefix, middle (``spm``).

Batches are vectorized with Arrow compute kernels: texts are split into lists of units, which are
flattened, indexed, filtered by the part they belong to, and concatenated again.
"""

from __future__ import annotations

from functools import partial
from itertools import permutations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.tasks import Columns, text_bytes, with_computed_columns


class Sentinels(NamedTuple):
    prefix: str = "<P>"
    suffix: str = "<S>"
    middle: str = "<M>"

    def check(self) -> None:
        """Raise ``ValueError`` if the sentinels can overlap, which would make parsing ambiguous."""
        is_nested = any(token in other for token, other in permutations(self, 2))
        suffixes = tuple(token[i:] for token in self for i in range(1, len(token)))
        if is_nested or any(token.startswith(suffixes) for token in self):
            raise ValueError(
                "no sentinel may hold another, or end with what one begins with"
            )


_FIM_FORMATS = {
    "psm": ("prefix", "suffix", "middle"),
    "spm": ("suffix", "prefix", "middle"),
}
_RANDOM_COLUMNS = ("one_cut", "other_cut", "is_moved", "is_swapped")
_RESULT_SCHEMA = (
    "output binary, form string, n_units long, prefix_units long, middle_units long"
)

_IS_SPACE = np.isin(np.arange(256), list(b" \t\n\v\f\r"))
# Whether a UTF-8 byte starts a unit, given the previous byte. Words include trailing whitespace.
_UNIT_BOUNDARY_RULES = {
    "character": lambda prev_byte, byte: byte & 0xC0 != 0x80,
    "word": lambda prev_byte, byte: _IS_SPACE[prev_byte] & ~_IS_SPACE[byte],
    "line": lambda prev_byte, byte: prev_byte == ord("\n"),
}


def apply_fim(
    docs_df: DataFrame,
    unit: str = "character",
    fim_percent: int = 90,
    spm_percent: int = 20,
    seed: int = 1,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Add the FIM ``output`` and its ``form``: ``psm``, ``spm``, or ``plain`` if unchanged.

    Texts are split on unit boundaries: ``character`` (code point), ``word`` or ``line``.
    ``n_units`` is the unit count, and ``prefix_units`` and ``middle_units`` give the part lengths,
    or null for plain rows. FIM is applied to ``fim_percent`` of texts, and ``spm_percent`` of those
    use ``spm``. All randomness derives from the SHA-256 of ``<seed>:<doc_id>``, so reruns are
    deterministic and a new seed gives a new epoch. No shuffle is required. :func:`restore_text`
    reverses the transform.

    Null text is treated as empty. Texts that are empty or contain a sentinel stay plain. Split
    points can fall anywhere, even in long texts, and equal ones give an empty middle. A null
    ``doc_id`` is hashed as an empty string. Duplicate rows produce identical results, and empty
    input returns an empty DataFrame. Other columns pass through unchanged, including nulls, unless
    an output column has the same name.
    """
    if unit not in _UNIT_BOUNDARY_RULES:
        raise ValueError(f"unit must be one of {', '.join(_UNIT_BOUNDARY_RULES)}")
    sentinels.check()
    doc_id = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), doc_id), 256)
    random_cols = (
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long").alias(name)
        for i, name in enumerate(_RANDOM_COLUMNS)
    )
    input_col = F.struct(text_bytes().alias("text"), *random_cols)
    percents = {"is_moved": fim_percent, "is_swapped": spm_percent}
    transform_batch = partial(
        _apply_fim_batch, unit=unit, percents=percents, sentinels=sentinels
    )
    fim_df = with_computed_columns(
        docs_df, input_col, transform_batch, _RESULT_SCHEMA, portion=1 << 18
    )
    return fim_df.withColumn("output", F.col("output").cast("string"))


def restore_text(
    output_col: str, form_col: str, sentinels: Sentinels = Sentinels()
) -> Column:
    """Reconstruct the original text using only the ``output_col`` and ``form_col`` columns."""
    sentinel_by_part = sentinels._asdict()
    text = F.when(F.col(form_col) == "plain", F.col(output_col))
    for fim_format, order in _FIM_FORMATS.items():
        parts = {
            part: F.substring_index(output_col, sentinel_by_part[part], -1)
            for part in order
        }
        for part, next_part in zip(order, order[1:]):
            parts[part] = F.substring_index(parts[part], sentinel_by_part[next_part], 1)
        original = F.concat(parts["prefix"], parts["middle"], parts["suffix"])
        text = text.when(F.col(form_col) == fim_format, original)
    return text


def _apply_fim_batch(
    rows: pa.StructArray, unit: str, percents: dict[str, int], sentinels: Sentinels
) -> Columns:
    texts = rows.field("text").cast(pa.binary())
    random_values = {name: rows.field(name).to_numpy() for name in _RANDOM_COLUMNS}
    units = _split_into_units(texts, unit)
    n_units = pc.list_value_length(units).to_numpy().astype(np.int64)
    start, end = np.sort(
        [
            random_values["one_cut"] % (n_units + 1),
            random_values["other_cut"] % (n_units + 1),
        ],
        0,
    )
    parts = _join_parts(
        units, {"prefix": start, "middle": end - start, "suffix": n_units - end}
    )

    is_plain = (n_units == 0) | (
        random_values["is_moved"] % 100 >= percents["is_moved"]
    )
    for sentinel in sentinels:
        is_plain |= pc.match_substring(texts, sentinel).to_numpy(zero_copy_only=False)
    is_spm = random_values["is_swapped"] % 100 < percents["is_swapped"]
    format_indices = pa.array(np.where(is_plain, 0, 1 + is_spm))

    outputs = {"plain": texts}
    for fim_format, order in _FIM_FORMATS.items():
        segments = [
            segment
            for part in order
            for segment in (getattr(sentinels, part).encode(), parts[part])
        ]
        outputs[fim_format] = pc.binary_join_element_wise(*segments, b"")
    return {
        "output": pc.choose(format_indices, *outputs.values()),
        "form": pc.take(list(outputs), format_indices),
        "n_units": n_units,
        "prefix_units": pa.array(start, mask=is_plain),
        "middle_units": pa.array(end - start, mask=is_plain),
    }


def _split_into_units(texts: pa.Array, unit: str) -> pa.ListArray:
    """Losslessly split each text into a list of units that share the input's data buffer."""
    data, text_offsets = arrays.from_binary(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _UNIT_BOUNDARY_RULES[unit](data[:-1], data[1:])
    is_boundary[text_offsets] = True
    unit_offsets = np.flatnonzero(is_boundary)
    return arrays.to_lists(
        arrays.to_binary(data, unit_offsets),
        np.searchsorted(unit_offsets, text_offsets),
    )


def _join_parts(
    units: pa.ListArray, lengths: dict[str, np.ndarray]
) -> dict[str, pa.Array]:
    """Slice each list into consecutive parts of the given lengths and concatenate each part."""
    flat_units = pc.list_flatten(units)
    row_indices = pc.list_parent_indices(units)
    positions = pc.subtract(
        np.arange(len(flat_units), dtype=np.int32), pc.take(units.offsets, row_indices)
    )
    parts = {}
    ends = np.zeros(len(units), np.int32)
    is_assigned = False
    for part, length in lengths.items():
        ends = ends + length.astype(np.int32)
        is_before_end = pc.less(positions, pc.take(ends, row_indices))
        part_units = pc.filter(flat_units, pc.and_not(is_before_end, is_assigned))
        parts[part] = pc.binary_join(
            arrays.to_lists(part_units, arrays.lengths_to_bounds(length)), b""
        )
        is_assigned = is_before_end
    return parts
