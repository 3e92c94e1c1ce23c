"""Vectorised splitting of texts into words."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


class Words(NamedTuple):
    """Dictionary-encoded words: ``codes`` index into ``distinct``, ``bounds`` delimit each text."""

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray


def split_words(texts: pa.Array) -> Words:
    """Split UTF-8 texts on ASCII whitespace (space and U+0009 to U+000D)."""
    word_lists = pc.ascii_split_whitespace(texts.cast(pa.binary()).view(pa.string()))
    encoded = word_lists.flatten().view(pa.binary()).dictionary_encode()
    codes = encoded.indices.to_numpy()
    bounds = word_lists.offsets.to_numpy()
    # Drop the empty strings produced by leading or trailing whitespace.
    empty_indices = np.flatnonzero(codes == encoded.dictionary.index(b"").as_py())
    return Words(
        encoded.dictionary,
        np.delete(codes, empty_indices),
        bounds - np.searchsorted(empty_indices, bounds),
    )
