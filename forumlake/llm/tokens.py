"""Tokenise texts, using a per-worker cache to avoid re-encoding repeated words."""

from __future__ import annotations

import json
import os
from collections.abc import Callable
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from forumlake.llm import arrays
from forumlake.llm.words import split_words

DEFAULT_TOKENIZER = "word_bpe_49k.json"
END_ID = 2

# Number of bytes of text to encode per chunk.
CHUNK_BYTES = 8 << 20

_MEMO_BYTES = 48 << 20
_STRINGS_PER_CALL = 16_384

# The preprocessing used by tokenizers with end-of-word markers. It drops whitespace and never puts
# a letter and punctuation in the same pre-token, so splitting a text at either boundary does not
# change its token ids.
_WORD_LEVEL_PIPELINE = {
    "normalizer": {
        "type": "Sequence",
        "normalizers": [
            {"type": "NFC"},
            {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
            {"type": "Lowercase"},
        ],
    },
    "pre_tokenizer": {
        "type": "Sequence",
        "pretokenizers": [
            {
                "type": "Split",
                "pattern": {
                    "Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
                },
                "behavior": "Removed",
                "invert": True,
            },
            {
                "type": "ByteLevel",
                "add_prefix_space": False,
                "trim_offsets": True,
                "use_regex": False,
            },
        ],
    },
}


def broadcast_tokenizer(spark: SparkSession, path: str | None = None) -> Broadcast[str]:
    """Read a ``tokenizers`` JSON file on the driver and broadcast it to the executors.

    Defaults to ``DEFAULT_TOKENIZER`` in the directory given by the ``TOKENIZER_DIR`` environment
    variable.
    """
    tokenizer_path = (
        Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    )
    return spark.sparkContext.broadcast(tokenizer_path.read_text(encoding="utf-8"))


class TextEncoder:
    """Encodes arrays of UTF-8 texts using a function that maps strings to lists of token ids.

    If the tokenizer encodes each word independently, results are kept in a size-bounded word cache
    and only cache misses are passed to the function. Otherwise it receives whole texts. Invalid
    UTF-8 is replaced with U+FFFD.
    """

    def __init__(
        self, config: dict, encode_fn: Callable[[list[str]], list[list[int]]]
    ) -> None:
        self._encode = encode_fn
        self._wordwise = _is_word_level(config)
        self._forget()

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets that delimit each text."""
        if not self._wordwise:
            return arrays.from_lists(self._ids_of(texts))
        words = split_words(_detach_punctuation(texts))
        token_ids, word_bounds = arrays.from_lists(
            self._recall(words.distinct).take(words.codes)
        )
        return token_ids, word_bounds[words.bounds]

    def _recall(self, words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        input_indices = pc.index_in(self._words, value_set=words)
        cache_indices = np.full(len(words), -1)
        cache_indices[input_indices.drop_null().to_numpy()] = pc.indices_nonzero(
            input_indices.is_valid()
        ).to_numpy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        cache_indices[cache_misses] = len(self._words) + np.arange(len(cache_misses))
        new_words = words.take(cache_misses)
        self._ids = pa.concat_arrays([self._ids, self._ids_of(new_words)])
        self._words = pa.concat_arrays([self._words, new_words])
        return self._ids.take(cache_indices)

    def _ids_of(self, strings: pa.Array) -> pa.Array:
        chunks = []
        for start in range(0, len(strings), _STRINGS_PER_CALL):
            batch = strings[start : start + _STRINGS_PER_CALL].to_numpy(
                zero_copy_only=False
            )
            token_ids = self._encode(
                [string.decode(errors="replace") for string in batch]
            )
            chunks.append(pa.array(token_ids, self._ids.type))
        return pa.chunked_array(chunks, self._ids.type).combine_chunks()

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.binary()), pa.array(
            [], pa.list_(pa.int32())
        )


@lru_cache(maxsize=1)
def library_encoder(definition: str) -> TextEncoder:
    """Build an encoder backed by ``tokenizers``, without special tokens, truncation or padding."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_batch(strings: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in tokenizer.encode_batch_fast(
                strings, add_special_tokens=False
            )
        ]

    return TextEncoder(json.loads(definition), encode_batch)


def encode_documents(
    texts: pa.Array, definition: str, end_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenise texts and append ``end_id`` to each. Return the token ids and document offsets."""
    token_ids, bounds = library_encoder(definition)(texts)
    return np.insert(token_ids, bounds[1:], end_id).astype("<u4"), bounds + np.arange(
        len(bounds)
    )


def _is_word_level(config: dict) -> bool:
    return all(
        config.get(step) == expected for step, expected in _WORD_LEVEL_PIPELINE.items()
    ) and not any(
        token["single_word"]
        or any(char.isspace() or char in ".," for char in token["content"])
        for token in config["added_tokens"]
    )


def _detach_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space between a lowercase letter and a period or comma, to reduce cache entries."""
    data, bounds = arrays.from_binary(texts)
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    split_indices = punct_indices[
        (data[punct_indices - 1] >= ord("a")) & (data[punct_indices - 1] <= ord("z"))
    ]
    return arrays.to_binary(
        np.insert(data, split_indices, ord(" ")),
        bounds + np.searchsorted(split_indices, bounds),
    )
