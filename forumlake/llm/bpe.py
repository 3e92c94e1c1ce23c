"""Byte-pair encoding and decoding with a given vocabulary.

Pre-tokens from many texts are merged in one batch. An index stores every position of each adjacent
pair, so a merge rule is looked up once and applied to all its occurrences, and a pre-token of any
length takes near-linear time. The tokenizer file also specifies normalisation and pre-tokenization;
both steps are delegated to the ``tokenizers`` library, since they depend on its Unicode tables.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from forumlake.llm import arrays
from forumlake.llm.tasks import Columns, text_bytes, with_computed_columns
from forumlake.llm.tokens import TextEncoder, broadcast_tokenizer

_CHUNK_BYTES = 4 << 20

# Sentinel that separates pre-tokens and replaces a symbol that was merged into its predecessor.
_GAP_SYMBOL = -1


def encode(
    docs: DataFrame, tokenizer: str | None = None, decoded: bool = False
) -> DataFrame:
    """Add the token ``ids`` of each ``text``, matching ``tokenizers`` without special tokens.

    If ``decoded`` is set, the :func:`decode` column is added in the same pass. There is no shuffle.

    A null or empty text has no ids. No truncation or padding is applied. Rows are encoded
    independently, so duplicates are preserved and empty input gives empty output. Other columns
    pass through, including nulls, unless an added column has the same name.
    """
    definition = _broadcast_tokenizer(docs, tokenizer)

    def encode_batch(texts: pa.Array) -> Columns:
        codec = _get_codec(definition.value)
        ids, bounds = codec.encode(texts)
        extra_columns = {"decoded": codec.decode(ids, bounds)} if decoded else {}
        return {"ids": arrays.to_lists(ids, bounds), **extra_columns}

    schema_ddl = "ids array<int>, decoded string" if decoded else "ids array<int>"
    return with_computed_columns(
        docs, text_bytes(), encode_batch, schema_ddl, _CHUNK_BYTES
    )


def decode(df: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Add the ``decoded`` text for each list of ``ids``, including special tokens.

    A null list decodes to an empty string. Null and out-of-vocabulary ids are skipped. Rows and
    other columns are handled as in :func:`encode`.
    """
    definition = _broadcast_tokenizer(df, tokenizer)

    def decode_batch(id_lists: pa.Array) -> Columns:
        return {
            "decoded": _get_codec(definition.value).decode(*arrays.from_lists(id_lists))
        }

    ids = F.coalesce(F.array_compact(F.col("ids").cast("array<long>")), F.array())
    return with_computed_columns(df, ids, decode_batch, "decoded string")


class _PairIndex:
    """A doubly linked list of symbols, with the start positions of pairs indexed by merge rank."""

    def __init__(self, symbols: list[int], ranks: dict[tuple[int, int], int]) -> None:
        self._symbols, self._ranks = symbols, ranks
        self._before = array("i", range(-1, len(symbols) - 1))
        self._after = array("i", range(1, len(symbols) + 1))
        self._positions: dict[int, array] = {}
        self._active: list[int] = []
        for pos, rank in enumerate(map(ranks.get, pairwise(symbols))):
            if rank is not None:
                self._list(rank, pos)

    def merge_all(self, rules: list[tuple[int, int, int]]) -> None:
        """Apply all pending merges in place, in ascending rank order and then left to right."""
        symbols = self._symbols
        predecessors = self._before
        successors = self._after
        rank_heap = self._active
        get_rank = self._ranks.get
        while rank_heap:
            rank = heappop(rank_heap)
            left, right, merged = rules[rank]
            for pos in sorted(self._positions.pop(rank)):
                right_pos = successors[pos]
                if symbols[pos] != left or symbols[right_pos] != right:
                    continue
                if rank_heap and rank_heap[0] <= rank:
                    # A merge created a lower-ranked pair, which takes priority; requeue this one.
                    self._list(rank, pos)
                    continue
                symbols[pos], symbols[right_pos] = merged, _GAP_SYMBOL
                next_pos = successors[pos] = successors[right_pos]
                predecessors[next_pos] = pos
                if (
                    new_rank := get_rank((symbols[predecessors[pos]], merged))
                ) is not None:
                    self._list(new_rank, predecessors[pos])
                if (new_rank := get_rank((merged, symbols[next_pos]))) is not None:
                    self._list(new_rank, pos)

    def _list(self, rank: int, pos: int) -> None:
        if rank not in self._positions:
            self._positions[rank] = array("i")
            heappush(self._active, rank)
        self._positions[rank].append(pos)


class _Codec:
    def __init__(self, definition: str) -> None:
        config = json.loads(definition)
        model = config["model"]
        tokenizer = Tokenizer.from_str(definition)
        self._normalizer = tokenizer.normalizer
        self._splitter = tokenizer.pre_tokenizer
        self._word_end = model.get("end_of_word_suffix") or ""
        vocab = self._vocabulary = model["vocab"]
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._rules = [
            (vocab[left], vocab[right], vocab[left + right]) for left, right in pairs
        ]
        self._ranks = {rule[:2]: rank for rank, rule in enumerate(self._rules)}
        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._find_added = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        self._byte_level = config["decoder"] is not None
        self._spellings = self._spell_tokens()
        self.encode = TextEncoder(config, self._encode_strings)

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        tokens = self._spellings.take(
            pa.array(ids, mask=(ids < 0) | (ids >= len(self._spellings)))
        )
        if tokens.null_count:
            bounds = arrays.lengths_to_bounds(
                tokens.is_valid().to_numpy(zero_copy_only=False)
            )[bounds]
        token_lists = arrays.to_lists(tokens.drop_null(), bounds)
        if not self._byte_level:
            return pc.binary_join(token_lists, b" ").view(pa.string())
        texts = pc.binary_join(token_lists, b"").to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def _encode_strings(self, strings: list[str]) -> list[list[int]]:
        symbols, bounds = [_GAP_SYMBOL], [0]
        for string in strings:
            for pre_token in self._pieces(string):
                symbols += pre_token
                symbols.append(_GAP_SYMBOL)
            bounds.append(len(symbols))
        _PairIndex(symbols, self._ranks).merge_all(self._rules)
        return [
            [symbol for symbol in symbols[start:end] if symbol != _GAP_SYMBOL]
            for start, end in pairwise(bounds)
        ]

    def _pieces(self, string: str) -> Iterator[list[int]]:
        """Split a string into independently merged pre-tokens, each a list of unmerged symbols."""
        for part in filter(None, self._find_added.split(string)):
            if part in self._added:
                yield [self._added[part]]
                continue
            normalized = (
                self._normalizer.normalize_str(part)
                if self._normalizer is not None
                else part
            )
            for pre_token, _ in self._splitter.pre_tokenize_str(normalized):
                symbols = map(
                    self._vocabulary.get,
                    (*pre_token[:-1], pre_token[-1] + self._word_end),
                )
                yield [symbol for symbol in symbols if symbol is not None]

    def _spell_tokens(self) -> pa.Array:
        """Build the lookup table from token id to decoded bytes."""
        # Byte-level vocabularies map visible bytes to themselves and the rest to U+0100 onwards.
        remapped_bytes = [
            byte
            for byte in range(256)
            if chr(byte) == " " or not chr(byte).isprintable()
        ]
        codepoint_to_byte = {
            0x100 + offset: byte for offset, byte in enumerate(remapped_bytes)
        }
        id_to_token = {
            token_id: (
                token.translate(codepoint_to_byte).encode("latin-1")
                if self._byte_level
                else token
            )
            for token, token_id in self._vocabulary.items()
            if token not in self._added
        } | {token_id: token for token, token_id in self._added.items()}
        return pa.array(map(id_to_token.get, range(max(id_to_token) + 1)), pa.binary())


@lru_cache(maxsize=1)
def _get_codec(definition: str) -> _Codec:
    return _Codec(definition)


def _broadcast_tokenizer(df: DataFrame, tokenizer: str | None) -> Broadcast[str]:
    """Broadcast the tokenizer, raising ``ValueError`` for settings this codec would ignore."""
    definition = broadcast_tokenizer(df.sparkSession, tokenizer)
    config = json.loads(definition.value)
    model = config["model"]
    added_tokens = config["added_tokens"]
    options = "dropout unk_token continuing_subword_prefix byte_fallback ignore_merges".split()
    flags = ["single_word", "lstrip", "rstrip"] + ["normalized"] * bool(
        config["normalizer"]
    )
    checks = {
        "a model other than BPE": model["type"] != "BPE",
        "no pre_tokenizer": not config["pre_tokenizer"],
        "its decoder": config["decoder"] and config["decoder"]["type"] != "ByteLevel",
        **{option: model.get(option) for option in options},
        **{flag: any(token[flag] for token in added_tokens) for flag in flags},
    }
    if unsupported := [name for name, is_set in checks.items() if is_set]:
        raise ValueError(f"the tokenizer is not supported: {', '.join(unsupported)}")
    return definition
