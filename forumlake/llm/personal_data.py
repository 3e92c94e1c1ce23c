"""PII detection and masking by anchor expansion.

A single Aho-Corasick pass over a text finds every *anchor*: an at-sign, a URL scheme, a digit or a
keyword such as ``password``. A small parser then expands each anchor to the boundaries of the
candidate and validates it; see :mod:`.personal_parsers`. Parsers skip anchors in text they have
already consumed, so the running time is linear in the text length for any input.
"""

from __future__ import annotations

import hmac
from collections.abc import Iterable, Sequence
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm.personal_parsers import DETECTORS
from forumlake.llm.tasks import Columns, text_bytes, with_computed_columns

PII_KINDS = tuple(DETECTORS)
# Kinds identified by their ASCII format alone. The other kinds refine or extend these.
BASE_PII_KINDS = ("email", "ip", "card", "phone")

Span = tuple[str, int, int]

_SPANS_SCHEMA = "spans array<struct<kind: string, start: int, end: int>>"


def find_personal_data(docs: DataFrame, kinds: Iterable[str] = PII_KINDS) -> DataFrame:
    """Add a ``spans`` column locating the PII in each ``text``. Requires no shuffle.

    Each span has a ``kind``, a ``start`` and an exclusive ``end``, in code points. Spans are sorted
    by start, then by ``PII_KINDS`` order. Spans of the same kind never overlap, but different kinds
    may. A candidate that fails validation is discarded without retrying its substrings.

    Null or empty text has no spans, and long text is not truncated. Invalid UTF-8 is decoded as
    U+FFFD. Rows are processed independently, so duplicates are preserved and empty input gives
    empty output. Other columns pass through, including nulls; an existing ``spans`` is replaced.
    """
    selected_kinds = _validate_kinds(kinds)

    def compute(texts: pa.Array) -> Columns:
        return {
            "spans": [
                _detect_spans(data, selected_kinds)[1] for data in texts.to_pylist()
            ]
        }

    return with_computed_columns(docs, text_bytes(), compute, _SPANS_SCHEMA)


def mask_personal_data(
    docs: DataFrame, kinds: Iterable[str] = PII_KINDS, key: bytes | None = None
) -> DataFrame:
    """Replace the PII in ``text`` with placeholders such as ``[EMAIL]``, and add ``spans``.

    With a secret ``key``, placeholders become pseudonyms such as ``[EMAIL_1f0c9a7be2d4]``. Equal
    values get the same pseudonym across rows and runs, so individuals remain distinguishable.

    Span offsets refer to the original text. Overlapping spans share one placeholder, labelled with
    the first span's kind. Null text stays null; otherwise behaves like :func:`find_personal_data`.
    """
    selected_kinds = _validate_kinds(kinds)
    if key is not None and not key:
        raise ValueError(
            "with an empty key, anyone could test guesses against the pseudonyms"
        )

    def compute(rows: pa.StructArray) -> Columns:
        results = [
            _detect_spans(data, selected_kinds)
            for data in rows.field("text").to_pylist()
        ]
        is_null = rows.field("is_null").to_numpy(zero_copy_only=False)
        masked = pa.array(
            [_mask_spans(*result, key) for result in results], pa.string(), mask=is_null
        )
        return {"text": masked, "spans": [spans for _, spans in results]}

    input_col = F.struct(text_bytes().alias("text"), F.isnull("text").alias("is_null"))
    return with_computed_columns(
        docs, input_col, compute, f"text string, {_SPANS_SCHEMA}"
    )


def _validate_kinds(kinds: Iterable[str]) -> tuple[str, ...]:
    requested = set(kinds)
    if not requested or not requested <= set(PII_KINDS):
        raise ValueError(f"kinds must be some of {', '.join(PII_KINDS)}")
    return tuple(kind for kind in PII_KINDS if kind in requested)


@cache
def _build_automaton(kinds: tuple[str, ...]) -> ahocorasick.Automaton:
    """Build an automaton mapping each anchor to its length and its (kind index, parser) pairs."""
    automaton = ahocorasick.Automaton()
    for kind_idx, kind in enumerate(kinds):
        anchors, parse = DETECTORS[kind]
        for anchor in anchors:
            _, parsers = automaton.get(anchor, (0, ()))
            automaton.add_word(anchor, (len(anchor), (*parsers, (kind_idx, parse))))
    automaton.make_automaton()
    return automaton


def _detect_spans(data: bytes, kinds: tuple[str, ...]) -> tuple[str, list[Span]]:
    """Return the decoded text and its PII spans."""
    text = data.decode(errors="replace")
    lowercased = data.lower().decode(errors="replace")
    cursors, matches = [0] * len(kinds), []
    for last_idx, (length, parsers) in _build_automaton(kinds).iter(lowercased):
        first_idx = last_idx + 1 - length
        for kind_idx, parse in parsers:
            if first_idx >= cursors[kind_idx]:
                if match := parse(text, first_idx, last_idx + 1, cursors[kind_idx]):
                    cursors[kind_idx] = match.end
                    if match.is_valid:
                        matches.append((match.start, kind_idx, match.end))
    return text, [
        (kinds[kind_idx], start, end) for start, kind_idx, end in sorted(matches)
    ]


def _mask_spans(text: str, spans: Sequence[Span], key: bytes | None) -> str:
    parts, cursor = [], 0
    for kind, start, end in spans:
        if start >= cursor:
            digest = (
                hmac.digest(key, text[start:end].encode(), "sha256")[:6].hex()
                if key
                else ""
            )
            parts += text[cursor:start], f"[{kind.upper()}{digest and '_'}{digest}]"
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
