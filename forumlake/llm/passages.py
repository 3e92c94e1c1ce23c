"""Exact substring deduplication: remove every long string that occurs more than once in a corpus.

A *window* is a substring of the minimum length. Sorting a suffix for every byte of a corpus is too
expensive, so this module uses a sparse suffix array:

1. Each window has an *anchor*, or minimizer: its quarter-length substring with the lowest hash.
   Identical windows have the same anchor at the same offset, and adjacent windows usually share
   one. The windows that share an anchor form a *segment*.
2. Each block marks its locally duplicated segments for removal and forwards one copy of each, so
   large groups of duplicates are cheap. Anchors are then counted across the corpus, and only
   segments with a repeated anchor are shuffled, with their bytes, to that anchor's bucket.
3. Each bucket sorts the suffixes that start at its anchors, forwards and backwards; see
   :mod:`.suffix_sort`. Two windows are equal if and only if their suffixes share a deep enough LCP
   interval in both arrays. The duplicate spans are shuffled back to their blocks and removed.

A hot anchor, one too frequent for a single bucket (such as part of a common footer), is not used as
a key. Its windows are counted individually instead. Repeated windows are shuffled as runs,
identical runs are deduplicated, and each remaining run is exploded into windows bucketed by their
own hash. Hashes only determine partitioning; every removal is verified by comparing bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.blocks import BLOCK_BYTES, MAX_FAN_OUT, CorpusBlocks, HashCounter
from forumlake.llm.suffix_sort import sort_suffixes
from forumlake.llm.tasks import Columns, arrow_schema
from forumlake.plans.combining import union_labelled

MIN_BYTES = 200

# Blocks are hashed in strides that fit in the CPU cache.
_STRIDE = 1 << 15
_POSITION_MASK = np.uint64((1 << 16) - 1)
_HASH_BASE = 0x9E3779B97F4A7C15

# Number of suffix symbols sorted per batch.
_SORT_BATCH_SYMBOLS = 1 << 20

# A row with a null key is a span already known to be a duplicate. The bucket passes it through.
_SEGMENTS_SCHEMA = (
    "bucket int, block int, start int, end int, key long, anchor int, bytes binary"
)
_SPANS_SCHEMA = "block int, starts binary, ends binary"
_RESULT_SCHEMA = (
    "n_bytes long, n_removed long, n_spans long, "
    "removed_spans array<struct<start: long, end: long>>, kept_bytes binary, text string"
)


def remove_duplicate_passages(
    docs: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_anchor_count: int = 16_384,
    block_bytes: int = BLOCK_BYTES,
    fan_out: int = MAX_FAN_OUT,
) -> DataFrame:
    """Remove from each ``text`` every byte covered by a duplicated substring of ``min_bytes``.

    Occurrences may be in the same text and may overlap, but never span two texts. Duplicates are
    detected on the original input, and all occurrences are removed. Adds ``n_bytes``,
    ``n_removed``, the maximal ``removed_spans``, their count ``n_spans``, and ``kept_bytes``. The
    new ``text`` is those bytes without any partially removed characters. ``max_anchor_count``,
    ``block_bytes`` and ``fan_out`` limit work per task and do not change the result.

    A null text is treated as empty and stays null. Long texts are not truncated. Every row is
    returned regardless of its ``doc_id``, and duplicate rows count as occurrences of each other.
    Empty input gives empty output. Other columns pass through, unless an output column has the
    same name.
    """
    if not 0 < min_bytes <= _STRIDE:
        raise ValueError(f"min_bytes must be from 1 to {_STRIDE}")
    # The text is carried in its own column, so the row struct only stores a not-null flag for it.
    row = F.struct("*").withField("text", F.isnotnull("text")).alias("row")
    blocks = CorpusBlocks(docs, [row], block_bytes)
    finder = _CandidateFinder(min_bytes, max_anchor_count, blocks.count, fan_out)

    anchor_counts = finder.census.take(blocks, finder.anchor_hashes)
    window_counts = finder.census.take(
        blocks, finder.crowded_window_hashes, anchor_counts
    )
    hash_counts = union_labelled(
        {"anchors": anchor_counts, "windows": window_counts}, "about"
    )
    runs = blocks.apply(finder.recurring_runs, _SEGMENTS_SCHEMA, hash_counts)
    # Salt the key so a run found in every block is spread over buckets that each forward one copy.
    runs = runs.withColumn("bucket", F.expr(f"int(bucket + block DIV {fan_out})"))
    single_windows = runs.groupBy("bucket").applyInArrow(
        lambda group: finder.unfold(group), _SEGMENTS_SCHEMA
    )
    segments = blocks.apply(
        finder.recurring_segments, _SEGMENTS_SCHEMA, anchor_counts
    ).union(single_windows)
    spans = segments.groupBy("bucket").applyInArrow(
        lambda group: _find_duplicate_spans(group, min_bytes), _SPANS_SCHEMA
    )

    cleaned = blocks.apply(
        _remove_spans, f"{docs.select(row).schema.toDDL()}, {_RESULT_SCHEMA}", spans
    )
    cleaned = cleaned.withColumn("text", F.when(F.col("row.text"), F.col("text")))
    result = F.col("row")
    for name in cleaned.columns[1:]:
        result = result.withField(name, F.col(name))
    return cleaned.select(result.alias("row")).select("row.*")


class _Segments(NamedTuple):
    """Runs of ``windows`` from block offset ``first``, each with one ``anchor`` and ``hash``."""

    first: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    hash: np.ndarray

    def where(self, selector: np.ndarray) -> _Segments:
        return _Segments(*(values[selector] for values in self))

    def ends(self, width: int) -> np.ndarray:
        return self.first + self.windows - 1 + width

    def contents(self, data: np.ndarray, width: int) -> list[bytes]:
        view = memoryview(data)
        return [
            bytes(view[start:end])
            for start, end in zip(self.first.tolist(), self.ends(width).tolist())
        ]


_EMPTY_SEGMENTS = _Segments(*np.zeros((3, 0), np.int32), np.zeros(0, np.uint64))


class _CandidateFinder:
    """The passes that select candidate segments for comparison and emit them as bucketed rows."""

    def __init__(
        self, width: int, max_anchor_count: int, n_blocks: int, fan_out: int
    ) -> None:
        self.width = width
        self.max_anchor_count = max_anchor_count
        self.census = HashCounter(n_blocks, fan_out)
        # Segments overlap, so they can total up to four times the size of the text.
        self._buckets = 2 * n_blocks
        self._schema = arrow_schema(_SEGMENTS_SCHEMA)

    def anchor_hashes(self, rows: pa.Table) -> np.ndarray:
        data, bounds = arrays.from_binary(rows["text"])
        return self._distinct(_build_anchored_segments(data, bounds, self.width), data)[
            0
        ].hash

    def recurring_segments(self, rows: pa.Table, anchor_counts: pa.Table) -> Columns:
        data, bounds = arrays.from_binary(rows["text"])
        segments, duplicates = self._distinct(
            _build_anchored_segments(data, bounds, self.width), data
        )
        counts = self.census.counts(segments.hash, anchor_counts)
        candidates = segments.where((counts > 1) & (counts <= self.max_anchor_count))
        return self._outgoing(rows, candidates, duplicates)

    def crowded_window_hashes(
        self, rows: pa.Table, anchor_counts: pa.Table
    ) -> np.ndarray:
        return self._crowded_windows(rows, anchor_counts)[0].hash

    def recurring_runs(self, rows: pa.Table, hash_counts: pa.Table) -> Columns:
        """Merge adjacent repeated windows with equal counts into runs, as they likely co-occur."""
        is_anchor_count = pc.field("about") == "anchors"
        windows, duplicates = self._crowded_windows(
            rows, hash_counts.filter(is_anchor_count)
        )
        counts = self.census.counts(windows.hash, hash_counts.filter(~is_anchor_count))
        run_keys = (counts, windows.anchor, windows.first - np.arange(len(counts)))
        run_starts = np.flatnonzero(
            np.any([arrays.is_run_start(key) for key in run_keys], axis=0)
        )
        runs = windows.where(run_starts)._replace(
            windows=np.diff(run_starts, append=len(counts))
        )
        return self._outgoing(rows, runs.where(counts[run_starts] > 1), duplicates)

    def unfold(self, rows: pa.Table) -> pa.Table:
        """Mark a bucket's identical runs as duplicates; explode each distinct run into windows."""
        duplicate_spans, runs = _deduplicate_segments(rows)
        data, bounds = arrays.from_binary(runs["bytes"])
        n_windows = np.diff(bounds) - self.width + 1
        single_windows = _build_single_window_segments(
            data, bounds[:-1], n_windows, self.width
        )
        shift = np.repeat(runs["start"].to_numpy() - bounds[:-1], n_windows)
        block_ids = np.repeat(runs["block"].to_numpy(), n_windows)
        single_windows = single_windows._replace(anchor=single_windows.first)
        return pa.table(
            self._columns(single_windows, data, block_ids, shift, duplicate_spans),
            self._schema,
        )

    def _crowded_windows(
        self, rows: pa.Table, anchor_counts: pa.Table
    ) -> tuple[_Segments, _Segments]:
        """Apply :meth:`_distinct` to the individual windows of a block's hot anchors."""
        data, bounds = arrays.from_binary(rows["text"])
        counts, _ = arrays.from_binary(anchor_counts["counts"], np.uint32)
        if counts.max(initial=0) <= self.max_anchor_count:
            return _EMPTY_SEGMENTS, _EMPTY_SEGMENTS
        segments, _ = self._distinct(
            _build_anchored_segments(data, bounds, self.width), data
        )
        hot_segments = segments.where(
            self.census.counts(segments.hash, anchor_counts) > self.max_anchor_count
        )
        single_windows = _build_single_window_segments(
            data, hot_segments.first, hot_segments.windows, self.width
        )
        return self._distinct(single_windows, data)

    def _outgoing(
        self, rows: pa.Table, candidates: _Segments, duplicates: _Segments
    ) -> Columns:
        block_id = rows["block"][0].as_py()
        data = arrays.from_binary(rows["text"])[0]
        starts, ends = arrays.merge_spans(duplicates.first, duplicates.ends(self.width))
        spans = np.stack([np.full(len(starts), block_id), starts, ends])
        return self._columns(
            candidates, data, np.full(len(candidates.first), block_id), 0, spans
        )

    def _columns(
        self, candidates: _Segments, data: np.ndarray, block_ids, shift, spans
    ) -> Columns:
        """Build the output columns for candidate segments and known duplicate ``spans``.

        ``shift`` converts offsets in ``data`` to offsets in each segment's block.
        """
        nulls = [None] * len(spans[0])
        return {
            "bucket": np.concatenate(
                [(candidates.hash % self._buckets).astype(np.int64), spans[0]]
            ),
            "block": np.concatenate([block_ids, spans[0]]),
            "start": np.concatenate([candidates.first + shift, spans[1]]),
            "end": np.concatenate([candidates.ends(self.width) + shift, spans[2]]),
            "key": candidates.hash.view(np.int64).tolist() + nulls,
            "anchor": (candidates.anchor - candidates.first).tolist() + nulls,
            "bytes": candidates.contents(data, self.width) + nulls,
        }

    def _distinct(
        self, segments: _Segments, data: np.ndarray
    ) -> tuple[_Segments, _Segments]:
        """Return the first occurrence of each segment in a block, and all duplicated segments."""
        indices = np.arange(len(segments.first))
        hash_matches = np.flatnonzero(arrays.is_duplicated(segments.hash >> 32))
        first_index, first_by_content = indices.copy(), {}
        for batch in np.array_split(hash_matches, len(hash_matches) // _STRIDE + 1):
            contents = segments.where(batch).contents(data, self.width)
            first_index[batch] = list(
                map(first_by_content.setdefault, contents, batch.tolist())
            )
        return segments.where(first_index == indices), segments.where(
            arrays.is_duplicated(first_index)
        )


def _build_anchored_segments(
    data: np.ndarray, bounds: np.ndarray, width: int
) -> _Segments:
    """Group windows into segments by anchor, skipping those that cross a text boundary."""
    anchor_width = max(1, width // 4)
    batches = [_EMPTY_SEGMENTS]
    for offset in range(0, len(data) - width + 1, _STRIDE):
        hashes = _rolling_hashes(
            data[offset : offset + _STRIDE + width - 1], anchor_width
        )
        min_hashes = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
        covered = 1
        while step := min(covered, width - anchor_width + 1 - covered):
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
            covered = covered + step
        anchor = (min_hashes & _POSITION_MASK).astype(np.int32)

        low, high = np.searchsorted(bounds, [offset + 1, offset + len(anchor) + width])
        for boundary in (bounds[low:high] - offset).tolist():
            anchor[max(boundary - width + 1, 0) : boundary] = -1
        runs = arrays.run_bounds(anchor).astype(np.int32)
        is_valid = anchor[runs[:-1]] >= 0
        starts = runs[:-1][is_valid]
        n_windows = np.diff(runs)[is_valid]
        anchor_positions = anchor[starts]
        batches.append(
            (
                offset + starts,
                n_windows,
                offset + anchor_positions,
                _mix_hashes(hashes[anchor_positions]),
            )
        )
    return _Segments(*map(np.concatenate, zip(*batches)))


def _build_single_window_segments(
    data: np.ndarray, run_starts: np.ndarray, n_windows: np.ndarray, width: int
):
    """Build one segment per window of each run, with its own hash and the run start as anchor."""
    starts = arrays.concat_ranges(run_starts, n_windows)
    hashes = np.empty(len(starts), np.uint64)
    for low, high in pairwise(arrays.run_bounds(starts // _STRIDE)):
        chunk = data[starts[low] : starts[high - 1] + width]
        hashes[low:high] = _rolling_hashes(chunk, width)[starts[low:high] - starts[low]]
    return _Segments(
        starts,
        np.ones_like(starts),
        np.repeat(run_starts, n_windows),
        _mix_hashes(hashes),
    )


def _rolling_hashes(data: np.ndarray, length: int) -> np.ndarray:
    """Compute the polynomial rolling hash of every ``length``-byte substring using prefix sums."""
    powers, inverses = _get_base_powers()
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(data * powers[1 : len(data) + 1], out=prefix_sums[1:])
    return (prefix_sums[length:] - prefix_sums[:-length]) * inverses[
        : len(data) - length + 1
    ]


@lru_cache(maxsize=1)
def _get_base_powers() -> list[np.ndarray]:
    bases = (_HASH_BASE, pow(_HASH_BASE, -1, 2**64))
    return [np.cumprod(np.full(2 * _STRIDE + 1, base, np.uint64)) for base in bases]


def _mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix the hash bits to restore a uniform distribution, since minimum hashes are biased low."""
    hashes = (hashes ^ hashes >> 29) * np.uint64(_HASH_BASE)
    return hashes ^ hashes >> 32


def _deduplicate_segments(rows: pa.Table) -> tuple[np.ndarray, pa.Table]:
    """Return the blocks, starts and ends of fully duplicated spans, and the distinct segments."""
    segments = rows.drop_null()
    content_ids = (
        arrays.combine_chunks(segments["bytes"]).dictionary_encode().indices.to_numpy()
    )
    duplicates = [
        rows.filter(rows["key"].is_null()),
        segments.filter(arrays.is_duplicated(content_ids)),
    ]
    spans = [
        pa.concat_tables(duplicates)[name].to_numpy()
        for name in ("block", "start", "end")
    ]
    return np.stack(spans), segments.take(np.unique(content_ids, return_index=True)[1])


def _find_duplicate_spans(rows: pa.Table, width: int) -> pa.Table:
    """Find the duplicate spans among a bucket's segments, grouped by block."""
    known_spans, segments = _deduplicate_segments(rows)
    span_batches = [known_spans]
    segments = segments.sort_by("key")
    group_bounds = arrays.run_bounds(segments["key"].to_numpy())
    for low, high in arrays.iter_chunk_ranges(
        group_bounds, max(1, _SORT_BATCH_SYMBOLS // width)
    ):
        batch = segments[group_bounds[low] : group_bounds[high]]
        is_duplicate = _mark_duplicate_windows(
            batch, group_bounds[low : high + 1] - group_bounds[low], width
        )
        row, edge = np.nonzero(
            np.diff(is_duplicate, axis=1, prepend=False, append=False)
        )
        block_ids, offsets = (
            batch[name].to_numpy()[row[::2]] for name in ("block", "start")
        )
        span_batches.append(
            [block_ids, offsets + edge[::2], offsets + edge[1::2] - 1 + width]
        )

    block_ids, starts, ends = map(np.concatenate, zip(*span_batches))
    order = arrays.stable_argsort(block_ids)
    bounds = arrays.run_bounds(block_ids[order])
    return pa.table(
        {
            "block": block_ids[order][bounds[:-1]].astype(np.int32),
            "starts": arrays.to_binary(starts[order].astype(np.int32), bounds),
            "ends": arrays.to_binary(ends[order].astype(np.int32), bounds),
        }
    )


def _mark_duplicate_windows(
    segments: pa.Table, group_bounds: np.ndarray, width: int
) -> np.ndarray:
    """Return a mask of each segment's windows that are duplicated within the segment's group."""
    data, bounds = arrays.from_binary(segments["bytes"])
    anchor = segments["anchor"].to_numpy()
    n_windows = np.diff(bounds) - width + 1
    forward_suffixes = _build_suffix_matrix(
        data, bounds[:-1] + anchor, np.diff(bounds) - anchor, width
    )
    backward_suffixes = _build_suffix_matrix(
        data[::-1], len(data) - bounds[:-1] - anchor, anchor, width
    )
    forward_order, forward_lcp = sort_suffixes(forward_suffixes, group_bounds)
    backward_order, backward_lcp = sort_suffixes(backward_suffixes, group_bounds)
    forward_rank = arrays.stable_argsort(forward_order)
    backward_rank = arrays.stable_argsort(backward_order)

    is_duplicate = np.zeros((len(segments), width), bool)
    for anchor_offset in range(int(anchor.max()) + 1):
        # Select the segments with a window that starts this many bytes before the anchor.
        rows = np.flatnonzero(
            (anchor_offset <= anchor) & (anchor - anchor_offset < n_windows)
        )
        forward_interval = np.cumsum(forward_lcp < width - anchor_offset)[
            forward_rank[rows]
        ]
        backward_interval = np.cumsum(backward_lcp < anchor_offset)[backward_rank[rows]]
        rows = rows[
            arrays.is_duplicated(
                forward_interval * (len(anchor) + 1) + backward_interval
            )
        ]
        is_duplicate[rows, anchor[rows] - anchor_offset] = True
    return is_duplicate


def _build_suffix_matrix(
    data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, width: int
) -> np.ndarray:
    """Build one zero-padded row of ``width`` symbols per suffix, encoding each byte as byte + 1."""
    symbols = np.concatenate([data.astype(np.uint16) + 1, np.zeros(width, np.uint16)])
    return sliding_window_view(symbols, width)[starts] * (
        np.arange(width) < lengths[:, None]
    )


def _remove_spans(rows: pa.Table, spans: pa.Table) -> Columns:
    data, bounds = arrays.from_binary(rows["text"])
    starts, ends = arrays.merge_spans(
        *(arrays.from_binary(spans[name], np.int32)[0] for name in ("starts", "ends"))
    )
    # Merge adjacent spans, unless they meet at a text boundary.
    adjacent = np.flatnonzero((starts[1:] == ends[:-1]) & ~np.isin(starts[1:], bounds))
    starts = np.delete(starts, adjacent + 1)
    ends = np.delete(ends, adjacent)
    span_bounds = np.searchsorted(starts, bounds)
    text_starts = bounds[arrays.segment_ids(span_bounds)]
    removed = pa.StructArray.from_arrays(
        [starts - text_starts, ends - text_starts], ["start", "end"]
    )
    pieces_by_doc = list(
        _iter_kept_pieces(data.tobytes(), bounds, starts, ends, span_bounds)
    )
    return {
        "row": rows["row"],
        "n_bytes": np.diff(bounds),
        "n_removed": arrays.segment_sums(ends - starts, span_bounds),
        "n_spans": np.diff(span_bounds),
        "removed_spans": arrays.to_lists(removed, span_bounds),
        "kept_bytes": [b"".join(pieces) for pieces in pieces_by_doc],
        "text": [
            "".join(piece.decode(errors="ignore") for piece in pieces)
            for pieces in pieces_by_doc
        ],
    }


def _iter_kept_pieces(
    data: bytes, bounds, starts, ends, span_bounds
) -> Iterator[list[bytes]]:
    for (text_start, text_end), (low, high) in zip(
        pairwise(bounds), pairwise(span_bounds)
    ):
        gaps = zip([text_start, *ends[low:high]], [*starts[low:high], text_end])
        yield [data[gap_start:gap_end] for gap_start, gap_end in gaps]
