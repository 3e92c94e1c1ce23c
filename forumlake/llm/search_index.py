"""An inverted index of a corpus, stored as a Parquet table with one row per document segment.

A posting is a document and the term's *impact* in it: BM25's saturated term frequency in integer
arithmetic, ``10^9 * tf // (1000 * tf + k1 * m)``. For a document of ``n`` terms, in a corpus of
``N`` documents and ``L`` terms, ``m = 100 - b + b * n * N // L``; ``k1`` is in tenths and ``b`` in
percent. Integer sums are order-independent, so rankings are identical on any cluster.

A search gains most from skipping the terms with the longest posting lists. For each pair of these
terms, a segment also stores the Pareto frontier of their intersection, omitting entries dominated
in both impacts. This is enough to compute the pair's joint maximum for any term weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.tasks import Columns, arrow_schema, text_bytes, with_computed_columns
from forumlake.llm.words import split_words

# Terms are runs of ASCII letters, ASCII digits and non-ASCII characters, with A-Z lowercased.
TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_NORMALIZATION_TABLE = bytes(
    b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)
).lower()

# A task needs about 20 times this much memory.
SEGMENT_BYTES = 6 << 20
PAIRED_TERMS = 256

# Segment arrays that are stored as binary columns. Postings are sorted by term, then by document.
_PACKED_DTYPES = {
    "doc_ids": "<i8",
    "posted_docs": "<u2",
    "impacts": "<u4",
    "paired_terms": "<u4",
    "pair_lengths": "<u2",
    "pair_impacts": "<u4",
}
_MAX_SEGMENT_DOCS = 0xFFFF
_SEGMENT_SCHEMA = "n_docs long, terms array<binary>, holders array<int>, " + ", ".join(
    f"{name} binary" for name in _PACKED_DTYPES
)
# Rows are megabytes in size, so the writer must check the row group size after every row.
_PARQUET_WRITE_OPTIONS = {
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "parquet.column.statistics.enabled": False,
}


class _BM25Saturation(NamedTuple):
    """Corpus statistics and BM25 parameters for converting term frequencies to impacts."""

    docs: int
    terms: int
    k1_tenths: int
    b_percent: int

    def damping(self, doc_lengths: np.ndarray) -> np.ndarray:
        """Return ``k1 * m`` for each document, using Python ints to avoid intermediate overflow."""
        relative_lengths = (
            doc_lengths.astype(object) * (self.b_percent * self.docs) // self.terms
        )
        return self.k1_tenths * (
            100 - self.b_percent + relative_lengths.astype(np.int64)
        )


def write_index(
    docs: DataFrame,
    path: str,
    k1_tenths: int = 20,
    b_percent: int = 50,
    paired_terms: int = PAIRED_TERMS,
    segment_bytes: int = SEGMENT_BYTES,
) -> DataFrame:
    """Write an inverted index of the ``text`` column to a new directory and return the index.

    The documents are scanned twice, first to compute their mean length, and are never shuffled.
    ``paired_terms`` and ``segment_bytes`` affect search performance only, not the results.

    Rows with a null ``doc_id``, or whose text is null or has no terms, are neither indexed nor
    counted. Long texts are not truncated. Duplicate rows are indexed as separate documents. An
    empty input gives an index that matches nothing. Other columns are ignored.
    """
    if k1_tenths < 0 or not 0 <= b_percent <= 100:
        raise ValueError(
            "k1_tenths must not be negative, and b_percent must be from 0 to 100"
        )
    texts = docs.select(
        F.col("doc_id").cast("long"), text_bytes().alias("text")
    ).dropna()
    term_counts = with_computed_columns(texts, F.col("text"), _count_terms, "n long")
    totals = term_counts.agg(F.count_if(F.col("n") > 0), F.sum("n")).first()
    saturation = _BM25Saturation(*totals, k1_tenths, b_percent)
    schema = arrow_schema(_SEGMENT_SCHEMA)
    min_row_bytes = -(-segment_bytes // _MAX_SEGMENT_DOCS)

    def build_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch["text"]).to_numpy().clip(min=min_row_bytes)
            for start, end in arrays.iter_chunk_ranges(
                arrays.lengths_to_bounds(sizes), segment_bytes
            ):
                if segment := _build_segment(
                    batch[start:end], saturation, paired_terms
                ):
                    yield pa.record_batch(segment, schema)
        pa.default_memory_pool().release_unused()

    texts.mapInArrow(build_segments, _SEGMENT_SCHEMA).write.options(
        **_PARQUET_WRITE_OPTIONS
    ).parquet(path)
    return read_index(docs.sparkSession, path)


def read_index(spark: SparkSession, path: str) -> DataFrame:
    """Read an index. Each row has a segment's ``terms`` and document frequencies (``holders``).

    ``draw`` is a deterministic pseudo-random number in [0, 1) for each file. Filters on it are
    applied during file listing, so a fraction of the index can be read without opening the rest.
    """
    draw = F.pmod(F.xxhash64("_metadata.file_name"), F.lit(1 << 32)) / (1 << 32)
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(path).withColumn("draw", draw)


class Segment:
    """One index row, decoded inside a task. Terms and documents are addressed by local index."""

    def __init__(self, row: pa.RecordBatch) -> None:
        packed = {
            name: arrays.from_binary(row[name], dtype)[0]
            for name, dtype in _PACKED_DTYPES.items()
        }
        self.terms = row["terms"].flatten()
        self.doc_ids = packed["doc_ids"]
        self._bounds = arrays.lengths_to_bounds(row["holders"].flatten().to_numpy())
        self._docs = packed["posted_docs"]
        self._impacts = packed["impacts"]
        self.maxima = np.maximum.reduceat(self._impacts, self._bounds[:-1])
        self._seats = np.full(len(self.terms), -1)
        self._seats[packed["paired_terms"]] = np.arange(len(packed["paired_terms"]))
        self._pair_bounds = arrays.lengths_to_bounds(packed["pair_lengths"])
        self._pair_impacts = packed["pair_impacts"].reshape(-1, 2)

    def postings(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the documents containing a term, in ascending order, and its impact in each."""
        start, end = self._bounds[term : term + 2]
        return self._docs[start:end], self._impacts[start:end]

    def joint_maxima(
        self, terms: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the stored pairs among ``terms``, as two indices into it, and their joint maxima.

        A joint maximum is the highest weighted score of the two terms in a document with both.
        """
        paired_idx = np.flatnonzero(self._seats[terms] >= 0)
        ranks = self._seats[terms[paired_idx]]
        later, earlier = np.nonzero(ranks[:, None] > ranks)
        pair_ids = ranks[later] * (ranks[later] - 1) // 2 + ranks[earlier]
        left = paired_idx[later]
        right = paired_idx[earlier]
        starts = self._pair_bounds[pair_ids]
        lengths = self._pair_bounds[pair_ids + 1] - starts
        entries = self._pair_impacts[arrays.concat_ranges(starts, lengths)]
        pair_idx = np.repeat(np.arange(len(pair_ids)), lengths)
        scores = (
            entries[:, 0] * weights[left][pair_idx]
            + entries[:, 1] * weights[right][pair_idx]
        )
        maxima = np.zeros(len(pair_ids), np.int64)
        np.maximum.at(maxima, pair_idx, scores)
        return left, right, maxima


def _normalize_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lowercase A-Z and replace non-term bytes with spaces. Returns the bytes and text offsets."""
    data, bounds = arrays.from_binary(texts)
    return (
        np.frombuffer(data.tobytes().translate(_NORMALIZATION_TABLE), np.uint8),
        bounds,
    )


def _count_terms(texts: pa.Array) -> Columns:
    data, bounds = _normalize_texts(texts)
    follows_separator = np.append(True, data == ord(" "))
    follows_separator[bounds] = True
    term_starts = np.flatnonzero(follows_separator[:-1] & (data != ord(" ")))
    return {"n": np.diff(np.searchsorted(term_starts, bounds))}


def _build_segment(
    batch: pa.RecordBatch, saturation: _BM25Saturation, paired_terms: int
) -> Columns | None:
    """Build an index segment from a batch of documents, or return ``None`` if it has no terms."""
    words = split_words(arrays.to_binary(*_normalize_texts(batch["text"])))
    if not len(words.codes):
        return None
    keys = np.sort(
        words.codes.astype(np.int64) << 16 | arrays.segment_ids(words.bounds)
    )
    runs = arrays.run_bounds(keys)
    keys = keys[runs[:-1]]
    term_freqs = np.diff(runs)
    doc_lengths = np.diff(words.bounds)
    docs = keys & 0xFFFF
    bounds = arrays.run_bounds(keys >> 16)
    impacts = (
        10**9
        * term_freqs
        // (1000 * term_freqs + saturation.damping(doc_lengths)[docs])
    )

    doc_freqs = np.diff(bounds)
    top_terms = arrays.stable_argsort(len(batch) - doc_freqs)[:paired_terms]
    posting_slices = [slice(bounds[term], bounds[term + 1]) for term in top_terms]
    pairs = _intersect_postings(
        [(docs[s], impacts[s]) for s in posting_slices], len(batch)
    )
    packed = zip(
        _PACKED_DTYPES.items(),
        [batch["doc_id"].to_numpy(), docs, impacts, top_terms, *pairs],
    )
    terms = words.distinct.take(keys[bounds[:-1]] >> 16)
    return {
        "n_docs": [np.count_nonzero(doc_lengths)],
        "terms": arrays.to_lists(terms, [0, len(terms)]),
        "holders": arrays.to_lists(doc_freqs.astype(np.int32), [0, len(terms)]),
        **{name: [values.astype(dtype).tobytes()] for (name, dtype), values in packed},
    }


def _intersect_postings(
    posting_lists: list[tuple[np.ndarray, np.ndarray]], num_docs: int
) -> tuple[np.ndarray, np.ndarray]:
    """Intersect each posting list with every earlier one, keeping entries that can be a maximum.

    Returns the length of each pruned intersection, and the impacts of both terms for each entry.
    """
    impact_matrix = np.zeros((num_docs, len(posting_lists)), np.int32)
    lengths = [np.zeros(0, np.int64)]
    entries = [np.zeros((0, 2), np.int64)]
    for rank, (docs, impacts) in enumerate(posting_lists):
        impact_matrix[docs, rank] = impacts
        # As this term's impact decreases, an entry is dominated unless the other term's impact
        # sets a new running maximum.
        descending = np.argsort(-impacts, kind="stable")
        running_max = np.maximum.accumulate(
            impact_matrix[docs[descending], :rank], axis=0
        )
        partner, idx = np.nonzero(
            np.diff(running_max, axis=0, prepend=np.int32(0)).T > 0
        )
        lengths.append(np.bincount(partner, minlength=rank))
        entries.append(
            np.column_stack([impacts[descending[idx]], running_max[idx, partner]])
        )
    return np.concatenate(lengths), np.concatenate(entries)
