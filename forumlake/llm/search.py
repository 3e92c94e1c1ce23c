"""Exact top-k search using MaxScore (Turtle and Flood, 1995) with term-pair upper bounds.

A query's lowest-scoring terms cannot, on their own, lift a document above the current k-th best
score. Their posting lists are therefore not scanned, only probed for the candidates found by the
higher-scoring terms, and a candidate is pruned once the remaining terms cannot make it qualify.

The contribution of those terms is usually bounded by the sum of their maximum scores, but two terms
rarely peak in the same document. Where the index stores their intersection, their joint maximum
replaces the two separate ones, so more lists are skipped and candidates are pruned earlier.

On its own, a task only knows the k-th best score of its few segments. A large index is therefore
searched in rounds of increasing size, and every task in a round starts from the k-th best score of
the previous rounds. This minimum score (``floor``) never exceeds the final k-th best score, so no
result is lost. Ignoring ties, each round then returns about 15 * k documents per query, regardless
of its number of tasks.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import pairwise
from math import ceil
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Accumulator, Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.llm import arrays
from forumlake.llm.search_index import TERM_PATTERN, Segment
from forumlake.llm.tasks import ship_library
from forumlake.plans.combining import union_all
from forumlake.plans.joins import skew_join
from forumlake.plans.ordering import top_k_per_group
from forumlake.plans.staging import release, stage, stage_and_measure

# Queries are run against the index in blocks of about this size, including their top-k lists.
QUERY_BLOCK_BYTES = 32 << 20
_BYTES_PER_ENTRY = 16

# A query's per-task top-k lists are merged in this many salted groups before the final merge.
_NUM_QUERY_GROUPS = 256

# The first round reads at least roughly this many files; each later one multiplies the total read.
FIRST_ROUND_FILES = 16
_ROUND_GROWTH_FACTOR = 16


def search(
    index: DataFrame,
    queries: DataFrame,
    count: int = 50,
    block_bytes: int = QUERY_BLOCK_BYTES,
    postings_read: Accumulator | None = None,
    first_wave_files: int = FIRST_ROUND_FILES,
) -> DataFrame:
    """Return the top ``count`` documents matching the ``text`` of each ``item_id``.

    Returns ``item_id``, a 1-based ``rank``, ``doc_id`` and ``score``. The score is the sum, over
    the item's distinct terms, of the impact (see :mod:`.search_index`) times the IDF weight
    ``floor(1000 * ln((2 * N + 2) / (2 * df + 1)))``, where ``df`` of ``N`` documents have the term.
    Postings are never shuffled. ``postings_read``, if given, counts the postings scanned or probed.
    ``block_bytes`` and ``first_wave_files`` affect performance only, not the result.

    Only positive scores are returned, and ties are broken by the lower ``doc_id``. An item whose
    text is null or has no indexed term produces no rows. Long texts are not truncated. Rows with
    the same ``item_id``, including null, are treated as one item with the union of their terms. An
    empty index or query table gives an empty result. Other columns are ignored.
    """
    if count < 1 or first_wave_files < 1:
        raise ValueError("count and first_wave_files must be at least 1")
    ship_library(index.sparkSession)
    lowercased = F.translate(
        F.col("text").cast("string"), ascii_uppercase, ascii_lowercase
    )
    terms = F.regexp_extract_all(lowercased, F.lit(TERM_PATTERN), 0).cast(
        "array<binary>"
    )
    query_terms = stage(
        queries.select("item_id", F.explode(terms).alias("term")).distinct()
    )
    weighted_terms = skew_join(
        query_terms, _compute_term_weights(index, query_terms), "term"
    )
    items = weighted_terms.groupBy("item_id").agg(
        F.collect_list(F.struct("term", "weight")).alias("terms"),
        (F.sum(F.length("term") + _BYTES_PER_ENTRY) + count * _BYTES_PER_ENTRY).alias(
            "size"
        ),
    )
    items, totals = stage_and_measure(items, size=F.sum("size"))

    num_blocks = ceil((totals["size"] or 1) / block_bytes)
    results = []
    rounds = _split_into_rounds(index, first_wave_files)
    for block_id in range(num_blocks):
        block = items.where(
            F.pmod(F.xxhash64("item_id"), F.lit(num_blocks)) == block_id
        )
        results.append(_search_query_block(rounds, block, count, postings_read))
    release(query_terms, items)
    return union_all(results)


def _split_into_rounds(index: DataFrame, first_round_files: int) -> list[DataFrame]:
    """Randomly split the index files into subsets of increasing size, one per round."""
    num_files = len(index._jdf.inputFiles())
    cutoffs = [1.0]
    while num_files * cutoffs[0] >= first_round_files * _ROUND_GROWTH_FACTOR:
        cutoffs.insert(0, cutoffs[0] / _ROUND_GROWTH_FACTOR)
    draw = F.col("draw")
    return [
        index.where((draw >= low) & (draw < high))
        for low, high in pairwise([0.0, *cutoffs])
    ]


def _search_query_block(
    rounds: list[DataFrame],
    block: DataFrame,
    count: int,
    postings_read: Accumulator | None,
) -> DataFrame:
    """Run a block of queries through all rounds, raising their minimum scores after each one."""
    schema = f"item_id {dict(block.dtypes)['item_id']}, doc_id long, score long"
    queries = block.toArrow()

    def run_round(
        round_df: DataFrame, floors: dict[object, int], *prior: DataFrame
    ) -> DataFrame:
        floor = pa.array(
            [floors.get(key, 1) for key in queries["item_id"].to_pylist()], pa.int64()
        )
        block_bc = block.sparkSession.sparkContext.broadcast(
            queries.append_column("floor", floor)
        )
        task = partial(
            _search_segments, block=block_bc, count=count, postings_read=postings_read
        )
        merged = stage(
            _merge_top_k(union_all([round_df.mapInArrow(task, schema), *prior]), count)
        )
        block_bc.destroy()
        return merged

    top_k = run_round(rounds[0], {})
    for round_df in rounds[1:]:
        kth_scores = top_k.where(F.col("rank") == count).select("item_id", "score")
        previous = top_k
        top_k = run_round(round_df, dict(kth_scores.collect()), top_k.drop("rank"))
        release(previous)
    return top_k


def _compute_term_weights(index: DataFrame, query_terms: DataFrame) -> DataFrame:
    """Compute the corpus-wide IDF ``weight`` of each query ``term``, keeping only positive ones."""
    num_docs = index.agg(F.zeroifnull(F.sum("n_docs"))).first()[0]
    doc_freqs = index.select(F.inline(F.arrays_zip("terms", "holders"))).toDF(
        "term", "holders"
    )
    matched = doc_freqs.join(query_terms.select("term").distinct(), "term", "left_semi")
    weight = F.floor(1000 * F.ln((2.0 * num_docs + 2) / (2 * F.sum("holders") + 1)))
    return matched.groupBy("term").agg(weight.alias("weight")).where("weight > 0")


def _merge_top_k(hits: DataFrame, count: int) -> DataFrame:
    order = [F.desc("score"), "doc_id"]
    salted = hits.withColumn(
        "heat", F.pmod(F.xxhash64("doc_id"), F.lit(_NUM_QUERY_GROUPS))
    )
    partial_top_k = top_k_per_group(salted, ["item_id", "heat"], order, count).select(
        hits.columns
    )
    top_k = top_k_per_group(partial_top_k, ["item_id"], order, count)
    return top_k.select("item_id", F.col("place").alias("rank"), "doc_id", "score")


def _search_segments(
    batches: Iterable[pa.RecordBatch],
    block: Broadcast,
    count: int,
    postings_read: Accumulator | None,
) -> Iterator[pa.RecordBatch]:
    """Search a task's segments for a block of queries, keeping top-k state across segments."""
    query_terms = arrays.combine_chunks(block.value["terms"])
    if not len(query_terms):
        return
    terms, weights = query_terms.flatten().flatten()
    terms = terms.dictionary_encode()
    weights = weights.to_numpy()
    bounds = query_terms.offsets.to_pylist()
    collectors = [
        _TopKCollector(count, floor) for floor in block.value["floor"].to_pylist()
    ]
    for segment in (
        Segment(batch[i : i + 1]) for batch in batches for i in range(len(batch))
    ):
        term_ids = pc.index_in(terms.dictionary, segment.terms).fill_null(-1)
        term_ids = term_ids.take(terms.indices).to_numpy()
        for (start, end), collector in zip(pairwise(bounds), collectors):
            present = start + np.flatnonzero(term_ids[start:end] >= 0)
            num_read = _run_max_score(
                segment, term_ids[present], weights[present], collector
            )
            if postings_read:
                postings_read.add(num_read)
    item_idx = arrays.segment_ids(
        arrays.lengths_to_bounds([len(c.scores) for c in collectors])
    )
    yield pa.record_batch(
        {
            "item_id": arrays.combine_chunks(block.value["item_id"]).take(item_idx),
            "doc_id": np.concatenate([c.doc_ids for c in collectors]),
            "score": np.concatenate([c.scores for c in collectors]),
        }
    )


class _TopKCollector:
    """Collects a task's top-k documents for one query, among those scoring at least ``floor``."""

    def __init__(self, count: int, floor: int) -> None:
        self._count, self._floor = count, floor
        self.doc_ids = self.scores = np.zeros(0, np.int64)

    def threshold(self, partial_scores: np.ndarray) -> int:
        """Return the minimum competitive score, given lower bounds on other documents' scores."""
        if len(self.scores) == self._count:
            return self.scores[-1]
        above_floor = partial_scores[partial_scores > self._floor]
        if len(above_floor) < self._count:
            return self._floor
        return np.partition(above_floor, -self._count)[-self._count]

    def offer(self, doc_ids: np.ndarray, scores: np.ndarray) -> None:
        doc_ids = np.append(self.doc_ids, doc_ids)
        scores = np.append(self.scores, scores)
        top_idx = np.lexsort([doc_ids, -scores])[: self._count]
        self.doc_ids, self.scores = doc_ids[top_idx], scores[top_idx]


def _run_max_score(
    segment: Segment, terms: np.ndarray, weights: np.ndarray, collector: _TopKCollector
) -> int:
    """Collect a segment's competitive documents and return the number of postings read."""
    by_max_score = np.argsort(weights * segment.maxima[terms], kind="stable")
    terms = terms[by_max_score]
    weights = weights[by_max_score]
    upper_bounds = _score_upper_bounds(segment, terms, weights)

    scores = np.zeros(len(segment.doc_ids), np.int64)
    remaining = len(terms)
    num_read = 0
    while upper_bounds[remaining] >= (threshold := collector.threshold(scores)):
        remaining -= 1
        posting_docs, impacts = segment.postings(terms[remaining])
        scores[posting_docs] += weights[remaining] * impacts
        num_read += len(posting_docs)

    candidates = np.flatnonzero(scores >= threshold - upper_bounds[remaining]).astype(
        np.uint16
    )
    scores = scores[candidates]
    while remaining and len(candidates):
        remaining -= 1
        posting_docs, impacts = segment.postings(terms[remaining])
        idx = posting_docs[:-1].searchsorted(candidates)
        scores += weights[remaining] * impacts[idx] * (posting_docs[idx] == candidates)
        num_read += len(candidates)
        is_competitive = scores >= threshold - upper_bounds[remaining]
        candidates = candidates[is_competitive]
        scores = scores[is_competitive]
    collector.offer(segment.doc_ids[candidates], scores)
    return num_read


def _score_upper_bounds(
    segment: Segment, terms: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Return upper bounds on any document's total score from the first 0, 1, 2, ... terms.

    Any set of disjoint term pairs gives a valid bound. Each term is greedily paired with the
    earlier term that tightens the bound most, even if that breaks up an existing pair.
    """
    max_scores = weights * segment.maxima[terms]
    left, right, joint_max = segment.joint_maxima(terms, weights)
    single_max = np.maximum(max_scores[left], max_scores[right])
    savings = max_scores[left] + max_scores[right] - np.maximum(joint_max, single_max)
    savings_by_term: dict[int, dict[int, int]] = defaultdict(dict)
    for saving, *pair in zip(savings.tolist(), left.tolist(), right.tolist()):
        savings_by_term[max(pair)][min(pair)] = saving
    # Maps each paired term to (saving of its pair, partner term).
    paired: dict[int, tuple[int, int]] = {}
    for term, options in sorted(savings_by_term.items()):
        gain, partner = max(
            (saving - paired.get(t, [0])[0], t) for t, saving in options.items()
        )
        if gain > 0:
            if partner in paired:
                del paired[paired[partner][1]]
            paired[term], paired[partner] = (options[partner], partner), (
                options[partner],
                term,
            )
            max_scores[term] -= gain
    return arrays.lengths_to_bounds(max_scores)
