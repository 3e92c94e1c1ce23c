"""NumPy top-k search scoring: each task ranks one shard of questions for a block of queries.

Terms are processed rarest first. The queries containing a term are scored against the questions in
its posting list, which raises their score thresholds. As in MaxScore pruning, a query skips a term
once that term and all its more frequent terms together cannot reach its threshold; any question
containing a rarer term has already been scored.
"""

from __future__ import annotations

import sys
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Queries with more terms would rescore a question many times, so they score all questions once.
_MAX_SHORT_WORDS = 48
_SEARCH_BATCH_SIZE = 512
_SCORE_BATCH_SIZE = 1 << 17

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def best_in_shard(
    batches: Iterable[pa.RecordBatch], count: int, decimals: int
) -> Iterator[pa.RecordBatch]:
    """Yield ``search``, ``question_id`` and ``score`` for each query's top ``count`` questions.

    Each input row is either a posting list (``word``, ``weight``, ``question_ids``, ``shares``) or
    a query (``search``, its score threshold ``floor`` and its space-separated terms in ``text``).
    Scores are summed in the order of the terms in ``text``.
    """
    if not (batches := list(batches)):
        return
    table = pa.Table.from_batches(batches)
    postings = table.select(["word", "weight", "question_ids", "shares"]).drop_null()
    queries = table.select(["search", "text", "floor"]).drop_null()
    if not (len(postings) and len(queries) and count > 0):
        return
    postings = postings.take(pc.sort_indices(pc.list_value_length(postings["shares"])))
    term_idx = pc.list_parent_indices(postings["shares"]).to_numpy()
    impacts = (
        postings["weight"].to_numpy()[term_idx]
        * pc.list_flatten(postings["shares"]).to_numpy()
    )
    question_ids = pc.list_flatten(postings["question_ids"]).to_numpy()
    question_ids, question_idx = np.unique(question_ids, return_inverse=True)
    inverted_index = _RaggedArray(len(postings), term_idx, question_idx, impacts)
    forward_index = _RaggedArray(len(question_ids), question_idx, term_idx, impacts)

    tokens = pc.split_pattern(queries["text"].combine_chunks(), " ")
    term_idx = (
        pc.index_in(tokens.flatten(), postings["word"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    query_idx = pc.list_parent_indices(tokens).to_numpy()[term_idx >= 0]
    term_idx = term_idx[term_idx >= 0]
    max_impacts = np.maximum.reduceat(inverted_index.amounts, inverted_index.starts)[
        term_idx
    ]
    top_k = _TopKResults(
        queries["floor"].to_numpy(), min(count, len(question_ids)), decimals
    )
    _score_candidates(
        _RaggedArray(len(queries), query_idx, term_idx, max_impacts),
        inverted_index,
        forward_index,
        top_k,
    )

    query_idx, rank = np.nonzero(top_k.questions >= 0)
    query_keys = queries["search"].combine_chunks().take(query_idx)
    columns = [
        query_keys,
        question_ids[top_k.questions[query_idx, rank]],
        top_k.scores[query_idx, rank],
    ]
    yield pa.record_batch(columns, ["search", "question_id", "score"])


class _RaggedArray:
    """Variable-length lists of ``items`` and ``amounts``, stored in flat arrays (CSR layout)."""

    def __init__(
        self, count: int, list_ids: np.ndarray, items: np.ndarray, amounts: np.ndarray
    ):
        order = np.argsort(list_ids, kind="stable")
        self.items = items[order]
        self.amounts = amounts[order]
        self.lengths = np.bincount(list_ids, minlength=count)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def of(self, list_id: int) -> tuple[np.ndarray, np.ndarray]:
        span = slice(self.starts[list_id], self.starts[list_id] + self.lengths[list_id])
        return self.items[span], self.amounts[span]

    def table(
        self, list_ids: np.ndarray, item_to_row: np.ndarray, num_rows: int
    ) -> np.ndarray:
        """Return the amounts as a dense matrix with one column per list.

        Items mapped to row -1 are written to an extra last row.
        """
        lengths = self.lengths[list_ids]
        col_idx = np.repeat(np.arange(len(list_ids)), lengths)
        flat_idx = (
            np.arange(len(col_idx))
            + (self.starts[list_ids] - np.cumsum(lengths) + lengths)[col_idx]
        )
        matrix = np.zeros((num_rows + 1, len(list_ids)))
        matrix[item_to_row[self.items[flat_idx]], col_idx] = self.amounts[flat_idx]
        return matrix


class _TopKResults:
    """The running top-k ``questions`` per query, best first. Negative values mark empty slots."""

    def __init__(self, thresholds: np.ndarray, count: int, decimals: int):
        self.floors = np.maximum(thresholds, np.finfo(float).tiny)
        self.questions = np.tile(np.arange(-count, 0), (len(thresholds), 1))
        self.scores = np.full(self.questions.shape, -1.0)
        self._count, self._decimals = count, decimals

    def offer(
        self, queries: np.ndarray, questions: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge a query-by-question ``scores`` matrix into the top k, deduplicating pairs."""
        meets_threshold = scores.max(axis=1) >= self.floors[queries]
        if not meets_threshold.any():
            return
        queries = queries[meets_threshold]
        scores = scores[meets_threshold]
        count = self._count
        thresholds = self.floors[queries]
        margin = 2 * 10.0**-self._decimals
        if len(questions) > count:
            thresholds = np.maximum(
                thresholds, np.partition(scores, -count)[:, -count] - margin
            )
        row_idx, col_idx = np.nonzero(scores >= thresholds[:, None])
        all_questions = np.append(questions[col_idx], self.questions[queries])
        all_scores = np.append(scores[row_idx, col_idx], self.scores[queries])
        row_idx = np.append(row_idx, np.repeat(np.arange(len(queries)), count))
        order = np.lexsort((all_questions, -all_scores.round(self._decimals), row_idx))
        order = order[
            np.append(
                True,
                (np.diff(row_idx[order]) != 0) | (np.diff(all_questions[order]) != 0),
            )
        ]
        row_starts = np.searchsorted(row_idx[order], np.arange(len(queries)))
        top_idx = order[row_starts[:, None] + np.arange(count)]
        self.questions[queries], self.scores[queries] = (
            all_questions[top_idx],
            all_scores[top_idx],
        )
        self.floors[queries] = np.maximum(
            thresholds, all_scores[top_idx[:, -1]] - margin
        )


def _score_candidates(
    query_terms: _RaggedArray,
    inverted_index: _RaggedArray,
    forward_index: _RaggedArray,
    top_k: _TopKResults,
) -> None:
    """Score every query-question pair that could enter ``top_k``.

    ``query_terms`` holds each query's terms with their maximum score contributions.
    """
    for query_idx in np.flatnonzero(query_terms.lengths > _MAX_SHORT_WORDS):
        scores = np.zeros(len(forward_index.lengths))
        for questions, impacts in map(inverted_index.of, query_terms.of(query_idx)[0]):
            scores[questions] += impacts
        top_k.offer(np.array([query_idx]), np.arange(len(scores)), scores[None])

    query_idx = np.repeat(np.arange(len(query_terms.lengths)), query_terms.lengths)
    frequent_first = np.lexsort((-query_terms.items, query_idx))
    prefix_sums = np.append(0, np.cumsum(query_terms.amounts[frequent_first]))
    upper_bounds = prefix_sums[1:] - prefix_sums[query_terms.starts[query_idx]]
    is_short = query_terms.lengths[query_idx] <= _MAX_SHORT_WORDS
    term_to_row = np.full(len(inverted_index.lengths), -1)
    queries_by_term = _RaggedArray(
        len(term_to_row),
        query_terms.items[frequent_first][is_short],
        query_idx[is_short],
        upper_bounds[is_short],
    )
    for term_idx in np.flatnonzero(queries_by_term.lengths):
        queries, upper_bounds = queries_by_term.of(term_idx)
        queries = queries[upper_bounds >= top_k.floors[queries]]
        # Sort longest first so that the queries with an n-th term occupy the leading rows.
        for query_batch in _iter_chunks(
            queries[np.argsort(-query_terms.lengths[queries])], _SEARCH_BATCH_SIZE
        ):
            starts, lengths = (
                query_terms.starts[query_batch],
                query_terms.lengths[query_batch],
            )
            terms_by_position = [
                query_terms.items[starts[lengths > n] + n] for n in range(lengths[0])
            ]
            batch_terms = np.unique(np.concatenate(terms_by_position))
            term_to_row[batch_terms] = np.arange(len(batch_terms))
            first_rows, *remaining_rows = (
                term_to_row[terms] for terms in terms_by_position
            )
            chunk_size = 1 + _SCORE_BATCH_SIZE // max(
                len(query_batch), len(batch_terms)
            )
            for questions in _iter_chunks(inverted_index.of(term_idx)[0], chunk_size):
                impacts = forward_index.table(questions, term_to_row, len(batch_terms))
                scores = impacts[first_rows]
                for rows in remaining_rows:
                    scores[: len(rows)] += impacts[rows]
                top_k.offer(query_batch, questions, scores)
            term_to_row[batch_terms] = -1


def _iter_chunks(values: np.ndarray, size: int) -> Iterator[np.ndarray]:
    return (values[start : start + size] for start in range(0, len(values), size))
