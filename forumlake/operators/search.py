"""Top-k BM25 search over an inverted index of the questions.

The ranking is exact, but a query-question pair is only shuffled if it is in its task's top k:

1. The index is partitioned into *shards* of questions, and the queries into *blocks*, both of
   bounded size. A task processes one of each, and emits only the top k questions per query.
2. The shards are searched in *rounds* of increasing size. A query's k-th best score so far is the
   threshold (``floor``) that a question must reach to be emitted in the next round.
3. A query's most frequent terms cannot reach the threshold on their own, so only questions that
   contain one of its other terms are scored; see :mod:`forumlake.plans.scoring`.

Questions and queries are deduplicated by their tokens, so each is indexed or run only once.
"""

from __future__ import annotations

from functools import partial
from math import ceil
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.functions.text import tokenize_for_search
from forumlake.plans.combining import union_all
from forumlake.plans.joins import (
    skew_join,
    repartition_for_fanout,
    repartition_if_small,
)
from forumlake.plans.ordering import top_k_per_group
from forumlake.plans.scoring import best_in_shard
from forumlake.plans.sizing import with_sized_session
from forumlake.plans.staging import stage, stage_and_measure

# BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75
# Scores that are equal when rounded to this many decimals are treated as ties.
SCORE_DECIMALS = 6

# Task size: postings per shard, and query terms plus result slots per block. Affects cost only.
SHARD_POSTINGS = 3_000_000
BLOCK_ENTRIES = 3_000_000

# Each round multiplies the total number of shards searched by this factor.
_ROUND_GROWTH_FACTOR = 4


class WordIndex(NamedTuple):
    """Inverted index of the questions. A ``share`` is BM25's saturated term frequency.

    ``words``: each ``word`` with its document frequency (``num_questions``) and IDF (``weight``).
    ``postings``: for each ``shard`` and ``word``, the ``question_ids`` and their ``shares``.
    ``wordings``: each deduplicated ``question_id`` with the ``shares`` of its words.
    ``copies``: each duplicate ``question_id`` and the lowest id with the same tokens, ``original``.
    """

    words: DataFrame
    postings: DataFrame
    wordings: DataFrame
    copies: DataFrame


def build_index(questions: DataFrame) -> WordIndex:
    """Index each title and body. Corpus statistics include duplicate and empty questions."""
    tokenized = repartition_if_small(questions).select(
        "id", tokenize_for_search("title", "body").alias("words")
    )
    tokenized = tokenized.select(
        "id", _canonical_text(F.col("words")), F.array_size("words").alias("length")
    )
    tokenized, corpus_stats = stage_and_measure(
        tokenized.withColumn("wording", _digest("text")),
        questions=F.count("*"),
        words=F.sum("length"),
        mean_length=F.avg("length"),
    )
    tokenized = with_sized_session(tokenized, corpus_stats["words"] or 0).where(
        "length > 0"
    )
    deduplicated = tokenized.groupBy("wording").agg(
        F.min("id").alias("question_id"),
        F.count("*").alias("posts"),
        F.split(F.first("text"), " ").alias("words"),
    )
    documents, index_stats = stage_and_measure(
        _with_saturated_frequencies(deduplicated, corpus_stats["mean_length"] or 1.0),
        postings=F.sum(F.size("shares")),
    )
    originals = documents.where("posts > 1").selectExpr(
        "wording", "question_id AS original"
    )
    duplicates = skew_join(tokenized, originals, "wording").where("id != original")
    return WordIndex(
        _compute_word_stats(documents, corpus_stats["questions"]),
        _build_sharded_postings(documents, index_stats["postings"] or 0),
        documents.select("question_id", "shares"),
        duplicates.selectExpr("id AS question_id", "original"),
    )


def find_top_matches(index: WordIndex, queries: DataFrame, count: int = 5) -> DataFrame:
    """Return the top ``count`` questions per query. ``queries`` has a unique key, then a text.

    Returns the key, the 1-based rank ``place``, ``question_id`` and ``score``: the sum of weight
    times share over the distinct matching terms. Ties are broken by the lower id. A query whose
    text is null or matches no question produces no rows.
    """
    key_col, text_col = queries.columns
    distinct_words = F.array_distinct(tokenize_for_search(text_col))
    normalized = queries.select(
        F.col(key_col).alias("caller"), _canonical_text(distinct_words)
    )
    normalized, stats = stage_and_measure(
        normalized.withColumn("search", _digest("text")),
        entries=F.zeroifnull(
            F.sum(F.array_size(F.split("text", " ")).cast("bigint") + count)
        ),
    )
    normalized = with_sized_session(normalized, _ROUND_GROWTH_FACTOR * stats["entries"])
    unique_queries = stage(normalized.select("search", "text").distinct())
    top_matches = _rank_unique_texts(
        index, unique_queries, ceil(stats["entries"] / BLOCK_ENTRIES), count
    )
    top_matches = _top_k_per_search(
        _expand_duplicates(top_matches, index.copies, count), count
    )
    results = skew_join(normalized, top_matches, "search")
    return results.select(
        F.col("caller").alias(key_col), "place", "question_id", "score"
    )


def _canonical_text(words: Column) -> Column:
    return F.array_join(F.sort_array(words), " ").alias("text")


def _digest(text: str) -> Column:
    return F.unhex(F.md5(text))


def _with_saturated_frequencies(documents: DataFrame, mean_length: float) -> DataFrame:
    """Replace each document's sorted ``words`` with ``shares``, its saturated term frequencies.

    Equal words are adjacent, so they are counted by run length within the row, without a shuffle.
    """
    other_cols = [name for name in documents.columns if name != "words"]
    run_ends = F.expr(
        "filter(sequence(1, size(words)), at -> NOT words[at - 1] <=> get(words, at))"
    )
    length_norm = K1 * (1 - B + B * F.array_size("words") / mean_length)

    def to_map_entry(run_end: Column, run_index: Column) -> Column:
        term_freq = run_end - F.zeroifnull(F.get("ends", run_index - 1))
        saturated_freq = (K1 + 1) * term_freq / (term_freq + F.col("damping"))
        return F.struct(F.get("words", run_end - 1), saturated_freq)

    with_runs = documents.withColumns({"ends": run_ends, "damping": length_norm})
    return with_runs.select(
        *other_cols,
        F.map_from_entries(F.transform("ends", to_map_entry)).alias("shares"),
    )


def _compute_word_stats(documents: DataFrame, questions: int) -> DataFrame:
    doc_freq = F.sum("posts")
    terms = documents.select(F.explode(F.map_keys("shares")).alias("word"), "posts")
    return terms.groupBy("word").agg(
        doc_freq.alias("num_questions"),
        F.ln(1 + (questions - doc_freq + 0.5) / (doc_freq + 0.5)).alias("weight"),
    )


def _build_sharded_postings(documents: DataFrame, num_postings: int) -> DataFrame:
    shard = F.pmod(
        F.xxhash64("question_id"), F.lit(ceil(num_postings / SHARD_POSTINGS) or 1)
    )
    entries = with_sized_session(documents, num_postings).select(
        shard.cast("int").alias("shard"),
        "question_id",
        F.explode("shares").alias("word", "share"),
    )
    posting_lists = (
        F.collect_list(name).alias(f"{name}s") for name in ("question_id", "share")
    )
    return (
        repartition_for_fanout(entries, ["shard", "word"])
        .groupBy("shard", "word")
        .agg(*posting_lists)
    )


def _rank_unique_texts(
    index: WordIndex, queries: DataFrame, min_blocks: int, count: int
) -> DataFrame:
    """Rank the indexed documents for each ``search`` and ``text``, searching shards in rounds."""
    postings = index.postings
    if "shard" not in postings.columns:
        # Support indexes stored unsharded, with one row per posting.
        postings = stage(_build_sharded_postings(index.wordings, postings.count()))
    num_shards = 1 + (postings.agg(F.max("shard")).first()[0] or 0)
    query_terms = queries.select(
        F.explode(F.split("text", " ")).alias("word")
    ).distinct()
    weights, stats = stage_and_measure(
        query_terms.join(index.words, "word"), postings=F.sum("num_questions")
    )
    postings = skew_join(postings, weights.select("word", "weight"), "word")
    queries = with_sized_session(queries, stats["postings"] or 0)

    shards = range(1)
    with_thresholds = queries.withColumn("floor", F.lit(0.0))
    previous_matches = []
    while True:
        candidates = _search_shards(
            postings, shards, with_thresholds, min_blocks, count
        )
        top_matches = stage(
            _top_k_per_search(union_all([candidates, *previous_matches]), count)
        )
        if shards.stop == num_shards:
            return top_matches
        # Leave a margin: a score just below the k-th may tie after rounding and win on its id.
        threshold = F.zeroifnull(F.col("score") - 2 * 10**-SCORE_DECIMALS).alias(
            "floor"
        )
        kth_matches = top_matches.where(F.col("place") == count)
        with_thresholds = queries.join(kth_matches, "search", "left").select(
            "search", "text", threshold
        )
        shards = range(shards.stop, min(_ROUND_GROWTH_FACTOR * shards.stop, num_shards))
        previous_matches = [top_matches]


def _search_shards(
    postings: DataFrame, shards: range, queries: DataFrame, min_blocks: int, count: int
) -> DataFrame:
    """Score each (shard, query block) pair in its own task, using smaller blocks for few shards."""
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(min_blocks, parallelism // len(shards), 1)
    num_tasks = num_blocks * len(shards)
    block = F.pmod(F.hash("search"), F.lit(num_blocks))
    first_task = (F.col("shard") - shards.start) * num_blocks
    postings = postings.where(F.col("shard").between(shards[0], shards[-1]))
    task_inputs = [
        queries.withColumn(
            "task",
            F.explode(F.sequence(block, F.lit(num_tasks - 1), F.lit(num_blocks))),
        ),
        postings.withColumn(
            "task", F.explode(F.sequence(first_task, first_task + num_blocks - 1))
        ),
    ]
    rank_partition = partial(best_in_shard, count=count, decimals=SCORE_DECIMALS)
    partitioned = union_all(task_inputs).repartitionById(num_tasks, "task")
    return partitioned.mapInArrow(
        rank_partition, "search BINARY, question_id BIGINT, score DOUBLE"
    )


def _top_k_per_search(scored: DataFrame, count: int) -> DataFrame:
    order = [F.round("score", SCORE_DECIMALS).desc(), "question_id"]
    return top_k_per_group(
        scored.select("search", "question_id", "score"), ["search"], order, count
    )


def _expand_duplicates(
    matches: DataFrame, duplicates: DataFrame, count: int
) -> DataFrame:
    """Add the ``count`` lowest-id duplicates of each matched question, with the same score."""
    first_duplicates = top_k_per_group(duplicates, ["original"], ["question_id"], count)
    duplicate_ids = first_duplicates.groupBy("original").agg(
        F.collect_list("question_id")
    )
    joined = skew_join(
        matches, duplicate_ids.toDF("question_id", "copies"), "question_id", "left"
    )
    ids = F.coalesce(
        F.array_prepend("copies", F.col("question_id")), F.array("question_id")
    )
    return joined.withColumn("question_id", F.explode(ids))
