"""Question rankings by likes or follows.

All stored edges are counted, including duplicates and edges from missing users. Questions without
edges are not ranked, and ties are broken by ascending id. Edges are aggregated before any join,
so each task emits only one row for a hot question.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.metrics import count_by
from forumlake.plans.combining import union_labelled
from forumlake.plans.ordering import number_rows, top_k_per_group, top_k_rows
from forumlake.schema import FOLLOWS, LIKES, QUESTIONS, USERS, Table
from forumlake.sources.forum import Forum

# Larger top-N results are ranked across many tasks instead of being merged in a single task.
MAX_MERGED_TOP_N = 1000


def most_followed_questions(forum: Forum, n: int = 10) -> DataFrame:
    """Return the ``n`` most followed questions in rank order, or all if ``n`` is negative."""
    return _top_questions(forum, FOLLOWS, n).withColumnRenamed(
        "num_edges", "num_followers"
    )


def most_liked_questions(forum: Forum, n: int = 10) -> DataFrame:
    """Return the ``n`` most liked questions in rank order, or all if ``n`` is negative."""
    return _top_questions(forum, LIKES, n).withColumnRenamed("num_edges", "num_likes")


def top_question_ids(forum: Forum, edge_table: Table, n: int) -> DataFrame:
    """Return ``question_id``, ``num_edges`` and ``place`` of the top ``n``, or all if negative."""
    counts = _edge_counts(forum, edge_table)
    order_by = [F.desc("num_edges"), "question_id"]
    if 0 <= n <= MAX_MERGED_TOP_N:
        return top_k_rows(counts, order_by, n)
    ranked_df = number_rows(counts, order_by, "place")
    top_df = ranked_df if n < 0 else ranked_df.where(F.col("place") <= n)
    return top_df.withColumn("place", F.col("place").cast("int"))


def full_question_ranking(forum: Forum) -> DataFrame:
    """Return the like and follow counts and ranks of every liked or followed question."""
    counts = {
        "likes": _edge_counts(forum, LIKES),
        "follows": _edge_counts(forum, FOLLOWS),
    }
    order_by = [F.desc("num_edges"), "question_id"]
    ranked_df = number_rows(
        union_labelled(counts, "ranking"), order_by, "place", ["ranking"]
    )
    is_like_ranking = F.col("ranking") == "likes"
    return ranked_df.groupBy("question_id").agg(
        F.max(F.when(is_like_ranking, F.col("num_edges")).otherwise(0)).alias(
            "num_likes"
        ),
        F.max(F.when(is_like_ranking, F.col("place"))).alias("like_place"),
        F.max(F.when(~is_like_ranking, F.col("num_edges")).otherwise(0)).alias(
            "num_followers"
        ),
        F.max(F.when(~is_like_ranking, F.col("place"))).alias("follow_place"),
    )


def top_questions_per_author(forum: Forum, n: int = 3) -> DataFrame:
    """Return the ``n`` most liked questions for each existing author."""
    questions = forum.questions.select(
        F.col("id").alias("question_id"), "title", "author_id"
    )
    liked_questions = questions.join(
        count_by(forum.likes, "question_id", "num_likes"), "question_id"
    )
    top_df = top_k_per_group(
        liked_questions, ["author_id"], [F.desc("num_likes"), "question_id"], n
    )
    return top_df.join(forum.ids(USERS, "author_id"), "author_id", "left_semi").select(
        "author_id", "place", "question_id", "title", "num_likes"
    )


def _edge_counts(forum: Forum, edge_table: Table) -> DataFrame:
    counts = count_by(forum[edge_table], "question_id", "num_edges")
    return counts.join(forum.ids(QUESTIONS, "question_id"), "question_id")


def _top_questions(forum: Forum, edge_table: Table, n: int) -> DataFrame:
    """Rank question ids first, then join the full question rows for the top ``n`` only."""
    top_ids = top_question_ids(forum, edge_table, n).withColumnRenamed(
        "question_id", "id"
    )
    top_df = top_ids.join(forum.questions, "id").select(
        "place", *QUESTIONS.columns, "num_edges"
    )
    sorted_df = top_df.orderBy("place")
    # Reapplying the limit lets Spark use a top-K merge instead of a range-partitioned sort.
    return sorted_df.limit(n) if 0 <= n <= MAX_MERGED_TOP_N else sorted_df
