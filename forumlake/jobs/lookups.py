"""Batch lookup jobs for the requests in ``lookup_calls``.

Each job handles the calls whose ``finder`` matches the job name. Duplicate requests add no rows,
and requests with a null, unknown or unparseable argument return no matches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.operators import lookups, relations
from forumlake.sources.feeds import LOOKUP_CALLS, read_feed
from forumlake.sources.forum import Forum


def find_by_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the requested rows in any table by primary key."""
    requests_df = _read_lookup_calls(spark, data_dir, "find_by_id")
    return lookups.answer_id_requests(Forum.read(spark, data_dir), requests_df)


def find_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each (table, column, value) request to its matching rows."""
    requests_df = _read_lookup_calls(spark, data_dir, "find_by_column")
    return lookups.answer_column_requests(Forum.read(spark, data_dir), requests_df)


def find_users_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users that match a request on both first and last name."""
    requests_df = _read_lookup_calls(spark, data_dir, "find_users_by_name")
    return lookups.answer_name_requests(Forum.read(spark, data_dir), requests_df)


def find_questions_by_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the questions written by the requested authors."""
    ids_df = _read_lookup_calls(spark, data_dir, "find_questions_by_author").select(
        "user_id"
    )
    return lookups.find_questions_by_author(Forum.read(spark, data_dir), ids_df)


def find_replies_by_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the replies to the requested questions."""
    ids_df = _read_lookup_calls(spark, data_dir, "find_replies_by_question").select(
        "question_id"
    )
    return lookups.find_replies_by_question(Forum.read(spark, data_dir), ids_df)


def find_replies_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the replies written by the requested users."""
    ids_df = _read_lookup_calls(spark, data_dir, "find_replies_by_user").select(
        "user_id"
    )
    return lookups.find_replies_by_user(Forum.read(spark, data_dir), ids_df)


def followers_of_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the followers of each requested question, one row per follow."""
    ids_df = _read_lookup_calls(spark, data_dir, "followers_of_question").select(
        "question_id"
    )
    return relations.followers_of_question(Forum.read(spark, data_dir), ids_df)


def questions_followed_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions that each requested user follows, one row per follow."""
    ids_df = _read_lookup_calls(spark, data_dir, "questions_followed_by_user").select(
        "user_id"
    )
    return relations.questions_followed_by_user(Forum.read(spark, data_dir), ids_df)


def likers_of_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the likers of each requested question, one row per like."""
    ids_df = _read_lookup_calls(spark, data_dir, "likers_of_question").select(
        "question_id"
    )
    return relations.likers_of_question(Forum.read(spark, data_dir), ids_df)


def questions_liked_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the questions that each requested user liked, one row per like."""
    ids_df = _read_lookup_calls(spark, data_dir, "questions_liked_by_user").select(
        "user_id"
    )
    return relations.questions_liked_by_user(Forum.read(spark, data_dir), ids_df)


def _read_lookup_calls(spark: SparkSession, data_dir: str, finder: str) -> DataFrame:
    return read_feed(spark, data_dir, LOOKUP_CALLS).where(F.col("finder") == finder)
