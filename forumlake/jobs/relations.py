"""Jobs that join forum tables along their relationships, for all source rows.

Each result contains ``source_id``, the id of the source row, and the columns of the target table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import relations
from forumlake.sources.forum import Forum


def user_authored_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user to the questions they wrote."""
    return relations.user_authored_questions(Forum.read(spark, data_dir))


def user_authored_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user to the replies they wrote."""
    return relations.user_authored_replies(Forum.read(spark, data_dir))


def user_followed_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each user to the questions they follow, one row per follow."""
    return relations.user_followed_questions(Forum.read(spark, data_dir))


def question_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each question to its author, with nulls if the author is missing."""
    return relations.question_author(Forum.read(spark, data_dir))


def question_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each question to its replies, at any depth."""
    return relations.question_replies(Forum.read(spark, data_dir))


def question_follower_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each question to its followers, one row per follow."""
    return relations.question_follower_users(Forum.read(spark, data_dir))


def reply_author(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reply to its author, with nulls if the author is missing."""
    return relations.reply_author(Forum.read(spark, data_dir))


def reply_question(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reply to its question, with nulls if the question is missing."""
    return relations.reply_question(Forum.read(spark, data_dir))


def reply_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each reply to its parent, with nulls for a root reply or a missing parent."""
    return relations.reply_parent(Forum.read(spark, data_dir))


def reply_children(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each reply to its direct children."""
    return relations.reply_children(Forum.read(spark, data_dir))
