"""Full table scans that apply the declared schema, without transforming or filtering any rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.sources.forum import Forum


def scan_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all users."""
    return Forum.read(spark, data_dir).users


def scan_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all questions."""
    return Forum.read(spark, data_dir).questions


def scan_question_followers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all follows."""
    return Forum.read(spark, data_dir).follows


def scan_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all replies."""
    return Forum.read(spark, data_dir).replies


def scan_question_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all likes."""
    return Forum.read(spark, data_dir).likes
