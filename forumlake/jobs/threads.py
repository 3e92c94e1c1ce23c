"""Jobs that analyse the structure of reply trees of arbitrary depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import threads
from forumlake.sources.forum import Forum


def reply_roots_and_depths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root of each reply's tree and the reply's depth below that root."""
    return threads.roots_and_depths(Forum.read(spark, data_dir).replies)


def reply_subtree_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each reply's subtree, which is shown when a thread is collapsed."""
    return threads.subtree_sizes(Forum.read(spark, data_dir).replies)


def reply_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cycles that edits have introduced in the reply graph, so they can be fixed."""
    return threads.find_reply_cycles(Forum.read(spark, data_dir).replies)


def thread_display_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reply's display position and indentation level on its question's page."""
    return threads.display_order(Forum.read(spark, data_dir).replies)
