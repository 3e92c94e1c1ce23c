"""Build a SparkSession with the library's recommended settings. Any other session also works."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # AQE splits skewed join partitions at runtime; see forumlake.plans.joins.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Partitions are compared by compressed size, and the rows of one hot key compress very well.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Iterative jobs reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a call site for every column expression slows the planning of iterative jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forumlake").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
