"""Approximate dashboard metrics computed from fixed-size sketches with small, bounded error."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import estimates
from forumlake.sources.forum import Forum


def approx_author_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct users liked, followed or replied to each author's questions."""
    return estimates.author_reach(Forum.read(spark, data_dir))


def approx_engagement_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate engagement quantiles per question and per user."""
    return estimates.engagement_quantiles(Forum.read(spark, data_dir))


def approx_frequent_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: questions and users that account for at least 0.1% of all likes."""
    return estimates.like_heavy_hitters(Forum.read(spark, data_dir))


def approx_audience_overlap(
    spark: SparkSession, data_dir: str, n: int = 20
) -> DataFrame:
    """Estimate the number of shared likers for each pair of the ``n`` most liked questions."""
    return estimates.audience_overlap(Forum.read(spark, data_dir), n)
