"""Graph and similarity analysis of replies and likes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from forumlake.operators import similarity, social
from forumlake.plans.sizing import sized_session
from forumlake.sources.forum import Forum


def reply_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the replies in each direction between pairs of users."""
    return social.reply_interactions(Forum.read(spark, data_dir))


def conversation_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into the connected components of the reply graph."""
    return social.conversation_groups(Forum.read(spark, data_dir))


def user_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of users who mostly reply to each other."""
    return social.user_communities(Forum.read(spark, data_dir))


def user_reputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score users by PageRank on the like graph, so likes from popular authors weigh more."""
    return social.user_reputation(Forum.read(spark, data_dir))


def related_questions(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Find the top ``n`` related questions for each question, by similarity of their likers."""
    session = sized_session(spark, Forum.read(spark, data_dir).likes.count())
    return similarity.related_questions(Forum.read(session, data_dir), n)


def like_ring_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of accounts whose likes are similar enough to suggest a voting ring."""
    return similarity.like_ring_pairs(Forum.read(spark, data_dir))


def like_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts with near-identical likes into voting rings for moderator review."""
    return similarity.like_rings(Forum.read(spark, data_dir))


def suspicious_liker_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each liker on duplicate likes, self-likes and coordinated likes, with the evidence."""
    return similarity.suspicious_liker_scores(Forum.read(spark, data_dir))
