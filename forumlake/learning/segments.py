"""User segmentation with k-means on question, reply, follow and like counts."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.functions.values import has_multiple_values
from forumlake.operators.metrics import count_by
from forumlake.plans.staging import stage_and_measure
from forumlake.schema import USERS
from forumlake.sources.forum import Forum

NUM_SEGMENTS = 5
ACTIVITY_COLUMNS = ["num_questions", "num_replies", "num_follows", "num_likes"]


def count_user_activity(forum: Forum) -> DataFrame:
    """Count each user's questions, replies, follows and likes."""
    question_authors = forum.questions.select(F.col("author_id").alias("user_id"))
    users = forum.ids(USERS, "user_id")
    for name, df in zip(
        ACTIVITY_COLUMNS, (question_authors, forum.replies, forum.follows, forum.likes)
    ):
        users = users.join(count_by(df, "user_id", name), "user_id", "left")
    return users.fillna(0, ACTIVITY_COLUMNS)


def segment_users(
    activity: DataFrame, num_segments: int = NUM_SEGMENTS, seed: int = 1
) -> DataFrame:
    """Add a ``segment`` to each row of :func:`count_user_activity` by clustering ``ln(1 + count)``.

    Many users have identical counts, so the model is fitted on distinct points weighted by frequency.
    """
    activity, stats = stage_and_measure(
        activity, two_points=has_multiple_values(F.xxhash64(*ACTIVITY_COLUMNS))
    )
    if not stats["two_points"]:
        return activity.withColumn("segment", F.lit(0))
    features = array_to_vector(
        F.array(*(F.log1p(name) for name in ACTIVITY_COLUMNS))
    ).alias("features")
    weighted_points = (
        activity.groupBy(ACTIVITY_COLUMNS).count().select(features, "count")
    )
    kmeans = KMeans(
        k=num_segments,
        weightCol="count",
        maxIter=50,
        tol=0.005,
        seed=seed,
        predictionCol="segment",
    )
    return (
        kmeans.fit(weighted_points)
        .transform(activity.select("*", features))
        .drop("features")
    )


def describe_segments(segmented_users: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, the mean ``ln(1 + count)`` of each activity."""
    centroid_columns = [
        F.avg(F.log1p(name)).alias(name.replace("num_", "centre_"))
        for name in ACTIVITY_COLUMNS
    ]
    return segmented_users.groupBy("segment").agg(
        F.count("*").alias("num_users"), *centroid_columns
    )
