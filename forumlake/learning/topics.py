"""Topic clustering of questions with spherical k-means on TF-IDF vectors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import IDF, HashingTF
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.text import words
from forumlake.learning.directions import cluster_directions
from forumlake.plans.joins import repartition_if_small
from forumlake.plans.ordering import top_k_per_group
from forumlake.plans.staging import stage, stage_and_measure

NUM_TOPICS = 12
# Number of feature hashing dimensions, which bounds the size of the centroids.
NUM_FEATURES = 2**14
NUM_TOP_WORDS = 10


@dataclass(frozen=True)
class TopicAssignments:
    """Questions with their distinct ``words`` and their ``topic``.

    The topic is null for a question with no words, and 0 if none of its words is informative.
    """

    worded: DataFrame

    @property
    def assigned(self) -> DataFrame:
        return self.worded.select("question_id", "author_id", "num_words", "topic")

    def describe(self) -> DataFrame:
        """Return each topic's size and top words: those frequent in the topic and rare elsewhere."""
        # Append a null sentinel word to each question so the same aggregation yields topic sizes.
        word = F.explode(F.array_append("words", F.lit(None).cast("string"))).alias(
            "word"
        )
        grouped = (
            self.worded.where("num_words > 0")
            .select("topic", word)
            .groupBy("topic", "word")
        )
        counts = stage(grouped.agg(F.count("*").alias("num_questions")))
        topic_share = F.col("num_questions") / F.sum("num_questions").over(
            Window.partitionBy("word")
        )
        scored = counts.dropna().withColumn(
            "score", F.col("num_questions") * topic_share**2
        )
        top_words = (
            top_k_per_group(scored, ["topic"], [F.desc("score"), "word"], NUM_TOP_WORDS)
            .groupBy("topic")
            .agg(F.sort_array(F.collect_list(F.struct("place", "word")))["word"])
        )
        topic_sizes = counts.where(F.isnull("word")).drop("word")
        return topic_sizes.join(top_words.toDF("topic", "telling_words"), "topic")


def assign_topics(
    questions: DataFrame,
    train_filter: Column | None = None,
    num_topics: int = NUM_TOPICS,
    seed: int = 1,
) -> TopicAssignments:
    """Assign topics to all questions, training on the rows matching ``train_filter`` (default: all).

    The vocabulary size is not capped. Text is tokenized and hashed as it is read.
    """
    tokenized = repartition_if_small(questions).select(
        F.col("id").alias("question_id"),
        "author_id",
        words("title", "body").alias("words"),
        (F.lit(True) if train_filter is None else train_filter).alias("teaches"),
    )
    hashing_tf = HashingTF(
        inputCol="words", outputCol="counts", numFeatures=NUM_FEATURES
    )
    summary_columns = {
        "num_words": F.size("words").cast("bigint"),
        "words": F.array_distinct("words"),
    }
    term_counts, stats = stage_and_measure(
        hashing_tf.transform(tokenized).withColumns(summary_columns),
        teachers=F.count_if("teaches"),
    )
    if stats["teachers"]:
        idf_model = IDF(inputCol="counts", outputCol="features").fit(
            term_counts.where("teaches")
        )
        vectors = idf_model.transform(term_counts)
        clustered = cluster_directions(
            vectors, "question_id", num_topics, seed, F.col("teaches")
        )
    else:
        clustered = term_counts.withColumn("cluster", F.lit(0))
    return TopicAssignments(
        clustered.withColumn("topic", F.when(F.col("num_words") > 0, F.col("cluster")))
    )
