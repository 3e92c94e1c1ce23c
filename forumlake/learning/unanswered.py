"""Predict whether a question stays unanswered, using logistic regression on its title and body."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from forumlake.functions.text import words
from forumlake.plans.staging import stage_and_measure

NUM_FEATURES = 2**15
# L2 penalty weight. It is divided by the training row count, so its effect shrinks with more data.
REGULARIZATION_STRENGTH = 100
# Number of probability bins used to approximate the ROC curve.
NUM_ROC_BINS = 10_000


def fit_unanswered(
    labelled_questions: DataFrame, model_dir: str
) -> LogisticRegressionModel:
    """Fit a model of ``unanswered`` on the words, length and question marks of ``title`` and ``body``.

    The model is saved to ``model_dir``, which must not exist yet, and then reloaded. Reloading drops
    the training summary, which cannot be serialized for tasks.
    """
    # Add one empty question per class so the fit is defined even if a class is missing.
    dummy_examples = labelled_questions.sparkSession.range(
        2, numPartitions=1
    ).selectExpr("''", "''", "id = 1")
    examples = labelled_questions.select("title", "body", "unanswered").union(
        dummy_examples
    )
    label = F.col("unanswered").cast("double").alias("label")
    examples, stats = stage_and_measure(
        _add_features(examples).select("features", label), rows=F.count("*")
    )
    regression = LogisticRegression(
        regParam=REGULARIZATION_STRENGTH / stats["rows"],
        standardization=False,
        maxIter=60,
        tol=1e-4,
        probabilityCol="chances",
    )
    regression.fit(examples).save(model_dir)
    return LogisticRegressionModel.load(model_dir)


def score_unanswered(model: LogisticRegressionModel, questions: DataFrame) -> DataFrame:
    """Add a ``probability`` to rows with ``title`` and ``body``, including unseen questions."""
    scored = model.transform(_add_features(questions))
    return scored.select(
        *questions.columns, vector_to_array("chances")[1].alias("probability")
    )


def evaluate_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row of metrics: question count, ROC AUC, and actual and predicted unanswered rates."""
    bins = predictions.groupBy(
        F.floor(F.col("probability") * NUM_ROC_BINS).alias("step")
    ).agg(
        F.count_if("unanswered").alias("positives"),
        F.count_if(~F.col("unanswered")).alias("negatives"),
        F.sum("probability").alias("expected"),
    )
    negatives_below = (
        F.sum("negatives").over(Window.orderBy("step")) - F.col("negatives") / 2
    )
    positives = F.sum("positives")
    negatives = F.sum("negatives")
    total = positives + negatives
    return bins.withColumn("wins", F.col("positives") * negatives_below).agg(
        F.coalesce(total, F.lit(0)).alias("num_questions"),
        F.try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
            "roc_area"
        ),
        (positives / total).alias("unanswered_share"),
        (F.sum("expected") / total).alias("mean_probability"),
    )


def _add_features(questions: DataFrame) -> DataFrame:
    tokens = F.concat(
        words("title", "body"),
        _build_shape_tokens("title"),
        _build_shape_tokens("body"),
    )
    hashing_tf = HashingTF(
        inputCol="tokens", outputCol="features", numFeatures=NUM_FEATURES
    )
    return hashing_tf.setBinary(True).transform(questions.withColumn("tokens", tokens))


def _build_shape_tokens(text_col: str) -> Column:
    """Build one token per log-length bucket up to the text's length, plus a question mark indicator."""
    buckets = F.sequence(F.lit(0), F.floor(4 * F.log1p(F.length(text_col))))
    length_tokens = F.transform(
        buckets, lambda bucket: F.format_string(f"{text_col} length %d", bucket)
    )
    return F.array_append(
        length_tokens,
        F.format_string(f"{text_col} asks %b", F.col(text_col).contains("?")),
    )
