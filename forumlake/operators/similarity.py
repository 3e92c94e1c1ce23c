"""Set similarity over likes: related questions, like rings and suspicious accounts."""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forumlake.operators.lookups import filter_existing_references
from forumlake.operators.metrics import (
    collapse_repeats,
    count_by,
    liked_pairs,
    question_authors,
)
from forumlake.plans.joins import skew_join, tiled_join
from forumlake.plans.near_copies import NearDuplicateSearch
from forumlake.plans.overlap import find_nearest_sets
from forumlake.schema import USERS
from forumlake.sources.forum import Forum

# Minimum liked questions per account, and minimum similarity, to flag two accounts as a ring.
RING_MIN_QUESTIONS = 10
RING_SIMILARITY = Fraction(4, 5)

# Pseudocount added to every account's like total, so that ratios over very few likes score low.
SCORE_SMOOTHING = 10


def related_questions(forum: Forum, count: int = 5, min_shared: int = 2) -> DataFrame:
    """Return, for each question, the ``count`` questions with the most similar sets of likers.

    ``similarity`` is the Jaccard index of the two sets of existing likers. The result is exact.
    """
    likers = liked_pairs(forum).select("question_id", "user_id").toDF("item", "member")
    return find_nearest_sets(likers, count, min_shared).withColumnsRenamed(
        {"item": "question_id", "other": "related_id", "shared": "num_shared"}
    )


def like_ring_pairs(forum: Forum) -> DataFrame:
    """Return every pair of users who liked nearly the same questions, with no false negatives."""
    ring_search = _build_ring_search(forum)
    duplicate_groups = ring_search.copies.where(
        (F.col("item") == F.col("original")) & (F.col("num_copies") > 1)
    )
    pairs = ring_search.pairs().union(
        duplicate_groups.select("item", "original", "size", F.lit(1.0))
    )
    accounts = ring_search.copies.select("original", "item")
    pairs = tiled_join(pairs, accounts.toDF("item", "one"), "item")
    pairs = tiled_join(pairs, accounts.toDF("other", "two"), "other")
    return pairs.where(
        (F.col("item") != F.col("other")) | (F.col("one") < F.col("two"))
    ).select(
        F.least("one", "two").alias("user_a"),
        F.greatest("one", "two").alias("user_b"),
        F.col("shared").alias("num_shared"),
        "similarity",
    )


def like_rings(forum: Forum) -> DataFrame:
    """Return the ring id (lowest user id) and ring size for each user in :func:`like_ring_pairs`.

    A ring is a connected component of those pairs. It is computed without enumerating the pairs,
    and the result has one row per account.
    """
    ring_search = _build_ring_search(forum)
    members = skew_join(ring_search.copies, ring_search.groups(), "original")
    members = members.selectExpr("item AS user_id", "lowest AS ring_id")
    rings = count_by(members, "ring_id", "ring_size").where("ring_size > 1")
    return skew_join(members, rings, "ring_id")


def suspicious_liker_scores(forum: Forum) -> DataFrame:
    """Score every user with at least one like from 0 to 1 for inflating karma and rankings.

    Three signals, each from 0 to 1, are combined as independent probabilities (noisy-OR):

    * ``repeat_score``: the fraction of the account's likes that duplicate an earlier one.
    * ``self_score``: the fraction that are on its own questions.
    * ``ring_score``: 1/2 for one partner in its ring of :func:`like_rings`, 2/3 for two, and so on.

    ``main_signal`` names the strongest signal, and is null if all of them are zero.
    """
    likes = skew_join(
        collapse_repeats(forum.likes), question_authors(forum), "question_id", "left"
    )
    self_likes = F.when(
        F.col("author_id") == F.col("user_id"), F.col("num_rows")
    ).otherwise(0)
    partner_counts = like_rings(forum).selectExpr(
        "user_id", "ring_size - 1 AS num_ring_partners"
    )
    user_stats = (
        likes.groupBy("user_id")
        .agg(
            F.sum("num_rows").alias("num_likes"),
            F.sum(F.col("num_rows") - 1).alias("num_repeats"),
            F.sum(self_likes).alias("num_self_likes"),
        )
        .join(forum.ids(USERS, "user_id"), "user_id")
        .join(partner_counts, "user_id", "left")
        .fillna(0, ["num_ring_partners"])
    )
    smoothed_total = F.col("num_likes") + SCORE_SMOOTHING
    signals = {
        "repeat": F.col("num_repeats") / smoothed_total,
        "self": F.col("num_self_likes") / smoothed_total,
        "ring": F.col("num_ring_partners") / (F.col("num_ring_partners") + 1),
    }
    benign_prob = (
        (1 - signals["repeat"]) * (1 - signals["self"]) * (1 - signals["ring"])
    )
    max_signal = F.nullif(F.greatest(*signals.values()), F.lit(0.0))
    main_signal = F.coalesce(
        *(F.when(signal == max_signal, name) for name, signal in signals.items())
    )
    return user_stats.select(
        "*",
        *(signal.alias(f"{name}_score") for name, signal in signals.items()),
        (1 - benign_prob).alias("score"),
        main_signal.alias("main_signal"),
    )


def _build_ring_search(forum: Forum) -> NearDuplicateSearch:
    pairs = filter_existing_references(
        collapse_repeats(forum.likes), "user_id", forum, USERS
    )
    user_likes = pairs.select("user_id", "question_id").toDF("item", "member")
    return NearDuplicateSearch(user_likes, RING_SIMILARITY, RING_MIN_QUESTIONS)
