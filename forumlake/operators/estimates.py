"""Approximate statistics from mergeable sketches, whose size does not grow with the data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forumlake.operators.metrics import question_authors
from forumlake.operators.rankings import top_question_ids
from forumlake.plans.combining import union_labelled
from forumlake.plans.joins import skew_join
from forumlake.plans.staging import stage
from forumlake.schema import LIKES, QUESTIONS, USERS, Table
from forumlake.sources.forum import Forum

# Log2 of the sketch sizes, giving standard errors of about 1.1% and 0.6%.
HLL_BITS = 13
THETA_BITS = 15

PER_MILLE = (500, 900, 990, 999)
# A quantile's rank error is at most population / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# Number of pre-aggregation buckets, used where one group would merge a sketch from every task.
MERGE_FAN_IN = 64

_ENGAGEMENT_CHANNELS = ("likes", "follows", "replies")


def author_reach(forum: Forum) -> DataFrame:
    """Estimate the distinct users who engaged with each author's questions, per ``channel``.

    The ``any`` channel is the union of the other three sketches, so it needs no extra scan. Events
    are deduplicated first because the join cannot spread identical rows of a hot (question, user)
    pair across tasks.
    """
    sketches_df = (
        skew_join(
            _union_engagement_events(forum).distinct(),
            question_authors(forum),
            "question_id",
        )
        .groupBy("author_id", "channel")
        .agg(F.hll_sketch_agg("user_id", HLL_BITS).alias("users"))
    )
    channel = F.explode(F.array("channel", F.lit("any"))).alias("channel")
    return (
        sketches_df.select("author_id", channel, "users")
        .groupBy("author_id", "channel")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("users")).alias("approx_users"))
    )


def engagement_quantiles(forum: Forum) -> DataFrame:
    """Estimate the median and tail quantiles of likes, follows and replies per question and user.

    Questions and users with no engagement count as 0.
    """
    events_df = _union_engagement_events(forum)

    def count_engagement(table: Table, key: str) -> DataFrame:
        active_counts_df = events_df.groupBy(key).agg(
            *(
                F.count_if(F.col("channel") == channel).alias(channel)
                for channel in _ENGAGEMENT_CHANNELS
            )
        )
        all_counts_df = (
            forum.ids(table, key).join(active_counts_df, key, "left").fillna(0)
        )
        return all_counts_df.unpivot([], list(_ENGAGEMENT_CHANNELS), "metric", "amount")

    counts_by_entity = {
        "question": count_engagement(QUESTIONS, "question_id"),
        "user": count_engagement(USERS, "user_id"),
    }
    probabilities = [per_mille / 1000 for per_mille in PER_MILLE]
    quantiles = F.percentile_approx("amount", probabilities, QUANTILE_ACCURACY)
    return (
        union_labelled(counts_by_entity, "entity")
        .groupBy("entity", "metric")
        .agg(
            F.count("*").alias("population"),
            F.map_from_arrays(F.lit(list(PER_MILLE)), quantiles).alias("quantiles"),
        )
        .select("*", F.explode("quantiles").alias("per_mille", "approx_count"))
        .select("entity", "metric", "per_mille", "population", "approx_count")
    )


def like_heavy_hitters(forum: Forum, inverse_support: int = 1000) -> DataFrame:
    """Return the questions and users that account for at least ``1 / inverse_support`` of likes.

    A frequent-items sketch finds them in one scan, without a shuffle by id. Its count error is
    less than a quarter of that threshold, so filtering at 75% of the threshold keeps every id that
    meets it and none that falls below half of it.
    """
    max_items_tracked = 12 * inverse_support
    likes_df = forum.likes.withColumnsRenamed(
        {"question_id": "question", "user_id": "user"}
    )
    partial_sketches_df = (
        likes_df.unpivot("id", ["question", "user"], "entity", "entity_id")
        .groupBy("entity", _sketch_merge_bucket())
        .agg(
            F.expr(f"approx_top_k_accumulate(entity_id, {max_items_tracked})").alias(
                "sketch"
            ),
            F.count("*").alias("num_likes"),
        )
    )
    merged_df = partial_sketches_df.groupBy("entity").agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("num_likes").alias("total_likes"),
    )
    top_items = F.inline(
        F.expr(f"approx_top_k_estimate(sketch, {2 * inverse_support})")
    )
    candidates_df = merged_df.select(
        "entity", top_items.alias("entity_id", "approx_likes"), "total_likes"
    )
    return candidates_df.where(
        F.col("approx_likes") >= F.col("total_likes") * 0.75 / inverse_support
    )


def audience_overlap(forum: Forum, count: int = 20) -> DataFrame:
    """Estimate the union and intersection of likers for each pair of the most liked questions.

    Each audience is aggregated into one theta sketch, so only ``count`` sketches are self-joined.
    """
    top_questions_df = top_question_ids(forum, LIKES, count).select(
        "question_id", "place"
    )
    audiences_df = stage(
        skew_join(forum.likes, top_questions_df, "question_id")
        .groupBy("question_id", "place", _sketch_merge_bucket())
        .agg(F.theta_sketch_agg("user_id", THETA_BITS).alias("users"))
        .groupBy("question_id", "place")
        .agg(F.theta_union_agg("users", THETA_BITS).alias("users"))
    )
    higher_ranks = F.explode(F.sequence(F.lit(1), F.col("place") - 1)).alias(
        "rival_place"
    )
    pairs_df = (
        audiences_df.where(F.col("place") > 1)
        .select("*", higher_ranks)
        .join(
            audiences_df.toDF("rival_id", "rival_place", "rival_users"), "rival_place"
        )
    )
    union_size = F.theta_sketch_estimate(
        F.theta_union("users", "rival_users", THETA_BITS)
    )
    intersection_size = F.theta_sketch_estimate(
        F.theta_intersection("users", "rival_users")
    )
    return pairs_df.select(
        F.least("question_id", "rival_id").alias("question_a"),
        F.greatest("question_id", "rival_id").alias("question_b"),
        union_size.alias("approx_union"),
        F.least(intersection_size, union_size).alias("approx_shared"),
    )


def _union_engagement_events(forum: Forum) -> DataFrame:
    dfs_by_channel = dict(
        zip(_ENGAGEMENT_CHANNELS, (forum.likes, forum.follows, forum.replies))
    )
    return union_labelled(dfs_by_channel, "channel").select(
        "channel", "question_id", "user_id"
    )


def _sketch_merge_bucket() -> Column:
    """Bucket likes by ``id`` range, so that each task builds only a few partial sketches."""
    return F.pmod(F.shiftright("id", 24), F.lit(MERGE_FAN_IN)).alias("part")
