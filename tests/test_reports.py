"""Tests for counts, rankings and feeds, using edge cases where their rules differ."""

from __future__ import annotations

import pytest

from forumlake.operators import metrics, rankings, summaries
from tests.support import create_garden_forum, collect_sorted_rows


def collect_ranking(ranking_df, count="num_likes"):
    return [(row.place, row.id, row[count]) for row in ranking_df.collect()]


def test_average_karma_measures_likes_given_and_is_null_without_likes(spark):
    forum = create_garden_forum(spark, users=[(4, "Dee", "Lake")])
    assert collect_sorted_rows(metrics.average_karma(forum)) == [
        (1, 1.0),
        (2, 1.0),
        (3, 4.5),
        (4, None),
    ]
    assert collect_sorted_rows(metrics.average_karma(forum, 3)) == [(3, 4.5)]


def test_karma_received_measures_likes_on_authored_questions(spark):
    received_df = metrics.karma_received(
        create_garden_forum(spark, users=[(4, "Dee", "Lake")])
    )
    assert collect_sorted_rows(received_df)[2:] == [
        (3, 1, 10, 8, 10.0),
        (4, 0, 0, 0, None),
    ]


def test_likes_of_missing_question_count_only_toward_karma(spark):
    forum = create_garden_forum(spark, question_likes=[(15, 1, 99), (16, 1, 99)])
    assert collect_sorted_rows(metrics.average_karma(forum, 1)) == [(1, 1.25)]
    assert collect_sorted_rows(metrics.num_likes(forum)) == [(1, 2), (2, 10), (3, 2)]
    assert collect_sorted_rows(rankings.most_liked_questions(forum), "id") == [
        (1,),
        (2,),
        (3,),
    ]


def test_like_by_missing_user_counts_only_toward_ranking(spark):
    forum = create_garden_forum(spark, question_likes=[(15, 99, 3)])
    assert collect_sorted_rows(metrics.num_likes(forum, 3)) == [(3, 2)]
    assert collect_ranking(rankings.most_liked_questions(forum, 2)) == [
        (1, 2, 10),
        (2, 3, 3),
    ]


@pytest.mark.parametrize("n", [0, 1, 2, 100, rankings.MAX_MERGED_TOP_N + 1, -1])
def test_top_n_is_prefix_of_full_ranking(spark, n):
    forum = create_garden_forum(spark, questions=[(4, "Nobody likes this", "", 1)])
    full_ranking = [(1, 2, 10), (2, 1, 2), (3, 3, 2)]
    assert (
        collect_ranking(rankings.most_liked_questions(forum, n))
        == full_ranking[: None if n < 0 else n]
    )


def test_ranking_counts_duplicate_follows(spark):
    forum = create_garden_forum(spark, question_followers=[(8, 3, 3), (9, 3, 3)])
    ranking_df = rankings.most_followed_questions(forum, 2)
    assert collect_ranking(ranking_df, "num_followers") == [(1, 3, 4), (2, 1, 3)]


def test_follower_feed_excludes_own_replies_before_limit(spark):
    own_replies = [(reply_id, "Me again", None, 1, 3) for reply_id in range(10, 40)]
    feed_df = summaries.follower_feed(
        create_garden_forum(spark, replies=own_replies), length=2
    )
    assert collect_sorted_rows(feed_df, "user_id", "place", "reply_id") == [
        (1, 1, 39),
        (1, 2, 38),
        (2, 1, 39),
        (2, 2, 38),
        (3, 1, 1),
    ]


def test_unanswered_questions_ignores_self_replies_and_self_follows(spark):
    forum = create_garden_forum(
        spark,
        replies=[(4, "Anyone?", None, 3, 1)],
        question_followers=[(8, 3, 1), (9, 3, 2), (10, 3, 99)],
    )
    unanswered_df = summaries.unanswered_questions(forum)
    assert collect_sorted_rows(unanswered_df) == [
        (3, "Which soil suits basil?", 1, 1, 2)
    ]
