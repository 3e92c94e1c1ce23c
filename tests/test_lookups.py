"""Tests for lookups and relations, using a forum small enough to verify by hand."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from forumlake import LIKES, REPLIES, USERS, Forum
from forumlake.operators import lookups, metrics, relations
from tests.support import create_df, create_garden_forum, collect_sorted_rows


@pytest.fixture(scope="module")
def forum(spark):
    return create_garden_forum(spark)


def test_find_by_id_accepts_scalar_list_or_dataframe(spark, forum):
    ids_df = create_df(spark, "anything INT", [(2,), (2,), (99,), (None,)])
    for ids in (2, [2, 2, 99], ids_df):
        assert collect_sorted_rows(lookups.find_by_id(forum, USERS, ids)) == [
            (2, "Bo", "Rivers")
        ]


@pytest.mark.parametrize("ids", [99, [], None])
def test_unknown_or_missing_ids_return_no_rows(forum, ids):
    assert lookups.find_by_id(forum, USERS, ids).isEmpty()


def test_find_by_id_rejects_string_argument(forum):
    with pytest.raises(TypeError):
        lookups.find_by_id(forum, USERS, "12")


@pytest.mark.parametrize("value", [1, "1", " 1 ", "+1", "001"])
def test_integer_column_matches_equivalent_representations(forum, value):
    assert collect_sorted_rows(
        lookups.find_by_column(forum, REPLIES, "parent_id", value), "id"
    ) == [(2,)]


@pytest.mark.parametrize(
    "value", ["abc", 1.5, "1.0", "", "1\n", "\t1", "１", 2**64 + 1, None]
)
def test_integer_column_does_not_match_invalid_values(forum, value):
    assert lookups.find_by_column(forum, REPLIES, "parent_id", value).isEmpty()


# The first value is a synthetic SQL injection payload.
@pytest.mark.parametrize("value", ["x' OR '1'='1", "bo", "Bo ", "B%"])
def test_string_column_requires_exact_match(forum, value):
    assert lookups.find_by_column(forum, USERS, "fname", value).isEmpty()


def test_unknown_column_error_includes_column_name(forum):
    with pytest.raises(ValueError, match="question_likes has no column 'user'"):
        lookups.find_by_column(forum, LIKES, "user", 1)


def test_name_lookup_returns_all_users_matching_first_and_last_name(spark):
    forum = create_garden_forum(spark, users=[(4, "Bo", "Rivers")])
    assert collect_sorted_rows(
        lookups.find_users_by_name(forum, "Bo", "Rivers"), "id"
    ) == [(2,), (4,)]
    assert lookups.find_users_by_name(forum, "Bo", "Stone").isEmpty()


@pytest.mark.parametrize(
    ("find", "argument", "ids"),
    [
        (lookups.find_questions_by_author, 3, [2]),
        (lookups.find_replies_by_question, 1, [1, 2]),
        (lookups.find_replies_by_question, 3, []),
        (lookups.find_replies_by_user, 2, [3]),
        (relations.followers_of_question, 3, [2, 3]),
        (relations.questions_followed_by_user, 3, [1, 3]),
        (relations.likers_of_question, 2, [1, 2] + [3] * 8),
        (relations.questions_liked_by_user, 3, [2] * 8 + [3]),
    ],
)
def test_finders_return_one_row_per_match(forum, find, argument, ids):
    assert [row[0] for row in collect_sorted_rows(find(forum, argument), "id")] == ids


@pytest.mark.parametrize(
    ("follow", "links"),
    [
        (relations.user_authored_questions, {1: [3], 2: [1], 3: [2]}),
        (relations.user_authored_replies, {1: [1], 2: [3], 3: [2]}),
        (relations.user_followed_questions, {1: [1, 2], 2: [1, 2, 3], 3: [1, 3]}),
        (relations.question_author, {1: [2], 2: [3], 3: [1]}),
        (relations.question_replies, {1: [1, 2], 2: [3]}),
        (relations.question_follower_users, {1: [1, 2, 3], 2: [1, 2], 3: [2, 3]}),
        (relations.reply_author, {1: [1], 2: [3], 3: [2]}),
        (relations.reply_question, {1: [1], 2: [1], 3: [2]}),
        (relations.reply_parent, {1: [None], 2: [1], 3: [None]}),
        (relations.reply_children, {1: [2]}),
    ],
)
def test_relations_with_and_without_id_filter(forum, follow, links):
    pairs = [
        (source, target) for source, targets in links.items() for target in targets
    ]
    assert collect_sorted_rows(follow(forum), "source_id", "id") == pairs
    assert collect_sorted_rows(follow(forum, 1), "source_id", "id") == [
        (1, target) for target in links[1]
    ]


def test_relation_filters_by_id_zero(spark):
    forum = create_garden_forum(spark, replies=[(0, "First!", 3, 2, 1)])
    assert collect_sorted_rows(relations.reply_parent(forum, 0), "source_id", "id") == [
        (0, 3)
    ]


def test_missing_target_returns_nulls_including_its_id(spark):
    forum = create_garden_forum(spark, replies=[(4, "Hello?", 99, 1, 1)])
    assert collect_sorted_rows(relations.reply_parent(forum, 4)) == [
        (4, None, None, None, None, None)
    ]


id_strategy = st.integers(-2, 8)


@given(parents=st.dictionaries(id_strategy, st.none() | id_strategy, min_size=4))
def test_parents_and_children_are_inverses(spark, parents):
    replies_df = create_df(
        spark,
        "replies",
        [(reply_id, "", parent_id, 1, 1) for reply_id, parent_id in parents.items()],
    )
    forum = Forum.of({REPLIES: replies_df})
    parent_child_pairs = collect_sorted_rows(
        relations.reply_parent(forum).dropna(subset="id"), "id", "source_id"
    )
    assert parent_child_pairs == collect_sorted_rows(
        relations.reply_children(forum), "source_id", "id"
    )


@given(pairs=st.lists(st.tuples(id_strategy, id_strategy), min_size=10))
def test_num_likes_equals_liker_row_count(spark, pairs):
    forum = create_garden_forum(
        spark, question_likes=[(100 + i, *pair) for i, pair in enumerate(pairs)]
    )
    likers_df = relations.likers_of_question(forum, forum.questions.select("id"))
    assert collect_sorted_rows(
        likers_df.groupBy("question_id").count()
    ) == collect_sorted_rows(metrics.num_likes(forum))
