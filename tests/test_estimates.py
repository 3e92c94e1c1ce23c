"""Test sketch estimates against exact counts, at cardinalities that force approximation."""

from __future__ import annotations

import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from forumlake.jobs import estimates
from tests.support import collect_sorted_rows, write_data_dir

NUM_USERS = 120_000
NUM_QUESTIONS = 30_000


@pytest.fixture(scope="module")
def activity():
    """Return heavy-tailed (user, question) pairs per channel, a few with dangling foreign keys."""
    rng = random.Random(5)

    def sample_pair():
        user = rng.choice(
            [rng.randrange(NUM_USERS + 99)] * 5 + [int(rng.paretovariate(0.6))]
        )
        return user, rng.choice(
            [1, int(rng.paretovariate(0.7)), rng.randrange(NUM_QUESTIONS + 99)]
        )

    sizes = {"likes": 400_000, "follows": 40_000, "replies": 10_000}
    return {
        channel: [sample_pair() for _ in range(size)] for channel, size in sizes.items()
    }


def get_author_id(question_id):
    return question_id % 300


@pytest.fixture(scope="module")
def data(activity, tmp_path_factory):
    likes, follows, replies = (enumerate(pairs) for pairs in activity.values())
    tables = {
        "users": [(user, "", "") for user in range(NUM_USERS)],
        "questions": [
            (question, "", "", get_author_id(question))
            for question in range(NUM_QUESTIONS)
        ],
        "question_likes": [(i * 300, user, question) for i, (user, question) in likes],
        "question_followers": [(i, question, user) for i, (user, question) in follows],
        "replies": [(i, "", None, question, user) for i, (user, question) in replies],
    }
    return write_data_dir(tmp_path_factory.mktemp("large"), tables)


def test_author_reach(spark, data, activity):
    reached_users = defaultdict(set)
    for channel, pairs in activity.items():
        for user, question in pairs:
            if question < NUM_QUESTIONS:
                reached_users[get_author_id(question), channel].add(user)
                reached_users[get_author_id(question), "any"].add(user)
    rows = collect_sorted_rows(estimates.approx_author_reach(spark, data))
    assert [row[:2] for row in rows] == sorted(reached_users)
    for author, channel, estimate in rows:
        assert estimate == pytest.approx(
            len(reached_users[author, channel]), rel=0.05, abs=1
        )


def test_engagement_quantiles(spark, data, activity):
    rows = collect_sorted_rows(estimates.approx_engagement_quantiles(spark, data))
    assert len(rows) == 24
    for entity, metric, per_mille, population, estimate in rows:
        key_index, size = (0, NUM_USERS) if entity == "user" else (1, NUM_QUESTIONS)
        counts = Counter(pair[key_index] for pair in activity[metric])
        sorted_counts = sorted(counts[entity_id] for entity_id in range(size))
        rank = size * per_mille // 1000
        tolerance = size // 2000
        assert population == size
        assert estimate in sorted_counts[rank - tolerance - 1 : rank + tolerance]


def test_frequent_likes(spark, data, activity):
    total = len(activity["likes"])
    counts = Counter(
        key for pair in activity["likes"] for key in zip(("user", "question"), pair)
    )
    rows = collect_sorted_rows(estimates.approx_frequent_likes(spark, data))
    assert {row[:2] for row in rows} >= {
        key for key in counts if counts[key] >= total / 1000
    }
    for entity, entity_id, estimate, total_likes in rows:
        assert total_likes == total
        assert counts[entity, entity_id] >= total / 2000
        assert estimate == pytest.approx(counts[entity, entity_id], abs=total / 4000)


def test_audience_overlap(spark, data, activity):
    counts, audiences = Counter(), defaultdict(set)
    for user, question in activity["likes"]:
        counts[question] += question < NUM_QUESTIONS
        audiences[question].add(user)
    top_questions = sorted(counts, key=lambda question: (-counts[question], question))[
        :20
    ]
    rows = collect_sorted_rows(estimates.approx_audience_overlap(spark, data))
    assert [row[:2] for row in rows] == list(combinations(sorted(top_questions), 2))
    for left_id, right_id, approx_union, approx_shared in rows:
        union = audiences[left_id] | audiences[right_id]
        shared = audiences[left_id] & audiences[right_id]
        assert approx_union == pytest.approx(len(union), rel=0.03)
        assert approx_shared == pytest.approx(len(shared), abs=0.03 * len(union))
        assert 0 <= approx_shared <= approx_union
