"""Tests against hand-computed results, to catch bugs shared by a job and its reference SQL."""

from __future__ import annotations

from datetime import date, datetime, timedelta

import pytest

from forumlake.jobs.catalog import JOBS
from tests.awkward_forum import START
from tests.support import (
    GARDEN_TABLES,
    collect_sorted_rows,
    precompute_in_parallel,
    write_data_dir,
)

ROSES, LEAVES, BASIL = (question[1] for question in GARDEN_TABLES["questions"])


def utc_timestamp_at(hours: float) -> datetime:
    return START + timedelta(hours=hours)


def naive_timestamp_at(hours: float) -> datetime:
    return utc_timestamp_at(hours).replace(tzinfo=None)


def make_lookup_call(
    call_id, finder, table=None, column=None, arg=None, fname=None, lname=None
):
    return (call_id, finder, None, None, table, column, arg, fname, lname)


# Synthetic call logs for the sample gardening forum, which is also synthetic.
CALLS = {
    "user_saves": [
        (1, None, 4, "Too", "Early"),
        (2, None, None, "Dee", "Lake"),
        (3, None, 4, "Dee", "Pond"),
        (4, None, None, None, "Nameless"),
    ],
    "question_saves": [
        (5, utc_timestamp_at(0), 1, "Roses?", "Edited.", 2),
        (6, utc_timestamp_at(30), None, "Mint?", "New.", 3),
    ],
    "reply_saves": [(7, utc_timestamp_at(49), None, "Later.", None, 1, 1)],
    "edge_saves": [
        *[(1, utc_timestamp_at(0.1), "question_likes", None, 1, 3)] * 2,
        (2, utc_timestamp_at(0.9), "question_likes", None, 2, 3),
        (3, utc_timestamp_at(0.5), "question_likes", 1, 1, 2),
        (4, utc_timestamp_at(1), "question_likes", None, None, 2),
        (5, utc_timestamp_at(7), "question_likes", None, 1, 2),
        (6, None, "tags", None, 1, 1),
    ],
    "import_rows": [
        (1, 1, "users", ["Bo", "Brook"]),
        (2, 2, "questions", ["Kale?", "By Bo.", "Bo"]),
        (3, 3, "questions", ["Leek?", "By Bo.", "Bo"]),
        (4, 3, "questions", ["Dill?", "By Ari.", "Ari"]),
        (5, 4, "question_likes", ["1", "2.0"]),
        (6, 5, "questions", ["Rue?", "By nobody.", "Zed"]),
    ],
    "lookup_calls": [
        make_lookup_call(1, "find_by_id", "users", arg=" 02"),
        make_lookup_call(2, "find_by_id", "users", arg="2"),
        make_lookup_call(3, "find_by_id", "replies", arg="2.0"),
        make_lookup_call(4, "find_by_column", "replies", "question_id", "+1"),
        make_lookup_call(5, "find_by_column", "replies", "body", "In late winter."),
        make_lookup_call(6, "find_by_column", "users", "lname", "Stone"),
        make_lookup_call(7, "find_users_by_name", fname="Cam", lname="Fields"),
        make_lookup_call(8, "find_users_by_name", fname="Ari", lname="Rivers"),
    ],
}

# Users 1 and 2 share 9 of 11 liked questions, as do 2 and 3, but 1 and 3 share only 8 of 12.
LIKE_RING_TABLES = GARDEN_TABLES | {
    "users": [*GARDEN_TABLES["users"], (4, "Dee", "Lake")],
    "replies": [
        (1, "Same", None, 1, 1),
        (4, "Same", None, 1, 1),
        (5, "Same ", None, 1, 1),
    ],
    "question_likes": [
        *(
            (100 * user_id + i, user_id, 10 + user_id + i)
            for user_id in (1, 2, 3)
            for i in range(10)
        ),
        *((i, 4, 1) for i in range(10)),
    ],
}
EXPECTED_RING_MEMBER_VALUES = (10, 0, 0, 2, 0, 0, 2 / 3, pytest.approx(2 / 3), "ring")
EXPECTED_RING_RESULTS = {
    "double_posts": [("replies", 4, 1)],
    "like_rings": [(1, 1, 3), (2, 1, 3), (3, 1, 3)],
    "like_ring_pairs": [(1, 2, 9, 9 / 11), (2, 3, 9, 9 / 11)],
    "suspicious_liker_scores": [
        *((user_id, *EXPECTED_RING_MEMBER_VALUES) for user_id in (1, 2, 3)),
        (4, 10, 9, 0, 0, 0.45, 0, 0, pytest.approx(0.45), "repeat"),
    ],
}

EXPECTED_RESULTS = {
    "full_question_ranking": [(1, 2, 2, 3, 1), (2, 10, 1, 2, 2), (3, 2, 3, 2, 3)],
    "top_questions_per_author": [
        (1, 1, 3, BASIL, 2),
        (2, 1, 1, ROSES, 2),
        (3, 1, 2, LEAVES, 10),
    ],
    "question_summary": [
        (1, ROSES, 2, "Bo", "Rivers", 2, 2, 3, 2, 1, 2),
        (2, LEAVES, 3, "Cam", "Fields", 10, 3, 2, 1, 1, 3),
        (3, BASIL, 1, "Ari", "Stone", 2, 2, 2, 0, 0, None),
    ],
    "user_summary": [
        (1, "Ari", "Stone", 1, 1, 2, 3, 1.0),
        (2, "Bo", "Rivers", 1, 1, 3, 2, 1.0),
        (3, "Cam", "Fields", 1, 1, 2, 9, 4.5),
    ],
    "reply_interactions": [(1, 2, 1, 1, 0), (2, 3, 1, 1, 0), (3, 1, 1, 1, 0)],
    "user_retention": [
        (date(2025, 3, 3), 0, 2, 2, 1.0),
        (date(2025, 3, 3), 2, 2, 1, 0.5),
        (date(2025, 3, 4), 0, 1, 1, 1.0),
    ],
    "validate_import_batches": [
        (1, "users", 1, 0, True, None, None),
        (2, "questions", 1, 0, True, None, None),
        (3, "questions", 2, 1, False, 4, "unknown_author"),
        (4, "question_likes", 1, 1, False, 5, "not_integer"),
        (5, "questions", 1, 1, False, 6, "unknown_author"),
    ],
    "insert_with_lookup": [
        (4, 2, "Kale?", "By Bo.", 2),
        (5, 3, "Leek?", "By Bo.", 2),
        (6, 4, "Dill?", "By Ari.", 1),
    ],
    "save_outcomes": [
        ("edge_saves", 1, "inserted", 15),
        ("edge_saves", 2, "inserted", 16),
        ("edge_saves", 3, "updated", 1),
        ("edge_saves", 4, "rejected", None),
        ("edge_saves", 5, "inserted", 17),
        ("edge_saves", 6, "rejected", None),
        ("question_saves", 5, "updated", 1),
        ("question_saves", 6, "inserted", 4),
        ("reply_saves", 7, "inserted", 4),
        ("user_saves", 1, "ignored", 4),
        ("user_saves", 2, "inserted", 4),
        ("user_saves", 3, "updated", 4),
        ("user_saves", 4, "rejected", None),
    ],
    "question_history": [
        (1, 1, None, 5, ROSES, "Mine are overgrown.", 2),
        (1, 2, 5, None, "Roses?", "Edited.", 2),
        (2, 1, None, None, LEAVES, "I water daily.", 3),
        (3, 1, None, None, BASIL, "It grows indoors.", 1),
        (4, 1, 6, None, "Mint?", "New.", 3),
    ],
    "find_by_id": [("users", 2, "Bo", "Rivers", *[None] * 6)],
    "find_by_column": [
        (
            "replies",
            "question_id",
            "+1",
            1,
            *[None] * 3,
            "In late winter. ",
            None,
            None,
            1,
            1,
        ),
        (
            "replies",
            "question_id",
            "+1",
            2,
            *[None] * 3,
            "Even after a frost?",
            None,
            1,
            1,
            3,
        ),
        ("users", "lname", "Stone", 1, "Ari", "Stone", *[None] * 6),
    ],
    "find_users_by_name": [(3, "Cam", "Fields")],
    "stream_num_likes": [(1, 2), (2, 10), (3, 2)],
    "stream_average_karma": [(1, 3, 3, 1.0), (2, 2, 2, 1.0), (3, 9, 2, 4.5)],
    "stream_save_health": [
        (naive_timestamp_at(0), "question_likes", 3, 2, 1, 0, 1),
        (naive_timestamp_at(1), "question_likes", 1, 0, 0, 1, 0),
        (naive_timestamp_at(7), "question_likes", 1, 1, 0, 0, 0),
    ],
    "stream_trending_questions": sorted(
        [(naive_timestamp_at(start), 1, 3, 2) for start in (-18, -12, -6, 0)]
        + [(naive_timestamp_at(start), 2, 2, 1) for start in (-12, -6, 0)]
        + [(naive_timestamp_at(6), 1, 2, 1)]
    ),
} | EXPECTED_RING_RESULTS


@pytest.fixture(scope="module")
def result_of(request, spark, tmp_path_factory):
    garden_dir = write_data_dir(
        tmp_path_factory.mktemp("garden"), GARDEN_TABLES | CALLS
    )
    ring_dir = write_data_dir(tmp_path_factory.mktemp("ring"), LIKE_RING_TABLES)

    def run_job(name):
        return collect_sorted_rows(
            JOBS[name](
                spark.newSession(),
                ring_dir if name in EXPECTED_RING_RESULTS else garden_dir,
            )
        )

    yield from precompute_in_parallel(request, run_job)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_matches_hand_computed_result(result_of, name):
    assert result_of(name=name) == EXPECTED_RESULTS[name]
