"""Tests that validate model output outside Spark, using invariants and held-out accuracy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict
from itertools import islice, product
from string import ascii_lowercase

import numpy as np
import pytest

from forumlake import Store
from forumlake.jobs.catalog import JOBS, has_parameter
from forumlake.learning.segments import ACTIVITY_COLUMNS, segment_users
from forumlake.learning.topics import assign_topics
from tests.support import (
    create_df,
    run_duckdb_query,
    collect_sorted_rows,
    precompute_in_parallel,
)

PARAMETRIZE_DATASETS = pytest.mark.parametrize("data", ["sample", "awkward"])


@pytest.fixture(scope="module")
def run_of(request, spark, sample_dir, awkward_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("models")

    def run_job(name, data):
        data_dir = {"sample": sample_dir, "awkward": awkward_dir}[data]
        out_dir = str(root / data / name)
        output_args = [out_dir] if has_parameter(JOBS[name], "out_dir") else []
        rows = collect_sorted_rows(
            JOBS[name](spark.newSession(), data_dir, *output_args)
        )
        return (
            rows,
            lambda query: collect_sorted_rows(run_duckdb_query(data_dir, query)),
            Store(spark, out_dir),
        )

    yield from precompute_in_parallel(request, run_job)


def group_recommendations(rows):
    """Group (key, rank, item, score) rows into item lists by key, validating each ranking."""
    entries_by_key = defaultdict(list)
    for key, *entry in rows:
        entries_by_key[key].append(entry)
    for entries in entries_by_key.values():
        ranks, items, scores = map(list, zip(*entries))
        assert ranks == list(range(1, len(entries) + 1))
        assert len(set(items)) == len(entries)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
    return {
        key: [entry[1] for entry in entries] for key, entries in entries_by_key.items()
    }


def count_hits(recommendations, held_out):
    return sum(item in recommendations.get(key, []) for key, item in held_out)


def sort_by_frequency(ids):
    counts = Counter(ids)
    return sorted(counts, key=lambda item_id: (-counts[item_id], item_id))


def test_topics_are_robust_to_noise_words_and_repartitioning(spark):
    rng = random.Random(0)
    words = map("".join, product(ascii_lowercase, repeat=4))
    vocabularies = [list(islice(words, 30)) for _ in range(12)]
    rows = [
        (i, "", " ".join(rng.choices(vocabularies[i % 12], k=9)), 1)
        for i in range(1200)
    ]
    noise_text = " ".join(list(islice(words, 50_000)) * 4)
    questions_df = create_df(
        spark, "questions", rows + [(i, "", noise_text, 1) for i in range(1200, 1210)]
    )

    assignments = collect_sorted_rows(
        assign_topics(questions_df).assigned, "question_id", "topic"
    )
    assert len({topic for _, topic in assignments[:1200]}) == 12
    assert (
        len({(question_id % 12, topic) for question_id, topic in assignments[:1200]})
        == 12
    )
    repartitioned_result_df = assign_topics(questions_df.repartition(5)).assigned
    assert (
        collect_sorted_rows(repartitioned_result_df, "question_id", "topic")
        == assignments
    )


def test_identical_points_form_one_cluster(spark):
    questions_df = create_df(
        spark, "questions", [(1, "Hi", "", 1), (2, "hi!", "", 1), (3, "", "?", 1)]
    )
    assert collect_sorted_rows(assign_topics(questions_df).assigned, "topic") == [
        (None,),
        (0,),
        (0,),
    ]
    inactive_users_df = spark.range(2).selectExpr(
        "id AS user_id", *(f"0 AS {column}" for column in ACTIVITY_COLUMNS)
    )
    assert collect_sorted_rows(segment_users(inactive_users_df), "segment") == [
        (0,),
        (0,),
    ]


@PARAMETRIZE_DATASETS
@pytest.mark.parametrize("name", ["user_communities"])
def test_communities_are_connected_with_high_modularity(run_of, name, data):
    rows, run_query, _ = run_of(name=name, data=data)
    edges = run_query(
        """SELECT DISTINCT least(r.user_id, p.user_id) AS a, greatest(r.user_id, p.user_id) AS b
           FROM replies r JOIN replies p ON p.id = r.parent_id AND p.user_id <> r.user_id
           WHERE r.user_id IN (SELECT id FROM users) AND p.user_id IN (SELECT id FROM users)"""
    )
    degrees = Counter(vertex for edge in edges for vertex in edge)
    users = run_query("SELECT id FROM users")
    assert [row[:2] for row in rows] == [(user, degrees[user]) for (user,) in users]

    community_by_user = {user: community_id for user, _, community_id in rows}
    internal_edges = [
        (a, b) for a, b in edges if community_by_user[a] == community_by_user[b]
    ]
    component_ids = {user: user for user in community_by_user}
    while any(component_ids[a] != component_ids[b] for a, b in internal_edges):
        for a, b in internal_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    assert component_ids == community_by_user

    volumes = Counter(community_by_user[vertex] for edge in edges for vertex in edge)
    expected_fraction = sum(
        (volume / (2 * len(edges))) ** 2 for volume in volumes.values()
    )
    assert (
        data == "awkward" or len(internal_edges) / len(edges) - expected_fraction > 0.45
    )


@pytest.mark.parametrize("data", ["awkward"])
@pytest.mark.parametrize("name", ["user_communities"])
def test_communities_do_not_depend_on_partitioning(
    run_of, cluster_like, awkward_dir, name, data
):
    assert (
        collect_sorted_rows(JOBS[name](cluster_like, awkward_dir))
        == run_of(name=name, data=data)[0]
    )
