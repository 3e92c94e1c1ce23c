"""Tests for saves and loads: write semantics, rejected rows and incremental runs."""

from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from hypothesis import example, given
from hypothesis import strategies as st

from forumlake import LIKES, REPLIES, TABLES, USERS, Field, Forum, Store, Table
from forumlake.jobs import loads as load_jobs
from forumlake.jobs import saves as save_jobs
from forumlake.operators import constraints, loads, saves
from forumlake.schema import TEXT
from tests.support import (
    GARDEN_TABLES,
    assert_matches_sql,
    create_df,
    create_garden_forum,
    collect_sorted_rows,
    write_data_dir,
)

USER_CALL_SCHEMA = "seq BIGINT, id BIGINT, fname STRING, lname STRING"

name_strategy = st.sampled_from(["Ari", "O'Neil", ""])
call_strategy = st.tuples(
    st.none() | st.integers(-2, 12), st.none() | name_strategy, name_strategy
)


@pytest.fixture
def out(tmp_path):
    return str(tmp_path / "out")


def replay_calls(existing_rows, calls):
    """Compute the expected users table by applying deduplicated save calls in sequence order."""
    table = {row[0]: row[1:] for row in existing_rows}
    for _, row_id, *values in sorted(set(calls)):
        if None not in values and (row_id is None or row_id in table):
            table[max(table, default=0) + 1 if row_id is None else row_id] = tuple(
                values
            )
    return sorted((row_id, *values) for row_id, values in table.items())


@given(
    ids=st.sets(st.integers(-2, 6)),
    calls=st.dictionaries(st.integers(-(2**63), 2**63 - 1), call_strategy, min_size=25),
)
@example(
    ids=set(),
    calls={1: (1, "Too", "early"), 2: (None, "New", ""), 3: (1, "In", "time")},
)
@example(
    ids={-2},
    calls={1: (None, "New", ""), 2: (0, "Too", "early"), 3: (None, "Next", "")},
)
def test_save_matches_sequential_replay(cluster_like, ids, calls):
    existing_rows = [(user_id, "Old", "Name") for user_id in ids]
    duplicated_calls = [(seq, *call) for seq, call in calls.items()] * 2
    users_df = create_df(cluster_like, "users", existing_rows)
    calls_df = create_df(cluster_like, USER_CALL_SCHEMA, duplicated_calls)
    assert collect_sorted_rows(saves.save(users_df, calls_df, USERS)) == replay_calls(
        existing_rows, duplicated_calls
    )


def test_strict_save_raises_on_null_required_value(spark):
    calls_df = create_df(spark, USER_CALL_SCHEMA, [(1, 2, None, "Rivers")])
    with pytest.raises(constraints.ConstraintError, match="fname"):
        saves.save(create_garden_forum(spark).users, calls_df, USERS, strict=True)


def test_save_supports_custom_table(spark):
    tags_table = Table("tags", (Field("label", TEXT),))
    existing_df = create_df(spark, "id BIGINT, label STRING", [(7, "rose")])
    calls_df = create_df(
        spark,
        "seq BIGINT, id BIGINT, label STRING",
        [(1, None, "soil"), (2, 7, "fern")],
    )
    assert collect_sorted_rows(saves.save(existing_df, calls_df, tags_table)) == [
        (7, "fern"),
        (8, "soil"),
    ]


def test_update_by_id_applies_latest_valid_update_and_allows_null_parent(spark):
    updates_df = create_df(
        spark,
        "reply_saves",
        [
            (3, None, 2, None, 1, 1, 3),
            (2, None, 2, "Even after a frost?", None, 1, 3),
            (1, None, 2, "Superseded", 1, 1, 3),
            (4, None, *GARDEN_TABLES["replies"][2]),
            (5, None, 99, "Unknown", None, 1, 1),
        ],
    )
    updated_df = saves.update_by_id(
        create_garden_forum(spark).replies, updates_df, REPLIES
    )
    assert collect_sorted_rows(
        updated_df, "id", "parent_id", "applied_seq", "changed"
    ) == [
        (1, None, None, False),
        (2, None, 2, True),
        (3, None, 4, False),
    ]
    reapplied_df = saves.update_by_id(
        updated_df.select(REPLIES.columns), updates_df, REPLIES
    )
    assert reapplied_df.where("changed").isEmpty()


def test_conform_to_schema_renames_columns_and_reports_missing_column(spark):
    raw_df = create_df(
        spark, "id INT, first STRING, lname STRING", [(7, "Ari", "Stone")]
    )
    assert collect_sorted_rows(
        loads.conform_to_schema(raw_df, USERS, {"fname": "first"})
    ) == [(7, "Ari", "Stone", False)]
    with pytest.raises(ValueError, match="lacks fname"):
        loads.conform_to_schema(raw_df, USERS)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc"])
def test_bulk_load_supports_non_parquet_exports(spark, tmp_path, file_format):
    raw_rows = [
        (10 * like_id, 1, None, *pair)
        for like_id, *pair in GARDEN_TABLES["question_likes"]
    ]
    export_df = create_df(
        spark, "seq INT, batch_no INT, id INT, user INT, question INT", raw_rows
    )
    export_df.write.save(str(tmp_path / "export"), file_format)
    raw_df = spark.read.load(str(tmp_path / "export"), file_format, export_df.schema)
    column_mapping = {"user_id": "user", "question_id": "question"}
    load_result = loads.bulk_load(
        create_df(spark, "question_likes", []), raw_df, LIKES, column_mapping
    )
    assert collect_sorted_rows(load_result.accepted) == GARDEN_TABLES["question_likes"]


def test_incremental_save_preserves_assigned_ids(spark, tmp_path, out):
    initial_calls = [(20, None, None, "Dee", "Lake"), (30, None, 2, None, "Rivers")]
    data_dir = write_data_dir(
        tmp_path, {"users": GARDEN_TABLES["users"], "user_saves": initial_calls}
    )
    save_jobs.save_users(spark, data_dir, out)
    later_calls = [
        initial_calls[0],
        (10, None, None, "Eli", "Hill"),
        (40, None, 4, "Dee", "O'Neil"),
    ]
    write_data_dir(tmp_path, {"user_saves": later_calls})

    users_df = save_jobs.save_users(spark, data_dir, out)

    assert collect_sorted_rows(users_df) == [
        *GARDEN_TABLES["users"],
        (4, "Dee", "O'Neil"),
        (5, "Eli", "Hill"),
    ]
    assert collect_sorted_rows(Store(spark, out).read("rejected_user_saves")) == [
        (*initial_calls[1], "null_value")
    ]
    assert (
        collect_sorted_rows(Store(spark, out, version=1).read("users"))
        == GARDEN_TABLES["users"]
    )


def test_late_update_does_not_overwrite_newer_update_from_previous_run(
    spark, tmp_path, out
):
    data_dir = write_data_dir(
        tmp_path, GARDEN_TABLES | {"user_saves": [(20, None, 1, "Ari", "Newer")]}
    )
    save_jobs.save_users(spark, data_dir, out)
    write_data_dir(
        tmp_path,
        {"user_saves": [(10, None, 1, "Ari", "Older"), (11, None, 2, "Bo", "")]},
    )

    users_df = save_jobs.save_users(spark, data_dir, out)

    assert collect_sorted_rows(users_df)[:2] == [(1, "Ari", "Newer"), (2, "Bo", "")]
    outcomes = collect_sorted_rows(
        Store(spark, out).read("save_receipts"), "seq", "outcome"
    )
    assert outcomes == [(10, "superseded"), (11, "updated"), (20, "updated")]


def test_like_inserts_are_idempotent_across_jobs(spark, tmp_path, out):
    calls = [(1, None, "question_likes", None, 2, 3), (2, None, "users", None, 2, 3)]
    data_dir = write_data_dir(tmp_path, {**GARDEN_TABLES, "edge_saves": calls})
    save_jobs.insert_with_ids(spark, data_dir, out)
    edges_df = save_jobs.save_follows_and_likes(spark, data_dir, out)
    assert_matches_sql(edges_df, "save_follows_and_likes", data_dir)
    assert collect_sorted_rows(Store(spark, out).read("rejected_edge_saves")) == [
        (*calls[1], "unknown_table")
    ]


def test_like_counts_reflect_like_reassigned_again_in_later_run(spark, tmp_path, out):
    def make_edge_saves(*changes):
        return {
            "edge_saves": [
                (seq, None, "question_likes", like_id, 1, question_id)
                for seq, like_id, question_id in changes
            ]
        }

    data_dir = write_data_dir(
        tmp_path, GARDEN_TABLES | make_edge_saves((1, None, 7), (2, 1, 3))
    )
    save_jobs.refresh_like_counts(spark, data_dir, out)
    write_data_dir(tmp_path, make_edge_saves((3, 15, 8), (4, 1, 2), (5, 4, 2)))
    counts_df = save_jobs.refresh_like_counts(spark, data_dir, out)
    assert collect_sorted_rows(counts_df) == [
        (1, 2, 0),
        (2, 10, 12),
        (3, 2, 2),
        (8, 0, 1),
    ]


def test_bulk_load_rejects_entire_invalid_batches_and_late_rows_of_closed_batches(
    spark, tmp_path, out
):
    raw_rows = [
        (1, 1, None, "Gets an id", None, "1", "1"),
        (2, 1, " 050", "Brings an id", "99", "+1", "1"),
        (3, 2, "70", "Sound, but in a bad batch", None, "1", "1"),
        (4, 2, None, "Unreadable", "2.0", "1", "1"),
        (5, 3, "3", "Already stored", None, "1", "1"),
        (6, 4, None, None, None, "1", "1"),
    ]
    data_dir = write_data_dir(tmp_path, {**GARDEN_TABLES, "raw_replies": raw_rows})
    load_jobs.bulk_load(spark, data_dir, out)
    later_rows = [
        (7, 2, None, "Straggler", None, "1", "1"),
        (8, 5, None, "Next day", None, "1", "1"),
    ]
    write_data_dir(tmp_path, {"raw_replies": later_rows + raw_rows})

    replies_df = load_jobs.bulk_load(spark, data_dir, out)

    expected_inserts = [(50, "Brings an id"), (51, "Gets an id"), (52, "Next day")]
    assert collect_sorted_rows(replies_df, "id", "body")[3:] == expected_inserts
    assert collect_sorted_rows(
        Store(spark, out).read("rejected_raw_replies"), "seq", "fault", "reason"
    ) == [
        (3, None, "not_integer"),
        (4, "not_integer", "not_integer"),
        (5, "duplicate_id", "duplicate_id"),
        (6, "null_value", "null_value"),
        (7, None, "batch_closed"),
    ]


def test_import_resolves_authors_among_accepted_users_only(spark, tmp_path, out):
    rows = [
        (1, 1, "questions", ["Asked early", "", "Bo"]),
        (2, 2, "users", ["Cam", "Fields"]),
        (3, 2, "users", ["Cam"]),
        (4, 3, "users", ["Ari", "Stone"]),
        (5, 3, "users", ["Bo", "Rivers"]),
        (6, 3, "users", ["Bo", "Lake"]),
        (7, 3, "questions", ["By a rejected user", "", "Cam"]),
        (8, 3, "tags", ["roses"]),
    ]
    load_jobs.import_forum(spark, write_data_dir(tmp_path, {"import_rows": rows}), out)

    forum = Forum.read(spark, out)
    assert [forum[table].schema for table in TABLES] == [
        table.schema for table in TABLES
    ]
    assert collect_sorted_rows(forum.questions) == [(1, "Asked early", "", 2)]
    assert forum.likes.isEmpty()
    assert collect_sorted_rows(
        Store(spark, out).read("rejected_import_rows"), "seq", "reason"
    ) == [
        (2, "wrong_size"),
        (3, "wrong_size"),
        (7, "unknown_author"),
        (8, "unknown_table"),
    ]


def test_import_rejects_output_dir_with_existing_forum(spark, tmp_path, out):
    data_dir = write_data_dir(
        tmp_path, {**GARDEN_TABLES, "user_saves": [], "import_rows": []}
    )
    save_jobs.save_users(spark, data_dir, out)
    with pytest.raises(FileExistsError):
        load_jobs.import_forum(spark, data_dir, out)


def test_clustered_files_are_sorted_disjoint_and_balanced(
    cluster_like, awkward_dir, out
):
    load_jobs.cluster_forum(cluster_like, awkward_dir, out)
    files = [
        pq.read_table(path).to_pydict()
        for path in sorted(Path(out).glob("replies/*/*.parquet"))
    ]
    keys = [key for file in files for key in zip(file["question_id"], file["id"])]
    assert keys == sorted(keys)
    assert max(len(file["id"]) for file in files) < len(keys) / 3


def test_import_rejects_rerun_with_appended_input(spark, tmp_path, out):
    data_dir = write_data_dir(
        tmp_path, {"import_rows": [(1, 1, "users", ["Ari", "Stone"])]}
    )
    load_jobs.import_forum(spark, data_dir, out)
    write_data_dir(tmp_path, {"import_rows": [(2, 2, "users", ["Bo", "Rivers"])]})
    with pytest.raises(FileExistsError, match="import into a new folder"):
        load_jobs.import_forum(spark, data_dir, out)


def test_insert_with_ids_returns_ids_assigned_by_previous_save(spark, awkward_dir, out):
    saved_rows = collect_sorted_rows(
        save_jobs.save_follows_and_likes(spark, awkward_dir, out)
    )
    inserted_df = save_jobs.insert_with_ids(spark, awkward_dir, out)
    assert_matches_sql(inserted_df, "insert_with_ids", awkward_dir)
    assert (
        collect_sorted_rows(save_jobs.save_follows_and_likes(spark, awkward_dir, out))
        == saved_rows
    )


def test_update_by_id_does_not_overwrite_newer_save(spark, tmp_path, out):
    def write_input_dir(seq, title):
        calls = {"question_saves": [(seq, None, 1, title, "", 2)]}
        return write_data_dir(tmp_path / title, GARDEN_TABLES | calls)

    save_jobs.save_questions(spark, write_input_dir(9, "Newer"), out)
    assert (
        collect_sorted_rows(
            save_jobs.update_by_id(spark, write_input_dir(5, "Older"), out)
        )[0][1]
        == "Newer"
    )


def test_table_with_missing_column_is_rejected(spark, tmp_path):
    renamed_df = create_garden_forum(spark).replies.withColumnRenamed("user_id", "user")
    renamed_df.write.partitionBy("question_id").parquet(
        str(tmp_path / "replies.parquet")
    )
    with pytest.raises(ValueError, match="lacks user_id;"):
        Forum.read(spark, str(tmp_path))[REPLIES]
