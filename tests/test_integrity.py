"""Test that integrity checks detect injected violations and repair jobs write correct output."""

from __future__ import annotations

from forumlake import FOLLOWS, LIKES, TABLES, USERS, Field, Forum, Store, Table
from forumlake.jobs import integrity
from forumlake.operators import constraints, threads
from forumlake.schema import INTEGER, TEXT
from tests.support import (
    GARDEN_TABLES,
    create_df,
    create_garden_forum,
    collect_sorted_rows,
    write_data_dir,
)


def test_valid_forum_has_no_violations(spark):
    assert constraints.find_violations(create_garden_forum(spark)).isEmpty()


def test_detects_nulls_and_duplicate_primary_keys(spark):
    users_df = create_df(
        spark, "users", [(1, None, None), (7, "", "NULL"), (7, "a", "b")]
    )
    assert collect_sorted_rows(constraints.check_not_null(users_df, USERS)) == [
        (1, "fname"),
        (1, "lname"),
    ]
    assert collect_sorted_rows(constraints.check_primary_key(users_df)) == [
        (7, 2, False)
    ]
    conflicts_df = constraints.check_primary_key(
        users_df, create_garden_forum(spark).users
    )
    assert collect_sorted_rows(conflicts_df) == [(1, 2, True), (7, 2, False)]


def test_constraint_checks_support_custom_tables(spark):
    label_field = Field("label", TEXT, width=4)
    owner_field = Field("owner_id", INTEGER, refers_to="users")
    tags_table = Table("tags", (label_field, owner_field))
    tags_df = create_df(
        spark, "id BIGINT, label STRING, owner_id BIGINT", [(1, "roses", 1), (2, "", 9)]
    )
    forum = Forum.of({USERS: create_garden_forum(spark).users, tags_table: tags_df})
    assert collect_sorted_rows(constraints.check_lengths(forum)) == [
        ("tags", "label", 1, 5)
    ]
    assert collect_sorted_rows(constraints.check_foreign_keys(forum)) == [
        ("tags", "owner_id", 2, 9)
    ]


def test_audit_writes_all_injected_violations(spark, tmp_path):
    write_data_dir(tmp_path, GARDEN_TABLES)
    injected_rows = {
        "questions": [(4, "\U0001f331" * 255, "", 1), (5, "x" * 255 + " ", "", 1)],
        "replies": [(4, "", 99, 1, 0), (5, "", 3, 1, 1), (6, "", 6, 1, 1)],
    }
    output_dir = str(tmp_path / "out")
    assert (
        integrity.integrity_audit(
            spark, write_data_dir(tmp_path, injected_rows), output_dir
        ).count()
        == 14
    )
    assert collect_sorted_rows(Store(spark, output_dir).read("violations")) == [
        ("foreign_key", "replies", "parent_id", 4),
        ("foreign_key", "replies", "user_id", 4),
        ("length", "questions", "title", 5),
        ("same_question", "replies", "parent_id", 5),
    ]


def test_edge_deduplication_preserves_column_order(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    integrity.collapse_repeated_edges(
        spark, write_data_dir(tmp_path, GARDEN_TABLES), output_dir
    )
    store = Store(spark, output_dir)
    assert collect_sorted_rows(store.read(FOLLOWS.name)) == GARDEN_TABLES[FOLLOWS.name]
    assert collect_sorted_rows(store.read(LIKES.name)) == [
        *GARDEN_TABLES[LIKES.name][:6],
        (14, 3, 3),
    ]


def test_repaired_threads_are_trees_within_their_questions(
    spark, awkward_dir, tmp_path
):
    integrity.repair_threads(spark, awkward_dir, str(tmp_path))
    before = Forum.read(spark, awkward_dir)
    after = Forum.read(spark, str(tmp_path))
    assert collect_sorted_rows(after.replies.drop("parent_id")) == collect_sorted_rows(
        before.replies.drop("parent_id")
    )
    assert constraints.check_same_question(after).isEmpty()
    assert set(
        collect_sorted_rows(threads.roots_and_depths(after.replies), "status")
    ) == {("rooted",)}


def test_purge_orphans_accounts_for_all_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    output_dir = str(tmp_path)
    integrity.purge_orphans(spark, awkward_dir, output_dir)
    before = Forum.read(spark, awkward_dir)
    store = Store(spark, output_dir)
    for table in TABLES:
        removed_df = store.read("removed_rows").where(f"table_name = '{table.name}'")
        restored_df = store.read(table.name).union(removed_df.select(table.columns))
        assert collect_sorted_rows(restored_df) == collect_sorted_rows(before[table])
    assert integrity.purge_orphans(spark, output_dir).isEmpty()


def test_merge_duplicates_remaps_to_first_question_and_is_idempotent(spark, tmp_path):
    duplicate = (8, *GARDEN_TABLES["questions"][0][1:])
    retitled = (9, "WHEN?", *GARDEN_TABLES["questions"][0][2:])
    tables = GARDEN_TABLES | {
        "questions": [*GARDEN_TABLES["questions"], duplicate, retitled],
        "replies": [(4, "Now.", None, 8, 99)],
        "question_likes": [(1, 1, 1), (2, 1, 8), (3, 1, 77)],
    }
    merged_dir = str(tmp_path / "merged")
    remapped_df = integrity.merge_duplicate_questions(
        spark, write_data_dir(tmp_path, tables), merged_dir
    )
    assert collect_sorted_rows(remapped_df) == [
        ("question_likes", 2, 8, 1),
        ("questions", 8, 8, 1),
        ("replies", 4, 8, 1),
    ]
    merged_forum = Forum.read(spark, merged_dir)
    assert collect_sorted_rows(merged_forum.questions, "id") == [(1,), (2,), (3,), (9,)]
    assert collect_sorted_rows(merged_forum.likes) == [(1, 1, 1), (2, 1, 1), (3, 1, 77)]
    assert collect_sorted_rows(merged_forum.replies) == [(4, "Now.", None, 1, 99)]
    assert integrity.merge_duplicate_questions(spark, merged_dir).isEmpty()
