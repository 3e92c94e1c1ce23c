"""Tests for the versioned store, staging directories and feed schema validation."""

from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forumlake import USERS, Forum, Store
from forumlake.plans.staging import get_shared_folder, stage, stage_all, staging_scope
from forumlake.sources import feeds, files
from forumlake.sources import store as store_module
from forumlake.sources.store import Append, Merge, Replace
from tests.support import (
    create_arrow_table,
    create_df,
    collect_sorted_rows,
    work_done,
    write_data_dir,
)

ROW_SCHEMA = "id BIGINT, word STRING"
CHANGE_SCHEMA = f"{ROW_SCHEMA}, _deleted BOOLEAN"


@pytest.fixture
def store(spark, tmp_path):
    seeded_store = Store(spark, str(tmp_path))
    seeded_store.commit(
        Replace("words", create_df(spark, ROW_SCHEMA, [(1, "one"), (2, "two")]))
    )
    return seeded_store


def get_input_files(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_old_versions_stay_readable(spark, store):
    store.commit(
        Append("words", create_df(spark, "word STRING, id BIGINT", [("three", 3)]))
    )
    store.commit(Replace("words", create_df(spark, ROW_SCHEMA, [])))
    history = [
        collect_sorted_rows(Store(spark, store.path, version).read("words"), "id")
        for version in store.versions()
    ]
    assert history == [[(1,), (2,)], [(1,), (2,), (3,)], []]
    assert len(store.unused_folders()) == 2


def test_merges_are_applied_before_and_after_compaction(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_PENDING_MERGES", 2)
    steps = [
        (
            [(1, "uno", None), (2, None, True), (3, "tres", False)],
            [(1, "uno"), (3, "tres")],
        ),
        ([(2, "dos", False), (3, None, True)], [(1, "uno"), (2, "dos")]),
        ([(1, "eins", False), (9, None, True)], [(1, "eins"), (2, "dos")]),
    ]
    for changes, expected in steps:
        store.commit(Merge("words", create_df(spark, CHANGE_SCHEMA, changes), ["id"]))
        assert collect_sorted_rows(Store(spark, store.path).read("words")) == expected
    assert len({file.parent for file in get_input_files(store.read("words"))}) == 1


def test_appends_are_compacted_into_few_directories(spark, store, monkeypatch):
    monkeypatch.setattr(store_module, "APPENDS_PER_FOLD", 2)
    dir_counts = []
    for row_id in range(3, 8):
        store.commit(Append("words", create_df(spark, ROW_SCHEMA, [(row_id, "more")])))
        dir_counts.append(
            len({file.parent for file in get_input_files(store.read("words"))})
        )
    assert dir_counts == [1, 2, 1, 2, 2]
    assert collect_sorted_rows(Store(spark, store.path).read("words"), "id") == [
        (i,) for i in range(1, 8)
    ]


def test_failed_commit_leaves_all_tables_unchanged(spark, store):
    failing_df = spark.range(2).selectExpr("CAST(raise_error('stopped') AS INT) AS id")
    with pytest.raises(PySparkException, match="stopped"):
        store.commit(
            Append("words", create_df(spark, ROW_SCHEMA, [(3, "three")])),
            Replace("other", failing_df),
        )
    reopened_store = Store(spark, store.path)
    assert reopened_store.tables() == ["words"]
    assert collect_sorted_rows(reopened_store.read("words")) == [(1, "one"), (2, "two")]


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_writer = Store(spark, store.path)
    store.commit(Append("words", create_df(spark, ROW_SCHEMA, [(3, "three")])))
    with pytest.raises(FileExistsError):
        stale_writer.commit(
            Append("words", create_df(spark, ROW_SCHEMA, [(3, "drei")]))
        )
    assert collect_sorted_rows(Store(spark, store.path).read("words"))[2:] == [
        (3, "three")
    ]


def test_append_with_mismatched_schema_is_rejected(spark, store):
    with pytest.raises(ValueError, match="words has the columns"):
        store.commit(
            Append("words", create_df(spark, "id INT, word STRING", [(3, "three")]))
        )


def test_staging_scope_deletes_only_files_staged_inside_it(spark):
    outer_files = get_input_files(stage(spark.range(3)))
    with staging_scope(spark):
        scoped_files = get_input_files(
            stage_all({"numbers": spark.range(3)})["numbers"]
        )
        assert scoped_files and all(
            file.is_relative_to(get_shared_folder(spark)) for file in scoped_files
        )
    assert all(file.exists() for file in outer_files)
    assert not any(file.exists() for file in scoped_files)


def test_staging_on_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_feed_with_missing_column_is_rejected(spark, tmp_path):
    raw_df = create_df(spark, "raw_replies", []).drop("user_text")
    raw_df.write.parquet(str(tmp_path / "raw_replies.parquet"))
    with pytest.raises(ValueError, match="lacks user_text"):
        feeds.read_feed(spark, str(tmp_path), feeds.RAW_REPLIES)


@pytest.mark.parametrize("footers", [1, files.MAX_FOOTERS])
@pytest.mark.parametrize("column", ["id", "saved_at", "lname"])
def test_schema_of_every_save_log_file_is_validated(
    spark, tmp_path, monkeypatch, column, footers
):
    monkeypatch.setattr(files, "MAX_FOOTERS", footers)
    calls = [(seq, None, None, "Dee", None) for seq in range(6)]
    for call in calls:
        data_dir = write_data_dir(tmp_path / "a folder", {"user_saves": [call]})
    assert (
        collect_sorted_rows(feeds.read_feed(spark, data_dir, feeds.USER_SAVES)) == calls
    )
    invalid_table = create_arrow_table("user_saves", calls[:1]).drop_columns(column)
    pq.write_table(invalid_table, f"{data_dir}/user_saves.parquet/later.parquet")
    with pytest.raises(ValueError, match=f"later.parquet lacks {column};"):
        feeds.read_feed(spark, data_dir, feeds.USER_SAVES)


def test_distributed_validation_finds_invalid_file_from_parquet_statistics(
    spark, tmp_path
):
    users_df = spark.range(0, 40_000, 1, 40).selectExpr(
        "id", "'Dee' AS fname", "'Lake' AS lname"
    )
    users_df.write.parquet(f"{tmp_path}/users.parquet")
    with work_done(spark) as task_metrics:
        Forum.read(spark, str(tmp_path))[USERS]
    assert task_metrics["read"] == 0
    users_df.limit(3).drop("lname").write.parquet(
        f"{tmp_path}/users.parquet", mode="append"
    )
    with pytest.raises(ValueError, match="lacks lname;"):
        Forum.read(spark, str(tmp_path))[USERS]
