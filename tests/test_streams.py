"""Tests for streaming output between micro-batches. The restart tests cover final results."""

from __future__ import annotations

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException

from forumlake import LIKES, Store
from forumlake.jobs import streams
from forumlake.sources import feeds, files
from forumlake.sources.store import Replace
from forumlake.streaming.runner import run_stream
from tests.awkward_forum import START
from tests.support import (
    GARDEN_TABLES,
    create_arrow_table,
    create_df,
    collect_sorted_rows,
    work_done,
    write_data_dir,
)


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes new input files and runs a streaming job to process them."""

    def write_and_run(job, **tables):
        return job(
            spark, write_data_dir(tmp_path / "data", tables), str(tmp_path / "out")
        )

    return write_and_run


def test_late_event_merges_two_sessions_and_leaves_older_ones_unchanged(deliver):
    def make_call(minute, question_id):
        return (
            minute,
            START + timedelta(minutes=minute),
            "question_likes",
            None,
            1,
            question_id,
        )

    job = streams.stream_user_sessions
    count_cols = ("num_calls", "num_questions")
    separate_df = deliver(
        job, edge_saves=[make_call(0, 9), make_call(100, 1), make_call(160, 2)]
    )
    merged_df = deliver(job, edge_saves=[make_call(130, 1), make_call(160, 2)])
    assert collect_sorted_rows(separate_df, *count_cols) == [(1, 1)] * 3
    assert collect_sorted_rows(merged_df, *count_cols) == [(1, 1), (3, 2)]


def test_parent_notification_is_deferred_until_parent_arrives(deliver):
    job, (parent, child, _) = (
        streams.stream_reply_notifications,
        GARDEN_TABLES["replies"],
    )
    partial_df = deliver(job, **GARDEN_TABLES | {"replies": [child]})
    complete_df = deliver(job, replies=[parent])
    assert collect_sorted_rows(partial_df) == [(2, "question", 2, 1)]
    assert collect_sorted_rows(complete_df) == [
        (1, "question", 2, 1),
        (2, "parent", 1, 1),
        (2, "question", 2, 1),
    ]


def test_late_and_duplicate_saves_preserve_ids_and_newer_updates(deliver):
    def make_call(seq, reply_id, body):
        return (seq, None, reply_id, body, None, 1, 1)

    job = streams.stream_save_replies
    on_time_calls = [make_call(30, None, "First in"), make_call(40, 1, "Newer")]
    late_calls = [
        make_call(10, None, "Second in"),
        make_call(20, 1, "Older"),
        make_call(50, 4, "Not stored at first"),
    ]
    deliver(
        job,
        replies=GARDEN_TABLES["replies"][:1] + GARDEN_TABLES["replies"][2:],
        reply_saves=on_time_calls,
    )
    assert collect_sorted_rows(
        deliver(job, reply_saves=late_calls + on_time_calls), "id", "body"
    ) == [
        (1, "Newer"),
        (3, "That's too much water."),
        (4, "First in"),
        (5, "Second in"),
    ]


def test_stream_starts_with_empty_source_directory(deliver, tmp_path):
    (tmp_path / "data" / "question_followers.parquet").mkdir(parents=True)
    assert deliver(
        streams.stream_most_followed, questions=GARDEN_TABLES["questions"]
    ).isEmpty()
    most_followed_df = deliver(
        streams.stream_most_followed, question_followers=[(1, 2, 1)]
    )
    assert collect_sorted_rows(most_followed_df) == [
        (1, 2, "Why are my leaves yellow?", 1)
    ]


def test_existing_output_without_checkpoint_is_rejected(spark, deliver, tmp_path):
    Store(spark, str(tmp_path / "out")).commit(
        Replace("num_likes", spark.range(1)), batch_id=0
    )
    with pytest.raises(RuntimeError, match="does not know batch 0"):
        deliver(streams.stream_num_likes, **GARDEN_TABLES)


def test_stream_with_missing_column_is_rejected(spark, deliver, tmp_path):
    calls_df = create_df(spark, "reply_saves", [(1, None, 1, "Edited", None, 1, 1)])
    calls_df.drop("id").write.parquet(str(tmp_path / "data" / "reply_saves.parquet"))
    with pytest.raises(ValueError, match="lacks id;"):
        deliver(streams.stream_save_replies, **GARDEN_TABLES)


def test_new_file_with_missing_column_fails_stream_before_commit(
    spark, deliver, tmp_path
):
    job = streams.stream_save_replies
    update = (1, None, 1, "Edited", None, 1, 1)
    rows_before = collect_sorted_rows(
        deliver(job, **GARDEN_TABLES, reply_saves=[update])
    )
    invalid_table = create_arrow_table("reply_saves", [(2, *update[1:])]).drop_columns(
        "id"
    )
    pq.write_table(
        invalid_table, tmp_path / "data" / "reply_saves.parquet" / "later.parquet"
    )
    with pytest.raises((PySparkException, ValueError), match="lacks id"):
        deliver(job)
    assert (
        collect_sorted_rows(Store(spark, str(tmp_path / "out")).read("replies"))
        == rows_before
    )


def test_file_added_after_stream_is_opened_is_validated(spark, tmp_path):
    call = (1, None, 1, "Edited", None, 1, 1)
    calls_stream = feeds.read_stream(
        spark, write_data_dir(tmp_path, {"reply_saves": [call]}), feeds.REPLY_SAVES, 10
    )
    invalid_table = create_arrow_table("reply_saves", [call]).drop_columns("id")
    pq.write_table(invalid_table, tmp_path / "reply_saves.parquet" / "later.parquet")
    with pytest.raises(
        PySparkException, match="reply_saves.parquet/later.parquet lacks id;"
    ):
        run_stream(
            calls_stream,
            calls_stream.rows,
            Store(spark, str(tmp_path / "out")),
            lambda batch_df: [],
        )


def test_large_batch_fails_on_invalid_file_and_succeeds_once_fixed(spark, tmp_path):
    data_dir = tmp_path / "a folder"
    output_dir = str(tmp_path / "out")
    for like_id in range(2 * files.MAX_FOOTERS):
        write_data_dir(data_dir, {"question_likes": [(like_id, 1, 1)]})
    likes_stream = feeds.read_stream(spark, str(data_dir), LIKES, 1000)
    batch_counts = []
    late_table = create_arrow_table("question_likes", [(99, 1, 1)])
    path = "question_likes.parquet/é b%20c"

    def record_batch_count(batch_df):
        batch_counts.append(batch_df.count())
        return []

    pq.write_table(late_table.drop_columns("user_id"), data_dir / path)
    with pytest.raises(PySparkException, match="lacks user_id;"):
        run_stream(
            likes_stream,
            likes_stream.rows.select("id"),
            Store(spark, output_dir),
            record_batch_count,
        )
    assert batch_counts == []
    pq.write_table(late_table, data_dir / path)
    run_stream(
        likes_stream,
        likes_stream.rows.select("id"),
        Store(spark, output_dir),
        record_batch_count,
    )
    assert batch_counts == [2 * files.MAX_FOOTERS + 1]


def test_file_name_with_glob_characters_is_rejected_to_avoid_double_counting(
    deliver, tmp_path
):
    write_data_dir(tmp_path / "data", GARDEN_TABLES)
    likes_table = create_arrow_table("question_likes", [(99, 1, 1)])
    pq.write_table(
        likes_table, tmp_path / "data" / "question_likes.parquet" / "copy[1].parquet"
    )
    with pytest.raises((PySparkException, ValueError), match="holds a wildcard"):
        deliver(streams.stream_num_likes)


def test_each_file_is_validated_once_with_compacted_source_log(
    cluster_like, tmp_path, monkeypatch
):
    cluster_like.conf.set("spark.sql.streaming.fileSource.log.compactInterval", "2")
    for like_id in range(7):
        data_dir = write_data_dir(tmp_path, {"question_likes": [(like_id, 1, 1)]})
    likes_stream = feeds.read_stream(cluster_like, data_dir, LIKES, 2)
    file_batches = []
    monkeypatch.setattr(likes_stream, "check", file_batches.append)
    run_stream(
        likes_stream,
        likes_stream.rows,
        Store(cluster_like, f"{data_dir}/out"),
        lambda batch_df: [],
    )
    assert (
        list(map(len, file_batches)) == [2, 2, 2, 1]
        and len(set().union(*file_batches)) == 7
    )


def test_stream_filter_pushdown_skips_files_using_parquet_statistics(spark, tmp_path):
    write_data_dir(
        tmp_path, {"question_likes": [(like_id, 1, 1) for like_id in range(5000)]}
    )
    data_dir = write_data_dir(tmp_path, {"question_likes": [(5000, 2, 1)]})
    likes_stream = feeds.read_stream(spark, data_dir, LIKES, 10)
    store = Store(spark, f"{data_dir}/out")
    with work_done(spark) as task_metrics:
        run_stream(
            likes_stream,
            likes_stream.rows.where("user_id = 2"),
            store,
            lambda batch_df: [],
        )
    assert 0 < task_metrics["read"] < 10


def edge_call(number):
    return (
        number,
        START + timedelta(minutes=number),
        "question_likes",
        None,
        number % 40,
        1,
    )


def reply(number):
    return (number, "", number - 1 if number % 2 else -number, 1, number % 3 + 1)


def reply_call(number):
    return (number, None, number % 3 or None, "Saved", None, 1, 1)


@pytest.mark.parametrize(
    ("job", "source", "row"),
    [
        (streams.stream_user_sessions, "edge_saves", edge_call),
        (streams.stream_reply_notifications, "replies", reply),
        (streams.stream_save_replies, "reply_saves", reply_call),
    ],
)
def test_small_batch_does_not_scan_full_history(spark, deliver, job, source, row):
    deliver(
        job, **GARDEN_TABLES | {source: [row(number) for number in range(1, 60_000)]}
    )
    with work_done(spark) as task_metrics:
        deliver(job, **{source: [row(number) for number in range(60_100, 60_110)]})
    assert 0 < task_metrics["read"] < 1000
