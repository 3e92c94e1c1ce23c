"""Tests that write jobs produce correct output when restarted after a failure at every commit."""

from __future__ import annotations

import pytest
from pyspark.errors import StreamingQueryException

from forumlake import Store
from forumlake.folder import HadoopDirectory
from forumlake.jobs import sql
from forumlake.jobs.catalog import JOBS, has_parameter
from forumlake.streaming.runner import TriggerConfig
from tests import awkward_forum
from tests.support import (
    run_duckdb_query,
    collect_sorted_rows,
    precompute_in_parallel,
    write_data_dir,
)

BATCH_JOBS = [
    "import_forum",
    "bulk_load",
    "insert_with_lookup",
    "insert_with_ids",
    "update_by_id",
    "save",
    "refresh_like_counts",
]
STREAM_SOURCES = {
    "stream_num_likes": "question_likes",
    "stream_average_karma": "question_likes",
    "stream_most_followed": "question_followers",
    "stream_trending_questions": "edge_saves",
    "stream_save_health": "edge_saves",
    "stream_user_sessions": "edge_saves",
    "stream_reply_notifications": "replies",
    "stream_save_replies": "reply_saves",
}
ORDER_INDEPENDENT_STREAMS = [
    name for name in STREAM_SOURCES if name != "stream_save_replies"
]


class Stopped(Exception):
    pass


@pytest.fixture(scope="module")
def unreliable_commits():
    """Inject two failures per version: one just before it is published and one just after."""
    original_publish = HadoopDirectory.publish_text
    attempted_versions = set()

    def publish_with_failure(directory, name, text):
        version = (directory.path, name)
        if version in attempted_versions:
            original_publish(directory, name, text)
        attempted_versions.add(version)
        raise Stopped

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(HadoopDirectory, "publish_text", publish_with_failure)
        yield


def run_until_complete(job, *args):
    for _ in range(12):
        try:
            return job(*args).toArrow()
        except Stopped:
            continue
        except StreamingQueryException as error:
            assert "Stopped" in str(error)
    raise AssertionError("the job keeps committing although nothing is new")


@pytest.fixture(scope="module")
def outcome_of(request, spark, awkward_dir, tmp_path_factory, unreliable_commits):
    root = tmp_path_factory.mktemp("restarts")

    def run_job(name):
        job = JOBS[name]
        session = spark.newSession()
        out_dir = str(root / name / "out")
        if not has_parameter(job, "pace"):
            return run_until_complete(job, session, awkward_dir, out_dir), Store(
                spark, out_dir
            )
        tables = awkward_forum.generate_tables()
        source = STREAM_SOURCES[name]
        rows = tables.pop(source)
        data_dir = write_data_dir(root / name, tables)
        for new_files in ([rows[0::3]], [rows[2::3], rows[1::3]]):
            for file_rows in new_files:
                write_data_dir(root / name, {source: file_rows})
            result = run_until_complete(
                job, session, data_dir, out_dir, TriggerConfig(files_per_batch=1)
            )
        return result, Store(spark, out_dir)

    yield from precompute_in_parallel(request, run_job)


@pytest.mark.parametrize("name", ["stream_save_replies"])
def test_streamed_saves_match_batch_result_except_for_id_assignment(
    outcome_of, awkward_dir, name
):
    result, store = outcome_of(name=name)
    batch_result = run_duckdb_query(awkward_dir, sql.get_job_queries()[name])
    for columns in (["id"], result.drop("id").column_names):
        assert collect_sorted_rows(result, *columns) == collect_sorted_rows(
            batch_result, *columns
        )
    saves = set(awkward_forum.generate_tables()["reply_saves"])
    expected_rejected = [
        (save[0],) for save in saves if None in (save[3], save[5], save[6])
    ]
    assert collect_sorted_rows(store.read("rejected_reply_saves"), "seq") == sorted(
        expected_rejected
    )
