from __future__ import annotations

import pyarrow as pa
from pyspark.sql import SparkSession

from forumlake.llm.tasks import iter_sorted_groups, with_shuffle_cleanup
from tests.support import collect_sorted_rows


def test_groups_are_not_split_at_batch_boundaries():
    table = pa.table(
        {"a": [1, 1, 1, 1, 2, 2, 3], "b": [1, 2, 2, 2, 2, 2, 2], "c": range(7)}
    )
    for batch_size in (1, 2, 7):
        groups = iter_sorted_groups(table.to_batches(batch_size), ["a", "b"])
        assert [group["c"].to_pylist() for group in groups] == [
            [0],
            [1, 2, 3],
            [4, 5],
            [6],
        ]


def test_shuffle_cleanup_inherits_config_without_modifying_original_session(
    cluster_like,
):
    original_conf = cluster_like.conf.getAll
    df = cluster_like.range(10).selectExpr("id % 2 AS odd")
    counts = with_shuffle_cleanup(df.groupBy("odd").count())
    assert collect_sorted_rows(counts) == [(0, 5), (1, 5)]
    assert cluster_like.conf.getAll == original_conf
    assert original_conf.items() < counts.sparkSession.conf.getAll.items()


def test_shuffle_cleanup_works_after_repeated_get_or_create(spark):
    reused_session = SparkSession.builder.config(
        "spark.task.maxFailures", "1"
    ).getOrCreate()
    assert with_shuffle_cleanup(reused_session.range(3)).count() == 3
