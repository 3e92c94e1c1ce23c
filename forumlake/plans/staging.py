"""Materialize intermediate results as Parquet tables in the cluster's shared folder.

A staged table truncates lineage, survives executor loss, and gives the optimizer its actual size.
(``checkpoint()`` keeps the old size estimate instead, which every self-join in a loop squares.)
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import lru_cache, partial
from typing import Any, TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from forumlake.folder import ScratchDirectory
from forumlake.plans.concurrency import run_concurrently

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

Key = TypeVar("Key")

_current_scope: ContextVar[ScratchDirectory | None] = ContextVar(
    "staging_scope", default=None
)
_cleanup_callbacks: WeakKeyDictionary[DataFrame, Callable[[], object]] = (
    WeakKeyDictionary()
)
_staged_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors.

    It must be configured on a cluster. Only local mode falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if folder:
        return folder.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="forumlake-"))
    return sc.getCheckpointDir()


def stage(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a new scratch table and read it back, in the ``reader`` session if given.

    The table exists until it is released or the enclosing :func:`staging_scope` ends, or otherwise
    until Spark exits.
    """
    spark = reader or rows.sparkSession
    path, cleanup = get_scratch_folder(spark).new_child()
    rows.write.parquet(path)
    staged = spark.read.schema(rows.schema).parquet(path)
    _cleanup_callbacks[staged], _staged_paths[staged] = cleanup, path
    return staged


def get_staged_path(rows: DataFrame) -> str | None:
    """Return the path of a DataFrame returned by :func:`stage`, or ``None`` for any other."""
    return _staged_paths.get(rows)


def release(*staged: DataFrame) -> None:
    """Delete tables returned by :func:`stage`. No pending computation may depend on them."""
    for df in staged:
        _cleanup_callbacks.pop(df)()


def get_scratch_folder(spark: SparkSession) -> ScratchDirectory:
    """Return the scratch folder of the enclosing :func:`staging_scope`, or else the session's."""
    return _current_scope.get() or _get_session_scratch_folder(
        spark, get_shared_folder(spark)
    )


def stage_all(dfs: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Stage several independent DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(
        zip(dfs, run_concurrently(spark, (partial(stage, df) for df in dfs.values())))
    )


def stage_and_measure(
    rows: DataFrame, /, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Stage ``rows`` and compute the named aggregate metrics in the same pass."""
    observation = Observation()
    staged = stage(
        rows.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return staged, observation.get


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all tables staged inside the block on exit. Write results out before it ends."""
    scratch = ScratchDirectory(spark, get_shared_folder(spark))
    token = _current_scope.set(scratch)
    try:
        yield
    finally:
        _current_scope.reset(token)
        scratch.remove()


@lru_cache(maxsize=8)
def _get_session_scratch_folder(spark: SparkSession, parent: str) -> ScratchDirectory:
    return ScratchDirectory(spark, parent)
