"""Run a streaming query into a store with exactly-once semantics."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame, SparkSession

from forumlake.folder import HadoopDirectory
from forumlake.plans.sizing import with_sized_session, sized_settings
from forumlake.plans.staging import stage, staging_scope
from forumlake.sources.files import FileStream
from forumlake.sources.store import Change, Store

# State is never evicted, so keep it on disk rather than on the heap. A session may override this.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
# Running counts may have hundreds of state partitions per executor, each with its own write buffer.
_COUNT_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.rocksdb.writeBufferSizeMB": "8"
}

_query_start_lock = Lock()


@dataclass(frozen=True)
class TriggerConfig:
    """Trigger settings for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, a run processes the available data and returns.
    With one, it polls for new files until it is stopped.
    """

    files_per_batch: int = 1000
    interval: str | None = None


AVAILABLE_NOW = TriggerConfig()


def run_stream(
    source: FileStream,
    stream: DataFrame,
    store: Store,
    build_changes: Callable[[DataFrame], Sequence[Change]],
    trigger_config: TriggerConfig = AVAILABLE_NOW,
    tallies_per_row: int = 0,
) -> None:
    """Commit ``build_changes(batch)`` for each micro-batch, resuming from the last checkpoint.

    ``stream`` must derive from ``source.rows``. A file with a missing column fails the query before
    its batch is read; once the file is replaced, a new run resumes from that batch.

    Spark replays an interrupted batch. The store records the batch id in the same version as the
    changes, so a batch that was already committed is detected and not applied again.

    ``tallies_per_row`` is the maximum number of state keys added per source row. If set, parallelism
    scales with the data: each micro-batch is sized for its own rows, and the state for the backlog
    at the first start. The number of state partitions is fixed for the lifetime of the checkpoint.
    """
    checkpoint = f"{store.path}/_checkpoint"
    offset_log = HadoopDirectory(store.spark, f"{checkpoint}/offsets")
    if store.batch_id is not None and not offset_log.has(str(store.batch_id)):
        raise RuntimeError(
            f"{checkpoint} does not know batch {store.batch_id} of its tables"
        )

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        source.check(_get_batch_files(store.spark, checkpoint, batch_id))
        with staging_scope(store.spark):
            # Staging runs the stateful operators once, which even a replayed batch requires. It also
            # moves the data out of the stream's session, where adaptive query execution is disabled.
            staged_df = stage(batch, reader=store.spark)
            if batch_id != store.batch_id:
                staged_df = (
                    with_sized_session(staged_df) if tallies_per_row else staged_df
                )
                store.commit(*build_changes(staged_df), batch_id=batch_id)

    trigger = (
        {"processingTime": trigger_config.interval}
        if trigger_config.interval
        else {"availableNow": True}
    )
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch)
    )
    defaults, num_state_keys = STATE_STORE_SETTINGS, 0
    if tallies_per_row:
        defaults = STATE_STORE_SETTINGS | _COUNT_STATE_SETTINGS
        num_state_keys = 0 if offset_log.names() else tallies_per_row * source.count()
    with _apply_state_settings(store.spark, defaults, num_state_keys):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    if store.batch_id is None:
        # No data has arrived yet. Commit an empty batch so that the tables are still created.
        store.commit(
            *build_changes(store.spark.createDataFrame([], stream.schema).limit(0))
        )


def _get_batch_files(spark: SparkSession, checkpoint: str, batch_id: int) -> list[str]:
    """Read a batch's input URIs from the checkpoint, since aggregated rows lose file metadata."""
    offsets = HadoopDirectory(spark, f"{checkpoint}/offsets").read_text(str(batch_id))
    log_offset = re.search(r'"logOffset":(\d+)', offsets)[1]
    source_log = HadoopDirectory(spark, f"{checkpoint}/sources/0")
    # Spark periodically compacts the log, writing a batch's entries together with all earlier ones.
    _, *lines = source_log.read_text(
        log_offset if source_log.has(log_offset) else f"{log_offset}.compact"
    ).split("\n")
    entries = map(json.loads, filter(None, lines))
    return [entry["path"] for entry in entries if entry["batchId"] == int(log_offset)]


@contextmanager
def _apply_state_settings(
    spark: SparkSession, defaults: Mapping[str, str], keys: int
) -> Iterator[None]:
    """Temporarily configure the session for ``keys`` state keys while a starting query clones it."""
    with _query_start_lock:
        missing_defaults = {
            name: value
            for name, value in defaults.items()
            if spark.conf.get(name, None) is None
        }
        settings = missing_defaults | sized_settings(spark, keys)
        previous_settings = {name: spark.conf.get(name, None) for name in settings}
        for name, value in settings.items():
            spark.conf.set(name, value)
        try:
            yield
        finally:
            for name, value in previous_settings.items():
                if value is None:
                    spark.conf.unset(name)
                else:
                    spark.conf.set(name, value)
