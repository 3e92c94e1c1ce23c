"""A versioned store of Parquet tables with atomic multi-table commits.

Spark cannot update Parquet in place, and an interrupted append or overwrite leaves a partial
table. Every write therefore goes to a new directory, visible only once a version file lists it::

    <path>/<table>/v<version>-<random>/*.parquet
    <path>/_versions/<version>.json

A run that fails before then leaves the last version intact. Concurrent writers are not supported.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forumlake.folder import HadoopDirectory
from forumlake.plans.combining import DELETED_COLUMN, latest_per_key, union_all, upsert
from forumlake.plans.concurrency import run_concurrently
from forumlake.plans.sizing import count_total_rows

# Merges are stored as deltas and applied on read. Exceeding this limit compacts the table.
MAX_PENDING_MERGES = 16
# Tiered compaction: this many appends are compacted into one directory, then this many of those,
# and so on. Streaming appends thus leave few directories, and each row is rewritten only a few times.
APPENDS_PER_FOLD = 32


@dataclass(frozen=True)
class Replace:
    """Overwrite a table with ``rows``."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Append:
    """Append ``rows`` to a table. If the table also receives merges, their keys must be new."""

    table: str
    rows: DataFrame


@dataclass(frozen=True)
class Merge:
    """Upsert one row per ``key``; a row flagged in ``DELETED_COLUMN`` deletes its key."""

    table: str
    rows: DataFrame
    key: Sequence[str]


Change = Replace | Append | Merge


@dataclass(frozen=True)
class _TableLayout:
    """The schema and data directories of one table at one version."""

    types: dict[str, str]
    parts: list[str]
    num_appends: int = 1
    merges: list[str] = field(default_factory=list)
    key: list[str] = field(default_factory=list)


class Store:
    """The tables in an output directory as of ``version``, which defaults to the latest.

    ``batch_id`` is the last micro-batch that a stream committed to this store, if any.
    """

    def __init__(
        self, spark: SparkSession, path: str, version: int | None = None
    ) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._versions = HadoopDirectory(spark, f"{self.path}/_versions")
        self.version = max(self.versions(), default=0) if version is None else version
        self.batch_id: int | None = None
        self._layouts: dict[str, _TableLayout] = {}
        if self.version:
            manifest = json.loads(self._versions.read_text(_version_file(self.version)))
            self.batch_id = manifest["batch_id"]
            self._layouts = {
                name: _TableLayout(**entry)
                for name, entry in manifest["tables"].items()
            }

    def __contains__(self, table: str) -> bool:
        return table in self._layouts

    def tables(self) -> list[str]:
        return sorted(self._layouts)

    def versions(self) -> list[int]:
        file_names = self._versions.names()
        return [
            int(name.removesuffix(".json"))
            for name in file_names
            if name.endswith(".json")
        ]

    def read(self, table: str) -> DataFrame:
        """Return a snapshot of a table. Later commits do not affect the returned DataFrame."""
        if table not in self:
            raise KeyError(
                f"{self.path} has no table {table!r}; it has {self.tables()}"
            )
        layout = self._layouts[table]
        base_df = self._scan(table, layout.parts, layout.types)
        if not layout.merges:
            return base_df
        column_types = {**layout.types, DELETED_COLUMN: "boolean"}
        changes = union_all(
            self._scan(table, [part], column_types).withColumn(
                "_turn", F.lit(merge_index)
            )
            for merge_index, part in enumerate(layout.merges)
        )
        if len(layout.merges) > 1:
            changes = latest_per_key(changes, layout.key, "_turn")
        return upsert(base_df, changes, layout.key)

    def read_or_empty(self, table: str, like: DataFrame) -> DataFrame:
        """Return a table, or an empty DataFrame with the schema of ``like`` if it does not exist."""
        return self.read(table) if table in self else like.limit(0)

    def rows_written(self, tables: Sequence[str]) -> int:
        """Count the rows scanned when reading the tables, including rows superseded by merges."""
        layouts = {table: self._layouts[table] for table in tables}
        return count_total_rows(
            self._scan(table, layout.parts + layout.merges, layout.types)
            for table, layout in layouts.items()
        )

    def commit(self, *changes: Change, batch_id: int | None = None) -> None:
        """Write one change per table concurrently, then atomically publish the next version."""
        table_names = [change.table for change in changes]
        if len(set(table_names)) < len(table_names):
            raise ValueError(f"a commit takes one change per table, not {table_names}")
        new_layouts = run_concurrently(
            self.spark, (partial(self._write, change) for change in changes)
        )
        layouts = self._layouts | dict(zip(table_names, new_layouts))
        batch_id = self.batch_id if batch_id is None else batch_id
        manifest = {
            "batch_id": batch_id,
            "tables": {name: asdict(layout) for name, layout in layouts.items()},
        }
        self._versions.publish_text(
            _version_file(self.version + 1), json.dumps(manifest, indent=1)
        )
        self.version, self.batch_id, self._layouts = self.version + 1, batch_id, layouts

    def unused_folders(self) -> list[str]:
        """List directories left by older versions and failed runs, for a retention job to delete."""
        return [
            f"{self.path}/{table}/{part}"
            for table, layout in sorted(self._layouts.items())
            for part in HadoopDirectory(self.spark, f"{self.path}/{table}").names()
            if part not in layout.parts + layout.merges
            and part < _part_prefix(self.version + 1)
        ]

    def _write(self, change: Change) -> _TableLayout:
        table, rows = change.table, change.rows
        column_types = {
            name: dtype for name, dtype in rows.dtypes if name != DELETED_COLUMN
        }
        layout = self._layouts.get(table)
        if layout is None or isinstance(change, Replace):
            if isinstance(change, Merge):
                rows = upsert(rows.drop(DELETED_COLUMN).limit(0), rows, change.key)
            return _TableLayout(column_types, [self._write_part(table, rows)])
        if column_types != layout.types:
            raise ValueError(
                f"{table} has the columns {layout.types}, not {column_types}"
            )
        if isinstance(change, Append):
            return self._append(table, layout, rows)
        key = list(change.key)
        if len(layout.merges) < MAX_PENDING_MERGES and layout.key in ([], key):
            return replace(
                layout, merges=[*layout.merges, self._write_part(table, rows)], key=key
            )
        return _TableLayout(
            layout.types, [self._write_part(table, upsert(self.read(table), rows, key))]
        )

    def _append(
        self, table: str, layout: _TableLayout, rows: DataFrame
    ) -> _TableLayout:
        num_retained = len(layout.parts)
        tier_count = layout.num_appends + 1
        while tier_count % APPENDS_PER_FOLD == 0:
            num_retained = num_retained - (APPENDS_PER_FOLD - 1)
            tier_count = tier_count // APPENDS_PER_FOLD
        if layout.parts[num_retained:]:
            rows = self._scan(
                table, layout.parts[num_retained:], layout.types
            ).unionByName(rows)
        parts = [*layout.parts[:num_retained], self._write_part(table, rows)]
        return replace(layout, parts=parts, num_appends=layout.num_appends + 1)

    def _write_part(self, table: str, rows: DataFrame) -> str:
        part = _part_prefix(self.version + 1) + uuid4().hex[:12]
        rows.write.parquet(f"{self.path}/{table}/{part}")
        return part

    def _scan(
        self, table: str, parts: list[str], column_types: dict[str, str]
    ) -> DataFrame:
        schema = ", ".join(f"`{name}` {dtype}" for name, dtype in column_types.items())
        paths = [f"{self.path}/{table}/{part}" for part in parts]
        return self.spark.read.schema(schema).parquet(*paths)


def _version_file(version: int) -> str:
    return f"{version:010d}.json"


def _part_prefix(version: int) -> str:
    return f"v{version:010d}-"
