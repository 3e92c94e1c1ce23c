"""Helpers for running this package's NumPy code in Spark tasks, on chunks of bounded size."""

from __future__ import annotations

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import suppress
from functools import lru_cache
from importlib import resources
from itertools import groupby, pairwise
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forumlake.folder import ScratchDirectory
from forumlake.llm.arrays import lengths_to_bounds, iter_chunk_ranges, run_bounds
from forumlake.plans.staging import get_shared_folder

Columns = Mapping[str, Any]

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_bytes(column: str = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit("")).cast("binary")


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema. Must be called on the driver."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def with_computed_columns(
    df: DataFrame,
    input_col: Column,
    compute: Callable[[pa.Array], Columns],
    output_ddl: str,
    portion: int = 1 << 20,
) -> DataFrame:
    """Add or replace the columns in ``output_ddl`` by applying ``compute`` to ``input_col``.

    ``input_col`` must be non-null and hold binary values, arrays, or structs whose first field is
    one of those. ``compute`` receives chunks of whole values totalling about ``portion`` elements.
    The other columns never leave the JVM, and there is no shuffle.
    """
    ship_library(df.sparkSession)
    schema = arrow_schema(output_ddl)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            values = batch.field(0) if pa.types.is_struct(batch.type) else batch
            length_fn = (
                pc.list_value_length
                if pa.types.is_list(values.type)
                else pc.binary_length
            )
            for start, end in iter_chunk_ranges(
                lengths_to_bounds(length_fn(values).to_numpy()), portion
            ):
                yield pa.record_batch(
                    dict(compute(batch[start:end])), schema
                ).to_struct_array()
        # The Python worker is reused, and its next task may need this memory for NumPy.
        pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a filter on its output does not evaluate it twice.
    result_col = F.arrow_udf(compute_batches, output_ddl).asNondeterministic()(
        input_col
    )
    temp_name = f"_computed_{uuid4().hex}"
    output_cols = {field: F.col(temp_name)[field] for field in schema.names}
    return df.withColumn(temp_name, result_col).withColumns(output_cols).drop(temp_name)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], keys: list[str]
) -> Iterator[pa.Table]:
    """Yield one table per group from batches sorted by the integer columns ``keys``.

    Only one group is held in memory at a time. With many small groups, this avoids the overhead
    of one call from the JVM per group.
    """

    def iter_group_slices() -> Iterator[tuple[list[int], pa.RecordBatch]]:
        for batch in batches:
            key_arrays = [batch[key].to_numpy() for key in keys]
            bounds = np.unique(
                np.concatenate([run_bounds(values) for values in key_arrays])
            )
            for start, end in pairwise(bounds.tolist()):
                yield [values[start] for values in key_arrays], batch[start:end]

    for _, group in groupby(iter_group_slices(), key=lambda item: item[0]):
        yield pa.Table.from_batches(batch for _, batch in group)


@lru_cache(maxsize=8)
def ship_library(spark: SparkSession) -> None:
    """Ship this package to the executors as a zip, so that it need not be installed there."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as zip_file:
        directories = [("forumlake", resources.files("forumlake"))]
        for path, directory in directories:
            for entry in directory.iterdir():
                if entry.is_dir():
                    directories.append((f"{path}/{entry.name}", entry))
                elif entry.name.endswith(".py"):
                    zip_file.writestr(f"{path}/{entry.name}", entry.read_bytes())
    scratch_dir = ScratchDirectory(spark, get_shared_folder(spark))
    zip_name = f"forumlake-{uuid4().hex}.zip"
    scratch_dir.write_bytes(zip_name, buffer.getvalue())
    spark.sparkContext.addPyFile(f"{scratch_dir.path}/{zip_name}")


def with_shuffle_cleanup(df: DataFrame) -> DataFrame:
    """Have Spark delete the shuffle files of ``df`` once it is written, without waiting for GC.

    The setting is session-scoped, so the DataFrame is moved to a cloned session to avoid affecting
    queries on other threads.
    """
    spark = df.sparkSession
    view_name = f"forumlake_{uuid4().hex}"
    cloned_session = spark.newSession()
    settings = spark.conf.getAll | {_SHUFFLE_CLEANUP_SETTING: "true"}
    for key, value in settings.items() - cloned_session.conf.getAll.items():
        # The session config may include application-level settings that cannot be set at runtime.
        with suppress(AnalysisException):
            cloned_session.conf.set(key, value)
    df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
