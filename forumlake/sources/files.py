"""Parquet readers that reject files missing a declared column.

Spark would fill the column with nulls, which could, for example, turn every update into an insert.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from forumlake.folder import HadoopDirectory
from forumlake.plans.combining import union_labelled
from forumlake.schema import require_columns

# Up to this many files, reading every footer on the driver is cheaper than launching a Spark job.
MAX_FOOTERS = 16

# A glob character in one path makes a file stream read all other files in that batch a second time.
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def read_validated(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a file or directory as a plain scan, raising ``ValueError`` if a file lacks a column.

    With many files, a Spark job finds the suspect ones and the driver reads only their footers.
    """
    directory = HadoopDirectory(spark, path)
    df = spark.read.schema(schema).parquet(path)
    first_files = list(islice(directory.data_files(), MAX_FOOTERS + 1))
    for file in (
        first_files if len(first_files) <= MAX_FOOTERS else _find_suspect_files(df)
    ):
        _check_footer(directory, file, schema)
    return df


class FileStream:
    """A streaming source over ``<name>.parquet``. Filters on ``rows`` are pushed down to the scan.

    The caller must pass each micro-batch's files to :meth:`check` before reading them.
    """

    def __init__(
        self,
        spark: SparkSession,
        parent: str,
        name: str,
        schema: StructType,
        files_per_batch: int,
    ) -> None:
        self._folder = HadoopDirectory(spark, f"{parent}/{name}.parquet")
        self._schema = schema
        reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch).schema(
            schema
        )
        # A file stream requires a directory unless its path is a glob; this glob also matches a file.
        self.rows = reader.parquet(f"{parent}/{{{name}.parquet}}")
        self.check(list(islice(self._folder.data_files(), 1)))

    def check(self, uris: Sequence[str]) -> None:
        """Raise ``ValueError`` if a file is missing a column or has a wildcard in its path.

        With many files, a Spark job first narrows the footer check to the suspect ones.
        """
        if path := next(filter(_WILDCARD.search, map(unquote, uris)), None):
            raise ValueError(
                f"{path} holds a wildcard; rename it and use a new output folder"
            )
        for file in (
            uris if len(uris) <= MAX_FOOTERS else _find_suspect_files(self._read(uris))
        ):
            _check_footer(self._folder, file, self._schema)

    def count(self) -> int:
        """Count the rows currently in the source, without reading any column."""
        if not any(self._folder.data_files()):
            return 0
        return (
            self.rows.sparkSession.read.schema(self._schema)
            .parquet(self._folder.path)
            .count()
        )

    def _read(self, uris: Sequence[str]) -> DataFrame:
        reader = self.rows.sparkSession.read.schema(self._schema)
        return reader.option("basePath", self._folder.path).parquet(*map(unquote, uris))


def _check_footer(directory: HadoopDirectory, file: str, schema: StructType) -> None:
    require_columns(
        [name.lower() for name in directory.parquet_columns(file)], schema.names, file
    )


def _find_suspect_files(rows: DataFrame) -> Iterator[str]:
    """List the files in which some column's nulls form one contiguous run from the first row.

    A column is not scanned where the footer statistics show that it has no nulls.
    """
    position_columns = F.col("_metadata.file_path"), F.col("_metadata.row_index")
    null_positions = {
        name: rows.where(F.isnull(name)).select(*position_columns)
        for name in rows.columns
    }
    has_no_gap = F.count("*") > F.max("row_index")
    null_runs = (
        union_labelled(null_positions, "column")
        .groupBy("file_path", "column")
        .agg(has_no_gap)
    )
    suspect_files = (
        null_runs.toDF("file", "column", "has_no_gap")
        .where("has_no_gap")
        .select("file")
    )
    return (file for (file,) in suspect_files.distinct().toLocalIterator())
