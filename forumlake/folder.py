"""Directory listing and small-file I/O on any file system that Spark supports."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from urllib.parse import urlparse
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory accessed through the Hadoop file system that Spark resolves for its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._jvm = spark._jvm
        self._settings = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path.getFileSystem(self._settings)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self._files.exists(self._path):
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )

    def has(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def data_files(self) -> Iterator[str]:
        """Lazily yield the URI of each file that Spark would read, including in subdirectories."""
        if self._files.exists(self._path):
            files = self._files.listFiles(self._path, True)
            while files.hasNext():
                uri = files.next().getPath().toUri().toString()
                if not any(
                    segment.startswith(("_", ".")) for segment in self._steps_to(uri)
                ):
                    yield uri

    def parquet_columns(self, uri: str) -> list[str]:
        """List the columns of a Parquet file in this directory, including partition columns.

        Reads only the footer, because schema inference would trigger a Spark job.
        """
        reader_class = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        file_path = self._to_path(getattr(self._jvm, "java.net.URI")(uri))
        schema = (
            reader_class.readFooter(self._settings, file_path)
            .getFileMetaData()
            .getSchema()
        )
        partition_columns = [
            segment.partition("=")[0]
            for segment in self._steps_to(uri)
            if "=" in segment
        ]
        return [
            *map(schema.getFieldName, range(schema.getFieldCount())),
            *partition_columns,
        ]

    def _steps_to(self, uri: str) -> list[str]:
        return urlparse(uri).path.split("/")[
            self._files.makeQualified(self._path).depth() + 1 :
        ]

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_bytes(self, name: str, content: bytes) -> None:
        """Write ``content`` to a new file. Fails if the file already exists."""
        stream = self._files.create(self._to_path(self._path, name), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically write ``text`` to a new file. Fails if the file already exists."""
        temp_name = f".draft-{uuid4().hex}"
        self.write_bytes(temp_name, text.encode())
        temp_path = self._to_path(self._path, temp_name)
        target_path = self._to_path(self._path, name)
        if self._files.exists(target_path) or not self._files.rename(
            temp_path, target_path
        ):
            raise FileExistsError(
                f"{target_path.toString()} was written by someone else"
            )


class ScratchDirectory(HadoopDirectory):
    """A unique temporary directory under ``parent``, deleted when Spark exits if not earlier.

    These are the only directories that the library ever deletes.
    """

    def __init__(self, spark: SparkSession, parent: str) -> None:
        super().__init__(spark, f"{parent}/forumlake-scratch-{uuid4().hex}")
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def new_child(self) -> tuple[str, Callable[[], object]]:
        """Return a unique subdirectory path, not yet created, and a callback that deletes it."""
        name = uuid4().hex
        return f"{self.path}/{name}", lambda: self._files.delete(
            self._to_path(self._path, name), True
        )

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
