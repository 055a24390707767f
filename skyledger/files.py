"""Small-file and folder operations on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark and Hadoop treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


class FileSystem:
    """Wrapper around the Hadoop file system (HDFS, object store or local disk) for a location.

    Only used for listings, headers and small files; table data goes through Spark. Deletes are
    limited to temporary folders created by this process.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark._jvm
        self._settings = spark._jsc.hadoopConfiguration()
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(self._settings)

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists at the path."""
        return self._system.exists(self._path(path))

    def address(self, path: str) -> str:
        """Return the fully qualified URI, which resolves the same way on every machine."""
        return (
            self._system.makeQualified(self._path(path)).toUri().toString().rstrip("/")
        )

    def glob(self, folder: str, pattern: str) -> list[str]:
        """Return the sorted paths that match the pattern, relative to `folder`."""
        statuses = (
            self._system.globStatus(self._path(f"{escape_glob(folder)}/{pattern}"))
            or []
        )
        depth = pattern.count("/") + 1
        return sorted(
            "/".join(entry.getPath().toString().split("/")[-depth:])
            for entry in statuses
        )

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Yield a uniquely named temporary folder and delete it on exit."""
        folder = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(folder)
        try:
            yield folder
        finally:
            self.remove_own(folder)

    def remove_own(self, folder: str) -> None:
        """Recursively delete a folder. Only use this on folders the caller named and created."""
        self._system.delete(self._path(folder), True)

    def rename(self, path: str, new_path: str) -> None:
        """Rename a file or folder, failing if the destination already exists."""
        if self.exists(new_path) or not self._system.rename(
            self._path(path), self._path(new_path)
        ):
            raise OSError(f"Cannot rename {path} to {new_path}")

    @contextmanager
    def open_lines(self, path: str) -> Iterator[Iterator[str]]:
        """Open a UTF-8 file and yield a lazy iterator over its lines."""
        stream_reader = getattr(self._jvm, "java.io.InputStreamReader")
        buffered_reader = getattr(self._jvm, "java.io.BufferedReader")
        with closing(
            buffered_reader(stream_reader(self._system.open(self._path(path)), "UTF-8"))
        ) as reader:
            yield (f"{line}\n" for line in iter(reader.readLine, None))

    def read_bytes(self, path: str) -> bytes:
        """Read a small file fully into memory."""
        with closing(self._system.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing to a temporary path and renaming it."""
        folder, separator, name = path.rpartition("/")
        temp_path = f"{folder}{separator}_{name}.{uuid.uuid4().hex}"
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.rename(temp_path, path)

    def read_text(self, path: str) -> str:
        """Read a small file as UTF-8 text."""
        return self.read_bytes(path).decode()

    def write_text(self, path: str, text: str) -> None:
        """Create a UTF-8 text file atomically."""
        self.write_bytes(path, text.encode())

    def parquet_columns(self, path: str) -> list[str]:
        """Read column names from the footer of a Parquet file or a folder's first data file."""
        status = self._system.getFileStatus(self._path(path))
        if status.isDirectory():
            status = self._first_data_file(path)
        if status is None:
            return []
        input_file = getattr(
            self._jvm, "org.apache.parquet.hadoop.util.HadoopInputFile"
        )
        reader = getattr(self._jvm, "org.apache.parquet.hadoop.ParquetFileReader")
        with closing(
            reader.open(input_file.fromStatus(status, self._settings))
        ) as file:
            return [
                field.getName()
                for field in file.getFileMetaData().getSchema().getFields()
            ]

    def _first_data_file(self, folder: str):
        entries = self._system.listStatusIterator(self._path(folder))
        while entries.hasNext():
            entry = entries.next()
            if entry.isFile() and not entry.getPath().getName().startswith(("_", ".")):
                return entry
        return None
