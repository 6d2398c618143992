"""Utilities for small files and directories on any file system accessible to Spark."""

import json
import re
import uuid
from collections.abc import Iterator
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.errors import InputError


def list_input_files(df: DataFrame) -> DataFrame:
    """List a DataFrame's input files as ``file_name``, including empty files. The names stay in the JVM."""
    spark = df.sparkSession
    file_names = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    listing = spark._jsparkSession.createDataset(
        file_names, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(listing.toDF(), spark).toDF("file_name")


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the files Spark would read from a file path, directory or glob. See `list_input_files`."""
    return list_input_files(spark.read.format("binaryFile").load(path))


def list_empty_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the zero-byte files from `list_data_files`, which Spark scans always skip."""
    files = spark.read.format("binaryFile").load(path)
    return list_input_files(files).subtract(
        files.select("length").select(F.input_file_name())
    )


def literal_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"[\\*?\[\]{},]", r"\\\g<0>", path)


class HadoopDirectory:
    """A directory on a Hadoop file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._path_class(path)
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = path
        self._made_here: set[str] = set()

    def _child(self, name: str):
        return self._path_class(self._root, name)

    def uri(self) -> str:
        """Return the fully qualified URI, including the file system scheme."""
        return self._file_system.makeQualified(self._root).toUri().toASCIIString()

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with this name."""
        return self._file_system.exists(self._child(name))

    def has_file(self, name: str) -> bool:
        """Return whether the directory contains a regular file with this name."""
        return self._file_system.isFile(self._child(name))

    def names_in(self, subdir: str) -> list[str]:
        """List the entry names in a subdirectory."""
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._child(subdir))
        ]

    def require_replaceable(self, extension: str) -> None:
        """Raise `InputError` unless the directory is absent, empty, or has only Spark output in this format."""
        visible_count, part_file_count = (
            len(
                self._file_system.globStatus(
                    self._path_class(f"{literal_glob(self._path)}/{pattern}")
                )
            )
            for pattern in ("[^_.]*", f"part-*.{extension}")
        )
        if visible_count > part_file_count or self._file_system.isFile(self._root):
            raise InputError(
                f"will not replace {self._path}: it holds something other than a {extension} table"
            )

    def read_json(self, name: str) -> Any:
        """Parse a JSON file, or return None if it does not exist."""
        if not self.has(name):
            return None
        stream = self._file_system.open(self._child(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically, so readers never see a partial write."""
        self.create_file(name, json.dumps(content, indent=1).encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a small file atomically. Raise `FileExistsError` if it already exists."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._file_system.create(temp_path)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.has(name) or not self._file_system.rename(temp_path, self._child(name)):
            raise FileExistsError(f"another writer created {self._path}/{name} first")

    def make_subfolder(self, prefix: str) -> str:
        """Create an empty, uniquely named subdirectory and return its name."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._child(name))
        self._made_here.add(name)
        return name

    def make_temporary_subfolder(self, prefix: str) -> str:
        """Like `make_subfolder`, but the subdirectory is deleted when the application exits."""
        name = self.make_subfolder(prefix)
        self._file_system.deleteOnExit(self._child(name))
        return name

    def discard_own_subfolders(self, keep: set[str]) -> None:
        """Delete the subdirectories this instance created with `make_subfolder`, except those in ``keep``."""
        for name in self._made_here - keep:
            self._file_system.delete(self._child(name), True)
        self._made_here &= keep


class Journal:
    """An append-only, single-writer log of numbered JSON entries. The latest entry is the current state."""

    def __init__(self, spark: SparkSession, path: str):
        self._folder = HadoopDirectory(spark, path)
        self._length = 0

    @staticmethod
    def _name(entry_no: int) -> str:
        return f"{entry_no:010d}.json"

    def _catch_up(self) -> int:
        """Find the latest entry number by exponential search, because listing a long journal is slow."""
        step = 1
        while step:
            if self._folder.has(self._name(self._length + step)):
                self._length += step
                step *= 2
            else:
                step //= 2
        return self._length

    def latest(self) -> dict | None:
        """Return the latest entry, or None if the journal is empty."""
        return self._folder.read_json(self._name(self._catch_up()))

    def entries(self) -> Iterator[dict]:
        """Iterate over all entries, oldest first."""
        return (
            self._folder.read_json(self._name(entry_no))
            for entry_no in range(1, self._catch_up() + 1)
        )

    def append(self, entry: dict) -> None:
        """Append an entry atomically."""
        self._folder.create_json(self._name(self._catch_up() + 1), entry)
