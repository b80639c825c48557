"""Hadoop file system operations that the DataFrame API does not provide."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import SparkSession

# Reader options. With the default `maxFileAge`, a stream skips files that arrive over a week after their last change.
ALL_FILES_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "36500d"}


class Folder:
    """A directory on any Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._files().exists(self._locate(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        return sorted(
            entry.getPath().getName()
            for entry in self._files().globStatus(self._locate(pattern)) or ()
        )

    def create(self) -> None:
        self._files().mkdirs(self._locate())

    def create_temporary(self) -> None:
        """Create the directory and mark it for deletion on exit. Does nothing if it already exists."""
        fs, hadoop_path = self._files(), self._locate()
        if not fs.exists(hadoop_path):
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)

    @contextmanager
    def temporary_child(self) -> Iterator["Folder"]:
        """Yield a temporary subdirectory that is deleted recursively when the block exits."""
        child = self.child(uuid.uuid4().hex)
        child.create()
        try:
            yield child
        finally:
            child._files().delete(child._locate(), True)

    def reserve(self) -> Callable[[], None]:
        """Check that this path does not exist yet and return a callback that deletes anything written to it."""
        fs, hadoop_path = self._files(), self._locate()
        if fs.exists(hadoop_path):
            raise FileExistsError(f"{self.path} is in use")
        return lambda: fs.delete(hadoop_path, True)

    def move(self, name: str, destination: "Folder", new_name: str) -> None:
        """Move an entry into `destination` as `new_name`, which must not already exist."""
        if destination.has(new_name) or not self._files().rename(
            self._locate(name), destination._locate(new_name)
        ):
            raise FileExistsError(
                f"Cannot move {self.path}/{name} to {destination.path}/{new_name}"
            )

    def read_text(self, name: str) -> str:
        stream = self._files().open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new_text(self, name: str, text: str) -> None:
        """Write a text file atomically. Never overwrites an existing file."""
        temp_name = f".{uuid.uuid4().hex}.pending"
        stream = self._files().create(self._locate(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def _locate(self, name: str = ""):
        return _path_class(self.spark)(f"{self.path}/{name}")

    def _files(self):
        return self._locate().getFileSystem(self.spark._jsc.hadoopConfiguration())


@cache
def _path_class(spark: SparkSession):
    return spark._jvm.org.apache.hadoop.fs.Path
