"""Directory operations and staged output commits for any file system that Spark supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A thin wrapper around the Hadoop FileSystem operations used by the sinks."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists."""
        return self._fs.exists(self._path(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the sorted paths that match a glob pattern."""
        return sorted(
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        )

    def count_files(self, folder: str) -> int:
        """Count the files in a directory recursively."""
        return self._fs.getContentSummary(self._path(folder)).getFileCount()

    def make(self, path: str) -> None:
        """Create a directory and any missing parents."""
        self._fs.mkdirs(self._path(path))

    def write_text(self, path: str, text: str) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(text.encode())

    def read_text(self, path: str) -> str:
        """Read a small text file into memory."""
        with closing(self._fs.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        self.make(target.rpartition("/")[0])
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not move {source} to {target}")

    @contextmanager
    def temporary(self, prefix: str) -> Iterator[str]:
        """Create a temporary directory whose path starts with `prefix`, and delete it on exit."""
        temp_dir = f"{prefix}-{uuid.uuid4().hex}"
        self.make(temp_dir)
        try:
            yield temp_dir
        finally:
            self._fs.delete(self._path(temp_dir), True)

    @contextmanager
    def publishing(self, folder: str) -> Iterator[str]:
        """Yield a hidden staging path and rename it to `folder` on success.

        Readers never see partial or duplicate output. Any previous contents of `folder` are archived in a sibling
        `_replaced` directory. The staging path's parent is created for this call and may hold temporary files.
        """
        folder = self.qualified(folder)
        parent, _, name = folder.rpartition("/")
        with self.temporary(f"{parent}/_draft") as temp_dir:
            yield f"{temp_dir}/output"
            if self.exists(folder):
                self.move(folder, f"{parent}/_replaced/{name}-{uuid.uuid4().hex}")
            self.move(f"{temp_dir}/output", folder)
