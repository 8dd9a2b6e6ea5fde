"""File and directory operations on any file system accessible to the Spark session."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for a location: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._paths_of = getattr(spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths
        self._as_text = getattr(
            spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so all nodes resolve it alike."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        # Fetch the listing as one string, since reading each entry takes several Py4J calls.
        listing = self._as_text(
            self._paths_of(self._system.listStatus(self._path(directory)))
        )
        return sorted(
            f",{listing[1:-1]}".split(f",{self.qualified(directory).rstrip('/')}/")[1:]
        )

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def touch(self, path: str) -> None:
        """Create an empty file, failing if it exists."""
        self._system.create(self._path(path), False).close()

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target exists."""
        if self.exists(target) or not self._system.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"cannot rename {source} to {target}")

    def remove_own(self, directory: str) -> None:
        """Recursively delete a directory. Only use on those the caller created in this run."""
        self._system.delete(self._path(directory), True)

    def temporary_folder(self, parent: str) -> str:
        """Create a temporary directory in ``parent`` that is deleted when the application exits."""
        temp_dir = f"{parent}/temporary-{uuid.uuid4().hex}"
        self.make_folder(temp_dir)
        self._system.deleteOnExit(self._path(temp_dir))
        return temp_dir

    @contextmanager
    def work_folder(self, parent: str) -> Iterator[str]:
        """Yield a unique path for a hidden staging directory in ``parent``; delete it on exit."""
        staging_dir = f"{parent}/_work-{uuid.uuid4().hex}"
        try:
            yield staging_dir
        finally:
            self.remove_own(staging_dir)
