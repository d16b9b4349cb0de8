"""File system operations that Spark's readers and writers do not provide, for any Hadoop-compatible location."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system identified by its URI scheme (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self.location = location.rstrip("/")
        self._apache = spark._jvm.org.apache
        self._path_type = self._apache.hadoop.fs.Path
        self._path = self._path_type(self.location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def create(self) -> None:
        """Create the directory and its parents if they do not exist."""
        self._system.mkdirs(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory does not exist."""
        if not self._system.exists(self._path):
            return []
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(
            self._system.listStatus(self._path)
        )
        # Fetch a single "{path,path}" string, because one JVM call per entry would slow a long-running stream.
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        parent = self._system.makeQualified(self._path).toString()
        return sorted(entry[:-1] for entry in listing.split(f"{parent}/")[1:])

    def rename(self, source: str, target: str) -> None:
        """Rename an entry in one operation, failing if ``target`` exists. Both paths are relative to the directory."""
        target_path = self._path_type(self / target)
        if self._system.exists(target_path):
            raise FileExistsError(self / target)
        if not self._system.rename(self._path_type(self / source), target_path):
            raise OSError(f"Could not rename {self / source} to {target}")

    def remove(self, name: str) -> None:
        """Delete an entry recursively. Callers must only pass entries that they named and wrote themselves."""
        self._system.delete(self._path_type(self / name), True)
