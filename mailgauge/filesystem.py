"""File operations missing from the DataFrame API, for any file system that Spark supports."""

import re

from pyspark.sql import SparkSession


class Location:
    """A Hadoop path whose file system is resolved from its URI scheme."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._spark = spark
        self._jvm = sc._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the path with its scheme and authority, as Spark's file sources report it."""
        return self._filesystem.makeQualified(self._path).toString()

    def name(self) -> str:
        """Return the final path component."""
        return self._path.getName()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._filesystem.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether this path is a directory."""
        return self._filesystem.isDirectory(self._path)

    def parent(self) -> "Location":
        """Return the parent directory."""
        parent_path = self._filesystem.makeQualified(self._path).getParent()
        return Location(self._spark, parent_path.toString())

    def names(self, pattern: str) -> list[str]:
        """List the entry names that match a regex. A missing directory yields an empty list."""
        if not self.exists():
            return []
        # Format the listing as "{path,path}" in the JVM to avoid several Py4J calls per entry.
        apache = self._jvm.org.apache
        paths = apache.hadoop.fs.FileUtil.stat2Paths(
            self._filesystem.listStatus(self._path)
        )
        listing = apache.commons.lang3.ArrayUtils.toString(paths)
        return re.findall(rf"/({pattern})[,}}]", listing)

    def create_empty(self) -> None:
        """Create an empty file and any missing parent directories. Fail if the file exists."""
        self._filesystem.create(self._path, False).close()

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories the current job created."""
        self._filesystem.delete(self._path, True)


def require_paths_absent(spark: SparkSession, *paths: str | None) -> None:
    """Fail fast if any of a job's output paths already exists."""
    for path in filter(None, paths):
        if Location(spark, path).exists():
            raise FileExistsError(f"output path {path} already exists")
