"""Helpers for small metadata files and directory listings on any file system that Spark can read."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        # Use the fully qualified name, since Py4J would otherwise search all JARs for each package segment.
        self._to_path = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._to_path(str(path))
        self._fs = hadoop_path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._root = self._fs.makeQualified(hadoop_path)
        self.path: str = self._root.toString()

    def exists(self, name: str = ".") -> bool:
        return self._fs.exists(self._to_path(self._root, name))

    def create(self) -> None:
        """Create the directory, raising ``FileExistsError`` if it already exists."""
        if self.exists():
            raise FileExistsError(f"{self.path} already exists")
        self._fs.mkdirs(self._root)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of the entries that match a glob pattern."""
        entries = self._fs.globStatus(self._to_path(self._root, pattern)) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._fs.getContentSummary(self._root).getLength()

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._to_path(self._root, name)
        temp_path = self._to_path(target_path.getParent(), f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            self._fs.delete(temp_path, False)
            if self._fs.exists(target_path):
                raise FileExistsError(f"{self.path}/{name} already exists")
            raise OSError(f"{self.path}/{name} could not be published")


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small UTF-8 file into a string."""
    return Folder(spark, path).read_text(".")


class TemporaryFolder(Folder):
    """Context manager that creates a uniquely named directory under ``parent`` and deletes it on exit."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/postsieve-{uuid.uuid4().hex}")

    def __enter__(self) -> "TemporaryFolder":
        self.create()
        return self

    def __exit__(self, *error: object) -> None:
        self._fs.delete(self._root, True)
