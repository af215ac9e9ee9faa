"""Shared storage access from executor tasks, where Spark's file system classes are unavailable."""

from pyarrow import fs

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the file system and path for a Hadoop-style URI such as "file:/a", "hdfs://b/c" or "s3a://d/e"."""
    if uri.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + uri.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))
