"""Materialize intermediate results to shared storage so that they survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from postsieve.session import LARGE_ROW_SETTINGS, temporary_defaults
from postsieve.sources.files import Folder, TemporaryFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Less decoded Parquet than this does not justify the overhead of a task, or an extra file in each store table.
LEAST_TASK_BYTES = 16 << 20

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_scratch_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="postsieve-"))
    return sc.getCheckpointDir()


def new_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{_scope.get() or get_scratch_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's intermediate tables on exit, so that they do not accumulate in long-running jobs."""
    with TemporaryFolder(spark, get_scratch_dir(spark)) as folder:
        token = _scope.set(folder.path)
        try:
            yield
        finally:
            _scope.reset(token)


def write_table(
    df: DataFrame, path: str, partition_by: str | list[str] | None = None
) -> DataFrame:
    """Write a DataFrame to a new Parquet table and read it back."""
    df.write.parquet(path, partitionBy=partition_by)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as Parquet, enabling column pruning and accurate join size estimates downstream."""
    return write_table(df, new_path(df.sparkSession, "table"))


def materialize_observed(df: DataFrame, *aggregates: str) -> tuple[DataFrame, dict]:
    """Materialize a DataFrame and collect named SQL aggregates during the write, avoiding a separate job."""
    observation = Observation()
    return materialize(df.observe(observation, *map(expr, aggregates))), observation.get


def materialize_decoded(df: DataFrame) -> DataFrame:
    """Materialize rows decoded from landed input, using a small reader batch size for this step only.

    Decoding uses all cores regardless of input size. Small results are coalesced to avoid tiny downstream tasks.
    """
    spark = df.sparkSession
    path = new_path(df.sparkSession, "table")
    with temporary_defaults(spark, LARGE_ROW_SETTINGS):
        decoded = write_table(df, path)
    num_partitions = Folder(spark, path).size() // LEAST_TASK_BYTES + 1
    return (
        decoded.coalesce(num_partitions)
        if num_partitions < spark.sparkContext.defaultParallelism
        else decoded
    )


def checkpoint(df: DataFrame) -> DataFrame:
    """Write a reliable checkpoint, preserving the DataFrame's partitioning. Intended for narrow rows."""
    spark = df.sparkSession
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(get_scratch_dir(spark))
    return df.checkpoint()
