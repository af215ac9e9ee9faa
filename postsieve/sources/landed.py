"""Readers for input files landed by a mail fetcher or a webhook endpoint."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error

from postsieve.operators.ordering import number_rows
from postsieve.scratch import materialize
from postsieve.sources.tables import MAILBOX_MESSAGES, NOTIFICATION_REQUESTS, Table

# The name of a file's parent directory. File paths are URIs, so a plus sign must not be decoded as a space.
_FOLDER_NAME_EXPR = (
    "url_decode(replace(split_part(_metadata.file_path, '/', -2), '+', '%2B'))"
)


def read_mailbox(spark: SparkSession, path: str) -> DataFrame:
    """Read landed mail from Parquet, partitioned for decoding."""
    return _read_for_decoding(spark, MAILBOX_MESSAGES, path)


def read_requests(spark: SparkSession, path: str) -> DataFrame:
    """Read landed webhook requests from Parquet, partitioned for decoding."""
    return _read_for_decoding(spark, NOTIFICATION_REQUESTS, path)


def _read_for_decoding(spark: SparkSession, table: Table, path: str) -> DataFrame:
    """Repartition small inputs across all cores, as decoding costs far more than reading. Large ones are left as is."""
    df = table.read(spark, path)
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, "arrival_seq")
        if df.rdd.getNumPartitions() <= parallelism
        else df
    )


def read_eml_files(spark: SparkSession, folder: str, after_seq: int) -> DataFrame:
    """Read a mailbox saved as ``<folder>/<label>/<uid>.eml`` into the landed mail schema.

    Files have no arrival order, so they are numbered from ``after_seq`` + 1 by modification time, label and UID.
    Only the file metadata is sorted, not the content.
    """
    files = spark.read.load(
        folder, format="binaryFile", pathGlobFilter="*.eml", recursiveFileLookup=True
    )
    messages = files.selectExpr(
        "path",
        f"{_FOLDER_NAME_EXPR} AS label",
        "try_cast(substring_index(_metadata.file_name, '.', 1) AS bigint) AS uid",
        "content AS raw",
        "modificationTime AS received_at",
    )
    validated_uid = coalesce(
        "uid", raise_error(concat(lit("The file name is no UID: "), "path"))
    )
    file_metadata = messages.select(
        "path", "label", validated_uid.alias("uid"), "received_at"
    )
    numbered = number_rows(file_metadata, ["received_at", "label", "uid", "path"])
    arrival_order = materialize(
        numbered.select("path", (col("position") + after_seq).alias("arrival_seq"))
    )
    return messages.join(arrival_order, "path").select(*MAILBOX_MESSAGES.columns)


def read_uid_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Read text logs of processed UIDs from ``<folder>/<label>/<any name>`` as (label, line) rows."""
    return spark.read.text(folder, recursiveFileLookup=True).selectExpr(
        f"{_FOLDER_NAME_EXPR} AS label", "value AS line"
    )
