"""JSON Lines in UTF-8, with explicit nulls and UTC timestamps."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_TIMESTAMP_OPTIONS = {
    "timeZone": "UTC",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}


def write_json(rows: DataFrame, path: str) -> None:
    """Write JSON Lines to a new directory, preserving row order within and across files."""
    rows.write.options(ignoreNullFields=False, **_TIMESTAMP_OPTIONS).json(path)


def read_json(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_json``."""
    return spark.read.options(mode="FAILFAST", **_TIMESTAMP_OPTIONS).json(path, schema)
