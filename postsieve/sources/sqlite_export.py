"""Read a Parquet export of a single-node installation's SQLite database as the store's five tables.

The export is a directory with one ``<name>.parquet`` per database table, on any storage that Spark can read.
"""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, when

from postsieve.sources.files import Folder
from postsieve.sources.tables import EVENTS, LEDGER, STORE_TABLES, Table

log = logging.getLogger(__name__)

# Tables that are named differently in the SQLite database.
SQLITE_TABLE_NAMES = {LEDGER: "aws_suppression_submissions"}


def read_sqlite_export(spark: SparkSession, path: str) -> dict[Table, DataFrame]:
    """Read tables in the store's schema. Events are required; other missing tables are empty, missing columns null."""
    folder = Folder(spark, path)
    if not folder.exists(f"{EVENTS.name}.parquet"):
        raise FileNotFoundError(
            f"{folder.path} is no folder of exported tables: it lacks {EVENTS.name}.parquet"
        )
    return {table: _read_table(spark, folder, table) for table in STORE_TABLES}


def _read_table(spark: SparkSession, folder: Folder, table: Table) -> DataFrame:
    file_name = f"{SQLITE_TABLE_NAMES.get(table, table.name)}.parquet"
    if not folder.exists(file_name):
        log.warning("%s lacks %s, so %s is empty", folder.path, file_name, table.name)
        return table.read(spark)
    df = spark.read.parquet(f"{folder.path}/{file_name}")
    source_types = dict(df.dtypes)
    return df.select(
        *(
            _cast_column(column, source_types.get(column), dtype).alias(column)
            for column, dtype in table.types.items()
        )
    )


def _cast_column(column: str, source_type: str | None, target_type: str) -> Column:
    """Cast a column to the target type. Timestamps without a time zone are interpreted as UTC."""
    value = col(column) if source_type else lit(None)
    if target_type == "timestamp" and source_type != target_type:
        text = value.cast("string")
        value = when(text.rlike(r"(Z|[+-]\d\d:\d\d)\z"), text).otherwise(
            concat(text, lit("Z"))
        )
    return value.cast(target_type)
