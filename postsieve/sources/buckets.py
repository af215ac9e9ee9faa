"""Bucketed Parquet tables. A lookup reads only the buckets that match its keys, without shuffling them.

Spark keeps bucketing metadata only in its catalog, so each directory is temporarily registered as an external table.
Dropping that table leaves the files intact.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators.broadcasts import build_bloom_filter

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
# Spark appends the bucket ID to each file name.
_FILE_BUCKET_ID_EXPR = r"int(regexp_extract(_metadata.file_name, r'_(\d+)\.', 1))"


class Bucketed(NamedTuple):
    rows: DataFrame
    key: str
    buckets: int

    def near(self, keys: DataFrame) -> DataFrame:
        """Return all rows matching the keys, possibly with a few false positives. Only bucket IDs are collected.

        If the keys span most buckets, they are repartitioned to match and semi-joined, to avoid shuffling the table.
        """
        keys = keys.select(self.key)
        bucket_ids = (
            keys.selectExpr(f"pmod(hash({self.key}), {self.buckets})")
            .distinct()
            .collect()
        )
        if 2 * len(bucket_ids) > self.buckets:
            return self.rows.join(
                keys.distinct().repartition(self.buckets, self.key).hint("merge"),
                self.key,
                "semi",
            )
        bucket_ids_sql = (
            ", ".join(str(bucket_id) for (bucket_id,) in bucket_ids) or "NULL"
        )
        return build_bloom_filter(keys, self.key)(
            self.rows.where(f"{_FILE_BUCKET_ID_EXPR} IN ({bucket_ids_sql})")
        )


def write_buckets(df: DataFrame, path: str, key: str, buckets: int) -> None:
    """Write a DataFrame to a new directory with one file per bucket, sorted by the key."""
    with _temp_table_name(df.sparkSession) as name:
        df.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(
            key
        ).saveAsTable(name, "parquet", path=path)


def read_buckets(
    spark: SparkSession, schema: str, path: str, key: str, buckets: int
) -> Bucketed:
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    bucket_spec = f"CLUSTERED BY ({key}) SORTED BY ({key}) INTO {buckets} BUCKETS"
    with _temp_table_name(spark) as name:
        spark.sql(
            f"CREATE TABLE {name} ({schema}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        return Bucketed(spark.table(name), key, buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    name = f"postsieve_{uuid.uuid4().hex}"
    try:
        yield name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {name}")
