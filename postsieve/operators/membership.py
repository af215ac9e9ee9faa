"""A compact probabilistic membership filter for email addresses, with no false negatives.

An address's SHA-256 hash determines its shard (the first 7 bytes, modulo the number of shards) and its fingerprint
(the next 2 bytes). Each shard stores the concatenated fingerprints of about 64 members. An address may be a member if
its fingerprint occurs anywhere in its shard, giving a false positive rate of about 0.2%.

The filter is a table with one row per shard, so it is built, stored and probed in parallel at any size. It is saved
as CSV lines of "shards,shard,fingerprints in Base64": about 3 bytes per member, and readable without Spark.
"""

from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    base64,
    coalesce,
    collect_set,
    contains,
    conv,
    lit,
    sha2,
    sort_array,
    substring,
    translate,
    unbase64,
    unhex,
)

MEMBERS_PER_SHARD = 64


def build_filter(members: DataFrame) -> DataFrame:
    """Build a membership filter from the ``email_address`` values in ``members``."""
    num_shards = max(1, ceil(members.count() / MEMBERS_PER_SHARD))
    shard, fingerprint = _shard_and_fingerprint(num_shards)
    return members.groupBy(
        lit(num_shards).cast("bigint").alias("shards"), shard.alias("shard")
    ).agg(
        unhex(array_join(sort_array(collect_set(fingerprint)), "")).alias(
            "fingerprints"
        )
    )


def save_filter(filter_df: DataFrame, path: str) -> None:
    single_line_base64 = translate(base64("fingerprints"), "\r\n", "")
    filter_df.select("shards", "shard", single_line_base64).write.csv(path)


def load_filter(spark: SparkSession, path: str) -> DataFrame:
    encoded_df = spark.read.schema(
        "shards bigint, shard bigint, fingerprints string"
    ).csv(path)
    return encoded_df.withColumn("fingerprints", unbase64("fingerprints"))


def probe_filter(
    addresses: DataFrame, filter_df: DataFrame, output_column: str
) -> DataFrame:
    """Add ``output_column``: false if the row's ``email_address`` is definitely not a member, otherwise true."""
    first_row = filter_df.select("shards").first()
    shard, fingerprint = _shard_and_fingerprint(first_row["shards"] if first_row else 1)
    might_contain = coalesce(contains("fingerprints", unhex(fingerprint)), lit(False))
    with_shard = addresses.withColumn("shard", shard).join(filter_df, "shard", "left")
    return with_shard.select(*addresses.columns, might_contain.alias(output_column))


def _shard_and_fingerprint(num_shards: int) -> tuple[Column, Column]:
    """Return expressions for an address's shard and hex-encoded fingerprint."""
    digest = sha2("email_address", 256)
    return conv(substring(digest, 1, 14), 16, 10).cast(
        "bigint"
    ) % num_shards, substring(digest, 15, 4)
