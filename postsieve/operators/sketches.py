"""Approximate aggregations with known error bounds, computed from bounded-size sketches."""

from datetime import date
from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    percentile_approx,
    sequence,
    when,
)

from postsieve.functions.times import (
    SECOND_US,
    micros_between,
    parse_instant,
    to_utc_date,
)
from postsieve.operators.domains import with_domain

# 2**16 registers give a standard error of 0.4% in at most 64 KB per day.
HLL_PRECISION = 16

# A frequent-items sketch that tracks m items has a maximum error of 3.5 / m times the row count.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 64


def daily_address_sketches(recipients: DataFrame) -> DataFrame:
    """Return the bounce count and a HyperLogLog ``sketch`` of bounced addresses for each UTC day."""
    return recipients.groupBy(to_utc_date("created_at").alias("bounce_day")).agg(
        count("*").alias("bounces"),
        hll_sketch_agg(lower("email_address"), HLL_PRECISION).alias("sketch"),
    )


def estimate_distinct_addresses(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Return one row with the approximate count of distinct ``addresses`` that bounced in an inclusive date range."""
    in_range = sketches.where(col("bounce_day").between(start_date, end_date))
    return in_range.agg(hll_sketch_estimate(hll_union_agg("sketch")).alias("addresses"))


def trailing_addresses(sketches: DataFrame, window_days: int = 30) -> DataFrame:
    """Estimate distinct addresses for each day with bounces and for the ``window_days`` days ending on that day."""
    is_current_day = col("days_later") == 0
    return (
        sketches.withColumn(
            "days_later", explode(sequence(lit(0), lit(window_days - 1)))
        )
        .groupBy(date_add("bounce_day", "days_later").alias("bounce_day"))
        .agg(
            F.max(when(is_current_day, col("bounces"))).alias("bounces"),
            F.max(when(is_current_day, hll_sketch_estimate("sketch"))).alias(
                "day_addresses"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing_addresses"),
        )
        .where("bounces IS NOT NULL")
    )


def find_heavy_hitters(recipients: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Find the addresses and domains that account for at least ``min_share`` of all bounces.

    There are no false negatives, nothing below ``min_share / 2`` is returned, and the count error is at most
    ``min_share / 4`` of all bounces. Only sketches are shuffled, and they are merged in two stages so that no single
    task has to merge all of them.
    """
    max_error = min_share / 4
    max_items = ceil(FREQUENT_ITEMS_ERROR / max_error)
    dimension_values = with_domain(recipients).selectExpr(
        f"spark_partition_id() % {MERGE_GROUPS} AS merge_group",
        "stack(2, 'address', email_address, 'domain', domain) AS (dimension, value)",
    )
    return (
        dimension_values.groupBy("dimension", "merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(value, {max_items}) AS sketch"),
            count("*").alias("rows"),
        )
        .groupBy("dimension")
        .agg(
            expr(f"approx_top_k_combine(sketch, {max_items}) AS sketch"),
            F.sum("rows").alias("total_bounces"),
        )
        .withColumn("items", expr(f"approx_top_k_estimate(sketch, {max_items})"))
        .selectExpr("dimension", "inline(items) AS (value, bounces)", "total_bounces")
        .where(col("bounces") >= col("total_bounces") * (min_share - max_error))
    )


def report_lag(events: DataFrame, accuracy: int = 2_000) -> DataFrame:
    """Estimate bounce-to-storage lag percentiles in seconds per feed and label, with rank error <= 1 / ``accuracy``."""
    lag_seconds = (
        micros_between(parse_instant("bounce_timestamp"), "created_at") / SECOND_US
    )
    return (
        events.select("source", "label", lag_seconds.alias("lag"))
        .groupBy("source", "label")
        .agg(
            count("*").alias("events"),
            count("lag").alias("timed_events"),
            percentile_approx("lag", [0.5, 0.9, 0.99], accuracy).alias("lags"),
        )
        .selectExpr(
            "* EXCEPT (lags)",
            "lags[0] AS p50_seconds",
            "lags[1] AS p90_seconds",
            "lags[2] AS p99_seconds",
        )
    )
