"""Track each address's bounce status over time, without shuffling all of an address's rows to a single task."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    lag,
    lead,
    max_by,
    struct,
)

from postsieve.functions.times import floor_time, micros_between
from postsieve.operators.facts import (
    normalize_addresses,
    count_increments,
    summed_counts,
    type_counts,
)
from postsieve.operators.frames import union_all
from postsieve.operators.ordering import add_running_totals
from postsieve.operators.skew import adaptive_lookup
from postsieve.operators.triage import REMOVE_NOW, section_field

_RUNNING_COUNTS = {
    "total_so_far": "total_count",
    "permanent_so_far": "permanent_count",
    "transient_so_far": "transient_count",
}


def to_count_increments(recipients: DataFrame) -> DataFrame:
    """Convert each recipient row to increments of its address's total, permanent and transient counts."""
    increments = (
        increment.alias(name) for name, increment in count_increments().items()
    )
    return normalize_addresses(recipients).select(
        "email_address", "id", "event_id", "created_at", *increments
    )


def sum_counts_by_address(*counts: DataFrame) -> DataFrame:
    """Sum the total, permanent and transient counts per address over any mix of increments and prior totals."""
    return union_all(counts).groupBy("email_address").agg(*summed_counts())


def _section_after_bounce(field: str) -> Column:
    return section_field(field, "permanent_so_far", "transient_so_far")


def _section_before_bounce(field: str) -> Column:
    return section_field(
        field,
        "permanent_so_far - permanent_count",
        "transient_so_far - transient_count",
    )


def triage_history(recipients: DataFrame) -> DataFrame:
    """Return one row per address and triage section it entered, with the triggering bounce and validity interval."""
    running_totals = add_running_totals(
        to_count_increments(recipients),
        ["created_at", "id"],
        _RUNNING_COUNTS,
        within="email_address",
    )
    transitions = running_totals.where(
        (col("total_so_far") == 1)
        | (_section_after_bounce("key") != _section_before_bounce("key"))
    )
    # An address never re-enters a section, so each window partition has at most four rows.
    address_window = Window.partitionBy("email_address").orderBy("total_so_far")
    return transitions.select(
        "email_address",
        _section_after_bounce("key").alias("section"),
        col("id").alias("recipient_id"),
        col("total_so_far").alias("bounce_no"),
        col("created_at").alias("valid_from"),
        lead("created_at").over(address_window).alias("valid_to"),
    )


def removal_alerts(increments: DataFrame, prior_counts: DataFrame) -> DataFrame:
    """Return the bounces at which an address first reaches the removal threshold, starting from ``prior_counts``."""
    # Prior counts have a null event id, which sorts first, so they seed each address's running totals.
    running_totals = add_running_totals(
        union_all([increments, prior_counts]),
        ["event_id", "id"],
        _RUNNING_COUNTS,
        "email_address",
    )
    crosses_threshold = (_section_after_bounce("bucket") == REMOVE_NOW) & (
        _section_before_bounce("bucket") != REMOVE_NOW
    )
    return running_totals.where(crosses_threshold & col("id").isNotNull()).select(
        "email_address",
        "event_id",
        col("created_at").alias("alerted_at"),
        _section_after_bounce("reason").alias("reason"),
        col("total_so_far").alias("bounces_so_far"),
    )


def bounce_episodes(
    recipients: DataFrame, gap: timedelta = timedelta(hours=72)
) -> DataFrame:
    """Sessionize each address's bounces, starting a new episode when consecutive bounces are more than ``gap`` apart.

    Bounces in the same time bucket of width ``gap`` always belong to one episode. Rows are therefore pre-aggregated by
    bucket, so the window processes at most one row per address and bucket, however often the address bounces.
    """
    gap_us = gap // timedelta(microseconds=1)
    if gap_us < 0:
        raise ValueError(f"A gap cannot be negative: {gap}")
    time_buckets = (
        normalize_addresses(recipients)
        .groupBy("email_address", floor_time("created_at", max(gap_us, 1)))
        .agg(
            F.min("created_at").alias("started_at"),
            F.max("created_at").alias("ended_at"),
            count("*").alias("bounces"),
            *type_counts(),
        )
    )
    address_window = Window.partitionBy("email_address").orderBy("started_at")
    return (
        time_buckets.withColumn(
            "after_gap",
            micros_between(lag("ended_at").over(address_window), "started_at") > gap_us,
        )
        .withColumn("episode_no", count_if("after_gap").over(address_window) + 1)
        .groupBy("email_address", "episode_no")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            *(
                F.sum(name).alias(name)
                for name in ("bounces", "permanent_count", "transient_count")
            ),
        )
    )


def bounces_after_suppression(
    recipients: DataFrame, events: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Summarize the bounces stored after each suppressed address was submitted, including their labels."""
    suppressed = ledger.where("status = 'success' AND submitted_at IS NOT NULL").select(
        "email_address", "submitted_at"
    )
    return (
        adaptive_lookup(
            normalize_addresses(recipients.select("email_address", "event_id")),
            suppressed,
            ["email_address"],
            "event_id",
        )
        .join(events.selectExpr("id AS event_id", "label", "created_at"), "event_id")
        .where("created_at > submitted_at")
        .groupBy("email_address", "submitted_at")
        .agg(
            count("*").alias("later_bounces"),
            count_distinct("label").alias("labels"),
            F.max("created_at").alias("last_bounce_at"),
            max_by("label", struct("created_at", "event_id")).alias("last_label"),
        )
    )
