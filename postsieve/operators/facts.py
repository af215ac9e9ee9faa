"""Bounce facts and per-address aggregations.

A bounce is a recipient row joined to its event. Bounces are ordered by the report's own timestamp string, compared
lexicographically, then by event ID and recipient ID. A late-arriving report therefore increments an address's counts,
but becomes its latest bounce only if its timestamp sorts highest.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, coalesce, col, count_if, desc, expr, lit, lower

from postsieve.functions.bounce_types import is_permanent, is_transient
from postsieve.functions.times import format_utc

# The first three fields are the sort key for the latest bounce; the rest are included for reporting.
_LATEST_BOUNCE = """
    max(struct(seen_at AS last_seen, event_id, recipient_id, bounce_type, bounce_subtype, diagnostic_code,
               subject AS last_subject, message_id AS last_message_id, ses_message_id AS last_ses_message_id))"""

RECIPIENT_FIELDS = [
    "id",
    "event_id",
    "email_address",
    "bounce_type",
    "bounce_subtype",
    "diagnostic_code",
]
LATEST_DETAILS = [
    "diagnostic_code",
    "last_subject",
    "last_message_id",
    "last_ses_message_id",
]


def normalize_addresses(recipients: DataFrame) -> DataFrame:
    """Lowercase ``email_address``, since legacy rows may not be normalized."""
    return recipients.withColumn("email_address", lower("email_address"))


def build_recipient_facts(recipients: DataFrame, events: DataFrame) -> DataFrame:
    """Join each recipient to its event. ``seen_at`` is the report's timestamp string, or ``created_at`` if null."""
    event_details = events.select(
        col("id").alias("event_id"),
        coalesce("bounce_timestamp", format_utc("created_at")).alias("seen_at"),
        "label",
        "source",
        "subject",
        "message_id",
        "ses_message_id",
    )
    recipient_details = recipients.selectExpr(
        "id AS recipient_id",
        "event_id",
        "lower(email_address) AS email_address",
        "bounce_type",
        "bounce_subtype",
        "diagnostic_code",
    )
    return recipient_details.join(event_details, "event_id")


def filter_bounce_class(
    facts: DataFrame, bounce_type: str | None, bounce_subtype: str | None = None
) -> DataFrame:
    """Filter bounces by type and subtype, case-insensitively. Empty arguments are ignored."""
    for column, value in (
        ("bounce_type", bounce_type),
        ("bounce_subtype", bounce_subtype),
    ):
        if value:
            facts = facts.where(lower(column) == value.lower())
    return facts


def type_counts() -> list[Column]:
    """Return aggregate expressions for ``permanent_count`` and ``transient_count``."""
    return [
        count_if(is_permanent()).alias("permanent_count"),
        count_if(is_transient()).alias("transient_count"),
    ]


def count_increments() -> dict[str, Column]:
    """Return the per-bounce increments for an address's total, permanent and transient counts."""
    return {
        "total_count": lit(1).cast("bigint"),
        "permanent_count": is_permanent().cast("bigint"),
        "transient_count": is_transient().cast("bigint"),
    }


def summed_counts() -> list[Column]:
    """Return aggregate expressions that sum any mix of ``count_increments`` and previously aggregated counts."""
    return [
        F.sum(column).alias(column)
        for column in ("total_count", "permanent_count", "transient_count")
    ]


def get_latest_per_address(facts: DataFrame, *agg_exprs: Column) -> DataFrame:
    """Return one row per address with the given aggregates and the fields of its latest bounce.

    Uses an aggregation instead of a window, so a hot key is reduced to one row per task before the shuffle.
    """
    aggregated = facts.groupBy("email_address").agg(
        expr(_LATEST_BOUNCE).alias("latest"), *agg_exprs
    )
    return aggregated.select("*", "latest.*").drop("latest", "event_id", "recipient_id")


def most_recent_first() -> list[Column]:
    """Return the sort order used to display and submit addresses."""
    return [desc("last_seen"), asc("email_address")]
