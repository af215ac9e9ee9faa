"""Determine which addresses are suppressed and which are pending suppression.

An address is suppressed while its ledger row has status 'success'. It is pending if it has a Permanent bounce and is
not suppressed, so a failed submission stays pending and Transient bounces never make an address pending.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    col,
    count,
    count_if,
    explode,
    expr,
    lit,
    lower,
    zeroifnull,
)

from postsieve.functions.bounce_types import PERMANENT
from postsieve.functions.text import normalize_address, null_to_empty, strip
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.facts import (
    LATEST_DETAILS,
    filter_bounce_class,
    get_latest_per_address,
    most_recent_first,
)
from postsieve.operators.frames import first_match, combine_single_rows
from postsieve.operators.ordering import sort_and_limit, number_rows
from postsieve.operators.skew import adaptive_lookup
from postsieve.operators.triage import REMOVE_NOW, WATCH
from postsieve.service.calls import SUPPRESSION_REASON

CANDIDATE_COLUMNS = [
    "email_address",
    "last_seen",
    "bounce_count",
    "bounce_type",
    "bounce_subtype",
    *LATEST_DETAILS,
]
MAILABLE_VERDICTS = ("send", "watch")

_IS_SUPPRESSED = "suppressed IS NOT NULL AS suppressed"


def suppressed_addresses(ledger: DataFrame) -> DataFrame:
    return ledger.where("status = 'success'").select("email_address")


def exclude_suppressed(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the rows whose ``email_address`` is not suppressed."""
    return df.join(suppressed_addresses(ledger), "email_address", "left_anti")


def mark_suppressed(df: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a non-null ``suppressed`` flag. Expects ``email_address`` in its stored form, with few rows per address."""
    suppressed = suppressed_addresses(ledger).withColumn("suppressed", lit(True))
    return df.join(suppressed, "email_address", "left").selectExpr(
        *df.columns, _IS_SUPPRESSED
    )


def mark_suppressed_raw_addresses(addresses: DataFrame, ledger: DataFrame) -> DataFrame:
    """Add a ``suppressed`` flag to rows whose ``email_address`` may be unnormalized, blank or heavily duplicated."""
    normalized = addresses.withColumn("cleaned", normalize_address("email_address"))
    suppressed = suppressed_addresses(ledger).selectExpr(
        "email_address AS cleaned", "true AS suppressed"
    )
    flagged = adaptive_lookup(normalized, suppressed, ["cleaned"], how="left")
    return flagged.selectExpr(*addresses.columns, _IS_SUPPRESSED)


def suppression_list(
    facts: DataFrame, bounce_type: str | None = None, bounce_subtype: str | None = None
) -> DataFrame:
    """Return the bounce count and latest bounce for each address, optionally restricted to one bounce class."""
    filtered = filter_bounce_class(facts, bounce_type, bounce_subtype)
    return get_latest_per_address(
        filtered, count("*").alias("bounce_count")
    ).selectExpr(*CANDIDATE_COLUMNS)


def add_to_rollup(rollup: DataFrame, facts: DataFrame) -> DataFrame:
    """Merge bounces into the per-address rollup of ``bounce_count`` and latest bounce, regardless of arrival order."""
    new_rows = facts.withColumns(
        {"last_seen": col("seen_at"), "bounce_count": lit(1)}
    ).select(rollup.columns)
    latest = expr(
        "max(struct(last_seen, event_id, recipient_id, bounce_subtype)) AS latest"
    )
    totals = (
        rollup.union(new_rows)
        .groupBy("email_address")
        .agg(F.sum("bounce_count").alias("bounce_count"), latest)
    )
    return totals.select("email_address", "bounce_count", "latest.*")


def get_pending_candidates(
    facts: DataFrame, ledger: DataFrame, limit: int | None = None
) -> DataFrame:
    """Return each pending address with its Permanent bounce count and latest Permanent bounce.

    ``limit`` keeps the most recently bounced addresses. To avoid skew, the ledger is joined after aggregating to one
    row per address.
    """
    pending = exclude_suppressed(suppression_list(facts, PERMANENT), ledger)
    return (
        pending
        if limit is None
        else sort_and_limit(pending, most_recent_first(), limit)
    )


def lookup_candidates(
    addresses: DataFrame, facts: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return the ``get_pending_candidates`` rows for the given addresses, ignoring padding, case and duplicates."""
    lookup_keys = addresses.select(lower(strip("email_address")).alias("email_address"))
    prefilter = build_bloom_filter(lookup_keys, "email_address")
    matched = get_pending_candidates(prefilter(facts), ledger).join(
        lookup_keys.distinct(), "email_address", "left_semi"
    )
    return matched.where("email_address != ''")


def count_pending(
    facts: DataFrame,
    ledger: DataFrame,
    bounce_type: str = PERMANENT,
    bounce_subtype: str | None = None,
) -> DataFrame:
    """Return one row with ``pending``, the count of unsuppressed addresses with a bounce of the given class."""
    addresses = (
        filter_bounce_class(facts, bounce_type, bounce_subtype)
        .select("email_address")
        .distinct()
    )
    return exclude_suppressed(addresses, ledger).agg(count("*").alias("pending"))


def count_pending_by_class(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Count total and unsuppressed addresses per bounce type and subtype. Subtype '' covers the whole type."""
    subtypes = array_distinct(array(lit(""), lower(null_to_empty("bounce_subtype"))))
    address_classes = facts.where("bounce_type != ''").select(
        "email_address",
        lower("bounce_type").alias("bounce_type"),
        explode(subtypes).alias("bounce_subtype"),
    )
    return (
        mark_suppressed(address_classes.distinct(), ledger)
        .groupBy("bounce_type", "bounce_subtype")
        .agg(
            count("*").alias("addresses"), count_if(~col("suppressed")).alias("pending")
        )
    )


def ledger_counts(ledger: DataFrame) -> DataFrame:
    """Return one row with the counts of addresses whose last submission was ``successful`` or ``failed``."""
    return ledger.selectExpr(
        "count_if(status = 'success') AS successful",
        "count_if(status = 'error') AS failed",
    )


def submission_status(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return one row of ``pending``, ``successful`` and ``failed`` counts. Failed addresses also count as pending."""
    return combine_single_rows(count_pending(facts, ledger), ledger_counts(ledger))


def build_sync_plan(
    candidates: DataFrame, batch_size: int = 10, limit: int | None = None
) -> DataFrame:
    """Number up to ``limit`` candidates in submission order and group them into batches."""
    if batch_size < 1:
        raise ValueError(f"A batch holds at least one address, not {batch_size}")
    projected = candidates.select(
        "email_address", "bounce_subtype", "last_seen", "bounce_count"
    )
    return number_rows(projected, most_recent_first(), limit).selectExpr(
        "position",
        f"(position - 1) DIV {batch_size} + 1 AS batch_no",
        "email_address",
        f"'{PERMANENT}' AS source_bounce_type",
        "bounce_subtype",
        f"'{SUPPRESSION_REASON}' AS aws_reason",
        "last_seen",
        "bounce_count",
    )


def scrub_send_list(
    send_list: DataFrame, triage: DataFrame, ledger: DataFrame
) -> DataFrame:
    """Return a ``verdict`` per list and normalized address: 'blank', 'suppressed', 'remove', 'watch' or 'send'."""
    entries = send_list.groupBy(
        "list_name", normalize_address("email_address").alias("email_address")
    ).agg(count("*").alias("entries"), F.min("added_at").alias("first_added_at"))
    with_triage = entries.join(
        triage.select("email_address", "total_count", "decision_bucket"),
        "email_address",
        "left",
    )
    verdict_conditions = {
        "blank": col("email_address") == "",
        "suppressed": col("suppressed"),
        "remove": col("decision_bucket") == REMOVE_NOW,
        "watch": col("decision_bucket") == WATCH,
    }
    return mark_suppressed(with_triage, ledger).select(
        *entries.columns,
        first_match(verdict_conditions, "send").alias("verdict"),
        zeroifnull("total_count").alias("bounces"),
    )
