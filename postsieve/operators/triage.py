"""Recommendations per address: remove it now, watch it, or ignore it for now."""

from collections.abc import Sequence
from functools import cache
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    when,
)

from postsieve.functions.bounce_types import TRANSIENT
from postsieve.operators.facts import (
    LATEST_DETAILS,
    count_increments,
    filter_bounce_class,
    get_latest_per_address,
    most_recent_first,
    summed_counts,
    type_counts,
)
from postsieve.operators.frames import union_all
from postsieve.operators.ordering import sort_and_limit, number_rows

REMOVE_NOW, WATCH, IGNORE = BUCKETS = ("remove now", "watch", "ignore for now")
BUCKET_COLUMNS = {bucket: bucket.replace(" ", "_") for bucket in BUCKETS}


class Section(NamedTuple):
    """A report section and its triage decision. ``rule`` is a SQL predicate on the Permanent and Transient counts."""

    key: str
    rule: str
    rank: int
    bucket: str
    priority: int
    reason: str
    title: str
    subtitle: str


# Triage rules and their user-facing text, in report order. The first matching rule applies to each address.
SECTIONS = (
    Section(
        key="remove-now-permanent",
        rule="{permanent} > 0",
        rank=0,
        bucket=REMOVE_NOW,
        priority=0,
        reason="Permanent bounce observed",
        title="Recommended removals - permanent",
        subtitle="The receiving side has refused these addresses for good.",
    ),
    Section(
        key="remove-now-transient",
        rule="{transient} >= 3",
        rank=1,
        bucket=REMOVE_NOW,
        priority=0,
        reason="Transient bounce reached 3-hit rule",
        title="Recommended removals - transient repeaters",
        subtitle="Three or more temporary failures suggest that the trouble will not pass.",
    ),
    Section(
        key="watch",
        rule="{transient} = 2",
        rank=2,
        bucket=WATCH,
        priority=1,
        reason="Transient bounce reached 2-hit watch threshold",
        title="Recommended watch",
        subtitle="One more temporary failure makes these addresses due for removal.",
    ),
    Section(
        key="ignore",
        rule="true",
        rank=3,
        bucket=IGNORE,
        priority=2,
        reason="Single transient bounce",
        title="Recommended ignores",
        subtitle="Nothing needs doing unless these addresses bounce again.",
    ),
)

# Aliases accepted in user input for each bucket.
BUCKET_NAMES = {
    REMOVE_NOW: ("remove-now", "remove now"),
    WATCH: ("watch",),
    IGNORE: ("ignore", "ignore-for-now", "ignore for now"),
}

# Filter predicate for each bucket. 'watch' also matches addresses that have Permanent bounces.
BUCKET_FILTERS = {
    None: "true",
    REMOVE_NOW: "permanent_count > 0 OR transient_count >= 3",
    WATCH: "transient_count = 2",
    IGNORE: "transient_count <= 1 AND permanent_count = 0",
}

TRIAGE_COLUMNS = [
    "email_address",
    "last_seen",
    "total_count",
    "permanent_count",
    "transient_count",
    "bounce_type",
    "bounce_subtype",
    *LATEST_DETAILS,
    "decision_bucket",
    "decision_reason",
    "decision_priority",
]


@cache
def section_field(
    field: str, permanent: str = "permanent_count", transient: str = "transient_count"
) -> Column:
    """Return ``field`` of the first section matching the counts, given as column names or SQL expressions."""
    rules = (
        section.rule.format(permanent=permanent, transient=transient)
        for section in SECTIONS
    )
    return coalesce(
        *(
            when(expr(rule), getattr(section, field))
            for rule, section in zip(rules, SECTIONS)
        )
    )


def add_triage_decision(counts: DataFrame) -> DataFrame:
    """Add the decision columns derived from ``permanent_count`` and ``transient_count``."""
    return counts.withColumns(
        {
            f"decision_{field}": section_field(field)
            for field in ("bucket", "reason", "priority")
        }
    )


def address_triage(facts: DataFrame) -> DataFrame:
    """Return one row per address with its counts, latest bounce of any type, and triage decision."""
    aggregated = get_latest_per_address(
        facts, count("*").alias("total_count"), *type_counts()
    )
    return add_triage_decision(aggregated).selectExpr(*TRIAGE_COLUMNS)


def updated_triage(earlier: DataFrame, facts: DataFrame) -> DataFrame:
    """Merge ``facts`` into the previous triage state. The result is independent of arrival order.

    Each row keeps the ids of its latest bounce as a tie-breaker for future bounces with the same timestamp.
    """
    renames = {
        "seen_at": "last_seen",
        "event_id": "last_event_id",
        "recipient_id": "last_recipient_id",
    }
    increments = facts.withColumnsRenamed(renames).withColumns(count_increments())
    latest = F.max(struct(*renames.values(), "bounce_type", "diagnostic_code")).alias(
        "latest"
    )
    grouped = union_all([increments, earlier]).groupBy("email_address")
    totals = grouped.agg(latest, *summed_counts())
    return add_triage_decision(totals.select("*", "latest.*").drop("latest"))


def report_order() -> list[Column]:
    return [section_field("rank"), *most_recent_first()]


def resolve_bucket(name: str | None) -> str | None:
    """Resolve an alias to its canonical bucket name. Return None, meaning all buckets, for a blank name."""
    normalized = (name or "").strip().lower().replace("_", "-")
    resolved = next(
        (bucket for bucket, aliases in BUCKET_NAMES.items() if normalized in aliases),
        None,
    )
    if normalized and not resolved:
        raise ValueError(f"Unknown bucket {name!r}: choose remove-now, watch or ignore")
    return resolved


def filter_by_bucket(triage: DataFrame, name: str | None) -> DataFrame:
    """Return the triage rows that match the named bucket's filter."""
    return triage.where(BUCKET_FILTERS[resolve_bucket(name)])


def explode_bucket_filters(triage: DataFrame, names: Sequence[str | None]) -> DataFrame:
    """Explode each triage row into one row per named filter it matches, labelled in ``bucket_filter``, in one pass."""
    buckets = dict.fromkeys(map(resolve_bucket, names))
    matches = array(
        *(when(expr(BUCKET_FILTERS[bucket]), bucket or "all") for bucket in buckets)
    )
    return triage.withColumn("bucket_filter", explode(matches)).where(
        "bucket_filter IS NOT NULL"
    )


def triage_summary(
    triage: DataFrame, names: Sequence[str | None] = (None,)
) -> DataFrame:
    """Return one row per named filter with its total and per-decision address counts, computed in one pass."""

    def build_counts(bucket: str | None) -> Column:
        matches = expr(BUCKET_FILTERS[bucket])
        decision = col("decision_bucket")
        return struct(
            lit(bucket or "all").alias("bucket_filter"),
            count_if(matches).alias("total_addresses"),
            *(
                count_if(matches & (decision == name)).alias(column)
                for name, column in BUCKET_COLUMNS.items()
            ),
        )

    bucket_counts = array(*map(build_counts, dict.fromkeys(map(resolve_bucket, names))))
    return triage.agg(bucket_counts.alias("tallies")).select(inline("tallies"))


def get_bucket_sections(name: str | None) -> list[Section]:
    bucket = resolve_bucket(name)
    return [section for section in SECTIONS if bucket in (None, section.bucket)]


def triage_sections(
    triage: DataFrame, limit: int | None = None, bucket: str | None = None
) -> DataFrame:
    """Add ``section_key`` and filter to the sections that belong to ``bucket``.

    If ``limit`` is set, keep only the most recent addresses per section, with their row number in ``position``.
    """
    rows = triage.withColumn("section_key", section_field("key"))
    if resolve_bucket(bucket):
        rows = rows.where(
            col("section_key").isin(
                [section.key for section in get_bucket_sections(bucket)]
            )
        )
    return (
        rows
        if limit is None
        else number_rows(rows, most_recent_first(), limit, within="section_key")
    )


def transient_review(facts: DataFrame, limit: int | None = None) -> DataFrame:
    """Rank addresses by Transient bounce count, with their latest Transient bounce. Other types are ignored."""
    aggregated = get_latest_per_address(
        filter_bounce_class(facts, TRANSIENT), count("*").alias("transient_count")
    )
    review = aggregated.select(
        "email_address",
        "last_seen",
        "transient_count",
        "bounce_subtype",
        *LATEST_DETAILS,
    )
    return sort_and_limit(
        review, [desc("transient_count"), *most_recent_first()], limit
    )


def triage_changes(existing_bounces: DataFrame, new_bounces: DataFrame) -> DataFrame:
    """Return the addresses that are new or change section when ``new_bounces`` are added to ``existing_bounces``."""

    def count_by_address(bounces: DataFrame, prefix: str) -> DataFrame:
        per_address = bounces.groupBy("email_address").agg(count("*"), *type_counts())
        return per_address.toDF(
            "email_address",
            f"{prefix}_bounces",
            f"{prefix}_permanent",
            f"{prefix}_transient",
        )

    old_section = section_field("key", "old_permanent", "old_transient")
    new_section = section_field(
        "key",
        "zeroifnull(old_permanent) + added_permanent",
        "zeroifnull(old_transient) + added_transient",
    )
    return (
        count_by_address(new_bounces, "added")
        .join(count_by_address(existing_bounces, "old"), "email_address", "left")
        .select(
            "email_address",
            when(col("old_bounces") > 0, old_section).alias("old_section"),
            new_section.alias("new_section"),
            "added_bounces",
            "added_permanent",
            "added_transient",
        )
        .where("old_section IS DISTINCT FROM new_section")
    )
