"""Aggregations of bounce volume over time and of diagnostic messages from receiving servers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lag,
    lit,
    lower,
    min_by,
    struct,
    trunc,
    when,
)

from postsieve.functions.bounce_types import is_permanent
from postsieve.functions.diagnostics import normalize_diagnostic
from postsieve.functions.text import default_if_empty
from postsieve.functions.times import parse_instant, to_utc_date
from postsieve.operators.facts import normalize_addresses
from postsieve.scratch import materialize

_BASE_GRAIN_COLUMNS = ["bounce_day", "bounce_type", "bounce_subtype"]
_MEMBERS = (
    "stack(2, true, string(event_id), false, email_address) AS (is_event, member)"
)

# Rollup grains. A grain's depth is the number of leading base grain columns it preserves.
_GRAINS = """
    stack(4,
          'month', 0, trunc(bounce_day, 'month'), 'all', 'all',
          'day', 1, bounce_day, 'all', 'all',
          'type', 2, bounce_day, bounce_type, 'all',
          'subtype', 3, bounce_day, bounce_type, bounce_subtype
    ) AS (grain, depth, bounce_day, bounce_type, bounce_subtype)"""


def bounce_volume_rollup(recipients: DataFrame, events: DataFrame) -> DataFrame:
    """Compute exact bounce, event and address counts per day and subtype, per day and type, per day, and per month.

    A bounce is assigned to the UTC date of its reported timestamp, falling back to the date it was stored.

    Two distinct counts at four grains would expand every bounce into twelve rows. Instead, the rows of each member
    (an event or address) are sorted by day, type and subtype, and each records the first depth at which it differs
    from the previous row. This marks the member's first occurrence in each group, so distinct counts reduce to sums.
    """
    day = to_utc_date(coalesce(parse_instant("bounce_timestamp"), "created_at"))
    type_columns = {
        name: default_if_empty(lower(name), "unknown")
        for name in ("bounce_type", "bounce_subtype")
    }
    member_counts = (
        normalize_addresses(recipients)
        .withColumns(type_columns)
        .join(
            events.select(col("id").alias("event_id"), day.alias("bounce_day")),
            "event_id",
        )
        .selectExpr(_MEMBERS, *_BASE_GRAIN_COLUMNS)
        .groupBy("is_event", "member", *_BASE_GRAIN_COLUMNS)
        .agg(count("*").alias("bounces"))
    )

    window = Window.partitionBy(
        "is_event", "member", trunc("bounce_day", "month")
    ).orderBy(*_BASE_GRAIN_COLUMNS)
    change_depths = (
        when(lag(name).over(window) != col(name), depth)
        for depth, name in enumerate(_BASE_GRAIN_COLUMNS, start=1)
    )
    return (
        member_counts.withColumn("new_from", coalesce(*change_depths, lit(0)))
        .groupBy("is_event", "new_from", *_BASE_GRAIN_COLUMNS)
        .agg(F.sum("bounces").alias("bounces"), count("*").alias("members"))
        .selectExpr(_GRAINS, "is_event", "new_from", "bounces", "members")
        .groupBy("grain", *_BASE_GRAIN_COLUMNS)
        .agg(
            expr("sum(bounces) FILTER (WHERE is_event) AS bounces"),
            expr(
                "sum(members) FILTER (WHERE is_event AND new_from <= depth) AS events"
            ),
            expr(
                "sum(members) FILTER (WHERE NOT is_event AND new_from <= depth) AS addresses"
            ),
        )
    )


def diagnostic_patterns(recipients: DataFrame) -> DataFrame:
    """Return the bounce counts, distinct address count and most frequent status for each diagnostic pattern."""
    base_counts = materialize(
        normalize_addresses(recipients)
        .groupBy(
            normalize_diagnostic("diagnostic_code").alias("pattern"),
            "status",
            "email_address",
        )
        .agg(
            count("*").alias("bounces"),
            count_if(is_permanent()).alias("permanent_bounces"),
        )
    )
    totals = base_counts.groupBy("pattern").agg(
        F.sum("bounces").alias("bounces"),
        F.sum("permanent_bounces").alias("permanent_bounces"),
        count_distinct("email_address").alias("addresses"),
    )
    top_statuses = (
        base_counts.where("status IS NOT NULL")
        .groupBy("pattern", "status")
        .agg(F.sum("bounces").alias("bounces"))
        .groupBy("pattern")
        .agg(min_by("status", struct(-col("bounces"), "status")).alias("top_status"))
    )
    return totals.join(top_statuses, "pattern", "left")
