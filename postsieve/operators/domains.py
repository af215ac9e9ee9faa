"""Bounce analysis by recipient domain: scorecards, spike detection, typo detection and shared mail hosts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    datediff,
    expr,
    length,
    min_by,
    struct,
    unix_date,
    zeroifnull,
)

from postsieve.functions.bounce_types import is_transient
from postsieve.functions.text import extract_domain
from postsieve.functions.times import to_utc_date
from postsieve.functions.variants import read_json
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.components import connected_components
from postsieve.operators.facts import normalize_addresses
from postsieve.operators.skew import SaltedGroups
from postsieve.operators.suppression import mark_suppressed
from postsieve.operators.triage import REMOVE_NOW, WATCH
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Two domains are at edit distance 1 if and only if they share one of these blocking keys: the prefix and suffix
# around zero or one character, or around two adjacent characters in either order.
_EDIT_KEYS_EXPR = """
    stack(3,
          left(domain, place), '', substr(domain, place + 1),
          left(domain, place), '', substr(domain, place + 2),
          left(domain, place), least(pair, reverse(pair)), substr(domain, place + 3)) AS (before, swapped, after)"""
_EDIT_KEY_COLUMNS = ["before", "swapped", "after"]


def with_domain(recipients: DataFrame) -> DataFrame:
    return normalize_addresses(recipients).withColumn(
        "domain", extract_domain("email_address")
    )


def domain_scorecard(triage: DataFrame, ledger: DataFrame) -> DataFrame:
    """Aggregate triage rows by domain, including the address with the most bounces in each."""
    return (
        mark_suppressed(triage, ledger)
        .groupBy(extract_domain("email_address").alias("domain"))
        .agg(
            count("*").alias("addresses"),
            F.sum("total_count").alias("bounces"),
            F.sum("permanent_count").alias("permanent_bounces"),
            F.sum("transient_count").alias("transient_bounces"),
            count_if(col("decision_bucket") == REMOVE_NOW).alias("remove_now"),
            count_if(col("decision_bucket") == WATCH).alias("watch"),
            count_if("suppressed").alias("suppressed"),
            (F.sum("permanent_count") / F.sum("total_count")).alias("permanent_share"),
            min_by("email_address", struct(-col("total_count"), "email_address")).alias(
                "top_address"
            ),
        )
    )


def domain_spikes(
    recipients: DataFrame,
    baseline_days: int = 14,
    factor: int = 3,
    min_bounces: int = 10,
) -> DataFrame:
    """Return the days when a domain's bounces exceed ``factor`` times its daily mean over the prior ``baseline_days``.

    Days too early in the table to have a full baseline are not reported.
    """
    day = to_utc_date("created_at")
    first_day = recipients.select(F.min(day)).scalar()
    baseline_window = (
        Window.partitionBy("domain")
        .orderBy(unix_date("bounce_day"))
        .rangeBetween(-baseline_days, -1)
    )
    return (
        with_domain(recipients)
        .groupBy("domain", day.alias("bounce_day"))
        .agg(
            count("*").alias("bounces"),
            count_if(is_transient()).alias("transient_bounces"),
        )
        .withColumn("prior_bounces", zeroifnull(F.sum("bounces").over(baseline_window)))
        .where(
            (col("bounces") >= min_bounces)
            & (col("bounces") * baseline_days > col("prior_bounces") * factor)
        )
        .where(datediff("bounce_day", first_day) >= baseline_days)
    )


def domain_typos(recipients: DataFrame, ratio: float = 20) -> DataFrame:
    """Find domains one edit away from a domain with at least ``ratio`` times as many addresses; suggest the largest.

    An edit is an insertion, deletion, substitution or adjacent transposition. Only the largest domain per edit key
    can be suggested, which avoids pairwise comparison without missing any typo.
    """
    if ratio <= 1:
        raise ValueError(
            f"A suggested domain must be larger than the misspelt one, so the ratio cannot be {ratio}"
        )
    addresses = (
        with_domain(recipients.select("email_address")).distinct().where("domain != ''")
    )
    domain_counts = materialize(
        addresses.groupBy("domain").agg(count("*").alias("addresses"))
    )
    popular = domain_counts.where(col("addresses") >= ratio)

    # Edit keys take space quadratic in domain length, so first drop domains not close in length to a popular one.
    near_lengths = popular.selectExpr(
        "explode(sequence(length(domain) - 1, length(domain) + 1)) AS length"
    ).distinct()
    candidates = domain_counts.join(
        broadcast_if_small(near_lengths), length("domain") == col("length"), "left_semi"
    )

    # Domains that share a key differ in a single character, so key skew is bounded by the alphabet size.
    largest = (
        _generate_edit_keys(popular)
        .groupBy(*_EDIT_KEY_COLUMNS)
        .agg(expr("min(struct(-addresses AS rank, domain)) AS best"))
    )
    return (
        _generate_edit_keys(candidates)
        .join(broadcast_if_small(materialize(largest)), _EDIT_KEY_COLUMNS)
        .where(-col("best.rank") >= col("addresses") * ratio)
        .groupBy("domain", "addresses")
        .agg(F.min("best").alias("best"))
        .selectExpr(
            "domain",
            "addresses",
            "best.domain AS suggested_domain",
            "-best.rank AS suggested_addresses",
        )
    )


def _generate_edit_keys(domains: DataFrame) -> DataFrame:
    positions = domains.selectExpr("*", "explode(sequence(0, length(domain))) AS place")
    return positions.withColumn(
        "pair", expr("substr(domain, place + 1, 2)")
    ).selectExpr(*domains.columns, _EDIT_KEYS_EXPR)


def count_events_by_domain_and_server(
    recipients: DataFrame, events: DataFrame
) -> DataFrame:
    """Count ``events`` per recipient ``domain`` and receiving ``server``.

    Only events whose recipients all share one domain are counted, since otherwise the server's domain is ambiguous.
    """
    single_domain = (
        with_domain(recipients)
        .groupBy("event_id")
        .agg(F.min("domain").alias("domain"), F.max("domain").alias("other_domain"))
        .where("domain = other_domain AND domain != ''")
    )
    servers = read_json(
        events.selectExpr("id AS event_id", "raw_json"), "raw_json", _server_field
    )
    joined = single_domain.join(servers.where("server != ''"), "event_id")
    return joined.groupBy("domain", "server").agg(count("*").alias("events"))


def _server_field(payload) -> dict:
    return {"server": payload["bounce"]["remoteMtaIp"].string()}


def mail_host_groups(recipients: DataFrame, events: DataFrame) -> DataFrame:
    """Group domains that are connected, directly or transitively, by shared receiving servers."""
    domain_servers = materialize(count_events_by_domain_and_server(recipients, events))

    # Linking each domain to its server's first domain connects them all with only one edge each.
    by_server = SaltedGroups(domain_servers, ["server"], spread_by="domain")
    edges = by_server.join(by_server.agg(F.min("domain").alias("b"))).selectExpr(
        "domain AS a", "b"
    )
    labels = connected_components(edges).withColumnRenamed("node", "domain")

    domains = domain_servers.groupBy("domain").agg(
        count("*").alias("servers"), F.sum("events").alias("events")
    )
    labelled = domains.join(labels, "domain", "left").withColumn(
        "component", coalesce("component", "domain")
    )
    by_group = SaltedGroups(labelled, ["component"], spread_by="domain")
    totals = by_group.agg(
        F.min("domain").alias("group_id"),
        count("*").alias("group_domains"),
        F.sum("events").alias("group_events"),
    )
    return by_group.join(totals).select(
        "domain", "servers", "group_id", "group_domains", "group_events"
    )
