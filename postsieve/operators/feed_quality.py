"""Data quality metrics for both feeds: volume, duplicates, coverage gaps and recipients lost to deduplication."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count,
    count_distinct,
    count_if,
    when,
)

from postsieve.functions.bounce_types import is_permanent
from postsieve.functions.times import micros_between
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.components import connected_components
from postsieve.operators.events import ARRIVAL_KEY, MAIL, WEBHOOK, event_identifiers
from postsieve.operators.facts import build_recipient_facts
from postsieve.operators.frames import first_match
from postsieve.operators.payloads import explode_addresses
from postsieve.operators.skew import SaltedGroups

MAIL_REJECTIONS = (
    "duplicate_headers",
    "duplicate_events",
    "non_json",
    "non_bounce",
    "unreadable",
)


def mailbox_stats(outcomes: DataFrame) -> DataFrame:
    """Count a run's scanned, accepted and rejected emails per label, with rejections broken down by reason."""
    outcome = col("outcome")
    return outcomes.groupBy("label").agg(
        count("*").alias("scanned"),
        count_if(outcome == "events").alias("events"),
        F.sum(when(outcome == "events", col("recipient_count")).otherwise(0)).alias(
            "recipients"
        ),
        *(
            count_if(outcome == rejection).alias(rejection)
            for rejection in MAIL_REJECTIONS
        ),
    )


def feed_reconciliation(bounces: DataFrame) -> DataFrame:
    """Compare the two feeds' report counts and first arrival times for each sent message."""
    is_mail = col("source") == MAIL
    is_webhook = col("source") == WEBHOOK
    per_message = (
        bounces.where("ses_message_id IS NOT NULL")
        .groupBy("ses_message_id")
        .agg(
            count_if(is_mail).alias("mail_reports"),
            count_if(is_webhook).alias("request_reports"),
            F.min(when(is_mail, col("created_at"))).alias("first_mail_at"),
            F.min(when(is_webhook, col("created_at"))).alias("first_request_at"),
        )
    )
    coverage_rules = {
        "mail_only": col("request_reports") == 0,
        "request_only": col("mail_reports") == 0,
    }
    return per_message.select(
        "ses_message_id",
        "mail_reports",
        "request_reports",
        first_match(coverage_rules, "both").alias("coverage"),
        "first_mail_at",
        "first_request_at",
        micros_between("first_request_at", "first_mail_at").alias("mail_delay_us"),
    )


def find_recipients_lost_to_dedupe(
    deduped: DataFrame, recipients: DataFrame, events: DataFrame
) -> DataFrame:
    """Find (message, address) pairs reported only by rejected events. ``deduped`` comes from ``dedupe_events``."""
    join_keys = ["ses_message_id", "email_address"]
    events = build_bloom_filter(
        deduped.where("ses_message_id IS NOT NULL"), "ses_message_id"
    )(events)
    recipients = build_bloom_filter(events.selectExpr("id AS event_id"), "event_id")(
        recipients
    )
    return (
        explode_addresses(deduped.where("ses_message_id IS NOT NULL"))
        .groupBy(*join_keys)
        .agg(
            count("*").alias("reports"),
            F.min("arrival_seq").alias("first_arrival_seq"),
            bool_or(is_permanent()).alias("any_permanent"),
            bool_or(col("outcome") == "accepted").alias("kept"),
        )
        .where("NOT kept")
        .join(build_recipient_facts(recipients, events), join_keys, "left_anti")
        .drop("kept")
    )


def duplicate_clusters(bounces: DataFrame) -> DataFrame:
    """Cluster events connected by shared identifiers. Unlike deduplication, this is transitive.

    ``bounces`` is scanned several times, so pass a materialized table.
    """
    events = bounces.withColumn("node", concat_ws(":", *ARRIVAL_KEY))

    # Linking each event to one representative per identifier connects the group with only one edge per event.
    by_identifier = SaltedGroups(
        event_identifiers(events, ["node"]), ["kind", "value"], spread_by="node"
    )
    shared_ids = by_identifier.agg(
        F.min("node").alias("b"), count("*").alias("bearers")
    ).where("bearers > 1")
    components = connected_components(
        by_identifier.join(shared_ids).selectExpr("node AS a", "b")
    )

    linked = events.join(components, "node").select(
        *ARRIVAL_KEY, "ses_message_id", "component"
    )
    by_cluster = SaltedGroups(linked, ["component"], spread_by="arrival_seq")
    clusters = by_cluster.agg(
        F.min("arrival_seq").alias("cluster_id"),
        count("*").alias("cluster_size"),
        count_distinct("ses_message_id").alias("sent_mails"),
    )
    singletons = events.join(components, "node", "left_anti").selectExpr(
        *ARRIVAL_KEY,
        "arrival_seq AS cluster_id",
        "1L AS cluster_size",
        "bigint(ses_message_id IS NOT NULL) AS sent_mails",
    )
    return singletons.unionByName(by_cluster.join(clusters).select(*singletons.columns))
