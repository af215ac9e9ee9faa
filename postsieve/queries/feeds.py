"""Queries for incoming bounces from both feeds and their deduplication outcomes. The store is not modified."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import dedupe, events, feed_quality, triage
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.events import ARRIVAL_KEY
from postsieve.operators.facts import RECIPIENT_FIELDS, normalize_addresses
from postsieve.operators.payloads import explode_addresses
from postsieve.plans.identifier_index import history_of
from postsieve.plans.ingest import new_mail
from postsieve.plans.reports import load_batch_facts
from postsieve.queries.dataset import Dataset
from postsieve.scratch import materialize
from postsieve.sources.tables import EVENTS, RECIPIENTS


def feed_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounces from both feeds as event rows, before deduplication."""
    detail_columns = (
        column for column in EVENTS.columns if column not in ("id", "source")
    )
    return (
        Dataset(spark, data_dir)
        .incoming_bounces()
        .selectExpr(*ARRIVAL_KEY, *detail_columns)
    )


def feed_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct recipients of each incoming bounce, with the receiving server's diagnostics."""
    return events.explode_recipients(
        Dataset(spark, data_dir).incoming_bounces(), ARRIVAL_KEY
    ).drop("slot")


def feed_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the identifiers used to deduplicate each incoming bounce."""
    return events.event_identifiers(
        Dataset(spark, data_dir).incoming_bounces(), ARRIVAL_KEY
    )


def unseen_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the incoming bounces that have no matching identifier in the store."""
    data = Dataset(spark, data_dir)
    unseen = dedupe.filter_unseen_events(
        dedupe.materialize_dedupe_keys(data.incoming_bounces(), "label"),
        history_of(data.store),
    )
    return unseen.selectExpr(
        *ARRIVAL_KEY,
        "label",
        "imap_uid",
        "sns_message_id",
        "message_id",
        "ses_message_id"
    )


def dedupe_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each incoming bounce as accepted, already stored, or a duplicate of an earlier one."""
    data = Dataset(spark, data_dir)
    outcomes = dedupe.dedupe_events(
        dedupe.materialize_dedupe_keys(data.incoming_bounces()), history_of(data.store)
    )
    return outcomes.select(*ARRIVAL_KEY, "outcome", "duplicate_of")


def duplicate_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster incoming bounces connected by shared identifiers to detect redelivery storms and reused IDs."""
    return feed_quality.duplicate_clusters(
        dedupe.materialize_dedupe_keys(Dataset(spark, data_dir).incoming_bounces())
    )


def recipients_lost_to_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find valid bounces dropped as duplicates, such as a second report for one message with different recipients."""
    data = Dataset(spark, data_dir)
    bounces = dedupe.materialize_dedupe_keys(
        data.incoming_bounces(), "bounce_type", "addresses"
    )
    outcomes = dedupe.dedupe_events(bounces, history_of(data.store))
    return feed_quality.find_recipients_lost_to_dedupe(
        outcomes, data.read(RECIPIENTS), data.read(EVENTS)
    )


def triage_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the addresses whose triage recommendation is added or changed by the incoming bounces."""
    data = Dataset(spark, data_dir)
    bounces = dedupe.materialize_dedupe_keys(
        data.incoming_bounces(), "bounce_type", "addresses"
    )
    accepted = dedupe.dedupe_events(bounces, history_of(data.store)).where(
        "outcome = 'accepted'"
    )
    new_recipients = explode_addresses(accepted)
    stored_recipients = build_bloom_filter(new_recipients, "email_address")(
        normalize_addresses(data.read(RECIPIENTS).select(RECIPIENT_FIELDS))
    )
    return triage.triage_changes(
        load_batch_facts(data.store, materialize(stored_recipients)), new_recipients
    )


def feed_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per sent message, which feeds reported its bounce and the mailbox feed's lag behind the webhook."""
    return feed_quality.feed_reconciliation(Dataset(spark, data_dir).incoming_bounces())


def mailbox_sync_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-label counts of the messages a mailbox sync would accept or reject, by rejection reason."""
    data = Dataset(spark, data_dir)
    arrivals = dedupe.materialize_dedupe_keys(
        events.decode_mail_arrivals(new_mail(data.store, data.mail())),
        "label",
        "recipient_count",
    )
    duplicates = dedupe.find_duplicates(arrivals, history_of(data.store))
    return feed_quality.mailbox_stats(dedupe.add_ingest_outcomes(arrivals, duplicates))
