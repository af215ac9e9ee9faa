"""Queries for each decoding stage of raw mailbox messages and webhook requests."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.operators import envelopes, mail, routing, signatures
from postsieve.operators.suppression import mark_suppressed
from postsieve.plans.ingest import new_mail, route_and_write_requests
from postsieve.queries.dataset import Dataset
from postsieve.sources.tables import LEDGER, MAILBOX_MESSAGES


def mailbox_incremental_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the messages past each label's cursor, which the next mailbox sync will read, with their sizes."""
    data = Dataset(spark, data_dir)
    new_messages = new_mail(data.store, data.read(MAILBOX_MESSAGES))
    return new_messages.selectExpr(
        "arrival_seq", "label", "uid", "bigint(length(raw)) AS raw_bytes", "received_at"
    )


def mail_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unfolded, normalized Message-ID, Date, Subject and From headers of each message."""
    return mail.add_mail_headers(Dataset(spark, data_dir).mail()).select(
        "arrival_seq", *mail.HEADERS
    )


def mail_body_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's decoded body text, excluding attachments, or null if the message is unreadable."""
    return mail.add_mail_body_text(Dataset(spark, data_dir).mail()).select(
        "arrival_seq", "readable", "body_text"
    )


def mail_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each message's bounce payload, or a status explaining why it has none."""
    return mail.decode_mail(Dataset(spark, data_dir).mail()).selectExpr(
        "arrival_seq",
        "status",
        "ses_message_id",
        "bounce_timestamp",
        "bounce_type",
        "bounce_subtype",
        "bigint(array_size(listed_addresses)) AS listed_recipients",
    )


def notification_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's envelope fields, or the reason its body is invalid. Signatures are not verified."""
    return envelopes.parse_envelopes(Dataset(spark, data_dir).requests()).selectExpr(
        "arrival_seq",
        "body_status",
        "message_type",
        "sns_message_id",
        "topic_arn",
        "subject",
        "sent_at",
        "message",
    )


def signing_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the canonical signing string for each envelope."""
    with_signing_string = signatures.add_signing_string(
        envelopes.parse_well_formed_envelopes(Dataset(spark, data_dir).requests())
    )
    return with_signing_string.selectExpr(
        "arrival_seq", "signing_string IS NOT NULL AS supported", "signing_string"
    )


def cert_url_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each envelope's certificate URL against the provider's format and report which part fails, if any."""
    data = Dataset(spark, data_dir)
    validated = signatures.validate_cert_urls(
        envelopes.parse_well_formed_envelopes(data.requests()), data.provider_domain
    )
    return validated.selectExpr("arrival_seq", "cert_url", "url_verdict AS verdict")


def signature_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verify each envelope's signature against the trusted keys and report the reason for any failure."""
    data = Dataset(spark, data_dir)
    verified = signatures.verify_signatures(
        envelopes.parse_well_formed_envelopes(data.requests()), data.trust()
    )
    return verified.select("arrival_seq", "digest", "verdict")


def notification_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write accepted requests to one table and all others to another, and return each request's route."""
    data = Dataset(spark, data_dir)
    return route_and_write_requests(
        data.requests(), data.trust(), data.output("requests")
    ).select("arrival_seq", "route")


def subscription_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest verified confirmation token and URL for each topic with a subscription request."""
    data = Dataset(spark, data_dir)
    return routing.subscription_requests(
        routing.route_notifications(data.requests(), data.trust())
    )


def unverified_bounce_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return addresses with Permanent bounces that fail signature verification and are at risk if it is disabled."""
    data = Dataset(spark, data_dir)
    targets = routing.unverified_bounce_targets(
        routing.route_notifications(data.requests(), data.trust())
    )
    return mark_suppressed(targets, data.read(LEDGER))
