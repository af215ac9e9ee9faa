"""Rebuild the recipient table from stored event payloads."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, isnull, lower, min_by, struct

from postsieve.operators.events import explode_recipients
from postsieve.operators.frames import first_match
from postsieve.operators.payloads import parse_bounces

DETAILS = ["bounce_type", "bounce_subtype", "action", "status", "diagnostic_code"]


def parse_stored_payloads(events: DataFrame) -> DataFrame:
    """Parse each event's ``raw_json`` into ``is_bounce``, bounce class and recipients, without unwrapping envelopes."""
    parsed = parse_bounces(
        events.selectExpr("id AS event_id", "created_at", "raw_json AS stored"),
        "stored",
    )
    return parsed.select(
        "event_id",
        "created_at",
        "is_bounce",
        "bounce_type",
        "bounce_subtype",
        "recipients",
    )


def reconcile_recipients(payloads: DataFrame, recipients: DataFrame) -> DataFrame:
    """Reconcile the recipient table with the payloads, returning one row per event and lowercase address in either.

    Payload details take precedence, with ``change`` set to 'added', 'corrected' or 'unchanged'. Stored rows with no
    matching payload are kept as 'unconfirmed'. Stored rows are deduplicated by keeping the lowest id. ``stored_id`` is
    null for added rows.
    """
    compared_values = struct("email_address", *DETAILS).alias("values")
    derived = explode_recipients(payloads, ["event_id", "created_at"]).select(
        "event_id",
        "email_address",
        struct(compared_values, "recipient_json", "created_at").alias("derived"),
    )
    stored = recipients.groupBy(
        "event_id", lower("email_address").alias("email_address")
    ).agg(
        min_by(
            struct("id", compared_values, "recipient_json", "created_at"), "id"
        ).alias("stored")
    )
    change_conditions = {
        "added": isnull("stored"),
        "unconfirmed": isnull("derived"),
        "corrected": col("stored.values") != col("derived.values"),
    }
    return derived.join(stored, ["event_id", "email_address"], "full").select(
        "event_id",
        "email_address",
        col("stored.id").alias("stored_id"),
        first_match(change_conditions, "unchanged").alias("change"),
        *(
            coalesce("derived.values", "stored.values")[field].alias(field)
            for field in DETAILS
        ),
        coalesce("derived.recipient_json", "stored.recipient_json").alias(
            "recipient_json"
        ),
        coalesce("stored.created_at", "derived.created_at").alias("created_at"),
    )
