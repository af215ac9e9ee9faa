"""Transform decoded input into event, identifier and recipient rows for the store.

Both feeds are first normalized to a common arrivals schema: one row per email or request, keyed by ``source`` and
``arrival_seq``, with the event columns, the payload's recipients and a ``rejection`` reason that is null for bounces.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, monotonically_increasing_id

from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.frames import union_all
from postsieve.operators.mail import decode_mail
from postsieve.operators.ordering import add_running_totals
from postsieve.operators.routing import route_notifications
from postsieve.operators.signatures import Trust
from postsieve.sources.tables import EVENTS

MAIL = "imap"
WEBHOOK = "sns"

ARRIVAL_KEY = ["source", "arrival_seq"]
IDENTIFIER_KINDS = ("message_id", "ses_message_id", "sns_message_id", "imap_uid")

_SHARED_COLUMNS = (
    "arrival_seq",
    "label",
    "nullif(ses_message_id, '') AS ses_message_id",
    "bounce_timestamp",
    "raw_json",
    "received_at AS created_at",
    "bounce_type",
    "bounce_subtype",
    "addresses",
    "recipients",
    "recipient_count",
)


def decode_mail_arrivals(mail: DataFrame) -> DataFrame:
    """Decode raw emails into arrivals. Emails without a bounce keep their raw bytes in ``rejected_input``."""
    return decode_mail(mail).selectExpr(
        f"'{MAIL}' AS source",
        *_SHARED_COLUMNS,
        "uid AS imap_uid",
        "string(NULL) AS sns_message_id",
        "nullif(message_id, '') AS message_id",
        "subject",
        "from_header",
        "email_date",
        "body_text AS raw_body",
        "nullif(status, 'bounce') AS rejection",
        "IF(status = 'bounce', NULL, raw) AS rejected_input",
        "string(NULL) AS message_type",
        "CAST(NULL AS array<string>) AS listed_addresses",
    )


def decode_request_arrivals(requests: DataFrame, trust: Trust | None) -> DataFrame:
    """Verify and decode webhook requests into arrivals."""
    return route_notifications(requests, trust).selectExpr(
        f"'{WEBHOOK}' AS source",
        *_SHARED_COLUMNS,
        "bigint(NULL) AS imap_uid",
        "nullif(sns_message_id, '') AS sns_message_id",
        "string(NULL) AS message_id",
        "coalesce(subject, '') AS subject",
        "'' AS from_header",
        "coalesce(sent_at, '') AS email_date",
        "coalesce(message, '') AS raw_body",
        "nullif(route, 'accepted') AS rejection",
        "IF(route = 'accepted', NULL, binary(body)) AS rejected_input",
        "message_type",
        "listed_addresses",
    )


def union_feeds(mail: DataFrame, requests: DataFrame, trust: Trust | None) -> DataFrame:
    """Union the arrivals from both feeds so that cross-feed duplicates can be detected."""
    return union_all(
        [decode_mail_arrivals(mail), decode_request_arrivals(requests, trust)]
    )


def filter_bounces(arrivals: DataFrame) -> DataFrame:
    """Return the arrivals that report a bounce, including duplicates."""
    return arrivals.where("rejection IS NULL")


def event_rows(bounces: DataFrame) -> DataFrame:
    """Project arrivals onto the event table schema, using ``arrival_seq`` as the event ID."""
    return bounces.withColumnRenamed("arrival_seq", "id").select(*EVENTS.columns)


def event_identifiers(
    events: DataFrame,
    keep_columns: Sequence[Column | str],
    kinds: Sequence[str] = IDENTIFIER_KINDS,
) -> DataFrame:
    """Unpivot non-null, non-empty identifiers into rows of ``keep_columns``, ``kind`` and ``value``."""
    stack_args = ", ".join(f"'{kind}', string({kind})" for kind in kinds)
    return events.select(
        *keep_columns, expr(f"stack({len(kinds)}, {stack_args}) AS (kind, value)")
    ).where("value != ''")


def explode_recipients(bounces: DataFrame, keep_columns: Sequence[str]) -> DataFrame:
    """Explode to one row per event and distinct address, with ``keep_columns`` and a zero-based ``slot`` index."""
    entries = bounces.selectExpr(
        *keep_columns,
        "bounce_type",
        "bounce_subtype",
        "posexplode(recipients) AS (slot, entry)",
    )
    details = (
        "entry.action",
        "entry.status",
        "entry.diagnostic_code",
        "entry.recipient_json",
    )
    return entries.selectExpr(
        *keep_columns,
        "slot",
        "entry.email_address",
        "bounce_type",
        "bounce_subtype",
        *details,
    )


def recipient_rows(
    bounces: DataFrame, after_id: int, is_small_batch: bool = False
) -> DataFrame:
    """Build recipient table rows from materialized arrivals.

    IDs are assigned sequentially after ``after_id`` in event order, so they do not depend on how input is batched.
    Only the per-event recipient counts are sorted. If ``is_small_batch`` is set, one task numbers the rows directly.
    """
    events = bounces.withColumnRenamed("arrival_seq", "event_id")
    recipients = explode_recipients(events, ["event_id", "created_at"])
    if is_small_batch:
        sorted_df = recipients.coalesce(1).sortWithinPartitions("event_id", "slot")
        return sorted_df.withColumn(
            "id", monotonically_increasing_id() + (after_id + 1)
        ).drop("slot")
    totals = add_running_totals(
        events.select("event_id", "recipient_count"),
        ["event_id"],
        {"total": "recipient_count"},
    )
    first_ids = totals.select(
        "event_id", (expr("total - recipient_count") + (after_id + 1)).alias("first_id")
    )
    joined = recipients.join(broadcast_if_small(first_ids), "event_id")
    return joined.withColumn("id", expr("first_id + slot")).drop("first_id", "slot")


def missing_event_columns(events: DataFrame) -> list[str]:
    """Return the columns of the current event schema that are missing from ``events``."""
    return [column for column in EVENTS.columns if column not in events.columns]


def conform_legacy_events(events: DataFrame) -> DataFrame:
    """Conform a legacy event table to the current schema. Events without a source came from the mailbox."""
    null_columns = {column: lit(None) for column in missing_event_columns(events)}
    backfilled = events.withColumns(null_columns).withColumn(
        "source", coalesce("source", lit(MAIL))
    )
    return backfilled.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in EVENTS.types.items()
        )
    )
