"""Spam complaint extraction. Both feeds deliver complaints alongside bounces; ingestion rejects them as 'non_bounce'."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    coalesce,
    col,
    collect_set,
    explode,
    expr,
    lit,
    sort_array,
    transform,
)

from postsieve.functions.text import normalize_whitespace, normalize_address
from postsieve.functions.variants import read_json
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.events import MAIL, WEBHOOK
from postsieve.operators.mail import decode_mail
from postsieve.operators.payloads import extract_embedded_json, unwrap_envelope
from postsieve.operators.routing import route_notifications
from postsieve.operators.signatures import Trust
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)


def extract_complaint_notices(
    mail: DataFrame, requests: DataFrame, trust: Trust
) -> DataFrame:
    """Return one row per complaint notice and distinct address, including redeliveries.

    Webhook requests must have a valid signature.
    """
    from_mail = decode_mail(mail).where("status = 'non_bounce'")
    from_webhook = route_notifications(requests, trust).where("route = 'non_bounce'")
    return _parse_notices(from_mail, MAIL, extract_embedded_json("body_text"), 2).union(
        _parse_notices(from_webhook, WEBHOOK, col("message"), 1)
    )


def aggregate_complaints_by_address(notices: DataFrame) -> DataFrame:
    """Count each address's notices and the distinct sent messages they refer to, and take its latest feedback type.

    A notice without a sent message ID cannot be distinguished from a redelivery, and counts as a separate complaint.
    """
    return notices.groupBy("email_address").agg(
        expr("count(*) AS notices"),
        expr(
            "count(DISTINCT nullif(sent_mail, '')) + count_if(sent_mail = '') AS complaints"
        ),
        expr("min(received_at) AS first_received_at"),
        expr("max(received_at) AS last_received_at"),
        expr(
            f"max(struct(arrival_seq, source = '{WEBHOOK}', feedback_type)).feedback_type AS feedback_type"
        ),
    )


def with_mailing_lists(addresses: DataFrame, send_list: DataFrame) -> DataFrame:
    """Add ``lists``, the sorted names of the mailing lists that contain each address.

    ``addresses`` should be materialized. The send list is Bloom-filtered so that only likely matches are shuffled.
    """
    entries = send_list.select(
        "list_name", normalize_address("email_address").alias("email_address")
    )
    candidates = build_bloom_filter(addresses, "email_address")(entries)
    list_names = candidates.groupBy("email_address").agg(
        sort_array(collect_set("list_name")).alias("lists")
    )
    return addresses.join(list_names, "email_address", "left").withColumn(
        "lists", coalesce("lists", array())
    )


def _parse_notices(
    arrivals: DataFrame, source: str, json_text: Column, envelope_depth: int
) -> DataFrame:
    payloads = arrivals.select("arrival_seq", "received_at", json_text.alias("text"))
    addresses = array_except(
        transform("entries", lambda entry: normalize_address(entry)), array(lit(""))
    )
    return read_json(
        payloads, "text", _complaint_fields, [unwrap_envelope] * envelope_depth
    ).select(
        *(lit(source).alias("source"), "arrival_seq", "received_at", "feedback_type"),
        normalize_whitespace("sent_mail").alias("sent_mail"),
        explode(addresses).alias("email_address"),
    )


def _complaint_fields(payload) -> dict:
    return {
        "sent_mail": payload["mail"]["messageId"].text_or_empty(),
        "feedback_type": payload["complaint"]["complaintFeedbackType"].text(),
        "entries": payload["complaint"]["complainedRecipients"].key_of_each(
            "emailAddress"
        ),
    }
