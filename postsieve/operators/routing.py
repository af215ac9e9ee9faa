"""Classify webhook requests as bounces, subscription confirmations or rejected requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, min_by, octet_length, zeroifnull

from postsieve.functions.bounce_types import is_permanent
from postsieve.functions.times import HOUR_US, floor_time
from postsieve.operators.envelopes import parse_envelopes
from postsieve.operators.frames import prevent_filter_pushdown
from postsieve.operators.payloads import explode_addresses, parse_bounces
from postsieve.operators.signatures import Trust, verify_signatures

_CONTENT_ROUTE = """
    CASE WHEN body_status != 'ok' THEN 'bad_body'
         WHEN message_type = 'SubscriptionConfirmation' THEN 'confirmation'
         WHEN message_type IS DISTINCT FROM 'Notification' THEN 'unsupported_type'
         WHEN message IS NULL THEN 'message_not_string'
         WHEN json_status = 'not_json' THEN 'message_not_json'
         WHEN json_status = 'not_object' THEN 'message_not_object'
         WHEN NOT is_bounce THEN 'non_bounce'
         ELSE 'accepted' END"""
_CHECKED_ROUTE = (
    "IF(body_status = 'ok' AND verdict != 'valid', 'bad_signature', content_route)"
)


def route_notifications(requests: DataFrame, trust: Trust | None) -> DataFrame:
    """Add envelope fields, payload fields and the ``route``: 'accepted', 'confirmation' or the rejection reason.

    ``content_route`` is the route a request takes when signatures are not verified, as with ``trust=None``.
    """
    envelopes = parse_envelopes(requests)
    if trust:
        envelopes = verify_signatures(envelopes, trust)
    routed = (
        parse_bounces(envelopes, "message", envelopes=1)
        .withColumn("content_route", expr(_CONTENT_ROUTE))
        .withColumn("route", expr(_CHECKED_ROUTE if trust else "content_route"))
    )
    return prevent_filter_pushdown(routed.drop("json_status"))


def hourly_requests(routed: DataFrame) -> DataFrame:
    """Count requests and sum their body bytes per UTC hour of receipt and route."""
    return routed.groupBy(
        floor_time("received_at", HOUR_US).alias("hour_start"), "route"
    ).agg(
        count("*").alias("requests"),
        F.sum(zeroifnull(octet_length("body"))).alias("body_bytes"),
    )


def subscription_requests(routed: DataFrame) -> DataFrame:
    """Count validly signed subscription confirmation requests per endpoint and topic, and return the latest one."""
    latest_request = expr(
        "max(struct(arrival_seq, received_at, token, subscribe_url)) AS newest"
    )
    by_topic = routed.where("route = 'confirmation'").groupBy("label", "topic_arn")
    return by_topic.agg(count("*").alias("requests"), latest_request).select(
        "label", "topic_arn", "requests", "newest.*"
    )


def unverified_bounce_targets(routed: DataFrame) -> DataFrame:
    """Return addresses reported as Permanent bounces by requests that failed only signature verification."""
    unverified = routed.where(
        "route = 'bad_signature' AND content_route = 'accepted'"
    ).where(is_permanent())
    return (
        explode_addresses(unverified)
        .groupBy("email_address")
        .agg(
            count("*").alias("requests"),
            F.min("arrival_seq").alias("first_arrival_seq"),
            min_by("verdict", "arrival_seq").alias("first_verdict"),
        )
    )
