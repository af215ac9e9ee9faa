"""Build the webhook's reply to each request and derive metrics from those replies.

A *mention* is one occurrence of a non-blank address in a newly inserted Permanent bounce, including duplicates. The
reply has one result per mention. A successful submission is reported at the address's first mention; later mentions
and previously suppressed addresses are 'skipped'. An 'error' is reported for every mention of the address.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_remove, array_size, col, expr, posexplode, when

from postsieve.functions.bounce_types import is_permanent
from postsieve.functions.text import default_if_empty
from postsieve.operators.events import WEBHOOK
from postsieve.operators.frames import union_all
from postsieve.operators.skew import adaptive_lookup

# HTTP status code for each outcome. Any other outcome is a bad request.
HTTP_STATUS = {
    "inserted": 200,
    "duplicate": 200,
    "confirmation": 200,
    "bad_signature": 403,
}
BAD_REQUEST = 400

_RESULT = """
    CASE WHEN first_mention IS NULL THEN 'skipped'
         WHEN status = 'success' AND struct(arrival_seq, place) != first_mention THEN 'skipped'
         ELSE status END"""
_IS_BOUNCE = "outcome IN ('inserted', 'duplicate')"
_REQUEST_COUNTERS = f"""
    stack(4,
          'envelopes', type_tag, '', bigint(outcome != 'bad_body'),
          'signature_failures', type_tag, '', bigint(outcome = 'bad_signature'),
          'events', outcome, '', bigint({_IS_BOUNCE}),
          'recipients', bounce_type, bounce_subtype, IF({_IS_BOUNCE}, listed_recipients, 0L)
    ) AS (metric, tag, subtag, total)"""


def build_ingest_replies(
    ingest_log: DataFrame, *extra_columns: Column | str
) -> DataFrame:
    """Return each webhook request's reply fields that need no service call, followed by ``extra_columns``."""
    when_clauses = " ".join(
        f"WHEN '{outcome}' THEN {status}" for outcome, status in HTTP_STATUS.items()
    )
    return ingest_log.where(col("source") == WEBHOOK).select(
        "arrival_seq",
        "outcome",
        expr(f"CASE outcome {when_clauses} ELSE {BAD_REQUEST} END AS http_status"),
        expr("IF(outcome = 'inserted', arrival_seq, NULL) AS event_id"),
        "recipient_count",
        "bounce_type",
        "bounce_subtype",
        *extra_columns,
    )


def get_first_mentions(ingest_log: DataFrame) -> DataFrame:
    """Return the ``first_mention`` of each ``email_address`` mentioned in an ingest log."""
    mentions = ingest_log.select(
        "arrival_seq",
        posexplode(_mentioned_addresses()).alias("place", "email_address"),
    )
    return mentions.groupBy("email_address").agg(
        expr("min(struct(arrival_seq, place)) AS first_mention")
    )


def build_full_replies(
    ingest_log: DataFrame, submissions: DataFrame, max_submissions: int | None = None
) -> DataFrame:
    """Build the reply, with ordered ``results``, for each request that has no pending service call.

    ``submissions`` holds the ``get_first_mentions`` rows for addresses that were not already suppressed, plus the
    ``status`` and ``last_error`` of their submission. A null status means the submission is still pending.
    """
    requests = build_ingest_replies(
        ingest_log,
        "message_type",
        array_size("listed_addresses").alias("listed_recipients"),
        _mentioned_addresses().alias("listed"),
    )
    mentions = requests.selectExpr(
        "* EXCEPT (listed)", "posexplode_outer(listed) AS (place, email_address)"
    )
    with_status = adaptive_lookup(
        mentions, submissions, ["email_address"], "arrival_seq", "left", max_submissions
    )
    entry_sql = f"struct(place, struct(email_address, {_RESULT} AS result, last_error AS error) AS entry)"
    results = expr(
        f"sort_array(collect_list(IF(place IS NULL, NULL, {entry_sql}))).entry AS results"
    )
    replies = with_status.groupBy(*requests.drop("listed").columns).agg(results)
    return replies.where("forall(results, entry -> entry.result IS NOT NULL)")


def feed_metrics(
    replies: DataFrame, prior_totals: DataFrame | None = None
) -> DataFrame:
    """Compute the webhook's five counters as (metric, tag, subtag, total) rows.

    Counts come from the output of ``build_full_replies`` and are added to ``prior_totals``, if given.
    """
    tags = {
        "type_tag": default_if_empty("message_type", "unknown"),
        "bounce_type": default_if_empty("bounce_type", "Unknown"),
        "bounce_subtype": default_if_empty("bounce_subtype", "Unknown"),
    }
    attempt_exprs = (
        "'suppression_attempts' AS metric",
        "explode(results.result) AS tag",
        "'' AS subtag",
        "1L AS total",
    )
    counts = [
        replies.withColumns(tags).selectExpr(_REQUEST_COUNTERS),
        replies.selectExpr(*attempt_exprs),
    ]
    nonzero_counts = union_all(
        counts if prior_totals is None else [*counts, prior_totals]
    ).where("total > 0")
    return nonzero_counts.groupBy("metric", "tag", "subtag").agg(
        F.sum("total").alias("total")
    )


def _mentioned_addresses() -> Column:
    return when(
        (col("outcome") == "inserted") & is_permanent(),
        array_remove("listed_addresses", ""),
    )
