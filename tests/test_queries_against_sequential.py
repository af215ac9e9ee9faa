"""Tests that exact queries with no SQL equivalent match a sequential Python reference implementation."""

import pytest

from postsieve.queries import decoding, feeds, ingestion, reports_sql, upkeep
from postsieve.queries.shared_sql import SECTION_KEY
from tests.support import expected
from tests.support.builders import write_tables
from tests.support.compare import assert_same_rows, run_sql
from tests.support.sequential import Feeds, recipients

QUERIES = [
    decoding.mail_headers,
    decoding.mail_body_text,
    decoding.mail_payloads,
    decoding.notification_envelopes,
    decoding.signing_strings,
    decoding.cert_url_check,
    decoding.signature_audit,
    decoding.notification_routes,
    decoding.subscription_requests,
    decoding.unverified_bounce_targets,
    feeds.feed_events,
    feeds.feed_recipients,
    feeds.feed_identifiers,
    feeds.unseen_events,
    feeds.dedupe_feeds,
    feeds.duplicate_clusters,
    feeds.recipients_lost_to_dedupe,
    feeds.feed_reconciliation,
    feeds.mailbox_sync_stats,
    ingestion.mailbox_sync,
    ingestion.notification_ingest,
    upkeep.legacy_store_merge,
    upkeep.recipients_rebuild,
    upkeep.rejected_mail_salvage,
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_sequential_reference(results, data_dir, query):
    assert_same_rows(
        results[query].result(),
        list(getattr(expected, query.__name__)(Feeds(data_dir))),
    )


@pytest.fixture
def enlarged_dir(data_dir, tmp_path):
    """Write the events and recipients expected after ingesting both feeds, and return their directory."""
    decoded_feeds = Feeds(data_dir)
    new_events = [
        event | {"id": event["event_id"]}
        for event in decoded_feeds.accepted(decoded_feeds.events)
    ]
    return write_tables(
        tmp_path,
        bounce_events=decoded_feeds.table("bounce_events") + new_events,
        bounce_recipients=decoded_feeds.table("bounce_recipients")
        + recipients(new_events),
    )


def test_triage_after_ingestion_counts_old_and_new_bounces(
    spark, data_dir, enlarged_dir
):
    assert_same_rows(
        ingestion.ingest_to_triage(spark, data_dir),
        run_sql(reports_sql.ADDRESS_TRIAGE, enlarged_dir),
    )


def test_triage_changes_match_diff_before_and_after_ingestion(
    spark, data_dir, enlarged_dir
):
    sql = f"SELECT *, {SECTION_KEY} AS section FROM ({reports_sql.ADDRESS_TRIAGE})"
    before = {row["email_address"]: row for row in run_sql(sql, data_dir)}
    delta_cols = {
        "added_bounces": "total_count",
        "added_permanent": "permanent_count",
        "added_transient": "transient_count",
    }
    expected_changes = [
        {
            "email_address": new["email_address"],
            "old_section": old.get("section"),
            "new_section": new["section"],
        }
        | {
            delta_col: new[count_col] - old.get(count_col, 0)
            for delta_col, count_col in delta_cols.items()
        }
        for new in run_sql(sql, enlarged_dir)
        if (old := before.get(new["email_address"], {})).get("section")
        != new["section"]
    ]
    assert_same_rows(feeds.triage_changes(spark, data_dir), expected_changes)
