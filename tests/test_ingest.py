"""Tests for ingestion output, idempotency and crash recovery."""

from functools import partial

import pytest

from postsieve.operators import events, integrity
from postsieve.plans import ingest, snapshots, upkeep
from postsieve.queries.dataset import RUN_TIME, Dataset
from postsieve.queries.upkeep_sql import ADVANCE_CURSORS, CURSOR_FROM_UID_LOG
from postsieve.sources.batches import clear, read_appended
from postsieve.sources.files import Folder
from postsieve.sources.tables import (
    EVENTS,
    IDENTIFIERS,
    INGEST_LOG,
    LEDGER,
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    RECIPIENTS,
    SCAN_STATE,
    STORE_TABLES,
    UID_LOG_LINES,
)
from tests.support.builders import (
    make_envelope,
    make_df,
    mail,
    notice,
    payload,
    make_request,
    trust,
)
from tests.support.compare import (
    assert_same_rows,
    collect_column,
    collect_rows,
    run_sql,
)
from tests.support.sequential import (
    Feeds,
    extract_bounce_fields,
    select_columns,
    recipients,
    parse_strict_json,
)


def get_table_counts(store):
    return dict(snapshots.store_table_counts(store).collect())


def assert_cursors_match(store, sql, folder):
    expected = run_sql(f"SELECT label, last_uid, updated_at FROM ({sql})", folder)
    assert_same_rows(store.newest().read(SCAN_STATE), expected)


@pytest.fixture(scope="module")
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


def ingest_all(data, store):
    return ingest.ingest_feeds(
        store, data.mail(), data.requests(), data.trust(), RUN_TIME
    )


@pytest.fixture(scope="module")
def ingested(data):
    store = data.working_store()
    ingest_all(data, store)
    return store


def test_stores_complete_events_and_recipients(data, ingested):
    feeds = Feeds(data.folder)
    expected_events = [
        event | {"id": event["event_id"]} for event in feeds.accepted(feeds.events)
    ]
    assert_same_rows(
        read_appended(ingested, EVENTS),
        select_columns(expected_events, " ".join(EVENTS.columns)),
    )
    recipients_df = read_appended(ingested, RECIPIENTS).drop("id")
    assert_same_rows(
        recipients_df,
        select_columns(recipients(expected_events), " ".join(recipients_df.columns)),
    )


def test_appended_rows_preserve_unique_keys_and_referential_integrity(ingested):
    appended = map(
        partial(read_appended, ingested), (EVENTS, IDENTIFIERS, RECIPIENTS, LEDGER)
    )
    findings = integrity.run_integrity_checks(*appended)
    assert [name for name, df in findings.items() if not df.isEmpty()] == [
        "event_without_recipient"
    ]
    ids = collect_column(ingested.read(RECIPIENTS), "id", "id")
    assert len(ids) == len(set(ids))


def test_cursors_advance_past_rejected_mail(data, ingested):
    assert_cursors_match(ingested, ADVANCE_CURSORS, data.folder)
    assert len(ingested.folders(SCAN_STATE)) == 1


def test_rejected_input_is_logged_with_reason(data, ingested):
    feeds = Feeds(data.folder)
    rejected_inputs = {
        row["arrival_seq"]: row["raw"]
        for row in feeds.new_mail
        if row["status"] != "bounce"
    }
    rejected_requests = (
        row
        for row in feeds.requests
        if row["route"] != "accepted" and row["body"] is not None
    )
    rejected_inputs |= {
        row["arrival_seq"]: row["body"].encode() for row in rejected_requests
    }
    log = collect_rows(ingested.read(INGEST_LOG))
    assert len(log) == len(feeds.new_mail) + len(feeds.requests)
    assert all(
        row["rejected_input"] == rejected_inputs.get(row["arrival_seq"]) for row in log
    )
    assert all(
        row["rejected_payload"]
        for row in log
        if row["outcome"] in ("duplicate", "duplicate_events")
    )


def test_ingestion_is_idempotent(data, ingested):
    assert ingest_all(data, store := ingested.newest()).log.isEmpty()
    assert get_table_counts(store) == get_table_counts(ingested)


def test_retry_after_crash_matches_uninterrupted_run(data, ingested, crash):
    store = data.working_store()
    crash()
    with pytest.raises(ConnectionAbortedError):
        ingest_all(data, store)
    store = store.newest()
    assert get_table_counts(store) == get_table_counts(data.store)
    ingest_all(data, store)
    for table in (*STORE_TABLES, INGEST_LOG):
        assert_same_rows(store.read(table), ingested.read(table))


def test_replayed_event_without_identifiers_is_deduplicated_after_log_loss(
    spark, store
):
    envelope_without_ids = make_envelope(None, payload(None, "a@x.test"))
    requests = make_df(
        spark,
        NOTIFICATION_REQUESTS,
        [make_request(1, envelope_without_ids), make_request(2, envelope_without_ids)],
    )
    assert (
        collect_column(
            ingest.ingest_notifications(store, requests, trust(spark)).replies,
            "outcome",
        )
        == ["inserted"] * 2
    )
    store.commit(clear(store, INGEST_LOG))
    assert (
        collect_column(
            ingest.ingest_notifications(store, requests, trust(spark)).replies,
            "outcome",
        )
        == ["duplicate"] * 2
    )


def test_late_arriving_request_is_ingested(spark, store):
    rows = [
        make_request(seq, make_envelope(f"n{seq}", payload(f"s{seq}")))
        for seq in (1, 3, 2, 4)
    ]
    ingest.ingest_notifications(
        store, make_df(spark, NOTIFICATION_REQUESTS, rows[:2]), trust(spark)
    )
    run = ingest.ingest_notifications(
        store, make_df(spark, NOTIFICATION_REQUESTS, rows), trust(spark)
    )
    assert collect_column(run.replies, "event_id") == [2, 4]


def test_signature_verification_is_skipped_only_when_disabled(spark, store):
    # Synthetic request with a forged signature.
    forged = make_envelope("n", payload("s", "a@x.test"), Signature="AAAA")
    requests = make_df(spark, NOTIFICATION_REQUESTS, [make_request(1, forged)])
    with pytest.raises(ValueError, match="trusted keys"):
        ingest.ingest_notifications(store, requests, None)
    assert collect_column(
        ingest.ingest_notifications(store, requests, None, verify=False).replies,
        "http_status",
    ) == [200]


def test_sync_mailbox_filters_by_label(spark, store):
    rows = [
        mail(1, notice("<a>", payload("a", "a@x.test", "b@x.test"))),
        mail(2, None),
        mail(3, b"x", label="other"),
    ]
    run = ingest.sync_mailbox(
        store, make_df(spark, MAILBOX_MESSAGES, rows), label="inbox"
    )
    assert set(map(tuple, run.counts.collect())) == {
        ("imap", "events", 1, 2),
        ("imap", "unreadable", 1, 0),
    }
    assert [tuple(row[:2]) for row in store.read(SCAN_STATE).collect()] == [
        ("inbox", 2)
    ]


def test_deduplicates_only_on_selected_identifier_kinds(spark, store):
    rows = [
        mail(
            seq,
            notice(f"<{seq}>", payload("same", f"{seq}@x.test")),
            uid=7,
            label=str(seq),
        )
        for seq in (1, 2)
    ]
    run = ingest.ingest(
        store,
        events.decode_mail_arrivals(make_df(spark, MAILBOX_MESSAGES, rows)),
        kinds=["message_id"],
    )
    assert collect_column(run.log, "outcome") == ["events", "events"]
    assert collect_column(store.read(IDENTIFIERS), "value", "value") == ["<1>", "<2>"]

    strict_run = ingest.sync_mailbox(
        store,
        make_df(spark, MAILBOX_MESSAGES, [mail(3, notice("<3>", payload("same")))]),
    )
    assert collect_column(strict_run.log, "outcome") == ["duplicate_events"]


def test_recipient_ids_are_unique_with_large_sequence_gaps(spark, store):
    rows = [
        mail(seq, notice(f"<{seq}>", payload(str(seq), "a@x.test", "b@x.test")))
        for seq in (1, 2**63 - 1)
    ]
    ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, rows))
    assert collect_column(store.read(RECIPIENTS), "id", "id") == [1, 2, 3, 4]


def test_recipient_ids_do_not_depend_on_batch_boundaries(spark, store):
    rows = [
        mail(seq, notice(f"<{seq}>", payload(str(seq), *"abc"[:seq])))
        for seq in (1, 2, 3)
    ]
    for batch in (rows[:2], rows):
        ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, batch))
    assert [tuple(row[:2]) for row in sorted(store.read(RECIPIENTS).collect())] == [
        *enumerate([1, 2, 2, 3, 3, 3], 1)
    ]


@pytest.mark.parametrize("numbers", [[1], [5_000, 5_000]])
def test_rejects_batch_with_conflicting_event_ids(spark, data, numbers):
    store = data.working_store()
    rows = [
        mail(seq, notice(f"<{uid}>", payload(str(uid), "a@x.test")), uid)
        for uid, seq in enumerate(numbers, 900)
    ]
    with pytest.raises(ingest.EventIdConflict, match=f"the id {numbers[0]}\\."):
        ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, rows))
    assert store.newest().commits == 1


def test_ingestion_preserves_session_reader_batch_size(spark, ingested):
    assert spark.conf.get("spark.sql.parquet.columnarReaderBatchSize") == "4096"


def test_rebuild_preserves_stored_ids_and_is_idempotent(spark, data):
    store = data.working_store()
    output = data.output("listing")
    first_run = collect_rows(upkeep.rebuild_recipients(store, output))
    assert {row["change"] for row in first_run} == {
        "added",
        "corrected",
        "unchanged",
        "unconfirmed",
    }
    new_times, old_times = (
        dict(s.read(RECIPIENTS).select("id", "created_at").collect())
        for s in (store, data.store)
    )
    assert len(new_times) == len(first_run) and all(
        new_times[id] == old_times[id] for id in new_times.keys() & old_times.keys()
    )
    assert new_times.keys() & old_times.keys() == {
        row["stored_id"] for row in first_run
    } - {None}
    non_bounce_events = [
        e
        for e in Feeds(data.folder).table(EVENTS.name)
        if not extract_bounce_fields(parse_strict_json(e["raw_json"]))
    ]
    assert_same_rows(
        spark.read.parquet(output).toDF("id"), select_columns(non_bounce_events, "id")
    )

    second_run = upkeep.rebuild_recipients(store, data.output("listing"))
    assert set(collect_column(second_run, "change", "event_id")) == {
        "unchanged",
        "unconfirmed",
    }


def test_salvage_accounts_for_every_rejected_mail(spark, data):
    output = data.output("salvage")
    upkeep.salvage_rejected_mail(data.mail(), output)
    output_dfs = (
        spark.read.parquet(f"{output}/{name}") for name in ("findings", "fruitless")
    )
    recovered, unrecovered = (
        set(collect_column(df, "arrival_seq")) for df in output_dfs
    )
    rejected = {
        row["arrival_seq"]
        for row in Feeds(data.folder).mail
        if row["status"].startswith("non_")
    }
    assert recovered and recovered ^ unrecovered == rejected


def test_routed_requests_are_written_to_two_tables(spark, data):
    output = data.output("routes")
    columns = "arrival_seq label body received_at route"
    ingest.route_and_write_requests(data.requests(), data.trust(), output)
    for table in ("accepted", "rejected"):
        expected = (
            row
            for row in Feeds(data.folder).requests
            if (row["route"] == "accepted") == (table == "accepted")
        )
        assert_same_rows(
            spark.read.parquet(f"{output}/table={table}"),
            select_columns(expected, columns),
        )


def test_audit_writes_offending_keys(spark, data):
    output = data.output("audit")
    counts = dict(
        upkeep.audit_store(data.store, output).where("findings > 0").collect()
    )
    findings_df = spark.read.parquet(output)
    assert dict(findings_df.groupBy("check_name").count().collect()) == counts
    [shared_identifier] = findings_df.where(
        "check_name = 'identifier_shared'"
    ).collect()
    assert (shared_identifier.kind, shared_identifier.value) == (
        "ses_message_id",
        "stored-sent",
    )


def test_legacy_event_merge_assigns_unused_ids_and_is_idempotent(data):
    store = data.working_store()
    merged = (
        upkeep.merge_legacy_events(store, data.legacy_events())
        .where("outcome = 'merged'")
        .collect()
    )
    before = get_table_counts(data.store)
    after = get_table_counts(store)
    assert after[EVENTS.name] - before[EVENTS.name] == len(merged) == 3
    assert after[RECIPIENTS.name] - before[RECIPIENTS.name] == sum(
        row.recipient_count for row in merged
    )
    assert after[IDENTIFIERS.name] - before[IDENTIFIERS.name] == sum(
        row.identifier_count for row in merged
    )
    appended = read_appended(store, EVENTS)
    assert (
        collect_column(appended, "imap_uid", "id") == [500, 502, 505]
        and max(collect_column(appended, "id", "id")) < 0
    )
    assert set(
        collect_column(read_appended(store, IDENTIFIERS), "event_id", "kind")
    ) == set(collect_column(appended, "id", "id"))

    upkeep.merge_legacy_events(store, data.legacy_events())
    assert get_table_counts(store) == after


def test_schema_upgrade_handles_missing_source_column_and_is_idempotent(data):
    legacy_df = data.legacy_events().drop("source")
    assert events.missing_event_columns(legacy_df) == ["source", "sns_message_id"]
    upgraded_df = upkeep.upgrade_events(legacy_df, data.output("events"))
    assert upgraded_df.columns == EVENTS.columns and set(
        collect_column(upgraded_df, "source", "id")
    ) == {"imap"}
    assert_same_rows(
        upkeep.upgrade_events(upgraded_df, data.output("events")), upgraded_df
    )


def test_identifier_backfill_is_idempotent(data):
    store = data.working_store()
    assert upkeep.backfill_identifiers(store).count() == 2
    assert upkeep.backfill_identifiers(store).isEmpty()


def test_skip_backlog_and_seed_cursors_persist_scan_state(data):
    skipped_store = data.working_store()
    seeded_store = data.working_store()
    upkeep.skip_backlog(skipped_store, data.mail(), RUN_TIME)
    upkeep.seed_cursors(seeded_store, data.read(UID_LOG_LINES), RUN_TIME)
    assert_cursors_match(skipped_store, ADVANCE_CURSORS, data.folder)
    assert_cursors_match(seeded_store, CURSOR_FROM_UID_LOG, data.folder)


def test_small_batch_writes_one_file_per_table_and_matches_multi_partition_run(
    spark, data, request
):
    single_partition_run = ingest_all(data, data.working_store())
    request.getfixturevalue("many_partitions")
    multi_partition_run = ingest_all(data, data.working_store())
    for table in (EVENTS, IDENTIFIERS, RECIPIENTS, INGEST_LOG):
        single_file_count, multi_file_count = (
            len(Folder(spark, run.written[table]).names("*.parquet"))
            for run in (single_partition_run, multi_partition_run)
        )
        assert single_file_count == 1 < multi_file_count
        assert_same_rows(
            single_partition_run.added(table),
            collect_rows(multi_partition_run.added(table)),
        )
