"""Test that streams match batch results for any micro-batch boundaries and recover from pre- and post-commit crashes."""

import os
import random
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from postsieve import Store
from postsieve.plans import snapshots, sync
from postsieve.plans.outbox import InlineSuppression, has_pending_replies
from postsieve.queries.dataset import Dataset
from postsieve.queries.reports_sql import ADDRESS_TRIAGE
from postsieve.queries.suppression_sql import LEDGER_UPSERT
from postsieve.service.calls import NO_WAIT_POLICY, CallPolicy
from postsieve.sources.store import ConcurrentWrite
from postsieve.sources.tables import (
    EVENTS,
    HOURLY_REQUESTS,
    INGEST_LOG,
    LEDGER,
    LIVE_TRIAGE,
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    RECIPIENTS,
    REMOVAL_ALERTS,
    REPLIES,
    SCAN_STATE,
    SUBMISSION_ATTEMPTS,
)
from postsieve.streaming import feeds, monitors
from tests.support import expected
from tests.support.builders import (
    Bounces,
    at,
    make_attempt,
    make_envelope,
    write_landing_file,
    mail,
    notice,
    payload,
    make_request,
    trust,
)
from tests.support.clients import (
    HangingClient,
    PickyClient,
    RecordingClient,
    read_called_addresses,
    wait_until,
)
from tests.support.compare import assert_same_rows, collect_column, run_sql
from tests.support.sequential import Feeds


@pytest.fixture
def data(spark, awkward_dir):
    return Dataset(spark, awkward_dir)


@pytest.fixture
def feed_through_crashes(spark, tmp_path, crash):
    """Return a function that streams three batches, crashing after the first commit and before the second."""

    def run_with_crashes(table, batches, build_job):
        for rows, crash_after_commit in zip(batches, (True, False, None), strict=True):
            write_landing_file(tmp_path / "landing", table, rows)
            job = build_job(table.stream(spark, str(tmp_path / "landing")))
            if crash_after_commit is not None:
                crash(after=crash_after_commit)
                with pytest.raises(StreamingQueryException, match="staged crash"):
                    job.drain()
        job.drain()

    return run_with_crashes


def split_into_thirds(rows):
    return [rows[len(rows) * i // 3 : len(rows) * (i + 1) // 3] for i in range(3)]


def shuffled(rows):
    return random.Random(1).sample(rows, len(rows))


def dealt_out(rows):
    """Reorder rows round-robin so that adjacent rows, which may tie, fall into different thirds."""
    return rows[2::3] + rows[1::3] + rows[::3]


def test_ingests_mail_with_out_of_order_uids(store, feed_through_crashes):
    batches = [
        [mail(1, notice("<a>", payload("s1", "a@x.test")), uid=50)],
        [
            mail(2, notice("<b>", payload("s1", "b@x.test")), uid=20),
            mail(3, notice("<b>", payload("s2")), uid=21),
        ],
        [mail(4, notice("<a>", "late copy"), uid=22), mail(5, None, uid=23)],
    ]
    feed_through_crashes(MAILBOX_MESSAGES, batches, partial(feeds.stream_ingest, store))
    store = store.newest()
    outcomes = collect_column(store.read(INGEST_LOG), "outcome")
    assert outcomes == [
        "events",
        "duplicate_events",
        "events",
        "duplicate_headers",
        "unreadable",
    ]
    assert collect_column(store.read(EVENTS), "id", "id") == [1, 3]
    assert collect_column(store.read(SCAN_STATE), "last_uid", "label") == [50]


def test_files_per_batch_limit_does_not_silently_change_deduplication(spark, tmp_path):
    landing_dir = tmp_path / "landing"
    for file_number, (seq, sent_mail_id) in enumerate(
        [(3, "same"), (1, "other"), (2, "same")], start=1
    ):
        write_landing_file(
            landing_dir,
            MAILBOX_MESSAGES,
            [mail(seq, notice(f"<{seq}>", payload(sent_mail_id, f"{seq}@x.test")))],
        )
        os.utime(landing_dir / f"{file_number}.parquet", (file_number, file_number))

    def ingest_and_collect_ids(store_name, files_per_batch, **options):
        store = Store(spark, str(tmp_path / store_name))
        feeds.stream_ingest(
            store,
            MAILBOX_MESSAGES.stream(spark, str(landing_dir), files_per_batch),
            **options,
        ).drain()
        return collect_column(store.newest().read(EVENTS), "id", "id")

    assert ingest_and_collect_ids("whole", None) == [1, 2]
    with pytest.raises(
        StreamingQueryException, match="Arrival 2 landed after its duplicate 3"
    ):
        ingest_and_collect_ids("capped", 1)
    assert collect_column(
        Store(spark, str(tmp_path / "capped")).read(INGEST_LOG), "arrival_seq"
    ) == [1, 3]
    assert ingest_and_collect_ids("capped", 1, accept_late=True) == [1, 3]


@pytest.mark.parametrize("disorder", [shuffled, dealt_out])
def test_triage_handles_out_of_order_rows(data, feed_through_crashes, disorder):
    store = data.working_store()
    rows = Feeds(data.folder).table(RECIPIENTS.name)
    feed_through_crashes(
        RECIPIENTS,
        split_into_thirds(disorder(rows)),
        partial(monitors.stream_address_triage, store),
    )
    triage_df = (
        store.newest().read(LIVE_TRIAGE).drop("last_event_id", "last_recipient_id")
    )
    assert_same_rows(
        triage_df,
        run_sql(
            f"SELECT {', '.join(triage_df.columns)} FROM ({ADDRESS_TRIAGE})",
            data.folder,
        ),
    )


def test_hourly_counts_handle_out_of_order_requests(data, store, feed_through_crashes):
    inputs = Feeds(data.folder)
    build_job = partial(monitors.stream_hourly_requests, store, trust=data.trust())
    feed_through_crashes(
        NOTIFICATION_REQUESTS, split_into_thirds(shuffled(inputs.requests)), build_job
    )
    assert_same_rows(
        store.newest().read(HOURLY_REQUESTS),
        list(expected.stream_hourly_requests(inputs)),
    )


def test_ledger_handles_out_of_order_and_duplicate_attempts(data, feed_through_crashes):
    attempts = Feeds(data.folder).table(SUBMISSION_ATTEMPTS.name)
    store = data.working_store()
    batches = [attempts[2:], attempts[:2], attempts[2:4]]
    feed_through_crashes(
        SUBMISSION_ATTEMPTS, batches, partial(monitors.stream_ledger, store)
    )
    assert_same_rows(store.newest().read(LEDGER), run_sql(LEDGER_UPSERT, data.folder))


def test_alert_is_emitted_once_in_triggering_batch(spark, store, feed_through_crashes):
    bounces = Bounces().add("slow@x.test").add("hard@x.test", "Permanent")
    bounces.add("Slow@x.test").add("slow@x.test", None).add("slow@x.test").add(
        "hard@x.test", "Permanent"
    )
    feed_through_crashes(
        RECIPIENTS,
        split_into_thirds(bounces.recipients),
        partial(monitors.stream_removal_alerts, store),
    )
    batch_dfs = (
        REMOVAL_ALERTS.read(spark, folder)
        for folder in store.newest().batch_folders(REMOVAL_ALERTS)
    )
    alerts = [
        [(row.event_id, row.bounces_so_far) for row in batch_df.collect()]
        for batch_df in batch_dfs
    ]
    assert alerts == [[(2, 1)], [], [(5, 4)]]


def test_inline_suppression_resumes_after_outage_without_repeating_successful_calls(
    spark, tmp_path
):
    store = Store.existing(
        spark, Bounces().add("a@x.test", "Permanent").write(tmp_path / "store")
    )
    landing_dir = tmp_path / "landing"
    call_log = tmp_path / "calls.tsv"

    def run_ingest(failing_address=None):
        requests_df = NOTIFICATION_REQUESTS.stream(spark, str(landing_dir))
        suppression = InlineSuppression(
            partial(RecordingClient, call_log, failing_address), NO_WAIT_POLICY
        )
        feeds.stream_ingest(
            store, requests=requests_df, trust=trust(spark), suppression=suppression
        ).drain()

    first_bounce = make_envelope(
        "n1", payload("s1", "A@x.test", "b@x.test", "c@x.test", "malformed")
    )
    write_landing_file(
        landing_dir,
        NOTIFICATION_REQUESTS,
        [make_request(11, first_bounce), make_request(12, first_bounce)],
    )
    run_ingest(failing_address="malformed")
    assert collect_column(store.newest().read(EVENTS), "id", "id") == [1, 11]
    assert collect_column(store.newest().read(REPLIES), "arrival_seq") == [
        12
    ] and has_pending_replies(store.newest())
    run_ingest()
    commit_count = store.newest().commits
    run_ingest()
    assert (
        collect_column(store.newest().read(REPLIES), "arrival_seq") == [11, 12]
        and store.newest().commits == commit_count
    )

    second_bounce = make_envelope("n2", payload("s2", "a@x.test", "malformed"))
    transient_bounce = make_envelope("n3", payload("s3", "t@x.test", kind="Transient"))
    write_landing_file(
        landing_dir,
        NOTIFICATION_REQUESTS,
        [make_request(13, second_bounce), make_request(14, transient_bounce)],
    )
    run_ingest()
    assert sorted(read_called_addresses(call_log)) == [
        "a@x.test",
        "b@x.test",
        "c@x.test",
        "malformed",
        "malformed",
    ]
    ledger = {
        row.email_address: (row.status, row.bounce_count)
        for row in store.newest().read(LEDGER).collect()
    }
    assert ledger == {
        "a@x.test": ("success", 2),
        "b@x.test": ("success", 1),
        "c@x.test": ("success", 1),
        "malformed": ("error", 2),
    }


def test_hanging_service_call_does_not_block_ingestion(spark, store, tmp_path):
    landing_dir, call_log, release_file = (
        tmp_path / name for name in ("landing", "calls.tsv", "gate")
    )
    rows = [
        make_request(seq, make_envelope(f"n{seq}", payload(f"s{seq}", f"{seq}@x.test")))
        for seq in (1, 2)
    ]
    write_landing_file(landing_dir, NOTIFICATION_REQUESTS, rows[:1])
    suppression = InlineSuppression(
        partial(HangingClient, call_log, release_file), CallPolicy(pause=0, workers=1)
    )
    requests_df = NOTIFICATION_REQUESTS.stream(spark, str(landing_dir))
    queries = feeds.stream_ingest(
        store, None, requests_df, trust=trust(spark), suppression=suppression
    ).start("1 second")
    try:
        wait_until(call_log.exists)
        write_landing_file(landing_dir, NOTIFICATION_REQUESTS, rows[1:])
        queries.ingestion.processAllAvailable()
        assert (
            collect_column(store.newest().read(EVENTS), "id", "id") == [1, 2]
            and store.newest().read(REPLIES).isEmpty()
        )
        release_file.touch()
        wait_until(
            lambda: not (
                has_pending_replies(store.newest()) and queries.answers.isActive
            )
        )
    finally:
        release_file.touch()
        queries.stop()
    assert read_called_addresses(call_log) == ["1@x.test", "2@x.test"]
    assert collect_column(store.newest().read(REPLIES), "arrival_seq") == [1, 2]


def test_streamed_error_preserves_success_timestamp_from_another_job(spark, tmp_path):
    store = Store.existing(
        spark, Bounces().add("a@x.test", "Permanent").write(tmp_path / "store")
    )
    write_landing_file(
        tmp_path / "landing",
        SUBMISSION_ATTEMPTS,
        [make_attempt(1, "a@x.test", "error")],
    )
    job = monitors.stream_ledger(
        store, SUBMISSION_ATTEMPTS.stream(spark, str(tmp_path / "landing"))
    )
    job.drain()
    sync.sync_suppressions(store.newest(), PickyClient, NO_WAIT_POLICY, now=at(days=5))
    for seq, status in ((2, "error"), (3, "success")):
        write_landing_file(
            tmp_path / "landing",
            SUBMISSION_ATTEMPTS,
            [make_attempt(seq, "a@x.test", status)],
        )
        job.drain()
        ledger_df = store.newest().read(LEDGER).select("status", "submitted_at")
        assert_same_rows(ledger_df, [{"status": status, "submitted_at": at(days=5)}])


def test_stream_restarts_from_imported_cursors_after_snapshot_import(spark, tmp_path):
    def make_store_with_cursor(last_uid):
        cursor = {"label": "inbox", "last_uid": last_uid, "updated_at": at()}
        return Store.existing(
            spark, Bounces().write(tmp_path / f"store-{last_uid}", scan_state=[cursor])
        )

    store = make_store_with_cursor(100)
    landing_dir = tmp_path / "landing"
    write_landing_file(
        landing_dir,
        MAILBOX_MESSAGES,
        [mail(1, notice("<a>", payload("s1", "a@x.test")), uid=101)],
    )
    build_job = partial(
        feeds.stream_ingest, store, MAILBOX_MESSAGES.stream(spark, str(landing_dir))
    )
    stale_job = build_job()
    stale_job.drain()

    snapshots.export_snapshot(make_store_with_cursor(10), str(tmp_path / "snapshot"))
    snapshots.import_snapshot(str(tmp_path / "snapshot"), store.newest(), force=True)
    write_landing_file(
        landing_dir,
        MAILBOX_MESSAGES,
        [mail(2, notice("<b>", payload("s2", "b@x.test")), uid=50)],
    )
    with pytest.raises(ConcurrentWrite, match="defined again"):
        stale_job.drain()
    build_job().drain()
    assert collect_column(store.newest().read(EVENTS), "imap_uid", "id") == [101, 50]


def test_running_stream_ingests_new_files(spark, store, tmp_path):
    landing_dir = tmp_path / "landing"
    bounce = make_envelope("n1", payload("s1", "a@x.test"))
    landing_dir.mkdir()
    job = feeds.stream_ingest(
        store,
        requests=NOTIFICATION_REQUESTS.stream(spark, str(landing_dir)),
        trust=trust(spark),
    )
    query = job.start("100 milliseconds")
    try:
        for seq in (1, 2):
            write_landing_file(
                landing_dir, NOTIFICATION_REQUESTS, [make_request(seq, bounce)]
            )
            query.processAllAvailable()
    finally:
        query.stop()
    assert collect_column(store.newest().read(INGEST_LOG), "outcome") == [
        "inserted",
        "duplicate",
    ]


def test_stream_with_missing_checkpoint_raises(spark, store, tmp_path):
    store.commit({f"{REMOVAL_ALERTS.name}.done": 0})
    write_landing_file(
        tmp_path / "landing", RECIPIENTS, Bounces().add("a@x.test").recipients
    )
    with pytest.raises(RuntimeError, match="checkpoint"):
        monitors.stream_removal_alerts(
            store, RECIPIENTS.stream(spark, str(tmp_path / "landing"))
        ).drain()
