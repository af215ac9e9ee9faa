"""Tests for inline ingest-and-suppress jobs: what they persist, and that reading the results makes no API calls."""

from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pytest

from postsieve import Store
from postsieve.operators.submit import SubmissionAborted
from postsieve.plans import inline, outbox
from postsieve.service.calls import NO_WAIT_POLICY, CallPolicy
from postsieve.sources.tables import (
    EVENTS,
    FEED_METRICS,
    LEDGER,
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    RECIPIENTS,
    REPLIES,
)
from tests.support.builders import (
    Bounces,
    make_envelope,
    make_df,
    ledger_row,
    mail,
    notice,
    payload,
    make_request,
    trust,
)
from tests.support.clients import RecordingClient, read_called_addresses
from tests.support.compare import assert_same_rows, collect_column


@pytest.fixture
def store(spark, tmp_path):
    bounces = Bounces().add(["done@x.test", "old@x.test"], "Permanent")
    return Store.existing(
        spark,
        bounces.write(
            tmp_path / "store", suppression_ledger=[ledger_row("done@x.test")]
        ),
    )


@pytest.fixture
def record(tmp_path):
    return tmp_path / "calls.tsv"


@pytest.fixture
def answer(spark, store, record):
    def run(*payloads, fail_on=None, store=store):
        rows = [
            make_request(seq, make_envelope(f"n{seq}", content))
            for seq, content in enumerate(payloads, start=11)
        ]
        policy = CallPolicy(pause=0, workers=1)
        config = outbox.InlineSuppression(
            partial(RecordingClient, record, fail_on), policy
        )
        requests_df = make_df(spark, NOTIFICATION_REQUESTS, rows)
        return inline.answer_requests(store.newest(), requests_df, trust(spark), config)

    return run


def test_replies_and_metrics_are_built_from_recorded_results(answer, record, tmp_path):
    run = answer(
        payload("s1", "a@x.test", "", "done@x.test", "A@x.test", "bad"),
        payload("s2", "bad"),
        {},
    )
    replies_df = run.write_replies(str(tmp_path / "replies"))
    rejected = ("bad", "error", "Refused (BadRequestException): bad is no address")
    assert [
        list(map(tuple, results)) for results in collect_column(replies_df, "results")
    ] == [
        [
            ("a@x.test", "success", None),
            ("done@x.test", "skipped", None),
            ("a@x.test", "skipped", None),
            rejected,
        ],
        [rejected],
        [],
    ]
    assert collect_column(replies_df, "recipient_count") == [3, 1, 0]
    attempts_df = run.write_metrics(str(tmp_path / "metrics")).where(
        "metric = 'suppression_attempts'"
    )
    assert {row.tag: row.total for row in attempts_df.collect()} == {
        "success": 1,
        "skipped": 2,
        "error": 2,
    }
    assert read_called_addresses(record) == ["a@x.test", "bad"]


ADDRESSES = [f"user{index}@x.test" for index in range(5)]
CONTENTS = [
    payload("s0", "bad", "done@x.test"),
    *(payload(address, address, ADDRESSES[0]) for address in ADDRESSES),
    payload("s0", "duplicate@x.test"),
]


def test_replies_and_metrics_match_clean_run_after_outage_and_crashes(
    spark, answer, store, record, tmp_path, crash
):
    clean_store = Store.create(spark, str(tmp_path / "undisturbed"), store.path)
    with pytest.raises(SubmissionAborted):
        answer(*CONTENTS, fail_on=ADDRESSES[3])
    assert collect_column(store.newest().read(REPLIES), "arrival_seq") == [
        11,
        12,
        13,
        14,
        17,
    ]

    # Crash the first pass before it commits its calls to the ledger, and the second before it counts its replies.
    resume = partial(
        outbox.work_off,
        inline=outbox.InlineSuppression(
            partial(RecordingClient, record), NO_WAIT_POLICY
        ),
    )
    for commits_before_crash in (0, 2):
        crash(commits_before_crash)
        with pytest.raises(ConnectionAbortedError):
            resume(store.newest())
    resumed_run = answer(*CONTENTS)
    assert sorted(read_called_addresses(record)) == [
        "bad",
        *ADDRESSES,
    ] and not outbox.has_pending_replies(store.newest())

    clean_run = answer(*CONTENTS, store=clean_store)
    for replies_df in (resumed_run.replies, store.newest().read(REPLIES)):
        assert_same_rows(
            replies_df.drop("answered_at"), clean_run.replies.drop("answered_at")
        )
    for metrics_df in (
        resumed_run.write_metrics(str(tmp_path / "metrics")),
        store.newest().read(FEED_METRICS),
    ):
        assert_same_rows(metrics_df, clean_store.newest().read(FEED_METRICS))


def test_batch_with_no_pending_suppressions_does_not_read_stored_bounces(
    answer, monkeypatch
):
    monkeypatch.delattr(outbox, "rolled_up")
    run = answer(
        payload("s1", "done@x.test"), payload("s2", "a@x.test", kind="Transient")
    )
    assert collect_column(
        run.replies.select("arrival_seq", "results.result"), "result"
    ) == [["skipped"], []]


def test_later_batches_increment_rollup_counts_and_retry_failed_addresses(
    answer, store, record
):
    payloads = [
        payload("s1", "bad", timestamp="2025-06-01"),
        payload("s2", "bad", "old@x.test", timestamp="2024"),
    ]
    answer(payloads[0])
    # Corrupt the existing recipient files so that any later scan of them fails.
    for file_uri in store.newest().read(RECIPIENTS).inputFiles():
        Path(urlsplit(file_uri).path).write_bytes(b"no Parquet")
    answer(*payloads)
    assert read_called_addresses(record) == ["bad", "bad", "old@x.test"]
    ledger = {
        row.email_address: (row.bounce_count, row.last_seen)
        for row in store.newest().read(LEDGER).collect()
    }
    assert (ledger["bad"], ledger["old@x.test"]) == (
        (2, "2025-06-01"),
        (2, "2025-03-01T00:00:00Z"),
    )


def test_suppress_from_mailbox_end_to_end(spark, store, record):
    bounce = payload("s1", "done@x.test", "new@x.test", "bad")
    messages_df = make_df(spark, MAILBOX_MESSAGES, [mail(11, notice("<a>", bounce))])
    run = partial(
        inline.suppress_from_mailbox,
        store,
        messages_df,
        partial(RecordingClient, record),
        NO_WAIT_POLICY,
    )
    assert run(dry_run=True).submitted.stats.first().dry_run == 3
    assert (read_called_addresses(record), store.read(LEDGER).count()) == ([], 1)

    live_run = run()
    assert (
        tuple(live_run.status_before.first()),
        tuple(live_run.status_after.first()),
    ) == ((3, 1, 0), (1, 3, 1))
    assert collect_column(live_run.addresses, "result", "email_address") == [
        "error",
        "skipped",
        "success",
        "success",
    ]
    assert store.read(EVENTS).count() == 2
