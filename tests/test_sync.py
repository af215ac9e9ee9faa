"""Test suppression service calls: retries, rate limiting and ledger state after an interrupted run."""

import runpy
import sys
from functools import partial
from types import SimpleNamespace
from unittest.mock import Mock

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark import TaskContext

from postsieve import Store
from postsieve.operators import submit
from postsieve.operators.ledger import submission_error_causes
from postsieve.operators.submit import SubmissionAborted
from postsieve.plans import sync
from postsieve.queries.dataset import Dataset
from postsieve.service import calls
from postsieve.service.calls import (
    NO_WAIT_POLICY,
    CallPolicy,
    ServiceError,
    submit_address,
)
from postsieve.service.clients import AwsClient
from postsieve.service.journal import read_journal
from postsieve.sources.tables import ATTEMPT_LOG, LEDGER, SUBMISSION_ATTEMPTS
from tests.support.builders import Bounces, at
from tests.support.clients import (
    DyingClient,
    RecordingClient,
    read_called_addresses,
    recorded_calls,
)
from tests.support.compare import assert_same_rows, collect_column

ADDRESSES = [f"user{i}@x.test" for i in range(9)]


def make_mock_client(*responses):
    return Mock(suppress=Mock(side_effect=responses))


@pytest.fixture
def backlog(spark, tmp_path):
    """Return a store with all ADDRESSES pending suppression, in list order."""
    bounces = Bounces()
    for i, address in enumerate(ADDRESSES):
        bounces.add(address, "Permanent", at(hours=-i))
    return Store.existing(spark, bounces.write(tmp_path / "store"))


@pytest.fixture
def record(tmp_path):
    return tmp_path / "calls.tsv"


@pytest.mark.parametrize(
    "refusal",
    [
        *map(
            ServiceError,
            ("TooManyRequestsException", "ThrottlingException", "Throttling"),
        ),
        ServiceError("Other", 429),
    ],
    ids=lambda error: error.code,
)
def test_throttled_calls_are_retried(refusal):
    assert submit_address(
        make_mock_client(refusal, refusal, None), "a@x.test", NO_WAIT_POLICY
    ) == ("success", None, 3, None)


def test_non_throttling_errors_are_not_retried():
    client = make_mock_client(ServiceError("InternalFailure", 500, "It broke"))
    assert submit_address(client, "a@x.test", NO_WAIT_POLICY) == (
        "error",
        "InternalFailure",
        1,
        "It broke",
    )


def test_recognizes_service_error_from_another_module_copy():
    module_copy = runpy.run_path(calls.__file__, run_name=calls.__name__)
    assert (
        submit_address(
            make_mock_client(module_copy["ServiceError"]("Throttling"), None),
            "a@x.test",
            NO_WAIT_POLICY,
        ).calls
        == 2
    )


def test_exponential_backoff_with_jitter_is_capped_logged_and_recorded(caplog):
    delays = []
    attempts = []
    client = make_mock_client(*[ServiceError("Throttling")] * 7)
    result = submit_address(
        client, "a@x.test", CallPolicy(sleep=delays.append), attempts.append
    )
    assert result == ("error", "Throttling", 7, "(Throttling)")
    assert all(
        base < delay <= 1.25 * base
        for delay, base in zip(delays, (0.5, 1, 2, 4, 8, 8), strict=True)
    )
    assert [attempt.wait_seconds for attempt in attempts] == [*delays, None]
    expected_warnings = [
        f"Throttled on attempt {number} of 7; waiting {delay:.2f} s"
        for number, delay in enumerate(delays, 1)
    ]
    assert caplog.messages == expected_warnings


def test_aws_client_wraps_client_errors_as_service_errors(monkeypatch):
    class FakeClientError(Exception):
        response = {
            "Error": {"Code": "SlowDown"},
            "ResponseMetadata": {"HTTPStatusCode": 429},
        }

    api = Mock(exceptions=SimpleNamespace(ClientError=FakeClientError))
    api.put_suppressed_destination.side_effect = [
        FakeClientError,
        {},
        FakeClientError("Too fast (SlowDown)"),
    ]
    monkeypatch.setitem(
        sys.modules, "boto3", Mock(**{"Session.return_value.client.return_value": api})
    )
    assert submit_address(AwsClient(), "a@x.test", NO_WAIT_POLICY) == (
        "success",
        None,
        2,
        None,
    )
    assert (
        submit_address(AwsClient(), "a@x.test", CallPolicy(max_retries=0)).message
        == "Too fast (SlowDown)"
    )
    api.put_suppressed_destination.assert_called_with(
        EmailAddress="a@x.test", Reason="BOUNCE"
    )


def test_each_address_is_submitted_once_when_results_are_reread(backlog, record):
    client_factory = partial(RecordingClient, record)
    run = sync.sync_suppressions(backlog, client_factory, NO_WAIT_POLICY, batch_size=2)
    assert run.results.count() == 9 and tuple(run.stats.first()) == (9, 9, 0, 0)
    assert backlog.commits == 1
    assert sync.sync_suppressions(
        backlog, client_factory, NO_WAIT_POLICY
    ).results.isEmpty()
    assert sorted(read_called_addresses(record)) == ADDRESSES
    assert {reason for _, reason, _ in recorded_calls(record)} == {"BOUNCE"}


def test_limit_selects_most_recently_bounced_addresses(backlog, record):
    sync.sync_suppressions(
        backlog, partial(RecordingClient, record), NO_WAIT_POLICY, limit=4
    )
    assert sorted(read_called_addresses(record)) == ADDRESSES[:4]
    counts_df, recent_df = sync.sync_status(backlog, recent=2)
    assert (
        tuple(counts_df.first()) == (5, 4, 0)
        and collect_column(recent_df, "email_address", "position") == ADDRESSES[:2]
    )


def test_dry_run_makes_no_calls_or_commits(backlog, record):
    run = sync.sync_suppressions(
        backlog, partial(RecordingClient, record), limit=5, batch_size=2, dry_run=True
    )
    assert collect_column(run.results, "batch_no", "position") == [1, 1, 2, 2, 3]
    assert run.stats.first().asDict() == {
        "eligible": 5,
        "added": 0,
        "dry_run": 5,
        "errors": 0,
    }
    assert not recorded_calls(record) and backlog.newest().commits == 0


def test_outage_aborts_run_and_next_run_submits_only_remaining_addresses(
    backlog, record
):
    policy = CallPolicy(first_wait=0, pause=0, workers=2)
    failing_client_factory = partial(RecordingClient, record, ADDRESSES[4])
    with pytest.raises(SubmissionAborted, match="staged outage"):
        sync.sync_suppressions(backlog, failing_client_factory, policy)
    ledger_addresses = collect_column(
        backlog.newest().read(LEDGER), "email_address", "email_address"
    )
    assert ledger_addresses == sorted(read_called_addresses(record))
    assert ledger_addresses == collect_column(
        backlog.newest().read(ATTEMPT_LOG), "email_address", "attempt_seq"
    )
    assert set(ledger_addresses) - set(ADDRESSES[1::2]) == {ADDRESSES[0], ADDRESSES[2]}

    sync.sync_suppressions(backlog.newest(), partial(RecordingClient, record), policy)
    assert sorted(read_called_addresses(record)) == ADDRESSES


def test_crash_recovery_preserves_results_and_retries_only_in_flight_submission(
    spark, tmp_path, record
):
    addresses = ["a@x.test", "broken", "c@x.test", "d@x.test"]
    store = Store.existing(
        spark, Bounces().add(addresses, "Permanent").write(tmp_path / "store")
    )
    policy = CallPolicy(first_wait=0, pause=0, workers=1)

    def collect_journal_entries():
        return sorted(
            tuple(row[:3]) for row in sync.read_recorded_calls(store.newest()).collect()
        )

    with pytest.raises(Py4JJavaError):
        sync.sync_suppressions(
            store, partial(DyingClient, record, dies_at="c@x.test"), policy, now=at()
        )
    outcomes = dict.fromkeys(addresses, "success") | {"broken": "error"}
    expected_calls = [
        call
        for address in addresses
        for call in ((address, 1, "retry"), (address, 2, outcomes[address]))
    ]
    assert (
        collect_journal_entries() == expected_calls[:5]
        and store.newest().read(LEDGER).isEmpty()
    )

    sync.sync_suppressions(
        store.newest(), partial(DyingClient, record), policy, now=at(days=1)
    )
    assert (
        collect_journal_entries() == expected_calls
        and read_called_addresses(record) == addresses
    )
    ledger_df = store.newest().read(LEDGER)
    assert collect_column(ledger_df, "status", "email_address") == list(
        outcomes.values()
    )
    assert collect_column(ledger_df, "last_attempt_at", "email_address") == [
        at(),
        at(),
        at(days=1),
        at(days=1),
    ]
    assert (
        collect_column(store.newest().read(ATTEMPT_LOG), "email_address", "attempt_seq")
        == addresses
    )


def test_retried_task_resumes_from_journal(spark, tmp_path, record, monkeypatch):
    monkeypatch.setattr(TaskContext, "get", lambda: Mock(partitionId=lambda: 0))
    journal_dir = tmp_path / "journal"
    plan = pa.record_batch({"position": [1, 2, 3], "email_address": ADDRESSES[:3]})
    context = submit._WorkerContext(
        partial(RecordingClient, record),
        NO_WAIT_POLICY,
        1,
        f"{journal_dir}/run",
        str(tmp_path / "stop"),
    )
    assert not list(context.run([plan[:2]]))
    # Truncate the last line to simulate a crash mid-write.
    [journal_file] = journal_dir.glob("*/*.json")
    journal_file.write_bytes(journal_file.read_bytes()[:-5])

    assert not list(context.run([plan]))
    assert read_called_addresses(record) == [ADDRESSES[i] for i in (0, 1, 1, 2)]
    journal_df = read_journal(
        spark, str(journal_dir), "position bigint, email_address string"
    )
    assert collect_column(journal_df, "email_address", "position") == ADDRESSES[:3]


def test_call_order_matches_dry_run(backlog, record):
    planned = collect_column(
        sync.sync_suppressions(backlog, None, dry_run=True).results,
        "email_address",
        "position",
    )
    policy = CallPolicy(pause=0, workers=1)
    sync.sync_suppressions(backlog, partial(RecordingClient, record), policy)
    assert read_called_addresses(record) == planned == ADDRESSES


def test_round_robin_partitioning_preserves_order_within_each_worker(backlog, record):
    sync.sync_suppressions(
        backlog, partial(RecordingClient, record), CallPolicy(pause=0, workers=3)
    )
    for partition in (ADDRESSES[worker::3] for worker in range(3)):
        assert [
            address for address in read_called_addresses(record) if address in partition
        ] == partition


def test_outage_in_one_worker_stops_all_workers(spark, tmp_path, record):
    addresses = [f"user{i:03}@x.test" for i in range(400)]
    store = Store.existing(
        spark, Bounces().add(addresses, "Permanent").write(tmp_path / "store")
    )
    failing_client_factory = partial(
        RecordingClient, record, breaks_at=addresses[8], seconds_per_call=0.1
    )
    with pytest.raises(SubmissionAborted, match="staged outage"):
        sync.sync_suppressions(
            store, failing_client_factory, CallPolicy(pause=0, workers=4)
        )
    outage_timestamp = float(record.with_suffix(".outage").read_text())
    assert (
        sum(timestamp > outage_timestamp for timestamp, _, _ in recorded_calls(record))
        <= 6
    )
    assert collect_column(
        store.read(LEDGER), "email_address", "email_address"
    ) == sorted(read_called_addresses(record))


def test_attempt_log_retains_full_error_messages_for_failure_report(
    spark, tmp_path, record
):
    store = Store.existing(
        spark,
        Bounces().add(["a@x.test", "broken"], "Permanent").write(tmp_path / "store"),
    )
    for day in (0, 1):
        sync.sync_suppressions(
            store, partial(RecordingClient, record), NO_WAIT_POLICY, now=at(days=day)
        )
    message = "Refused (BadRequestException): broken is no address"
    assert collect_column(store.read(ATTEMPT_LOG), "last_error", "attempt_seq") == [
        None,
        message,
        message,
    ]
    assert collect_column(store.read(LEDGER), "last_error", "email_address") == [
        None,
        "BadRequestException",
    ]
    causes_df = submission_error_causes(store.read(ATTEMPT_LOG))
    assert (
        collect_column(causes_df, "error_code", "attempt_day")
        == ["BadRequestException"] * 2
    )
    assert len(recorded_calls(record)) == 3


def test_rate_limit_applies_across_workers(backlog, record):
    sync.sync_suppressions(
        backlog, partial(RecordingClient, record), CallPolicy(pause=0.3, workers=3)
    )
    timestamps = [timestamp for timestamp, _, _ in recorded_calls(record)]
    # At least one worker gets three of the nine addresses and sleeps for 3 * pause between calls.
    assert max(timestamps) - min(timestamps) >= 6 * 0.3


@pytest.mark.parametrize("settings", [{"limit": -1}, {"batch_size": 0}, {}])
def test_rejects_invalid_settings(backlog, settings):
    with pytest.raises(ValueError):
        sync.sync_suppressions(backlog, None, dry_run=bool(settings), **settings)


def test_merge_attempts_is_idempotent(spark, awkward_dir):
    dataset = Dataset(spark, awkward_dir)
    store = dataset.working_store()
    attempts_df = dataset.read(SUBMISSION_ATTEMPTS)
    assert_same_rows(
        sync.merge_attempts(store, attempts_df), sync.merge_attempts(store, attempts_df)
    )
