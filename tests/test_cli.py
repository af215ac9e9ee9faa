"""End-to-end tests that invoke the CLI commands as an operator would."""

import json
import shutil
from pathlib import Path

import pytest

from postsieve import Store
from postsieve.cli import COMMANDS, main
from postsieve.queries.catalog import get_builtin_queries
from postsieve.sources.tables import (
    EVENTS,
    LEDGER,
    MAILBOX_MESSAGES,
    NOTIFICATION_REQUESTS,
    SCAN_STATE,
)
from tests.support.builders import (
    PROVIDER,
    make_envelope,
    write_landing_file,
    mail,
    notice,
    payload,
    make_request,
)
from tests.support.compare import collect_column

PICKY_CLIENT_ARGS = ("--client", "tests.support.clients:PickyClient", "--pause", 0)


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, status=0):
        assert main(list(map(str, args))) == status
        return capsys.readouterr()[status]

    return run_command


@pytest.fixture
def trusting(awkward_dir, tmp_path):
    """Write the shared signature verification options to a file and return its @file argument."""
    (tmp_path / "options").write_text(
        f"--keys={awkward_dir}/signing_keys.parquet\n--provider-domain={PROVIDER}"
    )
    return f"@{tmp_path}/options"


@pytest.fixture
def landed(tmp_path):
    # The ANSI escape sequence is synthetic test data that simulates a malicious address.
    write_landing_file(
        tmp_path / "mail",
        MAILBOX_MESSAGES,
        [mail(1, notice("<a>", payload("s1", "gone@x.test", "\x1b[2J@x.test")))],
    )
    write_landing_file(
        tmp_path / "requests",
        NOTIFICATION_REQUESTS,
        [make_request(2, make_envelope("n", payload("s2", "hook@x.test")))],
    )
    return tmp_path


def test_end_to_end_from_ingestion_to_snapshot_restore(spark, run, landed, trusting):
    store, store_copy, snapshot, restored = (
        landed / name for name in ("store", "trial", "snapshot", "restored")
    )
    assert "events" in run("sync-mailbox", store, landed / "mail")
    assert "--keys" in run("ingest-requests", store, landed / "requests", status=1)
    assert "inserted" in run("ingest-requests", store, landed / "requests", trusting)

    report = run("report", store, "--bucket", "remove-now")
    assert (
        "remove now: 3" in report
        and "hook@x.test: 1 permanent" in report
        and "\x1b" not in report
    )

    assert "gone@x.test" in run("suppress", store, "--dry-run")
    run("export-snapshot", store, store_copy)
    run(
        "suppress",
        store_copy,
        *PICKY_CLIENT_ARGS,
        "--limit",
        2,
        "--output",
        landed / "results",
    )
    assert "|1|2|0|" in run("status", store_copy).replace(" ", "")

    assert json.loads(run("export-snapshot", store_copy, snapshot)) == json.loads(
        run("validate-snapshot", snapshot)
    )
    run("import-snapshot", restored, snapshot)
    assert "holds rows" in run("import-snapshot", restored, snapshot, status=1)
    assert Store.existing(spark, str(restored)).read(LEDGER).count() == 2


def test_stream_processes_available_input_and_logs_counts(run, landed, caplog):
    run("stream", landed / "store", "--mail", landed / "mail")
    assert "Ingested in commit 2: imap events: 1" in caplog.messages
    assert "needs mail" in run("stream", landed / "store", status=1)


def test_streaming_both_feeds_suppresses_only_webhook_bounces(
    spark, run, landed, trusting
):
    feed_args = ("--mail", landed / "mail", "--requests", landed / "requests")
    assert "overtake" in run(
        "stream",
        landed / "store",
        *feed_args,
        trusting,
        "--files-per-batch",
        1,
        status=1,
    )
    run(
        "stream",
        landed / "store",
        *feed_args,
        trusting,
        "--suppress",
        *PICKY_CLIENT_ARGS,
    )
    store = Store.existing(spark, str(landed / "store"))
    assert collect_column(store.read(EVENTS), "id", "id") == [1, 2]
    assert collect_column(store.read(LEDGER), "email_address", "email_address") == [
        "hook@x.test"
    ]


def test_ingests_and_suppresses_in_one_command(spark, run, landed, trusting):
    store = landed / "store"
    output_dir = landed / "answers"
    assert "|0|2|0|" in run(
        "suppress-mailbox", store, landed / "mail", *PICKY_CLIENT_ARGS
    ).replace(" ", "")
    assert "success" in run(
        "answer-requests",
        store,
        landed / "requests",
        output_dir,
        trusting,
        *PICKY_CLIENT_ARGS,
    )
    assert (
        spark.read.parquet(str(output_dir / "replies")).first().results[0].email_address
        == "hook@x.test"
    )
    assert "error_code" in run("failures", store)
    assert "waited_seconds" in run("throttling", store)
    assert "hook@x.test" in run("query", store, "permanent_rollup")


def test_maintenance_and_export_commands(spark, run, awkward_dir, trusting, tmp_path):
    store = tmp_path / "store"
    shutil.copytree(awkward_dir, store)
    assert "merged" in run(
        "merge-legacy", store, f"{awkward_dir}/legacy_events.parquet"
    )
    assert "imap_uid" in run("backfill-identifiers", store)
    run("index-identifiers", store)
    (tmp_path / "logs" / "old").mkdir(parents=True)
    (tmp_path / "logs" / "old" / "uids.txt").write_text("4\n9\njunk\n")
    run("seed-cursors", store, tmp_path / "logs")
    assert "corrected" in run("rebuild-recipients", store, tmp_path / "without-bounce")
    assert "report" in run(
        "salvage", f"{awkward_dir}/mailbox_messages.parquet", tmp_path / "salvage"
    )
    assert "/store/bounce_recipients/" in run("compact", store)
    assert (
        Store.existing(spark, str(store))
        .read(SCAN_STATE)
        .where("label = 'old'")
        .first()
        .last_uid
        == 9
    )
    assert "address_not_lower" in run("audit", store, tmp_path / "audit")
    assert "suppressed" in run(
        "scrub", store, f"{awkward_dir}/send_list.parquet", tmp_path / "lists"
    )
    run("export-triage", store, tmp_path / "triage", "--format", "json")
    run("report", store, "--all", "--output", tmp_path / "report")
    run("export-suppressions", store, tmp_path / "suppressions")
    output_dirs = ("audit", "lists", "triage", "report/head", "suppressions")
    assert all((tmp_path / name / "_SUCCESS").exists() for name in output_dirs)
    assert "maíl.test" in run("query", store, "domain_typos")
    lists_path = store / "send_list.parquet"
    requests_path = store / "notification_requests.parquet"
    complaints = run(
        "complaints",
        store,
        tmp_path / "spam",
        "--requests",
        requests_path,
        "--lists",
        lists_path,
        trusting,
    )
    assert "[news, offers]" in complaints
    assert "/store/suppression_ledger.parquet" in run(
        "erase", store, lists_path, tmp_path / "erasure"
    )


def test_every_command_and_query_is_documented():
    root = Path(__file__).parent.parent
    readme = (root / "README.md").read_text()
    query_docs = (root / "docs" / "queries.md").read_text()
    assert [
        command
        for command in COMMANDS
        if f"`{command.__name__.replace('_', '-')}`" not in readme
    ] == []
    assert [
        name for name in get_builtin_queries() if f"| `{name}` |" not in query_docs
    ] == []


def test_missing_store_reports_error(run, tmp_path):
    assert "no store" in run("status", tmp_path / "nowhere", status=1)
