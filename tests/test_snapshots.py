"""Tests that snapshots restore a store exactly and that corrupt snapshots are rejected. The corruption is synthetic."""

import json
import shutil
import sqlite3
from contextlib import closing

import pandas as pd
import pytest

from postsieve import Store
from postsieve.plans import snapshots
from postsieve.queries import upkeep
from postsieve.queries.dataset import RUN_TIME
from postsieve.sources import batches
from postsieve.sources.tables import (
    DERIVED_TABLES,
    EVENTS,
    LEDGER,
    SCAN_STATE,
    STORE_TABLES,
)
from tests.support.builders import START_TIME, at, make_df
from tests.support.compare import assert_same_rows, collect_column
from tests.support.sequential import Feeds


@pytest.fixture(scope="module")
def source(spark, awkward_dir):
    return Store.existing(spark, awkward_dir)


@pytest.fixture(scope="module")
def snapshot(source, tmp_path_factory):
    snapshot_dir = tmp_path_factory.mktemp("snapshot")
    snapshots.export_snapshot(source, str(snapshot_dir))
    return snapshot_dir


@pytest.fixture
def occupied(spark, store):
    cursor_df = make_df(
        spark,
        SCAN_STATE,
        [{"label": "target-only", "last_uid": 1, "updated_at": START_TIME}],
    )
    derived_dfs = {table: make_df(spark, table, [{}]) for table in DERIVED_TABLES}
    store.commit(
        batches.overwrite(store, SCAN_STATE, cursor_df),
        *batches.append_all(store, derived_dfs),
        {"mail.done": 3},
    )
    return store


def copy_snapshot_excluding(snapshot, parent_dir, *patterns):
    return shutil.copytree(
        snapshot, parent_dir / "copy", ignore=shutil.ignore_patterns("*.crc", *patterns)
    )


def test_manifest_has_row_count_for_every_table(spark, data_dir):
    metadata = {"schema_version": 1, "exported_at": RUN_TIME}
    expected = [
        {"table_name": t.name, "row_count": len(Feeds(data_dir).table(t.name))}
        | metadata
        for t in STORE_TABLES
    ]
    assert_same_rows(upkeep.snapshot_export(spark, data_dir, RUN_TIME), expected)


def test_forced_import_replaces_target_with_snapshot(source, snapshot, occupied):
    assert (
        snapshots.import_snapshot(str(snapshot), occupied, force=True)["source"]
        == source.path
    )
    for table in STORE_TABLES:
        assert_same_rows(occupied.newest().read(table), source.read(table))
        assert not any(
            snapshot.name in path for path in occupied.read(table).inputFiles()
        )
    assert (
        all(occupied.read(table).isEmpty() for table in DERIVED_TABLES)
        and "mail.done" not in occupied.record
    )


def test_import_rejects_non_empty_target(snapshot, occupied):
    with pytest.raises(snapshots.TargetNotEmpty):
        snapshots.import_snapshot(str(snapshot), occupied)
    assert occupied.newest().commits == 1


def test_crashed_import_leaves_target_unchanged(snapshot, occupied, crash):
    crash()
    with pytest.raises(ConnectionAbortedError):
        snapshots.import_snapshot(str(snapshot), occupied, force=True)
    assert (
        sum(
            collect_column(
                snapshots.store_table_counts(occupied.newest()),
                "row_count",
                "table_name",
            )
        )
        == 1
    )


def test_missing_table_error_reports_expected_and_actual_counts(
    snapshot, occupied, tmp_path
):
    corrupt_dir = copy_snapshot_excluding(snapshot, tmp_path, "scan_state.parquet")
    with pytest.raises(
        snapshots.InvalidSnapshot, match=r"\(scan_state: expected 3, found 0\)"
    ):
        snapshots.import_snapshot(str(corrupt_dir), occupied, force=True)
    assert occupied.newest().commits == 1


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "[]",
        "{}",
        '{"tables": {"scan_state": "3"}}',
        json.dumps({"tables": {}}),
    ],
)
def test_rejects_missing_or_malformed_manifest(spark, snapshot, tmp_path, text):
    corrupt_dir = copy_snapshot_excluding(snapshot, tmp_path, snapshots.MANIFEST)
    if text is not None:
        (corrupt_dir / snapshots.MANIFEST).write_text(text)
    with pytest.raises(snapshots.InvalidSnapshot):
        snapshots.validate_snapshot(spark, str(corrupt_dir))


def test_legacy_sqlite_export_is_imported_with_utc_timestamps(occupied, tmp_path):
    export_dir = tmp_path / "old #1"
    export_dir.mkdir()
    with closing(sqlite3.connect(tmp_path / "old.sqlite3")) as conn, conn:
        conn.execute(
            "CREATE TABLE bounce_events (id INTEGER PRIMARY KEY, imap_uid, subject, created_at)"
        )
        events = [
            (number**2, number, f"Grüße {number}", "2025-03-09 02:30:00")
            for number in range(5_000)
        ]
        conn.executemany("INSERT INTO bounce_events VALUES (?, ?, ?, ?)", events)
        conn.execute("CREATE TABLE scan_state (label TEXT PRIMARY KEY)")
        conn.execute(
            "CREATE TABLE aws_suppression_submissions (email_address, submitted_at, updated_at)"
        )
        submission = ("a@x.test", None, "2025-03-01T01:00:00+01:00")
        conn.execute(
            "INSERT INTO aws_suppression_submissions VALUES (?, ?, ?)", submission
        )
        for (name,) in conn.execute(
            "SELECT name FROM sqlite_master WHERE type = 'table'"
        ):
            pd.read_sql(
                f"SELECT * FROM {name}", conn, dtype_backend="pyarrow"
            ).to_parquet(export_dir / f"{name}.parquet")

    with pytest.raises(FileNotFoundError, match="bounce_events.parquet"):
        snapshots.import_sqlite_export(
            str(tmp_path / "old.sqlite3"), occupied, force=True
        )
    with pytest.raises(snapshots.TargetNotEmpty):
        snapshots.import_sqlite_export(str(export_dir), occupied)
    snapshots.import_sqlite_export(str(export_dir), occupied, force=True)
    defaults = dict.fromkeys(EVENTS.columns) | {
        "source": "imap",
        "created_at": at(days=8, hours=2, minutes=30),
    }
    assert_same_rows(
        occupied.read(EVENTS),
        [defaults | dict(zip(("id", "imap_uid", "subject"), row)) for row in events],
    )
    expected_ledger_row = dict.fromkeys(LEDGER.columns) | {
        "email_address": "a@x.test",
        "updated_at": START_TIME,
    }
    assert_same_rows(occupied.read(LEDGER), [expected_ledger_row])
    assert occupied.read(SCAN_STATE).isEmpty()


def test_export_does_not_overwrite_existing_snapshot(source, snapshot):
    with pytest.raises(FileExistsError):
        snapshots.export_snapshot(source, str(snapshot))
