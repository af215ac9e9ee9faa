"""Tests that keyed tables use copy-on-write per hash partition and are always read with a plain file scan."""

import random
import re

import pytest

from postsieve.plans import sync, upkeep
from postsieve.sources import batches, hashed
from postsieve.sources.tables import ALERT_COUNTS, LEDGER, SUBMISSION_ATTEMPTS
from tests.support.builders import at, make_attempt, make_df, ledger_row
from tests.support.compare import collect_rows


@pytest.fixture(autouse=True)
def eight_small_partitions(monkeypatch):
    monkeypatch.setattr(hashed, "PARTITION_BYTES", 100)
    monkeypatch.setattr(hashed, "MOST_PARTITIONS", 8)


def counts(spark, totals: dict):
    return make_df(
        spark,
        ALERT_COUNTS,
        [{"email_address": key, "total_count": total} for key, total in totals.items()],
    )


def test_upserts_match_dict_updates_and_scan_one_file_per_partition(
    spark, store, capsys
):
    rng, expected = random.Random(1), {}
    for batch_id, batch_size in enumerate((3, 2, 60, 1, 0, 5)):
        updates = dict.fromkeys(
            (f"{rng.randrange(80)}@x.test" for _ in range(batch_size)), batch_id
        )
        store.commit(hashed.upsert(store, ALERT_COUNTS, counts(spark, updates)))
        expected |= updates
    df = store.newest().read(ALERT_COUNTS)
    assert sorted(tuple(row[:2]) for row in df.collect()) == sorted(expected.items())
    df.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == 1 and not re.search(
        "Join|Aggregate|Union|Exchange", plan
    )
    assert len(df.inputFiles()) == len(store.record[ALERT_COUNTS.name]) == 8


def test_single_attempt_reads_and_rewrites_one_ledger_partition(spark, store):
    rows = [ledger_row(f"{i}@x.test") for i in range(100)]
    store.commit(batches.overwrite(store, LEDGER, make_df(spark, LEDGER, rows)))
    previous_snapshot = sync.merge_attempts(
        store,
        make_df(spark, SUBMISSION_ATTEMPTS, [make_attempt(1, "new@x.test", "success")]),
    )
    folders = set(store.folders(LEDGER))
    unused = set(upkeep.find_unused_folders(store))

    failed_attempt = make_df(
        spark, SUBMISSION_ATTEMPTS, [make_attempt(2, "7@x.test", "error")]
    )
    assert (
        len(hashed.read_matching_partitions(store, LEDGER, failed_attempt).inputFiles())
        == 1
    )
    merged = {
        row["email_address"]: row
        for row in collect_rows(sync.merge_attempts(store, failed_attempt))
    }
    assert (
        len(merged),
        merged["7@x.test"]["status"],
        merged["7@x.test"]["submitted_at"],
    ) == (101, "error", at())

    replaced = folders - set(store.folders(LEDGER))
    assert (len(folders), len(replaced)) == (8, 1) and set(
        upkeep.find_unused_folders(store)
    ) == unused | replaced
    assert previous_snapshot.where("status = 'success'").count() == 101


def test_update_rejects_undeclared_keys(spark, store):
    all_counts = counts(spark, {f"{i}@x.test": 1 for i in range(50)})
    for _ in range(2):
        store.commit(hashed.upsert(store, ALERT_COUNTS, all_counts))
    with pytest.raises(ValueError, match="not announced"):
        hashed.update(
            store,
            ALERT_COUNTS,
            counts(spark, {"1@x.test": 2}),
            lambda existing: all_counts,
        )
