"""Tests that erasure removes an address from every table and preserves all other addresses. Payloads are synthetic."""

import json
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow.parquet as pq
import pytest

from postsieve import Store
from postsieve.operators import skew
from postsieve.plans import erasure, ingest, inline, outbox, rollup
from postsieve.service.calls import NO_WAIT_POLICY
from postsieve.sources.tables import (
    EVENTS,
    LEDGER,
    NOTIFICATION_REQUESTS,
    PERMANENT_ROLLUP,
    RECIPIENTS,
    REPLIES,
)
from tests.support.builders import (
    Bounces,
    make_envelope,
    make_df,
    ledger_row,
    payload,
    make_request,
    trust,
)
from tests.support.clients import PickyClient
from tests.support.compare import assert_same_rows, collect_column, collect_rows

ERASED_RECIPIENT_JSON = '{"emailAddress": "gone@x.test"}'
# (input payload, expected payload or None if unchanged, number of erased entries)
PAYLOADS = [
    (ERASED_RECIPIENT_JSON, "{}", 1),
    (
        f'[{ERASED_RECIPIENT_JSON}, [[{ERASED_RECIPIENT_JSON}]], {{"emailAddress": "stay@x.test"}}]',
        '[{},[[{}]],{"emailAddress":"stay@x.test"}]',
        2,
    ),
    (
        f'{{"a": {{"inner": {ERASED_RECIPIENT_JSON}, "email\\u0041ddress": " G\\u004fNE@x.test\\n"}}}}',
        '{"a":{}}',
        1,
    ),
    (
        f'[1.10, 1e400, -0, {10**60}, "\\ud800", {ERASED_RECIPIENT_JSON}]',
        f'[1.10,1e400,-0,{10**60},"\\ud800",{{}}]',
        1,
    ),
    (
        f'{{"a": {ERASED_RECIPIENT_JSON}, "a": 1, "b": {ERASED_RECIPIENT_JSON}}}',
        '{"a":1,"b":{}}',
        1,
    ),
    ('{"emailAddress": "gone@x.test", "emailAddress": "stay@x.test"}', None, 0),
    (
        '{"emailAddress": ["gone@x.test"], "to": "gone@x.test", "x": {"emailAddress": "not.gone@x.test"}}',
        None,
        0,
    ),
    ('[{"emailAddress": 12}, {"emailAddress": ""}]', None, 0),
    (json.dumps({"Message": '{"emailAddress":"gone@x.test"}'}), None, 0),
    (json.dumps('{"emailAddress":"gone@x.test"}'), None, 0),
    (f"{ERASED_RECIPIENT_JSON} trailing", None, 0),
]


def listed(spark, *addresses):
    return spark.createDataFrame(
        [(address,) for address in addresses], "email_address string"
    )


def test_erasure_of_payloads_rows_and_bodies_is_atomic_and_idempotent(
    spark, tmp_path, monkeypatch, crash
):
    bounces = Bounces()
    for text, _, _ in PAYLOADS:
        bounces.add([], raw_json=text, raw_body="body")
    bounces.add(["Gone@x.test", "gone@x.test", "stay@x.test"], raw_body="body")
    tables = bounces.write(
        tmp_path / "given",
        suppression_ledger=[*map(ledger_row, ("GONE@x.test", "stay@x.test"))],
    )
    store = Store.create(spark, str(tmp_path / "store"), tables)
    addresses = listed(spark, " Gone@x.test", "gone@x.test", "12", None, " ")

    crash()
    with pytest.raises(ConnectionAbortedError):
        erasure.erase_addresses(store, addresses, str(tmp_path / "crashed"))
    assert store.newest().record == store.record and store.commits == 1

    report = erasure.erase_addresses(store, addresses, str(tmp_path / "first"))
    assert collect_column(store.read(EVENTS), "raw_json", "id") == [
        *(redacted or text for text, redacted, _ in PAYLOADS),
        "{}",
    ]
    assert collect_column(store.read(EVENTS), "raw_body", "id") == [
        *(None if num_erased else "body" for *_, num_erased in PAYLOADS),
        None,
    ]
    event_counts = [tuple(row[1:]) for row in sorted(report.events.collect())]
    assert event_counts == [
        *((num_erased, 0, 0) for *_, num_erased in PAYLOADS),
        (0, 2, 1),
    ]
    table_counts = sorted(map(tuple, report.tables.collect()))
    assert table_counts == [
        (EVENTS.name, 0, 6),
        (RECIPIENTS.name, 2, 0),
        (LEDGER.name, 1, 0),
    ]
    assert collect_column(report.unsearched, "event_id", "event_id") == [len(PAYLOADS)]

    monkeypatch.setattr(skew, "SMALL_TABLE_ROWS", 0)
    rows_after_erasure = {
        table: collect_rows(store.read(table)) for table in (EVENTS, RECIPIENTS, LEDGER)
    }
    rerun_report = erasure.erase_addresses(store, addresses, str(tmp_path / "second"))
    assert rerun_report.tables.where("rows_deleted + rows_changed > 0").isEmpty()
    for table, rows in rows_after_erasure.items():
        assert_same_rows(store.read(table), rows)


def test_erasure_redacts_logs_and_replies_but_still_deduplicates_redelivery(
    spark, store, tmp_path
):
    bounce = make_envelope("n1", payload("s1", "gone-for-good", "stay@x.test"))
    requests = make_df(
        spark, NOTIFICATION_REQUESTS, [make_request(seq, bounce) for seq in (1, 2, 3)]
    )
    outbox.open_outbox(store)
    ingest.ingest_notifications(store, requests.where("arrival_seq < 3"), trust(spark))
    with pytest.raises(ValueError, match="outbox"):
        erasure.erase_addresses(
            store, listed(spark, "gone-for-good"), str(tmp_path / "early")
        )
    suppression = outbox.InlineSuppression(PickyClient, NO_WAIT_POLICY)
    outbox.work_off(store, suppression)

    report = erasure.erase_addresses(
        store, listed(spark, "gone-for-good"), str(tmp_path / "account")
    )
    stale_dirs = [Path(urlsplit(folder).path) for folder in report.old_copies]
    files = (
        file for file in tmp_path.rglob("*") if file.suffix in (".parquet", ".json")
    )
    for file in (
        file for file in files if not any(map(file.is_relative_to, stale_dirs))
    ):
        content = (
            file.read_text()
            if file.suffix == ".json"
            else str(pq.ParquetFile(file).read().to_pylist())
        )
        assert "gone-for-good" not in content, file

    redelivered = inline.answer_requests(store, requests, trust(spark), suppression)
    assert collect_column(redelivered.replies, "outcome") == ["duplicate"]
    results = collect_column(store.read(REPLIES), "results")[0]
    assert list(map(tuple, results)) == [
        ("", "error", ""),
        ("stay@x.test", "success", None),
    ]
    rollup.refresh_rollup(store)
    assert [tuple(row[:2]) for row in store.read(PERMANENT_ROLLUP).collect()] == [
        ("stay@x.test", 1)
    ]
