"""Tests that the identifier index reduces deduplication reads and shuffles without changing the results."""

from functools import partial

import pytest

from postsieve import Store
from postsieve.operators import events
from postsieve.plans import identifier_index, ingest, upkeep
from postsieve.sources import batches
from postsieve.sources.tables import IDENTIFIERS, MAILBOX_MESSAGES
from tests.support.builders import Bounces, make_df, mail, notice, payload
from tests.support.compare import collect_column

BUCKETS = 32


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    store = Store(spark, str(tmp_path_factory.mktemp("indexed") / "it's a store"))
    identifiers = spark.range(64_000).selectExpr(
        "'message_id' AS kind", "string(id) AS value", "id AS event_id"
    )
    store.commit(batches.append(store, IDENTIFIERS, identifiers))
    identifier_index.build_index(store, BUCKETS)
    return identifier_index.history_of(store.newest())


@pytest.fixture
def probe(spark, history, configure):
    """Return a function that looks up a range of values and returns the matching event IDs and the file scan subplan."""
    configure({"spark.sql.adaptive.enabled": "false"})

    def run_lookup(*range_args):
        lookup_keys = spark.range(*range_args).selectExpr(
            "'message_id' AS kind", "string(id) AS value"
        )
        matches = history.holders_near(lookup_keys, events.IDENTIFIER_KINDS)
        event_ids = sorted(row.event_id for row in matches.collect())
        plan = matches._jdf.queryExecution().executedPlan()
        assert (
            plan.toString().count("FileScan")
            == plan.children().last().toString().count("FileScan")
            == 1
        )
        return event_ids, plan.children().last()

    return run_lookup


def test_small_batch_scans_small_fraction_of_history(probe):
    event_ids, plan = probe(63_998, 64_001)
    rows_read = plan.collectLeaves().head().metrics().apply("numOutputRows").value()
    assert event_ids == [63_998, 63_999]
    assert 0 < rows_read < 4 * 64_000 / BUCKETS


@pytest.mark.parametrize("partitions", [BUCKETS // 4, 2 * BUCKETS])
def test_large_batch_does_not_shuffle_history(probe, configure, partitions):
    configure({"spark.sql.shuffle.partitions": str(partitions)})
    event_ids, plan = probe(0, 100_000, 5)
    above_index_scan, _, lookup_side = plan.toString().partition("Bucketed: true")
    assert event_ids == list(range(0, 64_000, 5))
    assert (
        "Exchange" not in above_index_scan
        and "Exchange hashpartitioning" in lookup_side
    )


def append_identifiers(store, start: int, stop: int, id_shift: int = 0) -> None:
    columns = (
        "'message_id' AS kind",
        "string(id) AS value",
        f"id + {id_shift} AS event_id",
    )
    store.commit(
        batches.append(
            store, IDENTIFIERS, store.spark.range(start, stop).selectExpr(*columns)
        )
    )


def count_shuffled_rows(spark, action) -> int:
    context = spark.sparkContext._jsc.sc()
    first_job_id = context.dagScheduler().numTotalJobs()
    action()
    context.listenerBus().waitUntilEmpty()
    jobs = map(
        spark.sparkContext.statusTracker().getJobInfo,
        range(first_job_id, context.dagScheduler().numTotalJobs()),
    )
    stages = {stage for job in jobs for stage in job.stageIds}
    return sum(
        context.statusStore().lastStageAttempt(stage).shuffleWriteRecords()
        for stage in stages
    )


def test_merge_shuffles_only_new_identifiers_until_bucket_count_doubles(
    spark, store, monkeypatch
):
    num_buckets = max(BUCKETS, spark.sparkContext.defaultParallelism)
    num_rows = 100 * num_buckets
    monkeypatch.setattr(identifier_index, "BUCKET_ROWS", 100)

    def merge_index() -> tuple[int, int]:
        shuffled_rows = count_shuffled_rows(
            spark, partial(identifier_index.build_index, store)
        )
        return shuffled_rows, len(
            identifier_index.history_of(store).index.rows.inputFiles()
        )

    append_identifiers(store, 0, num_rows)
    identifier_index.build_index(store)
    append_identifiers(store, num_rows - 50, num_rows + 50, id_shift=1_000_000)
    shuffled_rows, num_files = merge_index()
    assert 100 <= shuffled_rows < num_rows / 10 and num_files == num_buckets

    lookup_keys = spark.range(num_rows - 1, num_rows + 1).selectExpr(
        "'message_id' AS kind", "string(id) AS value"
    )
    matches = identifier_index.history_of(store).holders_near(
        lookup_keys, events.IDENTIFIER_KINDS
    )
    assert collect_column(matches, "event_id", "event_id") == [
        num_rows - 1,
        num_rows + 1_000_000,
    ]

    append_identifiers(store, num_rows + 50, 2 * num_rows)
    shuffled_rows, num_files = merge_index()
    assert 2 * num_rows <= shuffled_rows < 3 * num_rows and num_files == 2 * num_buckets
    index_df = identifier_index.history_of(store).index.rows
    assert sorted(int(row.value) for row in index_df.collect()) == list(
        range(2 * num_rows)
    )


@pytest.mark.parametrize("buckets", [1, BUCKETS])
def test_ingestion_builds_index_at_threshold_and_detects_all_duplicates(
    spark, tmp_path, monkeypatch, buckets
):
    monkeypatch.setattr(
        identifier_index,
        "build_index",
        partial(identifier_index.build_index, buckets=buckets),
    )
    monkeypatch.setattr(
        identifier_index, "LEAST_INDEXED_BYTES", 2 * identifier_index.FOLDER_BYTES
    )
    registered = [{"kind": "ses_message_id", "value": "registered", "event_id": 1}]
    tables = (
        Bounces()
        .add("a@x.test", ses_message_id="carried")
        .write(tmp_path / "store", event_identifiers=registered)
    )
    store = Store.existing(spark, tables)

    def try_ingest(first_seq: int, *ses_message_ids: str) -> list[bool]:
        rows = [
            mail(seq, notice(f"<{seq}>", payload(ses_id)))
            for seq, ses_id in enumerate(ses_message_ids, first_seq)
        ]
        run = ingest.sync_mailbox(store, make_df(spark, MAILBOX_MESSAGES, rows))
        return [outcome == "events" for outcome in collect_column(run.log, "outcome")]

    assert try_ingest(10, "indexed") == [True] and not identifier_index.index_folder(
        store
    )
    assert try_ingest(20, "loose") == [True] and identifier_index.index_folder(store)
    upkeep.compact(store)
    assert identifier_index.history_of(store).identifiers.count() == 3
    assert try_ingest(30, "registered", "carried", "indexed", "loose", "new") == [
        False
    ] * 4 + [True]
