import json
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from postsieve import Store, scratch
from postsieve.plans import upkeep
from postsieve.sources import batches
from postsieve.sources.landed import read_eml_files, read_uid_logs
from postsieve.sources.store import ConcurrentWrite
from postsieve.sources.tables import EVENTS, SCAN_STATE
from tests.support.builders import START_TIME, Bounces, make_event, make_df
from tests.support.compare import collect_column


def stage_cursors(store, **last_uids):
    rows = [
        {"label": label, "last_uid": uid, "updated_at": START_TIME}
        for label, uid in last_uids.items()
    ]
    return batches.overwrite(store, SCAN_STATE, make_df(store.spark, SCAN_STATE, rows))


def stage_event(store, event_id):
    return batches.append(
        store, EVENTS, make_df(store.spark, EVENTS, [make_event(event_id)])
    )


def read_cursors(store):
    return dict(store.read(SCAN_STATE).select("label", "last_uid").collect())


def collect_event_ids(events_df):
    return collect_column(events_df, "id", "id")


def test_commit_record_size_stays_constant_as_batches_are_appended(spark, store):
    sizes = set()
    for event_id in range(1, 7):
        store.commit(stage_event(store, event_id))
        sizes.add(len(json.dumps(store.record)))
    assert len(sizes) == 1 and collect_event_ids(store.newest().read(EVENTS)) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]
    assert collect_column(
        spark.read.parquet(f"{store.path}/{EVENTS.name}/batches"), "batch", "id"
    ) == [1, 2, 3, 4, 5, 6]


def test_uncommitted_batch_is_not_visible_and_is_listed_as_unused(store):
    store.commit(stage_event(store, 1))
    stage_event(store, 2)
    assert collect_event_ids(store.newest().read(EVENTS)) == [1]
    store.commit(stage_event(store, 3))
    assert collect_event_ids(store.newest().read(EVENTS)) == [1, 3]
    assert upkeep.find_unused_folders(store) == [
        f"{store.path}/{EVENTS.name}/batches/batch=2"
    ]


def test_commit_record_prunes_failed_batches_in_compacted_range(store):
    reader = batches.IncrementalReader(EVENTS, "test")
    for event_id in (1, 2, 3):
        stage_event(store, -event_id)
        store.commit(stage_event(store, event_id), reader.caught_up(store))
    upkeep.compact(store)
    store.commit(stage_event(store, 4))
    assert store.record[f"{EVENTS.name}.batches"] == [7, [[5, 6]]]
    assert (
        collect_event_ids(store.newest().read(EVENTS)),
        collect_event_ids(reader.unread(store)),
    ) == ([1, 2, 3, 4], [3, 4])


def test_multi_table_commit_is_atomic(spark, store):
    failing_df = make_df(spark, EVENTS, [make_event(1)]).where(
        "assert_true(id = 2, 'staged failure') IS NULL"
    )
    with pytest.raises(Exception, match="staged failure"):
        store.commit(
            stage_cursors(store, a=1), batches.append(store, EVENTS, failing_df)
        )
    assert store.newest().commits == 0 and store.newest().is_empty()


def test_concurrent_writes_to_same_table_conflict(store):
    concurrent_writer = store.newest()
    store.commit(stage_cursors(store, a=1), stage_event(store, 1))
    with pytest.raises(ConcurrentWrite, match="scan_state"):
        concurrent_writer.commit(stage_cursors(concurrent_writer, a=2))
    with pytest.raises(ConcurrentWrite, match="bounce_events"):
        concurrent_writer.commit(stage_event(concurrent_writer, 2))
    assert (
        read_cursors(store.newest()),
        collect_event_ids(store.newest().read(EVENTS)),
    ) == ({"a": 1}, [1])


def test_concurrent_writes_to_different_tables_succeed(store):
    concurrent_writer = store.newest()
    store.commit(stage_cursors(store, a=1), {"first": 1})
    concurrent_writer.commit(stage_event(concurrent_writer, 7), {"second": 2})
    latest = store.newest()
    assert (read_cursors(latest), collect_event_ids(latest.read(EVENTS))) == (
        {"a": 1},
        [7],
    )
    assert (latest.record["first"], latest.record["second"]) == (1, 2)


def test_multithreaded_commits_do_not_lose_updates(store):
    def increment_counter(key):
        writer = store.newest()
        for value in range(1, 21):
            writer.commit({key: value})

    with ThreadPoolExecutor() as pool:
        list(pool.map(increment_counter, "abc"))
    assert (store.newest().commits, store.newest().record) == (
        60,
        {"a": 20, "b": 20, "c": 20},
    )


def test_concurrent_compaction_preserves_unread_batches_and_lists_unused_folders(store):
    reader = batches.IncrementalReader(EVENTS, "test")
    for event_id in range(1, 5):
        store.commit(stage_event(store, event_id), reader.caught_up(store))
    original_folders = store.folders(EVENTS)
    compactor = store.newest()
    assert (len(original_folders), upkeep.find_unused_folders(store)) == (4, [])

    store.commit(stage_event(store, 5))
    upkeep.compact(compactor)
    store.commit(stage_event(store, 6))
    assert (
        collect_event_ids(store.read(EVENTS)),
        collect_event_ids(reader.unread(store)),
    ) == ([1, 2, 3, 4, 5, 6], [4, 5, 6])
    assert (len(store.folders(EVENTS)), upkeep.find_unused_folders(store)) == (
        4,
        original_folders[:3],
    )


def test_incremental_reader_resets_when_first_read_overlaps_compaction(store):
    reader = batches.IncrementalReader(EVENTS, "test")
    store.commit(stage_event(store, 1))
    initial_offset = reader.caught_up(store)
    store.commit(stage_event(store, 2))
    upkeep.compact(store)
    store.commit(initial_offset)
    assert not reader.has_started(store) and collect_event_ids(
        reader.unread(store)
    ) == [1, 2]


def test_compaction_skips_large_folders(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "SETTLED_BYTES", 1)
    store.commit(
        batches.overwrite(store, EVENTS, make_df(spark, EVENTS, [make_event(1)]))
    )
    for event_id in (2, 3):
        store.commit(stage_event(store, event_id))
    large_folder = store.folders(EVENTS)[0]
    upkeep.compact(store)
    assert (store.folders(EVENTS)[:-1], collect_event_ids(store.read(EVENTS))) == (
        [large_folder],
        [1, 2, 3],
    )


def test_store_preserves_source_tables_and_is_self_contained_after_compaction(
    spark, tmp_path
):
    source_dir = tmp_path / "source with space"
    Bounces().add("a@x.test").write(source_dir)
    original_paths = sorted(source_dir.rglob("*"))
    store = Store.create(spark, str(tmp_path / "own"), str(source_dir))
    store.commit(stage_event(store, 2))
    assert collect_event_ids(batches.read_appended(store, EVENTS)) == [2]

    upkeep.compact(store)
    assert collect_event_ids(store.read(EVENTS)) == [1, 2]
    assert all("/own/" in path for path in store.read(EVENTS).inputFiles())
    assert sorted(source_dir.rglob("*")) == original_paths
    with pytest.raises(FileExistsError):
        Store.create(spark, str(source_dir), store.path)


def test_opening_missing_store_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        Store.existing(spark, str(tmp_path / "nowhere"))


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def get_first_input_file(df):
        return Path(urlsplit(df.inputFiles()[0]).path)

    unscoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
    with scratch.scratch_scope(spark):
        scoped_file = get_first_input_file(scratch.materialize(spark.range(1)))
        assert scoped_file.exists()
    assert unscoped_file.exists() and not scoped_file.exists()
    assert unscoped_file.is_relative_to(urlsplit(scratch.get_scratch_dir(spark)).path)


@pytest.mark.parametrize("master", ["yarn", "k8s://cluster", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "hdfs:///shared"}
    )
    assert scratch.get_scratch_dir(configured_session) == "hdfs:///shared"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_mail_and_logs_are_read_from_one_folder_per_label(spark, tmp_path):
    for label, filename, content in (
        ("Rück + läufer", "7.eml", "12\n x"),
        ("inbox", "10.eml", "5"),
    ):
        (tmp_path / label).mkdir()
        (tmp_path / label / filename).write_text(content)
    messages = read_eml_files(spark, str(tmp_path), after_seq=100).collect()
    assert {(row.label, row.uid, row.raw) for row in messages} == {
        ("Rück + läufer", 7, b"12\n x"),
        ("inbox", 10, b"5"),
    }
    assert {row.arrival_seq for row in messages} == {101, 102}
    lines = set(map(tuple, read_uid_logs(spark, str(tmp_path)).collect()))
    assert lines == {("Rück + läufer", "12"), ("Rück + läufer", " x"), ("inbox", "5")}
