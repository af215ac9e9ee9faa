"""Append-only tables, such as events and logs. Each is one Parquet table, partitioned by ``batch``.

The store's commit record tracks only the last committed batch ID, so it does not grow with the table. A failed job
leaves an orphaned partition. The next job uses the next free batch ID and marks the skipped range as abandoned
until compaction has moved past it.

Write functions return a change for ``Store.commit``; their rows are not visible until it is committed.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame

from postsieve.parallel import run_in_parallel
from postsieve.sources.files import Folder
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import ALL_TABLES, Table

# Directories of at least this size do not benefit from being compacted with newer rows.
SETTLED_BYTES = 4 << 30


def append(store: Store, table: Table, rows: DataFrame) -> Change:
    """Write rows as the table's next batch."""
    last_batch_id, abandoned_ranges = store.record.get(f"{table.name}.batches", (0, ()))
    batches_dir = Folder(store.spark, f"{store.path}/{table.name}/batches")
    batch_id = next(
        candidate
        for candidate in count(last_batch_id + 1)
        if not batches_dir.exists(f"batch={candidate}")
    )
    table.conform(rows).write.parquet(f"{batches_dir.path}/batch={batch_id}")
    skipped_ranges = (
        [[last_batch_id + 1, batch_id]] if batch_id > last_batch_id + 1 else []
    )
    first_uncompacted_id = store.record.get(f"{table.name}.folded", 0) + 1
    retained_ranges = [
        [start, stop] for start, stop in abandoned_ranges if stop > first_uncompacted_id
    ]
    return {f"{table.name}.batches": [batch_id, [*retained_ranges, *skipped_ranges]]}


def append_all(store: Store, tables: Mapping[Table, DataFrame]) -> list[Change]:
    return run_in_parallel(
        store.spark, lambda table: append(store, table, tables[table]), tables
    )


def overwrite(store: Store, table: Table, rows: DataFrame) -> Change:
    """Replace a table's contents by writing rows to a single new directory. Works for any table type."""
    return {**clear(store, table), table.name: [_write_folder(store, table, rows)]}


def overwrite_all(store: Store, tables: Mapping[Table, DataFrame]) -> list[Change]:
    return run_in_parallel(
        store.spark, lambda table: overwrite(store, table, tables[table]), tables
    )


def clear(store: Store, table: Table) -> Change:
    """Truncate a table. Its incremental readers resume from the next batch."""
    last_id = _get_last_batch_id(store, table)
    return {table.name: [], f"{table.name}.folded": last_id or None} | dict.fromkeys(
        _get_reader_offsets(store, table), last_id
    )


def fold(store: Store, table: Table) -> Change:
    """Compact a table's batches and small directories into one directory of evenly sized files.

    Concurrent appends are safe. Batches that an ``IncrementalReader`` has not yet consumed are left untouched.
    """
    last_compacted_id = store.record.get(f"{table.name}.folded", 0)
    offsets = (
        offset
        for offset in _get_reader_offsets(store, table).values()
        if offset >= last_compacted_id
    )
    cutoff_id = min(offsets, default=_get_last_batch_id(store, table))
    managed_dirs = (
        folder
        for folder in store.base_folders(table)
        if folder.startswith(f"{store.path}/")
    )
    large_dirs = [
        folder
        for folder in managed_dirs
        if Folder(store.spark, folder).size() >= SETTLED_BYTES
    ]
    excluded_dirs = {*large_dirs, *store.batch_folders(table, cutoff_id)}
    if (
        len(
            input_dirs := [
                folder for folder in store.folders(table) if folder not in excluded_dirs
            ]
        )
        < 2
    ):
        return {}
    compacted_dir = _write_folder(
        store, table, table.read(store.spark, *input_dirs).hint("rebalance")
    )
    retained_dirs = [folder.removeprefix(f"{store.path}/") for folder in large_dirs]
    return {
        table.name: [*retained_dirs, compacted_dir],
        f"{table.name}.folded": cutoff_id,
    }


def is_data_location_entry(entry: str) -> bool:
    """Return whether a commit record entry tracks a table's data location rather than a job's progress."""
    return entry.removesuffix(".batches").removesuffix(".folded") in {
        table.name for table in ALL_TABLES
    }


def read_appended(store: Store, table: Table) -> DataFrame:
    """Read the rows appended since the table was last overwritten or compacted."""
    return table.read(store.spark, *store.batch_folders(table))


@dataclass(frozen=True)
class IncrementalReader:
    """Reads a table incrementally. Its offset is committed with its output, so each batch is processed exactly once."""

    table: Table
    name: str

    @property
    def entry(self) -> str:
        return f"{self.table.name}.read_by.{self.name}"

    def has_started(self, store: Store) -> bool:
        """Return whether the reader has a valid offset. Compaction during its initial read forces a restart."""
        return store.record.get(self.entry, -1) >= store.record.get(
            f"{self.table.name}.folded", 0
        )

    def unread_folders(self, store: Store) -> list[str]:
        if self.has_started(store):
            return store.batch_folders(self.table, store.record[self.entry])
        return store.folders(self.table)

    def unread(self, store: Store) -> DataFrame:
        """Read the rows after the reader's offset, or the whole table if it has not started."""
        return self.table.read(store.spark, *self.unread_folders(store))

    def caught_up(self, store: Store) -> Change:
        return {self.entry: _get_last_batch_id(store, self.table)}


def _get_last_batch_id(store: Store, table: Table) -> int:
    return store.record.get(f"{table.name}.batches", [0])[0]


def _get_reader_offsets(store: Store, table: Table) -> dict[str, int]:
    return {
        entry: offset
        for entry, offset in store.record.items()
        if entry.startswith(f"{table.name}.read_by.")
    }


def _write_folder(store: Store, table: Table, rows: DataFrame) -> str:
    folder = f"{table.name}/{uuid.uuid4().hex}"
    table.conform(rows).write.parquet(f"{store.path}/{folder}")
    return folder
