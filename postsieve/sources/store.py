"""A directory of Parquet tables with a JSON manifest that makes multi-table commits atomic.

A job first writes new Parquet directories, using ``batches`` or ``hashed``, and then publishes a manifest listing the
active directories. Readers follow the manifest, so they never see a partial write, and a failed job leaves the store
unchanged. Reading a table is always a plain scan. Files are never overwritten or deleted.

A directory of plain ``<table>.parquet`` files is treated as a store with no commits.
"""

import json
import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from postsieve.sources.files import Folder
from postsieve.sources.tables import STORE_TABLES, Table

# Manifest key for the commit version of the last import that replaced the store's entire contents.
LAST_IMPORT = "last_import"
_PLAIN_TABLES = "plain_tables"

# Updates to manifest entries. A value of None deletes the entry.
type Change = Mapping[str, object]

# Serialize commits within an application: a local disk or object store may let two streams create the same file.
_publish_lock = threading.Lock()


class ConcurrentWrite(RuntimeError):
    """Raised when a commit is rejected because it is based on stale state. Rerun the job."""


class Store:
    """A snapshot of a store as of opening or its last commit. Previously read DataFrames remain valid."""

    def __init__(self, spark: SparkSession, path: str):
        """Open the store at ``path``. A nonexistent path is treated as an empty store."""
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self.commits, self.record = 0, {}
        self.commits, self.record = self._newest_record()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> "Store":
        """Open a store, raising if it does not exist so that a mistyped path is not read as an empty store."""
        store = cls(spark, path)
        if not store.commits and not store._folder.names("*.parquet"):
            raise FileNotFoundError(f"There is no store at {store.path}")
        return store

    @classmethod
    def create(cls, spark: SparkSession, path: str, plain_tables: str) -> "Store":
        """Create a store backed by another directory's ``<table>.parquet`` files, which are treated as read-only."""
        store = cls(spark, path)
        if store._folder.names():
            raise FileExistsError(f"{store.path} is not empty")
        store.commit({_PLAIN_TABLES: Folder(spark, plain_tables).path})
        return store

    def newest(self) -> "Store":
        """Return the latest snapshot, including commits from other writers."""
        return Store(self.spark, self.path)

    def read(self, table: Table) -> DataFrame:
        return table.read(self.spark, *self.folders(table))

    def is_empty(self) -> bool:
        return all(
            self.read(table).isEmpty() for table in STORE_TABLES if self.folders(table)
        )

    def folders(self, table: Table) -> list[str]:
        """Return all Parquet directories that make up a table."""
        return [*filter(None, self.base_folders(table)), *self.batch_folders(table)]

    def base_folders(self, table: Table) -> list[str | None]:
        """Return directories other than appended batches. Keyed tables have one per hash partition (None if empty)."""
        if table.name in self.record:
            return [
                folder and f"{self.path}/{folder}" for folder in self.record[table.name]
            ]
        plain_folder = Folder(
            self.spark, table.path_in(self.record.get(_PLAIN_TABLES, self.path))
        )
        return [plain_folder.path] if plain_folder.exists() else []

    def batch_folders(self, table: Table, after: int = 0) -> list[str]:
        """Return the directories of committed, uncompacted batches with an ID greater than ``after``."""
        last_batch_id, abandoned_ranges = self.record.get(
            f"{table.name}.batches", (0, ())
        )
        batch_ids = range(
            max(after, self.record.get(f"{table.name}.folded", 0)) + 1,
            last_batch_id + 1,
        )
        committed_ids = (
            i
            for i in batch_ids
            if not any(start <= i < stop for start, stop in abandoned_ranges)
        )
        return [
            f"{self.path}/{table.name}/batches/batch={batch_id}"
            for batch_id in committed_ids
        ]

    def commit(self, *changes: Change) -> None:
        """Commit changes atomically. Each entry has a single writer; concurrent updates to other entries are kept."""
        requested = {key: value for change in changes for key, value in change.items()}
        updates = {
            key: value
            for key, value in requested.items()
            if value != self.record.get(key)
        }
        with _publish_lock:
            while True:
                version, latest = self._newest_record()
                if conflicts := [
                    key for key in updates if latest.get(key) != self.record.get(key)
                ]:
                    raise ConcurrentWrite(
                        f"Another job has changed {', '.join(conflicts)} in {self.path}"
                    )
                manifest = {
                    key: value
                    for key, value in (latest | updates).items()
                    if value is not None
                }
                try:
                    self._folder.publish_text(
                        _get_commit_path(version + 1), json.dumps(manifest)
                    )
                except FileExistsError:
                    continue
                self.commits, self.record = version + 1, manifest
                return

    def _newest_record(self) -> tuple[int, dict]:
        """Return the latest version and manifest. Versions are contiguous, so exponential search avoids a listing."""
        version, step = self.commits, 1
        while step:
            if self._folder.exists(_get_commit_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        if version == self.commits:
            return version, self.record
        manifest = json.loads(self._folder.read_text(_get_commit_path(version)))
        if "tables" in manifest:
            raise ValueError(
                f"postsieve 0.2 wrote {self.path}. Export a snapshot with that release, and import it"
            )
        return version, manifest


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:08d}.json"
