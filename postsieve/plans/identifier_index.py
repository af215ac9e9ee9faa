"""Maintains a hash-bucketed index of a store's identifiers, so that deduplication avoids a full scan.

The index is a bucketed table of every identifier that was registered, or present on an event, at build time.
A batch probes it and scans only the rows appended since. Ingestion merges those rows into the index, bucket by
bucket, whenever the cumulative cost of the scans reaches the estimated cost of the merge.
"""

import logging
import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from postsieve.operators.dedupe import IDENTIFIER_HASH, IdentifierHistory
from postsieve.operators.integrity import extract_event_identifiers
from postsieve.sources.batches import IncrementalReader
from postsieve.sources.buckets import MAX_BUCKETS, read_buckets, write_buckets
from postsieve.sources.files import Folder
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import EVENTS, IDENTIFIERS

log = logging.getLogger(__name__)

INDEX = "identifier_index"
# Metadata key for the last event whose identifiers may be neither registered nor indexed. If unset, any event's may be.
LAST_UNREGISTERED = "last_unregistered_event"
NO_EVENT = -(2**63)

BUCKET_ROWS = 100_000
# Below this size, a scan is faster than opening an index. Opening a folder costs as much as reading a megabyte.
LEAST_INDEXED_BYTES = 32 << 20
FOLDER_BYTES = 1 << 20
# Approximate cost of merging and writing a byte, relative to scanning it.
REBUILD_COST = 4

_MEASURED = "loose_identifiers"
_READER = IncrementalReader(IDENTIFIERS, "index")


def history_of(store: Store) -> IdentifierHistory:
    """Return the full identifier history, reading only events whose identifiers may not be recorded elsewhere."""
    last_id = store.record.get(LAST_UNREGISTERED)
    events = EVENTS.read(store.spark) if last_id == NO_EVENT else store.read(EVENTS)
    index = None
    if folder := index_folder(store):
        schema = f"{IDENTIFIERS.schema}, hash bigint"
        index = read_buckets(
            store.spark, schema, folder, "hash", store.record[INDEX]["buckets"]
        )
    return IdentifierHistory(
        events if last_id is None else events.where(col("id") <= last_id),
        _READER.unread(store),
        index,
    )


def index_folder(store: Store) -> str | None:
    return (
        f"{store.path}/{store.record[INDEX]['folder']}"
        if INDEX in store.record
        else None
    )


def build_index(store: Store, buckets: int | None = None) -> None:
    """Index all identifiers. Already indexed rows are shuffled only if the bucket count changes."""
    history = history_of(store)
    buckets = buckets or choose_bucket_count(history)
    folder = f"{INDEX}/{uuid.uuid4().hex}"
    write_buckets(
        get_first_event_per_identifier(history, buckets),
        f"{store.path}/{folder}",
        "hash",
        buckets,
    )
    metadata = {
        "folder": folder,
        "buckets": buckets,
        "bytes": Folder(store.spark, f"{store.path}/{folder}").size(),
    }
    store.commit(
        {INDEX: metadata, LAST_UNREGISTERED: NO_EVENT}, _READER.caught_up(store)
    )
    log.info("Indexed the identifiers in %d buckets", buckets)


def choose_bucket_count(history: IdentifierHistory) -> int:
    """Target one bucket per ``BUCKET_ROWS``, at least one per core. Keep the current count until it would double."""
    index = history.index
    cores = history.events.sparkSession.sparkContext.defaultParallelism
    row_count = _get_unindexed_rows(history).count() + (
        index.rows.count() if index else 0
    )
    target_buckets = max(row_count // BUCKET_ROWS, cores)
    return (
        index.buckets
        if index and target_buckets < 2 * index.buckets
        else min(target_buckets, MAX_BUCKETS)
    )


def get_first_event_per_identifier(
    history: IdentifierHistory, buckets: int
) -> DataFrame:
    """Return each identifier with its ``hash`` and minimum ``event_id``, in one partition per bucket."""
    identifiers = _get_unindexed_rows(history).repartition(buckets, "hash")
    index = history.index
    if index:
        identifiers = identifiers.unionByName(
            index.rows
            if index.buckets == buckets
            else index.rows.repartition(buckets, "hash")
        )
    return identifiers.groupBy("hash", "kind", "value").agg(
        F.min("event_id").alias("event_id")
    )


def _get_unindexed_rows(history: IdentifierHistory) -> DataFrame:
    return history.identifiers.unionByName(
        extract_event_identifiers(history.events)
    ).selectExpr("*", IDENTIFIER_HASH)


def refresh_index(store: Store) -> Change:
    """Rebuild the index if due. On average, each batch since the last build has scanned half of the unindexed data.

    Commit the result with the next batch, so that each folder's size is computed only once.
    """
    unindexed_folders = _READER.unread_folders(store)
    first_folder, measured_count, unindexed_bytes = store.record.get(
        _MEASURED, (None, 0, 0)
    )
    if [first_folder] != unindexed_folders[:1]:
        measured_count = unindexed_bytes = 0
    unindexed_bytes += sum(
        max(Folder(store.spark, folder).size(), FOLDER_BYTES)
        for folder in unindexed_folders[measured_count:]
    )
    index_bytes = store.record[INDEX]["bytes"] if INDEX in store.record else 0
    if (
        unindexed_bytes >= LEAST_INDEXED_BYTES
        and len(unindexed_folders) * unindexed_bytes / 2 >= REBUILD_COST * index_bytes
    ):
        build_index(store)
    return {
        _MEASURED: (
            [unindexed_folders[0], len(unindexed_folders), unindexed_bytes]
            if unindexed_folders
            else None
        )
    }
