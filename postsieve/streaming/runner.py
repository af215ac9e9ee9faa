"""Shared streaming infrastructure: checkpoints inside the store and exactly-once micro-batch processing.

Spark may replay a batch after a crash. Each commit therefore records the batch ID as a commit marker, and batches
that are already marked as committed are skipped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from postsieve.scratch import scratch_scope
from postsieve.session import temporary_defaults
from postsieve.sources.files import Folder
from postsieve.sources.store import LAST_IMPORT, Change, ConcurrentWrite, Store

# Use RocksDB because per-address state outgrows the executor heap, where Spark keeps state by default.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


@dataclass(frozen=True)
class MicroBatch:
    """A micro-batch of a named stream, with the latest snapshot of its target store."""

    rows: DataFrame
    number: int
    stream: str
    store: Store

    def mark(self) -> Change:
        """Return the commit marker to include with this batch's changes."""
        return {f"{self.stream}.done": self.number}

    def has_passed(self) -> bool:
        return self.store.record.get(f"{self.stream}.done", -1) >= self.number


class StreamJob:
    """A named, restartable streaming job that writes to a store and resumes from its checkpoint.

    ``process_batch`` runs on each micro-batch of ``df`` and must commit ``batch.mark()`` with its last change. A
    ``stateful`` stream is an aggregation whose batches hold the updated groups. ``settings`` apply only to this stream.

    An import overwrites all of the stream's output. The job then fails, and starts from scratch once redefined.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        df: DataFrame,
        process_batch: Callable[[MicroBatch], None],
        stateful: bool = False,
        settings: dict[str, str] | None = None,
    ):
        self.store = store
        self.name = name
        self.rows = df
        self.apply = process_batch
        self.stateful = stateful
        self._settings = (settings or {}) | (STATE_STORE_SETTINGS if stateful else {})
        self._last_import = store.newest().record.get(LAST_IMPORT)

    def drain(self) -> None:
        """Process all available input, then stop."""
        self._start(availableNow=True).awaitTermination()

    def start(self, interval: str = "1 minute") -> StreamingQuery:
        """Start a long-running query that polls for new input at the given interval."""
        return self._start(processingTime=interval)

    def _start(self, **trigger: str | bool) -> StreamingQuery:
        checkpoint_name = (
            f"{self.name}-after-import-{self._last_import}"
            if self._last_import
            else self.name
        )
        checkpoint = Folder(
            self.store.spark, f"{self.store.path}/_streams/{checkpoint_name}"
        )
        if f"{self.name}.done" in self.newest_store().record and not checkpoint.exists(
            "offsets"
        ):
            raise RuntimeError(
                f"The checkpoint {checkpoint.path} is gone, so new batches would pass for stored ones"
            )
        writer = (
            self.rows.writeStream.outputMode("update" if self.stateful else "append")
            .option("checkpointLocation", checkpoint.path)
            .trigger(**trigger)
            .foreachBatch(self._on_batch)
        )
        with temporary_defaults(self.rows.sparkSession, self._settings):
            return writer.start()

    def newest_store(self) -> Store:
        store = self.store.newest()
        if store.record.get(LAST_IMPORT) != self._last_import:
            raise ConcurrentWrite(
                f"An import has replaced {store.path}, so the stream must be defined again"
            )
        return store

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(batch_df, batch_id, self.name, self.newest_store())
        if not batch.has_passed():
            with scratch_scope(self.store.spark):
                self.apply(batch)
        elif self.stateful:
            # Spark only persists aggregation state when the batch output is consumed.
            batch_df.write.format("noop").mode("append").save()
