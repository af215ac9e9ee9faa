"""Outbox stream for webhooks with suppression enabled. It runs separately so API calls never block ingestion.

Both streams keep running during a service outage: requests that need no API call get a reply, the rest stay pending.
"""

import logging
import threading
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql.streaming import StreamingQuery

from postsieve.operators.submit import SubmissionAborted
from postsieve.plans import outbox
from postsieve.scratch import new_path
from postsieve.sources.store import Store
from postsieve.streaming.runner import StreamJob

log = logging.getLogger(__name__)


class OutboxStream:
    """Submits suppressions and writes replies for requests ingested by any job since this stream was first defined."""

    def __init__(self, store: Store, suppression: outbox.InlineSuppression):
        self.store = store
        self.suppression = suppression
        self._one_pass = threading.RLock()
        outbox.open_outbox(store.newest())

    def drain(self) -> None:
        """Process pending requests. Use ``outbox.has_pending_replies`` to check whether any remain after an outage."""
        try:
            with self._one_pass:
                outbox.work_off(self.store.newest(), self.suppression)
        except SubmissionAborted as error:
            log.warning(
                "The suppression service cannot be reached, so requests stay in the outbox: %s",
                error,
            )

    def start(
        self, interval: str = "1 minute", stop_event: threading.Event | None = None
    ) -> StreamingQuery:
        """Start a query that polls the outbox at the given interval, skipping polls once ``stop_event`` is set.

        A rate source drives the stream, and progress is tracked in the store. A file source would pick up uncommitted
        batches and would not retry after an outage until new requests arrived.
        """

        def poll_outbox(*_args: object) -> None:
            with self._one_pass:
                if not (stop_event and stop_event.is_set()):
                    self.drain()

        spark = self.store.spark
        rate_df = spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
        )
        writer = rate_df.writeStream.foreachBatch(poll_outbox).trigger(
            processingTime=interval
        )
        return writer.start(checkpointLocation=new_path(spark, "outbox-clock"))

    @contextmanager
    def alongside(self, interval: str = "1 second") -> Iterator[None]:
        """Poll in the background during a ``with`` block. On exit, finish the current poll, drain and stop."""
        query = self.start(interval, stop_event := threading.Event())
        try:
            yield
            stop_event.set()
            if error := query.exception():
                raise error
            self.drain()
        finally:
            query.stop()


class RunningStreams(NamedTuple):
    ingestion: StreamingQuery
    answers: StreamingQuery

    def awaitTermination(self) -> None:
        """Wait until either query terminates or fails, then stop the other."""
        try:
            while not any(query.awaitTermination(1) for query in self):
                pass
        finally:
            self.stop()

    def stop(self) -> None:
        for query in self:
            query.stop()


class IngestReplyJob(NamedTuple):
    """An ingestion stream paired with the outbox stream that replies to its requests. They share only the store."""

    ingestion: StreamJob
    answers: OutboxStream

    def drain(self, interval: str = "1 minute") -> None:
        """Ingest all available input, processing the outbox at the given interval and once more at the end."""
        with self.answers.alongside(interval):
            self.ingestion.drain()

    def start(self, interval: str = "1 minute") -> RunningStreams:
        return RunningStreams(
            self.ingestion.start(interval), self.answers.start(interval)
        )
