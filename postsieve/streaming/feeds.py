"""Streaming ingestion of mailbox messages and webhook requests.

Identifiers never expire, so a watermark cannot bound the deduplication state. The store serves as the state instead:
each micro-batch is deduplicated against it as in a batch job, so redeliveries are dropped however late they arrive.
"""

from functools import partial

from pyspark.sql import DataFrame

from postsieve.operators import events
from postsieve.operators.cursors import mailbox_incremental_scan
from postsieve.operators.frames import union_all
from postsieve.operators.signatures import Trust
from postsieve.plans import ingest
from postsieve.plans.outbox import InlineSuppression
from postsieve.session import LARGE_ROW_SETTINGS
from postsieve.sources import batches
from postsieve.sources.store import Store
from postsieve.sources.tables import SCAN_STATE, STARTING_CURSORS
from postsieve.streaming.answering import IngestReplyJob, OutboxStream
from postsieve.streaming.runner import MicroBatch, StreamJob


def stream_ingest(
    store: Store,
    mail: DataFrame | None = None,
    requests: DataFrame | None = None,
    *,
    trust: Trust | None = None,
    verify: bool = True,
    accept_late: bool = False,
    suppression: InlineSuppression | None = None,
) -> StreamJob | IngestReplyJob:
    """Build a streaming job that ingests mail, webhook requests, or both.

    Mailbox cursors advance with every batch, but new mail is identified using the cursors from before the first batch.
    Otherwise mail arriving out of UID order would be lost. Signatures are verified unless ``verify`` is False.

    Batch boundaries never affect which bounces are kept: if a record arrives in a later batch than its duplicate, the
    stream fails with ``LateArrivalConflict`` unless ``accept_late`` is set. With ``suppression``, a second stream
    submits the webhook's Permanent bounces and writes the replies.
    """
    stream_name = "_and_".join(
        name for name, df in (("mail", mail), ("requests", requests)) if df is not None
    )
    if not stream_name:
        raise ValueError("A stream needs mail, requests or both")
    arrival_dfs = []
    if requests is not None:
        arrival_dfs.append(
            events.decode_request_arrivals(
                requests, ingest.resolve_trust_store(trust, verify)
            )
        )
    if mail is not None:
        arrival_dfs.append(
            events.decode_mail_arrivals(
                mailbox_incremental_scan(
                    mail, _get_or_init_starting_cursors(store.newest(), stream_name)
                )
            )
        )
    process_batch = partial(_ingest_batch, ingest.Feed(stream_name, accept_late))
    ingest_job = StreamJob(
        store,
        stream_name,
        union_all(arrival_dfs),
        process_batch,
        settings=LARGE_ROW_SETTINGS,
    )
    return (
        IngestReplyJob(ingest_job, OutboxStream(store, suppression))
        if suppression
        else ingest_job
    )


def _get_or_init_starting_cursors(store: Store, stream_name: str) -> DataFrame:
    """Return the cursors as of the stream's first definition, persisting them to the store on the first call."""
    if f"{stream_name}.started" not in store.record:
        cursors_df = store.read(SCAN_STATE).selectExpr(
            "*", f"'{stream_name}' AS stream"
        )
        store.commit(
            batches.append(store, STARTING_CURSORS, cursors_df),
            {f"{stream_name}.started": True},
        )
    return store.read(STARTING_CURSORS).where(f"stream = '{stream_name}'")


def _ingest_batch(feed: ingest.Feed, batch: MicroBatch) -> None:
    ingest.ingest(batch.store, batch.rows, marks=batch.mark(), feed=feed)
