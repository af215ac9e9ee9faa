"""Processes the outbox of ingested webhook requests: submits suppressions, writes replies and updates metrics.

Ingestion makes no service calls. It only logs each request with its addresses, and the log's batches after the
committed offset form the outbox. The offset advances once all of those requests have a reply. Until then they form one
incomplete run, which every pass rereads along with the run's attempts and replies. An outage or a crash therefore
delays replies, but never changes or duplicates them.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from postsieve.functions.times import instant, utc_now
from postsieve.operators import replies, suppression
from postsieve.operators.submit import SubmissionAborted
from postsieve.plans import sync
from postsieve.plans.rollup import rolled_up
from postsieve.scratch import materialize_observed, scratch_scope
from postsieve.service.calls import CallPolicy, ClientFactory
from postsieve.sources import batches, hashed
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import (
    ATTEMPT_LOG,
    FEED_METRICS,
    INGEST_LOG,
    LEDGER,
    REPLIES,
)

JOB = "outbox"

_REQUESTS, _ATTEMPTS, _REPLIES = (
    batches.IncrementalReader(table, JOB)
    for table in (INGEST_LOG, ATTEMPT_LOG, REPLIES)
)
_UNCOUNTED = batches.IncrementalReader(REPLIES, "counters")


@dataclass(frozen=True)
class InlineSuppression:
    """Settings for submitting the recipients of new Permanent bounces received by the webhook."""

    client_factory: ClientFactory
    policy: CallPolicy = CallPolicy()
    now: datetime | None = None


def open_outbox(store: Store) -> None:
    """Initialize the outbox offsets if needed. Every request ingested after the first call is queued for a reply."""
    if not _REQUESTS.has_started(store):
        store.commit(
            *(
                reader.caught_up(store)
                for reader in (_REQUESTS, _ATTEMPTS, _REPLIES, _UNCOUNTED)
            )
        )


def has_pending_replies(store: Store) -> bool:
    return _REQUESTS.has_started(store) and bool(_REQUESTS.unread_folders(store))


def work_off(store: Store, inline: InlineSuppression) -> DataFrame:
    """Submit each pending address once and return the replies for the whole run.

    If the service is unreachable, requests that are not waiting on a call still get their replies and are counted in
    the metrics before ``SubmissionAborted`` is raised.
    """
    if not has_pending_replies(store):
        return REPLIES.read(store.spark)
    # Capture the batches and end offset first: ingestion may append more, and any commit below would make them visible.
    ingest_log = _REQUESTS.unread(store)
    offset_update = _REQUESTS.caught_up(store)
    sync.commit_journal(store)
    with scratch_scope(store.spark):
        metric_exprs = ("count(*) AS addresses", "count_if(is_due) AS due")
        addresses, metrics = materialize_observed(
            _get_unsuppressed_mentions(store, ingest_log), *metric_exprs
        )
        try:
            if metrics["due"]:
                plan = suppression.build_sync_plan(
                    rolled_up(store, addresses.where("is_due")), limit=metrics["due"]
                )
                sync.submit_plan(
                    store, plan, inline.client_factory, inline.policy, inline.now, JOB
                )
        except SubmissionAborted:
            if not (
                new_replies := _build_new_replies(
                    store, ingest_log, addresses, metrics["addresses"], inline.now
                )
            ).isEmpty():
                store.commit(batches.append(store, REPLIES, new_replies))
                store.commit(_update_reply_metrics(store))
            raise
        new_replies = _build_new_replies(
            store, ingest_log, addresses, metrics["addresses"], inline.now
        )
        store.commit(batches.append(store, REPLIES, new_replies))
    run_replies = _REPLIES.unread(store)
    store.commit(
        _update_reply_metrics(store),
        offset_update,
        _ATTEMPTS.caught_up(store),
        _REPLIES.caught_up(store),
    )
    return run_replies


def _get_run_attempts(store: Store) -> DataFrame:
    return (
        _ATTEMPTS.unread(store)
        .where(col("job") == JOB)
        .select("email_address", "status", "last_error")
    )


def _get_unsuppressed_mentions(store: Store, ingest_log: DataFrame) -> DataFrame:
    """Return the first mention of each address not suppressed before the run. ``is_due`` is true until attempted."""
    first_mentions = replies.get_first_mentions(ingest_log)
    flagged = suppression.mark_suppressed(
        first_mentions, hashed.read_matching_partitions(store, LEDGER, first_mentions)
    )
    run_mentions = flagged.join(
        _get_run_attempts(store), "email_address", "left"
    ).where("status IS NOT NULL OR NOT suppressed")
    return run_mentions.selectExpr(*first_mentions.columns, "isnull(status) AS is_due")


def _build_new_replies(
    store: Store,
    ingest_log: DataFrame,
    addresses: DataFrame,
    count: int,
    now: datetime | None,
) -> DataFrame:
    results = addresses.drop("is_due").join(
        _get_run_attempts(store), "email_address", "left"
    )
    new_replies = replies.build_full_replies(ingest_log, results, count).join(
        _REPLIES.unread(store), "arrival_seq", "left_anti"
    )
    return new_replies.withColumn("answered_at", instant(now or utc_now()))


def _update_reply_metrics(store: Store) -> Change:
    totals = replies.feed_metrics(_UNCOUNTED.unread(store), store.read(FEED_METRICS))
    return {
        **batches.overwrite(store, FEED_METRICS, totals),
        **_UNCOUNTED.caught_up(store),
    }
