"""Streaming jobs that maintain per-address and hourly tables. They use no watermark, so late rows are never dropped.

Each micro-batch writes only the hash partitions it changed.
"""

from functools import partial
from operator import call

from pyspark.sql import DataFrame

from postsieve.operators import ledger, routing, timelines
from postsieve.operators.facts import RECIPIENT_FIELDS, normalize_addresses
from postsieve.operators.signatures import Trust
from postsieve.operators.triage import updated_triage
from postsieve.parallel import run_in_parallel
from postsieve.plans.reports import load_batch_facts
from postsieve.scratch import materialize
from postsieve.sources import batches, hashed
from postsieve.sources.store import Store
from postsieve.sources.tables import (
    ALERT_COUNTS,
    HOURLY_REQUESTS,
    LEDGER,
    LIVE_TRIAGE,
    REMOVAL_ALERTS,
    STREAMED_SUCCESSES,
)
from postsieve.streaming.runner import MicroBatch, StreamJob


def stream_address_triage(store: Store, recipients: DataFrame) -> StreamJob:
    """Maintain ``LIVE_TRIAGE`` from an unordered stream of recipient rows whose events are already in the store.

    The table itself holds the state. A stream-static join would shuffle all events for every large batch and would
    miss events stored after the stream started.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        recipients_df = materialize(batch.rows)
        merge_fn = partial(
            updated_triage, facts=load_batch_facts(batch.store, recipients_df)
        )
        batch.store.commit(
            hashed.update(batch.store, LIVE_TRIAGE, recipients_df, merge_fn),
            batch.mark(),
        )

    return StreamJob(
        store,
        LIVE_TRIAGE.name,
        normalize_addresses(recipients).select(*RECIPIENT_FIELDS),
        upsert_batch,
    )


def stream_hourly_requests(
    store: Store, requests: DataFrame, trust: Trust | None
) -> StreamJob:
    """Maintain ``HOURLY_REQUESTS`` from an unordered stream of webhook requests."""

    def upsert_batch(batch: MicroBatch) -> None:
        batch.store.commit(
            hashed.upsert(batch.store, HOURLY_REQUESTS, materialize(batch.rows)),
            batch.mark(),
        )

    hourly_df = routing.hourly_requests(routing.route_notifications(requests, trust))
    return StreamJob(
        store, HOURLY_REQUESTS.name, hourly_df, upsert_batch, stateful=True
    )


def stream_ledger(store: Store, attempts: DataFrame) -> StreamJob:
    """Maintain the ledger from a stream of attempts that may be late or duplicated.

    A late attempt can turn out to be an address's first success, so the stream may revise ``submitted_at`` values it
    wrote itself, which it tracks in ``STREAMED_SUCCESSES``. Timestamps written by other jobs are final.
    """

    def upsert_batch(batch: MicroBatch) -> None:
        updates_df = materialize(batch.rows)
        ledger_df, streamed_df = (
            hashed.read_matching_partitions(batch.store, table, updates_df)
            for table in (LEDGER, STREAMED_SUCCESSES)
        )
        submitted_df = ledger_df.join(updates_df, "email_address", "left_semi").where(
            "submitted_at IS NOT NULL"
        )
        finalized_df = materialize(
            submitted_df.join(streamed_df, STREAMED_SUCCESSES.columns, "left_anti")
        )
        successes_df = updates_df.selectExpr(
            "email_address", "first_success_at AS submitted_at"
        ).dropna()
        upserts = [
            partial(
                hashed.upsert,
                batch.store,
                LEDGER,
                ledger.merged_ledger(finalized_df, updates_df),
            ),
            partial(
                hashed.upsert,
                batch.store,
                STREAMED_SUCCESSES,
                successes_df.join(finalized_df, "email_address", "left_anti"),
            ),
        ]
        batch.store.commit(*run_in_parallel(store.spark, call, upserts), batch.mark())

    return StreamJob(
        store,
        "attempts",
        ledger.get_latest_attempts(attempts),
        upsert_batch,
        stateful=True,
    )


def stream_removal_alerts(store: Store, recipients: DataFrame) -> StreamJob:
    """Append a row to ``REMOVAL_ALERTS`` when an address first qualifies for removal.

    Batches of recipient rows must arrive in increasing event ID order. Counts are kept in the store and committed with
    the alerts, because a per-key state function would cause skew by sending all rows for a hot address to one task.
    """

    def emit_alerts(batch: MicroBatch) -> None:
        increments_df = materialize(batch.rows)
        addresses_df = increments_df.select("email_address").distinct()
        counts_df = hashed.read_matching_partitions(
            batch.store, ALERT_COUNTS, increments_df
        )
        prior_df = materialize(
            counts_df.join(addresses_df, "email_address", "left_semi")
        )
        alerts_change = batches.append(
            batch.store,
            REMOVAL_ALERTS,
            timelines.removal_alerts(increments_df, prior_df),
        )
        counts_change = hashed.upsert(
            batch.store,
            ALERT_COUNTS,
            timelines.sum_counts_by_address(increments_df, prior_df),
        )
        batch.store.commit(alerts_change, counts_change, batch.mark())

    return StreamJob(
        store,
        REMOVAL_ALERTS.name,
        timelines.to_count_increments(recipients),
        emit_alerts,
    )
