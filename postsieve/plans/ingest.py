"""Ingestion of landed mail and webhook requests into a store.

A run decodes its input once, deduplicates it, and atomically commits events, identifiers, recipients, the ingest log
and the mailbox cursors. A failed run changes nothing and can safely be retried.
"""

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from postsieve.functions.times import utc_now
from postsieve.operators import cursors, dedupe, events
from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.events import IDENTIFIER_KINDS, MAIL, WEBHOOK
from postsieve.operators.frames import combine_single_rows
from postsieve.operators.replies import build_ingest_replies
from postsieve.operators.routing import route_notifications
from postsieve.operators.signatures import Trust
from postsieve.parallel import run_in_parallel
from postsieve.plans.identifier_index import NO_EVENT, history_of, refresh_index
from postsieve.scratch import materialize_decoded, scratch_scope, write_table
from postsieve.session import LARGE_ROW_SETTINGS, temporary_defaults
from postsieve.sources import batches
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import (
    EVENTS,
    IDENTIFIERS,
    INGEST_LOG,
    RECIPIENTS,
    SCAN_STATE,
    Table,
)

log = logging.getLogger(__name__)

# A batch of up to this many arrivals that also fits in one partition is faster to process in one task than to shuffle.
FEW_ARRIVALS = 25_000


class EventWatermark(NamedTuple):
    """The store's id high-water marks. They are saved with each commit, so that batches avoid a table scan.

    Events up to ``last_unregistered_event`` may have identifiers that are missing from the identifier table.
    """

    last_event: int
    last_recipient: int
    last_unregistered_event: int


class Feed(NamedTuple):
    """A named source whose batches are expected in ``arrival_seq`` order. The store tracks its offset.

    A late arrival is ingested normally, unless a later arrival with the same identifier is already stored. In that
    case its batch is rejected with ``LateArrivalConflict`` or, with ``accept_late``, it is treated as the duplicate.
    """

    name: str
    accept_late: bool = False


class _DecodedBatch(NamedTuple):
    """A materialized batch of arrivals and the metrics observed while writing it."""

    rows: DataFrame
    is_small: bool
    arrivals: int
    mails: int
    first_seq: int | None
    last_seq: int | None
    first_nameless_seq: int | None


class EventIdConflict(ValueError):
    """A batch was rejected because a new event's ``arrival_seq`` collides with another event's id."""


class LateArrivalConflict(ValueError):
    """A batch was rejected because the duplicate of a late arrival is already stored."""


@dataclass(frozen=True)
class IngestRun:
    """The data that one committed run added to a store."""

    spark: SparkSession
    written: Mapping[Table, str]

    def added(self, table: Table) -> DataFrame:
        return table.read(self.spark, self.written[table])

    @property
    def log(self) -> DataFrame:
        """One row per mail or request with its outcome."""
        return self.added(INGEST_LOG)

    @property
    def counts(self) -> DataFrame:
        """Counts of arrivals and added recipients, by source and outcome."""
        by_outcome = self.log.groupBy("source", "outcome")
        return by_outcome.agg(
            F.count("*").alias("arrivals"), F.sum("recipient_count").alias("recipients")
        )

    @property
    def replies(self) -> DataFrame:
        """The reply to each webhook request."""
        return build_ingest_replies(self.log)


def frontier_of(store: Store) -> EventWatermark:
    """Return the saved watermark. Tables are scanned only if no batch has run since the store's creation or import."""
    saved = {
        name: store.record[name]
        for name in EventWatermark._fields
        if name in store.record
    }
    if len(saved) == len(EventWatermark._fields):
        return EventWatermark(**saved)
    max_ids = (
        store.read(table).selectExpr(f"max(id) AS {table.name}")
        for table in (EVENTS, RECIPIENTS)
    )
    last_event, last_recipient = combine_single_rows(*max_ids).first()
    last_event = NO_EVENT if last_event is None else last_event
    return EventWatermark(last_event, last_recipient or 0, last_event)._replace(**saved)


def new_mail(store: Store, mail: DataFrame, label: str | None = None) -> DataFrame:
    """Return the mail past the store's cursors, optionally filtered to one label."""
    selected = mail if label is None else mail.where(col("label") == label)
    return cursors.mailbox_incremental_scan(selected, store.read(SCAN_STATE))


def filter_new_requests(store: Store, requests: DataFrame) -> DataFrame:
    """Return the requests that are not yet in the ingest log.

    The first new request is found from ``arrival_seq`` alone, so earlier request bodies are neither read nor shuffled.
    """
    processed = store.read(INGEST_LOG).where(col("source") == WEBHOOK)
    if processed.isEmpty():
        return requests
    first_new_seq = (
        requests.join(processed, "arrival_seq", "left_anti")
        .agg(F.min("arrival_seq"))
        .first()[0]
    )
    is_recent = col("arrival_seq") >= lit(first_new_seq)
    return requests.where(is_recent).join(
        processed.where(is_recent), "arrival_seq", "left_anti"
    )


def resolve_trust_store(trust: Trust | None, verify: bool = True) -> Trust | None:
    """Return the trust store, or None if ``verify`` is off. Missing keys raise rather than disable verification."""
    if verify and trust is None:
        raise ValueError("Checking signatures needs trusted keys")
    return trust if verify else None


def sync_mailbox(
    store: Store, mail: DataFrame, label: str | None = None, now: datetime | None = None
) -> IngestRun:
    """Ingest new mail, optionally filtered to one label, and advance the cursors."""
    return ingest(store, events.decode_mail_arrivals(new_mail(store, mail, label)), now)


def ingest_notifications(
    store: Store, requests: DataFrame, trust: Trust | None, verify: bool = True
) -> IngestRun:
    """Ingest new webhook requests.

    Signatures are checked against ``trust`` unless ``verify`` is turned off, which lets anyone report bounces.
    """
    return ingest(
        store,
        events.decode_request_arrivals(
            filter_new_requests(store, requests), resolve_trust_store(trust, verify)
        ),
    )


def ingest_feeds(
    store: Store,
    mail: DataFrame,
    requests: DataFrame,
    trust: Trust,
    now: datetime | None = None,
) -> IngestRun:
    """Ingest both feeds in their combined arrival order."""
    arrivals = events.union_feeds(
        new_mail(store, mail),
        filter_new_requests(store, requests),
        resolve_trust_store(trust),
    )
    return ingest(store, arrivals, now)


def ingest(
    store: Store,
    arrivals: DataFrame,
    now: datetime | None = None,
    marks: Change | None = None,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    feed: Feed | None = None,
) -> IngestRun:
    """Store the arrivals that are new bounces and log every outcome. ``marks`` are saved in the same commit."""
    index_stats = refresh_index(store)
    with scratch_scope(store.spark):
        steps = [
            partial(_materialize_batch, arrivals, kinds),
            partial(frontier_of, store),
            partial(history_of, store),
        ]
        batch, watermark, history = run_in_parallel(store.spark, call, steps)
        feed_offset = (
            _advance_feed_offset(store, feed, batch, history, kinds) if feed else {}
        )
        outcomes = dedupe.add_ingest_outcomes(
            batch.rows, _find_batch_duplicates(store, batch, watermark, history, kinds)
        )

        steps = plan_event_writes(
            store, outcomes.where("accepted"), watermark, kinds, batch.is_small
        )
        steps.append(
            lambda: batches.append(store, INGEST_LOG, _build_log_rows(outcomes))
        )
        if batch.mails:
            steps.append(partial(_write_cursors, store, batch.rows, now or utc_now()))
        store.commit(
            *run_in_parallel(store.spark, call, steps),
            index_stats,
            feed_offset,
            marks or {},
        )

    appended_tables = (EVENTS, IDENTIFIERS, RECIPIENTS, INGEST_LOG)
    run = IngestRun(
        store.spark,
        {table: store.batch_folders(table)[-1] for table in appended_tables},
    )
    if log.isEnabledFor(logging.INFO):
        by_outcome = (
            (run.log.coalesce(1) if batch.is_small else run.log)
            .groupBy("source", "outcome")
            .count()
        )
        counts = sorted(
            f"{source} {outcome}: {count}"
            for source, outcome, count in by_outcome.collect()
        )
        log.info(
            "Ingested in commit %d: %s",
            store.commits,
            ", ".join(counts) or "nothing new",
        )
    return run


def plan_event_writes(
    store: Store,
    accepted: DataFrame,
    watermark: EventWatermark,
    kinds: Sequence[str] = IDENTIFIER_KINDS,
    is_small: bool = False,
) -> list[Callable[[], Change]]:
    """Return independent steps that write the events, identifiers and recipients of ``accepted`` for one commit.

    The last step returns the new watermark, and raises ``EventIdConflict`` if an id is already in use.
    """
    event_id = [col("arrival_seq").alias("event_id")]
    last_recipient = watermark.last_recipient
    return [
        lambda: batches.append(store, EVENTS, events.event_rows(accepted)),
        lambda: batches.append(
            store, IDENTIFIERS, events.event_identifiers(accepted, event_id, kinds)
        ),
        lambda: batches.append(
            store, RECIPIENTS, events.recipient_rows(accepted, last_recipient, is_small)
        ),
        lambda: _validate_and_advance_watermark(
            store, accepted, watermark, kinds
        )._asdict(),
    ]


def _materialize_batch(arrivals: DataFrame, kinds: Sequence[str]) -> _DecodedBatch:
    """Materialize the arrivals, collecting the metrics that later steps need in the same Spark job."""
    metric_exprs = (
        "count(*) AS arrivals",
        f"count_if(source = '{MAIL}') AS mails",
        "min(arrival_seq) AS first_seq",
        "max(arrival_seq) AS last_seq",
        f"min(IF(rejection IS NULL AND {_has_no_identifiers(kinds)}, arrival_seq, NULL)) AS first_nameless_seq",
    )
    observation = Observation()
    rows = materialize_decoded(
        arrivals.drop("addresses").observe(observation, *map(expr, metric_exprs))
    )
    metrics = observation.get
    return _DecodedBatch(
        rows,
        metrics["arrivals"] <= FEW_ARRIVALS and rows.rdd.getNumPartitions() == 1,
        **metrics,
    )


def _advance_feed_offset(
    store: Store,
    feed: Feed,
    batch: _DecodedBatch,
    history: dedupe.IdentifierHistory,
    kinds: Sequence[str],
) -> Change:
    """Return the feed's offset update. A Spark job runs only if the batch starts before the stored offset."""
    if not batch.arrivals:
        return {}
    offset_key = f"{feed.name}.last_arrival"
    offset = store.record.get(offset_key, batch.first_seq)
    if batch.first_seq < offset and not feed.accept_late:
        late_arrivals = batch.rows.where(col("arrival_seq") < offset)
        if (
            conflict := dedupe.find_superseded_arrivals(late_arrivals, history, kinds)
            .orderBy("arrival_seq")
            .first()
        ):
            raise LateArrivalConflict(
                f"Arrival {conflict.arrival_seq} landed after its duplicate {conflict.event_id}, which is stored in its "
                "place. Land files in the order of arrival_seq, or accept late arrivals to keep what is stored"
            )
    return {offset_key: max(offset, batch.last_seq)}


def _find_batch_duplicates(
    store: Store,
    batch: _DecodedBatch,
    watermark: EventWatermark,
    history: dedupe.IdentifierHistory,
    kinds: Sequence[str],
) -> DataFrame:
    """Run ``find_duplicates``, matching events without identifiers by event id so that reruns are idempotent."""
    arrivals = batch.rows
    no_identifiers = _has_no_identifiers(kinds)
    if (
        batch.first_nameless_seq is not None
        and batch.first_nameless_seq <= watermark.last_event
    ):
        stored = store.read(EVENTS).where(
            col("id").between(batch.first_nameless_seq, batch.last_seq)
        )
        identifiers = history.identifiers.union(
            stored.where(no_identifiers).selectExpr("'event_id'", "string(id)", "id")
        )
        history = dedupe.IdentifierHistory(
            history.events.withColumn("event_id", lit(None)), identifiers, history.index
        )
        arrivals = arrivals.withColumn(
            "event_id", expr(f"IF({no_identifiers}, arrival_seq, NULL)")
        )
        kinds = [*kinds, "event_id"]
    return dedupe.find_duplicates(arrivals, history, kinds, batch.is_small)


def _has_no_identifiers(kinds: Sequence[str]) -> str:
    return f"concat_ws('', {', '.join(kinds)}) = ''"


def _validate_and_advance_watermark(
    store: Store, accepted: DataFrame, watermark: EventWatermark, kinds: Sequence[str]
) -> EventWatermark:
    """Check for id conflicts and return the new watermark. Stored ids are not read if all new ids are higher."""
    ids = accepted.groupBy(col("arrival_seq").alias("id")).agg(
        F.count("*").alias("uses"), F.sum("recipient_count").alias("recipients")
    )
    summary = ids.selectExpr(
        "min(id)", "max(id)", "min(id) FILTER (WHERE uses > 1)", "sum(recipients)"
    )
    min_id, max_id, conflicting_id, recipient_count = summary.first()
    if min_id is None:
        return watermark
    if conflicting_id is None and min_id <= watermark.last_event:
        stored = build_bloom_filter(ids, "id")(
            store.read(EVENTS).select("id").where(col("id").between(min_id, max_id))
        )
        conflicting_id = stored.join(ids, "id", "left_semi").agg(F.min("id")).first()[0]
    last_event = max(max_id, watermark.last_event)
    if conflicting_id is not None:
        raise EventIdConflict(
            f"Two events would have the id {conflicting_id}. Number new arrivals from above {last_event}"
        )
    last_unregistered = (
        watermark.last_unregistered_event
        if set(IDENTIFIER_KINDS) <= set(kinds)
        else last_event
    )
    return EventWatermark(
        last_event, watermark.last_recipient + recipient_count, last_unregistered
    )


def _write_cursors(store: Store, arrivals: DataFrame, now: datetime) -> Change:
    scanned = arrivals.where(col("source") == MAIL).selectExpr(
        "label", "imap_uid AS uid"
    )
    return batches.overwrite(
        store, SCAN_STATE, cursors.advance_cursor(store.read(SCAN_STATE), scanned, now)
    )


def _build_log_rows(outcomes: DataFrame) -> DataFrame:
    """Build log rows. Rejected input is kept raw, without its untrusted parsed fields. Duplicates keep the payload."""
    return outcomes.selectExpr(
        "source",
        "arrival_seq",
        "label",
        "imap_uid AS uid",
        "created_at AS received_at",
        "outcome",
        "IF(accepted, recipient_count, 0) AS recipient_count",
        "IF(rejection IS NULL, bounce_type, NULL) AS bounce_type",
        "IF(rejection IS NULL, bounce_subtype, NULL) AS bounce_subtype",
        "rejected_input",
        "IF(rejection IS NULL AND NOT accepted, raw_json, NULL) AS rejected_payload",
        "message_type",
        "IF(rejection IS NULL, listed_addresses, NULL) AS listed_addresses",
    )


def route_and_write_requests(
    requests: DataFrame, trust: Trust | None, output: str
) -> DataFrame:
    """Route requests without ingesting them into a store, and return the written rows with their ``route``.

    Bounces go to the table ``<output>/table=accepted`` and all others to ``<output>/table=rejected``, in one pass.
    """
    partition_expr = "IF(route = 'accepted', 'accepted', 'rejected') AS table"
    routed = route_notifications(requests, trust).selectExpr(
        *requests.columns, "route", partition_expr
    )
    with temporary_defaults(requests.sparkSession, LARGE_ROW_SETTINGS):
        return write_table(routed, output, partition_by="table").drop("table")
