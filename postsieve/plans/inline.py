"""Jobs that ingest bounces and suppress their addresses in one run. Events are stored before any service call."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from postsieve.functions.bounce_types import PERMANENT, is_permanent
from postsieve.operators import suppression
from postsieve.operators.replies import feed_metrics
from postsieve.operators.signatures import Trust
from postsieve.plans import ingest, outbox, sync
from postsieve.plans.reports import load_facts
from postsieve.scratch import write_table
from postsieve.service.calls import CallPolicy, ClientFactory
from postsieve.sources.store import Store
from postsieve.sources.tables import LEDGER, RECIPIENTS, REPLIES


@dataclass(frozen=True)
class AnsweredRequests:
    """The stored ``replies`` of one run, each with the suppression ``results`` of its recipients in order.

    Reading them does not trigger any service calls.
    """

    ingested: ingest.IngestRun
    replies: DataFrame

    def write_replies(self, output: str) -> DataFrame:
        return write_table(self.replies, output)

    def write_metrics(self, output: str) -> DataFrame:
        """Write and return the webhook's five counters for this run."""
        return write_table(feed_metrics(self.replies), output)


def answer_requests(
    store: Store,
    requests: DataFrame,
    trust: Trust | None,
    inline: outbox.InlineSuppression,
    verify: bool = True,
) -> AnsweredRequests:
    """Ingest new webhook requests and submit the suppressions they trigger.

    An interrupted run is resumed as part of this one, so the replies and counters match an uninterrupted run.
    """
    outbox.open_outbox(store)
    ingest_run = ingest.ingest_notifications(store, requests, trust, verify)
    return AnsweredRequests(ingest_run, outbox.work_off(store, inline))


def inline_suppression_results(before: Store, after: Store) -> DataFrame:
    """Return the trigger count, first event id, ``result`` and ``error`` per address processed by inline suppression."""
    trigger_counts = (
        after.read(REPLIES)
        .selectExpr(
            "event_id",
            "explode(array_distinct(results.email_address)) AS email_address",
        )
        .groupBy("email_address")
        .agg(count("*").alias("triggers"), F.min("event_id").alias("first_event_id"))
    )
    return _with_results(trigger_counts, before.read(LEDGER), after.read(LEDGER)).drop(
        "submitted_at"
    )


@dataclass(frozen=True)
class MailboxSuppressionRun:
    """The result of a mailbox suppression run. ``addresses`` has the outcome per address with a Permanent bounce."""

    ingested: ingest.IngestRun
    submitted: sync.SyncRun
    status_before: DataFrame
    status_after: DataFrame
    addresses: DataFrame


def suppress_from_mailbox(
    store: Store,
    mail: DataFrame,
    client_factory: ClientFactory | None,
    policy: CallPolicy = CallPolicy(),
    dry_run: bool = False,
    now: datetime | None = None,
) -> MailboxSuppressionRun:
    """Ingest new mail, then submit the whole backlog. A dry run still stores the mail, but makes no service calls."""
    ingest_run = ingest.sync_mailbox(store, mail, now=now)
    ledger_before = store.read(LEDGER)
    status_before = sync.sync_status(store).counts
    sync_run = sync.sync_suppressions(
        store, client_factory, policy, dry_run=dry_run, now=now
    )

    new_bounces = (
        ingest_run.added(RECIPIENTS)
        .where(is_permanent())
        .groupBy("email_address")
        .count()
    )
    candidates = suppression.suppression_list(load_facts(store), PERMANENT).join(
        new_bounces, "email_address", "left"
    )
    permanent_addresses = candidates.selectExpr(
        "email_address",
        "bounce_count",
        "zeroifnull(count) AS new_bounces",
        "last_seen",
        "bounce_subtype",
    )
    addresses = _with_results(permanent_addresses, ledger_before, store.read(LEDGER))
    return MailboxSuppressionRun(
        ingest_run, sync_run, status_before, sync.sync_status(store).counts, addresses
    )


def _with_results(
    addresses: DataFrame, ledger_before: DataFrame, ledger_after: DataFrame
) -> DataFrame:
    """Add suppression results. ``result`` is 'skipped' if already suppressed, otherwise the latest ledger status."""
    flagged = suppression.mark_suppressed(addresses, ledger_before)
    latest_status = ledger_after.select(
        "email_address", "status", "last_error", "submitted_at"
    )
    return flagged.join(latest_status, "email_address", "left").selectExpr(
        *addresses.columns,
        "IF(suppressed, 'skipped', status) AS result",
        "IF(NOT suppressed AND status = 'error', last_error, NULL) AS error",
        "submitted_at",
    )
