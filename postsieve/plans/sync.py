"""Submits pending addresses to the suppression service and maintains the ledger.

During a run, responses are written only to a journal in the store. They are merged into the ledger once: when the run
finishes or is aborted, or, if it was killed, before the next run is planned.
"""

import logging
from dataclasses import dataclass
from datetime import datetime
from functools import partial
from operator import call
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, unix_micros

from postsieve.functions.bounce_types import PERMANENT
from postsieve.functions.times import instant
from postsieve.operators import ledger, suppression
from postsieve.operators.frames import combine_single_rows, union_all
from postsieve.operators.submit import (
    SubmissionAborted,
    submit_suppressions,
    sync_run_stats,
)
from postsieve.parallel import run_in_parallel
from postsieve.plans.reports import load_facts
from postsieve.scratch import materialize, materialize_observed, scratch_scope
from postsieve.service.calls import CallPolicy, ClientFactory
from postsieve.service.journal import read_journal
from postsieve.sources import batches, hashed
from postsieve.sources.files import Folder
from postsieve.sources.store import LAST_IMPORT, Store
from postsieve.sources.tables import ATTEMPT_LOG, CALL_LOG, LEDGER

log = logging.getLogger(__name__)

JOURNALS = "journals"
LAST_ATTEMPT = "last_attempt"

# Plan columns stored in each journal line because the ledger and the logs need them.
_JOURNAL_CONTEXT_SCHEMA = """
    position bigint, email_address string, bounce_subtype string, last_seen string, bounce_count bigint, job string,
    run_time_us bigint"""


@dataclass(frozen=True)
class SyncRun:
    """A finished run. ``results`` has one row per address, with ``result`` set to 'success', 'error' or 'dry_run'."""

    results: DataFrame

    @property
    def stats(self) -> DataFrame:
        return sync_run_stats(self.results)


def sync_suppressions(
    store: Store,
    client_factory: ClientFactory | None,
    policy: CallPolicy = CallPolicy(),
    *,
    limit: int | None = None,
    batch_size: int = 10,
    dry_run: bool = False,
    now: datetime | None = None,
) -> SyncRun:
    """Submit the pending addresses, most recently bounced first, and record each result.

    If the previous run was killed, this run resumes it and skips every finished submission, including failed ones.
    A dry run makes no service calls and changes nothing; it returns the exact plan that a real run would execute.
    """
    if not (dry_run or client_factory):
        raise ValueError("Only a dry run can do without a client")
    finished = _read_uncommitted_calls(store).where("finished")
    pending = suppression.get_pending_candidates(load_facts(store), store.read(LEDGER))
    plan = suppression.build_sync_plan(
        pending.join(finished, "email_address", "left_anti"), batch_size, limit
    )
    if dry_run:
        run = SyncRun(plan.withColumn("result", lit("dry_run")))
    else:
        run = SyncRun(submit_plan(store, plan, client_factory, policy, now))
    if log.isEnabledFor(logging.INFO):
        log.info("Suppression run finished: %s", run.stats.first().asDict())
    return run


def submit_plan(
    store: Store,
    plan: DataFrame,
    client_factory: ClientFactory,
    policy: CallPolicy,
    now: datetime | None = None,
    job: str = "sync",
) -> DataFrame:
    """Execute a plan from ``build_sync_plan``, record its results under the name ``job``, and return them.

    All service calls go through this function. Without ``now``, each result is stamped with its own response time.
    """
    commit_journal(store)
    run_time_us = unix_micros(instant(now)) if now else lit(None).cast("bigint")
    annotated_plan = plan.withColumns({"job": lit(job), "run_time_us": run_time_us})
    try:
        results = submit_suppressions(
            annotated_plan, client_factory, policy, open_journal(store)
        )
    except SubmissionAborted:
        commit_journal(store)
        raise
    commit_journal(store)
    return results.drop("job", "run_time_us")


def open_journal(store: Store) -> str:
    """Return the journal path for responses not yet in the ledger. Committing the journal rotates to a new path."""
    return f"{store.path}/{JOURNALS}/{store.record.get(LAST_IMPORT, 0)}-{store.record.get(JOURNALS, 0) + 1:08d}"


def commit_journal(store: Store) -> None:
    """Atomically merge the open journal's finished submissions into the ledger, the attempt log and the call log."""
    if not Folder(store.spark, open_journal(store)).names():
        return
    attempt_offset = store.record.get(LAST_ATTEMPT, 0)
    with scratch_scope(store.spark):
        calls, metrics = materialize_observed(
            _read_uncommitted_calls(store).where("finished"), "max(position) AS last"
        )
        attempts = ledger.convert_calls_to_attempts(calls, attempt_offset)
        latest = attempts.withColumn("last_error", col("error_code"))
        write_tasks = [
            partial(
                hashed.update,
                store,
                LEDGER,
                latest,
                partial(ledger.merged_ledger, latest=latest),
            ),
            partial(batches.append, store, ATTEMPT_LOG, attempts),
            partial(batches.append, store, CALL_LOG, calls),
        ]
        counters = {
            LAST_ATTEMPT: attempt_offset + (metrics["last"] or 0),
            JOURNALS: store.record.get(JOURNALS, 0) + 1,
        }
        store.commit(*run_in_parallel(store.spark, call, write_tasks), counters)


def read_recorded_calls(store: Store) -> DataFrame:
    """Return every call that got a response, including those of an active or killed run. Makes no service calls."""
    return store.read(CALL_LOG).unionByName(
        CALL_LOG.conform(_read_uncommitted_calls(store))
    )


def _read_uncommitted_calls(store: Store) -> DataFrame:
    journal = Folder(store.spark, open_journal(store))
    if not journal.names():
        return CALL_LOG.read(store.spark).withColumn("finished", lit(True))
    calls = read_journal(store.spark, journal.path, _JOURNAL_CONTEXT_SCHEMA)
    return calls.withColumn(
        "answered_at", expr("coalesce(timestamp_micros(run_time_us), answered_at)")
    )


def drain_backlog(
    store: Store,
    client_factory: ClientFactory,
    policy: CallPolicy,
    num_runs: int,
    limit: int,
    now: datetime | None = None,
) -> DataFrame:
    """Run ``num_runs`` syncs of at most ``limit`` addresses, each against the ledger updated by the previous run.

    Returns one row per run with its counts and the resulting status. Bounces are aggregated once; each run and each
    status compares that full list against the ledger as of that point.
    """
    commit_journal(store)
    permanent = suppression.suppression_list(load_facts(store), PERMANENT)
    backlog = materialize(
        permanent.select("email_address", "bounce_subtype", "last_seen", "bounce_count")
    )
    progress = []
    pending = suppression.exclude_suppressed(backlog, store.read(LEDGER))
    for run_no in range(1, num_runs + 1):
        results = submit_plan(
            store,
            suppression.build_sync_plan(pending, limit=limit),
            client_factory,
            policy,
            now,
        )
        pending = suppression.exclude_suppressed(backlog, store.read(LEDGER))
        status = pending.selectExpr("count(*) AS pending"), suppression.ledger_counts(
            store.read(LEDGER)
        )
        progress.append(
            combine_single_rows(sync_run_stats(results), *status).selectExpr(
                f"{run_no} AS run_no", "*"
            )
        )
    return union_all(progress)


class SyncStatus(NamedTuple):
    counts: DataFrame
    recent: DataFrame


def sync_status(store: Store, recent: int = 10) -> SyncStatus:
    """Return the pending, successful and failed counts, and the last ``recent`` attempts."""
    current_ledger = store.read(LEDGER)
    counts = suppression.submission_status(load_facts(store), current_ledger)
    return SyncStatus(counts, ledger.recent_submissions(current_ledger, recent))


def merge_attempts(store: Store, attempts: DataFrame) -> DataFrame:
    """Upsert a log of attempts into the ledger and return the updated ledger. The merge is idempotent."""
    merge = partial(ledger.merged_ledger, latest=ledger.get_latest_attempts(attempts))
    store.commit(hashed.update(store, LEDGER, attempts, merge))
    return store.read(LEDGER)
