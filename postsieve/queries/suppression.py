"""Queries for suppression candidates, their submission plan and the suppression ledger."""

from pyspark.sql import DataFrame, SparkSession

from postsieve.functions.text import normalize_address
from postsieve.operators import ledger, membership, suppression
from postsieve.operators.facts import most_recent_first
from postsieve.operators.ordering import number_rows
from postsieve.plans import rollup, sync
from postsieve.plans.reports import load_facts
from postsieve.queries.dataset import Dataset
from postsieve.sinks.json_files import write_json
from postsieve.sources.tables import (
    LEDGER,
    PERMANENT_ROLLUP,
    RECIPIENTS,
    SEND_LIST,
    SUBMISSION_ATTEMPTS,
)


def suppression_list_by_class(
    spark: SparkSession,
    data_dir: str,
    bounce_type: str = "transient",
    bounce_subtype: str = "MAILBOXFULL",
) -> DataFrame:
    """Return the bounce count and latest bounce per unsuppressed address for the given type and subtype."""
    data = Dataset(spark, data_dir)
    candidates = suppression.suppression_list(
        load_facts(data.store), bounce_type, bounce_subtype
    )
    return suppression.exclude_suppressed(candidates, data.read(LEDGER))


def suppression_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every send list row with a flag indicating whether its address is suppressed."""
    data = Dataset(spark, data_dir)
    return suppression.mark_suppressed_raw_addresses(
        data.read(SEND_LIST), data.read(LEDGER)
    )


def candidate_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pending Permanent bounce record for each send list address that has one."""
    data = Dataset(spark, data_dir)
    return suppression.lookup_candidates(
        data.read(SEND_LIST), load_facts(data.store), data.read(LEDGER)
    )


def pending_candidates(
    spark: SparkSession, data_dir: str, limit: int = 100
) -> DataFrame:
    """Return the most recently bounced addresses that are pending suppression."""
    data = Dataset(spark, data_dir)
    pending = suppression.get_pending_candidates(
        load_facts(data.store), data.read(LEDGER)
    )
    return number_rows(pending, most_recent_first(), limit).selectExpr(
        "int(position) AS position", *pending.columns
    )


def permanent_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and return the rollup of Permanent count and latest bounce per address, used by inline suppression."""
    store = Dataset(spark, data_dir).working_store()
    rollup.refresh_rollup(store)
    return store.read(PERMANENT_ROLLUP).select(
        "email_address", "bounce_count", "last_seen", "bounce_subtype"
    )


def pending_by_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and unsuppressed addresses by bounce type and subtype."""
    data = Dataset(spark, data_dir)
    return suppression.count_pending_by_class(load_facts(data.store), data.read(LEDGER))


def suppression_status(
    spark: SparkSession, data_dir: str, recent: int = 10
) -> DataFrame:
    """Export the latest submission attempts and return the counts of pending, suppressed and failed addresses."""
    data = Dataset(spark, data_dir)
    status = sync.sync_status(data.store, recent)
    write_json(status.recent, data.output("recent-attempts"))
    return status.counts


def recent_submissions(
    spark: SparkSession, data_dir: str, limit: int = 10
) -> DataFrame:
    """Return the latest submission attempts in the ledger."""
    recent = ledger.recent_submissions(Dataset(spark, data_dir).read(LEDGER), limit)
    return recent.selectExpr("int(position) AS position", *LEDGER.columns)


def suppression_dry_run(
    spark: SparkSession, data_dir: str, batch_size: int = 10
) -> DataFrame:
    """Return the ordered, batched submission plan without calling the provider or modifying the store."""
    run = sync.sync_suppressions(
        Dataset(spark, data_dir).store, None, batch_size=batch_size, dry_run=True
    )
    return run.results.drop("result")


def ledger_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the logged submission attempts into the ledger and return the updated ledger."""
    data = Dataset(spark, data_dir)
    return sync.merge_attempts(data.working_store(), data.read(SUBMISSION_ATTEMPTS))


def submission_error_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed submissions by day and error code, including how many later succeeded."""
    return ledger.submission_error_causes(
        Dataset(spark, data_dir).read(SUBMISSION_ATTEMPTS)
    )


def suppression_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the delay from first Permanent bounce to suppression for each weekly cohort of addresses."""
    data = Dataset(spark, data_dir)
    return ledger.suppression_delay(data.read(RECIPIENTS), data.read(LEDGER))


def suppression_membership_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save an approximate membership filter of suppressed addresses and check the send list using only that filter."""
    data = Dataset(spark, data_dir)
    filter_path = data.output("suppression-filter")
    membership.save_filter(
        membership.build_filter(suppression.suppressed_addresses(data.read(LEDGER))),
        filter_path,
    )
    addresses = (
        data.read(SEND_LIST)
        .select(normalize_address("email_address").alias("email_address"))
        .distinct()
    )
    return membership.probe_filter(
        addresses.where("email_address != ''"),
        membership.load_filter(spark, filter_path),
        "maybe_suppressed",
    )
