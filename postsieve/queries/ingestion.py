"""Batch ingestion into a working copy of the store."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from postsieve.plans import ingest
from postsieve.plans.reports import load_triage
from postsieve.queries.dataset import RUN_TIME, Dataset


def mailbox_sync(
    spark: SparkSession,
    data_dir: str,
    label: str | None = None,
    now: datetime = RUN_TIME,
) -> DataFrame:
    """Ingest new mailbox messages and return the outcome for each."""
    data = Dataset(spark, data_dir)
    run = ingest.sync_mailbox(data.working_store(), data.mail(), label, now)
    return run.log.select("arrival_seq", "label", "uid", "outcome", "recipient_count")


def notification_ingest(
    spark: SparkSession, data_dir: str, verify: bool = True
) -> DataFrame:
    """Ingest the webhook requests and return the response for each."""
    data = Dataset(spark, data_dir)
    return ingest.ingest_notifications(
        data.working_store(), data.requests(), data.trust(), verify
    ).replies


def ingest_to_triage(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Run the pipeline end to end: ingest both feeds, then triage every address in the updated store."""
    data = Dataset(spark, data_dir)
    store = data.working_store()
    ingest.ingest_feeds(store, data.mail(), data.requests(), data.trust(), now)
    return load_triage(store)
