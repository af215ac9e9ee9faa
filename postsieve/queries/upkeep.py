"""Maintenance queries for store counts, integrity checks, cursors, snapshots and legacy data migration."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from postsieve.operators.dedupe import match_stored_identifiers
from postsieve.operators.events import conform_legacy_events, event_identifiers
from postsieve.plans import erasure, identifier_index, snapshots, upkeep
from postsieve.queries.dataset import RUN_TIME, Dataset
from postsieve.sources.tables import EVENTS, MAILBOX_MESSAGES, SEND_LIST, UID_LOG_LINES


def store_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each table's row count, whether the store is empty, and the number of distinct bounced addresses."""
    return upkeep.store_counts(Dataset(spark, data_dir).store)


def store_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the store's keys and referential integrity, write the violations, and return a count per check."""
    dataset = Dataset(spark, data_dir)
    return upkeep.audit_store(dataset.store, dataset.output("audit"))


def identifier_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill event identifiers that are missing from the identifier table, and return the added rows."""
    return upkeep.backfill_identifiers(Dataset(spark, data_dir).working_store())


def legacy_identifier_holders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a hash index of the store's identifiers, and look up the stored event for each legacy identifier."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    identifier_index.build_index(store)
    identifiers = event_identifiers(
        conform_legacy_events(dataset.legacy_events()), [col("id").alias("arrival_seq")]
    )
    matches = match_stored_identifiers(identifiers, identifier_index.history_of(store))
    return matches.selectExpr("arrival_seq AS legacy_id", "kind", "value", "event_id")


def address_erasure(
    spark: SparkSession, data_dir: str, list_suffix: str = "-dormant"
) -> DataFrame:
    """Erase the addresses on lists whose name ends in ``list_suffix``, and return the erasure details per event."""
    dataset = Dataset(spark, data_dir)
    store = dataset.working_store()
    to_erase = dataset.read(SEND_LIST).where(col("list_name").endswith(list_suffix))
    result = erasure.erase_addresses(store, to_erase, dataset.output("erasure"))
    return result.events.join(
        store.read(EVENTS).selectExpr("id AS event_id", "raw_json", "raw_body"),
        "event_id",
    )


def recipients_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the recipient table from the stored payloads, and return each row with its change status."""
    dataset = Dataset(spark, data_dir)
    rebuilt = upkeep.rebuild_recipients(
        dataset.working_store(), dataset.output("events-without-bounce")
    )
    return rebuilt.drop("recipient_json", "created_at")


def rejected_mail_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover bounced addresses from rejected mail, write them out for review, and return them."""
    dataset = Dataset(spark, data_dir)
    return upkeep.salvage_rejected_mail(dataset.mail(), dataset.output("salvage"))


def advance_cursors(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Advance each label's cursor past its new messages, and return the size of the skipped backlog."""
    dataset = Dataset(spark, data_dir)
    return upkeep.skip_backlog(
        dataset.working_store(), dataset.read(MAILBOX_MESSAGES), now
    )


def cursor_from_uid_log(
    spark: SparkSession, data_dir: str, now: datetime = RUN_TIME
) -> DataFrame:
    """Seed unused cursors from legacy logs of processed UIDs, and return the cursor table."""
    dataset = Dataset(spark, data_dir)
    return upkeep.seed_cursors(
        dataset.working_store(), dataset.read(UID_LOG_LINES), now
    )


def legacy_events_upgrade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the legacy, mail-only event table to the current schema, and return it."""
    dataset = Dataset(spark, data_dir)
    return upkeep.upgrade_events(
        dataset.legacy_events(), dataset.output("upgraded-events")
    )


def legacy_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge legacy events into the current store, and return the outcome for each event."""
    dataset = Dataset(spark, data_dir)
    return upkeep.merge_legacy_events(dataset.working_store(), dataset.legacy_events())


def snapshot_export(
    spark: SparkSession, data_dir: str, now: datetime | None = None
) -> DataFrame:
    """Export a snapshot of the store, then read back and return its manifest."""
    dataset = Dataset(spark, data_dir)
    snapshot_path = dataset.output("snapshot")
    snapshots.export_snapshot(dataset.store, snapshot_path, now)
    return snapshots.manifest_rows(spark, snapshot_path)
