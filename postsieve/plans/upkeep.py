"""Store maintenance: row counts, compaction, integrity checks and migration of legacy data."""

import logging
from datetime import datetime
from operator import call

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, expr, lit

from postsieve.functions.times import utc_now
from postsieve.operators import cursors, dedupe, events, integrity, rebuild, salvage
from postsieve.operators.frames import combine_single_rows, union_all
from postsieve.operators.ordering import number_rows
from postsieve.operators.payloads import parse_bounces
from postsieve.parallel import run_in_parallel
from postsieve.plans import identifier_index, sync
from postsieve.plans.identifier_index import LAST_UNREGISTERED, NO_EVENT, history_of
from postsieve.plans.ingest import plan_event_writes, frontier_of
from postsieve.plans.rollup import discard_rollup
from postsieve.scratch import materialize, materialize_decoded, write_table
from postsieve.sources import batches
from postsieve.sources.files import Folder
from postsieve.sources.store import Store
from postsieve.sources.tables import (
    ALL_TABLES,
    EVENTS,
    IDENTIFIERS,
    LEDGER,
    RECIPIENTS,
    SCAN_STATE,
    STARTING_CURSORS,
)

log = logging.getLogger(__name__)

_SIZE_COLUMNS = {
    "cursor_rows": SCAN_STATE,
    "event_rows": EVENTS,
    "identifier_rows": IDENTIFIERS,
    "recipient_rows": RECIPIENTS,
    "ledger_rows": LEDGER,
}

_MERGE_OUTCOME = """
    CASE WHEN rejection IS NOT NULL THEN rejection
         WHEN stored THEN 'stored'
         WHEN NOT stored THEN 'duplicate'
         ELSE 'merged' END"""


def store_counts(store: Store) -> DataFrame:
    """Return one row with each table's row count, an ``is_empty`` flag and the number of distinct bounced addresses."""
    row_counts = (
        store.read(table).selectExpr(f"count(*) AS {name}")
        for name, table in _SIZE_COLUMNS.items()
    )
    return combine_single_rows(
        *row_counts, integrity.count_distinct_addresses(store.read(RECIPIENTS))
    ).selectExpr(
        *_SIZE_COLUMNS,
        f"{' + '.join(_SIZE_COLUMNS)} = 0 AS is_empty",
        "addresses",
        "transient_addresses",
    )


def audit_store(store: Store, output: str) -> DataFrame:
    """Write the keys that fail each integrity check to ``<output>/check_name=<check>`` and return their counts."""
    checks = integrity.run_integrity_checks(
        *map(store.read, (EVENTS, IDENTIFIERS, RECIPIENTS, LEDGER))
    )
    findings = union_all(
        keys.withColumn("check_name", lit(name)) for name, keys in checks.items()
    )
    written = write_table(findings, output, partition_by="check_name")
    counts = written.agg(
        *(count_if(col("check_name") == name).alias(name) for name in checks)
    )
    return counts.unpivot([], list(checks), "check_name", "findings")


def backfill_identifiers(store: Store) -> DataFrame:
    """Backfill identifiers of stored events that are missing from the identifier table, and return the added rows.

    After the backfill, ingestion no longer scans the event table.
    """
    missing = integrity.find_unregistered_identifiers(
        store.read(EVENTS), store.read(IDENTIFIERS)
    )
    store.commit(
        batches.append(store, IDENTIFIERS, missing), {LAST_UNREGISTERED: NO_EVENT}
    )
    return IDENTIFIERS.read(store.spark, store.batch_folders(IDENTIFIERS)[-1])


def rebuild_recipients(store: Store, output: str) -> DataFrame:
    """Rebuild the recipient table from the stored payloads and return its rows with a ``change`` column.

    Existing rows keep their id and timestamp. The ids of events whose payload is not a bounce go to ``output``.
    """
    payloads = materialize_decoded(rebuild.parse_stored_payloads(store.read(EVENTS)))
    high_water_marks = frontier_of(store)
    write_table(payloads.where("NOT is_bounce").select("event_id"), output)
    reconciled = materialize(
        rebuild.reconcile_recipients(payloads, store.read(RECIPIENTS))
    )

    added = reconciled.where("stored_id IS NULL")
    numbered = number_rows(added, ["event_id", "email_address"])
    recipients = union_all([reconciled.where("stored_id IS NOT NULL"), numbered])
    new_id = coalesce("stored_id", col("position") + high_water_marks.last_recipient)
    high_water_marks = high_water_marks._replace(
        last_recipient=high_water_marks.last_recipient + added.count()
    )
    change = batches.overwrite(store, RECIPIENTS, recipients.withColumn("id", new_id))
    store.commit(change, high_water_marks._asdict(), discard_rollup(store))
    return reconciled


def salvage_rejected_mail(mail: DataFrame, output: str) -> DataFrame:
    """Search all mail that ingestion rejects for bounces and return the findings, without accessing a store.

    Findings are written to ``<output>/findings``, and messages with no findings to ``<output>/fruitless``.
    """
    parts = materialize_decoded(salvage.extract_salvageable_parts(mail))
    findings = write_table(
        salvage.extract_salvaged_addresses(parts), f"{output}/findings"
    )
    write_table(
        parts.drop("objects", "blocks").join(findings, "arrival_seq", "left_anti"),
        f"{output}/fruitless",
    )
    return findings


def skip_backlog(
    store: Store, mail: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Advance the cursors past all landed mail without ingesting it. Returns each label's backlog and new cursor."""
    current_cursors = store.read(SCAN_STATE)
    backlog = cursors.mailbox_incremental_scan(
        mail.select("label", "uid"), current_cursors
    )
    new_cursors = materialize(
        cursors.advance_cursor(current_cursors, backlog, now or utc_now())
    )
    store.commit(batches.overwrite(store, SCAN_STATE, new_cursors))
    return new_cursors


def seed_cursors(
    store: Store, log_lines: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Seed unused cursors from legacy logs of processed UIDs. Returns the cursor table with a ``migrated`` flag."""
    seeded = materialize(
        cursors.seed_cursors_from_uid_log(
            store.read(SCAN_STATE), log_lines, now or utc_now()
        )
    )
    store.commit(batches.overwrite(store, SCAN_STATE, seeded))
    return seeded


def upgrade_events(legacy_events: DataFrame, output: str) -> DataFrame:
    """Migrate a legacy event table to the current schema, write it to the new folder ``output`` and return it."""
    log.info(
        "Adding columns: %s",
        ", ".join(events.missing_event_columns(legacy_events)) or "none",
    )
    return write_table(events.conform_legacy_events(legacy_events), output)


def merge_legacy_events(store: Store, legacy_events: DataFrame) -> DataFrame:
    """Deduplicate a legacy store's bounces and merge them into this store in id order, with identifiers and recipients.

    Merged events keep their order and get negative ids below every stored id, because higher ids are reserved for
    future arrivals. Returns each legacy event's outcome and the number of rows it added.
    """
    conformed = events.conform_legacy_events(legacy_events)
    parsed = parse_bounces(conformed.selectExpr("struct(*) AS old"), "old.raw_json")
    staged = materialize(
        parsed.selectExpr(
            "old.*",
            "bounce_type",
            "bounce_subtype",
            "recipients",
            "recipient_count",
            "IF(is_bounce, NULL, 'non_bounce') AS rejection",
        ).withColumnRenamed("id", "arrival_seq")
    )
    duplicates = dedupe.find_duplicates(
        events.filter_bounces(staged), history_of(store)
    )
    classified = staged.join(duplicates, events.ARRIVAL_KEY, "left").withColumn(
        "outcome", expr(_MERGE_OUTCOME)
    )

    id_bounds = combine_single_rows(
        store.read(EVENTS).selectExpr("min(id) AS first"),
        staged.selectExpr("max(arrival_seq) AS last"),
    )
    min_stored_id, max_legacy_id = (bound or 0 for bound in id_bounds.first())
    new_id = col("arrival_seq") - max_legacy_id + min(min_stored_id, 0) - 1
    merged = classified.where("outcome = 'merged'").withColumn("arrival_seq", new_id)
    store.commit(
        *run_in_parallel(
            store.spark, call, plan_event_writes(store, merged, frontier_of(store))
        )
    )

    identifier_count_sql = " + ".join(
        f"IF(string({kind}) != '', 1L, 0L)" for kind in events.IDENTIFIER_KINDS
    )
    return classified.selectExpr(
        "arrival_seq AS legacy_id",
        "outcome",
        f"IF(outcome = 'merged', {identifier_count_sql}, 0) AS identifier_count",
        "IF(outcome = 'merged', recipient_count, 0) AS recipient_count",
    )


def compact(store: Store) -> None:
    """Compact the small batches left by frequent runs into evenly sized files. Streams can keep running meanwhile.

    Keyed tables need no compaction. Starting cursors are skipped because running streams keep reading them in place.
    """
    compactable_tables = (
        table for table in ALL_TABLES if not table.key and table != STARTING_CURSORS
    )
    store.commit(
        *run_in_parallel(
            store.spark, lambda table: batches.fold(store, table), compactable_tables
        )
    )


def find_unused_folders(store: Store) -> list[str]:
    """List unreferenced paths: replaced folders and partitions, committed journals and orphaned output of failed jobs.

    Paths that a running job is still writing are included, so delete only those still listed after that job has ended.
    """
    used = {folder for table in ALL_TABLES for folder in store.folders(table)}
    used |= {sync.open_journal(store), identifier_index.index_folder(store)} - {None}
    used_ancestors = {
        folder.rsplit("/", levels)[0] for folder in used for levels in (1, 2)
    }

    def find_unused(path: str) -> list[str]:
        if path in used_ancestors:
            children = Folder(store.spark, path).names("[!_.]*")
            return [
                unused_path
                for name in children
                for unused_path in find_unused(f"{path}/{name}")
            ]
        return [] if path in used else [path]

    managed_names = {
        sync.JOURNALS,
        identifier_index.INDEX,
        *(table.name for table in ALL_TABLES),
    }
    names = (
        name
        for name in Folder(store.spark, store.path).names()
        if name.removesuffix(".parquet") in managed_names
    )
    return [
        unused_path
        for name in names
        for unused_path in find_unused(f"{store.path}/{name}")
    ]
