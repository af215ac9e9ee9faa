"""Erasure of email addresses from a store, for example on a data subject's request or when a list is retired.

All events and identifiers are retained, so a redelivery of an erased bounce is still deduplicated. Addresses are only
matched in columns and ``emailAddress`` fields. Subjects, diagnostics and rejected raw input are not searched.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    count_if,
    expr,
    transform,
    when,
    xxhash64,
)

from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.erasure import (
    ErasureList,
    patch_matching_rows,
    extract_payload_addresses,
    redact_entries,
)
from postsieve.operators.events import ARRIVAL_KEY
from postsieve.operators.frames import union_all
from postsieve.parallel import run_in_parallel
from postsieve.plans import outbox, sync
from postsieve.plans.rollup import discard_rollup
from postsieve.plans.upkeep import find_unused_folders
from postsieve.scratch import (
    materialize,
    materialize_decoded,
    scratch_scope,
    write_table,
)
from postsieve.sources import batches
from postsieve.sources.files import Folder
from postsieve.sources.store import Store
from postsieve.sources.tables import (
    DERIVED_TABLES,
    EVENTS,
    INGEST_LOG,
    LEDGER,
    PERMANENT_ROLLUP,
    RECIPIENTS,
    REPLIES,
    Table,
)

log = logging.getLogger(__name__)

_EVENT_COUNTS = ("entries_erased", "recipients_erased", "recipients_left")


@dataclass(frozen=True)
class ErasureReport:
    """The persisted audit report of an erasure. It contains no addresses.

    ``tables`` has the ``rows_deleted`` and ``rows_changed`` per table. ``events`` has, for each ``event_id``, its
    ``entries_erased``, ``recipients_erased`` and ``recipients_left``. ``unsearched`` lists the events whose payload is
    not JSON. ``old_copies`` lists the folders the store no longer references. They may still contain the addresses, so
    the erasure is complete only once they are deleted. Deleting them is the operator's responsibility.
    """

    tables: DataFrame
    events: DataFrame
    unsearched: DataFrame
    old_copies: list[str]


def erase_addresses(store: Store, addresses: DataFrame, output: str) -> ErasureReport:
    """Atomically erase the given ``email_address`` values from all tables and write the report to ``output``.

    Rows for these addresses are deleted. Payload objects that contain one are replaced with ``{}``, and ``raw_body``
    is set to null for any event with an erased object or recipient. The operation is idempotent.
    """
    if outbox.has_pending_replies(store):
        raise ValueError(
            "Requests in the outbox still need their addresses. Answer them first"
        )
    Folder(store.spark, output).create()
    sync.commit_journal(store)
    with scratch_scope(store.spark):
        listed = ErasureList(addresses)
        payloads = materialize_decoded(
            extract_payload_addresses(
                store.read(EVENTS).select("id", "raw_json"), "raw_json"
            )
        )
        event_erasures = _compute_event_erasures(store, listed, payloads)
        affected = materialize(
            event_erasures.where("entries_erased + recipients_erased > 0")
        )

        # Maps each table to (its new contents, the existing rows that were modified).
        updates = {
            EVENTS: (
                patch_matching_rows(store.read(EVENTS), affected, ["id"], _patch_event),
                affected,
            )
        }
        handlers = {
            table: _delete_listed_rows
            for table in (RECIPIENTS, LEDGER, *DERIVED_TABLES)
            if _is_per_address(table)
        }
        handlers |= {INGEST_LOG: _redact_log, REPLIES: _redact_replies}
        populated = [table for table in handlers if store.folders(table)]
        updates |= zip(
            populated,
            run_in_parallel(
                store.spark,
                lambda table: handlers[table](store, table, listed),
                populated,
            ),
        )

        before = {table: store.read(table) for table in updates}
        overwrites = batches.overwrite_all(
            store, {table: rows for table, (rows, _) in updates.items()}
        )
        store.commit(*overwrites, discard_rollup(store))

        counts = (
            _count_row_changes(
                table, before[table], store.read(table), updates[table][1]
            )
            for table in updates
        )
        report = {
            "tables": union_all(counts),
            "events": event_erasures.selectExpr("id AS event_id", *_EVENT_COUNTS),
            "unsearched": payloads.where("NOT is_json").selectExpr("id AS event_id"),
        }
        written = run_in_parallel(
            store.spark,
            lambda name: write_table(report[name], f"{output}/{name}"),
            report,
        )
    if unused_folders := find_unused_folders(store):
        log.warning(
            "The erased addresses stay on disk until %d replaced folders are deleted",
            len(unused_folders),
        )
    return ErasureReport(*written, unused_folders)


def _is_per_address(table: Table) -> bool:
    """Return whether the table has per-address rows. Excludes the rollup, which is rebuilt from the recipients."""
    return "email_address" in table.columns and table != PERMANENT_ROLLUP


def _compute_event_erasures(
    store: Store, listed: ErasureList, payloads: DataFrame
) -> DataFrame:
    """Materialize the erasure counts for every event, with ``erased_json`` for those whose payload changes."""
    matches = listed.spellings(payloads, ["id"], "addresses")
    matched_events = build_bloom_filter(matches, "id")(store.read(EVENTS)).join(
        matches, "id"
    )
    redacted = matched_events.withColumn(
        "erased", redact_entries("raw_json", "spellings")
    ).selectExpr("id", "erased.text AS erased_json", "erased.entries AS entries_erased")
    recipients = listed.mark(
        store.read(RECIPIENTS).select("event_id", "email_address"), "event_id"
    )
    recipient_counts = recipients.groupBy(col("event_id").alias("id")).agg(
        count_if("listed").alias("recipients_erased"),
        count_if(~col("listed")).alias("recipients_left"),
    )
    joined = (
        payloads.select("id")
        .join(redacted, "id", "left")
        .join(recipient_counts, "id", "left")
    )
    return materialize(joined.fillna(0, _EVENT_COUNTS))


def _patch_event(events: DataFrame) -> DataFrame:
    body = expr("IF(entries_erased IS NULL, raw_body, NULL)")
    return events.withColumns(
        {"raw_json": coalesce("erased_json", "raw_json"), "raw_body": body}
    )


def _delete_listed_rows(
    store: Store, table: Table, listed: ErasureList
) -> tuple[DataFrame, DataFrame]:
    return listed.mark(store.read(table)).where("NOT listed"), table.read(store.spark)


def _redact_log(
    store: Store, table: Table, listed: ErasureList
) -> tuple[DataFrame, DataFrame]:
    """Blank out listed addresses, preserving counts, and redact duplicates' payloads the same way as event payloads."""
    key = [*ARRIVAL_KEY, "payload_hash"]
    rows = store.read(table).withColumn("payload_hash", xxhash64("rejected_payload"))
    payloads = materialize_decoded(
        extract_payload_addresses(
            rows.select(*key, "rejected_payload"), "rejected_payload"
        )
    )
    payload_matches = listed.spellings(payloads, key, "addresses").withColumnRenamed(
        "spellings", "in_payload"
    )
    matches = materialize(
        listed.spellings(rows, key, "listed_addresses").join(
            payload_matches, key, "full"
        )
    )
    redacted_columns = {
        "listed_addresses": transform(
            "listed_addresses",
            lambda address: _blank_if_address_listed(address, address),
        ),
        "rejected_payload": redact_entries("rejected_payload", "in_payload")["text"],
    }
    return (
        patch_matching_rows(
            rows, matches, key, lambda df: df.withColumns(redacted_columns)
        ),
        matches,
    )


def _redact_replies(
    store: Store, table: Table, listed: ErasureList
) -> tuple[DataFrame, DataFrame]:
    """Keep matching results, but blank out the address and the service's error message, which may contain it."""

    def redact_result(entry: Column) -> Column:
        address, error = (
            _blank_if_address_listed(entry[name], entry["email_address"])
            for name in ("email_address", "error")
        )
        return entry.withField("email_address", address).withField("error", error)

    rows = store.read(table)
    results = transform("results", redact_result)
    matches = listed.spellings(rows, ["arrival_seq"], "results.email_address")
    return (
        patch_matching_rows(
            rows, matches, ["arrival_seq"], lambda df: df.withColumn("results", results)
        ),
        matches,
    )


def _blank_if_address_listed(text: Column, address: Column) -> Column:
    return when(text.isNotNull() & array_contains("spellings", address), "").otherwise(
        text
    )


def _count_row_changes(
    table: Table, before: DataFrame, after: DataFrame, changed: DataFrame
) -> DataFrame:
    deltas = [
        before.selectExpr("1 AS deleted"),
        after.selectExpr("-1 AS deleted"),
        changed.selectExpr("1 AS changed"),
    ]
    return union_all(deltas).selectExpr(
        f"'{table.name}' AS table_name",
        "zeroifnull(sum(deleted)) AS rows_deleted",
        "count(changed) AS rows_changed",
    )
