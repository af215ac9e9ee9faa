"""Snapshots: full copies of a store's five tables with a manifest of row counts, for moving or restoring it.

The manifest is written last, so an interrupted export has none and is rejected on import.
"""

import json
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, expr, from_json, lit

from postsieve.functions.times import utc_now
from postsieve.operators.events import conform_legacy_events
from postsieve.operators.integrity import count_table_rows
from postsieve.parallel import run_in_parallel
from postsieve.sources import batches
from postsieve.sources.files import Folder
from postsieve.sources.sqlite_export import read_sqlite_export
from postsieve.sources.store import LAST_IMPORT, Store
from postsieve.sources.tables import DERIVED_TABLES, EVENTS, STORE_TABLES, Table

MANIFEST = "manifest.json"
SCHEMA_VERSION = 1


class InvalidSnapshot(ValueError):
    """The snapshot is incomplete or does not match its manifest."""


class TargetNotEmpty(ValueError):
    """The import would overwrite existing rows and ``force`` is not set."""


def store_table_counts(store: Store) -> DataFrame:
    return count_table_rows({table.name: store.read(table) for table in STORE_TABLES})


def export_snapshot(store: Store, output: str, now: datetime | None = None) -> dict:
    """Copy the store, as of the time it was opened, to the new folder ``output`` and return the manifest."""
    folder = Folder(store.spark, output)
    if folder.names():
        raise FileExistsError(f"{folder.path} is not empty")
    run_in_parallel(
        store.spark,
        lambda table: store.read(table).write.parquet(table.path_in(folder.path)),
        STORE_TABLES,
    )
    manifest = {
        "schema_version": SCHEMA_VERSION,
        "exported_at": (now or utc_now()).isoformat(),
        "source": store.path,
        "tables": dict(store_table_counts(store).collect()),
    }
    folder.publish_text(MANIFEST, json.dumps(manifest, indent=2))
    return manifest


def read_manifest(spark: SparkSession, snapshot_path: str) -> dict:
    folder = Folder(spark, snapshot_path)
    if not folder.exists(MANIFEST):
        raise InvalidSnapshot(
            f"{folder.path} has no manifest: it is no snapshot, or its export was interrupted"
        )
    try:
        manifest = json.loads(folder.read_text(MANIFEST))
    except ValueError as error:
        raise InvalidSnapshot(f"The manifest of {folder.path} is not JSON") from error
    counts = manifest.get("tables") if isinstance(manifest, dict) else None
    if not isinstance(counts, dict) or any(
        type(count) is not int for count in counts.values()
    ):
        raise InvalidSnapshot(
            f"The manifest of {folder.path} is not a JSON object with a row count per table"
        )
    return manifest


def manifest_rows(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read a snapshot's manifest as one row per table."""
    schema = "schema_version int, exported_at timestamp, tables map<string, bigint>"
    reader = spark.read.options(multiLine=True, mode="FAILFAST", timeZone="UTC")
    manifest = reader.json(f"{snapshot_path}/{MANIFEST}", schema)
    return manifest.selectExpr(
        "explode(tables) AS (table_name, row_count)", "schema_version", "exported_at"
    )


def compare_with_manifest(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Return the expected and actual row counts and a ``matches`` flag for each table in the store or the manifest."""
    manifest_counts = read_manifest(spark, snapshot_path)["tables"]
    actual = store_table_counts(Store(spark, snapshot_path)).withColumnRenamed(
        "row_count", "actual_count"
    )
    counts = from_json(lit(json.dumps(manifest_counts)), "map<string, bigint>")
    expected = spark.range(0, 1, numPartitions=1).select(
        explode(counts).alias("table_name", "manifest_count")
    )
    return expected.join(actual, "table_name", "full").withColumn(
        "matches", expr("manifest_count <=> actual_count")
    )


def validate_snapshot(spark: SparkSession, snapshot_path: str) -> dict:
    """Return the manifest, or raise ``InvalidSnapshot`` on any mismatch. Only row counts are compared."""
    mismatches = (
        compare_with_manifest(spark, snapshot_path).where("NOT matches").collect()
    )
    if mismatches:
        details = (
            f"{row.table_name}: expected {row.manifest_count}, found {row.actual_count}"
            for row in mismatches
        )
        raise InvalidSnapshot(
            f"{snapshot_path} differs from its manifest ({'; '.join(sorted(details))})"
        )
    return read_manifest(spark, snapshot_path)


def import_snapshot(snapshot_path: str, target: Store, force: bool = False) -> dict:
    """Validate a snapshot, atomically overwrite the target's five tables from it, and return the manifest."""
    manifest = validate_snapshot(target.spark, snapshot_path)
    source = Store(target.spark, snapshot_path)
    _replace_content(
        target, {table: source.read(table) for table in STORE_TABLES}, force
    )
    return manifest


def import_sqlite_export(path: str, target: Store, force: bool = False) -> None:
    """Like ``import_snapshot``, but from a Parquet export of a single-node SQLite database of any schema version."""
    tables = read_sqlite_export(target.spark, path)
    _replace_content(
        target, tables | {EVENTS: conform_legacy_events(tables[EVENTS])}, force
    )


def _replace_content(
    target: Store, tables: dict[Table, DataFrame], force: bool
) -> None:
    """Overwrite the target's tables. A rejected import leaves the target unchanged.

    All logs, derived tables and progress markers are cleared too, because they refer to the old rows.
    """
    if not force and not target.is_empty():
        raise TargetNotEmpty(
            f"{target.path} holds rows; force the import to replace them"
        )
    marker_resets = dict.fromkeys(
        name for name in target.record if not batches.is_data_location_entry(name)
    )
    table_resets = (batches.clear(target, table) for table in DERIVED_TABLES)
    target.commit(
        *table_resets,
        *batches.overwrite_all(target, tables),
        marker_resets,
        {LAST_IMPORT: target.commits + 1},
    )
