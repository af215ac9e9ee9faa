"""Hash-partitioned, copy-on-write storage for keyed tables such as the ledger.

An update joins its changes to the partitions that their keys hash to, and rewrites only those. The store's commit
record lists one directory per partition, so a read is a plain scan regardless of the number of earlier updates. The
partition count scales with table size: once partitions have doubled in size, the next update splits them all.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, struct

from postsieve.sources.files import Folder
from postsieve.sources.store import Change, Store
from postsieve.sources.tables import Table

PARTITION_BYTES = 16 << 20
MOST_PARTITIONS = 1 << 14


def read_matching_partitions(store: Store, table: Table, keys: DataFrame) -> DataFrame:
    """Read only the partitions that may contain one of the ``keys``."""
    return _read(store, table, _find_matching_partitions(store, table, keys))


def update(
    store: Store, table: Table, keys: DataFrame, merge: Callable[[DataFrame], DataFrame]
) -> Change:
    """Rewrite the partitions that ``keys`` hash to by applying ``merge`` to their existing rows.

    ``merge`` may only insert rows with those keys. ``keys`` may be evaluated first, so pass a materialized table.
    """
    affected = _find_matching_partitions(store, table, keys)
    folders = list(store.record.get(table.name) or [None])
    sample_dir = next(filter(None, affected.values()), None)
    growth_factor = (
        Folder(store.spark, sample_dir).size() // PARTITION_BYTES if sample_dir else 0
    )
    if (num_partitions := min(len(folders) * growth_factor, MOST_PARTITIONS)) > len(
        folders
    ):
        affected = dict(enumerate(store.base_folders(table)))
        folders = [None] * num_partitions

    output_dir = f"{table.name}/{uuid.uuid4().hex}"
    merged = table.conform(merge(_read(store, table, affected))).withColumn(
        "part", _partition_id_expr(table, len(folders))
    )
    rebalanced = merged.hint("rebalance", "part") if len(folders) > 1 else merged
    rebalanced.write.parquet(f"{store.path}/{output_dir}", partitionBy="part")
    for partition_id in affected:
        folders[partition_id] = None
    for partition_dir in Folder(store.spark, f"{store.path}/{output_dir}").names(
        "part=*"
    ):
        if folders[partition_id := int(partition_dir.removeprefix("part="))]:
            raise ValueError(
                f"An update of {table.name} gave rows for keys that it had not announced"
            )
        folders[partition_id] = f"{output_dir}/{partition_dir}"
    return {table.name: folders}


def upsert(store: Store, table: Table, changes: DataFrame) -> Change:
    """Insert or replace rows by key. ``changes`` must contain complete rows, at most one per key."""

    def pack_rows(df: DataFrame, alias: str) -> DataFrame:
        return table.conform(df).select(*table.key, struct("*").alias(alias))

    def merge(existing: DataFrame) -> DataFrame:
        joined = pack_rows(existing, "old").join(
            pack_rows(changes, "new"), list(table.key), "full"
        )
        return joined.select(coalesce("new", "old").alias("row")).select("row.*")

    return update(store, table, changes, merge)


def _partition_id_expr(table: Table, count: int) -> Column:
    key_sql = ", ".join(
        f"CAST({column} AS {table.types[column]})" for column in table.key
    )
    return expr(f"pmod(xxhash64({key_sql}), {count})")


def _find_matching_partitions(
    store: Store, table: Table, keys: DataFrame
) -> dict[int, str | None]:
    """Map each matching partition ID to its directory. Only partition IDs are collected to the driver."""
    folders = store.base_folders(table)
    if len(folders) < 2:
        return dict(enumerate(folders))
    return {
        partition_id: folders[partition_id]
        for (partition_id,) in keys.select(_partition_id_expr(table, len(folders)))
        .distinct()
        .collect()
    }


def _read(store: Store, table: Table, partitions: dict[int, str | None]) -> DataFrame:
    return table.read(store.spark, *filter(None, partitions.values()))
