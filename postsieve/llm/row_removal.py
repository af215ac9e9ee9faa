"""Removes specified rows from a table with large rows without shuffling it, using only built-in functions.

The rows to remove are encoded as bitmaps, with one bit per table row, and broadcast. If there are too many bitmaps,
the table's files are processed in multiple passes, each using only the bitmaps for its files.
"""

from math import ceil

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    expr,
    monotonically_increasing_id,
)

from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.frames import union_all
from postsieve.scratch import materialize

# The fixed size of Spark's bitmaps.
BITMAP_BITS = 1 << 15
# This many bitmaps take 64 MB and cover up to 537 million rows.
MAX_BITMAPS = 1 << 14


def materialize_with_row_ids(df: DataFrame) -> DataFrame:
    """Materialize the rows with a ``row_id`` and a numeric ``file`` id, both stable across reads."""
    materialized = materialize(df.withColumn("row_id", monotonically_increasing_id()))
    return materialized.withColumn("file", F.hash("_metadata.file_name"))


def remove_rows(
    table: DataFrame, rows_to_remove: DataFrame, max_bitmaps: int = MAX_BITMAPS
) -> DataFrame:
    """Anti-join a table from ``materialize_with_row_ids`` with ``rows_to_remove`` on ``file, row_id``.

    Each broadcast has at most ``max_bitmaps`` rows. Passes target half that limit; a pass that still exceeds the limit
    falls back to a shuffle join.
    """
    bitmap = bitmap_construct_agg(col("row_id") % BITMAP_BITS).alias("_bitmap")
    bitmaps = materialize(
        _with_bitmap_index(rows_to_remove).groupBy("file", "_stretch").agg(bitmap)
    )
    if (n_bitmaps := bitmaps.count()) <= max_bitmaps:
        return _filter_by_bitmaps(table, broadcast(bitmaps))

    n_passes = ceil(2 * n_bitmaps / max_bitmaps)
    predicates = (
        f"pmod(file, {n_passes}) = {pass_index}" for pass_index in range(n_passes)
    )
    parts = (
        _filter_by_bitmaps(
            table.where(predicate),
            broadcast_if_small(bitmaps.where(predicate), max_bitmaps),
        )
        for predicate in predicates
    )
    return union_all([materialize(part) for part in parts])


def _with_bitmap_index(df: DataFrame) -> DataFrame:
    return df.withColumn("_stretch", expr(f"row_id DIV {BITMAP_BITS}"))


def _filter_by_bitmaps(table: DataFrame, bitmaps: DataFrame) -> DataFrame:
    byte_expr = f"int(conv(hex(substring(_bitmap, int(row_id % {BITMAP_BITS} DIV 8) + 1, 1)), 16, 10))"
    joined = _with_bitmap_index(table).join(bitmaps, ["file", "_stretch"], "left")
    return joined.where(
        f"_bitmap IS NULL OR getbit({byte_expr}, int(row_id % 8)) = 0"
    ).select(*table.columns)
