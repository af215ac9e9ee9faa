"""Joins that keep partitions balanced when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr, monotonically_increasing_id

from postsieve.operators.broadcasts import SMALL_TABLE_ROWS
from postsieve.scratch import materialize

SALTS = 64


class SaltedGroups:
    """Aggregates rows by key and joins the result back, using salting to spread each key across tasks.

    Adaptive query execution (AQE) cannot split a skewed join whose other side comes directly from an aggregate, and a
    window would be just as skewed. Instead, each row gets one of 64 salts. The aggregate records its key's salts in a
    bitmask and is replicated only for those: once for a rare key, 64 times for a hot key. Both sides of the join are
    then plain shuffles, which AQE can split further. Neither side is ever broadcast, because Spark's size estimates
    ignore ``explode`` and can be too low by orders of magnitude.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str], spread_by: str):
        """Salt ``df`` by hashing ``spread_by``, a column whose values vary within a key. ``df`` is read twice."""
        self._keys = list(keys)
        self._rows = df.withColumn(
            "_salt", expr(f"int(pmod(xxhash64({spread_by}), {SALTS}))")
        )

    def agg(self, *aggregates: Column, by: Sequence[str] = ()) -> DataFrame:
        """Aggregate to one row per key. The result may be filtered or extended before ``join``, but keep its columns.

        ``by`` adds grouping columns. In that case the result must be re-aggregated by key, including ``all_salts``.
        """
        return self._rows.groupBy(*self._keys, *by).agg(
            expr("bit_or(shiftleft(1L, _salt)) AS _salts"), *aggregates
        )

    @staticmethod
    def all_salts() -> Column:
        return bit_or("_salts").alias("_salts")

    def join(self, aggregated: DataFrame, how: str = "inner") -> DataFrame:
        """Join the per-key aggregates back to the original rows."""
        exploded = aggregated.selectExpr(
            "*", f"explode(sequence(0, {SALTS - 1})) AS _salt"
        )
        replicated = exploded.where("getbit(_salts, _salt) = 1")
        return self._rows.join(
            replicated.hint("merge"), [*self._keys, "_salt"], how
        ).drop("_salt", "_salts")


def salted_lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    spread_by: str,
    how: str = "inner",
) -> DataFrame:
    """Join a DataFrame that may have hot keys to a lookup table with at most one row per key."""
    groups = SaltedGroups(df, keys, spread_by)
    return groups.join(groups.agg().join(lookup_table.hint("merge"), list(keys)), how)


def adaptive_lookup(
    df: DataFrame,
    lookup_table: DataFrame,
    keys: Sequence[str],
    spread_by: str | None = None,
    how: str = "inner",
    lookup_row_count: int | None = None,
) -> DataFrame:
    """Use a broadcast join if the lookup table is small, and ``salted_lookup`` otherwise.

    Size is judged by row count, so lookup rows should be narrow. They are counted unless ``lookup_row_count`` is given.
    To salt without ``spread_by``, ``df`` is materialized with row ids so that salts are the same on every read.
    """
    if (
        lookup_table.count() if lookup_row_count is None else lookup_row_count
    ) <= SMALL_TABLE_ROWS:
        return df.join(broadcast(lookup_table), list(keys), how)
    if spread_by:
        return salted_lookup(df, lookup_table, keys, spread_by, how)
    with_row_ids = materialize(df.withColumn("_row_id", monotonically_increasing_id()))
    return salted_lookup(with_row_ids, lookup_table, keys, "_row_id", how).drop(
        "_row_id"
    )
