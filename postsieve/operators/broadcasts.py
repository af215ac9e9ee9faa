"""Broadcast join helpers that bound the broadcast size with a row count or a fixed-size Bloom filter."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_or, bitwise_not, broadcast, col, expr

SMALL_TABLE_ROWS = 500_000
FILTER_WORDS = 1 << 21


def broadcast_if_small(df: DataFrame, max_rows: int = SMALL_TABLE_ROWS) -> DataFrame:
    """Hint a broadcast or sort-merge join based on the row count. Assumes narrow rows.

    Spark's own estimate uses file sizes, which do not account for compression or exploded rows.
    """
    return df.hint("broadcast" if df.count() <= max_rows else "merge")


def build_bloom_filter(
    batch: DataFrame, *key_columns: str, words: int = FILTER_WORDS
) -> Callable[..., DataFrame]:
    """Return a function that prefilters a large table before a join, dropping rows whose key is not in ``batch``.

    Each key sets three bits in one of ``words`` 64-bit words. The nonzero words are broadcast, so the large table is
    scanned but little of it is shuffled. The false positive rate is 1% for a batch of 8 million distinct keys and
    15% for 32 million, so the exact join is still required. Pass "left_anti" as the function's second argument to
    get the dropped rows instead.
    """
    key_sql = ", ".join(key_columns)
    word_index = expr(f"pmod(xxhash64({key_sql}), {words})")
    bitmask = expr(
        " | ".join(
            f"shiftleft(1L, shiftright(hash({key_sql}), {shift}))"
            for shift in (0, 6, 12)
        )
    )
    bitset = broadcast(
        batch.groupBy(word_index.alias("_word")).agg(bit_or(bitmask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        bitmask.bitwiseAND(bitwise_not("_bits")) == 0
    )
    return lambda df, how="left_semi": df.join(bitset, might_contain, how)
