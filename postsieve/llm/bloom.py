"""Blocked Bloom filters, built by aggregation and probed with a broadcast join, using only built-in functions.

A key's 64-bit hash selects one block, a 64-bit word, and sets one bit in each of its three lanes, so a probe is a
single lookup (Putze, Sanders and Singler, "Cache-, hash- and space-efficient Bloom filters", 2007). A filter is
stored as a DataFrame of its non-empty blocks, capped at ``max_blocks`` rows to bound the broadcast size. Exceeding
its capacity raises the false positive rate but never causes false negatives.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    broadcast,
    col,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from postsieve.scratch import materialize

LANES = 3
LANE_BITS = 21
MAX_BLOCKS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    blocks: DataFrame
    size: int

    def split(self, df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """Split rows into possible matches and definite non-matches on ``key``, without a shuffle."""
        mask = _build_bit_mask(key)
        probed_df = df.join(
            broadcast(self.blocks), _block(key, self.size) == col("_block"), "left"
        )
        might_contain = zeroifnull("_bits").bitwiseAND(mask) == mask
        return probed_df.where(might_contain).drop("_block", "_bits"), probed_df.where(
            ~might_contain
        ).drop("_block", "_bits")


def build_bloom_filter(
    df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a filter of all keys, with a false positive rate of up to 1% within capacity. Scans the input twice."""
    num_blocks = min(
        _next_power_of_two(df.count() // 4), _next_power_of_two(max_blocks // 2 + 1)
    )
    blocks_df = df.groupBy(_block(key, num_blocks).alias("_block")).agg(
        bit_or(_build_bit_mask(key)).alias("_bits")
    )
    return BloomFilter(materialize(blocks_df), num_blocks)


def build_duplicate_key_filter(
    df: DataFrame, key: str, row_count: int, max_blocks: int = MAX_BLOCKS
) -> BloomFilter:
    """Build a filter of duplicate keys, with a false positive rate of a few percent.

    All keys are inserted into an initial filter, which stays distributed. The bits set at least twice form the
    final filter, which is folded down to the required size. Three mergeable aggregates identify them: a bit in the
    OR of a block's masks but not in their XOR was set an even number of times, and the sum of the masks shows
    whether any bit was set more than twice, in which case all set bits in the block are treated as duplicates.
    """
    initial_num_blocks = _next_power_of_two(row_count)
    mask = _build_bit_mask(key)
    sum_type = "decimal(28, 0)"
    block_stats_df = df.groupBy(_block(key, initial_num_blocks).alias("_block")).agg(
        bit_or(mask).alias("seen"),
        bit_xor(mask).alias("odd"),
        F.sum(mask.cast(sum_type)).alias("total"),
    )
    seen_bits = col("seen")
    even_bits = col("seen").bitwiseXOR(col("odd"))
    duplicate_bits = when(
        col("total") == seen_bits.cast(sum_type) + even_bits.cast(sum_type), even_bits
    ).otherwise(seen_bits)
    duplicate_blocks_df = materialize(
        block_stats_df.select("_block", duplicate_bits.alias("_bits")).where(
            bit_count("_bits") >= LANES
        )
    )

    num_blocks = min(
        _next_power_of_two(duplicate_blocks_df.count()),
        initial_num_blocks,
        _next_power_of_two(max_blocks // 2 + 1),
    )
    folded_df = duplicate_blocks_df.groupBy(
        (col("_block") % num_blocks).alias("_block")
    ).agg(bit_or("_bits").alias("_bits"))
    return BloomFilter(folded_df, num_blocks)


def _next_power_of_two(n: int) -> int:
    return 1 << max(n - 1, 0).bit_length()


def _block(key: str, num_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(num_blocks))


def _build_bit_mask(key: str) -> Column:
    bit_positions = (
        f"{lane * LANE_BITS} + int(pmod(xxhash64(`{key}`, {lane}), {LANE_BITS}))"
        for lane in range(LANES)
    )
    return expr(" | ".join(f"shiftleft(1L, {position})" for position in bit_positions))
