"""Running totals, row numbering and top-N selection for groups of any size."""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    zeroifnull,
)

from postsieve.operators.skew import adaptive_lookup
from postsieve.scratch import checkpoint
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# For limits up to this size, Spark takes the top N rows of each partition before the shuffle.
SMALL_LIMIT = 1000

Order = Sequence[Column | str]


def check_limit(limit: int | None) -> None:
    if limit is not None and limit < 0:
        raise ValueError(f"A limit cannot be negative: {limit}")


def add_running_totals(
    df: DataFrame, order: Order, totals: Mapping[str, str], within: str | None = None
) -> DataFrame:
    """Add cumulative sums, like ``sum() OVER (PARTITION BY within ORDER BY order)`` but safe for very large groups.

    ``totals`` maps each output column to the integer column it sums. ``order`` must be unique within a group, and
    ``within`` must not be null. Rows are shuffled once into sorted, evenly sized range partitions, so a large group
    spans several. Each partition computes local sums, then adds the group's total from the preceding partitions.
    """
    group_keys = [within] if within else []
    fields = ", ".join(f"{name}: bigint" for name in totals)
    cumsum_udf = arrow_udf(
        _cumsum_within_partition, f"struct<{fields}>"
    ).asNondeterministic()
    amounts = struct(
        *(
            zeroifnull(column).cast("bigint").alias(name)
            for name, column in totals.items()
        )
    )
    local_sums = cumsum_udf(col(within) if within else lit(0), amounts)
    partitioned = checkpoint(
        _range_partition_and_sort(df, [*group_keys, *order]).withColumn(
            "_sums", local_sums
        )
    )

    # Only a partition's last group can continue into the next, so both broadcasts are bounded by the partition count.
    boundary_rows = partitioned
    if within:
        last_groups = (
            partitioned.groupBy("_range")
            .agg(F.max(within).alias(within))
            .select(within)
        )
        boundary_rows = partitioned.join(broadcast(last_groups), within, "left_semi")
    preceding_window = _preceding_partitions_window(group_keys)
    offsets = boundary_rows.groupBy("_range", *group_keys).agg(
        *(
            F.sum(F.sum(column)).over(preceding_window).alias(f"_carried_{name}")
            for name, column in totals.items()
        )
    )

    sums = {
        name: col("_sums")[name] + zeroifnull(f"_carried_{name}") for name in totals
    }
    with_offsets = partitioned.join(broadcast(offsets), ["_range", *group_keys], "left")
    return with_offsets.withColumns(sums).select(*df.columns, *totals)


def number_rows(
    df: DataFrame, order: Order, limit: int | None = None, within: str | None = None
) -> DataFrame:
    """Add a 1-based row number, ``position``, within each group and keep the first ``limit`` rows per group."""
    check_limit(limit)
    if limit is None or limit > SMALL_LIMIT:
        numbered = _number_all_rows(df, order, within)
        return numbered if limit is None else numbered.where(col("position") <= limit)
    if within:
        window = Window.partitionBy(within).orderBy(*order)
    else:
        df = df.orderBy(*order).limit(limit)
        window = Window.orderBy(*order)
    top_rows = df.withColumn("position", row_number().over(window)).where(
        col("position") <= limit
    )
    return top_rows.withColumn("position", col("position").cast("bigint"))


def sort_and_limit(df: DataFrame, order: Order, limit: int | None = None) -> DataFrame:
    """Sort by ``order`` and apply an optional row ``limit``."""
    check_limit(limit)
    if limit is None:
        return df.orderBy(*order)
    if limit <= SMALL_LIMIT:
        return df.orderBy(*order).limit(limit)
    return number_rows(df, order, limit).orderBy("position").drop("position")


def exact_medians(
    frequencies: DataFrame, value: str, count: str, within: str
) -> DataFrame:
    """Compute each group's exact ``median`` from a frequency table with one row per group and ``value``.

    Unlike Spark's built-in ``median``, this does not load all of a group's values into one task's memory.
    """
    sizes = frequencies.groupBy(within).agg(F.sum(count).alias("size"))
    ranked = adaptive_lookup(
        add_running_totals(frequencies, [value], {"last_rank": count}, within),
        sizes,
        [within],
        value,
    )
    median_rows = ranked.where(
        f"2 * last_rank >= size AND 2 * (last_rank - {count}) <= size"
    )
    return median_rows.groupBy(within).agg(avg(value).alias("median"))


def _range_partition_and_sort(df: DataFrame, order: Order) -> DataFrame:
    return (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_range", spark_partition_id())
    )


def _preceding_partitions_window(group_keys: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_keys)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )


def _number_all_rows(df: DataFrame, order: Order, within: str | None) -> DataFrame:
    """Number the rows within each sorted range partition, then add a broadcast per-partition offset."""
    sorted_df = _range_partition_and_sort(df, [within, *order] if within else order)
    partitioned = checkpoint(
        sorted_df.withColumn("position", monotonically_increasing_id())
    )
    preceding_count = zeroifnull(
        F.sum(F.count("*")).over(_preceding_partitions_window([]))
    )
    offsets = partitioned.groupBy("_range").agg(
        (preceding_count + 1 - F.min("position")).alias("_shift")
    )
    numbered = partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, expr("position + _shift AS position")
    )
    if not within:
        return numbered
    group_offsets = numbered.groupBy(within).agg(
        (F.min("position") - 1).alias("_skipped")
    )
    with_group_offsets = adaptive_lookup(
        numbered, group_offsets, [within], spread_by="position"
    )
    return with_group_offsets.select(
        *df.columns, expr("position - _skipped AS position")
    )


def _cumsum_within_partition(
    batches: Iterator[tuple[pa.Array, pa.Array]],
) -> Iterator[pa.Array]:
    """Compute cumulative sums over one sorted partition, resetting at each group boundary."""
    last_group, carry = None, 0
    for groups, amounts in batches:
        values = np.stack([column.to_numpy() for column in amounts.flatten()])
        if last_group == groups[0]:
            values[:, 0] += carry
        is_new_group = pc.not_equal(groups[1:], groups[:-1]).to_numpy(
            zero_copy_only=False
        )
        group_starts = np.maximum.accumulate(
            np.append(0, is_new_group * np.arange(1, len(groups)))
        )
        sums = values.cumsum(axis=1)
        sums -= (sums - values)[:, group_starts]
        last_group, carry = groups[-1], sums[:, -1]
        yield pa.StructArray.from_arrays(list(sums), names=amounts.type.names)
