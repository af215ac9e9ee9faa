"""Prunes large candidate groups whose members overlap but miss the similarity threshold, e.g. due to boilerplate.

Tiled pairwise comparison is quadratic in group size, so the members of large groups are re-indexed by their rarest
features, using the exact prefix, length and positional filters of Xiao, Wang, Lin and Yu ("Efficient similarity joins
for near duplicate detection", 2008). Two sets that meet the threshold are always grouped under their rarest shared
feature, so no matching pair is lost.
"""

from collections.abc import Callable
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    col,
    count,
    desc,
    expr,
    lit,
    row_number,
    struct,
    xxhash64,
)

from postsieve.operators.skew import SaltedGroups, adaptive_lookup
from postsieve.scratch import materialize

# Tiling replicates a row about once per block in its group. Up to this many copies are cheaper than ranking features.
LARGE_GROUP_BLOCKS = 4

_MEMBER_COLUMNS = ("group", "node", "component", "weight")
# Sentinel component id for members that cannot match each other. Node ids are never negative.
_UNRELATED = -1


def prune_large_groups(
    members_df: DataFrame,
    with_features: Callable[[DataFrame], DataFrame],
    threshold: Fraction,
    block_weight: int,
) -> DataFrame:
    """Return ``group, node, component, weight`` rows that yield the same matches with fewer comparisons.

    Groups with more than ``LARGE_GROUP_BLOCKS`` blocks outside their largest component are regrouped, unless feature
    frequencies are too uniform for that to reduce the tiling cost. ``with_features`` adds a ``features`` array column
    to the nodes. In the result, ``component`` only indicates which members of a group need not be compared.
    """
    members_df = members_df.select(*_MEMBER_COLUMNS)
    large_groups_df = materialize(
        _estimate_tiling_costs(members_df, block_weight).where(
            col("blocks") > LARGE_GROUP_BLOCKS
        )
    )
    if not (baseline_cost := _sum_tiling_costs(large_groups_df)):
        return members_df

    flagged_df = adaptive_lookup(
        members_df,
        large_groups_df.select("group", "blocks"),
        ["group"],
        spread_by="node",
        how="left",
    )
    nodes_df = materialize(
        flagged_df.where("blocks IS NOT NULL")
        .select("node", "component", "weight")
        .distinct()
    )
    feature_sets_df = materialize(
        with_features(nodes_df).select(*nodes_df.columns, "features")
    )
    regrouped_df = _deduplicate_groups(
        _group_unlinkable_members(
            _apply_size_filter(_build_prefix_index(feature_sets_df, threshold))
        )
    )
    if (
        _sum_tiling_costs(_estimate_tiling_costs(regrouped_df, block_weight))
        >= baseline_cost
    ):
        return members_df
    return materialize(
        flagged_df.where("blocks IS NULL")
        .select(*_MEMBER_COLUMNS)
        .unionByName(regrouped_df)
    )


def _estimate_tiling_costs(members_df: DataFrame, block_weight: int) -> DataFrame:
    """Estimate each group's ``blocks`` outside its largest component and its tiling ``cost`` in shuffled weight."""
    components_df = members_df.groupBy("group", "component").agg(
        F.sum("weight").alias("weight")
    )
    num_blocks = ceil((F.sum("weight") - F.max("weight")) / block_weight)
    cost = num_blocks.cast("double") * F.sum("weight")
    return components_df.groupBy("group").agg(
        num_blocks.alias("blocks"), cost.alias("cost")
    )


def _sum_tiling_costs(costs_df: DataFrame) -> float:
    return costs_df.agg(F.sum("cost")).first()[0] or 0.0


def _build_prefix_index(feature_sets_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Index each node by every feature that could be the rarest one it shares with a matching node.

    Their overlap is then at most ``rest``, which counts that feature and all more frequent ones. ``reach`` is the
    largest candidate set size for which that overlap still meets the threshold.
    """
    postings = SaltedGroups(
        feature_sets_df.selectExpr("node", "explode(features) AS group"),
        ["group"],
        spread_by="node",
    )
    shared_features_df = postings.join(
        postings.agg(count("*").alias("frequency")).where("frequency > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "group")
    )
    sizes_df = feature_sets_df.selectExpr(
        "* EXCEPT (features)", "bigint(size(features)) AS size"
    )
    ranked_df = shared_features_df.withColumn(
        "rest", frequency_rank.cast("bigint")
    ).join(sizes_df.hint("merge"), "node")
    numerator, denominator = threshold.as_integer_ratio()
    max_candidate_size = expr(
        f"rest * {numerator + denominator} DIV {numerator} - size AS reach"
    )
    return materialize(
        ranked_df.where(f"rest * {denominator} >= size * {numerator}").select(
            *_MEMBER_COLUMNS, "size", max_candidate_size
        )
    )


def _apply_size_filter(prefix_index_df: DataFrame) -> DataFrame:
    """Drop single-component groups, and members whose size bounds rule out every match in their group."""
    groups = SaltedGroups(prefix_index_df, ["group"], spread_by="node")
    has_multiple_components = (F.min("component") < F.max("component")).alias("mixed")
    bounds_df = groups.agg(
        F.min("size").alias("smallest"),
        F.max("reach").alias("farthest"),
        has_multiple_components,
    ).where("mixed")
    filtered_df = groups.join(bounds_df).where("reach >= smallest AND size <= farthest")
    return materialize(
        filtered_df.select(*_MEMBER_COLUMNS, expr("reach < size AS needs_smaller"))
    )


def _group_unlinkable_members(members_df: DataFrame) -> DataFrame:
    """Treat members that can only match smaller sets as one component, since they cannot match each other.

    This applies only if their combined weight exceeds that of the group's largest component.
    """
    groups = SaltedGroups(members_df, ["group"], spread_by="node")
    unlinkable_weight = expr("sum(IF(needs_smaller, weight, 0)) AS needy")
    merge_flags_df = (
        groups.agg(F.sum("weight").alias("total"), unlinkable_weight, by=["component"])
        .groupBy("group")
        .agg(groups.all_salts(), (F.sum("needy") > F.max("total")).alias("pays"))
    )
    component = expr(f"IF(pays AND needs_smaller, {_UNRELATED}, component)")
    return materialize(
        groups.join(merge_flags_df)
        .withColumn("component", component)
        .select(*_MEMBER_COLUMNS)
    )


def _deduplicate_groups(members_df: DataFrame) -> DataFrame:
    """Deduplicate groups by a 128-bit hash of their members. A shared passage produces many identical groups."""
    groups = SaltedGroups(members_df, ["group"], spread_by="node")
    digest = struct(
        *(bit_xor(xxhash64(lit(seed), "node", "component")) for seed in range(2))
    )
    groups_by_digest = groups.agg(digest.alias("digest")).groupBy("digest")
    unique_groups_df = groups_by_digest.agg(
        F.min("group").alias("group"), groups.all_salts()
    ).drop("digest")
    return materialize(groups.join(unique_groups_df))
