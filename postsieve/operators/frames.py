"""DataFrame helpers shared across operators."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import when


def first_match(rules: Mapping[str, Column], default: Column | str) -> Column:
    """Build a CASE WHEN expression that returns the label of the first matching rule, or ``default``."""
    (label, condition), *rest = rules.items()
    case_expr = when(condition, label)
    for label, condition in rest:
        case_expr = case_expr.when(condition, label)
    return case_expr.otherwise(default)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def combine_single_rows(*dfs: DataFrame) -> DataFrame:
    """Combine DataFrames with at most one row each and disjoint column names into one row, without a join."""
    unioned = union_all(dfs)
    return unioned.selectExpr(
        *(f"any_value(`{name}`, true) AS `{name}`" for name in unioned.columns)
    )


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Prevent downstream filters from being pushed below expensive projections.

    Spark pushes a filter through a projection by inlining the projected expressions, which would repeat payload
    parsing or signature verification for every reference. Filters are not pushed past a non-deterministic column,
    so one is added, with an always-true predicate to stop it being optimized away. Unused columns are still pruned.
    """
    return (
        df.selectExpr("*", "spark_partition_id() AS _fence")
        .where("_fence >= 0")
        .drop("_fence")
    )
