"""Tests that the helpers for large, skewed groups match standard window functions and joins."""

import statistics

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, row_number, spark_partition_id

from postsieve.operators.broadcasts import build_bloom_filter
from postsieve.operators.ordering import (
    exact_medians,
    sort_and_limit,
    number_rows,
    add_running_totals,
)
from postsieve.operators.skew import salted_lookup
from tests.support.compare import assert_same_rows

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame in which one hot key holds half the rows and so spans several range partitions."""
    return spark.range(3_000).selectExpr(
        "id", "IF(id % 2 = 0, 40, id % 97) AS key", "id * 37 % 11 AS amount"
    )


@pytest.mark.parametrize("within", ["key", None])
def test_running_totals_match_window_sum(skewed, within, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "70"})
    order_by = [desc("amount"), "id"]
    window = Window.partitionBy(within or lit(0)).orderBy(*order_by)
    expected_df = skewed.withColumn("total", F.sum("amount").over(window))
    assert_same_rows(
        add_running_totals(skewed, order_by, {"total": "amount"}, within), expected_df
    )


@pytest.mark.parametrize("within", ["key", None])
@pytest.mark.parametrize("limit", [None, 0, 3, 1_200])
def test_number_rows_matches_window_row_number(skewed, within, limit):
    window = Window.partitionBy(within or lit(0)).orderBy("amount", "id")
    numbered_df = skewed.withColumn("position", row_number().over(window))
    expected_df = (
        numbered_df if limit is None else numbered_df.where(col("position") <= limit)
    )
    assert_same_rows(number_rows(skewed, ["amount", "id"], limit, within), expected_df)


@pytest.mark.parametrize("limit", [None, 5, 1_200])
def test_sort_and_limit_returns_top_rows_in_order(skewed, limit):
    assert [
        row.id for row in sort_and_limit(skewed, [desc("id")], limit).collect()
    ] == list(range(2_999, -1, -1))[:limit]


def test_rejects_negative_limit(skewed):
    with pytest.raises(ValueError, match="negative"):
        number_rows(skewed, ["id"], -1)


def test_medians_from_frequencies(spark):
    groups = {
        "one": [7],
        "even": [1, 2, 4, 9],
        "odd": [1, 5, 9],
        "tied": [1, 3, 3, 3, 8, 8],
        "big": range(0, 2_000, 3),
    }
    rows = [(name, value) for name, values in groups.items() for value in values]
    values_df = spark.createDataFrame(rows, "name string, value long")
    medians_df = exact_medians(
        values_df.groupBy("name", "value").count(), "value", "count", within="name"
    )
    assert dict(medians_df.collect()) == {
        name: statistics.median(values) for name, values in groups.items()
    }


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_lookup_matches_join_and_distributes_hot_key(
    spark, configure, skewed, how
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(30, 200).selectExpr("id AS key", "-id AS answer")
    joined_df = salted_lookup(skewed, lookup_df, ["key"], spread_by="id", how=how)
    assert_same_rows(joined_df, skewed.join(lookup_df, "key", how))
    assert (
        max(
            row["count"]
            for row in joined_df.groupBy(spark_partition_id()).count().collect()
        )
        < 900
    )


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(1 << 21, 0), (1_000, 300), (250, 3_000)]
)
def test_bloom_filter_has_no_false_negatives_at_any_saturation(
    spark, words, most_let_through
):
    batch_df = spark.range(12_000).selectExpr("id % 4000 AS id")
    matched_ids = {
        row.id
        for row in build_bloom_filter(batch_df, "id", words=words)(
            spark.range(20_000)
        ).collect()
    }
    assert (
        matched_ids >= set(range(4_000))
        and len(matched_ids) <= 4_000 + most_let_through
    )
