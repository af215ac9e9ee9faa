import pytest

from postsieve.llm.bloom import build_bloom_filter, build_duplicate_key_filter


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    candidates_df, unmatched_df = build_bloom_filter(spark.range(4_000), "id").split(
        spark.range(24_000), "id"
    )
    candidate_ids = {row.id for row in candidates_df.collect()}
    assert candidate_ids >= set(range(4_000))
    assert len(candidate_ids) < 4_000 + 0.015 * 20_000
    assert unmatched_df.count() == 24_000 - len(candidate_ids)


@pytest.mark.parametrize(
    "max_blocks, most_false_positives", [(1 << 20, 2_000), (5, 20_000)]
)
def test_duplicate_key_filter_matches_all_duplicates(
    spark, max_blocks, most_false_positives
):
    df = spark.range(21_000).selectExpr(
        "id", "explode(sequence(0, IF(id < 1000, 1 + id % 7, 0)))"
    )
    duplicate_filter = build_duplicate_key_filter(df, "id", 25_000, max_blocks)
    candidate_ids = {row.id for row in duplicate_filter.split(df, "id")[0].collect()}
    assert candidate_ids >= set(range(1_000))
    assert len(candidate_ids) <= 1_000 + most_false_positives
    assert duplicate_filter.blocks.count() <= max_blocks
