import pytest

from postsieve.llm.row_removal import BITMAP_BITS, materialize_with_row_ids, remove_rows

NUM_FILES = 4
NUM_ROWS = NUM_FILES * (BITMAP_BITS + 100)


@pytest.fixture(scope="module")
def table(spark):
    return materialize_with_row_ids(spark.range(NUM_ROWS, numPartitions=NUM_FILES))


@pytest.mark.parametrize(
    "max_bitmaps", [100, 4, 1], ids=["at once", "in passes", "overflowing passes"]
)
def test_removes_only_specified_rows(table, max_bitmaps):
    to_remove_df = table.where("id % 7 IN (0, 1, 4)")
    remaining_df = remove_rows(table, to_remove_df.union(to_remove_df), max_bitmaps)
    assert remaining_df.columns == table.columns
    assert sorted(remaining_df.toArrow()["id"].to_pylist()) == [
        row for row in range(NUM_ROWS) if row % 7 not in (0, 1, 4)
    ]


def test_supports_removing_no_rows_or_all_rows(table):
    assert remove_rows(table, table.limit(0)).count() == NUM_ROWS
    assert remove_rows(table, table).count() == 0


def test_file_filter_prunes_scan(table):
    assert table.rdd.getNumPartitions() > 1
    assert table.where(f"file = {table.first().file}").rdd.getNumPartitions() == 1
