import hashlib
import re
from collections import defaultdict

import pytest

from postsieve.llm import queries, queries_sql
from postsieve.llm.exact_dedup import (
    drop_exact_duplicates,
    mark_exact_duplicates,
    drop_exact_duplicates_by_bitmap,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_documents,
    make_edge_case_documents,
    get_physical_plan,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows, run_sql

DUPLICATE_DOCS = [
    (3, "a b"),
    (2, "ab"),
    (5, " a\tb"),
    (4, "a\r\nb"),
    (None, "a  b"),
    (6, "A b"),
    (7, "a\u00a0b"),
]


def test_query_matches_sql(spark, sample_dir):
    assert_same_rows(
        queries.exact_duplicates(spark, sample_dir),
        run_sql(queries_sql.EXACT_DUPLICATES, sample_dir),
    )


def test_query_matches_python_reference(spark, small_dir):
    groups, expected = defaultdict(list), []
    for doc_id, text in read_documents(small_dir):
        groups[hashlib.sha256("".join(split_words(text)).encode()).hexdigest()].append(
            (-len(text or ""), doc_id)
        )
    for digest, group in groups.items():
        expected += [
            (doc_id, min(group)[1], len(group), doc_id == min(group)[1], digest)
            for _, doc_id in group
        ]
    assert sorted(
        map(tuple, queries.exact_duplicates(spark, small_dir).collect())
    ) == sorted(expected)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(make_docs):
    marked_rows = mark_exact_duplicates(
        with_conflicting_columns(make_docs(DUPLICATE_DOCS + make_edge_case_documents()))
    ).collect()
    actual = [row[:4] for row in marked_rows]
    assert len(marked_rows) == len(DUPLICATE_DOCS + make_edge_case_documents())
    assert {
        (2, 4, 5, False),
        (4, 4, 5, True),
        (None, 4, 5, False),
        (6, 6, 1, True),
        (7, 7, 1, True),
    } <= set(actual)
    assert {(9000, 9002, 4, False), (9002, 9002, 4, True)} <= set(actual)
    assert {(9006, 9006, 2, True), (9006, 9006, 2, False)} <= set(actual)
    assert sorted(row.text_sha256 for row in marked_rows if row.kept) == sorted(
        {row.text_sha256 for row in marked_rows}
    )


def test_drop_returns_rows_marked_kept_with_all_columns(make_docs):
    docs = with_conflicting_columns(
        make_docs(
            DUPLICATE_DOCS
            + make_edge_case_documents()
            + [(doc_id, "hot") for doc_id in range(100, 900)]
        )
    )
    deduped_rows = collect_rows(drop_exact_duplicates(docs))
    assert list(deduped_rows[0]) == docs.columns
    assert_conflicting_columns_preserved(deduped_rows[0])
    expected_ids = mark_exact_duplicates(docs).where("kept").select("doc_id")
    assert_same_rows([{"doc_id": row["doc_id"]} for row in deduped_rows], expected_ids)


@pytest.mark.parametrize("max_blocks", [1 << 20, 1])
def test_bitmap_dedup_keeps_same_rows_regardless_of_filter_saturation(
    make_docs, max_blocks
):
    docs = with_conflicting_columns(
        make_docs(
            DUPLICATE_DOCS
            + make_edge_case_documents()
            + [(doc_id, "hot") for doc_id in range(100, 900)]
        )
    )
    deduped_df = drop_exact_duplicates_by_bitmap(docs, max_blocks)
    assert deduped_df.columns == docs.columns
    assert_same_rows(deduped_df, drop_exact_duplicates(docs))


def test_bitmap_dedup_does_not_shuffle_text_with_saturated_filter(
    spark, small_dir, capsys
):
    plan = get_physical_plan(
        drop_exact_duplicates_by_bitmap(
            queries.read_documents(spark, small_dir), max_blocks=1
        ),
        capsys,
    )
    assert not re.search("Exchange hashpartitioning|Python|Arrow", plan)


def test_empty_input(make_docs):
    assert drop_exact_duplicates_by_bitmap(make_docs([])).collect() == []
    assert (
        mark_exact_duplicates(make_docs([])).collect()
        == drop_exact_duplicates(make_docs([])).collect()
        == []
    )


def test_plan_shuffles_only_candidates_and_has_no_python_udfs(spark, small_dir, capsys):
    plan = get_physical_plan(
        drop_exact_duplicates(queries.read_documents(spark, small_dir)), capsys
    )
    assert len(re.findall(r"Exchange hashpartitioning\(digest", plan)) == 1
    assert "partial_min_by" in plan and not re.search("Python|Arrow", plan)
