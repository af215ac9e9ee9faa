"""Tests for periodic run detection. All texts are synthetic."""

import random
from bisect import bisect_left
from math import inf

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import periodic_runs, queries
from postsieve.llm.arrays import Ragged
from postsieve.llm.periodic_runs import find_runs, find_sequence_runs
from tests.llm import brute_force
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_documents,
    make_edge_case_documents,
    get_physical_plan,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support.compare import assert_same_rows, collect_rows

PHRASES = st.tuples(st.lists(st.integers(0, 2), max_size=7), st.integers(1, 6))
REPETITIVE_SEQUENCES = st.lists(PHRASES, max_size=6).map(
    lambda parts: [word for words, repeats in parts for word in words * repeats]
)


def assert_runs_are_exact(sequences, min_length):
    actual = find_sequence_runs(
        Ragged.from_lists(pa.array(sequences, pa.list_(pa.int32()))), min_length
    )
    expected = [
        [row, *run]
        for row, words in enumerate(sequences)
        for run in brute_force.find_periodic_runs(words, min_length)
    ]
    assert actual.tolist() == expected


@settings(max_examples=400, deadline=None)
@given(st.lists(REPETITIVE_SEQUENCES, max_size=4), st.sampled_from([2, 3, 7, 12, 17]))
def test_runs_match_brute_force_and_never_cross_documents(sequences, min_length):
    assert_runs_are_exact(sequences, min_length)


@pytest.mark.parametrize("block_positions", [1, 3, periodic_runs._BLOCK_POSITIONS])
@pytest.mark.parametrize("min_length", [2, 12])
def test_nested_runs_match_brute_force(monkeypatch, min_length, block_positions):
    monkeypatch.setattr(periodic_runs, "_BLOCK_POSITIONS", block_positions)
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [i.bit_count() % 2 for i in range(2048)]
    assert_runs_are_exact(
        [fibonacci, thue_morse, random.Random(1).choices((0, 1), k=3000)], min_length
    )


def test_sorted_set_insert_returns_neighbours_and_bounds_block_size():
    first, *rest = random.Random(2).sample(range(50_000), 10_000)
    positions = periodic_runs._SortedPositionSet(first)
    expected = [-inf, first, inf]
    for position in rest:
        expected.insert(index := bisect_left(expected, position), position)
        assert positions.insert(position) == (expected[index - 1], expected[index + 1])
    assert [position for block in positions.blocks for position in block] == expected[
        1:-1
    ]
    assert max(map(len, positions.blocks)) < 2 * periodic_runs._BLOCK_POSITIONS


def test_identical_runs_in_one_document_are_reported_separately():
    words = [word for separator in range(1, 1001) for word in [0] * 99 + [separator]]
    actual = find_sequence_runs(Ragged.from_lists(pa.array([words])), 12)
    assert actual.tolist() == [[0, start, 99, 1] for start in range(0, len(words), 100)]


def test_collapses_run_to_first_period(make_docs):
    expected_by_text = {
        "so " + "ha ho\tho\n" * 4 + "ha end": ([(1, 13, 3)], "so ha ho ho end"),
        "a " * 11: ([], " ".join("a" * 11)),
        "a " * 12: ([(0, 12, 1)], "a"),
        "a A " * 6: ([(0, 12, 2)], "a A"),
        ("x " * 12 + "y ") * 2: ([(0, 12, 1), (0, 26, 13), (13, 12, 1)], "x y"),
        None: ([], ""),
    }
    actual = find_runs(make_docs(list(enumerate(expected_by_text)))).collect()
    assert {
        row.text: (list(map(tuple, row.runs)), row.collapsed) for row in actual
    } == expected_by_text


def test_very_long_runs_with_short_and_long_periods(make_docs):
    text = generate_text(1, 40_000)
    actual = (
        find_runs(make_docs([(1, "again " * 300_000), (2, f"{text} {text} {text}")]))
        .orderBy("doc_id")
        .collect()
    )
    assert [list(map(tuple, row.runs)) for row in actual] == [
        [(0, 300_000, 1)],
        [(0, 120_000, 40_000)],
    ]
    assert [row.collapsed for row in actual] == ["again", text]


def test_summary_matches_brute_force_on_sample_and_edge_case_documents(
    make_docs, small_dir
):
    tied_runs_text = f"{'b ' * 12} {generate_text(2, 5)} {'c d ' * 6}"
    rows = [
        *read_documents(small_dir),
        *make_edge_case_documents(),
        (1, tied_runs_text),
        (1, tied_runs_text),
        (2, "é 😀 漢 " * 9),
    ]
    expected = [
        brute_force.summarize_runs(doc_id, split_words(text)) for doc_id, text in rows
    ]
    assert_same_rows(queries.summarize_periodic_runs(make_docs(rows)), expected)


def test_other_columns_pass_through_without_a_shuffle(make_docs, capsys):
    result_df = find_runs(
        with_conflicting_columns(make_docs([(1, "a a a")])).selectExpr(
            "*", "1 AS Runs", "2 AS found"
        ),
        2,
    )
    [row] = collect_rows(result_df)
    assert_conflicting_columns_preserved(row)
    assert (row["collapsed"], row["found"], "Runs" in row) == ("a", 2, False)
    plan = get_physical_plan(result_df, capsys)
    assert "Exchange" not in plan and plan.count("ArrowEvalPython") == 1


def test_empty_input_and_invalid_min_words(make_docs):
    assert queries.summarize_periodic_runs(make_docs([])).collect() == []
    with pytest.raises(ValueError):
        find_runs(make_docs([]), min_words=1)
