import os
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from postsieve.llm import queries
from postsieve.llm.packing import (
    assemble_sequences,
    tokenize_and_chunk,
    assign_to_sequences,
    plan_slots,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    read_documents,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support.compare import collect_rows


def get_library_piece_counts(rows, tokenizer_file: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(f"{os.environ['TOKENIZER_DIR']}/{tokenizer_file}")
    pieces = Counter()
    for doc_id, text in rows:
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4"
        )
        for piece_index, start in enumerate(range(0, len(ids), capacity)):
            pieces[
                doc_id,
                piece_index,
                start,
                len(tokens := ids[start : start + capacity]),
                tokens.tobytes(),
            ] += 1
    return pieces


def get_sequential_bin_fills(lengths, capacity: int) -> list[int]:
    fills = []
    for length in sorted(lengths, reverse=True):
        best_fit = max(
            (fill for fill in fills if fill + length <= capacity), default=None
        )
        if best_fit is None:
            fills.append(length)
        else:
            fills[fills.index(best_fit)] += length
    return sorted(fills)


def get_contiguous_bin_fills(placements) -> list[int]:
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == end_offsets[sequence_id]
        end_offsets[sequence_id] += length
    assert list(end_offsets) == list(range(len(end_offsets)))
    return sorted(end_offsets.values())


@given(st.dictionaries(st.integers(1, 24), st.integers(1, 30)))
def test_histogram_plan_matches_sequential_best_fit(histogram):
    placements = [
        (
            slots.first_sequence + slot // slots.each,
            slots.first_offset + slot % slots.each * slots.length,
            slots.length,
        )
        for slots in plan_slots(histogram, 24)
        for slot in range(slots.count)
    ]
    assert Counter(length for *_, length in placements) == histogram
    assert get_contiguous_bin_fills(placements) == get_sequential_bin_fills(
        Counter(histogram).elements(), 24
    )


def test_plan_size_does_not_grow_with_corpus():
    assert (
        len(plan_slots({length: 10**12 // length for length in range(1, 2049)}, 2048))
        < 20_000
    )


@pytest.mark.parametrize(
    "name, by_word", [(queries.WORD_TOKENIZER, True), ("byte_bpe_50k.json", False)]
)
def test_chunking_matches_reference_tokenizer_on_edge_cases(make_docs, name, by_word):
    docs = with_conflicting_columns(make_docs(make_edge_case_documents()))
    pieces = tokenize_and_chunk(
        docs, queries.get_vocabulary_path(name), end_id=0, capacity=64, by_word=by_word
    )
    assert Counter(map(tuple, pieces.collect())) == get_library_piece_counts(
        make_edge_case_documents(), name, 64
    )


def test_skewed_lengths_with_ties_pack_without_gaps(spark, many_partitions):
    lengths = spark.range(2_000).selectExpr(
        "nullif(id % 50, 0) doc_id", "0 piece", "greatest(id % 17, 6) - 1 length"
    )
    pieces = lengths.selectExpr(
        "*", "binary(repeat(chr(64 + length), 4 * length)) AS tokens"
    )
    assigned_df = assign_to_sequences(with_conflicting_columns(pieces), capacity=16)
    rows = collect_rows(assigned_df)
    fills = get_contiguous_bin_fills(
        (row["sequence_id"], row["offset"], row["length"]) for row in rows
    )
    assert len(rows) == 2_000 and fills == get_sequential_bin_fills(
        [row["length"] for row in rows], 16
    )
    assert_conflicting_columns_preserved(rows[0])
    for sequence in assemble_sequences(assigned_df).collect():
        assert sequence.tokens == b"".join(
            bytes([64 + length]) * 4 * length for length in sequence.lengths
        )


def test_frequent_short_length_fills_gaps_across_many_plan_entries(
    spark, many_partitions
):
    lengths = [*range(130, 250), *[3] * 4_000]
    assert sum(slots.length == 3 for slots in plan_slots(Counter(lengths), 256)) > 100
    pieces = spark.createDataFrame(
        list(enumerate(lengths)), "doc_id bigint, length bigint"
    ).selectExpr("*", "0 piece")
    rows = assign_to_sequences(pieces, capacity=256).collect()
    assert sorted((row.doc_id, row.length) for row in rows) == list(enumerate(lengths))
    assert get_contiguous_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    ) == get_sequential_bin_fills(lengths, 256)


def test_rejects_pieces_with_invalid_length(spark):
    with pytest.raises(ValueError, match="2 pieces"):
        assign_to_sequences(
            spark.range(6).selectExpr("id AS doc_id", "0 AS piece", "id AS length"),
            capacity=4,
        )


def test_empty_input(make_docs):
    assert queries.build_packing_plan(make_docs([])).collect() == []


def test_query_on_sample_documents(spark, small_dir):
    rows = queries.best_fit_packing(spark, small_dir).collect()
    expected = get_library_piece_counts(
        read_documents(small_dir), queries.WORD_TOKENIZER, 2048
    )
    assert sorted(row[:5] for row in rows) == sorted(
        (*piece[:4], zlib.crc32(piece[4])) for piece in expected
    )
    fills = get_contiguous_bin_fills(
        (row.sequence_id, row.offset, row.length) for row in rows
    )
    assert fills == get_sequential_bin_fills([row.length for row in rows], 2048)
