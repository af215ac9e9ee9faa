"""Detects runs (maximal repetitions) of words, which are typical of spam and looping text generators.

A run has a minimal period ``q``, spans at least two periods, and cannot be extended. Runs of all periods are found
in one pass, similar to Kruskal's algorithm. Adjacent suffix array entries form edges weighted by their longest common
prefix (LCP), and disjoint sets of suffixes are merged along them in descending weight order. Each set keeps its text
positions sorted. When a merge at weight ``w`` makes two positions adjacent that are ``q <= w`` words apart, the
``q + w`` words starting at the first have period ``q`` and cannot be extended to the right. The period is minimal,
since otherwise a third position would lie between the two.

Documents are processed independently, so no shuffle is needed.
"""

from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import chain
from math import inf
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from postsieve.functions.sliced import sliced_udf
from postsieve.llm.arrays import (
    Ragged,
    get_run_offsets,
    mark_run_starts,
    build_struct_array,
)
from postsieve.llm.columns import nest_row, unnest_row
from postsieve.llm.words import DictionaryEncodedWords, split_words
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

MIN_RUN_WORDS = 12

_FOUND = "struct<runs: array<struct<start: bigint, length: bigint, period: bigint>>, collapsed: string>"
# Bytes of text per slice, sized so that suffix sorting fits in the CPU cache.
_SLICE_BYTES = 1 << 19
# A block of a sorted set is split when it reaches twice this many positions.
_BLOCK_POSITIONS = 512
_FIRST = itemgetter(0)


def find_runs(docs: DataFrame, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Add the ``runs`` of at least ``min_words`` words in each ``text``, and the ``collapsed`` text without repeats.

    Words are split on ASCII whitespace, compared exactly, and indexed from 0. ``runs`` lists ``start, length, period``
    sorted by start and then period; runs may overlap and nest. ``collapsed`` drops every word that falls after the
    first period of a run and joins the remaining words with single spaces.

    Null or blank text has no runs and collapses to ''. Texts of any length are searched in full, using memory
    proportional to their word count. Duplicate rows are preserved, and empty input produces empty output.
    """
    if min_words < 2:
        raise ValueError(f"A run has at least two words, not {min_words}")
    runs_udf = sliced_udf(
        partial(_find_and_collapse_runs, min_words=min_words), _FOUND, _SLICE_BYTES
    )
    return unnest_row(
        nest_row(docs, found=runs_udf("text")).select("row", "found.*"),
        "runs",
        "collapsed",
    )


def find_sequence_runs(sequences: Ragged, min_length: int) -> np.ndarray:
    """Return sorted (sequence, start, length, period) rows for all runs in sequences of non-negative integers."""
    # Give each sequence a disjoint alphabet, with the smallest symbol as its end sentinel, so matches stay within it.
    sentinels = np.arange(len(sequences)) * (int(sequences.values.max(initial=0)) + 2)
    symbols = np.insert(
        np.repeat(sentinels + 1, sequences.lengths) + sequences.values,
        sequences.offsets[1:],
        sentinels,
    )

    # A run shifted by one period matches itself for at least half its length, so edges with a shorter LCP are skipped.
    edges = _iter_adjacent_suffixes(symbols, least_shared=(min_length + 1) // 2)
    text = memoryview(symbols)
    maximal_runs = sorted(
        (start, period, period + lcp)
        for start, period, lcp in _iter_run_candidates(edges)
        if text[start - 1] != text[start + period - 1] and period + lcp >= min_length
    )
    starts, periods, lengths = np.array(maximal_runs, np.int64).reshape(-1, 3).T
    sequence_starts = sequences.offsets[:-1] + np.arange(len(sequences))
    sequence_indices = np.searchsorted(sequence_starts, starts, "right") - 1
    return np.column_stack(
        [sequence_indices, starts - sequence_starts[sequence_indices], lengths, periods]
    )


def _find_and_collapse_runs(texts: pa.Array, min_words: int) -> pa.Array:
    words = split_words(texts)
    doc_indices, starts, lengths, periods = find_sequence_runs(words.codes, min_words).T
    offsets = pa.array(
        np.searchsorted(doc_indices, np.arange(len(texts) + 1)), pa.int32()
    )
    runs = pa.ListArray.from_arrays(
        offsets, build_struct_array(start=starts, length=lengths, period=periods)
    )
    flat_starts = words.codes.offsets[doc_indices] + starts
    return build_struct_array(
        runs=runs,
        collapsed=_join_words_outside_spans(
            words, flat_starts + periods, flat_starts + lengths
        ),
    )


def _join_words_outside_spans(
    words: DictionaryEncodedWords, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Join each text's words that lie outside the spans. Spans index the flattened word array and may overlap."""
    size = len(words.codes.values) + 1
    coverage = np.cumsum(
        np.bincount(starts, minlength=size) - np.bincount(ends, minlength=size)
    )
    uncovered = words.codes.where(coverage[:-1] == 0)
    decoded = words.distinct.cast(pa.string()).take(uncovered.values)
    return pc.binary_join(
        pa.ListArray.from_arrays(pa.array(uncovered.offsets, pa.int32()), decoded), " "
    )


def _rank_suffixes(
    symbols: np.ndarray, least_shared: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix ranks and a superset of the positions whose first ``least_shared`` symbols occur more than once.

    Uses prefix doubling. A suffix is no longer sorted once its rank is unique, which takes two or three steps in prose.
    """
    ranks = np.zeros(len(symbols), np.int64)
    tied = candidates = np.arange(len(symbols))
    keys, width = symbols, 1
    while len(tied):
        order = keys.argsort()
        tied = tied[order]
        is_group_start = mark_run_starts(keys[order])
        ranks[tied] += get_run_offsets(mark_run_starts(ranks[tied])) - get_run_offsets(
            is_group_start
        )
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        if width <= least_shared:
            candidates = tied
        keys = ranks[tied] * len(symbols) + ranks[tied + width]
        width = 2 * width
    return ranks, np.sort(candidates)


def _iter_adjacent_suffixes(
    symbols: np.ndarray, least_shared: int
) -> Iterator[tuple[int, int, int]]:
    """Iterate over (LCP, position, neighbour) for adjacent suffixes with LCP >= ``least_shared``, longest first.

    LCPs are computed in text order, where each is at most one less than the previous (Kasai et al., 2001).
    """
    ranks, positions = _rank_suffixes(symbols, least_shared)
    suffix_array = np.empty_like(ranks)
    suffix_array[ranks] = np.arange(len(ranks))
    neighbours = suffix_array[ranks[positions] - 1]

    def iter_lcp_lengths(text: memoryview) -> Iterator[int]:
        match_end = 0
        for position, neighbour in zip(memoryview(positions), memoryview(neighbours)):
            match_end = max(match_end, position)
            shift = neighbour - position
            while text[match_end] == text[match_end + shift]:
                match_end += 1
            yield match_end - position

    lcp = np.fromiter(iter_lcp_lengths(memoryview(symbols)), np.int64, len(positions))
    descending_order = np.argsort(-lcp, kind="stable")[
        : np.count_nonzero(lcp >= least_shared)
    ]
    return zip(
        *(
            memoryview(column[descending_order])
            for column in (lcp, positions, neighbours)
        )
    )


class _SortedPositionSet:
    """A sorted set stored in blocks, so an insertion only shifts the entries of one block."""

    __slots__ = ("blocks", "size")

    def __init__(self, position: int):
        self.blocks, self.size = [[position]], 1

    def insert(self, position: int) -> tuple[float, float]:
        """Insert a new position and return its predecessor and successor, or -inf and inf where they are missing."""
        blocks = self.blocks
        next_block = bisect_left(blocks, position, 1, key=_FIRST)
        block = blocks[next_block - 1]
        index = bisect_left(block, position)
        predecessor = block[index - 1] if index else -inf
        successor = (
            block[index]
            if index < len(block)
            else blocks[next_block][0] if next_block < len(blocks) else inf
        )
        block.insert(index, position)
        self.size += 1
        if len(block) == 2 * _BLOCK_POSITIONS:
            blocks.insert(next_block, block[_BLOCK_POSITIONS:])
            del block[_BLOCK_POSITIONS:]
        return predecessor, successor


def _iter_run_candidates(
    edges: Iterator[tuple[int, int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Merge sets along the edges and yield (start, period, LCP) for newly adjacent positions at most LCP apart.

    Each position maps directly to its set. Union by size ensures that a position moves only O(log n) times. Two
    positions are newly adjacent unless both come from the smaller set.
    """
    set_by_position: dict[int, _SortedPositionSet] = {}
    for lcp, left, right in edges:
        small = set_by_position.get(left) or set_by_position.setdefault(
            left, _SortedPositionSet(left)
        )
        large = set_by_position.get(right) or set_by_position.setdefault(
            right, _SortedPositionSet(right)
        )
        if small.size > large.size:
            small, large = large, small
        to_merge = chain.from_iterable(small.blocks)
        prev_position, position = -inf, next(to_merge)
        while position < inf:
            next_position = next(to_merge, inf)
            predecessor, successor = large.insert(position)
            set_by_position[position] = large
            if predecessor > prev_position and position - predecessor <= lcp:
                yield predecessor, position - predecessor, lcp
            if successor < next_position and successor - position <= lcp:
                yield position, successor - position, lcp
            prev_position, position = position, next_position
