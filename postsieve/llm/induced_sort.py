"""External-memory induced suffix sorting with longest common prefix (LCP) lengths.

See Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external memory", 2013. A suffix is L-type if it
is larger than the next suffix and S-type if it is smaller. An S-type suffix that follows an L-type one is a leftmost
S-type (LMS) suffix. Given the sorted LMS suffixes, an ascending pass induces the order of the L-type suffixes, and a
descending pass then induces the order of the S-type ones. The LMS suffixes are sorted by ranking the LMS substrings
and recursively suffix-sorting the reduced text of ranks, which is at most half as long. LMS substrings are sorted
directly as strings if they fit in memory, and by the same two passes otherwise.

The suffix array is never materialized. Each pass uses a priority queue of (bucket and timestamp, position, LCP)
tuples that spills to disk, and streams its output to the next pass in blocks.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from postsieve.llm.arrays import get_run_offsets, mark_run_starts
from postsieve.llm.spill_queue import ITEM_BYTES, SpillQueue, SpillSpace
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

MAX_LENGTH = (1 << 31) - 1
MAX_DEPTH = (1 << 15) - 2
_UNKNOWN = -1
_MAX_BULK = 1 << 18


class Suffixes(NamedTuple):
    """A block of consecutive suffixes from a sorted stream. ``shared`` is each suffix's LCP with the previous one."""

    positions: np.ndarray
    shared: np.ndarray


def descending_suffixes(
    text: np.ndarray, depth: int, space: SpillSpace
) -> Iterator[Suffixes]:
    """Stream all suffixes of a symbol array in descending order, with LCP lengths capped at ``depth``."""
    if len(text) > MAX_LENGTH or not 0 < depth <= MAX_DEPTH:
        raise ValueError(f"Cannot sort {len(text)} symbols to depth {depth}")
    if not len(text):
        return iter(())
    l_suffixes = _run_induction_pass(
        text,
        _sort_lms_suffixes_descending(text, depth, space),
        depth,
        space,
        descending=False,
        emit="induced",
    )
    return _run_induction_pass(
        text, l_suffixes, depth, space, descending=True, emit="all"
    )


def _sort_lms_suffixes_descending(
    text: np.ndarray, depth: int, space: SpillSpace
) -> Iterator[Suffixes]:
    boundaries = space.concatenate(
        _find_lms_boundaries(text, space.block_items), np.int32
    )
    ranks, all_unique = _rank_lms_substrings(text, boundaries, space)
    prev_position = len(text)
    for block in (
        _sort_by_unique_rank(ranks, space)
        if all_unique
        else descending_suffixes(ranks, depth, space)
    ):
        positions = boundaries[block.positions].astype(np.int64)
        known_lcp = boundaries[block.positions + block.shared] - positions
        extra_lcp = _compute_lcp(
            text,
            _shift_right(positions, prev_position) + known_lcp,
            positions + known_lcp,
            depth - known_lcp,
        )
        yield Suffixes(positions, np.minimum(known_lcp + extra_lcp, depth))
        prev_position = positions[-1]


def _find_lms_boundaries(text: np.ndarray, block_size: int) -> Iterator[np.ndarray]:
    """Yield the LMS positions in blocks, followed by the text length as a sentinel."""
    run_starts = np.zeros(0, np.int64)
    for start in range(0, len(text), block_size):
        chunk = text[start : start + block_size + 1]
        run_starts = np.concatenate(
            [run_starts[-1:], start + 1 + np.flatnonzero(chunk[1:] != chunk[:-1])]
        )
        is_descent = text[run_starts] < text[run_starts - 1]
        yield run_starts[:-1][is_descent[:-1] & ~is_descent[1:]]
    yield np.array([len(text)])


def _rank_lms_substrings(
    text: np.ndarray, boundaries: np.ndarray, space: SpillSpace
) -> tuple[np.ndarray, bool]:
    """Return an order-preserving rank for each LMS substring, and whether all ranks are unique."""
    if len(text) * ITEM_BYTES <= space.memory_bytes:
        return _rank_lms_substrings_in_memory(text, boundaries)
    lms_positions = boundaries[:-1]
    block_size = space.block_items
    chunks = (
        lms_positions[start : start + block_size].astype(np.int64)
        for start in range(0, len(lms_positions), block_size)
    )
    l_suffixes = _run_induction_pass(
        text,
        (Suffixes(chunk, 0 * chunk) for chunk in chunks),
        0,
        space,
        descending=False,
        emit="induced",
    )

    ranks = space.zeros(len(lms_positions), np.int32)
    rank = len(lms_positions)
    prev_position = 0
    prev_length = 0
    for positions, _ in _run_induction_pass(
        text, l_suffixes, 0, space, descending=True, emit="valleys"
    ):
        lms_indices = boundaries.searchsorted(positions.astype(np.int32))
        lengths = boundaries[lms_indices + 1] - positions + 1
        max_lcp = np.where(lengths == _shift_right(lengths, prev_length), lengths, 0)
        is_new_rank = (
            _compute_lcp(
                text, _shift_right(positions, prev_position), positions, max_lcp
            )
            < lengths
        )
        ranks[lms_indices] = rank - np.cumsum(is_new_rank)
        rank = rank - np.count_nonzero(is_new_rank)
        prev_position = positions[-1]
        prev_length = lengths[-1]
    return ranks, rank == 0


def _rank_lms_substrings_in_memory(
    text: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, bool]:
    """Rank LMS substrings by packing their leading symbols into int64 sort keys, breaking ties on later symbols.

    A substring that is a prefix of a longer one sorts after it, since its last symbol is S-type where the longer
    one's is L-type.
    """
    symbols = np.zeros(len(text) + 1, np.uint32)
    symbols[:-1] = text - text.min()
    symbols[:-1] += 1
    end_marker = int(symbols.max()) + 1
    symbol_bits, offset = end_marker.bit_length(), 0
    ranks = np.zeros(len(boundaries) - 1, np.int32)
    tied = np.arange(len(boundaries) - 1, dtype=np.int32)
    while len(tied):
        keys = ranks[tied].astype(np.int64)
        starts = boundaries[tied]
        ends = boundaries[1:][tied]
        for _ in range((63 - int(keys.max()).bit_length()) // symbol_bits):
            next_symbols = np.where(
                starts + offset > ends,
                end_marker,
                symbols.take(starts + offset, mode="clip"),
            )
            keys <<= symbol_bits
            keys |= next_symbols
            offset += 1
        order = keys.argsort()
        tied = tied[order]
        is_new_rank = mark_run_starts(keys[order])
        ranks[tied] += get_run_offsets(mark_run_starts(ranks[tied])) - get_run_offsets(
            is_new_rank
        )
        tied = tied[
            ~(is_new_rank & np.append(is_new_rank[1:], True))
            & (next_symbols != end_marker)[order]
        ]
    is_rank_used = np.zeros(len(ranks), bool)
    is_rank_used[ranks] = True
    return np.cumsum(is_rank_used, dtype=np.int32)[ranks] - 1, bool(is_rank_used.all())


def _sort_by_unique_rank(names: np.ndarray, space: SpillSpace) -> Iterator[Suffixes]:
    order = space.zeros(len(names), np.int32)
    block_size = space.block_items
    for start in range(0, len(names), block_size):
        chunk = names[start : start + block_size]
        order[len(names) - 1 - chunk] = start + np.arange(len(chunk))
    for start in range(0, len(names), block_size):
        positions = order[start : start + block_size].astype(np.int64)
        yield Suffixes(positions, 0 * positions)


def _run_induction_pass(
    text: np.ndarray,
    seeds: Iterator[Suffixes],
    depth: int,
    space: SpillSpace,
    descending: bool,
    emit: str,
) -> Iterator[Suffixes]:
    """Run one induction pass. ``seeds`` arrive in reverse pass order; a ``depth`` of 0 skips LCP computation.

    Each symbol has an even bucket for the suffixes induced in this pass, followed by an odd bucket for the seeds. A
    dequeued suffix induces its predecessor in the text if that belongs in the same or a later bucket.
    """
    queue = SpillQueue(space)
    timestamp_bits = len(text).bit_length()
    scale = np.int64(-2 if descending else 2)

    def enqueue(
        buckets: np.ndarray, timestamps: np.ndarray, suffixes: Suffixes
    ) -> None:
        queue.push(
            (buckets << timestamp_bits) + timestamps,
            suffixes.positions << 16 | suffixes.shared.astype(np.uint16),
        )

    timestamp = len(text)
    for block in _align_lcp_to_next(seeds):
        enqueue(
            scale * text.take(block.positions) + 1,
            timestamp - np.arange(len(block.positions)),
            block,
        )
        timestamp -= len(block.positions)
    if not descending:
        enqueue(
            scale * text[-1:],
            np.array([0]),
            Suffixes(np.array([len(text) - 1]), np.array([_UNKNOWN])),
        )

    timestamp = 1
    prev_position = len(text)
    prev_bucket = np.iinfo(np.int64).min
    while len(head := queue.peek()):
        queued = _Bulk.of(
            text,
            scale,
            head[:, 0] >> timestamp_bits,
            head[:, 1] >> 16,
            head[:, 1].astype(np.int16),
        )
        (buckets, positions, lcp, target_buckets), cutoff_bucket = (
            _merge_induced_suffixes(text, scale, queued)
        )
        queue.pop(queued.buckets.searchsorted(cutoff_bucket, "right"))
        if depth:
            shifted_buckets = _shift_right(buckets, prev_bucket)
            lcp[shifted_buckets != buckets] = _UNKNOWN
            lcp[shifted_buckets >> 1 != buckets >> 1] = 0
            unknown_indices = np.flatnonzero(lcp == _UNKNOWN)
            adjacent_positions = _shift_right(positions, prev_position)[unknown_indices]
            lcp[unknown_indices] = 1 + _compute_lcp(
                text, adjacent_positions + 1, positions[unknown_indices] + 1, depth - 1
            )
            prev_position = positions[-1]
            prev_bucket = buckets[-1]
        if len(sources := np.flatnonzero(target_buckets >= cutoff_bucket)):
            sources, induced_lcp = _induce_lcp(
                buckets, target_buckets, lcp, sources, depth
            )
            enqueue(
                target_buckets[sources],
                np.arange(timestamp, timestamp + len(sources)),
                Suffixes(positions[sources] - 1, induced_lcp),
            )
            timestamp += len(sources)

        if emit != "all":
            emit_mask = buckets & 1 == 0
            if emit == "valleys":
                emit_mask &= (target_buckets < buckets) & (positions > 0)
            positions = positions.compress(emit_mask)
            lcp = lcp.compress(emit_mask)
        if len(positions):
            yield Suffixes(positions, lcp)


class _Bulk(NamedTuple):
    """A batch of suffixes in an induction pass. ``targets`` are the even buckets of their predecessors in the text."""

    buckets: np.ndarray
    positions: np.ndarray
    shared: np.ndarray
    targets: np.ndarray

    @staticmethod
    def of(
        text: np.ndarray,
        scale: int,
        buckets: np.ndarray,
        positions: np.ndarray,
        lcp: np.ndarray,
    ) -> "_Bulk":
        target_buckets = scale * text.take(positions - 1)
        target_buckets[positions == 0] = np.iinfo(np.int64).min
        return _Bulk(buckets, positions, lcp, target_buckets)


def _merge_induced_suffixes(
    text: np.ndarray, scale: int, queued: _Bulk
) -> tuple[_Bulk, int]:
    """Merge the head of the queue with the suffixes it transitively induces before a cutoff bucket.

    Those suffixes would otherwise end the batch and go through the queue, which is slow for large alphabets. The
    returned cutoff is the head's last bucket, or an earlier one if the batch exceeds its size limit.
    """
    cutoff_bucket = queued.buckets[-1]
    levels = [queued]
    parents = []
    level_offset = 0
    while len(
        sources := (
            ((frontier := levels[-1]).targets >= frontier.buckets)
            & (frontier.targets < cutoff_bucket)
        ).nonzero()[0]
    ):
        if level_offset > _MAX_BULK:
            cutoff_bucket = frontier.targets[sources].min()
            break
        unknown_lcp = np.full(len(sources), _UNKNOWN, np.int16)
        levels.append(
            _Bulk.of(
                text,
                scale,
                frontier.targets[sources],
                frontier.positions[sources] - 1,
                unknown_lcp,
            )
        )
        parents.append(level_offset + sources)
        level_offset += len(frontier.positions)
    if not parents:
        return queued, cutoff_bucket

    combined = _Bulk(*map(np.concatenate, zip(*levels)))
    num_queued = len(queued.positions)
    buckets = combined.buckets[num_queued:]
    insertion_points = queued.buckets.searchsorted(buckets, "right")
    induced_order = _order_by_ancestors(
        buckets, insertion_points, np.concatenate(parents), num_queued
    )[: np.count_nonzero(buckets < cutoff_bucket)]
    order = np.insert(
        np.arange(queued.buckets.searchsorted(cutoff_bucket, "right")),
        insertion_points[induced_order],
        num_queued + induced_order,
    )
    return _Bulk(*(column.take(order) for column in combined)), cutoff_bucket


def _order_by_ancestors(
    buckets: np.ndarray,
    insertion_points: np.ndarray,
    parents: np.ndarray,
    num_queued: int,
) -> np.ndarray:
    """Return the indices that sort induced suffixes by bucket and then by parent order, using pointer doubling.

    Indices in ``parents`` count the ``num_queued`` queued suffixes first. ``insertion_points`` holds the number of
    queued suffixes that precede each induced suffix.
    """
    num_induced = len(buckets)
    keys = buckets
    ranks = np.empty(len(buckets), np.int64)
    ancestors = np.concatenate([np.arange(num_queued), parents])
    queued_ranks = (1 + np.arange(num_queued)) * (num_induced + 1)
    while not (is_new_rank := mark_run_starts(keys[order := keys.argsort()])).all():
        ranks[order] = np.cumsum(is_new_rank)
        combined_ranks = np.concatenate(
            [queued_ranks, insertion_points * (num_induced + 1) + ranks]
        )
        keys = (
            ranks * (num_queued + 1) * (num_induced + 1)
            + combined_ranks[ancestors[num_queued:]]
        )
        ancestors[num_queued:] = ancestors[ancestors[num_queued:]]
    return order


def _induce_lcp(
    buckets: np.ndarray,
    target_buckets: np.ndarray,
    lcp: np.ndarray,
    sources: np.ndarray,
    depth: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the source indices grouped by (source, target) bucket, and the LCPs of the suffixes they induce.

    The LCP of two adjacent suffixes in a bucket is one more than the minimum LCP in the range between their sources.
    If the sources are in different buckets or batches, the LCP is left unknown and computed on dequeue.
    """
    induced_lcp = np.full(len(sources), _UNKNOWN, np.int16)
    if depth:
        bucket_pairs = (buckets[sources] << 31) + (target_buckets[sources] >> 1)
        order = bucket_pairs.argsort(kind="stable")
        sources = sources[order]
        bucket_pairs = bucket_pairs[order]
        min_lcp = np.minimum.reduceat(np.concatenate([lcp[1:], lcp[:1]]), sources)[:-1]
        np.copyto(
            induced_lcp[1:],
            np.minimum(min_lcp + 1, depth),
            where=bucket_pairs[1:] == bucket_pairs[:-1],
        )
    return sources, induced_lcp


def _align_lcp_to_next(blocks: Iterator[Suffixes]) -> Iterator[Suffixes]:
    """Realign the stream so that each suffix carries its LCP with the next suffix instead of the previous one."""
    carry = np.zeros(0, np.int64)
    for positions, lcp in blocks:
        yield Suffixes(np.concatenate([carry, positions[:-1]]), lcp[1 - len(carry) :])
        carry = positions[-1:]
    yield Suffixes(carry, np.full(len(carry), _UNKNOWN))


def _shift_right(values: np.ndarray, first: int) -> np.ndarray:
    shifted = np.empty_like(values)
    shifted[0], shifted[1:] = first, values[:-1]
    return shifted


def _compute_lcp(
    text: np.ndarray, first: np.ndarray, second: np.ndarray, max_lcp: np.ndarray | int
) -> np.ndarray:
    """Return the LCP length of the suffixes at each pair of positions, capped at ``max_lcp``."""
    lcp = np.maximum(np.minimum(max_lcp, len(text) - np.maximum(first, second)), 0)
    pending, offset = lcp.nonzero()[0], 0
    while len(pending):
        window_size = min(offset + 1, 32)
        window_offsets = np.arange(offset, offset + window_size)[:, None]
        matches = text.take(first[pending] + window_offsets, mode="clip") == text.take(
            second[pending] + window_offsets, mode="clip"
        )
        for i in range(1, window_size):
            matches[i] &= matches[i - 1]
        match_lengths = offset + matches.sum(axis=0)
        offset += window_size
        upper_bounds = lcp[pending]
        upper_bounds = lcp[pending] = np.where(
            match_lengths < offset,
            np.minimum(match_lengths, upper_bounds),
            upper_bounds,
        )
        pending = pending[upper_bounds > offset]
    return lcp
