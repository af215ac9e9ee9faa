"""Splits texts into short overlapping segments so that identical byte windows fall in segments with the same anchor.

A window's anchor is its minimizer: the minimum hash of its fixed-length substrings, which depends only on the window's
content (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). Adjacent windows usually share an anchor, and a segment is
the span of text covered by a run of such windows.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from postsieve.llm.arrays import Ragged, combine_hashes, mark_run_starts, expand_spans
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Number of windows hashed at a time, chosen to keep the working set in the CPU cache.
CHUNK_WINDOWS = 1 << 14


class Segments(NamedTuple):
    """Parallel arrays of each segment's text index, byte offset in that text, window count and anchor.

    Only segments flagged as ``periodic`` can contain duplicate windows.
    """

    owners: np.ndarray
    starts: np.ndarray
    windows: np.ndarray
    anchors: np.ndarray
    periodic: np.ndarray


def split_into_segments(texts: Ragged, window_bytes: int) -> Segments:
    """Split texts so that every window of ``window_bytes`` bytes within a text belongs to exactly one segment."""
    anchor_bytes = max(window_bytes * 8 // 25, 1)
    change_positions, anchors, recurring = _scan_anchors(
        texts.values, window_bytes, anchor_bytes
    )
    start_limits = np.maximum(texts.offsets[1:] - window_bytes + 1, texts.offsets[:-1])
    boundaries = np.sort(
        np.concatenate([change_positions, texts.offsets, start_limits])
    )
    boundaries = boundaries[mark_run_starts(boundaries)]
    starts = boundaries[:-1]
    counts = np.diff(boundaries)
    text_ids = texts.offsets.searchsorted(starts, "right") - 1
    in_bounds = starts < start_limits[text_ids]
    text_ids = text_ids[in_bounds]
    starts = starts[in_bounds]
    counts = counts[in_bounds]

    # Cap the segment length, since in periodic text the anchor can stay the same indefinitely.
    max_windows = window_bytes - anchor_bytes + 1
    n_splits = -(-counts // max_windows)
    run_ids = np.repeat(np.arange(len(n_splits)), n_splits)
    split_offsets = max_windows * expand_spans(np.zeros_like(n_splits), n_splits)
    text_ids = text_ids[run_ids]
    starts = starts[run_ids] + split_offsets
    counts = np.minimum(counts[run_ids] - split_offsets, max_windows)
    segment_anchors = anchors[change_positions.searchsorted(starts, "right") - 1]
    return Segments(
        text_ids,
        starts - texts.offsets[text_ids],
        counts,
        segment_anchors,
        np.isin(segment_anchors, recurring),
    )


def hash_windows(data: np.ndarray, starts: np.ndarray, window_bytes: int) -> np.ndarray:
    """Hash the ``window_bytes`` bytes at each offset in ``starts``, which must be non-empty and ascending."""
    hashes = np.empty(len(starts), np.int64)
    for start in range(starts[0], starts[-1] + 1, CHUNK_WINDOWS):
        chunk = slice(*starts.searchsorted([start, start + CHUNK_WINDOWS]))
        hashes[chunk] = _hash_substrings(
            data[start : start + CHUNK_WINDOWS + window_bytes], window_bytes
        )[starts[chunk] - start]
    return hashes


def _hash_substrings(data: np.ndarray, length: int) -> np.ndarray:
    width = 8 if length >= 8 else 1
    words = np.ndarray(len(data) - width + 1, f"<u{width}", data, strides=(1,)).astype(
        np.uint64
    )
    return _combine_windows(words, width, length, combine_hashes).view(np.int64)


def _scan_anchors(
    data: np.ndarray, window_bytes: int, anchor_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the window positions where the anchor changes, the anchors at those positions, and the recurring anchors.

    An anchor is recurring if two of its occurrences are no further apart than two windows of one segment can be.
    """
    positions, anchors, recurring = ([np.zeros(0, np.int64)] for _ in range(3))
    for start in range(0, len(data) - window_bytes + 1, CHUNK_WINDOWS):
        chunk = data[start : start + CHUNK_WINDOWS + 2 * window_bytes]
        hashes = _hash_substrings(chunk, anchor_bytes)
        minimizers = _combine_windows(
            hashes, anchor_bytes, window_bytes, np.minimum, overlap=anchor_bytes - 1
        )
        run_starts = np.flatnonzero(mark_run_starts(minimizers[:CHUNK_WINDOWS]))
        positions.append(start + run_starts)
        anchors.append(minimizers[run_starts])
        recurring.append(
            _find_recurring_hashes(
                hashes,
                np.flatnonzero(hashes <= minimizers.max()),
                window_bytes - anchor_bytes,
            )
        )
    positions = np.concatenate(positions)
    anchors = np.concatenate(anchors)
    return (
        positions[mark_run_starts(anchors)],
        anchors[mark_run_starts(anchors)],
        np.concatenate(recurring),
    )


def _find_recurring_hashes(
    hashes: np.ndarray, positions: np.ndarray, max_distance: int
) -> np.ndarray:
    """Return the hashes that occur at two ``positions`` within ``max_distance``, with very rare false positives.

    Each position replaces the low bits of its hash, since plain integers sort much faster than pairs.
    """
    mask = (1 << len(hashes).bit_length()) - 1
    packed_keys = np.sort(hashes[positions] & ~mask | positions)
    return hashes[
        packed_keys[1:][np.diff(packed_keys).view(np.uint64) <= max_distance] & mask
    ]


def _combine_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable,
    overlap: int = 0,
) -> np.ndarray:
    """Widen sliding-window values from ``width`` to ``target_width`` bytes by repeatedly combining shifted pairs."""
    while width < target_width:
        step = min(width - overlap, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values
