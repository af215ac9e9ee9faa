import heapq
import random
import tracemalloc
from itertools import pairwise
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from postsieve.llm import induced_sort, spill_queue
from postsieve.llm.induced_sort import descending_suffixes
from postsieve.llm.spill_queue import SpillQueue, SpillSpace
from tests.llm.support import generate_text

FRAGMENTS = [b"a", b"b", b"\x00", b"\xff", b"abc", b"ababab", b"aaaaaaa"]


def assert_sorted_like_brute_force(
    text: bytes, max_lcp: int, space: SpillSpace
) -> None:
    blocks = list(descending_suffixes(np.frombuffer(text, np.uint8), max_lcp, space))
    order = sorted(range(len(text)), key=lambda start: text[start:], reverse=True)
    lcp_lengths = [
        len(commonprefix([text[a : a + max_lcp], text[b : b + max_lcp]]))
        for a, b in pairwise([len(text), *order])
    ]
    assert [position for block in blocks for position in block.positions] == order
    assert [length for block in blocks for length in block.shared] == lcp_lengths


@settings(deadline=None, max_examples=150)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40), st.integers(1, 30))
def test_suffix_order_and_lcp_match_brute_force_on_repetitive_text(
    tmp_path_factory, parts, max_lcp
):
    with SpillSpace(str(tmp_path_factory.getbasetemp()), 1 << 20) as space:
        assert_sorted_like_brute_force(b"".join(parts) * 2, max_lcp, space)


@settings(deadline=None, max_examples=60)
@given(st.lists(st.sampled_from(FRAGMENTS), max_size=40), st.integers(1, 30))
def test_order_is_unchanged_when_segments_exceed_memory(
    tmp_path_factory, parts, max_lcp
):
    with pytest.MonkeyPatch.context() as patch, SpillSpace(
        str(tmp_path_factory.getbasetemp()), 1 << 20
    ) as space:
        patch.setattr(induced_sort, "ITEM_BYTES", 2 * space.memory_bytes)
        assert_sorted_like_brute_force(b"".join(parts) * 2, max_lcp, space)


@pytest.mark.parametrize("front, bulk", [(256, 1 << 18), (1 << 14, 500)])
def test_sort_spills_to_disk_when_text_exceeds_memory(
    tmp_path, monkeypatch, front, bulk
):
    monkeypatch.setattr(spill_queue, "FRONT_ITEMS", front)
    monkeypatch.setattr(induced_sort, "_MAX_BULK", bulk)
    text = (generate_text(1, 900) + " ho" * 50 + generate_text(1, 500)).encode()
    with SpillSpace(f"file:{tmp_path}", memory_bytes=4_000) as space:
        space.block_items = 100
        assert_sorted_like_brute_force(text, 100, space)
        assert space.spilled_bytes > 20 * space.memory_bytes
    assert list(tmp_path.iterdir()) == []


def test_peak_memory_is_well_below_suffix_array_size(tmp_path):
    text = np.frombuffer(generate_text(2, 40_000).encode(), np.uint8)
    with SpillSpace(str(tmp_path), memory_bytes=1 << 18) as space:
        tracemalloc.start()
        count = sum(
            len(block.positions) for block in descending_suffixes(text, 100, space)
        )
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert count == len(text) and peak < spill_queue.ITEM_BYTES * len(text) / 2


def test_spill_queue_matches_heapq(tmp_path):
    rng, heap = random.Random(3), []
    keys = rng.sample(range(-50_000, 50_000), 12_000)
    with SpillSpace(str(tmp_path), memory_bytes=16_000) as space:
        queue = SpillQueue(space)
        while keys or heap:
            batch, keys = np.array(keys[:150], np.int64), keys[150:]
            queue.push(batch, -batch)
            heap += batch.tolist()
            heapq.heapify(heap)
            smallest = queue.peek()[: rng.randint(1, 60)].tolist()
            queue.pop(len(smallest))
            assert smallest and smallest == [
                [key := heapq.heappop(heap), -key] for _ in smallest
            ]
        assert len(queue.peek()) == 0 and space.spilled_bytes > 0
