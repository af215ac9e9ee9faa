"""A batched priority queue that spills to disk when it exceeds its share of a task's memory."""

import uuid
from collections import deque
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
from pyarrow.fs import LocalFileSystem

from postsieve.shipping import register_module_by_value
from postsieve.sources.task_files import resolve_filesystem

register_module_by_value(__name__)

ITEM_BYTES = 16
MAX_RUNS = 24
FRONT_ITEMS = 1 << 14
_SAMPLE_STEP = 64


class SpillSpace:
    """A per-task spill directory under ``parent_dir``, created on first spill and deleted on context manager exit."""

    def __init__(self, parent_dir: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.block_items = max(memory_bytes // (2 * MAX_RUNS * ITEM_BYTES), 1)
        self.spilled_bytes = 0
        self._location = f"{parent_dir}/spill-{uuid.uuid4().hex}"
        self._files = None

    def __enter__(self) -> "SpillSpace":
        return self

    def __exit__(self, *error: object) -> None:
        if self._files:
            self._files.delete_dir(self._folder)

    def save(self, items: np.ndarray) -> str:
        path = self._new_path()
        with self._files.open_output_stream(path) as stream:
            stream.write(items.tobytes())
        self.spilled_bytes += items.nbytes
        return path

    def load(self, path: str) -> np.ndarray:
        """Read spilled items back and delete their file."""
        with self._files.open_input_stream(path) as stream:
            items = np.frombuffer(stream.read(), np.int64).reshape(-1, 2)
        self._files.delete_file(path)
        return items

    def zeros(self, size: int, dtype: type) -> np.ndarray:
        """Allocate a zeroed random-access array, memory-mapped if it is large and the file system is mounted."""
        if size * np.dtype(dtype).itemsize > self.memory_bytes:
            path = self._new_path()
            if isinstance(self._files, LocalFileSystem):
                return np.asarray(np.memmap(path, dtype, "w+", shape=size))
        return np.zeros(size, dtype)

    def concatenate(self, chunks: Iterable[np.ndarray], dtype: type) -> np.ndarray:
        result, size = self.zeros(0, dtype), 0
        for chunk in chunks:
            result = self.extended(result, size, chunk)
            size += len(chunk)
        return result[:size]

    def extended(self, array: np.ndarray, offset: int, chunk: np.ndarray) -> np.ndarray:
        """Write ``chunk`` after the first ``offset`` elements and return the array, reallocating it if too small."""
        if offset + len(chunk) > len(array):
            array, old_array = self.zeros(2 * offset + len(chunk), array.dtype), array
            array[:offset] = old_array[:offset]
        array[offset : offset + len(chunk)] = chunk
        return array

    def _new_path(self) -> str:
        if not self._files:
            self._files, self._folder = resolve_filesystem(self._location)
            self._files.create_dir(self._folder)
        return f"{self._folder}/{uuid.uuid4().hex}"


@dataclass
class _SortedRun:
    """A sorted run: the block being read and the remaining blocks, each an in-memory array or a spill file path."""

    current: np.ndarray
    later: deque[np.ndarray | str]


class SpillQueue:
    """A min-priority queue of (key, value) rows of 64-bit integers. Keys must be unique.

    The smallest items are held in a sorted front array. The rest accumulate in a buffer that is flushed to a sorted run
    when it is full or the front is empty. Short runs are merged so that one block per run always fits in memory.
    """

    def __init__(self, spill_space: SpillSpace):
        self._space = spill_space
        self._front = np.empty((0, 2), np.int64)
        self._buffer: list[np.ndarray] = []
        self._buffered_bytes = 0
        self._runs: list[_SortedRun] = []
        self._resident_bytes = 0

    def push(self, keys: np.ndarray, values: np.ndarray) -> None:
        items = np.empty((len(keys), 2), np.int64)
        items[:, 0], items[:, 1] = keys, values
        if len(self._front) and (front_mask := keys < self._front[-1, 0]).any():
            self._front = _merge_by_key(
                [self._front, items.compress(front_mask, axis=0)]
            )
            items = items.compress(~front_mask, axis=0)
        if len(items):
            self._buffer.append(items)
            self._buffered_bytes += items.nbytes
        if self._buffered_bytes > self._space.memory_bytes // 8:
            self._flush()

    def peek(self) -> np.ndarray:
        """Return a batch of the smallest items in key order. The batch is empty only if the queue is empty."""
        if not len(self._front):
            self._flush()
            if self._runs:
                self._front = self._take_smallest(self._runs, FRONT_ITEMS)
        return self._front

    def pop(self, count: int) -> None:
        """Remove the first ``count`` items of the batch returned by ``peek``."""
        self._front = self._front[count:]

    def _flush(self) -> None:
        if self._buffer:
            self._runs.append(self._write_run([_merge_by_key(self._buffer)]))
            self._buffer, self._buffered_bytes = [], 0
        if len(self._runs) > MAX_RUNS:
            self._runs.sort(key=lambda run: (len(run.later), len(run.current)))
            shortest_runs, self._runs = (
                self._runs[: MAX_RUNS // 2],
                self._runs[MAX_RUNS // 2 :],
            )
            self._runs.append(self._write_run(self._drain(shortest_runs)))

    def _drain(self, runs: list[_SortedRun]) -> Iterable[np.ndarray]:
        """Merge the runs, yielding chunks in key order. Every chunk but the last is a multiple of the block size."""
        remainder = self._front[:0]
        size = self._space.block_items
        while runs:
            items = np.concatenate(
                [remainder, self._take_smallest(runs, len(runs) * size)]
            )
            aligned_end = len(items) - len(items) % size
            yield items[:aligned_end]
            remainder = items[aligned_end:]
        yield remainder

    def _write_run(self, chunks: Iterable[np.ndarray]) -> _SortedRun:
        run = _SortedRun(self._front[:0], deque())
        size = self._space.block_items
        for chunk in chunks:
            for block in (
                chunk[start : start + size] for start in range(0, len(chunk), size)
            ):
                if not len(run.current):
                    run.current = block.copy()
                elif (
                    self._resident_bytes + block.nbytes <= self._space.memory_bytes // 2
                ):
                    self._resident_bytes += block.nbytes
                    run.later.append(block.copy())
                else:
                    run.later.append(self._space.save(block))
        return run

    def _take_smallest(self, runs: list[_SortedRun], count: int) -> np.ndarray:
        """Remove and return roughly the ``count`` smallest items, dropping exhausted runs from ``runs`` in place."""
        upper_bounds = [run.current[-1, 0] for run in runs if run.later]
        sampled_keys = np.concatenate(
            [run.current[: count + 1 : _SAMPLE_STEP, 0] for run in runs]
        )
        if len(sampled_keys) > (rank := count // _SAMPLE_STEP):
            upper_bounds.append(np.partition(sampled_keys, rank)[rank])
        max_key = min(upper_bounds, default=np.iinfo(np.int64).max)

        chunks = []
        for run in runs:
            end = run.current[:, 0].searchsorted(max_key, "right")
            chunks.append(run.current[:end])
            run.current = run.current[end:]
            if not len(run.current) and run.later:
                run.current = self._read(run.later.popleft())
        runs[:] = [run for run in runs if len(run.current)]
        return _merge_by_key(chunks)

    def _read(self, block: np.ndarray | str) -> np.ndarray:
        if isinstance(block, str):
            return self._space.load(block)
        self._resident_bytes -= block.nbytes
        return block


def _merge_by_key(chunks: list[np.ndarray]) -> np.ndarray:
    items = np.concatenate(chunks)
    return items.take(items[:, 0].argsort(kind="stable"), axis=0)
