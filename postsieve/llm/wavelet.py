"""A self-indexed file format for token IDs, based on the wavelet matrix (Claude et al., 2015).

Tokens are assigned codes in descending order of frequency. The first bit plane holds the most significant bit of
every code. Each subsequent plane holds the next bit, after a stable partition of the codes by the previous bit, zeros
first. Counting ones (rank) therefore maps a position to the next plane, and finding the n-th one (select) maps it
back. After the last plane, all occurrences of a token are contiguous.

    blocks       each plane in blocks of 65,536 bits, most significant bit first, each compressed with Zstandard
    directory    one row in the Arrow IPC stream format, with the list columns in ``_DIRECTORY_TYPES``
    trailer      the directory's offset as 8 little-endian bytes, followed by ``MAGIC``

Codes of frequent tokens have leading zeros, so the planes compress well. A lookup decompresses one block per plane.
"""

import struct
from collections.abc import Iterator
from itertools import pairwise
from typing import BinaryIO

import numpy as np
import pyarrow as pa

from postsieve.llm.arrays import Ragged, mark_run_starts
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

MAGIC = b"WAVELET1"
BLOCK_BITS = 1 << 16

_TRAILER_FORMAT = "<q8s"
_DIRECTORY_TYPES = {
    "doc_ids": pa.int64(),
    "doc_offsets": pa.int64(),  # start offset of each document, plus the end offset of the last
    "alphabet": pa.uint32(),  # maps each code to its token ID
    "block_bytes": pa.int64(),  # compressed block sizes, ordered by plane
    "block_ones": pa.int64(),
}


def write_matrix(file: BinaryIO, doc_ids: pa.Array, documents: Ragged) -> None:
    """Write documents of unsigned token IDs as a wavelet matrix. Requires at least one token in total."""
    counts = np.zeros(int(documents.values.max()) + 1, np.int64)
    for block in _split_into_blocks(documents.values):
        counts += np.bincount(block, minlength=len(counts))
    alphabet = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
    token_to_code = np.zeros(len(counts), np.min_scalar_type(len(alphabet) - 1))
    token_to_code[alphabet] = np.arange(len(alphabet))

    codec = pa.Codec("zstd")
    block_bytes = []
    block_ones = []
    zeros = [
        token_to_code.take(block) for block in _split_into_blocks(documents.values)
    ]
    ones = []
    for mask in _bit_plane_masks(len(alphabet)):
        codes = np.concatenate(zeros + ones)
        zeros = []
        ones = []
        for block in _split_into_blocks(codes):
            bits = (block & mask) != 0
            zeros.append(block.compress(~bits))
            ones.append(block.compress(bits))
            block_bytes.append(file.write(codec.compress(np.packbits(bits))))
            block_ones.append(len(ones[-1]))

    fields = zip(
        (doc_ids, documents.offsets, alphabet, block_bytes, block_ones),
        _DIRECTORY_TYPES.values(),
    )
    columns = [
        pa.ListArray.from_arrays([0, len(values)], pa.array(values, dtype))
        for values, dtype in fields
    ]
    directory = pa.record_batch(columns, names=list(_DIRECTORY_TYPES))
    with pa.ipc.new_stream(
        file, directory.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")
    ) as stream:
        stream.write(directory)
    file.write(struct.pack(_TRAILER_FORMAT, sum(block_bytes), MAGIC))


class WaveletMatrix:
    """A reader for a wavelet matrix file. Token positions are zero-based and are passed and returned as arrays."""

    def __init__(self, file: pa.NativeFile):
        end = file.size() - struct.calcsize(_TRAILER_FORMAT)
        start, magic = (
            struct.unpack(_TRAILER_FORMAT, file.read_at(file.size() - end, end))
            if end > 0
            else (0, b"")
        )
        if magic != MAGIC:
            raise ValueError("The file is cut short, or is no token file")
        directory = pa.ipc.open_stream(
            file.read_at(end - start, start)
        ).read_next_batch()
        self.doc_ids, *columns = (
            directory[name].flatten() for name in _DIRECTORY_TYPES
        )
        self.doc_offsets, self._alphabet, block_bytes, block_ones = (
            column.to_numpy() for column in columns
        )

        self._file, self._codec, self._masks = (
            file,
            pa.Codec("zstd"),
            _bit_plane_masks(len(self._alphabet)),
        )
        self._block_bytes = block_bytes.reshape(len(self._masks), -1)
        self._block_starts = (
            np.cumsum(block_bytes).reshape(self._block_bytes.shape) - self._block_bytes
        )
        self._ones_before = np.pad(
            block_ones.reshape(self._block_bytes.shape).cumsum(axis=1), ((0, 0), (1, 0))
        )
        self._zeros = len(self) - self._ones_before[:, -1]

    def __len__(self) -> int:
        return int(self.doc_offsets[-1])

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the token at each position."""
        _check_range(positions, len(self))
        codes = np.zeros(len(positions), np.int64)
        for plane, mask in enumerate(self._masks):
            ranks, next_ranks = np.split(
                self._rank_ones(plane, np.concatenate([positions, positions + 1])), 2
            )
            codes += (next_ranks - ranks) * mask
            positions = np.where(
                next_ranks > ranks, self._zeros[plane] + ranks, positions - ranks
            )
        return self._alphabet[codes]

    def rank(self, token: int, positions: np.ndarray) -> np.ndarray:
        """Count the occurrences of ``token`` before each position."""
        _check_range(positions, len(self) + 1)
        if (code := self._code_of(token)) is None:
            return np.zeros(len(positions), np.int64)
        leaf_positions = self._descend(code, np.append(0, positions))
        return leaf_positions[1:] - leaf_positions[0]

    def count(self, token: int) -> int:
        return int(self.rank(token, np.array([len(self)]))[0])

    def select(self, token: int, occurrences: np.ndarray) -> np.ndarray:
        """Return the positions of the given zero-based occurrences of ``token``."""
        _check_range(occurrences, self.count(token))
        if not len(occurrences):
            return occurrences
        code = self._code_of(token)
        positions = self._descend(code, np.array([0])) + occurrences
        for plane, mask in reversed(list(enumerate(self._masks))):
            bit = bool(code & mask)
            positions = self._select_bit(
                plane, bit, positions - self._zeros[plane] * bit
            )
        return positions

    def documents(self) -> Ragged:
        """Decode all documents by inverting each plane's partition, which is far cheaper than ``access`` per token."""
        codes = np.zeros(len(self), np.min_scalar_type(len(self._alphabet) - 1))
        merged = np.empty_like(codes)
        for plane, mask in reversed(list(enumerate(self._masks))):
            zeros, ones = np.split(codes, [self._zeros[plane]])
            ones |= mask
            for block_index, block in enumerate(_split_into_blocks(merged)):
                bits = self._bits(plane, block_index)
                ones_before = self._ones_before[plane, block_index]
                one_positions = np.flatnonzero(bits)
                zero_positions = np.flatnonzero(~bits)
                block[one_positions] = ones[ones_before:][: len(one_positions)]
                block[zero_positions] = zeros[block_index * BLOCK_BITS - ones_before :][
                    : len(zero_positions)
                ]
            codes, merged = merged, codes
        alphabet = self._alphabet.astype(np.min_scalar_type(self._alphabet.max()))
        return Ragged(
            np.concatenate(
                [alphabet.take(block) for block in _split_into_blocks(codes)]
            ),
            self.doc_offsets,
        )

    def _code_of(self, token: int) -> int | None:
        return next(iter(np.flatnonzero(self._alphabet == token).tolist()), None)

    def _descend(self, code: int, positions: np.ndarray) -> np.ndarray:
        for plane, mask in enumerate(self._masks):
            ones = self._rank_ones(plane, positions)
            positions = self._zeros[plane] + ones if code & mask else positions - ones
        return positions

    def _rank_ones(self, plane: int, positions: np.ndarray) -> np.ndarray:
        blocks, offsets = np.divmod(positions, BLOCK_BITS)
        ranks = self._ones_before[plane, blocks]
        unaligned = np.flatnonzero(offsets)
        for block, idx in _group_indices_by_key(blocks[unaligned]):
            ranks[unaligned[idx]] += np.searchsorted(
                np.flatnonzero(self._bits(plane, block)), offsets[unaligned[idx]]
            )
        return ranks

    def _select_bit(self, plane: int, bit: bool, occurrences: np.ndarray) -> np.ndarray:
        ones_before = self._ones_before[plane, :-1]
        block_ranks = (
            ones_before
            if bit
            else np.arange(len(ones_before)) * BLOCK_BITS - ones_before
        )
        positions = np.empty_like(occurrences)
        for block, idx in _group_indices_by_key(
            np.searchsorted(block_ranks, occurrences, "right") - 1
        ):
            offsets = np.flatnonzero(self._bits(plane, block) == bit)
            positions[idx] = (
                block * BLOCK_BITS + offsets[occurrences[idx] - block_ranks[block]]
            )
        return positions

    def _bits(self, plane: int, block: int) -> np.ndarray:
        num_bits = min(BLOCK_BITS, len(self) - block * BLOCK_BITS)
        compressed = self._file.read_at(
            self._block_bytes[plane, block], self._block_starts[plane, block]
        )
        packed = np.frombuffer(
            self._codec.decompress(compressed, (num_bits + 7) // 8), np.uint8
        )
        if (
            np.bitwise_count(packed).sum()
            != self._ones_before[plane, block + 1] - self._ones_before[plane, block]
        ):
            raise ValueError(
                f"Block {block} of plane {plane} is damaged: its ones differ from the directory's count"
            )
        return np.unpackbits(packed, count=num_bits).view(bool)


def _bit_plane_masks(alphabet_size: int) -> list[int]:
    return [
        1 << shift for shift in reversed(range(max(alphabet_size - 1, 1).bit_length()))
    ]


def _split_into_blocks(values: np.ndarray) -> Iterator[np.ndarray]:
    return (
        values[start : start + BLOCK_BITS]
        for start in range(0, len(values), BLOCK_BITS)
    )


def _group_indices_by_key(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each distinct key with the indices where it occurs."""
    order = keys.argsort(kind="stable")
    for start, end in pairwise(
        [*np.flatnonzero(mark_run_starts(keys[order])).tolist(), len(keys)]
    ):
        yield int(keys[order[start]]), order[start:end]


def _check_range(indices: np.ndarray, stop: int) -> None:
    if len(indices) and not 0 <= indices.min() <= indices.max() < stop:
        raise IndexError(
            f"Expected numbers from 0 to {stop - 1}, not {indices.min()} to {indices.max()}"
        )
