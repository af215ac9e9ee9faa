"""Split texts into dictionary-encoded words so that expensive operations run once per distinct word."""

from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from postsieve.functions.sliced import sizes_of
from postsieve.llm.arrays import Ragged
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

CACHE_BYTES = 48 << 20
WORD_BATCH_SIZE = 10_000


class DictionaryEncodedWords(NamedTuple):
    """A dictionary of distinct words, with each text stored as a row of indices into it."""

    distinct: pa.Array
    codes: Ragged


def split_words(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words. A null text has no words."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    encoded = words.dictionary_encode()
    codes = Ragged.from_lengths(encoded.indices.to_numpy(), sizes_of(word_lists))
    return DictionaryEncodedWords(encoded.dictionary, codes.where(sizes_of(words) > 0))


def to_strings(words: pa.Array) -> list:
    """Convert to a Python list. Much faster than ``to_pylist`` for strings and bytes."""
    return words.to_numpy(zero_copy_only=False).tolist()


def hash_words(words: pa.Array) -> np.ndarray:
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, to_strings(words.cast(pa.binary()))),
        np.uint64,
        len(words),
    )


class TokenCache:
    """Caches each word's token IDs in flat arrays, which use a fifth of the memory of a dict."""

    def __init__(
        self, encode: Callable[[list[str]], pa.Array], max_bytes: int = CACHE_BYTES
    ):
        """``encode`` maps words to an array containing one list of 32-bit token IDs per word."""
        self._encode = encode
        self._max_bytes = max_bytes
        self._words = _RowBuffer(np.uint8)
        self._ids = _RowBuffer(np.int32)

    def ids_of(self, words: DictionaryEncodedWords) -> Ragged:
        """Return the concatenated token IDs of each text's words."""
        distinct = words.distinct.cast(pa.string())
        distinct_indices = (
            pc.index_in(self._words.as_strings(), value_set=distinct)
            .fill_null(-1)
            .to_numpy()
        )
        hits = np.flatnonzero(distinct_indices >= 0)
        cache_indices = np.full(len(distinct), -1)
        cache_indices[distinct_indices[hits]] = hits

        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        for start in range(0, len(misses), WORD_BATCH_SIZE):
            new_words = distinct.take(misses[start : start + WORD_BATCH_SIZE])
            self._ids.extend(Ragged.from_lists(self._encode(to_strings(new_words))))
            self._words.extend(Ragged.from_bytes(new_words))

        ids_per_word = Ragged.from_lists(
            self._ids.as_lists().take(cache_indices).take(words.codes.values)
        )
        if self._words.nbytes + self._ids.nbytes > self._max_bytes:
            # Evict the newer half of the cache, since frequent words tend to appear early.
            for buffer in (self._words, self._ids):
                buffer.truncate(len(buffer) // 2)
        return Ragged(ids_per_word.values, ids_per_word.offsets[words.codes.offsets])


class _RowBuffer:
    """A row buffer in Arrow layout that grows in place. Concatenating Arrow arrays would double peak memory."""

    def __init__(self, dtype: type):
        self._dtype = np.dtype(dtype)
        self._values = bytearray()
        self._offsets = array("i", [0])

    def __len__(self) -> int:
        return len(self._offsets) - 1

    @property
    def nbytes(self) -> int:
        return len(self._values) + self._offsets.itemsize * len(self._offsets)

    def extend(self, rows: Ragged) -> None:
        self._offsets.frombytes(
            (self._offsets[-1] + rows.offsets[1:]).astype(np.int32).tobytes()
        )
        self._values += rows.values.tobytes()

    def truncate(self, count: int) -> None:
        del (
            self._values[self._offsets[count] * self._dtype.itemsize :],
            self._offsets[count + 1 :],
        )

    def as_strings(self) -> pa.Array:
        return pa.StringArray.from_buffers(
            len(self), pa.py_buffer(self._offsets), pa.py_buffer(self._values)
        )

    def as_lists(self) -> pa.Array:
        return Ragged(
            np.frombuffer(self._values, self._dtype),
            np.frombuffer(self._offsets, np.int32),
        ).to_lists()
