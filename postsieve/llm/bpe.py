"""Byte-level BPE encoding, decoding and incremental editing of text columns. No operation requires a shuffle."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array, coalesce, length, lit, zeroifnull

from postsieve.functions.sliced import sliced_udf
from postsieve.llm.arrays import Ragged, build_struct_array
from postsieve.llm.prefix_table import Vocabulary
from postsieve.llm.words import TokenCache, DictionaryEncodedWords
from postsieve.shipping import broadcast_by_value, register_module_by_value
from postsieve.sources.files import read_text

register_module_by_value(__name__)

# GPT-2 style pre-tokenization into separately encoded pieces: contractions, letters, digits, symbols, whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# No piece crosses the boundary between a word and its trailing whitespace, regardless of context.
WORD_END = r"(?<=\S)(?=\s)"

EDITABLE_SCHEMA = "struct<text: string, last_tokens: array<int>, token_ids: array<int>>"
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
_EDITABLE_ARROW_TYPE = pa.struct(
    {"text": pa.string(), "last_tokens": _TOKEN_IDS_TYPE, "token_ids": _TOKEN_IDS_TYPE}
)
_EDITABLE_SLICE_BYTES = 1 << 19


class BytePairCodec:
    """BPE column functions for a single vocabulary. Special tokens are treated as ordinary text.

    A null text or id list is treated as empty. Rows are processed independently, so equal rows give equal results.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        """Broadcast the ".tiktoken" rank file at ``ranks_path``. Each worker loads it once."""
        self._encoder = broadcast_by_value(
            spark, _Encoder(read_text(spark, ranks_path))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of integer token ids."""
        encoder = self._encoder
        return sliced_udf(lambda texts: encoder.value.encode(texts), "array<int>")(text)

    def decode(self, token_ids: Column | str) -> Column:
        """Decode token ids to bytes. Return null if any id is null or out of vocabulary."""
        encoder = self._encoder
        return sliced_udf(
            lambda ids: encoder.value.decode(ids), "binary", limit=1 << 20
        )(token_ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return a struct of the text's ``token_ids`` and their ``decoded`` bytes, using one worker per task."""
        encoder = self._encoder

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            token_ids = encoder.value.encode(texts)
            return build_struct_array(
                token_ids=token_ids, decoded=encoder.value.decode(token_ids)
            )

        return sliced_udf(
            encode_and_decode, "struct<token_ids: array<int>, decoded: binary>"
        )(text)

    def editable(self, text: Column | str) -> Column:
        """Build an editable struct of the ``text``, its ``last_tokens`` (one per byte prefix) and its ``token_ids``."""
        return self.append(lit(None).cast(EDITABLE_SCHEMA), text)

    def append(self, editable: Column, text: Column | str) -> Column:
        """Append text to an editable struct."""
        end = length(editable["text"])
        return self.edit(editable, end, end, text)

    def edit(
        self, editable: Column, start: Column, end: Column, replacement: Column | str
    ) -> Column:
        """Replace the zero-based character range ``[start, end)`` in an editable struct.

        Only the words touching the edit are re-encoded, but the result matches a full re-encode. Out-of-range
        positions are clamped to the text bounds, null positions default to 0, and ``end`` is at least ``start``.
        """
        encoder = self._encoder

        def edit_batch(*columns: pa.Array) -> pa.Array:
            rows = zip(*(column.to_pylist() for column in columns))
            return pa.array(
                [encoder.value.edit(*row) for row in rows], _EDITABLE_ARROW_TYPE
            )

        return sliced_udf(edit_batch, EDITABLE_SCHEMA, _EDITABLE_SLICE_BYTES)(
            coalesce(editable["text"], lit("")),
            coalesce(editable["last_tokens"], array()),
            zeroifnull(start),
            zeroifnull(end),
            coalesce(replacement, lit("")),
        )


class _Encoder:
    """Worker-side codec implementation, with lazily built lookup tables and caches."""

    def __init__(self, rank_file: str):
        self._rank_file = rank_file
        self._pattern = regex.compile(SPLIT_PATTERN)

    @cached_property
    def _vocabulary(self) -> Vocabulary:
        return Vocabulary(self._rank_file)

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(
            lambda words: pa.array(
                (self._vocabulary.walk_back(self._table(w)) for w in words),
                _TOKEN_IDS_TYPE,
            )
        )

    @cached_property
    def _token_bytes(self) -> pa.Array:
        tokens_by_rank = {rank: token for token, rank in self._vocabulary.ranks.items()}
        return pa.array(
            map(tokens_by_rank.get, range(max(tokens_by_rank) + 1)), pa.binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.ids_of(_split_with_leading_space(texts)).to_lists()

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids = id_lists.flatten()
        in_range = pc.and_(
            pc.greater_equal(ids, 0), pc.less(ids, len(self._token_bytes))
        )
        tokens = self._token_bytes.take(pc.if_else(in_range, ids, None))
        ends = pc.cumulative_sum(pc.list_value_length(id_lists).fill_null(0))
        offsets = pa.concat_arrays([pa.array([0], ends.type), ends])
        return pc.binary_join(pa.ListArray.from_arrays(offsets, tokens), b"")

    def edit(
        self, text: str, prefix_table: list[int], start: int, end: int, replacement: str
    ) -> dict:
        start = min(max(start, 0), len(text))
        end = min(max(end, start), len(text))
        prev_boundary = regex.search(f"(?r){WORD_END}", text, endpos=start)
        next_boundary = regex.search(WORD_END, text, pos=end + 1)
        left = prev_boundary.start() if prev_boundary else 0
        right = next_boundary.start() if next_boundary else len(text)
        left_byte, start_byte, right_byte = (
            len(text[:index].encode()) for index in (left, start, right)
        )

        # A piece starting at the same byte offset as an old one reuses its prefix table entries up to the edit.
        reusable_entries, offset = {}, left_byte
        for piece in self._pieces(text[left:right]):
            reusable_entries[offset] = prefix_table[
                offset : min(offset + len(piece), start_byte)
            ]
            offset += len(piece)
        new_table = prefix_table[:left_byte]
        for piece in self._pieces(text[left:start] + replacement + text[end:right]):
            new_table += self._vocabulary.last_tokens(
                piece, reusable_entries.get(len(new_table), [])[: len(piece)]
            )
        new_table += prefix_table[right_byte:]
        return {
            "text": text[:start] + replacement + text[end:],
            "last_tokens": new_table,
            "token_ids": self._vocabulary.walk_back(new_table),
        }

    def _pieces(self, text: str) -> list[bytes]:
        return [piece.encode() for piece in self._pattern.findall(text)]

    def _table(self, text: str) -> list[int]:
        prefix_table = []
        for piece in self._pieces(text):
            prefix_table += self._vocabulary.last_tokens(piece)
        return prefix_table


def _split_with_leading_space(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into words with their leading space, only at boundaries that ``SPLIT_PATTERN`` never crosses."""
    byte_rows = Ragged.from_bytes(texts)
    data = byte_rows.values
    is_printable = (data > 0x20) & (data < 0x7F)
    # Every non-ASCII whitespace character has a UTF-8 lead byte of 0xC2, 0xE1, 0xE2 or 0xE3.
    can_start_word = is_printable | (data > 0xC2) & ((data < 0xE1) | (data > 0xE3))
    can_start_word[byte_rows.offsets[byte_rows.offsets < len(data)]] = False
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    ) & can_start_word[1:]
    is_boundary[1:-1] |= (data[:-1] == ord("\n")) & can_start_word[1:]
    is_boundary[byte_rows.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    encoded = Ragged(data, boundaries).to_binary().dictionary_encode()
    return DictionaryEncodedWords(
        encoded.dictionary,
        Ragged(
            encoded.indices.to_numpy(), np.searchsorted(boundaries, byte_rows.offsets)
        ),
    )
