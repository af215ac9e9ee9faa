"""Packs tokenized documents into training sequences using best-fit decreasing bin packing on a length histogram.

Chunks of equal length are interchangeable, so the packing plan only needs their counts (Krell et al., "Efficient
sequence packing without cross-contamination", 2021). Plan size depends on the capacity, not on the corpus. Chunks are
then assigned to the planned slots by joining on their rank within each length. Empty input produces no chunks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from functools import cached_property
from itertools import batched, compress
from string import ascii_lowercase
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    sort_array,
    struct,
    when,
    xxhash64,
)
from tokenizers import Tokenizer

from postsieve.functions.sliced import map_batches, sizes_of, slice_by_size
from postsieve.llm.arrays import Ragged, expand_spans
from postsieve.llm.words import TokenCache, split_words, to_strings
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.ordering import number_rows
from postsieve.scratch import materialize
from postsieve.shipping import broadcast_by_value, register_module_by_value
from postsieve.sources.files import read_text

register_module_by_value(__name__)

CAPACITY = 2048
WORDS_PER_CALL = 500
BANDS_PER_ENTRY = 4


class Slots(NamedTuple):
    """A plan entry for ``count`` equal-length chunks, placed ``each`` per sequence starting at ``first_offset``."""

    length: int
    first_rank: int
    count: int
    first_sequence: int
    each: int
    first_offset: int


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = CAPACITY,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize documents, append ``end_id`` to each, and split those longer than ``capacity`` into chunks.

    Returns ``doc_id, piece, start, length, tokens``, with ``tokens`` encoded as little-endian uint32 ids. Null or empty
    text produces one chunk containing only ``end_id``, and duplicate rows are chunked independently. ``by_word``
    encodes each distinct word once, which is many times faster and is exact for tokenizers that discard whitespace.
    """
    if capacity < 1:
        raise ValueError(f"The capacity must be positive: {capacity}")
    spark = docs.sparkSession
    encoder = broadcast_by_value(
        spark, Encoder(read_text(spark, tokenizer_path), by_word)
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slice_by_size(sizes_of(batch["text"])):
                yield _pieces(
                    batch["doc_id"][part],
                    encoder.value.encode(batch["text"][part]),
                    end_id,
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("bigint"), "text")
    return map_batches(
        texts,
        tokenize_batches,
        "doc_id bigint, piece int, start bigint, length bigint, tokens binary",
    )


def assign_to_sequences(chunks: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with ``doc_id``, ``piece`` and a ``length`` of 1 to ``capacity``.

    Sequences are numbered from 0 and filled without gaps. Chunks of equal length are assigned slots in ``doc_id``,
    ``piece`` order; tied rows still get separate slots. Raises ``ValueError`` if any length is null or out of range.
    """
    rows = materialize(
        chunks.drop("sequence_id", "offset").select(
            struct("*").alias("row"), "length", "doc_id", "piece"
        )
    )
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(rows.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {capacity}"
        )

    ranked = number_rows(
        rows, ["doc_id", "piece", xxhash64(col("row").cast("string"))], within="length"
    )
    candidates = _join_candidate_slots(
        ranked.withColumn("rank", col("position") - 1), plan_slots(histogram, capacity)
    )
    return candidates.where("slot >= 0 AND slot < count").selectExpr(
        "row.*",
        "first_sequence + slot DIV each AS sequence_id",
        "first_offset + slot % each * length AS offset",
    )


def assemble_sequences(assigned_chunks: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``tokens``, plus chunk ``doc_ids`` and ``lengths`` for attention masks."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "length", "tokens")))
    return (
        assigned_chunks.groupBy("sequence_id")
        .agg(parts.alias("parts"))
        .selectExpr(
            "sequence_id",
            "aggregate(parts.tokens, X'', (joined, tokens) -> concat(joined, tokens)) AS tokens",
            "parts.doc_id AS doc_ids",
            "parts.length AS lengths",
        )
    )


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[Slots]:
    """Run best-fit decreasing on a length histogram. Sequences are filled as if chunks were placed one at a time."""
    plan: list[Slots] = []
    # Runs of consecutive, equally full sequences as (free space, first sequence, sequence count), sorted by free space.
    runs: list[tuple[int, int, int]] = []
    num_sequences = 0
    for length, count in sorted(histogram.items(), reverse=True):
        placed = 0
        while placed < count:
            best_fit = bisect_left(runs, (length,))
            is_new = best_fit == len(runs)
            free_space, first_sequence, available = (
                (capacity, num_sequences, count) if is_new else runs.pop(best_fit)
            )
            per_sequence = min(free_space // length, count - placed)
            used = min(available, (count - placed) // per_sequence)
            plan.append(
                Slots(
                    length,
                    placed,
                    used * per_sequence,
                    first_sequence,
                    per_sequence,
                    capacity - free_space,
                )
            )
            placed += used * per_sequence
            insort(runs, (free_space - per_sequence * length, first_sequence, used))
            if is_new:
                num_sequences += used
            elif used < available:
                insort(runs, (free_space, first_sequence + used, available - used))
    return plan


def _join_candidate_slots(ranked: DataFrame, plan: list[Slots]) -> DataFrame:
    """Join each chunk to the plan entries for its ``length`` and ``rank`` band, and add its ``slot`` in each entry.

    Lengths can be skewed: a short length shared by a third of all chunks can fill the gaps of thousands of entries.
    Adding the rank band to the join key keeps the output below twice the number of chunks, and the lookup table
    within a few times the size of the plan.
    """
    band_width = (
        sum(slots.count for slots in plan) // (BANDS_PER_ENTRY * len(plan) or 1) + 1
    )
    columns = np.array(plan, np.int64).reshape(-1, len(Slots._fields)).T
    entries = ranked.sparkSession.createDataFrame(
        pa.table(list(columns), names=Slots._fields)
    )
    bands = f"explode(sequence(first_rank DIV {band_width}, (first_rank + count - 1) DIV {band_width})) AS band"
    banded = ranked.withColumn("band", expr(f"rank DIV {band_width}"))
    joined = banded.join(
        broadcast_if_small(entries.selectExpr("*", bands)), ["length", "band"]
    )
    return joined.withColumn("slot", expr("rank - first_rank"))


def _pieces(
    doc_ids: pa.Array, ids: Ragged, end_id: int, capacity: int
) -> pa.RecordBatch:
    tokens = np.insert(ids.values.astype("<u4"), ids.offsets[1:], end_id)
    doc_lengths = ids.lengths + 1
    counts = -(-doc_lengths // capacity)
    doc_indices = np.repeat(np.arange(len(ids)), counts)
    chunk_indices = expand_spans(np.zeros_like(counts), counts)
    lengths = np.minimum(doc_lengths[doc_indices] - chunk_indices * capacity, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": lengths,
            "tokens": Ragged.from_lengths(tokens, lengths).to_binary(),
        }
    )


class Encoder:
    """Wraps a tokenizer and its per-word token cache, both initialized lazily once per worker."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        self._definition = tokenizer_json
        self._by_word = by_word

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> TokenCache:
        return TokenCache(self._encode_words)

    def encode(self, texts: pa.Array) -> Ragged:
        if self._by_word:
            return self._cache.ids_of(split_words(texts))
        ids = (
            self._tokenizer.encode(text or "", add_special_tokens=False).ids
            for text in to_strings(texts)
        )
        return Ragged.from_lists(pa.array(ids, pa.list_(pa.int32())))

    @cached_property
    def _leaves_plain_words_alone(self) -> bool:
        """Whether lowercase ASCII words reach the model unchanged. If so, calling it directly is three times faster."""
        tokenizer = self._tokenizer
        direct_ids = [token.id for token in tokenizer.model.tokenize(ascii_lowercase)]
        has_added_word = any(
            _is_lowercase_ascii_word(token.content)
            for token in tokenizer.get_added_tokens_decoder().values()
        )
        return (
            direct_ids
            == tokenizer.encode(ascii_lowercase, add_special_tokens=False).ids
            and not has_added_word
        )

    def _encode_words(self, words: list[str]) -> pa.Array:
        fast_path = (
            np.fromiter(map(_is_lowercase_ascii_word, words), bool, len(words))
            & self._leaves_plain_words_alone
        )
        ids, lengths = [], []
        for batch in batched(compress(words, (~fast_path).tolist()), WORDS_PER_CALL):
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids += encoding.ids
            lengths += np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(batch)
            ).tolist()
        for tokens in map(
            self._tokenizer.model.tokenize, compress(words, fast_path.tolist())
        ):
            ids += [token.id for token in tokens]
            lengths.append(len(tokens))
        encoded = Ragged.from_lengths(
            np.array(ids, np.int32), np.array(lengths, np.int64)
        )
        return encoded.take(
            fast_path.argsort(kind="stable").argsort(kind="stable")
        ).to_lists()


def _is_lowercase_ascii_word(word: str) -> bool:
    return word.isalpha() and word.isascii() and word.islower()
