"""Writes a tokenized corpus as shards that can be read, counted and searched without a separate index.

Each shard is one compressed ``wavelet`` file of whole documents. A Parquet manifest, ``shards``, in the same folder
lists the files in order, with the corpus position of each file's first token. The manifest is written last and lists
only files from successful tasks, so a lost executor or failed job never exposes duplicates or a partial corpus.

Tasks open the files directly, so the folder must be on a shared mount, HDFS, S3 or Google Cloud Storage.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, collect_list, xxhash64

from postsieve.functions.sliced import map_batches, sizes_of, slice_by_size
from postsieve.llm.arrays import Ragged
from postsieve.llm.columns import text_or_empty
from postsieve.llm.packing import Encoder
from postsieve.llm.wavelet import WaveletMatrix, write_matrix
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.ordering import add_running_totals
from postsieve.scratch import materialize
from postsieve.shipping import broadcast_by_value, register_module_by_value
from postsieve.sources.files import Folder, read_text
from postsieve.sources.task_files import resolve_filesystem

register_module_by_value(__name__)

SHARD_TOKENS = 1 << 24
MAX_READ_TASKS = 100_000

_LISTING_SCHEMA = "file string, first_token bigint, n_tokens bigint, n_docs bigint"
_LOCATION_SCHEMA = "position bigint, token_id bigint, doc_id bigint, offset bigint"
# Maximum tokens or positions per Arrow batch or row, unless a single document exceeds it.
_BATCH_TOKENS = 1 << 20


def write_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
    by_word: bool = False,
) -> "TokenShards":
    """Tokenize each ``text``, append ``end_id``, and write the shards to a new folder, ordered by ``doc_id``.

    A shard ends with the document that fills it, so documents are never split. A null or empty text yields only the
    end token. Null ids sort last, ties on id are broken by text hash, and duplicate rows are all written. Other
    columns are ignored, and empty input produces a corpus with no shards. ``by_word`` encodes each distinct word
    once, which is many times faster, and exact for tokenizers that drop whitespace.
    """
    if shard_tokens < 1 or end_id < 0:
        raise ValueError(
            f"A shard cannot hold {shard_tokens} tokens that end with the id {end_id}"
        )
    spark = docs.sparkSession
    encoder = broadcast_by_value(
        spark, Encoder(read_text(spark, tokenizer_path), by_word)
    )
    target = Folder(spark, folder)
    target.create()

    texts = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64(text_or_empty()).alias("tie")
    )
    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    sorted_texts = (
        texts.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    write_partition = partial(_write_range, target.path, encoder, end_id, shard_tokens)
    written_shards = materialize(
        map_batches(
            sorted_texts, write_partition, "file string, n_tokens bigint, n_docs bigint"
        )
    )

    with_end_positions = add_running_totals(
        written_shards, ["file"], {"end": "n_tokens"}
    )
    manifest = with_end_positions.selectExpr(
        "file", "end - n_tokens AS first_token", "n_tokens", "n_docs"
    )
    manifest.write.parquet(f"{target.path}/shards")
    return TokenShards(spark, target.path)


class TokenShards:
    """Sharded corpus reader. ``position`` is a token's zero-based index in the corpus, ``offset`` in its document."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = Folder(spark, folder).path
        self.shards = spark.read.schema(_LISTING_SCHEMA).parquet(
            f"{self.folder}/shards"
        )

    def documents(self) -> DataFrame:
        """Return each ``doc_id`` with its ``start``, ``n_tokens`` and ``tokens`` (little-endian uint32 ids)."""
        return self._ask_all(
            _read_documents,
            "doc_id bigint, start bigint, n_tokens bigint, tokens binary",
        )

    def count(self, token_ids: Iterable[int]) -> DataFrame:
        """Count the ``occurrences`` of each ``token_id``, using two rank queries per shard and bit plane.

        A corpus with no shards returns no rows.
        """
        shard_counts = self._ask_all(
            partial(_count_tokens, sorted(set(token_ids))),
            "token_id bigint, occurrences bigint",
        )
        return shard_counts.groupBy("token_id").agg(
            F.sum("occurrences").alias("occurrences")
        )

    def find(self, token_ids: Iterable[int]) -> DataFrame:
        """Return the ``position, token_id, doc_id, offset`` of every occurrence of the given tokens."""
        return self._ask_all(
            partial(_find_occurrences, sorted(set(token_ids))), _LOCATION_SCHEMA
        )

    def find_phrase(self, token_ids: Sequence[int]) -> DataFrame:
        """Return the starting ``position, doc_id, offset`` of each occurrence of the token sequence within a document.

        Each shard locates the phrase's rarest token and checks only the surrounding positions. Occurrences may
        overlap. Raises ``ValueError`` if the phrase is empty.
        """
        if not len(token_ids):
            raise ValueError("A phrase has at least one token")
        return self._ask_all(
            partial(_find_phrase_starts, list(token_ids)), _LOCATION_SCHEMA
        ).drop("token_id")

    def tokens_at(self, positions: DataFrame) -> DataFrame:
        """Look up ``token_id, doc_id, offset`` for each distinct ``position``, skipping null and out-of-range ones."""
        bands_expr = f"explode(sequence(first_token DIV {_BATCH_TOKENS}, (first_token + n_tokens - 1) DIV {_BATCH_TOKENS})) AS band"
        requested = positions.selectExpr(
            "bigint(position) AS position", f"position DIV {_BATCH_TOKENS} AS band"
        ).distinct()
        candidates = requested.join(
            broadcast_if_small(self.shards.selectExpr("*", bands_expr)), "band"
        )
        in_range = candidates.where("position - first_token BETWEEN 0 AND n_tokens - 1")
        shard_requests = in_range.groupBy("file", "first_token", "band").agg(
            collect_list("position").alias("positions")
        )
        return map_batches(
            shard_requests,
            partial(_query_shards, self.folder, _lookup_tokens),
            _LOCATION_SCHEMA,
        )

    def _ask_all(self, question: Callable, schema: str) -> DataFrame:
        num_tasks = min(max(self.shards.count(), 1), MAX_READ_TASKS)
        return map_batches(
            self.shards.repartitionByRange(num_tasks, "file"),
            partial(_query_shards, self.folder, question),
            schema,
        )


def _write_range(
    folder: str,
    encoder: Broadcast,
    end_id: int,
    shard_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Write one range partition as shards. File names sort in corpus order and are unique to each task attempt."""
    chunks = (
        batch[chunk]
        for batch in batches
        for chunk in slice_by_size(sizes_of(batch["text"]))
    )
    encoded = (
        (
            chunk["doc_id"],
            _append_end_token(encoder.value.encode(chunk["text"]), end_id),
        )
        for chunk in chunks
    )
    for shard_idx, (doc_ids, documents) in enumerate(
        _group_into_shards(encoded, shard_tokens)
    ):
        file_name = f"tokens-{TaskContext.get().partitionId():08}-{shard_idx:08}-{uuid.uuid4().hex}.wavelet"
        filesystem, path = resolve_filesystem(f"{folder}/{file_name}")
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=_BATCH_TOKENS
        ) as file:
            write_matrix(file, doc_ids, documents)
        yield pa.record_batch(
            {
                "file": [file_name],
                "n_tokens": [len(documents.values)],
                "n_docs": [len(documents)],
            }
        )


def _append_end_token(ids: Ragged, end_id: int) -> Ragged:
    downcast_ids = ids.values.astype(
        np.min_scalar_type(max(end_id, int(ids.values.max(initial=0))))
    )
    return Ragged.from_lengths(
        np.insert(downcast_ids, ids.offsets[1:], end_id), ids.lengths + 1
    )


def _group_into_shards(
    encoded: Iterator[tuple[pa.Array, Ragged]], shard_tokens: int
) -> Iterator[tuple[pa.Array, Ragged]]:
    """Group whole documents into shards, flushing each once it reaches ``shard_tokens``. The last may be smaller."""

    def flush_buffer() -> tuple[pa.Array, Ragged]:
        doc_ids, tokens, lengths = zip(*buffer)
        buffer.clear()
        return pa.concat_arrays(doc_ids), Ragged.from_lengths(
            np.concatenate(tokens), np.concatenate(lengths)
        )

    buffer, remaining_capacity = [], shard_tokens
    for doc_ids, documents in encoded:
        offsets, start = documents.offsets, 0
        while start < len(documents):
            end = min(
                int(np.searchsorted(offsets, offsets[start] + remaining_capacity)),
                len(documents),
            )
            tokens = documents.values[offsets[start] : offsets[end]]
            # Copy the ids, since a slice would keep the texts of their batch in memory.
            buffer.append(
                (
                    doc_ids.take(np.arange(start, end)),
                    tokens,
                    np.diff(offsets[start : end + 1]),
                )
            )
            start = end
            remaining_capacity = remaining_capacity - len(tokens)
            if remaining_capacity <= 0:
                yield flush_buffer()
                remaining_capacity = shard_tokens
    if buffer:
        yield flush_buffer()


def _query_shards(
    folder: str, question: Callable, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard in (shard for batch in batches for shard in batch.to_pylist()):
        filesystem, path = resolve_filesystem(f"{folder}/{shard['file']}")
        with filesystem.open_input_file(path) as file:
            yield from question(WaveletMatrix(file), shard)


def _read_documents(matrix: WaveletMatrix, shard: dict) -> Iterator[pa.RecordBatch]:
    documents = matrix.documents()
    for chunk in slice_by_size(documents.lengths, _BATCH_TOKENS):
        offsets = documents.offsets[chunk.start : chunk.stop + 1]
        tokens = Ragged(
            documents.values[offsets[0] : offsets[-1]].astype("<u4"),
            offsets - offsets[0],
        )
        doc_columns = {
            "doc_id": matrix.doc_ids[chunk],
            "start": offsets[:-1] + shard["first_token"],
        }
        yield pa.record_batch(
            doc_columns | {"n_tokens": tokens.lengths, "tokens": tokens.to_binary()}
        )


def _count_tokens(
    token_ids: list[int], matrix: WaveletMatrix, shard: dict
) -> Iterator[pa.RecordBatch]:
    counts = np.array([matrix.count(token) for token in token_ids], np.int64)
    yield pa.record_batch(
        {"token_id": np.array(token_ids, np.int64), "occurrences": counts}
    )


def _find_occurrences(
    token_ids: list[int], matrix: WaveletMatrix, shard: dict
) -> Iterator[pa.RecordBatch]:
    for token in token_ids:
        for positions in _iter_token_positions(matrix, token):
            yield _build_location_batch(
                matrix, shard, positions, np.full(len(positions), token)
            )


def _find_phrase_starts(
    phrase: list[int], matrix: WaveletMatrix, shard: dict
) -> Iterator[pa.RecordBatch]:
    counts = {token: matrix.count(token) for token in set(phrase)}
    doc_offsets = matrix.doc_offsets
    rarest_idx, *other_indices = sorted(
        range(len(phrase)), key=lambda i: counts[phrase[i]]
    )
    for positions in _iter_token_positions(matrix, phrase[rarest_idx]):
        doc_idx = np.searchsorted(doc_offsets, positions, "right") - 1
        starts = positions - rarest_idx
        starts = starts[
            (starts >= doc_offsets[doc_idx])
            & (starts + len(phrase) <= doc_offsets[doc_idx + 1])
        ]
        for i in other_indices:
            starts = starts[matrix.access(starts + i) == phrase[i]]
        yield _build_location_batch(
            matrix, shard, starts, np.full(len(starts), phrase[0])
        )


def _iter_token_positions(matrix: WaveletMatrix, token: int) -> Iterator[np.ndarray]:
    count = matrix.count(token)
    return (
        matrix.select(token, np.arange(start, min(start + _BATCH_TOKENS, count)))
        for start in range(0, count, _BATCH_TOKENS)
    )


def _lookup_tokens(matrix: WaveletMatrix, shard: dict) -> Iterator[pa.RecordBatch]:
    positions = np.array(shard["positions"], np.int64) - shard["first_token"]
    yield _build_location_batch(matrix, shard, positions, matrix.access(positions))


def _build_location_batch(
    matrix: WaveletMatrix, shard: dict, positions: np.ndarray, tokens: np.ndarray
) -> pa.RecordBatch:
    doc_idx = np.searchsorted(matrix.doc_offsets, positions, "right") - 1
    return pa.record_batch(
        {
            "position": positions + shard["first_token"],
            "token_id": tokens.astype(np.int64),
            "doc_id": matrix.doc_ids.take(doc_idx),
            "offset": positions - matrix.doc_offsets[doc_idx],
        }
    )
