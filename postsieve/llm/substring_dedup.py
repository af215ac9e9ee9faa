"""Exact substring deduplication across a corpus, using sharded suffix arrays.

Texts are treated as UTF-8 bytes, and a window is ``window`` consecutive bytes of one text. A byte is removed if a
window covering it also occurs earlier: in a document with a smaller ``doc_id``, or at a smaller offset in the same
document. Duplicates are detected in the original input, not in the text that remains after removal.

Null texts are treated as empty, and null ids sort last. Different texts with the same id are ordered by hash. Rows
with the same id and text count as one document, and each gets that document's result. Empty input produces empty
output.

1. Texts are split into segments so that identical windows fall in segments with the same anchor. Only hashes are
   shuffled, packed into one row per anchor bucket. A segment identical to an earlier one is a full duplicate, and
   one that is otherwise the only segment with its anchor contains no window that occurs elsewhere.
2. The bytes of the remaining candidate segments are partitioned into shards by anchor. In larger corpora, more
   candidates share only a short phrase, so each is trimmed to the windows with duplicate hashes. Each shard is then
   suffix-sorted by external induced sorting. Suffixes with a common prefix of ``window`` bytes are occurrences of
   the same window.
3. Hot anchors that would skew their shard are partitioned by window instead, which stays balanced for any input.
"""

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    length,
    lit,
    size,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from postsieve.functions.sliced import map_batches, sizes_of, sliced_udf, slice_by_size
from postsieve.llm.arrays import (
    Ragged,
    combine_hashes,
    mark_duplicates,
    get_run_offsets,
    mark_run_starts,
    expand_spans,
    build_struct_array,
)
from postsieve.llm.bloom import build_bloom_filter
from postsieve.llm.columns import nest_row, unnest_row, text_or_empty
from postsieve.llm.induced_sort import descending_suffixes
from postsieve.llm.segments import split_into_segments, hash_windows
from postsieve.llm.spill_queue import SpillSpace
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.skew import SaltedGroups
from postsieve.scratch import materialize, get_scratch_dir
from postsieve.shipping import register_module_by_value
from postsieve.sources.files import Folder

register_module_by_value(__name__)

WINDOW = 100
SHARD_BYTES = 4 << 20
# The shard count is capped at the larger of this and the session's shuffle partitions. Beyond that, shards grow.
MOST_SHARDS = 100_000
QUEUE_BYTES = 64 << 20
# Target number of segment hashes compared at a time. A larger corpus gets more buckets, not larger ones.
BUCKET_SEGMENTS = 1 << 18
# Splitting an anchor by window multiplies its rows, so only do it for anchors larger than this many shards.
SKEW_FACTOR = 2

_OPEN, _COPY, _CONTESTED = 0, 1, 2
_DOCUMENT = ["doc", "version"]
_RUN = [*_DOCUMENT, "start", "windows"]
_SEGMENT = [*_RUN, "anchor"]
_RUN_SCHEMA = "doc bigint, version bigint, start bigint, windows bigint"
_HASHED = np.dtype(
    [(name, np.int64) for name in (*_DOCUMENT, "anchor", "content")]
    + [
        ("start", np.int32),
        ("windows", np.int32),
        ("periodic", bool),
        ("state", np.int8),
    ]
)
_REMOVED = "array<struct<start: bigint, end: bigint>>"


def remove_duplicate_substrings(
    docs: DataFrame,
    window: int = WINDOW,
    shard_bytes: int = SHARD_BYTES,
    queue_bytes: int = QUEUE_BYTES,
) -> DataFrame:
    """Add ``removed``, the maximal duplicate byte spans (``start``, ``end``), and ``kept``, the remaining bytes.

    A shard may be much larger than a task's memory: each of the sorter's queues buffers ``queue_bytes`` and spills
    the rest to the shared folder.
    """
    return unnest_row(
        _remove_duplicate_spans(
            docs, window, shard_bytes, queue_bytes, whole_characters=False
        ),
        "removed",
        "kept",
    )


def deduplicate_text(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Remove duplicate substrings from ``text`` and drop documents that become empty as a result.

    If any byte of a character is removed, the whole character is. Texts without duplicates, including null and empty
    ones, are unchanged.
    """
    deduplicated = _remove_duplicate_spans(
        docs, window, SHARD_BYTES, QUEUE_BYTES, whole_characters=True
    )
    is_unchanged = size("removed") == 0
    text = when(is_unchanged, col("row.text")).otherwise(col("kept").cast("string"))
    retained = deduplicated.where(is_unchanged | (length("kept") > 0))
    return unnest_row(retained.select(col("row").withField("text", text).alias("row")))


def _remove_duplicate_spans(
    docs: DataFrame,
    window: int,
    shard_bytes: int,
    queue_bytes: int,
    whole_characters: bool,
) -> DataFrame:
    doc_key = coalesce(col("doc_id").cast("bigint"), lit(np.iinfo(np.int64).max))
    has_duplicate_ids = not docs.groupBy(doc_key).count().where("count > 1").isEmpty()
    version = xxhash64(text_or_empty()) if has_duplicate_ids else lit(0).cast("bigint")
    keyed_docs = nest_row(docs, doc=doc_key, version=version)
    data = coalesce(col("row.text"), lit("")).cast("binary")

    runs = _find_duplicate_runs(
        keyed_docs.select(*_DOCUMENT, data.alias("data")),
        window,
        shard_bytes,
        queue_bytes,
    )
    candidate_docs, unchanged_docs = _split_and_join_entries(
        keyed_docs, runs, "start", "windows"
    )
    remove_runs_udf = sliced_udf(
        partial(_remove_runs, window, whole_characters),
        f"struct<removed: {_REMOVED}, kept: binary>",
    )
    # Prevent predicate pushdown of filters on the result, which would evaluate the UDF twice.
    result = remove_runs_udf.asNondeterministic()(
        data, "list.start", "list.windows"
    ).alias("result")
    return (
        candidate_docs.select("row", result)
        .select("row", "result.*")
        .union(unchanged_docs.select("row", array().cast(_REMOVED), data))
    )


def _find_duplicate_runs(
    texts: DataFrame, window: int, shard_bytes: int, queue_bytes: int
) -> DataFrame:
    """Return runs of consecutive windows that also occur earlier, as ``doc, version, start, windows``."""
    spark = texts.sparkSession
    buckets = _bucket_segment_hashes(texts, window).groupBy("bucket")
    classified = materialize(
        buckets.applyInArrow(
            _classify_segments, f"{_RUN_SCHEMA}, state bigint, anchor bigint"
        )
    )

    candidate_docs, _ = _split_and_join_entries(
        texts,
        classified.where(col("state") == _CONTESTED),
        "start",
        "windows",
        "anchor",
    )
    with_bytes = candidate_docs.select(
        *_DOCUMENT, "data", "list.start", "list.windows", "list.anchor"
    ).dropna()
    schema = f"{_RUN_SCHEMA}, anchor bigint, data binary"
    candidates = materialize(
        map_batches(with_bytes, partial(_extract_segment_bytes, window), schema)
    )

    byte_count = zeroifnull(F.sum(col("windows") + window)).alias("load")
    total_bytes = candidates.agg(byte_count).first()["load"]
    num_shards = max(
        min(ceil(total_bytes / shard_bytes), MOST_SHARDS),
        _get_shuffle_partitions(texts),
    )
    skew_threshold = max(SKEW_FACTOR * total_bytes / num_shards, shard_bytes / 32)
    hot_anchors = broadcast_if_small(
        materialize(
            candidates.groupBy("anchor")
            .agg(byte_count)
            .where(col("load") > skew_threshold)
        )
    )
    find_duplicates = partial(
        _find_shard_duplicates,
        window,
        Folder(spark, get_scratch_dir(spark)).path,
        queue_bytes,
    )
    sharded = candidates.join(hot_anchors, "anchor", "left_anti").repartition(
        num_shards, "anchor"
    )
    return (
        map_batches(
            sharded.sortWithinPartitions("anchor"), find_duplicates, _RUN_SCHEMA
        )
        .union(
            _find_duplicates_by_window(
                candidates.join(hot_anchors, "anchor", "left_semi"), window
            )
        )
        .union(classified.where(col("state") == _COPY).select(*_RUN))
    )


def _bucket_segment_hashes(texts: DataFrame, window: int) -> DataFrame:
    """Return one row per input slice and ``bucket``, with its hashed segments packed into binary ``records``."""
    total_bytes = texts.agg(zeroifnull(F.sum(length("data")))).first()[0]
    # There are about three segments per window length of text.
    buckets = max(
        ceil(3 * total_bytes / window / BUCKET_SEGMENTS), _get_shuffle_partitions(texts)
    )
    packed = map_batches(
        texts, partial(_pack_hashes, window, buckets), "bucket int, records binary"
    )
    # Hash partitioning on so few keys would give some tasks several buckets and others none.
    return packed.repartitionById(min(buckets, MOST_SHARDS), "bucket")


def _get_shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _split_and_join_entries(
    texts: DataFrame, entries: DataFrame, *fields: str
) -> tuple[DataFrame, DataFrame]:
    """Split texts with a Bloom filter into those that may have entries and those that have none.

    The former are left-joined to their ``list`` of entries, which is null if there are none. The latter are not shuffled.
    """
    entries_by_doc = materialize(
        entries.groupBy(*_DOCUMENT).agg(collect_list(struct(*fields)).alias("list"))
    )
    candidates, unmatched = build_bloom_filter(entries_by_doc, "doc").split(
        texts, "doc"
    )
    return candidates.join(entries_by_doc.hint("merge"), _DOCUMENT, "left"), unmatched


def _find_duplicates_by_window(segments: DataFrame, window: int) -> DataFrame:
    windows = segments.selectExpr(
        "*", "explode(sequence(0, windows - 1)) AS step"
    ).selectExpr(
        "struct(doc, version, start + step AS start) AS place",
        f"substr(data, step + 1, {window}) AS bytes",
    )
    occurrences = SaltedGroups(windows, ["bytes"], spread_by="place")
    duplicates = occurrences.agg(
        F.min("place").alias("first"), count("*").alias("count")
    ).where("count > 1")
    return (
        occurrences.join(duplicates)
        .where("place > first")
        .selectExpr("place.*", "1L AS windows")
    )


def _pack_hashes(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash segments and pack their records by bucket.

    Unclassified (``_OPEN``) segments are bucketed by anchor. The rest need no co-location and are spread evenly.
    """
    for batch in batches:
        for chunk in slice_by_size(sizes_of(batch["data"])):
            segments = _hash_segments(window, batch[chunk])
            anchors, doc_ids, starts = (
                segments[name].astype(np.uint64) for name in ("anchor", "doc", "start")
            )
            bucket_ids = (
                combine_hashes(
                    anchors,
                    combine_hashes(doc_ids, starts) * (segments["state"] != _OPEN),
                )
                % buckets
            )
            # A stable sort keeps a text's segments together, which compresses better, and is fast on narrow integers.
            order = bucket_ids.astype(np.min_scalar_type(buckets)).argsort(
                kind="stable"
            )
            bucket_starts = np.flatnonzero(mark_run_starts(bucket_ids[order]))
            packed = Ragged(segments.take(order), np.append(bucket_starts, len(order)))
            yield pa.record_batch(
                {
                    "bucket": bucket_ids[order[bucket_starts]].astype(np.int32),
                    "records": packed.to_binary(),
                }
            )


def _hash_segments(window: int, texts: pa.RecordBatch) -> np.ndarray:
    """Return a hashed record for each segment. At most two per anchor stay ``_OPEN``, which limits bucket skew."""
    texts = texts.sort_by([(name, "ascending") for name in _DOCUMENT])
    texts = texts.filter(
        mark_run_starts(*(texts[name].to_numpy() for name in _DOCUMENT))
    )
    data = Ragged.from_bytes(texts["data"])
    doc_idx, starts, windows, anchors, is_periodic = split_into_segments(data, window)
    raw = data.values.tobytes()
    byte_offsets = data.offsets[doc_idx] + starts
    digest = xxhash.xxh3_64_digest
    bounds = zip(byte_offsets.tolist(), (byte_offsets + windows + window - 1).tolist())
    content_hashes = np.frombuffer(
        b"".join([digest(raw[start:end]) for start, end in bounds]), np.int64
    )

    shared_anchor_idx = np.flatnonzero(mark_duplicates(anchors))
    order = shared_anchor_idx[
        np.lexsort((content_hashes[shared_anchor_idx], anchors[shared_anchor_idx]))
    ]
    original_idx = order[mark_run_starts(anchors[order], content_hashes[order])]
    states = np.full(len(anchors), _OPEN)
    states[shared_anchor_idx] = _COPY
    states[original_idx] = np.where(
        get_run_offsets(mark_run_starts(anchors[original_idx])) < 2, _OPEN, _CONTESTED
    )
    doc_keys = (texts[name].to_numpy()[doc_idx] for name in _DOCUMENT)
    return np.rec.fromarrays(
        [*doc_keys, anchors, content_hashes, starts, windows, is_periodic, states],
        _HASHED,
    )


def _classify_segments(bucket: pa.Table) -> pa.Table:
    """Return a bucket's exact duplicate segments (``_COPY``) and candidate segments (``_CONTESTED``).

    A candidate is the first occurrence of its content, and may share a window with another segment or with itself.
    """
    segments = Ragged.from_bytes(bucket["records"].combine_chunks()).values.view(
        _HASHED
    )
    preclassified = segments.compress(segments["state"] != _OPEN)
    open_idx = np.flatnonzero(segments["state"] == _OPEN)
    pending = segments.take(
        open_idx[
            mark_duplicates(segments["anchor"][open_idx])
            | segments["periodic"][open_idx]
        ]
    )
    sort_keys = ["anchor", "content", *_DOCUMENT, "start"]
    pending = pending.take(
        np.lexsort([pending[name].copy() for name in reversed(sort_keys)])
    )
    # Duplicate input rows can yield the same location twice, which must not count as a duplicate of itself.
    pending = pending.compress(mark_run_starts(*(pending[name] for name in sort_keys)))

    is_first = mark_run_starts(pending["anchor"], pending["content"])
    pending["state"] = np.where(is_first, _CONTESTED, _COPY)
    originals = pending.compress(is_first)
    candidates = originals.compress(
        mark_duplicates(originals["anchor"]) | originals["periodic"]
    )
    classified = np.concatenate(
        [preclassified, pending.compress(~is_first), candidates]
    )
    anchors = pa.array(
        classified["anchor"].copy(), mask=classified["state"] != _CONTESTED
    )
    return pa.table(
        {name: classified[name].astype(np.int64) for name in (*_RUN, "state")}
        | {"anchor": anchors}
    )


def _extract_segment_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        data = Ragged.from_bytes(batch["data"])
        doc_idx = Ragged.from_lists(batch["start"]).owners
        columns = {name: batch[name].take(doc_idx) for name in _DOCUMENT}
        segments = pa.record_batch(
            columns
            | {name: batch[name].flatten() for name in ("start", "windows", "anchor")}
        )
        starts = data.offsets[doc_idx] + segments["start"].to_numpy()
        lengths = segments["windows"].to_numpy() + window - 1
        for chunk in slice_by_size(lengths):
            segment_bytes = Ragged.from_lengths(
                data.values[expand_spans(starts[chunk], lengths[chunk])], lengths[chunk]
            )
            yield segments[chunk].append_column("data", segment_bytes.to_binary())


def _find_shard_duplicates(
    window: int, folder: str, queue_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    with SpillSpace(folder, queue_bytes) as spill_space:
        text, segments = _load_shard(
            _trim_segments(*_load_shard(batches, spill_space), window, spill_space),
            spill_space,
        )
        is_duplicate = _mark_duplicate_positions(text, segments, window, spill_space)
        block_size = max(spill_space.block_items // window, 1)
        for block in (
            segments[start : start + block_size]
            for start in range(0, len(segments), block_size)
        ):
            flags = Ragged.from_lengths(
                is_duplicate[expand_spans(block["offset"], block["windows"])],
                block["windows"],
            )
            boundaries = np.flatnonzero(mark_run_starts(flags.values, flags.owners))
            is_duplicate_run = flags.values[boundaries]
            run_starts, run_lengths = (
                boundaries[is_duplicate_run],
                np.diff(boundaries, append=len(flags.values))[is_duplicate_run],
            )
            segment_idx = flags.owners[run_starts]
            starts = (
                block["start"][segment_idx] + run_starts - flags.offsets[segment_idx]
            )
            yield pa.record_batch(
                [
                    block["doc"][segment_idx],
                    block["version"][segment_idx],
                    starts,
                    run_lengths,
                ],
                names=_RUN,
            )


def _load_shard(
    batches: Iterator[pa.RecordBatch], spill_space: SpillSpace
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's concatenated segment bytes, and a record per segment with its ``offset`` into those bytes."""
    record_dtype = np.dtype([(name, np.int64) for name in (*_SEGMENT, "offset")])
    text = spill_space.zeros(0, np.uint8)
    segments = spill_space.zeros(0, record_dtype)
    num_bytes = 0
    num_segments = 0
    for batch in batches:
        data = Ragged.from_bytes(batch["data"])
        records = np.stack(
            [
                *(batch[name].to_numpy() for name in _SEGMENT),
                num_bytes + data.offsets[:-1],
            ],
            axis=1,
        )
        text = spill_space.extended(text, num_bytes, data.values)
        segments = spill_space.extended(
            segments, num_segments, records.view(record_dtype)[:, 0]
        )
        num_bytes = num_bytes + len(data.values)
        num_segments = num_segments + len(data)
    return text[:num_bytes], segments[:num_segments]


def _trim_segments(
    text: np.ndarray, segments: np.ndarray, window: int, spill_space: SpillSpace
) -> Iterator[pa.RecordBatch]:
    """Trim each segment to the range from its first to its last possibly duplicate window, dropping those with none.

    Segments must be sorted by anchor and are compared in blocks. Those whose anchor spans two blocks are not trimmed.
    """
    block_size = max(spill_space.memory_bytes // (8 * window), 1)
    for start in range(0, len(segments), block_size):
        block = segments[start : start + block_size]
        positions = Ragged.from_lengths(
            expand_spans(block["offset"], block["windows"]), block["windows"]
        )
        adjacent_anchors = [
            segments["anchor"][index]
            for index in (start - 1, start + block_size)
            if 0 <= index < len(segments)
        ]
        spans_blocks = np.repeat(
            np.isin(block["anchor"], adjacent_anchors), block["windows"]
        )
        positions = positions.where(
            spans_blocks | mark_duplicates(hash_windows(text, positions.values, window))
        )
        retained_idx = np.flatnonzero(positions.lengths)
        for chunk in slice_by_size(block["windows"][retained_idx] + window):
            trimmed = block[retained_idx[chunk]]
            first_pos = positions.values[positions.offsets[retained_idx[chunk]]]
            last_pos = positions.values[positions.offsets[retained_idx[chunk] + 1] - 1]
            trimmed["start"] += first_pos - trimmed["offset"]
            trimmed["windows"], lengths = (
                last_pos - first_pos + 1,
                last_pos - first_pos + window,
            )
            segment_bytes = Ragged.from_lengths(
                text[expand_spans(first_pos, lengths)], lengths
            )
            yield pa.record_batch(
                {name: trimmed[name] for name in _SEGMENT}
                | {"data": segment_bytes.to_binary()}
            )


def _mark_duplicate_positions(
    text: np.ndarray, segments: np.ndarray, window: int, spill_space: SpillSpace
) -> np.ndarray:
    """Flag every occurrence of a window except the earliest. Windows that run past their segment's end are ignored."""
    is_duplicate = spill_space.zeros(len(text), bool)
    offsets = spill_space.concatenate([segments["offset"]], np.int64)
    earliest_positions = np.zeros(0, np.int64)
    for positions, lcp_lengths in descending_suffixes(text, window, spill_space):
        continues_run = lcp_lengths >= window
        run_ids = np.cumsum(~continues_run)
        in_run_idx = np.flatnonzero(continues_run | np.append(continues_run[1:], True))
        positions = np.concatenate([earliest_positions, positions[in_run_idx]])
        last_run_id = run_ids[-1]
        run_ids = np.concatenate([0 * earliest_positions, run_ids[in_run_idx]])

        parent_segments = segments.take(offsets.searchsorted(positions, "right") - 1)
        window_offsets = positions - parent_segments["offset"]
        valid_idx = np.flatnonzero(window_offsets < parent_segments["windows"])
        sort_keys = (
            run_ids[valid_idx],
            parent_segments["doc"][valid_idx],
            parent_segments["version"][valid_idx],
            (parent_segments["start"] + window_offsets)[valid_idx],
        )
        order = np.lexsort(sort_keys[::-1])
        positions, sort_keys = positions[valid_idx[order]], [
            column[order] for column in sort_keys
        ]

        # Duplicate input rows can yield the same location twice, which must not count as a duplicate of itself.
        is_run_start = mark_run_starts(sort_keys[0])
        is_later = get_run_offsets(is_run_start) > get_run_offsets(
            mark_run_starts(*sort_keys)
        )
        is_duplicate[positions[is_later]] = True
        earliest_positions = positions[~is_later & (sort_keys[0] == last_run_id)]
    return is_duplicate


def _remove_runs(
    window: int,
    whole_characters: bool,
    texts: pa.Array,
    starts: pa.Array,
    windows: pa.Array,
) -> pa.Array:
    data = Ragged.from_bytes(texts)
    runs = Ragged.from_lists(starts)
    doc_idx = runs.owners
    span_starts = data.offsets[doc_idx] + runs.values
    order = span_starts.argsort()
    span_starts, span_ends = (
        span_starts[order],
        (span_starts + windows.flatten().to_numpy() + window - 1)[order],
    )
    if whole_characters:
        is_continuation_byte = np.append(data.values & 0xC0 == 0x80, False)
        is_continuation_byte[data.offsets] = False
        for _ in range(3):
            span_starts = span_starts - is_continuation_byte[span_starts]
            span_ends = span_ends + is_continuation_byte[span_ends]

    span_ends = np.maximum.accumulate(span_ends)
    is_new_span = mark_run_starts(doc_idx)
    is_new_span[1:] |= span_starts[1:] > span_ends[:-1]
    span_starts = span_starts[is_new_span]
    span_ends = span_ends[np.roll(is_new_span, -1)]
    doc_idx = doc_idx[is_new_span]
    removed = build_struct_array(
        start=span_starts - data.offsets[doc_idx], end=span_ends - data.offsets[doc_idx]
    )
    removed_lengths = Ragged.from_lengths(
        span_ends - span_starts, np.bincount(doc_idx, minlength=len(data))
    )

    interval_lengths = np.diff(
        np.stack([span_starts, span_ends], axis=1).ravel(),
        prepend=0,
        append=len(data.values),
    )
    keep_mask = np.repeat(np.arange(len(interval_lengths)) % 2 == 0, interval_lengths)
    retained_bytes = Ragged.from_lengths(
        data.values[keep_mask], data.lengths - removed_lengths.sums()
    )
    return build_struct_array(
        removed=Ragged(removed, removed_lengths.offsets).to_lists(),
        kept=retained_bytes.to_binary(),
    )
