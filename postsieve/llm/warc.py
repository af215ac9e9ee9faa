"""Write web pages to WARC archives and read them back, recovering valid records from corrupt files.

Tasks stream the files directly, so the folder must be on storage that executors can access: a shared mount, HDFS, S3
or Google Cloud Storage.
"""

import logging
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from math import ceil
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    greatest,
    length,
    md5,
    regexp_replace,
    sha1,
    struct,
    to_json,
    unhex,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from postsieve.functions.sliced import sizes_of, slice_by_size
from postsieve.llm.bloom import build_bloom_filter
from postsieve.llm.columns import sha256, nest_row, unnest_row, text_or_empty
from postsieve.llm.warc_records import (
    BLANK_LINE,
    Gap,
    Record,
    digest_to_hex,
    format_record,
    format_sha1_digest,
    salvage,
)
from postsieve.operators.broadcasts import broadcast_if_small
from postsieve.operators.skew import salted_lookup
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value
from postsieve.sources.files import Folder
from postsieve.sources.task_files import resolve_filesystem

register_module_by_value(__name__)

log = logging.getLogger(__name__)

MIN_REVISIT_BYTES = 1000
FILE_BYTES = 1 << 30
RANGE_BYTES = 128 << 20
GZIP_LEVEL = 3
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "Page-ID"

_BUFFER_BYTES = 4 << 20
_RANGE_KEYS = ["file", "stop"]
_FIELD_COLUMNS = {
    "record_type": "warc-type",
    "record_id": "warc-record-id",
    "refers_to": "warc-refers-to",
    "url": "warc-target-uri",
}
_SCAN_SCHEMA = pa.schema(
    {
        "file": pa.string(),
        "stop": pa.int64(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "problem": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "payload_digest": pa.string(),
        "http_headers": pa.binary(),
        "payload": pa.binary(),
    }
)


class Archives(NamedTuple):
    """The contents of a folder of archives. Both DataFrames locate each row by ``file``, ``offset`` and ``length``.

    ``records`` adds ``record_type, record_id, refers_to, url, page_id, payload_digest, headers, http_headers`` and
    ``payload``. ``gaps`` lists the quarantined byte ranges, with the failure reason in ``problem``.
    """

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    gzip_level: int | None = GZIP_LEVEL,
    file_bytes: int = FILE_BYTES,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to a new folder. Return each ``file`` and its ``records`` count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the largest ``page_id`` is
    written as a response and the others as revisits of it. Rows tied for that ID are all responses, and null IDs sort
    lowest. Null HTML becomes an empty payload, and a null URL becomes "about:blank". Only candidate duplicates are
    shuffled. A record over 1 GiB fails the job because it could not be read back. Empty input produces no files.

    Each task attempt writes its own hidden staging files. Only those from successful attempts are committed, so
    losing an executor does not produce duplicate records.
    """
    target = Folder(pages.sparkSession, folder)
    target.create()
    payload = text_or_empty("html").cast("binary")
    rows = pages.select(
        col("page_id").cast("bigint"),
        "url",
        payload.alias("payload"),
        sha256(payload).alias("key"),
    )
    row_hash = md5(to_json(struct("page_id", "url", "key")))
    record_id = regexp_replace(
        row_hash, "(.{8})(.{4})(.{4})(.{4})(.{12})", "<urn:uuid:$1-$2-$3-$4-$5>"
    )
    rows = rows.withColumn("record_id", record_id)

    originals = materialize(
        rows.where(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(
            F.max(struct("page_id", "record_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
    )
    candidates, unmatched = build_bloom_filter(originals, "key").split(rows, "key")
    joined = salted_lookup(candidates, originals, ["key"], "record_id", "left")
    original = when(
        ~col("page_id").eqNullSafe(col("original.page_id")), col("original")
    )
    records = joined.unionByName(unmatched, allowMissingColumns=True).select(
        *("page_id", "url", "record_id", "payload"),
        unhex(sha1("payload")).alias("digest"),
        original["record_id"].alias("original_id"),
        original["url"].alias("original_url"),
    )

    date = captured_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    write_partition = partial(
        _write_staging_files, target.path, date, gzip_level, file_bytes
    )
    staged_files = materialize(
        records.mapInArrow(write_partition, "draft string, file string, records bigint")
    )
    return materialize(
        staged_files.mapInArrow(_commit_files, "file string, records bigint")
    )


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = RANGE_BYTES
) -> Archives:
    """Read the ".warc" and ".warc.gz" files under a folder. Empty files and folders produce no rows.

    Each record must pass gzip checksum, header, length and block digest validation. Only corrupt records are
    dropped: their bytes are reported as gaps and logged, and the scan resumes at the next valid record, even within
    a gzip member. A multi-record member that is truncated or fails its checksum is reported as a gap, but any of its
    records with a matching block digest are still returned.

    Large files are split across tasks in ranges of ``range_bytes``, with the same result as a sequential scan.
    """
    if range_bytes < 1:
        raise ValueError(f"A range must hold at least one byte: {range_bytes}")
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup=True, pathGlobFilter="*.{warc,warc.gz}"
    )
    scanned = _scan_files(reader.load(folder), range_bytes)
    gaps = scanned.where("problem IS NOT NULL").select(
        "file", "offset", "length", "problem"
    )
    gap_count, gap_bytes = gaps.agg(F.count("*"), F.sum("length")).first()
    if gap_count:
        log.warning(
            "Quarantined %d bytes in %d gaps of the archives under %s",
            gap_bytes,
            gap_count,
            folder,
        )

    records = scanned.where("problem IS NULL").select(
        *("file", "offset", "length"),
        *(col("headers")[field].alias(name) for name, field in _FIELD_COLUMNS.items()),
        col("headers")[PAGE_ID_FIELD.lower()].try_cast("bigint").alias("page_id"),
        *("payload_digest", "headers", "http_headers", "payload"),
    )
    return Archives(records, gaps)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` (e.g. ``payload``) from its referenced record, or with nulls if it is missing."""
    is_revisit = col("record_type").eqNullSafe("revisit")
    join_key = when(is_revisit, col("refers_to")).otherwise(col("record_id"))
    rows = nest_row(
        records, is_revisit=is_revisit, link=join_key, record_id=col("record_id")
    )
    revisits = rows.where("is_revisit")
    non_revisits = rows.where("NOT is_revisit")
    candidates, _ = build_bloom_filter(revisits, "link").split(non_revisits, "link")
    original_values = struct(*(col("row")[name].alias(name) for name in columns)).alias(
        "original"
    )
    originals = candidates.select("link", original_values).dropDuplicates(["link"])
    resolved = salted_lookup(revisits, originals, ["link"], "record_id", "left")
    fields = (
        col("original" if name in columns else "row")[name] for name in records.columns
    )
    return unnest_row(non_revisits).union(resolved.select(*fields))


def _write_staging_files(
    folder: str,
    date: str,
    gzip_level: int | None,
    file_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_size(sizes_of(batch["payload"]))
    )
    records = (
        _format_page_record(page, date, gzip_level)
        for chunk in chunks
        for page in chunk.to_pylist()
    )
    for file_index, first_record in enumerate(records):
        name = f"pages-{TaskContext.get().partitionId():05}-{file_index:03}.warc{'' if gzip_level is None else '.gz'}"
        staging_uri = f"{folder}/_draft-{uuid.uuid4().hex}"
        record_count = 0
        fs, path = resolve_filesystem(staging_uri)
        with fs.open_output_stream(
            path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            for record in chain([first_record], records):
                stream.write(record)
                record_count += 1
                if stream.tell() >= file_bytes:
                    break
        yield pa.record_batch(
            {
                "draft": [staging_uri],
                "file": [f"{folder}/{name}"],
                "records": [record_count],
            }
        )


def _commit_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for entry in batch.to_pylist():
            (fs, staging_path), (_, final_path) = resolve_filesystem(
                entry["draft"]
            ), resolve_filesystem(entry["file"])
            if fs.get_file_info(final_path).type == FileType.NotFound:
                fs.move(staging_path, final_path)
        yield batch.drop_columns("draft")


def _format_page_record(page: dict, date: str, gzip_level: int | None) -> bytes:
    headers = {
        "WARC-Type": "revisit" if page["original_id"] else "response",
        "WARC-Record-ID": page["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": _escape_target_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(page["digest"]),
        "Content-Type": "application/http;msgtype=response",
    }
    if page["page_id"] is not None:
        headers[PAGE_ID_FIELD] = page["page_id"]
    http = (
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d"
        % len(page["payload"])
    )
    if not page["original_id"]:
        return format_record(headers, http + BLANK_LINE + page["payload"], gzip_level)
    revisit_headers = {
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": page["original_id"],
        "WARC-Refers-To-Target-URI": _escape_target_uri(page["original_url"]),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http + BLANK_LINE, gzip_level)


def _escape_target_uri(url: str | None) -> str:
    """Percent-encode whitespace and non-ASCII characters so that a URL cannot terminate its header line."""
    return quote(url or "about:blank", safe=punctuation)


def _scan_files(listing: DataFrame, range_bytes: int) -> DataFrame:
    """Scan files in byte ranges, locating each range's first record the way ``salvage`` resyncs after corruption.

    An archive nested inside a record can misalign a range. This is detected as an overlap with earlier ranges, and
    only that range is rescanned, starting where they end. Each pass finalizes at least one more range per file.
    """
    split_expr = f"explode(sequence(0L, length - 1, {range_bytes}L)) AS cut"
    splits = listing.where("length > 0").selectExpr(
        "path AS file", "length", split_expr
    )
    stop_expr = f"least(cut + {range_bytes}L, length) AS stop"
    ranges = materialize(splits.selectExpr("file", "cut", "cut AS start", stop_expr))
    scanned = _scan_ranges(ranges, range_bytes)

    preceding_window = (
        Window.partitionBy("file")
        .orderBy("cut")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_start = greatest("cut", F.max("reach").over(preceding_window))
    while True:
        extents = scanned.groupBy(*_RANGE_KEYS).agg(
            expr("min(offset) AS first"), expr("max(offset + length) AS reach")
        )
        with_extents = ranges.join(extents, _RANGE_KEYS, "left").withColumn(
            "entry", expected_start
        )
        is_misaligned = "first < entry OR start > entry AS misled"
        ranges = materialize(
            with_extents.selectExpr(
                "file", "cut", "entry AS start", "stop", is_misaligned
            )
        )
        if (misaligned := ranges.where("misled")).isEmpty():
            return scanned
        aligned_rows = scanned.join(
            broadcast_if_small(misaligned.select(*_RANGE_KEYS)),
            _RANGE_KEYS,
            "left_anti",
        )
        scanned = aligned_rows.unionByName(_scan_ranges(misaligned, range_bytes))


def _scan_ranges(ranges: DataFrame, range_bytes: int) -> DataFrame:
    count, size = ranges.selectExpr("count(*)", "zeroifnull(sum(stop - cut))").first()
    num_tasks = max(
        ceil(size / range_bytes),
        min(count, ranges.sparkSession.sparkContext.defaultParallelism),
        1,
    )
    return materialize(
        ranges.repartition(num_tasks).mapInArrow(
            _scan_partition, from_arrow_schema(_SCAN_SCHEMA)
        )
    )


def _scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for split in (split for batch in batches for split in batch.to_pylist()):
        fs, path = resolve_filesystem(split["file"])
        with fs.open_input_file(path) as archive:
            rows, buffered_bytes = [], 0
            for entry in salvage(
                _ReadAheadBuffer(archive).read,
                archive.size(),
                split["start"],
                split["stop"],
            ):
                rows.append(split | _to_scan_row(entry))
                buffered_bytes += 1000 + len(rows[-1].get("payload", b""))
                if buffered_bytes >= _BUFFER_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)
                    rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _SCAN_SCHEMA)


def _to_scan_row(entry: Record | Gap) -> dict:
    if isinstance(entry, Gap):
        return entry._asdict()
    http_headers, payload = None, entry.block
    if entry.headers.get("content-type", "").startswith("application/http"):
        http_headers, _, payload = entry.block.partition(BLANK_LINE)
    digest = digest_to_hex(entry.headers.get("warc-payload-digest"))
    return entry._asdict() | {
        "payload_digest": digest,
        "http_headers": http_headers,
        "payload": payload,
    }


class _ReadAheadBuffer:
    """Serves small reads at nearby offsets from one large read to reduce round trips to remote storage."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        self._size = file.size()
        self._start = 0
        self._buffer = b""

    def read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset >= end:
            return b""
        if offset < self._start or end > self._start + len(self._buffer):
            self._start, self._buffer = offset, self._file.read_at(
                max(size, _BUFFER_BYTES), offset
            )
        return self._buffer[offset - self._start : end - self._start]
