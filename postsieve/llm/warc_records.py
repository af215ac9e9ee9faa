"""WARC record serialization (ISO 28500) and a corruption-tolerant scanner."""

import base64
import gzip
import hashlib
import re
import zlib
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

BLANK_LINE = b"\r\n\r\n"
GZIP_MAGIC = b"\x1f\x8b\x08"
VERSION_LINE = re.compile(rb"WARC/\d\.\d{1,2}\r\n")
RECORD_START = re.compile(re.escape(GZIP_MAGIC) + b"|" + VERSION_LINE.pattern)
FIELD_NAME = re.compile(r"[-!#$%&'*+.^_`|~0-9a-z]+")
MANDATORY_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")

# Matches a line break that is not followed by a field, a continuation line or the end of the buffer.
_BROKEN_LINE = re.compile(rb"\r\n(?![ \t]|[!-9;-~]*(:|\r?\Z))")

# A Spark row cannot hold much more. The writer rejects larger records so that its output is always readable.
MAX_RECORD_BYTES = 1 << 30
_STEP = 1 << 13
# Members with a larger uncompressed size are decompressed twice rather than buffered during checksum validation.
_KEPT_BYTES = 16 << 20

# Reads up to ``size`` bytes at ``offset``, returning fewer only at the end of the input.
ReadAt = Callable[[int, int], bytes]


class Record(NamedTuple):
    """A validated record. If it is compressed, ``offset`` and ``length`` refer to its gzip member.

    If that member is corrupt, the length is 0 and the member's bytes are reported as a gap.
    """

    offset: int
    length: int
    headers: dict[str, str]
    block: bytes


class Gap(NamedTuple):
    """A byte range outside any valid record, with the validation error at its start.

    A gzip member with corrupt data between valid records is one gap, sharing those records' ``offset`` and ``length``.
    """

    offset: int
    length: int
    problem: str


class _CorruptRecordError(Exception):
    """Raised on corrupt data. If records were already recovered, ``resume`` is the earliest offset of the next one."""

    resume = 0


class _Stream:
    """A buffered reader over sequential chunks that discards the bytes before the last ``skip_to`` offset."""

    def __init__(self, chunks: Iterator[bytes], size: int):
        self._pieces = chunks
        self._size = size
        self._start = 0
        self._buffer = bytearray()

    def read(self, offset: int, size: int) -> bytes:
        end = min(offset + size, self._size)
        if offset >= end:
            return b""
        while self._start + len(self._buffer) < end:
            self._buffer += next(self._pieces)
        return bytes(memoryview(self._buffer)[offset - self._start : end - self._start])

    def skip_to(self, offset: int) -> None:
        skipped_bytes = min(offset - self._start, len(self._buffer))
        del self._buffer[:skipped_bytes]
        self._start += skipped_bytes

    def skip_and_read(self, offset: int, size: int) -> bytes:
        self.skip_to(offset)
        return self.read(offset, size)


def format_record(
    headers: Mapping[str, str], block: bytes, gzip_level: int | None
) -> bytes:
    """Serialize a record with its length and block digest, as its own gzip member unless ``gzip_level`` is None."""
    fields = {
        **headers,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    lines = ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    record = "\r\n".join(lines).encode() + BLANK_LINE + block + BLANK_LINE
    if len(record) > MAX_RECORD_BYTES:
        raise ValueError(
            f"Record {headers['WARC-Record-ID']} has {len(record)} bytes, too many to be read back"
        )
    return record if gzip_level is None else gzip.compress(record, gzip_level, mtime=0)


def format_sha1_digest(digest: bytes) -> str:
    return f"sha1:{base64.b32encode(digest).decode()}"


def digest_to_hex(labelled_digest: str | None) -> str | None:
    """Convert a Base32 or hexadecimal "algorithm:value" digest to hex. Return None if it is not recognized."""
    algorithm, _, value = (labelled_digest or "").lower().partition(":")
    if algorithm not in DIGEST_ALGORITHMS:
        return None
    if len(value) == 2 * hashlib.new(algorithm).digest_size and not value.endswith("="):
        return value
    try:
        return base64.b32decode(value + "=" * (-len(value) % 8), casefold=True).hex()
    except ValueError:
        return None


def salvage(
    read: ReadAt, size: int, start: int = 0, stop: int | None = None
) -> Iterator[Record | Gap]:
    """Yield an archive's valid records and the gaps between them, which together cover every byte.

    After a validation failure, the scan resyncs by trying each subsequent gzip member header or version line until
    it finds a valid record. If a corrupt record contains an uncompressed archive, the nested records are recovered too.

    Given a byte range, yields the records that start in it and the entire gap after each. Bytes before the first such
    record belong to an earlier range, unless the range starts at 0.
    """
    stop = size if stop is None else min(stop, size)
    offset, gap, is_synced = start, None, start == 0
    while offset < (scan_limit := size if is_synced else stop):
        try:
            entries = (
                _read_gzip_member(read, offset)
                if read(offset, 3) == GZIP_MAGIC
                else iter([_read_record(read, offset)])
            )
            first_record = next(entries)
        except _CorruptRecordError as error:
            if is_synced and not gap:
                gap = Gap(offset, 0, str(error))
            offset = _find_next_marker(read, offset + 1, scan_limit)
            continue
        if gap:
            yield gap._replace(length=offset - gap.offset)
        if offset >= stop:
            return
        yield first_record
        try:
            yield from entries
            offset, gap = offset + first_record.length, None
        except _CorruptRecordError as error:
            offset, gap = _find_next_marker(read, error.resume, size), Gap(
                offset, 0, str(error)
            )
        is_synced = True
    if gap:
        yield gap._replace(length=size - gap.offset)


def _find_next_marker(
    read: ReadAt, offset: int, scan_limit: int, marker: re.Pattern = RECORD_START
) -> int:
    for start in range(offset, scan_limit, _STEP):
        if match := marker.search(read(start, _STEP + len(b"WARC/0.18\r\n"))):
            return start + match.start()
    return scan_limit


def _inflate(read: ReadAt, offset: int) -> Iterator[tuple[bytes, int]]:
    """Decompress a gzip member, yielding each chunk with the compressed offset reached so far.

    A chunk that fails is retried byte by byte to recover all data before the corruption.
    """
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    chunk_size = _STEP
    while not decompressor.eof:
        if not (compressed := read(offset, chunk_size)):
            raise _CorruptRecordError("gzip member is cut short")
        snapshot = decompressor.copy()
        try:
            chunk = decompressor.decompress(compressed)
        except zlib.error:
            if chunk_size == 1:
                raise _CorruptRecordError("gzip member is corrupt") from None
            decompressor, chunk_size = snapshot, 1
            continue
        offset += len(compressed) - len(decompressor.unused_data)
        yield chunk, offset


def _find_compressed_offset(read: ReadAt, offset: int, size: int) -> int:
    """Return the compressed offset reached once a gzip member has produced ``size`` uncompressed bytes."""
    decompressor = zlib.decompressobj(zlib.MAX_WBITS | 16)
    while size:
        size -= len(decompressor.decompress(compressed := read(offset, _STEP), size))
        offset += len(compressed) - len(decompressor.unconsumed_tail)
    return offset


def _read_gzip_member(read: ReadAt, offset: int) -> Iterator[Record | Gap]:
    """Yield a gzip member's valid records, followed by a gap if it contains any other data.

    Raises if the member is truncated or corrupt. For a multi-record member, records with a valid block digest are
    yielded before raising.
    """
    chunks, size, gzip_error = [], 0, None
    try:
        for chunk, end in _inflate(read, offset):
            size += len(chunk)
            if size <= _KEPT_BYTES:
                chunks.append(chunk)
    except _CorruptRecordError as error:
        gzip_error, end = error, offset
    content = _Stream(
        (
            iter(chunks)
            if size <= _KEPT_BYTES
            else (chunk for chunk, _ in _inflate(read, offset))
        ),
        size,
    )

    position, recovered_end, problem = 0, 0, None
    while position < size:
        content.skip_to(position)
        try:
            record = _read_record(content.read, position)
        except _CorruptRecordError as error:
            problem = problem or str(error)
            position = _find_next_marker(
                content.skip_and_read, position + 1, size, VERSION_LINE
            )
            continue
        position += record.length
        is_only_record = (
            position == record.length
            and content.read(position, len(b"WARC/")) != b"WARC/"
        )
        if (
            not gzip_error
            or _get_block_digest_algorithm(record.headers)
            and not is_only_record
        ):
            yield record._replace(offset=offset, length=end - offset)
            recovered_end = position
    if gzip_error:
        gzip_error.resume = _find_compressed_offset(
            read, offset, max(recovered_end - len(BLANK_LINE), 0)
        )
        raise gzip_error
    if not recovered_end:
        raise _CorruptRecordError(problem or "no version line")
    if problem:
        yield Gap(offset, end - offset, problem)


def _read_record(read: ReadAt, offset: int) -> Record:
    buffer = read(offset, read_size := 1024)
    if not (version := VERSION_LINE.match(buffer)):
        raise _CorruptRecordError("no version line")
    while (header_end := buffer.find(BLANK_LINE)) < 0:
        if (
            len(buffer) < read_size
            or read_size >= MAX_RECORD_BYTES
            or _BROKEN_LINE.search(buffer)
        ):
            raise _CorruptRecordError("header does not end")
        buffer = read(offset, read_size := 4 * read_size)

    headers = _parse_fields(buffer[version.end() : header_end].decode(errors="replace"))
    if (
        not re.fullmatch("[0-9]{1,18}", headers["content-length"])
        or int(headers["content-length"]) > MAX_RECORD_BYTES
    ):
        raise _CorruptRecordError("content length is unusable")
    start = offset + header_end + len(BLANK_LINE)
    length = int(headers["content-length"])
    if read(start + length, len(BLANK_LINE)) != BLANK_LINE:
        raise _CorruptRecordError("block does not end at its stated length")

    block = read(start, length)
    algorithm = _get_block_digest_algorithm(headers)
    if algorithm and hashlib.new(algorithm, block).hexdigest() != digest_to_hex(
        headers["warc-block-digest"]
    ):
        raise _CorruptRecordError("block digest differs")
    return Record(offset, start + length + len(BLANK_LINE) - offset, headers, block)


def _get_block_digest_algorithm(headers: Mapping[str, str]) -> str | None:
    algorithm = headers.get("warc-block-digest", "").partition(":")[0].lower()
    return algorithm if algorithm in DIGEST_ALGORITHMS else None


def _parse_fields(header_text: str) -> dict[str, str]:
    """Parse header fields, keyed by lowercase name. Rejects a truncated header that runs into the next record's."""
    fields: dict[str, str] = {}
    for line in re.sub(r"\r\n[ \t]+", " ", header_text).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.lower()
        if (
            not colon
            or not FIELD_NAME.fullmatch(name)
            or name in MANDATORY_FIELDS
            and name in fields
        ):
            raise _CorruptRecordError("header is malformed")
        fields[name] = value.strip()
    if any(name not in fields for name in MANDATORY_FIELDS):
        raise _CorruptRecordError("header lacks a mandatory field")
    return fields
