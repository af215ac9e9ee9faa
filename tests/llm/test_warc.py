"""These tests use synthetic pages and deliberately corrupted archives."""

import gzip
import hashlib
import random
import tracemalloc
import zlib
from datetime import UTC, datetime
from itertools import pairwise

import pytest

from postsieve.llm import queries, queries_sql, warc_records
from postsieve.llm.warc import read_archives, resolve_revisits, write_archives
from postsieve.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    format_record,
    salvage,
)
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support.compare import assert_same_rows, run_sql

NOON = datetime(2025, 6, 1, 12, tzinfo=UTC)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(number: int, gzip_level: int | None, content: bytes | None = None) -> bytes:
    headers = {
        "WARC-Type": "resource",
        "WARC-Record-ID": f"<urn:test:{number}>",
        "WARC-Date": "2025-06-01T12:00:00Z",
    }
    return format_record(headers, content or block(number), gzip_level)


def block(number: int) -> bytes:
    """Build a content block containing both the gzip and WARC markers that a recovery scan searches for."""
    return (
        generate_text(number, 40 + 3_000 * (number == 2)).encode()
        + b"\x1f\x8b\x08 WARC/1.1\r\n\r\n\r\n end"
    )


def scan_range(data: bytes, *bounds: int) -> list[Record | Gap]:
    return list(
        salvage(lambda offset, size: data[offset : offset + size], len(data), *bounds)
    )


def scan(data: bytes) -> list[Record | Gap]:
    items = scan_range(data)
    spans = sorted({(item.offset, item.length) for item in items})
    assert [offset for offset, _ in spans] + [len(data)] == [0] + [
        offset + length for offset, length in spans
    ]
    return items


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_skips_only_corrupt_record(gzip_level):
    rng = random.Random(1)
    records = [record(number, gzip_level) for number in range(5)]
    for _ in range(300):
        corrupt_index = rng.randrange(5)
        original = records[corrupt_index]
        cut_offset = rng.randrange(1, len(original) - 8)
        flip_offset = len(original) - rng.randrange(30, 90)
        flipped = (
            original[:flip_offset]
            + bytes([original[flip_offset] ^ 0x55])
            + original[flip_offset + 1 :]
        )
        corrupted = rng.choice(
            [
                original[:cut_offset],
                original[cut_offset:],
                flipped,
                rng.randbytes(9_000),
            ]
        )
        items = scan(
            b"".join(
                [*records[:corrupt_index], corrupted, *records[corrupt_index + 1 :]]
            )
        )
        assert [item.block for item in items if isinstance(item, Record)] == [
            block(n) for n in range(5) if n != corrupt_index
        ]
        start = sum(map(len, records[:corrupt_index]))
        assert [item[:2] for item in items if isinstance(item, Gap)] == [
            (start, len(corrupted))
        ]


@pytest.mark.parametrize("gzip_level", [None, 6])
def test_arbitrary_range_splits_match_full_scan(gzip_level):
    rng = random.Random(2)
    records = [record(number, gzip_level) for number in range(6)]
    for _ in range(200):
        parts = [
            rng.choice([raw, raw, raw[: rng.randrange(len(raw))], rng.randbytes(9_000)])
            for raw in records
        ]
        data = b"".join(parts)
        boundary_offsets = (len(parts[0]) + step for step in range(3))
        split_offsets = sorted(
            {
                0,
                len(data),
                *boundary_offsets,
                *rng.sample(range(len(data)), rng.randrange(20)),
            }
        )
        assert [
            item
            for bounds in pairwise(split_offsets)
            for item in scan_range(data, *bounds)
        ] == scan(data)


@pytest.mark.parametrize("range_bytes", [700, 2_500])
def test_range_scans_ignore_archive_nested_in_record(spark, tmp_path, range_bytes):
    nested = record(
        10,
        None,
        b"".join(record(number, 6 if number % 2 else None) for number in range(20, 28)),
    )
    # The fake record starts inside a valid record. Parsing from that offset would consume the next three records.
    overlapped = b"".join(record(number, 6) for number in (3, 4, 5))
    fake_record = record(30, None, b"\r\n\r\n" + overlapped)
    outer_record = record(
        11, None, b"x" * 2_500 + fake_record[: fake_record.index(overlapped) - 4]
    )
    data = (
        record(0, 6)
        + nested
        + record(1, 6)[:100]
        + outer_record
        + overlapped
        + b"\r\n\r\n"
        + record(6, None)
    )
    assert fake_record in data
    (tmp_path / "nested.warc").write_bytes(data)

    records, gaps = read_archives(spark, str(tmp_path), range_bytes)
    actual = sorted((row.offset, row.record_id) for row in records.collect())
    assert [record_id for _, record_id in actual] == [
        f"<urn:test:{number}>" for number in (0, 10, 11, 3, 4, 5, 6)
    ]
    assert sorted(gaps.drop("file").collect()) == [
        item for item in scan(data) if isinstance(item, Gap)
    ]


def test_recovers_valid_records_from_gzip_member_with_corrupt_record():
    records = [record(number, None) for number in range(4)]
    for corrupt_index, original in enumerate(records):
        for corrupted in (
            original[:-20],
            original[5:],
            original.replace(b" end", b" END"),
            bytes(50_000),
        ):
            member = gzip.compress(
                b"".join(
                    [*records[:corrupt_index], corrupted, *records[corrupt_index + 1 :]]
                )
            )
            items = scan(member + record(4, 6))
            blocks = [item.block for item in items if isinstance(item, Record)]
            assert blocks == [
                block(number) for number in range(5) if number != corrupt_index
            ]
            assert [item[:2] for item in items if isinstance(item, Gap)] == [
                (0, len(member))
            ]


@pytest.mark.parametrize("gzip_level", [0, 6])
@pytest.mark.parametrize("following", [[], [1_000]])
def test_truncated_stream_yields_each_complete_record_once(gzip_level, following):
    truncated = gzip.compress(
        b"".join(record(number, None) for number in range(1_000)), gzip_level
    )[:-100]
    data = truncated + b"".join(record(number, 6) for number in following)
    items = scan(data)
    assert [item.block for item in items if isinstance(item, Record)] == [
        *map(block, [*range(999), *following])
    ]
    assert [item[:2] for item in items if isinstance(item, Gap)] == [
        (0, len(truncated))
    ]


def test_writer_rejects_records_over_reader_size_limit(monkeypatch):
    monkeypatch.setattr(warc_records, "MAX_RECORD_BYTES", len(record(1, None)))
    assert scan(record(1, 6))[0].block == block(1)
    with pytest.raises(ValueError, match="too many to be read back"):
        record(1, 6, block(1) + b"!")


def test_streams_gzip_member_larger_than_max_record_size():
    uncompressed = record(0, None, bytes(1 << 20))
    compressor = zlib.compressobj(1, wbits=zlib.MAX_WBITS | 16)
    count = MAX_RECORD_BYTES // len(uncompressed) + 2
    data = (
        b"".join(compressor.compress(uncompressed) for _ in range(count))
        + compressor.flush()
    )
    tracemalloc.start()
    try:
        item_types = [
            type(item)
            for item in salvage(
                lambda offset, size: data[offset : offset + size], len(data)
            )
        ]
        _, peak = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert item_types == [Record] * count and peak < 64 << 20


def test_garbage_after_version_line_is_not_parsed_as_next_record_header():
    garbage = b"WARC/1.1\r\n\x00\xff (not a name): "
    gap, recovered = scan(garbage + record(1, None))
    assert gap == (0, len(garbage), "header is malformed") and recovered.block == block(
        1
    )


def test_reads_records_from_other_warc_writers():
    uncompressed = (
        b"WARC/1.0\r\nwarc-type: metadata\r\nWARC-Record-ID: <a>\r\nWARC-Date: x\r\n"
        b"Note: one\r\n two\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    )
    items = scan(gzip.compress(uncompressed * 2) + uncompressed)
    assert [(item.headers["note"], item.block) for item in items] == [
        ("one two", b"hi")
    ] * 3
    assert (
        scan(uncompressed.replace(b"Length: 2", b"Length: -2"))[0].problem
        == "content length is unusable"
    )
    assert scan(b"") == []


@pytest.mark.parametrize("gzip_level", [None, 1])
def test_edge_case_pages_round_trip_and_duplicates_become_revisits(
    spark, tmp_path, gzip_level
):
    large, small = "é" * 500, "x" * 999
    pages = [
        (1, "http://a.example/1", large),
        (None, None, large),
        *[(9, "http://a.example/ü \r\nX: y", large)] * 2,
    ]
    pages += [
        (2, "", small),
        (3, "", small),
        (4, None, None),
        (4, None, "WARC/1.1\r\n\r\n" + generate_text(1, 50_000)),
    ]
    output_dir = str(tmp_path / "some archives")
    source_df = with_conflicting_columns(
        spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2)
    )
    files = write_archives(
        source_df, output_dir, NOON, gzip_level=gzip_level, file_bytes=600
    ).collect()
    assert sum(file.records for file in files) == len(pages) and len(files) > 3

    records, gaps = read_archives(spark, output_dir)
    rows = resolve_revisits(with_conflicting_columns(records), "payload").collect()
    for row in rows:
        assert_conflicting_columns_preserved(row.asDict())
    types = {1: "revisit", None: "revisit"}
    expected = [
        (page_id, (html or "").encode(), types.get(page_id, "response"))
        for page_id, _, html in pages
    ]
    assert sorted(
        ((row.page_id, row.payload, row.record_type) for row in rows), key=repr
    ) == sorted(expected, key=repr)
    assert {row.url for row in rows} == {
        "http://a.example/1",
        "about:blank",
        "http://a.example/%C3%BC%20%0D%0AX:%20y",
    }
    assert gaps.isEmpty()
    with pytest.raises(FileExistsError):
        write_archives(source_df, output_dir, NOON)


def test_gaps_are_returned_and_logged(spark, tmp_path, caplog):
    first = record(0, 6)
    (tmp_path / "damaged.warc.gz").write_bytes(
        first + record(1, 6)[:100] + record(3, 6)
    )
    (tmp_path / "empty.warc").touch()
    records, gaps = read_archives(spark, str(tmp_path))
    assert sorted(row.record_id for row in records.collect()) == [
        "<urn:test:0>",
        "<urn:test:3>",
    ]
    assert [(row.offset, row.length) for row in gaps.collect()] == [(len(first), 100)]
    assert "Quarantined 100 bytes in 1 gaps" in caplog.text


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archives(
            spark.createDataFrame([], PAGES_SCHEMA), str(tmp_path / "none"), NOON
        ).collect()
        == []
    )
    assert read_archives(spark, str(tmp_path / "none")).records.collect() == []


def test_round_trip_matches_python_reference_with_oversized_url(spark, tmp_path):
    rng = random.Random(3)
    bodies = [None, "", "x" * 999, "x" * 1_000, "é" * 500, generate_text(1, 900)]
    pages = [
        (page_id, f"http://a.example/{page_id}", rng.choice(bodies))
        for page_id in range(30)
    ]
    pages.append((-1, "http://a.example/" + "u" * 17_000_000, bodies[-1]))
    spark.createDataFrame(pages, PAGES_SCHEMA).coalesce(2).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    expected = []
    for page_id, _, html in pages:
        payload = (html or "").encode()
        response_id = (
            max(other_id for other_id, _, body in pages if body == html)
            if len(payload) >= 1_000
            else page_id
        )
        type_and_ref = (
            ("response", None) if response_id == page_id else ("revisit", response_id)
        )
        expected.append(
            (page_id, len(payload), hashlib.sha1(payload).hexdigest(), *type_and_ref)
        )
    assert sorted(
        map(tuple, queries.warc_round_trip(spark, str(tmp_path)).collect())
    ) == sorted(expected)


def test_query_matches_sql_reference(spark, sample_dir):
    assert_same_rows(
        queries.warc_round_trip(spark, sample_dir),
        run_sql(queries_sql.WARC_ROUND_TRIP, sample_dir),
    )
