import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm import queries, substring_dedup
from postsieve.llm.arrays import Ragged
from postsieve.llm.segments import split_into_segments
from postsieve.llm.substring_dedup import remove_duplicate_substrings, deduplicate_text
from tests.llm import support
from tests.llm.support import edited, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def brute_force_dedup(rows, window: int) -> dict[tuple, tuple[list, bytes]]:
    """Return the removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0)
    ):
        data = (text or "").encode()
        duplicate_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                duplicate_mask[start : start + window] = b"x" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        results[doc_id, text] = [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes
    return results


def make_repetitive_documents() -> list[tuple[int, str]]:
    rng = random.Random(1)
    original = generate_text(1, 300)
    passage = generate_text(2, 30)
    texts = [
        original,
        original,
        *(edited(original, seed, seed) for seed in range(1, 25)),
    ]
    texts += [
        f"{generate_text(seed, 20)} {passage} {generate_text(-seed, 20)}"
        for seed in range(100, 160)
    ]
    texts += [
        f"{generate_text(seed, 9)}|{original[40 : 40 + size]}|"
        for seed, size in enumerate([99, 100, 101], start=200)
    ]
    texts += [
        "z" * 100,
        "y" * 101,
        "x" * 5_000,
        "é漢" * 300,
        *(generate_text(num_words, num_words) * 9 for num_words in range(1, 22)),
    ]
    texts += ["".join(rng.choices("ab", k=300)) for _ in range(5)]
    texts += [
        generate_text(3, 40)[:80],
        generate_text(3, 40)[80:],
        generate_text(3, 40),
    ]
    rng.shuffle(texts)
    return [*enumerate(texts), *enumerate(texts[:40]), (None, original)]


@pytest.mark.parametrize(
    "window, shard_bytes, queue_bytes",
    [(100, 1 << 22, 1 << 18), (100, 8_000, 1 << 22), (12, 1 << 16, 1 << 22)],
    ids=["spilling queues", "crowded anchors", "short window"],
)
def test_removal_matches_brute_force(make_docs, window, shard_bytes, queue_bytes):
    rows = make_repetitive_documents() + make_edge_case_documents()
    results = collect_rows(
        remove_duplicate_substrings(
            support.with_conflicting_columns(make_docs(rows)),
            window,
            shard_bytes,
            queue_bytes,
        )
    )
    expected = brute_force_dedup(rows, window)
    assert len(results) == len(rows)
    for row in results:
        assert (list(map(tuple, row["removed"])), row["kept"]) == expected[
            row["doc_id"], row["text"]
        ]
    support.assert_conflicting_columns_preserved(results[0], replaced=["Kept"])


def find_single_shard_duplicates(
    texts: list[bytes], spill_dir, queue_bytes: int
) -> set[tuple[int, int]]:
    """Return (document index, start offset) for each duplicate window, with all segments in a single shard."""
    docs, starts, windows, anchors, _ = split_into_segments(
        Ragged.from_bytes(pa.array(texts)), 100
    )
    data = [
        texts[doc][start : start + count + 99]
        for doc, start, count in zip(docs, starts, windows)
    ]
    shard = pa.record_batch(
        dict(
            doc=docs,
            version=0 * docs,
            start=starts,
            windows=windows,
            anchor=anchors,
            data=data,
        )
    )
    batches = substring_dedup._find_shard_duplicates(
        100, str(spill_dir), queue_bytes, iter([shard.sort_by("anchor")])
    )
    runs = (run for batch in batches for run in batch.to_pylist())
    return {
        (run["doc"], run["start"] + offset)
        for run in runs
        for offset in range(run["windows"])
    }


def test_skips_suffix_sort_for_texts_sharing_only_a_short_phrase(tmp_path, monkeypatch):
    rng = random.Random(5)
    original_sort = substring_dedup.descending_suffixes
    sort_inputs = []
    phrase = rng.randbytes(80)
    passage = rng.randbytes(100)
    texts = [rng.randbytes(60) + phrase + rng.randbytes(60) for _ in range(300)]
    texts += [b"ab" + passage + b"c", b"d" + passage + b"ef"]

    def sort_spy(text: np.ndarray, *args):
        sort_inputs.append(text.tobytes())
        return original_sort(text, *args)

    monkeypatch.setattr(substring_dedup, "descending_suffixes", sort_spy)
    assert find_single_shard_duplicates(texts, tmp_path, 1 << 22) == {(301, 1)}
    assert sort_inputs == [passage * 2]


@pytest.mark.parametrize("queue_bytes", [800, 2_400])
def test_finds_duplicates_across_blocks_within_a_shard(tmp_path, queue_bytes):
    passage = random.Random(6).randbytes(180)
    assert find_single_shard_duplicates([passage, passage], tmp_path, queue_bytes) == {
        (1, start) for start in range(81)
    }


def test_hashes_are_packed_into_few_shuffle_rows_with_bounded_bucket_size(
    make_docs, monkeypatch
):
    monkeypatch.setattr(substring_dedup, "BUCKET_SEGMENTS", 2_000)
    for num_docs in (40, 160):
        docs = make_docs(
            [(seed, generate_text(seed % 2 * seed, 3_000)) for seed in range(num_docs)]
        )
        texts = docs.selectExpr(
            "doc_id AS doc", "0L AS version", "binary(text) AS data"
        )
        packed_rows = substring_dedup._bucket_segment_hashes(texts, 100).collect()
        segment_counts = Counter()
        for row in packed_rows:
            segment_counts[row.bucket] += (
                len(row.records) // substring_dedup._HASHED.itemsize
            )
        assert len(packed_rows) < segment_counts.total() / 50
        assert max(segment_counts.values()) < 3_000


def test_texts_shorter_than_window_are_unchanged(make_docs):
    result_df = remove_duplicate_substrings(
        make_docs([(1, "same"), (2, "same"), (3, None)])
    ).select("doc_id", "kept")
    assert dict(result_df.collect()) == {1: b"same", 2: b"same", 3: b""}


def test_dedup_preserves_valid_utf8_and_drops_emptied_documents(make_docs):
    passage = generate_text(4, 40)
    # In UTF-8, "é" and "ĩ" share their last byte; "ä" and "ö" share their first.
    rows = [
        (1, f"one é{passage}ä"),
        (2, f"two ĩ{passage}ö end"),
        (3, passage),
        (4, None),
        (5, ""),
    ]
    docs = support.with_conflicting_columns(make_docs(rows))
    deduped_rows = collect_rows(deduplicate_text(docs))
    assert {row["doc_id"]: row["text"] for row in deduped_rows} == {
        1: rows[0][1],
        2: "two  end",
        4: None,
        5: "",
    }
    assert list(deduped_rows[0]) == docs.columns


def test_empty_input(make_docs):
    assert remove_duplicate_substrings(make_docs([])).collect() == []


def test_query_on_sample_documents(spark, small_dir):
    expected = [
        {
            "doc_id": doc_id,
            "n_bytes": len(text.encode()),
            "n_removed": len(text.encode()) - len(kept_bytes),
            "n_spans": len(removed_spans),
            "kept_sha256": hashlib.sha256(kept_bytes).hexdigest(),
        }
        for (doc_id, text), (removed_spans, kept_bytes) in brute_force_dedup(
            support.read_documents(small_dir), 100
        ).items()
    ]
    assert_same_rows(queries.repeated_passages(spark, small_dir), expected)
