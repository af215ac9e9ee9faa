from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from postsieve.llm import queries
from postsieve.llm.minhash import MinHash, drop_near_duplicates, mark_near_duplicates
from postsieve.llm.tiles import assign_to_tiles
from tests.llm import support
from tests.llm.support import edited, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows, collect_rows


def make_shingles(text: str | None, shingle_size: int) -> set:
    words = [word.encode().lower() for word in support.split_words(text)]
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def brute_force_dedup(rows, shingle_size: int) -> list[dict]:
    ids = [doc_id for doc_id, _ in rows]
    sets = [make_shingles(text, shingle_size) for _, text in rows]

    def is_similar(a: int, b: int) -> bool:
        overlap = len(sets[a] & sets[b])
        return 100 * overlap >= 80 * (len(sets[a]) + len(sets[b]) - overlap) > 0

    component_ids = support.brute_force_component_ids(ids, is_similar)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": component_id,
            "kept": doc_id == component_id,
        }
        for doc_id, shingles, component_id in zip(ids, sets, component_ids)
    ]


def make_near_threshold_documents() -> list[tuple[int, str]]:
    """Build edited copies followed by their original, a chain of small edits, and pairs at and just below 80% similarity."""
    original = generate_text(1, 150)
    chain = [generate_text(2, 120)]
    words = [f"w{i}" for i in range(11)]
    for step in range(40):
        chain.append(edited(chain[-1], step, 4 + step % 5))
    texts = [
        *(edited(original, seed, 2 + seed % 11) for seed in range(120)),
        original,
        original.upper(),
        *chain,
    ]
    texts += [
        " ".join(words),
        " ".join(words[:9]),
        " ".join(words[3:]),
        "word",
        "WORD\n",
        "word word",
    ]
    return list(enumerate(texts))


def test_components_match_brute_force_when_groups_span_many_tiles(make_docs):
    rows = make_near_threshold_documents() + make_edge_case_documents()
    marked_df = mark_near_duplicates(
        make_docs(rows), MinHash(shingle_words=2), block_rows=8
    )
    assert_same_rows(marked_df, brute_force_dedup(rows, 2))


def test_query_on_sample_documents(spark, small_dir):
    assert_same_rows(
        queries.near_duplicates(spark, small_dir),
        brute_force_dedup(support.read_documents(small_dir), 2),
    )


def test_keeps_one_row_per_component(make_docs):
    text = generate_text(3, 400)
    rows = [
        (None, text),
        (7, text),
        (5, edited(text, 1, 2)),
        (8, edited(text, 2, 60)),
        *make_edge_case_documents(),
    ]
    docs = support.with_conflicting_columns(make_docs(rows))
    deduped_rows = collect_rows(drop_near_duplicates(docs))
    assert sorted(
        ((row["doc_id"], row["text"]) for row in deduped_rows), key=repr
    ) == sorted(set(rows[2:]), key=repr)
    assert list(deduped_rows[0]) == docs.columns
    support.assert_conflicting_columns_preserved(deduped_rows[0])


def test_empty_input(make_docs):
    assert drop_near_duplicates(make_docs([])).collect() == []


def test_pruning_rarely_misses_pairs_at_threshold_and_rejects_dissimilar_pairs_early():
    minhash = MinHash()
    pruned_outcomes = [
        (compared, matches)
        for compared, min_matches in minhash.least_matches.items()
        for matches in range(min_matches)
    ]
    assert sum(comb(n, m) * 0.8**m * 0.2 ** (n - m) for n, m in pruned_outcomes) < 5e-6

    text = generate_text(4, 500)
    sketches = minhash.sketches(
        minhash.sets(
            pa.array(
                [text, edited(text, 1, 5), edited(text, 2, 80), generate_text(5, 500)]
            )
        )
    )
    scores = minhash.promise(sketches, np.zeros(3, int), np.arange(1, 4))
    assert scores[0] > 128 and scores[1:].tolist() == [0, 0]


def test_rejects_out_of_range_threshold():
    with pytest.raises(ValueError, match="threshold"):
        MinHash(threshold=80)


def test_tiles_cover_all_cross_component_pairs_and_scale_linearly_for_large_component(
    spark,
):
    members = spark.range(900).selectExpr(
        "id DIV 600 group", "id node", "least(id, 4) component", "1 weight"
    )
    rows = assign_to_tiles(members, block_weight=20).collect()
    tiles_by_node = {
        node: {(row.low, row.high) for row in rows if row.node == node}
        for node in range(600)
    }
    assert all(
        tiles_by_node[a] & tiles_by_node[b]
        for a, b in combinations(range(600), 2)
        if a < 4
    )
    assert len(rows) < 750 and {row.group for row in rows} == {0}
