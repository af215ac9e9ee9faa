from collections import Counter
from math import inf

import pytest
import regex
from pyspark.sql.functions import col

from postsieve.llm import queries
from postsieve.llm.spotsigs import (
    COMMON_WORDS,
    UNSPACED_SCRIPTS,
    SpotSigs,
    as_string,
    jaccard_similarity,
    cluster_by_spot_signatures,
)
from tests.llm import support
from tests.llm.support import edited, make_edge_case_documents, generate_text
from tests.support.compare import assert_same_rows


def spots(
    text: str | None, chain: int = 2, distance: int = 1, longest_gap: float = 12
) -> Counter:
    words = regex.findall(
        r"[\p{L}\p{M}\p{N}]+",
        regex.sub(UNSPACED_SCRIPTS, r" \g<0> ", (text or "").lower()),
    )
    stopwords = set(COMMON_WORDS)
    content_words = [word for word in words if word not in stopwords]
    signatures = Counter()
    content_index = 0
    for position, word in enumerate(words):
        content_index += word not in stopwords
        if word in stopwords or position == 0:
            last_anchor = position
        if not 0 < position - last_anchor <= longest_gap or len(content_words) == len(
            words
        ):
            signatures[
                word,
                *content_words[
                    content_index
                    + distance
                    - 1 : content_index
                    + chain * distance : distance
                ],
            ] += 1
    return signatures


def jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total() if left or right else 1.0


@pytest.mark.parametrize("chain, distance", [(2, 1), (3, 2)])
def test_similarity_matches_multiset_jaccard(spark, chain, distance):
    text = generate_text(1, 200)
    pairs = [(text, edited(text, edits, edits)) for edits in range(0, 60, 3)] + [
        (text, f"{text} {text}"),
        (text, ""),
    ]
    pairs += [
        ("x y z " * 9, "x y z " * 8),
        ("x y z", "X, y z!"),
        *((doc_text, doc_text) for _, doc_text in make_edge_case_documents()),
    ]
    spotsigs = SpotSigs(chain=chain, distance=distance)
    texts = spark.createDataFrame(pairs, "a string, b string").coalesce(2)
    fingerprints_df = texts.withColumn("f", spotsigs.fingerprints(x="a", y="b"))
    x, y = col("f.x"), col("f.y")
    comparison_df = fingerprints_df.select(
        "a",
        "b",
        jaccard_similarity(x, y),
        spotsigs.matches(x, y),
        as_string(x) == as_string(y),
    )
    for a, b, similarity, is_match, is_identical in comparison_df.collect():
        assert similarity == pytest.approx(
            jaccard(spots(a, chain, distance), spots(b, chain, distance))
        )
        assert (is_match, is_identical) == (similarity >= 0.8, similarity == 1)


def test_clusters_match_brute_force_and_ignore_boilerplate(make_docs):
    text = generate_text(2, 300)
    menu = "Home | News | Sport | Weather | Contact " * 40
    texts = [
        text,
        f"{menu}\n{text}",
        *(edited(text, seed, 3 + seed % 25) for seed in range(60)),
    ]
    texts += [
        generate_text(3, num_words)
        for num_words in (40, 60, 100, 110, 125, 140, 175, 215, 300)
    ]
    rows = [*enumerate(texts), *make_edge_case_documents()]
    ids = [doc_id for doc_id, _ in rows]
    sets = [spots(text, longest_gap=inf) for _, text in rows]
    component_ids = support.brute_force_component_ids(
        ids, lambda a, b: bool(sets[a]) and jaccard(sets[a], sets[b]) >= 0.8
    )
    assert component_ids[1] == 0

    expected = [
        dict(doc_id=doc_id, n_spots=signatures.total(), class_id=component_id)
        for doc_id, signatures, component_id in zip(ids, sets, component_ids)
    ]
    docs = support.with_conflicting_columns(make_docs(rows))
    assert_same_rows(
        cluster_by_spot_signatures(docs, SpotSigs(longest_gap=None), block_rows=16),
        expected,
    )


def test_distinguishes_short_texts_with_same_prefix_and_no_stopwords(make_docs):
    texts = [
        "red green blue cats sleep",
        "red green blue trains leave early",
        "Red, green, blue: cats sleep!",
    ]
    actual = cluster_by_spot_signatures(make_docs(list(enumerate(texts)))).collect()
    assert sorted(map(tuple, actual)) == [(0, 5, 0), (1, 6, 1), (2, 5, 0)]


def test_fingerprint_comparison_matches_brute_force_including_unspaced_scripts(spark):
    chinese_text = "".join(chr(0x4E00 + i**2 % 1_999) for i in range(2_100))
    csv_text = generate_text(4, 90).replace(" ", ",")
    rows = [
        (
            seed,
            generate_text(seed, 150),
            edited(generate_text(seed, 150), 1, 10 * seed),
            generate_text(seed + 1, 80),
        )
        for seed in range(5)
    ]
    rows += [
        (5, chinese_text, f"{chinese_text[:-1]}好", ""),
        (6, csv_text, f"more,{csv_text}", csv_text),
        (7, "", "", ""),
    ]
    texts = spark.createDataFrame(
        rows, "doc_id long, text string, edited string, next string"
    ).coalesce(2)
    actual = queries.compare_fingerprints(texts).orderBy("doc_id").collect()
    for row, (_, text, *others) in zip(actual, rows, strict=True):
        expected = [jaccard(spots(text), spots(other)) for other in others]
        assert [row.near_edited, row.near_next] == pytest.approx(expected)
    assert actual[5].near_edited > 0.99 and actual[6].near_edited > 0.8


def test_empty_input(make_docs):
    assert cluster_by_spot_signatures(make_docs([])).collect() == []
