import hashlib
import os
import random
from pathlib import Path

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql.functions import col

from postsieve.llm import queries
from postsieve.llm.bpe import SPLIT_PATTERN, BytePairCodec
from postsieve.llm.prefix_table import Vocabulary
from postsieve.llm.words import TokenCache, split_words
from tests.llm.support import read_documents, make_edge_case_documents
from tests.support.compare import assert_same_rows

FRAGMENTS = [
    *" \n\t\r'sdl1.!é漢\u00a0\u2003\x1c\x85",
    "  ",
    "the",
    "ing",
    "'re",
    "😀",
    "aaaa",
    "Привет",
    "000",
]


def load(name: str) -> tuple[Vocabulary, tiktoken.Encoding]:
    vocabulary = Vocabulary((Path(os.environ["TOKENIZER_DIR"]) / name).read_text())
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=vocabulary.ranks, special_tokens={}
    )
    return vocabulary, reference


def generate_random_text(rng: random.Random, fragment_limit: int) -> str:
    return "".join(rng.choices(FRAGMENTS, k=rng.randrange(fragment_limit)))


@pytest.fixture(scope="module")
def library():
    return load(queries.BYTE_RANKS)[1]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, queries.get_vocabulary_path(queries.BYTE_RANKS))


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_prefix_table_matches_tiktoken_for_every_prefix(name):
    vocabulary, reference = load(name)
    for word in [
        "antidisestablishmentarianism",
        "a" * 70,
        "-" * 150,
        "abab" * 9,
        "0123456789" * 3,
    ]:
        table = vocabulary.last_tokens(word.encode())
        for end in range(len(word) + 1):
            assert vocabulary.walk_back(table[:end]) == reference.encode_ordinary(
                word[:end]
            )
            assert vocabulary.last_tokens(word.encode(), known=table[:end]) == table


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(ValueError, match="every single byte"):
        Vocabulary("YQ== 0\n")


def test_edge_case_and_random_texts_match_tiktoken_and_round_trip(
    make_docs, codec, library
):
    rng = random.Random(1)
    rows = [
        *make_edge_case_documents(),
        (1, "x" * 20_000),
        *((doc_id, generate_random_text(rng, 12)) for doc_id in range(3_000)),
    ]
    encoded_df = make_docs(rows).withColumn("ids", codec.encode("text"))
    results = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert len(results) == len(rows)
    for row in results:
        assert row.ids == library.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_unknown_ids_decode_to_null(spark, codec):
    ids_df = spark.createDataFrame(
        [([64, 65],), ([64, 60_000],), ([-1],), ([None],), ([],), (None,)],
        "ids array<int>",
    )
    decoded = [
        row[0] for row in ids_df.coalesce(1).select(codec.decode("ids")).collect()
    ]
    assert decoded == [b"ab", None, None, None, b"", b""]


def test_edit_and_append_match_full_reencoding(spark, codec, library):
    rng = random.Random(2)
    rows = [(None, None, None, None, None), ("abc def", 50, -3, "x", "")]
    for _ in range(1_500):
        text = generate_random_text(rng, 25)
        start, end = sorted(rng.choices(range(len(text) + 1), k=2))
        rows.append(
            (
                text,
                start,
                end,
                generate_random_text(rng, 4),
                generate_random_text(rng, 4),
            )
        )
    edits_df = spark.createDataFrame(
        rows, "text string, start int, end int, new string, more string"
    ).coalesce(1)
    edited_col = codec.edit(codec.editable("text"), col("start"), col("end"), "new")
    appended_col = codec.append(col("changed"), "more")
    results = (
        edits_df.withColumn("changed", edited_col)
        .withColumn("longer", appended_col)
        .collect()
    )

    assert [row.longer.text for row in results[:2]] == ["", "abc defx"]
    for row in results[2:]:
        assert row.changed.text == row.text[: row.start] + row.new + row.text[row.end :]
        assert row.changed.token_ids == library.encode_ordinary(row.changed.text)
        assert row.longer.token_ids == library.encode_ordinary(
            row.changed.text + row.more
        )


def test_token_cache_returns_correct_ids_after_eviction():
    def encode_as_bytes(words: list[str]) -> pa.Array:
        return pa.array([list(word.encode()) for word in words], pa.list_(pa.int32()))

    cache = TokenCache(encode_as_bytes, max_bytes=60)
    for text in ["one two three", "four one five", "three six one", ""]:
        assert (
            bytes(cache.ids_of(split_words(pa.array([text])))[0].tolist())
            == text.replace(" ", "").encode()
        )


def test_empty_input(make_docs, codec):
    assert make_docs([]).select(codec.decode(codec.encode("text"))).collect() == []


def test_query_on_sample_documents(spark, small_dir, library):
    expected = [
        {
            "doc_id": doc_id,
            "n_tokens": len(ids := library.encode_ordinary(text)),
            "ids_sha256": hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
            "decoded_sha256": hashlib.sha256(text.encode()).hexdigest(),
        }
        for doc_id, text in read_documents(small_dir)
    ]
    assert_same_rows(queries.byte_bpe(spark, small_dir), expected)
