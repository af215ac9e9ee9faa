import os

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, when
from tokenizers import Tokenizer

import corpus_pipeline
from postsieve.llm import queries
from postsieve.scratch import materialize
from tests.llm import support
from tests.llm.support import edited, generate_text


def with_metadata_columns(docs):
    lang = when(col("doc_id") != 2, "xx")
    return docs.select(
        "*",
        lang.alias("lang"),
        expr("string(NULL) source"),
        expr("bigint(length(text)) n_chars"),
    )


def test_each_stage_removes_only_expected_documents(spark, make_docs):
    original = generate_text(1, 400)
    passage = generate_text(2, 60)
    prefix = f"{generate_text(3, 60)}: "
    texts = [
        original,
        f"{original} ",
        edited(original, 1, 1),
        passage + generate_text(4, 60),
        prefix + passage,
        passage,
    ]
    docs = support.with_conflicting_columns(
        with_metadata_columns(
            make_docs([*enumerate(texts), *support.make_edge_case_documents()])
        )
    )
    removed_ids_by_stage = {
        "language_id": [-5, 9000, 9001, 9002, None],
        "exact_dedup": [0, 9006],
        "minhash_near_dedup": [2],
        "suffix_array_dedup": [5],
    }
    ids = [row.doc_id for row in docs.collect()]
    expected_dtypes = docs.dtypes
    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        docs = materialize(stage(spark, docs, ""))
        rows = docs.collect()
        assert docs.dtypes == expected_dtypes
        assert sorted(
            [row.doc_id for row in rows] + removed_ids_by_stage[name], key=repr
        ) == sorted(ids, key=repr)
        ids = [row.doc_id for row in rows]
    assert [(row.text, row.n_chars) for row in rows if row.doc_id == 4] == [
        (prefix, len(prefix))
    ]

    pieces = pack(spark, docs, "").collect()
    assert sorted((row.doc_id for row in pieces if row.piece == 0), key=repr) == sorted(
        ids, key=repr
    )
    assert all(row.offset + row.length <= 2048 for row in pieces)


def test_output_sequences_match_tokenized_output_documents(spark, make_docs, tmp_path):
    texts = [
        generate_text(1, 200),
        generate_text(1, 200),
        generate_text(2, 300),
        f"{generate_text(3, 40)} {generate_text(1, 50)}",
        generate_text(4, 400),
    ]
    with_metadata_columns(make_docs(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    tokens_by_doc = {}
    for row in corpus_pipeline.write_training_data(
        spark, str(tmp_path), str(tmp_path / "out")
    ).collect():
        pieces = np.split(
            np.frombuffer(row.tokens, "<u4"), np.cumsum(row.lengths[:-1], dtype=int)
        )
        tokens_by_doc |= {
            doc_id: piece.tolist()
            for doc_id, piece in zip(row.doc_ids, pieces, strict=True)
        }
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER)
    )
    cleaned = dict(support.read_documents(str(tmp_path / "out")))
    assert tokens_by_doc == {
        doc_id: [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        for doc_id, text in cleaned.items()
    }
    assert sorted(cleaned) == [0, 2, 3, 4] and cleaned[3].strip() == generate_text(
        3, 40
    )


def test_rejects_corpus_without_language_labels(spark, make_docs):
    with pytest.raises(ValueError, match="no language can be learned"):
        corpus_pipeline.keep_known_languages(
            spark, with_metadata_columns(make_docs([(2, generate_text(1, 50))])), ""
        )


def test_empty_corpus_passes_through_all_stages(spark, make_docs, tmp_path):
    with_metadata_columns(make_docs([])).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
