from itertools import pairwise, product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from postsieve.llm import crf, queries
from postsieve.llm.language_id import (
    fit_language_model,
    identify_languages,
    filter_by_language_score,
    label_words,
)
from tests.llm import support
from tests.support.compare import collect_rows

# Three synthetic languages that all share the word "na".
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"],
    "bb": ["sch", "ung", "ber", "ö"],
    "cc": ["да", "нет", "ло", "ви"],
}


def generate_language_text(language: str, seed: int, num_words: int) -> str:
    return support.generate_text(seed, num_words, SYLLABLES[language], common=["na"])


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (generate_language_text(language, seed, 80), language)
        for language in SYLLABLES
        for seed in range(30)
    ]
    rows += [(None, "no text"), ("123", "no letter"), ("no label", None), rows[0]]
    return fit_language_model(
        spark.createDataFrame(rows, "text string, lang string").coalesce(2)
    )


def test_marginals_match_brute_force_enumeration(monkeypatch):
    monkeypatch.setattr(crf, "LANE_LENGTH", 2)
    rng = np.random.default_rng(0)
    scores = rng.normal(size=(11, 3))
    transitions = 3 * rng.normal(size=(3, 3))
    bounds = [0, 1, 8, 11]
    expected = np.zeros_like(scores)
    for start, end in pairwise(bounds):
        for labels in product(range(3), repeat=end - start):
            positions = np.arange(start, end)
            transition_score = sum(
                transitions[label_pair] for label_pair in pairwise(labels)
            )
            expected[positions, labels] += np.exp(
                scores[positions, labels].sum() + transition_score
            )
    actual = crf.compute_marginals(
        crf.compute_potentials(scores), transitions, np.isin(np.arange(11), bounds)
    )
    np.testing.assert_allclose(
        actual, expected / expected.sum(axis=1, keepdims=True), atol=1e-9
    )


def test_fit_ignores_invalid_rows_and_favours_self_transitions(model):
    assert model.languages == tuple(SYLLABLES)
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_labels_each_word_in_code_switched_text(make_docs, model):
    parts = {
        "aa": "kato miru na na ruka",
        "bb": "schung beröung na schber ungö",
        "und": "42",
        "cc": "дало na вида",
    }
    rows = (
        label_words(make_docs([(1, " ".join(parts.values())), (2, None)]), model)
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (word, language) for language, text in parts.items() for word in text.split()
    ]
    assert [[(word.word, word.lang) for word in row.words] for row in rows] == [
        expected,
        [],
    ]


def test_edge_case_documents(make_docs, model):
    docs = support.with_conflicting_columns(
        make_docs(
            [
                *support.make_edge_case_documents(),
                (1, generate_language_text("bb", 99, 40_000)),
            ]
        )
    )
    rows = collect_rows(identify_languages(docs, model))
    assert len(rows) == len(support.make_edge_case_documents()) + 1
    for row in rows:
        if any(map(str.isalpha, row["text"] or "")):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"]) == ("und", 0)
    assert [
        (row["lang_pred"], round(row["score"], 1)) for row in rows if row["doc_id"] == 1
    ] == [("bb", 1.0)]
    support.assert_conflicting_columns_preserved(rows[0], replaced=["score"])


def test_filter_keeps_documents_with_dominant_language(make_docs, model):
    bilingual, trilingual = (
        " ".join(
            generate_language_text(language, 77, 50)
            for language in list(SYLLABLES)[:count]
        )
        for count in (2, 3)
    )
    unknown = [
        "Αυτό είναι ένα κείμενο σε άλλη γλώσσα",
        "xqzt vbnmk hgfds rtkkm ubsrk",
        "1 2 3",
        None,
    ]
    docs = support.with_conflicting_columns(
        make_docs(
            enumerate(
                [generate_language_text("aa", 78, 5), bilingual, trilingual, *unknown]
            )
        )
    )
    filtered_rows = collect_rows(filter_by_language_score(docs, model))
    assert sorted(row["doc_id"] for row in filtered_rows) == [0, 1]
    assert list(filtered_rows[0]) == docs.columns
    support.assert_conflicting_columns_preserved(filtered_rows[0])


def test_model_fitted_on_empty_input_predicts_undetermined(make_docs, model):
    empty_model = fit_language_model(make_docs([]).withColumn("lang", lit("aa")))
    assert identify_languages(make_docs([(1, "kato")]), empty_model).first()[2:] == (
        "und",
        0,
        0,
    )
    assert identify_languages(make_docs([]), model).collect() == []


def test_held_out_accuracy_on_sample_documents(spark, sample_dir):
    predictions = queries.document_languages(spark, sample_dir).join(
        queries.read_documents(spark, sample_dir), "doc_id"
    )
    is_correct = [
        row.lang_pred == row.lang for row in predictions.where("held_out").collect()
    ]
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.98
