"""Word- and document-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon membership. The learned transitions use
context to disambiguate words shared by several languages, and documents are classified by aggregating over their words.
The training data only has document-level labels, so code-switched training sequences are synthesized by concatenating
short runs of words from those documents.
"""

import random
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    explode,
    isnotnull,
    lit,
    map_from_arrays,
    pmod,
    regexp_extract_all,
    xxhash64,
)

from postsieve.functions.sliced import SLICE_BYTES, sliced_udf
from postsieve.llm.arrays import (
    Ragged,
    combine_hashes,
    mark_run_starts,
    build_struct_array,
)
from postsieve.llm.columns import nest_row, unnest_row
from postsieve.llm.crf import (
    Features,
    fit_weights,
    compute_marginals,
    compute_potentials,
)
from postsieve.llm.words import DictionaryEncodedWords, split_words, to_strings
from postsieve.operators.frames import prevent_filter_pushdown
from postsieve.operators.ordering import number_rows
from postsieve.shipping import broadcast_by_value, register_module_by_value

register_module_by_value(__name__)

UNDETERMINED = "und"
MAX_LANGUAGES = 256
RUNS_PER_LANGUAGE = 1000
RUN_WORDS = 12
LEXICON_WORDS = 200
MIN_SCORE = 0.4
MIN_FAMILIARITY = 0.6
# Additive smoothing worth about one known word, since a single unseen name or term does not imply an unknown language.
CREDITED_FEATURES = 20

HASHED_FEATURES = 1 << 17
MAX_NGRAM_LENGTH = 3
MAX_AFFIX_LENGTH = 4


@dataclass(frozen=True)
class LanguageModel:
    """CRF language identification model. Its size depends only on the number of languages, at about 0.5 MB each."""

    languages: tuple[str, ...] = ()
    lexicons: tuple[list[str], ...] = ()
    weights: np.ndarray | None = None
    transitions: np.ndarray | None = None
    seen_features: np.ndarray | None = None

    def judge_texts(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        probabilities, *feature_counts = self._read(words)
        doc_indices = words.codes.owners
        predicted_langs, scores = self._best(
            np.stack(
                [
                    np.bincount(doc_indices, column, len(texts))
                    for column in probabilities.T
                ],
                1,
            )
        )
        num_seen, num_features = (
            Ragged(counts[words.codes.values], words.codes.offsets).sums()
            for counts in feature_counts
        )
        familiarity = np.where(
            num_features > 0,
            (num_seen + CREDITED_FEATURES) / (num_features + CREDITED_FEATURES),
            0,
        )
        return build_struct_array(
            lang_pred=predicted_langs, score=scores, familiarity=familiarity
        )

    def judge_words(self, texts: pa.Array) -> pa.Array:
        words = split_words(texts)
        predicted_langs, scores = self._best(self._read(words)[0])
        predictions = build_struct_array(
            word=words.distinct.take(words.codes.values),
            lang=predicted_langs,
            score=scores,
        )
        return Ragged(predictions, words.codes.offsets).to_lists()

    def _read(
        self, words: DictionaryEncodedWords
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's marginal probability per language, or all zeros for a word without letters.

        Also return two counts per distinct word: its features seen in training, and its total features.
        """
        codes = words.codes.values
        if not self.languages or not len(codes):
            return np.zeros((len(codes), 1)), *np.zeros(
                (2, len(words.distinct)), np.int64
            )
        normalized_words = _normalize_words(words.distinct)
        features = _extract_features(normalized_words, self.lexicons)
        potentials = compute_potentials(features.scores(self.weights))
        probabilities = compute_marginals(
            potentials.take(codes, axis=0),
            self.transitions,
            mark_run_starts(words.codes.owners),
        )
        has_letter = pc.match_substring_regex(normalized_words, r"\p{L}").to_numpy(
            zero_copy_only=False
        )
        probabilities[~has_letter[codes]] = 0
        seen_rows = features.rows[self.seen_features[features.ids]]
        return probabilities, *(
            np.bincount(rows, minlength=len(normalized_words))
            for rows in (seen_rows, features.rows)
        )

    def _best(self, scores: np.ndarray) -> tuple[pa.Array, np.ndarray]:
        """Return each row's top-scoring language and its share of the row total. Ties go to the first language."""
        totals = scores.sum(axis=1)
        best_indices = np.where(totals > 0, scores.argmax(axis=1), len(self.languages))
        return pa.array([*self.languages, UNDETERMINED]).take(best_indices), scores.max(
            axis=1
        ) / np.where(totals > 0, totals, 1)


def fit_language_model(
    train_df: DataFrame,
    runs_per_language: int = RUNS_PER_LANGUAGE,
    penalty: float = 1.0,
    num_iterations: int = 30,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageModel:
    """Fit a model on the ``text`` and ``lang`` columns, ignoring rows with no label or no letters.

    The training sample is bounded to at most ``runs_per_language`` runs of 12 words per language. Runs are sampled by
    hash from anywhere in the texts, so training is deterministic. Raises ``ValueError`` if there are more than
    ``max_languages`` labels. With no usable rows, the model is empty and classifies every text as undetermined.
    """
    runs = _sample_runs(train_df, runs_per_language, max_languages)
    if not runs:
        return LanguageModel()
    languages = tuple(sorted(runs))
    lexicons = tuple(_build_lexicon(runs[language]) for language in languages)

    segments = [
        (label, " ".join(batch))
        for label, language in enumerate(languages)
        for batch in batched(runs[language], 2)
    ]
    random.Random(0).shuffle(segments)
    words = split_words(pa.array([text for _, text in segments]))
    labels = np.repeat([label for label, _ in segments], words.codes.lengths)
    sequence_starts = mark_run_starts(words.codes.owners // 4)

    features = _extract_features(_normalize_words(words.distinct), lexicons)
    seen_ids, compact_ids = np.unique(features.ids, return_inverse=True)
    features = features._replace(ids=compact_ids)
    fitted_weights, transitions = fit_weights(
        features, words.codes.values, labels, sequence_starts, penalty, num_iterations
    )
    weights = np.zeros((len(languages), HASHED_FEATURES + len(languages)), np.float32)
    weights[:, seen_ids] = fitted_weights
    return LanguageModel(
        languages,
        lexicons,
        weights,
        transitions,
        np.isin(np.arange(weights.shape[1]), seen_ids),
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the dominant language of each text, and ``score``, its expected fraction of the words.

    The score is relative to the model's languages only. ``familiarity``, the fraction of the text's features seen in
    training, indicates whether the text is in any of them. Only ``text`` is read. A text that is null or has no
    letters gets "und" with both metrics at 0. Ties are broken alphabetically. No shuffle is required.
    """
    schema = "struct<lang_pred: string, score: double, familiarity: double>"
    predictions_df = prevent_filter_pushdown(
        nest_row(
            docs, verdict=_apply_model(docs, model, LanguageModel.judge_texts, schema)
        )
    )
    return unnest_row(
        predictions_df.select("row", "verdict.*"), "lang_pred", "score", "familiarity"
    )


def label_words(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``words``, an array of each ``word`` with its ``lang`` and ``score``. A null text has no words."""
    schema = "array<struct<word: string, lang: string, score: double>>"
    return docs.withColumn(
        "words", _apply_model(docs, model, LanguageModel.judge_words, schema)
    )


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = MIN_SCORE,
    min_familiarity: float = MIN_FAMILIARITY,
) -> DataFrame:
    """Return the rows, unchanged, whose language prediction meets both ``min_score`` and ``min_familiarity``."""
    predictions_df = identify_languages(nest_row(docs, text=col("text")), model).where(
        col("lang_pred") != UNDETERMINED
    )
    return unnest_row(
        predictions_df.where(
            (col("score") >= min_score) & (col("familiarity") >= min_familiarity)
        )
    )


def _apply_model(
    docs: DataFrame, model: LanguageModel, predict_fn: Callable, return_type: str
) -> Column:
    broadcast_model = broadcast_by_value(docs.sparkSession, model)
    max_slice_bytes = SLICE_BYTES // max(len(model.languages), 4)
    return sliced_udf(
        lambda texts: predict_fn(broadcast_model.value, texts),
        return_type,
        max_slice_bytes,
    )("text")


def _sample_runs(
    train_df: DataFrame, runs_per_language: int, max_languages: int
) -> dict[str, list[str]]:
    valid_df = train_df.select("lang", "text").where(
        isnotnull("lang") & col("text").rlike(r"\p{L}")
    )
    text_counts = dict(
        valid_df.groupBy("lang")
        .agg(approx_count_distinct("text"))
        .limit(max_languages + 1)
        .collect()
    )
    if len(text_counts) > max_languages:
        raise ValueError(
            f"The documents have more than {max_languages} different labels"
        )
    if not text_counts:
        return {}

    sample_fractions = map_from_arrays(
        lit(list(text_counts)),
        lit([runs_per_language / count for count in text_counts.values()]),
    )
    sampled_df = valid_df.where(
        pmod(xxhash64("text", "lang"), lit(1 << 40)) / (1 << 40)
        < sample_fractions[col("lang")]
    )
    runs_col = regexp_extract_all(
        "text", lit(rf"\S{{1,100}}(?:\s{{1,10}}\S{{1,100}}){{0,{RUN_WORDS - 1}}}"), 0
    )
    runs_df = (
        sampled_df.select("lang", explode(runs_col).alias("run"))
        .where(col("run").rlike(r"\p{L}"))
        .distinct()
    )
    runs_by_language: dict[str, list[str]] = {}
    for row in sorted(
        number_rows(
            runs_df, [xxhash64("run"), "run"], runs_per_language, within="lang"
        ).collect()
    ):
        runs_by_language.setdefault(row["lang"], []).append(row["run"])
    return runs_by_language


def _build_lexicon(runs: list[str]) -> list[str]:
    words = split_words(pa.array(runs))
    counts = Counter(
        filter(
            None, to_strings(_normalize_words(words.distinct).take(words.codes.values))
        )
    )
    return [word for word, _ in counts.most_common(LEXICON_WORDS)]


def _normalize_words(words: pa.Array) -> pa.Array:
    return pc.replace_substring_regex(pc.utf8_lower(words), r"[^\p{L}\p{M}]+", "")


def _extract_features(words: pa.Array, lexicons: tuple[list[str], ...]) -> Features:
    code_points = np.frombuffer(
        "".join(to_strings(words)).encode("utf-32-le"), "<u4"
    ).astype(np.uint64)
    word_chars = Ragged.from_lengths(code_points, pc.utf8_length(words).to_numpy())
    word_indices = word_chars.owners
    lengths = word_chars.lengths
    remaining_chars = word_chars.offsets[1:][word_indices] - np.arange(len(code_points))
    rows, feature_ids = [], []

    def add_features(
        row_indices: np.ndarray, hashes: np.ndarray, feature_type: int
    ) -> None:
        rows.append(row_indices)
        feature_ids.append(
            (hashes >> np.uint64(20 * feature_type)).astype(np.int64)
            & (HASHED_FEATURES - 1)
        )

    ngram_hashes = np.zeros_like(code_points)
    for size in range(1, MAX_AFFIX_LENGTH + 1):
        ngram_hashes = combine_hashes(ngram_hashes, np.roll(code_points, 1 - size))
        if size <= MAX_NGRAM_LENGTH:
            add_features(
                word_indices[remaining_chars >= size],
                ngram_hashes[remaining_chars >= size],
                feature_type=0,
            )
        affix_rows = np.flatnonzero(lengths >= size)
        add_features(
            affix_rows, ngram_hashes[word_chars.offsets[affix_rows]], feature_type=1
        )
        add_features(
            affix_rows,
            ngram_hashes[word_chars.offsets[affix_rows + 1] - size],
            feature_type=2,
        )
    for language_index, lexicon in enumerate(lexicons):
        rows.append(
            np.flatnonzero(
                pc.is_in(words, pa.array(lexicon, words.type)).to_numpy(
                    zero_copy_only=False
                )
            )
        )
        feature_ids.append(np.full(len(rows[-1]), HASHED_FEATURES + language_index))
    return Features(np.concatenate(rows), np.concatenate(feature_ids), len(words))
