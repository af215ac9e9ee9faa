"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Each document is represented by its set of shingles: word n-grams with ASCII letters lowercased. A text shorter than n
words is a single shingle. Null, empty or blank texts have no shingles and match nothing, not even each other.
Documents are linked if their Jaccard similarity reaches the threshold, and are clustered into connected components.
Empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from itertools import accumulate
from math import comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, min_by, substring, xxhash64

from postsieve.functions.sliced import slice_by_size
from postsieve.llm.arrays import Ragged, combine_hashes, expand_spans
from postsieve.llm.bloom import build_bloom_filter
from postsieve.llm.columns import (
    doc_id_sort_key,
    sha256,
    nest_row,
    unnest_row,
    text_or_empty,
)
from postsieve.llm.similarity import BLOCK_ROWS, SetMeasure, cluster_by_similarity
from postsieve.llm.words import hash_words, split_words
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Shingles per chunk, sized to stay in the CPU cache while all permutations are applied.
CACHED_SHINGLES = 1 << 16


@dataclass(frozen=True)
class MinHash(SetMeasure):
    """MinHash signatures of ``bands * rows`` hash values, each reduced to one byte.

    With the defaults, a pair exactly at the threshold shares no band with probability 3 in a million; at a
    similarity of 0.85 it is 7 in a billion. Candidates are then compared ``batch`` hashes at a time, and pruned as
    soon as the posterior probability that they reach the threshold is too small (Satuluri and Parthasarathy,
    "Bayesian locality sensitive hashing for fast similarity search", 2012). ``miss_probability`` is split evenly
    across the pruning rounds.
    """

    shingle_words: int = 5
    bands: int = 32
    rows: int = 5
    batch: int = 32
    miss_probability: float = 1e-6

    def sets(self, texts: pa.Array) -> Ragged:
        words = split_words(pc.ascii_lower(texts))
        return self._shingles(
            hash_words(words.distinct)[words.codes.values], words.codes, combine_hashes
        )

    def exact_sets(self, texts: pa.Array) -> Ragged:
        """Return shingle sets with a unique id per shingle, so hash collisions cannot add or remove a match."""
        codes = split_words(pc.ascii_lower(texts)).codes
        return self._shingles(
            codes.values.astype(np.int64) + 1, codes, _factorize_pairs
        )

    def sketches(self, sets: Ragged) -> np.ndarray:
        multipliers = (
            np.random.default_rng(0).integers(
                1 << 32, size=self.bands * self.rows, dtype=np.uint32
            )
            | 1
        )
        nonempty = np.flatnonzero(sets.lengths)
        minhashes = np.zeros((len(sets), len(multipliers)), np.uint32)
        for chunk in slice_by_size(sets.lengths[nonempty], CACHED_SHINGLES):
            starts = sets.offsets[nonempty[chunk]]
            shingles = sets.values[
                starts[0] : sets.offsets[nonempty[chunk][-1] + 1]
            ].astype(np.uint32)
            starts -= starts[0]
            minhashes[nonempty[chunk]] = np.transpose(
                [np.minimum.reduceat(shingles * m, starts) for m in multipliers]
            )
        return (minhashes * multipliers >> 24).astype(np.uint8)

    def promise(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return the number of matching hashes for each candidate pair, or 0 if the pair was pruned."""
        active = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for compared, min_matches in self.least_matches.items():
            batch = sketches[:, (compared - 1) // self.batch * self.batch : compared]
            matches += np.count_nonzero(
                batch[left[active]] == batch[right[active]], axis=1
            )
            active = active[matches >= min_matches]
            matches = matches[matches >= min_matches]
            if not len(active):
                break
        return np.bincount(active, matches, minlength=len(left))

    @cached_property
    def least_matches(self) -> dict[int, int]:
        """The minimum number of matches a pair needs to avoid pruning, keyed by the number of hashes compared.

        Under a uniform prior, after m matches in n comparisons, the probability that the similarity is at least t
        equals the CDF of Binomial(n + 1, t) at m. Accidental byte collisions can only reduce pruning.
        """
        num_hashes = self.bands * self.rows
        p = self.threshold
        batch_ends = [*range(self.batch, num_hashes, self.batch), num_hashes]
        min_matches = {}
        for compared in batch_ends:
            trials = compared + 1
            posteriors = accumulate(
                comb(trials, m) * p**m * (1 - p) ** (trials - m)
                for m in range(compared)
            )
            min_matches[compared] = sum(
                posterior < self.miss_probability / len(batch_ends)
                for posterior in posteriors
            )
        return min_matches

    def _shingles(self, words: np.ndarray, texts: Ragged, combine: Callable) -> Ragged:
        counts = np.maximum(
            texts.lengths - self.shingle_words + 1, np.minimum(texts.lengths, 1)
        )
        starts = expand_spans(texts.offsets[:-1], counts)
        ends = np.repeat(texts.offsets[1:], counts)
        shingles = words[starts]
        for step in range(1, self.shingle_words):
            shingles = combine(
                shingles,
                words.take(starts + step, mode="clip") * (starts + step < ends),
            )
        return Ragged.from_lengths(shingles, counts).distinct()


def mark_near_duplicates(
    docs: DataFrame, measure: MinHash = MinHash(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for each input row.

    ``component_id`` is the smallest id in the row's connected component, and is null only if all its ids are null.
    ``kept`` is true for every row with that id, including duplicate rows.
    """
    return cluster_by_similarity(
        docs, measure, partial(_build_lsh_index, measure), block_rows
    ).selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.id.doc_id AS component_id",
        "doc_id <=> first.id.doc_id AS kept",
    )


def drop_near_duplicates(docs: DataFrame, measure: MinHash = MinHash()) -> DataFrame:
    """Keep exactly one row per connected component, choosing the smallest id and preserving all columns."""
    clusters = cluster_by_similarity(
        docs, measure, partial(_build_lsh_index, measure)
    ).where("members > 1")
    clustered_keys = materialize(
        clusters.selectExpr("text_key", "text_key = first.text_key AS stays").distinct()
    )

    has_words = text_or_empty().rlike(r"\S")
    rows = nest_row(
        docs,
        text_key=sha256(text_or_empty()),
        id=doc_id_sort_key(),
        has_words=has_words,
    )
    candidates, unique = build_bloom_filter(clustered_keys, "text_key").split(
        rows.where("has_words"), "text_key"
    )
    first_per_text = candidates.groupBy("text_key").agg(
        min_by("row", "id").alias("row")
    )
    deduplicated = first_per_text.join(
        clustered_keys.where("NOT stays"), "text_key", "left_anti"
    )
    return unnest_row(
        unique.select("row")
        .union(deduplicated.select("row"))
        .union(rows.where("NOT has_words").select("row"))
    )


def _factorize_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    return np.unique(first << 32 | second, return_inverse=True)[1]


def _build_lsh_index(
    measure: MinHash, nodes: DataFrame, with_text: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    banded = nodes.selectExpr(
        "node", "sketch", f"explode(sequence(0, {measure.bands - 1})) AS band"
    )
    bucket = xxhash64(
        "band", substring("sketch", col("band") * measure.rows + 1, measure.rows)
    )
    return banded.select(bucket.alias("bucket"), "node")
