"""Document fingerprints based on spot signatures.

A spot signature is a stopword (the anchor) plus the chain of content words that follows it. Menus, tables and other
boilerplate contain few stopwords, so the signatures capture a page's prose (Theobald, Siddharth and Paepcke,
"SpotSigs: robust and efficient near duplicate detection in large web collections", 2008). A fingerprint is the sorted
array of a text's signature hashes. Repeated signatures are numbered, so the Jaccard similarity of two arrays equals
that of the multisets.

Tokenization ignores case and splits on punctuation. In scripts without spaces, each character is a word. A text's
first word is always an anchor, as is every word of a text without stopwords. A null text, or one without letters or
digits, has an empty fingerprint. Duplicate rows each get a result, and empty input produces empty output.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from math import log

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    array_join,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    greatest,
    least,
    lit,
    row_number,
    transform,
    try_divide,
    xxhash64,
)

from postsieve.functions.sliced import sliced_udf
from postsieve.llm.arrays import (
    Ragged,
    combine_hashes,
    get_run_offsets,
    mark_run_starts,
    build_struct_array,
)
from postsieve.llm.similarity import BLOCK_ROWS, SetMeasure, cluster_by_similarity
from postsieve.llm.words import DictionaryEncodedWords, hash_words, split_words
from postsieve.operators.skew import SaltedGroups
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Stopwords (articles, auxiliaries, prepositions, conjunctions) of English, German, French and Spanish, one line each.
COMMON_WORDS = """
    a an and are as at be been by can for from had has have in is it of on or that the this to was were will with
    als auf das dem den der des die ein eine einen für hat im ist mit nicht sich sind und von war wird zu
    au aux avec dans de des du en est et la le les ne par pas pour que qui sont sur un une
    al con del el es fue ha las los no para por se son su una y
""".split()

# Scripts that are written without spaces between words.
UNSPACED_SCRIPTS = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)

SPOT_BITS = 48
BITMAP_BYTES = 248
# Floating-point tolerance, so that rounding never prunes a pair exactly at the threshold.
EPSILON = 1e-9


@dataclass(frozen=True)
class SpotSigs(SetMeasure):
    """Similarity over spot signatures of ``chain`` content words, taking every ``distance``-th one after the anchor.

    After ``longest_gap`` words without a stopword, every word becomes an anchor, so that tables and texts in unknown
    languages remain distinguishable. Set it to None for raw pages, where boilerplate should be ignored.
    """

    chain: int = 2
    distance: int = 1
    longest_gap: int | None = 12
    anchors: tuple[str, ...] = tuple(COMMON_WORDS)

    def fingerprints(self, **texts: Column | str) -> Column:
        """Return a struct with the fingerprint of each named text column, computed in a single UDF call."""
        names = list(texts)

        def compute_fingerprints(*columns: pa.Array) -> pa.Array:
            signatures = (
                self.sets(column).to_lists().cast(pa.list_(pa.int64()))
                for column in columns
            )
            return build_struct_array(**dict(zip(names, signatures)))

        fields = ", ".join(f"{name}: array<bigint>" for name in names)
        return sliced_udf(compute_fingerprints, f"struct<{fields}>")(*texts.values())

    def length_partition(self, size: Column) -> Column:
        """Bin set sizes geometrically, so sets that can reach the threshold are in the same or adjacent partitions."""
        return floor(F.log(greatest(size, lit(1))) / (EPSILON - log(self.threshold)))

    def matches(self, left: Column, right: Column) -> Column:
        """Check whether two fingerprints reach the threshold, applying the length filter before intersecting them."""
        min_size = least(F.size(left), F.size(right))
        max_size = greatest(F.size(left), F.size(right))
        within_one_partition = (
            self.length_partition(max_size) - self.length_partition(min_size) <= 1
        )
        cutoff = self.threshold - EPSILON
        return (
            within_one_partition
            & (min_size >= max_size * cutoff)
            & (jaccard_similarity(left, right) >= cutoff)
        )

    def sets(self, texts: pa.Array) -> Ragged:
        vocab, codes = _tokenize(texts)
        word_hashes = hash_words(vocab)[codes.values]
        is_stopword = pc.is_in(vocab, pa.array(self.anchors, vocab.type)).to_numpy(
            zero_copy_only=False
        )[codes.values]

        is_anchor = is_stopword | mark_run_starts(codes.owners)
        if self.longest_gap is not None:
            is_anchor |= get_run_offsets(is_anchor) > self.longest_gap
        is_anchor |= np.repeat(
            Ragged(is_stopword, codes.offsets).sums() == 0, codes.lengths
        )
        anchors = Ragged(np.arange(len(word_hashes)), codes.offsets).where(is_anchor)
        content = Ragged(word_hashes, codes.offsets).where(~is_stopword)
        doc_idx = anchors.owners
        padded = np.append(content.values, np.uint64(0))
        signatures = word_hashes[anchors.values]
        positions = np.cumsum(~is_stopword)[anchors.values] - 1
        ends = content.offsets[doc_idx + 1]
        for _ in range(self.chain):
            positions += self.distance
            signatures = combine_hashes(
                signatures, padded[np.where(positions < ends, positions, -1)]
            )

        signatures = Ragged(signatures, anchors.offsets).sorted().values
        occurrence_hashes = combine_hashes(
            signatures,
            get_run_offsets(mark_run_starts(signatures, doc_idx)).astype(np.uint64),
        )
        return Ragged(
            occurrence_hashes >> np.uint64(64 - SPOT_BITS), anchors.offsets
        ).distinct()

    def sketches(self, sets: Ragged) -> np.ndarray:
        """Encode each set as its size, followed by a bitmap in which each signature sets one bit."""
        bitmaps = np.zeros((len(sets), 8 * BITMAP_BYTES), bool)
        bitmaps[sets.owners, sets.values % (8 * BITMAP_BYTES)] = True
        return np.hstack(
            [
                sets.lengths.astype("<i8")[:, None].view(np.uint8),
                np.packbits(bitmaps, axis=1),
            ]
        )

    def promise(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Return an upper bound on each pair's similarity, or 0 if the pair cannot reach the threshold.

        Every bit that differs between two bitmaps implies a signature that is missing from one of the sets.
        """
        left_sketches = sketches[left].view("<u8")
        right_sketches = sketches[right].view("<u8")
        sizes = np.array([left_sketches[:, 0], right_sketches[:, 0]], np.int64)
        hamming_distance = np.bitwise_count(
            left_sketches[:, 1:] ^ right_sketches[:, 1:]
        ).sum(axis=1, dtype=np.int64)
        total_size = sizes.sum(axis=0)
        max_overlap = np.minimum(
            (total_size - hamming_distance) // 2, sizes.min(axis=0)
        )
        return np.where(
            self.reaches_threshold(max_overlap, total_size),
            max_overlap / (total_size - max_overlap),
            0,
        )


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two fingerprints, from 0 to 1. Two empty fingerprints have similarity 1."""
    overlap = F.size(array_intersect(left, right))
    return coalesce(
        try_divide(overlap, F.size(left) + F.size(right) - overlap), lit(1.0)
    )


def as_string(fingerprint: Column) -> Column:
    """Format a fingerprint as space-separated hexadecimal signatures."""
    return array_join(transform(fingerprint, F.hex), " ")


def cluster_by_spot_signatures(
    docs: DataFrame, measure: SpotSigs = SpotSigs(), block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Cluster near-duplicate documents, returning ``doc_id``, ``n_spots`` and ``class_id`` for each input row.

    ``class_id`` is the smallest id in the document's connected component of matches. All pruning is exact, so there
    are no false negatives. A document with an empty fingerprint forms a singleton cluster.
    """
    clusters = cluster_by_similarity(
        docs, measure, partial(_build_prefix_index, measure), block_rows
    )
    return clusters.selectExpr(
        "doc_id", "size AS n_spots", "first.id.doc_id AS class_id"
    )


def _tokenize(texts: pa.Array) -> DictionaryEncodedWords:
    """Split texts into lowercase words, processing each distinct whitespace-delimited token only once."""
    raw_tokens, codes = split_words(texts)
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(raw_tokens), r"[^\p{L}\p{M}\p{N}]+", " "
    )
    vocab, token_words = split_words(
        pc.replace_substring_regex(normalized, UNSPACED_SCRIPTS, r" \0 ")
    )
    word_codes = token_words.take(codes.values)
    return DictionaryEncodedWords(
        vocab, Ragged(word_codes.values, word_codes.offsets[codes.offsets])
    )


def _build_prefix_index(
    measure: SpotSigs, nodes: DataFrame, with_text: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a prefix-filtered inverted index for each pair of adjacent length partitions.

    Two sets that reach the threshold share a signature among their rarest ``size - ceil(threshold * size) + 1``, so
    only those need to be indexed.
    """
    signatures = measure.fingerprints(spots="text")["spots"]
    sets = materialize(
        with_text(nodes).select("node", "size", signatures.alias("spots"))
    )
    index = SaltedGroups(
        sets.select("node", "size", explode("spots").alias("spot")),
        ["spot"],
        spread_by="node",
    )
    shared_signatures = index.join(
        index.agg(count("*").alias("frequency")).where("frequency > 1")
    )
    frequency_rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("frequency"), "spot")
    )
    ranked = shared_signatures.withColumn("rank", frequency_rank)
    prefixes = ranked.where(col("rank") >= col("size") * (measure.threshold - EPSILON))
    partition = measure.length_partition(col("size"))
    buckets = array(xxhash64("spot", partition), xxhash64("spot", partition + 1))
    return materialize(prefixes.select(explode(buckets).alias("bucket"), "node"))
