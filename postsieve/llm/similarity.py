"""Clusters documents by the Jaccard similarity of their feature sets, without enumerating all similar pairs.

1. Documents with identical sets are deduplicated into one node.
2. An index assigns each node to buckets so that similar nodes share a bucket.
3. Each node is verified against the best-scoring pivot (smallest node) of its buckets. This links most
   near-duplicates with one comparison each, regardless of how many there are.
4. Buckets that still span several components are prefiltered pairwise, using only sketches. Nodes connected by the
   remaining pairs form a candidate group.
5. The texts of each candidate group are fetched and compared exactly.

There is no cap on bucket size, group size or matches per node; large buckets and groups are split into tiles. Those
with many unlinked members are first regrouped by their rarest features.
"""

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    lit,
    monotonically_increasing_id,
    struct,
)

from postsieve.functions.sliced import sliced_udf
from postsieve.llm.arrays import Ragged, build_struct_array
from postsieve.llm.columns import doc_id_sort_key, sha256, text_or_empty
from postsieve.llm.crowds import prune_large_groups
from postsieve.llm.tiles import (
    TILE_KEYS,
    assign_to_tiles,
    find_spanning_edges,
    rebatch_by_tile,
)
from postsieve.operators.broadcasts import broadcast_if_small, build_bloom_filter
from postsieve.operators.components import connected_components
from postsieve.operators.skew import SaltedGroups, adaptive_lookup, salted_lookup
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

BLOCK_ROWS = 1024
# Minimum weight of a row in a block of texts, in bytes. This bounds both a block's row count and its size.
ROW_BYTES = 2048

# Maps nodes with a ``size`` and a ``sketch`` to distinct ``bucket, node`` rows. The second argument is a function that
# adds the ``text`` column to nodes, for indexes that need it.
Index = Callable[[DataFrame, Callable[[DataFrame], DataFrame]], DataFrame]


@dataclass(frozen=True)
class SetMeasure(ABC):
    """Defines how to extract feature sets from texts and cheaply prune pairs that cannot reach the threshold."""

    threshold: float = 0.8

    def __post_init__(self):
        if not 0 < self.threshold <= 1:
            raise ValueError(
                f"A similarity threshold must be above 0 and at most 1: {self.threshold}"
            )

    @abstractmethod
    def sets(self, texts: pa.Array) -> Ragged:
        """Return the sorted, distinct 64-bit features of each text."""

    def exact_sets(self, texts: pa.Array) -> Ragged:
        """Return the sets used for exact verification. Their values need only be comparable within one call."""
        return self.sets(texts)

    @abstractmethod
    def sketches(self, sets: Ragged) -> np.ndarray:
        """Return a fixed-size sketch of each set, one per row."""

    @abstractmethod
    def promise(
        self, sketches: np.ndarray, left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        """Score pairs of sketch rows: 0 prunes the pair, and higher scores mean higher estimated similarity."""

    @property
    def exact_threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def reaches_threshold(
        self, intersection_sizes: np.ndarray, size_sums: np.ndarray
    ) -> np.ndarray:
        """Check the Jaccard threshold in exact arithmetic, given each pair's intersection size and summed set sizes."""
        threshold = self.exact_threshold
        return (
            intersection_sizes * threshold.denominator
            >= (size_sums - intersection_sizes) * threshold.numerator
        )


def cluster_by_similarity(
    docs: DataFrame, measure: SetMeasure, index: Index, block_rows: int = BLOCK_ROWS
) -> DataFrame:
    """Return each input row's ``doc_id, text_key``, set ``size``, and its cluster's ``first`` and ``members`` count.

    ``first`` holds the ``id`` and ``text_key`` of the member with the smallest id. Empty sets form singleton clusters.
    """
    texts = docs.select(
        sha256(text_or_empty()).alias("text_key"), "text", doc_id_sort_key().alias("id")
    )
    summaries = materialize(
        texts.select(
            "id", "text_key", _make_set_summary_udf(measure)("text").alias("set")
        )
    )
    rows = summaries.select(struct("id", "text_key").alias("own"), "set.*")

    non_empty = rows.where("size > 0")
    representative = F.min(struct("own", "size", "bytes", "sketch")).alias("example")
    nodes = materialize(
        non_empty.groupBy("digest")
        .agg(representative, count("*").alias("copies"))
        .select(
            "*",
            "example.*",
            "example.own.text_key",
            monotonically_increasing_id().alias("node"),
        )
        .drop("example")
    )

    labels = _Linker(texts.drop("id"), nodes, measure, block_rows).components(index)
    by_component = nodes.join(labels, "node").groupBy("component")
    clusters = materialize(
        by_component.agg(F.min("own").alias("first"), F.sum("copies").alias("members"))
    )
    set_clusters = adaptive_lookup(
        _with_component_labels(nodes, labels),
        clusters,
        ["component"],
        spread_by="node",
        how="left",
    ).selectExpr(
        "digest",
        "coalesce(first, own) AS first",
        "coalesce(members, copies) AS members",
    )
    singletons = rows.where("size = 0").withColumns(
        {"first": col("own"), "members": lit(1)}
    )
    output_columns = ("own.id.doc_id", "size", "own.text_key", "first", "members")
    return (
        salted_lookup(non_empty, set_clusters, ["digest"], spread_by="own")
        .select(*output_columns)
        .union(singletons.select(*output_columns))
    )


@dataclass(frozen=True)
class _Linker:
    texts: DataFrame
    nodes: DataFrame
    measure: SetMeasure
    block_rows: int

    def components(self, index: Index) -> DataFrame:
        """Return the connected ``component`` of every ``node`` that has at least one edge."""
        buckets = SaltedGroups(
            index(self.nodes, self._with_text), ["bucket"], spread_by="node"
        )
        shared_buckets = buckets.agg(
            F.min("node").alias("pivot"), count("*").alias("count")
        ).where("count > 1")
        postings = materialize(
            buckets.join(shared_buckets).select("bucket", "node", "pivot")
        )
        candidates = materialize(
            self.nodes.select("node", "text_key", "bytes", "sketch").join(
                postings.hint("merge"), "node", "left_semi"
            )
        )

        pivot_components = connected_components(self._pivot_links(postings, candidates))
        pivot_labels = broadcast_if_small(pivot_components)
        candidate_groups = connected_components(
            self._screened_links(
                _with_component_labels(postings, pivot_labels), candidates
            )
        )
        members = candidates.join(
            broadcast_if_small(candidate_groups.toDF("node", "group")), "node"
        )
        verified_edges = self._verified_links(
            materialize(_with_component_labels(members, pivot_labels))
        )
        return broadcast_if_small(
            connected_components(pivot_components.toDF("a", "b").union(verified_edges))
        )

    def _with_text(self, nodes: DataFrame) -> DataFrame:
        candidate_texts = build_bloom_filter(nodes, "text_key")(self.texts)
        return nodes.join(
            candidate_texts.dropDuplicates(["text_key"]).hint("merge"), "text_key"
        )

    def _with_features(self, nodes: DataFrame) -> DataFrame:
        with_text_key = nodes.join(
            self.nodes.select("node", "text_key").hint("merge"), "node"
        )
        return self._with_text(with_text_key).withColumn(
            "features", _make_features_udf(self.measure)("text")
        )

    def _tiles(self, members: DataFrame, block_weight: int) -> DataFrame:
        pruned = prune_large_groups(
            members, self._with_features, self.measure.exact_threshold, block_weight
        )
        return assign_to_tiles(pruned, block_weight)

    def _pivot_links(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        pairs = postings.where("node != pivot").select("node", "pivot").distinct()
        score = _make_pair_prefilter_udf(self.measure)("sketch", "pivot_sketch").alias(
            "promise"
        )
        best_pairs = materialize(
            _join_pair_endpoints(pairs, candidates, "sketch")
            .select(
                "node",
                struct(score, (-col("pivot")).alias("earliness"), "pivot").alias(
                    "choice"
                ),
            )
            .groupBy("node")
            .agg(F.max("choice").alias("choice"))
            .where("choice.promise > 0")
            .select("node", "choice.pivot")
        )
        endpoints = broadcast_if_small(
            best_pairs.selectExpr("explode(array(node, pivot)) AS node")
        )
        texts = materialize(
            self._with_text(candidates.join(endpoints, "node", "left_semi")).select(
                "node", "text"
            )
        )
        verified = _join_pair_endpoints(best_pairs, texts, "text").where(
            _make_pair_verification_udf(self.measure)("text", "pivot_text")
        )
        return verified.selectExpr("node AS a", "pivot AS b")

    def _screened_links(self, postings: DataFrame, candidates: DataFrame) -> DataFrame:
        measure = self.measure

        def prefilter_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            return (
                _prefilter_tiles(measure, batch) for batch in rebatch_by_tile(batches)
            )

        members = postings.selectExpr(
            "bucket AS group", "node", "component", "1 AS weight"
        )
        sketches = candidates.select("node", "sketch").hint("merge")
        tiles = self._tiles(members, self.block_rows).join(sketches, "node")
        return (
            tiles.repartition(*TILE_KEYS)
            .sortWithinPartitions(*TILE_KEYS, "block")
            .mapInArrow(prefilter_batches, "a bigint, b bigint")
        )

    def _verified_links(self, members: DataFrame) -> DataFrame:
        measure = self.measure
        weighted = members.withColumn("weight", greatest("bytes", lit(ROW_BYTES)))
        labels = members.selectExpr("node", "text_key", "sketch", "component AS label")
        texts = self._with_text(labels).drop("text_key")
        tiles = self._tiles(weighted, self.block_rows * ROW_BYTES).join(
            texts.hint("merge"), "node"
        )
        return tiles.groupBy(*TILE_KEYS).applyInArrow(
            lambda tile: _verify_tile(measure, tile), "a bigint, b bigint"
        )


def _with_component_labels(df: DataFrame, labels: DataFrame) -> DataFrame:
    return df.join(labels, "node", "left").withColumn(
        "component", coalesce("component", "node")
    )


def _join_pair_endpoints(pairs: DataFrame, nodes: DataFrame, column: str) -> DataFrame:
    """Join a column of ``nodes`` onto both endpoints of each pair. The pivot key may be skewed, so it is salted."""
    values = nodes.select("node", column)
    with_pivot = salted_lookup(
        pairs, values.toDF("pivot", f"pivot_{column}"), ["pivot"], spread_by="node"
    )
    return with_pivot.join(values.hint("merge"), "node")


def _make_set_summary_udf(measure: SetMeasure) -> Callable:
    def summarize_sets(texts: pa.Array) -> pa.Array:
        sets = measure.sets(texts)
        sketches = measure.sketches(sets)
        return build_struct_array(
            size=sets.lengths,
            bytes=Ragged.from_bytes(texts).lengths,
            digest=[
                xxhash.xxh3_128_digest(sets[row].tobytes()) for row in range(len(sets))
            ],
            sketch=[sketch.tobytes() for sketch in sketches],
        )

    return sliced_udf(
        summarize_sets,
        "struct<size: bigint, bytes: bigint, digest: binary, sketch: binary>",
    )


def _make_features_udf(measure: SetMeasure) -> Callable:
    def extract_features(texts: pa.Array) -> pa.Array:
        sets = measure.sets(texts)
        return Ragged(sets.values.view(np.int64), sets.offsets).to_lists()

    return sliced_udf(extract_features, "array<bigint>")


def _make_pair_prefilter_udf(measure: SetMeasure) -> Callable:
    def score_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        indices = np.arange(len(left))
        sketches = _to_sketch_matrix(pa.concat_arrays([left, right]))
        return pa.array(
            measure.promise(sketches, indices, indices + len(left)), pa.float64()
        )

    return sliced_udf(score_pairs, "double")


def _make_pair_verification_udf(measure: SetMeasure) -> Callable:
    def verify_pairs(left: pa.Array, right: pa.Array) -> pa.Array:
        n_pairs = len(left)
        sets = measure.exact_sets(pa.concat_arrays([left, right]))
        intersection_sizes = [
            len(np.intersect1d(sets[row], sets[row + n_pairs], assume_unique=True))
            for row in range(n_pairs)
        ]
        return pa.array(
            measure.reaches_threshold(
                np.array(intersection_sizes),
                sets.lengths[:n_pairs] + sets.lengths[n_pairs:],
            )
        )

    return sliced_udf(verify_pairs, "boolean")


def _prefilter_tiles(measure: SetMeasure, batch: pa.RecordBatch) -> pa.RecordBatch:
    sketches = _to_sketch_matrix(batch["sketch"])
    return find_spanning_edges(
        batch,
        lambda left, right: measure.promise(sketches, left, right) > 0,
        between="node",
    )


def _verify_tile(measure: SetMeasure, tile: pa.Table) -> pa.Table:
    (batch,) = tile.sort_by("block").combine_chunks().to_batches()
    sketches = _to_sketch_matrix(batch["sketch"])
    sets = measure.exact_sets(batch["text"])
    bitsets = _build_shared_feature_bitsets(sets)
    sizes = sets.lengths

    def is_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask = measure.promise(sketches, left, right) > 0
        left, right = left[mask], right[mask]
        intersection_sizes = np.bitwise_count(bitsets[left] & bitsets[right]).sum(
            axis=1, dtype=np.int64
        )
        mask[mask] = measure.reaches_threshold(
            intersection_sizes, sizes[left] + sizes[right]
        )
        return mask

    return pa.Table.from_batches(
        [find_spanning_edges(batch, is_similar, between="label")]
    )


def _build_shared_feature_bitsets(sets: Ragged) -> np.ndarray:
    """Encode each set as a bitset, with one bit per feature that occurs in more than one set."""
    _, feature_ids, counts = np.unique(
        sets.values, return_inverse=True, return_counts=True
    )
    is_shared = (counts > 1)[feature_ids]
    bit_indices = (np.cumsum(counts > 1) - 1)[feature_ids[is_shared]]
    bitsets = np.zeros((len(sets), np.count_nonzero(counts > 1) // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitsets,
        (sets.owners[is_shared], bit_indices // 64),
        np.uint64(1) << (bit_indices % 64).astype(np.uint64),
    )
    return bitsets


def _to_sketch_matrix(sketches: pa.Array) -> np.ndarray:
    return Ragged.from_bytes(sketches).values.reshape(len(sketches), -1)
