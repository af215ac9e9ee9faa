"""Builds a prefix trie of conversations and computes how much text a shared prefix cache would save per subtree.

The trie is built with a van Emde Boas decomposition. Each conversation is split at half the trie's height, and the
prefix above the cut is identified by a hash. The upper halves form the upper trie, and the lower halves form a forest
rooted at those hashes. The two are independent, so they are split recursively in parallel until every segment is a
single turn, i.e. a node. Finally, the totals of each lower subtree are added to its ancestors in the upper half it was
split from. Exactly one cut separates a node from any of its descendants, so each descendant is counted once.

The number of shuffles does not grow with the depth, and texts are hashed before the first shuffle.
"""

import hashlib
from collections.abc import Iterator, Sequence
from itertools import batched, groupby
from math import ceil
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    explode,
    expr,
    left,
    length,
    lit,
    row_number,
    sha2,
    shiftright,
    sort_array,
    zeroifnull,
)

from postsieve.llm.columns import text_or_empty
from postsieve.llm.words import to_strings
from postsieve.operators.frames import union_all
from postsieve.operators.ordering import number_rows
from postsieve.operators.skew import salted_lookup
from postsieve.scratch import materialize
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

# Maximum turns per row or window partition. A power of two, so that cuts align with block boundaries.
BLOCK_TURNS = 1 << 10
# Ids that differ only in this many low-order bits are collected into one row.
_CHUNK_BITS = 16
_DIGESTS_PER_BATCH = 10_000


class PrefixTrie(NamedTuple):
    """``nodes`` has one row per distinct prefix, keyed by the 128-bit hash ``node``:

    - ``parent``, ``depth`` in turns, and the ``size`` of its last text in code points;
    - ``n_convs`` conversations share the prefix, ``n_ends`` of them end there, and ``conv_id`` is the smallest id;
    - ``parent_conv_id`` and ``n_children``;
    - ``n_leaves`` and ``saved_size``, the sum of ``(n_convs - 1) * size``, aggregate the node and its descendants.

    ``paths`` maps each ``conv_id`` and ``depth`` to a ``node``, with ``is_end`` flagging the conversation's last node.
    """

    nodes: DataFrame
    paths: DataFrame


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> PrefixTrie:
    """Build the trie from rows with ``conv_id, turn, role, text``. Other columns are ignored.

    ``conversations`` may supply additional ``conv_id`` values; those without turns end at the root, which has depth 0
    and no parent. Turns are ordered by ``turn``, nulls first, with ties broken by role and text hash. Duplicate rows
    count as separate turns. A null role or text is treated as empty, texts are compared in full, and rows with a null
    ``conv_id`` are dropped. If there are no conversations, the trie has no nodes, not even the root.
    """
    role = text_or_empty("role")
    text = text_or_empty()
    digest = left(sha2(concat_ws(":", length(role), role, text), 256), lit(32))
    hashed = turns.select(
        "conv_id",
        "turn",
        role.alias("role"),
        digest.alias("digest"),
        length(text).alias("size"),
    )
    extra_ids = [] if conversations is None else [conversations.select("conv_id")]
    valid_rows = materialize(
        union_all([hashed, *extra_ids]).where("conv_id IS NOT NULL")
    )

    # Model the root as a synthetic first turn of every conversation. Its null sort keys order it first.
    roots = (
        valid_rows.select("conv_id")
        .distinct()
        .selectExpr("conv_id", "'' AS digest", "0 AS size")
    )
    with_roots = union_all([valid_rows.where("digest IS NOT NULL"), roots])
    max_turns = get_max_turn_count(with_roots)
    numbered = number_turns(with_roots, ["turn", "role", "digest"], max_turns)
    path_nodes = materialize(
        _split_into_turns(numbered.withColumn("depth", col("position") - 1), max_turns)
    )

    nodes = path_nodes.groupBy("node", "parent", "depth", "size", "cuts_above").agg(
        F.min("conv_id").alias("conv_id"),
        count("*").alias("n_convs"),
        count_if("is_end").alias("n_ends"),
    )
    return PrefixTrie(
        _with_tree_attributes(materialize(nodes), path_nodes),
        path_nodes.select("conv_id", "depth", "node", "is_end"),
    )


def get_max_turn_count(turns: DataFrame) -> int:
    return turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 0


def number_turns(
    turns: DataFrame, order_by: Sequence[str], max_turns: int
) -> DataFrame:
    """Add each turn's 1-based ``position`` in its conversation. Very long conversations are numbered across tasks."""
    if max_turns > BLOCK_TURNS:
        return number_rows(turns, order_by, within="conv_id")
    position = row_number().over(Window.partitionBy("conv_id").orderBy(*order_by))
    return turns.withColumn("position", position.cast("bigint"))


def hash_terminal_conversation_ids(paths: DataFrame) -> DataFrame:
    """For each ``node`` where conversations end, compute ``ends_sha256`` over their ascending, comma-separated ids.

    The ids are sorted and concatenated in parallel, in chunks of bounded size. Only the hash, which cannot be
    parallelized, reads a node's chunks sequentially, and it holds one chunk at a time.
    """
    ids = concat_ws(
        ",", sort_array(collect_list("conv_id")).cast("array<string>")
    ).cast("binary")
    chunk = shiftright(col("conv_id").cast("bigint"), _CHUNK_BITS).alias("chunk")
    chunks = paths.where("is_end").groupBy("node", chunk).agg(ids.alias("ids"))
    sorted_chunks = chunks.repartition("node").sortWithinPartitions("node", "chunk")
    return sorted_chunks.mapInArrow(_hash_chunks, "node binary, ends_sha256 string")


def _build_prefix_hash_sql(root_expr: str, turns_expr: str) -> str:
    """Return SQL for the hash of the prefix formed by appending ``turns_expr`` to the node ``root_expr``."""
    return f"unhex(left(sha2(concat_ws(',', hex({root_expr}), {turns_expr}.digest), 256), 32))"


def _split_into_turns(turns: DataFrame, max_turns: int) -> DataFrame:
    """Split conversations into single turns, each with its ``node``, ``parent`` and the cuts above and below it.

    ``cuts_above`` identifies the lower subtrees that contain a turn, and ``cuts_below`` those split from the upper
    halves that contain it. Conversations too long for one row are first split the same way at block granularity.
    """
    blocks = turns.groupBy("conv_id", expr(f"depth DIV {BLOCK_TURNS} AS block")).agg(
        expr("sort_array(collect_list(struct(depth, digest, size))) AS turns")
    )
    block_hash = _build_prefix_hash_sql("X''", "turns")
    if max_turns <= BLOCK_TURNS:
        empty_cuts = (
            f"CAST(array() AS array<binary>) AS {name}"
            for name in ("cuts_above", "cuts_below")
        )
        segments = blocks.selectExpr(
            "conv_id",
            "turns",
            "binary(NULL) AS parent",
            f"{block_hash} AS node",
            *empty_cuts,
        )
    else:
        blocks = materialize(blocks)
        blocks_as_turns = blocks.selectExpr(
            "conv_id", "block AS depth", f"hex({block_hash}) AS digest", "0 AS size"
        )
        block_nodes = _split_into_turns(
            blocks_as_turns, ceil(max_turns / BLOCK_TURNS)
        ).withColumnRenamed("depth", "block")
        segments = blocks.join(block_nodes.hint("merge"), ["conv_id", "block"])

    height = 1 << (min(max_turns, BLOCK_TURNS) - 1).bit_length()
    return _bisect_pieces(segments, height).selectExpr(
        *("conv_id", "node", "parent", "cuts_above", "cuts_below"),
        *(
            "turns[0].depth AS depth",
            "turns[0].size AS size",
            "size(cuts_below) = 0 AS is_end",
        ),
    )


def _bisect_pieces(segments: DataFrame, height: int) -> DataFrame:
    """Recursively bisect ``parent``-to-``node`` path segments of at most ``height`` turns into single turns."""
    if height == 1:
        return segments
    half = height // 2
    upper = f"slice(turns, 1, {half})"
    lower = f"slice(turns, {half + 1}, {half})"
    with_cut = segments.withColumn(
        "cut",
        expr(
            f"IF(size(turns) >= {half}, {_build_prefix_hash_sql('parent', upper)}, NULL)"
        ),
    )
    halves = f"""inline(array(
        struct(parent, {upper} AS turns, cut AS node, cuts_above,
               IF(size(turns) > {half}, cuts_below || array(cut), cuts_below) AS cuts_below),
        struct(cut AS parent, {lower} AS turns, node, cuts_above || array(cut) AS cuts_above, cuts_below)))"""
    return _bisect_pieces(
        with_cut.selectExpr("conv_id", halves).where("size(turns) > 0"), half
    )


def _with_tree_attributes(nodes: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Add each node's ``parent_conv_id``, child count and subtree totals."""
    with_metrics = nodes.selectExpr(
        "*",
        "bigint(n_convs = n_ends) AS n_leaves",
        "(n_convs - 1) * size AS saved_size",
    )
    contributions = [
        with_metrics.select("node", "n_leaves", "saved_size"),
        _aggregate_lower_subtrees(with_metrics, path_nodes),
        nodes.where("depth > 0").selectExpr("parent AS node", "1L AS n_children"),
    ]
    sums = (
        zeroifnull(F.sum(name)).alias(name)
        for name in ("n_children", "n_leaves", "saved_size")
    )
    totals = union_all(contributions).groupBy("node").agg(*sums)

    parents = nodes.selectExpr("node AS parent", "conv_id AS parent_conv_id")
    with_parent = salted_lookup(
        nodes.drop("cuts_above"), parents, ["parent"], spread_by="node", how="left"
    )
    return with_parent.join(totals.hint("merge"), "node")


def _aggregate_lower_subtrees(nodes: DataFrame, path_nodes: DataFrame) -> DataFrame:
    """Return the totals of each lower subtree, once per ancestor ``node`` in the upper half it was split from.

    The height of that half is the lowest set bit of the subtree's minimum depth. Totals are joined per block.
    """
    subtrees = nodes.withColumn("cut", explode("cuts_above")).groupBy("cut")
    totals = subtrees.agg(
        F.min("depth").alias("top"),
        *(F.sum(name).alias(name) for name in ("n_leaves", "saved_size")),
    )
    upper_blocks = f"explode(sequence((top & (top - 1)) DIV {BLOCK_TURNS}, (top - 1) DIV {BLOCK_TURNS})) AS block"
    ancestors = path_nodes.selectExpr(
        "explode(cuts_below) AS cut", f"depth DIV {BLOCK_TURNS} AS block", "node"
    ).distinct()
    with_totals = ancestors.join(
        totals.selectExpr("*", upper_blocks).hint("merge"), ["cut", "block"]
    )
    return with_totals.select("node", "n_leaves", "saved_size")


def _hash_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_digests() -> Iterator[tuple[bytes, str]]:
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(to_strings(batch["node"]), to_strings(batch["ids"]))
        )
        for node, node_chunks in groupby(chunks, itemgetter(0)):
            digest = hashlib.sha256(next(node_chunks)[1])
            for _, ids in node_chunks:
                digest.update(b"," + ids)
            yield node, digest.hexdigest()

    for rows in batched(iter_digests(), _DIGESTS_PER_BATCH):
        yield pa.record_batch(
            [pa.array(column) for column in zip(*rows)], names=["node", "ends_sha256"]
        )
