"""Pairwise comparison within groups of any size, using bounded-size tiles and emitting only spanning edges."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, pmod, struct, when, xxhash64, zeroifnull

from postsieve.llm.arrays import mark_run_starts
from postsieve.operators.skew import SaltedGroups
from postsieve.shipping import register_module_by_value

register_module_by_value(__name__)

TILE_KEYS = ("group", "low", "high")


def assign_to_tiles(members: DataFrame, block_weight: int) -> DataFrame:
    """Replicate ``group, node, component, weight`` rows so that every cross-component pair in a group shares a tile.

    Each group is split into blocks of about ``block_weight``, and a tile pairs the blocks ``low`` and ``high``.
    Groups with a single component are dropped. The largest component of a large group gets dedicated blocks that are
    never paired with each other, so a huge cluster of duplicates with a few outliers takes linear work.
    """
    groups = SaltedGroups(members, ["group"], spread_by="node")
    group_stats = (
        groups.agg(F.sum("weight").alias("weight"), by=["component"])
        .groupBy("group")
        .agg(
            groups.all_salts(),
            F.sum("weight").alias("total"),
            F.max(struct("weight", "component")).alias("core"),
        )
        .where("total > core.weight")
    )
    core = when(col("total") > block_weight, col("core"))
    core_weight = zeroifnull(core["weight"])
    num_core_blocks = ceil(core_weight / block_weight)
    num_mixed_blocks = ceil((col("total") - core_weight) / block_weight)
    node_hash = xxhash64("node", "group")
    in_core = col("component") == core["component"]
    block_assignments = groups.join(group_stats).select(
        "group",
        "node",
        "component",
        when(in_core, num_mixed_blocks + pmod(node_hash, num_core_blocks))
        .otherwise(pmod(node_hash, num_mixed_blocks))
        .alias("block"),
        when(in_core, num_mixed_blocks)
        .otherwise(num_mixed_blocks + num_core_blocks)
        .alias("partners"),
    )
    return block_assignments.selectExpr(
        "*", "explode(sequence(0, partners - 1)) AS other"
    ).selectExpr(
        "group",
        "least(block, other) AS low",
        "greatest(block, other) AS high",
        "block",
        "node",
        "component",
    )


def rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input that is sorted by tile so that no tile is split across batches."""
    pending = None
    for batch in batches:
        rows = batch if pending is None else pa.concat_batches([pending, batch])
        last_tile_start = np.flatnonzero(
            mark_run_starts(*(rows[key].to_numpy() for key in TILE_KEYS))
        ).max(initial=0)
        if last_tile_start:
            yield rows[:last_tile_start]
        pending = rows[last_tile_start:]
    if pending:
        yield pending


def find_spanning_edges(
    batch: pa.RecordBatch,
    is_match: Callable[[np.ndarray, np.ndarray], np.ndarray],
    between: str,
) -> pa.RecordBatch:
    """Return spanning edges ``a, b`` for the values of column ``between`` connected by matching pairs within tiles.

    ``batch`` must be sorted by tile and block. ``is_match`` tests pairs of row indices, and is called only for pairs
    from different components that are not yet connected. All tiles are processed together, comparing each row with
    one other row per iteration.
    """
    group, low, high, block, component = (
        batch[name].to_numpy() for name in (*TILE_KEYS, "block", "component")
    )
    tile_ends = _find_run_ends(mark_run_starts(group, low, high))
    block_ends = _find_run_ends(mark_run_starts(group, low, high, block))
    vertices, vertex_idx = np.unique(batch[between].to_numpy(), return_inverse=True)
    roots = np.arange(len(vertices))

    left = np.flatnonzero(block == low)
    right = np.where(low[left] == high[left], left + 1, block_ends[left])
    while (is_active := right < tile_ends[left]).any():
        left, right = left[is_active], right[is_active]
        candidates = np.flatnonzero(
            (component[left] != component[right])
            & (roots[vertex_idx[left]] != roots[vertex_idx[right]])
        )
        if len(candidates):
            matches = candidates[is_match(left[candidates], right[candidates])]
            roots = _union_components(
                roots, vertex_idx[left[matches]], vertex_idx[right[matches]]
            )
        right = right + 1
    is_non_root = roots != np.arange(len(vertices))
    return pa.record_batch(
        {"a": vertices[is_non_root], "b": vertices[roots[is_non_root]]}
    )


def _find_run_ends(is_run_start: np.ndarray) -> np.ndarray:
    """Return the exclusive end index of each element's run."""
    bounds = np.append(np.flatnonzero(is_run_start), len(is_run_start))
    return np.repeat(bounds[1:], np.diff(bounds))


def _union_components(
    roots: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    while not np.array_equal(left_roots := roots[left], right_roots := roots[right]):
        np.minimum.at(
            roots,
            np.maximum(left_roots, right_roots),
            np.minimum(left_roots, right_roots),
        )
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
    return roots
