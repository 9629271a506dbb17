"""Find connected components within groups using a pairwise predicate, without materialising the pairs.

Each group is split into blocks that fit in a task. Within a tile of one or two blocks, a pair is compared only
if its members are not yet connected, and the task emits only one edge per member.

The first pass runs within each block, with a few pivots of the group replicated to every block. This resolves a
group of near-duplicates of any size in linear time, because all blocks connect through the same pivot. The second
pass compares the members outside the group's largest component with all others, so no connection is missed.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.arrays import (
    offsets_to_segment_ids,
    union_sets,
    rebatch_by_group,
)
from siltworks.llm.batches import Columns, map_batches, iter_text_chunks
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import prevent_broadcast, union_by_name
from siltworks.session import checkpointed, get_parallelism

PIVOTS_PER_GROUP = 16
TILE_KEYS = ["group", "row_block", "block"]

# Takes two arrays of row indices and returns a boolean mask of the pairs that match.
PairPredicate = Callable[[np.ndarray, np.ndarray], np.ndarray]
# Builds a PairPredicate from a batch of complete tiles and their offsets.
Matcher = Callable[[pa.RecordBatch, np.ndarray], PairPredicate]


def build_spanning_edges(
    members: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Return edges (`a`, `b`) with the same connected components as all matching pairs within the groups.

    `members` has `group`, `node` and `share`, the fraction of a block that the node occupies. `payloads` has
    `node` and the columns that `matcher` reads.
    """
    group_stats = members.groupBy("group").agg(
        F.count("*").alias("n_members"), F.ceil(F.sum("share")).alias("n_blocks")
    )
    is_pivot = (
        F.pmod(F.xxhash64("group", "node"), F.col("n_members")) < PIVOTS_PER_GROUP
    )
    assignments = (
        members.join(
            broadcast_if_small(group_stats.filter(F.col("n_members") > 1)), "group"
        )
        .withColumns(
            {
                "is_pivot": is_pivot,
                "row_block": F.lit(0),
                "side": F.col("node"),
                "root": F.col("node"),
            }
        )
        .withColumn(
            "block",
            F.explode(
                F.when(is_pivot, _all_block_ids("n_blocks")).otherwise(
                    F.array(_assign_block_id("n_blocks"))
                )
            ),
        )
    )
    within_block = _connect_within_tiles(assignments, payloads, matcher)
    # Pivots and members of single-block groups have already been checked against their whole group.
    unresolved = within_block.filter((F.col("n_blocks") > 1) & ~F.col("is_pivot"))
    cross_block = (
        []
        if unresolved.isEmpty()
        else [
            _connect_within_tiles(
                _assign_cross_block_tiles(unresolved), payloads, matcher
            )
        ]
    )
    return union_by_name(within_block, *cross_block).select(
        F.col("node").alias("a"), F.col("root").alias("b")
    )


def _all_block_ids(n_blocks_col: str) -> Column:
    return F.sequence(F.lit(0).cast("bigint"), F.col(n_blocks_col) - 1)


def _assign_block_id(n_blocks_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), F.col(n_blocks_col))


def _assign_cross_block_tiles(members: DataFrame) -> DataFrame:
    """Build tiles that pair each block of members outside the largest component with every block of their group."""
    components = members.groupBy("group", "root").agg(F.sum("share").alias("filled"))
    group_stats = components.groupBy("group").agg(
        F.max_by("root", "filled").alias("largest"),
        F.ceil(F.sum("filled") - F.max("filled")).alias("n_row_blocks"),
    )
    members = members.join(
        broadcast_if_small(group_stats.filter(F.col("n_row_blocks") > 0)), "group"
    )
    outside_largest = members.filter(F.col("root") != F.col("largest")).withColumn(
        "row_block", _assign_block_id("n_row_blocks")
    )
    return union_by_name(
        outside_largest.withColumn(
            "block", F.explode(_all_block_ids("n_blocks"))
        ).withColumn("side", F.lit(0)),
        members.withColumn(
            "row_block", F.explode(_all_block_ids("n_row_blocks"))
        ).withColumn("side", F.lit(1)),
    )


def _connect_within_tiles(
    assignments: DataFrame, payloads: DataFrame, matcher: Matcher
) -> DataFrame:
    """Assign a common `root` to connected rows within each tile. Rows with the same `side` are not compared."""
    column_names = assignments.columns

    def assign_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for tiles, offsets in rebatch_by_group(
            iter_text_chunks(batches) if has_text else batches, TILE_KEYS
        ):
            roots, sides = tiles["root"].to_numpy(), tiles["side"].to_numpy()
            root_indices = find_component_roots(
                offsets, roots, sides, matcher(tiles, offsets)
            )
            yield [
                roots[root_indices] if name == "root" else tiles[name]
                for name in column_names
            ]

    has_text = "text" in payloads.columns
    partitioned = (
        prevent_broadcast(assignments)
        .join(payloads, "node")
        .repartition(get_parallelism(assignments.sparkSession), *TILE_KEYS)
    )
    ordered = partitioned.sortWithinPartitions(*TILE_KEYS, ~F.col("is_pivot"), "node")
    return checkpointed(map_batches(ordered, assignments.schema, assign_roots))


def find_component_roots(
    offsets: np.ndarray, roots: np.ndarray, sides: np.ndarray, is_match: PairPredicate
) -> np.ndarray:
    """Return, for each row, the index of the first row in its tile connected to it by matches or a shared root.

    Rows are compared at distance 1, then distance 2 and so on, vectorised across all tiles.
    A tile is skipped once it is fully connected.
    """
    tile_ids = offsets_to_segment_ids(offsets)
    _, first_indices, inverse = np.unique(
        np.stack([tile_ids, roots], 1), axis=0, return_index=True, return_inverse=True
    )
    labels = first_indices[inverse.ravel()]
    left = np.arange(len(roots))
    for distance in range(1, np.diff(offsets).max()):
        left = left[left + distance < offsets[tile_ids[left] + 1]]
        if not len(left):
            break
        candidates = left[
            (labels[left] != labels[left + distance])
            & (sides[left] != sides[left + distance])
        ]
        matched = candidates[is_match(candidates, candidates + distance)]
        if len(matched):
            labels = union_sets(labels, matched, matched + distance)
            is_disconnected = np.maximum.reduceat(labels, offsets[:-1]) > offsets[:-1]
            left = left[is_disconnected[tile_ids[left]]]
    return labels
