"""Merge directed segments into open and closed polylines.

Each task first merges the segments within a batch into chains, without a shuffle. Only chain endpoints
are joined across tasks. The result is independent of how the segments are partitioned, but better
locality of adjacent segments leaves less work for the cross-task step.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from siltworks.operators.graphs import rank_paths
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import prevent_broadcast, union_by_name
from siltworks.session import checkpointed

SEGMENTS_PER_BATCH = 100_000


def join_segments(
    segments: DataFrame, keys: Sequence[str], batch_size: int = SEGMENTS_PER_BATCH
) -> DataFrame:
    """Return one row per `point`, with its polyline's `keys` and `head` and its zero-based offset from the head, `place`.

    A segment runs from node `start` at `start_point` to node `end` at `end_point`. No two segments may share a start
    node or share an end node. The head is the first node of an open polyline, or the minimum node of a `closed` one.
    """
    chains = checkpointed(_build_chains(segments, keys, batch_size))
    single_chain_defaults = {
        "closed": F.col("start") == F.col("end"),
        "head": F.col("start"),
        "place": F.lit(0),
        "line_length": F.col("length"),
    }
    is_closed = F.col("closed")
    point_index = F.col("place") + F.col("step")
    return (
        chains.join(
            broadcast_if_small(_rank_chains(chains.drop(*keys, "points"))),
            "node",
            "left",
        )
        .withColumns(
            {
                name: F.coalesce(name, default)
                for name, default in single_chain_defaults.items()
            }
        )
        .select(
            *keys, *single_chain_defaults, F.posexplode("points").alias("step", "point")
        )
        # Deduplicate shared endpoints: each chain starts with the last point of the previous chain.
        .where((F.col("step") > 0) | (~is_closed & (point_index == 0)))
        .withColumn(
            "place",
            F.when(is_closed, F.pmod(point_index, "line_length")).otherwise(
                point_index
            ),
        )
        .select(*keys, "head", "place", "closed", "point")
    )


def _rank_chains(chains: DataFrame) -> DataFrame:
    """For each chain connected to another, find its polyline and its start offset (`place`) within that polyline."""
    open_chains = prevent_broadcast(chains.where(F.col("start") != F.col("end")))
    predecessors = open_chains.select("end", "node", "length").toDF(
        "start", "parent", "distance"
    )
    edges = checkpointed(
        open_chains.select("start", "node").join(predecessors, "start").drop("start")
    )
    grouped_nodes = union_by_name(
        edges, edges.select(F.col("parent").alias("node"))
    ).groupBy("node")
    ranks = rank_paths(
        grouped_nodes.agg(
            *(F.max(name).alias(name) for name in ("parent", "distance"))
        ),
        F.col("distance"),
    )
    ranked_chains = checkpointed(chains.join(broadcast_if_small(ranks), "node"))
    polylines = ranked_chains.groupBy("head").agg(
        F.sum("length").alias("line_length"),
        F.min_by("start", "place").alias("line_start"),
        F.min_by("node_place", "place").alias("head_place"),
    )
    is_closed = F.col("closed")
    return ranked_chains.join(prevent_broadcast(polylines), "head").select(
        "node",
        is_closed,
        F.when(is_closed, F.col("head")).otherwise(F.col("line_start")).alias("head"),
        (F.col("place") - F.when(is_closed, F.col("head_place")).otherwise(0)).alias(
            "place"
        ),
        "line_length",
    )


def _build_chains(
    segments: DataFrame, keys: Sequence[str], batch_size: int
) -> DataFrame:
    """Merge segments into chains, each holding the `points` of `length` segments from `start` to `end`.

    A chain is identified by its minimum `node`, located at offset `node_place`.
    """
    count_cols = (
        F.lit(0).cast("bigint").alias(name) for name in ("node_place", "length")
    )
    chain_cols = (
        "start",
        "end",
        F.col("start").alias("node"),
        *count_cols,
        F.array("end_point").alias("points"),
    )
    schema = segments.select(*keys, *chain_cols).schema.toNullable()
    arrow_schema = to_arrow_schema(schema)

    def build_partition_chains(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _coalesce_batches(batches, batch_size):
            yield pa.record_batch(_build_batch_chains(batch, keys), schema=arrow_schema)

    return segments.mapInArrow(build_partition_chains, schema)


def _coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate batches so that all but the last have at least `min_rows` rows."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def _build_batch_chains(
    segments: pa.RecordBatch, keys: Sequence[str]
) -> dict[str, pa.Array]:
    """Build the chains of one batch by pointer jumping, as in `rank_paths`."""
    n_segments = len(segments)
    indices = np.arange(len(segments))
    parent = pc.index_in(segments["start"], segments["end"]).fill_null(-1).to_numpy()
    rank = pc.rank(segments["start"], tiebreaker="first").to_numpy().astype(np.int64)
    hops = (parent >= 0).astype(np.int64)
    ancestor = np.where(parent >= 0, parent, indices)
    head_rank = rank + n_segments * hops
    position = np.zeros(n_segments, np.int64)
    while (is_better := head_rank[ancestor] < head_rank).any():
        head_rank = np.minimum(head_rank, head_rank[ancestor])
        position = np.where(is_better, hops + position[ancestor], position)
        hops = hops + hops[ancestor]
        ancestor = ancestor[ancestor]

    order = np.lexsort((position, head_rank))
    chain_starts = np.flatnonzero(position[order] == 0)
    lengths = np.diff(chain_starts, append=n_segments)
    min_node_indices = np.lexsort((rank, head_rank))[chain_starts]
    points = pa.concat_arrays(
        [
            segments["start_point"],
            segments["end_point"].cast(segments["start_point"].type),
        ]
    )
    offsets = np.append(0, np.cumsum(lengths + 1))
    return {
        **{name: segments[name].take(order[chain_starts]) for name in (*keys, "start")},
        "end": segments["end"].take(order[chain_starts + lengths - 1]),
        "node": segments["start"].take(min_node_indices),
        "node_place": position[min_node_indices],
        "length": lengths,
        "points": pa.ListArray.from_arrays(
            offsets,
            points.take(
                np.insert(n_segments + order, chain_starts, order[chain_starts])
            ),
        ),
    }
