"""Connected-component labelling of the cells of a small raster across many time steps."""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.arrays import (
    offsets_to_segment_ids,
    union_sets,
    rebatch_by_group,
)
from siltworks.functions.numbers import integer_divide
from siltworks.operators.graphs import connected_components
from siltworks.session import checkpointed, get_parallelism

CELL_KEY = ("step", "cell_x", "cell_y")
STEPS_PER_BLOCK = 512


def label_regions(
    cells: DataFrame, keys: Sequence[str], steps_per_block: int = STEPS_PER_BLOCK
) -> DataFrame:
    """Label each distinct cell with `region`, a struct of the keys and the minimum cell in its connected component.

    Cells with the same keys are adjacent if they differ by one in exactly one of `step`, `cell_x` and `cell_y`.
    Blocks of steps are labelled in parallel; each task holds one batch and one raster block in memory. Each block
    overlaps the first step of the next, and regions that share a cell in the overlap are then merged.
    """
    block_id = integer_divide(F.col("step"), steps_per_block)
    is_boundary = (F.col("step") % steps_per_block == 0) & (block_id > 0)
    block_cells = cells.withColumn(
        "block", F.explode(F.sequence(block_id - is_boundary.cast("int"), block_id))
    )
    labelled_schema = block_cells.withColumn(
        "seed", F.struct(*CELL_KEY)
    ).schema.toNullable()
    partitioned_df = block_cells.repartition(
        get_parallelism(cells.sparkSession), *keys, "block"
    )
    sorted_df = partitioned_df.sortWithinPartitions(*keys, "block", *CELL_KEY)
    labelled_df = sorted_df.mapInArrow(
        partial(_label_block_components, [*keys, "block"]), labelled_schema
    )
    labelled_df = checkpointed(
        labelled_df.withColumn("seed", F.struct(*keys, "seed.*"))
    )

    boundary_edges = labelled_df.filter(is_boundary).select(
        F.col("seed").alias("a"), F.struct(*keys, *CELL_KEY).alias("b")
    )
    components = connected_components(boundary_edges)
    deduplicated_df = labelled_df.filter(F.col("block") == block_id).join(
        components, F.col("seed") == F.col("node"), "left"
    )
    return deduplicated_df.select(
        *cells.columns, F.coalesce("component", "seed").alias("region")
    )


def _label_block_components(
    keys: Sequence[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Add `seed`, the minimum cell of each cell's component within its block. Vectorized over all blocks in a batch."""
    for cells, offsets in rebatch_by_group(batches, keys):
        coords = np.stack(
            [
                offsets_to_segment_ids(offsets),
                *(cells[name].to_numpy() for name in CELL_KEY),
            ]
        )
        roots = np.arange(len(cells))
        for axis in range(1, len(coords)):
            # With this axis as the least significant sort key, cells adjacent along it are consecutive.
            order = np.lexsort([coords[axis], *np.delete(coords, axis, 0)])
            adjacent_indices = np.flatnonzero(
                (np.diff(coords[:, order]).T == np.eye(len(coords))[axis]).all(axis=1)
            )
            roots = union_sets(
                roots, order[adjacent_indices], order[adjacent_indices + 1]
            )
        yield cells.append_column(
            "seed", cells.select(CELL_KEY).take(roots).to_struct_array()
        )
