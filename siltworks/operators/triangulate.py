"""Exact, distributed Delaunay triangulation for snapshots of any size.

Large snapshots are partitioned into square tiles that are triangulated in parallel. A triangle whose
circumcircle lies inside its tile is final (`settled`), since no point in another tile can invalidate it.
Only the thin unsettled border of each tile is carried into the next pass, which merges 64 tiles into
one, and a final pass triangulates the remainder. Based on Funke and Sanders, "Parallel d-D
Delaunay Triangulations in Shared and Distributed Memory" (2017).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import is_finite, round_down
from siltworks.operators.delaunay import delaunay
from siltworks.operators.lookup import Lookup, broadcast_if_small
from siltworks.operators.rows import union_by_name
from siltworks.schema import SNAPSHOT_KEY
from siltworks.session import checkpointed, get_parallelism, estimate_partition_count

TILE_KEY = [*SNAPSHOT_KEY, "tile_x", "tile_y"]
POINTS_PER_TILE = 30_000
TILE_OVERFLOW_FACTOR = 4
TILE_GROWTH_FACTOR = 8
ROUNDING_TOLERANCE = 2.0**-51


def triangulate(
    particles: DataFrame, points_per_tile: int = POINTS_PER_TILE
) -> DataFrame:
    """Return one row per snapshot and triangle, with its `area` and three `vertices` sorted by id.

    `particles` must contain the snapshot key, `particle_id` and finite `x` and `y`; other columns become
    vertex fields. Coincident particles are deduplicated, keeping the lowest id. Sliver triangles along the
    hull that are collinear within rounding error are dropped. `particles` is scanned more than once, so it
    should be materialized.
    """
    tilings = plan_tiles(particles, points_per_tile)
    n_tiled_passes = tilings.agg(F.max("passes_left")).first()[0] or 0
    untiled_columns = {
        "tile_size": F.lit(None).cast("double"),
        "passes_left": F.lit(0).cast("bigint"),
    }
    large_snapshots = broadcast_if_small(
        tilings.select(*SNAPSHOT_KEY, *untiled_columns)
    )
    n_partitions = estimate_partition_count(particles)

    # Single-tile snapshots finish in one pass, so their triangles are not checkpointed between passes.
    results = [
        _merge_tiles(
            _build_initial_simplices(
                particles.join(large_snapshots, SNAPSHOT_KEY, "anti").withColumns(
                    untiled_columns
                ),
                n_partitions,
            )
        )
    ]
    if n_tiled_passes:
        pieces = _build_initial_simplices(
            particles.join(large_snapshots, SNAPSHOT_KEY), n_partitions
        )
        for _ in range(n_tiled_passes):
            merged = checkpointed(_merge_tiles(pieces))
            results.append(merged.filter("settled"))
            pieces = _partition_by_tile(
                _advance_passes(merged.filter(~F.col("settled")), 1)
            )
        results.append(_merge_tiles(pieces))
    return (
        union_by_name(*results)
        .filter(F.col("area") > 0)
        .select(*SNAPSHOT_KEY, "vertices", "area")
    )


def _build_initial_simplices(particles: DataFrame, n_partitions: int) -> DataFrame:
    """Build the initial simplices (points or triangles), partitioned by tile. Each point starts as its own `part`."""
    without_negative_zero = particles.withColumns(
        {name: F.col(name) + 0.0 for name in ("sim_time", "x", "y")}
    )
    points = _assign_tiles(without_negative_zero).repartition(n_partitions, *TILE_KEY)
    tile_columns = *TILE_KEY, "tile_size", "passes_left"
    return points.select(
        *tile_columns,
        F.array(F.struct(*points.drop(*tile_columns).columns)).alias("vertices"),
        F.col("particle_id").alias("part"),
        F.lit(0.0).alias("area"),
        F.lit(False).alias("settled"),
    )


def plan_tiles(particles: DataFrame, points_per_tile: int) -> DataFrame:
    """Return the initial `tile_size` and tiled pass count (`passes_left`) for each multi-tile snapshot.

    To handle spatial skew, a snapshot's initial tile size is reduced until none of its tiles is oversized.
    """
    large_snapshots = Lookup(
        particles.groupBy(*SNAPSHOT_KEY)
        .count()
        .filter(F.col("count") > points_per_tile),
        SNAPSHOT_KEY,
    )
    points = checkpointed(
        large_snapshots.restrict(particles).select(*SNAPSHOT_KEY, "x", "y").distinct()
    )
    tilings = _plan_uniform_tilings(points, points_per_tile)
    while not tilings.isEmpty():
        tile_counts = (
            _assign_tiles(Lookup(tilings, SNAPSHOT_KEY).attach(points))
            .groupBy(*TILE_KEY)
            .count()
        )
        oversized_tiles = tile_counts.filter(
            (F.col("count") > TILE_OVERFLOW_FACTOR * points_per_tile)
            & is_finite("tile_x", "tile_y")
        )
        skewed_tilings = checkpointed(
            tilings.join(oversized_tiles, SNAPSHOT_KEY, "semi")
        )
        if skewed_tilings.isEmpty():
            break
        tilings = checkpointed(
            union_by_name(
                tilings.join(skewed_tilings, SNAPSHOT_KEY, "anti"),
                _advance_passes(skewed_tilings, -1),
            )
        )
    return tilings


def _plan_uniform_tilings(points: DataFrame, points_per_tile: int) -> DataFrame:
    """Estimate the tilings assuming uniformly distributed points.

    The tile size is derived from the interquartile range, which is robust to outliers from a diverged
    simulation. It is a power of two, so tile boundaries are exact in floating point.
    """
    n_tiles = F.col("n_tiles")
    large_snapshots = (
        points.groupBy(*SNAPSHOT_KEY)
        .agg((F.count("*") / points_per_tile).alias("n_tiles"))
        .filter(n_tiles > 1)
    )
    quartiles = [F.percentile_approx(axis, [0.25, 0.75], 100) for axis in "xy"]
    width, height = (2 * (quartile[1] - quartile[0]) for quartile in quartiles)
    tile_size = F.greatest(
        F.sqrt(width * height / n_tiles),
        width / n_tiles,
        height / n_tiles,
        F.lit(ROUNDING_TOLERANCE),
    )
    return checkpointed(
        points.join(broadcast_if_small(large_snapshots), SNAPSHOT_KEY)
        .groupBy(*SNAPSHOT_KEY, n_tiles)
        .agg(
            F.pow(2.0, F.floor(F.log2(tile_size))).alias("tile_size"),
            F.ceil(F.log(float(TILE_GROWTH_FACTOR**2), n_tiles)).alias("passes_left"),
        )
    )


def _advance_passes(df: DataFrame, n_passes: int) -> DataFrame:
    scaled_size = F.col("tile_size") * TILE_GROWTH_FACTOR**n_passes
    return df.withColumns(
        {"tile_size": scaled_size, "passes_left": F.col("passes_left") - n_passes}
    )


def _assign_tiles(df: DataFrame) -> DataFrame:
    """Add the lower-left corner of the tile containing `x` and `y`. The last pass has one tile per snapshot."""
    tile_size = F.col("tile_size")
    is_tiled = F.col("passes_left") > 0
    for axis in "xy":
        corner = round_down(F.col(axis) / tile_size) * tile_size
        df = df.withColumn(f"tile_{axis}", F.when(is_tiled, corner).otherwise(0.0))
    return df


def _partition_by_tile(pieces: DataFrame) -> DataFrame:
    """Repartition simplices by the tile that contains their first vertex."""
    tiled = _assign_tiles(
        pieces.withColumns({axis: F.col("vertices")[0][axis] for axis in "xy"})
    ).drop("x", "y")
    return tiled.repartition(get_parallelism(pieces.sparkSession), *TILE_KEY)


def _merge_tiles(pieces: DataFrame) -> DataFrame:
    """Merge the simplices within each tile. The input must already be partitioned by tile."""
    sorted_pieces = pieces.sortWithinPartitions(*TILE_KEY)
    return sorted_pieces.mapInArrow(
        lambda batches: map(_merge_batch, _rebatch_by_tile(batches)), pieces.schema
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch rows so that no tile is split across batches."""
    buffered = []
    for batch in batches:
        rows = pa.concat_batches([*buffered, batch])
        last_tile_start = np.flatnonzero(_tile_start_mask(rows))[-1]
        if last_tile_start:
            yield rows.slice(0, last_tile_start)
        buffered = [rows.slice(last_tile_start)]
    yield from buffered


def _tile_start_mask(pieces: pa.RecordBatch) -> np.ndarray:
    """Return a boolean mask marking the first row of each tile in a sorted batch."""
    keys = [pieces[name].to_numpy() for name in TILE_KEY]
    return np.append(True, np.any([key[1:] != key[:-1] for key in keys], axis=0))


def _merge_batch(pieces: pa.RecordBatch) -> pa.RecordBatch:
    """Triangulate the borders between each tile's partial triangulations and return the merged simplices."""
    vertex_lists = pieces["vertices"]
    flat_vertices = vertex_lists.flatten()
    parent_indices = pc.list_parent_indices(vertex_lists).to_numpy()
    tile_ids = np.cumsum(_tile_start_mask(pieces))[parent_indices]
    particle_ids = flat_vertices.field("particle_id").to_numpy()
    _, first_indices, inverse_indices = np.unique(
        _as_records(np.column_stack([tile_ids, particle_ids])),
        return_index=True,
        return_inverse=True,
    )
    vertices, tile_ids, particle_ids = (
        flat_vertices.take(first_indices),
        tile_ids[first_indices],
        particle_ids[first_indices],
    )
    parent_rows = pieces.drop_columns("vertices").take(parent_indices[first_indices])
    coords = np.column_stack([vertices.field("x"), vertices.field("y")])
    unique_indices = _unique_point_indices(coords, tile_ids)
    triangles, hull = (
        unique_indices[indices]
        for indices in delaunay(coords[unique_indices], tile_ids[unique_indices])
    )

    # A triangle within one part is valid only if that part left it unsettled; any other overlaps settled triangles.
    part_ids = parent_rows["part"].to_numpy()[triangles]
    is_valid = (part_ids != part_ids[:, :1]).any(axis=1)
    unsettled_triangles = inverse_indices[
        pc.list_value_length(vertex_lists).to_numpy()[parent_indices] == 3
    ].reshape(-1, 3)
    is_valid[~is_valid] = np.isin(
        _as_records(triangles[~is_valid]), _as_records(unsettled_triangles)
    )
    triangles = triangles[is_valid]

    is_last_pass = parent_rows["passes_left"].to_numpy() <= 0
    hull = hull[~is_last_pass[hull]]
    is_settled = is_last_pass[triangles[:, 0]] | _circumcircle_inside_tile(
        coords[triangles], parent_rows.take(triangles[:, 0])
    )
    first_vertices = np.append(triangles[:, 0], hull)
    offsets = np.cumsum(np.repeat([0, 3, 1], [1, len(triangles), len(hull)]))
    merged = {
        **dict(zip(parent_rows.column_names, parent_rows.take(first_vertices).columns)),
        "vertices": pa.ListArray.from_arrays(
            offsets, vertices.take(np.append(triangles, hull)), type=vertex_lists.type
        ),
        "part": particle_ids[np.searchsorted(tile_ids, tile_ids[first_vertices])],
        "area": np.append(_triangle_areas(coords[triangles]), np.zeros(len(hull))),
        "settled": np.append(is_settled, np.zeros(len(hull), bool)),
    }
    return pa.record_batch(merged, schema=pieces.schema)


def _unique_point_indices(coords: np.ndarray, tile_ids: np.ndarray) -> np.ndarray:
    """Deduplicate points within each tile and return the sorted indices of their first occurrences."""
    keys = np.vstack([coords.T, tile_ids])
    order = np.lexsort(keys)
    is_first = np.append(True, (keys[:, order[1:]] != keys[:, order[:-1]]).any(axis=0))
    return np.sort(order[is_first])


def _as_records(rows: np.ndarray) -> np.ndarray:
    """Encode each row of integers as a single order-preserving binary key."""
    # Flipping the sign bit makes the big-endian bytes sort in numeric order.
    return (
        (rows ^ np.iinfo(np.int64).min)
        .astype(">i8", order="C")
        .view(f"V{8 * rows.shape[1]}")
        .ravel()
    )


def _circumcircle_inside_tile(
    vertices: np.ndarray, tiles: pa.RecordBatch
) -> np.ndarray:
    """Check whether each circumcircle lies inside its tile. Borderline cases return False, which only costs time."""
    tile_sizes = np.asarray(tiles["tile_size"])
    tile_centers = (
        np.column_stack([tiles["tile_x"], tiles["tile_y"]]) + tile_sizes[:, None] / 2
    )
    with np.errstate(all="ignore"):
        (bx, by), (cx, cy) = (vertices[:, 1] - vertices[:, 0]).T, (
            vertices[:, 2] - vertices[:, 0]
        ).T
        bb = bx * bx + by * by
        cc = cx * cx + cy * cy
        cross = 2 * (bx * cy - by * cx)
        circumcenter_offset = (
            np.column_stack([cy * bb - by * cc, bx * cc - cx * bb]) / cross[:, None]
        )
        max_extent = np.abs(vertices[:, 0] - tile_centers + circumcenter_offset).max(
            axis=1
        ) + np.hypot(*circumcenter_offset.T)
        return (max_extent < 0.4999 * tile_sizes) & (np.abs(cross) > 1e-8 * (bb + cc))


def _triangle_areas(vertices: np.ndarray) -> np.ndarray:
    """Return the area of each triangle, or 0 if it is within the rounding error of the vertex coordinates."""
    with np.errstate(all="ignore"):
        terms = (
            vertices
            * (np.roll(vertices, -1, axis=1) - np.roll(vertices, 1, axis=1))[..., ::-1]
        )
        areas = np.abs(terms[..., 0].sum(axis=1)) / 2
        return np.where(
            areas > ROUNDING_TOLERANCE * np.abs(terms).sum(axis=(1, 2)), areas, 0.0
        )
