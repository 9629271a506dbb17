"""Tests for triangulation, contour lines and high-pressure zones on deformed beams."""

import math
import re
from collections import Counter
from fractions import Fraction
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from siltworks.operators.delaunay import delaunay
from siltworks.operators.polylines import join_segments
from siltworks.operators.regions import label_regions
from siltworks.operators.triangulate import (
    TILE_OVERFLOW_FACTOR,
    plan_tiles,
    triangulate,
)
from siltworks.plans.beams.raster import high_pressure_zones
from tests.support import plain
from tests.support.comparison import assert_same_rows, collect_rows


def cross(a, b, c):
    return (b[0] - a[0]) * (c[1] - a[1]) - (b[1] - a[1]) * (c[0] - a[0])


def hull_area(points):
    total = 0
    for sorted_points in sorted(points), sorted(points, reverse=True):
        chain = []
        for point in sorted_points:
            while len(chain) > 1 and cross(*chain[-2:], point) <= 0:
                chain.pop()
            chain.append(point)
        total += sum(cross((0, 0), p, q) for p, q in zip(chain, chain[1:]))
    return total / 2


def assert_delaunay(points, triangles, tolerance=0):
    """Assert that the triangles tile the convex hull of the points and no point lies inside a circumcircle."""
    coords = np.array(list(points.values()))
    covered_area = 0
    edges = Counter()
    for triangle in triangles:
        a, b, c = triangle if cross(*map(points.get, triangle)) > 0 else triangle[::-1]
        assert cross(points[a], points[b], points[c]) > 0
        covered_area += cross(points[a], points[b], points[c]) / 2
        edges.update([(a, b), (b, c), (c, a)])
        p, q, r = (np.array(points[vertex]) - coords for vertex in (a, b, c))
        terms = [
            (u * u).sum(axis=1) * (v[:, 0] * w[:, 1] - v[:, 1] * w[:, 0])
            for u, v, w in ((p, q, r), (q, r, p), (r, p, q))
        ]
        assert np.all(sum(terms) <= tolerance * sum(map(abs, terms)))
    assert max(edges.values(), default=1) == 1
    assert abs(covered_area - hull_area(points.values())) <= tolerance * max(
        1, covered_area
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 5)), unique=True, max_size=25),
    st.sampled_from([1.0, 0.1, 1e-170, 1e150]),
)
def test_degenerate_lattice_points_are_triangulated_exactly(cells, spacing):
    points = [(x * spacing, y * spacing) for x, y in cells]
    assert_delaunay(
        {index: (Fraction(x), Fraction(y)) for index, (x, y) in enumerate(points)},
        delaunay(points)[0],
    )


def test_tiled_triangulation_matches_untiled(spark):
    rng = Random(5)
    clouds = [
        [(x / 32, y / 32) for x in range(60) for y in range(25)],
        [
            (r * math.cos(step / 50), r * math.sin(step / 50))
            for step in range(70)
            for r in (1.0, 1.05, 1.1, 1.15, 1.2)
        ],
        [(rng.random(), rng.gauss(0, 0.1)) for _ in range(1500)]
        + [(57.0, -40.0), (-1e9, 3.0)],
        [(0.5, y / 8) for y in range(60)] + [(0.75, 1.0)],
        [(x / 8, x / 4) for x in range(50)],
        [(0.0, 0.0), (1.0, 0.0), (0.0, 1.0)],
    ]
    rows = [
        (run_id, 0.5, index, *point)
        for run_id, cloud in enumerate(clouds)
        for index, point in enumerate(rng.sample(cloud, len(cloud)))
    ]
    particles_df = spark.createDataFrame(
        rows, "run_id bigint, sim_time double, particle_id bigint, x double, y double"
    )
    untiled, tiled = (
        collect_rows(
            triangulate(particles_df, size).select("run_id", "vertices.particle_id")
        )
        for size in (10_000, 20)
    )
    assert Counter(run_id for run_id, _ in untiled)[0] == 2 * 59 * 24
    assert sorted(tiled) == sorted(untiled)


@pytest.mark.parametrize("points_per_tile", [10_000, 40])
def test_mesh_is_complete_without_partition_coalescing(as_if_large, points_per_tile):
    rng = Random(6)
    cloud = [(0.0, 0.5), *((rng.random(), rng.random()) for _ in range(150))]
    rows = [
        (1, 0.5, index, *point)
        for index, point in enumerate([*cloud, (-0.0, 0.5), *cloud[:30]])
    ] * 2
    schema = "run_id bigint, sim_time double, particle_id bigint, x double, y double"
    mesh_df = triangulate(as_if_large.createDataFrame(rows, schema), points_per_tile)
    assert sorted(
        ids for (ids,) in collect_rows(mesh_df.select("vertices.particle_id"))
    ) == sorted(delaunay(cloud)[0].tolist())


@pytest.mark.parametrize("n_tasks", [1, 3])
def test_join_segments_is_independent_of_partitioning(spark, n_tasks):
    path = [4, 2, 6, 1, 5, 3]
    ring = [10, 13, 11, 14, 12]
    edges = [*zip(path, path[1:]), *zip(ring, ring[1:] + ring[:1])]
    schema = "level int, start bigint, end bigint, start_point bigint, end_point bigint"
    segments_df = spark.createDataFrame(
        [(7, *edge, *edge) for edge in edges], schema
    ).repartition(n_tasks)
    expected = [
        (7, line[0], index, line is ring, node)
        for line in (path, ring)
        for index, node in enumerate(line)
    ]
    assert_same_rows(join_segments(segments_df, ["level"]), expected)


def test_dense_cluster_is_split_into_smaller_tiles(spark):
    rng = Random(9)
    spreads = [1.0] * 600 + [0.01] * 300
    cloud = [
        (rng.uniform(-spread, spread), rng.uniform(-spread, spread))
        for spread in spreads
    ]
    rows = [(1, 0.5, index, *point) for index, point in enumerate(cloud)]
    particles_df = spark.createDataFrame(
        rows, "run_id bigint, sim_time double, particle_id bigint, x double, y double"
    )
    tile_size = plan_tiles(particles_df, 30).first().tile_size
    assert (
        max(Counter((x // tile_size, y // tile_size) for x, y in cloud).values())
        <= TILE_OVERFLOW_FACTOR * 30
    )
    tiled = [
        ids
        for (ids,) in collect_rows(
            triangulate(particles_df, 30).select("vertices.particle_id")
        )
    ]
    assert sorted(tiled) == sorted(delaunay(cloud)[0].tolist())


def parse_wkt_coordinates(wkt):
    return [
        tuple(map(float, point.split()))
        for point in re.search(r"\(+(.*?)\)", wkt)[1].split(",")
    ]


def find_connected_components(cells):
    """Yield the connected components of (key, step, x, y) cells using a flood fill."""
    cells = set(cells)
    while cells:
        component = [cells.pop()]
        for key, *coords in component:
            neighbours = {
                (key, *np.add(coords, offset).tolist())
                for offset in (*np.eye(3, dtype=int), *-np.eye(3, dtype=int))
            }
            component += neighbours & cells
            cells -= neighbours
        yield component


def test_high_pressure_zones_match_flood_fill(spark, archive):
    expected = []
    for run in plain.runs(archive).values():
        times = sorted(
            {row.sim_time for row in plain.by_run(archive, "pressures")[run.run_id]}
        )
        peaks = {}
        for row, pressure in (
            plain.join_positions_and_pressures(archive, run.run_id)
            if run.setup == "beam"
            else ()
        ):
            if (
                plain.all_finite(row.x, row.y, pressure)
                and abs(pressure) >= 20000
                and 0 <= row.x < 1.2
                and -0.9 <= row.y < 0.1
            ):
                cell = (
                    1 if pressure > 0 else -1,
                    times.index(row.sim_time),
                    math.floor(row.x * 10),
                    math.floor(row.y * 10),
                )
                peaks[cell] = max(peaks.get(cell, 0), abs(pressure))
        for zone in find_connected_components(peaks):
            sign, step, x, y = min(zone)
            expected.append(
                (
                    run.run_id,
                    sign,
                    times[step],
                    x,
                    y,
                    times[max(zone)[1]],
                    len(zone),
                    max(map(peaks.get, zone)),
                )
            )
    assert expected
    assert_same_rows(high_pressure_zones(spark, archive), expected)


@pytest.mark.parametrize("steps_per_block", [1, 7])
def test_regions_are_merged_across_blocks(spark, steps_per_block):
    rng = Random(2)
    cells = [
        (key, step, x, y)
        for key in (1, 2)
        for step in range(60)
        for x in range(4)
        for y in range(-2, 1)
        if rng.random() < 0.2 * (key + 1)
    ]
    labelled_df = label_regions(
        spark.createDataFrame(cells, "key int, step bigint, cell_x int, cell_y int"),
        ["key"],
        steps_per_block,
    )
    expected = [
        (*cell, *min(region))
        for region in find_connected_components(cells)
        for cell in region
    ]
    assert_same_rows(
        [(*row[:4], *row.region) for row in labelled_df.collect()], expected
    )
