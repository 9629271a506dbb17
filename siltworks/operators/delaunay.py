"""Vectorized Delaunay triangulation of a batch of tiles.

The points of each tile are joined into a path from left to right, the concavities on both sides of the
path are triangulated, and edges are then flipped until every circumcircle is empty (Lawson,
"Software for C1 Surface Interpolation", 1977). The geometric predicates are exact, and ties between
cocircular points are broken by point order, so shared points are handled consistently across tiles.

A mesh is stored as two arrays indexed by half-edge: the origin vertex, and the next half-edge of the
triangle on its left. The twin of half-edge `i` is `i ^ 1`.
"""

from collections.abc import Callable

import numpy as np
from numpy.typing import ArrayLike

NO_TRIANGLE = -1
# Rounding can flip the sign of a determinant this small relative to its terms, so it is recomputed exactly.
DOUBTFUL, UNDERFLOW = 1e-14, 1e-280


def delaunay(coords: ArrayLike, tiles: ArrayLike = 0) -> tuple[np.ndarray, np.ndarray]:
    """Triangulate each tile's distinct points. Return the triangles, as sorted vertex indexes, and the hull indexes."""
    coords = np.asarray(coords, float).reshape(-1, 2).T.copy()
    origin, next_edge = _build_initial_triangulation(
        coords, np.broadcast_to(tiles, coords.shape[1])
    )
    _flip_until_delaunay(coords, origin, next_edge)

    edges = np.flatnonzero(next_edge != NO_TRIANGLE)
    vertices = origin[
        np.column_stack([edges, next_edge[edges], next_edge[next_edge[edges]]])
    ]
    is_interior = np.zeros(coords.shape[1], bool)
    is_interior[origin] = True
    is_interior[origin[next_edge == NO_TRIANGLE]] = False
    return np.sort(vertices[vertices.argmin(axis=1) == 0]), np.flatnonzero(~is_interior)


def _build_initial_triangulation(
    coords: np.ndarray, tiles: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Traverse each tile's path in both directions, clipping ears (left turns) in batches."""
    path = np.lexsort((coords[1], coords[0], tiles))
    edges = np.column_stack([path[:-1], path[1:]])[tiles[path[:-1]] == tiles[path[1:]]]
    origin = np.resize(edges, 6 * len(path))
    next_edge = np.full(6 * len(path), NO_TRIANGLE)
    n_half_edges = edges.size

    for boundary in np.arange(0, edges.size, 2), np.arange(edges.size - 1, 0, -2):
        is_new = np.ones(len(boundary), bool)
        while is_new.any():
            ears = np.flatnonzero(is_new[:-1] | is_new[1:])
            ears = ears[origin[boundary[ears] ^ 1] == origin[boundary[ears + 1]]]
            ears = ears[
                _exact_sign(
                    _orientation,
                    coords,
                    origin[
                        [boundary[ears], boundary[ears + 1], boundary[ears + 1] ^ 1]
                    ],
                )
                > 0
            ]
            # Adjacent ears share an edge, so only one of them can be clipped per iteration.
            ears = ears[
                (ears % 2 == 0) | ~(np.isin(ears - 1, ears) | np.isin(ears + 1, ears))
            ]

            closing_edges = n_half_edges + 2 * np.arange(len(ears))
            origin[closing_edges], origin[closing_edges ^ 1] = (
                origin[boundary[ears + 1] ^ 1],
                origin[boundary[ears]],
            )
            _link_half_edges(
                next_edge, boundary[ears], boundary[ears + 1], closing_edges
            )
            boundary[ears] = closing_edges ^ 1
            boundary = np.delete(boundary, ears + 1)
            is_new = boundary >= n_half_edges
            n_half_edges = n_half_edges + 2 * len(ears)
    return origin[:n_half_edges], next_edge[:n_half_edges]


def _flip_until_delaunay(
    coords: np.ndarray, origin: np.ndarray, next_edge: np.ndarray
) -> None:
    """Flip edges in place until none violates the empty circumcircle condition."""
    edges = np.arange(0, len(origin), 2)
    priority = np.random.default_rng(0).permutation(len(edges)) + 1
    active_priority = np.zeros(len(edges), int)
    while len(edges):
        edges = edges[
            (next_edge[edges] != NO_TRIANGLE) & (next_edge[edges ^ 1] != NO_TRIANGLE)
        ]
        left = next_edge[edges]
        right = next_edge[edges ^ 1]
        quad_edges = np.array([left, next_edge[left], right, next_edge[right]])
        vertices = origin[quad_edges]
        in_circle_sign = _exact_sign(_in_circle, coords, vertices)
        # Break ties between four cocircular points by treating the highest-indexed one as just outside the circle.
        is_illegal = np.where(
            in_circle_sign == 0, vertices.argmax(axis=0) % 2 == 0, in_circle_sign > 0
        )
        edges = edges[is_illegal]
        quad_edges = quad_edges[:, is_illegal]

        # Only one illegal edge per triangle can be flipped in each iteration.
        active_priority[edges // 2] = priority[edges // 2]
        can_flip = active_priority[edges // 2] > active_priority[quad_edges // 2].max(
            axis=0
        )
        active_priority[edges // 2] = 0
        flipped = edges[can_flip]
        quad_edges = quad_edges[:, can_flip]
        origin[flipped], origin[flipped ^ 1] = (
            origin[quad_edges[3]],
            origin[quad_edges[1]],
        )
        _link_half_edges(next_edge, flipped, quad_edges[1], quad_edges[2])
        _link_half_edges(next_edge, flipped ^ 1, quad_edges[3], quad_edges[0])
        candidates = np.sort(np.append(edges[~can_flip], quad_edges & ~1))
        edges = candidates[np.diff(candidates, prepend=-1) > 0]


def _link_half_edges(
    next_edge: np.ndarray, first: np.ndarray, second: np.ndarray, third: np.ndarray
) -> None:
    next_edge[first], next_edge[second], next_edge[third] = second, third, first


def _exact_sign(
    determinant: Callable, coords: np.ndarray, vertices: np.ndarray
) -> np.ndarray:
    """Return the exact sign of the determinant for each column of `vertices`."""
    points = coords.take(vertices, axis=1)
    with np.errstate(all="ignore"):
        value, magnitude = determinant(*points)
        needs_exact = ~(np.abs(value) > DOUBTFUL * magnitude + UNDERFLOW)
    if needs_exact.any():
        mantissas, exponents = np.frexp(points[..., needs_exact])
        integers = np.ldexp(mantissas, 53).astype(np.int64).astype(object) << (
            exponents - exponents.min(axis=(0, 1))
        )
        value[needs_exact] = np.sign(determinant(*integers)[0])
    return np.sign(value)


def _orientation(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the orientation determinant (positive if counterclockwise) and the magnitude of its terms."""
    left = (x[1] - x[0]) * (y[2] - y[0])
    right = (y[1] - y[0]) * (x[2] - x[0])
    return left - right, abs(left) + abs(right)


def _in_circle(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the in-circle determinant and the magnitude of its terms.

    Given three counterclockwise points, the determinant is positive if the fourth is inside their circumcircle.
    """
    (ax, bx, cx), (ay, by, cy) = x[:3] - x[3], y[:3] - y[3]
    aa = ax * ax + ay * ay
    bb = bx * bx + by * by
    cc = cx * cx + cy * cy
    return (
        aa * (bx * cy - by * cx) + bb * (cx * ay - cy * ax) + cc * (ax * by - ay * bx),
        aa * bb + bb * cc + cc * aa,
    )
