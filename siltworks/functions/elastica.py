"""Large-deflection (elastica) solver for a uniformly loaded cantilever.

Along the arc length s of a unit beam, the downward slope a solves a'' = -L (1 - s) cos a with
a(0) = 0 and a'(1) = 0, where the load factor L is the line load divided by the bending stiffness.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

N_STATIONS = 20
NEWTON_ITERATIONS = 7
# Solving a batch of this many beams uses about 20 MB of memory.
LOADS_PER_SOLVE = 512
# Above this load the beam is effectively vertical, and only the bend at the clamp keeps shrinking.
HANGING_LOAD = 1e12

SHAPE_TYPE = pa.list_(pa.struct({"x": pa.float64(), "deflection": pa.float64()}))


@F.arrow_udf(from_arrow_type(SHAPE_TYPE))
def elastica_shape(load_factors: pa.Array) -> pa.Array:
    """Compute `x` and `deflection` at equally spaced stations ending at the free end, accurate to about 0.01%."""
    loads = load_factors.to_numpy(zero_copy_only=False)
    return pa.concat_arrays(
        [
            _compute_shapes(chunk)
            for chunk in np.array_split(loads, len(loads) // LOADS_PER_SOLVE + 1)
        ]
    )


def _compute_shapes(loads: np.ndarray) -> pa.Array:
    # Refine the mesh toward the clamp, where the bend is only about 1 / sqrt(L) long.
    cells_per_station = 20
    graded_mesh = np.geomspace(1e-8, 1 / N_STATIONS, 480, endpoint=False)
    arc = np.concatenate(
        [
            [0.0],
            graded_mesh,
            np.linspace(1 / N_STATIONS, 1, (N_STATIONS - 1) * cells_per_station + 1),
        ]
    )
    slope = _solve_slopes(arc, np.minimum(loads, HANGING_LOAD))

    def integrate_to_stations(integrand: np.ndarray) -> np.ndarray:
        trapezoids = (integrand[1:] + integrand[:-1]) / 2 * np.diff(arc)[:, None]
        return np.cumsum(trapezoids, axis=0)[len(graded_mesh) :: cells_per_station]

    x = integrate_to_stations(np.cos(slope)) * np.sqrt(
        HANGING_LOAD / np.maximum(loads, HANGING_LOAD)
    )
    deflection = 0.0 - integrate_to_stations(np.sin(slope))
    points = pa.StructArray.from_arrays(
        [x.T.ravel(), deflection.T.ravel()], type=SHAPE_TYPE.value_type
    )
    return pa.ListArray.from_arrays(
        np.arange(len(loads) + 1) * N_STATIONS, points, type=SHAPE_TYPE
    )


def _solve_slopes(arc: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Solve for the slopes using finite differences and Newton's method, with one row per node and one column per load.

    The initial guess is a vertical beam, from which the iterates decrease monotonically to the solution.
    """
    cell_widths = np.diff(arc)
    left_coupling = 1 / cell_widths
    right_coupling = np.append(left_coupling[1:], 0.0)
    weight = np.outer(
        (cell_widths + np.append(cell_widths[1:], 0.0)) / 2 * (1 - arc[1:]), loads
    )
    slope = np.full(weight.shape, np.pi / 2)
    for _ in range(NEWTON_ITERATIONS):
        load_stiffness = weight * np.sin(slope)
        diagonal = (left_coupling + right_coupling)[:, None] + load_stiffness
        slope = _solve_tridiagonal(
            diagonal, right_coupling, weight * np.cos(slope) + load_stiffness * slope
        )
    return np.vstack([np.zeros_like(loads), slope])


def _solve_tridiagonal(
    diagonal: np.ndarray, coupling: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Solve symmetric tridiagonal systems with off-diagonal `-coupling` in place, using the Thomas algorithm."""
    for node in range(1, len(diagonal)):
        factor = coupling[node - 1] / diagonal[node - 1]
        diagonal[node] -= factor * coupling[node - 1]
        rhs[node] += factor * rhs[node - 1]
    rhs[-1] /= diagonal[-1]
    for node in range(len(diagonal) - 2, -1, -1):
        rhs[node] = (rhs[node] + coupling[node] * rhs[node + 1]) / diagonal[node]
    return rhs
