"""Fit the consolidation coefficient of each soil column by least squares.

An iterative search would scan the particles once per trial. However, the squared error is a very
smooth function of the log coefficient, so interpolating it at 64 Chebyshev nodes is accurate to
rounding error over the whole range. A single pass aggregates those 64 errors per run, and the global
minimum is then found on the interpolating polynomial.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from numpy.polynomial import chebyshev
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from siltworks.functions.mechanics import (
    normalized_depth,
    normalized_pore_pressure,
    drainage_modes,
    excess_pore_pressure_ratio,
)
from siltworks.operators.lookup import Lookup
from siltworks.operators.statistics import error_summary
from siltworks.plans.columns.drainage import column_particles
from siltworks.schema import SNAPSHOT_KEY
from siltworks.session import checkpointed
from siltworks.sources.archive import Archive

LEAST_COEFFICIENT = 0.05
GREATEST_COEFFICIENT = 20.0
CHEBYSHEV_NODES = chebyshev.chebpts1(64)
SCAN_POINTS = 513
BISECTION_ITERATIONS = 45


def fit_consolidation_coefficient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the analytical solution to all particles of each soil column and return the coefficient and RMSE."""
    archive = Archive(spark, data_dir)
    particles = column_particles(archive, archive.runs("column"), plausible_only=True)
    points = particles.select(
        *SNAPSHOT_KEY,
        normalized_depth().alias("depth"),
        normalized_pore_pressure().alias("share")
    )
    points = checkpointed(points.sortWithinPartitions(*SNAPSHOT_KEY))

    coefficients = (
        points.mapInArrow(
            _compute_trial_errors, "run_id bigint, trial bigint, error double"
        )
        .groupBy("run_id", "trial")
        .agg(F.sum("error").alias("error"))
        .groupBy("run_id")
        .agg(F.sort_array(F.collect_list(F.struct("trial", "error"))).alias("trials"))
        .select(
            "run_id", _find_best_coefficient(F.col("trials.error")).alias("coefficient")
        )
    )
    residual = F.col("share") - excess_pore_pressure_ratio(
        F.col("coefficient") * F.col("sim_time"), F.col("depth")
    )
    fits = error_summary(
        Lookup(coefficients, ["run_id"]).attach(points),
        ["run_id", "coefficient"],
        residual,
    )
    return fits.select("run_id", "n_points", "rmse", "coefficient")


def _coefficient_at(x: np.ndarray) -> np.ndarray:
    """Map [-1, 1] onto the coefficient range on a log scale."""
    return LEAST_COEFFICIENT * (GREATEST_COEFFICIENT / LEAST_COEFFICIENT) ** (
        (x + 1) / 2
    )


def _compute_trial_errors(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the sum of squared errors per run and trial for each batch of points sorted by snapshot."""
    amplitudes, wavenumbers = np.array(drainage_modes()).T
    decay_rates = np.outer(wavenumbers**2, _coefficient_at(CHEBYSHEV_NODES))
    for batch in batches:
        run_ids, times, depths, pressure_ratios = (
            column.to_numpy() for column in batch.columns
        )
        mode_shapes = amplitudes * np.cos(np.outer(depths, wavenumbers))
        snapshot_starts = np.flatnonzero(
            np.r_[True, (run_ids[1:] != run_ids[:-1]) | (times[1:] != times[:-1])]
        )
        unique_run_ids, run_indices = np.unique(
            run_ids[snapshot_starts], return_inverse=True
        )
        errors = np.zeros((len(unique_run_ids), len(CHEBYSHEV_NODES)))
        for run_index, start, stop in zip(
            run_indices, snapshot_starts, [*snapshot_starts[1:], len(run_ids)]
        ):
            # Cap the exponent so fully decayed modes do not underflow to subnormal numbers, which are very slow.
            decay = np.exp(-np.minimum(times[start] * decay_rates, 200.0))
            errors[run_index] += np.square(
                mode_shapes[start:stop] @ decay - pressure_ratios[start:stop, None]
            ).sum(axis=0)
        trials = np.tile(np.arange(len(CHEBYSHEV_NODES)), len(unique_run_ids))
        yield pa.record_batch(
            {
                "run_id": unique_run_ids.repeat(len(CHEBYSHEV_NODES)),
                "trial": trials,
                "error": errors.ravel(),
            }
        )


@F.arrow_udf(DoubleType())
def _find_best_coefficient(trial_errors: pa.Array) -> pa.Array:
    """Minimize each run's error polynomial with a grid search followed by bisection on its derivative."""
    errors = trial_errors.flatten().to_numpy().reshape(-1, len(CHEBYSHEV_NODES))
    polynomials = chebyshev.chebfit(CHEBYSHEV_NODES, errors.T, len(CHEBYSHEV_NODES) - 1)
    grid, spacing = np.linspace(-1, 1, SCAN_POINTS, retstep=True)
    best = grid[
        np.argmin(
            chebyshev.chebvander(grid, len(CHEBYSHEV_NODES) - 1) @ polynomials, axis=0
        )
    ]

    derivatives = chebyshev.chebder(polynomials)
    low = np.maximum(best - spacing, -1)
    high = np.minimum(best + spacing, 1)
    for _ in range(BISECTION_ITERATIONS):
        midpoint = (low + high) / 2
        is_increasing = chebyshev.chebval(midpoint, derivatives, tensor=False) > 0
        low = np.where(is_increasing, low, midpoint)
        high = np.where(is_increasing, midpoint, high)
    return pa.array(
        np.clip(_coefficient_at(low), LEAST_COEFFICIENT, GREATEST_COEFFICIENT)
    )
