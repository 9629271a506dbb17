"""Tests for the theoretical deflection curves of loaded beams."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from siltworks.functions.elastica import elastica_shape
from tests.support import plain


def get_beam_parameters(archive):
    """Yield (run id, Young's modulus, line load) for each beam run whose spec has valid moduli and loads."""
    for run in plain.runs(archive).values():
        if run.setup == "beam" and run.root and run.root.first("load_curve"):
            bulk = run.root.positive("bulk_modulus")
            shear = run.root.positive("shear_modulus")
            loads = [
                plain.number(load.value)
                for load in run.root.first("load_curve").all("load")
            ]
            magnitudes = [abs(load) for load in loads if load is not None]
            if bulk and shear and magnitudes:
                yield run.run_id, 9 * bulk * shear / (3 * bulk + shear), 0.1 * max(
                    magnitudes
                )


def solve_shape_by_collocation(load):
    """Compute an independent reference shape by Chebyshev collocation, with boundary conditions at both ends."""
    cheb, degree = np.polynomial.chebyshev, 160
    nodes = cheb.chebpts2(degree + 1)
    basis = cheb.chebvander(nodes, degree)
    deriv1, deriv2 = (
        cheb.chebvander(nodes, degree - n) @ cheb.chebder(np.eye(degree + 1), n, scl=2)
        for n in (1, 2)
    )
    weight = load * (1 - nodes) / 2
    slope = np.full(degree + 1, 1.5)
    for _ in range(12):
        jacobian = deriv2 - (weight * np.sin(slope))[:, None] * basis
        rhs = -weight * (np.cos(slope) + slope * np.sin(slope))
        jacobian[0], jacobian[-1], rhs[0], rhs[-1] = basis[0], deriv1[-1], 0, 0
        slope = basis @ np.linalg.solve(jacobian, rhs)
    integrals = cheb.chebint(
        np.linalg.solve(basis, np.column_stack([np.cos(slope), -np.sin(slope)])),
        lbnd=-1,
        scl=0.5,
    )
    return cheb.chebval(np.arange(1, 21) / 10 - 1, integrals).T


def evaluate_elastica_shape(spark, load):
    return np.array(spark.range(1).select(elastica_shape(F.lit(load))).first()[0])


@pytest.mark.parametrize("load", [0.3, 12.0, 900.0, 1e5])
def test_shape_matches_collocation_solution_across_loads(spark, load):
    np.testing.assert_allclose(
        evaluate_elastica_shape(spark, load),
        solve_shape_by_collocation(load),
        rtol=3e-4,
    )


def test_tip_matches_small_deflection_theory_for_tiny_load(spark):
    np.testing.assert_allclose(
        evaluate_elastica_shape(spark, 1e-14)[-1], [1, -1e-14 / 8], rtol=1e-4
    )


@pytest.mark.parametrize("load", [1e10, 1e20])
def test_tip_matches_asymptotic_solution_for_extreme_load(spark, load):
    np.testing.assert_allclose(
        evaluate_elastica_shape(spark, load)[-1], [math.sqrt(2 / load), -1], rtol=3e-4
    )
