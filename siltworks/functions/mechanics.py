"""Closed-form soil and beam mechanics, in metres, seconds and pascals."""

import math
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.numbers import normalize
from siltworks.schema import STRESS_COMPONENTS

WATER_UNIT_WEIGHT = 9810.0

# Loads on the laboratory samples. By convention, pressure is negative for soil columns and positive for oedometers.
COLUMN_LOAD = -1e4
OEDOMETER_LOAD = 1e4

SERIES_TERMS = 25
MODES_PER_CHECK = 5
DECAY_BELOW_ROUNDING = 45.0


@dataclass(frozen=True)
class Beam:
    """A cantilever with a rectangular cross-section, clamped at x = 0, with its top face at y = 0.

    The defaults describe the laboratory beam and the pressure on its top face.
    """

    width: float = 0.1
    length: float = 1.0
    height: float = 0.3
    youngs_modulus: float = 1e7
    surface_load: float = 54e3

    @property
    def area(self) -> float:
        """Cross-sectional area."""
        return self.width * self.height

    @property
    def second_moment(self) -> float:
        """Second moment of area about the neutral axis."""
        return self.area * self.height**2 / 12

    @property
    def stiffness(self) -> float:
        """Bending stiffness EI."""
        return self.youngs_modulus * self.second_moment

    @property
    def line_load(self) -> float:
        """Load per metre of length."""
        return self.surface_load * self.width

    def above_midline(self, y: Column) -> Column:
        """Return the height of an undeformed point above the neutral axis."""
        return y + self.height / 2

    def small_deflection(
        self, x: Column, line_load: Column | float, stiffness: Column | float
    ) -> Column:
        """Compute the Euler-Bernoulli deflection at `x` under a uniform load. Downward is negative."""
        return (
            -line_load
            / (24 * stiffness)
            * x
            * x
            * (6 * self.length**2 - 4 * self.length * x + x * x)
            + 0.0
        )


LAB_BEAM = Beam()


def youngs_modulus(bulk: Column, shear: Column) -> Column:
    """Compute Young's modulus of an isotropic solid from its bulk and shear moduli."""
    return 9 * bulk * shear / (3 * bulk + shear)


def constrained_modulus(bulk: Column, shear: Column) -> Column:
    """Compute the constrained (zero lateral strain) modulus of an isotropic solid."""
    return bulk + 4 * shear / 3


def consolidation_coefficient(
    permeability: Column, bulk: Column, shear: Column
) -> Column:
    """Compute the coefficient that governs excess pore pressure dissipation in a laterally confined soil."""
    return permeability * constrained_modulus(bulk, shear) / WATER_UNIT_WEIGHT


def normalized_pore_pressure() -> Column:
    """Return a soil column's `pore_pressure` as a fraction of the applied load."""
    return normalize(F.col("pore_pressure"), high=COLUMN_LOAD)


def normalized_depth() -> Column:
    """Convert a soil column's `y` to a depth from 0 (impermeable base) to 1 (drained top)."""
    return normalize(F.col("y"), offset=1.0)


def drainage_modes(terms: int = SERIES_TERMS) -> list[tuple[float, float]]:
    """Return the amplitude and wavenumber of each Fourier mode of one-dimensional consolidation."""
    wavenumbers = [(mode + 0.5) * math.pi for mode in range(terms)]
    return [(2 * (-1) ** mode / k, k) for mode, k in enumerate(wavenumbers)]


def excess_pore_pressure_ratio(
    time_factor: Column, depth: Column, terms: int = SERIES_TERMS
) -> Column:
    """Compute excess pore pressure as a fraction of the load, for a layer drained at depth 1.

    The series is truncated after `terms` modes, so values at very early times oscillate and may exceed 1.
    """

    def sum_modes(modes: list[tuple[float, float]]) -> Column:
        return sum(
            amplitude * F.cos(k * depth) * F.exp(-k * k * time_factor)
            for amplitude, k in modes
        )

    modes = drainage_modes(terms)
    series = sum_modes(modes[:MODES_PER_CHECK])
    for start in range(MODES_PER_CHECK, terms, MODES_PER_CHECK):
        # Skip modes that have decayed too far, relative to the first mode, to affect the sum.
        cutoff_time = DECAY_BELOW_ROUNDING / (modes[start][1] ** 2 - modes[0][1] ** 2)
        series += F.when(
            time_factor < cutoff_time, sum_modes(modes[start : start + MODES_PER_CHECK])
        ).otherwise(0.0)
    return F.when(depth == 1, 0.0).otherwise(series)


def mean_stress() -> Column:
    """Compute the invariant p from the stress columns. Compression is positive."""
    return -(F.col("sigma11") + F.col("sigma22") + F.col("sigma33")) / 3


def deviatoric_stress() -> Column:
    """Compute the invariant q from the stress columns, without symmetrizing the tensor."""
    diagonal = STRESS_COMPONENTS[::4]
    deviator = [
        F.col(name) + mean_stress() if name in diagonal else F.col(name)
        for name in STRESS_COMPONENTS
    ]
    return F.sqrt(1.5 * sum(component * component for component in deviator))
