"""Extract physical quantities from input files for use as model features."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.mechanics import (
    COLUMN_LOAD,
    WATER_UNIT_WEIGHT,
    constrained_modulus,
)
from siltworks.operators.rows import with_columns_once
from siltworks.sources.specs import (
    first_number,
    first_positive,
    grid_cells,
    peak_load,
    readable_specs,
)

# Defaults for a soft, saturated soil, used when a spec has no positive value for a setting.
TYPICAL_SETTINGS = {
    "permeability": 1e-3,
    "bulk_modulus": 5e6,
    "shear_modulus": 4e6,
    "density": 2000.0,
    "delt_max": 1e-4,
}
TYPICAL_CELLS = 10


def spec_features(specs: DataFrame) -> DataFrame:
    """Compute finite-valued drainage and stability features for each readable spec."""
    damping_tag = "artificial_damping_coeff"
    parsed = readable_specs(
        specs, [*TYPICAL_SETTINGS, damping_tag, "resolution", "load_curve"]
    )
    settings = with_columns_once(
        parsed,
        **{
            tag: F.coalesce(first_positive(tag), F.lit(default))
            for tag, default in TYPICAL_SETTINGS.items()
        },
        cells=F.coalesce(F.array_max(grid_cells()), F.lit(TYPICAL_CELLS)),
        damping=F.zeroifnull(first_number(damping_tag)),
        load_share=F.coalesce(peak_load() / abs(COLUMN_LOAD), F.lit(1.0)),
    )
    # Compute products in log space so that extreme settings cannot cause overflow.
    max_modulus = F.greatest("bulk_modulus", "shear_modulus")
    scaled_moduli = (
        F.col("bulk_modulus") / max_modulus,
        F.col("shear_modulus") / max_modulus,
    )
    log_modulus = F.log10(max_modulus) + F.log10(constrained_modulus(*scaled_moduli))
    log_wave_speed = (log_modulus - F.log10("density")) / 2
    return settings.select(
        "spec_id",
        "load_share",
        F.log1p("load_share").alias("log_load"),
        (F.signum("damping") * F.log1p(F.abs("damping"))).alias("log_damping"),
        (F.log10("permeability") + log_modulus - math.log10(WATER_UNIT_WEIGHT)).alias(
            "log_coefficient"
        ),
        F.log10("delt_max").alias("log_step"),
        # Courant number: cells crossed by a pressure wave per time step, assuming a unit-size body.
        (F.log10("delt_max") + log_wave_speed + F.log10("cells")).alias("log_courant"),
    )
