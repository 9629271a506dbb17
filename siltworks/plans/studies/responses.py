"""Jobs that analyze how results respond to load, mesh resolution, damping and material parameters."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.mechanics import (
    LAB_BEAM,
    Beam,
    normalized_depth,
    normalized_pore_pressure,
    consolidation_coefficient,
    excess_pore_pressure_ratio,
)
from siltworks.functions.numbers import to_number
from siltworks.operators.curves import interpolate_curves
from siltworks.operators.geometry import InitialGeometry
from siltworks.operators.lookup import Lookup
from siltworks.operators.ordered import first_following, last_preceding, scan_groups
from siltworks.operators.pairing import deduplicate_states, filter_finite_pressures
from siltworks.operators.rows import last_per_key
from siltworks.operators.snapshots import select_snapshots_at_times
from siltworks.operators.statistics import root_mean_square
from siltworks.plans.beams.deflection import displaced
from siltworks.plans.columns.drainage import column_particles
from siltworks.schema import PARTICLE_KEY, SNAPSHOT_KEY
from siltworks.sources.archive import Archive
from siltworks.sources.specs import (
    first_element,
    first_number,
    first_positive,
    grid_cells,
    load_points,
    readable_specs,
    with_spec_values,
)

DAMPING_TAG = "artificial_damping_coeff"
DRAINAGE_TAGS = ("permeability", "bulk_modulus", "shear_modulus")
STUDIED_TAGS = ("density", *DRAINAGE_TAGS, DAMPING_TAG, "delt_max")


def load_response(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot's peak pore pressure with the load that the run's spec applies at that time."""
    archive = Archive(spark, data_dir)
    pressures_df = filter_finite_pressures(archive.table("pressures"))
    peaks_df = pressures_df.groupBy(*SNAPSHOT_KEY).agg(
        F.max(F.abs("pore_pressure")).alias("peak_pressure")
    )
    snapshots_df = peaks_df.join(
        archive.table("runs").select("run_id", "spec_id").dropna(), "run_id"
    )
    return (
        interpolate_curves(
            snapshots_df,
            _extract_load_curves(archive),
            ["spec_id"],
            "applied_load",
            hold_ends=True,
        )
        .select(*SNAPSHOT_KEY, "applied_load", "peak_pressure")
        .filter(F.col("applied_load").isNotNull())
        .withColumn(
            "pressure_ratio", F.try_divide("peak_pressure", F.abs("applied_load"))
        )
    )


def _extract_load_curves(archive: Archive) -> DataFrame:
    """Return the numeric points of each spec's first load curve, keeping the last-listed point for duplicate times."""
    time = to_number(F.col("point.at_time"))
    load = to_number(F.col("point.load_value"))
    points_df = (
        readable_specs(archive.documents("specs"), ["load_curve"])
        .select(
            "spec_id",
            F.posexplode(load_points(first_element("load_curve"))).alias(
                "place", "point"
            ),
        )
        .select("spec_id", "place", time.alias("sim_time"), load.alias("applied_load"))
    )
    return last_per_key(points_df.dropna(), ["spec_id", "sim_time"], ["place"])


def mesh_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE and observed order of convergence of column runs, by suite and cell count.

    Each run is compared with the closed-form solution for its own spec's consolidation coefficient.
    """
    archive = Archive(spark, data_dir)
    column_runs_df = archive.runs("column")
    coefficient = consolidation_coefficient(*map(first_positive, DRAINAGE_TAGS))
    tags = [*DRAINAGE_TAGS, "resolution"]
    run_settings_df = with_spec_values(
        column_runs_df, archive, tags, coefficient=coefficient, cells=grid_cells()[1]
    )
    residual = normalized_pore_pressure() - excess_pore_pressure_ratio(
        F.col("sim_time") * F.col("coefficient"), normalized_depth()
    )
    mesh_errors_df = (
        Lookup(
            run_settings_df.select("run_id", "folder", "cells", "coefficient").dropna(),
            ["run_id"],
        )
        .attach(column_particles(archive, column_runs_df, plausible_only=True))
        .select("folder", "cells", "run_id", residual.alias("residual"))
        .groupBy("folder", "cells")
        .agg(
            F.count_distinct("run_id").alias("n_runs"),
            root_mean_square(F.col("residual")).alias("rmse"),
        )
    )
    refinement_window = Window.partitionBy("folder").orderBy("cells")
    error_ratio = F.try_divide(F.lag("rmse").over(refinement_window), "rmse")
    return mesh_errors_df.withColumn(
        "observed_order",
        F.ln(error_ratio)
        / F.ln(F.col("cells") / F.lag("cells").over(refinement_window)),
    )


def beam_tip_oscillation(
    spark: SparkSession, data_dir: str, beam: Beam = LAB_BEAM
) -> DataFrame:
    """Summarize each beam tip's deflection and oscillation period, along with its spec's damping coefficient."""
    archive = Archive(spark, data_dir)
    runs_df = archive.runs("beam")
    time = F.col("sim_time")
    deflection = F.col("deflection")
    tips_df = displaced(
        InitialGeometry(archive, runs_df).tip(beam), archive.table("positions")
    )
    points_df = scan_groups(
        tips_df,
        PARTICLE_KEY,
        ["sim_time"],
        before=last_preceding(deflection),
        after=first_following(deflection),
    )
    trough_time = F.when(
        (deflection < F.col("before")) & (deflection < F.col("after")), time
    )
    oscillations_df = points_df.groupBy("run_id", "particle_id").agg(
        F.min(deflection).alias("lowest"),
        F.max_by(deflection, time).alias("final_deflection"),
        F.count(trough_time).alias("n_troughs"),
        F.try_divide(
            F.max(trough_time) - F.min(trough_time), F.count(trough_time) - 1
        ).alias("mean_period"),
    )
    damping_df = with_spec_values(
        runs_df, archive, [DAMPING_TAG], "left", damping=first_number(DAMPING_TAG)
    )
    return oscillations_df.join(damping_df, "run_id").select(
        *PARTICLE_KEY,
        "damping",
        "lowest",
        "final_deflection",
        "n_troughs",
        "mean_period"
    )


def sweep_sensitivity(
    spark: SparkSession, data_dir: str, at_time: float = 0.2
) -> DataFrame:
    """Estimate the sensitivity of mean pore pressure to each parameter that varies within a suite.

    `effect` is the least-squares slope of the runs' responses against the parameter, multiplied by its range.
    """
    archive = Archive(spark, data_dir)
    runs_df = archive.table("runs")
    selected_snapshots = select_snapshots_at_times(
        runs_df, archive.table("timesteps"), [at_time]
    )
    pressures_df = deduplicate_states(
        selected_snapshots.restrict(filter_finite_pressures(archive.table("pressures")))
    )
    responses_df = pressures_df.groupBy("run_id").agg(
        F.avg(F.abs("pore_pressure")).alias("response")
    )
    min_setting = F.min("setting")
    max_setting = F.max("setting")
    return (
        with_spec_values(
            runs_df,
            archive,
            STUDIED_TAGS,
            **{tag: first_number(tag) for tag in STUDIED_TAGS}
        )
        .join(responses_df, "run_id")
        .unpivot(["folder", "response"], list(STUDIED_TAGS), "tag", "setting")
        .filter(F.col("setting").isNotNull())
        .groupBy("folder", "tag")
        .agg(
            F.count("*").alias("n_runs"),
            min_setting.alias("min_setting"),
            max_setting.alias("max_setting"),
            F.avg("response").alias("mean_response"),
            (F.regr_slope("response", "setting") * (max_setting - min_setting)).alias(
                "effect"
            ),
        )
        .filter(F.col("min_setting") < F.col("max_setting"))
    )
