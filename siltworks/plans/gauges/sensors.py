"""Map each rig sensor to the nearest particle, by initial position, in every run of its setup."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import is_finite
from siltworks.operators.curves import interpolate_curves
from siltworks.operators.geometry import InitialGeometry
from siltworks.operators.lookup import Lookup
from siltworks.operators.ordered import last_preceding, scan_groups
from siltworks.operators.pairing import filter_finite_pressures
from siltworks.operators.statistics import error_summary
from siltworks.plans.particles.states import compute_stress_invariants
from siltworks.schema import AXES, PARTICLE_KEY
from siltworks.sources.archive import Archive

SENSOR_KEY = ("gauge_id", "run_id", "particle_id")


def nearest_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest particle, its initial position and its distance for each gauge and run of its setup."""
    initial_coords = [F.col(f"{axis}0").alias(axis) for axis in AXES]
    return _find_nearest_particles(Archive(spark, data_dir)).select(
        *SENSOR_KEY, *initial_coords, F.sqrt("squared_distance").alias("distance")
    )


def gauge_stress_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stress path at each gauge: the invariants p and q over time, and their deltas between steps."""
    archive = Archive(spark, data_dir)
    history = _get_sensor_history(
        _build_sensor_lookup(archive),
        compute_stress_invariants(archive.table("stresses")),
        "p_mean",
        "q_dev",
    )
    return scan_groups(
        history,
        SENSOR_KEY,
        ["sim_time"],
        previous=last_preceding(F.struct("p_mean", "q_dev")),
    ).select(
        "gauge_id",
        "run_id",
        "sim_time",
        "particle_id",
        "p_mean",
        "q_dev",
        (F.col("p_mean") - F.col("previous.p_mean")).alias("delta_p"),
        (F.col("q_dev") - F.col("previous.q_dev")).alias("delta_q"),
    )


def gauge_misfit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the bias and RMSE of each run against the pressures measured by each gauge.

    The simulated time series is interpolated at the times of the readings and never extrapolated.
    """
    archive = Archive(spark, data_dir)
    sensors = _build_sensor_lookup(archive)
    readings = (
        archive.table("gauges")
        .select("gauge_id", F.inline("readings"))
        .filter(is_finite("at_time", "pressure"))
    )
    measured = sensors.rows.join(
        readings.distinct().withColumnRenamed("at_time", "sim_time"), "gauge_id"
    )
    history = _get_sensor_history(
        sensors, filter_finite_pressures(archive.table("pressures")), "pore_pressure"
    )
    interpolated = interpolate_curves(
        measured, history, SENSOR_KEY, "pore_pressure"
    ).filter(F.col("pore_pressure").isNotNull())
    errors = error_summary(
        interpolated, SENSOR_KEY, F.col("pore_pressure") - F.col("pressure")
    )
    return errors.select(
        *SENSOR_KEY, F.col("n_points").alias("n_readings"), "bias", "rmse"
    )


def _find_nearest_particles(archive: Archive) -> DataFrame:
    return InitialGeometry(archive, archive.table("runs")).nearest(
        archive.table("gauges")
    )


def _build_sensor_lookup(archive: Archive) -> Lookup:
    return Lookup(_find_nearest_particles(archive).select(*SENSOR_KEY), PARTICLE_KEY)


def _get_sensor_history(
    sensors: Lookup, particles: DataFrame, *value_columns: str
) -> DataFrame:
    """Return the deduplicated time series of `value_columns` for each sensor's particle."""
    return (
        sensors.attach(particles)
        .select(*SENSOR_KEY, "sim_time", *value_columns)
        .distinct()
    )
