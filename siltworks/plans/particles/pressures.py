"""Pore pressure jobs: summary statistics, normalisation, sampling and dissipation times."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.numbers import (
    finite_or_null,
    interpolate,
    normalize,
    round_exact,
)
from siltworks.functions.text import time_label
from siltworks.operators.lookup import Lookup
from siltworks.operators.pairing import deduplicate_states, filter_finite_pressures
from siltworks.operators.rows import union_by_name
from siltworks.operators.snapshots import (
    count_snapshots,
    sample_evenly,
    number_snapshots,
    filter_by_snapshots,
)
from siltworks.operators.statistics import describe
from siltworks.schema import PARTICLE_STATE_KEY, SNAPSHOT_KEY
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive

# The relative rank error of a contour level is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def snapshot_series_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count, range, mean and exact median of each snapshot's pressures, with its legend label."""
    readings = deduplicate_states(Archive(spark, data_dir).table("pressures"))
    return describe(
        readings, SNAPSHOT_KEY, finite_or_null(F.col("pore_pressure"))
    ).select(
        *SNAPSHOT_KEY,
        F.col("n_rows").alias("n_particles"),
        F.col("n_values").alias("n_finite"),
        F.col("low").alias("min_pressure"),
        F.col("high").alias("max_pressure"),
        F.col("mean").alias("mean_pressure"),
        F.col("median").alias("median_pressure"),
        time_label(round_exact(F.col("sim_time"), 3)).alias("label"),
    )


def normalize_pressures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Min-max scale the pressures within each run: `plain` 0..1, `flipped` 1..0 and `shifted` 1..2."""
    readings = filter_finite_pressures(Archive(spark, data_dir).table("pressures"))
    ranges = readings.groupBy("run_id").agg(
        F.min("pore_pressure").alias("low"), F.max("pore_pressure").alias("high")
    )
    scale_args = F.col("pore_pressure"), F.col("low"), F.col("high")
    return (
        Lookup(ranges, ["run_id"])
        .attach(deduplicate_states(readings))
        .select(
            *PARTICLE_STATE_KEY,
            normalize(*scale_args).alias("plain"),
            normalize(*scale_args, flip=True).alias("flipped"),
            normalize(*scale_args, offset=1.0).alias("shifted"),
        )
    )


def sample_pressure_snapshots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, n_samples: int = 5
) -> DataFrame:
    """Return the pressures from about `n_samples` evenly spaced snapshots per run.

    Runs with fewer than `n_samples` indexed snapshots are excluded and reported in `short_runs`.
    """
    archive = Archive(spark, data_dir)
    timesteps = archive.table("timesteps")
    pressures = archive.table("pressures")
    with Output(spark, out_dir).replace() as version:
        snapshot_counts = count_snapshots(
            union_by_name(timesteps, pressures.select("run_id"))
        )
        version.report(
            "short_runs", snapshot_counts.filter(F.col("n_snapshots") < n_samples)
        )
        sampled = filter_by_snapshots(
            pressures, sample_evenly(number_snapshots(timesteps), n_samples)
        )
    return sampled.select(*PARTICLE_STATE_KEY, "snapshot_no", "stride", "pore_pressure")


def approx_contour_levels(
    spark: SparkSession, data_dir: str, n_levels: int = 6
) -> DataFrame:
    """Compute contour levels that split each run's pressures into approximately equal-frequency bins."""
    readings = deduplicate_states(
        filter_finite_pressures(Archive(spark, data_dir).table("pressures"))
    )
    probabilities = [level / (n_levels + 1) for level in range(1, n_levels + 1)]
    levels = F.percentile_approx("pore_pressure", probabilities, QUANTILE_ACCURACY)
    return (
        readings.groupBy("run_id")
        .agg(F.count("*").alias("n_values"), levels.alias("levels"))
        .select(
            "run_id", "n_values", F.posexplode("levels").alias("place", "level_value")
        )
        .select(
            "run_id", (F.col("place") + 1).alias("level_no"), "n_values", "level_value"
        )
    )


def particle_dissipation_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each particle's time of peak absolute pressure and its 50% and 90% dissipation times."""
    readings = deduplicate_states(
        filter_finite_pressures(Archive(spark, data_dir).table("pressures"))
    )
    time = F.col("sim_time")
    magnitude = F.abs("pore_pressure")
    particle_window = Window.partitionBy("run_id", "particle_id").orderBy(time)
    unbounded_window = particle_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    points = readings.withColumns(
        {
            "peak": F.max(magnitude).over(unbounded_window),
            "peak_time": F.max_by(time, F.struct(magnitude, -time)).over(
                unbounded_window
            ),
            "previous_time": F.lag(time).over(particle_window),
            "previous_size": F.lag(magnitude).over(particle_window),
        }
    )

    def find_crossing_time(threshold: Column) -> Column:
        crossing_time = interpolate(
            threshold, F.col("previous_size"), F.col("previous_time"), magnitude, time
        )
        return F.min_by(
            crossing_time,
            F.when((time > F.col("peak_time")) & (magnitude <= threshold), time),
        )

    return (
        points.filter(F.col("peak") > 0)
        .groupBy("run_id", "particle_id", "peak", "peak_time")
        .agg(
            find_crossing_time(F.col("peak") / 2).alias("t50"),
            find_crossing_time(F.col("peak") / 10).alias("t90"),
        )
    )
