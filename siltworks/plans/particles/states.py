"""Particle state jobs: joins, downsampling, line probes and time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.mechanics import deviatoric_stress, mean_stress
from siltworks.functions.numbers import is_finite, squared_distance
from siltworks.operators.geometry import InitialGeometry
from siltworks.operators.lookup import Lookup
from siltworks.operators.ordered import count_preceding, scan_groups
from siltworks.operators.pairing import (
    outer_join_variables,
    deduplicate_states,
    filter_finite_pressures,
)
from siltworks.operators.rows import union_by_name
from siltworks.operators.snapshots import (
    sample_every_nth,
    number_snapshots,
    filter_by_snapshots,
)
from siltworks.schema import (
    AXES,
    PARTICLE_JOIN_KEY,
    PARTICLE_KEY,
    PARTICLE_STATE_KEY,
    SNAPSHOT_KEY,
    STRESS_COMPONENTS,
)
from siltworks.session import short_scans
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive

# A HyperLogLog sketch with 2**14 registers has a standard error of 0.8%.
CENSUS_SKETCH_BITS = 14


def particle_state_table(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each particle's position, pore pressure and stress (if available) to `states`, stored by run.

    A rerun overwrites only the runs present in its input and preserves all others.
    """
    archive = Archive(spark, data_dir)
    positions = archive.table("positions")
    pressures = archive.table("pressures")
    stresses = archive.table("stresses")
    states = (
        outer_join_variables(
            ranged=True, position=positions, pressure=pressures, stress=stresses
        )
        .filter(F.col("has_position") & F.col("has_pressure"))
        .select(
            *PARTICLE_JOIN_KEY, *AXES, "pore_pressure", "has_stress", *STRESS_COMPONENTS
        )
    )
    with (
        short_scans(positions, pressures, stresses),
        Output(spark, out_dir).replace_runs(
            union_by_name(positions, pressures)
        ) as version,
    ):
        return version.table_by_run(
            "states", states, order=["sim_time", "particle_id"], ranged=True
        )


def particle_history(archive: Archive, run_id: int, particle_id: int) -> DataFrame:
    """Return all stored states of one particle, ordered by time. Both id filters are pushed down to the scans."""
    predicate = (F.col("run_id") == run_id) & (F.col("particle_id") == particle_id)
    tables = {
        name: archive.table(name).filter(predicate)
        for name in ("positions", "pressures", "stresses")
    }
    return (
        outer_join_variables(**tables)
        .select(*PARTICLE_JOIN_KEY, *AXES, "pore_pressure", *STRESS_COMPONENTS)
        .orderBy("sim_time")
    )


def thin_positions_every_nth(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, stride: int = 3
) -> DataFrame:
    """Downsample to every `stride`-th snapshot plus each run's last, and write `positions`, stored by run."""
    archive = Archive(spark, data_dir)
    timesteps = archive.table("timesteps")
    sampled = filter_by_snapshots(
        archive.table("positions"),
        sample_every_nth(number_snapshots(timesteps), stride),
    )
    with Output(spark, out_dir).replace_runs(timesteps) as version:
        positions = sampled.select(
            *PARTICLE_STATE_KEY, "snapshot_no", "patch", "matl", *AXES
        )
        return version.table_by_run(
            "positions", positions, order=["snapshot_no", "particle_id"]
        )


def particle_displacements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each particle's path length and its maximum and final displacement from its initial position."""
    archive = Archive(spark, data_dir)
    particle_window = Window.partitionBy(*PARTICLE_KEY).orderBy("sim_time")
    positions = archive.table("positions")
    points = deduplicate_states(positions.filter(is_finite(*AXES)))
    steps = points.withColumn(
        "step", _distance_to([F.lag(axis).over(particle_window) for axis in AXES])
    )
    # The join and aggregation both use the window's partition key, so neither reshuffles the points.
    initial_positions = (
        InitialGeometry(archive, archive.table("runs"))
        .particles()
        .present_in(positions)
    )
    return (
        initial_positions.attach(steps)
        .withColumn("displacement", _distance_to([F.col(f"{axis}0") for axis in AXES]))
        .groupBy(*PARTICLE_KEY)
        .agg(
            F.count("*").alias("n_points"),
            F.max("sim_time").alias("last_time"),
            F.max_by("displacement", "sim_time").alias("final_displacement"),
            F.max("displacement").alias("max_displacement"),
            F.zeroifnull(F.sum("step")).alias("track_length"),
        )
    )


def _distance_to(position: list[Column]) -> Column:
    return F.sqrt(squared_distance(map(F.col, AXES), position))


def compute_stress_invariants(stresses: DataFrame) -> DataFrame:
    """Replace the stress tensor with its invariants `p_mean` and `q_dev`, dropping non-finite rows."""
    finite_stresses = stresses.filter(is_finite(*STRESS_COMPONENTS))
    return finite_stresses.select(
        *PARTICLE_JOIN_KEY,
        mean_stress().alias("p_mean"),
        deviatoric_stress().alias("q_dev"),
    )


def stress_invariants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mean stress, deviatoric stress and pore pressure (if available) for particles with stress data."""
    archive = Archive(spark, data_dir)
    stresses = archive.table("stresses")
    # Few runs save stresses, so most pressure rows can be filtered out before the particle-level join.
    stress_snapshots = Lookup(stresses.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY)
    pressures = stress_snapshots.restrict(
        filter_finite_pressures(archive.table("pressures"))
    )
    joined = outer_join_variables(
        stress=compute_stress_invariants(stresses), pressure=pressures
    )
    return joined.filter("has_stress").select(
        *PARTICLE_STATE_KEY, "p_mean", "q_dev", "pore_pressure"
    )


def line_probe(
    spark: SparkSession,
    data_dir: str,
    x: tuple[float, float] = (0.03, 0.07),
    y: tuple[float, float] = (0.0, 1.0),
    z: tuple[float, float] = (-0.02, 0.02),
) -> DataFrame:
    """Return the pore pressures of particles in a narrow vertical box, numbered bottom to top per snapshot.

    The default bounding box extends 2 cm on each side of the line x = 0.05, z = 0.
    """
    archive = Archive(spark, data_dir)
    is_in_bounds = (
        F.col("x").between(*x) & F.col("y").between(*y) & F.col("z").between(*z)
    )
    probe_positions = Lookup(
        deduplicate_states(archive.table("positions").filter(is_in_bounds)),
        PARTICLE_JOIN_KEY,
    )
    points = deduplicate_states(
        probe_positions.attach(filter_finite_pressures(archive.table("pressures")))
    )
    numbered = scan_groups(
        points.drop("patch", "matl"),
        SNAPSHOT_KEY,
        ["y", "particle_id"],
        n_below=count_preceding(),
    )
    return numbered.select(
        *PARTICLE_STATE_KEY,
        (F.col("n_below") + 1).alias("point_no"),
        *AXES,
        "pore_pressure",
    )


def approx_archive_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts and approximate distinct counts of particles and states, per suite and overall.

    Each particle belongs to exactly one run, so sketches are computed per run before any shuffle or join,
    and the estimates can be summed.
    """
    archive = Archive(spark, data_dir)

    def estimate_distinct_count(*columns: str) -> Column:
        return F.hll_sketch_estimate(
            F.hll_sketch_agg(F.xxhash64(*columns), CENSUS_SKETCH_BITS)
        )

    counts_by_run = (
        archive.table("positions")
        .groupBy("run_id")
        .agg(
            F.count("*").alias("n_rows"),
            estimate_distinct_count("run_id", "particle_id").alias("approx_particles"),
            estimate_distinct_count(*PARTICLE_STATE_KEY).alias("approx_states"),
        )
    )
    totals = [
        F.zeroifnull(F.sum(name)).alias(name)
        for name in counts_by_run.drop("run_id").columns
    ]
    counts_by_suite = (
        counts_by_run.join(archive.table("runs"), "run_id")
        .groupBy("folder")
        .agg(*totals)
    )
    return union_by_name(
        counts_by_suite.select(F.lit("folder").alias("scope"), "*"),
        counts_by_suite.select(
            F.lit("all").alias("scope"), F.lit("").alias("folder"), *totals
        ),
    )
