"""Completeness checks for missing snapshots, particles and variables."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.functions.bits import highest_set_bit, lowest_set_bit, bit_mask
from siltworks.operators.geometry import PLANE, InitialGeometry
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.pairing import filter_finite_pressures
from siltworks.operators.rows import union_by_name
from siltworks.operators.snapshots import number_stored_times
from siltworks.schema import PARTICLE_KEY, SNAPSHOT_KEY
from siltworks.session import checkpointed
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import POSITION, PRESSURE
from siltworks.sources.listings import parse_variable_lines
from siltworks.sources.specs import saved_variables, with_spec_values

STEPS_PER_WORD = 63


def missing_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return snapshots present in some, but not all, of the timestep index, positions and pressures."""
    archive = Archive(spark, data_dir)
    presence = union_by_name(
        archive.table("timesteps").withColumn("in_index", F.lit(True)),
        archive.table("positions").select(
            *SNAPSHOT_KEY, F.lit(True).alias("has_positions")
        ),
        archive.table("pressures").select(
            *SNAPSHOT_KEY, F.lit(True).alias("has_pressures")
        ),
    )
    flags = [
        F.max(flag).isNotNull().alias(flag)
        for flag in ("in_index", "has_positions", "has_pressures")
    ]
    snapshots = presence.groupBy(*SNAPSHOT_KEY).agg(
        F.min("timestep").alias("timestep"), *flags
    )
    return snapshots.filter(
        ~(F.col("in_index") & F.col("has_positions") & F.col("has_pressures"))
    )


def missing_particles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return particles of the initial geometry that lack a finite pressure in at least one snapshot of their run.

    To avoid a cross join of particles and snapshots, the snapshots are numbered and missing records
    are inferred from the gaps in each particle's step numbers.
    """
    archive = Archive(spark, data_dir)
    pressures = archive.table("pressures")
    snapshots = number_stored_times(pressures)
    presence = _summarize_particle_presence(
        snapshots.attach(filter_finite_pressures(pressures))
    )

    n_steps = F.col("n_steps")
    trailing_gap_start = F.zeroifnull("gone_from")
    missing = (
        InitialGeometry(
            archive, archive.table("runs").join(snapshots.rows, "run_id", "semi")
        )
        .particles(PLANE)
        .per_run()
        .join(
            broadcast_if_small(
                snapshots.rows.groupBy("run_id").agg(F.count("*").alias("n_steps"))
            ),
            "run_id",
        )
        .join(presence, PARTICLE_KEY, "left")
        .select(
            "run_id",
            "particle_id",
            (n_steps - F.zeroifnull("n_seen")).alias("n_missing"),
            F.coalesce("first_gap", trailing_gap_start).alias("first_step"),
            F.when(trailing_gap_start < n_steps, n_steps - 1)
            .otherwise(F.col("last_gap"))
            .alias("last_step"),
            F.col("first_gap").isNotNull().alias("comes_back"),
        )
        .filter(F.col("n_missing") > 0)
    )
    for bound in ("first", "last"):
        step_times = snapshots.rows.withColumnsRenamed(
            {"step": f"{bound}_step", "sim_time": f"{bound}_missing"}
        )
        missing = missing.join(step_times, ["run_id", f"{bound}_step"])
    return missing.select(
        "run_id",
        "particle_id",
        "n_missing",
        "first_missing",
        "last_missing",
        "comes_back",
    )


def _summarize_particle_presence(observations: DataFrame) -> DataFrame:
    """Compute each particle's `n_seen`, `gone_from` (last step + 1), and `first_gap` and `last_gap` before that.

    Steps are packed into bitmaps, so partial aggregation emits about one row per particle per task.
    """
    step = F.col("step")
    base = F.col("base")
    first = F.col("first")
    last = F.col("last")
    bitmaps = observations.groupBy(
        *PARTICLE_KEY, (step - step % STEPS_PER_WORD).alias("base")
    ).agg(
        F.bit_or(bit_mask(step % STEPS_PER_WORD)).alias("seen"),
        F.min(step).alias("first"),
        F.max(step).alias("last"),
    )
    range_mask = bit_mask(last - base) - bit_mask(first - base)
    bitmaps = bitmaps.withColumns(
        {
            "holes": F.nullifzero(range_mask.bitwiseAND(F.bitwise_not("seen"))),
            "due": F.lag(last, default=-1).over(
                Window.partitionBy(*PARTICLE_KEY).orderBy(base)
            )
            + 1,
        }
    )
    gap_mask = F.col("holes")
    expected_step = F.col("due")
    return bitmaps.groupBy(*PARTICLE_KEY).agg(
        F.sum(F.bit_count("seen")).alias("n_seen"),
        (F.max(last) + 1).alias("gone_from"),
        F.min(
            F.least(
                F.when(first > expected_step, expected_step),
                base + lowest_set_bit(gap_mask),
            )
        ).alias("first_gap"),
        F.max(
            F.greatest(
                F.when(first > expected_step, first - 1),
                base + highest_set_bit(gap_mask),
            )
        ).alias("last_gap"),
    )


def saved_variable_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return variables requested in a run's spec but missing from its listings, and vice versa.

    `blocks_plots` flags a missing position or pressure, both of which are required for plotting.
    """
    archive = Archive(spark, data_dir)
    listings = archive.table("listings").filter(
        (F.col("kind") == "variables") & F.col("body").isNotNull()
    )
    listed_runs = archive.table("runs").join(listings, "run_id", "semi")
    audited_runs = with_spec_values(
        listed_runs, archive, ["save"], requested=F.array_distinct(saved_variables())
    )
    audited_runs = checkpointed(audited_runs.select("run_id", "requested"))
    listed_variables = (
        parse_variable_lines(listings).select("run_id", "var_name").distinct()
    )

    requested_variables = audited_runs.select(
        "run_id", F.explode("requested").alias("var_name")
    )
    not_written = requested_variables.join(
        listed_variables, ["run_id", "var_name"], "anti"
    )
    is_requested = F.array_contains("requested", F.col("var_name"))
    not_requested = (
        listed_variables.join(audited_runs, "run_id")
        .filter(~is_requested)
        .drop("requested")
    )
    is_plotted = F.col("var_name").isin(POSITION, PRESSURE)
    return union_by_name(
        not_written.withColumns(
            {"problem": F.lit("not_written"), "blocks_plots": is_plotted}
        ),
        not_requested.withColumns(
            {"problem": F.lit("not_requested"), "blocks_plots": F.lit(False)}
        ),
    )
