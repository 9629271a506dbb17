"""Data integrity checks for mismatched variables, diverged runs and corrupt files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import is_finite
from siltworks.operators.lookup import Lookup
from siltworks.operators.rows import union_by_name
from siltworks.schema import AXES, PARTICLE_STATE_KEY, SNAPSHOT_KEY
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import is_record, parse_dumps


def variable_match_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, conflicting, unmatched and duplicate particles across positions and pressures, per snapshot."""
    archive = Archive(spark, data_dir)
    # Pack patch and material into one 64-bit value to avoid a sort-based aggregation.
    patch_material = F.shiftleft(F.col("patch").cast("bigint"), 32).bitwiseXOR(
        F.col("matl")
    )
    particles = (
        union_by_name(
            archive.table("positions").select(
                *PARTICLE_STATE_KEY, patch_material.alias("position_home")
            ),
            archive.table("pressures").select(
                *PARTICLE_STATE_KEY, patch_material.alias("pressure_home")
            ),
        )
        .groupBy(*PARTICLE_STATE_KEY)
        .agg(
            F.count("*").alias("n_rows"),
            F.max("position_home").alias("position"),
            F.max("pressure_home").alias("pressure"),
        )
    )
    position = F.col("position")
    pressure = F.col("pressure")
    return particles.groupBy(*SNAPSHOT_KEY).agg(
        F.count_if(position == pressure).alias("n_paired"),
        F.count_if(position != pressure).alias("n_conflicting"),
        F.count_if(pressure.isNull()).alias("n_position_only"),
        F.count_if(position.isNull()).alias("n_pressure_only"),
        (F.sum("n_rows") - F.count(position) - F.count(pressure)).alias("n_repeats"),
    )


def divergence_onset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the onset time, affected particle count and last clean snapshot of runs with NaN or infinite values."""
    archive = Archive(spark, data_dir)
    states = union_by_name(
        archive.table("positions").select(
            *PARTICLE_STATE_KEY, (~is_finite(*AXES)).alias("bad")
        ),
        archive.table("pressures").select(
            *PARTICLE_STATE_KEY, (~is_finite("pore_pressure")).alias("bad")
        ),
    )
    onsets = (
        states.filter("bad")
        .groupBy("run_id")
        .agg(F.min("sim_time").alias("onset_time"))
    )

    sim_time = F.col("sim_time")
    onset_time = F.col("onset_time")
    # One row per particle at the onset, plus one row with a null id that aggregates all earlier records.
    particles = (
        Lookup(onsets, ["run_id"])
        .attach(states)
        .filter(sim_time <= onset_time)
        .groupBy(
            "run_id",
            onset_time,
            F.when(sim_time == onset_time, F.col("particle_id")).alias("particle_id"),
        )
        .agg(
            F.max("bad").alias("bad"),
            F.max(F.when(sim_time < onset_time, sim_time)).alias("clean_time"),
        )
    )
    return particles.groupBy("run_id", onset_time).agg(
        F.count_if("bad").alias("n_bad"),
        F.count("particle_id").alias("n_particles"),
        F.min(F.when(F.col("bad"), F.col("particle_id"))).alias("first_particle_id"),
        F.max("clean_time").alias("last_clean_time"),
    )


def dump_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each dump file's status and its counts of valid, rejected, non-finite and duplicate lines.

    Files that are `failed`, `damaged` or `empty` must be re-extracted.
    """
    archive = Archive(spark, data_dir)
    record_key = F.when(is_record(), F.struct("sim_time", "particle_id"))
    all_finite = is_finite(F.array_min("readings"), F.array_max("readings"))
    counts = (
        parse_dumps(archive.documents("dumps"))
        .groupBy("dump_id")
        .agg(
            F.count_if(is_record()).alias("n_records"),
            F.count("reason").alias("n_rejected"),
            F.count_if(is_record() & ~all_finite).alias("n_non_finite"),
            (F.count_if(is_record()) - F.count_distinct(record_key)).alias(
                "n_repeated"
            ),
        )
    )
    status = (
        F.when(F.col("failed"), "failed")
        .when(F.col("n_rejected") > 0, "damaged")
        .when(F.col("n_records") == 0, "empty")
        .otherwise("ok")
    )
    files = archive.table("dumps").select(
        "dump_id", "run_id", "var_name", F.col("body").isNull().alias("failed")
    )
    return (
        files.join(counts, "dump_id", "left")
        .fillna(0)
        .withColumn("status", status)
        .drop("failed")
    )
