"""Discover runs and input files, and plan which to launch or resume. This module starts no processes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.paths import (
    figure_path,
    is_archive_name,
    is_input_file,
    join_path,
    log_path,
)
from siltworks.operators.graphs import resolve_roots
from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.ordered import count_preceding, scan_groups
from siltworks.operators.rows import last_per_key
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.specs import input_files, max_time, parse_specs


def discover_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the result archive directories with their timestep count, time range and default figure path.

    `n_sharing` greater than 1 means that multiple runs would write to the same figure path.
    """
    archive = Archive(spark, data_dir)
    path = join_path("folder", "dir_name")
    runs = archive.table("runs").filter(is_archive_name(F.col("dir_name")))
    runs = runs.select(
        "run_id", path.alias("run_path"), figure_path(path).alias("figure_path")
    )
    timestep_stats = (
        archive.table("timesteps")
        .groupBy("run_id")
        .agg(
            F.count_distinct("timestep").alias("n_timesteps"),
            F.min("sim_time").alias("first_time"),
            F.max("sim_time").alias("last_time"),
        )
    )
    return (
        runs.join(
            broadcast_if_small(
                runs.groupBy("figure_path").agg(F.count("*").alias("n_sharing"))
            ),
            "figure_path",
        )
        .select(*runs.columns, "n_sharing")
        .join(timestep_stats, "run_id", "left")
        .fillna(0, "n_timesteps")
    )


def init_run_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the root of each run's `init_run_id` chain. If there is no root, `status` gives the reason."""
    runs = Archive(spark, data_dir).table("runs")
    edges = runs.select(
        F.col("run_id").alias("node"), F.col("init_run_id").alias("parent")
    )
    return resolve_roots(edges).select(
        F.col("node").alias("run_id"),
        "status",
        F.col("root").alias("root_run_id"),
        F.col("hops").cast("int"),
    )


def suite_launch_manifest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the input files and their log paths to `manifest`, sorted by folder and launch order."""
    archive = Archive(spark, data_dir)
    files = (
        archive.table("specs")
        .select("spec_id", "folder", "file_name")
        .filter(is_input_file(F.col("file_name")))
    )
    run_counts = (
        archive.table("runs").groupBy("spec_id").agg(F.count("*").alias("n_runs"))
    )
    path = join_path("folder", "file_name")
    manifest = (
        scan_groups(
            files, ["folder"], ["file_name", "spec_id"], n_before=count_preceding()
        )
        .join(run_counts, "spec_id", "left")
        .select(
            "spec_id",
            "folder",
            (F.col("n_before") + 1).cast("int").alias("launch_no"),
            path.alias("input_path"),
            log_path(path).alias("log_path"),
            F.zeroifnull("n_runs").alias("n_runs"),
        )
    )
    with Output(spark, out_dir).replace() as version:
        return version.table("manifest", manifest, order=["folder", "launch_no"])


def suite_resume_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input file's furthest-progressed run and `next_step`: `fix_spec`, `start`, `resume` or `done`."""
    archive = Archive(spark, data_dir)
    specs = parse_specs(input_files(archive), ["maxTime"]).select(
        "spec_id", max_time().alias("max_time")
    )
    last_timesteps = last_per_key(
        archive.table("timesteps"), ["run_id"], ["sim_time", "timestep"]
    )
    attempts = (
        archive.table("runs")
        .join(last_timesteps, "run_id")
        .select(
            "spec_id",
            "run_id",
            F.col("sim_time").alias("last_time"),
            F.col("timestep").alias("last_timestep"),
        )
    )
    next_step = (
        F.when(F.col("max_time").isNull(), "fix_spec")
        .when(F.col("run_id").isNull(), "start")
        .when(F.col("last_time") >= F.col("max_time"), "done")
        .otherwise("resume")
    )
    furthest_runs = last_per_key(attempts, ["spec_id"], ["last_time", "run_id"])
    return specs.join(furthest_runs, "spec_id", "left").withColumn(
        "next_step", next_step
    )
