"""Load the archive tool's listings into the timestep index and the variable catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.rows import last_per_key, upsert
from siltworks.operators.snapshots import number_snapshots
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import VARIABLE_COLUMNS
from siltworks.sources.listings import (
    LISTING_ORDER,
    get_latest_index_entries,
    parse_timestep_lines,
    parse_variable_lines,
)


def load_timestep_index(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert new listings into the timestep index, number its snapshots and write it to `timesteps`.

    A timestep's latest entry takes precedence and no rows are deleted. `origin` indicates whether a row was
    `inserted`, `updated` or `kept`. Malformed entries are written to `quarantine`.
    """
    archive = Archive(spark, data_dir)
    merge_key = ["run_id", "timestep"]
    lines = parse_timestep_lines(archive.table("listings"))
    reason = F.when(F.col("timestep").isNull(), "bad_timestep").when(
        F.col("sim_time").isNull(), "bad_time"
    )
    entries = get_latest_index_entries(lines)

    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("old") != F.col("new"), "updated")
        .otherwise("kept")
    )
    merged = upsert(archive.table("timesteps"), entries, merge_key).select(
        *merge_key, "merged.sim_time", change_type.alias("origin")
    )
    with Output(spark, out_dir).replace() as transaction:
        validation_results = lines.select(
            "run_id", "listing_id", "line_no", reason.alias("reason"), "line"
        )
        transaction.report(
            "quarantine", validation_results.filter(F.col("reason").isNotNull())
        )
        return transaction.table(
            "timesteps",
            number_snapshots(merged).select(
                *merge_key, "sim_time", "snapshot_no", "origin"
            ),
        )


def load_variable_catalog(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write each run's tracked variables and their latest declared types to `variables`."""
    lines = parse_variable_lines(Archive(spark, data_dir).table("listings")).drop(
        "line"
    )
    catalog = last_per_key(lines, ["run_id", "var_name"], LISTING_ORDER).drop(
        *LISTING_ORDER
    )
    with Output(spark, out_dir).replace() as transaction:
        return transaction.table(
            "variables",
            catalog.withColumn(
                "has_columns", F.col("var_name").isin(*VARIABLE_COLUMNS)
            ),
        )
