"""Plan the archive tool calls needed to backfill the particle tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.ordered import count_preceding, scan_groups
from siltworks.operators.rows import prevent_broadcast, union_with_label
from siltworks.operators.snapshots import number_snapshots
from siltworks.schema import SNAPSHOT_KEY
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import VARIABLE_TABLES, is_record, parse_dumps

PLOTTED_TABLES = ("positions", "pressures")


def extraction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the minimal set of snapshot ranges pending extraction, per run and plotted variable.

    An indexed snapshot is pending unless it is already in its table or has a valid dump awaiting ingestion,
    meaning one with records and no rejected lines. The archive tool takes a range of snapshot numbers, so
    consecutive pending snapshots are grouped into one call (gaps and islands).
    """
    archive = Archive(spark, data_dir)
    tables = {
        VARIABLE_TABLES[name]: archive.table(name).select(*SNAPSHOT_KEY)
        for name in PLOTTED_TABLES
    }
    loaded_snapshots = union_with_label("var_name", **tables).distinct()
    lines = parse_dumps(
        archive.documents("dumps").filter(F.col("var_name").isin(*tables))
    )
    dump_validity = lines.groupBy("dump_id", "run_id", "timestep", "var_name").agg(
        F.every(is_record()).alias("is_sound")
    )
    pending_snapshots = (
        number_snapshots(archive.table("timesteps"))
        .withColumn("var_name", F.explode(F.lit(list(tables))))
        .join(loaded_snapshots, [*SNAPSHOT_KEY, "var_name"], "anti")
        .join(
            prevent_broadcast(dump_validity.filter("is_sound")),
            ["run_id", "timestep", "var_name"],
            "anti",
        )
    )
    return (
        scan_groups(
            pending_snapshots,
            ["run_id", "var_name"],
            ["snapshot_no"],
            n_due_before=count_preceding(),
        )
        .groupBy(
            "run_id",
            "var_name",
            (F.col("snapshot_no") - F.col("n_due_before")).alias("n_done_before"),
        )
        .agg(
            F.min("snapshot_no").alias("first_snapshot_no"),
            F.max("snapshot_no").alias("last_snapshot_no"),
            F.min("sim_time").alias("first_time"),
            F.max("sim_time").alias("last_time"),
        )
        .drop("n_done_before")
    )
