"""Ingest raw particle dumps into typed tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.rows import union_by_name, upsert
from siltworks.schema import PARTICLE_STATE_KEY
from siltworks.session import cached, run_concurrently
from siltworks.sinks.files import safe_name
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import (
    PRESSURE,
    VARIABLE_COLUMNS,
    VARIABLE_TABLES,
    component_names,
    is_record,
    get_latest_records,
    parse_dumps,
    rejected_lines,
    select_variable_records,
)

RECORD_COLUMNS = (
    "run_id",
    "var_name",
    "timestep",
    "sim_time",
    "patch",
    "matl",
    "particle_id",
)
LINEAGE_COLUMNS = ("dump_id", "line_no")
RECORD_ORDER = ("timestep", *LINEAGE_COLUMNS)


def ingest_particle_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the archive's dump files into typed tables. See `ingest_dumps`."""
    return ingest_dumps(
        Archive(spark, data_dir).documents("dumps"), Output(spark, out_dir)
    )


def ingest_dumps(dumps: DataFrame, output: Output) -> DataFrame:
    """Incrementally load new dumps into `output` and return all its values in long format.

    Records are written to `positions`, `pressures` and `stresses`, or, for any other variable, to its
    own partition of `scalars`; all are organized by run and timestep. Rejected lines go to `quarantine`.
    The `loaded` table tracks processed files, with a `notice` for failed extractions and unknown
    variables. It is committed together with the records, so ingestion is idempotent across restarts.
    """
    new_dumps = dumps.join(output.read("loaded", "dump_id bigint"), "dump_id", "anti")
    is_known = F.col("var_name").isin(*VARIABLE_COLUMNS)
    notice = F.when(F.col("body").isNull(), "failed_extraction").when(
        ~is_known, "unknown_variable"
    )

    with cached(
        parse_dumps(new_dumps.drop("extracted_at"))
    ) as lines, output.append() as transaction:
        transaction.report(
            "loaded",
            new_dumps.select(
                "dump_id", "run_id", "var_name", "timestep", notice.alias("notice")
            ),
        )
        transaction.report("quarantine", rejected_lines(lines))
        tables = {
            name: select_variable_records(lines, variable)
            for name, variable in VARIABLE_TABLES.items()
        }
        writes = [
            partial(transaction.table_by_run, name, records, RECORD_ORDER)
            for name, records in tables.items()
        ]
        scalar_records = lines.filter(is_record() & ~is_known)
        tables["scalars"] = scalar_records.select(
            *LINEAGE_COLUMNS, *RECORD_COLUMNS, F.get("readings", 0).alias("value")
        )
        by_variable = tables["scalars"].withColumn(
            "variable", safe_name(F.col("var_name"))
        )
        writes.append(
            partial(
                transaction.table_by_run,
                "scalars",
                by_variable,
                RECORD_ORDER,
                folders=["variable"],
            )
        )
        run_concurrently(output.spark, *writes)

    stored_tables = [
        output.read(name, records.schema).select(*records.columns)
        for name, records in tables.items()
    ]
    return union_by_name(*map(_unpivot_readings, stored_tables))


def _unpivot_readings(records: DataFrame) -> DataFrame:
    values = F.array(*records.drop(*LINEAGE_COLUMNS, *RECORD_COLUMNS).columns)
    exploded = records.select("*", F.posexplode(values).alias("place", "reading"))
    component = component_names(F.col("var_name"))[F.col("place")]
    return exploded.select(
        *LINEAGE_COLUMNS, component.alias("component"), *RECORD_COLUMNS, "reading"
    )


def merge_pressure_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Upsert newly extracted pore pressures into the existing ones and write the result to `pressures`.

    A particle's latest extraction takes precedence, so a restarted run overwrites its older values. `origin`
    indicates whether a row was `inserted`, `replaced` or `kept`. The source archive is not modified.
    """
    archive = Archive(spark, data_dir)
    updates = get_latest_records(parse_dumps(archive.documents("dumps")), PRESSURE)
    merged = upsert(archive.table("pressures"), updates, PARTICLE_STATE_KEY)
    change_type = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new").isNull(), "kept")
        .otherwise("replaced")
    )
    with Output(spark, out_dir).replace() as transaction:
        return transaction.table(
            "pressures",
            merged.select(*PARTICLE_STATE_KEY, "merged.*", change_type.alias("origin")),
        )
