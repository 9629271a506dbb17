"""Build per-particle time series for any variable, from stored tables and extracted dumps."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from siltworks.operators.rows import (
    repartition_by_key_range,
    last_per_key,
    union_by_name,
)
from siltworks.schema import PARTICLE_KEY, PARTICLE_STATE_KEY
from siltworks.session import cached, footer_counts, short_scans
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import (
    EXTRACTION_ORDER,
    VARIABLE_COLUMNS,
    VARIABLE_TABLES,
    component_names,
    is_record,
    parse_dumps,
)

HISTORY_KEY = [*PARTICLE_KEY, "var_name"]


def particle_variable_histories(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write a `reading` time series per particle, variable and component to `histories`, stored by run.

    Extracted records take precedence over stored rows, and the latest extraction is used; `dump_id` identifies
    its source file. Variables without known columns are reported in `unknown_variables`, and dumps with no valid
    records in `barren_dumps`. Use `read_history` to read one history without scanning the others.
    """
    archive = Archive(spark, data_dir)
    dumps = archive.table("dumps").select("dump_id", "run_id", "var_name", "timestep")
    unknown_dumps = dumps.filter(~F.col("var_name").isin(*VARIABLE_COLUMNS))
    with footer_counts(spark):
        row_counts = [archive.table(name).count() for name in VARIABLE_TABLES]
    with (
        short_scans(*map(archive.table, VARIABLE_TABLES), most_rows=max(row_counts)),
        cached(_parse_records(archive.documents("dumps"))) as records,
        Output(spark, out_dir).replace() as version,
    ):
        version.report(
            "unknown_variables",
            unknown_dumps.groupBy("run_id", "var_name").agg(
                F.count("*").alias("n_dumps")
            ),
        )
        # Counting materialises the cache. Otherwise, each concurrent write would parse the dumps again.
        n_readings = sum(row_counts) + records.count()
        version.report(
            "barren_dumps",
            dumps.join(records.select("dump_id").distinct(), "dump_id", "anti"),
        )
        sort_columns = ["particle_id", "var_name", "sim_time", "component"]
        readings = repartition_by_key_range(
            union_by_name(_load_stored_readings(archive), records),
            HISTORY_KEY,
            n_readings,
        )
        return version.table_by_run(
            "histories", _build_histories(readings), sort_columns, ranged=True
        )


def read_history(
    output: Output, run_id: int, particle_id: int, var_name: str
) -> DataFrame:
    """Read one history written by `particle_variable_histories`, ordered by time."""
    predicate = (F.col("particle_id") == particle_id) & (F.col("var_name") == var_name)
    return (
        output.read_run("histories", run_id)
        .filter(predicate)
        .drop("edition")
        .orderBy("sim_time", "component")
    )


def variable_history(
    archive: Archive, run_id: int, particle_id: int, var_name: str
) -> DataFrame:
    """Build one history directly from the archive, parsing only the dumps for the given run and variable."""
    predicate = (F.col("run_id") == run_id) & (F.col("var_name") == var_name)
    readings = union_by_name(
        _load_stored_readings(archive).filter(predicate),
        _parse_records(archive.documents("dumps").filter(predicate)),
    )
    return _build_histories(
        readings.filter(F.col("particle_id") == particle_id)
    ).orderBy("sim_time", "component")


def _parse_records(dumps: DataFrame) -> DataFrame:
    return (
        parse_dumps(dumps)
        .filter(is_record())
        .select(*HISTORY_KEY, "sim_time", "readings", *EXTRACTION_ORDER)
    )


def _load_stored_readings(archive: Archive) -> DataFrame:
    def select_readings(table: str, variable: str) -> DataFrame:
        values = F.array(*VARIABLE_COLUMNS[variable]).alias("readings")
        return archive.table(table).select(
            *PARTICLE_STATE_KEY, F.lit(variable).alias("var_name"), values
        )

    return union_by_name(
        *(
            select_readings(table, variable)
            for table, variable in VARIABLE_TABLES.items()
        )
    )


def _build_histories(readings: DataFrame) -> DataFrame:
    # Assign row numbers before exploding so that all components of a reading share one point number.
    point_no = (
        F.row_number()
        .over(Window.partitionBy(*HISTORY_KEY).orderBy("sim_time"))
        .cast("bigint")
    )
    component = component_names(F.col("var_name"))[F.col("place")]
    return (
        last_per_key(readings, [*HISTORY_KEY, "sim_time"], EXTRACTION_ORDER)
        .withColumn("point_no", point_no)
        .select("*", F.posexplode("readings").alias("place", "reading"))
        .select(
            *HISTORY_KEY,
            component.alias("component"),
            "sim_time",
            "point_no",
            "reading",
            "dump_id",
        )
    )
