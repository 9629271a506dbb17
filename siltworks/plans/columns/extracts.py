"""Preview pressure versus height directly from raw dumps, before ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.mechanics import normalized_pore_pressure
from siltworks.functions.numbers import is_finite
from siltworks.functions.text import split_raw_lines
from siltworks.operators.lookup import Lookup
from siltworks.operators.ordered import scan_groups, sum_preceding
from siltworks.operators.rows import prevent_broadcast, split_lines
from siltworks.plans.series import Series
from siltworks.schema import PARTICLE_JOIN_KEY, SNAPSHOT_KEY
from siltworks.session import checkpointed
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import (
    POSITION,
    PRESSURE,
    VARIABLE_COLUMNS,
    parse_dumps,
    select_variable_records,
)

VARIABLE_OF_COMPONENT = {
    name: variable for variable, names in VARIABLE_COLUMNS.items() for name in names
}


def scatter_from_dumps(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Return the distinct points of normalized pressure versus height in the dumps, and write them as text."""
    archive = Archive(spark, data_dir)
    points = extract_scatter_points(
        archive.documents("dumps"), "y", "pore_pressure"
    ).withColumn("pressure_norm", normalized_pore_pressure())
    series = Series(points, order=["sim_time", "y", "pore_pressure"])
    return series.store(Output(spark, out_dir), runs=archive.table("dumps"))


def extract_scatter_points(
    dumps: DataFrame, first_component: str, second_component: str
) -> DataFrame:
    """Return the distinct finite value pairs of two particle components, such as `y` and `sigma22`, per snapshot.

    If a particle was extracted several times with different values, all of them are included.
    """

    def select_component(component: str) -> DataFrame:
        records = select_variable_records(
            parse_dumps(dumps), VARIABLE_OF_COMPONENT[component]
        )
        return (
            records.filter(is_finite(component))
            .select(*PARTICLE_JOIN_KEY, component)
            .distinct()
        )

    joined = select_component(first_component).join(
        prevent_broadcast(select_component(second_component)), PARTICLE_JOIN_KEY
    )
    return joined.select(*SNAPSHOT_KEY, first_component, second_component).distinct()


def paste_extracts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    left: str = PRESSURE,
    right: str = POSITION,
) -> DataFrame:
    """Join each run's dumps of two variables line by line, like Unix `paste`, and write them to `pasted.dat`.

    Lines are joined by line number only, and rows whose left line does not start with a digit are dropped.
    Each file's line numbers are offset by the cumulative line count of the preceding files, which avoids
    sorting all the lines of a run.
    """
    dumps = (
        Archive(spark, data_dir)
        .documents("dumps")
        .filter(F.col("var_name").isin(left, right))
    )
    group_key = ["run_id", "var_name"]
    sort_key = ["timestep", "dump_id"]
    line_counts = dumps.select(
        *group_key, *sort_key, F.size(split_raw_lines(F.col("body"))).alias("n_lines")
    )
    offsets = scan_groups(
        line_counts, group_key, sort_key, offset=sum_preceding(F.col("n_lines"))
    )
    lines = split_lines(
        Lookup(offsets.select("dump_id", "offset"), ["dump_id"]).attach(dumps)
    )
    lines = lines.withColumn("line_no", F.col("offset") + F.col("line_no"))

    def select_lines(var_name: str, alias: str) -> DataFrame:
        return lines.filter(F.col("var_name") == var_name).select(
            "run_id", "line_no", F.col("line").alias(alias)
        )

    pasted = checkpointed(
        select_lines(left, "left")
        .filter(F.col("left").rlike(r"\A[0-9]"))
        .join(
            prevent_broadcast(select_lines(right, "right")),
            ["run_id", "line_no"],
            "left",
        )
        .select(
            "run_id",
            "line_no",
            F.concat_ws("\t", "left", F.coalesce("right", F.lit(""))).alias("pasted"),
        )
    )
    with Output(spark, out_dir).replace_runs(dumps) as transaction:
        transaction.lines("pasted.dat", pasted, F.col("pasted"), order=["line_no"])
    return pasted
