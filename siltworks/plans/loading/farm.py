"""Build a new archive from a simulation farm's files for use by all downstream jobs."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.operators.rows import empty_dataframe, union_by_name
from siltworks.schema import SCHEMAS, STORAGE_ORDER
from siltworks.session import checkpointed, run_concurrently
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import VARIABLE_TABLES, get_latest_records, parse_dumps
from siltworks.sources.farm import Farm
from siltworks.sources.listings import get_latest_index_entries, parse_timestep_lines


def import_farm(farm: Farm, archive: Archive, setup: str | None = None) -> DataFrame:
    """Create all tables of `archive` and return its runs. Fails if a table already exists.

    The source files do not identify their laboratory setup, so `setup` is applied to all runs. Particles
    are sorted by time and run, which enables data skipping when downstream jobs filter by snapshot.
    """
    _create_tables(
        archive, specs=farm.specs(), listings=farm.listings(), dumps=farm.dumps()
    )

    lines = parse_dumps(archive.documents("dumps"))
    _create_tables(
        archive,
        runs=farm.runs(archive.documents("specs")).withColumn("setup", F.lit(setup)),
        timesteps=get_latest_index_entries(
            parse_timestep_lines(archive.table("listings"))
        ),
        **{
            name: get_latest_records(lines, variable).orderBy(STORAGE_ORDER)
            for name, variable in VARIABLE_TABLES.items()
        },
    )

    user_managed_tables = {
        name: empty_dataframe(archive.spark, SCHEMAS[name])
        for name in ("sweeps", "plot_requests", "gauges")
    }
    _create_tables(
        archive, log_lines=farm.log_lines(archive.table("runs")), **user_managed_tables
    )
    return archive.table("runs")


def with_farm_files(
    archive: Archive, farm: Farm, known_runs: DataFrame, setup: str | None = None
) -> Archive:
    """Return the archive with the farm's current listings and dumps. Runs not in `known_runs` are assigned `setup`."""
    discovered_runs = (
        farm.runs(farm.specs())
        .withColumn("setup", F.lit(setup))
        .to(StructType.fromDDL(SCHEMAS["runs"]))
    )
    runs = checkpointed(
        union_by_name(known_runs, discovered_runs.join(known_runs, "run_id", "anti"))
    )
    return archive.with_tables(runs=runs, listings=farm.listings(), dumps=farm.dumps())


def _create_tables(archive: Archive, **tables: DataFrame) -> None:
    def write_table(name: str) -> None:
        tables[name].to(StructType.fromDDL(SCHEMAS[name])).write.parquet(
            archive.path(name)
        )

    run_concurrently(archive.spark, *(partial(write_table, name) for name in tables))
