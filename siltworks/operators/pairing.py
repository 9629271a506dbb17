"""Join particle variables that are extracted and stored in separate tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import is_finite
from siltworks.operators.lookup import Lookup
from siltworks.operators.rows import repartition_by_key_range, union_by_name
from siltworks.schema import PARTICLE_JOIN_KEY, PARTICLE_STATE_KEY


def deduplicate_states(particles: DataFrame) -> DataFrame:
    """Keep one row per snapshot and particle. Duplicates are identical, so any of them can be kept."""
    return particles.dropDuplicates(PARTICLE_STATE_KEY)


def filter_finite_pressures(pressures: DataFrame) -> DataFrame:
    """Keep only rows with a finite pore pressure."""
    return pressures.filter(is_finite("pore_pressure"))


def filter_by_runs(particles: DataFrame, runs: DataFrame) -> DataFrame:
    """Filter particle rows to the given `runs`, which must be distinct."""
    return Lookup(runs.select("run_id"), ["run_id"]).attach(particles)


def outer_join_variables(
    runs: DataFrame | None = None, ranged: bool = False, **tables: DataFrame
) -> DataFrame:
    """Full outer join particle tables, optionally filtered to `runs`, adding a `has_<name>` flag for each table.

    Implemented as one aggregation over the union of the tables: a single shuffle both deduplicates and
    joins the rows, no sort is needed, and duplicates are combined map-side.

    Map-side aggregation holds all of a task's input in memory, so prefer `ranged` for full scans of wide tables.
    It aggregates only after the shuffle, in bounded range partitions by run, time and particle.
    """
    value_cols = [
        name
        for table in tables.values()
        for name in table.columns
        if name not in PARTICLE_JOIN_KEY
    ]
    unioned_df = union_by_name(
        *(
            table.withColumn(f"has_{name}", F.lit(True))
            for name, table in tables.items()
        )
    )
    if runs is not None:
        unioned_df = filter_by_runs(unioned_df, runs)
    if ranged:
        unioned_df = repartition_by_key_range(unioned_df, PARTICLE_STATE_KEY)
    return unioned_df.groupBy(*PARTICLE_JOIN_KEY).agg(
        *(F.max(name).alias(name) for name in value_cols),
        *(F.max(f"has_{name}").isNotNull().alias(f"has_{name}") for name in tables),
    )


def join_positions_and_pressures(
    positions: DataFrame,
    pressures: DataFrame,
    runs: DataFrame | None = None,
    ranged: bool = False,
) -> DataFrame:
    """Inner join and deduplicate particle positions and pore pressures, optionally filtered to `runs`."""
    joined_df = outer_join_variables(
        runs, ranged, position=positions, pressure=pressures
    )
    return joined_df.filter(F.col("has_position") & F.col("has_pressure")).drop(
        "has_position", "has_pressure"
    )
