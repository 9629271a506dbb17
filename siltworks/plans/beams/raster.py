"""Rasterize beam pore pressure onto a coarse grid and detect high-pressure zones."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.operators.pairing import (
    filter_finite_pressures,
    join_positions_and_pressures,
)
from siltworks.operators.regions import label_regions
from siltworks.operators.snapshots import number_stored_times
from siltworks.schema import SNAPSHOT_KEY
from siltworks.sources.archive import Archive

# Bounding box of the contour plots; lower bounds are inclusive, upper bounds exclusive.
WINDOW = {"x": (0.0, 1.2), "y": (-0.9, 0.1)}
CELLS_PER_METRE = 10
HIGH_PRESSURE_THRESHOLD = 20_000.0


def pressure_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the particle count and mean, min and max pressure per non-empty cell of each beam snapshot."""
    archive = Archive(spark, data_dir)
    return (
        _assign_grid_cells(archive, filter_finite_pressures(archive.table("pressures")))
        .groupBy(*SNAPSHOT_KEY, "cell_x", "cell_y")
        .agg(
            F.count("*").alias("n_particles"),
            F.avg("pore_pressure").alias("mean_pressure"),
            F.min("pore_pressure").alias("min_pressure"),
            F.max("pore_pressure").alias("max_pressure"),
        )
    )


def high_pressure_zones(
    spark: SparkSession, data_dir: str, threshold: float = HIGH_PRESSURE_THRESHOLD
) -> DataFrame:
    """Return connected components of high pressure or suction in each beam, with their first cell and time range.

    Cells are connected if they share an edge within a snapshot or are the same cell in consecutive snapshots.
    """
    archive = Archive(spark, data_dir)
    pressures = archive.table("pressures")
    magnitude = F.abs("pore_pressure")
    cells = (
        _assign_grid_cells(
            archive, filter_finite_pressures(pressures).filter(magnitude >= threshold)
        )
        .groupBy(
            *SNAPSHOT_KEY,
            F.signum("pore_pressure").cast("int").alias("pressure_sign"),
            "cell_x",
            "cell_y",
        )
        .agg(F.max(magnitude).alias("peak"))
    )
    zones = (
        label_regions(
            number_stored_times(pressures).attach(cells), ["run_id", "pressure_sign"]
        )
        .groupBy("region")
        .agg(
            F.min("sim_time").alias("first_time"),
            F.max("sim_time").alias("last_time"),
            F.count("*").alias("n_nodes"),
            F.max("peak").alias("peak"),
        )
    )
    origin_columns = (
        "region.run_id",
        "region.pressure_sign",
        "first_time",
        "region.cell_x",
        "region.cell_y",
    )
    return zones.select(*origin_columns, "last_time", "n_nodes", "peak")


def _assign_grid_cells(archive: Archive, pressures: DataFrame) -> DataFrame:
    """Join `pressures` to the beam particle positions inside `WINDOW` and add each particle's grid cell."""
    positions = archive.table("positions")
    for axis, (low, high) in WINDOW.items():
        positions = positions.filter((F.col(axis) >= low) & (F.col(axis) < high))
    particles = join_positions_and_pressures(positions, pressures, archive.runs("beam"))
    cell_columns = {
        f"cell_{axis}": F.floor(F.col(axis) * CELLS_PER_METRE).cast("int")
        for axis in WINDOW
    }
    return particles.withColumns(cell_columns)
