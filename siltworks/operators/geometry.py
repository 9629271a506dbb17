"""Load the undeformed geometry of each run and select representative particles from it."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.mechanics import Beam
from siltworks.functions.numbers import is_finite, integer_divide, squared_distance
from siltworks.operators.lookup import Lookup
from siltworks.operators.rows import first_per_key
from siltworks.schema import AXES, PARTICLE_KEY, SNAPSHOT_KEY
from siltworks.session import run_concurrently
from siltworks.sources.archive import Archive

PLANE = ("x", "y")
PARTICLES_PER_SECTION_SLICE = 50_000


class ParticleSelection:
    """Particles selected per `source_id` and shared by all runs that use that source's geometry."""

    def __init__(self, particles_df: DataFrame, runs: DataFrame):
        self._particles, self._sources = run_concurrently(
            runs.sparkSession,
            lambda: Lookup(particles_df, ["source_id", "particle_id"]),
            lambda: Lookup(runs.select("run_id", "source_id"), ["run_id"]),
        )

    def per_run(self) -> DataFrame:
        """Return the selected particles for each run."""
        return self._particles.rows.join(self._sources.rows, "source_id").drop(
            "source_id"
        )

    def attach(self, df: DataFrame) -> DataFrame:
        """Filter a particle table to each run's selected particles and add the selection's columns.

        The rows are shuffled at most once.
        """
        if self._sources.is_broadcast:
            return self._through_sources(df)
        return self.present_in(df).attach(df)

    def present_in(self, df: DataFrame) -> Lookup:
        """Return a lookup of the selected particles that appear in `df`, keyed by run and particle."""
        return Lookup(
            self._through_sources(
                self._sources.prune(df).select(*PARTICLE_KEY).distinct()
            ),
            PARTICLE_KEY,
        )

    def _through_sources(self, df: DataFrame) -> DataFrame:
        return self._particles.attach(self._sources.attach(df)).drop("source_id")


class InitialGeometry:
    """The initial particle positions of `runs`, in columns `x0`, `y0` and `z0`.

    A run that continues from another uses that run as its geometry source; any other run is
    its own source. The geometry is the source's first indexed snapshot. Many runs may share a
    source, so particles are selected once per source and then joined to each run's rows.
    """

    def __init__(self, archive: Archive, runs: DataFrame):
        self._runs = runs.select(
            "run_id", "setup", F.coalesce("init_run_id", "run_id").alias("source_id")
        )
        self._positions = get_initial_positions(archive, get_source_runs(runs))

    def particles(self, axes: Sequence[str] = AXES) -> ParticleSelection:
        """Select each run's particles that have finite coordinates on `axes`."""
        return ParticleSelection(self._placed(axes).distinct(), self._runs)

    def midline(self, beam: Beam) -> ParticleSelection:
        """Select the particle closest to the beam's midline for each run and distinct `x0`."""
        order_by = [F.abs(beam.above_midline(F.col("y0"))), "particle_id"]
        return ParticleSelection(
            first_per_key(self._placed(PLANE), ["source_id", "x0"], order_by),
            self._runs,
        )

    def tip(self, beam: Beam) -> ParticleSelection:
        """Select the midline particle at the beam's free end for each run."""
        order_by = [-F.col("x0"), F.abs(beam.above_midline(F.col("y0"))), "particle_id"]
        return ParticleSelection(
            first_per_key(self._placed(PLANE), ["source_id"], order_by), self._runs
        )

    def sections(
        self, slice_size: int = PARTICLES_PER_SECTION_SLICE
    ) -> ParticleSelection:
        """Select particles with their `section_size` (particle count per `x0`) and `section_slice` (bucket by `y0`).

        A section is split into multiple slices only if it has at least `slice_size` particles.
        """
        positions_df = self._placed(PLANE).distinct()
        extents_df = positions_df.groupBy("source_id", "x0").agg(
            F.count("*").alias("section_size"),
            F.min("y0").alias("bottom"),
            F.max("y0").alias("top"),
        )
        relative_height = F.zeroifnull(
            F.try_divide(F.col("y0") - F.col("bottom"), F.col("top") - F.col("bottom"))
        )
        section_slice = F.floor(
            relative_height * integer_divide(F.col("section_size"), slice_size)
        )
        sliced_df = positions_df.join(extents_df, ["source_id", "x0"]).withColumn(
            "section_slice", section_slice
        )
        return ParticleSelection(sliced_df.drop("bottom", "top"), self._runs)

    def nearest(self, gauges_df: DataFrame) -> DataFrame:
        """Return the nearest particle and its `squared_distance` for each run and each gauge in its setup.

        A setup has a small, fixed number of gauges, so each particle is compared against all of them.
        """
        run_gauges_df = self._runs.join(gauges_df, "setup")
        gauge_lookup = Lookup(
            run_gauges_df.select("source_id", "gauge_id", *AXES).distinct(),
            ["source_id"],
        )
        distance = squared_distance(
            [F.col(f"{axis}0") for axis in AXES], map(F.col, AXES)
        )
        distances_df = (
            gauge_lookup.attach(self._placed(AXES))
            .withColumn("squared_distance", distance)
            .drop(*AXES)
        )
        gauge_key = ["source_id", "gauge_id"]
        nearest_df = first_per_key(
            distances_df, gauge_key, ["squared_distance", "particle_id"]
        )
        return nearest_df.join(
            run_gauges_df.select(*gauge_key, "run_id"), gauge_key
        ).drop("source_id")

    def _placed(self, axes: Sequence[str]) -> DataFrame:
        coords = [F.col(axis).alias(f"{axis}0") for axis in axes]
        return self._positions.filter(is_finite(*axes)).select(
            F.col("run_id").alias("source_id"), "particle_id", *coords
        )


def get_source_runs(runs: DataFrame) -> DataFrame:
    """Return the `run_id` of each run's geometry source."""
    return runs.select(F.coalesce("init_run_id", "run_id").alias("run_id"))


def get_first_snapshots(archive: Archive, runs: DataFrame) -> DataFrame:
    """Return the first indexed snapshot of each run in `runs`."""
    start_times_df = (
        archive.table("timesteps")
        .groupBy("run_id")
        .agg(F.min("sim_time").alias("sim_time"))
    )
    return start_times_df.join(runs, "run_id", "semi")


def get_initial_positions(archive: Archive, runs: DataFrame) -> DataFrame:
    """Return the stored positions at each run's own first indexed snapshot, including duplicates."""
    return Lookup(get_first_snapshots(archive, runs), SNAPSHOT_KEY).restrict(
        archive.table("positions")
    )
