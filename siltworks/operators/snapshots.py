"""Select snapshots from the timestep index by time, stride or sample count."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import integer_divide
from siltworks.operators.lookup import Lookup
from siltworks.operators.ordered import (
    count_following,
    count_preceding,
    first_following,
    scan_groups,
    sum_preceding,
)
from siltworks.operators.pairing import deduplicate_states
from siltworks.operators.rows import (
    prevent_broadcast,
    first_per_key,
    union_by_name,
    union_with_label,
)
from siltworks.schema import PARTICLE_KEY, PARTICLE_STATE_KEY, SNAPSHOT_KEY

INDEX_ORDER = ["sim_time", "timestep"]


def count_snapshots(index: DataFrame) -> DataFrame:
    """Count the distinct snapshots of each run in the index as `n_snapshots`."""
    return index.groupBy("run_id").agg(
        F.count_distinct("timestep").alias("n_snapshots")
    )


def number_snapshots(index: DataFrame) -> DataFrame:
    """Deduplicate the index, then add a zero-based `snapshot_no` in time order and each run's `n_snapshots`."""
    numbered_df = scan_groups(
        index.distinct(),
        ["run_id"],
        INDEX_ORDER,
        snapshot_no=count_preceding(),
        n_later=count_following(),
    )
    return numbered_df.withColumn(
        "n_snapshots", F.col("snapshot_no") + 1 + F.col("n_later")
    ).drop("n_later")


def number_stored_times(particles: DataFrame) -> Lookup:
    """Return a lookup of the snapshots in a particle table, indexed or not, with a zero-based `step` per run."""
    times = particles.select(*SNAPSHOT_KEY).distinct()
    return Lookup(
        scan_groups(times, ["run_id"], ["sim_time"], step=count_preceding()),
        SNAPSHOT_KEY,
    )


def sample_every_nth(numbered_df: DataFrame, stride: int) -> DataFrame:
    """Keep every `stride`-th numbered snapshot, always including the last of each run."""
    if stride < 1:
        raise ValueError(f"The stride must be at least 1, not {stride}.")
    snapshot_no = F.col("snapshot_no")
    return numbered_df.filter(
        (snapshot_no % stride == 0) | (snapshot_no == F.col("n_snapshots") - 1)
    )


def sample_stride(n_snapshots: Column, n_samples: Column) -> Column:
    """Return the stride that yields about `n_samples` snapshots, or null unless `1 <= n_samples <= n_snapshots`."""
    return F.when(
        n_samples.between(1, n_snapshots), integer_divide(n_snapshots, n_samples)
    )


def sample_evenly(numbered_df: DataFrame, n_samples: int) -> DataFrame:
    """Sample about `n_samples` numbered snapshots per run and add `stride`. Runs with fewer snapshots are dropped."""
    strided_df = numbered_df.withColumn(
        "stride", sample_stride(F.col("n_snapshots"), F.lit(n_samples))
    )
    return strided_df.filter(F.col("snapshot_no") % F.col("stride") == 0)


def filter_by_snapshots(particles: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return deduplicated particle rows for the numbered `snapshots`, breaking time ties by lowest `snapshot_no`."""
    return deduplicate_states(
        Lookup(
            first_per_key(snapshots, SNAPSHOT_KEY, ["snapshot_no"]), SNAPSHOT_KEY
        ).attach(particles)
    )


def select_snapshots_at_times(
    runs: DataFrame, index: DataFrame, times: Sequence[float]
) -> Lookup:
    """For each run and `wanted_time`, find the first indexed `sim_time` at or after it, or null if there is none.

    Because the list of times is fixed, this needs only one aggregation over the index.
    """
    sim_time = F.col("sim_time")
    matched_times = F.array(
        *(
            F.min(F.when(sim_time >= requested_time, sim_time))
            for requested_time in times
        )
    )
    selected_df = (
        runs.select("run_id")
        .join(
            index.groupBy("run_id").agg(matched_times.alias("found")), "run_id", "left"
        )
        .select(
            "*",
            F.posexplode(
                F.lit([float(requested_time) for requested_time in times])
            ).alias("place", "wanted_time"),
        )
        .select("run_id", "wanted_time", F.get("found", "place").alias("sim_time"))
    )
    return Lookup(selected_df, SNAPSHOT_KEY)


@dataclass(frozen=True)
class SnapshotSelector:
    """Criteria for selecting a run's snapshots. Precedence is `n_samples`, then `every_n`, then `times`."""

    times: Sequence[float] | None = None
    every_n: int | None = None
    n_samples: int | None = None

    def choose(self, runs: DataFrame, index: DataFrame) -> Lookup:
        """Return each selected snapshot's `wanted_time` and `sim_time`, which can differ only when selecting by `times`."""
        if self.n_samples is None and self.every_n is None:
            if not self.times:
                raise ValueError("A selector needs times, a stride or a sample count.")
            return select_snapshots_at_times(runs, index, self.times)
        numbered_df = number_snapshots(index.join(runs, "run_id", "semi"))
        sampled_df = (
            sample_every_nth(numbered_df, self.every_n)
            if self.n_samples is None
            else sample_evenly(numbered_df, self.n_samples)
        )
        return Lookup(
            sampled_df.select(
                "run_id", F.col("sim_time").alias("wanted_time"), "sim_time"
            ).distinct(),
            SNAPSHOT_KEY,
        )


@dataclass(frozen=True)
class PrecomputedSelector:
    """A drop-in replacement for `SnapshotSelector` that returns a precomputed selection."""

    snapshots: Lookup

    def choose(self, runs: DataFrame, index: DataFrame) -> Lookup:
        """Return the precomputed snapshots, ignoring `runs` and `index`."""
        return self.snapshots


def asof_join_snapshots(requests: DataFrame, index: DataFrame) -> DataFrame:
    """As-of join each request to the first snapshot of its `run_id` at or after its `wanted_time`.

    Adds `snapshot_no`, `timestep` and `sim_time`. For requests past the end of a run, `snapshot_no` is
    the run's snapshot count and the other two are null. Requests and snapshots are unioned into one
    timeline per run, which avoids comparing each request with every snapshot.
    """
    # Requests have a null timestep and nulls sort first, so a request precedes a snapshot with the same time.
    timeline = union_by_name(
        requests.select("run_id", F.col("wanted_time").alias("sim_time")), index
    ).distinct()
    is_snapshot = F.col("timestep").isNotNull()
    scanned_df = scan_groups(
        timeline,
        ["run_id"],
        INDEX_ORDER,
        snapshot_no=sum_preceding(is_snapshot.cast("int")),
        following=first_following(
            F.when(is_snapshot, F.struct("timestep", "sim_time"))
        ),
    )
    matches = scanned_df.filter(~is_snapshot).select(
        "run_id", F.col("sim_time").alias("wanted_time"), "snapshot_no", "following.*"
    )
    return prevent_broadcast(requests).join(matches, ["run_id", "wanted_time"])


def find_missing_snapshots(selection: Lookup, **tables: DataFrame) -> DataFrame:
    """Return the selected snapshots missing from the index or a particle table, naming that table in `absent_from`."""
    is_indexed = F.col("sim_time").isNotNull()
    missing_by_table = {"timesteps": selection.rows.filter(~is_indexed)}
    for name, table in tables.items():
        missing_by_table[name] = selection.rows.filter(is_indexed).join(
            table.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY, "anti"
        )
    return union_with_label("absent_from", **missing_by_table)


def find_unpaired_snapshots(selection: Lookup, joined_df: DataFrame) -> DataFrame:
    """Apply `find_missing_snapshots` to positions and pressures that have already been read and outer joined."""
    return find_missing_snapshots(
        selection,
        positions=joined_df.filter("has_position"),
        pressures=joined_df.filter("has_pressure"),
    )


def find_missing_particles(
    expected_particles: DataFrame, snapshots: DataFrame, is_valid: Column
) -> DataFrame:
    """Return, per snapshot, the `expected_particles` with no row satisfying `is_valid`. Assumes few `snapshots` per run."""
    expected_states = expected_particles.select(*PARTICLE_KEY).join(
        snapshots.select(*SNAPSHOT_KEY).distinct(), "run_id"
    )
    valid_states = snapshots.filter(is_valid).select(
        *PARTICLE_STATE_KEY, F.lit(True).alias("found")
    )
    particles = (
        union_by_name(expected_states, valid_states)
        .groupBy(*PARTICLE_STATE_KEY)
        .agg(F.max("found").alias("found"))
    )
    return particles.filter(F.col("found").isNull()).drop("found")
