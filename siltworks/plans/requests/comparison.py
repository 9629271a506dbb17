"""Compare per-particle pore pressures between two runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.text import extract_numbers
from siltworks.operators.lookup import Lookup
from siltworks.operators.pairing import deduplicate_states, filter_finite_pressures
from siltworks.operators.rows import prevent_broadcast, union_by_name
from siltworks.operators.snapshots import asof_join_snapshots
from siltworks.operators.statistics import error_summary
from siltworks.plans.requests.naming import as_path, run_paths
from siltworks.schema import PARTICLE_STATE_KEY, SNAPSHOT_KEY
from siltworks.session import checkpointed
from siltworks.sources.archive import Archive

# The snapshot key columns for each side of a comparison.
SIDE_KEYS = {
    "base": ["base_run_id", "base_time"],
    "other": ["other_run_id", "other_time"],
}
COMPARISON_KEY = ["request_id", "base_run_id", "other_run_id", "wanted_time"]
SNAPSHOT_PAIR_KEY = [*SIDE_KEYS["base"], *SIDE_KEYS["other"]]


def compare_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise pressure differences between the first two runs of each compare request, per requested time.

    Requests often repeat the same comparison, so each distinct snapshot pair is compared only once.
    """
    archive = Archive(spark, data_dir)
    comparisons = checkpointed(_resolve_comparison_snapshots(archive))
    differences = _compute_pressure_differences(
        comparisons.select(*SNAPSHOT_PAIR_KEY).distinct(), archive.table("pressures")
    )
    return comparisons.join(
        error_summary(differences, SNAPSHOT_PAIR_KEY, F.col("difference")),
        SNAPSHOT_PAIR_KEY,
    ).select(
        *COMPARISON_KEY,
        "base_time",
        "other_time",
        F.col("n_points").alias("n_matched"),
        F.col("max_abs_error").alias("max_abs_diff"),
        F.col("rmse").alias("rms_diff"),
    )


def _compute_pressure_differences(pairs: DataFrame, pressures: DataFrame) -> DataFrame:
    """Compute the absolute pressure `difference` for each particle present in both snapshots of a pair.

    Particles from the smaller snapshot are looked up in the larger one, which avoids replicating a large
    run for every run it is compared with.
    """
    required_snapshots = union_by_name(
        *(
            pairs.select(*side_key).toDF(*SNAPSHOT_KEY)
            for side_key in SIDE_KEYS.values()
        )
    ).distinct()
    readings = Lookup(required_snapshots, SNAPSHOT_KEY).restrict(
        filter_finite_pressures(pressures)
    )
    readings = checkpointed(
        deduplicate_states(readings).select(*PARTICLE_STATE_KEY, "pore_pressure")
    )

    snapshot_sizes = readings.groupBy(*SNAPSHOT_KEY).agg(
        F.struct(F.count("*"), *SNAPSHOT_KEY).alias("size")
    )
    for side, side_key in SIDE_KEYS.items():
        pairs = pairs.join(snapshot_sizes.toDF(*side_key, side), side_key)
    smaller = F.least(*SIDE_KEYS)
    larger = F.greatest(*SIDE_KEYS)
    pairs_by_size = pairs.select(
        *SNAPSHOT_PAIR_KEY,
        *(smaller[name].alias(name) for name in SNAPSHOT_KEY),
        *(larger[name].alias(f"larger_{name}") for name in SNAPSHOT_KEY),
    )
    probe_rows = Lookup(pairs_by_size, SNAPSHOT_KEY).attach(
        readings.withColumnRenamed("pore_pressure", "own")
    )
    probe_rows = probe_rows.withColumns(
        {name: F.col(f"larger_{name}") for name in SNAPSHOT_KEY}
    )
    matches = prevent_broadcast(probe_rows).join(readings, PARTICLE_STATE_KEY)
    return matches.withColumn(
        "difference", F.abs(F.col("pore_pressure") - F.col("own"))
    )


def _resolve_comparison_snapshots(archive: Archive) -> DataFrame:
    """Resolve each requested time to a snapshot time in both runs, for requests comparing two distinct runs."""
    requests = archive.table("plot_requests").filter("do_compare")
    for path_index, side in enumerate(SIDE_KEYS):
        runs = run_paths(archive).select(
            "run_path", F.col("run_id").alias(f"{side}_run_id")
        )
        requests = requests.withColumn(
            "run_path", as_path(F.get("paths", path_index))
        ).join(runs, "run_path")
    requested_times = (
        requests.filter(F.col("base_run_id") != F.col("other_run_id"))
        .withColumn("wanted_time", F.explode(extract_numbers(F.col("time_list"))))
        .select(
            *COMPARISON_KEY,
            F.explode(F.array("base_run_id", "other_run_id")).alias("run_id"),
        )
    )
    run_id, sim_time = map(F.col, SNAPSHOT_KEY)
    snapshot_times = [
        F.max(F.when(run_id == F.col(run_col), sim_time)).alias(time_col)
        for run_col, time_col in SIDE_KEYS.values()
    ]
    return (
        asof_join_snapshots(requested_times, archive.table("timesteps"))
        .groupBy(*COMPARISON_KEY)
        .agg(*snapshot_times)
        .dropna()
    )
