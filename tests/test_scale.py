"""Scalability tests for large archives: broadcast limits, scan pruning and skew handling."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from siltworks.operators.lookup import (
    BROADCAST_BYTES_SETTING,
    DEFAULT_BROADCAST_BYTES,
    Lookup,
    covering_ranges,
)
from siltworks.operators.ordered import count_preceding, scan_groups
from siltworks.plans.audits.completeness import missing_particles
from siltworks.plans.gauges.sensors import gauge_misfit
from siltworks.plans.particles.histories import particle_variable_histories
from siltworks.plans.particles.states import particle_history, particle_state_table
from siltworks.plans.requests.comparison import compare_runs
from siltworks.plans.runs.planning import discover_runs
from siltworks.plans.specs.comparison import redundant_specs, suite_spec_diff
from siltworks.schema import SNAPSHOT_KEY
from siltworks.session import (
    ROWS_PER_TASK_SETTING,
    MIN_SCAN_PARTITIONS_SETTING,
    SKEW_SETTINGS,
    short_scans,
)
from siltworks.sources.archive import Archive
from tests.support.archives import at, make_small_run
from tests.support.comparison import assert_matches_sql, assert_same_rows
from tests.support.plans import final_plan, recorded_shuffles, count_shuffles_above


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.mark.parametrize(
    ("limit", "join"), [(800, "BroadcastHashJoin"), (799, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_size_limit(spark, plan_of, limit, join):
    session = spark.newSession()
    session.conf.set(BROADCAST_BYTES_SETTING, str(limit))
    matched_df = Lookup(session.range(0, 300, 3), ["id"]).restrict(session.range(1000))
    assert join in plan_of(matched_df)
    assert matched_df.count() == 100


@pytest.mark.parametrize("n_other_keys", [0, 100])
def test_lookup_filter_pushdown_keeps_negative_zero(
    spark, make_archive, plan_of, n_other_keys
):
    make_archive(pressures=[(1, -0.0, 0, 0, 1, 5.0)])
    pressures_df = Archive(
        spark, make_archive(pressures=[(1, 0.5, 0, 0, 1, 6.0), (9, 0.0, 0, 0, 1, 7.0)])
    ).table("pressures")
    keys = [(1, 0.0), (2, None), *((3, float(time)) for time in range(n_other_keys))]
    matched_df = Lookup(
        spark.createDataFrame(keys, "run_id bigint, sim_time double"), SNAPSHOT_KEY
    ).restrict(pressures_df)
    assert "GreaterThanOrEqual(run_id,1)" in plan_of(matched_df)
    assert_same_rows(matched_df.select("pore_pressure"), [(5.0,)])


def test_lookup_size_estimate_includes_strings_and_rejects_unsupported_types(
    spark, plan_of
):
    long_note_df = spark.range(1).withColumn(
        "note", F.repeat(F.col("id").cast("string"), DEFAULT_BROADCAST_BYTES)
    )
    assert "Broadcast" not in plan_of(
        Lookup(long_note_df, ["id"]).attach(spark.range(10))
    )
    with pytest.raises(TypeError, match="fixed width"):
        Lookup(spark.range(1).withColumn("notes", F.lit(["text"])), ["id"])


def test_particle_filter_is_pushed_down_to_scans(spark, make_archive, plan_of):
    plan = plan_of(
        particle_history(
            Archive(spark, make_archive(**make_small_run(1, "beam"))), 1, 10
        )
    )
    assert plan.count("EqualTo(particle_id,10)") == 3


@pytest.mark.parametrize("job", [gauge_misfit])
def test_results_match_sql_with_broadcast_disabled(as_if_large, messy_archive, job):
    assert assert_matches_sql(job(as_if_large, messy_archive), job, messy_archive) > 0


def test_row_numbering_splits_hot_key_across_partitions(as_if_large):
    df = as_if_large.range(9000).withColumn("key", F.lit(1))
    numbered_df = scan_groups(df, ["key"], ["id"], number=count_preceding()).filter(
        F.col("number") == F.col("id")
    )
    partition_sizes = [
        row["count"]
        for row in numbered_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 9000 and max(partition_sizes) < 4500


def test_compare_runs_handles_large_run_on_either_side(spark, make_archive):
    run_sizes = {0: 500, 1: 3, 2: 7, 3: 500}
    path_pairs = [
        [f"/farm/{base_id}.uda", f"/farm/{other_id}.uda"]
        for base_id in run_sizes
        for other_id in run_sizes
    ]
    archive = make_archive(
        runs=[(run_id, "/farm", f"{run_id}.uda") for run_id in run_sizes],
        timesteps=[(run_id, 0, 0.5) for run_id in run_sizes],
        pressures=[
            (run_id, 0.5, 0, 0, run_id + n, float(run_id * n))
            for run_id, size in run_sizes.items()
            for n in range(size)
        ]
        * 2,
        plot_requests=[
            (request_id, None, pair, True, None, "0.1")
            for request_id, pair in enumerate(path_pairs)
        ],
    )
    assert assert_matches_sql(compare_runs(spark, archive), compare_runs, archive) == 12


def test_archive_applies_skew_settings_unless_overridden(spark, make_archive):
    session = spark.newSession()
    unset_key, overridden_key = SKEW_SETTINGS
    session.conf.unset(unset_key)
    session.conf.set(overridden_key, "true")
    Archive(session, make_archive())
    assert [session.conf.get(unset_key), session.conf.get(overridden_key)] == [
        SKEW_SETTINGS[unset_key],
        "true",
    ]


def test_covering_ranges_excludes_widest_gaps():
    intervals = [(50, 50), (1, 2), (4, 4), (20, 21), (53, 60)]
    assert covering_ranges(intervals, 3) == [(1, 4), (20, 21), (50, 60)]
    assert covering_ranges(intervals, 9) == sorted(intervals)
    assert covering_ranges([]) == [] and covering_ranges([(0.0, float("nan"))]) is None


@pytest.mark.parametrize(
    ("job", "key"),
    [
        (suite_spec_diff, "folder"),
        (redundant_specs, "digest"),
        (discover_runs, "figure_path"),
        (missing_particles, "run_id"),
    ],
)
def test_hot_key_triggers_skew_join(as_if_large, make_archive, job, key):
    for setting, value in {
        "skewJoin.skewedPartitionThresholdInBytes": 1,
        "advisoryPartitionSizeInBytes": 1,
    }.items():
        as_if_large.conf.set(f"spark.sql.adaptive.{setting}", value)
    for ids in (range(start, 400, 8) for start in range(8)):
        archive = make_archive(
            specs=[
                (row_id, "/hot", f"{row_id}.ups", at(), b"<a><b>1</b></a>")
                for row_id in ids
            ],
            runs=[(row_id, "/hot.folder", f"{row_id}.uda") for row_id in ids],
            timesteps=[(1, 0, 0.0)],
            positions=[(1, 0.0, 0, 0, row_id, 0.0, 0.0) for row_id in ids],
            pressures=[(1, float(row_id % 2), 0, 0, row_id, 1.0) for row_id in ids],
        )
    assert re.search(
        rf"SortMergeJoin\(skew=true\) \[{key}#\d+L?\],",
        final_plan(job(as_if_large, archive)),
    )


@pytest.fixture
def written(monkeypatch):
    """Capture the DataFrames written to Parquet, keyed by table name."""
    tables = {}
    original_parquet = DataFrameWriter.parquet

    def parquet_spy(writer, path):
        tables[path.split("/")[-2]] = writer._df
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", parquet_spy)
    return tables


def test_histories_shuffle_once_before_exploding_components(
    as_if_large, make_archive, written
):
    assert (
        particle_variable_histories(
            as_if_large, make_archive(**make_small_run(1, "beam"))
        ).count()
        == 12 * 4
    )
    plan = final_plan(written["histories"])
    assert count_shuffles_above(plan, "FileScan") == 0
    assert plan.count("Exchange rangepartitioning") == 1
    assert plan.index("Generate posexplode") < plan.index("Exchange rangepartitioning")


@pytest.mark.parametrize("n_snapshots", [100, 200])
def test_state_rows_per_task_stay_bounded_as_run_grows(
    as_if_large, make_archive, n_snapshots
):
    as_if_large.conf.set(ROWS_PER_TASK_SETTING, "50")
    archive = make_archive(
        **make_small_run(1, "beam", [step / 10 for step in range(n_snapshots)])
    )
    states_df = particle_state_table(as_if_large, archive).withColumn(
        "file", F.input_file_name()
    )
    rows_per_file = [
        row["count"] for row in states_df.groupBy("file").count().collect()
    ]
    assert sum(rows_per_file) == 6 * n_snapshots and max(rows_per_file) <= 50


@pytest.fixture
def many_files(as_if_large, make_archive):
    """Build an archive with four 60-row files per core in each particle table, and target 60 rows per task."""
    as_if_large.conf.set(ROWS_PER_TASK_SETTING, "60")
    for run_id in range(4 * as_if_large.sparkContext.defaultParallelism):
        archive = make_archive(
            **make_small_run(run_id, "beam", [step / 10 for step in range(10)])
        )
    return archive


def test_history_shuffle_rows_per_task_stay_bounded_as_archive_grows(
    as_if_large, many_files
):
    with recorded_shuffles(as_if_large) as shuffles:
        histories_df = particle_variable_histories(as_if_large, many_files)
    assert max(shuffle.n_records for shuffle in shuffles) == 60
    assert (
        histories_df.count()
        == 4 * Archive(as_if_large, many_files).table("positions").count()
    )


@pytest.mark.parametrize(
    ("earlier", "within"), [(None, "1000"), ("3", "1000"), ("5000", "5000")]
)
def test_short_scans_never_lowers_min_partitions_and_restores_config(
    as_if_large, earlier, within
):
    as_if_large.conf.set(ROWS_PER_TASK_SETTING, "2")
    if earlier:
        as_if_large.conf.set(MIN_SCAN_PARTITIONS_SETTING, earlier)
    with pytest.raises(OSError), short_scans(
        as_if_large.range(10), as_if_large.range(2000)
    ):
        assert as_if_large.conf.get(MIN_SCAN_PARTITIONS_SETTING) == within
        raise OSError("The write failed.")
    assert as_if_large.conf.get(MIN_SCAN_PARTITIONS_SETTING, None) == earlier


def test_state_shuffle_rows_per_task_stay_bounded_as_archive_grows(
    as_if_large, many_files
):
    with recorded_shuffles(as_if_large) as shuffles:
        states_df = particle_state_table(as_if_large, many_files)
    assert max(shuffle.n_records for shuffle in shuffles) == 60
    assert (
        states_df.count() == Archive(as_if_large, many_files).table("positions").count()
    )
