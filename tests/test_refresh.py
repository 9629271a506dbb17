"""Tests that newly ingested data propagates to the archive, plots and particle histories."""

from dataclasses import replace

import pytest
from siltworks.plans.loading.refresh import refresh, refresh_archive_plots
from siltworks.plans.particles.histories import (
    particle_variable_histories,
    read_history,
    variable_history,
)
from siltworks.session import AGGREGATE_PUSHDOWN_SETTINGS, ROWS_PER_TASK_SETTING
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from tests.support.archives import at, make_small_run
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.plans import recorded_scans, records_read


def make_dump_row(dump_id, seconds, var_name, *lines, run_id=1):
    return (
        dump_id,
        run_id,
        var_name,
        0,
        at(seconds),
        "\n".join(["header", "header", *lines]),
    )


def test_refresh_handles_dirty_data_without_count_only_scans(
    spark, make_archive, out_dir
):
    # The duplicate rows, null keys and malformed lines are synthetic test data.
    archive = make_archive(
        runs=[(1, "/farm", "a.uda", "column")],
        timesteps=[(1, 0, 0.5)] * 2,
        positions=[(1, 0.5, 0, 0, 1, 0.0, -0.25, 0.0)] * 2
        + [(None, 0.5, 0, 0, 1, 0.0, -0.5, 0.0)],
        pressures=[(1, 0.5, 0, 0, 1, -5000.0), (1, None, 0, 0, None, None)] * 2,
        listings=[
            (1, 1, "timesteps", at(), "0: 0.5\n8: soon"),
            (2, 1, "timesteps", at(), None),
        ],
        dumps=[
            make_dump_row(1, 0, "p.porepressure", "0.5 0 0 1 -2500"),
            make_dump_row(2, 0, None, "0.5 0 0 1 3"),
            make_dump_row(3, 0, "p.x"),
        ],
    )
    with recorded_scans(spark) as scans:
        changes_df = refresh_archive_plots(spark, archive, out_dir)
    assert_same_rows(
        changes_df.select("pore_pressure", "change"),
        [(-5000.0, "removed"), (-2500.0, "added")],
    )
    updated_archive = Archive(spark, out_dir)
    assert_same_rows(
        updated_archive.table("pressures").select("particle_id", "pore_pressure"),
        [(1, -2500.0), (None, None)],
    )
    assert [
        updated_archive.table(name).count()
        for name in ("timesteps", "positions", "stresses")
    ] == [1, 1, 0]

    # Each table is scanned three times: to hash it, to merge it and to compute the pre-refresh isochrones.
    assert [
        len(records_read(scans, f"{name}.parquet"))
        for name in ("timesteps", "positions", "pressures")
    ] == [3] * 3
    assert len(records_read(scans, "listings.parquet")) == 2
    assert len(records_read(scans, "archive/runs/")) <= 2


def test_merge_partitions_scale_with_source_ingested_and_existing_rows_of_changed_runs(
    spark, make_archive, out_dir
):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(ROWS_PER_TASK_SETTING, "10")
    output = Output(session, out_dir)

    def refresh_and_count_files(**tables):
        refresh(Archive(session, make_archive(**tables)), output)
        return len(
            session.read.parquet(
                output.part("archive").latest("pressures")
            ).inputFiles()
        )

    assert (
        refresh_and_count_files(
            pressures=[
                (run_id, 0.0, 0, 0, n, 1.0)
                for run_id in (1, 2)
                for n in range(10 * cores)
            ]
        )
        == 2 * cores
    )
    assert (
        refresh_and_count_files(
            dumps=[
                make_dump_row(
                    1,
                    0,
                    "p.porepressure",
                    *(f"0.1 0 0 {n} 2" for n in range(10 * cores)),
                )
            ]
        )
        == 3 * cores
    )


def test_reads_single_history_and_reports_unknown_or_unusable_dumps(
    spark, make_archive, out_dir
):
    dumps = [
        make_dump_row(
            1, 20, "p.porepressure", "0.1 0 0 10 7", "0.1 3 1 10 8", "0.05 0 0 10 inf"
        ),
        make_dump_row(2, 10, "p.porepressure", "0.1 0 0 10 9"),
        make_dump_row(3, 0, "p.mass", "0.1 0 0 10 2.5"),
        make_dump_row(4, 0, "p.velocity", "0.1 0 0 10 1 2 3"),
    ]
    archive = make_archive(**make_small_run(1, "beam"), dumps=dumps)
    output = Output(spark, out_dir)
    particle_variable_histories(spark, archive, out_dir)
    history_key = 1, 10, "p.porepressure"
    for history_df in read_history(output, *history_key), variable_history(
        Archive(spark, archive), *history_key
    ):
        points = collect_rows(
            history_df.select("sim_time", "point_no", "reading", "dump_id")
        )
        assert points == [
            (0.0, 1, -5000.0, None),
            (0.05, 2, float("inf"), 1),
            (0.1, 3, 8.0, 1),
        ]
    assert_same_rows(
        read_history(output, 1, 10, "p.mass").select("component", "reading"),
        [("p.mass", 2.5)],
    )
    assert_same_rows(
        output.read("unknown_variables").select("var_name"),
        [("p.mass",), ("p.velocity",)],
    )
    assert_same_rows(output.read("barren_dumps").select("dump_id"), [(4,)])


def test_histories_handle_dirty_data_without_count_only_scans(spark, make_archive):
    # The duplicate rows, null keys and malformed lines are synthetic test data.
    archive = make_archive(
        positions=[(None, 0.5, 0, 0, 1, 1.0, None, 3.0)] * 2,
        pressures=[(1, 0.5, 0, 0, 1, 4.0), (1, None, 0, 0, 1, None)] * 2,
        dumps=[
            make_dump_row(1, 0, "p.porepressure", "0.5 0 0 1 5", "cut"),
            (2, 1, "p.x", 0, at(), None),
        ],
    )
    with recorded_scans(spark) as scans:
        histories_df = particle_variable_histories(spark, archive)
    assert_same_rows(
        histories_df.select(
            "run_id", "component", "sim_time", "point_no", "reading", "dump_id"
        ),
        [
            *(
                (None, axis, 0.5, 1, reading, None)
                for axis, reading in zip("xyz", [1.0, None, 3.0])
            ),
            (1, "p.porepressure", None, 1, None, None),
            (1, "p.porepressure", 0.5, 2, 5.0, 1),
        ],
    )
    # Each row is read twice: once to sample the range partition bounds and once for the shuffle.
    assert [
        sum(records_read(scans, f"{name}.parquet"))
        for name in ("positions", "pressures")
    ] == [2 * 2, 2 * 4]
    assert all(
        spark.conf.get(name, None) is None for name in AGGREGATE_PUSHDOWN_SETTINGS
    )


def test_history_partitions_scale_with_table_rows_and_dump_records(spark, make_archive):
    session = spark.newSession()
    cores = spark.sparkContext.defaultParallelism
    session.conf.set(ROWS_PER_TASK_SETTING, "10")
    assert particle_variable_histories(session, make_archive()).count() == 0
    rows = [(1, 0.0, 0, 0, n, 1.0) for n in range(10 * cores)]
    mass_dump = make_dump_row(
        1, 0, "p.mass", *(f"0.1 0 0 {n} 2" for n in range(10 * cores))
    )
    histories_df = particle_variable_histories(
        session, make_archive(positions=rows, pressures=rows, dumps=[mass_dump])
    )
    assert len(histories_df.inputFiles()) == 3 * cores
