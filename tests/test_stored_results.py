"""Tests for persisted job output: data quality reports, text exports and restart state."""

from dataclasses import replace
from pathlib import Path

import pytest
from siltworks.plans.columns.extracts import paste_extracts, extract_scatter_points
from siltworks.plans.loading.dumps import ingest_particle_dumps, merge_pressure_dumps
from siltworks.plans.loading.listings import load_timestep_index
from siltworks.plans.particles.states import particle_state_table
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from tests.support.archives import at, make_small_run, write_archive
from tests.support.comparison import assert_matches_sql, assert_same_rows, collect_rows


@pytest.fixture
def output(spark, out_dir):
    return Output(spark, out_dir)


@pytest.fixture
def gappy_beam(make_archive):
    """Build a beam archive indexed to 0.3 s, missing all particles at 0.2 s and mid-line particle 11 at 0.06 s."""
    tables = make_small_run(1, "beam", times=[0.0, 0.06, 0.2, 0.3])
    for name in "positions", "pressures":
        tables[name] = [
            row
            for row in tables[name]
            if row[1] != 0.2 and (row[1], row[4]) != (0.06, 11)
        ]
    return make_archive(**tables)


@pytest.mark.parametrize(("job", "table"), [(particle_state_table, "states")])
def test_rerun_overwrites_only_runs_in_its_input(spark, tmp_path, output, job, table):
    write_archive(tmp_path / "first", **make_small_run(1, "column", pressure=-1000.0))
    job(
        spark,
        write_archive(
            tmp_path / "first", **make_small_run(2, "column", pressure=-2000.0)
        ),
        output.folder,
    )
    rerun_df = job(
        spark,
        write_archive(
            tmp_path / "second", **make_small_run(2, "column", pressure=-2500.0)
        ),
        output.folder,
    )
    row_count = rerun_df.count()
    assert_same_rows(
        output.read(table).groupBy("run_id", "pore_pressure").count(),
        [(1, -1000.0, row_count), (2, -2500.0, row_count)],
    )


def test_ingestion_quarantines_reports_and_loads_each_file_once(
    spark, make_archive, output
):
    # The malformed lines are synthetic test data.
    archive = make_archive(
        dumps=[
            (
                1,
                7,
                "p.x",
                0,
                at(),
                "h\nh\n0.5 0 0 9007199254740993 1 2 3\n\nWARNING cut\n0.5 0 0 2 1 x 3\nnan 0 0 2 1 2 3\n",
            ),
            (2, 7, "p.x", 1, at(), None),
            (3, 7, "p.volume", 0, at(), "h\nh\n0.5 0 0 1 8\n0.5 0.0 0 1 8"),
        ]
    )
    ingest_particle_dumps(spark, archive, output.folder)
    make_archive(dumps=[(4, 8, "p.porepressure", 0, at(), "h\nh\n0.5 0 0 1 -inf")])
    for _ in range(2):
        assert (
            assert_matches_sql(
                ingest_particle_dumps(spark, archive, output.folder),
                ingest_particle_dumps,
                archive,
            )
            == 5
        )

    assert_same_rows(
        output.read_run("positions", 7).select(
            "timestep", "particle_id", "x", "y", "z"
        ),
        [(0, 2**53 + 1, 1, 2, 3)],
    )
    assert_same_rows(
        output.read("loaded").select("dump_id", "notice", "edition"),
        [
            (1, None, 1),
            (2, "failed_extraction", 1),
            (3, "unknown_variable", 1),
            (4, None, 2),
        ],
    )
    assert_same_rows(
        output.read("quarantine").select("dump_id", "line_no", "reason"),
        [
            (1, 5, "wrong_field_count"),
            (1, 6, "bad_value"),
            (1, 7, "bad_time"),
            (3, 4, "bad_id"),
        ],
    )


def test_pressure_merge_is_idempotent(spark, make_archive, tmp_path, output):
    dumps = [(1, 7, "p.porepressure", 0, at(), "h\nh\n0.5 3 0 1 10\n0.5 0 0 2 20")]
    archive = make_archive(
        dumps=dumps, pressures=[(7, 0.5, 0, 0, 1, 99.0), (7, 0.5, 0, 0, 3, None)]
    )
    for _ in range(2):
        merge_pressure_dumps(spark, archive, output.folder)
    columns = "run_id", "sim_time", "patch", "matl", "particle_id", "pore_pressure"
    merged_rows = collect_rows(output.read("pressures").select(*columns))
    assert_same_rows(
        merged_rows,
        [(7, 0.5, 3, 0, 1, 10.0), (7, 0.5, 0, 0, 2, 20.0), (7, 0.5, 0, 0, 3, None)],
    )
    remerged_df = merge_pressure_dumps(
        spark, write_archive(tmp_path / "merged", dumps=dumps, pressures=merged_rows)
    )
    assert_same_rows(remerged_df.select(*columns), merged_rows)


def test_invalid_index_lines_are_quarantined(spark, make_archive, output):
    load_timestep_index(
        spark,
        make_archive(
            listings=[
                (1, 7, "timesteps", at(), "banner\n1: 0.5\n2: soon\n9999999999: 1")
            ]
        ),
        output.folder,
    )
    assert_same_rows(
        output.read("quarantine").select("line_no", "reason"),
        [(3, "bad_time"), (4, "bad_timestep")],
    )
    assert_same_rows(
        output.read("timesteps").select("timestep", "sim_time"), [(1, 0.5)]
    )


def test_pasted_text_is_written_verbatim_in_line_order(spark, messy_archive, output):
    pasted_rows = sorted(
        collect_rows(paste_extracts(spark, messy_archive, output.folder))
    )
    for run_id in {row[0] for row in pasted_rows}:
        files = sorted(
            Path(output.latest("pasted.dat"), f"run_id={run_id}").glob("part-*")
        )
        assert b"".join(path.read_bytes() for path in files).decode() == "".join(
            f"{row[2]}\n" for row in pasted_rows if row[0] == run_id
        )


def test_scatter_and_paste_accept_any_variable_pair(spark, make_archive):
    position_line = "0.5 0 0 1 0.1 0.2 0.3"
    stress_line = "0.5 0 0 1 11 12 13 21 22 23 31 32 33"
    dump_rows = [
        (1, 7, "p.x", 0, at(), f"h\nh\n{position_line}"),
        (2, 7, "p.stress", 0, at(), f"h\nh\n{stress_line}"),
    ]
    archive = make_archive(dumps=dump_rows)
    dumps_df = Archive(spark, archive).table("dumps")
    assert_same_rows(
        extract_scatter_points(dumps_df, "x", "sigma22"), [(7, 0.5, 0.1, 22.0)]
    )
    assert_same_rows(extract_scatter_points(dumps_df, "z", "y"), [(7, 0.5, 0.3, 0.2)])
    assert_same_rows(
        paste_extracts(spark, archive, left="p.x", right="p.stress"),
        [(7, 3, f"{position_line}\t{stress_line}")],
    )
