"""One small, hand-calculated test case for each job that is otherwise only compared with its SQL equivalent."""

import math
from math import inf, nan

import pytest

from siltworks.jobs import discover_jobs
from tests.support.archives import at
from tests.support.comparison import assert_same_rows

JOBS = discover_jobs()
BEAM, COLUMN, OEDOMETER = (
    [(1, "/f", "a.uda", setup)] for setup in ("beam", "column", "oedometer")
)
START = [(1, 0, 0.0)]
# For time factors >= 1, the first term of the series gives the pressure at the impermeable base to nine decimal places.
BASE_AT_1 = 4 / math.pi * math.exp(-(math.pi**2) / 4)


def particles(*rows, run_id=1):
    """Build particle table rows from (sim_time, particle_id, *values) tuples."""
    return [
        (run_id, float(sim_time), 0, 0, particle_id, *values)
        for sim_time, particle_id, *values in rows
    ]


def index(*sim_times, run_id=1):
    return [
        (run_id, 10 * snapshot_no, sim_time)
        for snapshot_no, sim_time in enumerate(sim_times)
    ]


def make_dump_row(dump_id, var_name, *lines, timestep=0):
    return (
        dump_id,
        1,
        var_name,
        timestep,
        at(dump_id),
        "\n".join(["header", "header", *lines]),
    )


def make_compression_tensor(pressure, shear=0.0):
    return -pressure, shear, 0.0, shear, -pressure, 0.0, 0.0, 0.0, -pressure


@pytest.fixture
def run(spark, make_archive):
    return lambda job_name, **tables: JOBS[job_name](spark, make_archive(**tables))


def test_missing_snapshots(run):
    tables = dict(
        timesteps=index(0.0, 1.0, 1.0),
        positions=particles((0, 1), (1, 1), (2, 1)),
        pressures=particles((0, 1)),
    )
    assert_same_rows(
        run("missing_snapshots", **tables),
        [(1, 1, 10, True, True, False), (1, 2, None, False, True, False)],
    )


def test_divergence_onset(run):
    positions = particles((0, 1, None), (1, 1, 0.0), (1, 7, nan), (2, 1, inf))
    pressures = particles((0.5, 1, 1e300), (1, 7, nan), (1, 5, -inf))
    assert_same_rows(
        run("divergence_onset", positions=positions, pressures=pressures),
        [(1, 1.0, 2, 3, 5, 0.5)],
    )


def test_dump_quality_report(run):
    dumps = [
        make_dump_row(1, "p.mass", "0.5 0 0 1 2", " ", "5e-1 0 0 1 nan"),
        make_dump_row(2, "p.mass", "0.5 0 0 1 2", "0.5 0 0"),
        make_dump_row(3, "p.mass"),
        (4, 1, "p.mass", 0, at(), None),
    ]
    assert_same_rows(
        run("dump_quality_report", dumps=dumps).drop("run_id", "var_name"),
        [
            (1, 2, 0, 1, 1, "ok"),
            (2, 1, 1, 0, 0, "damaged"),
            (3, 0, 0, 0, 0, "empty"),
            (4, 0, 0, 0, 0, "failed"),
        ],
    )


def test_extraction_plan_counts_only_valid_dumps(run):
    dumps = [
        make_dump_row(1, "p.x", timestep=10),
        make_dump_row(2, "p.x", "2 0 0 1 0 0 0", "cut", timestep=20),
        make_dump_row(3, "p.x", "3 0 0 1 0 0 0", timestep=30),
        (4, 1, "p.x", 40, at(), None),
    ]
    tables = dict(
        positions=particles((0, 1)),
        pressures=particles(*((sim_time, 1) for sim_time in range(5))),
    )
    plan_df = run(
        "extraction_plan",
        timesteps=index(0.0, 1.0, 2.0, 3.0, 4.0),
        dumps=dumps,
        **tables
    )
    assert_same_rows(plan_df, [(1, "p.x", 1, 2, 1.0, 2.0), (1, "p.x", 4, 4, 4.0, 4.0)])


def test_variable_match_audit(run):
    positions = particles((0, 1), (0, 1), (0, 2), (0, 3))
    pressures = [*particles((0, 1), (0, 4), (0, 5)), (1, 0.0, 9, 0, 2)]
    assert_same_rows(
        run("variable_match_audit", positions=positions, pressures=pressures),
        [(1, 0.0, 1, 1, 1, 2, 1)],
    )


def test_pressure_grid(run):
    positions = particles(
        (0, 1, 0.01, -0.01), (0, 2, 0.09, -0.09), (0, 3, 1.15, 0.05), (0, 4, 1.2, 0.0)
    )
    pressures = particles(
        (0, 1, 10.0), (0, 1, 10.0), (0, 2, 40.0), (0, 3, 5.0), (0, 4, 1.0)
    )
    grid_df = run("pressure_grid", runs=BEAM, positions=positions, pressures=pressures)
    assert_same_rows(
        grid_df,
        [(1, 0.0, 0, -1, 2, 25.0, 10.0, 40.0), (1, 0.0, 11, 0, 1, 5.0, 5.0, 5.0)],
    )


def test_scatter_from_dumps_matches_every_extraction(run):
    dumps = [
        make_dump_row(
            1, "p.x", "0.5 0 0 1 0 -0.25 0", "0.5 0 0 2 0 nan 0", "0.5 1 0 3 0 0 0"
        ),
        make_dump_row(
            2, "p.porepressure", "5.0e-01 0 0 1 -5000", "0.5 0 0 2 1", "0.5 0 0 3 1"
        ),
        make_dump_row(3, "p.porepressure", "0.5\t0 0 1 -2500"),
    ]
    assert_same_rows(
        run("scatter_from_dumps", dumps=dumps),
        [(1, 0.5, -0.25, -5000, 0.5), (1, 0.5, -0.25, -2500, 0.25)],
    )


def test_nearest_particles_and_gauge_stress_paths(run):
    positions = particles(
        (0, 8, 3.0, 4.0, 0.0),
        (0, 6, 0.0, 0.0, 5.0),
        (0, 1, 0.0, 0.0, None),
        (0, 2, 9.0, 0.0, 0.0),
    )
    stresses = particles(
        (1, 6, *make_compression_tensor(10.0)),
        (2, 6, nan),
        (3, 6, *make_compression_tensor(25.0, 2.0)),
        (1, 8, *make_compression_tensor(1.0)),
    )
    tables = dict(
        runs=BEAM,
        timesteps=START,
        positions=positions,
        stresses=stresses,
        gauges=[(4, "beam", 0.0, 0.0, 0.0)],
    )
    assert_same_rows(
        run("nearest_particles", **tables), [(4, 1, 6, 0.0, 0.0, 5.0, 5.0)]
    )
    q_dev = math.sqrt(12)
    assert_same_rows(
        run("gauge_stress_paths"),
        [
            (4, 1, 1.0, 6, 10.0, 0.0, None, None),
            (4, 1, 3.0, 6, 25.0, q_dev, 15.0, q_dev),
        ],
    )


def test_stress_invariants(run):
    stresses = particles(
        (0, 1, -30.0, *[0.0] * 8),
        (0, 2, *make_compression_tensor(7.0)),
        (0, 3, *[1.0] * 8),
    )
    invariants_df = run(
        "stress_invariants",
        stresses=stresses,
        pressures=particles((0, 1, 4.0), (0, 2, inf)),
    )
    assert_same_rows(
        invariants_df, [(1, 0.0, 1, 10.0, 30.0, 4.0), (1, 0.0, 2, 7.0, 0.0, None)]
    )


def test_normalize_pressures(run):
    pressures = particles(
        (0, 1, -2.0), (1, 1, 1.0), (2, 1, 2.0), (3, 1, inf)
    ) + particles((0, 1, 5.0), run_id=2)
    assert_same_rows(
        run("normalize_pressures", pressures=pressures).drop("particle_id"),
        [
            (1, 0.0, 0.0, 1.0, 1.0),
            (1, 1.0, 0.75, 0.25, 1.75),
            (1, 2.0, 1.0, 0.0, 2.0),
            (2, 0.0, None, None, None),
        ],
    )


def test_particle_dissipation_times(run):
    dissipating = [
        (0, 1, 10.0),
        (1, 1, -100.0),
        (2, 1, 60.0),
        (3, 1, nan),
        (4, 1, 20.0),
        (5, 1, 0.0),
    ]
    times_df = run(
        "particle_dissipation_times",
        pressures=particles(*dissipating, (0, 2, 8.0), (1, 2, 8.0), (0, 3, 0.0)),
    )
    assert_same_rows(
        times_df, [(1, 1, 100.0, 1.0, 2.5, 4.5), (1, 2, 8.0, 0.0, None, None)]
    )


def test_snapshot_series_summary(run):
    rows = [
        (0.0625, particle_id, pressure)
        for particle_id, pressure in enumerate([1.0, 2.0, 4.0, 9.0, nan])
    ]
    assert_same_rows(
        run(
            "snapshot_series_summary", pressures=particles(*rows, rows[0], (2, 1, None))
        ),
        [
            (1, 0.0625, 5, 4, 1.0, 9.0, 4.0, 3.0, "$T = 0.062$"),
            (1, 2.0, 1, 0, None, None, None, None, "$T = 2.0$"),
        ],
    )


def test_line_probe(run):
    positions = particles(
        (0, 1, 0.07, 1.0, 0.02),
        (0, 2, 0.03, 0.0, 0.0),
        (0, 3, 0.08, 0.5, 0.0),
        (0, 4, 0.05, 0.5, 0.0),
    )
    probe_df = run(
        "line_probe",
        positions=positions,
        pressures=particles((0, 1, 5.0), (0, 2, 6.0), (0, 3, 7.0), (0, 4, nan)),
    )
    assert_same_rows(
        probe_df,
        [(1, 0.0, 2, 1, 0.03, 0.0, 0.0, 6.0), (1, 0.0, 1, 2, 0.07, 1.0, 0.02, 5.0)],
    )


def test_particle_displacements_start_from_the_initial_run(run):
    trajectory = particles(
        (1, 1, 3.0, 4.0, 0.0),
        (2, 1, nan, 0.0, 0.0),
        (3, 1, 3.0, 0.0, 0.0),
        (1, 9, 0.0, 0.0, 0.0),
        run_id=2,
    )
    tables = dict(
        timesteps=START, positions=particles((0, 1, 0.0, 0.0, 0.0)) + trajectory * 2
    )
    displacements_df = run(
        "particle_displacements", runs=[(2, "/f", "b.uda", None, None, 1)], **tables
    )
    assert_same_rows(displacements_df, [(2, 1, 2, 3.0, 3.0, 5.0, 4.0)])


def test_thin_positions_every_nth_keeps_last_snapshot(run):
    positions = particles(*((sim_time, 1) for sim_time in range(6)))
    downsampled_df = run(
        "thin_positions_every_nth",
        timesteps=index(0.0, 1.0, 2.0, 3.0, 4.0),
        positions=positions,
    )
    assert_same_rows(
        downsampled_df.select("sim_time", "snapshot_no"), [(0.0, 0), (3.0, 3), (4.0, 4)]
    )


def test_discover_runs(run):
    runs = [(1, "/v1.0", "a.uda.000"), (2, "/v1.5", "uda"), (3, "/x.uda", "cuda")]
    assert_same_rows(
        run("discover_runs", runs=runs, timesteps=index(0.5, 2.0) * 2),
        [
            (1, "/v1.0/a.uda.000", "/v1.pdf", 2, 2, 0.5, 2.0),
            (2, "/v1.5/uda", "/v1.pdf", 2, 0, None, None),
        ],
    )


def test_init_run_lineage(run):
    parents = {1: 1, 2: 1, 3: 2, 4: 99, 5: 6, 6: 5, 7: 5}
    lineage_df = run(
        "init_run_lineage",
        runs=[
            (run_id, "/f", "a", None, None, parent)
            for run_id, parent in parents.items()
        ],
    )
    unresolved_rows = [
        (4, "dangling", None, None),
        *((run_id, "cycle", None, None) for run_id in (5, 6, 7)),
    ]
    assert_same_rows(
        lineage_df,
        [(1, "ok", 1, 0), (2, "ok", 1, 1), (3, "ok", 1, 2), *unresolved_rows],
    )


def test_suite_launch_manifest(run):
    specs = [
        (spec_id, "/f", name, at())
        for spec_id, name in enumerate(["a.ups.ups", "Z.ups", "a.ups~"])
    ]
    manifest_df = run(
        "suite_launch_manifest",
        specs=specs,
        runs=[(run_id, "/f", "a", None, 0) for run_id in (1, 2)],
    )
    assert_same_rows(
        manifest_df,
        [
            (1, "/f", 1, "/f/Z.ups", "/f/Z.log", 0),
            (0, "/f", 2, "/f/a.ups.ups", "/f/a.ups.log", 2),
        ],
    )
