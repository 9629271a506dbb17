"""Tests for file-based sources and the CLI."""

from pathlib import Path

import pytest

from siltworks.cli import main
from siltworks.jobs import discover_jobs
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.files import read_listing_files, read_log_files
from siltworks.sources.listings import parse_variable_lines
from tests.support import plain
from tests.support.archives import at, make_small_run
from tests.support.comparison import assert_same_rows

SPEC_XML = """<?xml version="1.0" encoding="ISO-8859-1"?>
<problem_spec>
  <title>Côte</title> <filebase>cote.uda</filebase> <delt_min>1</delt_min> <resolution>[1,1,1]</resolution>
  <artificial_damping_coeff>0.0</artificial_damping_coeff> <density>1600</density>
  <constitutive_model type="rigid"><kappa>1</kappa></constitutive_model>
  <load_curve><id>4</id><time_point><time>0</time></time_point><time_point><time>1</time></time_point></load_curve>
</problem_spec>""".encode("latin-1")


@pytest.fixture
def put(tmp_path):
    def write_input_file(name: str, content: bytes | str) -> str:
        path = tmp_path / "in" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content if isinstance(content, bytes) else content.encode())
        return str(path)

    return write_input_file


@pytest.fixture
def output(spark, out_dir):
    return Output(spark, out_dir)


def read_generated_specs(output):
    return {
        path.name: plain.parse(path.read_bytes())
        for path in Path(output.latest("inputs")).rglob("*.ups")
    }


def test_list_describes_every_job(capsys):
    main(["list"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == sorted(
        discover_jobs()
    )


def test_plot_accepts_times_and_init_options_and_rejects_unknown_paths(
    make_archive, output, capsys
):
    make_archive(**make_small_run(1, "beam"))
    archive = make_archive(**make_small_run(2, "beam", times=[2.0, 3.0, 4.0]))
    command = [
        "plot",
        "beam.deflection",
        "/farm/run2.uda/",
        "--data",
        archive,
        "--out",
        output.folder,
    ]
    main([*command, "--times", "2.5", "--init", "/farm/run1.uda"])
    assert_same_rows(
        output.read("points").select("run_id", "sim_time", "deflection"),
        [(2, 3.0, -0.3)] * 2,
    )
    with pytest.raises(SystemExit):
        main([*command[:3], "/gone", "/lost", *command[3:]])
    assert "/gone, /lost" in capsys.readouterr().err


def test_generate_writes_suite_from_yaml(put, output):
    settings = "combine: study\nartificial_damping_coeff: [0.5, 1]\ndensity: [2000]\nresolution: [[6,13,1]]\n"
    input_paths = put("base.ups", SPEC_XML), put(
        "s.yaml", settings + "load_curve: {middle_time: [1e-6]}"
    )
    main(["generate", *input_paths, "--out", output.folder, "--expansion", "carried"])
    tags = "title", "filebase", "artificial_damping_coeff", "density"
    assert {
        name: tuple(map(root.text, tags))
        for name, root in read_generated_specs(output).items()
    } == {
        "Côte.ups": ("Côte", "cote.uda", "0.0", "1600"),
        "Côte-adc05.ups": ("Côte adc0.5", "Côte-adc05.uda", "0.5", "1600"),
        "Côte-adc1.ups": ("Côte adc1", "Côte-adc1.uda", "1", "1600"),
        "Côte-d2000.ups": ("Côte d2000", "Côte-d2000.uda", "1", "2000"),
        "Côte-r6-13-1.ups": ("Côte r[6, 13, 1]", "Côte-r6-13-1.uda", "1", "2000"),
        "Côte-lc1e-06.ups": ("Côte lc1e-06", "Côte-lc1e-06.uda", "1", "2000"),
    }


def test_generate_writes_single_edited_spec_from_yaml(put, output, capsys):
    settings = """
        delt_min: 1e-8
        friction: 3
        load_curve: [{time: 0.5, load: -80}]
        material_model: !material {type: soft, G: 5e6}
    """
    main(
        [
            "generate",
            put("base.ups", SPEC_XML),
            put("s.yaml", settings),
            "--out",
            output.folder,
        ]
    )
    root = read_generated_specs(output)["Cote.ups"]
    tags = "delt_min", "id", "time", "load", "G", "kappa"
    assert [root.text(tag) for tag in tags] == [
        "1e-08",
        "4",
        "0.5",
        "-80",
        "5000000.0",
        None,
    ]
    assert root.first("constitutive_model").attributes == {"type": "soft"}
    assert "friction|unknown_tag" in capsys.readouterr().out


def test_catalog_reads_directory_non_recursively(put, output):
    for name in "a.ups.bak", "sub/b.ups":
        put(name, SPEC_XML)
    for name, content in {
        "cut.ups": SPEC_XML[:90],
        "empty.ups": b"",
        "_base.ups": SPEC_XML,
        ".draft.ups": SPEC_XML,
    }.items():
        put(name, content)
    main(["catalog", str(Path(put("a.ups", SPEC_XML)).parent), "--out", output.folder])
    assert_same_rows(
        output.read("catalog").select("file_name", "title"),
        [
            ("a.ups", "Côte"),
            ("_base.ups", "Côte"),
            (".draft.ups", "Côte"),
            ("cut.ups", None),
            ("empty.ups", None),
        ],
    )
    assert_same_rows(
        output.read("quarantine").select("file_name"), [("cut.ups",), ("empty.ups",)]
    )


def test_ingest_reports_empty_file_and_loads_hidden_file(put, tmp_path, output):
    put("run_id=7/var_name=p.porepressure/timestep=1/all.txt", b"")
    put(
        "run_id=7/var_name=p.porepressure/timestep=2/_part.txt",
        b"h\nh\n0.2 0 0 5 -80\n",
    )
    put("run_id=7/var_name=p.porepressure/timestep=2/._part.txt.crc", b"crc")
    put("_SUCCESS", b"")
    main(["ingest", str(tmp_path / "in"), "--out", output.folder])
    assert_same_rows(
        output.read("loaded").select("timestep", "notice"),
        [(1, "failed_extraction"), (2, None)],
    )
    assert_same_rows(output.read("pressures").select("pore_pressure"), [(-80.0,)])


def test_ingest_reads_only_new_files(put, tmp_path, output):
    for timestep in 1, 2:
        put(
            f"run_id=7/var_name=p.porepressure/timestep={timestep}/all.txt",
            b"caf\xe9\nh\r\n0.%d 0 0 5 -80\r\n" % timestep,
        )
        main(["ingest", str(tmp_path / "in"), "--out", output.folder])
    pressures_df = output.read("pressures").select(
        "run_id", "timestep", "sim_time", "pore_pressure", "edition"
    )
    assert_same_rows(pressures_df, [(7, 1, 0.1, -80.0, 1), (7, 2, 0.2, -80.0, 2)])


def test_listing_files_parse_like_stored_listings(spark, put, tmp_path):
    put(
        "run_id=7/kind=variables/out.txt",
        "p.stress: ParticleVariable<Matrix3>\ng.mass: NCVariable<double>\n",
    )
    variables_df = parse_variable_lines(
        read_listing_files(spark, tmp_path / "in")
    ).select("run_id", "var_name", "var_type")
    assert_same_rows(
        variables_df, [(7, "p.stress", "Matrix3"), (7, "g.mass", "double")]
    )


def test_log_lines_are_numbered_across_blocks_and_files(spark, put, tmp_path):
    put("run_id=7/a.log", "".join(f"Time={n}\n" for n in range(1, 2001)))
    put("run_id=7/b.log", "Time=2001")
    put("run_id=8/a.log", "Time=1\r\n")
    put("run_id=9/_empty.log", "")
    lines_df = read_log_files(spark, tmp_path / "in", block_bytes=63).drop("logged_at")
    assert_same_rows(
        lines_df, [(8, 1, "Time=1"), *((7, n, f"Time={n}") for n in range(1, 2002))]
    )


def test_particle_command_writes_full_history(make_archive, output):
    tables = make_small_run(1, "column")
    tables["pressures"] = [row for row in tables["pressures"] if row[1] == 0.0] * 2
    main(
        [
            "particle",
            "1",
            "10",
            "--data",
            make_archive(**tables),
            "--out",
            output.folder,
        ]
    )
    history_df = output.read("history").select(
        "sim_time", "y", "pore_pressure", "sigma11"
    )
    assert_same_rows(
        history_df, [(0.0, -0.05, -5000.0, None), (0.1, -0.06, None, None)]
    )
    text = max(Path(output.latest("dat")).glob("run_id=1/*.dat")).read_text()
    header, *_, last_row = (line.split("\t") for line in text.splitlines())
    assert dict(zip(header, last_row, strict=True))["pore_pressure"] == ""


def test_refresh_loads_and_plots_new_farm_files(spark, put, tmp_path, output):
    put("_clay/a.uda/timesteps.txt", "0: 1.0\n")
    put("_clay/a.uda/p.x.0.dat", "h\nh\n1.0 0 0 7 0.5 -0.25 0\n")
    farm_dir = str(tmp_path / "in")
    archive_dir = str(tmp_path / "archive")
    main(["import", farm_dir, "--setup", "column", "--out", archive_dir])

    put("_clay/a.uda/p.porepressure.0.dat", "h\nh\n1.0 0 0 7 -2500\n")
    put("beams/b.uda/timesteps.txt", "0: 0.0\n9: 0.1\n")
    put("beams/b.uda/p.x.9.dat", "h\nh\n0.0 0 0 7 0.5 -0.15 0\n0.1 0 0 7 0.5 -0.4 0\n")
    main(
        [
            "refresh",
            "--data",
            archive_dir,
            "--farm",
            farm_dir,
            "--setup",
            "beam",
            "--out",
            output.folder,
        ]
    )
    runs_df = Archive(spark, output.folder).table("runs")
    assert_same_rows(
        runs_df.select("dir_name", "setup"), [("a.uda", "column"), ("b.uda", "beam")]
    )
    assert_same_rows(
        output.part("consolidation")
        .read("points")
        .select("pressure_norm", "depth_norm"),
        [(0.25, 0.75)],
    )
    plot_output = Output(spark, str(tmp_path / "plotted"))
    main(
        [
            "plot",
            "beam.deflection",
            f"{farm_dir}/beams",
            "--data",
            output.folder,
            "--out",
            plot_output.folder,
        ]
    )
    assert_same_rows(
        plot_output.read("points").select("sim_time", "deflection"), [(0.1, -0.25)]
    )


def test_particle_command_reads_variable_found_only_in_dumps(make_archive, output):
    archive = make_archive(
        dumps=[
            (1, 1, "p.mass", 0, at(), "h\nh\n0.2 0 0 10 3\n0.1 0 0 10 2\n0.1 0 0 11 9")
        ]
    )
    main(
        [
            "particle",
            "1",
            "10",
            "--variable",
            "p.mass",
            "--data",
            archive,
            "--out",
            output.folder,
        ]
    )
    assert_same_rows(
        output.read("history").select("sim_time", "point_no", "reading"),
        [(0.1, 1, 2.0), (0.2, 2, 3.0)],
    )
