"""End-to-end figure tests: curve selection, labels, closed-form solutions, comparisons and output names."""

from pathlib import Path

import pytest

from siltworks.cli import main
from siltworks.sinks.output import Output
from tests.support.archives import make_small_run
from tests.support.comparison import assert_same_rows


@pytest.fixture
def output(spark, out_dir):
    return Output(spark, out_dir)


def count_figure_rows(output):
    folder = Path(output.latest("figures"))
    return {
        str(path.parent.relative_to(folder)): path.read_text().count("\n") - 1
        for path in folder.rglob("*.dat")
    }


def read_figure_parts(output):
    folders = Path(output.latest("figures")).glob("*/*")
    return {
        folder.name: [
            path.read_text().splitlines() for path in sorted(folder.iterdir())
        ]
        for folder in folders
    }


def test_plot_command_writes_named_comparison_with_labels_and_theory_curves(
    make_archive, output
):
    make_archive(**make_small_run(1, "column", times=[0.3, 1.0]))
    archive = make_archive(**make_small_run(2, "column", times=[0.3, 1.0]))
    command = [
        "plot",
        "consolidation",
        "/farm",
        "--data",
        archive,
        "--out",
        output.folder,
        "--times",
        "0.9",
    ]
    main(command)
    assert count_figure_rows(output) == {"run1.pdf/1": 44, "run2.pdf/2": 44}
    main([*command, "--compare", "--output", "both.pdf"])
    assert count_figure_rows(output) == {"both.pdf/1": 88}
    assert_same_rows(output.read("legend").select("label").distinct(), [("$T = 1.0$",)])
    assert_same_rows(
        output.read("theory").filter("y = 0").select("x"),
        [(0.10797704,)] * 2,
        tolerance=1e-7,
    )
    assert output.superseded() == [1] and output.text_folder("dat", 2).endswith(
        "dat/edition=2/run_id=2"
    )


def test_plot_command_merges_contour_segments_into_polylines(make_archive, output):
    tables = make_small_run(1, "beam")
    tables["pressures"] = [
        (*row[:5], 50.0 + 600 * (row[4] // 20)) for row in tables["pressures"]
    ]
    main(
        [
            "plot",
            "beam.contour",
            "/farm",
            "--data",
            make_archive(**tables),
            "--out",
            output.folder,
        ]
    )
    lines_df = (
        output.read("lines").groupBy("level", "line_id", "x").count().drop("line_id")
    )
    assert_same_rows(
        lines_df,
        [(level, 0.25 + (level - 50) / 2400, 5) for level in range(100, 700, 100)],
    )
