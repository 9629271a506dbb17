"""Tests for output versions (editions) and the keyed tables used for streaming upserts."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from siltworks.session import get_checkpoint_dir
from siltworks.sinks import keyed
from siltworks.sinks.keyed import KeyedTable
from siltworks.sinks.output import Output
from tests.support.comparison import assert_same_rows

SCHEMA = "run_id bigint, value int"


@pytest.fixture
def output(spark, tmp_path):
    return Output(spark, str(tmp_path / "résultats 100%"))


def rows(spark, *values):
    return spark.createDataFrame(list(values), SCHEMA)


def current(output):
    return output.read("t", SCHEMA).select("run_id", "value")


def test_editions_support_append_and_full_or_per_run_overwrite(spark, output):
    assert_same_rows(current(output), [])
    with output.append() as edition:
        edition.table_by_run("t", rows(spark, (1, 10), (2, 20)), ["value"])
    with output.append() as edition:
        edition.table_by_run("t", rows(spark, (2, 21), (3, 30)), ["value"])
    with output.replace_runs(rows(spark, (1, 0), (2, 0))) as edition:
        edition.table_by_run("t", rows(spark, (2, 22)), ["value"])
    assert_same_rows(current(output), [(2, 22), (3, 30)])
    assert output.superseded() == []

    with output.replace() as edition:
        edition.table_by_run("t", rows(spark), ["value"])
    assert_same_rows(current(output), [])
    assert output.superseded() == [1, 2, 3]


def test_edition_is_superseded_once_all_its_runs_are_replaced(spark, output):
    for value, run_ids in enumerate([(1, 2), (1, 3), (2,), (2,)]):
        points_df = rows(spark, *((run_id, value) for run_id in run_ids))
        with output.replace_runs(points_df) as edition:
            edition.dat("dat", edition.table("t", points_df), ["value"])
    assert (output.superseded(), output.editions()) == ([1, 3], [2, 4])
    assert_same_rows(current(output), [(1, 1), (2, 3), (3, 1)])
    assert [
        path.read_text() for path in Path(output.text_folder("dat", 1)).iterdir()
    ] == ["value\n1\n"]
    with pytest.raises(FileNotFoundError, match="run 9"):
        output.text_folder("dat", 9)


def test_failed_write_commits_no_tables(spark, output):
    with output.replace() as edition:
        edition.table("t", rows(spark, (1, 10)))
    with pytest.raises(
        PySparkException, match="executor lost"
    ), output.replace() as edition:
        edition.report(
            "findings",
            spark.range(1).select(
                F.raise_error("executor lost").cast("int").alias("n")
            ),
        )
        edition.table("t", rows(spark, (1, 11)))
    assert_same_rows(current(output), [(1, 10)])

    with output.append() as edition:
        edition.table("t", rows(spark, (2, 20)))
    assert_same_rows(current(output), [(1, 10), (2, 20)])
    assert output.superseded() == [2]


def test_read_run_reads_from_matching_partition(spark, output):
    with output.replace() as edition:
        edition.table_by_run(
            "t", rows(spark, (-5, 1), (7, 2), (8, 3), (2**50, 4)), ["value"]
        )
    for run_id, value in (-5, 1), (8, 3), (2**50, 4):
        assert_same_rows(output.read_run("t", run_id).select("value"), [(value,)])
    assert len(list(Path(output.latest("t")).glob("run_block=*"))) == 3


def test_dat_export_splits_large_run_into_ordered_files(spark, output):
    points_df = spark.range(3000).select(
        (F.col("id") < 5).cast("bigint").alias("run_id"),
        (F.col("id") * 7 % 3000).alias("value"),
    )
    with output.replace() as edition:
        edition.dat("dat", points_df, ["value"])
    lines_per_file = [
        path.read_text().splitlines()
        for path in sorted(Path(output.latest("dat")).glob("run_id=0/*.dat"))
    ]
    values = [int(line) for _, *lines in lines_per_file for line in lines]
    assert len(lines_per_file) > 1 and {
        file_lines[0] for file_lines in lines_per_file
    } == {"value"}
    assert len(values) == 2995 and values == sorted(values)


def test_dat_export_writes_one_file_per_small_run(spark, output):
    with output.replace() as edition:
        edition.dat("dat", rows(spark, (1, 20), (2, None), (1, 10)), ["value"])
    contents = [
        path.read_text() for path in sorted(Path(output.latest("dat")).glob("*/*"))
    ]
    assert contents == ["value\n10\n20\n", "value\n\n"]


def test_file_export_preserves_names_and_content(spark, output):
    files = {"a/Côte 1.ups": "é\r\n", "a/b/empty.gz": "", "top": "粘土"}
    with output.replace() as edition:
        edition.files(
            "files",
            spark.createDataFrame(list(files.items()), "path string, content string"),
        )
    assert {
        name: Path(output.latest("files"), name).read_bytes().decode() for name in files
    } == files


def test_upserts_are_idempotent_and_preserved_by_compaction(spark, output, monkeypatch):
    monkeypatch.setattr(keyed, "EDITIONS_BEFORE_COMPACTION", 3)
    table = KeyedTable(output, rows(spark).schema, ["run_id"])
    for batch in [(1, 10), (2, 20)], [(2, 5)], [(2, 5)], [(3, 30), (1, 11)]:
        table.upsert(rows(spark, *batch))
    assert_same_rows(table.read(), [(1, 11), (2, 5), (3, 30)])
    assert output.editions() == [4, 5]


def test_output_defaults_to_session_checkpoint_dir(spark):
    assert Output(spark).folder.startswith(spark.conf.get("spark.checkpoint.dir"))


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(stub_session)
