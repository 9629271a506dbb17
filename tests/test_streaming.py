"""Test that streaming results are independent of micro-batch boundaries and restarts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from siltworks.session import ROWS_PER_TASK_SETTING, MAX_PARTITION_BYTES_SETTING
from siltworks.sinks.folders import Folder
from siltworks.sinks.keyed import KeyedTable
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import parse_dumps, rejected_lines
from siltworks.streaming.logs import (
    log_rate_stream,
    read_hourly_rates,
    read_stalls,
    run_progress_stream,
    run_stalls_stream,
)
from siltworks.streaming.particles import ingest_positions_stream, peak_pressure_stream
from siltworks.streaming.runner import TriggerConfig
from tests.support.archives import at, write_archive
from tests.support.comparison import assert_same_rows, collect_rows
from tests.support.messy import generate_messy_tables
from tests.support.plans import recorded_scans, recorded_shuffles, records_read

SOURCE_TABLES_BY_STREAM = {
    run_progress_stream: ["log_lines"],
    log_rate_stream: ["log_lines"],
    run_stalls_stream: ["log_lines"],
    ingest_positions_stream: ["dumps"],
    peak_pressure_stream: ["positions", "pressures"],
}


@pytest.mark.parametrize("job", SOURCE_TABLES_BY_STREAM)
def test_result_is_unchanged_by_out_of_order_input_and_crash_before_commit(
    spark, tmp_path, make_archive, out_dir, monkeypatch, job
):
    tables = generate_messy_tables(seed=7)
    expected = collect_rows(job(spark, write_archive(tmp_path / "whole", **tables)))
    shuffled = {
        name: Random(3).sample(tables[name], len(tables[name]))
        for name in SOURCE_TABLES_BY_STREAM[job]
    }
    batches = [
        {name: rows[start::3] for name, rows in shuffled.items()} for start in range(3)
    ]

    archive = make_archive(**tables | batches[0])
    job(spark, archive, out_dir)
    make_archive(**batches[1])
    make_archive(**batches[2])
    original_upsert = KeyedTable.upsert

    def upsert_then_crash(table, df):
        original_upsert(table, df)
        raise OSError("stopped before the batch was committed")

    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(KeyedTable, "upsert", upsert_then_crash)
        job(spark, archive, out_dir, TriggerConfig(files_per_batch=1))

    assert_same_rows(
        job(spark, archive, out_dir, TriggerConfig(files_per_batch=1)), expected
    )
    assert len(list(Path(out_dir, "_stream", "commits").glob("[0-9]*"))) == 3


def test_late_log_lines_split_and_remove_stalls(spark, make_archive, out_dir):
    archive = make_archive(
        log_lines=[(1, 1, at(0)), (1, 2, at(3600)), (1, 3, at(9000))]
    )
    assert_same_rows(
        run_stalls_stream(spark, archive, out_dir),
        [(1, at(0), at(3600), 3600), (1, at(3600), at(9000), 5400)],
    )
    make_archive(log_lines=[(1, 4, at(1800)), (1, 5, at(6000))])
    assert_same_rows(
        run_stalls_stream(spark, archive, out_dir),
        [(1, at(3600), at(6000), 2400), (1, at(6000), at(9000), 3000)],
    )


def test_stream_quarantines_malformed_lines(spark, messy_archive, out_dir):
    ingest_positions_stream(spark, messy_archive, out_dir)
    rejected_df = rejected_lines(
        parse_dumps(
            Archive(spark, messy_archive).table("dumps").filter("var_name = 'p.x'")
        )
    )
    assert_same_rows(
        Output(spark, out_dir).part("quarantine").read("rows").drop("edition"),
        collect_rows(rejected_df),
    )


def test_batch_io_does_not_grow_with_stream_history(
    spark, make_archive, out_dir, monkeypatch
):
    def write_batch(batch_no):
        """Write the positions for a new snapshot and the pressures for the previous one."""
        positions = [
            (1, batch_no / 10, 0, 0, particle_id, 0.0, 0.0)
            for particle_id in range(100)
        ]
        return make_archive(
            positions=positions,
            pressures=[(1, (batch_no - 1) / 10, *row[2:5], 1.0) for row in positions],
        )

    def run_batch_and_count_reads(batch_no):
        with recorded_scans(spark) as scans:
            peak_pressure_stream(spark, write_batch(batch_no), out_dir)
        return sum(records_read(scans, "arrivals"))

    listed_uris, original_names = [], Folder.names
    assert [run_batch_and_count_reads(1), run_batch_and_count_reads(2)] == [0, 200]
    archive = [write_batch(batch_no) for batch_no in range(3, 20)][-1]
    monkeypatch.setattr(
        Folder,
        "names",
        lambda folder: listed_uris.append(folder.uri) or original_names(folder),
    )
    assert (
        peak_pressure_stream(
            spark, archive, out_dir, TriggerConfig(files_per_batch=1)
        ).count()
        == 18
    )
    assert len(listed_uris) == len(set(listed_uris))
    assert run_batch_and_count_reads(20) <= 400
    assert Output(spark, out_dir).editions() == [8, 16, 17, 18, 19, 20]


def count_arrivals_per_file(output):
    return [
        row["count"]
        for row in output.read("arrivals")
        .groupBy(F.input_file_name())
        .count()
        .collect()
    ]


@pytest.mark.parametrize("n_copied_files", [0, 10])
def test_large_single_snapshot_batch_is_split_into_small_partitions(
    spark, make_archive, out_dir, monkeypatch, n_copied_files
):
    session = spark.newSession()
    session.conf.set(ROWS_PER_TASK_SETTING, "100")
    for start in range(0, 1000, 50):
        keys = [(1, 0.5, 0, 0, particle_id) for particle_id in range(start, start + 50)]
        positions = [(*key, 0.0, 0.0) for key in keys]
        pressures = [(*key, -key[4]) for key in keys]
        archive = make_archive(positions=positions, pressures=pressures)
    for _ in range(n_copied_files):
        make_archive(pressures=[(1, 0.5, 0, 0, 7, -7.0)] * 50)
    shuffle_record_counts = []
    original_upsert = KeyedTable.upsert

    def upsert_and_record_shuffles(table, df):
        with recorded_shuffles(session) as shuffle_writes:
            original_upsert(table, df)
        shuffle_record_counts.extend(write.n_records for write in shuffle_writes)

    monkeypatch.setattr(KeyedTable, "upsert", upsert_and_record_shuffles)
    assert_same_rows(
        peak_pressure_stream(session, archive, out_dir),
        [(1, 0.5, 1000, 999, 0.0, 0.0, -999.0)],
    )
    # Each scan task shuffles one file's rows; each task matching positions to pressures shuffles one peak row.
    assert max(shuffle_record_counts) == 50 and shuffle_record_counts.count(1) >= 20
    rows_per_file = count_arrivals_per_file(Output(session, out_dir))
    assert (
        sum(rows_per_file) == 2000 + 50 * n_copied_files and max(rows_per_file) <= 150
    )
    assert session.conf.get(MAX_PARTITION_BYTES_SETTING, None) is None


def test_invalid_rows_are_not_matched_and_small_batch_writes_one_file(
    spark, make_archive, out_dir
):
    assert_same_rows(peak_pressure_stream(spark, make_archive(), out_dir), [])
    # The duplicate rows, null keys and non-finite values are synthetic test data.
    keys = [
        (1, 0.5, 0, 0, 1),
        (1, 0.5, 0, 0, 2),
        (None, 0.5, 0, 0, 1),
        (1, None, 0, 0, 1),
        (1, 0.5, None, 0, 3),
    ]
    positions = [
        (*key, 1.0, 2.0)
        for key in [*keys, (1, 0.5, 0, 0, 4), (1, 0.5, 0, 0, 5), (2, -0.0, 0, 0, 1)]
    ]
    assert_same_rows(
        peak_pressure_stream(spark, make_archive(positions=positions * 2), out_dir), []
    )
    edge_case_rows = [
        (1, 0.5, 0, 0, 4, float("nan")),
        (1, 0.5, 1, 0, 5, 9.0),
        (2, 0.0, 0, 0, 1, 4.0),
    ]
    archive = make_archive(
        pressures=[(*key, -3.0) for key in keys] * 2 + edge_case_rows
    )
    assert_same_rows(
        peak_pressure_stream(spark, archive, out_dir),
        [(1, 0.5, 2, 1, 1.0, 2.0, -3.0), (2, 0.0, 1, 1, 1.0, 2.0, 4.0)],
    )
    assert sorted(count_arrivals_per_file(Output(spark, out_dir))) == [12, 16]


@pytest.mark.parametrize(
    ("job", "read"),
    [(run_stalls_stream, read_stalls), (log_rate_stream, read_hourly_rates)],
)
def test_results_can_be_read_while_the_stream_runs(
    spark, make_archive, out_dir, monkeypatch, job, read
):
    archive = [
        make_archive(log_lines=[(1, hour, at(3600 * hour))]) for hour in range(3)
    ][-1]
    row_counts = []
    original_upsert = KeyedTable.upsert

    def upsert_then_read(table, df):
        original_upsert(table, df)
        row_counts.append(read(Output(spark, out_dir)).count())

    monkeypatch.setattr(KeyedTable, "upsert", upsert_then_read)
    n_rows = job(spark, archive, out_dir, TriggerConfig(files_per_batch=1)).count()
    assert row_counts == [n_rows - 2, n_rows - 1, n_rows]
