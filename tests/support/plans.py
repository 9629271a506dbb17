"""Helpers for inspecting Spark's executed plans and their metrics."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class Scan(NamedTuple):
    """The description and record count of one Parquet scan."""

    description: str
    n_records: int


class ShuffleWrite(NamedTuple):
    """Shuffle write metrics for one task."""

    n_records: int
    n_bytes: int


def _scala_seq_to_list(sequence) -> list:
    return [sequence.apply(index) for index in range(sequence.size())]


@contextmanager
def recorded_scans(spark: SparkSession) -> Iterator[list[Scan]]:
    """Yield a list that is populated on exit with the block's Parquet scans that read at least one record."""
    store = spark._jsparkSession.sharedState().statusStore()
    bus = spark.sparkContext._jsc.sc().listenerBus()

    def run_marker_query() -> int:
        spark.range(1).collect()
        bus.waitUntilEmpty()
        return store.executionsList().last().executionId()

    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    start_execution_id = run_marker_query()
    scans = []
    scans_by_metric_id = {}
    yield scans
    for execution_id in range(start_execution_id, run_marker_query()):
        if store.execution(execution_id).isDefined():
            metrics = spark._jvm.scala.jdk.javaapi.CollectionConverters.asJava(
                store.executionMetrics(execution_id)
            )
            for node in _scala_seq_to_list(store.planGraph(execution_id).allNodes()):
                if node.name().startswith("Scan parquet"):
                    [metric_id] = (
                        m.accumulatorId()
                        for m in _scala_seq_to_list(node.metrics())
                        if "output rows" in m.name()
                    )
                    row_counts = (
                        entry.getValue()
                        for entry in metrics.entrySet()
                        if entry.getKey() == metric_id
                    )
                    if n_records := int(next(row_counts, "0").replace(",", "")):
                        scans_by_metric_id[metric_id] = Scan(node.desc(), n_records)
    scans.extend(scans_by_metric_id.values())


def records_read(scans: list[Scan], table: str) -> list[int]:
    """Return the number of records read by each scan of a table."""
    return [scan.n_records for scan in scans if f"/{table}" in scan.description]


@contextmanager
def recorded_shuffles(spark: SparkSession) -> Iterator[list[ShuffleWrite]]:
    """Yield a list that is populated on exit with the shuffle write metrics of the block's successful tasks."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    writes = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield writes
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    for stage in {
        stage
        for job in tracker.getJobIdsForGroup(job_group)
        for stage in tracker.getJobInfo(job).stageIds
    }:
        for task in _scala_seq_to_list(store.taskList(stage, 0, 2**31 - 1)):
            if task.status() == "SUCCESS":
                write_metrics = task.taskMetrics().get().shuffleWriteMetrics()
                writes.append(
                    ShuffleWrite(
                        write_metrics.recordsWritten(), write_metrics.bytesWritten()
                    )
                )


def final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().executedPlan().toString()


def count_shuffles_above(plan: str, leaf: str) -> int:
    """Count the hash-partitioned shuffles between the plan root and the first line containing `leaf`."""
    ancestors = []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [
            (node_depth, text) for node_depth, text in ancestors if node_depth < depth
        ] + [(depth, line)]
        if leaf in line:
            return sum("Exchange hashpartitioning" in text for _, text in ancestors)
    raise AssertionError(f"The plan has no {leaf}.")
