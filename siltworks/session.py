"""Spark session configuration, checkpointing, caching and partition sizing."""

import atexit
import math
import shutil
import tempfile
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
SHUFFLE_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"
MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"
MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
LOCAL_MODE_PARTITIONS = 8
ROWS_PER_TASK_SETTING = "spark.siltworks.rowsPerTask"
DEFAULT_ROWS_PER_TASK = 500_000
# A stored particle row contains at least one computed double, which compresses poorly.
STORED_ROW_BYTES = 8

# Jobs rely on these settings to handle skew on run_id. They can also be set at runtime.
SKEW_SETTINGS = {
    # A join on run_id is often followed by an aggregation that could reuse its partitioning. Spark then
    # leaves a skewed run in one task unless it is allowed an extra shuffle to split it.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A union of such joins must not propagate their partitioning. Spark 4.1 may assume it but not preserve it.
    "spark.sql.unionOutputPartitioning": "false",
}

# Only the DataSource V2 Parquet reader can get row counts from file footers.
AGGREGATE_PUSHDOWN_SETTINGS = {
    "spark.sql.parquet.aggregatePushdown": "true",
    "spark.sql.sources.useV1SourceList": "",
}

SESSION_SETTINGS = {
    **SKEW_SETTINGS,
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Jobs consist of many short stages, so planning and codegen overhead is significant.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session configured for these jobs. If `master` is omitted, spark-submit supplies it."""
    builder = SparkSession.builder.appName("siltworks").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    if (
        _is_local_mode(spark)
        and spark.conf.get(SHUFFLE_PARTITIONS_SETTING, None) is None
    ):
        spark.conf.set(
            SHUFFLE_PARTITIONS_SETTING, spark.sparkContext.defaultParallelism
        )
    return spark


def _is_local_mode(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"


def enable_skew_handling(spark: SparkSession) -> None:
    """Enable skew join handling on an existing session without overriding explicit settings."""
    for name, value in SKEW_SETTINGS.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


@contextmanager
def _override_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may leave it unset. It then gets a temporary folder that lasts as
    long as this process.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not _is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_SETTING} to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="siltworks-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to shared storage so the result survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` within the context for reuse across writes. Lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for a stage dominated by CPU or file-open cost rather than data size.

    Adaptive query execution (AQE) sizes partitions by bytes and would coalesce such a stage into too few tasks.
    A cluster may scale beyond its current core count, whereas a local session cannot.
    """
    target_partitions = (
        LOCAL_MODE_PARTITIONS
        if _is_local_mode(spark)
        else int(spark.conf.get(SHUFFLE_PARTITIONS_SETTING))
    )
    return max(spark.sparkContext.defaultParallelism, target_partitions)


def rows_per_task(spark: SparkSession) -> int:
    """Return the target number of particle rows for one task to sort or group."""
    return int(spark.conf.get(ROWS_PER_TASK_SETTING, str(DEFAULT_ROWS_PER_TASK)))


def estimate_partition_count(rows: DataFrame, row_count: int | None = None) -> int:
    """Estimate the partitions needed to sort or group `rows`, keeping task size constant as the data grows.

    AQE only sees compressed sizes and does not add partitions. `rows` should be cheap to count
    unless `row_count` is provided.
    """
    spark = rows.sparkSession
    row_count = rows.count() if row_count is None else row_count
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(row_count / rows_per_task(spark)),
    )


@contextmanager
def footer_counts(spark: SparkSession) -> Iterator[None]:
    """Push full-table counts down to Parquet footers. The table must be both loaded and counted within the context."""
    with _override_settings(spark, AGGREGATE_PUSHDOWN_SETTINGS):
        yield


@contextmanager
def short_scans(*tables: DataFrame, most_rows: int | None = None) -> Iterator[None]:
    """Temporarily raise scan parallelism to the `estimate_partition_count` of the largest of the stored `tables`.

    Spark sizes scan partitions by compressed bytes, so one can hold tens of millions of particle rows, and a task
    feeding a shuffle with many partitions buffers or spills its entire input. Row groups are never split.
    The tables are counted unless `most_rows` provides the row count of the largest.
    """
    spark = tables[0].sparkSession
    num_partitions = max(
        int(spark.conf.get(MIN_SCAN_PARTITIONS_SETTING, "1")),
        *(estimate_partition_count(table, most_rows) for table in tables),
    )
    with _override_settings(spark, {MIN_SCAN_PARTITIONS_SETTING: num_partitions}):
        yield


@contextmanager
def short_stream_scans(spark: SparkSession) -> Iterator[None]:
    """Like `short_scans` for particle streams, but sized in bytes because a micro-batch is split before it can be counted."""
    configured_max_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    with _override_settings(
        spark,
        {
            MAX_PARTITION_BYTES_SETTING: min(
                configured_max_bytes, rows_per_task(spark) * STORED_ROW_BYTES
            )
        },
    ):
        yield


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in submission order."""
    with ThreadPoolExecutor(len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
