"""Monitor runs from their streaming logs: progress, hourly rates and stalls.

Each stream has a single aggregation whose functions are idempotent and order-independent,
so no stream needs a separate deduplication step with per-line state.
The `read_` functions return a stream's current result from its output directory, even while it runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.bits import bit_mask
from siltworks.functions.logs import is_warning, percent_done, time_marks
from siltworks.operators.ordered import id_slices, last_preceding, scan_groups
from siltworks.plans.runs.progress import end_times, marked_lines, seconds_between
from siltworks.session import checkpointed
from siltworks.sinks.keyed import KeyedTable
from siltworks.sinks.output import Output
from siltworks.sources.archive import Archive
from siltworks.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

STALL_SECONDS = 1800

# Upsert keys for the streams' output tables.
PROGRESS_KEYS = ["run_id"]
WORD_KEYS = ["run_id", "window", "word"]
ACTIVITY_KEYS = ["run_id", "window"]


def run_progress_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track each run's progress as its last logged simulation time relative to its spec's end time."""
    archive = Archive(spark, data_dir)
    latest_times = (
        marked_lines(archive.stream("log_lines", pace.files_per_batch))
        .groupBy("run_id")
        .agg(
            F.max("line_no").alias("line_no"),
            F.max_by("mark", "line_no").alias("time_reached"),
        )
    )
    progress = latest_times.join(checkpointed(end_times(archive)), "run_id", "left")
    progress = progress.withColumn(
        "percent_done", percent_done(F.col("time_reached"), F.col("max_time"))
    )
    return read_progress(
        _upsert_stream(progress, PROGRESS_KEYS, out_dir, pace), progress.schema
    )


def read_progress(output: Output, schema: StructType | None = None) -> DataFrame:
    """Read the current output of `run_progress_stream`."""
    return KeyedTable(output, schema, PROGRESS_KEYS).read()


def log_rate_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Track distinct line and warning counts and the logged simulation time range per run and UTC hour.

    The state stores seen line numbers as a bitmap, 64 per word.
    """
    lines = Archive(spark, data_dir).stream("log_lines", pace.files_per_batch)
    line_mask = bit_mask(F.col("line_no").bitwiseAND(63))
    bitmaps = (
        lines.withColumn("marks", time_marks(F.col("message")))
        .groupBy(
            "run_id",
            F.window("logged_at", "1 hour"),
            F.shiftright("line_no", 6).alias("word"),
        )
        .agg(
            F.bit_or(line_mask).alias("lines"),
            F.bit_or(
                F.when(is_warning(F.col("message")), line_mask).otherwise(0)
            ).alias("warnings"),
            F.min(F.array_min("marks")).alias("min_mark"),
            F.max(F.array_max("marks")).alias("max_mark"),
        )
    )
    return read_hourly_rates(
        _upsert_stream(bitmaps, WORD_KEYS, out_dir, pace), bitmaps.schema
    )


def read_hourly_rates(output: Output, schema: StructType | None = None) -> DataFrame:
    """Aggregate the current output of `log_rate_stream` by run and hour."""
    return (
        KeyedTable(output, schema, WORD_KEYS)
        .read()
        .groupBy("run_id", F.col("window.start").alias("hour_start"))
        .agg(
            F.sum(F.bit_count("lines")).alias("n_lines"),
            F.sum(F.bit_count("warnings")).alias("n_warnings"),
            F.min("min_mark").alias("min_mark"),
            F.max("max_mark").alias("max_mark"),
        )
    )


def run_stalls_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Detect stalls: gaps of more than 30 minutes in a run's log.

    A stall cannot fit within a 30-minute window, so the state holds only each window's first and last
    timestamps. Stalls are derived from the gaps between them, so late data corrects them automatically.
    """
    activity = (
        Archive(spark, data_dir)
        .stream("log_lines", pace.files_per_batch)
        .groupBy("run_id", F.window("logged_at", f"{STALL_SECONDS} seconds"))
        .agg(F.min("logged_at").alias("first_at"), F.max("logged_at").alias("last_at"))
    )
    return read_stalls(
        _upsert_stream(activity, ACTIVITY_KEYS, out_dir, pace), activity.schema
    )


def read_stalls(output: Output, schema: StructType | None = None) -> DataFrame:
    """Compute stalls from the current output of `run_stalls_stream`."""
    windows = KeyedTable(output, schema, ACTIVITY_KEYS).read()
    slices = id_slices(F.unix_seconds("first_at"))
    return (
        scan_groups(
            windows,
            ["run_id"],
            ["first_at"],
            slices,
            silent_from=last_preceding(F.col("last_at")),
        )
        .select("run_id", "silent_from", F.col("first_at").alias("silent_until"))
        .withColumn("silent_seconds", seconds_between("silent_from", "silent_until"))
        .filter(F.col("silent_seconds") > STALL_SECONDS)
    )


def _upsert_stream(
    updates: DataFrame, keys: list[str], out_dir: str | None, pace: TriggerConfig
) -> Output:
    """Upsert a streaming aggregation's updates into a keyed table and return its `Output`."""
    output = Output(updates.sparkSession, out_dir, sole_writer=True)
    run_stream(updates, KeyedTable(output, updates.schema, keys).upsert, output, pace)
    return output
