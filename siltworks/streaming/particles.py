"""Ingest and monitor particle data as it is extracted.

These streams need unbounded state, with one entry per particle and time. They keep it in tables
rather than the state store, so it consumes storage instead of executor memory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import is_finite
from siltworks.operators.lookup import Lookup
from siltworks.operators.pairing import filter_finite_pressures
from siltworks.operators.rows import repartition_by_key_range, union_by_name
from siltworks.schema import AXES, PARTICLE_JOIN_KEY, PARTICLE_STATE_KEY, SNAPSHOT_KEY
from siltworks.session import (
    cached,
    rows_per_task,
    short_stream_scans,
    run_concurrently,
    get_parallelism,
)
from siltworks.sinks.keyed import KeyedTable
from siltworks.sinks.output import OutputVersion, Output
from siltworks.sources.archive import Archive
from siltworks.sources.dumps import (
    EXTRACTION_ORDER,
    POSITION,
    get_latest_records,
    parse_dumps,
    rejected_lines,
)
from siltworks.streaming.runner import AVAILABLE_NOW, TriggerConfig, run_stream

MERGE_FACTOR = 8


def ingest_positions_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Upsert records from incoming position files into `positions`, and invalid lines into `quarantine`.

    The most recently extracted record is kept, so a late-arriving older file never overwrites newer data.
    """
    output = Output(spark, out_dir, sole_writer=True)
    dumps = (
        Archive(spark, data_dir)
        .stream("dumps", pace.files_per_batch)
        .filter(F.col("var_name") == POSITION)
    )
    lines = parse_dumps(dumps.repartition(get_parallelism(spark), "dump_id"))
    record_schema = get_latest_records(lines, POSITION).schema
    positions = KeyedTable(
        output.part("positions"), record_schema, PARTICLE_STATE_KEY, EXTRACTION_ORDER
    )
    quarantine = KeyedTable(
        output.part("quarantine"), rejected_lines(lines).schema, ["dump_id", "line_no"]
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            run_concurrently(
                spark,
                lambda: positions.upsert(get_latest_records(batch, POSITION)),
                lambda: quarantine.upsert(rejected_lines(batch)),
            )

    run_stream(lines, process_batch, output, pace)
    return positions.read().select(*PARTICLE_JOIN_KEY, *AXES, "dump_id")


def peak_pressure_stream(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    pace: TriggerConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Join positions and pressures regardless of arrival time, and upsert each snapshot's peak into `peaks`.

    Both streams are appended to `arrivals` in snapshot order. Each micro-batch then rereads and recomputes
    only the affected snapshots. Larger batches use more tasks to read, sort and join, keeping task size bounded.
    """
    archive = Archive(spark, data_dir)
    output = Output(spark, out_dir, sole_writer=True)
    arrivals = union_by_name(
        archive.stream("positions", pace.files_per_batch)
        .filter(is_finite("x", "y"))
        .drop("z"),
        filter_finite_pressures(archive.stream("pressures", pace.files_per_batch)),
    )
    peaks = KeyedTable(
        output.part("peaks"), _snapshot_peaks(arrivals).schema, SNAPSHOT_KEY
    )

    def process_batch(batch: DataFrame) -> None:
        with cached(batch):
            affected_snapshots = Lookup(
                batch.select(*SNAPSHOT_KEY).distinct(), SNAPSHOT_KEY
            )
            stored_arrivals = output.read("arrivals", batch.schema)
            versions_to_compact = _select_versions_to_compact(output.editions())
            rows_to_compact = stored_arrivals.filter(
                F.col("edition").isin(versions_to_compact)
            ).drop("edition")
            n_new = batch.count()
            with cached(
                affected_snapshots.restrict(stored_arrivals)
            ) as existing_rows, output.append() as version:
                n_written = n_new + (
                    rows_to_compact.count() if versions_to_compact else 0
                )
                version.in_background(
                    lambda: _write_micro_batch(
                        version, union_by_name(batch, rows_to_compact), n_written
                    )
                )
                # Matching rows come from different files, so map-side aggregation would buffer every row for no benefit.
                peaks.upsert(
                    _snapshot_peaks(
                        repartition_by_key_range(
                            union_by_name(batch, existing_rows),
                            PARTICLE_STATE_KEY,
                            n_new + existing_rows.count(),
                        )
                    )
                )
            output.retire(versions_to_compact)

    with short_stream_scans(spark):
        run_stream(arrivals, process_batch, output, pace)
    return peaks.read()


def _write_micro_batch(version: OutputVersion, df: DataFrame, n_rows: int) -> None:
    """Write rows in snapshot order. If they fit in one task, leave partitioning to Spark to get fewer files."""
    is_large = n_rows > rows_per_task(df.sparkSession)
    if is_large:
        # Salt the key with the source partition ID so that no single task has to sort all duplicates of a row.
        salted = df.withColumn("read_by", F.spark_partition_id())
        df = repartition_by_key_range(
            salted, [*PARTICLE_STATE_KEY, "read_by"], n_rows
        ).drop("read_by")
    version.table("arrivals", df, order=PARTICLE_STATE_KEY, ranged=is_large)


def _select_versions_to_compact(versions: list[int]) -> list[int]:
    """Select versions to compact into the next one: the previous 7 at every 8th, 63 at every 64th, and so on.

    Both the version count and the rewrites per row thus grow logarithmically with the number of batches.
    """
    next_version, compaction_span = max(versions, default=0) + 1, 1
    while next_version % (compaction_span * MERGE_FACTOR) == 0:
        compaction_span *= MERGE_FACTOR
    return [version for version in versions if version > next_version - compaction_span]


def _snapshot_peaks(arrivals: DataFrame) -> DataFrame:
    value_columns = ["x", "y", "pore_pressure"]
    pairs = (
        arrivals.groupBy(*PARTICLE_JOIN_KEY)
        .agg(*(F.max(name).alias(name) for name in value_columns))
        .dropna()
    )
    peak = F.min_by(
        F.struct("particle_id", *value_columns),
        F.struct(-F.abs("pore_pressure"), "particle_id"),
    )
    snapshots = pairs.groupBy(*SNAPSHOT_KEY).agg(
        F.count("*").alias("n_pairs"), peak.alias("peak")
    )
    return snapshots.select(*SNAPSHOT_KEY, "n_pairs", "peak.*")
