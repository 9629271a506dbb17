"""Incrementally load pending listings and dumps, and recompute the plots of the affected runs.

    <out>/archive/    the updated tables; other jobs can open `<out>` as an `Archive`
    <out>/<recipe>/   the plot series for each recipe
    <out>/done/       the inputs that have been fully loaded and plotted

Each part is committed independently, with `done` committed last. Loading is idempotent, so an
interrupted refresh can safely be rerun.
"""

from collections import Counter
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import wide_sum
from siltworks.operators.lookup import Lookup
from siltworks.operators.rows import (
    repartition_by_key_range,
    last_per_key,
    union_by_name,
    union_with_label,
)
from siltworks.plans.columns.isochrones import isochrone_series
from siltworks.plans.requests.recipes import RECIPES, share_scans
from siltworks.schema import PARTICLE_STATE_KEY, STORAGE_ORDER
from siltworks.session import cached, checkpointed, short_scans, run_concurrently
from siltworks.sinks.folders import Folder
from siltworks.sinks.output import OutputVersion, Output
from siltworks.sources.archive import UPDATED_PART, UPDATED_TABLES, Archive
from siltworks.sources.dumps import (
    EXTRACTION_ORDER,
    VARIABLE_TABLES,
    is_record,
    parse_dumps,
    select_variable_records,
)
from siltworks.sources.listings import LISTING_ORDER, parse_timestep_lines

INPUTS_SCHEMA = "run_id bigint, source string, mark bigint"
REJECTED_LINE_COLUMNS = ("run_id", "dump_id", "listing_id", "line_no", "reason", "line")


def refresh_archive_plots(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load pending listings and dumps, update every run's plots, and return a diff of the isochrones.

    `change` indicates whether the load `removed`, `added` or `kept` each point. See `refresh`.
    """
    archive = Archive(spark, data_dir)
    output = Output(spark, out_dir)
    before, _ = run_concurrently(
        spark,
        lambda: isochrone_series(archive, archive.runs("column")).points,
        lambda: refresh(archive, output),
    )
    after = output.part("consolidation").read("points", before.schema)
    change = F.when(F.count("*") > 1, "kept").otherwise(
        F.when(F.max("is_new"), "added").otherwise("removed")
    )
    all_points = union_by_name(
        before.withColumn("is_new", F.lit(False)),
        after.withColumn("is_new", F.lit(True)),
    )
    return all_points.groupBy(*before.columns).agg(change.alias("change"))


def refresh(archive: Archive, output: Output) -> DataFrame:
    """Incrementally update the tables and series in `output` from `archive`, without modifying `archive`.

    Reprocesses and returns only the affected runs: those with a new listing, a new dump or changed stored
    rows, plus the runs initialised from them. Each row records its source file, so a late-arriving older file
    does not overwrite newer data. Data quality issues are reported in `archive/failed_extractions`,
    `archive/rejected_lines` and each recipe's `absent_snapshots`.
    """
    done_output = output.part("done")
    fingerprints = checkpointed(_fingerprint_run_inputs(archive))
    inputs = fingerprints.drop("n_rows")
    pending_inputs = inputs.join(
        done_output.read("inputs", INPUTS_SCHEMA), inputs.columns, "anti"
    )
    changed_runs = Lookup(pending_inputs.select("run_id").distinct(), ["run_id"])
    if changed_runs.rows.isEmpty():
        return changed_runs.rows

    row_counts = _count_table_rows(fingerprints)
    with short_scans(
        *map(archive.table, VARIABLE_TABLES),
        most_rows=max(row_counts[name] for name in VARIABLE_TABLES),
    ):
        _load(
            archive,
            changed_runs,
            _count_table_rows(changed_runs.restrict(fingerprints)),
            output.part(UPDATED_PART),
        )
    updated_archive = Archive(archive.spark, output.folder)
    dependent_runs = updated_archive.table("runs").join(
        changed_runs.rows.toDF("init_run_id"), "init_run_id", "semi"
    )
    affected_runs = checkpointed(
        union_by_name(changed_runs.rows, dependent_runs.select("run_id")).distinct()
    )
    affected_archive = updated_archive.with_tables(
        runs=checkpointed(
            updated_archive.table("runs").join(affected_runs, "run_id", "semi")
        )
    )
    computations = share_scans(
        updated_archive,
        {name: affected_archive.runs(recipe.setup) for name, recipe in RECIPES.items()},
    )

    def refresh_recipe(name: str) -> None:
        with output.part(name).replace_runs(affected_runs) as version:
            RECIPES[name].write(computations[name](), version)

    run_concurrently(
        archive.spark, *(partial(refresh_recipe, name) for name in RECIPES)
    )
    with done_output.replace_runs(changed_runs.rows) as version:
        version.report("inputs", changed_runs.restrict(inputs))
    return affected_runs


def _fingerprint_run_inputs(archive: Archive) -> DataFrame:
    """Return each run's input fingerprints: its file ids, plus a content hash and row count per table."""

    def fingerprint_table(table: DataFrame) -> DataFrame:
        row_hashes = table.select("run_id", F.xxhash64(*table.columns).alias("hash"))
        fingerprint = F.xxhash64(wide_sum(F.col("hash")))
        return row_hashes.groupBy("run_id").agg(
            fingerprint.alias("mark"), F.count("*").alias("n_rows")
        )

    return union_with_label(
        "source",
        dumps=archive.table("dumps").select("run_id", F.col("dump_id").alias("mark")),
        listings=archive.table("listings").select(
            "run_id", F.col("listing_id").alias("mark")
        ),
        **{name: fingerprint_table(archive.table(name)) for name in UPDATED_TABLES},
    )


def _count_table_rows(fingerprints: DataFrame) -> Counter[str]:
    """Return the row count per table for the runs in `fingerprints`."""
    return Counter(
        dict(
            fingerprints.dropna(subset="n_rows")
            .groupBy("source")
            .sum("n_rows")
            .collect()
        )
    )


def _count_parsed_records(lines: DataFrame) -> Counter[str]:
    """Count the valid parsed records for each particle table."""
    table_by_variable = {variable: name for name, variable in VARIABLE_TABLES.items()}
    counts = (
        lines.filter(is_record() & F.col("var_name").isin(*table_by_variable))
        .groupBy("var_name")
        .count()
    )
    return Counter(
        {table_by_variable[variable]: count for variable, count in counts.collect()}
    )


def _load(
    archive: Archive, changed_runs: Lookup, archive_counts: Counter[str], target: Output
) -> None:
    dumps = changed_runs.restrict(archive.documents("dumps"))
    entries = parse_timestep_lines(changed_runs.restrict(archive.table("listings")))
    is_valid_entry = F.col("timestep").isNotNull() & F.col("sim_time").isNotNull()

    def upsert_rows(
        name: str,
        updates: DataFrame,
        n_updates: int,
        keys: list[str],
        source_order: tuple[str, ...],
    ) -> DataFrame:
        """Return the latest loaded row per key. Keys not loaded from any file use the current archive row."""
        archive_rows = changed_runs.restrict(archive.table(name))
        updates = updates.select(*archive_rows.columns, *source_order)
        existing_rows = changed_runs.restrict(target.read(name, updates.schema)).drop(
            "edition"
        )
        candidates = union_by_name(
            existing_rows, archive_rows.withColumn("is_given", F.lit(True)), updates
        )
        n_rows = (
            (existing_rows.count() if target.editions() else 0)
            + archive_counts[name]
            + n_updates
        )
        return last_per_key(
            repartition_by_key_range(candidates, keys, n_rows),
            keys,
            [*source_order, "is_given"],
        ).drop("is_given")

    def write_particles(
        version: OutputVersion, name: str, lines: DataFrame, n_records: int
    ) -> None:
        records = select_variable_records(lines, VARIABLE_TABLES[name])
        particles = upsert_rows(
            name, records, n_records, STORAGE_ORDER, EXTRACTION_ORDER
        )
        value_columns = particles.drop(*PARTICLE_STATE_KEY).columns
        version.table(
            name,
            particles.select(*PARTICLE_STATE_KEY, *value_columns),
            STORAGE_ORDER,
            ranged=True,
        )

    with cached(parse_dumps(dumps)) as lines, cached(entries), target.replace_runs(
        changed_runs.rows
    ) as version:
        folder = F.lit(Folder(archive.spark, archive.folder).full_path).alias("folder")
        version.report("origin", archive.spark.range(1, numPartitions=1).select(folder))
        version.report("runs", changed_runs.restrict(archive.table("runs")))
        # Counting materialises the cache. Otherwise, each concurrent write would parse the dumps again.
        record_counts = _count_parsed_records(lines)
        for name in VARIABLE_TABLES:
            version.in_background(
                partial(write_particles, version, name, lines, record_counts[name])
            )
        valid_entries = entries.filter(is_valid_entry)
        version.report(
            "timesteps",
            upsert_rows(
                "timesteps",
                valid_entries,
                valid_entries.count(),
                ["run_id", "timestep"],
                LISTING_ORDER,
            ),
        )
        version.report(
            "failed_extractions", dumps.filter(F.col("body").isNull()).drop("body")
        )
        rejected = union_by_name(
            lines.filter(~is_record()),
            entries.filter(~is_valid_entry).withColumn("reason", F.lit("bad_entry")),
        )
        version.report("rejected_lines", rejected.select(*REJECTED_LINE_COLUMNS))
