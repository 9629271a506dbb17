"""Versioned job output with atomic commits.

Each job execution writes a numbered version (`edition`) of its tables and commits it with a marker file:

    <folder>/<table>/edition=3/...
    <folder>/_editions/3.whole          or 3.partial, plus 3.replaced once fully superseded

Readers only see committed versions, so a job that fails midway has no visible effect and is safe to
rerun, and all tables in a version become visible atomically. Nothing is overwritten or deleted;
`Output.superseded` lists the versions that a retention policy can safely expire.
"""

import logging
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.operators.lookup import broadcast_if_small
from siltworks.operators.rows import empty_dataframe
from siltworks.session import get_checkpoint_dir
from siltworks.sinks.files import (
    dat_header,
    dat_line,
    write_files,
    write_shared_texts,
    write_texts,
)
from siltworks.sinks.folders import Folder

LOGGER = logging.getLogger(__name__)

STARTED = "started"
WHOLE = "whole"
PARTIAL = "partial"
REPLACED = "replaced"

# Tables partitioned by run store 2**RUN_BLOCK_BITS consecutive run IDs per partition.
RUN_BLOCK_BITS = 12
REPLACED_RUNS = "replaced_runs"


class OutputVersion:
    """Writer for the tables produced by a single job execution.

    Methods that return a DataFrame block until their write completes. Other writes run in the background,
    concurrently with the rest of the job, and are awaited before the version is committed.
    """

    def __init__(self, output: "Output", number: int, pool: ThreadPoolExecutor):
        self.number = number
        self._output = output
        self._pool = pool
        self._writes: list[Future] = []

    def path(self, name: str) -> str:
        """Return the directory of a table in this version."""
        return self._output.path(name, self.number)

    def table(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str] = (),
        folders: Sequence[str] = (),
        ranged: bool = False,
    ) -> DataFrame:
        """Write a Parquet table partitioned by the `folders` columns and return the stored rows.

        Sorting by `order` gives each file a narrow range of those columns, which enables data skipping
        while still letting a skewed value span as many files as needed.
        Set `ranged` if `df` is already range-partitioned, to sort within partitions and avoid a shuffle.
        """
        sort = df.sortWithinPartitions if ranged else df.orderBy
        sorted_df = sort(*folders, *order) if order else df
        sorted_df.write.partitionBy(*folders).parquet(self.path(name))
        return (
            df.sparkSession.read.schema(df.schema)
            .parquet(self.path(name))
            .select(*df.columns)
        )

    def table_by_run(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str],
        folders: Sequence[str] = (),
        ranged: bool = False,
    ) -> DataFrame:
        """Write a table partitioned by run block, so `Output.read_run` can read one run without a full scan.

        `order` sorts the rows within each run. If it is empty, the rows are written without a shuffle.
        """
        sort_cols = ["run_id", *order] if order else []
        return self.table(
            name, _with_run_block(df), sort_cols, [*folders, "run_block"], ranged
        ).drop("run_block")

    def report(self, name: str, df: DataFrame) -> None:
        """Write a diagnostic Parquet table, such as rejected input or missing snapshots."""
        self.in_background(lambda: df.write.parquet(self.path(name)))

    def dat(
        self,
        name: str,
        df: DataFrame,
        order: Sequence[str],
        partition_col: str = "run_id",
    ) -> None:
        """Write tab-separated `.dat` files with a header line, in one directory per value of `partition_col`."""
        columns = df.drop(partition_col).columns
        self.lines(
            name, df, dat_line(columns), order, dat_header(columns), partition_col
        )

    def lines(
        self,
        name: str,
        df: DataFrame,
        line: Column,
        order: Sequence[str],
        header: str = "",
        partition_col: str = "run_id",
    ) -> None:
        """Write one `line` per row verbatim to `.dat` files, using the same directory layout as `dat`."""
        folder = (
            F.concat(F.lit("run_id="), partition_col)
            if partition_col == "run_id"
            else F.col(partition_col)
        )
        self.in_background(
            lambda: write_texts(df, line, folder, order, self.path(name), header)
        )

    def shared_lines(
        self,
        name: str,
        blocks_df: DataFrame,
        block_refs_df: DataFrame,
        bundle_keys: Sequence[str],
        header: str,
    ) -> None:
        """Write `.dat` files from blocks of lines shared by many subdirectories. See `write_shared_texts`."""
        self.in_background(
            lambda: write_shared_texts(
                blocks_df, block_refs_df, bundle_keys, self.path(name), header
            )
        )

    def files(self, name: str, files_df: DataFrame) -> None:
        """Write the `content` of each row as a file at its relative `path`."""
        self.in_background(lambda: write_files(files_df, self.path(name)))

    def in_background(self, write_fn: Callable[[], object]) -> None:
        """Submit a background write that must succeed before the version is committed."""
        self._writes.append(
            self._pool.submit(inheritable_thread_target(self._output.spark)(write_fn))
        )

    def wait(self) -> None:
        """Wait for the background writes and raise the first failure."""
        for future in self._writes:
            future.result()


def _with_run_block(df: DataFrame) -> DataFrame:
    return df.withColumn("run_block", F.shiftright("run_id", RUN_BLOCK_BITS))


class _VersionMarkers:
    """Tracks the `started` and `current` versions based on their marker files."""

    def __init__(self, marker_names: Iterable[str]):
        self.started: list[int] = []
        self.current: set[int] = set()
        markers = (name.partition(".") for name in marker_names)
        for number, marker_type in sorted(
            (int(number), marker_type)
            for number, _, marker_type in markers
            if number.isdigit()
        ):
            self.note(number, marker_type)

    def note(self, number: int, marker_type: str) -> None:
        if marker_type == STARTED:
            self.started.append(number)
        elif marker_type == WHOLE:
            self.current = {number}
        elif marker_type == PARTIAL:
            self.current.add(number)
        elif marker_type == REPLACED:
            self.current.discard(number)


class Output:
    """Reads and writes the versions under `folder`, which defaults to a new subdirectory of the checkpoint directory.

    A `sole_writer`, such as a stream, lists the markers once and then tracks them in memory.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, sole_writer: bool = False
    ):
        self.spark = spark
        self.folder = str(
            folder or f"{get_checkpoint_dir(spark)}/output-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._markers = Folder(spark, f"{self.folder}/_editions")
        self._known = _VersionMarkers(self._markers.names()) if sole_writer else None

    def part(self, name: str) -> "Output":
        """Return an `Output` for a subdirectory whose versions are committed independently."""
        return Output(
            self.spark, f"{self.folder}/{name}", sole_writer=self._known is not None
        )

    def path(self, name: str, version: int) -> str:
        """Return the directory of a table in the given version."""
        return f"{self.folder}/{name}/edition={version}"

    def latest(self, name: str) -> str:
        """Return the directory of the latest committed version of a table, model or set of files."""
        paths = self._paths(name)
        if not paths:
            raise FileNotFoundError(f"{self.folder} has no committed {name!r}.")
        return paths[-1]

    @contextmanager
    def replace(self) -> Iterator[OutputVersion]:
        """Write a version that replaces all previous versions."""
        with self._edition(WHOLE) as version:
            yield version

    @contextmanager
    def append(self) -> Iterator[OutputVersion]:
        """Write a version that appends to the existing rows."""
        with self._edition(PARTIAL) as version:
            yield version

    @contextmanager
    def replace_runs(self, runs_df: DataFrame) -> Iterator[OutputVersion]:
        """Write a version that replaces only the runs in `runs_df`, including those for which no new rows are written.

        A previous version written this way is retired once all of its runs have been replaced.
        """
        with self._edition(PARTIAL) as version:
            version.report(REPLACED_RUNS, runs_df.select("run_id").distinct())
            yield version
        if previous_versions := set(self._having(REPLACED_RUNS)) - {version.number}:
            active_version_rows = (
                self._latest_replacements().select("replaced_in").distinct().collect()
            )
            self.retire(
                previous_versions - {row.replaced_in for row in active_version_rows}
            )

    def retire(self, versions: Iterable[int]) -> None:
        """Mark appended versions as replaced once later versions have fully superseded them."""
        for number in versions:
            self._mark(number, REPLACED)

    @contextmanager
    def _edition(self, marker_type: str) -> Iterator[OutputVersion]:
        number = max(self._state().started[-1:], default=0) + 1
        self._mark(number, STARTED)
        with ThreadPoolExecutor() as pool:
            version = OutputVersion(self, number, pool)
            yield version
            version.wait()
        self._mark(number, marker_type)
        LOGGER.info("Committed edition %d in %s", number, self.folder)

    def editions(self) -> list[int]:
        """Return the versions that make up the current tables, oldest first."""
        return sorted(self._state().current)

    def superseded(self) -> list[int]:
        """Return the replaced and abandoned versions, which readers no longer use."""
        state = self._state()
        latest_version = max(state.current, default=0)
        return [
            number
            for number in state.started
            if number < latest_version and number not in state.current
        ]

    def _state(self) -> _VersionMarkers:
        return self._known or _VersionMarkers(self._markers.names())

    def _mark(self, number: int, marker_type: str) -> None:
        self._markers.create_marker(f"{number}.{marker_type}")
        if self._known:
            self._known.note(number, marker_type)

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows of a Parquet table, with each row's version in the `edition` column.

        `schema` is required if the table may be empty or not yet written.
        """
        return self._current(self._load(name, "parquet", schema))

    def read_run(self, name: str, run_id: int) -> DataFrame:
        """Read the current rows of one run from a table written by `OutputVersion.table_by_run`."""
        run_block_df = self.read(name).filter(
            F.col("run_block") == run_id >> RUN_BLOCK_BITS
        )
        return run_block_df.filter(F.col("run_id") == run_id).drop("run_block")

    def text_folder(self, name: str, run_id: int) -> str:
        """Return the directory of a run's current `.dat` files, as written by the latest `replace_runs` for that run."""
        latest_replacement = (
            self._latest_replacements().filter(F.col("replaced_id") == run_id).first()
        )
        folder = f"{self.path(name, latest_replacement.replaced_in) if latest_replacement else self.latest(name)}/run_id={run_id}"
        if not Folder(self.spark, folder).exists():
            raise FileNotFoundError(f"{self.folder} has no {name!r} of run {run_id}.")
        return folder

    def read_dat(self, name: str, schema: StructType | str) -> DataFrame:
        """Read the current rows of a table stored as `.dat` files."""
        return self._current(self._load(name, "csv", schema, sep="\t", header="true"))

    def _current(self, df: DataFrame) -> DataFrame:
        if (
            "run_id" not in df.columns
            or len(self.editions()) < 2
            or not self._having(REPLACED_RUNS)
        ):
            return df
        is_stale = (F.col("run_id") == F.col("replaced_id")) & (
            F.col("edition") < F.col("replaced_in")
        )
        return df.join(
            broadcast_if_small(self._latest_replacements()), is_stale, "anti"
        )

    def _latest_replacements(self) -> DataFrame:
        replaced_runs_df = self._load(REPLACED_RUNS, "parquet", "run_id bigint")
        return replaced_runs_df.groupBy(F.col("run_id").alias("replaced_id")).agg(
            F.max("edition").alias("replaced_in")
        )

    def _load(
        self,
        name: str,
        file_format: str,
        schema: StructType | str | None,
        **options: str,
    ) -> DataFrame:
        paths = self._paths(name)
        if paths:
            df = self.spark.read.load(
                paths, file_format, schema, basePath=f"{self.folder}/{name}", **options
            )
        elif schema is not None:
            df = empty_dataframe(self.spark, schema)
        else:
            raise FileNotFoundError(f"{self.folder} has no committed table {name!r}.")
        # Spark cannot infer the partition column when there are no files.
        return df if "edition" in df.columns else df.withColumn("edition", F.lit(0))

    def _paths(self, name: str) -> list[str]:
        return [self.path(name, number) for number in self._having(name)]

    def _having(self, name: str) -> list[int]:
        table_dir = Folder(self.spark, f"{self.folder}/{name}")
        return (
            [number for number in self.editions() if table_dir.has(f"edition={number}")]
            if table_dir.exists()
            else []
        )
