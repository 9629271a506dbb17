"""Reader for the archive: a directory with one Parquet table per record type, named `<table>.parquet`.

The output directory of `refresh_archive_plots` can also be opened as an archive. Tables that it
does not contain are read from the source archive.
"""

from copy import copy

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.schema import SCHEMAS
from siltworks.session import enable_skew_handling
from siltworks.sinks.folders import Folder
from siltworks.sinks.output import Output

UPDATED_PART = "archive"
UPDATED_TABLES = ("runs", "timesteps", "positions", "pressures", "stresses")


def ensure_read_parallelism(df: DataFrame, path: str) -> DataFrame:
    """Repartition `df` by its first column if its source `path` has fewer files than there are cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df
        if Folder(df.sparkSession, path).has_files(num_cores)
        else df.repartition(num_cores, df.columns[0])
    )


class Archive:
    """Reads the tables under `folder` with their declared schemas. A table is a file or a directory."""

    def __init__(self, spark: SparkSession, folder: str):
        enable_skew_handling(spark)
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._substitutes: dict[str, DataFrame] = {}
        if (updated_output := Output(spark, self.folder).part(UPDATED_PART)).editions():
            self._substitutes = {
                name: updated_output.read(name, SCHEMAS[name]).drop("edition")
                for name in UPDATED_TABLES
            }
            self.folder = (
                spark.read.parquet(updated_output.latest("origin")).first().folder
            )

    def with_tables(self, **tables: DataFrame) -> "Archive":
        """Return a copy of the archive with the given tables overridden."""
        archive_copy = copy(self)
        archive_copy._substitutes = self._substitutes | tables
        return archive_copy

    def path(self, name: str) -> str:
        """Return the table's path."""
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the table as stored, without deduplication."""
        if name in self._substitutes:
            return self._substitutes[name]
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def documents(self, name: str) -> DataFrame:
        """Read a table that is expensive to parse, repartitioning across all cores if it has too few files."""
        return (
            self.table(name)
            if name in self._substitutes
            else ensure_read_parallelism(self.table(name), self.path(name))
        )

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a streaming file source."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The file source only accepts a single file through a glob pattern, hence the braces.
        return reader.parquet(f"{self.folder}/{{{name}}}.parquet")

    def runs(self, setup: str) -> DataFrame:
        """Return the runs for one laboratory setup: `beam`, `column` or `oedometer`."""
        return self.table("runs").filter(F.col("setup") == setup)
