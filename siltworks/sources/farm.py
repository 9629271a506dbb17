"""Read a simulation farm's suite directories in place, at any depth below a root directory.

suite/clay.ups                        an input file
suite/clay.log                        the log of its latest run
suite/clay.uda.000/index.xml          a run, named by the input's filebase and a launch number
suite/clay.uda.000/timesteps.txt      an archive tool listing, like variables.txt
suite/clay.uda.000/p.x.120.dat        a particle variable, extracted at timestep 120
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.numbers import to_integer
from siltworks.functions.paths import (
    INPUT_SUFFIX,
    LOG_SUFFIX,
    is_archive_name,
    is_input_file,
    basename,
    parent_folder,
)
from siltworks.functions.text import remove_suffix
from siltworks.operators.rows import last_per_key
from siltworks.sources.files import as_dumps, as_listings, as_log_lines, as_specs
from siltworks.sources.specs import first_value, readable_specs
from siltworks.sources.tree import FileTree

LISTING_NAME_PATTERN = r"(timesteps|variables)\.txt"
DUMP_NAME_PATTERN = r"(p\..*)\.(\d+)\.dat"
LAUNCH_NUMBER_PATTERN = r"\.\d+\z"


class Farm:
    """Reads the files currently under `folder` into DataFrames modeled on the archive tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self._tree = FileTree(spark, folder)
        self._files = self._tree.files()

    def specs(self) -> DataFrame:
        """Read all input files."""
        return as_specs(
            self._tree.with_content(self._files.filter(is_input_file(F.col("path"))))
        )

    def listings(self) -> DataFrame:
        """Read the listings of all runs."""
        kind = remove_suffix(basename(F.col("path")), ".txt")
        return as_listings(
            self._tree.with_content(
                self._files_of_runs(LISTING_NAME_PATTERN).withColumn("kind", kind)
            )
        )

    def dumps(self) -> DataFrame:
        """Read the variable dumps of all runs."""
        var_name, timestep = (
            F.regexp_extract(basename(F.col("path")), DUMP_NAME_PATTERN, group)
            for group in (1, 2)
        )
        filename_columns = {
            "var_name": var_name,
            "timestep": to_integer(timestep, "int"),
        }
        files = (
            self._files_of_runs(DUMP_NAME_PATTERN)
            .withColumns(filename_columns)
            .dropna(subset=["timestep"])
        )
        return as_dumps(self._tree.with_content(files))

    def runs(self, specs: DataFrame) -> DataFrame:
        """Return the result archives, each left-joined to the latest spec with the same folder and filebase."""
        run_path = parent_folder(F.col("path"))
        runs = (
            self._files_of_runs(
                rf"index\.xml|{LISTING_NAME_PATTERN}|{DUMP_NAME_PATTERN}"
            )
            .groupBy(
                "run_id",
                parent_folder(run_path).alias("folder"),
                basename(run_path).alias("dir_name"),
            )
            .agg(F.min("modified_at").alias("started_at"))
            .withColumn(
                "filebase", F.regexp_replace("dir_name", LAUNCH_NUMBER_PATTERN, "")
            )
        )
        join_keys = ["folder", "filebase"]
        order_by = ["modified_at", "spec_id"]
        candidate_specs = readable_specs(specs, ["filebase"]).select(
            "folder", first_value("filebase").alias("filebase"), *order_by
        )
        return runs.join(
            last_per_key(candidate_specs, join_keys, order_by), join_keys, "left"
        ).drop("filebase", "modified_at")

    def log_lines(self, runs: DataFrame) -> DataFrame:
        """Read log lines and assign them to their spec's latest run, since each launch overwrites the log."""
        latest_runs = last_per_key(
            runs.select("spec_id", "dir_name", "run_id"), ["spec_id"], ["dir_name"]
        )
        input_path = F.concat(
            remove_suffix(F.col("path"), LOG_SUFFIX), F.lit(INPUT_SUFFIX)
        )
        logs = self._files.filter(F.col("path").endswith(LOG_SUFFIX)).withColumn(
            "spec_id", F.xxhash64(input_path)
        )
        return as_log_lines(
            self._tree.lines(
                logs.join(latest_runs, "spec_id").select("run_id", "location", "length")
            )
        )

    def _files_of_runs(self, name_pattern: str) -> DataFrame:
        run_path = parent_folder(F.col("path"))
        is_matching_file = basename(F.col("path")).rlike(
            rf"\A(?:{name_pattern})\z"
        ) & is_archive_name(basename(run_path))
        return self._files.filter(is_matching_file).withColumn(
            "run_id", F.xxhash64(run_path).bitwiseAND(2**63 - 1)
        )
