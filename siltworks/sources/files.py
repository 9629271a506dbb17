"""Read raw files into DataFrames matching the archive table schemas.

IDs are path hashes, so they are stable across reads. Empty and hidden files are included.
Only Hadoop's checksum sidecar files are skipped.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from siltworks.functions.paths import is_input_file, basename, parent_folder
from siltworks.operators.ordered import count_preceding, scan_groups
from siltworks.sources.tree import BLOCK_BYTES, FileTree

CHECKSUM_FILE_PATTERN = r"/\.[^/]*\.crc\z"


def read_spec_files(spark: SparkSession, path: str) -> DataFrame:
    """Read one input file, or those directly in a directory, as `specs`. Subdirectories are separate suites."""
    tree = FileTree(spark, path)
    return as_specs(
        tree.with_content(
            tree.files(recursive=False).filter(is_input_file(F.col("path")))
        )
    )


def read_dump_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read text dumps under `run_id=<id>/var_name=<name>/timestep=<step>/` as `dumps`."""
    tree = FileTree(spark, base_dir)
    return as_dumps(
        tree.with_content(
            _discover_partitioned_files(
                tree, run_id="bigint", var_name="string", timestep="int"
            )
        )
    )


def read_listing_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Read the archive tool's output under `run_id=<id>/kind=<timesteps or variables>/` as `listings`."""
    tree = FileTree(spark, base_dir)
    return as_listings(
        tree.with_content(
            _discover_partitioned_files(tree, run_id="bigint", kind="string")
        )
    )


def read_log_files(
    spark: SparkSession, base_dir: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Read logs under `run_id=<id>/` as `log_lines`."""
    tree = FileTree(spark, base_dir)
    return as_log_lines(
        tree.lines(_discover_partitioned_files(tree, run_id="bigint"), block_bytes)
    )


def _discover_partitioned_files(tree: FileTree, **partition_types: str) -> DataFrame:
    """List files with a `<name>=<value>` directory for every partition key, adding the values as columns."""
    partition_columns = {
        name: F.regexp_substr("location", F.lit(f"(?<=/{name}=)[^/]+(?=/)")).try_cast(
            dtype
        )
        for name, dtype in partition_types.items()
    }
    return (
        tree.files()
        .filter(~F.col("path").rlike(CHECKSUM_FILE_PATTERN))
        .withColumns(partition_columns)
        .dropna(subset=list(partition_types))
    )


def as_specs(files: DataFrame) -> DataFrame:
    """Convert files with `content` to the `specs` schema."""
    return files.select(
        F.xxhash64("path").alias("spec_id"),
        parent_folder(F.col("path")).alias("folder"),
        basename(F.col("path")).alias("file_name"),
        "modified_at",
        F.col("content").alias("xml_bytes"),
    )


def as_dumps(files: DataFrame) -> DataFrame:
    """Convert files with `content`, `run_id`, `var_name` and `timestep` to the `dumps` schema.

    A file re-extracted to the same path gets a new dump ID. An empty file indicates a failed
    extraction, so its body is null.
    """
    return files.select(
        F.xxhash64("path", "modified_at").alias("dump_id"),
        "run_id",
        "var_name",
        "timestep",
        F.col("modified_at").alias("extracted_at"),
        F.when(F.length("content") > 0, _as_text("content")).alias("body"),
    )


def as_listings(files: DataFrame) -> DataFrame:
    """Convert files with `content`, `run_id` and `kind` to the `listings` schema."""
    return files.select(
        F.xxhash64("path", "modified_at").alias("listing_id"),
        "run_id",
        "kind",
        F.col("modified_at").alias("listed_at"),
        _as_text("content").alias("body"),
    )


def as_log_lines(lines: DataFrame) -> DataFrame:
    """Convert lines to the `log_lines` schema, numbered per `run_id` in file path and offset order.

    Plain-text logs have no timestamps, so `logged_at` is null.
    """
    lines_with_offsets = lines.select("run_id", "location", "offset", "line")
    return scan_groups(
        lines_with_offsets,
        ["run_id"],
        ["location", "offset"],
        n_before=count_preceding(),
    ).select(
        "run_id",
        (F.col("n_before") + 1).alias("line_no"),
        F.lit(None).cast("timestamp").alias("logged_at"),
        _as_text("line").alias("message"),
    )


def _as_text(column: str) -> Column:
    return F.make_valid_utf8(F.col(column).cast("string"))
