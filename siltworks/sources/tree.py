"""List and read raw files on the executors.

Spark's built-in readers skip empty files and names that start with `.` or `_`. This module returns
a row for every file, regardless of size or name, so that jobs can load or report it.
"""

import io
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from siltworks.operators.rows import union_by_name
from siltworks.session import checkpointed, get_parallelism
from siltworks.sinks.folders import Folder

BLOCK_BYTES, READ_BYTES = 2**23, 2**20
ENTRY_SCHEMA = pa.schema(
    {
        "location": pa.string(),
        "is_folder": pa.bool_(),
        "length": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
    }
)


class FileTree:
    """A single file or a directory tree on any file system that Arrow supports."""

    def __init__(self, spark: SparkSession, path: str):
        root = Folder(spark, str(path))
        if not root.exists():
            raise FileNotFoundError(f"{path} does not exist.")
        self.spark = spark
        self._uri = root.arrow_uri
        self._path = root.full_path.removeprefix("file:").removeprefix("//").rstrip("/")

    def files(self, recursive: bool = True) -> DataFrame:
        """List each file's `path`, `length`, `modified_at` and `location` relative to the root.

        Directories at the same depth are listed in parallel.
        """
        uri = self._uri

        def list_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            for location in (
                location
                for batch in batches
                for location in batch["location"].to_pylist()
            ):
                entries = [file_system.get_file_info(root + location)]
                if not entries[0].is_file:
                    entries = file_system.get_file_info(
                        fs.FileSelector(root + location)
                    )
                rows = [
                    (
                        entry.path.removeprefix(root),
                        not entry.is_file,
                        entry.size,
                        entry.mtime,
                    )
                    for entry in entries
                ]
                yield pa.RecordBatch.from_pylist(
                    [dict(zip(ENTRY_SCHEMA.names, row)) for row in rows], ENTRY_SCHEMA
                )

        pending_dirs = self.spark.range(1, numPartitions=1).select(
            F.lit("").alias("location")
        )
        entries_by_depth = []
        while not entries_by_depth or (recursive and not pending_dirs.isEmpty()):
            entries_by_depth.append(
                checkpointed(
                    pending_dirs.mapInArrow(
                        list_entries, from_arrow_schema(ENTRY_SCHEMA)
                    )
                )
            )
            pending_dirs = (
                entries_by_depth[-1]
                .where("is_folder")
                .repartition(get_parallelism(self.spark))
            )
        files = (
            union_by_name(*entries_by_depth)
            .where(~F.col("is_folder"))
            .drop("is_folder")
        )
        return files.withColumn("path", F.concat(F.lit(self._path), "location"))

    def with_content(self, files: DataFrame) -> DataFrame:
        """Read each listed file in full into a binary `content` column."""
        uri = self._uri

        def read_content(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            for file_row in _split_into_single_row_batches(batches):
                with file_system.open_input_file(
                    root + file_row["location"][0].as_py()
                ) as reader:
                    yield file_row.append_column(
                        "content", pa.array([reader.read()], pa.binary())
                    )

        return self._dealt(files).mapInArrow(
            read_content, StructType(files.schema.fields[:]).add("content", "binary")
        )

    def lines(self, files: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
        """Read the listed files into one row per `line`, with its starting byte `offset`. Handles LF and CRLF.

        Large files are split into blocks across tasks. Each task reads the lines that start within its blocks.
        """
        uri = self._uri

        def read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_system, root = fs.FileSystem.from_uri(uri)
            for block in _split_into_single_row_batches(batches):
                location = block["location"][0].as_py()
                start = block["start"][0].as_py()
                with io.BufferedReader(
                    file_system.open_input_file(root + location), READ_BYTES
                ) as reader:
                    lines = dict(
                        _read_lines_in_byte_range(reader, start, start + block_bytes)
                    )
                output_batch = block.drop_columns("start").take(
                    pa.repeat(0, len(lines))
                )
                output_batch = output_batch.append_column(
                    "offset", pa.array(lines.keys(), pa.int64())
                )
                yield output_batch.append_column(
                    "line", pa.array(lines.values(), pa.binary())
                )

        blocks = files.withColumn(
            "start", F.explode(F.sequence(F.lit(0), "length", F.lit(block_bytes)))
        )
        schema = (
            StructType(files.schema.fields[:])
            .add("offset", "long")
            .add("line", "binary")
        )
        return self._dealt(blocks).mapInArrow(read_blocks, schema)

    def _dealt(self, df: DataFrame) -> DataFrame:
        return df.repartition(get_parallelism(self.spark))


def _split_into_single_row_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    return (batch.slice(index, 1) for batch in batches for index in range(len(batch)))


def _read_lines_in_byte_range(
    reader: io.BufferedReader, start: int, stop: int
) -> Iterator[tuple[int, bytes]]:
    offset = reader.seek(start - 1) + len(reader.readline()) if start else 0
    while offset < stop and (line := reader.readline()):
        yield offset, line.removesuffix(b"\n").removesuffix(b"\r")
        offset += len(line)
