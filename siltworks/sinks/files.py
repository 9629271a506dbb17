"""Write text files with exact file names for programs that cannot read tables."""

import posixpath
from collections.abc import Iterable, Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from siltworks.operators.lookup import broadcast_if_small
from siltworks.session import checkpointed, get_parallelism
from siltworks.sinks.folders import Folder

MAX_FILENAME_BYTES = 255
MIN_LINES_PER_TASK = 2000
# A bundle's output files are split into shards that each write roughly this many block copies.
COPIES_PER_SHARD = 4096


def safe_name(name: Column) -> Column:
    """Sanitize a name from the data into a single path component, preventing path traversal.

    Valid names are unchanged. A name that a file system would reject or interpret as a path is reduced
    to safe characters and prefixed with a hash to avoid collisions.
    """
    is_unsafe = name.rlike(r"[/\\\x00]|\A\.{0,2}\z") | (
        F.octet_length(name) > MAX_FILENAME_BYTES
    )
    sanitized_suffix = F.right(
        F.regexp_replace(name, "[^A-Za-z0-9._-]", "_"), F.lit(MAX_FILENAME_BYTES // 2)
    )
    return F.when(is_unsafe, F.concat_ws("-", F.md5(name), sanitized_suffix)).otherwise(
        name
    )


def dat_line(columns: Sequence[str]) -> Column:
    """Format a row as a tab-separated line, with nulls as empty fields."""
    return F.concat_ws(
        "\t",
        *(F.coalesce(F.col(column).cast("string"), F.lit("")) for column in columns),
    )


def dat_header(columns: Sequence[str]) -> str:
    """Return the header line for rows formatted by `dat_line`."""
    return "\t".join(columns) + "\n"


def write_files(files_df: DataFrame, out_dir: str) -> None:
    """Write the `content` of each row to its relative `path` as UTF-8. Paths must be distinct."""
    partitioned_df = files_df.select("path", "content").repartition(
        get_parallelism(files_df.sparkSession), "path"
    )
    _write_chunks(partitioned_df.sortWithinPartitions("path"), out_dir)


def write_texts(
    df: DataFrame,
    line: Column,
    subdir: Column,
    order: Sequence[str],
    out_dir: str,
    header: str = "",
) -> None:
    """Write one `line` per row to `<subdir>/part-<n>.dat`, starting each file with `header`.

    Lines in each subdirectory are sorted by `order`. Large outputs are split across tasks into consecutive part files.
    `df` is evaluated more than once, so it should already be materialized.
    """
    lines_df = df.select(
        subdir.alias("_by"), *order, F.concat(line, F.lit("\n")).alias("content")
    )
    num_partitions = min(
        get_parallelism(df.sparkSession), df.count() // MIN_LINES_PER_TASK + 1
    )
    partitioned_df = lines_df.repartitionByRange(num_partitions, "_by", *order)
    path = _part_path("_by", F.spark_partition_id())
    _write_chunks(
        partitioned_df.sortWithinPartitions("_by", *order).select(
            path.alias("path"), "content"
        ),
        out_dir,
        header,
    )


def write_shared_texts(
    blocks_df: DataFrame,
    block_refs_df: DataFrame,
    bundle_keys: Sequence[str],
    out_dir: str,
    header: str,
) -> None:
    """Write the `text` of each `block` to every `subfolder` that references it in `block_refs_df`.

    In both DataFrames, `bundle_keys` identifies a bundle: a range of consecutive blocks that fits in a task's memory.
    Each subdirectory gets one part file per bundle, named as in `write_texts`, with its blocks in order. File paths
    are cogrouped with the text, so per-file copies are only made at write time. Hot bundles are sharded across tasks.
    """
    part_number = (
        F.row_number().over(Window.partitionBy("subfolder").orderBy(*bundle_keys)) - 1
    )
    files_df = checkpointed(
        block_refs_df.groupBy("subfolder", *bundle_keys)
        .agg(F.sort_array(F.collect_list("block")).alias("blocks"))
        .select(
            *bundle_keys, _part_path("subfolder", part_number).alias("path"), "blocks"
        )
    )
    shard_counts_df = broadcast_if_small(
        files_df.groupBy(*bundle_keys).agg(
            F.ceil(F.sum(F.size("blocks")) / COPIES_PER_SHARD).alias("n_shares")
        )
    )
    uri = Folder(blocks_df.sparkSession, out_dir).arrow_uri

    def group_by_shard(df: DataFrame, shard_id: Column) -> GroupedData:
        sharded_df = df.join(shard_counts_df, list(bundle_keys)).select(
            *df.columns, shard_id.alias("share")
        )
        return sharded_df.repartition(
            get_parallelism(df.sparkSession), *bundle_keys, "share"
        ).groupBy(*bundle_keys, "share")

    def write_shard(shard_files: pa.Table, shard_blocks: pa.Table) -> pa.Table:
        file_system, root = fs.FileSystem.from_uri(uri)
        content_by_block = dict(
            zip(shard_blocks["block"].to_pylist(), shard_blocks["content"])
        )
        for path, block_ids in zip(
            shard_files["path"].to_pylist(), shard_files["blocks"].to_pylist()
        ):
            _write_file_atomically(
                file_system,
                posixpath.join(root, path),
                header,
                (content_by_block[block_id] for block_id in block_ids),
            )
        return shard_files.select(["path"])

    contents_df = blocks_df.select(
        *bundle_keys, "block", F.concat("text", F.lit("\n")).alias("content")
    )
    file_shard_id = F.pmod(F.xxhash64("path"), F.col("n_shares"))
    all_shard_ids = F.explode(F.sequence(F.lit(0), F.col("n_shares") - 1))
    cogrouped_shards = group_by_shard(files_df, file_shard_id).cogroup(
        group_by_shard(contents_df, all_shard_ids)
    )
    cogrouped_shards.applyInArrow(write_shard, "path string").write.format("noop").mode(
        "append"
    ).save()


def _part_path(subdir_col: str, part_number: Column) -> Column:
    return F.concat(
        subdir_col, F.lit("/part-"), F.lpad(part_number, 7, "0"), F.lit(".dat")
    )


def _write_chunks(chunks_df: DataFrame, out_dir: str, header: str = "") -> None:
    """Write the `content` of consecutive rows with the same `path` to that file. Each task writes its own files."""
    uri = Folder(chunks_df.sparkSession, out_dir).arrow_uri

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for path, chunks in groupby(_concat_by_path(batches), itemgetter(0)):
            _write_file_atomically(
                file_system,
                posixpath.join(root, path),
                header,
                map(itemgetter(1), chunks),
            )
        return iter(())

    chunks_df.mapInArrow(write_partition, chunks_df.schema).write.format("noop").mode(
        "append"
    ).save()


def _write_file_atomically(
    file_system: fs.FileSystem,
    target_path: str,
    header: str,
    chunks: Iterable[pa.Scalar],
) -> None:
    """Write to a temporary file and rename it, so a failed or retried task attempt cannot corrupt another's output."""
    temp_path = posixpath.join(
        posixpath.dirname(target_path), f".attempt-{TaskContext.get().taskAttemptId()}"
    )
    file_system.create_dir(posixpath.dirname(target_path))
    with file_system.open_output_stream(temp_path) as file:
        file.write(header.encode())
        for chunk in chunks:
            file.write(chunk.as_buffer())
    file_system.move(temp_path, target_path)


def _concat_by_path(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Scalar]]:
    """Yield the path and concatenated content for each group of consecutive rows in a batch that share a path."""
    for batch in batches:
        paths = pc.run_end_encode(batch["path"])
        content = batch["content"]
        grouped_content = pa.ListArray.from_arrays(
            [0, *paths.run_ends.to_pylist()], content
        )
        yield from zip(
            paths.values.to_pylist(),
            pc.binary_join(grouped_content, pa.scalar("", content.type)),
        )
