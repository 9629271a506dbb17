"""DataFrame helpers for deduplication, upserts, repeating rows and splitting text into lines."""

from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from siltworks.functions.structs import named_struct
from siltworks.functions.text import split_raw_lines, remove_suffix
from siltworks.session import get_parallelism, estimate_partition_count


def union_by_name(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_with_label(label: str, **dfs: DataFrame) -> DataFrame:
    """Union the named DataFrames, recording each row's source name in the column `label`."""
    return union_by_name(
        *(df.withColumn(label, F.lit(name)) for name, df in dfs.items())
    )


def empty_dataframe(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer knows is empty and can prune from unions and joins."""
    return spark.createDataFrame([], schema).limit(0)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key according to `order_by`, aggregating map-side before the shuffle."""
    return _one_per_key(df, keys, order_by, F.min_by)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the last row per key according to `order_by` (last write wins)."""
    return _one_per_key(df, keys, order_by, F.max_by)


def _one_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    agg_func: Callable,
) -> DataFrame:
    value_cols = df.drop(*keys).columns
    grouped = df.groupBy(*keys)
    if len(order_by) == 1:
        # Avoiding structs lets Spark use hash aggregation for numeric columns, with no sort.
        return grouped.agg(
            *(agg_func(name, order_by[0]).alias(name) for name in value_cols)
        )
    return grouped.agg(
        agg_func(F.struct(*value_cols), F.struct(*order_by)).alias("_row")
    ).select(*keys, "_row.*")


def upsert(
    target_df: DataFrame, updates_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row per key, with the non-key columns of `target_df` in the structs `old`, `new` and `merged`.

    `old` or `new` is null if the key is missing from that side. `merged` is `new` if present, otherwise `old`.
    Within each input, rows with the same key must be identical. A single aggregation deduplicates and joins them.
    """
    value_cols = target_df.drop(*keys).columns
    is_new = F.col("_is_new")

    def aggregate_side(side_filter: Column) -> Column:
        row = named_struct(
            **{name: F.max(F.when(side_filter, F.col(name))) for name in value_cols}
        )
        return F.when(F.max(side_filter), row)

    unioned_df = union_by_name(
        target_df.withColumn("_is_new", F.lit(False)),
        updates_df.withColumn("_is_new", F.lit(True)),
    )
    joined_df = unioned_df.groupBy(*keys).agg(
        aggregate_side(~is_new).alias("old"), aggregate_side(is_new).alias("new")
    )
    return joined_df.withColumn("merged", F.coalesce("new", "old"))


def prevent_broadcast(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to a DataFrame that was exploded or parsed from a much smaller source.

    Spark would estimate its size from that source and might broadcast it regardless of its actual size.
    """
    return df.hint("merge")


def repartition_by_key_range(
    df: DataFrame, keys: Sequence[str], n_rows: int | None = None
) -> DataFrame:
    """Range-partition by `keys` so that each partition fits in a task's memory.

    Aggregations and windows on these keys, or a superset, need no further shuffle, nor does writing a table in
    key order. The input is scanned more than once, so it should be materialized. Evaluate the result within
    `short_scans` to also bound the size of the tasks before the shuffle. Pass `n_rows` to skip the scan that
    counts the rows.
    """
    return df.repartitionByRange(estimate_partition_count(df, n_rows), *keys)


def repeat_rows(
    df: DataFrame, count: Column, index_col: str, block_size: int = 1024
) -> DataFrame:
    """Repeat each row `count` times, with a zero-based index in `index_col`.

    Indices are repartitioned in blocks, so a row with a very large count is exploded across many tasks.
    """
    block_starts = F.sequence(
        F.lit(0).cast("bigint"), F.col("_count") - 1, F.lit(block_size)
    )
    blocks = (
        df.withColumn("_count", count)
        .filter(F.col("_count") > 0)
        .withColumn("_start", F.explode(block_starts))
    )
    indices = F.sequence(
        "_start", F.least(F.col("_start") + block_size, F.col("_count")) - 1
    )
    partitioned_df = blocks.repartition(get_parallelism(df.sparkSession))
    return partitioned_df.withColumn(index_col, F.explode(indices)).drop(
        "_count", "_start"
    )


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that downstream filters do not re-evaluate them.

    Predicate pushdown moves a filter below a projection by inlining the projected expressions,
    once per reference. A generator acts as a barrier to this optimization.
    """
    return df.select("*", F.inline(F.array(named_struct(**columns))))


def split_lines(df: DataFrame, text_col: str = "body") -> DataFrame:
    """Replace a text column with one row per `line` and a one-based `line_no`. Handles both LF and CRLF."""
    lines = df.select(
        "*", F.posexplode(split_raw_lines(F.col(text_col))).alias("line_no", "line")
    ).drop(text_col)
    return lines.withColumns(
        {"line_no": F.col("line_no") + 1, "line": remove_suffix(F.col("line"), "\r")}
    )
