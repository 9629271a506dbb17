"""Skew-tolerant row numbers, running totals and nearest non-null values for groups too large for one task.

A standard window sorts each group in a single task, and one run can account for a third of a table.
This module splits each group into slices along its sort order. One window runs within each slice,
a second runs over one summary row per slice, and a join adds the carry-in from the other slices.
The result is the same as that of the standard window.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.numbers import integer_divide
from siltworks.session import checkpointed

SLICE_COLUMN = "_slice"
IDS_PER_SLICE = 65536


def id_slices(id_col: Column) -> Column:
    """Map an integer sort key to a slice ID. If the key is unique, each slice has at most `IDS_PER_SLICE` rows."""
    return integer_divide(id_col, IDS_PER_SLICE)


@dataclass(frozen=True)
class Scan:
    """An exclusive scan over the preceding or following rows: a running sum or the nearest non-null value."""

    value: Column
    summed: bool = False
    backward: bool = False

    def within(
        self, name: str, partition_by: Sequence[str], order_by: Sequence[str]
    ) -> Column:
        """Aggregate column `name` over the preceding rows, or over the following rows for a backward scan."""
        direction = F.desc if self.backward else F.asc
        window = (
            Window.partitionBy(*partition_by)
            .orderBy(*map(direction, order_by))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return (F.sum(name) if self.summed else F.last(name, ignorenulls=True)).over(
            window
        )

    def carried_out(self, name: str, order_by: Sequence[str]) -> Column:
        """Return the partial aggregate of a whole slice, to be carried into subsequent slices."""
        if self.summed:
            return F.sum(name)
        agg_func = F.min_by if self.backward else F.max_by
        return agg_func(name, F.when(F.col(name).isNotNull(), F.struct(*order_by)))

    def combine(self, local_result: Column, carry_in: Column) -> Column:
        """Merge a row's slice-local result with the carry-in from the other slices."""
        return (
            F.zeroifnull(local_result) + F.zeroifnull(carry_in)
            if self.summed
            else F.coalesce(local_result, carry_in)
        )


def sum_preceding(value: Column) -> Scan:
    """Sum `value` over the preceding rows, defaulting to 0 if there are none."""
    return Scan(value, summed=True)


def count_preceding() -> Scan:
    """Count the preceding rows, which gives a zero-based row number."""
    return sum_preceding(F.lit(1))


def count_following() -> Scan:
    """Count the following rows."""
    return Scan(F.lit(1), summed=True, backward=True)


def last_preceding(value: Column) -> Scan:
    """Find the last non-null `value` in the preceding rows."""
    return Scan(value)


def first_following(value: Column) -> Scan:
    """Find the first non-null `value` in the following rows."""
    return Scan(value, backward=True)


def scan_groups(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    slice_expr: Column | None = None,
    **scans: Scan
) -> DataFrame:
    """Add one column per scan, partitioned by `keys` and sorted by `order_by`.

    Keys must not be null, and `order_by` should have no ties within a group. `slice_expr` must be
    non-decreasing in the sort order. Omit it if no expression is known to distribute the rows well:
    the input is then range-partitioned and checkpointed, which balances any distribution and also
    avoids computing an expensive input twice.
    """
    df = df.withColumns({name: scan.value for name, scan in scans.items()})
    slice_key = [*keys, SLICE_COLUMN]
    local_results = {
        name: scan.within(name, slice_key, order_by) for name, scan in scans.items()
    }
    if slice_expr is None:
        partitioned_df = checkpointed(
            df.repartitionByRange(*keys, *order_by).withColumn(
                SLICE_COLUMN, F.spark_partition_id()
            )
        )
        n_partitions = partitioned_df.rdd.getNumPartitions()
        if n_partitions <= 1:
            result_cols = {
                name: scan.combine(local_results[name], F.lit(None))
                for name, scan in scans.items()
            }
            return partitioned_df.withColumns(result_cols).drop(SLICE_COLUMN)
        # Hash partitioning would assign several slices to the same task.
        df = partitioned_df.repartitionById(n_partitions, SLICE_COLUMN)
        # Only a partition's first and last groups can span partitions, so this broadcasts at most two rows per task.
        carry_df = F.broadcast(
            _compute_slice_carry(partitioned_df, keys, order_by, scans)
        )
    else:
        # The join below implies this filter. Applying it explicitly keeps both input plans identical, so they reuse one shuffle.
        df = df.withColumn(SLICE_COLUMN, slice_expr).filter(
            reduce(and_, (F.col(name).isNotNull() for name in slice_key))
        )
        carry_df = _compute_slice_carry(df, keys, order_by, scans)
    return (
        df.withColumns(local_results)
        .join(carry_df, slice_key, "left")
        .withColumns(
            {
                name: scan.combine(F.col(name), F.col("_carried")[name])
                for name, scan in scans.items()
            }
        )
        .drop(SLICE_COLUMN, "_carried")
    )


def _compute_slice_carry(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    scans: Mapping[str, Scan],
) -> DataFrame:
    """Compute each slice's carry-in as the struct `_carried`, for groups that span multiple slices."""
    carry_out = [
        scan.carried_out(name, order_by).alias(name) for name, scan in scans.items()
    ]
    carry_in = F.struct(
        *(
            scan.within(name, keys, [SLICE_COLUMN]).alias(name)
            for name, scan in scans.items()
        )
    )
    return (
        df.groupBy(*keys, SLICE_COLUMN)
        .agg(*carry_out)
        .select(
            *keys,
            SLICE_COLUMN,
            carry_in.alias("_carried"),
            F.count("*").over(Window.partitionBy(*keys)).alias("_n")
        )
        .filter(F.col("_n") > 1)
        .drop("_n")
    )
