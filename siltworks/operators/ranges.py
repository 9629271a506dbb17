"""Aggregate many overlapping ranges of an indexed series without a range join."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.bits import highest_set_bit
from siltworks.operators.lookup import broadcast_if_small


def aggregate_ranges(
    ranges: DataFrame,
    series: DataFrame,
    keys: Sequence[str],
    agg_funcs: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Aggregate columns of `series` over each distinct, non-empty range `start <= place < stop`.

    `series` contains the keys, a zero-based index `place` and the columns named in `agg_funcs`, whose
    aggregates must be mergeable, like sum, min and max. As in a segment tree, the series is pre-aggregated
    into aligned blocks of size 1, 2, 4, ..., and each range combines at most two blocks of each size.
    The cost per range is therefore logarithmic in the series length, even for a long, heavily queried series.
    """
    range_key = [*keys, "start", "stop"]
    length = F.col("stop") - F.col("start")
    distinct_ranges = ranges.select(*range_key).filter(length > 0).distinct()
    max_lengths = distinct_ranges.groupBy(*keys).agg(F.max(length).alias("longest"))
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    block_aggregates = (
        series.join(broadcast_if_small(max_lengths), list(keys))
        .withColumn("level", F.explode(_block_levels(F.col("longest"))))
        .groupBy(*keys, "level", _block_index(F.col("place")).alias("block"))
        .agg(*agg_exprs)
    )

    # A boundary block is required if its parent block, which is twice the size, would extend outside the range.
    first_block = _block_index(F.col("start") - 1) + 1
    last_block = _block_index(F.col("stop")) - 1
    boundary_blocks = F.array_compact(
        F.array(
            F.when(first_block % 2 == 1, first_block),
            F.when(last_block % 2 == 0, last_block),
        )
    )
    ranges_by_level = distinct_ranges.withColumn(
        "level", F.explode(_block_levels(length))
    )
    required_blocks = ranges_by_level.filter(first_block <= last_block).withColumn(
        "block", F.explode(boundary_blocks)
    )
    return (
        required_blocks.join(block_aggregates, [*keys, "level", "block"])
        .groupBy(*range_key)
        .agg(*agg_exprs)
    )


def _block_levels(length: Column) -> Column:
    """Return the exponents of all power-of-two block sizes up to `length`."""
    return F.sequence(F.lit(0), highest_set_bit(length))


def _block_index(position: Column) -> Column:
    return F.call_function("shiftright", position, F.col("level"))
