"""Join a large table to a derived DataFrame whose size the optimizer cannot estimate."""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DoubleType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
)

from siltworks.session import checkpointed

BROADCAST_BYTES_SETTING = "spark.siltworks.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_VALUE = 8
# Maximum number of ranges per join key in the predicate pushed down to the scan.
RANGES_PER_KEY = 16
# Ranges are merged from log-scale buckets: CELLS_PER_OCTAVE per power of two between 2**-OCTAVES and 2**OCTAVES.
CELLS_PER_OCTAVE, OCTAVES = 128, 64

Span = tuple[float, float]


class Lookup:
    """A lookup table, such as selected snapshots or mid-line particles, that filters larger tables by `keys`.

    Spark estimates a derived DataFrame's size from its source tables, so it would shuffle an entire particle
    table to join a few rows. This class checkpoints the lookup and measures its size. It is broadcast if it
    fits within `spark.siltworks.broadcastBytes`; otherwise a regular shuffle join is used. In both cases,
    a predicate on the numeric keys is pushed down so the scan can skip files, row groups and pages.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        row_bytes = sum(map(_estimate_field_bytes, df.schema))
        self.rows = checkpointed(df)
        self.keys = list(keys)
        numeric_keys = [
            key
            for key in keys
            if isinstance(df.schema[key].dataType, IntegralType | DoubleType)
        ]
        n_bytes, key_bounds = _collect_size_and_key_bounds(
            self.rows, row_bytes, numeric_keys
        )
        self.is_broadcast = n_bytes <= max_broadcast_bytes(df.sparkSession)
        self._build_side = _build_side(self.rows, n_bytes)
        self._scan_filter = " AND ".join(
            [
                "true",
                *(
                    _range_predicate(key, covering_ranges(key_bounds[key]))
                    for key in numeric_keys
                ),
            ]
        )

    def prune(self, df: DataFrame) -> DataFrame:
        """Filter `df` to candidate matches using only the key range predicate, without a join."""
        return df.filter(self._scan_filter)

    def attach(self, df: DataFrame) -> DataFrame:
        """Inner join `df` to the lookup, returning one row per match with the lookup's columns added."""
        return self.prune(df).join(self._build_side, self.keys)

    def restrict(self, df: DataFrame) -> DataFrame:
        """Semi join `df` to the lookup, keeping only rows that have a match."""
        return self.prune(df).join(self._build_side, self.keys, "semi")


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Checkpoint one side of a join and broadcast it if its measured size is within the threshold.

    Otherwise both sides are reshuffled, which lets Spark split skewed keys on the other side.
    """
    checkpointed_df = checkpointed(df)
    return _build_side(
        checkpointed_df,
        checkpointed_df.agg(F.sum(sum(map(_estimate_field_bytes, df.schema)))).first()[
            0
        ]
        or 0,
    )


def max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def _build_side(df: DataFrame, n_bytes: int) -> DataFrame:
    return (
        F.broadcast(df)
        if n_bytes <= max_broadcast_bytes(df.sparkSession)
        else df.hint("merge")
    )


def _estimate_field_bytes(field: StructField) -> Column:
    if isinstance(field.dataType, StringType | BinaryType):
        return F.zeroifnull(F.octet_length(field.name)) + BYTES_PER_VALUE
    if isinstance(field.dataType, NumericType | BooleanType):
        return F.lit(BYTES_PER_VALUE)
    raise TypeError(
        f"A lookup measures only text and columns of fixed width, not {field.simpleString()}."
    )


def _collect_size_and_key_bounds(
    df: DataFrame, row_bytes: Column, keys: Sequence[str]
) -> tuple[int, dict[str, list[Span]]]:
    """Return the total size in bytes and, for each key, the min and max of every non-empty bucket."""
    bucket_exprs = ["struct('' AS _key, 0L AS _cell)"]
    for key in keys:
        clamped_log2 = (
            f"least(greatest(log2(abs(double(`{key}`))), {-OCTAVES}), {OCTAVES})"
        )
        bucket_exprs.append(
            f"struct('{key}' AS _key, 2 * floor({clamped_log2} * {CELLS_PER_OCTAVE}) + int(`{key}` < 0) AS _cell)"
        )
    bucket_stats = (
        df.select("*", F.expr(f"inline(array({', '.join(bucket_exprs)}))"))
        .groupBy("_key", "_cell")
        .agg(
            F.sum(row_bytes).alias("_bytes"),
            *(F.expr(f"array(min(`{key}`), max(`{key}`)) `{key}`") for key in keys),
        )
        .collect()
    )
    non_null_buckets = [row for row in bucket_stats if row["_cell"] is not None]
    key_bounds = {
        key: [tuple(row[key]) for row in non_null_buckets if row["_key"] == key]
        for key in keys
    }
    return sum(row["_bytes"] for row in non_null_buckets if not row["_key"]), key_bounds


def covering_ranges(
    spans: Sequence[Span], max_ranges: int = RANGES_PER_KEY
) -> list[Span] | None:
    """Merge disjoint spans into at most `max_ranges` ranges, split at the widest gaps. Return None if any bound is non-finite."""
    if not all(math.isfinite(bound) for span in spans for bound in span):
        return None
    spans = sorted(spans)
    indices_by_gap = sorted(
        range(1, len(spans)), key=lambda i: spans[i - 1][1] - spans[i][0]
    )
    start_indices = [0, *sorted(indices_by_gap[: max_ranges - 1])] if spans else []
    return [
        (spans[start][0], spans[stop - 1][1])
        for start, stop in zip(start_indices, [*start_indices[1:], len(spans)])
    ]


def _range_predicate(key: str, ranges: Sequence[Span] | None) -> str:
    def between(low: float, high: float) -> str:
        if isinstance(low, float):
            # Widen the bounds because Parquet, unlike Spark, sorts -0.0 below 0.0.
            low = f"{low - sys.float_info.min}D"
            high = f"{high + sys.float_info.min}D"
        return f"`{key}` >= {low} AND `{key}` <= {high}"

    return (
        "true"
        if ranges is None
        else f"({' OR '.join(['false', *(between(*span) for span in ranges)])})"
    )
