"""Deterministic range partitioning of a table into ordered shards.

Spark's range partitioning estimates boundaries from a random sample, so they vary between runs. This
module derives them from exact running totals, which makes each shard's output reproducible.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import integer_divide
from siltworks.operators.ordered import scan_groups, sum_preceding
from siltworks.session import checkpointed, get_parallelism

# Caps the broadcast array of shard boundaries at 8 MiB. Larger tables get larger shards.
MAX_SHARDS = 2**18
MIN_ID = -(2**63)


def build_sort_key(id_col: str, *content_cols: str) -> Column:
    """Build a 32-digit hex key that sorts by id, nulls first, with a content hash as the tiebreaker."""
    unsigned_id = F.coalesce(F.col(id_col).cast("bigint"), F.lit(MIN_ID)).bitwiseXOR(
        MIN_ID
    )
    return F.concat(
        *(
            F.lpad(F.hex(part), 16, "0")
            for part in (unsigned_id, F.xxhash64(*content_cols))
        )
    )


def shard_and_sort(
    df: DataFrame, sizes: DataFrame, shard_bytes: int, *tiebreak_cols: str
) -> DataFrame:
    """Assign a `shard` from each row's sort `key`, repartition by shard, and sort each by key and `tiebreak_cols`.

    `sizes` holds the `key` and `size` of every row. Shards are numbered in key order and hold about `shard_bytes`.
    """
    spark = df.sparkSession
    boundaries = _compute_shard_boundaries(sizes, shard_bytes)
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @F.arrow_udf("int")
    def assign_shard(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, _to_fixed_width(keys), "right")
            - 1,
            pa.int32(),
        )

    n_partitions = max(1, min(len(boundaries), get_parallelism(spark)))
    partitioned = df.withColumn("shard", assign_shard("key")).repartitionById(
        n_partitions, "shard"
    )
    return partitioned.sortWithinPartitions("shard", "key", *tiebreak_cols)


def _compute_shard_boundaries(sizes: DataFrame, shard_bytes: int) -> np.ndarray:
    key_sizes = checkpointed(
        sizes.groupBy("key")
        .agg(F.sum("size").alias("size"))
        .withColumn("table", F.lit(0))
    )
    total_bytes = key_sizes.agg(F.sum("size")).first()[0] or 0
    running_totals = scan_groups(
        key_sizes, ["table"], ["key"], before=sum_preceding(F.col("size"))
    )
    shards = running_totals.groupBy(
        integer_divide(F.col("before"), max(shard_bytes, total_bytes // MAX_SHARDS + 1))
    )
    return np.sort(
        _to_fixed_width(shards.agg(F.min("key").alias("key")).toArrow()["key"])
    )


def _to_fixed_width(keys: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.array(keys.to_pylist(), "S32")
