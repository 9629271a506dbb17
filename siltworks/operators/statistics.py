"""Compute exact medians and error summaries without collecting a group's values in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from siltworks.functions.numbers import INFINITY
from siltworks.operators.lookup import Lookup
from siltworks.operators.rows import union_by_name
from siltworks.session import checkpointed

OVERFLOW_SCALE = 2.0**600


def describe(
    df: DataFrame, keys: Sequence[str], value: Column, accuracy: int = 10_000
) -> DataFrame:
    """Compute each group's `n_rows`, plus `n_values`, `low`, `high`, `mean` and the exact `median` of its values.

    Values must be finite or null, and keys must not be null. The first pass builds a mergeable quantile sketch
    per group. Its relative rank error is at most `1 / accuracy`, so it is exact for small groups. For large
    groups the sketch only bounds the median, and a second pass finds the exact value within those bounds.
    """
    values = df.select(*keys, value.alias("value"))
    quantiles = [0.5 + offset / accuracy for offset in (-2, 0, 0.5, 2)]
    summaries = checkpointed(
        values.groupBy(*keys).agg(
            F.count("*").alias("n_rows"),
            F.count("value").alias("n_values"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
            F.avg("value").alias("mean"),
            F.percentile_approx("value", quantiles, accuracy).alias("sketch"),
        )
    )
    lower_bound, median_low, median_high, upper_bound = (
        F.col("sketch")[i] for i in range(len(quantiles))
    )
    is_large = F.col("n_values") >= accuracy / 2
    result_df = summaries.filter(~is_large).withColumn(
        "median", median_low / 2 + median_high / 2
    )
    if not (large_groups := summaries.filter(is_large)).isEmpty():
        brackets = Lookup(
            large_groups.select(
                *keys, lower_bound.alias("floor"), upper_bound.alias("ceiling")
            ),
            keys,
        )
        result_df = union_by_name(
            result_df,
            large_groups.join(_exact_medians_in_brackets(brackets, values), list(keys)),
        )
    return result_df.drop("sketch")


def _exact_medians_in_brackets(brackets: Lookup, values: DataFrame) -> DataFrame:
    """Compute exact medians, sorting only the distinct values in each bracket. Values outside collapse to one row per side."""
    value = F.col("value")
    bucket = (
        F.when(value < F.col("floor"), -INFINITY)
        .when(value > F.col("ceiling"), INFINITY)
        .otherwise(value)
    )
    histogram = (
        brackets.attach(values)
        .groupBy(*brackets.keys, bucket.alias("place"))
        .agg(F.count(value).alias("n"))
    )

    window = Window.partitionBy(*brackets.keys)
    rank_offset = 2 * F.sum("n").over(window.orderBy("place")) - F.sum("n").over(window)
    median_low = F.min(F.when(F.col("surplus") >= 0, F.col("place")))
    median_high = F.min(F.when(F.col("surplus") > 0, F.col("place")))
    ranked_df = histogram.withColumn("surplus", rank_offset)
    return ranked_df.groupBy(*brackets.keys).agg(
        (median_low / 2 + median_high / 2).alias("median")
    )


def root_mean_square(value: Column) -> Column:
    """Return a root mean square aggregate that falls back to scaled values if the squares overflow."""
    unscaled_rms, scaled_rms = (
        F.sqrt(F.avg(term * term)) for term in (value, value / OVERFLOW_SCALE)
    )
    return F.when(unscaled_rms < INFINITY, unscaled_rms).otherwise(
        scaled_rms * OVERFLOW_SCALE
    )


def error_summary(df: DataFrame, keys: Sequence[str], error: Column) -> DataFrame:
    """Compute each group's `n_points` and the error metrics `bias`, `rmse` and `max_abs_error`."""
    errors = df.select(*keys, error.alias("error"))
    return errors.groupBy(*keys).agg(
        F.count("*").alias("n_points"),
        F.avg("error").alias("bias"),
        root_mean_square(F.col("error")).alias("rmse"),
        F.max(F.abs("error")).alias("max_abs_error"),
    )
