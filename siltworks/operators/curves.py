"""Evaluate piecewise linear curves at given times without comparing each time against every knot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import interpolate
from siltworks.functions.structs import named_struct
from siltworks.operators.ordered import first_following, last_preceding, scan_groups
from siltworks.operators.rows import union_by_name


def interpolate_curves(
    df: DataFrame,
    knots_df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *,
    hold_ends: bool = False
) -> DataFrame:
    """Add `value_col` by interpolating the curve for each row's `keys` at its `sim_time`.

    `knots_df` defines the curves and must contain the keys, `sim_time` (unique per curve) and `value_col`.
    Outside a curve's time range, the result is null, or the nearest endpoint value if `hold_ends` is set.
    """
    time, knot, before, after = map(F.col, ("sim_time", "_knot", "_before", "_after"))
    knot_structs_df = knots_df.select(
        *keys, time, named_struct(time=time, value=F.col(value_col)).alias("_knot")
    )
    timeline_df = union_by_name(df, knot_structs_df).withColumn(
        "_is_knot", knot.isNotNull()
    )
    scanned_df = scan_groups(
        timeline_df,
        keys,
        ["sim_time", "_is_knot"],
        _before=last_preceding(knot),
        _after=first_following(knot),
    )
    value = interpolate(time, before.time, before.value, after.time, after.value)
    if hold_ends:
        value = F.coalesce(value, before.value, after.value)
    return scanned_df.filter(knot.isNull()).select(*df.columns, value.alias(value_col))
