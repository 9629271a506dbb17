"""Strict number parsing, exact rounding and scaling."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql import functions as F

INFINITY = float("inf")

# Decimal and integer formats written by the simulator's tools. A plain cast would also accept
# padded text, hexadecimal, "1d" or "Infinity". Possessive quantifiers keep matching linear.
NUMBER_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"
INTEGER_PATTERN = r"[+-]?\d++"


def is_finite(*values: Column | str) -> Column:
    """Return true if no value is NaN or infinite. Nulls propagate, so a filter drops those rows."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return reduce(and_, (F.abs(value) < INFINITY for value in values))


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(value), value)


def positive_or_null(value: Column) -> Column:
    """Return the value if it is positive, otherwise null."""
    return F.when(value > 0, value)


def to_number(text: Column) -> Column:
    """Parse the entire string as a finite double, or return null. Negative zero is normalized to zero."""
    return F.when(
        text.rlike(rf"\A{NUMBER_PATTERN}\z"),
        finite_or_null(text.try_cast("double")) + 0.0,
    )


def to_integer(text: Column, dtype: str = "bigint") -> Column:
    """Parse the entire string as an integer, or return null if it is invalid or overflows `dtype`."""
    return F.when(text.rlike(rf"\A{INTEGER_PATTERN}\z"), text.try_cast(dtype))


def integer_divide(dividend: Column, divisor: Column | int) -> Column:
    """Perform integer division without losing precision beyond 2**53."""
    return F.call_function("div", dividend, F.lit(divisor))


def round_down(value: Column) -> Column:
    """Return the floor as a double. Spark's `floor` returns a bigint, which cannot cover the range of a double."""
    return F.when(F.rint(value) > value, F.rint(value) - 1).otherwise(F.rint(value))


def wide_sum(value: Column) -> Column:
    """Return the exact sum of 64-bit integers as a decimal.

    Decimal aggregation is slow, so each integer is split into three limbs that sum natively for up to 2**42 rows.
    """
    limb_bits = 21
    low, middle, high = (F.shiftright(value, limb_bits * i) for i in range(3))
    limbs = low.bitwiseAND(2**limb_bits - 1), middle.bitwiseAND(2**limb_bits - 1), high
    partial_sums = (
        F.sum(limb).cast("decimal(19)") * 2 ** (limb_bits * i)
        for i, limb in enumerate(limbs)
    )
    return sum(partial_sums).cast("decimal(38)")


def round_exact(value: Column, decimals: int) -> Column:
    """Round the exact binary value of a double, ties to even, matching Python's `round`.

    Spark's `round` and `bround` use the decimal string representation, so they treat 0.0005 as a tie
    even though that double is slightly larger. This function resolves such false ties by using
    Dekker's split product to recover the rounding error from scaling by the power of ten.
    """
    if not 0 <= decimals <= 7:
        raise ValueError("The split product is exact for 0 to 7 decimals only.")
    scale = 10.0**decimals
    scaled = value * scale
    split_product = value * (2.0**27 + 1)
    high = split_product - (split_product - value)
    error = (high * scale - scaled) + (value - high) * scale
    is_apparent_tie = F.abs(scaled - F.rint(scaled)) == 0.5
    rounded = F.rint(
        F.when(is_apparent_tie, scaled + F.signum(error) / 2).otherwise(scaled)
    )
    return F.when(F.abs(scaled) < 2.0**53, rounded / scale).otherwise(value)


def normalize(
    value: Column,
    low: Column | float = 0.0,
    high: Column | float = 1.0,
    *,
    flip: bool = False,
    offset: float = 0.0,
) -> Column:
    """Rescale `low`..`high` to 0..1, or to 1..0 if `flip` is set, without clipping.

    `offset` is ignored when `flip` is set. Returns null if `low` equals `high`.
    """
    span = F.lit(high - low)
    return (
        F.try_divide(high - value, span)
        if flip
        else F.try_divide(value - low, span) + offset
    )


def squared_distance(start: Iterable[Column], end: Iterable[Column]) -> Column:
    """Compute the squared Euclidean distance between two points from their coordinates."""
    return sum((a - b) * (a - b) for a, b in zip(start, end, strict=True))


def interpolate(x: Column, x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    """Linearly interpolate between two points at `x`. Returns exactly `y1` at `x1`."""
    return F.when(x == x1, y1).otherwise(
        y0 + F.try_divide((y1 - y0) * (x - x0), x1 - x0)
    )
