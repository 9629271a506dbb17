"""Column expressions for bitsets stored as 64-bit integers."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def bit_mask(position: Column) -> Column:
    """Return a mask with only the bit at `position` (0 to 63) set."""
    return F.call_function("shiftleft", F.lit(1).cast("bigint"), position.cast("int"))


def highest_set_bit(value: Column) -> Column:
    """Return the position of the highest set bit of a positive integer."""
    return F.length(F.bin(value)) - 1


def lowest_set_bit(value: Column) -> Column:
    """Return the position of the lowest set bit of a positive integer."""
    return highest_set_bit(value.bitwiseAND(-value))
