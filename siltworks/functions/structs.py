"""Helpers for struct and array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def named_struct(**fields: object) -> Column:
    """Build a struct from the given fields. Non-Column values are treated as literals."""
    return F.struct(*(F.lit(value).alias(name) for name, value in fields.items()))


def last_match(items: Column | str, predicate: Callable[[Column], Column]) -> Column:
    """Return the last array element that satisfies `predicate`, or null if none does."""
    return F.try_element_at(F.filter(items, predicate), F.lit(-1))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it for every array element."""
    return F.transform(F.array(value), body)[0]
