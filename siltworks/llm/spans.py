"""Spark expressions for locating regex matches and replacing spans of text.

Offsets are zero-based, end-exclusive code point positions. All operations are subquadratic in the number of spans.
"""

import codecs
from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from siltworks.functions.structs import let

BYTES_PER_CODE_POINT = 4


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array by stride doubling. 0 must be the identity of `combine`."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc,
            lambda value, i: combine(
                value, F.coalesce(F.get(acc, i - stride), F.lit(0))
            ),
        )

    def build_exponents(items: Column) -> Column:
        return F.sequence(F.lit(0), F.log2(F.size(items) + 1).cast("int"))

    return let(
        values, lambda items: F.aggregate(build_exponents(items), items, scan_step)
    )


def map_matches(
    text: Column, pattern: str, func: Callable[[Column, Column, Column, Column], Column]
) -> Column:
    """Return an array of `func(match, end, before, after)` for each leftmost match, or null if nothing matches.

    `before` and `after` hold the text up to the adjacent matches. The pattern must not match the empty string.
    """

    def transform_matches(matches: Column, gaps: Column) -> Column:
        end_deltas = F.transform(
            matches, lambda match, i: F.length(gaps[i]) + F.length(match)
        )
        return let(
            prefix_scan(end_deltas, add),
            lambda ends: F.transform(
                matches, lambda match, i: func(match, ends[i], gaps[i], gaps[i + 1])
            ),
        )

    return let(
        F.regexp_extract_all(text, F.lit(pattern), 0),
        lambda matches: F.when(
            F.size(matches) > 0,
            let(F.split(text, pattern), lambda gaps: transform_matches(matches, gaps)),
        ),
    )


def with_running_max_end(spans: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to an array of the maximum end offset before each span, followed by the overall maximum."""
    return let(prefix_scan(F.concat(F.array(F.lit(0)), spans["end"]), F.greatest), func)


def replace_spans(
    text: Column, spans: Column, make_marker: Callable[[Column], Column]
) -> Column:
    """Replace each span with `make_marker(span)`. Spans must be sorted; overlapping spans share the first marker."""

    def rebuild_text(utf32: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = F.substring(
                utf32,
                start * BYTES_PER_CODE_POINT + 1,
                (end - start) * BYTES_PER_CODE_POINT,
            )
            return F.decode(F.concat(F.lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def render_segment(span: Column, i: Column) -> Column:
            return F.when(
                span["start"] >= max_ends[i],
                F.concat(slice_text(max_ends[i], span["start"]), make_marker(span)),
            )

        suffix = slice_text(F.element_at(max_ends, -1), F.length(text))
        return F.concat(F.array_join(F.transform(spans, render_segment), ""), suffix)

    # A fixed-width encoding allows slicing at a code point without scanning from the start.
    replaced = let(
        F.encode(text, "UTF-32"),
        lambda utf32: with_running_max_end(
            spans, lambda ends: rebuild_text(utf32, ends)
        ),
    )
    return F.when(F.size(spans) > 0, replaced).otherwise(text)
