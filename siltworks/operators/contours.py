"""Compute contour lines and filled bands of a piecewise linear field on a triangle mesh."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import interpolate
from siltworks.functions.structs import named_struct
from siltworks.operators.polylines import join_segments

NICE_STEPS = (1.0, 2.0, 2.5, 5.0, 10.0)
# Triangle corners ordered by field value. Each cut starts on the edge from the lowest to the highest corner.
CORNERS = ("low", "middle", "high")
CUT_ENDPOINTS = ("bottom_start", "bottom_end", "top_start", "top_end")


def choose_level_step(low: Column, high: Column, n_levels: int) -> Column:
    """Return the round contour interval that comes closest to giving `n_levels` levels in the range."""
    raw_step = F.when(high > low, high / n_levels - low / n_levels).otherwise(
        F.greatest(F.abs(high), F.lit(1.0))
    )
    magnitude = F.pow(10.0, F.floor(F.log10(raw_step)))
    candidates = [
        named_struct(
            misfit=F.abs(F.ln(step * magnitude / raw_step)), step=step * magnitude
        )
        for step in NICE_STEPS
    ]
    return F.least(*candidates).step


class Point(NamedTuple):
    """The field value and coordinates of a point in a triangle."""

    value: Column
    x: Column
    y: Column

    @classmethod
    def named(cls, prefix: str) -> "Point":
        """Build a point from the columns that `as_columns` created with this prefix."""
        return cls(*(F.col(f"{prefix}_{attr}") for attr in cls._fields))

    def as_columns(self, prefix: str) -> dict[str, Column]:
        """Flatten the point into three columns. Structs make the generated code too large for the JVM to compile."""
        return {f"{prefix}_{attr}": column for attr, column in self._asdict().items()}

    def as_text(self) -> Column:
        """Format the point as a well-known text (WKT) coordinate pair."""
        return F.concat_ws(" ", self.x, self.y)


def compute_contour_pieces(triangles_df: DataFrame, field: str) -> DataFrame:
    """Split each triangle wherever `field`, an attribute of its `vertices`, crosses a multiple of its `step`.

    Returns one row per piece. A `line` is the segment at `level`; a `band` is the polygon between
    `level` and `upper_level`. `size` is the length or area, and `wkt` is the geometry as well-known
    text. Adjacent triangles compute identical points on their shared edge, so pieces join without gaps.
    """
    low, middle, high = map(Point.named, CORNERS)
    bottom_start, bottom_end, top_start, top_end = map(Point.named, CUT_ENDPOINTS)
    bottom = bottom_start.value
    top = top_start.value
    level = F.col("level")

    def select_band_vertex(corner: Point, fallback: Point) -> Column:
        return F.when(corner.value.between(bottom, top), corner.as_text()).otherwise(
            fallback.as_text()
        )

    segment = [bottom_start.as_text(), bottom_end.as_text()]
    outline = [
        select_band_vertex(low, bottom_start),
        *segment,
        select_band_vertex(middle, bottom_end),
    ]
    ring = F.array_distinct(F.array(*outline, top_end.as_text(), top_start.as_text()))
    area_fraction = F.when(low.value == high.value, 1.0).otherwise(
        _area_fraction_below(top) - _area_fraction_below(bottom)
    )
    length = F.hypot(bottom_end.x - bottom_start.x, bottom_end.y - bottom_start.y)
    line_wkt = F.concat(F.lit("LINESTRING ("), F.concat_ws(", ", *segment), F.lit(")"))
    polygon_wkt = F.concat(
        F.lit("POLYGON (("), F.concat_ws(", ", "ring", F.col("ring")[0]), F.lit("))")
    )

    kinds = F.when(level > low.value, F.lit(["line", "band"])).otherwise(
        F.lit(["band"])
    )
    is_line = F.col("kind") == "line"
    return (
        _explode_bands(triangles_df, field)
        .withColumn("ring", ring)
        .withColumn("kind", F.explode(kinds))
        .select(
            *triangles_df.drop("step").columns,
            "kind",
            level,
            F.when(~is_line, F.col("upper_level")).alias("upper_level"),
            F.when(is_line, length)
            .otherwise(F.col("area") * area_fraction)
            .alias("size"),
            F.when(is_line, line_wkt).otherwise(polygon_wkt).alias("wkt"),
        )
        .filter(F.col("size") > 0)
    )


def trace_contour_lines(
    triangles_df: DataFrame, field: str, keys: Sequence[str]
) -> DataFrame:
    """Join contour segments into polylines for each mesh identified by `keys`. Requires a `masked` column.

    Each polyline point is where a level crosses an edge. Segments are oriented with higher values on their
    left, so each point has at most one incoming and one outgoing segment, and the points form paths.
    """
    attrs = {"id": "particle_id", "value": field, "x": "x", "y": "y"}
    a, b, c = map(Point.named, "abc")
    min_value = F.least(a.value, b.value, c.value)
    max_value = F.greatest(a.value, b.value, c.value)
    step = F.col("step")
    band = F.col("band")
    level = F.col("level")

    def select_corner(
        prefix: str, default: str, **conditions: Column
    ) -> dict[str, Column]:
        """Return the columns of the first corner whose condition is true (else `default`), named with `prefix`."""
        columns = {attr: F.col(f"{default}_{attr}") for attr in attrs}
        for corner, cond in reversed(conditions.items()):
            columns = {
                attr: F.when(cond, F.col(f"{corner}_{attr}")).otherwise(fallback)
                for attr, fallback in columns.items()
            }
        return {f"{prefix}_{attr}": column for attr, column in columns.items()}

    def find_crossing_edge(
        edge: str, first: str, second: str, third: str
    ) -> dict[str, Column]:
        """Return the endpoints of the edge where the field rises through the level, visiting corners in this order."""
        on_first, on_second = (
            (Point.named(low).value < level) & (level <= Point.named(high).value)
            for low, high in ((first, second), (second, third))
        )
        low_endpoint = select_corner(
            f"{edge}_low", third, **{first: on_first, second: on_second}
        )
        return low_endpoint | select_corner(
            f"{edge}_high", first, **{second: on_first, third: on_second}
        )

    def build_node_id(edge: str) -> Column:
        return F.unhex(
            F.md5(F.concat_ws(" ", *keys, "level", f"{edge}_low_id", f"{edge}_high_id"))
        )

    def build_point(edge: str, masked: Column | bool) -> Column:
        intersection = _interpolate_edge(
            Point.named(f"{edge}_low"), Point.named(f"{edge}_high"), level
        )
        return named_struct(
            x=intersection.x + 0.0, y=intersection.y + 0.0, masked=masked
        )

    vertices = {corner: F.col("vertices")[index] for index, corner in enumerate("abc")}
    corner_cols = {
        f"{corner}_{attr}": vertex[source]
        for corner, vertex in vertices.items()
        for attr, source in attrs.items()
    }
    is_ccw = F.col("turns_left")
    first_band = F.floor(min_value / step)
    endpoint_cols = {
        "start": build_node_id("entry"),
        "end": build_node_id("leaving"),
        "start_point": build_point("entry", False),
        "end_point": build_point("leaving", F.col("masked")),
    }
    # If the field is constant up to rounding error, several multiples of the step can round to the same level.
    is_new_level = (band == first_band) | (level > (band - 1) * step)
    segments_df = (
        triangles_df.withColumns(corner_cols)
        .withColumn("turns_left", (b.x - a.x) * (c.y - a.y) > (b.y - a.y) * (c.x - a.x))
        .withColumns(
            select_corner("b", "c", b=is_ccw) | select_corner("c", "b", c=is_ccw)
        )
        .withColumn(
            "band", F.explode(F.sequence(first_band, F.floor(max_value / step)))
        )
        .withColumn("level", band * step)
        .filter((min_value < level) & (level <= max_value) & is_new_level)
        .withColumns(
            find_crossing_edge("entry", *"cba") | find_crossing_edge("leaving", *"abc")
        )
        .select(
            *keys,
            "level",
            *(value.alias(name) for name, value in endpoint_cols.items()),
        )
    )
    points_df = join_segments(segments_df, [*keys, "level"])
    line_id = F.xxhash64("head").alias("line_id")
    point_no = (F.col("place") + 1).alias("point_no")
    return points_df.select(
        *keys,
        "level",
        line_id,
        point_no,
        "point.x",
        "point.y",
        "closed",
        "point.masked",
    )


def _explode_bands(triangles_df: DataFrame, field: str) -> DataFrame:
    """Return one row per triangle and overlapping band, with the corners and the endpoints of the band's two cuts."""
    vertices = [F.col("vertices")[corner] for corner in range(3)]
    sorted_vertices = F.sort_array(
        F.array(*(named_struct(value=v[field], x=v.x, y=v.y) for v in vertices))
    )
    corner_cols = {}
    for index, name in enumerate(CORNERS):
        corner_cols |= Point(
            *(F.col("by_value")[index][attr] for attr in Point._fields)
        ).as_columns(name)

    low, middle, high = map(Point.named, CORNERS)
    cut_cols = {}
    for side, value in ("bottom", F.greatest("level", low.value)), (
        "top",
        F.least("upper_level", high.value),
    ):
        end_candidates = zip(
            _interpolate_edge(low, middle, value),
            _interpolate_edge(middle, high, value),
        )
        end = Point(
            *(
                F.when(value <= middle.value, below).otherwise(above)
                for below, above in end_candidates
            )
        )
        cut_cols |= _interpolate_edge(low, high, value).as_columns(
            f"{side}_start"
        ) | end.as_columns(f"{side}_end")

    step, band = F.col("step"), F.col("band")
    return (
        triangles_df.withColumn("by_value", sorted_vertices)
        .withColumns(corner_cols)
        .withColumn(
            "band",
            F.explode(
                F.sequence(F.floor(low.value / step), F.floor(high.value / step))
            ),
        )
        .withColumns({"level": band * step, "upper_level": (band + 1) * step})
        .withColumns(cut_cols)
    )


def _interpolate_edge(start: Point, end: Point, value: Column) -> Point:
    return Point(
        value,
        *(
            interpolate(value, start.value, a, end.value, b)
            for a, b in zip(start[1:], end[1:])
        ),
    )


def _area_fraction_below(value: Column) -> Column:
    """Return the fraction of a triangle's area where the field is below `value`."""
    low, middle, high = (Point.named(name).value for name in CORNERS)

    def get_subtriangle_fraction(apex: Column, opposite: Column) -> Column:
        return F.zeroifnull(
            F.try_divide(value - apex, middle - apex)
            * F.try_divide(value - apex, opposite - apex)
        )

    return F.when(value <= middle, get_subtriangle_fraction(low, high)).otherwise(
        1 - get_subtriangle_fraction(high, low)
    )
