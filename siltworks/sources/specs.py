"""Read the simulator's XML input files and query their elements.

`readable_specs` adds an `elements` column for each file, which the column expressions below query.
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.markup import parse_xml
from siltworks.functions.numbers import INTEGER_PATTERN, positive_or_null, to_number
from siltworks.functions.paths import is_input_file
from siltworks.functions.structs import let
from siltworks.functions.text import WHITE_SPACE
from siltworks.operators.rows import with_columns_once
from siltworks.sources.archive import Archive

# These elements name a simulation and its result archive; they do not change what is simulated.
NAMING_TAGS = ("title", "filebase")


def input_files(archive: Archive) -> DataFrame:
    """Return the specs that are simulator input files, excluding backups and notes."""
    return archive.documents("specs").filter(is_input_file(F.col("file_name")))


def parse_specs(
    specs: DataFrame, include_tags: Collection[str] | None = None
) -> DataFrame:
    """Parse each spec's XML, populating `elements` on success and `error` on failure.

    Pass the tags a job needs as `include_tags` to keep only those parts of each document.
    """
    parsed = with_columns_once(
        specs, document=parse_xml(F.col("xml_bytes"), include_tags)
    )
    return parsed.select(*specs.columns, "document.*")


def readable_specs(
    specs: DataFrame, include_tags: Collection[str] | None = None
) -> DataFrame:
    """Return the specs that are well-formed XML, with their parsed `elements`."""
    return (
        parse_specs(specs, include_tags).filter(F.col("error").isNull()).drop("error")
    )


def with_spec_values(
    df: DataFrame,
    archive: Archive,
    include_tags: Collection[str],
    how: str = "inner",
    **columns: Column,
) -> DataFrame:
    """Join values extracted from specs to `df` on `spec_id`. Each referenced spec is parsed once.

    Rows without a parseable spec are dropped unless `how` is `left`.
    """
    specs = readable_specs(
        archive.documents("specs").join(df, "spec_id", "semi"), include_tags
    )
    spec_values = with_columns_once(
        specs.select("spec_id", "elements"), **columns
    ).drop("elements")
    return df.join(spec_values, "spec_id", how)


def elements_named(tag: Column | str) -> Column:
    """Return all non-root elements with the given tag, in document order."""
    return F.filter(
        "elements", lambda element: (element.tag == tag) & (element.node_no > 0)
    )


def first_element(tag: Column | str) -> Column:
    """Return the first element with the given tag, or null."""
    return F.get(elements_named(tag), 0)


def first_value(tag: Column | str) -> Column:
    """Return the text of the first element with the given tag, or null."""
    return first_element(tag).val


def first_number(tag: Column | str) -> Column:
    """Return the numeric value of the first element with the given tag, or null."""
    return to_number(first_value(tag))


def first_positive(tag: Column | str) -> Column:
    """Return the numeric value of the first element with the given tag if positive, otherwise null."""
    return positive_or_null(first_number(tag))


def children(parent: Column, tag: str | None = None) -> Column:
    """Return the child elements of `parent`, optionally filtered by tag."""
    child_elements = F.transform(
        parent.children, lambda index: F.col("elements")[index]
    )
    return (
        child_elements
        if tag is None
        else F.filter(child_elements, lambda child: child.tag == tag)
    )


def first_child(parent: Column, tag: str) -> Column:
    """Return the first child with the given tag, or null."""
    return F.get(children(parent, tag), 0)


def is_leaf(element: Column) -> Column:
    """Return true if the element has no child elements."""
    return F.size(element.children) == 0


def max_time() -> Column:
    """Return the configured simulation end time."""
    return first_positive("maxTime")


def saved_variables() -> Column:
    """Return the names of the variables the spec is configured to save, including duplicates."""
    return F.array_compact(
        F.transform(elements_named("save"), lambda element: element.attributes["label"])
    )


def load_points(curve: Column) -> Column:
    """Return a load curve's points as structs with string fields `at_time` and `load_value`."""
    return F.transform(
        children(curve, "time_point"),
        lambda point: F.struct(
            first_child(point, "time").val.alias("at_time"),
            first_child(point, "load").val.alias("load_value"),
        ),
    )


def peak_load() -> Column:
    """Return the maximum absolute load in the first load curve."""

    def get_max_abs_load(curve: Column) -> Column:
        loads = F.filter(
            elements_named("load"),
            lambda load: load.node_path.startswith(curve.node_path),
        )
        return F.array_max(F.transform(loads, lambda load: F.abs(to_number(load.val))))

    return let(first_element("load_curve"), get_max_abs_load)


def grid_cells() -> Column:
    """Parse the x, y and z cell counts from a resolution like `[3, 14, 1]`; null unless all are positive."""
    resolution = first_value("resolution")
    count_pattern = f"[{WHITE_SPACE}]*{INTEGER_PATTERN}[{WHITE_SPACE}]*"
    cell_counts = F.regexp_extract_all(resolution, F.lit(INTEGER_PATTERN), 0).try_cast(
        "array<int>"
    )
    return F.when(
        resolution.rlike(rf"\A\[{count_pattern},{count_pattern},{count_pattern}\]\z")
        & F.forall(cell_counts, lambda n: n > 0),
        cell_counts,
    )
