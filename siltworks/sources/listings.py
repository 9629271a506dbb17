"""Parse the archive tool's timestep and variable listings for a run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import to_integer, to_number
from siltworks.functions.text import trim
from siltworks.operators.rows import last_per_key, split_lines, with_columns_once

# Line formats of the two listings, e.g. `12: 0.35` and `p.x: ParticleVariable<Point>`.
# Each prefix rules out start positions that cannot yield the first match, so long lines take linear time.
TIMESTEP_LINE_PATTERN = r"(?s)(?<!\d)(\d+): (.*)"
VARIABLE_LINE_PATTERN = (
    r"(?s)\A(?>.*?(?=[pg]\.))([pg]\..+): (Particle|NC)Variable<(.*)>"
)

# Deduplication order: the last line for each key is kept.
LISTING_ORDER = ("listed_at", "listing_id", "line_no")


def parse_timestep_lines(listings: DataFrame) -> DataFrame:
    """Parse lines matching the index entry format. Invalid `timestep` or `sim_time` values become null."""
    return with_columns_once(
        _filter_matching_lines(listings, "timesteps", TIMESTEP_LINE_PATTERN),
        timestep=to_integer(F.regexp_extract("line", TIMESTEP_LINE_PATTERN, 1), "int"),
        sim_time=to_number(trim(F.regexp_extract("line", TIMESTEP_LINE_PATTERN, 2))),
    )


def get_latest_index_entries(lines: DataFrame) -> DataFrame:
    """Return the latest valid index entry for each run and timestep."""
    valid_entries = lines.drop("line").dropna(subset=["timestep", "sim_time"])
    return last_per_key(valid_entries, ["run_id", "timestep"], LISTING_ORDER).drop(
        *LISTING_ORDER
    )


def parse_variable_lines(listings: DataFrame) -> DataFrame:
    """Parse particle and grid variable declarations into `var_name`, `var_class` and `var_type`."""
    groups = enumerate(("var_name", "var_class", "var_type"), start=1)
    columns = {
        name: F.regexp_extract("line", VARIABLE_LINE_PATTERN, group)
        for group, name in groups
    }
    return _filter_matching_lines(
        listings, "variables", VARIABLE_LINE_PATTERN
    ).withColumns(columns)


def _filter_matching_lines(listings: DataFrame, kind: str, pattern: str) -> DataFrame:
    return split_lines(listings.filter(F.col("kind") == kind).drop("kind")).filter(
        F.col("line").rlike(pattern)
    )
