"""Parse text dumps of extracted particle variables.

After two header lines, each record is a line of whitespace-separated fields: simulation time,
patch, material and particle ID, followed by the components of the variable.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siltworks.functions.numbers import INFINITY, INTEGER_PATTERN, to_integer, to_number
from siltworks.functions.structs import named_struct
from siltworks.functions.text import split_tokens
from siltworks.operators.rows import last_per_key, split_lines, with_columns_once
from siltworks.schema import (
    AXES,
    PARTICLE_JOIN_KEY,
    PARTICLE_STATE_KEY,
    STRESS_COMPONENTS,
)

HEADER_LINES = 2
ID_FIELDS = {"patch": "int", "matl": "int", "particle_id": "bigint"}

# Fast path: nearly all lines contain only decimals too short to overflow, so one match validates every field.
SHORT_NUMBER_PATTERN = r"-?\d{1,99}+(?:\.\d*+)?+(?:[eE][+-]?\d\d?)?+"
PLAIN_RECORD_PATTERN = rf"\A[ \t]*+{SHORT_NUMBER_PATTERN}(?:[ \t]++{INTEGER_PATTERN}){{3}}+(?:[ \t]++{SHORT_NUMBER_PATTERN})++[ \t]*+\z"

# Simulator variable names with known columns. All other variables are treated as scalars.
POSITION = "p.x"
PRESSURE = "p.porepressure"
STRESS = "p.stress"
VARIABLE_COLUMNS = {
    POSITION: AXES,
    PRESSURE: ("pore_pressure",),
    STRESS: STRESS_COMPONENTS,
}
VARIABLE_TABLES = {"positions": POSITION, "pressures": PRESSURE, "stresses": STRESS}

# Deduplication order: the last record for each particle and time is kept.
EXTRACTION_ORDER = ("extracted_at", "dump_id", "line_no")


def component_names(var_name: Column) -> Column:
    """Return a variable's component names. A scalar uses the variable name."""
    return (
        F.when(var_name == POSITION, F.lit(AXES))
        .when(var_name == STRESS, F.lit(STRESS_COMPONENTS))
        .otherwise(F.array(var_name))
    )


def parse_dumps(dumps: DataFrame) -> DataFrame:
    """Parse dumps into one row per non-blank line after the headers, preserving their other columns.

    Valid records have a null `reason`, typed key fields and a `readings` array. Invalid lines have
    a rejection `reason` and keep their raw text in `line`.
    """
    lines = split_lines(dumps).filter(F.col("line_no") > HEADER_LINES)
    line, fields = F.col("line"), F.col("fields")
    record = F.when(line.rlike(PLAIN_RECORD_PATTERN), _cast_fields(fields)).otherwise(
        _validate_and_cast_fields(fields)
    )
    non_blank = with_columns_once(lines, fields=split_tokens(line)).filter(
        F.size(fields) > 0
    )
    parsed = with_columns_once(non_blank, record=record).select(
        *lines.columns, "record.*"
    )
    reason = (
        F.when(
            F.size("readings") != F.size(component_names(F.col("var_name"))),
            "wrong_field_count",
        )
        .when(F.col("sim_time").isNull(), "bad_time")
        .when(
            F.col("patch").isNull()
            | F.col("matl").isNull()
            | F.col("particle_id").isNull(),
            "bad_id",
        )
        .when(F.exists("readings", lambda reading: reading.isNull()), "bad_value")
    )
    return parsed.withColumn("reason", reason).withColumn(
        "line", F.when(~is_record(), line)
    )


def _cast_fields(fields: Column) -> Column:
    """Cast the fields of a line matching `PLAIN_RECORD_PATTERN`. IDs that overflow become null."""
    return named_struct(
        sim_time=fields[0].cast("double") + 0.0,
        **{
            name: fields[index].try_cast(dtype)
            for index, (name, dtype) in enumerate(ID_FIELDS.items(), 1)
        },
        readings=_value_fields(fields).cast("array<double>"),
    )


def _validate_and_cast_fields(fields: Column) -> Column:
    """Validate and cast the fields of any line. Missing or malformed fields become null."""
    return named_struct(
        sim_time=to_number(fields[0]),
        **{
            name: to_integer(F.get(fields, index), dtype)
            for index, (name, dtype) in enumerate(ID_FIELDS.items(), 1)
        },
        readings=F.transform(_value_fields(fields), _parse_reading),
    )


def _value_fields(fields: Column) -> Column:
    return F.slice(fields, len(ID_FIELDS) + 2, F.size(fields))


def _parse_reading(field: Column) -> Column:
    """Parse a number, including the `nan` and `inf` tokens printed by a run that has diverged."""
    return (
        F.when(field.isin("nan", "+nan", "-nan"), float("nan"))
        .when(field.isin("inf", "+inf"), INFINITY)
        .when(field == "-inf", -INFINITY)
        .otherwise(to_number(field))
    )


def is_record() -> Column:
    """Return true for parsed lines that are valid records."""
    return F.col("reason").isNull()


def rejected_lines(lines: DataFrame) -> DataFrame:
    """Return invalid lines with their source location and rejection reason."""
    return lines.filter(~is_record()).select("dump_id", "line_no", "reason", "line")


def select_variable_records(lines: DataFrame, var_name: str) -> DataFrame:
    """Select the valid records of a known variable, with one column per component."""
    records = lines.filter((F.col("var_name") == var_name) & is_record())
    columns = {
        name: F.get("readings", index)
        for index, name in enumerate(VARIABLE_COLUMNS[var_name])
    }
    return records.withColumns(columns).drop("readings", "reason", "line")


def get_latest_records(lines: DataFrame, var_name: str) -> DataFrame:
    """Return the most recently extracted record of `var_name` for each particle and time."""
    records = select_variable_records(lines, var_name).select(
        *PARTICLE_JOIN_KEY, *VARIABLE_COLUMNS[var_name], *EXTRACTION_ORDER
    )
    return last_per_key(records, PARTICLE_STATE_KEY, EXTRACTION_ORDER)
