"""Column expressions for splitting text into lines and tokens and for formatting names and labels."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from siltworks.functions.numbers import to_number

WHITE_SPACE = " \t\r\n"


def trim(text: Column) -> Column:
    """Strip leading and trailing spaces, tabs and line endings."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def split_tokens(text: Column) -> Column:
    """Split text on whitespace. Blank text yields an empty array."""
    # Splitting on a single character avoids regex matching.
    for character in WHITE_SPACE.replace(" ", ""):
        text = F.replace(text, F.lit(character), F.lit(" "))
    return F.array_remove(F.split(text, " "), "")


def extract_numbers(text: Column) -> Column:
    """Extract numeric tokens as doubles, preserving order and duplicates."""
    return F.array_compact(F.transform(split_tokens(text), to_number))


def split_raw_lines(text: Column) -> Column:
    """Split text on LF, preserving any CR. A trailing LF does not add an empty line."""
    stripped = F.when(text.endswith("\n"), F.left(text, F.length(text) - 1)).otherwise(
        text
    )
    return F.when(text != "", F.split(stripped, "\n")).otherwise(F.array())


def remove_suffix(text: Column, suffix: str) -> Column:
    """Remove one trailing `suffix`, if present."""
    return F.when(
        text.endswith(suffix), F.left(text, F.length(text) - len(suffix))
    ).otherwise(text)


def initials(name: Column) -> Column:
    """Concatenate the first letter of each underscore-separated word: `delt_max` becomes `dm`."""
    return F.array_join(F.regexp_extract_all(name, F.lit("([^_])[^_]*"), 1), "")


@F.arrow_udf(StringType())
def _normalize_nfkd(text: pa.Array) -> pa.Array:
    return pc.utf8_normalize(text, "NFKD")


def slugify(text: Column) -> Column:
    """Build a filename-safe slug by removing accents and punctuation and joining words with single hyphens."""
    sanitized = F.regexp_replace(
        _normalize_nfkd(text), f"[^A-Za-z0-9_{WHITE_SPACE}-]", ""
    )
    return F.regexp_replace(trim(sanitized), f"[{WHITE_SPACE}-]+", "-")


def plain_decimal(value: Column) -> Column:
    """Format a finite value as the shortest decimal that round-trips, e.g. `0.0004` or `3.0`. Zero is unsigned."""
    magnitude = F.abs(value)
    candidates = F.array(
        *(F.format_string(f"%.{decimals}e", magnitude) for decimals in (14, 15, 16))
    )
    lossless_candidates = F.filter(
        candidates, lambda text: text.try_cast("double") == magnitude
    )
    expanded = F.get(F.transform(lossless_candidates, _expand_scientific_notation), 0)
    # Casting to string does not use scientific notation for zero or for values in this range.
    digits = F.when(
        (magnitude == 0) | ((magnitude >= 1e-3) & (magnitude < 1e7)),
        magnitude.cast("string"),
    ).otherwise(expanded)
    return F.concat(F.when(value < 0, "-").otherwise(""), digits)


def _expand_scientific_notation(scientific: Column) -> Column:
    exponent = F.substring_index(scientific, "e", -1).cast("int")
    digits = F.replace(F.substring_index(scientific, "e", 1), F.lit("."))
    padded = F.concat(
        F.repeat(F.lit("0"), -exponent), digits, F.repeat(F.lit("0"), exponent)
    )
    n_integer_digits = F.greatest(exponent, F.lit(0)) + 1
    fraction = F.rtrim(F.substr(padded, n_integer_digits + 1), F.lit("0"))
    return F.concat(
        F.left(padded, n_integer_digits),
        F.lit("."),
        F.when(fraction == "", "0").otherwise(fraction),
    )


def time_label(time: Column) -> Column:
    """Format a time as a TeX legend label, e.g. `$T = 0.05$`."""
    return F.concat(F.lit("$T = "), plain_decimal(time), F.lit("$"))
