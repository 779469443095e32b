"""Strict parsing of strings into typed values.

Spark's casts also accept padding, exponents, ``NaN`` and partial dates. These indicate a broken feed,
so each string is validated against a regex first. Malformed values become null.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from bayledger.functions.times import from_micros

_NUMBER_REGEX = r"\A-?[0-9]+(\.[0-9]+)?\z"
_TIMESTAMP_REGEX = (
    r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
)

# A time format is a Spark datetime pattern or one of these aliases: ``yyyy-MM-dd HH:mm:ss`` with up to six
# fractional digits, and the same with a ``T`` separator instead of the space.
ISO_TIME, ISO_T_TIME = "iso", "iso-t"
DEFAULT_TIME_FORMATS = (ISO_TIME,)


def _time_pattern_to_regex(pattern: str) -> str:
    """Build a regex that enforces a pattern's numeric field widths. Spark alone accepts ``001`` as a day."""

    def token_to_regex(token: str) -> str:
        if token == "yyyy":
            return "(?!0000)[0-9]{4}"
        if re.fullmatch("[MdHhms]{1,2}", token):
            return f"[0-9]{{{len(token)},2}}"
        return ".*" if token[0].isalpha() or token[0] in "'[]" else re.escape(token)

    token_matches = re.finditer(r"'[^']*'|\[.*\]|([A-Za-z])\1*|.", pattern)
    return (
        r"\A"
        + "".join(token_to_regex(token_match[0]) for token_match in token_matches)
        + r"\z"
    )


def parse_timestamp(text: Column, time_format: str = ISO_TIME) -> Column:
    """Parse a string as ``timestamp_ntz``, returning null unless the entire string matches the format."""
    if time_format in (ISO_TIME, ISO_T_TIME):
        regex = (
            _TIMESTAMP_REGEX
            if time_format == ISO_TIME
            else _TIMESTAMP_REGEX.replace(" ", "T")
        )
        return F.when(text.rlike(regex), text.try_cast("timestamp_ntz"))
    as_utc = F.try_to_timestamp(F.concat(text, F.lit(" Z")), F.lit(f"{time_format} X"))
    return F.when(
        text.rlike(_time_pattern_to_regex(time_format)),
        from_micros(F.unix_micros(as_utc)),
    )


def match_time_format(text: Column, time_formats: Sequence[str]) -> Column:
    """Return the 1-based index of the first format that parses the string, or null if none does."""
    matches = (
        F.when(parse_timestamp(text, fmt).isNotNull(), index)
        for index, fmt in enumerate(time_formats, 1)
    )
    return F.coalesce(*matches)


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an ``int`` or ``bigint``, rounding half away from zero and returning null on overflow."""
    return F.when(
        text.rlike(_NUMBER_REGEX), text.try_cast("decimal(20,0)").try_cast(sql_type)
    )


def parse_double(text: Column) -> Column:
    """Parse a double, returning null for malformed or non-finite values."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER_REGEX) & is_finite(value), value)


def parse_as(
    text: Column, sql_type: str, time_formats: Sequence[str] = DEFAULT_TIME_FORMATS
) -> Column:
    """Parse a string as one of the types in the declared schemas. Timestamps use the first matching format."""
    match sql_type:
        case "string":
            return text
        case "timestamp_ntz":
            return F.coalesce(
                *(parse_timestamp(text, time_format) for time_format in time_formats)
            )
        case "double":
            return parse_double(text)
        case "int" | "bigint":
            return parse_integer(text, sql_type)
    raise ValueError(f"no conversion from text to {sql_type}")


def is_finite(value: Column) -> Column:
    """Return false for infinities and for NaN, which Spark sorts above infinity."""
    return F.abs(value) < float("inf")


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null. The feeds use NaN for missing values, but Spark would sum and sort it as a number."""
    return F.when(~F.isnan(value), value)
