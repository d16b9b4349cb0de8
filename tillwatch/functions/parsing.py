"""Strict parsers for text from terminals and exports. Malformed input returns null instead of raising an error."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    explode,
    length,
    lit,
    regexp_extract_all,
    replace,
    substring,
    substring_index,
    trim,
    when,
)

# Accepted number and timestamp formats.
INTEGER_PATTERN = r"\A *+[+-]?[0-9]++(?:\.[0-9]*+)? *+\z"
DECIMAL_PATTERN = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
BLANK_CELL_PATTERN = r"\A *+(?i:nan)? *+\z"
_YEAR_PATTERN = r"(?!0000)[0-9]{4}"
_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
TERMINAL_TIME_PATTERN = (
    rf"\A[0-9][0-9]-[0-9][0-9]-{_YEAR_PATTERN} {_TIME_OF_DAY_PATTERN}\z"
)
PROFILE_TIME_PATTERN = rf"\A{_YEAR_PATTERN}-[0-9][0-9]-[0-9][0-9](?:T{_TIME_OF_DAY_PATTERN}\.[0-9][0-9][0-9]Z| {_TIME_OF_DAY_PATTERN})\z"

# Matches one quoted or unquoted CSV field and its trailing comma.
CSV_FIELD_PATTERN = r'("(?:[^"]++|"")*+"|[^,]*+),'


def parse_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse a signed ASCII integer, ignoring padding and truncating any fraction, so ``-012.7`` becomes -12."""
    return when(
        text.rlike(INTEGER_PATTERN), substring_index(text, ".", 1).try_cast(sql_type)
    )


def parse_double(text: Column) -> Column:
    """Parse a finite double with an optional sign, fraction and exponent."""
    value = text.try_cast("double")
    return when(text.rlike(DECIMAL_PATTERN) & (F.abs(value) < math.inf), value)


def is_blank(text: Column) -> Column:
    """Return whether a value is missing (null, empty or ``nan``), as opposed to malformed."""
    return text.isNull() | text.rlike(BLANK_CELL_PATTERN)


def parse_terminal_time(text: Column) -> Column:
    """Parse a UTC timestamp in the exact terminal format, ``dd-MM-yyyy HH:mm:ss``."""
    iso_date = concat_ws(
        "-", substring(text, 7, 4), substring(text, 4, 2), substring(text, 1, 2)
    )
    return when(
        text.rlike(TERMINAL_TIME_PATTERN),
        _parse_utc_time(iso_date, clock=substring(text, 12, 8)),
    )


def parse_profile_time(text: Column) -> Column:
    """A UTC time written like ``2024-01-02T18:00:00.000Z`` or ``2024-01-02 18:00:00``, cut to whole seconds."""
    text = trim(text)
    return when(
        text.rlike(PROFILE_TIME_PATTERN),
        _parse_utc_time(substring(text, 1, 10), clock=substring(text, 12, 8)),
    )


def split_csv_fields(line: Column) -> Column:
    """Split a CSV record into any number of fields. Quoted fields keep their quotes; see ``unquote``."""
    return regexp_extract_all(concat(line, lit(",")), lit(CSV_FIELD_PATTERN), 1)


def unquote(field: Column) -> Column:
    """If a CSV field is quoted, strip the enclosing double quotes and unescape any embedded ones."""
    content = field.substr(lit(2), length(field) - 2)
    return when(field.like('"%"'), replace(content, lit('""'), lit('"'))).otherwise(
        field
    )


def evaluate_once(expr: Column) -> Column:
    """Wrap an expensive expression in a generator so that Spark does not inline it into downstream filters."""
    return explode(array(expr))


def _parse_utc_time(date: Column, clock: Column) -> Column:
    """Parse with a cast, which rejects invalid dates just as a format pattern does but is over twice as fast."""
    return concat(date, lit("T"), clock, lit("Z")).try_cast("timestamp")
