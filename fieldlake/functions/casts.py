"""Strict casts from cleaned strings to numbers, dates and device-local timestamps. Invalid values become null.

Spark's built-in casts are too permissive for manually entered answers: they accept `12f` as a number and `2019`
as a date. Every cast here therefore validates the format first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    expr,
    lit,
    regexp_substr,
    rint,
    substring,
    timestamp_add,
    translate,
    try_to_date,
    unix_seconds,
    when,
)

from fieldlake.functions.names import as_column
from fieldlake.functions.text import holds, matches_pattern

INTEGER_TYPES = ("smallint", "int", "bigint")
SUPPORTED_TYPES = ("string", *INTEGER_TYPES, "double", "date", "timestamp_ntz")

DATE_PATTERN = r"\d{4}-\d\d-\d\d"
TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"
FRACTION_AND_ZONE_PATTERN = r"(?:\.\d++)?(?:Z|[+-]\d\d(?::?\d\d)?)?"

_NUMBER_PATTERN = r"[+-]?(?:\d++(?:\.\d*+)?|\.\d++)(?:[eE][+-]?\d++)?"
_TIMESTAMP_MILLIS_PATTERN = rf"\A(?!0000)(?={DATE_PATTERN}(?:[T ]{TIME_PATTERN}{FRACTION_AND_ZONE_PATTERN})?\z){DATE_PATTERN}(?:.{TIME_PATTERN}(?:\.\d{{1,3}})?)?"
_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def _parse_double(cell: Column) -> Column:
    return when(matches_pattern(cell, _NUMBER_PATTERN), cell).try_cast("double")


def to_number(cell: Column | str) -> Column:
    """Parse a decimal string, with optional sign, fraction and exponent, as a finite double."""
    number = _parse_double(as_column(cell))
    return when(F.abs(number) < float("inf"), number)


def to_integer(
    cell: Column | str, data_type: str = "int", *, truncate: bool = False
) -> Column:
    """Parse an integer: `39.0` becomes 39, and `3.7` becomes null, or 3 with `truncate`. Return null on overflow."""
    cell = as_column(cell)
    number = _parse_double(cell)
    is_castable = F.abs(number) < float(2**63)
    if not truncate:
        is_castable &= number == rint(number)
    # Cast integer strings directly, because a double loses precision beyond 53 bits.
    return when(matches_pattern(cell, r"[+-]?\d+"), cell.try_cast(data_type)).when(
        is_castable, number.try_cast(data_type)
    )


def exceeds(cell: Column | str, threshold: float) -> Column:
    """Return whether the cell is a number greater than `threshold`; false for non-numeric values."""
    return holds(to_number(cell) > threshold)


def equals_number(cell: Column | str, number: float) -> Column:
    """Return whether the cell equals `number`, regardless of formatting; false for non-numeric values."""
    return holds(_parse_double(as_column(cell)) == number)


def to_date(cell: Column | str, fallback_formats: Sequence[str] = ()) -> Column:
    """Parse the first ten characters as year-month-day, falling back to each of `fallback_formats` in order."""
    cell = as_column(cell)
    date_prefix = substring(cell, 1, 10)
    iso_date = when(
        matches_pattern(date_prefix, r"(?!0000)\d{4}-\d\d?-\d\d?"), date_prefix
    ).try_cast("date")
    return coalesce(
        iso_date, *(try_to_date(cell, pattern) for pattern in fallback_formats)
    )


def to_clock(cell: Column | str) -> Column:
    """Parse device-local time as `timestamp_ntz`, truncated to milliseconds. Any UTC offset is dropped, not applied."""
    return regexp_substr(as_column(cell), lit(_TIMESTAMP_MILLIS_PATTERN)).try_cast(
        "timestamp_ntz"
    )


def cast_to_type(
    cell: Column | str, data_type: str, *, truncate: bool = False
) -> Column:
    """Cast the cell to one of `SUPPORTED_TYPES`."""
    if data_type in INTEGER_TYPES:
        return to_integer(cell, data_type, truncate=truncate)
    return {
        "string": as_column,
        "double": to_number,
        "date": to_date,
        "timestamp_ntz": to_clock,
    }[data_type](cell)


# `date_format` and `timestampdiff` convert a `timestamp_ntz` through the session time zone, which shifts times
# that fall in a daylight saving gap. The functions below use plain arithmetic instead.


def to_epoch_millis(timestamp: Column | str) -> Column:
    """Convert a `timestamp_ntz` to milliseconds since 1970-01-01 00:00."""
    return ((as_column(timestamp) - expr(_EPOCH)).cast("decimal(15,3)") * 1000).cast(
        "bigint"
    )


def _from_epoch_seconds(seconds: Column) -> Column:
    return timestamp_add("SECOND", seconds, expr(_EPOCH))


def format_rounded_timestamp(timestamp: Column | str) -> Column:
    """Format a `timestamp_ntz` for the append-only tables: rounded half-even to the second, with a `+00` suffix."""
    seconds = rint(to_epoch_millis(timestamp) / 1000).cast("bigint")
    return concat(_from_epoch_seconds(seconds).cast("string"), lit("+00"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as a filename-safe UTC string with second precision, e.g. `20250301T091500Z`."""
    seconds = unix_seconds(as_column(timestamp))
    return concat(
        translate(_from_epoch_seconds(seconds).cast("string"), " -:", "T"), lit("Z")
    )
