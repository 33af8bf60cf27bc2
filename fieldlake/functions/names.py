"""Helpers for inspecting export headers and normalizing them to column names."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    coalesce,
    expr,
    get,
    lit,
    lower,
    regexp_replace,
    startswith,
)

# Spreadsheet tools name headerless columns with this prefix followed by a number.
ARTEFACT_PREFIX = "Unnamed:"

# Column listing the headers missing from a row's export. See `absent_headers`.
ABSENT_HEADERS = "_absent_headers"

# Bronze map column (header to value) for answers that have no dedicated column.
OTHER_CELLS = "_other_cells"

_MAX_FOLDER_NAME_LENGTH = 100

_UNSAFE_CHAR_PATTERN = "[^0-9a-z_]"


def quoted(name: str) -> str:
    """Quote an identifier so that dots, spaces and backticks are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def as_column(cell: Column | str) -> Column:
    """Convert a literal column name to a `Column`. Expressions pass through unchanged."""
    return expr(quoted(cell)) if isinstance(cell, str) else cell


def column_of(header: str) -> str:
    """The column that holds a header's cells: `meta/rootUuid` is kept in `meta_rootuuid`."""
    return re.sub(_UNSAFE_CHAR_PATTERN, "_", header.lower())


def header_column(header: Column | str) -> Column:
    """Apply the `column_of` normalization to a column of header values."""
    return regexp_replace(lower(header), _UNSAFE_CHAR_PATTERN, "_")


def is_artefact_header(header: Column | str) -> Column:
    """Return whether the header was generated by a spreadsheet tool rather than defined by the form."""
    return startswith(header, lit(ARTEFACT_PREFIX))


def get_sheet_headers(sheets: Column | str, sheet_name: Column) -> Column:
    """Return the non-null headers of the first sheet named `sheet_name`, or an empty array if there is none."""
    first_match = get(F.filter(sheets, lambda entry: entry["sheet"] == sheet_name), 0)
    return coalesce(
        array_compact(first_match["headers"]), array().cast("array<string>")
    )


def absent_headers(sheet_name: str, headers: Iterable[str]) -> Column:
    """Return the `headers` that are missing from the given sheet, for each row of `exports`."""
    expected_headers = lit(list(headers)).cast("array<string>")
    return array_except(
        expected_headers, get_sheet_headers("sheets", lit(sheet_name))
    ).alias(ABSENT_HEADERS)


def to_folder_name(value_sql: str) -> Column:
    """Encode the value of a SQL expression as a unique directory name that is safe on any file system.

    Unsafe bytes are escaped as `~` followed by two hex digits. Names over the length limit are truncated and
    suffixed with a hash of the full value.
    """
    string_sql = f"string({value_sql})"
    escaped_sql = f"replace(replace(url_encode({string_sql}), '%', '~'), '*', '~2A')"
    return expr(
        f"""
        CASE WHEN {string_sql} IS NULL THEN '~null' WHEN {string_sql} = '' THEN '~'
             WHEN length({escaped_sql}) <= {_MAX_FOLDER_NAME_LENGTH} THEN {escaped_sql}
             ELSE concat(left({escaped_sql}, {_MAX_FOLDER_NAME_LENGTH} - 34), '~~', left(sha2({string_sql}, 256), 32)) END"""
    )
