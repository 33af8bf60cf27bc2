"""String helpers for whitespace trimming, missing-value handling and multiple-choice answers."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    coalesce,
    expr,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    size,
    sort_array,
    substring_index,
    when,
)

from fieldlake.functions.names import as_column, quoted

# Code points with the Unicode White_Space property. By default, `trim` removes only spaces.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\N{OGHAM SPACE MARK}"
    + "".join(map(chr, range(0x2000, 0x200B)))
    + "\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}\N{NARROW NO-BREAK SPACE}"
    + "\N{MEDIUM MATHEMATICAL SPACE}\N{IDEOGRAPHIC SPACE}"
)
_WHITE_SPACE_LAST_BYTES = bytes(
    sorted({char.encode()[-1] for char in WHITE_SPACE})
).hex()


@dataclass(frozen=True)
class BlankPolicy:
    """Defines which values count as missing: nulls and, unless `keeps_text` is set, empty strings and `words`."""

    name: str
    words: tuple[str, ...] = ()
    any_case: bool = False
    keeps_text: bool = False


RAW = BlankPolicy("raw", keeps_text=True)
AUDIT = BlankPolicy("audit")
CELL = BlankPolicy("cell", ("nan", "None"))
RECODE = BlankPolicy("recode", ("nan",), any_case=True)
RULE = BlankPolicy("rule", ("nan", "none", "na"), any_case=True)
BLANK_POLICIES = (RAW, AUDIT, CELL, RECODE, RULE)


# Nearly every input column is cleaned, so these expressions are built as SQL strings, which take one
# Py4J call instead of dozens.


def trim_sql(cell: str, policy: BlankPolicy = CELL) -> str:
    """Build SQL that trims a cell. Trimming is slow and rarely needed, so the first and last bytes are checked first."""
    if policy.keeps_text:
        return cell
    is_trimmed = f"{cell} >= '!' AND {cell} <= '~' AND NOT contains(x'{_WHITE_SPACE_LAST_BYTES}', substring(binary({cell}), -1))"
    return f"if({is_trimmed}, {cell}, trim(BOTH '{WHITE_SPACE}' FROM {cell}))"


def null_if_blank_sql(trimmed_sql: str, policy: BlankPolicy = CELL) -> str:
    """Build SQL that converts a trimmed value to null if it is blank under `policy`."""
    if policy.keeps_text:
        return trimmed_sql
    # Testing the trimmed value twice triggers subexpression elimination, so Spark evaluates it only once.
    is_present = f"{trimmed_sql} != ''"
    if policy.words:
        normalized_sql = f"lower({trimmed_sql})" if policy.any_case else trimmed_sql
        is_present += (
            f" AND {normalized_sql} NOT IN ({', '.join(map(repr, policy.words))})"
        )
    return f"CASE WHEN {is_present} THEN {trimmed_sql} END"


def clean_cell_sql(cell: str, policy: BlankPolicy = CELL) -> str:
    """Build SQL that trims a cell and converts it to null if it is blank under `policy`."""
    return null_if_blank_sql(trim_sql(cell, policy), policy)


def strip(cell: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return (
        expr(trim_sql(quoted(cell)))
        if isinstance(cell, str)
        else btrim(cell, lit(WHITE_SPACE))
    )


def clean(column_name: str, policy: BlankPolicy = CELL) -> Column:
    """Trim a column and convert values that are blank under `policy` to null, preserving the column name."""
    return expr(
        f"{clean_cell_sql(quoted(column_name), policy)} AS {quoted(column_name)}"
    )


def holds(condition: Column) -> Column:
    """Coalesce a null condition to false so that it can be safely negated and counted."""
    return coalesce(condition, lit(False))


def matches_pattern(cell: Column | str, pattern: str) -> Column:
    """Return whether the entire cell matches a regular expression; false for null."""
    return holds(regexp_like(as_column(cell), lit(rf"\A(?:{pattern})\z")))


def is_digits(cell: Column | str) -> Column:
    """Return whether the cell contains only ASCII digits."""
    return matches_pattern(cell, "[0-9]+")


def is_answered(cell: Column | str) -> Column:
    """Return whether a cleaned cell contains an answer rather than null or a "not applicable" placeholder."""
    return holds(~lower(as_column(cell)).isin(*RULE.words))


def has_choice(cell: Column | str, *choices: str) -> Column:
    """Return whether a cleaned cell contains any of `choices` as a whole word, ignoring case and outer double quotes."""
    choices_pattern = "|".join(re.escape(choice.lower()) for choice in choices)
    return holds(
        regexp_like(
            lower(as_column(cell)),
            lit(rf'(?U)(?:\A"*|\s)(?:{choices_pattern})(?:"*\z|\s)'),
        )
    )


def name_part(label: Column | str) -> Column:
    """Extract the name from a `name-age` label: the text before the first hyphen, or null if that is empty."""
    return nullif(strip(substring_index(as_column(label), "-", 1)), lit(""))


def age_part(label: Column | str) -> Column:
    """Extract the age from a `name-age` label: the first run of digits after the first hyphen, as a string."""
    return nullif(
        regexp_extract(as_column(label), r"\A[^-]*+-[^0-9]*+([0-9]+)", 1), lit("")
    )


def join_sorted(values: Column | str, separator: str) -> Column:
    """Sort an array and join its elements into a string; null for an empty array."""
    return when(size(values) > 0, array_join(sort_array(values), separator))
