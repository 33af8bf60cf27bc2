"""Recodes that map cleaned answers to their published values.

A recode is any function from `Column` to `Column`. All recodes here preserve nulls and, except
for `date_text`, pass unrecognised values through unchanged.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_position,
    coalesce,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    lower,
    lpad,
    regexp_extract,
    regexp_replace,
    replace,
    struct,
    substr,
    substring,
    try_element_at,
    upper,
    when,
)

from fieldlake.functions.casts import (
    DATE_PATTERN,
    FRACTION_AND_ZONE_PATTERN,
    TIME_PATTERN,
    to_date,
    to_integer,
)
from fieldlake.functions.names import as_column
from fieldlake.functions.text import holds, matches_pattern

Recode = Callable[[Column], Column]

# Values that exports use for selected and unselected options of a multiple-choice question.
SELECTED_VALUES = ("1", "1.0")
UNSELECTED_VALUES = ("0", "0.0")


def is_selected(cell: Column | str) -> Column:
    """Return whether a multiple-choice option is selected; false for null."""
    return holds(as_column(cell).isin(*SELECTED_VALUES))


def lookup_value(key: Column, mapping: Mapping) -> Column:
    """Look up each key in a small Python dictionary; null if the key is missing."""
    if not mapping:
        return lit(None)
    return try_element_at(
        create_map(*(lit(part) for entry in mapping.items() for part in entry)), key
    )


def labels(labels_by_code: Mapping[str, str]) -> Recode:
    """Build a recode that maps codes to labels, trying the lower-cased answer first and then the original."""
    return lambda cell: coalesce(
        lookup_value(lower(cell), labels_by_code),
        lookup_value(cell, labels_by_code),
        cell,
    )


def make_flag_recode(selected_label: str, unselected_label: str) -> Recode:
    """Build a recode that maps selected and unselected options to the given labels."""
    flag_labels = dict.fromkeys(SELECTED_VALUES, selected_label) | dict.fromkeys(
        UNSELECTED_VALUES, unselected_label
    )
    return lambda cell: coalesce(lookup_value(cell, flag_labels), cell)


flag_to_yes_no = make_flag_recode("Yes", "No")


def yes_no_case(cell: Column) -> Column:
    """Normalize any casing of `yes` and `no` to `Yes` and `No`."""
    return coalesce(lookup_value(lower(cell), {"yes": "Yes", "no": "No"}), cell)


def integer_text(cell: Column) -> Column:
    """Format a number as an integer string, truncating toward zero: `39.0` becomes `39` and `019` becomes `19`."""
    return coalesce(to_integer(cell, "bigint", truncate=True).cast("string"), cell)


def sentinel_label(cell: Column) -> Column:
    """Apply `integer_text` and replace the sentinel code 99 with `Don't know`."""
    return regexp_replace(integer_text(cell), r"\A99\z", "Don't know")


def capitalize_first(cell: Column) -> Column:
    """Upper-case the first character and leave the rest unchanged."""
    return concat(upper(substring(cell, 1, 1)), substr(cell, lit(2)))


def underscores_to_spaces(cell: Column) -> Column:
    """Replace underscores with spaces: `North_Gate` becomes `North Gate`."""
    return replace(cell, lit("_"), lit(" "))


def date_text(cell: Column) -> Column:
    """Format a date or timestamp string as `yyyy-MM-dd`; null if it cannot be parsed."""
    return to_date(cell).cast("string")


def wall_clock_text(cell: Column) -> Column:
    """`2025-03-01T09:15:00.250+01:00` becomes `2025-03-01 09:15:00`. Only the shape is checked."""
    return regexp_replace(
        cell, rf"(?s)\A({DATE_PATTERN})[T ](\d\d:\d\d:\d\d).*", "$1 $2"
    )


def time_of_day_text(cell: Column) -> Column:
    """Reformat `10:57:00.000+01:00` as `10:57:00+01`. A `Z` suffix becomes `+00`."""
    utc_offset = when(cell.endswith("Z"), "+00").otherwise(
        regexp_extract(cell, r"[+-]\d\d", 0)
    )
    return when(
        matches_pattern(cell, TIME_PATTERN + FRACTION_AND_ZONE_PATTERN),
        concat(substring(cell, 1, 8), utc_offset),
    ).otherwise(cell)


def range_label(cell: Column) -> Column:
    """Format a code as a range of 100 values, using its last three digits as the upper bound.

    For example, `1100` becomes `001 - 100` and `101200` becomes `101 - 200`.
    """
    upper_bound = substring(cell, -3, 3)
    lower_bound = lpad((upper_bound.try_cast("int") - 99).cast("string"), 3, "0")
    return when(
        matches_pattern(upper_bound, r"[1-9]\d\d"),
        concat_ws(" - ", lower_bound, upper_bound),
    ).otherwise(cell)


# Recodes that a column mapping can reference by name. `labels` is handled separately because it needs the
# code list from the mapping row.
LABELS_RECODE = "labels"
NAMED_RECODES: Mapping[str, Recode] = {
    "integer_text": integer_text,
    "sentinel_label": sentinel_label,
    "flag_to_yes_no": flag_to_yes_no,
    "yes_no_case": yes_no_case,
    "capitalize_first": capitalize_first,
    "underscores_to_spaces": underscores_to_spaces,
    "date_text": date_text,
    "wall_clock_text": wall_clock_text,
    "time_of_day_text": time_of_day_text,
    "range_label": range_label,
}


def recode_by_name(
    cell: Column,
    recode_name: Column,
    code_labels: Column,
    recodes: Mapping[str, Recode] = NAMED_RECODES,
) -> Column:
    """Apply the recode given by each row's `recode_name`. A null or unknown name leaves the value unchanged.

    `code_labels` is an array of `(code, label)` structs. If a code is duplicated, its first entry is used.
    """

    def find_entry(code: Column) -> Column:
        return get(
            code_labels, (array_position(code_labels["code"], code) - 1).cast("int")
        )

    default_entry = struct(cell.alias("code"), cell.alias("label"))
    recoded = when(
        recode_name == LABELS_RECODE,
        coalesce(find_entry(lower(cell)), find_entry(cell), default_entry)["label"],
    )
    for name, recode in recodes.items():
        recoded = recoded.when(recode_name == name, recode(cell))
    return recoded.otherwise(cell)
