"""Location code decoding against each round's code list, and export-level labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    bitwise_not,
    coalesce,
    col,
    expr,
    inline,
    isnotnull,
    lit,
    map_contains_key,
    map_from_entries,
    max_by,
    min_by,
    regexp_substr,
    struct,
    translate,
    try_element_at,
    upper,
    when,
)

from fieldlake.functions.keys import code_prefix
from fieldlake.functions.recodes import lookup_value
from fieldlake.functions.text import holds, is_digits
from fieldlake.operators.hierarchy import RAW_VALUE_PREFIX

# Maps each sheet column to its administrative level in the code list.
LEVELS = {
    "states": "state",
    "lgas": "lga",
    "wards": "ward",
    "community_name": "settlement",
}

# Household codes are prefixed with the campaign cycle in which they were assigned.
CYCLES = {
    "B": "Baseline",
    "C1": "Baseline",
    "C2": "Second",
    "C3": "Third",
    "C4": "Fourth",
}

# Prefix of the flag columns that record whether a value was found in the code list.
LISTED_FLAG_PREFIX = "_listed_"


def build_code_lookup(locations: DataFrame) -> DataFrame:
    """Build a lookup from the cleaned code list: one row per `round_name` and `code`, with `labels` by level.

    For duplicate codes, the last line takes precedence. States are read only from lines with a state label
    and have two special cases: a non-numeric code keeps its first label, and a numeric code that is not listed
    explicitly is inferred from the district (LGA) codes, which are the state code followed by two digits.
    """
    line_id = col("line_id")

    def build_entry(
        level: str, code: Column, explicit: bool = True, order: Column = line_id
    ) -> Column:
        label = struct(lit(level).alias("level"), col(f"{level}_label").alias("label"))
        rank = struct(lit(explicit).alias("stated"), order.alias("order"))
        return struct(code.alias("code"), label.alias("entry"), rank.alias("rank"))

    has_state_label = isnotnull("state_label")
    state_code = when(has_state_label, col("state_code"))
    inferred_state_code = when(
        has_state_label, regexp_substr("lga_code", lit(r"\A\d+(?=\d\d\z)"))
    )
    entries = array(
        build_entry(
            "state",
            state_code,
            order=when(is_digits(state_code), line_id).otherwise(bitwise_not(line_id)),
        ),
        build_entry("state", inferred_state_code, explicit=False),
        *(
            build_entry(level, col(f"{level}_code"))
            for level in LEVELS.values()
            if level != "state"
        ),
    )
    top_entries = [
        max_by("entry", when(col("entry.level") == level, col("rank")))
        for level in LEVELS.values()
    ]
    return (
        locations.select("round_name", inline(entries))
        .groupBy("round_name", "code")
        .agg(map_from_entries(array_compact(array(*top_entries))).alias("labels"))
    )


def decode_column(
    df: DataFrame, lookup_df: DataFrame, name: str, level: Column
) -> DataFrame:
    """Replace a column's codes with their `build_code_lookup` labels for the row's `round_name`.

    Unknown codes are left unchanged. Adds the raw code under `RAW_VALUE_PREFIX` and a flag for whether it was
    found under `LISTED_FLAG_PREFIX`.
    """
    entries = lookup_df.toDF("_book_round", "_book_code", "_labels")
    is_listed = holds(map_contains_key("_labels", level))
    decoded = when(is_listed, try_element_at("_labels", level)).otherwise(col(name))
    return (
        df.join(
            entries, expr(f"round_name = _book_round AND {name} = _book_code"), "left"
        )
        .withColumns(
            {
                RAW_VALUE_PREFIX + name: col(name),
                LISTED_FLAG_PREFIX + name: is_listed,
                name: decoded,
            }
        )
        .drop(*entries.columns)
    )


def decode_places(
    df: DataFrame, locations: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Decode the location `columns` present in `df`. All joins use the same lookup, which Spark builds once."""
    lookup_df = build_code_lookup(locations)
    for name in [name for name in columns if name in df.columns]:
        df = decode_column(df, lookup_df, name, lit(LEVELS[name]))
    return df


def _first_non_null(name: str) -> Column:
    return min_by(name, when(isnotnull(name), col("row_id")))


def derive_export_labels(households: DataFrame) -> DataFrame:
    """Derive each export's labels from its first decoded state and the prefix of its first household code.

    Returns `state_label` and `cycle_label` for file names, and `export_cycle` for the published tables.
    """
    first_values_df = households.groupBy("export_id").agg(
        _first_non_null("states").alias("state"),
        code_prefix(_first_non_null("unique_code")).alias("prefix"),
    )
    prefix = col("prefix")
    cycle = coalesce(lookup_value(prefix, CYCLES), prefix)
    return first_values_df.select(
        "export_id",
        coalesce(translate(upper("state"), " ", "_"), lit("UNKNOWN_STATE")).alias(
            "state_label"
        ),
        coalesce(
            when(cycle == "Baseline", "BASELINE"), prefix, lit("UNKNOWN_CYCLE")
        ).alias("cycle_label"),
        cycle.alias("export_cycle"),
    )
