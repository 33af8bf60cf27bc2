"""Decode location codes with each round's lookup table and report unknown codes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, when

from fieldlake.functions.recodes import lookup_value
from fieldlake.functions.text import is_digits, join_sorted
from fieldlake.operators.columns import long_cells
from fieldlake.operators.hierarchy import RAW_VALUE_PREFIX
from fieldlake.operators.joins import union_all
from fieldlake.operators.places import (
    LEVELS,
    LISTED_FLAG_PREFIX,
    build_code_lookup,
    decode_column,
    decode_places,
)
from fieldlake.operators.profile import count_cleaned_values
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.sheets import HOUSEHOLDS


def decode_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each coverage household's state, district, ward and settlement, and count the changed values."""
    landing = Landing.at(spark, data_dir).of(COVERAGE)
    code_columns = COVERAGE.place_codes
    decoded = decode_places(
        landing.rows(HOUSEHOLDS, *code_columns, context=["round_name"]),
        landing.locations,
        code_columns,
    )
    changed_count_expr = " + ".join(
        f"int({name} IS DISTINCT FROM {RAW_VALUE_PREFIX}{name})"
        for name in code_columns
    )
    return decoded.selectExpr(
        "row_id",
        "export_id",
        "states AS state",
        "lgas AS lga",
        "wards AS ward",
        "community_name AS community",
        f"{changed_count_expr} AS changed_count",
    )


def unknown_location_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lookup matches and list the numeric codes left after decoding, per export and location column."""
    landing = Landing.at(spark, data_dir)
    group_columns = ["export_id", "round_name"]
    unpivoted_dfs = []
    for survey in (COVERAGE, PHARMACY):
        substate_columns = [
            name for name in survey.place_codes if LEVELS[name] != "state"
        ]
        df = landing.of(survey).rows(
            survey.main, *substate_columns, context=["round_name"], raw=True
        )
        unpivoted_dfs.append(long_cells(df, substate_columns, group_columns))
    code_counts = count_cleaned_values(union_all(unpivoted_dfs), group_columns)
    decoded = decode_column(
        code_counts,
        build_code_lookup(landing.locations),
        "cell_value",
        lookup_value(col("column_name"), LEVELS),
    )
    value_count = col("value_count")
    is_unknown = is_digits("cell_value")
    return decoded.groupBy("export_id", "column_name").agg(
        F.sum(value_count).alias("filled_rows"),
        F.sum(
            when(col(LISTED_FLAG_PREFIX + "cell_value"), value_count).otherwise(0)
        ).alias("matched_rows"),
        F.sum(when(is_unknown, value_count).otherwise(0)).alias("unknown_rows"),
        join_sorted(collect_set(when(is_unknown, col("cell_value"))), ",").alias(
            "unknown_codes"
        ),
    )
