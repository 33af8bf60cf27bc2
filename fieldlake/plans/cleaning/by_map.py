"""Report how the configurable column mappings transform answers. Editing `field_maps` requires no code changes.

Cells are joined to their mappings, so the query plan size is independent of the number of mappings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from fieldlake.functions.recodes import recode_by_name
from fieldlake.functions.text import clean
from fieldlake.operators.checks import summarize_cast_failures, find_overlong_values
from fieldlake.operators.profile import count_cleaned_values
from fieldlake.sources.field_maps import MAP_TYPES, mapped_cells, maps_in_force
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE

_SOURCE_KEY = ["survey", "sheet", "column_name"]


def _build_recode_expr() -> Column:
    return recode_by_name(col("cell_value"), col("recode"), col("code_labels"))


def recode_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the recoded value and row count for each mapping and distinct answer, excluding identifiers."""
    landing = Landing.at(spark, data_dir)
    mappings = maps_in_force(landing.table("field_maps")).where(
        "recode != '' AND NOT is_identifier"
    )
    answer_counts = count_cleaned_values(
        mapped_cells(landing, mappings), ["survey", "sheet"]
    )
    recoded = answer_counts.join(mappings, _SOURCE_KEY).withColumn(
        "recoded_value", _build_recode_expr()
    )
    return recoded.selectExpr(
        "map_id",
        "cell_value",
        "db_name",
        "recoded_value",
        "value_count AS row_count",
        "recoded_value IS DISTINCT FROM cell_value AS changed",
    )


def cast_failures_by_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize approved answers that fail to cast to their declared type after recoding, per export and mapping."""
    landing = Landing.at(spark, data_dir)
    mappings = maps_in_force(landing.table("field_maps")).where("data_type != 'string'")
    cells = mapped_cells(landing, mappings, approved_only=True).withColumn(
        "cell_value", clean("cell_value")
    )
    recoded = cells.join(mappings, _SOURCE_KEY).withColumn(
        "cell_value", _build_recode_expr()
    )
    return summarize_cast_failures(
        recoded, ["export_id", "map_id", "db_name", "db_type"], MAP_TYPES.values()
    )


def truncate_long_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return coverage answers that exceed their mapping's `max_length`, with the truncated values."""
    landing = Landing.at(spark, data_dir).of(COVERAGE)
    mappings = (
        maps_in_force(landing.table("field_maps"))
        .where(col("survey") == COVERAGE.name)
        .where("max_length > 0")
    )
    # Cleaning never lengthens a value, so pre-filter on byte length and clean only those cells.
    candidates = (
        mapped_cells(landing, mappings)
        .join(mappings, _SOURCE_KEY)
        .where("octet_length(cell_value) > max_length")
    )
    truncated = find_overlong_values(
        candidates.withColumn("cell_value", clean("cell_value"))
    )
    return truncated.select(
        "map_id",
        "row_id",
        "export_id",
        "sheet",
        "db_name",
        "full_length",
        "stored_value",
    )
