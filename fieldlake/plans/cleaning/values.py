"""Profile how blanks, numbers and timestamps are parsed so the data team can choose a policy per column."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull, isnull

from fieldlake.functions.casts import (
    exceeds,
    format_rounded_timestamp,
    to_clock,
    to_date,
    to_integer,
    to_number,
)
from fieldlake.functions.text import is_digits
from fieldlake.operators.joins import create_literal_table, union_sheets
from fieldlake.operators.profile import count_blanks_by_policy, count_cleaned_values
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import ALL_SHEETS, HOUSEHOLDS

NUMERIC_QUESTIONS = (
    "age_hhead",
    "bedroom",
    "no_household",
    "household_no",
    "min_amount",
    "_gps_precision",
)


def normalize_interview_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each interview's dates and timestamps in device-local time, and count its unparseable timestamps."""
    timestamp_columns = {
        "start_local": "starttime",
        "end_local": "endtime",
        "submitted_at": "_submission_time",
    }
    households = Landing.at(spark, data_dir).cells(
        HOUSEHOLDS, *timestamp_columns.values(), "date_of_consent"
    )
    parse_error_flags = [
        (isnotnull(source) & isnull(target)).cast("int")
        for target, source in timestamp_columns.items()
    ]
    return households.withColumns(
        {target: to_clock(source) for target, source in timestamp_columns.items()}
    ).select(
        "row_id",
        to_date("starttime").alias("start_date"),
        to_date("date_of_consent").alias("consent_date"),
        *timestamp_columns,
        format_rounded_timestamp("start_local").alias("start_legacy"),
        sum(parse_error_flags).alias("bad_clocks"),
    )


def parse_numeric_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each distinct answer to the numeric questions as a double, an exact integer and a truncated integer."""
    answer_counts = count_cleaned_values(
        Landing.at(spark, data_dir).long_cells(HOUSEHOLDS, NUMERIC_QUESTIONS)
    )
    return answer_counts.withColumnRenamed("value_count", "row_count").withColumns(
        {
            "as_double": to_number("cell_value"),
            "exact_int": to_integer("cell_value"),
            "truncated_int": to_integer("cell_value", truncate=True),
            "is_positive": exceeds("cell_value", 0),
            "all_digits": is_digits("cell_value"),
        }
    )


def blank_policy_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing values per sheet and column under each of the five blank policies."""
    landing = Landing.at(spark, data_dir)
    questions = {sheet: landing.questions(sheet) for sheet in ALL_SHEETS}
    cells = union_sheets(
        {
            sheet.name: landing.long_cells(sheet, names)
            for sheet, names in questions.items()
        }
    )
    # List the columns explicitly so that empty sheets still appear in the report.
    column_records = [
        {"sheet": sheet.name, "column_name": name}
        for sheet, names in questions.items()
        for name in names
    ]
    columns_df = create_literal_table(
        spark, column_records, "sheet STRING, column_name STRING"
    )
    return columns_df.join(
        count_blanks_by_policy(cells, ["sheet"]), columns_df.columns, "left"
    ).fillna(0)
