"""Approximate profiling with mergeable sketches: a single scan, with shuffle size independent of row count."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from fieldlake.operators.columns import long_cells
from fieldlake.operators.profile import filled_cells
from fieldlake.plans.fieldwork.timing import get_interview_timings
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS

# 2^14 HyperLogLog buckets give a standard error of 0.8 percent.
HLL_BUCKET_BITS = 14

QUANTILES = {"p05_ms": 0.05, "p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

HIGH_CARDINALITY_QUESTIONS = (
    "enum_id",
    "unique_code",
    "phone_no",
    "household_headname",
    "latitude",
)

# Flag values that make up at least this share of a high-cardinality column. Tracking 10,000 values keeps
# the sketch's error under 0.04 percent of the cell count.
PLACEHOLDER_SHARE_THRESHOLD = 0.003
MAX_TRACKED_VALUES = 10_000


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-blank count and approximate distinct count per survey and household column."""
    landing = Landing.at(spark, data_dir)
    questions = landing.questions(HOUSEHOLDS)
    surveys = landing.surveys_with(HOUSEHOLDS)
    raw_cells = long_cells(
        landing.rows(HOUSEHOLDS, *questions, context=["survey"], raw=True),
        questions,
        ["survey"],
    )

    def build_survey_stats(survey: str) -> Column:
        value = when(col("survey") == survey, col("cell_value"))
        estimate = hll_sketch_estimate(hll_sketch_agg(value, HLL_BUCKET_BITS)).alias(
            "distinct_estimate"
        )
        return struct(
            lit(survey).alias("survey"), count(value).alias("filled_rows"), estimate
        )

    # Spark falls back to sort-based aggregation above 128 sketch groups per task, so group by column only.
    return (
        filled_cells(raw_cells)
        .groupBy("column_name")
        .agg(array(*map(build_survey_stats, surveys)).alias("sketches"))
        .select("column_name", inline("sketches"))
        .where("filled_rows > 0")
        .select("survey", "column_name", "filled_rows", "distinct_estimate")
    )


def approx_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate interview duration quantiles per round, in milliseconds."""
    timings = get_interview_timings(Landing.at(spark, data_dir).latest()).where(
        "duration_ms IS NOT NULL"
    )
    quantiles = percentile_approx(
        "duration_ms", list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return timings.groupBy("round_name").agg(
        count("*").alias("timed_count"),
        *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
    )


def approx_placeholder_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters, such as placeholders and shared logins, in columns that should be nearly unique."""
    cells = filled_cells(
        Landing.at(spark, data_dir).long_cells(HOUSEHOLDS, HIGH_CARDINALITY_QUESTIONS)
    )
    # At most this many values can reach even half of the share threshold.
    top_k = round(2 / PLACEHOLDER_SHARE_THRESHOLD)
    frequent_values = expr(f"approx_top_k(cell_value, {top_k}, {MAX_TRACKED_VALUES})")
    return (
        cells.groupBy("column_name")
        .agg(count("*").alias("filled_rows"), frequent_values.alias("frequent"))
        .select(
            "column_name",
            "filled_rows",
            inline("frequent").alias("cell_value", "count_estimate"),
        )
        .where(
            col("count_estimate") >= PLACEHOLDER_SHARE_THRESHOLD * col("filled_rows")
        )
        .select("column_name", "cell_value", "filled_rows", "count_estimate")
    )
