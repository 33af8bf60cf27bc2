"""Interview timing reports. A shared login can account for much of a round and skew the data, so no
step here processes all of a login's interviews in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    expr,
    floor,
    hour,
    when,
)

from fieldlake.folders import materialize_derived
from fieldlake.functions.casts import to_epoch_millis, to_clock
from fieldlake.operators.approval import REJECTED
from fieldlake.operators.joins import join_on
from fieldlake.operators.ranking import exact_median, add_running_totals
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS

MINUTE_MS = 60_000
RUSHED_THRESHOLD_MINUTES = 15

# First and last hour of the day (both inclusive) in which interviews are expected to start.
WORKING_HOURS = (6, 19)


def get_interview_timings(landing: Landing, *columns: str) -> DataFrame:
    """Return households with `columns`, `start_local`, `end_local` and `duration_ms` (null unless end is after start)."""
    households = landing.rows(
        HOUSEHOLDS, "starttime", "endtime", *columns, context=["round_name"]
    )
    parsed_df = compute_once(
        households, start_local=to_clock("starttime"), end_local=to_clock("endtime")
    )
    duration = when(
        expr("end_local > start_local"),
        to_epoch_millis("end_local") - to_epoch_millis("start_local"),
    )
    return parsed_df.withColumn("duration_ms", duration).drop("starttime", "endtime")


def _build_scorecard(interviews: DataFrame) -> DataFrame:
    group_keys = ["round_name", "enum_id"]
    counts = interviews.groupBy(*group_keys).agg(
        count("*").alias("interview_count"),
        count_if(col(HOUSEHOLDS.status) == REJECTED).alias("rejected_count"),
        count("duration_ms").alias("timed_count"),
        count_if(col("duration_ms") < RUSHED_THRESHOLD_MINUTES * MINUTE_MS).alias(
            "rushed_count"
        ),
        count_if(~hour("start_local").between(*WORKING_HOURS)).alias("night_count"),
        count_distinct(col("start_local").cast("date")).alias("days_worked"),
    )
    medians = exact_median(interviews, group_keys, "duration_ms", 10 * MINUTE_MS)
    return counts.join(medians, group_keys, "left").selectExpr(
        *group_keys,
        "interview_count",
        "rejected_count",
        "timed_count",
        "rushed_count",
        f"median / {MINUTE_MS} AS median_minutes",
        "night_count",
        "days_worked",
    )


def enumerator_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report workload, rejections, rushed and night-time interviews, and median duration per interviewer and round."""
    timings = get_interview_timings(
        Landing.at(spark, data_dir).latest(), "enum_id", HOUSEHOLDS.status
    )
    return materialize_derived(
        timings.fillna({"enum_id": "(blank)"}).drop("row_id", "export_id", "end_local"),
        _build_scorecard,
    )


def _count_overlaps(interviews: DataFrame) -> DataFrame:
    group_keys = ["export_id", "enum_id"]
    events = interviews.selectExpr(
        "*", "stack(2, start_local, true, end_local, false) AS (moment, is_start)"
    )
    event_counts = events.groupBy(*group_keys, "moment").agg(
        count_if("is_start").alias("starts"), count_if(~col("is_start")).alias("ends")
    )
    hour_bucket = floor(to_epoch_millis("moment") / (60 * MINUTE_MS))
    running_totals = add_running_totals(
        event_counts, group_keys, "moment", hour_bucket, ["starts", "ends"]
    )
    return (
        join_on(events, running_totals, [*group_keys, "moment"])
        .groupBy(*interviews.columns)
        .agg(
            expr("sum(if(is_start, -ends_so_far, starts_so_far - starts)) - 1").alias(
                "overlap_count"
            )
        )
        .where("overlap_count > 0")
    )


def overlapping_interviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find interviews that overlap with others from the same login, with an exact overlap count.

    The count is the number of interviews that started before this one ended, minus those that had ended by its
    start, minus the interview itself. It is computed from two running totals, which avoids a pairwise self-join.
    """
    timings = get_interview_timings(Landing.at(spark, data_dir).latest(), "enum_id")
    interviews = timings.where("enum_id IS NOT NULL AND end_local > start_local")
    return materialize_derived(
        interviews.select("row_id", "export_id", "enum_id", "start_local", "end_local"),
        _count_overlaps,
    )
