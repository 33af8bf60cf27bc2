"""Track fieldwork progress against the sampling plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, isnotnull, lit, when

from fieldlake.functions.casts import to_integer
from fieldlake.operators.approval import is_approved
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.ranking import last_per_key
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.sheets import HOUSEHOLDS


def sampling_frame_progress(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return planned, submitted and approved household counts and the shortfall per coverage round and settlement.

    Unvisited settlements appear with zero counts. Codes missing from the sampling frame have a null planned count.
    """
    landing = Landing.at(spark, data_dir).latest().of(COVERAGE)
    settlement_key = ["round_name", "settlement_code"]
    locations = landing.locations.join(landing.exports, "round_name", "left_semi")
    planned_df = last_per_key(locations, settlement_key, ["line_id"]).select(
        *settlement_key,
        lit(True).alias("on_list"),
        "settlement_label",
        to_integer("sample_count", "bigint").alias("planned_count"),
    )
    households = with_root(
        landing.rows(
            HOUSEHOLDS,
            *HOUSEHOLDS.link_columns,
            "community_name",
            context=["round_name"],
        )
    )
    submitted_df = (
        households.withColumnRenamed("community_name", "settlement_code")
        .groupBy(*settlement_key, "root_uuid")
        .agg(F.max(is_approved(HOUSEHOLDS)).alias("approved"))
        .groupBy(*settlement_key)
        .agg(
            count("root_uuid").alias("submitted_count"),
            count_if(isnotnull("root_uuid") & col("approved")).alias("approved_count"),
        )
    )
    shortfall = greatest("planned_count", "approved_count") - col("approved_count")
    return (
        planned_df.join(submitted_df, settlement_key, "full")
        .where("settlement_code IS NOT NULL")
        .fillna({"on_list": False, "submitted_count": 0, "approved_count": 0})
        .withColumn("shortfall", when(isnotnull("planned_count"), shortfall))
    )
