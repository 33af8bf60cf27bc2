"""Reconstruct each submission's change history from exports, which are full snapshots.

Rows are first deduplicated by export and root id, so the size of a submission's history is bounded by the
number of exports in its round.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    inline,
    isnull,
    lag,
    lit,
    max_by,
    min_by,
    struct,
    when,
)

from fieldlake.functions.keys import root_id
from fieldlake.functions.text import has_choice, is_answered
from fieldlake.operators.issues import MASK
from fieldlake.operators.ranking import last_per_key
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import HOUSEHOLDS

CHANGE_DETECTION_COLUMNS = (
    "_uuid",
    "_validation_status",
    "age_hhead",
    "water_source",
    "phone_no",
)
MASKED_COLUMNS = ("phone_no",)

# Answers required for every household that gave consent.
TRACKED_ANSWERS = ("settlement_type", "household_headname", "unique_code", "age_hhead")


def _get_households_with_root(
    landing: Landing, columns: Sequence[str], context_columns: Sequence[str]
) -> DataFrame:
    households = landing.rows(
        HOUSEHOLDS, *HOUSEHOLDS.root_columns, *columns, context=context_columns
    )
    return compute_once(
        households, root_uuid=root_id(HOUSEHOLDS.root, HOUSEHOLDS.uuid)
    ).where("root_uuid IS NOT NULL")


def export_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return household inserts, deletes and tracked column updates between consecutive exports of a round."""
    landing = Landing.at(spark, data_dir)
    households = _get_households_with_root(
        landing, CHANGE_DETECTION_COLUMNS, ["previous_export_id", "next_export_id"]
    )
    # Emit each row as the new side of its own export's diff and the old side of the next export's, so a
    # single aggregation pairs both sides and the sheet is scanned once.
    stacked_df = households.selectExpr(
        "row_id",
        "root_uuid",
        f"struct({', '.join(CHANGE_DETECTION_COLUMNS)}) AS cells",
        "stack(2, export_id, previous_export_id, 'new', next_export_id, export_id, 'old') AS (newer, older, side)",
    ).where("newer IS NOT NULL AND older IS NOT NULL")
    paired_df = stacked_df.groupBy("newer", "older", "root_uuid").agg(
        *(
            min_by("cells", when(col("side") == side, col("row_id"))).alias(side)
            for side in ("old", "new")
        )
    )
    old = col("old")
    new = col("new")
    null_string = lit(None).cast("string")

    def build_change(
        change_type: str,
        column: str = "*",
        before: Column = null_string,
        after: Column = null_string,
    ) -> Column:
        if column in MASKED_COLUMNS:
            before = when(before.isNotNull(), MASK)
            after = when(after.isNotNull(), MASK)
        fields = {
            "column_name": lit(column),
            "change_type": lit(change_type),
            "old_value": before,
            "new_value": after,
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    updates = [
        when(
            ~old[name].eqNullSafe(new[name]),
            build_change("updated", name, old[name], new[name]),
        )
        for name in CHANGE_DETECTION_COLUMNS
    ]
    changes = (
        when(old.isNull(), array(build_change("inserted")))
        .when(new.isNull(), array(build_change("deleted")))
        .otherwise(array_compact(array(*updates)))
    )
    return paired_df.select("*", inline(changes)).selectExpr(
        "newer AS export_id",
        "root_uuid",
        "column_name",
        "older AS previous_export_id",
        "change_type",
        "old_value",
        "new_value",
    )


def submission_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of submissions. An edit, status change or absence from an export closes a version."""
    context_columns = ["round_name", "export_no", "exported_at", "next_exported_at"]
    households = _get_households_with_root(
        Landing.at(spark, data_dir), [HOUSEHOLDS.status], context_columns
    )
    window = Window.partitionBy("round_name", "root_uuid").orderBy("export_no")

    def build_state(export_no: Column) -> Column:
        return struct(HOUSEHOLDS.uuid, HOUSEHOLDS.status, export_no.alias("export_no"))

    is_same_version = (
        lag(build_state(col("export_no") + 1))
        .over(window)
        .eqNullSafe(build_state(col("export_no")))
    )
    return (
        last_per_key(households, ["export_id", "root_uuid"])
        .withColumn("starts_version", (~is_same_version).cast("int"))
        .withColumn("version_no", F.sum("starts_version").over(window).cast("int"))
        .withColumnsRenamed(
            {HOUSEHOLDS.uuid: "submission_uuid", HOUSEHOLDS.status: "validation_status"}
        )
        .groupBy(
            "round_name",
            "root_uuid",
            "version_no",
            "submission_uuid",
            "validation_status",
        )
        .agg(
            count("*").cast("int").alias("export_count"),
            F.min("exported_at").alias("valid_from"),
            max_by("next_exported_at", "export_no").alias("valid_to"),
        )
    )


def issue_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the exports affected by each missing answer and its current status: `open`, `fixed` or `removed`."""
    context_columns = ["round_name", "export_no", "next_export_id"]
    households = _get_households_with_root(
        Landing.at(spark, data_dir),
        ["signed_consent", *TRACKED_ANSWERS],
        context_columns,
    )
    has_consent = has_choice("signed_consent", "yes")
    is_latest = isnull("next_export_id")
    missing_flags_df = households.groupBy(
        "root_uuid", "export_id", *context_columns
    ).agg(
        *(
            F.max(has_consent & ~is_answered(name)).alias(name)
            for name in TRACKED_ANSWERS
        )
    )

    def build_lifecycle(name: str) -> Column:
        affected_export_no = when(col(name), col("export_no"))
        outcome = (
            when(F.max(col(name) & is_latest), "open")
            .when(F.max(is_latest), "fixed")
            .otherwise("removed")
        )
        return struct(
            lit(name).alias("column_name"),
            min_by("export_id", affected_export_no).alias("first_export_id"),
            max_by("export_id", affected_export_no).alias("last_export_id"),
            count(affected_export_no).cast("int").alias("export_count"),
            outcome.alias("outcome"),
        )

    return (
        missing_flags_df.groupBy("round_name", "root_uuid")
        .agg(array(*map(build_lifecycle, TRACKED_ANSWERS)).alias("answers"))
        .select("round_name", "root_uuid", inline("answers"))
        .where("export_count > 0")
    )
