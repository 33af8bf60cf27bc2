"""Streaming jobs that maintain tables from incoming household rows.

Both jobs use a snapshot of `exports` taken at startup, and buffer rows from unknown exports for a later run.
They therefore stop after processing all available data, and are meant to be rerun on a schedule.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, when
from pyspark.sql.streaming import StreamingQuery

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.casts import to_clock
from fieldlake.functions.keys import root_id
from fieldlake.model import Field, source_columns
from fieldlake.operators.approval import filter_approved
from fieldlake.operators.columns import cast_fields, map_fields
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.ranking import last_per_key
from fieldlake.operators.reuse import compute_once
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Publication, Warehouse
from fieldlake.sources.landing import ROW_ORDER, Landing
from fieldlake.streaming.feed import arriving_sheet, publish_with_exports, await_queries
from fieldlake.surveys.sheets import HOUSEHOLDS

GOLD = "gold/live_households"
ROOTLESS = "quarantine/rootless_households"
UPLOADS = "monitor/uploads"
DAILY = "monitor/daily_submissions"

LIVE_FIELDS = (
    Field("submission_uuid", "_uuid"),
    Field("household_code", "unique_code"),
    Field("household_age", "age_hhead", type="int"),
    Field("start_time", "starttime", type="timestamp_ntz"),
    Field("water_source"),
)
GOLD_COLUMNS = (*HOUSEHOLDS.link_columns, *source_columns(LIVE_FIELDS))
DAILY_COLUMNS = (*HOUSEHOLDS.root_columns, "_submission_time", "endtime")

LATE_AFTER_HOURS = 72

_DAILY_KEY = ["round_name", "submission_day"]


def _get_approved_rows(households: DataFrame) -> DataFrame:
    approved_df = filter_approved(households, HOUSEHOLDS).where("root_uuid IS NOT NULL")
    return cast_fields(
        map_fields(approved_df, LIVE_FIELDS, ["root_uuid", "round_name", *ROW_ORDER]),
        LIVE_FIELDS,
    )


def _upsert_batch(batch_df: DataFrame, publication: Publication) -> None:
    latest_df = last_per_key(_get_approved_rows(batch_df), ["root_uuid"], ROW_ORDER)
    run_concurrently(
        batch_df.sparkSession,
        lambda: publication.upsert(GOLD, latest_df, ["root_uuid"], ROW_ORDER),
        lambda: publication.append(
            ROOTLESS, batch_df.where("root_uuid IS NULL"), partition="round_name"
        ),
    )


def start_gold_stream(
    households: DataFrame, exports: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Upsert the latest approved row per `root_uuid` into `GOLD`, and quarantine rows with a null key in `ROOTLESS`.

    Stored rows include their export timestamp, so a late row from an older export never overwrites a newer one.
    """
    keyed_df = with_root(households)
    exports_df = exports.select("export_id", "exported_at", "round_name")
    warehouse.create(
        GOLD,
        _get_approved_rows(keyed_df.join(exports_df, "export_id")).schema,
        partition="round_name",
    )
    return publish_with_exports(
        keyed_df, exports_df, warehouse, "live_households", _upsert_batch
    )


def _upload_facts(households: DataFrame) -> DataFrame:
    """Emit a `submitted` fact with each row's round, upload day and root UUID, plus a `late` fact for late uploads."""
    root_uuid = root_id(HOUSEHOLDS.root, HOUSEHOLDS.uuid)
    uploaded_at = col("uploaded")
    is_late = uploaded_at - to_clock("endtime") > expr(
        f"INTERVAL {LATE_AFTER_HOURS} HOURS"
    )
    fact = explode(
        when(is_late, lit(["submitted", "late"])).otherwise(lit(["submitted"]))
    )
    return (
        compute_once(
            households, root_uuid=root_uuid, uploaded=to_clock("_submission_time")
        )
        .where("root_uuid IS NOT NULL AND uploaded IS NOT NULL")
        .select(
            "round_name",
            uploaded_at.cast("date").alias("submission_day"),
            "root_uuid",
            fact.alias("fact"),
        )
    )


def _to_count_increments(facts_df: DataFrame) -> DataFrame:
    count_exprs = (
        "bigint(fact = 'submitted') AS submission_count",
        "bigint(fact = 'late') AS late_count",
    )
    return facts_df.selectExpr(*_DAILY_KEY, *count_exprs)


def _update_daily_counts(households: DataFrame, publication: Publication) -> None:
    warehouse = publication.warehouse
    with scratch_folder(warehouse.spark) as scratch_dir:
        facts_df = materialize(_upload_facts(households).distinct(), scratch_dir)
        existing_facts_df = warehouse.read(UPLOADS, partitions=facts_df)
        new_facts_df = publication.append(
            UPLOADS, facts_df.join(existing_facts_df, facts_df.columns, "left_anti")
        )
    counts_df = _to_count_increments(new_facts_df).unionByName(warehouse.read(DAILY))
    totals = [F.sum(name).alias(name) for name in ("submission_count", "late_count")]
    publication.replace(DAILY, counts_df.groupBy(*_DAILY_KEY).agg(*totals))


def start_daily_counts_stream(
    households: DataFrame, exports: DataFrame, warehouse: Warehouse
) -> StreamingQuery:
    """Maintain submission and late-upload counts per round and upload day in `DAILY`.

    `UPLOADS` stores the facts already counted, so a duplicate that arrives months later is not counted again. Each
    batch reads only the weekly partitions that cover its uploads. Unlike a streaming `dropDuplicates`, this
    deduplicates submissions map-side, before the shuffle.
    """
    exports_df = exports.select("export_id", "round_name")
    facts_df = _upload_facts(households.join(exports_df, "export_id"))
    warehouse.create(
        UPLOADS, facts_df.schema, partition="trunc(submission_day, 'week')"
    )
    warehouse.create(DAILY, _to_count_increments(facts_df).schema)
    return publish_with_exports(
        households, exports_df, warehouse, "daily_submissions", _update_daily_counts
    )


def stream_gold_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available household rows into the gold table of approved households and return it."""
    warehouse = Warehouse.fresh(spark)
    exports = Landing.at(spark, data_dir).exports_with(HOUSEHOLDS)
    await_queries(
        start_gold_stream(
            arriving_sheet(spark, data_dir, HOUSEHOLDS.name, GOLD_COLUMNS),
            exports,
            warehouse,
        )
    )
    return warehouse.read(GOLD).drop("exported_at", "round_name")


def stream_daily_submissions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all available household rows into the daily counts table and return it."""
    warehouse = Warehouse.fresh(spark)
    exports = Landing.at(spark, data_dir).exports_with(HOUSEHOLDS)
    await_queries(
        start_daily_counts_stream(
            arriving_sheet(spark, data_dir, HOUSEHOLDS.name, DAILY_COLUMNS),
            exports,
            warehouse,
        )
    )
    return warehouse.read(DAILY)
