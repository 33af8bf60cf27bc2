"""Reconcile the stored tables against the source and against each other."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    first,
    lit,
    max_by,
    struct,
    when,
)

from fieldlake.folders import materialize_derived
from fieldlake.functions.keys import lenient_id
from fieldlake.operators.approval import (
    is_approved,
    filter_approved,
    filter_by_approved_roots,
)
from fieldlake.operators.checks import find_exports_with_key_violations
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.joins import join_aggregates
from fieldlake.operators.merge import select_new_records
from fieldlake.operators.ranking import last_per_key
from fieldlake.sources.landing import EXPORT_ORDER, ROW_ORDER, Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.sheets import HOUSEHOLDS, PHARMACIES

COMPARED_SHOP_COLUMNS = ("_validation_status", "age", "lgas", "unique_code")


def _find_stale_keys(landing: Landing, keys: DataFrame) -> DataFrame:
    valid_landing = landing.without(find_exports_with_key_violations(keys, AMR.sheets))
    newest_first = Window.partitionBy("round_name").orderBy(*map(desc, EXPORT_ORDER))
    exports = valid_landing.exports.select(
        *EXPORT_ORDER, first("export_id").over(newest_first).alias("checked_export_id")
    )
    households = with_root(
        landing.rows(HOUSEHOLDS, *HOUSEHOLDS.root_columns, HOUSEHOLDS.status)
    )
    approved_keys = filter_by_approved_roots(
        keys, filter_approved(households, HOUSEHOLDS)
    )
    loaded_keys = last_per_key(
        approved_keys.join(exports, "export_id"),
        ["root_uuid", "sheet", "code"],
        EXPORT_ORDER,
    )
    stale_keys = loaded_keys.where("export_id != checked_export_id")
    join_keys = {"checked_export_id": "export_id", "root_uuid": "root_uuid"}
    return join_aggregates(
        stale_keys, households, join_keys, approved=F.max(is_approved(HOUSEHOLDS))
    ).selectExpr(
        "sheet",
        "root_uuid",
        "code AS row_code",
        "export_id AS loaded_export_id",
        "checked_export_id",
        "CASE WHEN approved THEN 'entry_removed' WHEN NOT approved THEN 'withdrawn' ELSE 'deleted' END AS reason",
    )


def stale_gold_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return gold rows that their round's latest valid export no longer supplies, and why. Loads never delete them."""
    landing = Landing.at(spark, data_dir).of(AMR)
    return materialize_derived(
        landing.keys(AMR.sheets), partial(_find_stale_keys, landing)
    )


def legacy_layered_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the legacy append-only table with the upserted silver table for each drug-shop submission."""
    landing = Landing.at(spark, data_dir)
    rows = landing.rows(
        PHARMACIES,
        *PHARMACIES.link_columns,
        *COMPARED_SHOP_COLUMNS,
        context=["exported_at"],
    )
    shops = with_root(rows)
    appended = select_new_records(
        shops.withColumn("id", lenient_id(*PHARMACIES.id_parts)), "id", EXPORT_ORDER
    )
    upserted = landing.without(
        find_exports_with_key_violations(landing.keys([PHARMACIES]), [PHARMACIES])
    ).keep(shops, PHARMACIES)
    latest_values = max_by(struct(*COMPARED_SHOP_COLUMNS), struct(*ROW_ORDER))
    legacy = appended.groupBy("root_uuid").agg(
        latest_values.alias("legacy"), count("*").alias("legacy_rows")
    )
    joined = legacy.join(
        upserted.groupBy("root_uuid").agg(latest_values.alias("silver")),
        "root_uuid",
        "full",
    )
    legacy_row = col("legacy")
    silver_row = col("silver")
    diff_columns = concat_ws(
        ",",
        *(
            when(~legacy_row[name].eqNullSafe(silver_row[name]), name)
            for name in COMPARED_SHOP_COLUMNS
        ),
    )
    parity_status = (
        when(silver_row.isNull(), "only_legacy")
        .when(legacy_row.isNull(), "only_silver")
        .when(diff_columns != "", "differs")
        .when(col("legacy_rows") > 1, "duplicated")
        .otherwise("same")
    )
    return joined.where("root_uuid IS NOT NULL").select(
        "root_uuid",
        coalesce("legacy_rows", lit(0)).alias("legacy_rows"),
        silver_row.isNotNull().alias("in_silver"),
        when(parity_status == "differs", diff_columns).alias("differing_columns"),
        parity_status.alias("verdict"),
    )
