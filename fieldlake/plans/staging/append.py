"""Append reviewed staging files to their tables, skipping IDs that already exist.

A repeat row's `concatenated_id` identifies its parent. A child added to a mother who is already loaded is
therefore skipped, and existing rows are never updated. The layered load has neither limitation.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if

from fieldlake.folders import (
    materialize,
    materialize_all,
    new_scratch_path,
    scratch_folder,
)
from fieldlake.model import Run, Sheet, Survey
from fieldlake.operators.bloom import bloom_prefilter
from fieldlake.operators.columns import cast_fields
from fieldlake.operators.joins import union_sheets, union_all
from fieldlake.operators.merge import select_new_records
from fieldlake.plans.staging.stage import mapped_sheets, review_columns, write_sheets
from fieldlake.sinks.database import Database
from fieldlake.sinks.review_files import read_review_files
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import EXPORT_ORDER, Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.sheets import CHILDREN, HOUSEHOLDS, MOTHERS, PHARMACIES

# Spark config key for the JDBC URL used by `pharmacy_relational_append`. Required on a cluster.
DATABASE_URL_CONF_KEY = "spark.fieldlake.databaseUrl"

_ID_COLUMN = "concatenated_id"


def read_staged(
    spark: SparkSession, staging_dir: str, sheet: Sheet, survey: Survey
) -> DataFrame:
    """Read a sheet's reviewed staging files as strings, dropping review-only columns.

    These files are not splittable and are slow to parse, so materialize the result before reusing it.
    """
    staged_df = read_review_files(spark, f"{staging_dir}/{sheet.name}")
    string_df = staged_df.drop(*review_columns(staged_df, sheet, survey))
    return string_df.withColumns(
        {name: col(name).cast("bigint") for name in ("row_id", "export_id")}
    )


def get_new_rows(
    staged_df: DataFrame, exports: DataFrame, existing_df: DataFrame | None
) -> DataFrame:
    """Return the staged rows missing from the target table, processing exports oldest first.

    Returns all rows if there is no ID column. Only existing IDs that pass `bloom_prefilter` against
    the staged IDs are shuffled.
    """
    if _ID_COLUMN not in staged_df.columns:
        return staged_df
    versioned_df = staged_df.join(exports.select(*EXPORT_ORDER), "export_id")
    candidate_matches = (
        None
        if existing_df is None
        else bloom_prefilter(existing_df, staged_df, [_ID_COLUMN])
    )
    return select_new_records(
        versioned_df, _ID_COLUMN, EXPORT_ORDER, candidate_matches
    ).select(*staged_df.columns)


def append_staged(
    staging_dir: str,
    exports: DataFrame,
    survey: Survey,
    warehouse: Warehouse,
    run: Run,
    sheets: Iterable[Sheet] = (),
) -> None:
    """Append a survey's staged sheets, or the given subset, parents first.

    Each table is committed separately. An interrupted load can be recovered by rerunning it.
    """
    spark = warehouse.spark
    staged_dfs = {
        sheet: read_staged(spark, staging_dir, sheet, survey)
        for sheet in sheets or survey.sheets
    }
    with scratch_folder(spark) as scratch:
        for sheet, staged_df in materialize_all(spark, staged_dfs, scratch).items():
            table = survey.table("reviewed", sheet)
            warehouse.append(
                table,
                get_new_rows(staged_df, exports, warehouse.find(table)),
                run.run_id,
            )


def append_staged_to_database(
    staging_dir: str,
    exports: DataFrame,
    survey: Survey,
    sheet: Sheet,
    database: Database,
    table: str,
) -> None:
    """Cast a staged sheet to its declared types and append it to a database table, creating the table if needed."""
    # Staged timestamps are strings with a time zone suffix, and these tables store them unchanged.
    fields_to_cast = [
        field for field in survey.fields[sheet] if field.type != "timestamp_ntz"
    ]
    with scratch_folder(database.spark) as scratch:
        staged_df = materialize(
            read_staged(database.spark, staging_dir, sheet, survey), scratch
        )
        database.append(
            cast_fields(
                get_new_rows(staged_df, exports, database.find(table, "row_id")),
                fields_to_cast,
            ),
            table,
            "row_id",
        )


def amr_reviewed_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append one staging file per antibiotic-use export and sheet, and return the rows of the three tables."""
    landing = Landing.at(spark, data_dir).of(AMR)
    staging_dir = new_scratch_path(spark, "staging")
    warehouse = Warehouse.fresh(spark)
    write_sheets(spark, mapped_sheets(landing, AMR), staging_dir)
    append_staged(staging_dir, landing.exports, AMR, warehouse, Run())
    code_columns = {
        HOUSEHOLDS: "household_code",
        MOTHERS: "mother_code",
        CHILDREN: "child_code",
    }
    tables = {
        sheet: warehouse.read(AMR.table("reviewed", sheet)) for sheet in code_columns
    }
    return union_sheets(
        {
            sheet.name: df.select(
                "row_id",
                "export_id",
                _ID_COLUMN,
                col(code_columns[sheet]).alias("row_code"),
            )
            for sheet, df in tables.items()
        }
    )


def mortality_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stop a mortality append after the household table, rerun it, and count the stored and skipped rows."""
    landing = Landing.at(spark, data_dir).of(MORTALITY)
    staging_dir = new_scratch_path(spark, "staging")
    warehouse = Warehouse.fresh(spark)
    staged_dfs = write_sheets(spark, mapped_sheets(landing, MORTALITY), staging_dir)
    append_staged(
        staging_dir, landing.exports, MORTALITY, warehouse, Run(), [HOUSEHOLDS]
    )
    append_staged(staging_dir, landing.exports, MORTALITY, warehouse, Run())
    status_dfs = {
        sheet.name: union_all(
            [
                landing.exports.select("export_id"),
                staged_dfs[sheet].selectExpr("export_id", "false AS stored"),
                warehouse.read(MORTALITY.table("reviewed", sheet)).selectExpr(
                    "export_id", "true AS stored"
                ),
            ]
        )
        for sheet in MORTALITY.sheets
    }
    return (
        union_sheets(status_dfs)
        .groupBy("export_id", "sheet")
        .agg(
            count_if(~col("stored")).alias("staged_rows"),
            count_if("stored").alias("stored_rows"),
        )
        .withColumn("skipped_rows", col("staged_rows") - col("stored_rows"))
    )


def latest_exports_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the latest mortality exports to tables loaded with all earlier exports, and return the inserted rows."""
    landing = Landing.at(spark, data_dir).of(MORTALITY)
    warehouse = Warehouse.fresh(spark)
    latest = landing.latest()
    for batch in (landing.without(latest.exports), latest):
        with scratch_folder(spark) as staging_dir:
            write_sheets(spark, mapped_sheets(batch, MORTALITY), staging_dir)
            append_staged(staging_dir, batch.exports, MORTALITY, warehouse, Run())
    tables = {
        sheet: warehouse.read(MORTALITY.table("reviewed", sheet))
        for sheet in MORTALITY.sheets
    }
    inserted_dfs = {
        sheet.name: latest.keep(df, sheet).select("row_id", "export_id", _ID_COLUMN)
        for sheet, df in tables.items()
    }
    return union_sheets(inserted_dfs)


def pharmacy_relational_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the staged pharmacy records to a database and read them back.

    Uses the JDBC URL configured under `DATABASE_URL_CONF_KEY`, or an in-process database if it is unset.
    """
    url = spark.conf.get(DATABASE_URL_CONF_KEY, None)
    staging_dir = new_scratch_path(spark, "staging")
    database = Database(spark, url) if url else Database.in_process(spark)
    landing = Landing.at(spark, data_dir).of(PHARMACY)
    write_sheets(spark, mapped_sheets(landing, PHARMACY), staging_dir)
    append_staged_to_database(
        staging_dir, landing.exports, PHARMACY, PHARMACIES, database, "drug_shops"
    )
    columns = "concatenated_id pharmacy_code lga pharmacist_name enumerator_phone_number start_time"
    return database.find("drug_shops", "row_id").select(
        "row_id", "export_id", *columns.split()
    )
