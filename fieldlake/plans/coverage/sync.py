"""Sync coverage exports to raw and clean tables keyed by uuid and position, for consumers that predate root ids."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, isnull, lit

from fieldlake.folders import materialize, scratch_folder
from fieldlake.model import Run, Sheet, Survey
from fieldlake.operators.approval import cascade_approval, filter_approved
from fieldlake.operators.checks import find_overlong_values
from fieldlake.operators.columns import (
    cast_fields,
    truncate_to_max_length,
    unpivot_fields,
    map_sheet,
)
from fieldlake.operators.hierarchy import with_household_keys
from fieldlake.operators.issues import to_findings, add_run_metadata
from fieldlake.operators.joins import first_in_file, union_sheets, union_all
from fieldlake.operators.ranking import last_per_key
from fieldlake.plans.coverage.refusals import find_rejections
from fieldlake.plans.loads.layers import (
    ORIGIN_COLUMNS,
    link_survey,
    create_scratch_store,
    to_bronze,
)
from fieldlake.plans.loads.load import exclude_erased_submissions
from fieldlake.plans.loads.writing import ROUND_PARTITION_COLUMN
from fieldlake.session import run_concurrently
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import ROW_ORDER, Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.sheets import HOUSEHOLDS


def _with_raw_key(df: DataFrame, sheet: Sheet) -> DataFrame:
    """Add `raw_key`: the row's code (or index, for households) concatenated with its uuid.

    Rows without a code fall back to a positional key. Its leading space prevents collisions with cleaned codes.
    """
    position = coalesce("_index", concat(lit(" row "), "row_id"))
    positional_key = concat(lit(" "), position, lit(" "), sheet.uuid)
    return df.withColumn(
        "raw_key", coalesce(concat(sheet.code or "_index", sheet.uuid), positional_key)
    )


def _map_approved_rows(
    raw_dfs: Mapping[Sheet, DataFrame], survey: Survey
) -> dict[Sheet, DataFrame]:
    """Map approved rows to their published column names and add household columns to repeat rows."""

    def map_columns(df: DataFrame, sheet: Sheet) -> DataFrame:
        passthrough_columns = [
            "root_uuid",
            *ORIGIN_COLUMNS,
            "row_id",
            "raw_key",
            *sheet.id_parts,
        ]
        return map_sheet(
            df, survey.fields[sheet], survey.options.get(sheet, ()), passthrough_columns
        )

    households = map_columns(
        filter_approved(raw_dfs[HOUSEHOLDS], HOUSEHOLDS), HOUSEHOLDS
    )
    mapped_dfs = {HOUSEHOLDS: households.drop("raw_key", *HOUSEHOLDS.id_parts)}
    for sheet in survey.repeats:
        repeat_df = map_columns(
            cascade_approval(raw_dfs[sheet], sheet, households), sheet
        )
        keyed_df = with_household_keys(
            repeat_df, households, survey.key(sheet)[-1], survey.inherited
        )
        mapped_dfs[sheet] = keyed_df.withColumn("row_key", col("raw_key")).drop(
            "raw_key", *sheet.id_parts, "raw_parent_key"
        )
    return mapped_dfs


def _missing_code_findings(raw_dfs: Mapping[Sheet, DataFrame]) -> DataFrame:
    repeat_dfs = {sheet: df for sheet, df in raw_dfs.items() if sheet.code}
    missing_codes = {
        sheet.name: df.where(isnull(sheet.code)).select("export_id")
        for sheet, df in repeat_dfs.items()
    }
    counts = (
        union_sheets(missing_codes)
        .groupBy("export_id", "sheet")
        .agg(count("*").alias("row_count"))
    )
    return to_findings(
        counts,
        layer="raw",
        check_type="blank_key",
        issue="Rows without a code are keyed by place",
    )


def _truncation_findings(
    mapped_dfs: Mapping[Sheet, DataFrame], survey: Survey
) -> DataFrame:
    unpivoted_dfs = {
        sheet.name: unpivot_fields(
            df, [field for field in survey.fields[sheet] if field.max_length]
        )
        for sheet, df in mapped_dfs.items()
    }
    truncations = (
        find_overlong_values(union_sheets(unpivoted_dfs))
        .groupBy(
            "export_id",
            "sheet",
            "column_name",
            col("is_identifier").alias("value_masked"),
        )
        .agg(
            count("*").alias("row_count"),
            F.min("row_id").alias("row_id"),
            first_in_file("stored_value").alias("cell_value"),
        )
    )
    return to_findings(
        truncations,
        layer="clean",
        check_type="text_cut",
        issue="Text was cut to its declared length",
    )


def sync_sheets(
    landing: Landing,
    linked_dfs: Mapping[Sheet, DataFrame],
    warehouse: Warehouse,
    run: Run,
    survey: Survey = COVERAGE,
    *,
    dry_run: bool = False,
) -> DataFrame:
    """Upsert all rows and columns into four raw string tables and approved rows into four typed tables, in one commit.

    An entire export is rejected if a sheet is empty, a household is missing its uuid or index, a repeat row
    is orphaned, or it renumbers a submission. Returns the logged rejections and warnings. A dry run
    writes only these findings, to the run folder.

    Args:
        landing: selects the exports to sync.
        linked_dfs: the materialized sheets of those exports, as returned by `link_survey`.
    """
    spark = landing.spark
    sheet_dfs = {sheet: landing.keep(df, sheet) for sheet, df in linked_dfs.items()}
    with scratch_folder(spark) as scratch_dir, warehouse.publish(
        run.run_id
    ) as publication:
        rejections = find_rejections(
            sheet_dfs,
            landing.exports,
            warehouse.find(survey.table("raw", HOUSEHOLDS)),
            scratch_dir,
        )
        valid_landing = landing.without(rejections)
        raw_dfs = {
            sheet: _with_raw_key(valid_landing.keep(df, sheet), sheet)
            for sheet, df in linked_dfs.items()
        }
        mapped_dfs = _map_approved_rows(raw_dfs, survey)
        findings = add_run_metadata(
            union_all(
                [
                    rejections,
                    _missing_code_findings(raw_dfs),
                    _truncation_findings(mapped_dfs, survey),
                ]
            ),
            run,
        )
        if dry_run:
            return materialize(findings, warehouse.run_folder(run.run_id))
        tables = {}
        for sheet, df in mapped_dfs.items():
            fields = survey.published(sheet)
            typed_df = cast_fields(
                truncate_to_max_length(df, fields),
                fields,
                truncate=survey.truncates_numbers,
            )
            tables[survey.table("raw", sheet)] = (
                to_bronze(raw_dfs[sheet], sheet, run, as_sent=False),
                "raw_key",
            )
            tables[survey.table("clean", sheet)] = typed_df, (
                "row_key" if sheet.parent else "concatenated_id"
            )
        for name, (df, _) in tables.items():
            publication.check_schema(name, df)

        def upsert_table(name: str, df: DataFrame, key: str) -> None:
            publication.upsert(
                name,
                last_per_key(df, [key], ROW_ORDER),
                [key],
                ROW_ORDER,
                partition=ROUND_PARTITION_COLUMN,
            )

        log_findings = partial(publication.append, survey.issue_table, findings)
        return run_concurrently(
            spark,
            log_findings,
            *(partial(upsert_table, name, *table) for name, table in tables.items()),
        )[0]


def sync_raw_and_clean(
    landing: Landing, warehouse: Warehouse, run: Run, survey: Survey = COVERAGE
) -> DataFrame:
    """Decode a landing zone's exports and load them with `sync_sheets`, skipping the other coverage pipeline steps."""
    survey_landing = landing.of(survey)
    with scratch_folder(landing.spark) as scratch_dir:
        linked_dfs = exclude_erased_submissions(
            link_survey(survey_landing, survey, create_scratch_store(scratch_dir)),
            survey,
            warehouse,
        )
        return sync_sheets(survey_landing, linked_dfs, warehouse, run, survey)


def coverage_raw_clean_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the coverage exports into the raw and clean tables and return the clean households."""
    warehouse = Warehouse.fresh(spark)
    sync_raw_and_clean(Landing.at(spark, data_dir), warehouse, Run())
    return warehouse.read(COVERAGE.table("clean", HOUSEHOLDS)).selectExpr(
        "concatenated_id",
        "export_id",
        "submission_uuid AS household_uuid",
        "lga",
        "household_name",
        "enumerator_phone_number",
        "household_age",
    )
