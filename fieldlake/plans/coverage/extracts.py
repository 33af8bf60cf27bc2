"""Build and validate denormalized extracts of approved rows for partners."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, explode, lit

from fieldlake.folders import materialize, new_scratch_path, scratch_folder
from fieldlake.functions.names import quoted
from fieldlake.model import Field, Run, Sheet, source_columns
from fieldlake.operators.approval import cascade_approval, filter_approved
from fieldlake.operators.columns import map_fields
from fieldlake.operators.hierarchy import flatten_repeat
from fieldlake.operators.issues import (
    is_identifier_finding,
    to_findings,
    mask_findings,
    add_run_metadata,
)
from fieldlake.operators.joins import join_aggregates, union_all
from fieldlake.operators.places import decode_places
from fieldlake.operators.rules import Rule, evaluate_rules, get_rule_columns
from fieldlake.plans.loads.layers import get_export_labels
from fieldlake.session import run_concurrently
from fieldlake.sinks.review_files import write_review_files
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE, PARTNER_COLUMNS, PARTNER_RULES
from fieldlake.surveys.sheets import HOUSEHOLDS, TREATMENTS

VALIDATION_STATUS_TABLE = "validation/coverage_exports"

STATE_CYCLE_PARTITIONS = {"for_state": "state_label", "for_cycle": "cycle_label"}


def build_partner_extract(
    repeat_df: DataFrame, sheet: Sheet, households: DataFrame, columns: Sequence[Field]
) -> DataFrame:
    """Join approved repeat rows to approved households and select the available partner columns in order."""
    flattened = flatten_repeat(
        filter_approved(repeat_df, sheet), filter_approved(households, HOUSEHOLDS)
    )
    lineage_columns = [
        col("row_id").alias("child_row_id"),
        col("row_id_main").alias("household_row_id"),
        "export_id",
    ]
    return map_fields(flattened, columns, lineage_columns, strict=True)


def publish_partner_extracts(
    landing: Landing,
    output_dir: str,
    columns: Mapping[Sheet, Sequence[Field]] = PARTNER_COLUMNS,
) -> dict[Sheet, DataFrame]:
    """Write each extract as CSV under `<output_dir>/<sheet>`, partitioned by state and cycle, and read it back."""
    spark, landing = landing.spark, landing.of(COVERAGE)
    source_names = [
        name.removesuffix("_main")
        for fields in columns.values()
        for name in source_columns(fields)
    ]

    def read_sheet(sheet: Sheet, context: Sequence[str] = ()) -> DataFrame:
        return landing.rows(
            sheet,
            *sheet.link_columns,
            *landing.questions(sheet, among=source_names),
            context=context,
        )

    households = decode_places(
        read_sheet(HOUSEHOLDS, ["round_name"]), landing.locations, COVERAGE.place_codes
    )
    with scratch_folder(spark) as scratch_dir:
        labels = materialize(get_export_labels(landing, HOUSEHOLDS), scratch_dir)

        def write_sheet_extract(sheet: Sheet) -> DataFrame:
            extract = build_partner_extract(
                read_sheet(sheet), sheet, households, columns[sheet]
            )
            labelled = extract.join(labels, "export_id").select(
                *extract.columns, *STATE_CYCLE_PARTITIONS.values()
            )
            return write_review_files(
                labelled, f"{output_dir}/{sheet.name}", STATE_CYCLE_PARTITIONS
            )

        return dict(
            zip(
                columns,
                run_concurrently(
                    spark, *(partial(write_sheet_extract, sheet) for sheet in columns)
                ),
            )
        )


def rule_findings(failures: DataFrame, sheet: Sheet) -> DataFrame:
    """Convert rule failures to blocking findings, masking the values of identifier columns."""
    return to_findings(
        mask_findings(failures, is_identifier_finding()),
        layer="extract",
        sheet=sheet.name,
        blocking=True,
    )


def validate_partner_rows(
    landing: Landing,
    warehouse: Warehouse,
    run: Run,
    rules: Mapping[Sheet, Sequence[Rule]] = PARTNER_RULES,
) -> DataFrame:
    """Validate each row intended for partners once and return the logged findings.

    An export with any finding is marked as `stopped` in `VALIDATION_STATUS_TABLE`. A CSV report of
    finding counts per export and sheet is written to the run directory.
    """
    landing = landing.of(COVERAGE)
    households = filter_approved(
        landing.rows(HOUSEHOLDS, *HOUSEHOLDS.link_columns), HOUSEHOLDS
    )
    finding_dfs = []
    for sheet, sheet_rules in rules.items():
        df = landing.rows(
            sheet,
            sheet.uuid,
            sheet.status,
            *landing.questions(sheet, among=get_rule_columns(sheet_rules)),
        )
        finding_dfs.append(
            rule_findings(
                evaluate_rules(cascade_approval(df, sheet, households), sheet_rules),
                sheet,
            )
        )
    with warehouse.publish(run.run_id) as publication:
        findings = publication.append(
            COVERAGE.issue_table, add_run_metadata(union_all(finding_dfs), run)
        )

        def with_finding_counts(keys_df: DataFrame) -> DataFrame:
            return join_aggregates(
                keys_df, findings, keys_df.columns, findings=count("*")
            ).fillna({"findings": 0})

        exports = landing.exports.select("export_id")
        report = with_finding_counts(
            exports.withColumn("sheet", explode(lit([sheet.name for sheet in rules])))
        )
        validation_status = add_run_metadata(
            with_finding_counts(exports).withColumn("stopped", col("findings") > 0), run
        )
        run_concurrently(
            landing.spark,
            partial(
                write_review_files,
                report,
                f"{warehouse.run_folder(run.run_id)}/findings_per_sheet",
            ),
            partial(
                publication.upsert,
                VALIDATION_STATUS_TABLE,
                validation_status,
                ["export_id"],
            ),
        )
    return findings


def write_labelled_households(landing: Landing, output_dir: str) -> DataFrame:
    """Write the full decoded household sheet as CSV, partitioned by state, cycle and export, and read it back."""
    landing = landing.of(COVERAGE)
    questions = landing.questions(HOUSEHOLDS)
    households = landing.rows(HOUSEHOLDS, *questions, context=["round_name"])
    decoded = decode_places(households, landing.locations, COVERAGE.place_codes)
    with scratch_folder(landing.spark) as scratch_dir:
        labelled = decoded.join(
            materialize(get_export_labels(landing, HOUSEHOLDS), scratch_dir),
            "export_id",
        )
        staged = labelled.select(
            "row_id",
            "export_id",
            *STATE_CYCLE_PARTITIONS.values(),
            *map(quoted, questions),
        )
        return write_review_files(
            staged, output_dir, {**STATE_CYCLE_PARTITIONS, "for_export": "export_id"}
        )


def coverage_partner_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the child and net extracts for partners and return the child extract as written."""
    extracts = publish_partner_extracts(
        Landing.at(spark, data_dir), new_scratch_path(spark, "partners")
    )
    return extracts[TREATMENTS].drop(*STATE_CYCLE_PARTITIONS.values())


def coverage_partner_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the rows intended for partners against the skip logic and return the masked findings."""
    findings = validate_partner_rows(
        Landing.at(spark, data_dir), Warehouse.fresh(spark), Run()
    )
    return findings.select(
        "sheet",
        "row_id",
        "rule_id",
        "export_id",
        "check_type",
        "column_name",
        "cell_value",
        "value_masked",
    )


def export_labelled_stages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write coverage households partitioned by state, cycle and export, and return their codes and remarks."""
    households = write_labelled_households(
        Landing.at(spark, data_dir), new_scratch_path(spark, "labelled")
    )
    return households.selectExpr(
        "row_id",
        "export_id",
        *STATE_CYCLE_PARTITIONS.values(),
        "unique_code AS household_code",
        "comment_end AS remarks",
    )
