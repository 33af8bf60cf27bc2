"""Layered loads for the built-in surveys, and load steps that can run independently."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.names import as_column
from fieldlake.model import Run, Sheet, Survey, source_columns
from fieldlake.operators.approval import filter_approved
from fieldlake.operators.columns import long_cells, map_fields
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.issues import MASK, add_run_metadata, summarize_findings
from fieldlake.operators.joins import union_all
from fieldlake.operators.ranking import last_per_key
from fieldlake.plans.loads.counts import COUNT_KEY, FIT_FOR_GOLD
from fieldlake.plans.loads.gate import key_findings
from fieldlake.plans.loads.layers import (
    EXPORT_CONTEXT_COLUMNS,
    ORIGIN_COLUMNS,
    to_gold,
    to_silver,
    to_typed,
)
from fieldlake.plans.loads.load import load_survey
from fieldlake.plans.quality.skip_logic import VALIDATED_SHEETS
from fieldlake.session import run_concurrently
from fieldlake.sinks.review_files import write_review_files
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.field_maps import with_maps
from fieldlake.sources.landing import Landing
from fieldlake.sources.rule_sheet import with_standardization
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.pharmacy import PHARMACY
from fieldlake.surveys.sheets import (
    CHILDREN,
    HOUSEHOLDS,
    PHARMACIES,
    PREGNANCIES,
    TREATMENTS,
)


def _load_and_read_gold(
    spark: SparkSession, data_dir: str, survey: Survey, sheet: Sheet, columns: str
) -> DataFrame:
    warehouse = Warehouse.fresh(spark)
    load_survey(Landing.at(spark, data_dir), survey, warehouse, Run())
    return warehouse.read(survey.table("gold", sheet)).select(
        *survey.key(sheet), "export_id", *columns.split()
    )


def amr_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the antibiotic-use survey and return the gold child records with their household's location."""
    columns = """mother_code state lga ward community cycle child_dob no_ari submission_id breastfeeding
                 concatenated_id child_weight"""
    return _load_and_read_gold(spark, data_dir, AMR, CHILDREN, columns)


def mortality_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the mortality survey and return the gold pregnancy records, recoded and linked to their mothers."""
    columns = (
        "mother_code state lga ward birth_form year_ended day_ended child_still_alive"
    )
    return _load_and_read_gold(spark, data_dir, MORTALITY, PREGNANCIES, columns)


def pharmacy_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the pharmacy survey using each export's approval policy and return the gold pharmacy records."""
    columns = """pharmacy_code lga cycle start_time training_year pharmacist_age consent stock_azithromycin
                 pharmacist_gender concatenated_id"""
    return _load_and_read_gold(spark, data_dir, PHARMACY, PHARMACIES, columns)


def coverage_layered_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coverage survey's fifteen tables and return the gold treatment records with decoded locations."""
    columns = "household_code lga ward community concatenated_id cycle child_age child_drug not_offered_unaware"
    return _load_and_read_gold(spark, data_dir, COVERAGE, TREATMENTS, columns)


def coverage_load_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the coverage survey with the rule sheet's standardization and return the audit row counts.

    For each export (including blocked ones) and sheet, report each step's input rows and how many were `decoded`,
    `approved`, `matched` to an approved household, `standardized` and `loaded`.
    """
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    survey = with_standardization(
        COVERAGE, landing.table("rule_sentences"), VALIDATED_SHEETS
    )
    load_survey(landing, survey, warehouse, Run())
    step_counts = warehouse.read(survey.log_table("counts")).where(
        col("measure") != FIT_FOR_GOLD
    )
    return step_counts.select(*COUNT_KEY, "rows_in", "rows_hit")


def layered_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate three surveys without loading them and return the expected row counts per export and table."""
    validate = partial(
        load_survey,
        Landing.at(spark, data_dir),
        warehouse=Warehouse.fresh(spark),
        run=Run(),
        dry_run=True,
    )
    reports = run_concurrently(
        spark, *(partial(validate, survey) for survey in (AMR, MORTALITY, PHARMACY))
    )
    return union_all(report.row_counts for report in reports)


def coverage_dry_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the coverage survey without loading it and return per-export row counts for its fifteen tables."""
    return load_survey(
        Landing.at(spark, data_dir),
        COVERAGE,
        Warehouse.fresh(spark),
        Run(),
        dry_run=True,
    ).row_counts


def issue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the blocking and non-blocking findings that a mortality survey load would log, by type."""
    report = load_survey(
        Landing.at(spark, data_dir),
        MORTALITY,
        Warehouse.fresh(spark),
        Run(),
        dry_run=True,
    )
    return summarize_findings(report.findings)


def _read_published_cells(
    warehouse: Warehouse, survey: Survey, sheet: Sheet, layer: str
) -> DataFrame:
    df = warehouse.read(survey.table(layer, sheet))
    key = survey.key(sheet)
    answer_columns = {
        name: as_column(name).cast("string")
        for name in df.columns
        if name not in (*key, *ORIGIN_COLUMNS, "_run_id")
    }
    string_df = df.withColumns(
        {**answer_columns, "_code": as_column(key[-1]) if sheet.code else lit("")}
    )
    cells = long_cells(
        string_df, answer_columns, ["root_uuid", "_code", "export_id"]
    ).where("cell_value IS NOT NULL")
    display_value = lit(MASK) if layer == "restricted" else "cell_value"
    return cells.select(
        *map(lit, (survey.name, sheet.name, layer)), *cells.columns[:-1], display_value
    ).toDF(
        "survey",
        "sheet",
        "layer",
        "root_uuid",
        "row_code",
        "export_id",
        "db_name",
        "cell_value",
    )


def map_driven_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all four surveys using `field_maps` and return the non-null gold and (masked) restricted cells."""
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    run = Run()

    def load_and_read_cells(base_survey: Survey) -> DataFrame:
        survey = with_maps(base_survey, landing.table("field_maps"))
        load_survey(landing, survey, warehouse, run)
        return union_all(
            _read_published_cells(warehouse, survey, sheet, layer)
            for sheet in survey.sheets
            for layer in (
                ("gold", "restricted") if survey.identifiers(sheet) else ("gold",)
            )
        )

    return union_all(
        run_concurrently(
            spark,
            *(
                partial(load_and_read_cells, survey)
                for survey in (AMR, MORTALITY, PHARMACY, COVERAGE)
            ),
        )
    )


def layered_issue_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log blocking key and referential integrity findings for both nested surveys to one table, with a CSV copy."""
    landing = Landing.at(spark, data_dir)
    warehouse = Warehouse.fresh(spark)
    run = Run()
    findings = []
    for survey in (AMR, MORTALITY):
        survey_landing = landing.of(survey)
        approved_df = filter_approved(
            with_root(survey_landing.rows(HOUSEHOLDS, *HOUSEHOLDS.link_columns)),
            HOUSEHOLDS,
        )
        findings.append(
            key_findings(survey_landing.keys(survey.sheets), approved_df, survey)
        )
    log_df = warehouse.append(
        "issues/keys", add_run_metadata(union_all(findings), run), run.run_id
    )
    write_review_files(log_df, f"{warehouse.run_folder(run.run_id)}/findings")
    return log_df.select(
        "export_id", "layer", "sheet", "check_type", "row_key", "row_count"
    )


def mortality_household_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all mortality households as recoded strings, coalescing each location from its source questions."""
    field_names = """state lga ward community household_no_category household_number consent settlement_type
               education_type_quranic start_time start_clock submission_id"""
    fields = MORTALITY.pick(HOUSEHOLDS, *field_names.split())
    questions = [
        name for name in source_columns(fields) if name not in EXPORT_CONTEXT_COLUMNS
    ]
    landing = Landing.at(spark, data_dir).of(MORTALITY)
    households = landing.rows(
        HOUSEHOLDS, *HOUSEHOLDS.root_columns, *questions, context=["default_state"]
    )
    return map_fields(
        with_root(households), fields, ["row_id", "export_id", "root_uuid"]
    )


def split_identifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the latest mortality households to gold without personal identifiers and return the restricted table."""
    landing = Landing.at(spark, data_dir).latest().of(MORTALITY)
    warehouse = Warehouse.fresh(spark)
    run = Run()
    questions = landing.questions(
        HOUSEHOLDS, among=source_columns(MORTALITY.fields[HOUSEHOLDS])
    )
    households = with_root(
        landing.rows(
            HOUSEHOLDS,
            *HOUSEHOLDS.link_columns,
            *questions,
            context=EXPORT_CONTEXT_COLUMNS,
        )
    )
    latest_df = last_per_key(
        filter_approved(households, HOUSEHOLDS).where("root_uuid IS NOT NULL"),
        ["root_uuid"],
    )
    silver_df = to_silver(
        latest_df.withColumn("_approved", lit(True)), HOUSEHOLDS, MORTALITY, run
    )
    with scratch_folder(spark) as scratch, warehouse.publish(run.run_id) as publication:
        layers = to_gold(
            materialize(to_typed(silver_df, HOUSEHOLDS, MORTALITY), scratch),
            HOUSEHOLDS,
            MORTALITY,
        )
        tables = {
            MORTALITY.table(layer, HOUSEHOLDS): df for layer, df in layers.items()
        }
        run_concurrently(
            spark,
            *(partial(publication.replace, name, df) for name, df in tables.items()),
        )
    columns = """root_uuid enumerator_name enumerator_phone_number household_name respondent_name witness_name
                 phone_number latitude longitude audio_url"""
    return warehouse.read(MORTALITY.table("restricted", HOUSEHOLDS)).select(
        *columns.split()
    )
