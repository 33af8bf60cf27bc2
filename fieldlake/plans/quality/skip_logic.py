"""Checks for missing required answers, answers that violate skip logic, and out-of-range values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    isnotnull,
    isnull,
    when,
)

from fieldlake.folders import materialize
from fieldlake.functions.casts import to_integer
from fieldlake.functions.text import join_sorted
from fieldlake.model import Sheet
from fieldlake.operators.issues import digest, mask_findings
from fieldlake.operators.joins import join_aggregates, union_sheets
from fieldlake.operators.rule_table import get_checked_columns, evaluate_checks
from fieldlake.operators.rules import (
    Rule,
    above,
    answered,
    equals,
    evaluate_rules,
    forbidden,
    has,
    one_of,
    required,
    required_text,
    get_rule_columns,
    yes_no,
)
from fieldlake.sources.landing import Landing
from fieldlake.sources.rule_sheet import (
    read_rule_file,
    parse_rule_checks,
    unreadable_clauses,
)
from fieldlake.surveys.common import ASSET_COLUMNS
from fieldlake.surveys.coverage import NET_UNUSED_REASONS, NOT_OFFERED_REASONS
from fieldlake.surveys.sheets import (
    CHILDREN,
    HOUSEHOLDS,
    MOTHERS,
    NETS,
    PREGNANCIES,
    TREATMENTS,
)

REQUIRED_RULES = (
    required(
        "answers",
        "settlement_type",
        "unique_code",
        "enum_id",
        "date_of_consent",
        "latitude",
        "survey_cycle",
    ),
    required_text("names", "household_headname", "username", "ward_name"),
)

CONDITIONALLY_REQUIRED_RULES = (
    required("c1", "witness_name", when=has("witness", "yes")),
    required("c2", "other_water_source", when=has("water_source", "others")),
    required("c3", "hh_education_level", when=has("q_western", "western")),
    required(
        "c4",
        "shared_toilet",
        when=has("toilet_facility", "open_pit", "slab_pit", "vented_pit", "flush"),
    ),
    required("c5", "willingness", when=above("no_eligible_children", 0)),
    required("c6", "no_eligible", when=equals("no_eligible_children", 0)),
    required("c7", "hh_education_level", when=equals("q_western_western", 1)),
    required("c8", "max_amount", when=answered("min_amount")),
    required(
        "c9",
        "name_questionnaire",
        "household_relationship",
        when=has("household_head", "no"),
    ),
    required("c9", "age_hhead", when=has("household_head", "yes")),
)

FORBIDDEN_RULES = (
    forbidden("b1", "witness_name", when=has("witness", "no")),
    forbidden("b2", "shared_toilet", when=has("toilet_facility", "no_toilet")),
    forbidden("b3", "no_consent_reason", when=has("signed_consent", "yes")),
    forbidden("b4", "other_water_source", when=~has("water_source", "others")),
    forbidden("b5", "min_amount", "max_amount", when=~has("willingness", "yes")),
)

YES_NO_COLUMNS = {
    HOUSEHOLDS: (*ASSET_COLUMNS, "radio", "bicycle", "computer"),
    NETS: tuple(f"no_sleep_net_{reason}" for reason in NET_UNUSED_REASONS),
    TREATMENTS: tuple(f"not_offered_{reason}" for reason in NOT_OFFERED_REASONS),
}

# These rules quote the answer in their messages, so their findings must be masked before sharing.
VALUE_QUOTING_RULES = (
    one_of("words", "household_head", "own_phone", "television", choices=("yes", "no")),
    required_text("names", "household_headname", "name_questionnaire"),
)

# Per sheet, a required code column and a column whose values must be integers.
CODE_AND_COUNT_COLUMNS = {
    HOUSEHOLDS: ("unique_code", "age_hhead"),
    MOTHERS: ("household_id", "mother_age"),
    CHILDREN: ("householdid", "ari_count"),
    PREGNANCIES: ("motherid", "q120i_pregnancy_end_year"),
}

MAX_FINDINGS_PER_CHECK = 20

# The sheets that the data team writes rule sentences for.
VALIDATED_SHEETS = {sheet.name: sheet for sheet in (HOUSEHOLDS, NETS, TREATMENTS)}


def check_asked_questions(
    landing: Landing, sheet: Sheet, rules: Sequence[Rule]
) -> DataFrame:
    """Run `evaluate_rules`, excluding findings for questions that are absent from an export's form."""
    df = landing.rows(sheet, *landing.questions(sheet, among=get_rule_columns(rules)))
    return evaluate_rules(df, rules).join(
        landing.delivered_columns(sheet), ["export_id", "column_name"], "left_semi"
    )


def _check_all_rows(landing: Landing, sheet: Sheet, rules: Sequence[Rule]) -> DataFrame:
    return evaluate_rules(
        landing.cells(sheet, *landing.questions(sheet, among=get_rule_columns(rules))),
        rules,
    )


def check_rule_sheet(landing: Landing, sentences: DataFrame) -> DataFrame:
    """Evaluate a `rule_sentences` table of any size and return masked findings with `sheet` as the first column."""
    checks = materialize(parse_rule_checks(sentences))
    findings = {}
    for name, sheet in VALIDATED_SHEETS.items():
        sheet_checks = checks.where(col("sheet") == name)
        df = landing.rows(
            sheet, *get_checked_columns(sheet_checks, landing.questions(sheet))
        )
        findings[name] = evaluate_checks(df, sheet_checks, landing.exports, name)
    return mask_findings(union_sheets(findings))


def rules_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing required household answers and names that contain only digits."""
    findings = check_asked_questions(
        Landing.at(spark, data_dir), HOUSEHOLDS, REQUIRED_RULES
    )
    return findings.select("row_id", "column_name", "export_id", "problem")


def rules_required_if(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unanswered household questions that are required because of an earlier answer."""
    findings = check_asked_questions(
        Landing.at(spark, data_dir), HOUSEHOLDS, CONDITIONALLY_REQUIRED_RULES
    )
    return findings.select("row_id", "rule_id", "column_name", "export_id")


def rules_must_be_blank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find household questions that were answered but should have been skipped."""
    findings = check_asked_questions(
        Landing.at(spark, data_dir), HOUSEHOLDS, FORBIDDEN_RULES
    )
    return findings.select("row_id", "rule_id", "column_name", "export_id")


def yes_no_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find non-blank values in yes/no and indicator columns that are not a recognized form of yes or no."""
    landing = Landing.at(spark, data_dir)
    findings = {
        sheet.name: _check_all_rows(landing, sheet, [yes_no("yes_no", *columns)])
        for sheet, columns in YES_NO_COLUMNS.items()
    }
    return union_sheets(findings).select(
        "sheet", "row_id", "column_name", "export_id", "cell_value"
    )


def mask_issue_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return findings that quote a household's answer, with potential PII masked."""
    findings = _check_all_rows(
        Landing.at(spark, data_dir), HOUSEHOLDS, VALUE_QUOTING_RULES
    ).where("problem != 'blank'")
    return mask_findings(findings).select(
        "row_id", "column_name", "cell_value", "value_masked", "issue"
    )


def capped_issue_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a capped list of blank codes and invalid integers per sheet, with the number of findings omitted."""
    landing = Landing.at(spark, data_dir)
    sheet_dfs = {
        sheet.name: landing.cells(sheet, *columns).toDF(
            "row_id", "export_id", "code", "amount"
        )
        for sheet, columns in CODE_AND_COUNT_COLUMNS.items()
    }
    is_invalid_integer = isnotnull("amount") & isnull(to_integer("amount"))
    failed_checks = array(
        when(isnull("code"), "blank_code"), when(is_invalid_integer, "type")
    )
    check_results = union_sheets(sheet_dfs).select(
        "sheet", "row_id", "export_id", explode(failed_checks).alias("check_type")
    )
    return digest(
        check_results.where("check_type IS NOT NULL"), MAX_FINDINGS_PER_CHECK
    ).select(
        "sheet",
        "check_type",
        "finding_no",
        "row_id",
        "export_id",
        "total_findings",
        "not_shown",
    )


def sentence_rule_validation(
    spark: SparkSession, data_dir: str, *, rule_file: str | None = None
) -> DataFrame:
    """Validate households, nets and treatments against the `rule_sentences` table, or a CSV `rule_file` if given."""
    landing = Landing.at(spark, data_dir)
    sentences = (
        read_rule_file(spark, rule_file)
        if rule_file
        else landing.table("rule_sentences")
    )
    return check_rule_sheet(landing, sentences).select(
        "sheet",
        "row_id",
        "rule_id",
        "column_name",
        "export_id",
        "problem",
        "cell_value",
        "value_masked",
        "issue",
    )


def rule_sheet_review(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each rule's failure count and unparseable clauses for the rule sheet's maintainers."""
    landing = Landing.at(spark, data_dir)
    sentences = landing.table("rule_sentences")
    failures = check_rule_sheet(landing, sentences)
    unparsed_clauses = unreadable_clauses(
        sentences.where(col("sheet").isin(*VALIDATED_SHEETS))
    )
    rules = sentences.withColumn("id", col("rule_id").cast("string"))
    join_keys = {"id": "rule_id"}
    failure_counts = join_aggregates(
        rules,
        failures,
        join_keys,
        failure_count=count("*"),
        export_count=count_distinct("export_id"),
    )
    report_df = join_aggregates(
        failure_counts,
        unparsed_clauses,
        join_keys,
        unreadable_clauses=join_sorted(collect_list("cell_value"), " | "),
    )
    return report_df.drop("id").fillna(0)
