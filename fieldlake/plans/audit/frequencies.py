"""Exact frequency counts of validation statuses and answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    lit,
    lower,
    when,
)

from fieldlake.functions.casts import to_integer
from fieldlake.functions.text import strip
from fieldlake.operators.approval import is_approved, filter_approved
from fieldlake.operators.columns import long_cells, get_matching_columns
from fieldlake.operators.hierarchy import with_root
from fieldlake.operators.joins import union_sheets, union_all
from fieldlake.operators.profile import (
    count_cleaned_values,
    get_top_values,
    count_values,
)
from fieldlake.operators.reuse import compute_once, shared
from fieldlake.sources.landing import Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.mortality import MORTALITY
from fieldlake.surveys.sheets import HOUSEHOLDS, MAIN_SHEETS, MOTHERS, PREGNANCIES

# Household columns whose frequencies are uninformative (keys, times) or sensitive (free text, identifiers).
UNPROFILED_COLUMNS = (
    *(
        "meta_rootuuid",
        "unique_code",
        "household_no",
        "starttime",
        "endtime",
        "start_time",
        "date_of_consent",
    ),
    *(
        "comment_end",
        "username",
        "phonenumber",
        "witness_name",
        "household_headname",
        "name_questionnaire",
    ),
    *("phone_no", "latitude", "longitude", "audio_url"),
)

AUDITED_WOMAN_QUESTIONS = (
    "mother_age",
    "education_level",
    "birth_month",
    "c_alive",
    "c_dead",
    "p_count",
)
TOP_VALUES_LIMIT = 30

# k-anonymity threshold: households in smaller quasi-identifier groups risk re-identification.
MIN_SAFE_GROUP_SIZE = 5


def status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count submissions per export and validation status, with each export's total and distinct approved counts."""
    landing = Landing.at(spark, data_dir)
    context_cols = ["survey", "blank_is_approved"]
    submissions = with_root(
        union_all(
            landing.rows(sheet, *sheet.link_columns, context=context_cols)
            for sheet in MAIN_SHEETS
        )
    )
    status = coalesce(HOUSEHOLDS.status, lit("(blank)")).alias("validation_status")
    approved_root = when(
        is_approved(HOUSEHOLDS, col("blank_is_approved")), col("root_uuid")
    ).alias("passing_root")
    counts = shared(
        submissions.groupBy("export_id", status, "survey", approved_root).count()
    )
    per_status = counts.groupBy("export_id", "validation_status", "survey").agg(
        F.sum("count").alias("row_count")
    )
    per_export = counts.groupBy("export_id").agg(
        F.sum("count").alias("total_rows"),
        count_distinct("passing_root").alias("approved_roots"),
    )
    return per_status.join(per_export, "export_id")


def value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count non-blank raw values per survey and household question. Cleaning is skipped to expose quality issues."""
    landing = Landing.at(spark, data_dir)
    questions = [
        name
        for name in landing.questions(HOUSEHOLDS)
        if name not in UNPROFILED_COLUMNS and not name.startswith("_")
    ]
    cells = long_cells(
        landing.rows(HOUSEHOLDS, *questions, context=["survey"], raw=True),
        questions,
        ["survey"],
    )
    counts = compute_once(
        count_values(cells, ["survey"]), filled=strip("cell_value") != ""
    )
    return counts.where("filled").drop("filled")


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent answers and distinct counts for mother and pregnancy questions per mortality export."""
    landing = Landing.at(spark, data_dir).of(MORTALITY)
    group_cols = ["export_id", "sheet"]
    questions_by_sheet = {
        MOTHERS: AUDITED_WOMAN_QUESTIONS,
        PREGNANCIES: get_matching_columns(
            landing.table(PREGNANCIES.name), "q1*", unless=["*_name"]
        ),
    }
    cells_by_sheet = {
        sheet.name: long_cells(
            landing.rows(sheet, *questions, raw=True), questions, ["export_id"]
        )
        for sheet, questions in questions_by_sheet.items()
    }
    counts = shared(count_cleaned_values(union_sheets(cells_by_sheet), group_cols))
    cardinality = counts.groupBy(*group_cols, "column_name").agg(
        count("*").alias("distinct_values")
    )
    return get_top_values(counts, group_cols, TOP_VALUES_LIMIT).join(
        cardinality, [*group_cols, "column_name"]
    )


def gold_disclosure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize k-anonymity of current households per round, by community and the head's sex and ten-year age band."""
    landing = Landing.at(spark, data_dir).latest().of(AMR)
    demographic_cols = ("community_label", "gender_hh", "age_hhead")
    households = landing.rows(
        HOUSEHOLDS, HOUSEHOLDS.status, *demographic_cols, context=["round_name"]
    )
    quasi_identifiers = [
        "round_name",
        "community_label",
        lower("gender_hh"),
        floor(to_integer("age_hhead") / 10),
    ]
    group_size = col("size")
    return (
        filter_approved(households, HOUSEHOLDS)
        .groupBy(*quasi_identifiers)
        .agg(count("*").alias("size"))
        .groupBy("round_name")
        .agg(
            F.sum(group_size).alias("household_count"),
            count("*").alias("group_count"),
            F.min(group_size).alias("smallest_group"),
            count_if(group_size == 1).alias("alone_count"),
            F.sum(
                when(group_size < MIN_SAFE_GROUP_SIZE, group_size).otherwise(0)
            ).alias("under_five_count"),
        )
    )
