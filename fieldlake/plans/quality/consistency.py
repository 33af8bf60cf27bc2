"""Consistency checks for information that a form records in more than one place."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from fieldlake.functions.casts import equals_number, to_integer
from fieldlake.functions.recodes import is_selected
from fieldlake.functions.text import has_choice, is_answered
from fieldlake.model import Sheet
from fieldlake.operators.columns import long_cells
from fieldlake.operators.joins import join_aggregates, union_sheets, union_all
from fieldlake.operators.reuse import compute_once
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import NET_UNUSED_REASONS, NOT_OFFERED_REASONS
from fieldlake.surveys.pharmacy import STOCK_CHOICES
from fieldlake.surveys.sheets import (
    CHILDREN,
    HOUSEHOLDS,
    MOTHERS,
    NETS,
    PHARMACIES,
    PREGNANCIES,
    ROSTERS,
    TREATMENTS,
)

# For each repeat sheet, the parent sheet column that declares its expected row count.
DECLARED_COUNT_COLUMNS = {
    MOTHERS: "mothers_count",
    NETS: "number_nets",
    TREATMENTS: "no_eligible_children",
    CHILDREN: "mother_no_u5",
    PREGNANCIES: "p_count",
}

# Multi-select questions and their choices. Each choice also has a 0/1 indicator column `<question>_<choice>`.
MULTI_SELECTS = (
    (HOUSEHOLDS, "q_western", ("quranic", "western")),
    (NETS, "no_sleep_net", NET_UNUSED_REASONS),
    (TREATMENTS, "not_offered", NOT_OFFERED_REASONS),
    (PHARMACIES, "stock", STOCK_CHOICES),
)


def _parent_key_columns(sheet: Sheet, parent: Sheet, index_column: str) -> list[Column]:
    """Return the join key from `sheet` to `parent`: the UUID for a household, or the UUID and index for a mother."""
    return [
        col(sheet.uuid).alias("uuid"),
        (col(index_column) if parent.parent else lit("")).alias("place"),
    ]


def _get_declared_counts(landing: Landing, parent: Sheet) -> DataFrame:
    questions = [
        question
        for sheet, question in DECLARED_COUNT_COLUMNS.items()
        if sheet.parent == parent
    ]
    parent_df = landing.cells(parent, parent.uuid, "_index", *questions).select(
        "*", *_parent_key_columns(parent, parent, "_index")
    )
    cells = long_cells(parent_df, questions, ["row_id", "export_id", "uuid", "place"])
    return compute_once(cells, declared_count=to_integer("cell_value", "bigint")).where(
        "declared_count IS NOT NULL"
    )


def _get_delivered_rows(landing: Landing, sheet: Sheet) -> DataFrame:
    parent_key = _parent_key_columns(sheet, sheet.parent, "_parent_index")
    question = lit(DECLARED_COUNT_COLUMNS[sheet]).alias("column_name")
    return landing.cells(sheet, *sheet.id_parts).select(
        "export_id", *parent_key, question
    )


def declared_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find households and mothers whose declared counts differ from the actual row counts in the repeat sheets."""
    landing = Landing.at(spark, data_dir)
    declared_df = union_sheets(
        {
            parent.name: _get_declared_counts(landing, parent)
            for parent in (HOUSEHOLDS, MOTHERS)
        }
    )
    delivered_df = union_all(
        _get_delivered_rows(landing, sheet) for sheet in DECLARED_COUNT_COLUMNS
    )
    return (
        join_aggregates(
            declared_df, delivered_df, delivered_df.columns, found_count=count("*")
        )
        .fillna({"found_count": 0})
        .where("declared_count != found_count")
        .select(
            "sheet",
            "row_id",
            "column_name",
            "export_id",
            "declared_count",
            "found_count",
        )
    )


def roster_treatment_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find children whose treatment record count differs from their count of eligible household roster entries."""
    landing = Landing.at(spark, data_dir)
    roster_df = landing.cells(ROSTERS, ROSTERS.uuid, "child_label", "is_eligible")
    raw_treatments_df = landing.cells(TREATMENTS, TREATMENTS.uuid, "child_names11")
    treatments_df = raw_treatments_df.withColumnRenamed("child_names11", "child_label")
    problem = (
        when(col("listed_count") == 0, "not_listed")
        .when(col("eligible_count") == 0, "not_eligible")
        .when(col("asked_count") < col("eligible_count"), "not_asked")
        .otherwise("asked_twice")
    )
    return (
        union_all(
            [
                roster_df.withColumn("eligible", equals_number("is_eligible", 1)),
                treatments_df,
            ]
        )
        .groupBy("export_id", col(ROSTERS.uuid).alias("submission_uuid"), "child_label")
        .agg(
            count("eligible").alias("listed_count"),
            count_if("eligible").alias("eligible_count"),
            count_if(isnull("eligible")).alias("asked_count"),
        )
        .where(
            "asked_count != eligible_count AND submission_uuid IS NOT NULL AND child_label IS NOT NULL"
        )
        .withColumn("problem", problem)
    )


def multi_select_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count selections in the answer, in the indicator column, and in only one of the two, per export and choice."""
    landing = Landing.at(spark, data_dir)
    answer_dfs = []
    for sheet, question, choices in MULTI_SELECTS:
        indicator_columns = {choice: f"{question}_{choice}" for choice in choices}
        answered_df = landing.cells(sheet, question, *indicator_columns.values()).where(
            is_answered(question)
        )
        choice_structs = [
            struct(
                lit(choice).alias("choice"),
                has_choice(question, choice).alias("chosen"),
                is_selected(indicator_column).alias("flagged"),
            )
            for choice, indicator_column in indicator_columns.items()
        ]
        answer_dfs.append(
            answered_df.select(
                "export_id",
                lit(question).alias("question"),
                inline(array(*choice_structs)),
            )
        )
    chosen = col("chosen")
    flagged = col("flagged")
    return (
        union_all(answer_dfs)
        .groupBy("export_id", "question", "choice")
        .agg(
            count("*").alias("answered_rows"),
            count_if(chosen).alias("chosen_rows"),
            count_if(flagged).alias("flagged_rows"),
            count_if(chosen & ~flagged).alias("chosen_only"),
            count_if(flagged & ~chosen).alias("flagged_only"),
        )
    )
