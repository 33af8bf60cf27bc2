from __future__ import annotations

from dataclasses import replace
from datetime import date

import pytest
from pyspark.sql.functions import col, lit, unix_seconds, upper

from fieldlake.functions.recodes import capitalize_first, flag_to_yes_no
from fieldlake.functions.text import BLANK_POLICIES
from fieldlake.model import Field, Run, Survey
from fieldlake.operators import columns
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.sheets import HOUSEHOLDS, MOTHERS
from tests.rough_data import EDGE_CASE_CELLS
from tests.support import day, make_df, make_cleaned_sheet, values


def make_df_with_columns(spark, *names):
    return spark.range(1).select(*(lit("1") for _ in names)).toDF(*names)


@pytest.mark.parametrize("policy", BLANK_POLICIES, ids=lambda policy: policy.name)
def test_normalize_blanks_is_consistent_for_wide_and_narrow_sheets(spark, policy):
    narrow_df = make_df(
        spark, "place INT, cell STRING", enumerate(EDGE_CASE_CELLS)
    ).repartition(1)
    wide_df = narrow_df.selectExpr("place", *(f"cell AS `q.{i}`" for i in range(316)))
    cleaned_df = columns.normalize_blanks(wide_df, policy=policy)
    assert cleaned_df.columns == wide_df.columns
    assert values(cleaned_df, "place", "`q.315`") == values(
        columns.normalize_blanks(narrow_df, policy=policy)
    )


def test_sanitizes_column_names_and_rejects_collisions(spark):
    assert columns.sanitize_column_names(
        make_df_with_columns(spark, "Q10. Cycle", "a/b")
    ).columns == ["q10__cycle", "a_b"]
    with pytest.raises(ValueError, match="a_b"):
        columns.sanitize_column_names(make_df_with_columns(spark, "a/b", "A_b"))


def test_deduplicates_column_names_case_insensitively(spark):
    renamed_df = columns.deduplicate_column_names(
        make_df_with_columns(spark, "index", "a.b", "Index", "a_b", "index")
    )
    assert renamed_df.columns == ["index", "a_b", "Index_1", "a_b_1", "index_2"]


def test_columns_are_dropped_and_recoded_by_pattern(spark):
    df = columns.drop_matching_columns(
        make_df_with_columns(
            spark, "Unnamed: 307", "stock_a", "stock_specified", "age"
        ),
        "Unnamed:*",
    )
    recoded_df = columns.recode_matching_columns(
        df, flag_to_yes_no, "stock_*", unless=["*_specified"]
    )
    assert recoded_df.first().asDict() == {
        "stock_a": "Yes",
        "stock_specified": "1",
        "age": "1",
    }


def test_missing_source_column_maps_to_null_or_is_omitted_in_strict_mode(spark):
    fields = [
        Field("district", ("lga/old", "absent", "lga"), capitalize_first),
        Field("weight", "absent"),
        Field("as_typed", "lga"),
        Field("shouted", "lga", upper),
    ]
    df = make_cleaned_sheet(spark, {"lga_old": None, "lga": "mill", "unmapped": "x"})
    assert values(columns.map_fields(df, fields)) == [("Mill", None, "mill", "MILL")]
    assert columns.map_fields(df, fields, ["row_id"], strict=True).columns == [
        "row_id",
        "district",
        "as_typed",
        "shouted",
    ]


def test_fields_are_cast_and_truncated(spark):
    fields = [
        Field("age", type="smallint"),
        Field("born", type="date"),
        Field("note", max_length=2),
    ]
    df = make_cleaned_sheet(
        spark, {"age": "3.7", "born": "2020-1-2", "note": "🙂🙂🙂"}
    ).drop("row_id", "export_id")
    assert values(columns.cast_fields(df, fields)) == [
        (None, date(2020, 1, 2), "🙂🙂🙂")
    ]
    truncated_df = columns.truncate_to_max_length(df, fields)
    assert values(columns.cast_fields(truncated_df, fields, truncate=True)) == [
        (3, date(2020, 1, 2), "🙂🙂")
    ]


def test_identifiers_are_split_into_restricted_table_with_same_key(spark):
    df = make_df_with_columns(spark, "key", "phone", "age")
    deidentified_df, restricted_df = columns.separate_identifiers(
        df, ["key"], ["phone"]
    )
    assert (deidentified_df.columns, restricted_df.columns) == (
        ["key", "age"],
        ["key", "phone"],
    )
    assert columns.separate_identifiers(df, ["key"], [])[1] is None
    with pytest.raises(ValueError, match="signature"):
        columns.separate_identifiers(df, ["key"], ["signature"])


def test_lineage_columns_use_caller_supplied_metadata(spark):
    lineage_df = columns.add_lineage_columns(
        make_df_with_columns(spark, "form"),
        Run("r7", day(0), "tablets", "v3"),
        col("form"),
    )
    assert values(lineage_df.drop("_ingested_at")) == [
        ("1", "r7", "tablets", "1", "v3")
    ]
    assert (
        lineage_df.select(unix_seconds("_ingested_at")).first()[0] == day(0).timestamp()
    )


def test_unpivoting_no_columns_returns_empty_dataframe(spark):
    cells_df = columns.long_cells(make_cleaned_sheet(spark, {"a": "1"}), [], ["row_id"])
    assert (cells_df.columns, cells_df.count()) == (
        ["row_id", "column_name", "cell_value"],
        0,
    )


@pytest.mark.parametrize(
    ("declare", "complaint"),
    [
        (lambda: Field("age", type="number"), "expected one of"),
        (lambda: Survey("s", {HOUSEHOLDS: [Field("a"), Field("A")]}), "more than once"),
        (
            lambda: Survey("s", {MOTHERS: [Field("mother_id")], HOUSEHOLDS: []}),
            "must follow its parent",
        ),
        (
            lambda: Survey(
                "s", {HOUSEHOLDS: [], MOTHERS: [Field("mother_id", type="int")]}
            ),
            "plain text",
        ),
        (lambda: replace(AMR, inherited=("planet",)), "does not publish"),
    ],
)
def test_rejects_invalid_field_and_survey_definitions(declare, complaint):
    with pytest.raises(ValueError, match=complaint):
        declare()
