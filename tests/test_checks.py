from __future__ import annotations

from fieldlake.model import Field
from fieldlake.operators import checks, issues
from fieldlake.operators.columns import unpivot_fields
from fieldlake.operators.hierarchy import union_sheet_keys
from fieldlake.surveys.sheets import CHILDREN, HOUSEHOLDS, MOTHERS
from tests.support import make_submission, make_cleaned_sheet, values


def test_finds_each_key_violation_type_per_export(spark):
    mother = {"root_uuid": "a", "mother_id": "M"}
    child = {"root_uuid": "a", "motherid": "M"}
    children = [
        {**child, "child_id": "1"},
        {**child, "child_id": "2", "motherid": None},
    ]
    sheet_dfs = {
        HOUSEHOLDS: make_cleaned_sheet(
            spark, {"root_uuid": "a"}, {"root_uuid": "b"}, {"root_uuid": "b"}
        ),
        MOTHERS: make_cleaned_sheet(
            spark, mother, {**mother, "mother_id": None}, {**mother, "export_id": 2}
        ),
        CHILDREN: make_cleaned_sheet(spark, *children),
    }
    keys_df = union_sheet_keys(sheet_dfs)
    sheets = list(sheet_dfs)
    columns = ("export_id", "sheet", "check_type", "row_key", "row_count")
    common_violations = [
        (1, "households", "duplicate_key", "b", 2),
        (1, "mothers", "blank_key", "a | None", 1),
        (2, "mothers", "no_parent", "a", 1),
    ]
    assert (
        values(checks.find_key_violations(keys_df, sheets, blanks_match=True), *columns)
        == common_violations
    )
    assert values(checks.find_key_violations(keys_df, sheets), *columns) == [
        (1, "children", "no_parent", "a | None", 1),
        *common_violations,
    ]


def test_cast_failures_report_first_value_and_mask_identifiers(spark):
    df = make_cleaned_sheet(
        spark, {"age": "40"}, {"age": "forty", "latitude": "11.7N"}, {"age": "3.7"}
    )
    cells_df = unpivot_fields(
        df,
        [Field("age", type="int"), Field("latitude", type="double", identifier=True)],
    )
    failures_df = checks.summarize_cast_failures(
        cells_df, ["column_name"], ["int", "double"]
    )
    assert values(failures_df) == [
        ("age", 2, 2, "forty", False),
        ("latitude", 1, 2, "***", True),
    ]


def test_reports_only_values_exceeding_max_length(spark):
    df = make_cleaned_sheet(spark, {"note": "ééé", "who": "abcd"}, {"note": "éé é"})
    cells_df = unpivot_fields(
        df, [Field("note", max_length=3), Field("who", max_length=3, identifier=True)]
    )
    assert values(
        checks.find_overlong_values(cells_df), "row_id", "full_length", "stored_value"
    ) == [(1, 4, "***"), (2, 4, "éé ")]


def test_existing_uuid_with_different_index_is_a_conflict(spark):
    existing_df = make_cleaned_sheet(
        spark,
        make_submission("a", 9),
        make_submission("a", 1),
        make_submission("b", 2),
        {"_uuid": "c"},
    )
    incoming_df = make_cleaned_sheet(
        spark,
        make_submission("a", 1),
        make_submission("b", 1),
        {"_uuid": "c"},
        make_submission("d", 4),
    )
    classified_df = checks.classify_identities(incoming_df, existing_df, ["_uuid"])
    assert values(classified_df, "_uuid", "identity") == [
        ("a", "update"),
        ("b", "conflict"),
        ("c", "update"),
        ("d", "new"),
    ]


def test_mask_findings_fully_masks_values_with_apostrophes(spark):
    findings_df = make_cleaned_sheet(
        spark,
        {
            "column_name": "Head_NAME",
            "cell_value": "O'Made\nUp",
            "issue": "got 'O'Made\nUp' here",
        },
        {
            "column_name": "age",
            "cell_value": "7",
            "issue": "[age] '7' disagrees with [own_phone]",
        },
        {
            "column_name": "age",
            "cell_value": "no phone",
            "issue": "[age] is 'no phone'",
        },
        {"column_name": "card_image", "cell_value": None, "issue": "must not be blank"},
    )
    assert values(
        issues.mask_findings(findings_df),
        "row_id",
        "value_masked",
        "cell_value",
        "issue",
    ) == [
        (1, True, "***", "got '***' here"),
        (2, True, "***", "[age] '***' disagrees with [own_phone]"),
        (3, False, "no phone", "[age] is 'no phone'"),
        (4, True, None, "must not be blank"),
    ]


def test_findings_from_different_schemas_can_be_unioned_and_summarized(spark):
    blocking_df = issues.to_findings(
        make_cleaned_sheet(spark, *[{"row_key": "k"}] * 3),
        sheet="s",
        check_type="key",
        blocking=True,
    )
    warning_df = issues.to_findings(
        make_cleaned_sheet(spark, {"export_id": 2, "column_name": "c"}),
        sheet="s",
        check_type="type",
    )
    findings_df = blocking_df.union(warning_df)
    assert findings_df.columns == list(issues.FINDING_DEFAULTS)
    assert values(issues.get_blocked_exports(findings_df), "export_id") == [1]
    assert values(
        issues.summarize_findings(findings_df), "check_type", "finding_count"
    ) == [("key", 3), ("type", 1)]
    digest_rows = values(
        issues.digest(findings_df, 2), "check_type", "row_id", "not_shown"
    )
    assert digest_rows == [("key", 1, 1), ("key", 2, 1), ("type", 1, 0)]
