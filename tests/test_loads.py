"""End-to-end tests for bronze, silver and gold loads of synthetic submissions."""

from __future__ import annotations

from dataclasses import replace
from datetime import datetime

import pytest

from fieldlake.functions.recodes import labels
from fieldlake.model import Field, Run, Sheet, Survey
from fieldlake.operators.approval import ON_HOLD, REJECTED
from fieldlake.plans.loads import surveys
from fieldlake.plans.loads.load import load_survey
from fieldlake.sinks.review_files import read_review_files
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.surveys.amr import AMR
from fieldlake.surveys.mortality import MORTALITY
from tests.support import (
    day,
    entry,
    make_export,
    make_submission,
    make_cleaned_sheet,
    values,
    write_landing,
)


def load(warehouse, landing_dir, survey, **options):
    return load_survey(
        Landing.at(warehouse.spark, landing_dir), survey, warehouse, Run(), **options
    )


@pytest.fixture(scope="module")
def amr(spark, tmp_path_factory):
    """Export 1 is valid (one approved, one rejected household). Export 2 has an orphan row, export 3 a duplicate."""
    answers = {
        "meta_rootuuid": "uuid:ra",
        "state_name": "North",
        "lga_name": "Mill",
        "phonenumber": "08001234567",
    }
    answers |= {
        "q_western_quranic": "1",
        "starttime": "2026-03-01T09:15:00.000+01:00",
        "latitude": "11.7N",
        "bedroom": "two",
    }
    households = [
        make_submission("ua", **answers),
        make_submission("ub", 2, REJECTED, age_hhead="forty"),
    ]
    mothers = [
        entry("ua", mother_id="M1", mother_name="Ada"),
        entry("ub", 2, mother_id="M2"),
    ]
    children = [
        entry("ua", status=ON_HOLD, child_id="C1", motherid="M1"),
        entry("ub", 2, child_id="C2", motherid="M2"),
    ]
    exports = [make_export(export_id, "amr") for export_id in (1, 2, 3)]
    exports[0]["sheets"][2]["headers"].remove("fever")
    landing_dir = tmp_path_factory.mktemp("amr")
    write_landing(
        landing_dir,
        exports=exports,
        households=[
            {**row, "export_id": export_id}
            for export_id in (1, 2, 3)
            for row in households
        ],
        mothers=[*mothers, *[{**mothers[1], "export_id": 3}] * 2],
        children=[*children, {**children[0], "export_id": 2}],
    )
    warehouse = Warehouse(spark, f"{landing_dir}/warehouse")
    return warehouse, load(warehouse, landing_dir, AMR)


def test_loads_valid_exports_to_bronze_and_silver_and_only_approved_rows_to_gold(amr):
    warehouse, _ = amr
    for sheet in AMR.sheets:
        assert values(
            warehouse.read(AMR.table("bronze", sheet)), "export_id", sheet.root
        ) == [(1, "uuid:ra"), (1, "uuid:ub")]
        assert values(warehouse.read(AMR.table("silver", sheet)), "root_uuid") == [
            "uuid:ra",
            "uuid:ub",
        ]
        gold_df, restricted_df = (
            warehouse.read(AMR.table(layer, sheet)) for layer in ("gold", "restricted")
        )
        assert values(gold_df, "root_uuid") == ["uuid:ra"]
        assert values(gold_df, *AMR.key(sheet)) == values(
            restricted_df, *AMR.key(sheet)
        )
        assert set(AMR.identifiers(sheet)) <= set(restricted_df.columns) - set(
            gold_df.columns
        )


def test_gold_columns_are_typed_and_repeat_rows_inherit_location(amr):
    warehouse, _ = amr
    households_df = warehouse.read("gold/amr_households")
    assert values(
        households_df, "concatenated_id", "education_type_quranic", "start_time"
    ) == [("ua_1", "Yes", datetime(2026, 3, 1, 9, 15))]
    assert values(
        warehouse.read("restricted/amr_households"), "enumerator_phone_number"
    ) == ["08001234567"]
    assert values(
        warehouse.read("gold/amr_children"), "mother_code", "state", "lga"
    ) == [("M1", "North", "Mill")]


def test_logs_findings_to_table_and_csv_including_blocked_exports(spark, amr):
    warehouse, report = amr
    findings_df = warehouse.read(AMR.issue_table)
    assert values(
        findings_df.where("blocking"),
        "export_id",
        "layer",
        "sheet",
        "check_type",
        "row_key",
    ) == [
        (2, "gold", "children", "no_parent", "uuid:ra | M1"),
        (2, "silver", "children", "no_parent", "uuid:ra | M1"),
        (3, "silver", "mothers", "duplicate_key", "uuid:ub | M2"),
    ]
    assert values(
        findings_df.where("export_id = 1"), "column_name", "cell_value", "issue"
    ) == [
        ("latitude", "***", "Loaded as null, because the type is double"),
        ("no_sleeping_rooms", "two", "Loaded as null, because the type is int"),
        (None, None, "Not in the export, so loaded as null: no_afi"),
    ]
    assert (
        read_review_files(spark, f"{report.folder}/findings").count()
        == findings_df.count()
    )
    assert set(values(report.row_counts, "export_id", "would_load")) == {
        (1, True),
        (2, False),
        (3, False),
    }


@pytest.fixture(scope="module")
def mortality_folder(tmp_path_factory):
    household = {
        "lgas": "mill",
        "ward": "North_Gate",
        "hh_category": "1100",
        "phone_no": "08009999999",
    }
    answers = {
        "q114_pregnancy_outcome": "alive",
        "q113_pregnancy_type": "2.0",
        "q120iii_pregnancy_end_day": "99",
    }
    return write_landing(
        tmp_path_factory.mktemp("mortality"),
        exports=[
            make_export(1, "mortality", default_state=" North "),
            make_export(2, "mortality"),
        ],
        households=[
            make_submission("ua", **household),
            make_submission("ub", 2, REJECTED, lga_confirm="ford"),
            make_submission("ua", export_id=2),
        ],
        mothers=[
            entry(
                "ua",
                mother_id="W1",
                birth_month="3",
                female_position="1.0",
                mother_age="old",
            )
        ],
        pregnancies=[
            entry("ua", preg_id="P1", motherid="W7", **answers),
            entry("ua", 9, preg_id="P1", motherid="W9", export_id=2),
        ],
    )


def test_mortality_answers_are_recoded_and_mother_codes_repaired(
    warehouse, mortality_folder
):
    load(warehouse, mortality_folder, MORTALITY)
    households_df = warehouse.read("silver/mortality_households")
    assert values(
        households_df, "state", "lga", "ward", "household_no_category", "phone_number"
    ) == [
        ("North", "Ford", None, None, None),
        ("North", "Mill", "North Gate", "001 - 100", "8009999999"),
    ]
    assert values(
        warehouse.read("gold/mortality_mothers"), "lga", "birth_month", "female_id"
    ) == [("Mill", "March", 1)]
    pregnancies_df = warehouse.read("gold/mortality_pregnancies")
    assert values(
        pregnancies_df, "mother_code", "birth_form", "pregnancy_form", "day_ended"
    ) == [("W1", "Born Alive", "Two babies", "Don't know")]
    assert values(warehouse.read("bronze/mortality_pregnancies"), "motherid") == ["W7"]


def test_issue_summary_counts_blocking_findings_and_warnings(spark, mortality_folder):
    assert values(surveys.issue_summary(spark, mortality_folder)) == [
        ("gold", "mothers", "type", False, 1, 1),
        ("gold", "pregnancies", "no_parent", True, 1, 1),
        ("silver", "pregnancies", "no_parent", True, 1, 1),
        ("silver", "pregnancies", "parent_code_repaired", False, 1, 1),
    ]


@pytest.fixture
def shops_folder(tmp_path):
    """Round `old` treats blank statuses as approved. In round `new`, pharmacy a is edited and pharmacy b rejected."""
    old_rows = [
        make_submission("a", lgas="02", age="34"),
        make_submission("b", lgas="77"),
        make_submission("c", status=""),
        make_submission("d", status=ON_HOLD),
    ]
    new_rows = [
        make_submission("a2", meta_rootuuid="uuid:a"),
        make_submission("b", status=REJECTED),
        make_submission("e", status=""),
    ]
    return write_landing(
        tmp_path / "landing",
        exports=[
            make_export(1, "pharmacy", "old", blank_is_approved=True),
            make_export(2, "pharmacy", "new"),
        ],
        pharmacies=[*old_rows, *({**row, "export_id": 2} for row in new_rows)],
        locations=[{"round_name": "old", "lga_code": "02", "lga_label": "Mill"}],
    )


def read_gold_shops(warehouse):
    return values(
        warehouse.read("gold/pharmacy_pharmacies"),
        "root_uuid",
        "export_id",
        "lga",
        "pharmacist_age",
    )


def test_loads_custom_survey_from_definition_alone(spark, warehouse):
    farms = Sheet("farms")
    plots = Sheet("plots", parent=farms, code="plot_no")
    fields = {
        farms: [
            Field("district", ("district", "district_confirm")),
            Field("Farmer's phone no.", "phone", identifier=True),
        ],
        plots: [
            Field("plot_no"),
            Field("crop", recode=labels({"mz": "Maize"})),
            Field("size.ha", "ha", type="double"),
        ],
    }
    survey = Survey("harvest", fields, inherited=("district",))
    sheets = {
        farms: make_cleaned_sheet(
            spark,
            make_submission(
                "a", meta_rootuuid="", district_confirm="Mill", phone="0800"
            ),
        ),
        plots: make_cleaned_sheet(spark, entry("a", plot_no="1", crop="MZ", ha=".5")),
    }
    load_survey(Landing.of_one_export(survey, sheets, day(1)), survey, warehouse, Run())
    assert values(
        warehouse.read("gold/harvest_plots"), "district", "crop", "`size.ha`"
    ) == [("Mill", "Maize", 0.5)]
    assert [name for name in warehouse.tables() if name.startswith("restricted")] == [
        "restricted/harvest_farms"
    ]
