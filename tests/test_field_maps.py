"""Tests for loading and staging driven by editable column mappings."""

from __future__ import annotations

from dataclasses import replace
from fieldlake.plans.cleaning.by_map import recode_by_map
from fieldlake.plans.intake.headers import guard_table_schema, resolve_column_maps
from fieldlake.plans.loads.surveys import map_driven_load
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import SURVEY_SHEETS
from tests.support import (
    make_export,
    make_field_map,
    sample_dir,
    make_submission,
    values,
    write_landing,
)

FIELD_MAPS = [
    make_field_map("age", "years", db_type="INT"),
    make_field_map("experience", "years", db_type="INT"),
    make_field_map("stock_others", "other_drugs", recode="flag_to_yes_no"),
    make_field_map("retired", "other_drugs", recode="date_text"),
    make_field_map(
        "gender",
        "woman",
        db_type="INT",
        recode="labels",
        code_labels=[{"code": "female", "label": "1"}],
    ),
    make_field_map(
        "phonenumber", "phone_number", db_type="BIGINT", map_action="review"
    ),
    make_field_map("stock_amoxicillin", "dropped", map_action="drop"),
]


def make_shops_landing(spark, landing_dir):
    """Build a pharmacy landing where export 1 uses an older form without the experience column."""
    older_export = make_export(1, "pharmacy")
    older_export["sheets"][0]["headers"].remove("experience")
    answers = {
        "age": "40",
        "stock_others": "1",
        "gender": "Female",
        "phonenumber": "0800",
        "stock_doxycycline": "0",
    }
    pharmacies = [
        make_submission("a", **answers),
        make_submission("b", export_id=2, **answers),
        make_submission("c", export_id=2, experience="2"),
    ]
    return Landing.at(
        spark,
        write_landing(
            landing_dir,
            exports=[older_export, make_export(2, "pharmacy")],
            pharmacies=pharmacies,
            field_maps=FIELD_MAPS,
        ),
    )


def test_map_driven_load_follows_resolved_mappings_for_all_surveys(spark):
    cells_df = map_driven_load(spark, str(sample_dir()))
    populated_columns = set(
        values(
            cells_df.select(
                "survey", "sheet", "layer", "export_id", "db_name"
            ).distinct()
        )
    )
    assert {row[:2] for row in populated_columns} == {
        (name, sheet.name) for name in SURVEY_SHEETS for sheet in SURVEY_SHEETS[name]
    }
    assert {
        layer for _, _, layer, _, name in populated_columns if name == "remarks"
    } == {"restricted"}
    missing_source_df = resolve_column_maps(spark, str(sample_dir())).where(
        "source_header IS NULL AND db_name != 'community'"
    )
    loaded_columns = {
        (export_id, sheet, name) for _, sheet, _, export_id, name in populated_columns
    }
    assert missing_source_df.count() > 0 and loaded_columns.isdisjoint(
        values(missing_source_df, "export_id", "sheet", "db_name")
    )
