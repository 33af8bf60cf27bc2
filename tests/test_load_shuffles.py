"""Tests for shuffle behavior in the load jobs."""

from __future__ import annotations

from dataclasses import replace

import pytest
from fieldlake.plans.loads.encrypted import encrypted_identifier_load
from fieldlake.plans.loads.layers import link_survey, create_scratch_store
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from tests.support import (
    entry,
    make_export,
    final_plan,
    make_field_map,
    capture_plans,
    make_submission,
    values,
    write_landing,
)


def count_data_shuffles(plans):
    """Count shuffles, excluding aggregate queries, which only count keys or look up their partitions."""
    return sum(plan.count("Exchange ") for plan in plans if "Aggregate" not in plan)


def test_explodes_identifiers_after_last_shuffle(spark, tmp_path):
    # These names are synthetic test data.
    names = ["Anna", "", "Anna", "Ana"]
    landing_dir = write_landing(
        tmp_path,
        exports=[make_export(export_id, "pharmacy") for export_id in range(1, 5)],
        pharmacies=[
            make_submission("u", export_id=i, name_pharmacist=name)
            for i, name in enumerate(names, 1)
        ],
        field_maps=[
            make_field_map("name_pharmacist", "pharmacist_name", is_identifier=True)
        ],
    )
    result_df = encrypted_identifier_load(spark, landing_dir).where(
        "survey = 'pharmacy'"
    )
    assert values(result_df, "db_name", "export_id", "text_value", "bronze_values") == [
        ("pharmacist_name", 4, "Ana", 2)
    ]
    downstream_plan, explode_node, _ = final_plan(result_df).partition(
        "Generate posexplode"
    )
    assert explode_node and "Exchange" not in downstream_plan


def test_aggregates_households_once_for_all_repeat_sheets(spark, tmp_path, monkeypatch):
    repeats = {sheet.name: [entry("u"), entry("lost")] for sheet in COVERAGE.repeats}
    landing_dir = write_landing(
        tmp_path,
        exports=[make_export(1, "coverage")],
        households=[make_submission("u")],
        **repeats,
    )
    plans = capture_plans(spark, monkeypatch)
    linked_dfs = link_survey(
        Landing.at(spark, landing_dir).of(COVERAGE),
        COVERAGE,
        create_scratch_store(f"{landing_dir}/linked"),
    )
    assert sum("max_by(root_uuid" in plan for plan in plans) == 1
    for sheet in COVERAGE.repeats:
        assert values(linked_dfs[sheet], "root_uuid", "_approved") == [
            ("uuid:u", True),
            (None, False),
        ]
