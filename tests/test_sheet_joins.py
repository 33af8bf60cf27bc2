"""Tables that scale with the sheets must never be broadcast via the driver, regardless of Spark's size estimate."""

from __future__ import annotations

import pytest

from fieldlake.folders import materialize
from fieldlake.operators import hierarchy
from fieldlake.operators.approval import cascade_approval, filter_by_approved_roots
from fieldlake.operators.checks import find_unmatched_keys
from fieldlake.operators.merge import upsert
from fieldlake.plans.coverage.partner_maps import PartnerColumns
from fieldlake.plans.coverage.steps import count_households_by_target
from fieldlake.plans.loads.gate import key_findings
from fieldlake.sources.landing import Landing
from fieldlake.surveys.coverage import COVERAGE
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, PREGNANCIES
from tests.support import (
    entry,
    final_plan,
    make_df,
    capture_plans,
    make_submission,
    make_cleaned_sheet,
    values,
)


@pytest.fixture
def households(spark, tmp_path):
    df = make_cleaned_sheet(
        spark, make_submission("u", root_uuid="r", submission_uuid="u")
    )
    return materialize(df.selectExpr("*", "true AS _approved"), str(tmp_path))


@pytest.fixture
def nets(spark, tmp_path):
    return materialize(
        make_cleaned_sheet(spark, entry("u", net_id="1"), entry("lost", net_id="2")),
        str(tmp_path),
    )


def find_broadcast_joins(df, key=""):
    return [
        line
        for line in final_plan(df).splitlines()
        if "BroadcastHashJoin" in line and key in line
    ]


def test_partner_extracts_do_not_broadcast_sheets(spark, households, nets):
    schema = "export_id BIGINT, names ARRAY<STRING>, sources ARRAY<STRING>"
    columns = PartnerColumns(
        NETS, make_df(spark, schema, [(1, ["Net"], ["nets.net_id"])]), ["nets.net_id"]
    )
    extract_df = columns.extract(nets, households)
    assert values(extract_df, "cells") == [["1"]]
    assert not find_broadcast_joins(extract_df, "_uuid")
    assert not find_broadcast_joins(hierarchy.flatten_repeat(nets, households))


def test_target_comparison_does_not_broadcast_either_table(warehouse, households):
    for layer in ("clean", "gold"):
        warehouse.append(COVERAGE.table(layer, HOUSEHOLDS), households, "run")
    counts_df = count_households_by_target(warehouse)
    assert values(counts_df) == [(1, 1, 1, 0)]
    assert not find_broadcast_joins(counts_df)


def test_linking_and_key_validation_do_not_broadcast_sheets(spark, households, nets):
    linked_df = hierarchy.link_to_main(
        nets,
        NETS,
        households,
        hierarchy.build_main_lookup(households, with_roots=False),
    )
    assert values(linked_df, "net_id", "root_uuid") == [("1", "r"), ("2", None)]
    keys_df = hierarchy.union_sheet_keys({HOUSEHOLDS: households, NETS: linked_df})
    assert not find_broadcast_joins(key_findings(keys_df, households, COVERAGE))
    assert not find_broadcast_joins(hierarchy.with_household_root(nets, households))
    pregnancies_df = make_cleaned_sheet(spark, entry("u", motherid="typed"))
    mothers_df = make_cleaned_sheet(spark, entry("u", mother_id="m"))
    assert not find_broadcast_joins(
        hierarchy.repair_parent_code(pregnancies_df, mothers_df, PREGNANCIES)
    )


def test_upsert_does_not_broadcast_table_or_batch(spark, warehouse, monkeypatch):
    schema = "key STRING, age INT, note STRING"
    plans = capture_plans(spark, monkeypatch)
    for batch in (
        [("a", 2, "first"), ("b", 2, "first")],
        [("a", 1, "older"), ("b", 2, None), ("c", 1, "new")],
    ):
        with warehouse.publish("run") as publication:
            publication.upsert("t", make_df(spark, schema, batch), ["key"], ["age"])
    assert values(warehouse.read("t")) == [
        ("a", 2, "first"),
        ("b", 2, None),
        ("c", 1, "new"),
    ]
    assert "Broadcast" not in "".join(plans)


def test_upsert_does_not_match_null_keys(spark):
    target_df = make_df(
        spark, "key STRING, note STRING", [(None, "stored"), ("a", "stored")]
    )
    merged_df = upsert(
        target_df,
        make_df(spark, "key STRING", [(None,), ("a",)]),
        ["key"],
        action="action",
    )
    assert values(merged_df) == [
        ("a", "stored", "updated"),
        (None, "stored", "kept"),
        (None, None, "inserted"),
    ]


def test_approval_inherited_column_and_orphan_joins_do_not_broadcast(households, nets):
    keyed_df = hierarchy.with_household_keys(
        cascade_approval(nets, NETS, households), households, "net_id"
    )
    assert values(keyed_df, "concatenated_id") == ["u_1"]
    assert not find_broadcast_joins(keyed_df)
    assert not find_broadcast_joins(
        find_unmatched_keys(nets, households, hierarchy.HOUSEHOLD_JOIN_KEYS)
    )
    assert not find_broadcast_joins(
        filter_by_approved_roots(
            hierarchy.with_household_root(nets, households), households
        )
    )
