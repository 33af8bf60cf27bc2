from __future__ import annotations

import pytest

from fieldlake.operators import approval, hierarchy, places
from fieldlake.operators.approval import APPROVED, ON_HOLD, REJECTED
from fieldlake.operators.joins import join_on
from fieldlake.surveys.sheets import HOUSEHOLDS, NETS, PREGNANCIES
from tests.support import (
    entry,
    make_df,
    make_landing_table,
    make_submission,
    make_cleaned_sheet,
    values,
)


def test_repeat_row_keeps_its_root_uuid_or_falls_back_to_last_matching_household(spark):
    households = [
        {"_uuid": "a", "meta_rootuuid": "first"},
        {"_uuid": "a", "meta_rootuuid": "last"},
        {"_uuid": "b"},
        {},
    ]
    main_df = hierarchy.with_root(make_cleaned_sheet(spark, *households))
    assert values(main_df, "row_id", "root_uuid") == [
        (1, "first"),
        (2, "last"),
        (3, "uuid:b"),
        (4, None),
    ]
    row_with_root = entry("a", _submission_meta_rootuuid="own")
    repeat_df = make_cleaned_sheet(
        spark,
        row_with_root,
        entry("a"),
        entry("b"),
        entry(None),
        entry("a", export_id=2),
    ).repartition(3)
    roots = dict(
        values(hierarchy.with_household_root(repeat_df, main_df), "row_id", "root_uuid")
    )
    assert roots == {1: "own", 2: "last", 3: "uuid:b", 4: None, 5: None}
    assert values(
        hierarchy.with_household_root(repeat_df, main_df, trust_own=False),
        "row_id",
        "root_uuid",
    )[0] == (1, "last")


def test_mother_codes_are_repaired_from_parent_row_in_same_export(spark):
    mothers_df = make_cleaned_sheet(
        spark,
        entry("a", mother_id="old"),
        entry("a", mother_id="M1"),
        entry("a", mother_id=None),
    )
    pregnancy_rows = [
        entry("a", motherid=code, root_uuid="r") for code in ("M1", "M7", None)
    ]
    pregnancies_df = make_cleaned_sheet(
        spark,
        *pregnancy_rows,
        entry("a", 9, motherid="M9"),
        entry("a", motherid="M5", export_id=2),
    )
    repaired_df = hierarchy.repair_parent_code(pregnancies_df, mothers_df, PREGNANCIES)
    assert values(repaired_df, "row_id", "motherid") == [
        (1, "M1"),
        (2, "M1"),
        (3, "M1"),
        (4, "M9"),
        (5, "M5"),
    ]
    assert values(hierarchy.summarize_repairs(repaired_df, PREGNANCIES)) == [
        (1, 4, 1, 1, 1, "r | M7 -> M1; r | None -> M1"),
        (2, 1, 0, 0, 1, None),
    ]


def test_inherit_overwrites_from_first_parent_without_duplicating_rows(spark):
    parent_df = make_cleaned_sheet(
        spark,
        make_submission("a", lga=None),
        make_submission("a", lga="second"),
        make_submission("b", lga="Mill"),
    )
    child_df = make_cleaned_sheet(spark, *(entry(uuid, lga="typed") for uuid in "abc"))
    inherited_df = hierarchy.inherit(
        child_df, parent_df, hierarchy.HOUSEHOLD_JOIN_KEYS, ["lga"]
    )
    assert values(inherited_df, "row_id", "lga") == [(1, None), (2, "Mill"), (3, None)]


def test_with_household_keys_inherits_only_missing_columns(spark):
    main_df = make_cleaned_sheet(
        spark, make_submission("a", 7, lga="Mill", ward="East")
    )
    nets_df = make_cleaned_sheet(
        spark, entry("a", net_id="2", lga="own"), entry("lost", net_id=None, lga="own")
    )
    keyed_df = hierarchy.with_household_keys(
        nets_df, main_df, "net_id", ["lga", "ward"]
    )
    assert values(
        keyed_df,
        "row_id",
        "row_key",
        "raw_parent_key",
        "concatenated_id",
        "lga",
        "ward",
    ) == [
        (1, "2a", "1a", "a_7", "own", "East"),
        (2, None, "1lost", "lost_", "own", None),
    ]


def test_flatten_repeat_joins_all_matches_and_suffixes_conflicting_columns(spark):
    main_df = make_cleaned_sheet(
        spark,
        make_submission("a", 1),
        make_submission("a", 2),
        make_submission("childless", 3),
    )
    flattened_df = hierarchy.flatten_repeat(
        make_cleaned_sheet(spark, entry("a", index=5), entry("lost")), main_df
    )
    assert values(flattened_df, "_index", "_index_main") == [("5", "1"), ("5", "2")]


def test_rejects_mismatched_join_key_types(spark):
    with pytest.raises(TypeError):
        join_on(
            make_df(spark, "key INT", []), make_df(spark, "key BIGINT", []), ["key"]
        )


def test_filter_approved_optionally_includes_blank_status(spark):
    df = make_cleaned_sheet(
        spark,
        *(
            make_submission("a", status=status)
            for status in (None, APPROVED, REJECTED, ON_HOLD)
        ),
    )
    assert values(approval.filter_approved(df, HOUSEHOLDS), "row_id") == [2]
    assert values(
        approval.filter_approved(df, HOUSEHOLDS, blank_passes=True), "row_id"
    ) == [1, 2]


def test_missing_status_column_raises_unless_optional(spark):
    df = make_cleaned_sheet(spark, {"_uuid": "a"})
    assert approval.filter_approved(df, HOUSEHOLDS, status_optional=True).count() == 1
    with pytest.raises(ValueError, match="status"):
        approval.filter_approved(df, HOUSEHOLDS)


def test_repeat_status_is_ignored_by_root_approval_but_checked_by_cascade(spark):
    approved_df = make_cleaned_sheet(
        spark,
        make_submission("a", root_uuid="r"),
        make_submission("a", root_uuid="r"),
        make_submission(None),
    )
    nets_df = make_cleaned_sheet(
        spark,
        entry("a", root_uuid="r"),
        entry("a", status=ON_HOLD, root_uuid="r"),
        entry("b"),
        entry(None),
    )
    assert values(
        approval.filter_by_approved_roots(nets_df, approved_df), "row_id"
    ) == [1, 2]
    assert values(approval.cascade_approval(nets_df, NETS, approved_df), "row_id") == [
        1
    ]


def test_location_codes_are_decoded_using_lookup_for_same_round(spark):
    location_rows = [
        {
            "state_code": "north",
            "state_label": "North",
            "lga_code": "201",
            "lga_label": "Old name",
        },
        {
            "state_code": "north",
            "state_label": "Northern",
            "lga_code": "201",
            "lga_label": "Mill",
        },
        {"state_code": "3", "state_label": "Stated"},
        {"state_label": "Implied", "lga_code": "305"},
        {"lga_code": "401", "lga_label": "Ford"},
        {"round_name": "other", "lga_code": "7", "lga_label": "Elsewhere"},
    ]
    locations_df = spark.createDataFrame(
        make_landing_table(
            "locations", [{"round_name": "r", **row} for row in location_rows]
        )
    )
    codes = [("north", "201"), ("2", "0201"), ("3", "305"), ("4", "7"), (None, None)]
    df = make_cleaned_sheet(
        spark,
        *({"round_name": "r", "states": state, "lgas": lga} for state, lga in codes),
    )
    decoded_df = places.decode_places(df, locations_df, ["states", "lgas", "wards"])
    assert values(decoded_df, "row_id", "states", "lgas") == [
        (1, "North", "Mill"),
        (2, "Northern", "0201"),
        (3, "Stated", None),
        (4, "4", "7"),
        (5, None, None),
    ]


def test_export_labels_are_derived_from_first_non_null_values(spark):
    df = make_cleaned_sheet(
        spark,
        {"unique_code": "c1-7"},
        {"states": "Upper Vale", "unique_code": "C4-1"},
        {"export_id": 2, "states": "East", "unique_code": "mop2-1"},
        {"export_id": 3, "unique_code": "0"},
        {"export_id": 3, "unique_code": "C2-1"},
    )
    assert values(places.derive_export_labels(df)) == [
        (1, "UPPER_VALE", "BASELINE", "Baseline"),
        (2, "EAST", "MOP2", "MOP2"),
        (3, "UNKNOWN_STATE", "UNKNOWN_CYCLE", None),
    ]
