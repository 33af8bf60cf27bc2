"""Test audits and key checks on small synthetic inputs with hand-computed expected values."""

from __future__ import annotations

import pytest

from fieldlake.operators.approval import REJECTED
from fieldlake.plans.audit import frequencies
from fieldlake.plans.cleaning.values import blank_policy_profile
from fieldlake.plans.fieldwork.revisits import revisit_clusters
from fieldlake.plans.quality import keys
from fieldlake.plans.quality.skip_logic import capped_issue_digest
from fieldlake.plans.staging.append import mortality_append_restart
from tests.support import entry, make_export, make_submission, values, write_landing


@pytest.fixture
def rows_of(spark, tmp_path):
    """Return a function that runs a job on the given landing tables and collects its sorted rows."""
    return lambda job, **tables: values(job(spark, write_landing(tmp_path, **tables)))


def test_value_frequencies_keep_raw_values_and_exclude_identifiers(rows_of):
    households = [
        {"fan": cell, "phone_no": "0800"}
        for cell in ("yes", "yes", " yes", "nan", "\t", None)
    ]
    assert rows_of(
        frequencies.value_frequencies,
        exports=[make_export(1, "amr")],
        households=households,
    ) == [("amr", "fan", " yes", 1), ("amr", "fan", "nan", 1), ("amr", "fan", "yes", 2)]


def test_top_values_keeps_top_30_and_breaks_ties_lexicographically(rows_of):
    mothers = [
        {"mother_age": str(age)} for age in (*range(10, 42), 41, " 41", 9, 9, "nan")
    ]
    actual = rows_of(
        frequencies.top_values, exports=[make_export(1, "mortality")], mothers=mothers
    )
    ranked = [
        *((str(age), 1, age - 7) for age in range(10, 38)),
        ("41", 3, 1),
        ("9", 2, 2),
    ]
    assert actual == [(1, "mothers", "mother_age", *value, 33) for value in ranked]


def test_duplicate_codes_ignore_padding_and_blanks_but_not_case(rows_of):
    households = [
        {"unique_code": code} for code in ("H1", " H1", "H1", "h1", "", "", "H2")
    ]
    children = [{"sample_barcode_no": f"S{i:02d}"} for i in range(26)] * 2
    assert rows_of(
        keys.duplicate_codes,
        households=[*households, {**households[-1], "export_id": 2}],
        children=children,
    ) == [
        (
            1,
            "children",
            "sample_barcode_no",
            26,
            52,
            ", ".join(f"S{i:02d}" for i in range(25)),
            True,
        ),
        (1, "households", "unique_code", 1, 3, "H1", False),
    ]


def test_issue_digest_is_capped_at_20_findings_per_check(rows_of):
    households = [
        {"unique_code": "H1", "age_hhead": "3.5"},
        *[{"age_hhead": "40.0"}] * 22,
    ]
    assert rows_of(capped_issue_digest, households=households) == [
        *(
            ("households", "blank_code", rank, rank + 1, 1, 22, 2)
            for rank in range(1, 21)
        ),
        ("households", "type", 1, 1, 1, 1, 0),
    ]


def test_parent_in_another_export_counts_as_missing(rows_of):
    tables = {
        "nets": list(map(entry, ["a", "A", "b", "b", " "])),
        "rosters": [entry("")],
        "mothers": [entry("a")],
    }
    assert rows_of(
        keys.missing_parent_keys,
        households=[make_submission("a"), make_submission("b", export_id=2)],
        **tables,
    ) == [(1, "nets", 2, 3, 1, "A,b"), (1, "rosters", 0, 0, 1, None)]


def test_blank_policy_profile_counts_blanks_under_each_policy(rows_of):
    nets = [
        {"where_net": cell}
        for cell in (None, " ", "nan", " NaN", "NAN", "None", "none", "NA", "shop")
    ]
    assert ("nets", "where_net", 9, 1, 2, 4, 5, 8) in rows_of(
        blank_policy_profile, nets=nets
    )


def test_disclosure_risk_groups_by_location_sex_and_age_decade(rows_of):
    demographics = [
        ("Male", "40"),
        ("male", "49"),
        *[("male", "50")] * 5,
        ("male", "old"),
        ("male", ""),
        ("female", "40"),
    ]
    households = [
        make_submission("a", community_label="Mill", gender_hh=sex, age_hhead=age)
        for sex, age in demographics
    ]
    tables = {
        "exports": [make_export(1, "amr")],
        "households": [*households, make_submission("b", status=REJECTED)],
    }
    assert rows_of(frequencies.gold_disclosure_risk, **tables) == [
        ("first", 10, 4, 1, 1, 5)
    ]


def test_revisit_clusters_link_transitively_by_code_and_phone_ignoring_placeholders(
    rows_of,
):
    visits = [
        ("H1", "0801"),
        ("H1", "0802"),
        ("H2", "0802"),
        ("000", "000"),
        ("000", "000"),
        ("0801", ""),
    ]
    households = [
        make_submission("a", unique_code=code, phone_no=phone) for code, phone in visits
    ]
    households[1]["_validation_status"] = REJECTED
    assert rows_of(
        revisit_clusters, exports=[make_export(1, "amr")], households=households
    ) == [(row_id, 1, 1, 3, 2) for row_id in (1, 2, 3)]


def test_quality_gate_report_counts_each_violation_type(rows_of):
    actual = rows_of(
        keys.quality_gate_report,
        exports=[make_export(1, "amr"), make_export(2, "pharmacy")],
        households=[make_submission("a"), *[make_submission("b", status=REJECTED)] * 3],
        mothers=[entry("a", mother_id="M1"), entry("lost", mother_id="M1")],
        children=[
            entry("a", child_id="C1", motherid="M1"),
            entry("a", child_id="C2", motherid="M2"),
        ],
    )
    assert actual == [(1, "amr", 1, 1, 3, 2, False), (2, "pharmacy", 0, 0, 0, 0, True)]


def test_restarted_append_skips_ids_from_earlier_exports(rows_of):
    actual = rows_of(
        mortality_append_restart,
        exports=[make_export(1, "mortality"), make_export(2, "mortality")],
        households=[
            make_submission("a"),
            make_submission("a", export_id=2),
            make_submission("a", 2, export_id=2),
        ],
        mothers=[entry("a"), entry("a"), entry("a", export_id=2)],
    )
    assert actual == [
        *(
            (1, "households", 1, 1, 0),
            (1, "mothers", 2, 2, 0),
            (1, "pregnancies", 0, 0, 0),
        ),
        *(
            (2, "households", 2, 1, 1),
            (2, "mothers", 1, 0, 1),
            (2, "pregnancies", 0, 0, 0),
        ),
    ]
