"""Tests for report jobs on small synthetic datasets, with hand-calculated expected values."""

from __future__ import annotations

import hashlib
from datetime import datetime

import pytest

from fieldlake.operators.approval import APPROVED, ON_HOLD, REJECTED
from fieldlake.plans.fieldwork.progress import sampling_frame_progress
from fieldlake.plans.fieldwork.review import review_sample
from fieldlake.plans.fieldwork.timing import (
    enumerator_scorecard,
    overlapping_interviews,
)
from fieldlake.plans.history import changes, reconcile
from fieldlake.plans.indicators import health
from fieldlake.plans.intake import headers
from fieldlake.plans.quality import consistency
from tests.support import (
    day,
    entry,
    make_export,
    make_field_map,
    make_submission,
    values,
    write_landing,
)


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a job on the given landing tables."""
    return lambda job, **tables: job(spark, write_landing(tmp_path, **tables))


def with_export_id(export_id, *rows):
    return [{**row, "export_id": export_id} for row in rows]


COMPLETE_HOUSEHOLD = {
    "signed_consent": "yes",
    "settlement_type": "rural",
    "household_headname": "Ada",
    "unique_code": "H1",
}

# Submission a is updated in export 2, b is missing from export 2 but reappears in export 3, and c is only in export 2.
THREE_EXPORTS = {
    "exports": [make_export(export_id, "amr") for export_id in (1, 2, 3)],
    "households": [
        *with_export_id(
            1,
            make_submission("a", phone_no="0800", **COMPLETE_HOUSEHOLD),
            make_submission("b", **COMPLETE_HOUSEHOLD),
        ),
        *with_export_id(
            2,
            make_submission(
                "a2", meta_rootuuid="uuid:a", age_hhead="40", **COMPLETE_HOUSEHOLD
            ),
            make_submission("c", **COMPLETE_HOUSEHOLD),
        ),
        *with_export_id(
            3,
            make_submission(
                "a2", 7, meta_rootuuid="uuid:a", age_hhead=" 40", **COMPLETE_HOUSEHOLD
            ),
            make_submission("b", **COMPLETE_HOUSEHOLD),
        ),
    ],
}


def test_change_feed(report):
    assert values(report(changes.export_change_feed, **THREE_EXPORTS)) == [
        (2, "uuid:a", "_uuid", 1, "updated", "a", "a2"),
        (2, "uuid:a", "age_hhead", 1, "updated", None, "40"),
        (2, "uuid:a", "phone_no", 1, "updated", "***", None),
        (2, "uuid:b", "*", 1, "deleted", None, None),
        (2, "uuid:c", "*", 1, "inserted", None, None),
        (3, "uuid:b", "*", 2, "inserted", None, None),
        (3, "uuid:c", "*", 2, "deleted", None, None),
    ]


def test_submission_history(report):
    versions_df = (
        report(changes.submission_history, **THREE_EXPORTS)
        .drop("round_name")
        .orderBy("root_uuid", "version_no")
    )
    assert [tuple(row.values()) for row in versions_df.toArrow().to_pylist()] == [
        ("uuid:a", 1, "a", APPROVED, 1, day(1), day(2)),
        ("uuid:a", 2, "a2", APPROVED, 2, day(2), None),
        ("uuid:b", 1, "b", APPROVED, 1, day(1), day(2)),
        ("uuid:b", 2, "b", APPROVED, 1, day(3), None),
        ("uuid:c", 1, "c", APPROVED, 1, day(2), day(3)),
    ]


def test_issue_lifecycle(report):
    assert values(report(changes.issue_lifecycle, **THREE_EXPORTS)) == [
        ("first", "uuid:a", "age_hhead", 1, 1, 1, "fixed"),
        ("first", "uuid:b", "age_hhead", 1, 3, 2, "open"),
        ("first", "uuid:c", "age_hhead", 2, 2, 1, "removed"),
    ]


def test_stale_gold_rows(report):
    stale_df = report(
        reconcile.stale_gold_rows,
        exports=THREE_EXPORTS["exports"],
        households=[
            *with_export_id(
                1,
                make_submission("a"),
                make_submission("b"),
                make_submission("c"),
                make_submission("d", status=REJECTED),
            ),
            *with_export_id(
                2, make_submission("a"), make_submission("b", status=ON_HOLD)
            ),
            *with_export_id(3, make_submission("c"), make_submission("c")),
        ],
        mothers=[
            entry("a", mother_id="M1"),
            entry("a", mother_id="M2"),
            *with_export_id(2, entry("a", mother_id="M1")),
        ],
    )
    assert values(stale_df) == [
        ("households", "uuid:b", "", 1, 2, "withdrawn"),
        ("households", "uuid:c", "", 1, 2, "deleted"),
        ("mothers", "uuid:a", "M2", 1, 2, "entry_removed"),
    ]


def test_legacy_layered_parity(report):
    parity_df = report(
        reconcile.legacy_layered_parity,
        exports=[make_export(export_id, "pharmacy") for export_id in (1, 2, 3)],
        pharmacies=[
            *with_export_id(
                1,
                make_submission("same"),
                make_submission("moved", 2),
                make_submission("late", 3, ON_HOLD, age="30"),
            ),
            *with_export_id(
                2,
                make_submission("moved", 1),
                make_submission("late", 3, age="31"),
                make_submission("same", meta_rootuuid="new"),
            ),
            *with_export_id(3, make_submission("twice"), make_submission("twice")),
        ],
    )
    assert values(parity_df) == [
        ("new", 0, True, None, "only_silver"),
        ("uuid:late", 1, True, "_validation_status,age", "differs"),
        ("uuid:moved", 2, True, None, "duplicated"),
        ("uuid:same", 1, True, None, "same"),
        ("uuid:twice", 2, False, None, "only_legacy"),
    ]


def test_declared_counts(report):
    mismatches_df = report(
        consistency.declared_count_check,
        households=[
            make_submission("a", mothers_count="2.0", number_nets="1"),
            make_submission("b", mothers_count="few"),
        ],
        mothers=[
            entry("a", index=1, mother_no_u5="1"),
            entry("a", index=2, p_count="0"),
        ],
        children=[entry("a", 1), entry("a", 1), entry("b", 1)],
    )
    assert values(mismatches_df) == [
        ("households", 1, "number_nets", 1, 1, 0),
        ("mothers", 1, "mother_no_u5", 1, 1, 2),
    ]


def test_roster_treatment_match(report):
    eligibility = {
        "Ada-3": "1",
        "Bo-9": "1.0",
        "Cy-70": "0",
        "Di-5": "1",
        "Fay-80": "0",
    }
    mismatches_df = report(
        consistency.roster_treatment_match,
        rosters=[
            entry("a", child_label=label, is_eligible=eligible)
            for label, eligible in eligibility.items()
        ],
        treatments=[
            entry("a", child_names11=label)
            for label in ("Ada-3", "Cy-70", "Di-5", "Di-5", "Ed-4", "")
        ],
    )
    assert values(mismatches_df.drop("export_id", "submission_uuid")) == [
        ("Bo-9", 1, 1, 0, "not_asked"),
        ("Cy-70", 1, 0, 1, "not_eligible"),
        ("Di-5", 1, 1, 2, "asked_twice"),
        ("Ed-4", 0, 0, 1, "not_listed"),
    ]


def test_multi_select_consistency(report):
    nets = [
        {
            "no_sleep_net": '"Torn other_room torn"',
            "no_sleep_net_torn": "1.0",
            "no_sleep_net_other": "1",
        },
        {"no_sleep_net": "too_hot", "no_sleep_net_too_hot": "1"},
        {"no_sleep_net": "NA", "no_sleep_net_torn": "1"},
    ]
    assert values(
        report(consistency.multi_select_consistency, nets=nets).drop(
            "export_id", "question"
        )
    ) == [
        ("other", 2, 0, 1, 0, 1),
        ("other_room", 2, 1, 0, 1, 0),
        ("too_hot", 2, 1, 1, 0, 0),
        ("torn", 2, 1, 1, 0, 0),
    ]


def test_treatment_coverage(report):
    answers = [
        ("a", "yes", "yes"),
        ("a", "YES", "no"),
        ("a", "no", "yes"),
        ("b", "", ""),
        ("c", "yes", "yes"),
    ]
    rollup_df = report(
        health.treatment_coverage_rollup,
        exports=[make_export(1, "coverage")],
        locations=[{"round_name": "first", "lga_code": "201", "lga_label": "Mill"}],
        households=[
            make_submission("a", lgas="201", wards="9"),
            make_submission("b", lgas="201"),
            make_submission("c", status=ON_HOLD),
        ],
        treatments=[
            entry(uuid, drug_offer=offered, swallow=swallowed)
            for uuid, offered, swallowed in answers
        ],
    )
    assert values(rollup_df.drop("round_name")) == [
        ("lga", "Mill", "(all)", 4, 2, 1, 0.25),
        ("round", "(all)", "(all)", 4, 2, 1, 0.25),
        ("ward", "Mill", "(blank)", 1, 0, 0, 0.0),
        ("ward", "Mill", "9", 3, 2, 1, 1 / 3),
    ]


def test_child_deaths(report):
    def make_birth(year, alive, months="", outcome="alive", uuid="a"):
        answers = {
            "q114_pregnancy_outcome": outcome,
            "q120i_pregnancy_end_year": year,
            "q124_child_alive": alive,
        }
        return entry(uuid, status=ON_HOLD, q127a_age_at_death_months=months, **answers)

    deaths = [
        make_birth("2015", "no", "0"),
        make_birth("2019.0", "no", "11"),
        make_birth("2016", "no", "59"),
        make_birth("2017", "No", "60"),
    ]
    excluded = [
        make_birth("1979", "yes"),
        make_birth("2015", "no", "0", "dead"),
        make_birth("2015", "no", "0", uuid="b"),
    ]
    cohorts_df = report(
        health.child_deaths_by_cohort,
        exports=[make_export(1, "mortality")],
        households=[make_submission("a"), make_submission("b", status=REJECTED)],
        pregnancies=[
            *deaths,
            make_birth("2018", "yes", "3"),
            make_birth("2020", "yes"),
            *excluded,
        ],
    )
    assert values(cohorts_df) == [
        ("first", 2015, 5, 4, 1, 2, 3, 600.0),
        ("first", 2020, 1, 0, 0, 0, 0, 0.0),
    ]


def test_antibiotic_use_and_supply(report):
    districts_df = report(
        health.antibiotic_use_and_supply,
        exports=[
            make_export(1, "amr"),
            make_export(2, "pharmacy", "shops", blank_is_approved=True),
        ],
        locations=[{"round_name": "shops", "lga_code": "01", "lga_label": "MILL"}],
        households=[make_submission("a", lga_name="Mill")],
        children=[
            entry("a", given_child_antibiotics=answer)
            for answer in ("yes", "no", "No", "no", "unsure")
        ],
        pharmacies=with_export_id(
            2,
            make_submission(
                "s", status="", lgas="01", stock_azithromycin="1.0", selling="no"
            ),
            make_submission("t", lgas="Ford", selling="yes"),
            make_submission("u", status=REJECTED, lgas="01"),
        ),
    )
    assert values(districts_df) == [
        ("ford", 0, 0, None, 1, 0, 0),
        ("mill", 4, 1, 0.25, 1, 1, 1),
    ]


def form(export_id, *names):
    return make_export(
        export_id, "pharmacy", sheets=[{"sheet": "pharmacies", "headers": list(names)}]
    )


TWO_FORMS = {
    "exports": [
        form(1, "age", "years", "sex", "Unnamed: 3"),
        form(2, "Age", "sex", "new/one"),
    ],
    "field_maps": [
        make_field_map("age", "age"),
        make_field_map("sex", "gender", map_action="review"),
        make_field_map("years", "age"),
        make_field_map("note", "note", map_action="drop"),
    ],
}


def test_sanitized_headers(report):
    sanitized_df = report(
        headers.sanitize_headers,
        exports=[form(1, "A.b", None, "a_B", "Unnamed: 3", "é/x")],
    )
    assert values(sanitized_df.drop("export_id", "sheet_no")) == [
        (1, "A.b", False, "a_b", True, "A_b"),
        (3, "a_B", False, "a_b", True, "a_B_1"),
        (4, "Unnamed: 3", True, None, False, None),
        (5, "é/x", False, "__x", False, "é/x"),
    ]


def test_resolved_column_maps(report):
    assert values(report(headers.resolve_column_maps, **TWO_FORMS).drop("sheet")) == [
        (1, "age", "years", 1, 1),
        (1, "gender", "sex", 2, 2),
        (2, "age", None, 1, None),
        (2, "gender", "sex", 2, 1),
    ]


def test_mapping_drift(report):
    assert values(report(headers.mapping_drift, **TWO_FORMS).drop("sheet")) == [
        (1, "unverified_mapping", 1, "gender"),
        (2, "mapped_column_missing", 1, "age"),
        (2, "unmapped_header", 2, "Age, new/one"),
        (2, "unverified_mapping", 1, "gender"),
    ]


def test_schema_guard(report):
    assert values(report(headers.guard_table_schema, **TWO_FORMS).drop("sheet")) == [
        (1, None, 1, True),
        (2, "new_one", 2, False),
    ]


def make_interview(start, end, enum_id="7", **fields):
    return make_submission(
        "u",
        enum_id=enum_id,
        starttime=f"2025-03-{start}:00+01",
        endtime=f"2025-03-{end}:00",
        **fields,
    )


def test_enumerator_scorecard(report):
    households = [
        make_interview("01T05:59", "01T06:09", status=REJECTED),
        make_interview("01T06:00", "01T06:15"),
        make_interview("02T20:00", "02T19:00"),
        make_submission("u", starttime="junk"),
    ]
    assert values(
        report(
            enumerator_scorecard, exports=[make_export(1, "amr")], households=households
        )
    ) == [
        ("first", "(blank)", 1, 0, 0, 0, None, 0, 0),
        ("first", "7", 3, 1, 2, 1, 12.5, 2, 2),
    ]


def test_overlapping_interviews(report):
    households = [
        make_interview("01T09:00", "03T09:00"),
        make_interview("01T10:00", "01T10:30"),
        make_interview("01T10:30", "01T11:00"),
        make_interview("03T09:00", "03T09:30"),
        make_interview("01T10:00", "01T10:30", "8"),
    ]
    overlaps_df = report(
        overlapping_interviews, exports=[make_export(1, "amr")], households=households
    )
    assert values(overlaps_df, "row_id", "start_local", "overlap_count") == [
        (1, datetime(2025, 3, 1, 9), 2),
        (2, datetime(2025, 3, 1, 10), 1),
        (3, datetime(2025, 3, 1, 10, 30), 1),
    ]


def test_review_sample(report):
    households = [make_submission(f"u{i}", enum_id="7") for i in range(11)] + [
        make_submission("u0"),
        make_submission("v"),
    ]
    first, second, *_ = sorted(
        (f"uuid:u{i}" for i in range(11)),
        key=lambda root_uuid: hashlib.sha256(root_uuid.encode()).digest(),
    )
    sample_df = report(
        review_sample, exports=[make_export(1, "amr")], households=households
    )
    assert values(sample_df, "enum_id", "draw_no", "root_uuid", "stratum_size") == [
        ("(blank)", 1, "uuid:v", 1),
        ("7", 1, first, 11),
        ("7", 2, second, 11),
    ]


def test_sampling_frame_progress(report):
    settlements = [
        ("1", "Old name", "9"),
        ("1", "Mill", "3.0"),
        ("2", "Ford", "many"),
        ("3", "Weir", "2"),
    ]
    households = [
        *[make_submission("a", community_name="1")] * 2,
        make_submission("b", status=REJECTED, community_name="1"),
        make_submission("c", community_name="77"),
    ]
    progress_df = report(
        sampling_frame_progress,
        exports=[make_export(1, "coverage")],
        households=households,
        locations=[
            {
                "round_name": "first",
                "settlement_code": code,
                "settlement_label": label,
                "sample_count": sample_count,
            }
            for code, label, sample_count in settlements
        ],
    )
    assert values(progress_df.drop("round_name")) == [
        ("1", True, "Mill", 3, 2, 1, 2),
        ("2", True, "Ford", None, 0, 0, None),
        ("3", True, "Weir", 2, 0, 0, 2),
        ("77", False, None, None, 1, 1, None),
    ]
