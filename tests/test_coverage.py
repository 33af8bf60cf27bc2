"""Tests for the coverage jobs, using a small synthetic household dataset."""

from __future__ import annotations

import csv

import pytest

from fieldlake.model import Run
from fieldlake.operators.approval import ON_HOLD
from fieldlake.plans.coverage.extracts import (
    VALIDATION_STATUS_TABLE,
    publish_partner_extracts,
    validate_partner_rows,
    write_labelled_households,
)
from fieldlake.plans.coverage.partner_maps import (
    coverage_child_extract,
    publish_mapped_extract,
)
from fieldlake.plans.coverage.saved_steps import MissingStepError
from fieldlake.plans.coverage.steps import CoverageRun, Target, coverage_dual_target_run
from fieldlake.plans.coverage.sync import sync_raw_and_clean
from fieldlake.plans.loads.surveys import coverage_dry_run
from fieldlake.sinks.review_files import read_review_files
from fieldlake.sources.landing import Landing
from fieldlake.surveys.sheets import NETS
from tests.rough_data import EDGE_CASE_CELLS
from tests.support import (
    entry,
    make_export,
    read_sample_schema,
    make_submission,
    values,
    write_landing,
)


def make_campaign(*exports: dict[str, int]) -> dict[str, list[dict]]:
    """Build landing tables from one uuid-to-index mapping per export. Each household has one row per repeat sheet."""
    tables = {
        name: [] for name in ("exports", "households", "rosters", "nets", "treatments")
    }
    treatment_answers = {
        "child_idd": "1",
        "child_names11": "Ada - 14",
        "drug_offer": "yes",
        "swallow": "yes",
    }
    for export_id, index_by_uuid in enumerate(exports, 1):
        tables["exports"].append(make_export(export_id, "coverage"))
        for uuid, index in index_by_uuid.items():
            household_answers = {
                "unique_code": "c2-1",
                "states": "Upper Vale",
                "household_headname": "x" * 70,
            }
            tables["households"].append(
                make_submission(uuid, index, export_id=export_id, **household_answers)
            )
            tables["rosters"].append(
                entry(uuid, index, export_id=export_id, child_id="1")
            )
            tables["nets"].append(
                entry(
                    uuid, index, export_id=export_id, net_id="1", no_sleep_net_torn="1"
                )
            )
            tables["treatments"].append(
                entry(uuid, index, export_id=export_id, **treatment_answers)
            )
    return tables


@pytest.fixture(scope="module")
def five_endings(tmp_path_factory):
    """Write a landing folder with one valid export, followed by one export per failure mode."""
    tables = make_campaign(*[{"a": 1}] * 5)
    tables["treatments"][2] |= {"swallow": "", "card_image": "ada.jpg"}
    tables["rosters"][3]["child_id"] = ""
    tables["rosters"][4]["_submission__validation_status"] = ON_HOLD
    del tables["nets"][1]
    return write_landing(tmp_path_factory.mktemp("coverage"), **tables)


def test_extracts_are_partitioned_by_state_and_cycle(spark, five_endings, tmp_path):
    extracts = publish_partner_extracts(Landing.at(spark, five_endings), str(tmp_path))
    assert values(
        extracts[NETS], "export_id", "household_code", "no_sleep_net_torn"
    ) == [(n, "c2-1", "yes") for n in (1, 3, 4, 5)]
    assert {
        path.parent.relative_to(tmp_path).as_posix() for path in tmp_path.rglob("*.csv")
    } == {
        "nets/for_state=UPPER_VALE/for_cycle=C2",
        "treatments/for_state=UPPER_VALE/for_cycle=C2",
    }


def test_validation_stores_masked_findings_and_blocks_failing_export(
    spark, five_endings, warehouse
):
    validate_partner_rows(Landing.at(spark, five_endings), warehouse, Run("r1"))
    findings = values(
        warehouse.read("issues/coverage"), "_run_id", "rule_id", "cell_value"
    )
    assert findings == [("r1", "t3", None), ("r1", "t6", "***")]
    assert values(warehouse.read(VALIDATION_STATUS_TABLE), "export_id", "stopped") == [
        (n, n == 3) for n in range(1, 6)
    ]


def test_dry_run_reports_fifteen_tables_per_export(spark, five_endings):
    report_df = coverage_dry_run(spark, five_endings)
    assert values(report_df.groupBy("export_id", "would_load").count()) == [
        (n, n in (1, 3), 15) for n in range(1, 6)
    ]
    assert values(
        report_df.where("export_id = 5 AND row_count = 0"), "sheet", "layer"
    ) == [("rosters", "gold"), ("rosters", "restricted")]


def test_steps_require_upstream_outputs_and_load_can_resume_after_dry_run(
    spark, five_endings, warehouse
):
    run = CoverageRun(Landing.at(spark, five_endings), warehouse, Run())
    with pytest.raises(MissingStepError):
        run.execute([4])
    with pytest.raises(ValueError, match="no steps"):
        run.execute([1, 7])
    run.execute(dry_run=True)
    assert all(name.startswith("steps/") for name in warehouse.tables())
    assert values(
        run.saved.read(4, "findings").where("rule_id IS NOT NULL"),
        "rule_id",
        "cell_value",
    ) == [("t3", None), ("t6", "***")]
    run.execute([6])
    assert values(
        run.outcomes(), "export_id", "extract_rows", "findings", "outcome"
    ) == [
        (1, 1, 0, "loaded"),
        (2, 1, 0, "empty_sheet"),
        (3, 1, 2, "rule_findings"),
        (4, 1, 0, "bad_keys"),
        (5, 1, 0, "empty_gold"),
    ]
    layer_tables = [
        name
        for name in warehouse.tables()
        if not name.startswith(("steps/", "issues/"))
    ]
    assert [values(warehouse.read(name), "export_id") for name in layer_tables] == [
        [1]
    ] * 15
    assert values(
        warehouse.read("gold/coverage_treatments"),
        "cycle",
        "child_age",
        "concatenated_id",
    ) == [("Second", 14, "a_1")]


def test_identity_conflicts_are_checked_only_against_accepted_exports(
    spark, warehouse, tmp_path
):
    exports = [{"a": 1}, {"a": 2, "b": 1}, {"b": 2, "c": 1}, {"c": 2, "d": 1}, {"d": 2}]
    landing = Landing.at(
        spark,
        write_landing(
            tmp_path / "landing", **make_campaign(*exports, {"d": 3}, {"a": 1, "e": 2})
        ),
    )
    initial_findings_df = sync_raw_and_clean(
        landing.where("export_id <= 5"), warehouse, Run()
    )
    assert values(initial_findings_df.where("blocking"), "export_id", "check_type") == [
        (2, "identity_conflict"),
        (4, "identity_conflict"),
    ]
    assert set(
        values(
            initial_findings_df.where("NOT blocking"),
            "check_type",
            "column_name",
            "cell_value",
        )
    ) == {("text_cut", "household_name", "***")}
    all_findings_df = sync_raw_and_clean(landing, warehouse, Run())
    assert values(all_findings_df.where("blocking"), "export_id") == [2, 4, 6]
    expected = [("a_1", 7), ("b_2", 3), ("c_1", 3), ("d_2", 5), ("e_2", 7)]
    for sheet in ("households", "rosters", "nets", "treatments"):
        assert (
            values(
                warehouse.read(f"clean/coverage_{sheet}"),
                "concatenated_id",
                "export_id",
            )
            == expected
        )
        assert warehouse.read(f"raw/coverage_{sheet}").count() == len(expected)
    assert values(warehouse.read("clean/coverage_nets"), "row_key") == [
        "1a",
        "1b",
        "1c",
        "1d",
        "1e",
    ]


def test_raw_tables_preserve_all_columns_and_rows_with_missing_ids(
    spark, warehouse, tmp_path
):
    tables = make_campaign({"a": 1})
    tables["nets"] += [entry("a", index=1), entry("a", index=2), entry("a", _index="")]
    sync_raw_and_clean(
        Landing.at(spark, write_landing(tmp_path / "landing", **tables)),
        warehouse,
        Run(),
    )
    assert values(warehouse.read("raw/coverage_nets"), "row_id", "net_id") == [
        (1, "1"),
        (2, None),
        (3, None),
        (4, None),
    ]
    assert warehouse.read("clean/coverage_nets").count() == 4
    for sheet in ("households", "rosters", "nets", "treatments"):
        assert set(read_sample_schema(sheet).names) <= set(
            warehouse.read(f"raw/coverage_{sheet}").columns
        )


def test_labelled_files_include_all_household_columns(spark, five_endings, tmp_path):
    write_labelled_households(Landing.at(spark, five_endings), f"{tmp_path}/out")
    assert set(read_sample_schema("households").names) <= set(
        read_review_files(spark, f"{tmp_path}/out").columns
    )


def test_load_requires_up_to_date_validation_for_each_export(
    spark, warehouse, tmp_path
):
    tables = make_campaign({"a": 1}, {"b": 1})
    tables["treatments"][1]["drug_offer"] = ""
    landing = Landing.at(spark, write_landing(tmp_path / "landing", **tables))
    valid_run, invalid_run = (
        CoverageRun(landing.where(f"export_id = {export_id}"), warehouse, Run())
        for export_id in (1, 2)
    )
    valid_run.execute([1, 2, 3, 4])
    with pytest.raises(MissingStepError, match=r"2: \[3, 4]"):
        invalid_run.execute([1, 2, 5, 6])
    valid_run.execute([5, 6])
    assert values(valid_run.outcomes(), "export_id", "outcome") == [(1, "loaded")]
    assert values(warehouse.read("gold/coverage_households"), "export_id") == [1]
    with pytest.raises(MissingStepError, match=r"1: \[4]"):
        valid_run.execute([3, 6])


def test_loads_both_targets_from_one_validated_run(spark, tmp_path):
    tables = make_campaign(
        {"a": 1, "b": 2},
        {"a": 1},
        {"a": 5},
        {"b": 1},
        {"a": 1, "c": 2},
        {"a": 1, "d": 2},
    )
    tables["treatments"][3]["swallow"] = ""
    tables["rosters"][5]["child_id"] = ""
    del tables["rosters"][2]
    rule_text = "If drug_offer = yes then swallow, gone must not be blank"
    tables["rule_sentences"] = [
        {"sheet": "treatments", "check_type": "completeness", "sentence": rule_text}
    ]
    tables["partner_maps"] = [
        {"sheet": "nets", "source_header": "net_id", "partner_name": "Net"}
    ]
    assert values(
        coverage_dual_target_run(spark, write_landing(tmp_path, **tables))
    ) == [
        (1, 0, "both", 1, 1, 0),
        (2, 0, "empty_sheet", 0, 0, 0),
        (3, 1, "rule_findings", 0, 0, 0),
        (4, 0, "sync_refused", 0, 0, 0),
        (5, 0, "sync_only", 1, 0, 1),
        (6, 0, "both", 2, 2, 0),
    ]


def test_layered_load_failure_preserves_raw_and_clean_and_retry_is_idempotent(
    spark, warehouse, tmp_path, monkeypatch
):
    def raise_storage_error(*_):
        raise OSError("storage went away")

    def get_row_counts(*layers):
        return [
            warehouse.read(name).count()
            for name in warehouse.tables()
            if name.startswith(layers)
        ]

    landing = Landing.at(
        spark, write_landing(tmp_path / "landing", **make_campaign({"a": 1}))
    )
    run = CoverageRun(landing, warehouse, Run(), target=Target.BOTH)
    with monkeypatch.context() as patch, pytest.raises(OSError, match="went away"):
        patch.setattr(
            "fieldlake.plans.coverage.steps.write_layers", raise_storage_error
        )
        run.execute()
    assert (
        get_row_counts("raw", "clean"),
        get_row_counts("bronze", "silver", "gold"),
    ) == ([1] * 8, [])
    run.execute([6])
    assert get_row_counts("raw", "clean", "gold") == [1] * 12


def test_mapped_extract_includes_only_columns_available_in_each_export(spark, tmp_path):
    tables = make_campaign({"a": 3}, {"b": 4})
    tables["exports"][1]["sheets"][2]["headers"] = ["net_id", "_index"]
    texts = [
        cell
        for cell in EDGE_CASE_CELLS
        if cell and cell.strip() == cell and cell not in ("nan", "None")
    ]
    tables["nets"] = [
        entry("a", net_id="1", other_net=text) for text in texts
    ] + tables["nets"][1:]
    column_mappings = [
        ("retired", 'Why, "other"'),
        ("_index_main", "row"),
        ("net_id", "Row"),
        ("other_net", ' Why, "other"'),
        ("fan", ""),
    ]
    tables["partner_maps"] = [
        {"sheet": "nets", "source_header": source, "partner_name": name}
        for source, name in column_mappings
    ]
    landing = Landing.at(spark, write_landing(tmp_path / "landing", **tables))
    output_dir = tmp_path / "out"
    extract_df = publish_mapped_extract(
        landing, landing.table("partner_maps"), NETS, str(output_dir)
    )
    expected = [
        [['Why, "other"', "row", "Row"], *([text, "3", "1"] for text in texts)],
        [["row", "Row"], ["4", "1"]],
    ]
    paths = sorted(
        output_dir.glob("files/for_state=UPPER_VALE/for_cycle=C2/for_export=*/*/part-*")
    )
    assert [
        list(csv.reader(path.read_bytes().decode().splitlines(keepends=True)))
        for path in paths
    ] == expected
    assert [
        row[1:] for row in values(extract_df, "child_row_id", "names", "cells")
    ] == [(names, cells) for names, *rows in expected for cells in rows]
    assert values(
        read_review_files(spark, f"{output_dir}/findings"), "export_id", "issue"
    ) == [
        ("1", "Not in the export: retired"),
        ("2", "Not in the export: other_net, retired"),
    ]


def test_child_extract_splits_name_and_age(spark, tmp_path):
    column_mappings = {
        "child_names11": "Name",
        "agee_eligible": "Age",
        "states": "State",
        "card_avail": "Card",
    }
    partner_maps = [
        {"sheet": "treatments", "source_header": source, "partner_name": name}
        for source, name in column_mappings.items()
    ]
    cells_df = coverage_child_extract(
        spark,
        write_landing(tmp_path, partner_maps=partner_maps, **make_campaign({"a": 1})),
    )
    assert values(cells_df, "column_position", "partner_name", "cell_value") == [
        (1, "Name", "Ada"),
        (2, "Age", "14"),
        (3, "State", "Upper Vale"),
        (4, "Card", None),
    ]
