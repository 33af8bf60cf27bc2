"""Tests for coverage load metrics on synthetic households, checked against hand-calculated counts."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from fieldlake.model import Run
from fieldlake.operators.approval import ON_HOLD, REJECTED
from fieldlake.plans.loads.load import load_survey
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources.landing import Landing
from fieldlake.sources.rule_sheet import with_standardization
from fieldlake.surveys.coverage import COVERAGE
from tests.support import (
    TABLES,
    entry,
    make_export,
    make_submission,
    values,
    write_landing,
)


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Export 1 is valid. Export 2 has no treatment rows or radio column. Each nets scan task fails once and retries."""
    exports = [make_export(1, "coverage"), make_export(2, "coverage")]
    exports[1]["sheets"][0]["headers"] = ["_uuid", "lgas"]
    households = [
        make_submission("a", lgas="201", radio="1.0"),
        make_submission("b", lgas="999", radio="yes"),
        make_submission("c", status=REJECTED, lgas=" 202 ", radio="0"),
    ]
    nets = [
        entry("a", net_id="1", under_mosquito_net="0"),
        entry("a", net_id="2", status=ON_HOLD, under_mosquito_net="1"),
        entry("c", net_id="1", under_mosquito_net="1"),
    ]
    sentences = [
        ("households", "radio"),
        ("households", " radio"),
        ("nets", "under_mosquito_net"),
    ]
    locations = [{"lga_code": "201", "lga_label": "Mill"}, {"lga_code": "202"}]
    landing_dir = write_landing(
        tmp_path_factory.mktemp("coverage"),
        exports=exports,
        households=[*households, {**households[0], "export_id": 2}],
        nets=nets,
        rosters=[entry("a", child_id="1")],
        treatments=[entry("b", child_idd="1")],
        locations=[{"round_name": "first", **location} for location in locations],
        rule_sentences=[
            {"sheet": sheet, "check_type": "standardization", "sentence": text}
            for sheet, text in sentences
        ],
    )
    tables = {name: Landing.at(spark, landing_dir).table(name) for name in TABLES}
    nets_read = spark.sparkContext.accumulator(0)

    def count_rows_and_fail_first_attempt(batches):
        for batch in batches:
            nets_read.add(len(batch))
            yield batch
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    tables["nets"] = tables["nets"].mapInArrow(
        count_rows_and_fail_first_attempt, tables["nets"].schema
    )
    warehouse = Warehouse(spark, f"{landing_dir}/warehouse")
    survey = with_standardization(
        COVERAGE, tables["rule_sentences"], ["households", "nets"]
    )
    return (
        warehouse,
        load_survey(Landing.of_tables(spark, tables), survey, warehouse, Run("june")),
        nets_read,
    )


def test_records_step_counts_per_export_and_run_id(loaded):
    counts_df = (
        loaded[0]
        .read("counts/coverage")
        .where("_run_id = 'june' AND measure != 'fit_for_gold'")
    )

    def get_counts(export_id, sheet):
        filtered_df = counts_df.where(f"export_id = {export_id} AND sheet = '{sheet}'")
        return values(filtered_df, "measure", "header", "rows_in", "rows_hit")

    assert get_counts(1, "households") == [
        ("approved", "", 3, 2),
        ("decoded", "community_name", 3, 0),
        ("decoded", "lgas", 3, 2),
        ("decoded", "states", 3, 0),
        ("decoded", "wards", 3, 0),
        ("loaded", "", 2, 2),
        ("standardized", "radio", 2, 1),
    ]
    assert get_counts(1, "nets") == [
        ("approved", "", 3, 2),
        ("loaded", "", 1, 1),
        ("matched", "", 2, 1),
        ("standardized", "under_mosquito_net", 1, 1),
    ]
    assert get_counts(2, "households") == [
        ("approved", "", 1, 1),
        ("decoded", "lgas", 1, 1),
        ("loaded", "", 1, 0),
    ]
    assert get_counts(2, "rosters") == [
        ("approved", "", 0, 0),
        ("loaded", "", 0, 0),
        ("matched", "", 0, 0),
    ]


def test_observes_totals_in_single_scan_without_double_counting_retries(loaded):
    _, report, nets_read = loaded
    assert nets_read.value == 3
    assert {
        measure: counts
        for (sheet, measure, _), counts in report.totals().items()
        if sheet == "nets"
    } == {"approved": (3, 2), "matched": (2, 1), "standardized": (1, 1), "kept": (1, 1)}
    assert report.totals()["households", "decoded", "lgas"] == (4, 3)
    assert [
        report.rows_written()[f"{layer}/coverage_nets"]
        for layer in ("bronze", "silver", "gold")
    ] == [3, 3, 1]


def test_standardizes_values_and_reports_missing_header(loaded):
    warehouse, report, _ = loaded
    assert values(warehouse.read("gold/coverage_households"), "radio") == ["yes", "yes"]
    assert values(warehouse.read("bronze/coverage_households"), "radio") == [
        "0",
        "1.0",
        "yes",
    ]
    assert values(warehouse.read("gold/coverage_nets"), "net_sleep") == ["no"]
    warnings_df = report.findings.where("check_type = 'standardized_header_missing'")
    assert values(warnings_df, "export_id", "column_name", "blocking") == [
        (2, "radio", False)
    ]
