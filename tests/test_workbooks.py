from __future__ import annotations

import hashlib
import random

import pytest

from fieldlake.model import Run
from fieldlake.operators.approval import APPROVED
from fieldlake.plans.intake import files
from fieldlake.sources.landing import Landing
from fieldlake.streaming.files import stream_workbook_intake
from tests.support import (
    RawXmlCell,
    make_landing_table,
    values,
    make_workbook,
    write_landing,
    xlsx,
)

MAIN_HEADERS = [
    "_uuid",
    "meta/rootUuid",
    "_validation_status",
    "unique_code",
    "lga_name",
    "age",
    "start",
]
MOTHER_HEADERS = ["unique_code1", "_submission__uuid", "_parent_index"]
CHILD_HEADERS = ["child_id", "motherid", "_submission__uuid", "_parent_index"]

# Synthetic corrupt files for these tests.
NOT_A_WORKBOOK = b"<html>Session expired</html>"
TRUNCATED_WORKBOOK = xlsx({"a": [["x"]]})[:-40]
BAD_SECOND_SHEET = xlsx(
    {"good": [["x"], ["1"]], "bad": [["x"], [RawXmlCell('t="s"><v>99</v>')]]}
)


def make_amr_workbook(
    households, mothers=(), children=(), main=MAIN_HEADERS, **extra_sheets
):
    return xlsx(
        {
            "kids": [CHILD_HEADERS, *children],
            "homes": [main, *households],
            "carers": [MOTHER_HEADERS, *mothers],
            **extra_sheets,
        }
    )


def write_workbook_landing(tmp_path, *contents, survey="amr"):
    return write_landing(
        tmp_path,
        workbooks=[
            make_workbook(workbook_id, content, survey)
            for workbook_id, content in enumerate(contents, 1)
        ],
    )


def test_decodes_dates_rich_text_and_escapes(spark, tmp_path):
    expected = {
        's="1"><v>45717.385416</v>': "2025-03-01 09:15:00",
        's="1"><v>1e300</v>': "1e300",
        't="inlineStr"><is><r><t>ri</t></r><r><t>ch</t></r><rPh><t>hint</t></rPh></is>': "rich",
        't="str"><f>A1</f><v>a_x000D_b_x005F_x0041_</v>': "a\rb_x0041_",
    }
    content = xlsx({"s": [["h"], *([RawXmlCell(cell)] for cell in expected)]})
    scanned_cells = values(
        files.scan_workbooks(spark, write_workbook_landing(tmp_path, content)),
        "row_no",
        "cell_value",
    )
    assert [cell for _, cell in scanned_cells] == list(expected.values())


def test_corrupt_file_yields_no_cells_and_records_error(spark, warehouse):
    corrupt_workbooks = [
        make_workbook(workbook_id, content)
        for workbook_id, content in enumerate(
            [NOT_A_WORKBOOK, TRUNCATED_WORKBOOK, BAD_SECOND_SHEET, b""]
        )
    ]
    blocks_df = files.decode_files(
        spark.createDataFrame(make_landing_table("workbooks", corrupt_workbooks)),
        warehouse,
        Run(),
    )
    assert values(blocks_df, "sheet_name") == [None] * 4
    error_types = [
        reason.split(":")[0] for _, reason in values(warehouse.read(files.UNREADABLE))
    ]
    assert error_types == ["BadZipFile", "BadZipFile", "IndexError", "BadZipFile"]


def test_sheets_are_routed_by_headers_or_by_name(spark, tmp_path):
    mortality_sheets = {
        "p": [["preg_id", "mother_id"]],
        "f": [["female_position", "_uuid", "_parent_index"]],
        "m": [["_uuid"]],
    }
    workbooks = [
        make_workbook(1, make_amr_workbook([["a"], [], ["b"]], notes=[["_UUID"]])),
        make_workbook(2, xlsx({"a": [["_uuid"]], "b": [["_uuid"]]})),
        make_workbook(3, xlsx(mortality_sheets), "mortality"),
        make_workbook(4, xlsx({"net_repeat": [["_uuid"]], "anything": []}), "coverage"),
        make_workbook(5, xlsx({"shops": [["_uuid"]], "x": [["motherid"]]}), "pharmacy"),
        make_workbook(6, TRUNCATED_WORKBOOK),
    ]
    assert values(
        files.route_workbook_sheets(spark, write_landing(tmp_path, workbooks=workbooks))
    ) == [
        (1, "carers", "mother", 0, "ok"),
        (1, "homes", "main", 2, "ok"),
        (1, "kids", "child", 0, "ok"),
        (1, "notes", "unused", 0, "ok"),
        (2, "a", "main", 0, "doubled"),
        (2, "b", "main", 0, "doubled"),
        (3, "f", "female", 0, "ok"),
        (3, "m", "main", 0, "ok"),
        (3, "p", "pregnancy", 0, "ok"),
        (4, "anything", "main", 0, "missing"),
        (4, "net_repeat", "net_repeat", 0, "missing"),
        (5, "shops", "main", 0, "ok"),
        (5, "x", "unused", 0, "ok"),
    ]


def test_reports_workbook_structure_errors(spark, tmp_path):
    valid = xlsx({"main": [["_uuid", "_validation_status"], ["a"]]})
    invalid = xlsx(
        {
            "main": [["_uuid", "Age", None, "age", "AGE", None], ["a"]],
            "nets": [["_parent_index"]],
        }
    )
    folder = write_workbook_landing(
        tmp_path, valid, invalid, BAD_SECOND_SHEET, survey="coverage"
    )
    assert values(files.check_workbook_structure(spark, folder)) == [
        (2, "main", "missing_column", "_validation_status"),
        (2, "main", "repeated_column", "age"),
        (2, "nets", "empty_sheet", ""),
        (2, "nets", "missing_column", "_submission__uuid"),
        (3, "", "unreadable", ""),
    ]


def test_archive_and_intake_jobs_report_duplicate_and_corrupt_files(spark, tmp_path):
    valid = xlsx({"a": [["h"], ["1"], ["2"]]})
    folder = write_workbook_landing(tmp_path, valid, TRUNCATED_WORKBOOK, valid)
    digest = hashlib.sha256(valid).hexdigest()
    assert values(files.archive_workbooks(spark, folder))[2] == (
        3,
        "amr",
        "3.xlsx",
        "20250104T000000Z_3",
        len(valid),
        digest,
        1,
    )
    ledger_df = stream_workbook_intake(spark, folder)
    assert values(
        ledger_df, "first_workbook_id", "copy_count", "readable", "data_rows"
    ) == [(1, 2, True, 2), (2, 1, False, 0)]


@pytest.fixture
def folder_of_files(tmp_path):
    household_rows = [["a", None, APPROVED]]
    contents = {
        "good": make_amr_workbook(
            [[*household_rows[0], *[None] * 4, "kept"]],
            main=[*MAIN_HEADERS, "New question"],
        ),
        "unreadable": NOT_A_WORKBOOK,
        "sheet_roles": make_amr_workbook(household_rows, again=[MOTHER_HEADERS]),
        "missing_column": make_amr_workbook(household_rows, main=MAIN_HEADERS[:2]),
        "repeated_column": make_amr_workbook(
            household_rows, main=[*MAIN_HEADERS, "AGE"]
        ),
        "duplicate_key": make_amr_workbook(household_rows * 2),
    }
    for name, content in contents.items():
        (tmp_path / f"{name}.xlsx").write_bytes(content)
    return str(tmp_path)
