"""Tests for the `xlsx` data source. The corrupt files are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import substring_index

from fieldlake.plans.intake.files import build_sheet_inventory
from fieldlake.sources.xlsx_format import register_xlsx_format
from tests.support import RawXmlCell, values, xlsx

CELL_COLUMNS = (
    "file_name",
    "sheet_name",
    "row_no",
    "column_no",
    "header",
    "cell_value",
)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    register_xlsx_format(spark)
    folder = tmp_path_factory.mktemp("files") / "100% landed"
    (folder / "damaged").mkdir(parents=True)
    large_sheets = {
        name: [["code", None, "age"], *([f"{name} {i}", i, None] for i in range(200))]
        for name in "abc"
    }
    (folder / "large.xlsx").write_bytes(xlsx(large_sheets))
    (folder / "small.xlsx").write_bytes(
        xlsx(
            {"a": [["h"], [" é "], [], [RawXmlCell('s="1"><v>45717</v>')]], "void": []}
        )
    )
    (folder / "damaged" / "cut.xlsx").write_bytes(xlsx(large_sheets)[:-40])
    (folder / "damaged" / "half.xlsx").write_bytes(
        xlsx({"a": [["h"], [1]], "b": [["h"], [RawXmlCell('t="s"><v>9</v>')]]})
    )
    (folder / "notes.txt").write_text("not a workbook")
    return str(folder)


def test_filter_does_not_affect_other_queries_on_same_dataframe(spark, folder):
    cells_df = spark.read.format("xlsx").load(folder)
    assert [df.count() for df in (cells_df.where("sheet_name = 'c'"), cells_df)] == [
        400,
        1_205,
    ]


def test_inventory_reports_sheet_sizes_and_read_errors(spark, folder, tmp_path):
    inventory_df = build_sheet_inventory(spark, folder).withColumn(
        "error", substring_index("error", ":", 1)
    )
    assert values(inventory_df) == [
        ("damaged/cut.xlsx", None, 0, 0, 0, 0, "BadZipFile"),
        ("damaged/half.xlsx", "a", 1, 1, 1, 0, None),
        ("damaged/half.xlsx", "b", 0, 0, 0, 0, "IndexError"),
        *(("large.xlsx", name, 200, 2, 400, 200, None) for name in "abc"),
        ("small.xlsx", "a", 2, 1, 2, 0, None),
    ]
    assert values(build_sheet_inventory(spark, str(tmp_path), ["a"])) == []
