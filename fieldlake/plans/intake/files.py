"""Read, route, validate and archive landed spreadsheet files."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    col,
    concat,
    count,
    count_distinct,
    inline,
    isnull,
    lit,
    struct,
    transform,
    when,
)

from fieldlake.folders import materialize, qualified
from fieldlake.model import Run
from fieldlake.sinks.archive import MANIFEST, archive_files
from fieldlake.sinks.warehouse import Warehouse
from fieldlake.sources import workbooks
from fieldlake.sources.landing import Landing
from fieldlake.sources.xlsx_format import register_xlsx_format

DECODED = "intake/blocks"
UNREADABLE = "intake/unreadable"


def decode_files(files: DataFrame, warehouse: Warehouse, run: Run) -> DataFrame:
    """Decode files once into the `DECODED` table, record failures in `UNREADABLE`, and return the new blocks."""
    with warehouse.publish(run.run_id) as publication:
        blocks = publication.append(DECODED, workbooks.read_blocks(files))
        publication.append(UNREADABLE, workbooks.unreadable_files(blocks))
    return blocks


def find_structure_errors(blocks: DataFrame) -> DataFrame:
    """Return one row per structural error in a file. `sheet_name` and `column_name` are empty when not applicable."""

    def build_errors(check_type: str, column_names: Column) -> Column:
        check_type_col = lit(check_type).alias("check_type")
        return transform(
            column_names, lambda name: struct(check_type_col, name.alias("column_name"))
        )

    def singleton_array_if(condition: Column) -> Column:
        return array_repeat(lit(""), condition.cast("int"))

    requires_rows = col("survey").isin(*workbooks.NAMED_SHEET_SURVEYS)
    missing_headers = when(
        workbooks.has_header("_parent_index"),
        workbooks.absent_headers("_submission__uuid"),
    ).otherwise(workbooks.absent_headers("_uuid", "_validation_status"))
    sheet_errors = concat(
        build_errors(
            "empty_sheet", singleton_array_if(requires_rows & (col("data_rows") == 0))
        ),
        build_errors("missing_column", missing_headers),
        build_errors("repeated_column", workbooks.repeated_headers()),
    )
    errors = when(isnull("error"), sheet_errors).otherwise(
        build_errors("unreadable", array(lit("")))
    )
    return (
        blocks.where("block_no = 0")
        .select("workbook_id", "sheet_name", inline(errors))
        .fillna({"sheet_name": ""})
    )


def build_sheet_inventory(
    spark: SparkSession, folder: str, sheet_names: Sequence[str] = ()
) -> DataFrame:
    """Profile a folder of XLSX files before loading: report the size of every sheet, or only of `sheet_names`.

    Returns `data_rows`, `filled_columns`, `filled_cells` and `headerless_cells` per `file_name` and `sheet_name`, plus
    the `error` for a corrupt sheet or file. Sheets with no data rows are omitted.
    """
    register_xlsx_format(spark)
    cells = (
        spark.read.format("xlsx")
        .option("pushDown", True)
        .load(qualified(spark, folder))
    )
    if sheet_names:
        cells = cells.where(col("sheet_name").isin(*sheet_names))
    inventory = cells.groupBy("file_name", "sheet_name").agg(
        count_distinct("row_no").alias("data_rows"),
        count_distinct("column_no").alias("filled_columns"),
        count("cell_value").alias("filled_cells"),
        (count("cell_value") - count("header")).alias("headerless_cells"),
        F.max("error").alias("error"),
    )
    return materialize(inventory)


def _read_workbook_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    return workbooks.read_blocks(
        Landing.at(spark, data_dir).table("workbooks"), with_rows=False
    )


def scan_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty cell of every readable file as raw text, with its header."""
    files = Landing.at(spark, data_dir).table("workbooks")
    return workbooks.cells_of(decode_files(files, Warehouse.fresh(spark), Run()))


def route_workbook_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a role to every sheet and report whether its file has each of the survey's roles exactly once."""
    routed = workbooks.route_sheets(_read_workbook_metadata(spark, data_dir))
    return routed.select(
        "workbook_id", "sheet_name", "sheet_role", "data_rows", "file_verdict"
    )


def check_workbook_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unreadable files, empty coverage sheets, missing key or status columns, and duplicate headers."""
    return find_structure_errors(_read_workbook_metadata(spark, data_dir))


def archive_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every landed file and return the manifest."""
    warehouse = Warehouse.fresh(spark)
    archive_files(Landing.at(spark, data_dir).table("workbooks"), warehouse, Run())
    return warehouse.read(MANIFEST).drop("landed_at")
