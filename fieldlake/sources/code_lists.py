"""Readers for manually maintained CSV files, whose column order varies from file to file."""

from __future__ import annotations

import csv

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from fieldlake.functions.text import AUDIT
from fieldlake.operators.columns import (
    normalize_blanks,
    deduplicate_column_names,
    add_missing_columns,
)
from fieldlake.operators.joins import join_on
from fieldlake.sinks.review_files import CSV_DIALECT, string_schema
from fieldlake.sources.landing import SCHEMAS

BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_CSV_FILE_OPTIONS = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}


def _with_file_position(lines_df: DataFrame, content: Column) -> DataFrame:
    """Select each line's `file`, `file_name` and `content`, plus a `place` that increases in a task's read order."""
    file = col("_metadata.file_path").alias("file")
    position = monotonically_increasing_id().alias("place")
    return lines_df.select(
        file, "_metadata.file_name", position, content.alias("content")
    )


def _read_header_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read the first non-empty line of each `file` as its `header`."""
    first_blocks_df = (
        spark.read.options(**_CSV_FILE_OPTIONS)
        .text(folder)
        .where("_metadata.file_block_start = 0")
    )
    lines_df = _with_file_position(
        first_blocks_df, regexp_extract("value", f"[^{BYTE_ORDER_MARK}]+", 0)
    )
    return (
        lines_df.where("content != ''")
        .groupBy("file")
        .agg(min_by("content", "place").alias("header"))
    )


def _union_csv_files(spark: SparkSession, folder: str, **defaults: Column) -> DataFrame:
    """Union all CSV files by column name, filling missing columns from `defaults` or with null.

    Cells are parsed by position in one scan, then joined to their file's header. Only distinct headers are collected.
    """
    headers_df = _read_header_lines(spark, folder)
    distinct_headers = sorted(
        header for (header,) in headers_df.select("header").distinct().collect()
    )
    if not distinct_headers:
        raise FileNotFoundError(f"No CSV files in {folder}")
    parsed_headers = [
        [name.strip() for name in next(csv.reader([header]))]
        for header in distinct_headers
    ]
    positional_cols = [
        str(position) for position in range(max(map(len, parsed_headers)))
    ]
    raw_df = spark.read.options(**CSV_DIALECT, **_CSV_FILE_OPTIONS, multiLine=True).csv(
        folder, schema=string_schema(positional_cols)
    )
    layouts = [
        deduplicate_column_names(
            raw_df.select(positional_cols[: len(names)]).toDF(*names)
        ).columns
        for names in parsed_headers
    ]
    positions_by_layout = [
        {name.lower(): position for position, name in enumerate(names)}
        for names in layouts
    ]
    output_names = {name: name for name in defaults}
    for names in layouts:
        output_names |= {
            name.lower(): name for name in names if name.lower() not in output_names
        }

    def resolve_column(name: str) -> Column:
        position = get(
            lit([positions.get(name, -1) for positions in positions_by_layout]),
            "layout",
        )
        return when(position >= 0, get("content", position)).otherwise(
            defaults.get(name)
        )

    layout_index = (
        (array_position(lit(distinct_headers), col("header")) - 1)
        .cast("int")
        .alias("layout")
    )
    lines_df = join_on(
        _with_file_position(raw_df, array(positional_cols)),
        headers_df.select("file", layout_index),
        ["file"],
    )
    return lines_df.select(
        *(
            resolve_column(name).alias(output_name)
            for name, output_name in output_names.items()
        )
    )


def read_csv_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read all `.csv` files under a folder using their own headers, and union them by case-insensitive column name.

    Values stay strings, so `01` keeps its leading zero and `NA` is not read as null. They are trimmed, and become
    null only if empty. Duplicate column names are numbered, and empty files are ignored.
    """
    return normalize_blanks(_union_csv_files(spark, folder), policy=AUDIT)


def read_location_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of location code lists as a `locations` table, parsing them like `read_csv_lists`.

    If a file has no `round_name` column, its file name is used as the round name. If it has no `line_id` column,
    ids are generated in line order. Missing location levels are null.
    """
    columns = StructType.fromDDL(SCHEMAS["locations"]).names
    # File names are URI-encoded, so a plus sign is literal and must not be decoded as a space.
    default_round_name = url_decode(
        replace(regexp_replace("file_name", r"\.csv\z", ""), lit("+"), lit("%2B"))
    )
    df = _union_csv_files(
        spark,
        folder,
        round_name=default_round_name,
        line_id=col("place").cast("string"),
    )
    df = add_missing_columns(df, columns).select(*columns)
    return normalize_blanks(df, policy=AUDIT).withColumn(
        "line_id", col("line_id").cast("bigint")
    )
