"""CSV files for manual review and correction, written so that any string survives a round trip."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField, StructType

from fieldlake.folders import HadoopFiles
from fieldlake.functions.names import to_folder_name, quoted

# Standard CSV: a header line, doubled quotes inside quoted cells, and no trimming.
CSV_DIALECT = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# A multiline CSV file is read by a single task, and this is roughly a spreadsheet's row limit.
ROWS_PER_FILE = 1_000_000

# Sidecar file that preserves the column names of an empty output. Spark ignores underscore-prefixed files.
_COLUMNS_FILE = "_columns.json"

# On a mounted drive Hadoop writes a checksum beside each file, and would reject the file after a manual edit.
_NO_CHECKSUM_OPTIONS = {
    "fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    "fs.file.impl.disable.cache": True,
}


def string_schema(names: Iterable[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


def write_review_files(
    rows: DataFrame, folder: str, by: Mapping[str, str] | None = None
) -> DataFrame:
    """Write rows as CSV to a new folder and return a DataFrame that reads them back.

    Args:
        by: partition columns, outermost first: `{"for_state": "state_label"}` creates `for_state=<label>/`.
            Distinct labels never share a folder, and the files keep the original label value.
    """
    by = by or {}
    labelled_df = rows.withColumns(
        {name: to_folder_name(quoted(label)) for name, label in by.items()}
    )
    writer = labelled_df.write.options(
        **CSV_DIALECT, **_NO_CHECKSUM_OPTIONS, maxRecordsPerFile=ROWS_PER_FILE
    )
    writer.partitionBy(*by).csv(folder)
    HadoopFiles(rows.sparkSession, folder).create_text(
        f"{folder}/{_COLUMNS_FILE}", json.dumps(rows.columns)
    )
    return read_review_files(rows.sparkSession, folder, rows.schema)


def read_review_files(
    spark: SparkSession, folder: str, schema: StructType | None = None
) -> DataFrame:
    """Read the output of `write_review_files`, as string columns unless a schema is given.

    Only empty cells are null. A modified header raises an error instead of misaligning columns.
    """
    if schema is None:
        schema = string_schema(
            json.loads(
                HadoopFiles(spark, folder).read_text(f"{folder}/{_COLUMNS_FILE}")
            )
        )
    return spark.read.options(
        **CSV_DIALECT,
        multiLine=True,
        recursiveFileLookup=True,
        enforceSchema=False,
        mode="FAILFAST",
    ).csv(folder, schema=schema)
