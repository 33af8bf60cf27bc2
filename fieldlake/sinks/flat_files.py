"""CSV tables whose schema varies by export, all written in a single pass.

Each row stores its column `names` and `cells` as arrays, so the query plan is the same for any number of schemas
and any string is a valid column name. The CSV files contain only those columns. Row keys are stored separately:

    <folder>/files/<label>=.../for_export=<id>/file_no=<n>/   one CSV file with a header line
    <folder>/line_keys/                                       Parquet: the key of every line
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    ceil,
    coalesce,
    col,
    concat,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    replace,
    row_number,
    size,
    transform,
    xxhash64,
)

from fieldlake.folders import materialize, scratch_folder
from fieldlake.functions.names import to_folder_name, quoted
from fieldlake.operators.joins import join_on, join_aggregates
from fieldlake.session import run_concurrently
from fieldlake.sinks.review_files import CSV_DIALECT, ROWS_PER_FILE

_FILE_KEY = ["export_id", "file_no"]
_LINE_KEY = [*_FILE_KEY, "line_no"]


def _format_csv_line(cells_col: str) -> Column:
    def quote_cell(cell: Column) -> Column:
        return concat(
            lit('"'), replace(coalesce(cell, lit("")), lit('"'), lit('""')), lit('"')
        )

    return array_join(transform(cells_col, quote_cell), ",")


def write_flat_files(
    df: DataFrame,
    labels_df: DataFrame,
    folder: str,
    key: Sequence[str],
    by: Mapping[str, str],
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write rows with `export_id`, a unique `key`, `names` and `cells` to a new folder. Each export has one schema.

    Args:
        labels_df: the label columns that `by` refers to, per `export_id`.
        by: partition columns, outermost first: `{"for_state": "state_label"}` creates `for_state=<label>/`.
    """
    spark = df.sparkSession
    with_file_count = join_aggregates(
        df, df, ["export_id"], files=ceil(count("*") / rows_per_file)
    )
    with_file_no = with_file_count.withColumn("file_no", pmod(xxhash64(*key), "files"))
    with_line_no = with_file_no.withColumn(
        "line_no", row_number().over(Window.partitionBy(*_FILE_KEY).orderBy(*key))
    )
    partition_cols = {
        **{name: to_folder_name(quoted(label)) for name, label in by.items()},
        "for_export": col("export_id"),
    }
    with scratch_folder(spark) as scratch:
        lines_df = materialize(
            with_line_no.select(*_LINE_KEY, *key, "names", "cells"), scratch
        )
        headers_df = lines_df.where("line_no = 1").selectExpr(*_FILE_KEY, "0", "names")
        partitions_df = labels_df.withColumns(partition_cols).select(
            "export_id", *partition_cols
        )
        labelled_df = (
            lines_df.select(*_LINE_KEY, "cells")
            .union(headers_df)
            .join(partitions_df, "export_id")
        )
        sorted_df = labelled_df.repartition(*_FILE_KEY).sortWithinPartitions(
            *partition_cols, "file_no", "line_no"
        )
        csv_writer = sorted_df.select(
            *partition_cols, "file_no", _format_csv_line("cells")
        ).write.partitionBy(*partition_cols, "file_no")
        key_writer = lines_df.select(
            *_LINE_KEY, *key, size("cells").alias("width")
        ).write
        run_concurrently(
            spark,
            partial(csv_writer.text, f"{folder}/files"),
            partial(key_writer.parquet, f"{folder}/line_keys"),
        )


def read_flat_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of `write_flat_files`: `export_id`, the key, and the `names` and `cells` found in the files."""
    keys_df = spark.read.parquet(f"{folder}/line_keys")
    columns = [
        f"cell{index}" for index in range(keys_df.agg(F.max("width")).first()[0] or 1)
    ]
    schema = (
        "".join(f"{name} STRING, " for name in columns)
        + "for_export BIGINT, file_no BIGINT"
    )
    reader = spark.read.options(**CSV_DIALECT).options(
        header=False, multiLine=True, lineSep="\n"
    )
    # A single task reads each file sequentially, so these ids increase in line order.
    records_df = reader.csv(f"{folder}/files", schema=schema).select(
        col("for_export").alias("export_id"),
        "file_no",
        array(*columns).alias("cells"),
        monotonically_increasing_id().alias("place"),
    )
    file_window = Window.partitionBy(*_FILE_KEY).orderBy("place")
    lines_df = records_df.withColumns(
        {
            "line_no": row_number().over(file_window) - 1,
            "names": array_compact(first("cells").over(file_window)),
        }
    )
    keyed_df = join_on(keys_df, lines_df, _LINE_KEY).withColumn(
        "cells", F.slice("cells", 1, size("names"))
    )
    return keyed_df.drop("file_no", "line_no", "width", "place")
