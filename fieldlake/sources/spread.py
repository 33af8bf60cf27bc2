"""Repartitioning to increase parallelism for tables stored in only a few files."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import unquote

from pyspark.sql import DataFrame

from fieldlake.folders import HadoopFiles
from fieldlake.functions.names import quoted

# Survey answers compress so well that cleaning and recoding this much Parquet justifies a separate task.
BYTES_PER_TASK = 2**18

# Typical size of a Parquet row group, the smallest unit that a scan task reads.
ROW_GROUP_BYTES = 2**27


def select_with_repartition(
    df: DataFrame, columns: Sequence[str], by: str
) -> DataFrame:
    """Select `columns`, repartitioning by the unique column `by` only if the file scan would leave cores idle.

    A table with at least one file or row group per core is never repartitioned.
    """
    spark = df.sparkSession
    selected_df = df.selectExpr(*map(quoted, columns))
    # Keep the file list in the JVM, because a large table has too many paths to transfer to Python.
    cores = spark.sparkContext.defaultParallelism
    files = df._jdf.inputFiles()
    if not 0 < len(files) < cores / 2:
        return selected_df
    fs = HadoopFiles(spark, unquote(files[0]))
    total_bytes = sum(fs.size(unquote(path)) for path in files)
    scan_tasks = max(len(files), total_bytes // ROW_GROUP_BYTES)
    target_partitions = min(
        cores, total_bytes * len(columns) // len(df.columns) // BYTES_PER_TASK
    )
    return (
        selected_df.repartition(target_partitions, by)
        if target_partitions > 2 * scan_tasks
        else selected_df
    )
