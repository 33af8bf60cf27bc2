"""Column profiling. Cells are read in long format, so a sheet of any width needs only one scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, octet_length, when

from fieldlake.functions.text import BLANK_POLICIES, clean, strip
from fieldlake.operators.ranking import top_n_per_group, aggregate_with_examples
from fieldlake.operators.reuse import compute_once


def count_values(
    cells: DataFrame, by: Sequence[str] = (), *, count_blanks: bool = False
) -> DataFrame:
    """Return `value_count` grouped by the `by` columns, `column_name` and `cell_value`."""
    filtered_df = cells if count_blanks else cells.where("cell_value IS NOT NULL")
    return filtered_df.groupBy(*by, "column_name", "cell_value").agg(
        F.count("*").alias("value_count")
    )


def filled_cells(raw_cells: DataFrame) -> DataFrame:
    """Clean raw cells and drop the blank ones. In long format, one expression covers all columns."""
    cleaned_df = compute_once(
        raw_cells.where("cell_value != ''"), cell_value=clean("cell_value")
    )
    return cleaned_df.where("cell_value IS NOT NULL")


def count_cleaned_values(raw_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count the occurrences of each cleaned, non-blank value."""
    return count_values(filled_cells(raw_cells), by)


def count_blanks_by_policy(raw_cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return `row_count` and a `<policy>_blanks` count for each blank policy, per `by` group and `column_name`."""
    keys = [*by, "column_name"]
    count = col("value_count")
    # A value longer than every blank token is non-blank under all policies, so such values are counted under
    # one placeholder, and the policies are evaluated only on the few distinct values that remain.
    max_token_length = max(
        len(token) for policy in BLANK_POLICIES for token in policy.words
    )
    normalized = when(
        octet_length("cell_value") > max_token_length, "an answer"
    ).otherwise(col("cell_value"))
    normalized_df = raw_cells.withColumn("cell_value", strip("cell_value")).withColumn(
        "cell_value", normalized
    )
    blank_counts = [
        F.sum(when(clean("cell_value", policy).isNull(), count).otherwise(0)).alias(
            f"{policy.name}_blanks"
        )
        for policy in BLANK_POLICIES
    ]
    return (
        count_values(normalized_df, by, count_blanks=True)
        .groupBy(*keys)
        .agg(F.sum(count).alias("row_count"), *blank_counts)
    )


def get_top_values(counts: DataFrame, by: Sequence[str], limit: int) -> DataFrame:
    """Return the `limit` most frequent values per column from `count_values` output, with `value_rank`.

    Ties are broken by ascending value.
    """
    return top_n_per_group(
        counts,
        [*by, "column_name"],
        [desc("value_count"), "cell_value"],
        limit,
        "value_rank",
    )


def summarize_duplicate_values(
    counts: DataFrame, by: Sequence[str], max_examples: int = 25
) -> DataFrame:
    """Summarize duplicates per column of `count_values` output: `code_count`, `row_count`, `examples`, `has_more`."""
    totals = [F.count("*").alias("code_count"), F.sum("value_count").alias("row_count")]
    duplicates = counts.where("value_count > 1")
    keys = [*by, "column_name"]
    summary = aggregate_with_examples(
        duplicates, keys, totals, value="cell_value", limit=max_examples, separator=", "
    )
    return summary.withColumn("has_more", col("code_count") > max_examples)
