"""Per-group deduplication, top-N and running totals that avoid sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    floor,
    isnotnull,
    least,
    lit,
    sequence,
    xxhash64,
)

from fieldlake.functions.text import join_sorted
from fieldlake.operators.reuse import shared

# Maximum number of copies of a row that `replicate_rows` generates per chunk.
_COPIES_PER_CHUNK = 10_000


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based row number in `rank_col`.

    Spark applies limits of up to 1,000 in each task before the shuffle, so a skewed group shuffles
    only a few rows per task.
    """
    # The hash does not affect the grouping. It adds a high-cardinality leading sort key.
    row_number = F.row_number().over(
        Window.partitionBy(xxhash64(*group_cols), *group_cols).orderBy(*order_by)
    )
    return df.withColumn(rank_col, row_number).where(col(rank_col) <= limit)


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[Column | str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `key`, keeping the first row by `order_by` (file order by default)."""
    return top_n_per_group(df, key, order_by, 1, "_place").drop("_place")


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str] = ("row_id",)
) -> DataFrame:
    """Deduplicate on `key`, keeping the last row by `order_by` (file order by default)."""
    return first_per_key(df, key, [desc(name) for name in order_by])


def aggregate_with_examples(
    df: DataFrame,
    group_cols: Sequence[str],
    agg_exprs: Sequence[Column],
    *,
    value: str,
    limit: int,
    separator: str,
) -> DataFrame:
    """Compute `agg_exprs` per group, plus `examples`: the `limit` smallest non-null values joined into a string.

    Non-null values in the `value` column must be unique within each group.
    """
    df = shared(df)
    smallest = top_n_per_group(
        df.where(isnotnull(value)), group_cols, [value], limit, "_place"
    )
    examples = smallest.groupBy(*group_cols).agg(
        join_sorted(collect_list(value), separator).alias("examples")
    )
    return (
        df.groupBy(*group_cols).agg(*agg_exprs).join(examples, list(group_cols), "left")
    )


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_col: str,
    bucket: Column,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total `<name>_so_far` and a group total `<name>_in_group` for each of `sum_cols`.

    `df` must be unique on `group_cols` and `order_col`, with no nulls in those columns. `bucket` splits the
    ordering into consecutive ranges of bounded size. Rows are summed within each bucket, and only the bucket
    totals are accumulated across the group, so a large group is distributed over many tasks.
    """
    bucketed = shared(df).withColumn("_band", bucket)
    bucket_key = [*group_cols, "_band"]
    group_window = Window.partitionBy(*group_cols)
    offset_window = group_window.orderBy("_band").rowsBetween(
        Window.unboundedPreceding, -1
    )
    running_window = (
        Window.partitionBy(*bucket_key)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    offsets = (
        bucketed.groupBy(*bucket_key)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *bucket_key,
            *(
                coalesce(F.sum(name).over(offset_window), lit(0)).alias(
                    f"{name}_so_far"
                )
                for name in sum_cols
            ),
            *(
                F.sum(name).over(group_window).alias(f"{name}_in_group")
                for name in sum_cols
            ),
        )
    )
    return bucketed.join(offsets, bucket_key).withColumns(
        {
            f"{name}_so_far": col(f"{name}_so_far") + F.sum(name).over(running_window)
            for name in sum_cols
        }
    )


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value: str, bucket_width: int
) -> DataFrame:
    """Compute the exact `median` of an integer column per group, ignoring nulls.

    The built-in aggregate holds all of a group's distinct values in one task's memory. Here a task
    sorts at most `bucket_width` of them.
    """
    counts = (
        df.where(isnotnull(value))
        .groupBy(*group_cols, value)
        .agg(count("*").alias("rows"))
    )
    cumulative = add_running_totals(
        counts, group_cols, value, floor(col(value) / bucket_width), ["rows"]
    )
    median_rows = cumulative.where(
        "2 * rows_so_far >= rows_in_group AND 2 * (rows_so_far - rows) <= rows_in_group"
    )
    return median_rows.groupBy(*group_cols).agg(avg(value).alias("median"))


def replicate_rows(df: DataFrame, num_copies: Column) -> DataFrame:
    """Replicate each row `num_copies` times (at least once). Large counts are chunked and distributed across tasks."""
    chunks = df.select(
        "*",
        explode(sequence(num_copies, lit(1), lit(-_COPIES_PER_CHUNK))).alias("_left"),
    )
    copy_indices = sequence(lit(1), least("_left", lit(_COPIES_PER_CHUNK)))
    # Chunks are tiny before the explode, so AQE would coalesce them without an explicit partition count.
    repartitioned = chunks.repartition(
        df.sparkSession.sparkContext.defaultParallelism, *chunks.columns
    )
    return repartitioned.select("*", explode(copy_indices).alias("_copy")).drop(
        "_left", "_copy"
    )
