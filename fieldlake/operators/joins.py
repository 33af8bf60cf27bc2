"""Skew-tolerant joins and unions."""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr, from_json, inline, lit, max_by, min_by, xxhash64
from pyspark.sql.types import ArrayType, StructType

from fieldlake.functions.names import quoted

# Column names that both sides share, or a mapping from left-hand to right-hand names.
JoinKeys = Sequence[str] | Mapping[str, str]


def _normalize_join_keys(on: JoinKeys) -> Mapping[str, str]:
    return on if isinstance(on, Mapping) else {name: name for name in on}


def shuffled(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast when both sides scale with the input sheets.

    Spark estimates a projection of a wide table as a proportional share of its compressed file size. Keys take far
    more than that share while responses compress very well, so Spark would treat millions of rows as small enough
    to broadcast and collect them on the driver.
    """
    return df.hint("merge")


def join_on(
    left: DataFrame,
    right: DataFrame,
    on: JoinKeys,
    how: str = "inner",
    *,
    blanks_match: bool = False,
) -> DataFrame:
    """Perform an equi-join whose skewed partitions adaptive query execution can split. Drops the right-hand keys.

    Spark splits a skewed partition only if both sides come directly from a shuffle and nothing downstream
    relies on the join's partitioning. An aggregation on the same key, before or after the join, prevents this.
    Also joining on a hash of the keys gives the join its own partitioning and a cheap sort key.
    """
    key_mapping = _normalize_join_keys(on)
    for left_key, right_key in key_mapping.items():
        if left.schema[left_key].dataType != right.schema[right_key].dataType:
            raise TypeError(
                f"Join keys {left_key!r} and {right_key!r} have different types"
            )
    aliases = {
        right_key: f"_right_{i}" for i, right_key in enumerate(key_mapping.values())
    }
    left_keys = [quoted(name) for name in key_mapping]
    right_keys = list(aliases.values())
    equality_op = "<=>" if blanks_match else "="
    conditions = [
        f"xxhash64({', '.join(left_keys)}) = xxhash64({', '.join(right_keys)})"
    ]
    conditions += [
        f"{left_key} {equality_op} {right_key}"
        for left_key, right_key in zip(left_keys, right_keys)
    ]
    return left.join(
        right.withColumnsRenamed(aliases), expr(" AND ".join(conditions)), how
    ).drop(*right_keys)


def join_aggregates(
    df: DataFrame,
    source: DataFrame,
    on: JoinKeys,
    *,
    blanks_match: bool = False,
    **aggregates: Column,
) -> DataFrame:
    """Left-join per-key aggregates of `source` onto `df`. Unmatched rows get nulls.

    The source is aggregated to one row per key before the join, so duplicate parents never cause fan-out.
    """
    keys = [quoted(name) for name in _normalize_join_keys(on).values()]
    # String aggregates use sort-based aggregation, which is much faster with a numeric leading key.
    grouped = source.groupBy(xxhash64(*keys).alias("_key_hash"), *keys)
    aggregated_df = grouped.agg(
        *(value.alias(name) for name, value in aggregates.items())
    ).drop("_key_hash")
    return join_on(df, aggregated_df, on, "left", blanks_match=blanks_match)


def first_in_file(value: Column | str) -> Column:
    """Return an aggregate for the group's first value by `row_id`, even if it is null."""
    return min_by(value, "row_id")


def last_in_file(value: Column | str) -> Column:
    """Return an aggregate for the group's last value by `row_id`, even if it is null."""
    return max_by(value, "row_id")


def inline_literal_rows(rows: Sequence[Mapping], schema: str) -> Column:
    """Return a generator expression that emits the literal `rows`, such as column definitions, for each input row."""
    return inline(
        from_json(lit(json.dumps(rows)), ArrayType(StructType.fromDDL(schema)))
    )


def create_literal_table(
    spark: SparkSession, rows: Sequence[Mapping], schema: str
) -> DataFrame:
    """Create a lookup table from literal rows. It is embedded in the query plan and needs no Python workers."""
    return spark.range(1, numPartitions=1).select(inline_literal_rows(rows, schema))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null. Duplicates are kept."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_sheets(sheets: Mapping[str, DataFrame]) -> DataFrame:
    """Union sheets with a leading `sheet` column, so that a single join or aggregation covers them all."""
    return union_all(
        df.select(lit(name).alias("sheet"), "*") for name, df in sheets.items()
    )
