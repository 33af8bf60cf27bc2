"""Strategies for merging a batch into a stored table: upsert by key, or append new records."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    first,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
)

from fieldlake.functions.names import as_column, quoted
from fieldlake.operators.joins import join_on


def upsert(
    stored: DataFrame,
    batch: DataFrame,
    key: Sequence[str],
    *,
    version: Sequence[str] = (),
    action: str | None = None,
    deal: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Return the result of upserting `batch` into `stored`. Keys must be non-null and unique on both sides.

    Matched rows take every column in the batch, including nulls, and keep their other columns. Unmatched batch
    rows are inserted. Nothing is deleted, so a submission remains even if its approval is later revoked.

    Both sides are unioned and shuffled once by key. There is no join, so neither is ever broadcast.

    Args:
        version: columns that order the versions of a row. A batch row older than the stored one is
            ignored, so batches may arrive out of order.
        action: name of an output column set to `inserted`, `updated` or `kept`.
        deal: function that performs the shuffle by appending columns derived from the key and repartitioning
            on them. The result keeps that partitioning.
    """
    columns = [name for name in stored.columns if name != action]
    missing = [name for name in columns if name not in batch.columns]
    null_columns = {
        name: lit(None).cast(stored.schema[name].dataType) for name in missing
    }
    incoming_df = (batch.drop(action) if action else batch).withColumns(
        {**null_columns, "_offered": lit(True)}
    )
    combined_df = stored.select(
        *map(quoted, columns), lit(False).alias("_offered")
    ).unionByName(incoming_df)
    key_columns = [as_column(name) for name in key]
    is_incoming = col("_offered")
    partitioned_df = deal(combined_df) if deal else combined_df
    window = Window.partitionBy(
        xxhash64(*key_columns),
        *partitioned_df.columns[len(combined_df.columns) :],
        *key_columns,
    )
    has_valid_key = reduce(and_, map(isnotnull, key_columns))

    def first_where(condition: Column, value: Column) -> Column:
        return first(when(condition & has_valid_key, value), ignorenulls=True).over(
            window
        )

    row_version = struct(*version) if version else lit(0)
    snapshot = struct(
        row_version.alias("state"),
        *(as_column(name).alias(f"cell_{i}") for i, name in enumerate(missing)),
    )
    df = partitioned_df.withColumns(
        {
            "_stored": first_where(~is_incoming, snapshot),
            "_newest": first_where(is_incoming, row_version),
        }
    )
    keep_incoming = isnull("_stored") | (row_version >= col("_stored.state"))
    keep_stored = isnull("_newest") | (col("_newest") < row_version)
    updates = {
        name: when(is_incoming, col(f"_stored.cell_{i}")).otherwise(as_column(name))
        for i, name in enumerate(missing)
    }
    if action:
        updates[action] = (
            when(~is_incoming, "kept")
            .when(isnull("_stored"), "inserted")
            .otherwise("updated")
        )
    merged_df = df.where(
        when(is_incoming, keep_incoming).otherwise(keep_stored)
    ).withColumns(updates)
    return merged_df.select(*map(quoted, dict.fromkeys([*stored.columns, *updates])))


def select_new_records(
    df: DataFrame,
    id_column: str,
    order_by: Sequence[str],
    stored_ids: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that appending batches oldest first would add, skipping IDs that are already loaded.

    For each ID not in `stored_ids`, these are all its rows from the earliest batch that contains it.
    The `order_by` columns must order the batches and uniquely identify them.
    """
    earliest_df = (
        df.groupBy(id_column)
        .agg(F.min(struct(*order_by)).alias("oldest"))
        .select(id_column, "oldest.*")
    )
    if stored_ids is not None:
        earliest_df = earliest_df.join(
            stored_ids.select(id_column).distinct(), id_column, "left_anti"
        )
    return join_on(df, earliest_df, [id_column, *order_by], "left_semi")
