"""Shared Spark helpers for corpus operators: reading text, sizing partitions and filtering rows."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from fieldlake.folders import materialize
from fieldlake.llm.arrays import release_memory, iter_slices
from fieldlake.operators.joins import join_on
from fieldlake.operators.ranking import first_per_key
from fieldlake.sources.spread import select_with_repartition

# Maximum row count for broadcasting a narrow table (a few numeric columns). Larger tables are shuffled.
BROADCAST_ROWS = 500_000

# Composite key that distinguishes rows even when ids are null or duplicated.
ROW_KEY_COLUMNS = ("doc_id", "text_hash")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table, repartitioning it across cores if it is stored as a single file."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return select_with_repartition(df, df.columns, df.columns[0])


def whole_text(column: str = "text") -> Column:
    """Sanitize a text column for Python UDFs: null becomes an empty string and invalid UTF-8 becomes U+FFFD."""
    return make_valid_utf8(coalesce(col(column), lit("")))


def text_hash() -> Column:
    """Return the `text_hash` column of `ROW_KEY_COLUMNS`."""
    return xxhash64(coalesce("text", lit(""))).alias("text_hash")


def document_id() -> Column:
    """Cast `doc_id` from any integer type to long."""
    return col("doc_id").cast("long").alias("doc_id")


def count_partitions(total_size: int, partition_size: int) -> int:
    """Return the number of partitions needed to hold `total_size`, with a minimum of one."""
    return max(1, -(-total_size // partition_size))


def estimate_text_bytes(docs: DataFrame) -> int:
    """Estimate the total text size in bytes, adding a per-row overhead so that empty texts also count."""
    return docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 32)).first()[0] or 0


def assign_text_blocks(docs: DataFrame, n_blocks: int) -> DataFrame:
    """Return `block`, `doc_id` and `text`. Blocks are assigned by content hash, so task retries are deterministic."""
    rows = docs.select(document_id(), whole_text().alias("text"))
    return rows.select(
        pmod(xxhash64("doc_id", "text"), lit(n_blocks)).cast("int").alias("block"), "*"
    )


def make_batch_udf(
    setup: Callable[[], Callable[[pa.Array], pa.Array]], return_type: pa.DataType
) -> Callable[..., Column]:
    """Build an Arrow UDF over a text or list column.

    `setup` runs once per task and returns the function to apply to size-limited slices of each batch.
    """

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = setup()
        for batch in batches:
            release_memory()
            yield from map(transform, iter_slices(batch))
        transform = batch = None
        release_memory()

    return arrow_udf(apply, from_arrow_type(return_type))


def broadcast_if_small(df: DataFrame, n_rows: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known row count is at most `BROADCAST_ROWS`."""
    return broadcast(df) if n_rows <= BROADCAST_ROWS else df


def filter_kept_rows(docs: DataFrame, keep_flags: DataFrame) -> DataFrame:
    """Return the rows of `docs` marked `kept` in `keep_flags`, which must have `ROW_KEY_COLUMNS` for every row.

    Kept rows with the same id and text are deduplicated to the one whose JSON representation sorts first.
    """
    flags_by_key = keep_flags.groupBy(*ROW_KEY_COLUMNS).agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    excluded = materialize(flags_by_key.where("NOT kept OR rows > 1").drop("rows"))
    n_excluded, n_duplicate_keys = excluded.agg(count("*"), count_if("kept")).first()
    rows = docs.select(struct("*").alias("row"), document_id(), text_hash())
    result = join_on(
        rows,
        broadcast_if_small(excluded, n_excluded),
        ROW_KEY_COLUMNS,
        "left_anti",
        blanks_match=True,
    )
    if n_duplicate_keys:
        duplicate_keys = broadcast_if_small(excluded.where("kept"), n_duplicate_keys)
        duplicates = join_on(
            rows, duplicate_keys, ROW_KEY_COLUMNS, "left_semi", blanks_match=True
        )
        result = result.unionByName(
            first_per_key(duplicates, ROW_KEY_COLUMNS, [to_json("row")])
        )
    return result.select("row.*")
