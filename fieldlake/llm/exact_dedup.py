"""Exact text deduplication using an extendible hash index on shared storage and only Spark built-in functions.

See Fagin et al., "Extendible Hashing", 1979. Each text is keyed by its 64-bit hash. The *directory* has one
slot per key prefix and maps it to a *bucket*, which covers a range of keys. Each task processes whole buckets,
comparing texts with the same key byte for byte and resolving hash collisions by chaining.

Duplicates have identical keys, so splitting a bucket cannot separate them. A bucket skewed by duplicates is
instead salted into several *pages* handled by different tasks, and only their distinct texts are compared again.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    pmod,
    row_number,
    sha2,
    shiftrightunsigned,
    when,
    xxhash64,
)

from fieldlake.folders import (
    materialize,
    new_scratch_path,
    scratch_folder,
    write_and_reload,
)
from fieldlake.llm.corpus import (
    broadcast_if_small,
    document_id,
    filter_kept_rows,
    text_hash,
)
from fieldlake.session import shuffle_partitions

# Bucket capacity in bytes of distinct text. Small tables use smaller buckets, down to
# `_MIN_BUCKET_BYTES`, so that every task gets work.
BUCKET_BYTES = 2**26
_MIN_BUCKET_BYTES = 2**16

# Buckets with at most this many keys are never split. A few huge texts could otherwise blow up the directory size.
_MIN_KEYS_TO_SPLIT = 16

_ENTRY_BYTES = 64


def _directory_slot(depth: int) -> Column:
    return shiftrightunsigned("key", 64 - depth).alias("slot")


def _double_directory(directory: DataFrame) -> DataFrame:
    """Replace each slot with two. Both point to the original bucket unless it is overfull and must be split."""
    return directory.selectExpr(
        "explode(array(2 * slot, 2 * slot + 1)) AS slot",
        "local_depth + int(overfull) AS local_depth",
        "pages",
    )


def _grow_directory(
    keys: DataFrame, bucket_bytes: int, scratch_dir: str
) -> tuple[DataFrame, int]:
    """Double the directory until no bucket is overfull. Return the directory and its global depth."""
    spark = keys.sparkSession
    key_sizes = keys.groupBy("key").agg(
        F.max("bytes").alias("once"), F.sum("bytes").alias("with_copies")
    )
    key_sizes = materialize(key_sizes, scratch_dir)
    distinct_bytes = key_sizes.agg(F.sum("once")).first()[0] or 0
    capacity = min(
        bucket_bytes,
        max(distinct_bytes // (2 * shuffle_partitions(spark)), _MIN_BUCKET_BYTES),
    )
    # At any smaller depth even the average bucket would be overfull.
    depth = max(1, (distinct_bytes // capacity).bit_length() - 1)
    directory = spark.range(2**depth).selectExpr(
        "id AS slot", f"{depth} AS local_depth", "1L AS pages"
    )
    while True:
        slot_stats = key_sizes.groupBy(_directory_slot(depth)).agg(
            ((F.sum("once") > capacity) & (count("*") > _MIN_KEYS_TO_SPLIT)).alias(
                "overfull"
            ),
            ceil(F.sum("with_copies") / (2 * capacity)).alias("pages_needed"),
        )
        at_global_depth = col("local_depth") == depth
        updated_directory = directory.join(slot_stats, "slot", "left").select(
            "slot",
            "local_depth",
            coalesce(when(at_global_depth, col("pages_needed")), "pages").alias(
                "pages"
            ),
            coalesce("overfull", lit(False)).alias("overfull"),
        )
        directory = materialize(updated_directory, scratch_dir)
        if directory.where("overfull").isEmpty():
            first_slot = f"shiftleft(shiftright(slot, {depth} - local_depth), {depth} - local_depth)"
            return (
                directory.selectExpr(
                    "slot", f"{first_slot} AS bucket", "local_depth", "pages"
                ),
                depth,
            )
        directory = _double_directory(directory)
        depth = depth + 1


def _build_page_entries(bucketed: DataFrame) -> DataFrame:
    """Deduplicate texts within each page, retaining `text` only for entries that need a second comparison."""
    salted = bucketed.withColumn("page", pmod(xxhash64("doc_id"), "pages")).repartition(
        "bucket", "page"
    )
    deduplicated = salted.groupBy("bucket", "page", "key", "pages", "text").agg(
        F.max("doc_id").alias("keep_id"), count("*").alias("group_size")
    )
    needs_comparison = (col("pages") > 1) | (
        count("*").over(Window.partitionBy("bucket", "page", "key")) > 1
    )
    digest = sha2("text", 256).alias("text_sha256")
    return deduplicated.select(
        "bucket",
        "key",
        digest,
        "keep_id",
        "group_size",
        when(needs_comparison, col("text")).alias("text"),
    )


def _build_collision_chains(page_entries: DataFrame) -> DataFrame:
    """Return one entry per distinct text with its position in the key's chain. Only collisions retain `text`."""
    resolved = page_entries.where("text IS NULL").withColumn("chain_place", lit(0))
    merged = (
        page_entries.where("text IS NOT NULL")
        .groupBy("bucket", "key", "text_sha256", "text")
        .agg(F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"))
    )
    key_window = Window.partitionBy("key")
    numbered = merged.withColumn(
        "chain_place", row_number().over(key_window.orderBy("text")) - 1
    )
    return resolved.unionByName(
        numbered.withColumn("text", when(count("*").over(key_window) > 1, col("text")))
    )


def find_exact_duplicates(
    docs: DataFrame,
    folder: str | None = None,
    *,
    bucket_bytes: int = BUCKET_BYTES,
    hash_text: Callable[[Column], Column] = xxhash64,
) -> DataFrame:
    """Group rows with byte-identical text and mark the row with the largest id in each group as kept.

    Returns `doc_id`, `keep_id`, `group_size`, `kept`, `text_sha256` and `text_hash` for every row. The
    index tables `keys`, `directory` and `entries` are written to `folder`, which must be a new path. The
    result is exact for any `hash_text` that returns a long, regardless of collisions.

    Null text is treated as empty. Duplicate rows are each counted and get the same result. Null ids sort
    first, so they are kept only if their group has no other id. Other columns are ignored, and empty input
    returns no rows.
    """
    spark = docs.sparkSession
    folder = folder or new_scratch_path(spark, "text-index")
    texts = docs.select(
        document_id(), coalesce("text", lit("")).alias("text"), text_hash()
    )
    texts = texts.withColumn("key", hash_text(col("text")))
    texts_with_size = texts.withColumn(
        "bytes", octet_length("text").cast("long") + _ENTRY_BYTES
    )
    keys = write_and_reload(texts_with_size.drop("text"), f"{folder}/keys")
    with scratch_folder(spark) as scratch_dir:
        directory, depth = _grow_directory(keys, bucket_bytes, scratch_dir)
        directory = write_and_reload(directory, f"{folder}/directory")
        bucketed = texts.select("*", _directory_slot(depth)).join(
            broadcast_if_small(directory, 2**depth), "slot"
        )
        entries = write_and_reload(
            _build_collision_chains(
                materialize(_build_page_entries(bucketed), scratch_dir)
            ),
            f"{folder}/entries",
        )
    # Texts under a key with a single entry are already verified as identical, so those rows join on the key alone.
    matched = keys.join(entries.where("text IS NULL"), "key")
    collisions = entries.where("text IS NOT NULL")
    if not collisions.isEmpty():
        matched = matched.unionByName(texts_with_size.join(collisions, ["key", "text"]))
    return matched.selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "text_sha256",
        "text_hash",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate `docs` to exactly one row per text, keeping the largest id and preserving all columns."""
    return filter_kept_rows(docs, find_exact_duplicates(docs))
