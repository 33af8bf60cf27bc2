"""Hash bucketing within table partitions, so that key lookups can prune folders.

Bucket `5of16` holds the keys whose hash modulo 16 is 5. Because the name includes the bucket count, each partition
can have a different number of buckets, and that number can increase as the partition grows.
"""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    from_json,
    lit,
    pmod,
    try_element_at,
    xxhash64,
)

from fieldlake.functions.names import as_column

BUCKET_COLUMN = "_bucket"

# Approximate maximum number of keys per task in `gather`, so that each task can sort wide rows in memory.
_KEYS_PER_TASK = 2**16

# A partition is not bucketed until it can fill `_FEWEST_BUCKETS` buckets of `_LEAST_ROWS` rows. The count then
# grows up to `_USUAL_BUCKETS`, and beyond that only if buckets would exceed `_MOST_ROWS` rows.
_LEAST_ROWS, _MOST_ROWS = 512, 1_000_000
_FEWEST_BUCKETS = 8
_USUAL_BUCKETS = 64
MAX_BUCKETS = 2**14


def buckets_for(rows: int) -> int:
    """Return the bucket count for a partition size: a power of two, so that finer buckets nest in coarser ones."""
    target_count = max(
        min(rows // _LEAST_ROWS, _USUAL_BUCKETS), min(rows // _MOST_ROWS, MAX_BUCKETS)
    )
    return 1 << target_count.bit_length() - 1 if target_count >= _FEWEST_BUCKETS else 1


def parse_bucket(folder: str) -> tuple[int, int]:
    """Parse the bucket id and bucket count from a folder path. An unbucketed folder may hold any key."""
    match = re.search(rf"/{BUCKET_COLUMN}=(\d+)of(\d+)", folder)
    return (int(match[1]), int(match[2])) if match else (0, 1)


def _hash_bucket(key: str, num_buckets: Column) -> Column:
    return pmod(xxhash64(as_column(key)), num_buckets)


def bucket_name(
    key: str, partition: Column, bucket_counts: Mapping[str, int]
) -> Column:
    """Return each row's bucket name, given `bucket_counts` by partition name. Unlisted partitions have one bucket."""
    counts_json = json.dumps(
        {name: count for name, count in bucket_counts.items() if count > 1}
    )
    count = coalesce(
        try_element_at(from_json(lit(counts_json), "map<string, int>"), partition),
        lit(1),
    )
    return concat_ws("of", _hash_bucket(key, count), count)


def gather(rows: DataFrame, key: str, keys: int) -> DataFrame:
    """Add the hash bucket of `key` as `BUCKET_COLUMN` and repartition by it. `keys` is the estimated key count.

    There is one task per bucket, and the task count is a power of two. Each stored bucket therefore maps to one
    task, or to a few if there are more tasks than stored buckets. Neither a window over `BUCKET_COLUMN` and the key
    nor a bucketed write needs another shuffle.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    num_tasks = (
        1
        << (max(min(cores, buckets_for(keys)), keys // _KEYS_PER_TASK) - 1).bit_length()
    )
    return rows.withColumn(
        BUCKET_COLUMN, _hash_bucket(key, lit(num_tasks)).cast("int")
    ).repartitionById(num_tasks, BUCKET_COLUMN)


def folders_for_keys(folders: Sequence[str], keys: DataFrame, key: str) -> list[str]:
    """Return the folders whose bucket matches a value of the `key` column, without opening any stored files."""
    bucket_counts = {parse_bucket(folder)[1] for folder in folders}
    if bucket_counts <= {1}:
        return list(folders)
    finest_bucket_ids = (
        keys.select(_hash_bucket(key, lit(max(bucket_counts)))).distinct().collect()
    )
    matching_buckets = {
        (bucket_id % count, count)
        for (bucket_id,) in finest_bucket_ids
        for count in bucket_counts
    }
    return [folder for folder in folders if parse_bucket(folder) in matching_buckets]
