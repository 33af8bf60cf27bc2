"""Prefilter a large table with a Bloom filter of a batch's keys, so a join shuffles only candidate matches.

Spark injects runtime Bloom filters only given a selective predicate, and never for the anti joins that find new rows.
This is a blocked Bloom filter (Putze et al., "Cache-, Hash- and Space-Efficient Bloom Filters", 2007): all of a key's
bits fall in one 64-bit word, so the filter is a table of words, built by an aggregation and probed by a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, expr

from fieldlake.functions.names import quoted

# Four keys per word and six bits per key give a false positive rate of about 1 in 250.
_KEYS_PER_WORD, _BITS_PER_KEY = 4, 6

# The filter is broadcast, so batches with more keys than this are joined without prefiltering.
MAX_KEYS = 2**23


def _place(key: Sequence[str], words: int) -> tuple[Column, Column]:
    """Return the word index and bitmask for a row's key."""
    columns = ", ".join(map(quoted, key))
    bit_exprs = (
        f"shiftleft(1L, int(shiftright(xxhash64({columns}), {6 * i}) & 63))"
        for i in range(_BITS_PER_KEY)
    )
    return expr(f"pmod(xxhash64('word', {columns}), {words})"), expr(
        " | ".join(bit_exprs)
    )


def bloom_prefilter(
    stored: DataFrame, batch: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return all `stored` rows whose key is in `batch`, plus some false positives, without shuffling `stored`.

    `batch` is counted and then scanned again, so it should be materialized.
    """
    if any(stored.schema[name].dataType != batch.schema[name].dataType for name in key):
        raise TypeError(
            f"The key {list(key)} has different types in the batch and the stored table"
        )
    if (num_keys := batch.count()) > MAX_KEYS:
        return stored
    index, mask = _place(key, num_keys // _KEYS_PER_WORD + 1)
    bloom = batch.groupBy(index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    return stored.join(
        broadcast(bloom),
        (index == bloom["_word"]) & (mask == mask.bitwiseAND(bloom["_bits"])),
        "semi",
    )
