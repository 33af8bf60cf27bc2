"""Counts hashed keys across a dataset and joins the totals back to the blocks of rows that contain them.

In SQL terms this is `keys JOIN (SELECT key, sum(n) FROM keys GROUP BY key) USING (key)`. A corpus has
several keys per word, and one Spark row per key would take many times the space of the text. Keys are instead
shuffled as packed binary columns, with one Spark row per block and count table partition:

1. Each block pre-aggregates its keys and routes the distinct keys to their partitions.
2. Each partition sums the partial counts into its part of the count table, and joins that to every block's keys.
3. The totals are shuffled back to their block, in key order.

Each block emits a key only once, regardless of frequency, so there are no hot keys. Keys are not truncated.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from fieldlake.llm.arrays import binary_array, flatten_bytes

# The low bytes of a key are stored as is. The high bytes are close to the previous key's, so they are delta-encoded.
_LOW_BYTES = 5

_TOTALS_SCHEMA = pa.schema(
    {
        "block": pa.int32(),
        "partition": pa.int32(),
        "turn": pa.int32(),
        "totals": pa.binary(),
    }
)

# Takes a block followed by the totals of earlier rounds. Returns the block's sorted distinct keys and their counts.
KeyCounter = Callable[..., tuple[np.ndarray, np.ndarray]]


def encode_varints(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Encode each row of unsigned integers as a binary of LEB128 varints (seven bits per byte, low bits first)."""
    values = values.astype(np.uint64)
    max_width = -(-int(values.max(initial=1)).bit_length() // 7)
    varint_bytes = np.empty((len(values), max_width), np.uint8)
    is_used = np.ones((len(values), max_width + 1), bool)
    for byte_index in range(max_width):
        low_bits = values.astype(np.uint8) & 0x7F
        values = values >> 7
        is_used[:, byte_index + 1] = has_more = values > 0
        varint_bytes[:, byte_index] = low_bits | (has_more.view(np.uint8) << 7)
    packed = varint_bytes[is_used[:, :-1]]
    return binary_array(packed, np.append(0, np.flatnonzero(packed < 0x80) + 1)[bounds])


def decode_varints(packed: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of `encode_varints` into the original values and row bounds."""
    varint_bytes, bounds = flatten_bytes(packed)
    ends = np.flatnonzero(varint_bytes < 0x80)
    values = varint_bytes[ends].astype(np.uint64)
    widths = np.diff(ends, prepend=-1)
    for offset in range(1, widths.max(initial=1)):
        pending = np.flatnonzero(widths > offset)
        values[pending] = (
            values[pending] << 7 | varint_bytes[ends[pending] - offset] & 0x7F
        )
    return values, np.searchsorted(ends, bounds)


def _partition_keys(
    block_id: int, keys: np.ndarray, counts: np.ndarray, partition_bits: int
) -> pa.Table:
    """Pack a block's keys and counts into one row per partition, delta-encoding the high bytes of the keys."""
    partitions, starts = np.unique(
        (keys >> (64 - partition_bits)).astype(np.int32), return_index=True
    )
    high = keys >> 8 * _LOW_BYTES
    low = keys.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES].flatten()
    deltas = np.diff(high, prepend=np.uint64(0))
    deltas[starts] = high[starts]
    bounds = np.append(starts, len(keys))
    packed = {
        "gaps": encode_varints(deltas, bounds),
        "low": binary_array(low, _LOW_BYTES * bounds),
    }
    block_ids = np.full(len(starts), block_id, np.int32)
    return pa.table(
        {
            "partition": partitions,
            "block": block_ids,
            **packed,
            "counts": encode_varints(counts, bounds),
        }
    )


def _decode_partitioned_keys(partial_counts: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    deltas, bounds = decode_varints(partial_counts["gaps"])
    prefix_sums = np.append(np.uint64(0), np.cumsum(deltas))
    keys = (
        prefix_sums[1:] - np.repeat(prefix_sums[bounds[:-1]], np.diff(bounds))
        << 8 * _LOW_BYTES
    ).astype("<u8", copy=False)
    keys.view(np.uint8).reshape(-1, 8)[:, :_LOW_BYTES] = flatten_bytes(
        partial_counts["low"]
    )[0].reshape(-1, _LOW_BYTES)
    return keys, bounds


def _count_and_join(round_id: int, partial_counts: pa.Table) -> pa.Table:
    """Build one partition of the count table, and look up every block's keys in it."""
    keys, bounds = _decode_partitioned_keys(partial_counts)
    _, key_indices = np.unique(keys, return_inverse=True)
    count_table = np.bincount(key_indices, decode_varints(partial_counts["counts"])[0])
    totals = encode_varints(count_table[key_indices], bounds)
    return pa.table(
        [
            partial_counts["block"],
            partial_counts["partition"],
            np.full(len(partial_counts), round_id, np.int32),
            totals,
        ],
        schema=_TOTALS_SCHEMA,
    )


def _decode_totals(encoded_totals: pa.Table, n_rounds: int) -> list[np.ndarray]:
    sorted_totals = encoded_totals.sort_by("partition")
    packed = (
        sorted_totals["totals"].filter(sorted_totals["turn"].to_numpy() == round_id)
        for round_id in range(n_rounds)
    )
    return [decode_varints(totals)[0].astype(np.int64) for totals in packed]


def join_key_totals(
    blocks: DataFrame,
    counters: Sequence[KeyCounter],
    finalize: Callable[..., pa.Table],
    schema: str,
    *,
    partitions: int,
) -> DataFrame:
    """Call `finalize` with each block's rows, followed by one array of global key totals for each of the `counters`.

    `blocks` has an integer column `block` that splits it into groups that fit in memory. The blocks are shuffled
    once, regardless of the number of counters. Each count table has at least `partitions` partitions; about one
    per block keeps them as small as the blocks.
    """
    partition_bits, grouped, all_totals = (
        max(1, (partitions - 1).bit_length()),
        blocks.groupBy("block"),
        None,
    )

    def compute_totals(round_id: int) -> DataFrame:
        def count_block_keys(
            block: pa.Table, previous_totals: pa.Table | None
        ) -> pa.Table:
            totals = _decode_totals(previous_totals, round_id) if round_id else ()
            return _partition_keys(
                block["block"][0].as_py(),
                *counters[round_id](block, *totals),
                partition_bits,
            )

        partial_schema = (
            "partition int, block int, gaps binary, low binary, counts binary"
        )
        if round_id:
            partial_counts = grouped.cogroup(all_totals.groupBy("block")).applyInArrow(
                count_block_keys, partial_schema
            )
        else:
            partial_counts = grouped.applyInArrow(
                lambda block: count_block_keys(block, None), partial_schema
            )
        by_partition = partial_counts.groupBy("partition")
        totals = by_partition.applyInArrow(
            lambda partition: _count_and_join(round_id, partition),
            from_arrow_schema(_TOTALS_SCHEMA),
        )
        # Repartition so that later rounds reuse the shuffle output instead of recomputing the totals.
        return totals.repartition("block")

    def finalize_block(block: pa.Table, encoded_totals: pa.Table) -> pa.Table:
        return finalize(block, *_decode_totals(encoded_totals, len(counters)))

    for round_id in range(len(counters)):
        all_totals = (
            all_totals.union(compute_totals(round_id))
            if round_id
            else compute_totals(round_id)
        )
    return grouped.cogroup(all_totals.groupBy("block")).applyInArrow(
        finalize_block, schema
    )
