"""Clusters 64-bit fingerprints by Hamming distance, comparing them only at the codewords of a covering code.

See Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distances Using MapReduce", 2014. Every
value is within the covering radius of one codeword, its *home anchor*. It is replicated to all codewords, or
*anchors*, within the covering radius plus the threshold, which include the home anchor of every near neighbour.

A code over all 64 bits would need thousands of replicas, so each half is covered separately by the perfect
31-bit Hamming code, and the threshold is split between the halves. Fingerprints that differ in at most 4 bits differ
in at most 2 in the lower half or at most 1 in the upper. This gives 2^27 anchors, with 172 in range of each
fingerprint. A pair only needs comparing at the higher of its two home anchors, which halves the replication.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import partial, reduce
from itertools import combinations, pairwise
from operator import xor

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    count_if,
    explode,
    expr,
    from_json,
    get,
    lit,
)

from fieldlake.folders import materialize
from fieldlake.llm.arrays import lengths_to_bounds, concat_ranges, mark_run_starts
from fieldlake.llm.corpus import count_partitions
from fieldlake.llm.linkage import to_star_links, iter_tile_batches
from fieldlake.operators.bloom import bloom_prefilter
from fieldlake.operators.components import connected_components
from fieldlake.operators.joins import join_on
from fieldlake.session import shuffle_partitions

CODE_BITS, COVERING_RADIUS = 31, 1

# A larger distance would give each fingerprint more than 2,000 anchors.
MAX_DISTANCE = 6

# Skewed anchors are split into tiles with about this many rows on each side of the comparison.
TILE_ROWS = 256

_ROWS_PER_TASK = 2**21
_ROWS_PER_STEP = 2**16
_PAIRS_PER_STEP = 2**19


def build_correction_table(radius: int) -> list[list[int]]:
    """Return, for each syndrome, all masks of at most `radius` bit flips that correct such a word to a codeword.

    A word's syndrome is the XOR of the one-based positions of its set bits. Codewords have syndrome 0.
    """
    masks_by_syndrome: list[list[int]] = [[] for _ in range(CODE_BITS + 1)]
    for n_flips in range(radius + 1):
        for positions in combinations(range(1, CODE_BITS + 1), n_flips):
            masks_by_syndrome[reduce(xor, positions, 0)].append(
                sum(1 << pos - 1 for pos in positions)
            )
    return masks_by_syndrome


def _compute_syndrome(word_col: str) -> Column:
    parity_masks = (
        sum(1 << pos for pos in range(CODE_BITS) if pos + 1 >> bit & 1)
        for bit in range(CODE_BITS.bit_length())
    )
    return expr(
        " + ".join(
            f"(bit_count({word_col} & {mask}) & 1) * {2**bit}"
            for bit, mask in enumerate(parity_masks)
        )
    )


def _lookup_corrections(syndrome_col: str, radius: int) -> Column:
    return get(
        from_json(
            lit(json.dumps(build_correction_table(radius))), "array<array<bigint>>"
        ),
        syndrome_col,
    )


def _half_thresholds(max_distance: int) -> list[int]:
    """Return per-half thresholds such that a pair exceeding all of them differs in more than `max_distance` bits."""
    return [
        threshold
        for threshold in (max_distance // 2, (max_distance - 1) // 2)
        if threshold >= 0
    ]


def _with_home_anchor(fingerprints: DataFrame, half: int) -> DataFrame:
    """Add the `word`, `syndrome` and `home` columns for one half. A high tag bit keeps the halves' anchors distinct."""
    word = expr(
        f"shiftright(fingerprint, {32 * half}) & {2**CODE_BITS - 1} | {half << CODE_BITS}"
    )
    decoded_df = fingerprints.withColumn("word", word).withColumn(
        "syndrome", _compute_syndrome("word")
    )
    return decoded_df.withColumn(
        "home",
        col("word").bitwiseXOR(_lookup_corrections("syndrome", COVERING_RADIUS)[0]),
    )


def replicate_to_anchors(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Replicate each `fingerprint` to its home anchor (flagged `resident`) and to every higher `anchor` in range."""
    replica_dfs = []
    for half, threshold in enumerate(_half_thresholds(max_distance)):
        flip_mask = explode(
            _lookup_corrections("syndrome", COVERING_RADIUS + threshold)
        )
        exploded_df = (
            _with_home_anchor(fingerprints, half)
            .withColumn("flips", flip_mask)
            .withColumn("anchor", expr("word ^ flips"))
        )
        replica_dfs.append(
            exploded_df.where("anchor >= home").selectExpr(
                "anchor", "fingerprint", "anchor = home AS resident"
            )
        )
    return reduce(DataFrame.union, replica_dfs)


def _build_tiles(replicas_df: DataFrame, anchor_stats_df: DataFrame) -> DataFrame:
    """Split each anchor's cross join into tiles: `resident` rows (the `host` side) by all replicas (the guest side)."""
    joined_df = join_on(replicas_df, anchor_stats_df, ["anchor"])
    hosts_df = joined_df.where("resident").selectExpr(
        "anchor",
        "fingerprint",
        "true AS host",
        "pmod(xxhash64(fingerprint), host_blocks) AS host_block",
        "explode(sequence(0L, guest_blocks - 1)) AS guest_block",
    )
    guests_df = joined_df.selectExpr(
        "anchor",
        "fingerprint",
        "false AS host",
        "explode(sequence(0L, host_blocks - 1)) AS host_block",
        "pmod(xxhash64(fingerprint), guest_blocks) AS guest_block",
    )
    return hosts_df.union(guests_df).selectExpr(
        "xxhash64(anchor, host_block, guest_block) AS tile", "host", "fingerprint"
    )


def find_close_links(
    tiles: np.ndarray, is_host: np.ndarray, fingerprints: np.ndarray, max_distance: int
) -> np.ndarray:
    """Reduce each tile's host-guest pairs within `max_distance` to a 2 x N array of star edges, keeping connectivity."""
    tile_idx = np.cumsum(mark_run_starts(tiles))
    hosts = fingerprints[is_host]
    guests = fingerprints[~is_host]
    starts, ends = (
        np.searchsorted(tile_idx[is_host], tile_idx[~is_host], side)
        for side in ("left", "right")
    )
    n_hosts = ends - starts
    links = np.zeros((2, 0), np.int64)
    chunk_starts = np.flatnonzero(
        mark_run_starts(lengths_to_bounds(n_hosts)[:-1] // _PAIRS_PER_STEP)
    )
    for chunk in (slice(*span) for span in pairwise([*chunk_starts, len(guests)])):
        pairs = np.stack(
            [
                np.repeat(guests[chunk], n_hosts[chunk]),
                hosts[concat_ranges(starts[chunk], n_hosts[chunk])],
            ]
        )
        distances = np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64))
        links = to_star_links(
            np.concatenate(
                [links, pairs[:, (distances > 0) & (distances <= max_distance)]], axis=1
            )
        )
    return links


def _compare_tiles(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in iter_tile_batches(batches, _ROWS_PER_STEP):
        links = find_close_links(
            *(batch[name].to_numpy() for name in ("tile", "host", "fingerprint")),
            max_distance,
        )
        yield pa.record_batch(list(links), ["one", "other"])


def cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, folder: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Map each fingerprint (`node`) to the minimum of its connected `component`, omitting the minima themselves.

    `fingerprints` must be materialized, with distinct longs in the `fingerprint` column. Every pair within
    `max_distance` is found, but tasks emit spanning stars instead of all pairs. Intermediate tables and the
    result are materialized under `folder`.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"The distance must lie between 0 and {MAX_DISTANCE} bits")
    home_anchors_df = (
        _with_home_anchor(fingerprints, 0)
        .union(_with_home_anchor(fingerprints, 1))
        .selectExpr("home AS anchor")
    )
    # Below millions of fingerprints, most anchors are not a home anchor. Replicas there cannot match, so prefilter them.
    replicas_df = materialize(
        bloom_prefilter(
            replicate_to_anchors(fingerprints, max_distance),
            home_anchors_df,
            ["anchor"],
        ),
        folder,
    )
    counts_df = replicas_df.groupBy("anchor").agg(
        count_if("resident").alias("hosts"), count("*").alias("guests")
    )
    block_counts = {
        f"{side}_blocks": ceil(col(f"{side}s") / tile_rows)
        for side in ("host", "guest")
    }
    anchor_stats_df = materialize(
        counts_df.where("hosts > 0 AND guests > 1").withColumns(block_counts), folder
    )
    n_rows = (
        anchor_stats_df.selectExpr(
            "sum(hosts * guest_blocks + guests * host_blocks)"
        ).first()[0]
        or 0
    )
    n_partitions = max(
        count_partitions(n_rows, _ROWS_PER_TASK),
        shuffle_partitions(fingerprints.sparkSession),
    )
    tiles_df = (
        _build_tiles(replicas_df, anchor_stats_df)
        .repartition(n_partitions, "tile")
        .sortWithinPartitions("tile")
        .withColumn("weight", lit(1))
    )
    links_df = tiles_df.mapInArrow(
        partial(_compare_tiles, max_distance), "one long, other long"
    )
    return connected_components(links_df, "one", "other", folder)
