"""Clusters near-duplicate texts using a multi-index Hamming join of b-bit MinHash signatures.

1. Compute each text's signature. Texts with identical shingle sets become one *node*, so duplicates add no later work.
2. Bucket nodes by multi-index key. Any two signatures within the distance threshold share at least one bucket.
3. Within buckets, link signatures within that threshold into *candidate clusters*.
4. Within candidate clusters, verify those pairs by exact Jaccard similarity and compute connected components.

Boilerplate shared by many texts fills buckets with dissimilar texts. The members of such skewed buckets are
regrouped by their rarest shingles (the prefix filter of Chaudhuri et al., 2006), which loses no matches.
Only texts in skewed buckets or candidate clusters are shuffled.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    ceil,
    coalesce,
    col,
    least,
    lit,
    monotonically_increasing_id,
)

from fieldlake.folders import materialize, scratch_folder
from fieldlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    concat_ranges,
    bounds_to_row_indices,
    row_sums,
    mark_run_starts,
)
from fieldlake.llm.corpus import (
    ROW_KEY_COLUMNS,
    make_batch_udf,
    broadcast_if_small,
    document_id,
    filter_kept_rows,
    count_partitions,
    text_hash,
    whole_text,
)
from fieldlake.llm.key_counts import join_key_totals
from fieldlake.llm.linkage import find_group_components, with_components
from fieldlake.llm.signatures import SimilarityConfig, signature_distances
from fieldlake.operators.joins import join_on, join_aggregates
from fieldlake.operators.ranking import first_per_key

# Approximate number of signatures or short texts compared with each other per tile. Longer texts count as several rows.
TILE_ROWS = 2048
_SHORT_TEXT_SHINGLES = 256

_KEYS_PER_BLOCK = 2**20

_SIGNATURE_TYPE = pa.struct(
    {"n_shingles": pa.int64(), "set_digest": pa.binary(), "signature": pa.binary()}
)


def _compute_signatures(similarity: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, bounds = similarity.shingle_sets(texts)
    digests = pa.array(
        [
            xxhash.xxh3_128_digest(shingles[start:end])
            for start, end in pairwise(bounds.tolist())
        ]
    )
    signatures = binary_array(
        similarity.sign(shingles, bounds), np.arange(len(bounds)) * similarity.hashes
    )
    return pa.StructArray.from_arrays(
        [pa.array(np.diff(bounds)), digests, signatures], fields=_SIGNATURE_TYPE
    )


def _find_candidate_buckets(
    nodes: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return index keys shared by multiple nodes, as groups for `find_group_components`. Most keys have only one node."""

    def compute_index_keys(block: pa.Table) -> np.ndarray:
        return similarity.index_keys(similarity.signature_matrix(block["signature"]))

    def count_keys(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(compute_index_keys(block), return_counts=True)

    def select_shared_keys(block: pa.Table, totals: np.ndarray) -> pa.Table:
        keys = compute_index_keys(block)
        _, key_indices = np.unique(keys, return_inverse=True)
        bucket_sizes = totals[key_indices].reshape(keys.shape)
        is_shared = bucket_sizes > 1
        node_ids = block["node"].take(is_shared.nonzero()[0])
        return pa.table(
            {
                "group": keys[is_shared].view(np.int64),
                "node": node_ids,
                "group_weight": bucket_sizes[is_shared],
            }
        )

    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        count_partitions(
            nodes.count() * len(similarity.error_patterns()), _KEYS_PER_BLOCK
        ),
        parallelism,
    )
    blocked = nodes.selectExpr(
        f"int(pmod(xxhash64(node), {n_blocks})) AS block", "node", "signature"
    )
    schema = "group long, node long, group_weight long"
    return join_key_totals(
        blocked, [count_keys], select_shared_keys, schema, partitions=n_blocks
    ).withColumn("weight", lit(1))


def _make_signature_predicate(
    similarity: SimilarityConfig, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures = similarity.signature_matrix(rows["signature"])
    max_distance = similarity.max_distance
    return (
        lambda left, right: signature_distances(signatures, left, right) <= max_distance
    )


def _make_jaccard_predicate(
    similarity: SimilarityConfig, rows: pa.Table
) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    signatures_match = _make_signature_predicate(similarity, rows)
    shingles, bounds = similarity.shingle_sets(rows["text"].combine_chunks())
    unique_shingles, shingle_ids = np.unique(shingles, return_inverse=True)
    sizes = np.diff(bounds)
    last_seen_row = np.full(len(unique_shingles), -1, np.int32)

    def are_similar(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_sizes = np.minimum(sizes[left], sizes[right])
        max_sizes = np.maximum(sizes[left], sizes[right])
        is_match = signatures_match(left, right) & similarity.reaches(
            min_sizes, max_sizes
        )
        candidates = np.flatnonzero(is_match)
        for pairs in np.split(
            candidates, np.flatnonzero(mark_run_starts(left[candidates]))
        )[1:]:
            left_row = left[pairs[0]]
            right_rows = right[pairs]
            last_seen_row[shingle_ids[bounds[left_row] : bounds[left_row + 1]]] = (
                left_row
            )
            in_intersection = (
                last_seen_row[
                    shingle_ids[concat_ranges(bounds[right_rows], sizes[right_rows])]
                ]
                == left_row
            )
            intersection_sizes = row_sums(
                in_intersection, lengths_to_bounds(sizes[right_rows])
            )
            is_match[pairs] = similarity.reaches(
                intersection_sizes,
                sizes[left_row] + sizes[right_rows] - intersection_sizes,
            )
        return is_match

    return are_similar


def _get_node_texts(texts: DataFrame, nodes: DataFrame, scratch_dir: str) -> DataFrame:
    """Return `node` and `text` for the given nodes, which should already be materialized."""
    node_keys = broadcast_if_small(
        nodes.select(*ROW_KEY_COLUMNS, "node"), nodes.count()
    )
    node_texts = first_per_key(
        join_on(texts, node_keys, ROW_KEY_COLUMNS, blanks_match=True),
        ["node"],
        ["text_hash"],
    )
    return materialize(node_texts.select("node", "text"), scratch_dir)


def _group_by_prefix_shingles(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    scratch_dir: str,
    chosen: DataFrame,
) -> DataFrame:
    """Group the `chosen` nodes by their prefix shingles (prefix filtering).

    Shingles are sorted by ascending frequency, and a set's prefix is long enough that the rest alone cannot meet
    the threshold. Two similar sets therefore share at least one prefix shingle. Boilerplate sorts last.
    """

    def count_shingles(block: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        return np.unique(
            similarity.shingle_sets(block["text"].combine_chunks())[0],
            return_counts=True,
        )

    def select_shared_prefixes(block: pa.Table, totals: np.ndarray) -> pa.Table:
        shingles, bounds = similarity.shingle_sets(block["text"].combine_chunks())
        doc_freqs = totals[np.unique(shingles, return_inverse=True)[1]]
        row_indices = bounds_to_row_indices(bounds)
        set_sizes = np.diff(bounds)[row_indices]
        order = np.lexsort((shingles, doc_freqs, row_indices))
        prefix = order[
            similarity.reaches(set_sizes - concat_ranges(0, np.diff(bounds)), set_sizes)
            & (doc_freqs[order] > 1)
        ]
        return pa.table(
            {
                "group": shingles[prefix].view(np.int64),
                "node": block["node"].take(row_indices[prefix]),
            }
        )

    chosen = materialize(
        join_on(nodes, chosen, ["node"], "left_semi").drop("signature"), scratch_dir
    )
    parallelism = nodes.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        count_partitions(chosen.agg(F.sum("n_shingles")).first()[0], _KEYS_PER_BLOCK),
        parallelism,
    )
    blocked = _get_node_texts(texts, chosen, scratch_dir).selectExpr(
        f"int(pmod(xxhash64(node), {n_blocks})) AS block", "*"
    )
    groups = join_key_totals(
        blocked,
        [count_shingles],
        select_shared_prefixes,
        "group long, node long",
        partitions=n_blocks,
    )
    return groups.withColumn("weight", lit(1))


def _find_candidate_clusters(
    texts: DataFrame,
    nodes: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
    scratch_dir: str,
) -> DataFrame:
    """Return the nodes that have a signature match, with their candidate cluster as `group`."""
    buckets = materialize(_find_candidate_buckets(nodes, similarity), scratch_dir)
    make_predicate = partial(_make_signature_predicate, similarity)
    items = nodes.select("node", "signature")
    regroup = partial(_group_by_prefix_shingles, texts, nodes, similarity, scratch_dir)
    components = find_group_components(
        buckets,
        items,
        make_predicate,
        tile_rows,
        scratch_dir,
        overlapping=True,
        regroup=regroup,
    )
    members = components.selectExpr(
        "explode(array(node, component)) AS node", "component AS group"
    ).distinct()
    # Cap each text's weight at half a tile, regardless of its length.
    weight = least(ceil(col("n_shingles") / _SHORT_TEXT_SHINGLES), lit(tile_rows // 2))
    return materialize(
        join_on(nodes, members, ["node"]).withColumn("weight", weight), scratch_dir
    )


def _resolve_components(
    texts: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    tile_rows: int,
    scratch_dir: str,
) -> DataFrame:
    """Verify candidate clusters by exact Jaccard similarity, and return each node's `set_digest` and `component_id`."""
    items = _get_node_texts(texts, candidates, scratch_dir).join(
        candidates.select("node", "signature"), "node"
    )
    members = join_aggregates(
        candidates.select("group", "node", "weight"),
        candidates,
        ["group"],
        group_weight=F.sum("weight"),
    )
    components = find_group_components(
        members,
        items,
        partial(_make_jaccard_predicate, similarity),
        tile_rows,
        scratch_dir,
        overlapping=False,
    )
    labelled = with_components(candidates, components)
    return join_aggregates(
        labelled, labelled, ["component"], component_id=F.min("doc_id")
    ).select("set_digest", "component_id")


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    *,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Cluster similar texts into connected components, and mark the smallest id of each as kept.

    Words are split on ASCII whitespace, with A-Z lowercased. Returns `doc_id`, `n_shingles`, `component_id`
    (the smallest id in the component), `kept` and `text_hash` for every row. Bucket sizes are not capped, and
    every match is verified on the full shingle sets; see `SimilarityConfig` for the false negative probability.

    Null, empty and whitespace-only texts match nothing. Matching is by text, not id: duplicate rows get the same
    result, and sharing an id does not link rows. `component_id` is null only if the component has no non-null
    id. Other columns are ignored, and empty input returns no rows.
    """
    texts = docs.select(document_id(), text_hash(), whole_text().alias("text"))
    signature_udf = make_batch_udf(
        lambda: partial(_compute_signatures, similarity), _SIGNATURE_TYPE
    )
    with scratch_folder(docs.sparkSession) as scratch_dir:
        signatures = materialize(
            texts.withColumn("signed", signature_udf("text")).select(
                *ROW_KEY_COLUMNS, "signed.*"
            ),
            scratch_dir,
        )
        order_by = [asc_nulls_last("doc_id"), "text_hash"]
        representatives = first_per_key(
            signatures.where("n_shingles > 0"), ["set_digest"], order_by
        )
        nodes = materialize(
            representatives.withColumn("node", monotonically_increasing_id()),
            scratch_dir,
        )
        candidates = _find_candidate_clusters(
            texts, nodes, similarity, tile_rows, scratch_dir
        )
        components = _resolve_components(
            texts, candidates, similarity, tile_rows, scratch_dir
        )
        component_by_digest = nodes.join(components, "set_digest", "left").selectExpr(
            "set_digest", "coalesce(component_id, doc_id) AS component_id"
        )
        labelled = join_on(signatures, component_by_digest, ["set_digest"], "left")
        labelled = labelled.withColumn(
            "component_id", coalesce("component_id", "doc_id")
        )
        return materialize(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "component_id",
                "doc_id <=> component_id AS kept",
                "text_hash",
            )
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the row with the smallest id in each component, with all its columns. Duplicate rows are returned once."""
    return filter_kept_rows(docs, find_near_duplicates(docs, similarity))
