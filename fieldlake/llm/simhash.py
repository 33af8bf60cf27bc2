"""Clusters near-duplicate texts by their SimHash fingerprints.

See Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002. Texts are read once and never
shuffled. Fingerprints are deduplicated first, so exact duplicates add no cost to the similarity search (`anchors`).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fieldlake.folders import materialize, scratch_folder
from fieldlake.llm.anchors import TILE_ROWS, cluster_fingerprints
from fieldlake.llm.arrays import (
    lengths_to_bounds,
    flatten_bytes,
    concat_ranges,
    bounds_to_row_indices,
)
from fieldlake.llm.corpus import (
    make_batch_udf,
    document_id,
    filter_kept_rows,
    text_hash,
    whole_text,
)
from fieldlake.llm.linkage import with_components
from fieldlake.llm.words import WHITE_SPACE_FOLDING, find_word_spans
from fieldlake.operators.joins import join_on, join_aggregates

_BITS_OF_BYTE = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
    np.int64
)


@dataclass(frozen=True)
class SimHash:
    """Fingerprinting parameters and the maximum Hamming distance between near duplicates."""

    shingle_words: int = 4
    max_distance: int = 4
    seed: int = 42

    def __post_init__(self) -> None:
        if self.shingle_words < 1:
            raise ValueError("A shingle has at least one word")

    def shingle_hashes(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the XXH64 hash of every shingle (its words joined by spaces) and the bounds of each text.

        A text with fewer than `shingle_words` words is treated as a single shingle.
        """
        data, bounds = flatten_bytes(texts)
        normalized = data.tobytes().translate(WHITE_SPACE_FOLDING)
        starts, ends = find_word_spans(normalized, bounds)
        word_bytes = np.frombuffer(normalized.translate(None, b" "), np.uint8)
        joined_words = np.insert(
            word_bytes, np.cumsum(ends - starts), ord(" ")
        ).tobytes()
        offsets = lengths_to_bounds(ends - starts + 1)
        word_bounds = np.searchsorted(starts, bounds)
        widths = np.clip(np.diff(word_bounds), 1, self.shingle_words)
        n_shingles = np.diff(word_bounds) - widths + 1
        shingle_starts = concat_ranges(word_bounds[:-1], n_shingles)
        spans = zip(
            memoryview(offsets[shingle_starts]),
            memoryview(offsets[shingle_starts + np.repeat(widths, n_shingles)] - 1),
        )
        digest, seed = xxhash.xxh64_intdigest, self.seed
        hashes = np.fromiter(
            (digest(joined_words[start:end], seed) for start, end in spans),
            np.uint64,
            len(shingle_starts),
        )
        return hashes, lengths_to_bounds(n_shingles)

    def fingerprints(self, texts: pa.Array) -> pa.Array:
        """Compute each text's 64-bit fingerprint. A bit is 1 if it is set in more than half of the shingle hashes."""
        hashes, bounds = self.shingle_hashes(texts)
        bin_offsets = 256 * bounds_to_row_indices(bounds)
        fingerprints = np.empty((len(texts), 8), np.uint8)
        for byte_index, byte_values in enumerate(
            hashes.view(np.uint8).reshape(-1, 8).T
        ):
            bit_counts = (
                np.bincount(
                    bin_offsets + byte_values, minlength=256 * len(texts)
                ).reshape(-1, 256)
                @ _BITS_OF_BYTE
            )
            fingerprints[:, byte_index] = np.packbits(
                2 * bit_counts > np.diff(bounds)[:, None]
            )
        return pa.array(fingerprints.view(np.int64).ravel())


def find_simhash_duplicates(
    docs: DataFrame, simhash: SimHash = SimHash(), *, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group texts with similar fingerprints into connected components and mark the smallest id in each as kept.

    Texts are split on ASCII whitespace, with A-Z lowercased. Every shingle contributes, including repeats,
    regardless of text length. Returns `doc_id`, `fingerprint` (a long), `component_id` (the smallest id in the
    component), `kept` and `text_hash` for every row. The search is exact: no pair is missed and no anchor is capped.

    Null, empty or wordless texts have fingerprint 0 and are matched normally. A tied majority vote gives a 0 bit.
    Matching is by text, not id: duplicate rows get the same result, and sharing an id does not connect two rows.
    `component_id` is null only if every id in the component is null. Other columns are ignored, and empty input
    returns no rows.
    """
    fingerprint = make_batch_udf(lambda: simhash.fingerprints, pa.int64())(whole_text())
    with scratch_folder(docs.sparkSession) as scratch:
        fingerprinted = materialize(
            docs.select(document_id(), text_hash(), fingerprint.alias("fingerprint")),
            scratch,
        )
        nodes = materialize(
            fingerprinted.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")),
            scratch,
        )
        components = cluster_fingerprints(
            nodes.select("fingerprint"), simhash.max_distance, scratch, tile_rows
        )
        labelled = with_components(
            nodes.withColumnRenamed("fingerprint", "node"), components
        )
        component_ids = join_aggregates(
            labelled, labelled, ["component"], component_id=F.min("doc_id")
        ).select("node", "component_id")
        rows = join_on(
            fingerprinted,
            materialize(component_ids, scratch),
            {"fingerprint": "node"},
            "left",
        )
        return materialize(
            rows.selectExpr(
                "doc_id",
                "fingerprint",
                "component_id",
                "doc_id <=> component_id AS kept",
                "text_hash",
            )
        )


def drop_simhash_duplicates(docs: DataFrame, simhash: SimHash = SimHash()) -> DataFrame:
    """Keep the row with the smallest id in each component, preserving all columns. Duplicate rows are kept once."""
    return filter_kept_rows(docs, find_simhash_duplicates(docs, simhash))
