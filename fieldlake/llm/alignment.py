"""Aligns the output of two tokenizers for each text, and counts aligned token id pairs across a corpus.

This is the first step in transferring labels, logits or embeddings between vocabularies. Two tokens are
*linked* if their byte spans overlap. A *group* is a minimal run of tokens that covers the same byte span
in both tokenizations.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    count,
    expr,
    inline,
    lit,
    monotonically_increasing_id,
    octet_length,
    when,
)

from fieldlake.folders import materialize
from fieldlake.llm.arrays import (
    binary_array,
    lengths_to_bounds,
    flatten_bytes,
    list_array,
    mark_run_starts,
    iter_slices,
    row_value_counts,
)
from fieldlake.llm.byte_bpe import ByteBpe
from fieldlake.llm.corpus import (
    make_batch_udf,
    broadcast_if_small,
    document_id,
    whole_text,
)
from fieldlake.llm.merge_path import find_overlaps
from fieldlake.llm.pieces import PieceModel
from fieldlake.operators.joins import join_aggregates

Vocabulary = ByteBpe | PieceModel

# Bytes of text aligned per slice. Kept small because alignment needs about 100x the text size in memory.
_SLICE_BYTES = 2**17

_COUNT_COLUMNS = ("n_a", "n_b", "n_groups", "n_links")
_LINK_TYPE = pa.struct(
    {"a_place": pa.int32(), "b_place": pa.int32(), "group": pa.int32()}
)
_ID_PAIR_TYPE = pa.struct({"a_id": pa.int32(), "b_id": pa.int32(), "links": pa.int32()})

# Optional columns that `align_tokens` can return in addition to the counts.
DETAIL_TYPES = {
    "a_ids": pa.list_(pa.int32()),
    "b_ids": pa.list_(pa.int32()),
    "links": pa.list_(_LINK_TYPE),
    "groups": pa.string(),
    "id_pairs": pa.list_(_ID_PAIR_TYPE),
}


def _build_struct_lists(
    columns: Sequence[np.ndarray], fields: pa.StructType, bounds: np.ndarray
) -> pa.Array:
    structs = pa.StructArray.from_arrays(
        [column.astype(np.int32) for column in columns], fields=fields
    )
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), structs)


class _TokenizerState:
    """Per-task state of one tokenizer. `delimiters` holds the id separator within a group, then the terminator."""

    def __init__(self, vocabulary: Vocabulary, delimiters: str) -> None:
        self._codec = vocabulary.codec()
        self._endings = delimiters
        self.lengths = np.diff(flatten_bytes(self._codec.tokens)[1])

    @cached_property
    def spellings(self) -> pa.Array:
        """Each token id formatted as a decimal string, once per trailing delimiter."""
        return pa.array(
            [
                f"{token_id}{delimiter}"
                for token_id in range(len(self.lengths))
                for delimiter in self._endings
            ]
        )

    def encode(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return each text's token ids and whether they round-trip to the original bytes."""
        ids, bounds = self._codec.encode(texts)
        data, token_bounds = flatten_bytes(self._codec.tokens.take(ids))
        return list_array(ids, bounds), pc.equal(
            binary_array(data, token_bounds[bounds]), texts.cast(pa.binary())
        )


class _Alignment:
    """A batch of texts aligned as one sequence. This is safe because both sides end a token at every text boundary."""

    def __init__(self, a_lists: pa.Array, b_lists: pa.Array, aligner: _Aligner) -> None:
        self._aligner = aligner
        self.a_ids = a_lists
        self.b_ids = b_lists
        self._a = a_lists.flatten().to_numpy()
        self._b = b_lists.flatten().to_numpy()
        self._a_bounds, self._b_bounds = (
            lengths_to_bounds(ids.value_lengths().to_numpy())
            for ids in (a_lists, b_lists)
        )
        self._links = find_overlaps(
            lengths_to_bounds(aligner.a.lengths[self._a]),
            lengths_to_bounds(aligner.b.lengths[self._b]),
        )
        self._opening = np.flatnonzero(mark_run_starts(self._links.group))
        self._link_bounds = np.searchsorted(self._links.a, self._a_bounds)
        self._group_bounds = np.searchsorted(self._opening, self._link_bounds)

    @property
    def counts(self) -> list[np.ndarray]:
        return [
            np.diff(bounds)
            for bounds in (
                self._a_bounds,
                self._b_bounds,
                self._group_bounds,
                self._link_bounds,
            )
        ]

    @property
    def links(self) -> pa.Array:
        n_links = np.diff(self._link_bounds)
        bounds = (self._a_bounds, self._b_bounds, self._group_bounds)
        local_indices = [
            indices - np.repeat(offsets[:-1], n_links)
            for indices, offsets in zip(self._links, bounds)
        ]
        return _build_struct_lists(local_indices, _LINK_TYPE, self._link_bounds)

    @property
    def id_pairs(self) -> pa.Array:
        packed_pairs = (
            self._a[self._links.a].astype(np.int64) << 32 | self._b[self._links.b]
        )
        pairs, link_counts, bounds = row_value_counts(packed_pairs, self._link_bounds)
        return _build_struct_lists(
            [pairs >> 32, pairs, link_counts], _ID_PAIR_TYPE, bounds
        )

    @property
    def groups(self) -> pa.Array:
        a_starts = np.append(self._links.a[self._opening], len(self._a))
        b_starts = np.append(self._links.b[self._opening], len(self._b))
        run_lengths = np.column_stack([np.diff(a_starts), np.diff(b_starts)]).ravel()
        is_a = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
        string_idx = np.empty(len(is_a), np.int32)
        string_idx[is_a], string_idx[~is_a] = 2 * self._a, 2 * self._b + len(
            self._aligner.a.spellings
        )
        string_idx[np.cumsum(run_lengths) - 1] += 1
        data, bounds = flatten_bytes(self._aligner.spellings.take(string_idx))
        return pc.ascii_rtrim(
            binary_array(data, bounds[self._a_bounds + self._b_bounds]).view(
                pa.string()
            ),
            ";",
        )


class _Aligner:
    """Aligns batches of texts within a single task."""

    def __init__(
        self, a: Vocabulary, b: Vocabulary, result_type: pa.StructType
    ) -> None:
        self.a = _TokenizerState(a, ",|")
        self.b = _TokenizerState(b, ",;")
        self._result = result_type

    @cached_property
    def spellings(self) -> pa.Array:
        return pa.concat_arrays([self.a.spellings, self.b.spellings])

    def __call__(self, texts: pa.Array) -> pa.Array:
        (a_lists, a_lossless), (b_lists, b_lossless) = self.a.encode(
            texts
        ), self.b.encode(texts)
        is_lossless = pc.and_(a_lossless, b_lossless)
        empty_ids = pa.scalar([], a_lists.type)
        a_lists = pc.if_else(is_lossless, a_lists, empty_ids)
        b_lists = pc.if_else(is_lossless, b_lists, empty_ids)
        start, results = 0, []
        for chunk in iter_slices(texts, _SLICE_BYTES):
            alignment = _Alignment(
                a_lists.slice(start, len(chunk)), b_lists.slice(start, len(chunk)), self
            )
            details = [
                getattr(alignment, field.name)
                for field in self._result
                if field.name in DETAIL_TYPES
            ]
            results.append(
                pa.StructArray.from_arrays(
                    [*alignment.counts, *details], fields=self._result
                )
            )
            start += len(chunk)
        return pa.concat_arrays(results)


def align_tokens(
    docs: DataFrame,
    a: Vocabulary,
    b: Vocabulary,
    details: Sequence[str] = ("a_ids", "b_ids", "links"),
) -> DataFrame:
    """Return `doc_id`, `n_a`, `n_b`, `n_groups`, `n_links` and the requested `details` for each row, in one scan.

    Both tokenizers encode the untruncated text with a prefix space. Special tokens are neither added nor matched.

        a_ids, b_ids   the token ids
        links          `a_place`, `b_place` and `group` of each link, zero-based within its text
        groups         the ids serialized by group, e.g. `a1,a2|b1;a3|b2,b3`
        id_pairs       the distinct linked (`a_id`, `b_id`) pairs, each with its number of `links`

    Texts that are null, empty or fail to round-trip through either tokenizer yield no tokens. Null ids and
    duplicate rows are processed normally, other columns are ignored, and empty input returns no rows.
    """
    result_type = pa.struct(
        dict.fromkeys(_COUNT_COLUMNS, pa.int64())
        | {name: DETAIL_TYPES[name] for name in details}
    )
    prefixed_text = when(
        octet_length("text") > 0, concat(lit(" "), whole_text())
    ).otherwise("")
    alignment = make_batch_udf(partial(_Aligner, a, b, result_type), result_type)(
        prefixed_text
    )
    return docs.select(document_id(), alignment.alias("aligned")).select(
        "doc_id", "aligned.*"
    )


@dataclass(frozen=True)
class LinkCounts:
    """The result of `count_links`.

    Attributes:
        pairs: each linked (`a_id`, `b_id`) pair with its document frequency (`documents`), and whether that
            frequency is the highest for its `a_id` (`is_best`).
        rows: each aligned row without `id_pairs`, plus `n_best` (the number of links whose pair has `is_best`)
            and `count_sum` (the pair's document frequency, summed over the row's links).
    """

    pairs: DataFrame
    rows: DataFrame


def count_links(aligned_df: DataFrame, folder: str) -> LinkCounts:
    """Compute document frequencies for the `id_pairs` from `align_tokens`, and score each row's links with them.

    Alignments are materialized under `folder` to avoid tokenizing twice, so the folder must outlive the result.
    Pairs are partially aggregated before the shuffle, and the size of their table is bounded by the two
    vocabularies. It is broadcast if small and shuffle-joined otherwise. All tied pairs are marked best, duplicate
    rows count as separate documents, and rows without tokens get zeros.
    """
    rows_df = materialize(
        aligned_df.withColumn("_row", monotonically_increasing_id()), folder
    )
    pairs_df = rows_df.select("_row", inline("id_pairs")).selectExpr(
        "_row", "shiftleft(bigint(a_id), 32) + b_id AS pair", "links"
    )
    counts_df = pairs_df.groupBy("pair").agg(count("*").alias("documents"))
    counts_df = materialize(
        counts_df.selectExpr("*", "int(shiftright(pair, 32)) AS a_id"), folder
    )
    ranked_df = join_aggregates(
        counts_df, counts_df, ["a_id"], most=F.max("documents")
    ).selectExpr("*", "documents = most AS is_best")
    joined_df = pairs_df.join(
        broadcast_if_small(
            ranked_df.select("pair", "documents", "is_best"), counts_df.count()
        ),
        "pair",
    )
    totals_df = joined_df.groupBy("_row").agg(
        expr("sum(if(is_best, links, 0)) AS n_best"),
        expr("sum(links * documents) AS count_sum"),
    )
    return LinkCounts(
        ranked_df.selectExpr(
            "a_id", f"int(pair & {2**32 - 1}) AS b_id", "documents", "is_best"
        ),
        rows_df.join(totals_df, "_row", "left")
        .drop("_row", "id_pairs")
        .fillna(0, ["n_best", "count_sum"]),
    )
