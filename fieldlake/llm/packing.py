"""Packs tokenized documents into fixed-length training sequences and writes them as NumPy files.

A document is split only if it exceeds the sequence length, and no tokens are dropped. Each shard has two files:

- `<path>.ids.npy`: the token id matrix, one row per sequence. It is uncompressed so it can be memory-mapped.
- `<path>.layout.npz`: `position_ids`, a matrix of the same shape that resets to 0 at each segment;
  `sequence_bounds`, the range of segments in each row; and per-segment `segment_ends` (cumulative length within
  the row), `doc_ids`, `has_doc_id` and `doc_offsets` (the segment's token offset within its document).
"""

from __future__ import annotations

import io
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from fieldlake.folders import qualified, write_and_reload
from fieldlake.llm.arrays import (
    lengths_to_bounds,
    list_array,
    concat_ranges,
    bounds_to_row_indices,
    iter_slices,
)
from fieldlake.llm.best_fit import best_fit_decreasing
from fieldlake.llm.byte_bpe import ByteBpe
from fieldlake.llm.corpus import (
    count_partitions,
    assign_text_blocks,
    estimate_text_bytes,
)
from fieldlake.llm.fragments import SPLIT_PATTERN, FragmentEncoder
from fieldlake.llm.storage import (
    FileSystemResolver,
    by_uri,
    create_file,
    unique_file_name,
    open_file,
)

# Target text size per shard (one task each). This yields thousands of sequences, so only a few are underfilled.
SHARD_TEXT_BYTES = 2**24

# tiktoken is faster than tokenizers, but its regex engine fails on very long runs of one character class.
_MAX_TIKTOKEN_INPUT_LENGTH = 2**17

_TOKENS_PER_BATCH = 2**19

_MANIFEST_SCHEMA = (
    "shard int, path string, n_documents long, n_sequences long, n_tokens long"
)
_SEQUENCES_SCHEMA = (
    "shard int, sequence int, n_tokens int, doc_ids array<long>, doc_offsets array<long>, "
    "cu_seqlens array<int>, input_ids array<int>"
)


@dataclass(frozen=True)
class PackingConfig:
    """Vocabulary and sequence length. The id after the highest rank is both the end-of-document and padding token."""

    ranks: Mapping[bytes, int]
    sequence_length: int = 2048

    def __post_init__(self) -> None:
        if self.sequence_length < 1:
            raise ValueError("A sequence holds at least one token")

    @property
    def end_id(self) -> int:
        return max(self.ranks.values()) + 1


def _build_encoder(config: PackingConfig) -> FragmentEncoder:
    fast_tokenizer = tiktoken.Encoding(
        "packing",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=dict(config.ranks),
        special_tokens={},
    )
    get_fallback = cache(
        lambda: Tokenizer.from_str(ByteBpe.from_ranks(config.ranks).definition)
    )
    token_lengths = np.zeros(config.end_id, np.int64)
    token_lengths[list(config.ranks.values())] = list(map(len, config.ranks))

    def encode_text(text: str) -> list[int]:
        return (
            fast_tokenizer.encode_ordinary(text)
            if len(text) <= _MAX_TIKTOKEN_INPUT_LENGTH
            else get_fallback().encode(text).ids
        )

    return FragmentEncoder(encode_text, token_lengths)


def _tokenize(texts: pa.ChunkedArray, config: PackingConfig) -> list[np.ndarray]:
    """Return each text's token ids followed by `end_id`, using the smallest dtype that fits."""
    encode = _build_encoder(config)
    end_id = config.end_id
    documents = []
    for ids, bounds in map(encode, iter_slices(texts.combine_chunks())):
        terminated_ids = np.insert(
            ids.astype(np.min_scalar_type(end_id)), bounds[1:], end_id
        )
        documents += np.split(terminated_ids, (bounds + np.arange(len(bounds)))[1:-1])
    return documents


def _pack_shard(
    rows: pa.Table, config: PackingConfig
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Pack one shard's documents and return its token id matrix and layout arrays."""
    seq_len = config.sequence_length
    documents = _tokenize(rows["text"], config)
    doc_lengths = np.array([*map(len, documents)])
    n_segments = -(-doc_lengths // seq_len)
    doc_indices = bounds_to_row_indices(lengths_to_bounds(n_segments))
    offsets = concat_ranges(0, n_segments) * seq_len
    lengths = np.minimum(doc_lengths[doc_indices] - offsets, seq_len)
    seq_indices, starts = best_fit_decreasing(lengths, seq_len)

    ids = np.full((seq_indices.max() + 1, seq_len), config.end_id, documents[0].dtype)
    position_ids = np.zeros(ids.shape, np.min_scalar_type(seq_len))
    position_range = np.arange(seq_len)
    for doc_index, offset, length, row, start in np.column_stack(
        [doc_indices, offsets, lengths, seq_indices, starts]
    ).tolist():
        ids[row, start : start + length] = documents[doc_index][
            offset : offset + length
        ]
        position_ids[row, start : start + length] = position_range[:length]

    order = np.lexsort((starts, seq_indices))
    doc_ids = rows["doc_id"].take(doc_indices[order])
    return ids, {
        "position_ids": position_ids,
        "sequence_bounds": lengths_to_bounds(np.bincount(seq_indices)),
        "segment_ends": (starts + lengths)[order].astype(np.int32),
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "has_doc_id": doc_ids.is_valid().to_numpy(),
        "doc_offsets": offsets[order],
    }


def pack_documents(
    docs: DataFrame,
    config: PackingConfig,
    folder: str,
    *,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    locate: FileSystemResolver = by_uri,
) -> DataFrame:
    """Tokenize all texts, pack each shard by best-fit decreasing, and write the shards into the new `folder`.

    Rows are assigned to shards by content hash and length ties are broken by id, so the matrices are
    deterministic. Returns the manifest, which is also stored as `<folder>/manifest`: `shard`, `path`,
    `n_documents`, `n_sequences` and `n_tokens`. Tasks use `locate` to resolve the file system for shard files.

    A null or empty text becomes a segment containing only `end_id`. Duplicate rows are each packed, null ids are
    preserved, other columns are ignored, and empty input produces no shards.
    """
    folder = qualified(docs.sparkSession, folder)

    def write_shard(rows: pa.Table) -> pa.Table:
        shard = rows["block"][0].as_py()
        ids, layout = _pack_shard(
            rows.sort_by([("doc_id", "ascending"), ("text", "ascending")]), config
        )
        path = f"{folder}/shards/{unique_file_name(shard)}"
        layout_buffer = io.BytesIO()
        np.savez_compressed(layout_buffer, **layout)
        with create_file(f"{path}.ids.npy", locate) as ids_file:
            np.save(ids_file, ids)
        with create_file(f"{path}.layout.npz", locate) as layout_file:
            layout_file.write(layout_buffer.getbuffer())
        n_tokens = int(layout["segment_ends"][layout["sequence_bounds"][1:] - 1].sum())
        counts = {
            "n_documents": [len(rows)],
            "n_sequences": [len(ids)],
            "n_tokens": [n_tokens],
        }
        return pa.table(
            {"shard": pa.array([shard], pa.int32()), "path": [path], **counts}
        )

    n_shards = count_partitions(estimate_text_bytes(docs), shard_text_bytes)
    shards = assign_text_blocks(docs, n_shards).repartitionById(n_shards, "block")
    return write_and_reload(
        shards.groupBy("block").applyInArrow(write_shard, _MANIFEST_SCHEMA),
        f"{folder}/manifest",
    )


def load_shard(path: str, locate: FileSystemResolver = by_uri) -> dict[str, np.ndarray]:
    """Load a shard's `input_ids` and layout arrays, given its `path` from the manifest."""
    with open_file(f"{path}.ids.npy", locate) as ids_file, open_file(
        f"{path}.layout.npz", locate
    ) as layout_file:
        return {
            "input_ids": np.load(ids_file),
            **np.load(io.BytesIO(layout_file.read())),
        }


def _iter_sequence_batches(
    shard: int, arrays: Mapping[str, np.ndarray], positions: bool
) -> Iterator[pa.RecordBatch]:
    (n_sequences, seq_len), bounds, ends = (
        arrays["input_ids"].shape,
        arrays["sequence_bounds"],
        arrays["segment_ends"],
    )
    metadata = pa.record_batch(
        {
            "shard": np.full(n_sequences, shard, np.int32),
            "sequence": np.arange(n_sequences, dtype=np.int32),
            "n_tokens": ends[bounds[1:] - 1],
            "doc_ids": list_array(
                np.ma.array(arrays["doc_ids"], mask=~arrays["has_doc_id"]), bounds
            ),
            "doc_offsets": list_array(arrays["doc_offsets"], bounds),
            "cu_seqlens": list_array(
                np.insert(ends, bounds[:-1], 0), bounds + np.arange(n_sequences + 1)
            ),
        }
    )
    batch_size = count_partitions(_TOKENS_PER_BATCH, seq_len)
    for start in range(0, n_sequences, batch_size):
        batch = metadata.slice(start, batch_size)
        for name in ("input_ids", "position_ids") if positions else ("input_ids",):
            values = arrays[name][start : start + batch_size].astype(np.int32).ravel()
            batch = batch.append_column(
                name, list_array(values, np.arange(len(batch) + 1) * seq_len)
            )
        yield batch


def read_sequences(
    manifest: DataFrame, *, positions: bool = False, locate: FileSystemResolver = by_uri
) -> DataFrame:
    """Read the shards listed in `manifest` into a DataFrame with one row per sequence.

    Segment `i` of a row is `input_ids[cu_seqlens[i]:cu_seqlens[i + 1]]`, and starts at token `doc_offsets[i]` of
    document `doc_ids[i]`. Everything after the first `n_tokens` tokens is padding. Set `positions` to include a
    `position_ids` column, which resets at each `cu_seqlens` boundary.
    """

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _iter_sequence_batches(
                    entry["shard"], load_shard(entry["path"], locate), positions
                )

    # The manifest is tiny, so without an explicit partition count AQE would coalesce all shard reads into one task.
    partitioned = manifest.select("shard", "path").repartitionByRange(
        max(manifest.count(), 1), "shard"
    )
    return partitioned.mapInArrow(
        read_shards, _SEQUENCES_SCHEMA + ", position_ids array<int>" * positions
    )
