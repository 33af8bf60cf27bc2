from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow.parquet as pq
from hypothesis import given, settings, strategies

from fieldlake.llm import jobs
from fieldlake.llm.best_fit import best_fit_decreasing
from fieldlake.llm.packing import (
    PackingConfig,
    load_shard,
    pack_documents,
    read_sequences,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    inject_task_failures,
    generate_text,
)
from tests.support import sample_dir, values

END = 50256


def count_segments(sequences):
    return Counter(
        (doc_id, offset, tuple(row["input_ids"][start:end]))
        for row in sequences
        for doc_id, offset, (start, end) in zip(
            row["doc_ids"], row["doc_offsets"], pairwise(row["cu_seqlens"]), strict=True
        )
    )


def expected_segments(rows, encoder, seq_len):
    encoded = [
        (doc_id, [*encoder.encode_ordinary(text or ""), END]) for doc_id, text in rows
    ]
    return Counter(
        (doc_id, offset, tuple(ids[offset : offset + seq_len]))
        for doc_id, ids in encoded
        for offset in range(0, len(ids), seq_len)
    )


@settings(deadline=None, database=None)
@given(
    strategies.integers(1, 33),
    strategies.lists(strategies.integers(0, 1000), max_size=60),
)
def test_best_fit_decreasing_matches_linear_search(capacity, raw_lengths):
    lengths = np.array(
        [raw_length % capacity + 1 for raw_length in raw_lengths], np.int64
    )
    loads = []
    for length in sorted(lengths, reverse=True):
        best_load = max(
            (load for load in loads if load + length <= capacity), default=None
        )
        if best_load is None:
            loads.append(length)
        else:
            loads[loads.index(best_load)] += length
    bins, starts = best_fit_decreasing(lengths, capacity)
    assert sorted(np.bincount(bins, lengths)) == sorted(loads)
    occupied_slots = {
        (bin_id, offset)
        for bin_id, start, n in zip(bins, starts, lengths)
        for offset in range(start, start + n)
    }
    assert len(occupied_slots) == lengths.sum() and all(
        offset < capacity for _, offset in occupied_slots
    )


def test_packing_edge_cases_preserves_tokens_and_resets_position_ids_per_segment(
    spark, ranks, plain_encoder, tmp_path
):
    rng = random.Random(2)
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(rng, rng.randrange(120))) for i in range(200)
    ]
    manifest_df = pack_documents(
        documents(spark, rows),
        PackingConfig(ranks, 128),
        f"{tmp_path}/packed 100%",
        shard_text_bytes=10**6,
    )
    sequences = read_sequences(manifest_df, positions=True).toArrow().to_pylist()
    assert count_segments(sequences) == expected_segments(rows, plain_encoder, 128)
    for row in sequences:
        positions = [
            i for start, end in pairwise(row["cu_seqlens"]) for i in range(end - start)
        ]
        padding = 128 - row["n_tokens"]
        assert row["position_ids"] == positions + [0] * padding
        assert row["input_ids"][row["n_tokens"] :] == [END] * padding
    totals = np.sum(
        values(manifest_df, "n_documents", "n_sequences", "n_tokens"), axis=0
    ).tolist()
    assert totals == [
        len(rows),
        len(sequences),
        sum(row["n_tokens"] for row in sequences),
    ]
    matrices = [np.load(path, mmap_mode="r") for path in tmp_path.rglob("*.ids.npy")]
    assert len(matrices) > 1 and {
        (ids.dtype.name, ids.shape[1]) for ids in matrices
    } == {("uint16", 128)}


def test_tie_breaking_is_deterministic_across_row_order_and_task_retries(
    spark, ranks, tmp_path
):
    rows = [(i, f"word {i}") for i in range(50)]
    inputs = {
        "first": documents(spark, rows),
        "second": inject_task_failures(
            documents(spark, rows[::-1]).select("doc_id", "text")
        ),
    }
    first, second = (
        load_shard(
            pack_documents(docs_df, PackingConfig(ranks, 16), f"{tmp_path}/{name}")
            .first()
            .path
        )
        for name, docs_df in inputs.items()
    )
    assert all(np.array_equal(first[name], second[name]) for name in first)


def test_fallback_tokenizer_matches_reference_on_long_runs_without_whitespace(
    spark, ranks, plain_encoder, tmp_path
):
    letters = "".join(random.Random(3).choices("thequickbrownfox", k=140_000))
    rows = [(1, f"before {letters} after"), (2, "!" * 140_000)]
    manifest_df = pack_documents(
        documents(spark, rows), PackingConfig(ranks), f"{tmp_path}/packed"
    )
    assert count_segments(
        read_sequences(manifest_df).toArrow().to_pylist()
    ) == expected_segments(rows, plain_encoder, 2048)


def test_empty_corpus_produces_no_shards(spark, ranks, tmp_path):
    assert (
        values(
            read_sequences(
                pack_documents(
                    documents(spark, []), PackingConfig(ranks), f"{tmp_path}/packed"
                )
            )
        )
        == []
    )


def test_job_packs_all_documents_with_low_padding_overhead(spark, plain_encoder):
    table = pq.read_table(sample_dir() / "documents.parquet").to_pydict()
    sequences = jobs.packed_sequences(spark, str(sample_dir())).toArrow().to_pylist()
    assert count_segments(sequences) == expected_segments(
        zip(table["doc_id"], table["text"]), plain_encoder, 2048
    )
    assert sum(row["n_tokens"] for row in sequences) > 0.98 * 2048 * len(sequences)
