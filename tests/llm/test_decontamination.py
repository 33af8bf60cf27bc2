from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from fieldlake.llm import jobs
from fieldlake.llm.arrays import lengths_to_bounds
from fieldlake.llm.automaton import NO_WORD, build_automaton
from fieldlake.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    sha256,
    write_corpus,
)
from tests.support import final_plan, make_df, sample_dir, values

BENCHMARK_ITEMS = [
    (10, "two three"),
    (9, "TWO; three"),
    (9, "six"),
    (None, "without an"),
    (4, None),
    (5, "?"),
    (6, LONG_TEXT[-200:]),
]


def reference_overlap(rows, items):
    def tokenize(text):
        return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))

    item_ids_by_ngram = defaultdict(set)
    for item_id, words in ((item_id, tokenize(text)) for item_id, text in items):
        for i in range(max(len(words) - 9, 1) if words else 0):
            item_ids_by_ngram[words[i : i + 10]].add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in {len(ngram) for ngram in item_ids_by_ngram}:
            for i in range(len(words) - length + 1):
                if item_ids := item_ids_by_ngram.get(words[i : i + length]):
                    hit_positions.update(range(i, i + length))
                    matched_ids |= item_ids - {None}
        yield doc_id, len(words), len(hit_positions), len(matched_ids), sha256(
            ",".join(sorted(map(str, matched_ids)))
        ), bool(hit_positions)


def test_overlap_matches_reference_on_edge_cases(spark, tmp_path):
    result_df = jobs.benchmark_overlap(
        spark,
        write_corpus(tmp_path, documents=EDGE_CASE_ROWS, benchmark=BENCHMARK_ITEMS * 2),
    )
    assert values(result_df.drop("n_hit_chars")) == sort_rows(
        reference_overlap(EDGE_CASE_ROWS, BENCHMARK_ITEMS)
    )


def test_overlap_matches_reference_on_sample_data(spark):
    data_dir = sample_dir("sf0.01")
    rows, items = (
        [
            tuple(row.values())[:2]
            for row in pq.read_table(data_dir / f"{name}.parquet").to_pylist()
        ]
        for name in ("documents", "benchmark")
    )
    expected = sort_rows(reference_overlap(rows, items))
    assert any(row[-1] for row in expected)
    assert (
        values(jobs.benchmark_overlap(spark, str(data_dir)).drop("n_hit_chars"))
        == expected
    )


short_word_lists = strategies.lists(strategies.integers(0, 2), max_size=12)


@settings(deadline=None, database=None, max_examples=500)
@given(
    strategies.lists(short_word_lists, max_size=5),
    strategies.lists(short_word_lists, max_size=9),
    strategies.integers(1, 5),
)
def test_automaton_finds_all_matches_including_overlaps(sequences, texts, window):
    vocab = sorted(set(sum(sequences, [])))
    ids = np.array([vocab.index(word) for word in sum(sequences, [])], np.int32)
    automaton = build_automaton(ids, lengths_to_bounds([*map(len, sequences)]), window)
    stream = sum(texts, [])
    matches = automaton.find(
        np.array(
            [vocab.index(word) if word in vocab else NO_WORD for word in stream],
            np.int32,
        )
    )
    sequence_ids, counts = automaton.owners_of(matches.pattern)
    assert set(
        zip(
            np.repeat(matches.end, counts),
            np.repeat(matches.length, counts),
            sequence_ids,
        )
    ) == {
        (i + len(pattern) - 1, len(pattern), sequence_id)
        for sequence_id, words in enumerate(sequences)
        for pattern in (
            words[start : start + window]
            for start in range(max(len(words) - window, 0) + 1)
        )
        for i in range(len(stream))
        if pattern and stream[i : i + len(pattern)] == pattern
    }


def test_automaton_memory_per_word_is_bounded():
    ids = np.unique_inverse(np.random.default_rng(1).zipf(1.2, 200_000)).inverse_indices
    automaton = build_automaton(ids, np.arange(0, len(ids) + 1, 50), 10)
    assert sum(array.nbytes for array in automaton[1:]) < 35 * len(ids)


def test_span_offsets_index_original_text(spark):
    items = [
        ("q1", "What is the café called?", "Le Zéro"),
        ("q2", "café called by locals", None),
    ]
    benchmark_df = make_df(
        spark, "item_id STRING, question STRING, answer STRING", items
    )
    text = "🙂 So... WHAT is\n\nthe (café) called by locals? Ça, somewhat is the answer: le--zéro."
    docs_df = documents(spark, [(1, text), (2, "called le")])
    result_df = find_contamination(
        docs_df, benchmark_df, window=3, text_columns=("question", "answer")
    )
    (_, _, n_hit_words, item_ids, spans), clean_row = values(result_df)
    assert [text[span.start : span.end] for span in spans] == [
        "WHAT is\n\nthe (café) called by locals",
        "le--zéro",
    ]
    assert (n_hit_words, item_ids, clean_row) == (9, ["q1", "q2"], (2, 2, 0, [], []))


def test_drop_contaminated_preserves_clean_rows_and_columns_in_single_pass(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    clean_df = drop_contaminated(
        docs_df, make_df(spark, "item_id BIGINT, text STRING", BENCHMARK_ITEMS)
    )
    assert clean_df.columns == docs_df.columns
    assert values(clean_df, "doc_id") == [-7, 1, 2, 3, 4, 5, None]
    assert final_plan(clean_df).count("ArrowEvalPython") == 1


def test_large_benchmark_matches_reference_in_single_scan(spark, tmp_path):
    rng = random.Random(2)
    items = [
        (start, LONG_TEXT[start : start + rng.randrange(40, 600)])
        for start in range(0, 2_400_000, 250)
    ]
    rows = EDGE_CASE_ROWS * 2 + [
        (100 + item_id, f"so {text[20:]} they say")
        for item_id, text in rng.sample(items, 200)
    ]
    result_df = jobs.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=rows, benchmark=items)
    ).drop("n_hit_chars")
    assert values(result_df) == sort_rows(reference_overlap(rows, items))
    assert final_plan(result_df).count("FileScan") == 1


def test_rejects_oversized_benchmark_before_collecting(spark):
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        drop_contaminated(
            documents(spark, []),
            make_df(spark, "item_id INT, text STRING", BENCHMARK_ITEMS),
            max_benchmark_bytes=60,
        )


def test_handles_empty_corpus_or_benchmark(spark, tmp_path):
    assert (
        values(
            jobs.benchmark_overlap(
                spark, write_corpus(tmp_path, benchmark=BENCHMARK_ITEMS)
            )
        )
        == []
    )
    no_benchmark_df = jobs.benchmark_overlap(
        spark, write_corpus(tmp_path, documents=[(1, "two words")])
    )
    assert values(no_benchmark_df) == [(1, 2, 0, 0, sha256(""), False, 0)]
