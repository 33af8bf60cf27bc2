from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from pyspark.sql.functions import col, lit

from fieldlake.llm import jobs
from fieldlake.llm.arrays import lengths_to_bounds
from fieldlake.llm.backoff import compute_backoff_scores
from fieldlake.llm.expected_sql import LANGUAGE_MODEL_SCORES_SQL
from fieldlake.llm.key_counts import join_key_totals, encode_varints, decode_varints
from fieldlake.llm.ngram_table import count_ngrams, ngram_key, score_with_counts
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    generate_text,
    query_documents,
)
from tests.support import sample_dir, values


def words_of(text):
    return tuple(re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower()))


def ngram_counts(texts, order):
    counts = Counter()
    for words in map(words_of, texts):
        counts[()] += len(words)
        counts.update(
            words[start : start + n]
            for n in range(1, order + 1)
            for start in range(len(words) - n + 1)
        )
    return counts


def reference_score(text, counts, excluded_counts, order):
    def get_count(ngram):
        return counts[ngram] - excluded_counts[ngram]

    def score(ngram):
        if get_count(ngram):
            return get_count(ngram) / get_count(ngram[:-1])
        return 0.4 * (score(ngram[1:]) if len(ngram) > 1 else 1 / (get_count(()) + 1))

    words = words_of(text)
    return sum(
        math.log10(score(words[max(0, end - order) : end]))
        for end in range(1, len(words) + 1)
    )


def test_score_matches_hand_computed_example(spark):
    corpus = documents(spark, [(1, "a b c"), (2, "a b d. B c")])
    scores_df = compute_backoff_scores(documents(spark, [(9, "A b c d z")]), corpus)
    product = 2 / 8 * 2 / 2 * 1 / 2 * (0.4 * 0.4 * 1 / 8) * (0.4 * 0.4 * 0.4 / 9)
    assert values(scores_df) == [
        (
            9,
            5,
            2,
            1,
            pytest.approx(math.log10(product)),
            pytest.approx(product ** (-1 / 5)),
        )
    ]


@pytest.mark.parametrize("order", [1, 4])
def test_leave_one_out_scores_match_brute_force_on_edge_cases(spark, order):
    rng = random.Random(1)
    rows = EDGE_CASE_ROWS + [
        (100 + i, generate_text(rng, 60, vocabulary=30)) for i in range(60)
    ]
    counts = ngram_counts([text for _, text in rows], order)
    expected = [
        (
            doc_id,
            len(words_of(text)),
            reference_score(text, counts, ngram_counts([text], order), order),
        )
        for doc_id, text in rows
    ]
    scores_df = compute_backoff_scores(
        documents(spark, rows), order=order, block_bytes=100_000
    )
    assert values(scores_df, "doc_id", "n_words", "log10_score") == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_stored_ngram_table_is_queryable_and_matches_brute_force_on_another_corpus(
    spark, tmp_path
):
    rng = random.Random(2)
    train_rows, eval_rows = (
        [
            *EDGE_CASE_ROWS[:-1],
            *((100 + i, generate_text(rng, 60, 30)) for i in range(40)),
        ]
        for _ in range(2)
    )
    count_ngrams(documents(spark, train_rows), f"{tmp_path}/model")
    counts_df = spark.read.parquet(f"{tmp_path}/model")
    counts = ngram_counts([text for _, text in train_rows], 3)
    assert values(counts_df, "order", "count") == sorted(
        (len(ngram), count) for ngram, count in counts.items()
    )
    assert values(
        counts_df.where(col("key") == ngram_key(lit(["one", "two"]))), "count"
    ) == [3]
    eval_rows += [(7, "one two unheard three"), EDGE_CASE_ROWS[-1]]
    expected = [
        (doc_id, len(words_of(text)), reference_score(text, counts, Counter(), 3))
        for doc_id, text in eval_rows
    ]
    scores_df = score_with_counts(documents(spark, eval_rows), counts_df)
    assert values(scores_df, "doc_id", "n_words", "log10_score") == [
        pytest.approx(row) for row in sort_rows(expected)
    ]


def test_keys_differing_by_one_bit_are_counted_separately(spark):
    keys = np.unique(
        np.uint64(0x9E3779B97F4A7C15) ^ np.uint64(1) << np.arange(64, dtype=np.uint64)
    )
    blocks = spark.range(3).selectExpr("int(id) AS block")
    count_keys = lambda _: (keys, np.arange(64))
    totals_df = join_key_totals(
        blocks,
        [count_keys],
        lambda _, totals: pa.table({"total": totals}),
        "total long",
        partitions=4,
    )
    assert values(totals_df, "total") == sorted([3 * count for count in range(64)] * 3)


def test_handles_empty_tables_and_texts_without_words(spark):
    empty_df = documents(spark, [])
    assert values(compute_backoff_scores(empty_df)) == []
    assert values(
        compute_backoff_scores(documents(spark, [(1, "?!"), (2, "word")]), empty_df)
    ) == [
        (1, 0, 0, 0, 0.0, None),
        (2, 1, 1, 1, pytest.approx(math.log10(0.4)), pytest.approx(2.5)),
    ]


def test_job_matches_reference_sql(spark):
    expected = query_documents(sample_dir(), LANGUAGE_MODEL_SCORES_SQL)
    assert values(jobs.language_model_scores(spark, str(sample_dir()))) == [
        pytest.approx(row) for row in expected
    ]


@settings(deadline=None, database=None)
@given(strategies.lists(strategies.lists(strategies.integers(0, 2**64 - 1))))
def test_varints_round_trip(rows):
    numbers = np.array(sum(rows, []), np.uint64)
    bounds = lengths_to_bounds([len(row) for row in rows])
    decoded, decoded_bounds = decode_varints(encode_varints(numbers, bounds))
    assert (decoded.tolist(), decoded_bounds.tolist()) == (
        numbers.tolist(),
        bounds.tolist(),
    )
