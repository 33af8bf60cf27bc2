from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from fieldlake.llm import jobs
from fieldlake.llm.token_counts import MergeRules, TokenCounter, count_tokens
from fieldlake.llm.vocabulary import vocabulary_file
from tests.llm.support import EDGE_CASE_ROWS, documents, sort_rows, edge_case_texts
from tests.support import sample_dir, values


@pytest.fixture(scope="module")
def rules():
    return MergeRules.from_json(vocabulary_file(jobs.TOKENIZER_FILE))


@pytest.fixture(scope="module")
def counter(rules):
    return TokenCounter(rules)


@pytest.fixture(scope="module")
def library_count():
    tokenizer = Tokenizer.from_file(str(vocabulary_file(jobs.TOKENIZER_FILE)))
    return lambda text: len(tokenizer.encode(text or "", add_special_tokens=False))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    counter = TokenCounter(
        MergeRules([("b", "c"), ("a", "b"), ("ab", "c"), ("a", "a"), ("aa", "a")], [])
    )
    assert [
        counter.count_piece(piece) for piece in ("", "a", "abc", "abab", "aaa", "aaaa")
    ] == [0, 1, 2, 2, 1, 2]


@settings(deadline=None, database=None, max_examples=400)
@given(
    strategies.lists(
        edge_case_texts | strategies.text(max_size=20), min_size=1, max_size=4
    )
)
def test_counts_match_tokenizers_library_on_arbitrary_text(
    counter, library_count, texts
):
    assert counter(pa.array(texts)).to_pylist() == list(map(library_count, texts))


def test_handles_edge_case_rows_and_empty_corpus(spark, rules, library_count):
    rows = [
        *EDGE_CASE_ROWS,
        (20, "a" * 100_000),
        (21, " " * 50_000 + "<|endoftext|>" * 2),
    ]
    expected = [
        (doc_id, len((text or "").encode()), library_count(text))
        for doc_id, text in rows
    ]
    assert values(count_tokens(documents(spark, rows), rules)) == sort_rows(expected)
    assert values(count_tokens(documents(spark, []), rules)) == []


def test_job_flags_documents_over_token_limit(spark, library_count):
    rows = pq.read_table(sample_dir() / "documents.parquet").to_pylist()
    expected = [
        (row["doc_id"], n_tokens := library_count(row["text"]), n_tokens > 512)
        for row in rows
    ]
    counts_df = jobs.document_token_counts(spark, str(sample_dir()))
    assert values(counts_df, "doc_id", "n_tokens", "over_limit") == sorted(expected)


def test_rejects_unsupported_tokenizer_type():
    with pytest.raises(ValueError, match="not a plain byte-level"):
        MergeRules.from_json(vocabulary_file("word_bpe_49k.json"))
