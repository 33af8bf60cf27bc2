from __future__ import annotations

import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from fieldlake.llm import fragments, jobs
from fieldlake.llm.arrays import list_array
from fieldlake.llm.byte_bpe import ByteBpe, BpeCodec, decode_documents, encode_documents
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    sha256,
    edge_case_texts,
    write_corpus,
)
from tests.support import make_df, values


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return ByteBpe.from_ranks(ranks)


@pytest.fixture(scope="module")
def codec(vocabulary):
    return BpeCodec(vocabulary)


@pytest.fixture(scope="module")
def library(vocabulary):
    return Tokenizer.from_str(vocabulary.definition)


@settings(deadline=None, database=None, max_examples=400)
@given(strategies.lists(edge_case_texts, min_size=1, max_size=4))
def test_ids_and_offsets_match_whole_text_encoding(
    codec, library, plain_encoder, texts
):
    ids, bounds = codec.encode(pa.array(texts))
    assert list_array(ids, bounds).to_pylist() == list(
        map(plain_encoder.encode_ordinary, texts)
    )
    offsets = list(zip(*codec.offsets(pa.array(texts), ids, bounds)))
    assert offsets == [
        offset for text in texts for offset in library.encode(text).offsets
    ]
    assert codec.decode(ids, bounds).to_pylist() == [text.encode() for text in texts]


def test_cache_eviction_does_not_change_tokens(codec, plain_encoder, monkeypatch):
    monkeypatch.setattr(fragments, "MEMO_BYTES", 1)
    for text in ("one two three", "three two four"):
        assert codec.encode(pa.array([text]))[
            0
        ].tolist() == plain_encoder.encode_ordinary(text)


def test_encodes_and_decodes_long_character_runs(codec, library):
    text = "ab" * 150_000 + " " * 200_000 + "!"
    ids, bounds = codec.encode(pa.array([text]))
    assert (ids.tolist(), codec.decode(ids, bounds).to_pylist()) == (
        library.encode(text).ids,
        [text.encode()],
    )


def test_edge_case_rows_round_trip(spark, vocabulary):
    decoded_df = decode_documents(
        encode_documents(documents(spark, EDGE_CASE_ROWS), vocabulary), vocabulary
    )
    assert values(decoded_df, "doc_id", "text") == sort_rows(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS
    )
    assert (
        values(
            decode_documents(
                encode_documents(documents(spark, []), vocabulary), vocabulary
            )
        )
        == []
    )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_characters(
    spark, vocabulary, ranks
):
    ids = [ranks[bytes([byte])] for byte in "a🙂".encode()]
    rows = [(1, ids), (2, ids[:3]), (3, [ids[0], None, -1, 10**6]), (4, None)]
    assert values(
        decode_documents(
            make_df(spark, "doc_id INT, token_ids ARRAY<INT>", rows), vocabulary
        )
    ) == [
        (1, "a🙂".encode(), "a🙂"),
        (2, b"a\xf0\x9f", "a\ufffd"),
        (3, "a\ufffd\ufffd\ufffd".encode(), "a\ufffd\ufffd\ufffd"),
        (4, b"", ""),
    ]


def test_job_hashes_token_ids_and_decoded_bytes(spark, plain_encoder, tmp_path):
    encoded = [
        (doc_id, text or "", plain_encoder.encode_ordinary(text or ""))
        for doc_id, text in EDGE_CASE_ROWS
    ]
    assert values(
        jobs.token_round_trip(spark, write_corpus(tmp_path, documents=EDGE_CASE_ROWS))
    ) == sort_rows(
        (doc_id, len(ids), sha256(" ".join(map(str, ids))), sha256(text), len(text))
        for doc_id, text, ids in encoded
    )
