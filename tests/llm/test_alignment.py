from __future__ import annotations

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings, strategies
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from fieldlake.llm import corpus, jobs
from fieldlake.llm.alignment import DETAIL_TYPES, align_tokens, count_links
from fieldlake.llm.arrays import list_array
from fieldlake.llm.byte_bpe import ByteBpe
from fieldlake.llm.merge_path import find_diagonal_crossings, find_overlaps
from fieldlake.llm.pieces import PieceModel
from fieldlake.llm.vocabulary import token_string_to_bytes, vocabulary_file
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    inject_task_failures,
    sort_rows,
    read_document_rows,
    sha256,
    edge_case_texts,
    write_corpus,
)
from tests.support import sample_dir, values
from tests.support import settings as session_settings

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def vocabularies():
    bpe_path, sentencepiece_path = map(
        vocabulary_file, (jobs.TOKENIZER_FILE, jobs.PIECE_FILE)
    )
    return ByteBpe.from_json(bpe_path), PieceModel.from_file(sentencepiece_path)


@pytest.fixture(scope="module")
def codecs(vocabularies):
    return [vocabulary.codec() for vocabulary in vocabularies]


@pytest.fixture(scope="module")
def plain_tokens():
    """Return a function that encodes a whole text into (token id, bytes) pairs with each of the two reference libraries."""
    bpe_tokenizer = Tokenizer.from_file(str(vocabulary_file(jobs.TOKENIZER_FILE)))
    bpe_tokenizer.encode_special_tokens = True
    sp_tokenizer = SentencePieceProcessor(
        model_file=str(vocabulary_file(jobs.PIECE_FILE))
    )

    def get_piece_bytes(token_id):
        piece = sp_tokenizer.id_to_piece(token_id)
        return (
            bytes([int(piece[1:-1], 16)])
            if sp_tokenizer.is_byte(token_id)
            else piece.replace(SPACE_MARK, " ").encode()
        )

    a_bytes = {
        token_id: token_string_to_bytes(token)
        for token, token_id in bpe_tokenizer.get_vocab().items()
    }
    b_bytes = list(map(get_piece_bytes, range(len(sp_tokenizer))))
    return lambda text: (
        [
            (token_id, a_bytes[token_id])
            for token_id in bpe_tokenizer.encode(
                " " + text, add_special_tokens=False
            ).ids
        ],
        [(token_id, b_bytes[token_id]) for token_id in sp_tokenizer.encode(text)],
    )


def reference_token_links(a_lengths, b_lengths):
    """Return the distinct (A token index, B token index, group) triples across all byte positions."""
    token_indices = (
        [idx for idx, length in enumerate(lengths) for _ in range(length)]
        for lengths in (a_lengths, b_lengths)
    )
    shared_boundaries = set(accumulate(a_lengths)) & set(accumulate(b_lengths))
    return list(
        dict.fromkeys(
            zip(
                *token_indices,
                accumulate(
                    int(offset in shared_boundaries) for offset in range(sum(a_lengths))
                ),
            )
        )
    )


def reference_alignment(rows, plain_tokens):
    aligned = []
    pair_counts = Counter()
    max_counts = Counter()
    for doc_id, text in rows:
        a, b = plain_tokens(text or "")
        if any(
            b"".join(token for _, token in side) != f" {text}".encode()
            for side in (a, b)
        ):
            a = b = []
        links, groups = reference_token_links(
            *([len(token) for _, token in side] for side in (a, b))
        ), defaultdict(list)
        for i, j, group in links:
            groups[group].append((i, j))
        group_sides = ((zip((a, b), zip(*members))) for members in groups.values())
        serialized = ";".join(
            "|".join(
                ",".join(str(side[idx][0]) for idx in dict.fromkeys(indices))
                for side, indices in group
            )
            for group in group_sides
        )
        pairs = [(a[i][0], b[j][0]) for i, j, _ in links]
        pair_counts.update(set(pairs))
        aligned.append(
            (
                (doc_id, len(a), len(b), len(groups), len(links)),
                pairs,
                serialized and sha256(serialized),
            )
        )
    for (a_id, _), count in pair_counts.items():
        max_counts[a_id] = max(max_counts[a_id], count)
    return sort_rows(
        (
            *doc_stats,
            sum(pair_counts[pair] == max_counts[pair[0]] for pair in pairs),
            sum(map(pair_counts.get, pairs)),
            digest,
        )
        for doc_stats, pairs, digest in aligned
    )


token_boundaries = strategies.sets(strategies.integers(1, 59))


@settings(deadline=None, database=None, max_examples=300)
@given(token_boundaries, token_boundaries, strategies.integers(1, 20))
def test_links_and_groups_match_bytewise_reference_for_any_chunk_size(
    a_ends, b_ends, chunk_size
):
    a, b = (np.array([0, *sorted(ends), 60]) for ends in (a_ends, b_ends))
    assert list(zip(*find_overlaps(a, b, chunk_size))) == reference_token_links(
        np.diff(a), np.diff(b)
    )
    merged = sorted([(end, "a") for end in a[1:]] + [(end, "b") for end in b[1:]])
    crossings = find_diagonal_crossings(a[1:], b[1:], np.arange(1, len(merged) + 1))
    assert crossings.tolist() == list(
        accumulate(int(side == "a") for _, side in merged)
    )


@settings(deadline=None, database=None, max_examples=400)
@given(
    strategies.lists(
        (edge_case_texts | strategies.just("f();\r\n x.\r")).filter(bool),
        min_size=1,
        max_size=4,
    )
)
def test_token_ids_match_whole_text_encoding(codecs, plain_tokens, texts):
    for side, codec in enumerate(codecs):
        actual = list_array(
            *codec.encode(pa.array([" " + text for text in texts]))
        ).to_pylist()
        assert actual == [
            [token_id for token_id, _ in plain_tokens(text)[side]] for text in texts
        ]


def test_alignment_matches_hand_computed_example(spark, vocabularies, plain_tokens):
    a, b = plain_tokens("in 42")
    assert [[token for _, token in side] for side in (a, b)] == [
        [b" in", b" 42"],
        [b" in", b" ", b"4", b"2"],
    ]
    a, b = ([token_id for token_id, _ in side] for side in (a, b))
    docs = documents(
        spark, [(1, "first"), (2, "in 42"), (3, f"a{SPACE_MARK}b"), (4, "last")]
    ).coalesce(1)
    _, aligned_row, unaligned_row, _ = values(
        align_tokens(docs, *vocabularies, tuple(DETAIL_TYPES))
    )
    assert aligned_row == (
        *(2, 2, 4, 2, 4, a, b),
        [(0, 0, 0), (1, 1, 1), (1, 2, 1), (1, 3, 1)],
        f"{a[0]}|{b[0]};{a[1]}|{b[1]},{b[2]},{b[3]}",
        sorted([(a[0], b[0], 1), *((a[1], token_id, 1) for token_id in b[1:])]),
    )
    assert unaligned_row == (3, 0, 0, 0, 0, [], [], [], "", [])


def test_counts_documents_per_pair_and_marks_ties_as_best_without_broadcast(
    spark, vocabularies, tmp_path, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    docs = inject_task_failures(
        documents(spark, [(1, "42 42"), (1, "42"), (None, None)]).select(
            "doc_id", "text"
        )
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        link_counts = count_links(
            align_tokens(docs, *vocabularies, ["id_pairs"]), str(tmp_path)
        )
        assert values(link_counts.pairs, "documents", "is_best") == [(2, True)] * 3
        assert values(link_counts.rows, "doc_id", "n_best", "count_sum") == [
            (1, 3, 6),
            (1, 6, 12),
            (None, 0, 0),
        ]


def test_edge_cases_and_sample_corpus_match_brute_force(spark, plain_tokens, tmp_path):
    extra_texts = [
        " ",
        "  two  spaces  ",
        f"a {SPACE_MARK} b",
        "<s> <0x41> </s><unk>",
        "x" * 200_000,
        "\ufffd\ufeff",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *enumerate(extra_texts, -20),
        *read_document_rows(sample_dir()),
    ]
    result_df = jobs.tokenizer_alignment(spark, write_corpus(tmp_path, documents=rows))
    assert values(result_df) == reference_alignment(rows, plain_tokens)


def test_handles_empty_corpus_and_corpus_without_tokens(spark, tmp_path):
    assert values(jobs.tokenizer_alignment(spark, write_corpus(tmp_path))) == []
    result_df = jobs.tokenizer_alignment(
        spark, write_corpus(tmp_path, documents=[(1, None)])
    )
    assert values(result_df) == [(1, 0, 0, 0, 0, 0, 0, "")]
