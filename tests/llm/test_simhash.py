from __future__ import annotations

import random
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from hypothesis import given, settings, strategies

from fieldlake.llm import jobs
from fieldlake.llm.anchors import (
    COVERING_RADIUS,
    replicate_to_anchors,
    find_close_links,
    cluster_fingerprints,
    build_correction_table,
)
from fieldlake.llm.simhash import SimHash, drop_simhash_duplicates
from fieldlake.operators import bloom
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    inject_task_failures,
    sort_rows,
    reference_connected_components,
    read_document_rows,
    edge_case_texts,
    write_corpus,
)
from tests.support import make_df, sample_dir, values


def plain_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [b" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle, 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def connected(fingerprints, max_distance=4):
    links = [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, links)


def reference_components(rows):
    doc_fingerprints = [
        (doc_id, plain_fingerprint(text)) for doc_id, text in sort_rows(rows)
    ]
    roots = connected([fingerprint for _, fingerprint in doc_fingerprints])
    component_ids = {}
    labeled_rows = [
        (doc_id, f"{bits:016x}", component_ids.setdefault(roots[bits], doc_id))
        for doc_id, bits in doc_fingerprints
    ]
    return sort_rows((*row, row[0] == row[2]) for row in labeled_rows)


def flip_bits(fingerprint, positions):
    return (
        (fingerprint + 2**63) ^ sum(1 << position for position in positions)
    ) - 2**63


@settings(deadline=None, database=None, max_examples=200)
@given(strategies.lists(edge_case_texts, min_size=1, max_size=4))
def test_fingerprints_match_reference_majority_vote(texts):
    fingerprints = SimHash().fingerprints(pa.array(texts)).to_pylist()
    assert [fingerprint % 2**64 for fingerprint in fingerprints] == list(
        map(plain_fingerprint, texts)
    )


def test_correction_table_maps_each_word_to_exactly_one_codeword():
    assert [len(masks) for masks in build_correction_table(COVERING_RADIUS)] == [1] * 32
    assert len({mask for masks in build_correction_table(3) for mask in masks}) == sum(
        comb(31, n) for n in range(4)
    )


@pytest.mark.parametrize("max_distance", [0, 3, 4])
def test_links_pairs_within_max_hamming_distance_for_any_bit_positions(
    spark, tmp_path, max_distance
):
    rng, fingerprints = random.Random(1), set()
    for low_flips, high_flips in [
        (low_flips, high_flips)
        for low_flips in range(6)
        for high_flips in range(6 - low_flips)
    ] * 25:
        original = rng.getrandbits(64) - 2**63
        fingerprints |= {
            original,
            flip_bits(
                original,
                rng.sample(range(32), low_flips)
                + rng.sample(range(32, 64), high_flips),
            ),
        }
    result_df = cluster_fingerprints(
        make_df(spark, "fingerprint BIGINT", zip(fingerprints)),
        max_distance,
        str(tmp_path),
    )
    assert values(result_df) == sorted(
        pair
        for pair in connected(fingerprints, max_distance).items()
        if pair[0] != pair[1]
    )


def test_skewed_anchors_preserve_links_with_small_tiles(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(bloom, "MAX_KEYS", 0)
    rng = random.Random(2)
    fingerprints = {
        flip_bits(12345, rng.sample(range(20, 64), rng.randrange(9)))
        for _ in range(700)
    }
    result_df = cluster_fingerprints(
        make_df(spark, "fingerprint BIGINT", zip(fingerprints)),
        4,
        str(tmp_path),
        tile_rows=16,
    )
    assert values(result_df) == sorted(
        pair for pair in connected(fingerprints).items() if pair[0] != pair[1]
    )


def test_unrelated_fingerprints_rarely_collide_and_clique_reduces_to_star_graph(spark):
    replicas_df = replicate_to_anchors(
        spark.range(20_000).selectExpr("xxhash64(id) AS fingerprint"), 4
    )
    assert replicas_df.count() == pytest.approx(87 * 20_000, rel=0.02)
    assert (
        replicas_df.where("resident")
        .join(replicas_df.where("NOT resident"), "anchor")
        .count()
        < 1_000
    )
    clique = np.tile(1 << np.arange(60), 2)
    assert find_close_links(np.zeros(120), np.arange(120) < 60, clique, 2).tolist() == [
        clique[1:60].tolist(),
        [1] * 59,
    ]


def test_job_matches_reference_on_edge_cases_and_sample_data(spark, tmp_path):
    rows = [
        *EDGE_CASE_ROWS,
        (-1, "x" * 300_000),
        *read_document_rows(sample_dir("sf0.01")),
    ]
    expected = reference_components(rows)
    assert len({row[1] for row in expected}) > len({row[2] for row in expected})
    assert (
        values(jobs.simhash_duplicates(spark, write_corpus(tmp_path, documents=rows)))
        == expected
    )


def test_dedup_keeps_one_row_per_component_despite_task_failures(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:-1]).drop("a.b")
    deduped_df = drop_simhash_duplicates(inject_task_failures(docs_df))
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [-7, 1, 4, 5, 5, None]


def test_handles_empty_corpus(spark):
    assert values(drop_simhash_duplicates(documents(spark, []))) == []
