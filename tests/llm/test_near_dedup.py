from __future__ import annotations

import random
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest

from fieldlake.llm import corpus, jobs, linkage
from fieldlake.llm.expected_sql import NEAR_DUPLICATES_SQL
from fieldlake.llm.linkage import (
    to_star_links,
    find_group_components,
    find_spanning_links,
)
from fieldlake.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from fieldlake.llm.signatures import SimilarityConfig, signature_distances
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sort_rows,
    reference_connected_components,
    generate_text,
    query_documents,
)
from tests.support import make_df, sample_dir, values

TRIGRAM_SIMILARITY = SimilarityConfig(shingle_words=3, threshold=0.85)


def reference_components(rows, similarity):
    def extract_shingles(text):
        words = tuple((text or "").encode().lower().split())
        width = similarity.shingle_words
        return {words[i : i + width] for i in range(max(len(words) - width, 0) + 1)} - {
            ()
        }

    rows = sort_rows(rows)
    shingle_sets = [extract_shingles(text) for _, text in rows]
    threshold = Fraction(str(similarity.threshold))
    links = [
        (i, j)
        for (i, a), (j, b) in combinations(enumerate(shingle_sets), 2)
        if (n_common := len(a & b))
        and n_common >= threshold * (len(a) + len(b) - n_common)
    ]
    roots = reference_connected_components(range(len(rows)), links)
    labeled_rows = [
        (doc_id, len(shingle_sets[i]), rows[roots[i]][0])
        for i, (doc_id, _) in enumerate(rows)
    ]
    return sort_rows((*row, row[0] == row[2]) for row in labeled_rows)


def make_numbered_text(start, end, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(start, end))


def mutate_text(rng, text, n_changes):
    words = text.split()
    for i in rng.sample(range(len(words)), n_changes):
        words[i] = f"changed{rng.random()}"
    return " ".join(words)


@pytest.mark.parametrize(
    "similarity",
    [
        SimilarityConfig(),
        TRIGRAM_SIMILARITY,
        SimilarityConfig(bits=2, chunk_errors=0),
        SimilarityConfig(chunk_errors=2),
    ],
)
def test_signatures_within_max_distance_share_index_key_for_any_error_positions(
    similarity,
):
    rng = np.random.default_rng(1)
    chunks = np.array_split(np.arange(similarity.hashes), similarity.chunks)
    round_robin_positions = [
        chunk[i] for i in range(similarity.chunk_errors + 1) for chunk in chunks
    ]
    error_patterns = [
        round_robin_positions,
        *(rng.permutation(similarity.hashes) for _ in range(50)),
    ]
    signatures = np.tile(
        rng.integers(0, 2**similarity.bits, similarity.hashes, np.uint8),
        (len(error_patterns) + 2, 1),
    )
    for signature, positions in zip(signatures, error_patterns):
        signature[positions[: similarity.max_distance]] ^= 1
    signatures[-2, round_robin_positions] ^= 1
    *near_key_sets, far_keys, original_keys = map(
        set, similarity.index_keys(signatures)
    )
    assert (
        all(keys & original_keys for keys in near_key_sets)
        and not far_keys & original_keys
    )


def test_signature_distances_follow_assumed_binomial_distribution():
    shingles = np.random.default_rng(2).integers(0, 2**64, (3000, 100), np.uint64)
    paired_shingles = np.concatenate(
        [shingles[:, :90].ravel(), shingles[:, 10:].ravel()]
    )
    distances = signature_distances(
        SimilarityConfig().sign(paired_shingles, np.arange(6001) * 90),
        np.arange(3000),
        np.arange(3000, 6000),
    )
    mismatch_prob = 0.2 * 255 / 256
    assert distances.mean() == pytest.approx(256 * mismatch_prob, rel=0.01)
    assert distances.var() == pytest.approx(
        256 * mismatch_prob * (1 - mismatch_prob), rel=0.1
    )


def test_spanning_links_preserve_connectivity_with_linear_comparisons_in_clique():
    rng = np.random.default_rng(3)
    comparison_counts = []
    tiles = np.sort(rng.integers(0, 12, 300))
    positions = rng.integers(0, 60, 300)
    links = find_spanning_links(
        tiles, lambda left, right: abs(positions[left] - positions[right]) <= 2
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(300), 2)
        if tiles[a] == tiles[b] and abs(positions[a] - positions[b]) <= 2
    ]
    expected = {
        node: root
        for node, root in reference_connected_components(range(300), pairs).items()
        if node != root
    }
    assert dict(to_star_links(links).T.tolist()) == expected and links.shape[1] == len(
        expected
    )
    find_spanning_links(
        np.zeros(5000),
        lambda left, right: comparison_counts.append(len(left))
        or np.ones(len(left), bool),
    )
    assert comparison_counts == [4999]


def test_multi_tile_group_preserves_sparse_links(spark, tmp_path):
    rng = random.Random(4)
    positions = [0] * 60 + [rng.randrange(400) for _ in range(140)]

    def make_link_predicate(rows):
        row_positions = rows["place"].to_numpy()
        return lambda left, right: abs(row_positions[left] - row_positions[right]) <= 2

    items_df = make_df(spark, "node BIGINT, place BIGINT", enumerate(positions))
    members_df = items_df.selectExpr(
        "7L AS group", "node", "1 AS weight", "200 AS group_weight"
    )
    result_df = find_group_components(
        members_df, items_df, make_link_predicate, 16, str(tmp_path), overlapping=False
    )
    pairs = [
        (a, b)
        for a, b in combinations(range(200), 2)
        if abs(positions[a] - positions[b]) <= 2
    ]
    assert values(result_df) == [
        entry
        for entry in reference_connected_components(range(200), pairs).items()
        if entry[0] != entry[1]
    ]


def test_transitive_chains_borderline_pairs_and_edge_cases_match_reference(spark):
    texts = [make_numbered_text(5 * step, 5 * step + 100) for step in range(12)]
    texts += [
        make_numbered_text(0, 102, "a"),
        make_numbered_text(0, 87, "A"),
        make_numbered_text(0, 102, "b"),
        make_numbered_text(0, 86, "b"),
    ]
    texts += [
        "two words",
        "TWO\twords",
        "two words more",
        "É",
        "é",
        LONG_TEXT + " and more",
        LONG_TEXT[:2_000_000],
    ]
    rows = EDGE_CASE_ROWS + list(
        zip(random.Random(5).sample(range(100, 200), len(texts)), texts)
    )
    result_df = find_near_duplicates(documents(spark, rows), TRIGRAM_SIMILARITY).drop(
        "text_hash"
    )
    assert values(result_df) == reference_components(rows, TRIGRAM_SIMILARITY)


def test_large_groups_and_boilerplate_match_reference_with_small_tiles(
    spark, monkeypatch
):
    monkeypatch.setattr(corpus, "BROADCAST_ROWS", 0)
    rng = random.Random(6)
    original = generate_text(rng, 150)
    boilerplate = generate_text(rng, 80)
    texts = [mutate_text(rng, original, rng.randrange(7)) for _ in range(120)]
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randrange(5, 60))}" for _ in range(60)
    ]
    rows = list(enumerate(rng.sample(texts, len(texts))))
    result_df = find_near_duplicates(documents(spark, rows), tile_rows=24).drop(
        "text_hash"
    )
    assert values(result_df) == reference_components(rows, SimilarityConfig())


def test_shared_boilerplate_causes_no_candidate_explosion_or_missed_duplicates(
    spark, monkeypatch
):
    rows = [
        (i, f"{make_numbered_text(0, 100)} {make_numbered_text(0, 50, f'own{i}_')}")
        for i in range(4000)
    ]
    near_duplicates = [
        (4000 + i, " ".join(text.split()[:-22])) for i, text in rows[:200]
    ]
    original_link_tiles = linkage._link_tiles
    pair_counts = []

    def count_pairs(tiles_df, *args):
        pair_counts.append(
            tiles_df.groupBy("tile")
            .count()
            .selectExpr("sum(count * (count - 1) div 2)")
            .first()[0]
        )
        return original_link_tiles(tiles_df, *args)

    monkeypatch.setattr(linkage, "_link_tiles", count_pairs)
    duplicates_df = find_near_duplicates(
        documents(spark, rows + near_duplicates), TRIGRAM_SIMILARITY
    ).where("NOT kept")
    assert values(duplicates_df, "doc_id", "component_id") == [
        (doc_id, doc_id - 4000) for doc_id, _ in near_duplicates
    ]
    assert sum(pair_counts[1:]) < 100 * len(rows)


def test_handles_empty_corpus(spark):
    assert values(find_near_duplicates(documents(spark, []))) == []


def test_dedup_keeps_one_row_per_component_and_preserves_columns(spark):
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS[:-1],
            (30, make_numbered_text(0, 100)),
            (20, make_numbered_text(1, 101)),
        ],
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert values(deduped_df, "doc_id") == [-7, 1, 2, 3, 4, 5, 5, 20, None]


def test_job_matches_reference_sql(spark):
    data_dir = sample_dir("sf0.01")
    assert values(jobs.near_duplicates(spark, str(data_dir))) == query_documents(
        data_dir, NEAR_DUPLICATES_SQL
    )
