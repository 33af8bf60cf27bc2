from __future__ import annotations

import math
import random
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from fieldlake.llm import jobs
from fieldlake.llm.additive_model import BoostingParams, fit_additive_model
from fieldlake.llm.quality import drop_low_quality, score_quality, train_quality_model
from fieldlake.llm.text_features import FEATURES, extract_text_features
from tests.llm.support import EDGE_CASE_ROWS, documents, generate_text, write_corpus
from tests.support import make_df, sample_dir, values

# Every third document is synthetic spam.
TEXTS = [
    (i, generate_text(random.Random(i), 80) if i % 3 else "BUY NOW!!! " * (i % 40 + 9))
    for i in range(100, 220)
]
LABELS = [(doc_id, int(doc_id % 3 > 0)) for doc_id, _ in TEXTS]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id BIGINT, quality INT", rows)


def test_features_match_hand_computed_values():
    empty_features, sample_features = extract_text_features(
        pa.array(["", "Go go go.\nStop 42#"])
    )
    assert not empty_features.any()
    assert {
        "upper_case_share": 2 / 18,
        "digit_share": 2 / 18,
        "symbol_share": 1 / 18,
        "mean_word_bytes": 14 / 5,
        "full_stop_share": 1 / 5,
        "distinct_word_share": 4 / 5,
        "top_word_share": 2 / 5,
        "distinct_pair_share": 1,
    }.items() <= dict(zip(FEATURES, sample_features)).items()


def test_pairwise_interaction_term_learns_xor():
    features = np.random.default_rng(1).normal(size=(6000, 5))
    labels = (features[:, 1] > 0) ^ (features[:, 3] > 0)

    def compute_accuracy(model):
        return np.mean((model.probability(features[4000:]) >= 0.5) == labels[4000:])

    baseline_model, pairwise_model = (
        fit_additive_model(
            features[:4000], 1.0 * labels[:4000], BoostingParams(pairs=n)
        )
        for n in (0, 1)
    )
    assert (1, 3) in pairwise_model.tables
    assert (
        compute_accuracy(baseline_model) < 0.6
        and compute_accuracy(pairwise_model) > 0.95
    )


def reference_boosting(bins, labels, pair, rounds, learning_rate):
    """Return each row's predicted probability from boosted trees built by exhaustive split search over the rows."""
    rows = range(len(labels))
    log_odds = [math.log((sum(labels) + 1) / (len(labels) - sum(labels) + 1))] * len(
        labels
    )

    def compute_leaf_stats(leaf):
        probs = [1 / (1 + math.exp(-log_odds[row])) for row in leaf]
        return sum(labels[row] for row in leaf) - sum(probs), 5 + sum(
            prob * (1 - prob) for prob in probs
        )

    def score_leaves(leaves):
        return sum(
            residual**2 / hessian
            for residual, hessian in map(compute_leaf_stats, leaves)
        )

    def iter_splits(leaf, feature):
        for threshold in range(max(map(max, bins)) + 1):
            yield [
                [row for row in leaf if (bins[row][feature] <= threshold) is is_left]
                for is_left in (True, False)
            ]

    def split_nodes(nodes, feature):
        return [
            leaf
            for node in nodes
            for leaf in max(iter_splits(node, feature), key=score_leaves)
        ]

    for term in [(feature,) for feature in range(len(bins[0]))] * rounds + [
        pair
    ] * rounds:
        if len(term) == 1:
            leaves = split_nodes(max(iter_splits(rows, *term), key=score_leaves), *term)
        else:
            leaves = max(
                (
                    split_nodes(nodes, b)
                    for a, b in (term, term[::-1])
                    for nodes in iter_splits(rows, a)
                ),
                key=score_leaves,
            )
        for leaf, (residual, hessian) in list(
            zip(leaves, map(compute_leaf_stats, leaves))
        ):
            for row in leaf:
                log_odds[row] += learning_rate * residual / hessian
    return [1 / (1 + math.exp(-value)) for value in log_odds]


def test_lookup_tables_match_reference_boosted_trees():
    rng = np.random.default_rng(2)
    features = rng.normal(size=(150, 3))
    labels = 1.0 * (
        features[:, 0] * features[:, 2] + features[:, 1] / 2 + rng.normal(size=150) / 3
        > 0
    )
    model = fit_additive_model(
        features,
        labels,
        BoostingParams(bins=8, rounds=3, pairs=1, pair_rounds=3, learning_rate=0.5),
    )
    bins = [
        [int(sum(edges < value)) for edges, value in zip(model.edges, row)]
        for row in features
    ]
    assert model.probability(features) == pytest.approx(
        reference_boosting(bins, labels.tolist(), (0, 2), 3, 0.5)
    )


def test_predicts_held_out_labels_on_sample_data(spark):
    data_dir = sample_dir("sf0.1")
    labels = pq.read_table(data_dir / "labels.parquet").to_pydict()
    ground_truth = dict(zip(labels["doc_id"], labels["quality"]))
    scored_rows = values(jobs.quality_scores(spark, str(data_dir)))
    assert all(
        held_out == (zlib.crc32(b"%d" % doc_id) % 3 == 1)
        for doc_id, held_out, *_ in scored_rows
    )
    for label in (0, 1):
        predicted = [
            row[3]
            for row in scored_rows
            if row[1] and ground_truth.get(row[0]) == label
        ]
        assert len(predicted) > 100 and predicted.count(label) > 0.97 * len(predicted)


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path):
    flipped_labels = [
        (doc_id, 1 - label if zlib.crc32(b"%d" % doc_id) % 3 == 1 else label)
        for doc_id, label in LABELS
    ]
    original_scores, flipped_scores = (
        values(
            jobs.quality_scores(
                spark, write_corpus(tmp_path, documents=TEXTS, labels=labels)
            )
        )
        for labels in (LABELS, flipped_labels)
    )
    assert original_scores == flipped_scores


def test_handles_edge_case_rows_and_labels(spark):
    docs_df = documents(spark, TEXTS + EDGE_CASE_ROWS)
    labels_df = make_labels_df(
        spark, [*LABELS * 2, (None, 1), (4, None), (5, 0), (5, 1), (6, 7), (999, 0)]
    )
    model = train_quality_model(docs_df, labels_df, max_rows=100)
    scores = values(score_quality(docs_df, model))
    assert len(scores) == len(TEXTS + EDGE_CASE_ROWS) and all(
        0 <= score <= 1 for _, score in scores
    )
    assert dict(scores)[1] == dict(scores)[2]
    filtered_df = drop_low_quality(docs_df, model)
    assert filtered_df.columns == docs_df.columns
    assert values(filtered_df, "doc_id") == [
        doc_id for doc_id, score in scores if score >= 0.5
    ]
    assert values(filtered_df.where("doc_id BETWEEN 100 AND 220"), "doc_id") == [
        doc_id for doc_id, is_good in LABELS if is_good
    ]


def test_scores_default_to_half_without_training_data(spark, tmp_path):
    assert (
        values(jobs.quality_scores(spark, write_corpus(tmp_path, labels=LABELS))) == []
    )
    scored_df = jobs.quality_scores(spark, write_corpus(tmp_path, documents=TEXTS[:3]))
    assert values(scored_df, "score", "predicted") == [(pytest.approx(0.5), 1)] * 3
