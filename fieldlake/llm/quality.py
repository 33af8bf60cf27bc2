"""Trains a text quality classifier on labelled examples and uses it to score a corpus."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, xxhash64

from fieldlake.llm.additive_model import (
    AdditiveModel,
    BoostingParams,
    fit_additive_model,
)
from fieldlake.llm.arrays import list_array
from fieldlake.llm.corpus import (
    make_batch_udf,
    broadcast_if_small,
    document_id,
    whole_text,
)
from fieldlake.llm.text_features import FEATURES, extract_text_features
from fieldlake.operators.ranking import first_per_key

# Maximum training sample size. Only these feature rows are collected to the driver.
MAX_TRAINING_ROWS = 30_000


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return list_array(
        extract_text_features(texts).ravel(), np.arange(len(texts) + 1) * len(FEATURES)
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    label: str = "quality",
    max_rows: int = MAX_TRAINING_ROWS,
    boosting: BoostingParams = BoostingParams(),
) -> AdditiveModel:
    """Fit an additive model over `FEATURES` to the texts whose `doc_id` has a `label` of 0 or 1 in `labels`.

    If there are more than `max_rows` examples, those with the lowest id hashes are sampled, so training is
    deterministic. Null ids and other label values are ignored. Examples are deduplicated by id and their labels
    averaged. With no training examples, the model predicts 0.5 for every text.
    """
    valid_labels = (
        labels.where(col(label).isin(0, 1))
        .groupBy(document_id())
        .agg(avg(label).alias("label"))
    )
    matched_labels = valid_labels.join(
        docs.select(document_id()), "doc_id", "left_semi"
    )
    sample = matched_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(max_rows)
    labelled_docs = docs.select(document_id(), "text").join(
        broadcast_if_small(sample, max_rows), "doc_id"
    )
    features = make_batch_udf(lambda: _extract_feature_lists, pa.list_(pa.float64()))(
        whole_text()
    )
    feature_rows = labelled_docs.select("doc_id", "label", features.alias("features"))
    examples = (
        first_per_key(feature_rows, ["doc_id"], ["features"])
        .toArrow()
        .sort_by("doc_id")
    )
    feature_matrix = (
        examples["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(FEATURES))
    )
    return fit_additive_model(feature_matrix, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel) -> Column:
    """Return the probability that a row is high quality, based only on its full, untruncated `text`."""

    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.probability(extract_text_features(texts)))

    return make_batch_udf(lambda: score_batch, pa.float64())(whole_text())


def score_quality(docs: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return `doc_id` and `score` for every row, in one scan without a shuffle.

    Null text is scored as empty text, with all features 0. Identical texts get the same score. Null ids and
    duplicate rows are scored normally, other columns are ignored, and empty input returns no rows.
    """
    return docs.select(document_id(), quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = 0.5
) -> DataFrame:
    """Filter `docs` to rows that score at least `threshold`, preserving all columns."""
    return docs.where(quality_score(model) >= threshold)
