"""Wealth index based on the first principal component of household assets (Filmer and Pritchett, 2001)."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, lower

from fieldlake.folders import HadoopFiles, new_scratch_path
from fieldlake.functions.recodes import SELECTED_VALUES
from fieldlake.functions.text import has_choice, holds
from fieldlake.operators.approval import filter_approved
from fieldlake.sources.landing import Landing
from fieldlake.surveys.common import ASSET_COLUMNS
from fieldlake.surveys.sheets import HOUSEHOLDS

# Scores within this tolerance differ only by floating-point error and fall in the same quintile.
_SCORE_TOLERANCE = 1e-9


def _owns_asset(asset: str) -> Column:
    return holds(lower(asset).isin("yes", *SELECTED_VALUES)).cast("int").alias(asset)


@dataclass(frozen=True)
class WealthIndex:
    """Fitted model parameters for scoring later rounds on the same scale as the training rounds.

    Attributes:
        quintile_tops: the highest score in each of the four lower quintiles.
    """

    assets: list[str]
    means: list[float]
    deviations: list[float]
    loadings: list[float]
    quintile_tops: list[float]

    @classmethod
    def fit(cls, households: DataFrame) -> WealthIndex:
        """Fit the index on cleaned households with a single aggregation.

        Nine binary assets have at most 512 combinations, and the household count per combination is sufficient
        to compute the correlations and quintiles.
        """
        combination_counts = (
            households.groupBy(*map(_owns_asset, ASSET_COLUMNS))
            .count()
            .take(2 ** len(ASSET_COLUMNS))
        )
        frequency_table = np.array(
            sorted(combination_counts) or [[0] * len(ASSET_COLUMNS) + [1]],
            dtype=np.int64,
        )
        ownership = frequency_table[:, :-1]
        counts = frequency_table[:, -1]
        means = counts @ ownership / counts.sum()
        std_devs = np.sqrt(means * (1 - means))
        standardized = np.divide(
            ownership - means,
            std_devs,
            out=np.zeros(ownership.shape),
            where=std_devs > 0,
        )
        loadings = np.linalg.eigh(
            (standardized.T * counts) @ standardized / counts.sum()
        ).eigenvectors[:, -1]
        loadings = loadings if loadings.sum() >= 0 else -loadings
        scores = standardized @ loadings
        order = np.argsort(scores)
        cutoffs = scores[order][
            np.searchsorted(
                5 * np.cumsum(counts[order]), np.arange(1, 5) * counts.sum()
            )
        ]
        return cls(
            list(ASSET_COLUMNS),
            means.tolist(),
            std_devs.tolist(),
            loadings.tolist(),
            cutoffs.tolist(),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> WealthIndex:
        """Load an index written by `save`."""
        return cls(**json.loads(HadoopFiles(spark, path).read_text(path)))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the index to a new JSON file."""
        HadoopFiles(spark, path).create_text(path, json.dumps(asdict(self), indent=2))

    def score(self, households: DataFrame) -> DataFrame:
        """Add `wealth_score` and `quintile` (1 is poorest) to cleaned households."""
        score = lit(0.0)
        for asset, mean, std_dev, loading in zip(
            self.assets, self.means, self.deviations, self.loadings
        ):
            if std_dev:
                score += (_owns_asset(asset) - mean) * (loading / std_dev)
        above_cutoffs = [
            (col("wealth_score") > cutoff + _SCORE_TOLERANCE).cast("int")
            for cutoff in self.quintile_tops
        ]
        return households.withColumn("wealth_score", score).withColumn(
            "quintile", sum(above_cutoffs, lit(1))
        )


def household_wealth_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save one index on approved, consenting households from every round's latest export, then score them."""
    landing = Landing.at(spark, data_dir).latest()
    model_path = f"{new_scratch_path(spark, 'model')}/wealth_index.json"
    rows = landing.rows(
        HOUSEHOLDS,
        HOUSEHOLDS.status,
        "signed_consent",
        *ASSET_COLUMNS,
        context=["round_name"],
    )
    households = filter_approved(rows, HOUSEHOLDS).where(
        has_choice("signed_consent", "yes")
    )
    WealthIndex.fit(households).save(spark, model_path)
    return (
        WealthIndex.load(spark, model_path)
        .score(households)
        .select("row_id", "round_name", "wealth_score", "quintile")
    )
