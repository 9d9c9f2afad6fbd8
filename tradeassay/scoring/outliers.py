"""Multivariate outlier detection for transactions using Mahalanobis distance.

Spark aggregates the ledger into medians and co-moments. The fitted parameters are inlined as
literals in a column expression, so scoring needs no join or Python UDF.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import log1p_amount, round_score
from tradeassay.functions.risk import price_deviation_pct
from tradeassay.operators.medians import compute_exact_medians

CORE_FEATURES = ("volume_mt", "unit_price_usd", "total_value_usd")
WIDE_FEATURES = (
    *CORE_FEATURES,
    "price_dev_pct",
    "log_total_value_usd",
    "log_volume_mt",
)

# The 97.5th percentile of the chi-squared distribution, by number of features.
CHI_SQUARED_LIMITS = {3: 9.348, 6: 14.449375}

# Eigenvalues below this fraction of the largest are treated as floating-point noise.
_RANK_TOLERANCE = 1e-12


def with_derived_features(df: DataFrame) -> DataFrame:
    """Add the three ``WIDE_FEATURES`` columns that are not already in the ledger."""
    return df.withColumns(
        {
            "price_dev_pct": price_deviation_pct(),
            "log_total_value_usd": log1p_amount("total_value_usd"),
            "log_volume_mt": log1p_amount("volume_mt"),
        }
    )


@dataclass(frozen=True)
class OutlierModel:
    """Fitted centring and whitening parameters for computing Mahalanobis distances.

    Features are expressed as offsets from ``medians`` (0 for nulls), centred by subtracting
    ``mean_offsets``, and projected onto ``axes``, which are scaled to give unit variance.
    """

    features: Sequence[str]
    medians: Sequence[float]
    mean_offsets: Sequence[float]
    axes: Sequence[Sequence[float]]

    @classmethod
    def fit(
        cls, df: DataFrame, features: Sequence[str] = CORE_FEATURES
    ) -> OutlierModel:
        """Fit the model to ``df``, imputing nulls with each feature's exact median."""
        medians = [
            median or 0.0 for median in compute_exact_medians(df, features).values()
        ]
        # The median is within one standard deviation of the mean, so summing offsets from it
        # is numerically stable, and a constant feature sums to exactly 0.
        offsets = _offsets_sql(features, medians)
        products = (
            f"{a} * {b}" for a, b in itertools.combinations_with_replacement(offsets, 2)
        )
        sums = (f"coalesce(sum({term}), 0D)" for term in (*offsets, *products))
        n_rows, *moments = df.selectExpr("count(*)", *sums).first()

        n_features = len(features)
        means = np.array(moments[:n_features]) / max(n_rows, 1)
        cross_products = np.zeros((n_features, n_features))
        cross_products[np.triu_indices(n_features)] = moments[n_features:]
        cross_products += np.triu(cross_products, 1).T
        covariance = (cross_products - n_rows * np.outer(means, means)) / max(
            n_rows - 1, 1
        )
        return cls(
            list(features),
            medians,
            means.tolist(),
            _compute_whitening_matrix(covariance).tolist(),
        )

    @property
    def threshold(self) -> float:
        """The distance above which a row is an outlier."""
        return math.sqrt(CHI_SQUARED_LIMITS[len(self.features)])

    def distance(self) -> Column:
        """Return an expression for each row's Mahalanobis distance, which is never null."""
        offsets = _offsets_sql(self.features, self.medians)
        centred = [
            f"({offset} - {mean!r}D)"
            for offset, mean in zip(offsets, self.mean_offsets)
        ]
        projections = (
            " + ".join(
                f"{term} * {weight!r}D" for term, weight in zip(centred, axis) if weight
            )
            for axis in self.axes
        )
        sum_of_squares = " + ".join(
            f"pow({projection}, 2)" for projection in projections
        )
        return F.expr(f"sqrt({sum_of_squares or '0D'})")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``distance``, ``mahalanobis_risk_score`` and ``is_outlier``.

        The score is 100 for distances at or above the threshold.
        """
        distance = F.col("distance")
        score = round_score(F.least(distance * (100 / self.threshold), F.lit(100.0)))
        return df.withColumn("distance", self.distance()).withColumns(
            {"mahalanobis_risk_score": score, "is_outlier": distance > self.threshold}
        )


def with_outlier_score(
    df: DataFrame, features: Sequence[str] = CORE_FEATURES
) -> DataFrame:
    """Fit an outlier model to ``df`` and score the same rows with it."""
    return OutlierModel.fit(df, features).score(df)


def _offsets_sql(features: Sequence[str], medians: Sequence[float]) -> list[str]:
    return [
        f"coalesce({name} - {median!r}D, 0D)" for name, median in zip(features, medians)
    ]


def _compute_whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return a square root of the pseudo-inverse, with one row per retained component.

    Decomposing the correlation matrix makes the rank cutoff independent of feature scale.
    Constant and linearly dependent features add no components.
    """
    stddev = np.sqrt(np.maximum(np.diag(covariance), 0))
    inv_stddev = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    eigvals, eigvecs = np.linalg.eigh(covariance * np.outer(inv_stddev, inv_stddev))
    retained = eigvals > _RANK_TOLERANCE * eigvals.max()
    # The triangular QR factor preserves distances and halves the work per row.
    return (
        np.linalg.qr((eigvecs[:, retained] / np.sqrt(eigvals[retained])).T, mode="r")
        * inv_stddev
    )
