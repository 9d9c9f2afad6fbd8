"""The outlier scatter plot: one point per transaction, or a weighted sample of them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import clamp_upper, log1p_amount
from tradeassay.functions.risk import price_deviation_pct
from tradeassay.policy import SEED
from tradeassay.scoring.outliers import OutlierModel

PRICE_AXIS_LIMIT_PCT = 150


def build_scatter_points(df: DataFrame, model: OutlierModel | None = None) -> DataFrame:
    """Return each row's distance, coordinates and class. Fits a model on ``df`` if not given."""
    distances_df = (model or OutlierModel.fit(df)).score(df)
    return distances_df.select("transaction_id", "distance", *get_scatter_columns())


def get_scatter_columns(
    axis_limit_pct: float = PRICE_AXIS_LIMIT_PCT, missing_value: float | None = None
) -> list[Column]:
    """Return the coordinate and class (fraud, outlier, normal) columns for outlier-scored rows."""
    capped_deviation = F.coalesce(
        clamp_upper(price_deviation_pct(), axis_limit_pct), F.lit(0.0)
    )
    point_class = (
        F.when(F.col("is_fraud") == 1, "fraud")
        .when(F.col("is_outlier"), "outlier")
        .otherwise("normal")
    )
    return [
        F.coalesce(log1p_amount("total_value_usd"), F.lit(missing_value)).alias(
            "log_value"
        ),
        capped_deviation.alias("price_dev_capped"),
        point_class.alias("point_class"),
    ]


def sample_points(
    points_df: DataFrame, max_per_class: int = 2000, seed: int = SEED
) -> DataFrame:
    """Sample up to ``max_per_class`` points per class, with weights that sum to the class size.

    Selects the points with the smallest ID hashes. This is uniform, independent of row order,
    and lets each task keep a bounded heap instead of sorting the whole class.
    """
    candidates_df = points_df.select(
        "transaction_id", "point_class", "log_value", "price_dev_capped"
    )
    samples = [
        candidates_df.filter(F.col("point_class") == point_class)
        .withColumn("draw", F.xxhash64("transaction_id", F.lit(seed)))
        .orderBy("draw", "transaction_id")
        .limit(max_per_class)
        .select(
            *candidates_df.columns,
            F.lit(max(class_size / max_per_class, 1.0)).alias("weight"),
        )
        for point_class, class_size in points_df.groupBy("point_class")
        .count()
        .collect()
    ]
    return reduce(
        DataFrame.unionByName,
        samples,
        candidates_df.limit(0).withColumn("weight", F.lit(1.0)),
    )
