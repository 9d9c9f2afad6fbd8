"""Per-group outlier detection using z-scores."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup

# Rows in small groups often fall exactly on the threshold; floating-point error must not flag them.
LIMIT_SLACK = 1e-10


def find_z_score_outliers(
    df: DataFrame, group_cols: Sequence[str], value_col: str, z_threshold: float
) -> DataFrame:
    """Return rows whose absolute population z-score for ``value_col`` exceeds ``z_threshold``.

    Adds ``group_rows``, ``group_mean``, ``group_std`` and ``z_score``. Groups whose min and max are
    within the threshold, including constant groups, are dropped before joining back to ``df``.
    """
    max_z_score = z_threshold + LIMIT_SLACK
    group_stats = df.groupBy(*group_cols).agg(
        F.count(value_col).alias("group_rows"),
        F.avg(value_col).alias("group_mean"),
        F.stddev_pop(value_col).alias("group_std"),
        F.min(value_col).alias("least"),
        F.max(value_col).alias("greatest"),
    )
    groups_with_outliers = (
        group_stats.filter("least < greatest")
        .filter(F.greatest(_z_score("least"), _z_score("greatest")) > max_z_score)
        .drop("least", "greatest")
    )
    joined = Lookup.staged(groups_with_outliers, group_cols).attach(df, "inner")
    return joined.withColumn("z_score", _z_score(value_col)).filter(
        F.col("z_score") > max_z_score
    )


def _z_score(value_col: str) -> Column:
    return F.try_divide(F.abs(F.col(value_col) - F.col("group_mean")), "group_std")
