"""Exact histograms and quartiles of the risk scores and of the outlier distance."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradeassay.operators.running import with_running_totals
from tradeassay.policy import ALL_SCORES

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
DISTANCE_BINS = 80


def score_histograms(scored_df: DataFrame, bins: int = 60) -> DataFrame:
    """Return each score's mean and counts in equal-width bins over 0-100, including empty bins."""
    score_cols = _get_score_columns(scored_df)
    bin_no = F.expr(
        f"cast(least(greatest(floor(value * {bins} / 100) + 1, 1), {bins}) AS int)"
    )
    bin_counts_df = (
        _unpivot_scores(scored_df, score_cols)
        .groupBy("score_no", bin_no.alias("bin_no"))
        .agg(F.count("*").alias("n_txns"), F.sum("value").alias("value_sum"))
    )
    score_window = Window.partitionBy("score_no")
    return (
        _build_score_name_lookup(scored_df.sparkSession, score_cols)
        .withColumn("bin_no", F.explode(F.sequence(F.lit(1), F.lit(bins))))
        .join(bin_counts_df, ["score_no", "bin_no"], "left")
        .select(
            "score_name",
            "bin_no",
            ((F.col("bin_no") - 1) * 100 / bins).alias("bin_start"),
            F.coalesce("n_txns", F.lit(0)).alias("n_txns"),
            (
                F.sum("value_sum").over(score_window)
                / F.sum("n_txns").over(score_window)
            ).alias("mean_score"),
        )
    )


def score_summary(scored_df: DataFrame) -> DataFrame:
    """Return the count, mean, standard deviation, min, max and exact quartiles of each score.

    Scores have four decimals, so grouping by value reduces any ledger to at most about a
    million rows per score. The quartiles are computed from the cumulative counts.
    """
    score_cols = _get_score_columns(scored_df)
    counts_df = (
        _unpivot_scores(scored_df, score_cols)
        .groupBy("score_no", "value")
        .agg(F.count("*").alias("n"))
    )
    measures = {"rank": F.col("n"), "mass": F.expr("n * value")}
    ranked_df = with_running_totals(counts_df, ["score_no"], ["value"], measures)

    def build_value_at_sql(position: str) -> str:
        return f"min(value) FILTER (WHERE rank > {position})"

    def build_quantile_sql(quantile: float) -> str:
        lower = build_value_at_sql(f"floor({quantile}D * (rank_total - 1))")
        upper = build_value_at_sql(f"ceil({quantile}D * (rank_total - 1))")
        return f"{lower} + ({upper} - {lower}) * (({quantile}D * (sum(n) - 1)) % 1)"

    sum_of_squares = "sum(n * pow(value - mass_total / rank_total, 2))"
    statistics = {
        "mean_score": "sum(n * value) / sum(n)",
        "std_score": f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        "min_score": "min(value)",
        **{name: build_quantile_sql(quantile) for name, quantile in QUARTILES.items()},
        "max_score": "max(value)",
    }
    stats_df = ranked_df.groupBy("score_no").agg(
        F.sum("n").alias("n_values"),
        *(F.expr(f"round({sql}, 2) AS {name}") for name, sql in statistics.items()),
    )
    summary_df = _build_score_name_lookup(scored_df.sparkSession, score_cols).join(
        stats_df, "score_no", "left"
    )
    return summary_df.fillna(0, ["n_values"]).drop("score_no")


@dataclass(frozen=True)
class DistanceBins:
    """``count`` equal-width bins from ``low`` to ``high``; only the last is right-inclusive."""

    low: float
    high: float
    count: int

    @classmethod
    def over(cls, distances_df: DataFrame, bins: int = DISTANCE_BINS) -> DistanceBins:
        """Fit bins to the ``distance`` range, padded if zero-width. Empty input yields no bins."""
        low, high = distances_df.agg(F.min("distance"), F.max("distance")).first()
        if low is None:
            return cls(0.0, 1.0, 0)
        return cls(low - 0.5, high + 0.5, bins) if low == high else cls(low, high, bins)

    def bin_no(self) -> Column:
        """Return the 1-based bin number for a row's ``distance``."""
        normalized = (F.col("distance") - self.low) / (self.high - self.low)
        return F.least(F.floor(normalized * self.count) + 1, F.lit(self.count)).cast(
            "int"
        )


def build_distance_histogram(
    distances_df: DataFrame, bins: int = DISTANCE_BINS
) -> DataFrame:
    """Count rows and outliers in equal-width bins from the minimum to the maximum ``distance``."""
    bin_spec = DistanceBins.over(distances_df, bins)
    width = (bin_spec.high - bin_spec.low) / bins
    bin_no = F.col("id")
    all_bins_df = distances_df.sparkSession.range(
        1, bin_spec.count + 1, numPartitions=1
    )
    return (
        distances_df.select(bin_spec.bin_no().alias("id"), "is_outlier")
        .unionByName(all_bins_df, allowMissingColumns=True)
        .groupBy("id")
        .agg(
            F.count("is_outlier").alias("n_txns"),
            F.count_if("is_outlier").alias("n_outliers"),
        )
        .select(
            bin_no.cast("int").alias("bin_no"),
            (bin_spec.low + (bin_no - 1) * width).alias("bin_start"),
            F.when(bin_no == bins, bin_spec.high)
            .otherwise(bin_spec.low + bin_no * width)
            .alias("bin_end"),
            "n_txns",
            "n_outliers",
        )
    )


def _get_score_columns(scored_df: DataFrame) -> list[str]:
    return [name for name in ALL_SCORES if name in scored_df.columns]


def _unpivot_scores(scored_df: DataFrame, score_cols: Sequence[str]) -> DataFrame:
    return scored_df.select(
        F.posexplode(F.array(*score_cols)).alias("score_no", "value")
    ).dropna()


def _build_score_name_lookup(
    spark: SparkSession, score_cols: Sequence[str]
) -> DataFrame:
    indexed_names = F.posexplode(F.lit(list(score_cols))).alias(
        "score_no", "score_name"
    )
    return spark.range(1, numPartitions=1).select(indexed_names)
