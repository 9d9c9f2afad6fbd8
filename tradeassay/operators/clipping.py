"""Sigma clipping: iteratively remove each group's outliers until none remain.

The input is scanned twice, to count its distinct values and to select the clipped rows. In between,
a group's retained values always form a single interval. Each pass over the value counts aggregates
that interval into a fixed number of buckets, and clipping iterates on the bucket statistics as long
as the bounds fall between buckets. A bound inside a bucket triggers a new pass on the narrower
interval, so the result is exact.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import materialize
from tradeassay.operators.zscores import LIMIT_SLACK
from tradeassay.session import SLICE_ROWS, get_size_limit

# Buckets are too coarse for precise statistics once less than this fraction of their span remains.
_MIN_SPAN_FRACTION = 1e-3

_CLIP_BOUNDS_SCHEMA = "round_no int, round_mean double, round_std double, low double, high double, needs_pass boolean"


def find_clipped_rows(
    df: DataFrame, group_col: str, value_col: str, z_threshold: float
) -> DataFrame:
    """Return the clipped rows with ``round_no``, ``round_mean``, ``round_std`` and ``z_score``."""
    value_counts = materialize(
        df.groupBy(group_col, value_col).agg(F.count("*").alias("n"))
    )
    initial_intervals = value_counts.groupBy(group_col).agg(
        F.lit(0).alias("round_no"),
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
    )
    intervals = materialize(initial_intervals)
    passes = []
    while not passes or not intervals.isEmpty():
        passes.append(
            materialize(
                _compute_clip_bounds(
                    _compute_bucket_stats(
                        value_counts, intervals, group_col, value_col
                    ),
                    group_col,
                    z_threshold,
                )
            )
        )
        intervals = passes[-1].where("needs_pass").select(*initial_intervals.columns)

    round_bounds = F.struct("round_no", "round_mean", "round_std", "low", "high")
    all_bounds = reduce(DataFrame.union, passes)
    bounds_by_group = all_bounds.groupBy(group_col).agg(
        F.sort_array(F.collect_list(round_bounds)).alias("cuts"),
        F.max("low").alias("low"),
        F.min("high").alias("high"),
    )
    value = F.col(value_col)
    first_violated_bounds = F.get(
        F.filter("cuts", lambda bounds: ~value.between(bounds.low, bounds.high)), 0
    )
    return (
        Lookup.staged(bounds_by_group, [group_col])
        .attach(df, "inner")
        .where(~value.between(F.col("low"), F.col("high")))
        .withColumn("cut", first_violated_bounds)
        .select(*df.columns, "cut.round_no", "cut.round_mean", "cut.round_std")
        .withColumn(
            "z_score", F.try_divide(F.abs(value - F.col("round_mean")), "round_std")
        )
    )


def _compute_bucket_stats(
    value_counts: DataFrame, intervals: DataFrame, group_col: str, value_col: str
) -> DataFrame:
    """Compute count, mean, variance, min and max per equal-width bucket of each group's interval."""
    n_buckets = get_size_limit(value_counts.sparkSession, SLICE_ROWS)
    return (
        Lookup(intervals, [group_col])
        .attach(value_counts, "inner", value_col)
        .where(f"low < high AND {value_col} BETWEEN low AND high")
        .selectExpr(
            "*", f"floor(({value_col} - low) / (high - low) * {n_buckets}) AS bucket"
        )
        .selectExpr("*", f"low + (high - low) * bucket / {n_buckets} AS edge")
        .groupBy(*intervals.columns, "edge")
        .agg(
            F.sum("n").alias("n"),
            F.expr(f"sum(n * ({value_col} - edge)) / sum(n) AS offset"),
            F.expr(f"sum(n * pow({value_col} - edge, 2)) / sum(n) AS square"),
            F.min(value_col).alias("least"),
            F.max(value_col).alias("greatest"),
        )
        .selectExpr(
            "*", "edge + offset AS centre", "abs(square - offset * offset) AS variance"
        )
    )


def _compute_clip_bounds(
    buckets: DataFrame, group_col: str, z_threshold: float
) -> DataFrame:
    """Return one row of bounds per clipping round that a group's bucket statistics can resolve."""
    max_z_score = z_threshold + LIMIT_SLACK

    def clip_group(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        initial = pdf.iloc[0]
        round_no = initial.round_no
        low = initial.low
        high = initial.high
        bounds, needs_pass = [], False
        while not needs_pass and pdf.least.min() < pdf.greatest.max():
            mean = np.average(pdf.centre, weights=pdf.n)
            std = np.sqrt(
                np.average(pdf.variance + (pdf.centre - mean) ** 2, weights=pdf.n)
            )
            low = max(low, mean - max_z_score * std)
            high = min(high, mean + max_z_score * std)
            is_inside = (pdf.least >= low) & (pdf.greatest <= high)
            if is_inside.all():
                break
            is_outside = (pdf.greatest < low) | (pdf.least > high)
            # Tighten each bound to the nearest retained bucket; no values lie in between.
            low = max(low, pdf.least[~is_outside].min())
            high = min(high, pdf.greatest[~is_outside].max())
            is_coarse = high - low < _MIN_SPAN_FRACTION * (initial.high - initial.low)
            round_no = round_no + 1
            needs_pass = bool(is_coarse or not (is_inside | is_outside).all())
            bounds.append((*key, round_no, mean, std, low, high, needs_pass))
            pdf = pdf[is_inside]
        return pd.DataFrame(bounds)

    group_type = dict(buckets.dtypes)[group_col]
    return buckets.groupBy(group_col).applyInPandas(
        clip_group, f"{group_col} {group_type}, {_CLIP_BOUNDS_SCHEMA}"
    )
