"""Exact medians of columns too large to sort or to hold in one aggregation buffer."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# Doubles span about 2,100 octaves (powers of two) per sign, which bounds the first histogram's size.
_BUCKETS_PER_OCTAVE = 32
_MIN_EXPONENT = -1075
_BUCKETS_PER_REFINEMENT = 8192


@dataclass(frozen=True)
class _SearchRange:
    """An inclusive value range and the zero-based ``ranks`` of the two middle values within it."""

    low: float
    high: float
    ranks: tuple[int, int]


def compute_exact_medians(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, float | None]:
    """Return the median of each column's non-null values, or ``None`` if it has none.

    Each pass builds a histogram and narrows the search to the bucket containing the median. Only
    these bounded histograms are shuffled. Two passes usually suffice, and since each refinement
    resolves 13 of a double's 52 mantissa bits, no input needs more than six.
    """
    medians: dict[str, float | None] = dict.fromkeys(columns)
    pending: dict[str, _SearchRange | None] = dict.fromkeys(columns)
    while pending:
        ranges, pending = pending, {}
        for name, buckets in _build_histograms(df, ranges).items():
            result = _narrow_search_range(buckets, ranges[name])
            if isinstance(result, _SearchRange):
                pending[name] = result
            else:
                medians[name] = result
    return medians


def _bucket_index(value: Column, search_range: _SearchRange | None) -> Column:
    """Return a bucket index that is non-decreasing in ``value``, or null outside the range."""
    if search_range is None:
        octaves = F.log2(F.abs(value)) - _MIN_EXPONENT
        signed_octaves = F.when(value == 0, 0.0).otherwise(F.signum(value) * octaves)
        return F.floor(signed_octaves * _BUCKETS_PER_OCTAVE)
    position = (value - search_range.low) / (search_range.high - search_range.low)
    return F.when(
        value.between(search_range.low, search_range.high),
        F.floor(position * _BUCKETS_PER_REFINEMENT),
    )


def _build_histograms(
    df: DataFrame, ranges: dict[str, _SearchRange | None]
) -> dict[str, list[Row]]:
    names = list(ranges)
    bucketed_values = [
        F.struct(
            F.col(name).alias("value"),
            _bucket_index(F.col(name), ranges[name]).alias("bucket"),
        )
        for name in names
    ]
    buckets = (
        df.select(F.posexplode(F.array(*bucketed_values)).alias("column_no", "cell"))
        .select("column_no", "cell.*")
        .filter("bucket IS NOT NULL")
        .groupBy("column_no", "bucket")
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("low"),
            F.max("value").alias("high"),
        )
    )
    histograms: dict[str, list[Row]] = {}
    for bucket in sorted(buckets.collect()):
        histograms.setdefault(names[bucket.column_no], []).append(bucket)
    return histograms


def _narrow_search_range(
    buckets: list[Row], search_range: _SearchRange | None
) -> float | _SearchRange:
    """Return the median if bucket min/max values determine it, otherwise the next search range."""
    if search_range is None:
        n_values = sum(bucket.n for bucket in buckets)
        lower_rank = (n_values - 1) // 2
        upper_rank = n_values // 2
    else:
        lower_rank, upper_rank = search_range.ranks

    remaining = iter(buckets)
    bucket = next(remaining)
    while lower_rank >= bucket.n:
        lower_rank = lower_rank - bucket.n
        upper_rank = upper_rank - bucket.n
        bucket = next(remaining)

    if upper_rank == bucket.n:
        return (bucket.high + next(remaining).low) / 2
    if bucket.low == bucket.high:
        return bucket.low
    value_by_rank = {0: bucket.low, bucket.n - 1: bucket.high}
    if lower_rank in value_by_rank and upper_rank in value_by_rank:
        return (value_by_rank[lower_rank] + value_by_rank[upper_rank]) / 2
    return _SearchRange(bucket.low, bucket.high, (lower_rank, upper_rank))
