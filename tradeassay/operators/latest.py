"""Deduplicate records, keeping the latest version per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the full row with the greatest ``order_by`` values for each key.

    Uses an aggregate rather than a window, so each task shuffles one row per key regardless of
    the number of versions or duplicates. Also supports streaming DataFrames.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_newest")
    return (
        df.groupBy(*keys)
        .agg(latest)
        .select(*(name if name in keys else f"_newest.{name}" for name in df.columns))
    )
