"""Running totals and row numbers over groups of any size."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradeassay.operators.lookup import broadcast_if_small
from tradeassay.operators.staging import materialize
from tradeassay.session import SLICE_ROWS, get_size_limit

MAX_SLICES = 50_000


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    """For each ``name: measure``, add a per-group running sum ``name`` and total ``name_total``.

    ``order_by`` must be unique within a group. A plain window sorts an entire group in one task,
    so if any group is too large for that, the rows are range-partitioned by the sort key. Each
    partition is summed independently, then offset by the group's sums from other partitions.
    """
    df = materialize(df)
    slice_rows = get_size_limit(df.sparkSession, SLICE_ROWS)
    group_sizes = df.groupBy(*group_cols).agg(F.count("*").alias("_size"))
    n_rows, max_group_size = group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    if not n_rows or max_group_size <= slice_rows:
        return _with_window_sums(df, group_cols, order_by, measures)

    # Range bounds are sampled, so materialize the partition ids to keep both uses consistent.
    n_partitions = min(math.ceil(n_rows / slice_rows), MAX_SLICES)
    repartitioned = df.repartitionByRange(n_partitions, *group_cols, *order_by)
    sliced = materialize(repartitioned.withColumn("_slice", F.spark_partition_id()))
    slice_keys = [*group_cols, "_slice"]
    offsets = broadcast_if_small(
        materialize(_compute_slice_offsets(sliced, group_cols, measures))
    )
    joined = _with_window_sums(sliced, slice_keys, order_by, measures).join(
        offsets, slice_keys, "left"
    )
    sum_cols = [column for name in measures for column in (name, f"{name}_total")]
    return joined.select(
        *df.columns, *(_add_null_safe(name, f"_carried_{name}") for name in sum_cols)
    )


def with_row_numbers(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    name: str,
) -> DataFrame:
    """Add the 1-based row number per group as ``name`` and the group size as ``name_total``."""
    return with_running_totals(df, group_cols, order_by, {name: F.lit(1)})


def _with_window_sums(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    measures: Mapping[str, Column],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {}
    for name, measure in measures.items():
        sums[name] = F.sum(measure).over(running_window)
        sums[f"{name}_total"] = F.sum(measure).over(full_window)
    return df.withColumns(sums)


def _compute_slice_offsets(
    sliced: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Column]
) -> DataFrame:
    """Compute running-sum and total offsets for groups that span multiple partitions.

    Only a partition's first and last groups can cross a boundary, so the result has at most
    two rows per partition.
    """
    subtotals = sliced.groupBy(*group_cols, "_slice").agg(
        *(F.sum(measure).alias(name) for name, measure in measures.items())
    )
    group_window = Window.partitionBy(*group_cols)
    preceding_window = group_window.orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_cols = {"_n_pieces": F.count("*").over(group_window)}
    for name in measures:
        group_total = F.sum(name).over(group_window)
        offset_cols[f"_carried_{name}"] = F.sum(name).over(preceding_window)
        offset_cols[f"_carried_{name}_total"] = group_total - F.coalesce(name, F.lit(0))
    return (
        subtotals.withColumns(offset_cols)
        .filter("_n_pieces > 1")
        .drop("_n_pieces", *measures)
    )


def _add_null_safe(sum_col: str, offset_col: str) -> Column:
    return F.coalesce(F.col(sum_col) + F.col(offset_col), sum_col, offset_col).alias(
        sum_col
    )
