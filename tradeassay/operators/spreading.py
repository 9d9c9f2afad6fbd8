"""Increase parallelism for small tables with too few input partitions to use all cores."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Minimum row count that justifies a separate task.
TASK_ROWS = 5_000
# At this many tasks per core, a table's files and row groups already give enough parallelism.
_MAX_TASKS_PER_CORE = 32


def repartition_if_small(
    df: DataFrame, size: int, task_size: int = TASK_ROWS
) -> DataFrame:
    """Repartition ``df`` across cores before an expensive step. Large tables are not shuffled.

    ``size`` and ``task_size`` are in the same unit, rows by default.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    n_tasks = size // task_size
    if 1 < n_tasks < cores * _MAX_TASKS_PER_CORE:
        return df.repartition(min(n_tasks, cores))
    return df
