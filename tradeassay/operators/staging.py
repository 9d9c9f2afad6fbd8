"""Materialize intermediate results to shared storage and run independent steps concurrently."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from functools import cache
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tradeassay import storage
from tradeassay.session import is_local

CHECKPOINT_DIR = "spark.checkpoint.dir"

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
_application_folder = cache(storage.folder_until_exit)


def _get_checkpoint_root(spark: SparkSession) -> str:
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR, None) or spark.sparkContext.getCheckpointDir()
    )
    if not checkpoint_dir and not is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
        )
    return checkpoint_dir or tempfile.gettempdir()


def application_folder(spark: SparkSession) -> str:
    """Return this application's checkpoint subdirectory, which is deleted on exit."""
    return _application_folder(spark, _get_checkpoint_root(spark))


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path under the cluster's checkpoint directory.

    Its contents are deleted when the enclosing ``scratch_scope``, or else the application, exits.
    """
    parent = _scope.get() or application_folder(spark)
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Stage the block's intermediate results in a temporary directory that is deleted on exit.

    Only results explicitly written to a ``Store`` outside that directory remain readable.
    """
    with storage.temporary_folder(spark, _get_checkpoint_root(spark)) as folder:
        token = _scope.set(folder)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to shared storage as Parquet and read them back.

    This truncates lineage and survives executor loss. Parquet also enables column pruning and
    gives the optimizer accurate sizes. Pass ``reader`` to load the result in another session.
    """
    spark = reader or rows.sparkSession
    path = scratch_folder(spark, "step")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def run_concurrently(
    spark: SparkSession, *steps: Callable[[], Any], max_workers: int | None = None
) -> list[Any]:
    """Run independent steps concurrently so small Spark jobs use cores that large ones leave idle."""
    with ThreadPoolExecutor(max_workers=max_workers or max(len(steps), 1)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        return [future.result() for future in futures]
