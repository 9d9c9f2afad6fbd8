"""Read input tables as streaming Parquet file sources."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession

from tradeassay import storage
from tradeassay.operators.staging import scratch_folder
from tradeassay.schemas import INPUT_TABLES
from tradeassay.sources.inputs import Inputs

REPLAY_BATCHES = 3


def read_input_stream(
    inputs: Inputs, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table's Parquet files as they arrive."""
    # Use a glob so the path can match either a single file or a directory.
    glob = f"{inputs.folder}/{{{table}.parquet}}"
    return _read_parquet_stream(inputs.spark, table, glob, files_per_batch)


def replay_table_as_stream(
    inputs: Inputs, table: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay a stored table in micro-batches to backfill a streaming job.

    Tables with enough Parquet files are read in place. Others are first split into temporary files.
    """
    spark, folder = inputs.spark, inputs.path(table)
    if not inputs.is_parquet(table) or storage.count_files(spark, folder) < num_batches:
        folder = scratch_folder(spark, table)
        df = inputs[table]
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / num_batches)
        ).parquet(folder)
    return _read_parquet_stream(
        spark, table, folder, max(storage.count_files(spark, folder) // num_batches, 1)
    )


def _read_parquet_stream(
    spark: SparkSession, table: str, path: str, files_per_batch: int | None
) -> DataFrame:
    reader = spark.readStream.schema(INPUT_TABLES[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)
