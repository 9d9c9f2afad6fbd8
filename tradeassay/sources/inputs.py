"""Read job input tables from an input directory."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeassay import schemas, storage
from tradeassay.operators.spreading import repartition_if_small
from tradeassay.operators.staging import materialize
from tradeassay.sources import deliveries, sanctions

log = logging.getLogger(__name__)

# External services can fail, so jobs fall back to built-in or neutral values without these tables.
OPTIONAL_TABLES = ("sanction_lines", "indicator_responses", "trade_responses")

# These tables are expensive to parse, and their files have too few row groups to parallelize well.
_PARSED_TABLES = (
    "ledger_lines",
    "indicator_responses",
    "trade_responses",
    "trade_documents",
)
# Target on-disk bytes per task when repartitioning them.
_TASK_BYTES = 200_000


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_columns = (
        F.lit(None).cast(field.dataType).alias(field.name) for field in schema
    )
    return spark.range(1).select(*null_columns).limit(0)


def _read_ledger_csv(spark: SparkSession, path: str) -> DataFrame:
    validated_df = materialize(
        deliveries.check_lines(deliveries.read_csv_lines(spark, path))
    )
    latest_df = deliveries.get_latest_versions(validated_df).withColumnRenamed(
        "received_at", "booked_at"
    )
    return materialize(latest_df.select(*schemas.INPUT_TABLES["ledger"].names))


# Text fallbacks for Parquet inputs: table name -> (file or directory name, reader).
_TEXT_SOURCES = {
    "ledger": ("ledger.csv", _read_ledger_csv),
    "ledger_lines": ("deliveries", deliveries.read_csv_lines),
    "sanction_lines": ("sanction_list.txt", sanctions.read_list),
}


class Inputs:
    """The tables of one folder: ``inputs["ledger"]`` reads ``ledger.parquet`` under its schema.

    A table's files are listed once, so all steps of a job see the same rows while more land.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        """Return the expected path of the table's Parquet file or directory."""
        return f"{self.folder}/{name}.parquet"

    def is_parquet(self, name: str) -> bool:
        """Return whether the table exists in Parquet format."""
        return storage.exists(self.spark, self.path(name))

    def version(self, name: str) -> str | None:
        """Return a fingerprint of the table's file metadata, or ``None`` if it is missing."""
        path = self.path(name) if self.is_parquet(name) else self._text_path(name)
        return path and storage.get_path_version(self.spark, path)

    def __contains__(self, name: str) -> bool:
        return self.is_parquet(name) or self._text_path(name) is not None

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened.setdefault(name, self._open(name))
        return self._opened[name]

    def register_views(self) -> None:
        """Register each available input table as a temporary view with the same name."""
        for name in schemas.INPUT_TABLES:
            if name in self:
                self[name].createOrReplaceTempView(name)

    def _open(self, name: str) -> DataFrame:
        schema = schemas.INPUT_TABLES[name]
        if self.is_parquet(name):
            df = self.spark.read.schema(schema).parquet(self.path(name))
            if name not in _PARSED_TABLES:
                return df
            return repartition_if_small(
                df, storage.get_size_bytes(self.spark, self.path(name)), _TASK_BYTES
            )
        if text_path := self._text_path(name):
            _, reader = _TEXT_SOURCES[name]
            return reader(self.spark, text_path)
        if name in OPTIONAL_TABLES:
            log.warning("%s has no %s; going on without it", self.folder, name)
            return create_empty_df(self.spark, schema)
        raise FileNotFoundError(self.path(name))

    def _text_path(self, name: str) -> str | None:
        if name not in _TEXT_SOURCES:
            return None
        path = f"{self.folder}/{_TEXT_SOURCES[name][0]}"
        return path if storage.exists(self.spark, path) else None
