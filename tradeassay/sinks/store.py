"""Storage layout for job outputs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tradeassay import storage
from tradeassay.operators.staging import run_concurrently, scratch_folder
from tradeassay.sinks.batches import BatchTable
from tradeassay.sinks.tables import CsvExport, Table

Builders = Mapping[str, Callable[[], DataFrame]]


class Store:
    """A catalog of the tables, exports, models and streaming state under one root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    @classmethod
    def scratch(cls, spark: SparkSession) -> Store:
        """Create an empty store for temporary output in the cluster's checkpoint folder."""
        return cls(spark, scratch_folder(spark, "store"))

    def table(self, name: str) -> Table:
        """Return the named Parquet table, which batch jobs overwrite."""
        return Table(self.spark, f"{self.folder}/tables/{name}")

    def export(self, name: str) -> CsvExport:
        """Return the named CSV export, intended for users and external tools."""
        return CsvExport(self.spark, f"{self.folder}/exports/{name}")

    def live_table(
        self, name: str, keys: Sequence[str] = (), order: Sequence[str] = ()
    ) -> BatchTable:
        """Return the named streaming sink table."""
        return BatchTable(self.spark, f"{self.folder}/live/{name}", keys, order)

    def model_folder(self, model_id: str) -> str:
        """Return the path where a trained model is saved."""
        return f"{self.folder}/models/{model_id}"

    def progress_folder(self, name: str) -> str:
        """Return the checkpoint location for a stream or staged run."""
        return f"{self.folder}/progress/{name}"

    def replace_tables(self, builders: Builders) -> dict[str, DataFrame]:
        """Build and overwrite independent tables concurrently, and return the stored data."""
        return self._replace_all(self.table, builders)

    def replace_exports(self, builders: Builders) -> dict[str, DataFrame]:
        """Build and overwrite independent exports concurrently, and return the stored data."""
        return self._replace_all(self.export, builders)

    def register_views(self) -> None:
        """Register each stored table as a temp view, prefixing streaming tables with ``live_``."""
        for subdir, prefix, get_table in (
            ("tables", "", self.table),
            ("live", "live_", self.live_table),
        ):
            for name in storage.list_folder(self.spark, f"{self.folder}/{subdir}"):
                if get_table(name).exists():
                    get_table(name).read().createOrReplaceTempView(prefix + name)

    def _replace_all(
        self, get_table: Callable[[str], Table], builders: Builders
    ) -> dict[str, DataFrame]:
        def replace_table(name: str) -> DataFrame:
            return get_table(name).replace(builders[name]())

        stored_dfs = run_concurrently(
            self.spark, *(partial(replace_table, name) for name in builders)
        )
        return dict(zip(builders, stored_dfs))
