"""Versioned tables with atomic overwrites and merge-on-read upserts.

A table is a folder of versions ``v000001``, ``v000002``, ... Each version's ``_schema.json`` is
written last as its commit marker, and the highest committed version is current. A failed write
therefore leaves existing data intact, a job can overwrite the table it is reading, and nothing
is ever deleted. A version is either a full snapshot or an amendment: a delta of upserted rows
on top of the earlier versions listed in its metadata (``_notes.json``).
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tradeassay import storage
from tradeassay.operators.latest import latest_per_key
from tradeassay.operators.lookup import join_with_prefilter
from tradeassay.session import SLICE_ROWS, get_size_limit

# Compaction thresholds: deltas are merged into one at this count, and into a new full snapshot
# when they exceed this fraction of the base snapshot's size.
MAX_AMENDMENTS = 16
MAX_AMENDED_SHARE = 0.25

_VERSION = re.compile(r"v(\d{6,})")
_SCHEMA_FILE = "_schema.json"
_NOTES_FILE = "_notes.json"

# RFC 4180 with whitespace preserved. Empty strings are written as "" and nulls as empty fields.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "dateFormat": "yyyy-MM-dd",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class Table:
    """A versioned Parquet table. Concurrent writers are not supported."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def current_path(self) -> str | None:
        """Return the path of the latest committed version, or ``None`` if there is none."""
        for version in sorted(self._version_numbers(), reverse=True):
            path = self._version_path(version)
            if storage.exists(self.spark, f"{path}/{_SCHEMA_FILE}"):
                return path
        return None

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.current_path() is not None

    def read(self) -> DataFrame:
        """Read the current version. Later writes do not affect the returned DataFrame."""
        path = self.current_path()
        if path is None:
            raise FileNotFoundError(f"nothing has been published to {self.folder}")
        return self._read_version(path)

    def notes(self) -> dict:
        """Return the current version's metadata, or an empty dict if there is none."""
        path = self.current_path()
        return self._notes_at(path) if path else {}

    def is_amended(self) -> bool:
        """Return whether reads must merge deltas with the base snapshot."""
        return "amends" in self.notes()

    def replace(self, rows: DataFrame, metadata: Mapping | None = None) -> DataFrame:
        """Overwrite the table with ``rows`` and return the stored data."""
        with self.replacing(rows, metadata) as stored_df:
            return stored_df

    @contextmanager
    def replacing(
        self, rows: DataFrame, metadata: Mapping | None = None
    ) -> Iterator[DataFrame]:
        """Write ``rows``, yield the stored data, and commit unless the block raises."""
        path = self._version_path(max(self._version_numbers(), default=0) + 1)
        self._write_files(path, rows)
        yield self._read_files(path, rows.schema)
        if metadata:
            storage.write_text(
                self.spark, f"{path}/{_NOTES_FILE}", json.dumps(metadata)
            )
        storage.write_text(self.spark, f"{path}/{_SCHEMA_FILE}", rows.schema.json())

    @contextmanager
    def amending(self, rows: DataFrame, key: str) -> Iterator[DataFrame]:
        """Upsert ``rows`` by ``key`` as a delta version, and commit unless the block raises.

        Yields the full table with the upsert applied.
        """
        base, *deltas = versions = self._layers()
        base_size, *delta_sizes = (
            storage.get_size_bytes(self.spark, self._at(name)) for name in versions
        )
        if sum(delta_sizes) > MAX_AMENDED_SHARE * base_size:
            self.replace(self.read())
        elif len(deltas) >= MAX_AMENDMENTS:
            delta_dfs = [
                self._read_files(self._at(name), rows.schema) for name in deltas
            ]
            self.replace(_newest(delta_dfs, key), {"amends": [base], "key": key})
        metadata = {"amends": self._layers(), "key": key}
        with self.replacing(rows, metadata) as stored_df:
            yield self._amended(stored_df, metadata)

    def last_amendment(self) -> tuple[DataFrame, DataFrame]:
        """Return the table as it was before the current delta, and the rows in that delta.

        If the current version is a full snapshot, return its rows and an empty DataFrame.
        """
        *prior_paths, path = map(self._at, self._layers())
        prior_df = self._read_version(prior_paths[-1] if prior_paths else path)
        return prior_df, (
            self._read_files(path, prior_df.schema)
            if prior_paths
            else prior_df.limit(0)
        )

    def _read_version(self, path: str) -> DataFrame:
        schema = json.loads(storage.read_text(self.spark, f"{path}/{_SCHEMA_FILE}"))
        rows = self._read_files(path, StructType.fromJson(schema))
        metadata = self._notes_at(path)
        return self._amended(rows, metadata) if "amends" in metadata else rows

    def _amended(self, rows: DataFrame, metadata: Mapping) -> DataFrame:
        key = metadata["key"]
        base_df, *delta_dfs = (
            self._read_files(self._at(name), rows.schema) for name in metadata["amends"]
        )
        upserted_keys = reduce(
            DataFrame.union, (df.select(key) for df in (*delta_dfs, rows))
        )
        unchanged_df = join_with_prefilter(base_df, upserted_keys, key, "left_anti")
        return _newest([*delta_dfs, rows], key).unionByName(unchanged_df)

    def _layers(self) -> list[str]:
        """Return the version names of the base snapshot and its deltas, oldest first."""
        return [*self.notes().get("amends", []), self.current_path().rpartition("/")[2]]

    def _notes_at(self, path: str) -> dict:
        metadata_path = f"{path}/{_NOTES_FILE}"
        has_metadata = storage.exists(self.spark, metadata_path)
        return (
            json.loads(storage.read_text(self.spark, metadata_path))
            if has_metadata
            else {}
        )

    def _at(self, name: str) -> str:
        return f"{self.folder}/{name}"

    def _version_numbers(self) -> list[int]:
        matches = map(_VERSION.fullmatch, storage.list_folder(self.spark, self.folder))
        return [int(match[1]) for match in matches if match]

    def _version_path(self, version: int) -> str:
        return f"{self.folder}/v{version:06d}"

    def _write_files(self, path: str, rows: DataFrame) -> None:
        rows.write.parquet(path)

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(path)


class CsvExport(Table):
    """A versioned table of CSV part files. Sort order is preserved across files by file name."""

    def _write_files(self, path: str, rows: DataFrame) -> None:
        # Limit rows per file: multiline CSV is not splittable, so one task reads each whole file.
        max_records = get_size_limit(self.spark, SLICE_ROWS)
        rows.write.options(**_CSV_OPTIONS, maxRecordsPerFile=max_records).csv(path)

    def _read_files(self, path: str, schema: StructType) -> DataFrame:
        # Spark also reads "" as null unless nullValue is a sentinel that matches no field.
        reader = self.spark.read.options(
            **_CSV_OPTIONS, multiLine=True, nullValue=uuid.uuid4().hex
        )
        return reader.schema(schema).csv(path)


def _newest(dfs: list[DataFrame], key: str) -> DataFrame:
    """Merge ``dfs``, keeping each key's row from the last DataFrame that contains it."""
    if len(dfs) == 1:
        return dfs[0]
    indexed_dfs = (df.withColumn("_part", F.lit(index)) for index, df in enumerate(dfs))
    return latest_per_key(
        reduce(DataFrame.unionByName, indexed_dfs), [key], ["_part"]
    ).drop("_part")
