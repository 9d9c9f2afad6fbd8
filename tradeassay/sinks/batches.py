"""Streaming sink tables, written one numbered micro-batch at a time."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay import storage
from tradeassay.operators.latest import latest_per_key
from tradeassay.sinks.tables import Table

# Batches per part at each compaction level. A full set of parts is compacted into one part of the
# next level, which keeps read and write amplification low for long-running streams.
PART_SIZES = (1, 16, 256, 4096, 65_536)

_BATCH_NO = "_batch_no"


class BatchTable:
    """A streaming sink that appends rows, or upserts them if the table has ``keys``.

    Each batch writes only its own rows under its batch number, so write cost does not grow with
    the table and a retry overwrites the previous attempt. Reads deduplicate by key, keeping the
    row with the highest ``order`` values and breaking ties by latest batch. ``keys`` and
    ``order`` are persisted with the first batch, so readers need not supply them.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        keys: Sequence[str] = (),
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.folder = folder
        self._keys_json = json.dumps({"keys": list(keys), "order": list(order)})
        self._keys_path = f"{folder}/_keys.json"

    def write(self, rows: DataFrame, batch_no: int) -> DataFrame:
        """Write the next batch, or overwrite the last one on retry, and return its stored rows.

        Any other batch number means the checkpoint or table was lost, and raises ``ValueError``.
        """
        n_committed = sum(map(len, self._stored_spans()))
        if batch_no not in (n_committed - 1, n_committed):
            raise ValueError(
                f"{self.folder} holds {n_committed} batches and cannot take {batch_no}"
            )
        if not storage.exists(self.spark, self._keys_path):
            storage.write_text(self.spark, self._keys_path, self._keys_json)

        end = batch_no + 1
        batch_df = rows.withColumn(_BATCH_NO, F.lit(batch_no).cast("long"))
        stored_df = self._part(range(batch_no, end)).replace(batch_df)
        for source_size, target_size in zip(PART_SIZES, PART_SIZES[1:]):
            if end % target_size == 0:
                span = range(end - target_size, end)
                source_spans = [
                    range(start, start + source_size) for start in span[::source_size]
                ]
                self._part(span).replace(self._merged(source_spans))
        return stored_df.drop(_BATCH_NO)

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(self._stored_spans())

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        spans = self._stored_spans()
        if not spans:
            raise FileNotFoundError(f"no batch has been written to {self.folder}")
        return self._merged(spans).drop(_BATCH_NO)

    def _part(self, span: range) -> Table:
        return Table(self.spark, f"{self.folder}/batches-{span[0]:09d}-{span[-1]:09d}")

    def _stored_spans(self) -> list[range]:
        """Return the batch ranges of the fewest parts that cover all committed batches."""
        spans, start = [], 0
        for size in reversed(PART_SIZES):
            while self._part(span := range(start, start + size)).exists():
                spans.append(span)
                start = span.stop
        return spans

    def _merged(self, spans: Sequence[range]) -> DataFrame:
        parts = [self._part(span) for span in spans]
        reader = self.spark.read.schema(parts[-1].read().schema)
        rows = reader.parquet(*(part.current_path() for part in parts))
        key_config = json.loads(storage.read_text(self.spark, self._keys_path))
        if not key_config["keys"]:
            return rows
        return latest_per_key(
            rows, key_config["keys"], [*key_config["order"], _BATCH_NO]
        )
