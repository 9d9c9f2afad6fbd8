"""Shuffle billions of small integer records as compressed batches (parcels) instead of rows.

For each input block, a task emits one parcel per group. Spark shuffles and groups the parcels, and
the reducer decodes them back into columns, so each record costs only a few bytes of disk. When
there are so many groups that a block has few records for each, parcels first pass through
intermediate shuffle stages (relays) that merge and repartition the records for a range of groups.
This keeps parcels large at any corpus size.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.llm.arrays import find_run_bounds
from tradeassay.llm.columns import null_to_empty
from tradeassay.llm.tasks import blocks, map_partitions, release_memory
from tradeassay.operators.shipping import ship_library
from tradeassay.operators.staging import materialize
from tradeassay.session import session_settings

SCHEMA = "group long, lane long, records binary"
# Bytes of input text per shuffle group, and per block processed by a map task.
GROUP_TEXT_BYTES = 4 * 2**20
SENDER_TEXT_BYTES = 4 * 2**20
# Maximum number of buckets that one block is split into.
FAN_OUT = 2048

_ARROW_PARCEL_SCHEMA = pa.schema(
    {"group": pa.int64(), "lane": pa.int64(), "records": pa.binary()}
)
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records of 64-bit integers to groups numbered 0 to ``n_groups - 1``.

    If a group's records need not be co-located, set ``salted`` to mitigate skew: records beyond
    the group's share get additional salt values (``lane``) and so go to other tasks.
    """

    n_groups: int
    salted: bool = False
    fan_out: int = FAN_OUT

    def pack(self, group_ids: np.ndarray, columns: Iterable[np.ndarray]) -> pa.Table:
        """Encode records as parcels. Compression is best when the first column is ascending."""
        bucket_width, *_ = self._spans()
        return self._pack(
            group_ids,
            list(columns),
            bucket_width,
            math.ceil(self.n_groups / bucket_width),
            0,
        )

    def deliver(
        self,
        parcels: DataFrame,
        reduce_fn: Callable[[int, np.ndarray], pa.Table],
        schema: str = SCHEMA,
        to_all: bool = False,
    ) -> DataFrame:
        """Shuffle the parcels and call ``reduce_fn(group_id, columns)`` per group and lane.

        With ``to_all``, it is also called for empty groups.
        """
        spark = parcels.sparkSession
        bucket_widths = self._spans()
        ship_library(spark)
        for width, next_width in zip(bucket_widths, bucket_widths[1:]):
            salted_df = parcels.withColumn(
                "relay", F.pmod(F.xxhash64("records"), F.lit(width))
            )
            relay_udf = _wrap_table_function(
                partial(self._relay, next_width, width // next_width)
            )
            parcels = salted_df.groupBy("group", "lane", "relay").applyInArrow(
                relay_udf, SCHEMA
            )
        if to_all:
            parcels = parcels.union(
                spark.range(self.n_groups).selectExpr("id", "0", "NULL")
            )
        reduce_udf = _wrap_table_function(
            lambda table: reduce_fn(table["group"][0].as_py(), unpack_records(table))
        )
        return parcels.groupBy("group", "lane").applyInArrow(reduce_udf, schema)

    def _spans(self) -> list[int]:
        """Return the number of groups per bucket at each shuffle stage."""
        n_stages = 1
        while self.fan_out**n_stages < self.n_groups:
            n_stages += 1
        return [
            math.ceil(self.n_groups ** (1 / n_stages)) ** remaining
            for remaining in reversed(range(n_stages))
        ]

    def _relay(self, bucket_width: int, n_buckets: int, parcels: pa.Table) -> pa.Table:
        *columns, group_ids = unpack_records(parcels.sort_by("records"))
        return self._pack(
            group_ids, columns, bucket_width, n_buckets, parcels["lane"][0].as_py()
        )

    def _pack(
        self,
        group_ids: np.ndarray,
        columns: list[np.ndarray],
        bucket_width: int,
        n_buckets: int,
        lane: int,
    ) -> pa.Table:
        bucket_ids = (group_ids // bucket_width).astype(
            np.min_scalar_type(self.n_groups // bucket_width)
        )
        order = np.argsort(bucket_ids, kind="stable")
        columns = columns + [group_ids] * (bucket_width > 1)
        matrix = np.empty((len(columns), len(order)), np.int64)
        for row, column in zip(matrix, columns):
            row[:] = column[order]
        bucket_ids = bucket_ids[order]
        compress = zstandard.ZstdCompressor(level=1).compress
        max_records = (
            math.ceil(1.5 * len(order) / n_buckets) if self.salted else len(order)
        )
        bounds = find_run_bounds(bucket_ids).tolist()
        rows = []
        for run_start, run_end in zip(bounds, bounds[1:]):
            for salt, start in enumerate(
                range(run_start, run_end, max_records), lane * self.fan_out
            ):
                records = compress(
                    _encode_byte_planes(
                        matrix[:, start : min(start + max_records, run_end)]
                    )
                )
                rows.append(
                    {
                        "group": int(bucket_ids[run_start]),
                        "lane": salt,
                        "records": records,
                    }
                )
        return pa.Table.from_pylist(rows, _ARROW_PARCEL_SCHEMA)


def unpack_records(parcels: pa.Table) -> np.ndarray:
    """Decode parcels into an ``(n_columns, n_records)`` array, or ``(0, 0)`` if there are none."""
    decompress = zstandard.ZstdDecompressor().decompress
    parts = []
    for parcel in parcels["records"].drop_null():
        data = np.frombuffer(decompress(parcel.as_buffer()), np.uint8)
        part = (
            data[1:]
            .reshape(data[0], 8, -1)
            .transpose(0, 2, 1)
            .copy()
            .view(np.int64)[..., 0]
        )
        np.cumsum(part[0], out=part[0])
        parts.append(part)
    return np.hstack(parts) if parts else np.empty((0, 0), np.int64)


def estimate_group_count(docs: DataFrame, text_bytes: int = GROUP_TEXT_BYTES) -> int:
    """Return a group count that targets ``text_bytes`` of text per group and keeps cores busy."""
    total_bytes = (
        docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0]
        or 0
    )
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(
        math.ceil(total_bytes / text_bytes),
        min(n_partitions, 1 + 32 * total_bytes // text_bytes),
    )


def text_variant(docs: DataFrame) -> Column:
    """Return a hash column that distinguishes different texts with the same ``doc_id``.

    If ids are unique it is zero, which compresses away in a parcel. The check reads only the ids.
    """
    duplicate_ids = (
        docs.select("doc_id").dropna().groupBy("doc_id").count().filter("count > 1")
    )
    return (
        F.lit(0).cast("long")
        if duplicate_ids.isEmpty()
        else F.xxhash64(null_to_empty("text"))
    )


def map_text_blocks(
    docs: DataFrame,
    map_fn: Callable[..., pa.Table],
    *numeric_cols: str,
    text_bytes: int = SENDER_TEXT_BYTES,
) -> DataFrame:
    """Build parcels by applying ``map_fn`` to each block of ids, texts and ``numeric_cols``.

    Rows with a null id are dropped. Partitions are sorted by id and ``numeric_cols``, so a
    retried task emits identical parcels.
    """

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch["text"], text_bytes):
                doc_ids = batch["doc_id"][block].to_numpy()
                texts = batch["text"][block]
                numeric_arrays = (
                    batch[name][block].to_numpy() for name in numeric_cols
                )
                yield from map_fn(doc_ids, texts, *numeric_arrays).to_batches()

    valid_df = docs.select(F.col("doc_id").cast("long"), "text", *numeric_cols).filter(
        "doc_id IS NOT NULL"
    )
    return map_partitions(
        valid_df.sortWithinPartitions("doc_id", *numeric_cols),
        process_partition,
        SCHEMA,
    )


def settle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the shuffle files used to build them."""
    with session_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(rows)


def _encode_byte_planes(records: np.ndarray) -> bytes:
    """Encode the column count, then each column's byte planes. Column 0 is delta-encoded."""
    records = records.copy()
    records[0, 1:] = np.diff(records[0])
    planes = records.view(np.uint8).reshape(len(records), -1, 8).transpose(0, 2, 1)
    return bytes([len(records)]) + np.ascontiguousarray(planes).tobytes()


def _wrap_table_function(function: Callable) -> Callable[[pa.Table], pa.Table]:
    """Wrap ``function`` in a typed signature, from which Spark infers how to call it."""

    def apply_to_group(table: pa.Table) -> pa.Table:
        result = function(table)
        release_memory()
        return result

    return apply_to_group
