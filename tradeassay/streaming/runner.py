"""Start streaming queries that checkpoint their offsets and state to the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tradeassay.session import is_local, session_settings
from tradeassay.sinks.batches import BatchTable
from tradeassay.sinks.store import Store

# State grows with the number of keys, so keep it off-heap and checkpoint it incrementally.
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


@dataclass(frozen=True)
class StreamingJob:
    """A group of running streaming queries and their main output table."""

    table: BatchTable
    queries: Sequence[StreamingQuery]

    def finish(self) -> DataFrame:
        """Wait for all queries to terminate and return the table. If one fails, stop the rest."""
        active_queries = list(self.queries)
        try:
            while active_queries:
                active_queries = [
                    query for query in active_queries if not query.awaitTermination(1)
                ]
        finally:
            for query in active_queries:
                query.stop()
        return self.table.read()


def start(
    stream: DataFrame,
    store: Store,
    name: str,
    write_batch: Callable[[DataFrame, int], object],
    output_mode: str = "append",
    every: str | None = None,
) -> StreamingQuery:
    """Start a query that passes each micro-batch to ``write_batch``, which must be idempotent.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all
    available data and stops. State settings already set on the session are not overridden.
    """
    spark = store.spark
    defaults = dict(_STATE_STORE_SETTINGS)
    if is_local(spark):
        # Stateful partitions are never coalesced, and Spark's default of 200 overloads one machine.
        defaults["spark.sql.shuffle.partitions"] = str(
            spark.sparkContext.defaultParallelism
        )
    missing_settings = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", store.progress_folder(name))
        .trigger(**trigger)
        .foreachBatch(write_batch)
    )
    with session_settings(spark, missing_settings):
        return writer.start()
