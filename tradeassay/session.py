"""Spark session setup and library-specific configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Maximum measured table size for a broadcast join.
BROADCAST_BYTES = "spark.tradeassay.broadcastBytes"
# Maximum rows per key in one task before the key is split; also the maximum rows per CSV file.
SLICE_ROWS = "spark.tradeassay.sliceRows"

_DEFAULT_LIMITS = {BROADCAST_BYTES: 64 * 2**20, SLICE_ROWS: 250_000}

_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Scoring alone generates more classes than the default cache of 100, and streams reuse them.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # The JVM won't JIT-compile larger methods; scoring fused with a shuffle join can exceed this.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Per-session class loaders force each stream to recompile all generated code.
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str = "tradeassay",
    master: str | None = None,
    settings: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a Spark session. Resource sizing is left to ``spark-submit``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    return builder.config(map={**_SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def get_size_limit(spark: SparkSession, key: str) -> int:
    """Return the session's value for ``BROADCAST_BYTES`` or ``SLICE_ROWS``, or its default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
