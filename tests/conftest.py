from __future__ import annotations

import os
from pathlib import Path

import pytest

from tests.awkward import write_edge_case_tables
from tradeassay.operators.staging import CHECKPOINT_DIR, scratch_scope
from tradeassay.session import (
    BROADCAST_BYTES,
    SLICE_ROWS,
    build_session,
    session_settings,
)
from tradeassay.sinks.store import Store

SPARK_CONF = {
    "spark.sql.shuffle.partitions": "8",
    "spark.driver.memory": "8g",
    "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=768m",
}

# Lower the thresholds so small test tables exercise the code paths for large tables.
LOW_LIMITS_CONF = {
    BROADCAST_BYTES: "0",
    SLICE_ROWS: "20",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "10",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session("tradeassay-tests", "local[*]", SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get(CHECKPOINT_DIR, None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    with scratch_scope(session):
        yield session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> Path:
    return write_edge_case_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(params=["usual limits", "tiny limits"])
def any_limits(request, spark):
    """Run a test with default and low limits to cover the small- and large-table code paths."""
    with session_settings(
        spark, LOW_LIMITS_CONF if request.param == "tiny limits" else {}
    ):
        yield


@pytest.fixture
def tiny_limits(spark):
    with session_settings(spark, LOW_LIMITS_CONF):
        yield


@pytest.fixture
def store(spark, tmp_path) -> Store:
    return Store(spark, tmp_path / "store")
