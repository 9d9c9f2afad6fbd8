"""Helpers for building small test inputs and comparing results against reference SQL."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable, Iterator, Mapping
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from tradeassay import storage
from tradeassay.crosscheck import load_crosscheck_sql
from tradeassay.schemas import INPUT_TABLES

Rows = Iterable[Mapping | tuple]

_DEFAULT_TRADE = {
    "txn_date": dt.date(2023, 3, 1),
    "vendor_id": "V1",
    "vendor_country": "Aldoria",
    "commodity": "Gold_Bullion",
    "volume_mt": 1.0,
    "market_spot_price": 100.0,
    "unit_price_usd": 100.0,
    "total_value_usd": 50_000.0,
    "payment_method": "Wire",
    "is_fraud": 0,
    "fraud_type": None,
    "booked_at": dt.datetime(2023, 3, 1, 12, tzinfo=dt.timezone.utc),
}


def day(offset: int) -> dt.date:
    """Return the date ``offset`` days after 2023-01-01."""
    return dt.date(2023, 1, 1) + dt.timedelta(days=offset)


def make_timestamp(hours: float) -> dt.datetime:
    """Return the timestamp ``hours`` hours after 2023-01-01 00:00 UTC."""
    return dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(hours=hours)


def make_trades(overrides: Iterable[Mapping]) -> list[dict]:
    """Build ledger rows with sequential IDs by applying each override to the default trade."""
    return [
        {"transaction_id": f"T{i:05d}", **_DEFAULT_TRADE, **override}
        for i, override in enumerate(overrides)
    ]


def _to_arrow_table(name: str, rows: Rows) -> pa.Table:
    schema = INPUT_TABLES[name]
    records = [
        row if isinstance(row, Mapping) else dict(zip(schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(schema))


def make_input_df(spark: SparkSession, name: str, rows: Rows) -> DataFrame:
    """Create a DataFrame from ``rows`` using the schema of the input table ``name``."""
    return spark.createDataFrame(_to_arrow_table(name, rows))


def make_ledger_df(spark: SparkSession, overrides: Iterable[Mapping]) -> DataFrame:
    """Create a ledger DataFrame from the rows built by ``make_trades``."""
    return make_input_df(spark, "ledger", make_trades(overrides))


def append_input_tables(folder: Path, **tables: Rows) -> Path:
    """Append one Parquet file to each named table in an input folder."""
    for name, rows in tables.items():
        table_dir = folder / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            _to_arrow_table(name, rows),
            table_dir / f"part-{len(list(table_dir.iterdir())):03d}.parquet",
        )
    return folder


def rows_of(result: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as plain tuples, sorted with nulls first."""
    rows = (result.select(*columns) if columns else result).collect()
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(edges: Iterable[tuple[str, str]]) -> list[set[str]]:
    """Return the connected components of an undirected graph as sets of nodes."""
    components: list[set[str]] = []
    for edge in map(set, edges):
        overlapping = [component for component in components if component & edge]
        components = [component for component in components if not component & edge] + [
            edge.union(*overlapping)
        ]
    return components


def compute_roc_auc(predictions: pd.DataFrame) -> float:
    """Return the fraction of fraud/clean pairs ranked correctly by ``probability`` (ties count as 0.5)."""
    fraud, clean = (
        predictions.probability[predictions.label == label].to_numpy()
        for label in (1, 0)
    )
    return (np.sign(np.subtract.outer(fraud, clean)).mean() + 1) / 2


class SimulatedCrash(Exception):
    """Raised to simulate an application crash."""


@contextmanager
def stop_at(path_part: str) -> Iterator[None]:
    """Fail any table write whose path contains ``path_part``, after its data files are written."""
    original_write_text = storage.write_text

    def write_or_crash(spark: SparkSession, path: str, text: str) -> None:
        if path_part in path:
            raise SimulatedCrash(path)
        original_write_text(spark, path, text)

    with mock.patch.object(storage, "write_text", write_or_crash):
        yield


def get_physical_plan(result: DataFrame) -> str:
    """Return the physical plan as a string."""
    return result._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in ``folder``."""
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        path = Path(folder) / f"{name}.parquet"
        if path.exists():
            file_pattern = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_matches_sql(
    result: DataFrame, connection: duckdb.DuckDBPyConnection, name: str
) -> None:
    """Assert that ``result`` has the same columns and rows as the reference SQL query ``name``."""
    assert_same_rows(
        result.toArrow(), pa.table(connection.sql(load_crosscheck_sql(name)))
    )


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert table equality, ignoring row order and float error caused by summation order."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_columns = [name for name in actual.column_names if name not in float_columns]
    sort_keys = [(name, "ascending") for name in exact_columns + float_columns]
    left, right = (
        t.cast(actual.schema).sort_by(sort_keys).to_pandas() for t in (actual, expected)
    )
    for name in actual.column_names:
        if name in float_columns:
            is_equal = np.isclose(
                left[name], right[name], rtol=1e-9, atol=1e-9, equal_nan=True
            )
        else:
            is_equal = (left[name] == right[name]) | (
                left[name].isna() & right[name].isna()
            )
        mismatches = list(zip(left[name][~is_equal], right[name][~is_equal]))
        assert (
            not mismatches
        ), f"{name} differs in {len(mismatches)} rows, such as {mismatches[:3]}"
