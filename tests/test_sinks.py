"""Tests for atomic table writes and lossless export round trips."""

from __future__ import annotations

from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from tests.support import day, rows_of
from tradeassay.sinks import batches, tables

TEXTS = [
    None,
    "",
    " pad\t",
    'a,"b"',
    '""',
    "back\\",
    "two\nlines",
    "\r",
    "#",
    "\U0001f6a2",
    "null",
]


def test_export_round_trip_preserves_rows(spark, store):
    rows = [(text, day(n), n / 3 if n else None, text) for n, text in enumerate(TEXTS)]
    df = spark.createDataFrame(
        rows, "head string, day date, figure double, tail string"
    )
    assert rows_of(store.export("report").replace(df)) == rows_of(df)


def test_large_export_is_split_into_files_preserving_order(spark, store, tiny_limits):
    export = store.export("report")
    assert rows_of(export.replace(spark.range(0, 50, 1, 1))) == [
        (n,) for n in range(50)
    ]
    files = [
        file.read_text().split()
        for file in sorted(Path(export.current_path()).glob("*.csv"))
    ]
    assert files == [
        ["id", *map(str, range(50)[start : start + 20])] for start in (0, 20, 40)
    ]


def test_empty_export_includes_header(spark, store):
    export = store.export("report")
    assert export.replace(spark.range(0).selectExpr("id", "'' AS note")).isEmpty()
    assert [file.read_text() for file in Path(export.current_path()).glob("*.csv")] == [
        "id,note\n"
    ]


def test_failed_write_preserves_existing_rows(spark, store):
    table = store.table("numbers")
    table.replace(spark.range(2))
    with pytest.raises(PySparkException, match="lost"):
        table.replace(
            spark.range(9).selectExpr("if(id = 8, raise_error('lost'), id) AS id")
        )
    assert rows_of(table.read()) == [(0,), (1,)]
    assert rows_of(table.replace(table.read().selectExpr("id + 5 AS id"))) == [
        (5,),
        (6,),
    ]


@pytest.mark.parametrize("share, most_files", [(1000, 4), (0, 2)])
def test_upserts_replace_rows_by_key_and_are_compacted(
    spark, store, monkeypatch, share, most_files
):
    monkeypatch.setattr(tables, "MAX_AMENDMENTS", 3)
    monkeypatch.setattr(tables, "MAX_AMENDED_SHARE", share)
    table = store.table("stock")
    expected = dict.fromkeys(range(4), -1)
    table.replace(spark.range(0, 4, 1, 1).selectExpr("id", "-1 AS step"))
    for step, key in enumerate([1, 9, 1, 2, 9]):
        before = sorted(expected.items())
        expected[key] = step
        updates = spark.range(key, key + 1, 1, 1).selectExpr("id", f"{step} AS step")
        with table.amending(updates, "id") as merged:
            assert rows_of(table.read()) == before
        assert dict(rows_of(merged)) == dict(rows_of(table.read())) == expected
        assert tuple(map(rows_of, table.last_amendment())) == (before, [(key, step)])
        assert (
            len({Path(file).parent for file in table.read().inputFiles()}) <= most_files
        )


def test_reading_unpublished_table_raises(store):
    for table in (store.table("nothing"), store.live_table("nothing")):
        with pytest.raises(FileNotFoundError):
            table.read()


def test_retried_batch_overwrites_previous_attempt(spark, store):
    table = store.live_table("log")
    for batch_no, start in [(0, 0), (1, 5), (1, 7)]:
        table.write(spark.range(start, start + 1), batch_no)
    assert rows_of(table.read()) == [(0,), (7,)]


@pytest.mark.parametrize("batch_no", [0, 3])
def test_out_of_sequence_batch_is_rejected(spark, store, batch_no):
    table = store.live_table("log")
    for prior_batch_no in (0, 1):
        table.write(spark.range(1), prior_batch_no)
    with pytest.raises(ValueError, match="holds 2 batches"):
        table.write(spark.range(1), batch_no)


def test_compaction_keeps_latest_row_per_key(spark, store, monkeypatch):
    monkeypatch.setattr(batches, "PART_SIZES", (1, 2, 4))
    table = store.live_table("versions", ["key"], ["version"])
    writes = [
        (0, "a", 5),
        (1, "b", 1),
        (1, "b", 1),
        (2, "a", 4),
        (3, "b", 2),
        (4, "c", 0),
    ]
    for batch_no, *row in writes:
        table.write(
            spark.createDataFrame([row], "key string, version int").coalesce(1),
            batch_no,
        )
    store.register_views()
    assert rows_of(spark.table("live_versions")) == [("a", 5), ("b", 2), ("c", 0)]
    assert len(table.read().inputFiles()) == 2
