"""Tests for reading CSV deliveries and external sources. All lines and payloads are synthetic."""

from __future__ import annotations

import json
import os

import pytest

from tests.awkward import csv_line
from tests.support import (
    day,
    make_input_df,
    make_timestamp,
    append_input_tables,
    make_ledger_df,
    rows_of,
    make_trades,
)
from tradeassay.schemas import TRANSACTIONS
from tradeassay.session import session_settings
from tradeassay.sources import deliveries, labels, spot_prices
from tradeassay.sources.answers import parse_responses
from tradeassay.sources.enrichment import read_tokens
from tradeassay.sources.indicators import get_latest_indicators
from tradeassay.sources.inputs import Inputs
from tradeassay.sources.trade_flows import TradeScope, build_flow_grid

GOOD_LINE = "T1,2024-01-31,V1,Aldoria,Tin,1.5,2,3,4.5e3,Wire,0,"
HEADER = "Transaction_ID,Date,Vendor_ID"
TIN = ("Tin", "80", "Tin ware", "SN", "USD/kg", 2.0)


def validate_lines(spark, texts):
    lines = [
        (line_id, "a.csv", make_timestamp(0), line)
        for line_id, line in enumerate(texts)
    ]
    return deliveries.check_lines(make_input_df(spark, "ledger_lines", lines))


def test_validation_reports_first_applicable_rejection_reason(spark):
    expected = {
        GOOD_LINE: "valid",
        GOOD_LINE + '""': "valid",
        None: "skipped",
        "": "skipped",
        HEADER: "skipped",
        " ": "bad_shape",
        GOOD_LINE + ",": "bad_shape",
        GOOD_LINE + '"open': "bad_shape",
        GOOD_LINE + '"a"b': "bad_shape",
        GOOD_LINE + 'a""b': "bad_shape",
        'T1,nonsense,"",Aldoria,Tin,x,2,3,4,Wire,7,': "missing_field",
        "T1,2024-02-30,V1,Aldoria,Tin,x,2,3,4,Wire,7,": "bad_date",
        "T1,2024-01-31,V1,Aldoria,Tin,1,2,3, 4,Wire,7,": "bad_number",
        "T1,2024-01-31,V1,Aldoria,Tin,1,,,,,1.0,": "bad_label",
    }
    outcomes = rows_of(
        validate_lines(spark, expected).selectExpr(
            "line_id", "coalesce(reason, status)"
        )
    )
    assert dict(zip(expected, (outcome for _, outcome in outcomes))) == expected


def test_csv_round_trip_preserves_records(spark):
    names = [
        " padded\t",
        'say "a,b"',
        '"',
        '""',
        ",",
        "back\\",
        "é\U0001f6a2",
        'x,"' * 20_000,
    ]
    rows = make_trades({"vendor_country": name, "fraud_type": name} for name in names)
    loaded = deliveries.get_delivered_transactions(
        validate_lines(spark, map(csv_line, rows))
    )
    assert rows_of(loaded) == [
        tuple(row[name] for name in TRANSACTIONS.names) for row in rows
    ]


def test_deduplication_keeps_last_valid_line_of_latest_file(spark, tmp_path):
    def make_line(value: float) -> str:
        return csv_line(make_trades([{"total_value_usd": value}])[0])

    files = {
        "a new+.csv": (2000, [HEADER, *map(make_line, range(60)), "T00000,broken"]),
        "b old.csv": (1000, [HEADER, make_line(-1)]),
    }
    for name, (mtime, lines) in files.items():
        (tmp_path / name).write_text("\r\n".join(lines), newline="")
        os.utime(tmp_path / name, (mtime, mtime))

    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1000"}):
        lines = deliveries.read_csv_lines(spark, str(tmp_path))
    expected_lines = [
        (name, line) for name, (_, texts) in files.items() for line in texts
    ]
    assert rows_of(lines, "line_id", "file_name", "line_text") == [
        (line_id, *line) for line_id, line in enumerate(expected_lines, 1)
    ]
    loaded = deliveries.get_delivered_transactions(deliveries.check_lines(lines))
    assert rows_of(loaded, "total_value_usd") == [(59.0,)]


def test_reads_ledger_from_csv(spark, tmp_path):
    (tmp_path / "ledger.csv").write_text(f"{HEADER}\n{GOOD_LINE}\n")
    ledger = Inputs(spark, tmp_path)["ledger"]
    assert rows_of(ledger, "transaction_id", "total_value_usd") == [("T1", 4500.0)]


def test_inputs_ignore_files_added_during_job(spark, tmp_path):
    inputs = Inputs(
        spark, append_input_tables(tmp_path, sanctioned_places=[("Oz", True)])
    )
    before = rows_of(inputs["sanctioned_places"])
    append_input_tables(tmp_path, sanctioned_places=[("Ria", True)])
    assert rows_of(inputs["sanctioned_places"]) == before


def test_missing_required_table_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="ledger.parquet"):
        Inputs(spark, tmp_path)["ledger"]


def test_sanctions_list_is_optional_and_can_be_read_from_text_file(spark, tmp_path):
    inputs = Inputs(
        spark, append_input_tables(tmp_path, sanctioned_places=[("North Dask", True)])
    )
    assert rows_of(read_tokens(inputs)) == [("north_dask", True, False)]

    remarks = [
        "Nationality: NORTH-DASK; nationality: later",
        "citizen of Far Ria..; country: .",
    ]
    (tmp_path / "sanction_list.txt").write_text(
        "\n".join("-," * 11 + text for text in remarks)
    )
    tokens = read_tokens(Inputs(spark, tmp_path))
    assert rows_of(tokens) == [("far_ria", False, True), ("north_dask", True, True)]


def test_payload_must_be_single_complete_json_document(spark):
    expected = {' {"a": 1} ': '{"a":1}', "[1,2]": "[1,2]"}
    expected |= dict.fromkeys(['{"a":1', '{"a":1}}', "[1],[2]", "[1]x", "", None])
    rows = [
        (index, "lpi", make_timestamp(0), 200, payload)
        for index, payload in enumerate(expected)
    ]
    parsed = parse_responses(make_input_df(spark, "indicator_responses", rows))
    documents = rows_of(parsed.selectExpr("response_id", "to_json(document)"))
    assert documents == list(enumerate(expected.values()))


def test_parsing_allows_duplicate_keys_and_rejects_spoofed_end_sentinel(spark):
    # The second payload of each source is intentionally malformed.
    indicator_json = (
        '[{"p":1,"p":2},[{"country":{"id":"AL"},"date":"2023","value":0,"value":%d}]]'
    )
    flow_json = '{"count":1,"count":1,"data":[{"primaryValue":%d}]}'
    sentinel = ',"end of document"'
    indicators, flows = (
        enumerate([text % 3, text % 9 + sentinel])
        for text in (indicator_json, flow_json)
    )
    responses = [
        (n, "lpi", make_timestamp(n), 200, payload) for n, payload in indicators
    ]
    latest = get_latest_indicators(
        make_input_df(spark, "indicator_responses", responses)
    )
    assert rows_of(latest) == [("lpi", "AL", 2023, 3)]

    responses = [
        (n, 842, 1, 2023, "M", "80", make_timestamp(n), 200, payload)
        for n, payload in flows
    ]
    grid = build_flow_grid(
        make_input_df(spark, "trade_responses", responses),
        make_input_df(spark, "countries", [("Aldoria", "AL", 1)]),
        make_input_df(spark, "commodities", [TIN]),
    )
    assert rows_of(grid, "trade_value_usd") == [(3,)]


def test_file_counts_ignore_redelivered_lines(spark):
    valid_line = csv_line(make_trades([{}])[0])
    texts = [
        ("a", "Transaction_ID,Date"),
        ("a", valid_line),
        ("a", valid_line),
        ("a", "torn"),
        ("b", "torn"),
    ]
    lines = [
        (line_id, file, make_timestamp(0), text)
        for line_id, (file, text) in enumerate(texts)
    ]
    counts = deliveries.file_counts(
        deliveries.check_lines(make_input_df(spark, "ledger_lines", lines * 2))
    )
    actual = rows_of(counts, "file_name", "n_skipped", "n_valid", "n_rejected")
    assert actual == [("a", 1, 2, 1), ("b", 0, 0, 1)]


def test_missing_indicator_value_falls_back_to_earlier_year(spark):
    def make_response(response_id, status, *observations):
        records = [
            {"country": {"id": "AL"}, "date": year, "value": x}
            for year, x in observations
        ]
        return (
            response_id,
            "lpi",
            make_timestamp(response_id),
            status,
            json.dumps([{}, records]),
        )

    responses = [
        make_response(1, 200, ("2022", 1.0)),
        make_response(2, 200, ("2023", None), ("2022", "2.5"), ("2022", 9.0)),
        make_response(3, 200, ("2023", "n/a"), ("2021", 4.0)),
        make_response(4, 500, ("2023", 5.0)),
    ]
    latest = get_latest_indicators(
        make_input_df(spark, "indicator_responses", responses)
    )
    assert rows_of(latest) == [("lpi", "AL", 2022, 2.5)]


def test_flow_grid_uses_only_latest_valid_response_in_scope(spark):
    def make_response(response_id, flow, *values):
        payload = json.dumps({"data": [{"primaryValue": value} for value in values]})
        return (
            response_id,
            5,
            1,
            2020,
            flow,
            "80",
            make_timestamp(response_id),
            200,
            payload,
        )

    responses = [
        make_response(1, "X", 1),
        make_response(2, "X", 2, None, 0.5),
        make_response(3, "X"),
        make_response(4, "M", 7),
    ]
    grid = build_flow_grid(
        make_input_df(
            spark,
            "trade_responses",
            [*responses, *responses, make_response(5, "X", "8")],
        ),
        make_input_df(
            spark,
            "countries",
            [("Aldoria", "AL", 1), ("Oz", "OZ", 2), ("Port", None, None)],
        ),
        make_input_df(spark, "commodities", [TIN]),
        TradeScope(reporter_code=5, trade_year=2020, flow_code="X"),
    )
    assert rows_of(grid, "country", "trade_value_usd", "flow") == [
        ("Aldoria", 2.5, "Export"),
        ("Oz", None, "Export"),
    ]


def test_late_arriving_older_quote_does_not_override_latest_price(spark):
    quotes = [
        (1, "SN", day(5), None, 10.0, make_timestamp(1)),
        (2, "SN", day(4), None, 99.0, make_timestamp(9)),
        (3, "SN", day(6), None, None, make_timestamp(9)),
    ]
    prices = spot_prices.get_latest_prices(
        make_input_df(spark, "spot_quotes", quotes),
        make_input_df(spark, "commodities", [TIN]),
    )
    assert rows_of(prices) == [("Tin", "USD/kg", day(5), 20.0)]


def test_reviews_fill_only_missing_labels(spark):
    ledger = make_ledger_df(spark, [{}, *[{"is_fraud": None, "fraud_type": "own"}] * 2])
    reviews = [
        (1, "T00000", 1, "ignored", make_timestamp(1)),
        (2, "T00001", 0, "overruled", make_timestamp(1)),
        (3, "T00001", 1, None, make_timestamp(1)),
        (4, "T00001", None, "undecided", make_timestamp(2)),
    ]
    assert rows_of(
        labels.fill_labels(ledger, make_input_df(spark, "fraud_reviews", reviews * 2))
    ) == [
        ("T00000", 0, None, "ledger"),
        ("T00001", 1, None, "review"),
        ("T00002", 0, "own", "default"),
    ]
