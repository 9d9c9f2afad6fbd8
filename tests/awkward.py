"""Generate a small edge-case input dataset. All names, lines and payloads are synthetic."""

from __future__ import annotations

import csv
import io
import json
import random
from pathlib import Path

from tests.support import day, make_timestamp, append_input_tables, make_trades
from tradeassay.schemas import TRANSACTIONS

COUNTRY_ROWS = [
    ("Aldoria", "AL", 1),
    ("Bel-Marré", "BM", 2),
    ("Corvia, Republic of", "CO", None),
    ("North Dask", "ND", 4),
    ("Oz", "OZ", 5),
    ("Twin Aldoria", "AL", 1),
    ("UnSanctioned Zone", "UZ", 6),
    ("Freeport", None, 7),
    ("Eastmere", "EM", 8),
    ("Idle Isles", "II", 9),
]
COMMODITY_ROWS = [
    ("Gold_Bullion", "71", "Precious", "AU", "USD/oz", 1.0),
    ("Silver_Ingot", "71", "Bullion", "AG", "USD/oz", 1.0),
    ("Copper_Cathode", "74", None, "CU", "USD/kg", 2.5),
    ("Copper_Wire", "74", None, "CU", "USD/lb", 1.0),
    ("Aluminum_Ingot", "76", "Light", None, "USD/t", 1.0),
    ("Tin_Pellet", None, None, "SN", "USD/kg", 0.0),
]
SANCTIONED_PLACES = [
    ("North Dask", True),
    ("oz", True),
    ("north-dask", False),
    (" Würmland\t", False),
]
COUNTRY_VARIANTS = [
    "",
    " aldoria ",
    "NORTH DASK\xa0",
    "North-Dask",
    "Mozambria",
    "OZ",
    "Upper WÜRMLAND",
    'The "Free" Port,\nberth 2\\',
    "eastmere-on-sea",
    "\U0001f6a2 port",
    "￮ port",
    "quay " * 500 + "Eastmere",
]

BAD_LINES = [
    None,
    "",
    "  ",
    "Transaction_ID,Date,Vendor_ID",
    'B1,2024-01-01,V1,"Aldoria,Gold_Bullion,1,1,1,1,Wire,0,',
    'B2,2024-01-01,V1,Ald"oria,Gold_Bullion,1,1,1,1,Wire,0,',
    "B3,2024-01-01,V1,Aldoria,Gold_Bullion,1,1,1,1,Wire,0",
    'B4,2024-01-01,"",Aldoria,Gold_Bullion,1,1,1,1,Wire,0,',
    "B5,2023-02-29,V1,Aldoria,Gold_Bullion,x,1,1,1,Wire,2,",
    "B6,2024-01-01,V1,Aldoria,Gold_Bullion,1,1e999,1,1,Wire,2,",
    "T00001,2024-01-01,V1,Aldoria,Gold_Bullion,1,1,1,1,Wire,yes,",
]


def csv_line(row: dict) -> str:
    """Serialise a transaction as a single CSV record."""
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\n").writerow(
        row[name] for name in TRANSACTIONS.names
    )
    return buffer.getvalue()[:-1]


def generate_edge_case_tables(seed: int = 7, n_trades: int = 600) -> dict[str, list]:
    """Generate all input tables with skewed keys.

    One vendor, one country and one commodity each account for at least a third of the trades.
    """
    rng = random.Random(seed)
    ledger = make_trades(_generate_trade(rng) for _ in range(n_trades))
    for duplicate in rng.sample(ledger, n_trades // 8):
        original = ledger[0] if rng.random() < 0.4 else rng.choice(ledger)
        for name in ("txn_date", "commodity", "volume_mt", "total_value_usd"):
            duplicate[name] = original[name]
    tables = {
        "ledger_lines": _generate_ledger_lines(rng, ledger),
        "fraud_reviews": _generate_reviews(rng, ledger),
        "spot_quotes": _generate_quotes(rng),
        "trade_responses": _generate_trade_responses(rng),
        "indicator_responses": _generate_indicator_responses(rng),
    }
    return {
        **{
            name: rows + rng.sample(rows, len(rows) // 5)
            for name, rows in tables.items()
        },
        "ledger": ledger,
        "sanction_lines": _generate_sanction_lines(),
        "countries": COUNTRY_ROWS,
        "commodities": COMMODITY_ROWS,
        "sanctioned_places": SANCTIONED_PLACES,
    }


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> Path:
    """Write each table as three files, with its rows in random order."""
    rng = random.Random(seed)
    for name, rows in generate_edge_case_tables(seed).items():
        shuffled = rng.sample(rows, len(rows))
        for part in range(3):
            append_input_tables(output_dir, **{name: shuffled[part::3]})
    return output_dir


def _maybe_edge_case(rng: random.Random, default, *edge_cases):
    return rng.choice(edge_cases) if rng.random() < 0.15 else default


def _generate_trade(rng: random.Random) -> dict:
    day_offset = rng.choice([rng.randrange(365), rng.randrange(80, 95), 84])
    commodity = rng.choice(["Gold_Bullion", rng.choice(COMMODITY_ROWS)[0]])
    spot_price = rng.uniform(90, 110)
    unit_price = (
        3.1
        if commodity == "Tin_Pellet"
        else spot_price * rng.choice([1, 1, 1, 1.07, 0.7])
    )
    total_value = rng.choice([rng.uniform(7000, 10_500), rng.lognormvariate(10, 3)])
    return {
        "txn_date": day(day_offset),
        "vendor_id": rng.choice(
            ["V0", f"V{rng.randrange(12)}", f"v{rng.randrange(150)}"]
        ),
        "vendor_country": _maybe_edge_case(
            rng,
            rng.choice(["Aldoria", rng.choice(COUNTRY_ROWS[:-1])[0]]),
            *COUNTRY_VARIANTS,
        ),
        "commodity": _maybe_edge_case(
            rng, commodity, commodity, "gold_bullion", "", "Ore `A.1`"
        ),
        "volume_mt": _maybe_edge_case(rng, rng.lognormvariate(0, 1), 0.0, -2.0),
        "market_spot_price": _maybe_edge_case(rng, spot_price, None, 0.0),
        "unit_price_usd": _maybe_edge_case(
            rng, unit_price, None, unit_price * rng.lognormvariate(0, 2)
        ),
        "total_value_usd": _maybe_edge_case(
            rng, round(total_value, 2), None, 0.0, -50.0, 7500.0, 1e4, 0.045
        ),
        "payment_method": _maybe_edge_case(rng, "Wire", None, "Unknown", "wire ", ""),
        "is_fraud": _maybe_edge_case(rng, int(unit_price < 80), None, 1),
        "fraud_type": _maybe_edge_case(rng, None, "Structuring", "structuring", ""),
        "booked_at": make_timestamp(
            24 * day_offset + rng.choice([5, 5, 191.99, 192, 900])
        ),
    }


def _generate_ledger_lines(rng: random.Random, ledger: list[dict]) -> list[tuple]:
    inserts = [
        {**_generate_trade(rng), "transaction_id": f"N{rng.randrange(150)}"}
        for _ in range(200)
    ]
    updates = [{**row, **_generate_trade(rng)} for row in rng.sample(ledger, 60)]
    lines = [*map(csv_line, inserts + updates + rng.sample(ledger, 20)), *BAD_LINES * 2]
    file_ids = [rng.randrange(6) for _ in lines]
    return [
        (line_id, f"file{file_id}.csv", make_timestamp(9000 + file_id // 2), line)
        for line_id, (file_id, line) in enumerate(zip(file_ids, lines))
    ]


def _generate_reviews(rng: random.Random, ledger: list[dict]) -> list[tuple]:
    reviews = []
    for review_id in range(400):
        row = rng.choice([ledger[5], rng.choice(ledger), rng.choice(ledger)])
        review_delay = make_timestamp(
            rng.choice([-1, 0, 0.0002, 30, 720, 720.0001])
        ) - make_timestamp(0)
        reviews.append(
            (
                review_id,
                _maybe_edge_case(rng, row["transaction_id"], "unknown"),
                rng.choice([0, 1, None]),
                rng.choice([None, "Phantom"]),
                row["booked_at"] + review_delay,
            )
        )
    return reviews


def _generate_quotes(rng: random.Random) -> list[tuple]:
    return [
        (
            quote_id,
            ticker,
            day(rng.randrange(20, 440, 7)),
            None,
            (
                None
                if ticker == "AG"
                else _maybe_edge_case(rng, rng.uniform(90, 110), None, 0.0)
            ),
            make_timestamp(rng.randrange(3)),
        )
        for quote_id, ticker in enumerate(
            rng.choices(["AU", "AU", "AG", "CU", "SN", "ZZ"], k=400)
        )
    ]


def _generate_trade_responses(rng: random.Random) -> list[tuple]:
    def generate_payload() -> str | None:
        records = [
            _maybe_edge_case(
                rng,
                {"primaryValue": rng.randrange(10**8) / 2},
                {},
                {"primaryValue": None},
            )
            for _ in range(rng.randrange(4))
        ]
        valid_json = json.dumps({"data": records})
        invalid_payloads = [
            '{"data":[{"primaryValue":"7"}]}',
            '{"data":[5]}',
            '{"data":null}',
            "[]",
            None,
        ]
        return rng.choice(
            [
                valid_json,
                valid_json,
                rng.choice([valid_json[:-1], valid_json + "}", *invalid_payloads]),
            ]
        )

    return [
        (
            response_id,
            _maybe_edge_case(rng, 842, 156),
            rng.randrange(1, 9),
            _maybe_edge_case(rng, 2023, 2022),
            _maybe_edge_case(rng, "M", "X"),
            rng.choice(["71", "74", "76", "99"]),
            make_timestamp(rng.randrange(3)),
            _maybe_edge_case(rng, 200, 206, None),
            generate_payload(),
        )
        for response_id in range(250)
    ]


def _generate_indicator_responses(rng: random.Random) -> list[tuple]:
    scales = {
        "lpi": 6,
        "gdp": 99_000,
        "governance": 3,
        "corruption": 3,
        "inflation": 70,
        "rain": 1,
    }

    def generate_payload(code: str) -> str | None:
        records = [
            {
                "country": _maybe_edge_case(
                    rng, {"id": rng.choice(COUNTRY_ROWS)[1]}, {"id": ""}, None
                ),
                "date": _maybe_edge_case(
                    rng, str(rng.randrange(2021, 2024)), "2024Q1", None
                ),
                "value": _maybe_edge_case(
                    rng,
                    rng.uniform(-0.2, 1) * scales[code],
                    None,
                    "2.5",
                    "n/a",
                    "NaN",
                    True,
                    [1],
                ),
            }
            for _ in range(8)
        ]
        valid_json = json.dumps([{"page": 1}, [*records, None, 7]])
        return _maybe_edge_case(
            rng, valid_json, valid_json[:-1], valid_json + "x", "[{},null]", "{}", None
        )

    return [
        (
            response_id,
            code,
            make_timestamp(rng.randrange(3)),
            _maybe_edge_case(rng, 200, 500),
            generate_payload(code),
        )
        for response_id, code in enumerate(list(scales) * 5)
    ]


def _generate_sanction_lines() -> list[tuple]:
    remarks = [
        "DOB 1960; Nationality:  EASTMERE ; nationality: second",
        "country: North Dask...",
        'citizen of Ria; country: far-away land."',
        "nationality: " + "x" * 60,
        "nationality: ; country: .",
        "nationality: one, country: two",
    ]
    lines = ["-," * 11 + remark for remark in remarks] + [
        None,
        "",
        "a,nationality: short",
    ]
    return list(enumerate(lines))
