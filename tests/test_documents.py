"""Tests for trade document extraction, cross-checks and party screening on synthetic data."""

from __future__ import annotations

import datetime as dt
import random
import re
from collections import defaultdict

import duckdb
import pyarrow as pa
import pytest

from tests.support import (
    make_input_df,
    append_input_tables,
    make_ledger_df,
    rows_of,
    make_trades,
)
from tradeassay.documents import queries
from tradeassay.documents.cross_check import cross_check
from tradeassay.documents.extraction import IN_HOUSE_VOCABULARY, extract_facts
from tradeassay.documents.parties import screen_parties
from tradeassay.operators.staging import materialize
from tradeassay.plans.outside_checks import run_document_check
from tradeassay.sources.inputs import Inputs

BILL_OF_LADING_TEXT = """Sea Waybill
Shipper: Aldoria Metals
Vendor: V1
Invoice no.: T00000
Country of origin: ALDORIA
Cargo: gold bullion
Net weight: 1,020 kg
Shipped on board: 3 Mar 2023"""

LETTER_OF_CREDIT_TEXT = """Documentary credit, payable against a bill of lading
:21:T00000
:59:V1
:32B:USD50000,00"""


def make_documents_df(spark, texts):
    return make_input_df(spark, "trade_documents", enumerate(texts))


def extract_fact_per_value(
    spark, label: str, values, column: str, *extract_args
) -> dict:
    documents_df = make_documents_df(
        spark, (f"Invoice: T\n{label}: {value}" for value in values)
    )
    fact_rows = rows_of(
        extract_facts(documents_df, *extract_args), "document_id", column
    )
    return {value: fact for value, (_, fact) in zip(values, fact_rows, strict=True)}


def parse_fields(text: str | None) -> list[tuple[str, str]]:
    parts = (" ".join(line.split()).partition(":") for line in (text or "").split("\n"))
    return [
        (label.strip().lower(), value.strip())
        for label, _, value in parts
        if value.strip()
    ]


def sum_quantities(
    values: list[str], unit_factors: dict[str, float]
) -> tuple[float | None, bool]:
    def parse_quantity(value: str) -> float | None:
        for unit, factor in unit_factors.items():
            for number in {
                value.removeprefix(unit).strip(),
                value.removesuffix(unit).strip(),
            }:
                if number != value and re.fullmatch(
                    r"(?a)-?(\d+|\d{1,3}([, ]\d{3})+)(\.\d+)?", number
                ):
                    return float(re.sub("[, ]", "", number)) * factor
        return None

    quantities = [parse_quantity(value.lower()) for value in values]
    return (
        sum(quantities) if quantities and None not in quantities else None
    ), None in quantities


def reference_facts(document_id: int, text: str | None) -> list[tuple]:
    items: list[dict] = [defaultdict(list)]
    for label, value in parse_fields(text):
        items += [defaultdict(list)] * (label == "invoice")
        items[-1][label].append(value)
    vendor = next(
        (value for label, value in parse_fields(text) if label == "vendor"), None
    )
    rows = []
    for item_no, item in enumerate(items[1:], 1):
        tons = sum_quantities(
            item["net weight"] + item["quantity"], IN_HOUSE_VOCABULARY.tons_per_unit
        )
        dollars = sum_quantities(item["amount"], {"usd": 1, "$": 1})
        goods = [*item["goods"], None]
        totals_and_flags = (tons[0], dollars[0], tons[1], dollars[1])
        rows.append(
            (
                document_id,
                item_no,
                item["invoice"][0],
                vendor,
                goods[0],
                *totals_and_flags,
            )
        )
    return rows or [(document_id, 0, None, vendor, None, None, None, False, False)]


def reference_screening(
    documents: list[tuple], sanction_lines: list[tuple]
) -> list[tuple]:
    def normalise_name(name: str) -> str:
        return " ".join(sorted(re.findall(r"[^\W_]+", name.lower())))

    def parse_sanctioned_name(text: str) -> str:
        rest = text.partition(",")[2]
        return normalise_name(
            rest[1:].partition('"')[0] if rest[:1] == '"' else rest.partition(",")[0]
        )

    parties = [
        {"document_id": document_id, "party": normalise_name(value)}
        for document_id, text in documents
        for label, value in parse_fields(text)
        if label in ("shipper", "carrier", "beneficiary")
    ]
    names = [
        {"line_id": line_id, "name": parse_sanctioned_name(text or "")}
        for line_id, text in sanction_lines
    ]
    connection = duckdb.connect()
    connection.register("parties", pa.Table.from_pylist(parties))
    connection.register("names", pa.Table.from_pylist(names))
    # DuckDB computes edit distance in bytes, so map non-ASCII characters to unused ASCII ones.
    source_chars = "".join({char for char in str([parties, names]) if char > "z"})
    ascii_chars = "".join(map(chr, range(ord(":"), ord(":") + len(source_chars))))
    matches = connection.execute(
        """SELECT document_id, party, unnest(min({'d': d, 'n': name, 'l': line_id})),
                  count(DISTINCT name)
           FROM (SELECT *, levenshtein(translate(party, $1, $2), translate(name, $1, $2)) AS d
                 FROM parties, names WHERE party != '' AND name != '')
           WHERE d <= least(2, length(name) / 5) GROUP BY 1, 2""",
        [source_chars, ascii_chars],
    )
    return sorted(
        (doc_id, party, name, line_id, dist, n)
        for doc_id, party, dist, name, line_id, n in matches.fetchall()
    )


@pytest.mark.parametrize(
    "label, column, expected",
    [
        (
            "Weight",
            "volume_mt",
            {"2.5 MT": 2.5, "1.250,5 kg": 1.2505, "900 tons": 900, "9 crates": None},
        ),
        (
            "Amount",
            "amount_usd",
            {"US$ 1,234.50": 1234.5, "12,5 USD": 12.5, "EUR 3": None},
        ),
    ],
)
def test_parses_weights_and_amounts_in_multiple_formats(spark, label, column, expected):
    assert extract_fact_per_value(spark, label, expected, column) == pytest.approx(
        expected
    )


def test_in_house_vocabulary_requires_one_plain_number_and_one_unit(spark):
    expected = {
        "USD 50 000.00": 50_000,
        "$820": 820,
        "usd-1,000": -1000,
        "7 500$": 7500,
    }
    expected |= dict.fromkeys(
        ["12,5 USD", "$1,0000", "$5 USD", "5", "$", "$.5", "$5.", "-$5", "$٥"]
    )
    expected |= dict.fromkeys(
        ["about 5 USD", "5 USD or less", "$1e3", "$1O0", "NaN USD"]
    )
    assert (
        extract_fact_per_value(
            spark, "AMOUNT\xa0", expected, "amount_usd", IN_HOUSE_VOCABULARY
        )
        == expected
    )


def test_parses_dates_in_multiple_formats(spark):
    date_strings = [
        "2023-01-31",
        "31/01/2023",
        "31-Jan-2023",
        "January 31, 2023",
        "230131",
    ]
    expected = dict.fromkeys(date_strings, dt.date(2023, 1, 31))
    expected |= dict.fromkeys(["31/02/2023", "31 Foo 2023", "soon"])
    assert extract_fact_per_value(spark, "Date", expected, "stated_date") == expected


def test_extracts_each_item_and_aggregates_its_lines(spark):
    text = (
        "Amount: $9\r\nInvoice: A\r\nGoods: Tin\nGoods: Lead\nNet\tweight: 500 kg\nInvoice:\n"
        "Gross weight: 9 MT\nQuantity: MT 2\nInvoice: B: 2\nAmount: $1\nAmount: EUR 1\nVendor: V"
    )
    documents_df = make_input_df(
        spark, "trade_documents", [(1, text), (1, text), (2, None), (3, "Vendor: W")]
    )
    assert [
        row[:9] for row in rows_of(extract_facts(documents_df, IN_HOUSE_VOCABULARY))
    ] == [
        (1, 1, "A", "V", "Tin", 2.5, None, False, False),
        (1, 2, "B: 2", "V", None, None, None, False, True),
        (2, 0, None, None, None, None, None, False, False),
        (3, 0, None, "W", None, None, None, False, False),
    ]


def test_assigns_status_to_every_item_and_transaction_without_bill_of_lading(
    spark, any_limits
):
    mismatched_credit_text = LETTER_OF_CREDIT_TEXT.replace("50000", "80000").replace(
        ":59:V1", ":59:V9"
    )
    cases = [
        (BILL_OF_LADING_TEXT, "MATCH", None, None),
        ("terms and conditions\n" * 5000 + BILL_OF_LADING_TEXT, "MATCH", None, None),
        (LETTER_OF_CREDIT_TEXT, "MATCH", None, None),
        (f"{BILL_OF_LADING_TEXT}\nAmount: USD 50 000.00", "MATCH", None, None),
        (mismatched_credit_text, "MISMATCH", "vendor,amount", None),
        (
            BILL_OF_LADING_TEXT.replace("1,020", "600").replace("Mar", "Jun"),
            "MISMATCH",
            "quantity,date",
            None,
        ),
        (
            BILL_OF_LADING_TEXT.replace("1,020 kg", "900 tons"),
            "MISMATCH",
            "quantity",
            None,
        ),
        (
            f"{BILL_OF_LADING_TEXT}\nNet weight: 1 MT\nAmount: soon",
            "MISMATCH",
            "quantity",
            "amount",
        ),
        (BILL_OF_LADING_TEXT.replace("kg", "bundles"), "UNVERIFIED", None, "quantity"),
        (
            f"{BILL_OF_LADING_TEXT}\nAmount: EUR 9,000,000.00",
            "UNVERIFIED",
            None,
            "amount",
        ),
        (
            LETTER_OF_CREDIT_TEXT.replace("T00000", "T00001"),
            "UNVERIFIED",
            None,
            "amount",
        ),
        ("Bill of lading\nInvoice: T00000\nVendor: V1", "UNVERIFIED", None, None),
        *[
            (
                BILL_OF_LADING_TEXT.replace("T00000", "N/A"),
                "UNKNOWN_TRANSACTION",
                None,
                None,
            )
        ]
        * 50,
        ("Bill of lading\nShip", "UNREADABLE", None, None),
        (None, "UNREADABLE", None, None),
    ]
    facts_df = materialize(
        extract_facts(make_documents_df(spark, (case[0] for case in cases)))
    )
    findings_df = materialize(
        cross_check(facts_df, make_ledger_df(spark, [{}, {"total_value_usd": None}]))
    )
    assert rows_of(findings_df, "document_id", "status", "mismatches", "unchecked") == [
        (None, "NO_BILL_OF_LADING", None, None),
        *((document_id, *case[1:]) for document_id, case in enumerate(cases)),
    ]
    document_types = dict(rows_of(findings_df, "document_id", "document_type"))
    assert (document_types[1], document_types[2], document_types[len(cases) - 1]) == (
        "bill_of_lading",
        "letter_of_credit",
        None,
    )


def test_checks_each_invoice_in_a_document_independently(spark):
    bill_text = f"{BILL_OF_LADING_TEXT}\nInvoice: T00001\nWeight: 400 kg\nWeight: 600 kg\nInvoice: T00002\nWeight: 2 t"
    ledger_df = make_ledger_df(spark, [{}, {"txn_date": dt.date(2023, 9, 1)}, {}])
    findings_df = cross_check(
        materialize(extract_facts(make_documents_df(spark, [bill_text]))), ledger_df
    )
    assert rows_of(findings_df, "item_no", "status") == [
        (1, "MATCH"),
        (2, "MATCH"),
        (3, "MISMATCH"),
    ]


def test_reports_closest_sanctioned_name_once_per_document(spark):
    sanction_lines = [
        '1,"ORÉ, Tarvo",x',
        "2,Tarvo Oré",
        "3,Tarva Ore,x",
        "4,Lund",
        "5,Brixa",
        "6,--",
        "Lund",
        None,
    ]
    texts = [
        "Shipper: tarvo  ore\nCarrier: Ore-Tarvo\nBank: Lund",
        "Carrier: Lunt\nBeneficiary: Brix",
        "Shipper: &",
    ]
    matches_df = screen_parties(
        make_documents_df(spark, texts),
        make_input_df(spark, "sanction_lines", enumerate(sanction_lines)),
    )
    assert rows_of(matches_df) == [
        (0, "ore tarvo", "ore tarva", 2, 1, 2),
        (1, "brix", "brixa", 4, 1, 1),
    ]


def test_screening_finds_all_fuzzy_matches_for_any_name_length(spark, any_limits):
    rng = random.Random(24)

    def add_typos(name: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) + 1)
            name = (
                name[:pos] + rng.choice(["", "a", "ö"]) + name[pos + rng.randrange(2) :]
            )
        return name

    shared_prefix = "".join(rng.choices("abö", k=50))
    names = ["".join(rng.choices("abö", k=length)) for length in [*range(1, 70), 2500]]
    names += [
        shared_prefix + "".join(rng.choices("abö", k=length)) for length in range(30)
    ]
    documents = list(enumerate(f"Shipper: {add_typos(name)}" for name in names * 6))
    sanction_lines = list(enumerate(f"x,{name}" for name in names))
    matches_df = screen_parties(
        make_input_df(spark, "trade_documents", documents),
        make_input_df(spark, "sanction_lines", sanction_lines),
    )
    assert rows_of(matches_df) == reference_screening(documents, sanction_lines)


def test_sample_document_results_match_brute_force_reference(spark, data_root):
    inputs = Inputs(spark, data_root / "sf0.01")
    documents, sanction_lines = (
        sorted(set(rows_of(inputs[name])))
        for name in ("trade_documents", "sanction_lines")
    )
    expected = [
        pytest.approx(row)
        for document in documents
        for row in reference_facts(*document)
    ]
    assert rows_of(queries.trade_document_facts(spark, inputs.folder)) == expected
    matches = rows_of(queries.sanctioned_party_screening(spark, inputs.folder))
    assert matches and matches == reference_screening(documents, sanction_lines)


def test_no_documents_flags_every_trade_as_missing_bill_of_lading(
    spark, store, tmp_path
):
    inputs = Inputs(
        spark,
        append_input_tables(tmp_path, trade_documents=[], ledger=make_trades([{}])),
    )
    results = run_document_check(inputs, store)
    assert (
        results["document_facts"].isEmpty() and results["sanctioned_parties"].isEmpty()
    )
    assert rows_of(results["document_findings"], "status") == [("NO_BILL_OF_LADING",)]
