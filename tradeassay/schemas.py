"""Explicit schemas for the input and published tables. Schema inference is never used."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tradeassay.policy import ALL_SCORES


def _schema(*base_schemas: StructType, **columns: str) -> StructType:
    schema = StructType([field for base in base_schemas for field in base])
    for name, type_name in columns.items():
        schema.add(name, type_name)
    return schema


TRANSACTIONS = _schema(
    transaction_id="string",
    txn_date="date",
    vendor_id="string",
    vendor_country="string",
    commodity="string",
    volume_mt="double",
    market_spot_price="double",
    unit_price_usd="double",
    total_value_usd="double",
    payment_method="string",
    is_fraud="integer",
    fraud_type="string",
)

_SCORES_AND_TIER = _schema(**dict.fromkeys(ALL_SCORES, "double"), risk_tier="string")
RISK_SCORES = _schema(_schema(transaction_id="string"), _SCORES_AND_TIER)
SCORED_LEDGER = _schema(TRANSACTIONS, _SCORES_AND_TIER)

INPUT_TABLES = {
    "ledger": _schema(TRANSACTIONS, booked_at="timestamp"),
    "ledger_lines": _schema(
        line_id="long", file_name="string", received_at="timestamp", line_text="string"
    ),
    "fraud_reviews": _schema(
        review_id="long",
        transaction_id="string",
        is_fraud="integer",
        fraud_type="string",
        reviewed_at="timestamp",
    ),
    "spot_quotes": _schema(
        quote_id="long",
        ticker="string",
        price_date="date",
        open_price="double",
        close_price="double",
        fetched_at="timestamp",
    ),
    "trade_responses": _schema(
        response_id="long",
        reporter_code="integer",
        partner_code="long",
        trade_year="integer",
        flow_code="string",
        hs_chapter="string",
        fetched_at="timestamp",
        http_status="integer",
        payload="string",
    ),
    "indicator_responses": _schema(
        response_id="long",
        indicator_code="string",
        fetched_at="timestamp",
        http_status="integer",
        payload="string",
    ),
    "sanction_lines": _schema(line_id="long", line_text="string"),
    "trade_documents": _schema(document_id="long", document_text="string"),
    "countries": _schema(country="string", iso2="string", m49_code="long"),
    "commodities": _schema(
        commodity="string",
        hs_chapter="string",
        hs_description="string",
        ticker="string",
        price_unit="string",
        factor="double",
    ),
    "sanctioned_places": _schema(place="string", short_list="boolean"),
}


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the ``schema`` columns in order; raise ValueError if any are missing or mistyped."""
    actual_types = {field.name: field.dataType for field in df.schema}
    mismatches = [
        field.simpleString()
        for field in schema
        if actual_types.get(field.name) != field.dataType
    ]
    if mismatches:
        raise ValueError(
            f"missing or mistyped columns, expected: {', '.join(mismatches)}"
        )
    return df.select(*schema.names)
