"""Reconcile values extracted from trade documents against ledger transactions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.text import normalise_place
from tradeassay.operators.lookup import Lookup, broadcast_if_small

# Standard documentary credit tolerances: 5% on quantity, and 21 days between shipment and
# presentation. The amount tolerance allows only for rounding and bank charges.
QUANTITY_TOLERANCE = 0.05
AMOUNT_TOLERANCE = 0.01
MAX_DATE_GAP_DAYS = 21

_STATED_COLUMN_ALIASES = {
    "vendor_id": "stated_vendor_id",
    "country": "stated_country",
    "commodity": "stated_commodity",
    "volume_mt": "stated_volume_mt",
    "amount_usd": "stated_value_usd",
}
_LEDGER_COLUMNS = (
    "txn_date",
    "vendor_id",
    "vendor_country",
    "commodity",
    "volume_mt",
    "total_value_usd",
)


def cross_check(facts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return a status row per item in the stored ``facts`` and per trade with no bill of lading.

    ``mismatches`` lists fields that differ from the ledger. ``unchecked`` lists stated numeric
    fields that failed to parse or have no ledger value. ``status`` is the first that applies:

    * UNREADABLE: the document references no invoice.
    * UNKNOWN_TRANSACTION: the invoice is not in the ledger.
    * MISMATCH: at least one field differs from the ledger.
    * UNVERIFIED: a quantity or amount is unchecked, or the item has neither.
    * MATCH: every stated quantity and amount was compared, and all fields match.
    * NO_BILL_OF_LADING: no bill of lading references the ledger transaction.
    """
    # A document has one date but may cover months of trades, so check only the first item's date.
    date_gap_days = F.when(
        F.col("item_no") == 1, F.abs(F.datediff("stated_date", "txn_date"))
    )
    match_conditions = {
        "vendor": _names_match("stated_vendor_id", "vendor_id"),
        "country": _names_match("stated_country", "vendor_country"),
        "commodity": _names_match("stated_commodity", "commodity"),
        "quantity": _close("stated_volume_mt", "volume_mt", QUANTITY_TOLERANCE),
        "amount": _close("stated_value_usd", "total_value_usd", AMOUNT_TOLERANCE),
        "date": date_gap_days <= MAX_DATE_GAP_DAYS,
    }
    ledger_amount_missing = F.isnotnull("stated_value_usd") & F.isnull(
        "total_value_usd"
    )
    unchecked_conditions = {
        "quantity": F.col("volume_unreadable"),
        "amount": F.col("amount_unreadable") | ledger_amount_missing,
    }
    has_numeric_value = F.coalesce("stated_volume_mt", "stated_value_usd").isNotNull()
    status = (
        F.when(F.isnull("transaction_id"), "UNREADABLE")
        .when(F.isnull("txn_date"), "UNKNOWN_TRANSACTION")
        .when(F.isnotnull("mismatches"), "MISMATCH")
        .when(F.isnotnull("unchecked") | ~has_numeric_value, "UNVERIFIED")
        .otherwise("MATCH")
    )

    join_key = "transaction_id"
    referenced_txns_df = ledger.join(
        broadcast_if_small(facts.select(join_key).distinct()), join_key, "left_semi"
    )
    items_df = facts.withColumnsRenamed(_STATED_COLUMN_ALIASES).withColumn(
        "item", F.hash("document_id", "item_no")
    )
    compared_df = (
        Lookup.staged(referenced_txns_df.select(join_key, *_LEDGER_COLUMNS), [join_key])
        .attach(items_df, spread_by="item")
        .withColumn(
            "mismatches",
            _true_condition_names(
                {name: ~is_match for name, is_match in match_conditions.items()}
            ),
        )
        .withColumn(
            "unchecked",
            F.when(
                F.isnotnull("txn_date"), _true_condition_names(unchecked_conditions)
            ),
        )
        .withColumn("status", status)
    )
    shipped_ids_df = (
        facts.filter("document_type = 'bill_of_lading'").select(join_key).distinct()
    )
    missing_bill_df = ledger.join(
        broadcast_if_small(shipped_ids_df), join_key, "left_anti"
    )
    return compared_df.unionByName(
        missing_bill_df.withColumn("status", F.lit("NO_BILL_OF_LADING")),
        allowMissingColumns=True,
    ).select(
        "document_id",
        "item_no",
        "document_type",
        join_key,
        "vendor_id",
        "status",
        "mismatches",
        "unchecked",
        "stated_volume_mt",
        "volume_mt",
        "stated_value_usd",
        "total_value_usd",
    )


def _true_condition_names(conditions: dict[str, Column]) -> Column:
    names = F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )
    return F.nullif(names, F.lit(""))


def _names_match(stated_col: str, ledger_col: str) -> Column:
    """Compare names, checking exact equality first to skip normalisation in the common case."""
    return (F.col(stated_col) == F.col(ledger_col)) | (
        normalise_place(stated_col) == normalise_place(ledger_col)
    )


def _close(stated_col: str, ledger_col: str, tolerance: float) -> Column:
    return F.abs(F.col(stated_col) - F.col(ledger_col)) <= tolerance * F.abs(ledger_col)
