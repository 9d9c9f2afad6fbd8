"""Ready-made queries over an input folder: bills of lading and letters of credit."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradeassay.documents.cross_check import cross_check
from tradeassay.documents.extraction import IN_HOUSE_VOCABULARY, extract_facts
from tradeassay.documents.parties import screen_parties
from tradeassay.operators.staging import materialize
from tradeassay.sources.inputs import Inputs


def trade_document_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract invoice items using the in-house vocabulary.

    Unparseable values are distinguished from missing ones.
    """
    facts = extract_facts(
        Inputs(spark, data_dir)["trade_documents"], IN_HOUSE_VOCABULARY
    )
    return facts.drop("document_type", "country", "stated_date")


def trade_document_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile invoice items against the ledger and report trades without a bill of lading."""
    inputs = Inputs(spark, data_dir)
    return cross_check(
        materialize(extract_facts(inputs["trade_documents"])), inputs["ledger"]
    )


def sanctioned_party_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return shippers, carriers and beneficiaries whose names fuzzy-match a sanctioned party."""
    inputs = Inputs(spark, data_dir)
    return screen_parties(inputs["trade_documents"], inputs["sanction_lines"])
