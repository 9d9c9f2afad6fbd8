"""Parse country indicators from the landed JSON responses of a statistics API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.numeric import parse_decimal
from tradeassay.operators.latest import latest_per_key
from tradeassay.sources.answers import parse_responses

# Values are read as strings because the API sometimes quotes its numbers.
_RECORDS_SCHEMA = (
    "array<struct<country: struct<id: string>, date: string, value: string>>"
)


def get_latest_indicators(responses: DataFrame) -> DataFrame:
    """Return the latest non-null value and its year for each ``indicator_code`` and ``iso2``.

    Failed or malformed responses are dropped entirely and invalid records individually, so a
    missing value in the latest year falls back to an earlier year. Ties within a year are
    resolved by the most recent fetch.
    """
    records = F.try_variant_get("document", "$[1]", _RECORDS_SCHEMA)
    observations = (
        parse_responses(responses)
        # The outer explode stops Spark inferring a non-empty filter that would reparse the JSON.
        .select("*", F.posexplode_outer(records).alias("position", "record"))
        .filter(
            (F.col("record.country.id") != "")
            & F.col("record.date").rlike(r"\A[0-9]{4}\z")
        )
        .select(
            "indicator_code",
            F.col("record.country.id").alias("iso2"),
            F.col("record.date").try_cast("int").alias("value_year"),
            parse_decimal(F.trim("record.value")).alias("indicator_value"),
            "fetched_at",
            "response_id",
            (-F.col("position")).alias("earliness"),
        )
        .filter("indicator_value IS NOT NULL")
    )
    tiebreakers = ["fetched_at", "response_id", "earliness"]
    latest = latest_per_key(
        observations, ["indicator_code", "iso2"], ["value_year", *tiebreakers]
    )
    return latest.drop(*tiebreakers)
