"""Sanctions screening: match vendor countries against sanctioned jurisdictions.

Matching runs once per distinct spelling, not per transaction. Spellings and tokens both grow
with the data, so substring matching uses equi-joins to avoid a cross join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.text import normalise_place
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize

# Shorter tokens cause too many false positives as substrings, so they require an exact match.
MIN_PARTIAL_LENGTH = 5
# Proxy jurisdictions are identified by this substring in their name.
PROXY_MARKER = "sanctioned"


def with_sanctions_score(
    df: DataFrame,
    tokens: DataFrame,
    spread_by: str = "transaction_id",
    countries: DataFrame | None = None,
) -> DataFrame:
    """Add ``ofac_risk_score``: 100 if the vendor's country is sanctioned, else 0.

    To avoid an extra scan of ``df``, pass a smaller ``countries`` table that covers all of its
    vendor countries.
    """
    matches = _match_sanctioned_countries(
        df if countries is None else countries, tokens
    )
    lookup = Lookup.staged(
        matches.select("vendor_country", "is_built_in"), ["vendor_country"]
    )
    score = (
        F.when(F.col("is_built_in").isNull(), 0.0)
        .otherwise(100.0)
        .alias("ofac_risk_score")
    )
    return lookup.attach(df, spread_by=spread_by).select(*df.columns, score)


def find_newly_flagged_vendors(ledger: DataFrame, tokens: DataFrame) -> DataFrame:
    """Aggregate transactions flagged only by the published list, by vendor and normalised country."""
    new_matches = (
        _match_sanctioned_countries(ledger, tokens)
        .filter("NOT is_built_in")
        .drop("is_built_in")
    )
    flagged = Lookup.staged(new_matches, ["vendor_country"]).attach(ledger, "inner")
    return flagged.groupBy("vendor_id", "country_norm", "matched_token").agg(
        F.count("*").alias("n_txns"),
        F.sum("total_value_usd").alias("total_value_usd"),
        F.min("txn_date").alias("first_date"),
        F.max("txn_date").alias("last_date"),
    )


def _match_sanctioned_countries(df: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return each sanctioned ``vendor_country``, its normalised form and smallest matching token.

    ``is_built_in`` is true if the country would match without the published list.
    """
    distinct_countries = (
        df.select("vendor_country")
        .distinct()
        .select(
            "vendor_country",
            F.monotonically_increasing_id().alias("spelling_id"),
            normalise_place("vendor_country").alias("country_norm"),
        )
    )
    spellings, tokens = run_concurrently(
        df.sparkSession,
        lambda: materialize(distinct_countries),
        lambda: materialize(tokens),
    )
    matches = (
        _generate_candidate_tokens(spellings, tokens)
        .join(tokens, "token")
        .groupBy("spelling_id")
        .agg(
            F.min("token").alias("matched_token"),
            F.bool_or("built_in").alias("built_in"),
        )
    )
    is_proxy = F.col("country_norm").contains(PROXY_MARKER)
    return (
        spellings.join(matches, "spelling_id", "left")
        .filter(is_proxy | F.col("matched_token").isNotNull())
        .withColumn("is_built_in", is_proxy | F.col("built_in"))
        .drop("spelling_id", "built_in")
    )


def _generate_candidate_tokens(spellings: DataFrame, tokens: DataFrame) -> DataFrame:
    """Return candidate join keys: full names and substrings matching a token's prefix and length.

    Each position yields at most one substring per distinct token length, regardless of how
    many tokens share the prefix.
    """
    max_length = max(
        tokens.agg(F.max(F.length("token"))).first()[0] or 0, MIN_PARTIAL_LENGTH
    )
    prefix_index = (
        tokens.selectExpr(
            f"left(token, {MIN_PARTIAL_LENGTH}) AS head", "length(token) AS size"
        )
        .filter(F.col("size") >= MIN_PARTIAL_LENGTH)
        .distinct()
    )
    ngram_pattern = F.lit(f"(?s)(?=(.{{{MIN_PARTIAL_LENGTH},{max_length}}})).")
    ngrams = F.explode(F.regexp_extract_all("country_norm", ngram_pattern, 1))
    substrings = (
        spellings.select("spelling_id", ngrams.alias("stretch"))
        .join(
            prefix_index, F.substring("stretch", 1, MIN_PARTIAL_LENGTH) == F.col("head")
        )
        .selectExpr("spelling_id", "left(stretch, size) AS token")
    )
    return substrings.unionByName(
        spellings.selectExpr("spelling_id", "country_norm AS token")
    )
