"""Screen the parties named in trade documents against a sanctions list with fuzzy matching.

Candidates are generated with the symmetric delete method. Two names within edit distance 2 can be
made equal by deleting at most two characters from each, as can their substrings at the same offset.
An equi-join on these deletion variants therefore finds every match without a cross join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.documents.fields import get_field_values, with_fields
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.staging import run_concurrently, materialize

PARTY_LABELS = ("shipper", "carrier", "beneficiary")
# A match allows one edit per CHARACTERS_PER_EDIT characters of the listed name, up to MAX_EDITS.
MAX_EDITS = 2
CHARACTERS_PER_EDIT = 5

_STRETCH, _STRIDE = 32, 16


def screen_parties(documents: DataFrame, sanction_lines: DataFrame) -> DataFrame:
    """Return the closest sanctioned name for each document and ``party`` with a fuzzy match.

    Names are compared in lower case, without punctuation and with their words sorted. Ties go to
    the lexicographically smallest name, which is returned with the first line that lists it.
    """
    party_name = F.explode(get_field_values("fields", PARTY_LABELS)).alias("name")
    mentions = with_fields(documents).select("document_id", party_name)
    mentions = mentions.select(
        "document_id", normalise_name("name").alias("party")
    ).distinct()
    mentions, sanctioned_names = run_concurrently(
        documents.sparkSession,
        lambda: materialize(mentions),
        lambda: materialize(extract_sanctioned_names(sanction_lines)),
    )
    best_match = F.min(F.struct("distance", "listed_name", "line_id")).alias("nearest")
    matches = (
        _find_fuzzy_matches(mentions.select("party").distinct(), sanctioned_names)
        .groupBy("party")
        .agg(best_match, F.count("*").alias("n_matches"))
        .select("party", "nearest.*", "n_matches")
    )
    return (
        Lookup.staged(matches, ["party"])
        .attach(mentions, "inner", spread_by="document_id")
        .select(
            "document_id", "party", "listed_name", "line_id", "distance", "n_matches"
        )
    )


def extract_sanctioned_names(sanction_lines: DataFrame) -> DataFrame:
    """Return each normalised ``listed_name`` (the second field) with its lowest ``line_id``."""
    name_field = F.regexp_extract("line_text", r'\A[^,]*+,("[^"]*+|[^,]*+)', 1)
    by_name = sanction_lines.groupBy(normalise_name(name_field).alias("listed_name"))
    return by_name.agg(F.min("line_id").alias("line_id")).filter("listed_name != ''")


def normalise_name(name: Column | str) -> Column:
    """Lower-case a name, sort its alphanumeric tokens and join them with spaces."""
    tokens = F.regexp_extract_all(F.lower(name), F.lit(r"[\p{L}\p{Nd}]+"), 0)
    return F.array_join(F.sort_array(tokens), " ")


def _find_fuzzy_matches(parties: DataFrame, listed: DataFrame) -> DataFrame:
    """Return the pairs of party and listed name within the allowed Levenshtein distance.

    Names are keyed by hash. A collision only adds a candidate pair, whose distance is then checked.
    """
    parties = parties.filter("party != ''").withColumn("party_no", F.xxhash64("party"))
    listed = listed.withColumn("listed_no", F.xxhash64("listed_name"))
    party_substrings = _stretches(
        parties, "party", "party_no", _allowed_edits(F.length("party") + MAX_EDITS)
    )
    listed_substrings = _stretches(
        listed, "listed_name", "listed_no", _allowed_edits(F.length("listed_name"))
    )
    candidates = materialize(
        _hash_deletion_variants(party_substrings, "party_no")
        .join(
            _hash_deletion_variants(
                _select_rarest_substring(listed_substrings), "listed_no"
            ).hint("shuffle_hash"),
            "remnant",
        )
        .select("party_no", "listed_no")
        .distinct()
    )
    pairs = Lookup(listed, ["listed_no"]).attach(
        candidates, "inner", spread_by="party_no"
    )
    return (
        Lookup(parties, ["party_no"])
        .attach(pairs, "inner", spread_by="listed_no")
        .withColumn("distance", F.levenshtein("party", "listed_name", MAX_EDITS))
        .filter(F.col("distance").between(0, _allowed_edits(F.length("listed_name"))))
    )


def _allowed_edits(length: Column) -> Column:
    return F.least(F.floor(length / CHARACTERS_PER_EDIT), F.lit(MAX_EDITS))


def _stretches(
    names: DataFrame, name_col: str, id_col: str, max_edits: Column
) -> DataFrame:
    offsets = F.sequence(F.lit(0), F.length(name_col) - 1, F.lit(_STRIDE))
    return (
        names.select("*", F.explode(offsets).alias("offset"))
        .withColumn("stretch", F.substring(name_col, F.col("offset") + 1, _STRETCH))
        .filter(f"offset = 0 OR length(stretch) > {_STRIDE - MAX_EDITS}")
        .select(id_col, "offset", "stretch", max_edits.alias("edits"))
    )


def _select_rarest_substring(substrings: DataFrame) -> DataFrame:
    """Keep each listed name's rarest substring, so similar long names do not skew the join."""
    eligible = substrings.filter(f"offset = 0 OR length(stretch) > {_STRIDE}")
    duplicate_counts = eligible.groupBy("offset", "stretch").count().filter("count > 1")
    return (
        Lookup.staged(duplicate_counts, ["offset", "stretch"])
        .attach(eligible, spread_by="listed_no")
        .groupBy("listed_no")
        .agg(F.min(F.struct("count", "offset", "stretch", "edits")).alias("rarest"))
        .select("listed_no", "rarest.*")
    )


def _hash_deletion_variants(substrings: DataFrame, id_col: str) -> DataFrame:
    """Hash every variant with up to ``edits`` characters deleted; position 0 means no deletion."""

    def delete_char_at(position_col: str) -> Column:
        return F.expr(
            f"left(stretch, {position_col} - 1) || substr(stretch, {position_col} + 1)"
        )

    # Repartition first: each row explodes into hundreds, so file size underestimates the work.
    n_partitions = int(substrings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        substrings.repartition(n_partitions, id_col)
        .selectExpr(
            "*", "explode(sequence(0, if(edits > 0, length(stretch), 0))) AS later"
        )
        .withColumn("stretch", delete_char_at("later"))
        .selectExpr(
            "*", "explode(sequence(0, if(edits > 1 AND later > 0, later - 1, 0))) AS at"
        )
        .select(id_col, F.xxhash64("offset", delete_char_at("at")).alias("remnant"))
    )
