"""Trade documents as lists of labelled fields."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradeassay.functions.text import WHITE_SPACE


def with_fields(documents: DataFrame) -> DataFrame:
    """Add ``fields``: the lower-cased ``label`` and the ``value`` around each line's first colon.

    White space is collapsed and trimmed, and a line without a value is no field. A tag of an
    interbank message, such as ``:21:``, gives the label ``:21``.
    """

    def field(line: Column) -> Column:
        colon = F.position(F.lit(":"), line, F.lit(2))
        label = F.trim(F.left(line, colon - 1))
        value = F.trim(F.substr(line, colon + 1))
        return F.struct(F.lower(label).alias("label"), value.alias("value"))

    lines = F.filter(F.split("document_text", "\n"), lambda line: line.contains(":"))
    tidy = F.transform(
        lines, lambda line: F.trim(F.regexp_replace(line, f"[{WHITE_SPACE}]+", " "))
    )
    fields = F.filter(F.transform(tidy, field), lambda found: found["value"] != "")
    # A one-row generator keeps later steps from splitting the text again at every mention.
    return documents.withColumn("fields", F.explode_outer(F.array(fields)))


def get_field_values(fields: Column | str, labels: Sequence[str]) -> Column:
    """The values of the fields with any of ``labels``, in order."""
    return F.filter(fields, lambda field: field["label"].isin(*labels))["value"]
