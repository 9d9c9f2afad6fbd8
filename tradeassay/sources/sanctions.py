"""Extract sanctioned jurisdictions from the built-in list and a published sanctions list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.functions.text import normalise_place, strip

# Published list format: the 1-based index of the free-text remarks field, the prefixes that
# precede a jurisdiction in that field, and the maximum length of a jurisdiction name.
REMARKS_FIELD = 12
MARKERS = ("nationality:", "country:", "citizen of ")
NAME_WIDTH = 40


def read_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the published sanctions list from a text file or directory, one row per line."""
    lines = spark.read.text(path)
    return lines.selectExpr(
        "monotonically_increasing_id() AS line_id", "value AS line_text"
    )


def sanction_tokens(built_in_places: DataFrame, sanction_lines: DataFrame) -> DataFrame:
    """Return distinct normalised jurisdictions with ``built_in`` and ``in_list`` source flags."""
    # The publisher's quoting is inconsistent, so treat every comma as a delimiter.
    remarks = F.get(F.split("line_text", ",", REMARKS_FIELD + 1), REMARKS_FIELD - 1)
    mentions = (
        F.regexp_extract("remarks", f"{marker}([^;]{{0,{NAME_WIDTH}}})", 1)
        for marker in MARKERS
    )
    published_places = (
        sanction_lines.select(F.lower(remarks).alias("remarks"))
        .select(F.explode(F.array(*mentions)).alias("mention"))
        .filter("mention != ''")
        .select(F.regexp_replace(strip("mention"), r"\.+\z", "").alias("place"))
        .filter("place != ''")
        .withColumn("listed", F.lit(True))
    )
    return (
        published_places.unionByName(
            built_in_places.selectExpr("place", "false AS listed")
        )
        .groupBy(normalise_place("place").alias("token"))
        .agg(
            F.bool_or(~F.col("listed")).alias("built_in"),
            F.bool_or("listed").alias("in_list"),
        )
    )
