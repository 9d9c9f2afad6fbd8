"""Parse landed JSON API responses, which may include errors, timeouts and truncated payloads."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Without this, Spark rejects any document with a duplicate key. There is no per-call option.
_ALLOW_DUPLICATE_KEYS = "spark.sql.variant.allowDuplicateKeys"


def parse_responses(responses: DataFrame) -> DataFrame:
    """Return HTTP 200 responses with the payload as a ``document`` variant, null if invalid JSON.

    Spark stops parsing after the first complete value, so the payload is wrapped in an array
    ending in a random sentinel to detect trailing content. As a side effect, this allows
    duplicate JSON keys for the whole session; the last value is kept.
    """
    responses.sparkSession.conf.set(_ALLOW_DUPLICATE_KEYS, "true")
    sentinel = uuid.uuid4().hex
    framed = F.try_parse_json(F.concat(F.lit("["), "payload", F.lit(f',"{sentinel}"]')))
    is_valid = F.try_variant_get("framed", "$[1]", "string") == sentinel
    return (
        responses.filter("http_status = 200")
        .withColumn("framed", framed)
        .withColumn(
            "document", F.when(is_valid, F.try_variant_get("framed", "$[0]", "variant"))
        )
        .drop("payload", "framed")
    )
