"""Validate delivered ledger CSV lines and parse the valid ones into typed transactions.

Spark's CSV reader repairs stray quotes and does not report why a record is malformed. Senders
need a rejection reason, so lines are read as text and parsed with column expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeassay.functions.numeric import count_non_null, parse_decimal
from tradeassay.functions.text import parse_iso_date
from tradeassay.operators.latest import latest_per_key
from tradeassay.operators.lookup import Lookup
from tradeassay.operators.running import with_running_totals
from tradeassay.operators.staging import materialize
from tradeassay.schemas import TRANSACTIONS

HEADER_START = "Transaction_ID,"
REQUIRED_FIELDS = 6
# Deduplication order: the version of a transaction with the highest values is current.
VERSION_ORDER = ("received_at", "line_id")

# A field is either quoted, with inner quotes doubled, or contains no quotes or commas. The
# possessive quantifiers keep matching linear on long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"]*+)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G("?)((?:(?<=")(?:[^"]++|"")*+|[^,"]*+))\1,'

_PARSERS = {
    "string": lambda text: text,
    "date": parse_iso_date,
    "double": parse_decimal,
    "integer": lambda text: F.when(text == "0", 0).when(text == "1", 1),
}
# Rejection reason by type when a non-empty field fails to parse, in order of precedence.
_TYPE_ERROR_REASONS = {
    "date": "bad_date",
    "double": "bad_number",
    "integer": "bad_label",
}


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file, or a folder of them, as raw text lines with file metadata.

    ``received_at`` is the file's modification time. ``line_id`` is sequential across files in
    path order, even when Spark splits a file into several blocks.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS block_start",
            "monotonically_increasing_id() AS position",
            "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
            "_metadata.file_modification_time AS received_at",
            "value AS line_text",
        )
    )
    block_keys = ["file_path", "block_start"]
    block_stats = lines.groupBy(*block_keys).agg(
        F.count("*").alias("n"), F.min("position").alias("first")
    )
    offsets = with_running_totals(
        block_stats, [], block_keys, {"last_id": F.col("n")}
    ).selectExpr(*block_keys, "last_id - n + 1 - first AS shift")
    lines_with_offsets = Lookup.staged(offsets, block_keys).attach(
        lines, spread_by="position"
    )
    return lines_with_offsets.selectExpr(
        "position + shift AS line_id", "file_name", "received_at", "line_text"
    )


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate each line and set its ``status`` to skipped, valid or rejected.

    Valid lines get the twelve typed transaction columns. Only rejected lines get a ``reason``
    and keep their ``line_text``. Materialize the result before filtering it, or predicate
    pushdown will cause every line to be parsed twice.
    """
    field_types = {field.name: field.dataType.typeName() for field in TRANSACTIONS}
    raw_names = [f"raw_{name}" for name in field_types]
    raw_cols = {
        name: F.expr(f"""nullif(replace(get(fields, {index}), '""', '"'), '')""")
        for index, name in enumerate(raw_names)
    }
    typed_cols = {
        name: _PARSERS[field_types[name]](F.col(f"raw_{name}")) for name in field_types
    }

    text = F.col("line_text")
    outcome = (
        F.when(text.isNull() | (text == "") | text.startswith(HEADER_START), "skipped")
        .when(~F.array_size("fields").eqNullSafe(len(raw_names)), "bad_shape")
        .when(
            count_non_null(raw_names[:REQUIRED_FIELDS]) < REQUIRED_FIELDS,
            "missing_field",
        )
    )
    for type_name, reason in _TYPE_ERROR_REASONS.items():
        for name in (name for name in field_types if field_types[name] == type_name):
            outcome = outcome.when(
                F.expr(f"{name} IS NULL AND raw_{name} IS NOT NULL"), reason
            )

    is_rejected = F.col("outcome") != "skipped"
    return (
        lines.withColumn("fields", _split_record(text))
        .withColumns(raw_cols)
        .withColumns(typed_cols)
        .withColumn("outcome", outcome)
        .select(
            "line_id",
            "file_name",
            "received_at",
            F.coalesce(
                F.when(is_rejected, "rejected"), "outcome", F.lit("valid")
            ).alias("status"),
            F.when(is_rejected, F.col("outcome")).alias("reason"),
            F.when(is_rejected, text).alias("line_text"),
            *field_types,
        )
    )


def _split_record(text: Column) -> Column:
    """Split a CSV record into fields without outer quotes; return null if quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(text, F.lit(",")), F.lit(_FIELD_CONTENT_PATTERN), 2
    )
    return F.when(~text.contains('"'), F.split(text, ",")).when(
        text.rlike(_RECORD_PATTERN), fields
    )


def get_valid_lines(checked_lines: DataFrame) -> DataFrame:
    """Return each valid line as a transaction with its ``line_id`` and ``received_at``."""
    return checked_lines.filter("status = 'valid'").select(
        *TRANSACTIONS.names, "line_id", "received_at"
    )


def get_latest_versions(checked_lines: DataFrame) -> DataFrame:
    """Return the latest valid line for each transaction, ignoring any later invalid lines."""
    return latest_per_key(
        get_valid_lines(checked_lines), ["transaction_id"], VERSION_ORDER
    )


def get_delivered_transactions(checked_lines: DataFrame) -> DataFrame:
    """Return each transaction's latest valid version with only the ``TRANSACTIONS`` columns."""
    return get_latest_versions(checked_lines).select(*TRANSACTIONS.names)


def get_rejected_lines(checked_lines: DataFrame) -> DataFrame:
    """Return the distinct rejected lines with their original text and rejection reason."""
    rejected = checked_lines.filter("status = 'rejected'")
    return rejected.select("line_id", "file_name", "reason", "line_text").distinct()


def file_counts(checked_lines: DataFrame) -> DataFrame:
    """Count the distinct skipped, valid and rejected lines in each file."""
    counts = (
        F.count_if(F.col("status") == status).alias(f"n_{status}")
        for status in ("skipped", "valid", "rejected")
    )
    distinct_lines = checked_lines.select("line_id", "file_name", "status").distinct()
    return distinct_lines.groupBy("file_name").agg(*counts)
