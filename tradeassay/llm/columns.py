"""Text column expressions and helpers for isolating input columns from intermediate columns."""

from __future__ import annotations

import string
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once per row.

    An expression referenced directly inside a lambda is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` in a generator so Spark does not inline it into downstream expressions.

    With an ordinary column, predicate pushdown re-evaluates the expression for every reference.
    """
    return F.explode_outer(F.array(value))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace, returning an empty array for null."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column | str) -> Column:
    """Lower-case ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def shingle_hashes(words: Column, size: int) -> Column:
    """Return the XXH64 of each space-joined ``size``-word shingle, in order and with duplicates.

    Input shorter than ``size`` words produces one shingle, and empty input produces none.
    """

    def hash_shingles(tokens: Column) -> Column:
        def hash_shingle_at(start: Column) -> Column:
            return F.xxhash64(
                F.concat_ws(" ", *(F.get(tokens, start + k) for k in range(size)))
            )

        starts = F.sequence(F.lit(0), F.greatest(F.size(tokens) - size, F.lit(0)))
        return F.when(
            F.size(tokens) > 0, F.transform(starts, hash_shingle_at)
        ).otherwise(empty_hash_array())

    return let(words, hash_shingles)


def empty_hash_array() -> Column:
    """Return an empty array of 64-bit hashes."""
    return F.array().cast("array<bigint>")


def hex64(value: Column | str) -> Column:
    """Format a 64-bit long as 16 lower-case hexadecimal digits."""
    return F.lower(F.lpad(F.hex(value), 16, "0"))


def input_split_salt() -> Column:
    """Return the partition id as a salt for joins by document.

    Duplicate rows differ only in the partition they are read from.
    """
    return F.spark_partition_id()


def pack_input_columns(rows: DataFrame, **temp_cols: Column) -> DataFrame:
    """Add ``temp_cols``, packing input columns into a ``carried`` struct to avoid name clashes."""
    return rows.select(F.struct("*").alias("carried"), *_alias_columns(temp_cols))


def restore_input_columns(rows: DataFrame, **output_cols: Column) -> DataFrame:
    """Undo ``pack_input_columns`` and add ``output_cols``, replacing same-named inputs in place."""
    names = rows.schema["carried"].dataType.names
    input_cols = {
        name.lower() if name.lower() in output_cols else name: F.col("carried")[name]
        for name in names
    }
    return rows.select(*_alias_columns(input_cols | output_cols))


def with_struct_fields(rows: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of ``struct_col`` to ``rows`` as top-level columns."""
    packed = pack_input_columns(rows, result=struct_col)
    names = packed.schema["result"].dataType.names
    return restore_input_columns(
        packed, **{name: F.col("result")[name] for name in names}
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
