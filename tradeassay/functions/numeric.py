"""Null-aware arithmetic expressions that never raise, regardless of the session's ANSI mode."""

from __future__ import annotations

import operator
import sys
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_SUMMATION_TOLERANCE = 1e-14
_DECIMAL_PATTERN = r"\A[+-]?+(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?+[0-9]++)?+\z"


def sum_columns(terms: Iterable[Column]) -> Column:
    """Sum ``terms`` from left to right, returning null if any term is null."""
    return reduce(operator.add, terms)


def count_non_null(columns: Sequence[str]) -> Column:
    """Count the non-null values across ``columns`` in each row."""
    return sum_columns(F.isnotnull(name).cast("int") for name in columns)


def mean_non_null(columns: Sequence[str]) -> Column:
    """Return the row-wise mean of the non-null ``columns``, or null if all are null."""
    non_null_sum = sum_columns(F.coalesce(name, F.lit(0.0)) for name in columns)
    return F.try_divide(non_null_sum, count_non_null(columns))


def clamp_upper(value: Column, upper: float) -> Column:
    """Clamp ``value`` to at most ``upper``. Unlike ``least``, this preserves nulls."""
    return F.when(value > upper, float(upper)).otherwise(value)


def clamp_lower(value: Column, lower: float) -> Column:
    """Clamp ``value`` to at least ``lower``, preserving nulls."""
    return F.when(value < lower, float(lower)).otherwise(value)


def clamp(value: Column, lower: float = 0.0, upper: float = 1.0) -> Column:
    """Clamp ``value`` to ``[lower, upper]``, preserving nulls."""
    clamped = F.when(value < lower, float(lower)).when(value > upper, float(upper))
    return clamped.otherwise(value)


def round_score(score: Column) -> Column:
    """Round to four decimal places, avoiding the per-row decimal conversion in ``round``."""
    return F.floor(score * 1e4 + 0.5) / 1e4


def round_mean(mean: Column) -> Column:
    """Round a mean of decimal values to two places, with ties rounded away from zero.

    Such means are often exact ties, and floating-point summation can leave them slightly too low,
    depending on row order.
    """
    return F.round(mean * (1 + _SUMMATION_TOLERANCE), 2)


def log1p_amount(amount_col: str) -> Column:
    """Return ``ln(1 + amount)``, treating negative amounts as zero."""
    return F.log1p(clamp_lower(F.col(amount_col), 0))


def total(amount: Column | str) -> Column:
    """Aggregate function: return the sum of the non-null amounts, or 0 if there are none."""
    return F.coalesce(F.sum(amount), F.lit(0.0))


def population_std(column: str) -> Column:
    """Aggregate function: return the population standard deviation, exactly 0 if constant."""
    return F.expr(f"if(min({column}) = max({column}), 0D, stddev_pop({column}))")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 if the denominator is zero or either is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def parse_decimal(text: Column) -> Column:
    """Parse ``text`` as a finite double, returning null if it is invalid.

    Stricter than a cast, which also accepts padding, ``NaN``, hexadecimal and type suffixes.
    """
    number = text.try_cast("double")
    return F.when(
        (F.abs(number) <= sys.float_info.max) & text.rlike(_DECIMAL_PATTERN), number
    )
