"""Numeric parsing and monetary aggregation.

Malformed text becomes null and a sum that overflows raises an error, whether or not the session
runs in ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.schema import MONEY_TYPE

# Fast path: most values have no sign, space or exponent, and these two patterns match them several times faster.
_ONLY_DIGITS = r"\A\d+\z"
_ONLY_DIGITS_AND_POINTS = r"\A[0-9.]+\z"
_INTEGER = r"\A\s*+(?<sign>[+-]?)(?=[0-9.])(?<whole>[0-9]*+)(?:\.[0-9]*+)?\s*+\z"
_MANTISSA = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)"
# A cast would expand '1e-999999999' digit by digit, so values with exponents over five digits are never cast.
_DECIMAL = rf"\A\s*+[+-]?{_MANTISSA}(?:[eE][+-]?0*[0-9]{{1,5}})?\s*+\z"
_NEAR_ZERO = rf"\A\s*+[+-]?(?:(?![0.]*+[1-9]){_MANTISSA}[eE][+-]?|{_MANTISSA}[eE]-0*+[0-9]{{5}})[0-9]++\s*+\z"

_MONEY_LIMIT = 10**16


def parse_integer(text: Column, sql_type: str) -> Column:
    """Parse an ``int`` or ``bigint``, truncating any fractional part: ``'12.7'`` is 12 and ``'.5'`` is 0.

    Surrounding ASCII whitespace is ignored. Scientific notation and out-of-range values return null.
    """
    truncated = F.regexp_replace(text, _INTEGER, "${sign}0${whole}")
    return (
        F.when(text.rlike(_ONLY_DIGITS), text)
        .when(text.rlike(_INTEGER), truncated)
        .try_cast(sql_type)
    )


def parse_amount(text: Column, sql_type: str) -> Column:
    """Parse a decimal of scale 2, rounding half away from zero: ``'1.005'`` is 1.01 and ``'1e3'`` is 1000.00.

    Surrounding ASCII whitespace is ignored. Malformed and out-of-range values return null.
    """
    castable = (
        F.when(text.rlike(_ONLY_DIGITS_AND_POINTS), text)
        .when(text.rlike(_NEAR_ZERO), "0")
        .when(text.rlike(_DECIMAL), text)
    )
    return castable.try_cast(sql_type)


def as_money(amount: Column) -> Column:
    """Cast a sum to the money type of the rollup columns, failing the job on overflow."""
    overflow_error = F.raise_error(F.lit(f"A sum of money does not fit {MONEY_TYPE}"))
    return F.when(F.abs(amount) >= _MONEY_LIMIT, overflow_error).otherwise(
        amount.cast(MONEY_TYPE)
    )


def money_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts in a group, returning null if there are none."""
    return as_money(F.sum(amount))


def sum_or_zero(value: Column | str) -> Column:
    """Sum the non-null values in a group, returning 0 if there are none."""
    return F.coalesce(F.sum(value), F.lit(0))


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return the quotient as a double, or null if the denominator is 0 or null."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def floor_div(count: Column, divisor: Column | int) -> Column:
    """Compute ``floor(count / divisor)`` for a non-negative count using exact integer arithmetic."""
    return F.call_function("div", count, F.lit(divisor))


def ceil_div(count: Column, divisor: int) -> Column:
    """Compute ``ceil(count / divisor)`` for a non-negative count using exact integer arithmetic."""
    return floor_div(count + (divisor - 1), divisor)
