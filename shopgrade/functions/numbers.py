"""Column expressions for numeric parsing, safe division and scaling."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    nanvl,
    regexp_extract,
    try_divide,
    when,
)

from shopgrade.functions.text import PADDING

_INTEGER = rf"^{PADDING}([+-]?\d++){PADDING}\z"
_DECIMAL = rf"^{PADDING}([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){PADDING}\z"


def finite_or_null(value: Column) -> Column:
    """Return the value, or null if it is NaN or infinite.

    Modulo infinity preserves finite values and maps the rest to NaN, while evaluating `value` only once.
    """
    return nanvl(value % math.inf, lit(None))


def null_to_zero(value: Column) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def parse_decimal(text: Column) -> Column:
    """Parse a decimal string as a finite double. Return 0 for null or empty input and null for invalid input."""
    return when(
        text != "", finite_or_null(regexp_extract(text, _DECIMAL, 1).try_cast("double"))
    ).otherwise(0.0)


def parse_integer(text: Column) -> Column:
    """Parse a string as a bigint. Return 0 for null or empty input and null for invalid input, including decimals."""
    return when(
        text != "", regexp_extract(text, _INTEGER, 1).try_cast("bigint")
    ).otherwise(0)


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 when the denominator is 0 or an operand is null."""
    return null_to_zero(try_divide(numerator, denominator))


def ratio_if_positive(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 unless the denominator is positive."""
    return when(denominator > 0, try_divide(numerator, denominator)).otherwise(0.0)


def ratio_or_infinity(numerator: Column, denominator: Column) -> Column:
    """Divide, returning 0 for 0/0 and a signed infinity for any other division by zero."""
    zero_division_result = nanvl(numerator * math.inf, lit(0.0))
    return when(denominator == 0, zero_division_result).otherwise(
        try_divide(numerator, denominator)
    )


def round_half_up(value: Column, decimals: int) -> Column:
    """Round half up, first rounding to three extra decimals so that floating-point error doesn't affect ties."""
    return F.round(F.round(value, decimals + 3), decimals)


def clip(value: Column, low: float = 0.0, high: float = 1.0) -> Column:
    """Clamp a value to a range. Nulls are preserved so that a missing score never becomes a low score."""
    return when(value.isNotNull(), least(greatest(lit(low), value), lit(high)))


def min_max_scale(value: Column, worst: float, best: float) -> Column:
    """Scale linearly from 0 at `worst` to 1 at `best`, clamped to that range. `best` may be less than `worst`."""
    return clip((value - worst) / (best - worst))
