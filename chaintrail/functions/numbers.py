"""Exact numeric parsing and comparison.

Consecutive hash rates differ in the 18th digit or later, so doubles would hide real changes.
Spark's casts are too lenient for ingestion (they trim spaces and accept '1.5' as an integer),
and its decimal arithmetic reduces the scale once a result needs more than 38 digits of precision.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"\A-?\d++\z"
_NUMBER = r"\A-?\d++(?:\.\d++)?(?:[eE][+-]?\d++)?\z"
_BOUNDED_EXPONENT_NUMBER = r"\A-?\d++(?:\.\d++)?(?:[eE][+-]?0*\d{1,4})?\z"
# Zero with any exponent, or a number with a very large negative exponent. Casting the latter would
# compute a power of ten with as many digits as the exponent's magnitude.
_ZERO_OR_UNDERFLOW_NUMBER = (
    r"\A-?(?:0++(?:\.0++)?[eE][+-]?\d++|\d++(?:\.\d++)?[eE]-0*+\d{5,})\z"
)

_DECIMAL_SCALE_FACTOR = 10**18
# Safety margin, well above the rounding error of a ratio of doubles near 1.
_DOUBLE_MARGIN = 1e-12


def exact_integer(text: Column, sql_type: str) -> Column:
    """Parse digits with an optional minus sign as `sql_type`; null if malformed or out of range."""
    return F.when(text.rlike(_INTEGER), text.try_cast(sql_type))


def exact_decimal(text: Column, sql_type: str) -> Column:
    """Parse a decimal string as `sql_type`; null if malformed or out of range.

    Scientific notation is accepted, and excess fractional digits are rounded half up.
    """
    return F.coalesce(
        F.when(text.rlike(_BOUNDED_EXPONENT_NUMBER), text.try_cast(sql_type)),
        F.when(text.rlike(_ZERO_OR_UNDERFLOW_NUMBER), F.lit(0).cast(sql_type)),
    )


def parse_finite_double(text: Column) -> Column:
    """Parse a decimal string as a double; null if malformed or out of range."""
    value = text.try_cast("double")
    return F.when(text.rlike(_NUMBER) & (F.abs(value) < float("inf")), value)


def strip_trailing_zeros(text: Column) -> Column:
    """Strip trailing fractional zeros and any trailing point from a plain decimal string."""
    trimmed = F.rtrim(F.rtrim(text, F.lit("0")), F.lit("."))
    return F.when(text.contains("."), trimmed).otherwise(text)


def negated(value: Column) -> Column:
    """Negate an integral decimal. Unary minus would round it to 34 digits."""
    return 0 - value


def to_unscaled_decimal(value: Column) -> Column:
    """A decimal(38,18) as a whole number of 10^-18, on which arithmetic loses no digit."""
    fraction = F.pmod(value, F.lit(1)).cast("decimal(18,18)")
    unscaled_fraction = (fraction * _DECIMAL_SCALE_FACTOR).cast("decimal(18,0)")
    return F.floor(value) * _DECIMAL_SCALE_FACTOR + unscaled_fraction


def product_exceeds(value: Column, factor: int, limit: Column) -> Column:
    """Check whether `value * factor` exceeds `limit`, for non-negative integral decimals.

    A product that overflows 38 digits exceeds any limit.
    """
    return F.coalesce(F.try_multiply(value, F.lit(factor)) > limit, F.lit(True))


def exceeds_relative_tolerance(value: Column, base: Column, divisor: int) -> Column:
    """Whether two positive decimal(38,18) differ by more than one part in `parts` of `base`.

    Doubles settle the clear cases, and the costly exact arithmetic only the close ones.
    """
    excess = F.abs(value.cast("double") / base.cast("double") - 1) - 1 / divisor
    diff = to_unscaled_decimal(F.greatest(value, base)) - to_unscaled_decimal(
        F.least(value, base)
    )
    exact_result = product_exceeds(diff, divisor, to_unscaled_decimal(base))
    return F.when(F.abs(excess) > _DOUBLE_MARGIN, excess > 0).otherwise(exact_result)
