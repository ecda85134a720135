"""Numeric parsing and aggregates that do not depend on row order."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    concat,
    length,
    lit,
    regexp_extract,
    repeat,
    rtrim,
    shiftrightunsigned,
    substring_index,
    try_divide,
    when,
    xxhash64,
)
from pyspark.sql.types import IntegralType, NumericType

_MANTISSA = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"
_EXPONENT = r"[eE][+-]?[0-9]++"
_DECIMAL_NUMBER = rf"{_MANTISSA}(?:{_EXPONENT})?"
_WHOLE_NUMBER = r"[+-]?[0-9]++(?:\.0*+)?"
_MAYBE_WHOLE_NUMBER = rf"{_MANTISSA}{_EXPONENT}|[+-]?\.0++"
_NUMBER_PARTS = r"\A *+([+-]?)([0-9]*+)\.?([0-9]*+)[eE]?([+-]?[0-9]*+)"


def _matches_with_padding(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A *+(?:{pattern}) *+\z")


def parse_number(text: Column, data_type: NumericType) -> Column:
    """Parse a decimal number, ignoring surrounding spaces. Return null for invalid input.

    Integer types accept only whole values within range, so ``1994.0`` becomes 1994 and ``1994.5``
    becomes null. A plain cast would reject the former and accept ``8d`` or ``Infinity`` as
    doubles. Values that overflow a double also become null.
    """
    if not isinstance(data_type, IntegralType):
        value = text.try_cast(data_type)
        return when(
            _matches_with_padding(text, _DECIMAL_NUMBER) & (F.abs(value) < math.inf),
            value,
        )
    digits = when(
        _matches_with_padding(text, _WHOLE_NUMBER), substring_index(text, ".", 1)
    )
    digits = digits.when(
        _matches_with_padding(text, _MAYBE_WHOLE_NUMBER),
        _expand_scientific_notation(text),
    )
    return digits.try_cast(data_type)


def _expand_scientific_notation(text: Column) -> Column:
    """Expand scientific notation to an integer string, or null if fractional or too large."""
    sign, integer_part, fractional_part, exponent = (
        regexp_extract(text, _NUMBER_PARTS, x) for x in range(1, 5)
    )
    digits = rtrim(concat(integer_part, fractional_part), lit("0"))
    decimal_position = length(integer_part) + coalesce(
        exponent.try_cast("double"), lit(0)
    )
    trailing_zeros = decimal_position - length(digits)
    padded = concat(sign, digits, repeat(lit("0"), trailing_zeros.cast("int")))
    return when(digits == "", "0").when(trailing_zeros.between(0, 19), padded)


def infer_narrowest_type(text: Column) -> Column:
    """Infer the narrowest of 'integer', 'double' and 'string' that fits a group's raw values."""
    is_integer = text.rlike(r"\A[+-]?[0-9]++\z") & text.try_cast("bigint").isNotNull()
    is_double = text.rlike(rf"\A(?:{_DECIMAL_NUMBER}|NaN)\z")
    max_type_rank = F.max(
        when(is_integer, 1).when(is_double, 2).when(text.isNotNull(), 3)
    )
    return (
        when(max_type_rank == 1, "integer")
        .when(max_type_rank == 2, "double")
        .otherwise("string")
    )


def sum_or_zero(value: Column | str) -> Column:
    """Return the sum of a group's values, or 0 if there are none."""
    return coalesce(F.sum(value), lit(0))


def weighted_mean(value: Column, weight: Column) -> Column:
    """Return the weighted mean of a group's non-null values, or null if there are none."""
    return try_divide(F.sum(value * weight), F.sum(when(value.isNotNull(), weight)))


def rounded_mean(value: Column, frequency: Column, scale: int = 2) -> Column:
    """Return a group's frequency-weighted mean, rounded half up to ``scale`` decimal places.

    The sum uses decimals because a sum of doubles depends on row order and can fall on either
    side of a rounding tie such as 8.245. Groups with values too large for the decimal type fall
    back to doubles. High-precision decimals are slow, so this takes pre-aggregated value counts
    rather than individual rows.
    """
    fits_decimal = F.abs(value) < 1e8
    decimal_value = when(fits_decimal, value.cast("decimal(24,15)"))
    double_sum = F.sum(value * frequency)
    decimal_sum = F.sum(decimal_value * frequency.cast("decimal(13,0)"))
    count = F.sum(when(value.isNotNull(), frequency))
    decimal_mean = F.round(try_divide(decimal_sum, count), scale).cast("double")
    double_mean = F.round(try_divide(double_sum, count), scale)
    return when(bool_and(fits_decimal), decimal_mean).otherwise(double_mean)


def uniform_hash(*values: Column | str) -> Column:
    """Hash ``values`` to a deterministic pseudo-random number strictly between 0 and 1."""
    return (shiftrightunsigned(xxhash64(*values), 12) + 0.5) / float(2**52)
