"""Numeric helpers that handle null, NaN, infinity and numeric strings. *Finite* means not null, NaN or infinite."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    concat_ws,
    floor,
    forall,
    greatest,
    isnan,
    least,
    lit,
    log2,
    when,
)

from ridecast.functions.columns import all_of, as_column

_MAX_DOUBLE = sys.float_info.max
# Every double of at least this magnitude is an integer.
_INTEGRAL_DOUBLE_THRESHOLD = 2.0**52
# Offset that makes the base-2 logarithm positive for every nonzero double.
_EXPONENT_OFFSET = 1100

# The full JSON number grammar, and the common case with no exponent and too few digits to overflow.
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_PLAIN_NUMBER = r"-?(?:0|[1-9][0-9]{0,99}+)(?:\.[0-9]++)?"


def _in_finite_range(value: Column) -> Column:
    """Check whether the value is in the finite double range. Spark sorts NaN above infinity, so both fail."""
    return value.between(-_MAX_DOUBLE, _MAX_DOUBLE)


def is_finite(*col_names: str) -> Column:
    """Check whether all the columns are finite. Never returns null."""
    return all_of(
        column.isNotNull() & _in_finite_range(column) for column in map(col, col_names)
    )


def finite_or_null(column: Column | str) -> Column:
    """Replace non-finite values with null so that aggregates skip them."""
    value = as_column(column)
    return when(_in_finite_range(value), value)


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clamp the value to [lower, upper]. Null and NaN return null rather than a bound."""
    return when(
        value.isNotNull() & ~isnan(value),
        least(greatest(value, lit(lower)), lit(upper)),
    )


def floor_as_double(value: Column) -> Column:
    """Round down and return a double; the built-in ``floor`` saturates at the 64-bit integer limits."""
    return when(
        F.abs(value) < _INTEGRAL_DOUBLE_THRESHOLD, floor(value).cast("double")
    ).otherwise(value)


def log_bucket(value: Column, buckets_per_doubling: int) -> Column:
    """Return the value's bucket index in a logarithmic histogram.

    The index is monotonically non-decreasing. Zero maps to bucket 0, and negative values mirror positive ones.
    """
    magnitude = least(F.abs(value), lit(_MAX_DOUBLE))
    bucket = ((log2(magnitude) + _EXPONENT_OFFSET) * buckets_per_doubling).cast("int")
    return when(value > 0, bucket).when(value < 0, -bucket).when(value == 0, 0)


def json_number(text: Column) -> Column:
    """Parse a JSON number as a double, or return null if invalid. Input isn't trimmed; overflow gives infinity."""
    return when(text.rlike(rf"\A{_JSON_NUMBER}\z"), text.try_cast("double"))


def is_finite_json_number(text: Column) -> Column:
    """Check whether the string is a JSON number that fits in a double. Never returns null."""
    return finite_or_null(json_number(text)).isNotNull()


def all_finite_json_numbers(strings: Column) -> Column:
    """Check whether every element of a string array is a finite JSON number.

    Nearly all arrays contain plain decimals, so the fast path runs one regex on the joined elements and checks
    for embedded commas, which would be mistaken for separators. Other arrays fall back to a per-element check.

    The lambda also excludes the check from whole-stage code generation. That is several times faster for
    strings read from Parquet, which would otherwise be decoded again on every access.
    """
    joined = concat(array_join(strings, ",", "null"), lit(","))
    all_plain = joined.rlike(rf"\A(?:{_PLAIN_NUMBER},)*+\z") & ~concat_ws(
        "", strings
    ).contains(",")
    return all_plain | forall(strings, is_finite_json_number)
