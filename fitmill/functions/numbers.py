"""Missing value checks, safe division and strict number parsing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StringType

INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?\z"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: Column | str) -> Column:
    """Return whether the value is neither NaN nor infinite, or null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(as_column(value).cast("double")) < math.inf


def finite_or_null(value: Column | str) -> Column:
    """Cast the value to double, replacing NaN and infinities with null."""
    return F.when(is_finite(value), as_column(value).cast("double"))


def is_missing(value: Column | str, data_type: DataType) -> Column:
    """Return true for null, NaN and empty strings. Infinities and whitespace-only strings are not missing."""
    value = as_column(value)
    if isinstance(data_type, StringType):
        return value.isNull() | (value == "")
    if isinstance(data_type, (DoubleType, FloatType)):
        return value.isNull() | F.isnan(value)
    return value.isNull()


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, returning 0 for a zero denominator or null input, as is conventional for classification metrics."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def population_std(count: Column, total: Column, sum_squares: Column) -> Column:
    """Compute the population standard deviation from a count, sum and sum of squares; null if the count is 0."""
    variance = F.try_divide(sum_squares, count) - F.pow(F.try_divide(total, count), 2)
    return F.when(count > 0, F.sqrt(F.greatest(variance, F.lit(0.0))))


def parse_number(text: Column, data_type: DataType) -> Column:
    """Parse a plain ASCII decimal string as ``data_type``, returning null if it is malformed or out of range.

    Stricter than a cast, which also accepts surrounding whitespace, ``1d``, ``NaN`` and ``Infinity``.
    """
    if isinstance(data_type, IntegralType):
        return F.when(text.rlike(INTEGER_PATTERN), text.try_cast(data_type))
    number = text.try_cast(data_type)
    return F.when(text.rlike(DECIMAL_PATTERN) & is_finite(number), number)
