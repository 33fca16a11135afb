"""Trimming, masking and formatting of text."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from fitmill.functions.numbers import as_column

# The code points with the Unicode property White_Space.
WHITESPACE = "".join(
    map(
        chr,
        [
            *range(0x09, 0x0E),
            0x20,
            0x85,
            0xA0,
            0x1680,
            *range(0x2000, 0x200B),
            0x2028,
            0x2029,
            0x202F,
            0x205F,
            0x3000,
        ],
    )
)
# A setting is treated as a credential if its name contains one of these words.
SECRET_NAME_PATTERN = "SECRET|KEY"
MASK = "****"
# Placeholder category for missing values.
MISSING_CATEGORY = "nan"


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITESPACE))


def text_or_default(text: Column | str, default: str) -> Column:
    """Replace null or empty strings with ``default``."""
    text = as_column(text)
    return F.when(text != "", text).otherwise(default)


def to_category(value: Column | str) -> Column:
    """Cast a value to a category string, mapping missing values to their own category."""
    return text_or_default(as_column(value).cast("string"), MISSING_CATEGORY)


def is_secret(name: Column | str) -> Column:
    """Return whether a setting's name identifies it as a credential."""
    return as_column(name).rlike(SECRET_NAME_PATTERN)


def mask(secret: Column | str) -> Column:
    """Mask a secret, keeping the first and last four characters only if it is longer than eight."""
    secret = as_column(secret)
    partially_masked = F.concat(
        F.substring(secret, 1, 4), F.lit(MASK), F.substring(secret, -4, 4)
    )
    return (
        F.when(F.length(secret) > 8, partially_masked)
        .when(secret != "", MASK)
        .otherwise(secret)
    )


def format_percent(numerator: Column, denominator: Column) -> Column:
    """Format the ratio of two counts like ``20.00%``, rounding half up with exact integer arithmetic."""
    basis_points = F.call_function(
        "div", numerator * 20000 + denominator, denominator * 2
    )
    return F.format_string(
        "%d.%02d%%",
        F.call_function("div", basis_points, F.lit(100)),
        basis_points % 100,
    )
