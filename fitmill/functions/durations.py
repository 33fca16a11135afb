"""Parse, split and format durations given in seconds."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from fitmill.functions.numbers import parse_number

MAX_DURATION_SECONDS = 1e12


def parse_seconds(text: Column | str) -> Column:
    """Parse a string as seconds, returning 0 for non-numeric, negative or implausibly large values."""
    seconds = parse_number(F.trim(text), DoubleType())
    return F.when((seconds > 0) & (seconds <= MAX_DURATION_SECONDS), seconds).otherwise(
        0.0
    )


def split_duration(seconds: Column) -> tuple[Column, Column, Column]:
    """Split a duration into whole hours (not wrapped at 24), whole minutes and remaining fractional seconds."""
    whole_seconds = F.floor(seconds)
    return (
        F.floor(whole_seconds / 3600),
        F.floor(whole_seconds % 3600 / 60).cast("int"),
        seconds % 60,
    )


def format_duration(seconds: Column) -> Column:
    """Format a duration as ``H:MM:SS``, truncating fractional seconds."""
    hours, minutes, remaining_seconds = split_duration(seconds)
    return F.format_string("%d:%02d:%02d", hours, minutes, F.floor(remaining_seconds))


def duration_words(
    seconds: Column, units: tuple[str, str, str] = ("h", "min", "s")
) -> Column:
    """Format a duration like ``1 h 0 min 8.6 s``, omitting leading components that are zero."""
    seconds = F.round(seconds, 1)
    hours, minutes, remaining_seconds = split_duration(seconds)
    hour_unit, minute_unit, second_unit = (F.lit(unit) for unit in units)
    return F.concat_ws(
        " ",
        F.when(seconds >= 3600, F.format_string("%d %s", hours, hour_unit)),
        F.when(seconds >= 60, F.format_string("%d %s", minutes, minute_unit)),
        F.format_string("%.1f %s", remaining_seconds, second_unit),
    )
