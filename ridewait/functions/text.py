"""Parsing and formatting of IDs, numbers, timestamps and statistics.

Parsers are stricter than Spark's casts, which trim whitespace and accept ``NaN`` or a bare date.
They return null for malformed input and never raise.
"""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from ridewait.functions.times import MINUTE


class TextFormat(NamedTuple):
    """A validation regex and its target Spark type. In Java regexes ``\\d`` is an ASCII digit."""

    pattern: str
    data_type: str

    def parse(self, text: Column, prevalidated: Column | None = None) -> Column:
        """Cast text that fully matches the regex, skipping the check where ``prevalidated``."""
        matches = text.rlike(rf"\A(?:{self.pattern})\z")
        if prevalidated is not None:
            matches = prevalidated | matches
        return F.when(matches, text.try_cast(self.data_type))


ID = TextFormat(r"\d{1,18}", "bigint")
NUMBER = TextFormat(r"-?\d++(?:\.\d++)?(?:[eE][-+]?\d++)?", "double")
# The regex checks the format; the cast rejects invalid dates and times of day.
TIME = TextFormat(r"(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", "timestamp_ntz")

_SEPARATOR_POSITION = len("yyyy-MM-dd") + 1


def parse_timestamp(text: Column, separator: str = " ") -> Column:
    """Parse ``yyyy-MM-dd`` and ``HH:mm:ss`` joined by one ``separator``; null if invalid."""
    if separator == " ":
        return TIME.parse(text)
    has_separator = F.substring(text, _SEPARATOR_POSITION, 1) == separator
    return F.when(
        has_separator, TIME.parse(F.overlay(text, F.lit(" "), _SEPARATOR_POSITION))
    )


def format_timestamp(ts: Column, separator: str = " ") -> Column:
    """Format a whole-second timestamp; the inverse of :func:`parse_timestamp`."""
    text = ts.cast("string")
    return text if separator == " " else F.replace(text, F.lit(" "), F.lit(separator))


def format_wait(wait: Column) -> Column:
    """Format a wait time in seconds, omitting the decimal part for whole numbers."""
    floored = F.floor(wait)
    return F.when(wait == floored, floored.cast("string")).otherwise(
        wait.cast("string")
    )


def encode_stats(count: Column, mean: Column, p90: Column) -> Column:
    """``count,mean,p90`` as the front end reads it, such as ``3,120.0,168.0``.

    Mean and p90 are rounded half up to six decimals and keep at least one.
    """
    rounded = (value.cast("decimal(18,6)").cast("string") for value in (mean, p90))
    trimmed = (F.regexp_replace(text, "0{1,5}$", "") for text in rounded)
    return F.concat_ws(",", count.cast("string"), *trimmed)


def serving_key(bucket: Column, period: int = MINUTE) -> Column:
    """Build the serving store key for a time bucket, e.g. ``60b-42``."""
    return F.concat(F.lit(f"{period}b-"), bucket.cast("string"))
