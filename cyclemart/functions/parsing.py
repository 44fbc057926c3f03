"""Parse timestamps, amounts and booleans from raw strings. Invalid values become null.

Spark's casts accept more than the feed formats allow (``2025``, ``2025-3-4``, time zone names, tab
padding), so values are validated with a regex and the cast is used only for conversion.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    convert_timezone,
    lit,
    lower,
    rtrim,
    substring,
    when,
    year,
)

from cyclemart.functions.columns import ColumnOrName, as_column
from cyclemart.functions.dates import timestamp_ntz_literal
from cyclemart.functions.money import MONEY_TYPE

# Boolean values accepted from the feeds, in lowercase.
TRUE_VALUES = ("true", "t", "1", "yes", "y")
FALSE_VALUES = ("false", "f", "0", "no", "n")

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d:\d\d(?:\.\d{1,6})?"
_UTC_OFFSET_PATTERN = r"[+-]\d\d:\d\d"

# The cast validates numeric syntax itself, but takes unbounded time on a very large exponent.
_CASTABLE_NUMBER_PATTERN = r"[-+.0-9]++(?:[eE][+-]?0*\d{1,4})?"
# Values the cast rejects that evaluate to 0: zero with any exponent, or any number with a very large negative one.
_SCIENTIFIC_ZERO_PATTERN = (
    r"[+-]?(?=\.?\d)(?:0*+\.?0*+[eE][+-]?|\d*+\.?\d*+[eE]-0*+\d{4})\d+"
)


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^ *+{pattern} *\z")


def _parse_utc_timestamp(text: Column) -> Column:
    """Parse ``text`` as a UTC timestamp. An offset can shift the result one year outside the four-digit range."""
    parsed = text.try_cast("timestamp_ntz")
    converted = convert_timezone(substring(rtrim(text), -6, 6), lit("UTC"), parsed)
    is_utc = _matches_pattern(text, f"{_DATE_PATTERN}(?:{_TIME_PATTERN}Z?)?")
    has_offset = _matches_pattern(
        text, _DATE_PATTERN + _TIME_PATTERN + _UTC_OFFSET_PATTERN
    )
    return when(is_utc, parsed).when(has_offset, converted)


def parse_time(text: ColumnOrName) -> Column:
    """Parse an ISO date or timestamp in years 1 to 9999 as a UTC ``timestamp_ntz``. Assume UTC if there is no offset."""
    timestamp = _parse_utc_timestamp(as_column(text))
    return when(
        timestamp.between(
            timestamp_ntz_literal(datetime.min), timestamp_ntz_literal(datetime.max)
        ),
        timestamp,
    )


def is_readable_time(text: ColumnOrName) -> Column:
    """Return whether ``parse_time`` would succeed; never null. Use in filters, where Spark would otherwise parse three times."""
    return coalesce(
        ~year(_parse_utc_timestamp(as_column(text))).isin(-1, 0, 10_000), lit(False)
    )


def parse_amount(text: ColumnOrName) -> Column:
    """Parse a decimal with an optional exponent, rounding half away from zero to nine decimal places."""
    text = as_column(text)
    return coalesce(
        when(
            _matches_pattern(text, _CASTABLE_NUMBER_PATTERN), text.try_cast(MONEY_TYPE)
        ),
        when(_matches_pattern(text, _SCIENTIFIC_ZERO_PATTERN), 0),
    )


def parse_flag(text: ColumnOrName) -> Column:
    """Parse an accepted boolean value, ignoring case. The feed formats do not allow padding, so padded values become null."""
    lowercased = lower(text)
    return when(lowercased.isin(*FALSE_VALUES), False).when(
        lowercased.isin(*TRUE_VALUES), True
    )
