"""Parse the feed's string fields into typed values.

Spark's casts accept input that should be invalid in the feed, such as a bare year for a timestamp.
Values are therefore validated with a regex, and the cast is used only for conversion. Leading and
trailing spaces are ignored.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, timestamp_add, unix_micros, when

INTEGER_PATTERN = r"\A *[+-]?[0-9]+ *\z"
DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"

_DATE_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?"
_OFFSET_PATTERN = r"[+-][0-9]{2}(?::?[0-9]{2})?"
UTC_TIME_PATTERN = rf"\A *{_DATE_PATTERN}(?:[T ]{_TIME_PATTERN}Z?)? *\z"
OFFSET_TIME_PATTERN = rf"\A *{_DATE_PATTERN}[T ]{_TIME_PATTERN}{_OFFSET_PATTERN} *\z"


def parse_integer(text: Column) -> Column:
    """Parse an optionally signed 64-bit integer. Return null for invalid or out-of-range input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def parse_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date or timestamp as a TIMESTAMP_NTZ in UTC. Return null for invalid input.

    Values without a time zone are assumed to be UTC. Values with an offset are converted via epoch
    microseconds, because a direct cast to TIMESTAMP_NTZ would drop the offset instead of applying it.
    """
    epoch_micros = unix_micros(text.try_cast("timestamp_ltz"))
    offset_adjusted = timestamp_add(
        "MICROSECOND", epoch_micros, expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    )
    parsed_utc = when(text.rlike(UTC_TIME_PATTERN), text.try_cast("timestamp_ntz"))
    return parsed_utc.when(text.rlike(OFFSET_TIME_PATTERN), offset_adjusted)


def is_decimal_number(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def parse_amount(text: Column) -> Column:
    """Parse a decimal amount and round it to cents, half away from zero.

    Malformed and null input returns 0. Only a value too large for the column returns null, so
    validation can distinguish an overflow from a missing amount.
    """
    # The decimal cast fails on extreme exponents such as 0e50 or 1e-999999999, even when the value is near zero.
    is_nearly_zero = F.abs(text.try_cast("double")) < 0.001
    should_cast = is_decimal_number(text) & ~is_nearly_zero
    return when(should_cast, text.try_cast("decimal(18,2)")).otherwise(0)
