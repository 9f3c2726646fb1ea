"""Column expressions for strings."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_replace,
    translate,
    trim,
    when,
)

# Strings the feed uses for missing values. Matching is exact: 'NaN', 'null' and ' ' are regular values.
NULL_SENTINELS = ("NaT", "nan", "None", "")


def is_null_sentinel(text: Column) -> Column:
    return text.isin(*NULL_SENTINELS)


def is_blank(text: Column) -> Column:
    """Return true if the value is null or a null sentinel."""
    return coalesce(is_null_sentinel(text), lit(True))


def exceeds_length(text: Column, max_length: int) -> Column:
    """Return true if the string has more than ``max_length`` code points, or null for null input."""
    return length(text) > max_length


def normalise_title(title: Column) -> Column:
    """Lowercase ASCII letters, collapse consecutive whitespace to a single space and trim."""
    # ``lower`` is much faster than ``translate``, but would also change non-ASCII letters.
    is_ascii = octet_length(title) == length(title)
    lowered = when(is_ascii, lower(title)).otherwise(
        translate(title, ascii_uppercase, ascii_lowercase)
    )
    return trim(regexp_replace(lowered, r"[ \t\r\n]{2,}|[\t\r\n]", " "))
