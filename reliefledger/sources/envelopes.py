"""Parse records from the feed's JSON response envelopes.

Response bodies are parsed as variants. Unlike ``from_json``, this preserves decimal precision,
distinguishes absent fields from nulls and does not discard a page because of a non-object element.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_size,
    coalesce,
    col,
    concat,
    flatten,
    isnotnull,
    isnull,
    lit,
    map_keys,
    posexplode_outer,
    regexp_replace,
    transform,
    transform_values,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from reliefledger.schemas import STORED_NAMES
from reliefledger.session import PAGE_SETTINGS, apply_default_settings

# The envelope key for the records array, and the number of records in a full page.
RECORDS_KEY = "PublicAssistanceFundedProjectsDetails"
PAGE_SIZE = 100

# A variant stores a number as a double if it has an exponent or more than 38 digits.
_INEXACT_NUMBER_LOOKAHEAD = r"\s*+-?(?=[0-9])(?:[0-9.]++[eE]|[0-9.]{39})"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'


def parse_pages(
    pages: DataFrame, records_key: str = RECORDS_KEY, *, as_text: bool = True
) -> DataFrame:
    """Parse raw pages, adding ``problem``, ``records`` and ``record_count`` columns.

    ``problem`` is http_error, bad_json or null. ``records`` holds each record as a map from field
    name to string, and is null if the page has an error or no records array. With ``as_text=False``,
    values remain variants, which halves the parsing time.
    """
    body = col("body")
    if not as_text:
        return _parse_envelope(pages, body, records_key, "map<string,variant>")
    # Only the rare pages matching this cheap pre-check get a marker. It cannot collide: no body contains its own hash.
    marker = when(
        body.rlike(rf"[:,\[]{_INEXACT_NUMBER_LOOKAHEAD}"),
        concat(F.hex(xxhash64(body)), lit("=")),
    )
    parsed_pages = _parse_envelope(
        pages.withColumn("_mark", marker),
        _quote_inexact_numbers(body),
        records_key,
        "map<string,string>",
    )
    return parsed_pages.withColumn("records", _unquote_numbers(col("records"))).drop(
        "_mark"
    )


def count_page_records(pages: DataFrame, records_key: str = RECORDS_KEY) -> DataFrame:
    """Like ``parse_pages``, but omit ``records`` to avoid converting their values."""
    return _parse_envelope(pages, col("body"), records_key, "struct<>").drop("records")


def distinct_field_names(records: Column | str) -> Column:
    """Return the distinct top-level field names across a page's records."""
    return array_distinct(
        flatten(transform(array_compact(records), lambda record: map_keys(record)))
    )


def explode_pages(parsed_pages: DataFrame) -> DataFrame:
    """Explode pages into one row per record, with page columns, ``position`` and fields under their warehouse names.

    A page with no records produces a single row with a null ``position``.
    """
    page_columns = [
        name for name in parsed_pages.columns if name not in ("body", "records")
    ]
    records = parsed_pages.select(
        *page_columns, posexplode_outer("records").alias("position", "record")
    )
    field_exprs = [
        f"record['{feed_name}'] AS {name}" for feed_name, name in STORED_NAMES.items()
    ]
    return records.selectExpr(*page_columns, "position", *field_exprs)


def explode_records(parsed_pages: DataFrame) -> DataFrame:
    """Like ``explode_pages``, but drop the rows for empty pages.

    The filter runs after the explode because a plain ``posexplode`` makes Spark check for an empty
    array first, which parses each body a second time.
    """
    return explode_pages(parsed_pages).filter(isnotnull("position"))


def _quote_inexact_numbers(body: Column) -> Column:
    """Quote numbers, at any depth, that would lose precision as a variant, prefixing them with the page's marker."""
    prefix_pattern = rf'\G((?:{_JSON_STRING}|[^":,\[]++|[:,\[](?!{_INEXACT_NUMBER_LOOKAHEAD}))*+[:,\[]\s*+)'
    replacement = concat(lit('$1"'), "_mark", lit('$2"'))
    quoted = regexp_replace(
        body, lit(rf"{prefix_pattern}({_JSON_NUMBER})(?=\s*+[,\]}}])"), replacement
    )
    return when(isnull("_mark"), body).otherwise(quoted)


def _unquote_numbers(records: Column) -> Column:
    """Restore marked numbers to their original literals, in both top-level and nested field values."""
    marker_pattern = concat(lit('"?'), "_mark", lit('([^"]+)"?'))

    def unquote_record(record: Column) -> Column:
        return transform_values(
            record, lambda _, text: regexp_replace(text, marker_pattern, "$1")
        )

    return when(isnull("_mark"), records).otherwise(transform(records, unquote_record))


def _parse_envelope(
    pages: DataFrame, body: Column, records_key: str, record_type: str
) -> DataFrame:
    apply_default_settings(pages.sparkSession, PAGE_SETTINGS)

    # The parser ignores anything after the first JSON value. To detect trailing content, parse
    # [body, checksum] as an array and verify that the second element is the checksum.
    is_http_ok = col("http_status") < 400
    checksum = xxhash64("body").cast("string")
    wrapped_body = try_parse_json(
        when(is_http_ok, concat(lit("["), body, lit(","), checksum, lit("]")))
    )
    is_fully_parsed = try_variant_get("_sealed", "$[1]", "string") == checksum
    envelope = try_variant_get(
        "_sealed", "$[0]", f"struct<`{records_key}`: array<{record_type}>>"
    )

    parsed_pages = pages.withColumn("_sealed", wrapped_body).withColumn(
        "_envelope", when(is_fully_parsed, envelope)
    )
    records = col("_envelope")[records_key]
    return parsed_pages.withColumns(
        {
            "problem": when(
                isnull("_envelope"),
                when(is_http_ok, "bad_json").otherwise("http_error"),
            ),
            "records": records,
            "record_count": coalesce(array_size(records), lit(0)),
        }
    ).drop("_sealed", "_envelope")
