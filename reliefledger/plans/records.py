"""Cleaning and validation rules that convert feed records to project rows, shared by every load and audit."""

from __future__ import annotations

import logging
from collections.abc import Collection, Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull

from reliefledger.functions.text import exceeds_length
from reliefledger.operators import cleaning
from reliefledger.operators.conform import conform_columns, add_missing_columns
from reliefledger.operators.constraints import (
    violates_any_rule,
    null_rules,
    require_columns,
)
from reliefledger.schemas import (
    ABSENT_FIELDS,
    BIGINT,
    MONEY,
    PROJECTS,
    RECORD,
    STORED_NAMES,
    TIMESTAMP,
)

log = logging.getLogger(__name__)

AMOUNT_FIELDS = RECORD.columns_of(MONEY)
TIME_FIELDS = RECORD.columns_of(TIMESTAMP)
# A truncated hash could collide with another revision's, so its length is validated instead.
TRUNCATION_WIDTHS = {
    name: width for name, width in RECORD.widths.items() if name != "hash_value"
}


def to_stored_columns(
    landed: DataFrame, passthrough_columns: Iterable[str] = ("ingest_seq",)
) -> tuple[DataFrame, list[str]]:
    """Rename landed columns to their stored names, and drop and report those not in the project table schema."""
    records, dropped_columns = conform_columns(
        cleaning.rename_columns(landed, STORED_NAMES),
        PROJECTS,
        [*passthrough_columns, ABSENT_FIELDS],
    )
    log_skipped_fields(dropped_columns)
    return records, dropped_columns


def log_skipped_fields(field_names: list[str]) -> None:
    if field_names:
        log.warning("%s has no column for: %s", PROJECTS.name, ", ".join(field_names))


def clean_fields(records: DataFrame) -> DataFrame:
    """Cast and clean string fields that already have their stored names. Sentinels are nullified before truncation."""
    return (
        records.transform(cleaning.coerce_integers, RECORD.columns_of(BIGINT))
        .transform(cleaning.coerce_timestamps, TIME_FIELDS)
        .transform(cleaning.coerce_amounts, AMOUNT_FIELDS)
        .transform(cleaning.nullify_sentinels)
        .transform(cleaning.truncate_strings, TRUNCATION_WIDTHS)
    )


def load_rules(
    supplied_columns: Collection[str] = tuple(RECORD.columns),
) -> dict[str, Column]:
    """Return the rules that reject a cleaned record with ``supplied_columns`` from the project table."""
    rules = null_rules(RECORD)
    if "hash_value" in supplied_columns:
        rules["hash_too_long"] = exceeds_length(
            col("hash_value"), RECORD.widths["hash_value"]
        )
    # Cleaning leaves an amount null only if it overflowed.
    if overflow_checks := [
        isnull(name) for name in AMOUNT_FIELDS if name in supplied_columns
    ]:
        rules["amount_overflow"] = reduce(or_, overflow_checks)
    return rules


def clean_and_validate(records: DataFrame) -> DataFrame:
    """Apply ``clean_fields`` and add an ``is_valid`` flag."""
    require_columns(records, RECORD.key)
    return clean_fields(records).withColumn(
        "is_valid", ~violates_any_rule(load_rules(records.columns))
    )


def clean_landed(landed: DataFrame) -> DataFrame:
    """Convert landed records to typed rows of ingest_seq, the 25 fields and is_valid. Missing columns are null."""
    records, _ = to_stored_columns(landed)
    return add_missing_columns(clean_and_validate(records), RECORD).select(
        "ingest_seq", *RECORD.columns, "is_valid"
    )
