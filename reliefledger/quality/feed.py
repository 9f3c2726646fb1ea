"""Data quality audits of the feed's contents and of the data that a load would lose or reject."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    flatten,
    is_variant_null,
    isnotnull,
    isnull,
    length,
    lit,
    map_entries,
    map_from_arrays,
    max_by,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from reliefledger.frames import row_count, frame_from_strings
from reliefledger.functions.money import zero_if_null, sum_or_zero
from reliefledger.functions.parsing import (
    is_decimal_number,
    parse_amount,
    parse_integer,
    parse_timestamp,
)
from reliefledger.functions.text import is_null_sentinel, exceeds_length
from reliefledger.operators.constraints import violated_rules
from reliefledger.operators.ranking import last_per_key, top_n_per_group
from reliefledger.plans.facts import CATEGORY_WIDTH
from reliefledger.plans.records import (
    clean_and_validate,
    clean_landed,
    load_rules,
    to_stored_columns,
)
from reliefledger.schemas import (
    BIGINT,
    MONEY,
    PROJECT_KEY,
    RECORD,
    STORED_NAMES,
    TIMESTAMP,
    Field,
)
from reliefledger.sources.envelopes import parse_pages
from reliefledger.sources.page_runs import read_reachable_records
from reliefledger.storage.scratch import materialize

# Possible outcomes of cleaning a raw value. Each value is counted under the first that matches.
CLEANING_OUTCOMES = ("missing", "sentinels", "unreadable", "too_long", "accepted")
MISSING, SENTINEL, UNREADABLE, TOO_LONG, ACCEPTED = range(len(CLEANING_OUTCOMES))


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Return one row per observed or expected feed field, across all parseable, non-empty pages.

    A null ``target_column`` means that loads skip the field. ``pages_without`` matters because a page
    that omits a field entirely leaves its stored value unchanged.
    """
    entries = flatten(
        transform(array_compact("records"), lambda record: map_entries(record))
    )
    parsed = parse_pages(pages, as_text=False)
    exploded = parsed.select(
        "page_id", "record_count", posexplode_outer(entries).alias("entry_no", "entry")
    )
    per_page = exploded.groupBy("page_id", col("entry.key").alias("field_name")).agg(
        count("*").alias("records_with"),
        count_if(is_variant_null("entry.value")).alias("records_null"),
        lit(1).alias("pages_with"),
        # Every page has exactly one first row (its field name may be null), so these sum to the non-empty page count.
        expr("count_if(record_count > 0 AND coalesce(entry_no, 0) = 0)").alias("pages"),
    )
    expected_fields = frame_from_strings(pages.sparkSession, "field_name", STORED_NAMES)
    count_columns = ("records_with", "records_null", "pages_with", "pages")
    field_counts = materialize(
        per_page.unionByName(expected_fields, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(*(zero_if_null(F.sum(name)).alias(name) for name in count_columns)),
        "field-counts",
    )
    stored_names = map_from_arrays(
        lit(list(STORED_NAMES)), lit(list(STORED_NAMES.values()))
    )
    return field_counts.filter(isnotnull("field_name")).select(
        "field_name",
        try_element_at(stored_names, col("field_name")).alias("target_column"),
        "records_with",
        "records_null",
        "pages_with",
        (field_counts.agg(F.sum("pages")).scalar() - col("pages_with")).alias(
            "pages_without"
        ),
    )


def count_load_violations(landed: DataFrame) -> DataFrame:
    """Return one row per rule with its violation count, first violating record and whether it blocks a load.

    Two rules are only warnings. An over-length description loads but then fails the fact table refresh,
    and duplicate keys are deduplicated to the last record.
    """
    records = clean_landed(landed)
    blocking_rules = load_rules()
    rules = blocking_rules | {
        "description_too_long": exceeds_length(
            col("damage_category_descrip"), CATEGORY_WIDTH
        )
    }
    violations = records.select(
        explode_outer(violated_rules(rules)).alias("rule"),
        lit(1).alias("violations"),
        "ingest_seq",
    )
    all_rules = frame_from_strings(landed.sparkSession, "rule", rules)
    totals = (
        violations.filter(isnotnull("rule"))
        .unionByName(_summarize_duplicate_keys(records))
        .unionByName(all_rules, allowMissingColumns=True)
        .groupBy("rule")
        .agg(
            zero_if_null(F.sum("violations")).alias("violations"),
            F.min("ingest_seq").alias("first_ingest_seq"),
        )
    )
    return totals.withColumn(
        "blocks_load", col("rule").isin(*blocking_rules) & (col("violations") > 0)
    )


def count_cleaning_outcomes(landed: DataFrame) -> DataFrame:
    """Return one row per field, counting its raw values by cleaning outcome."""
    outcomes = landed.select(
        *(_cleaning_outcome_index(field).alias(field.name) for field in RECORD.fields)
    )
    # Most records share a few outcome combinations, so pre-aggregate before unpivoting.
    outcome_counts = (
        outcomes.groupBy(*RECORD.columns)
        .count()
        .unpivot("count", RECORD.columns, "column_name", "verdict")
    )
    all_fields = frame_from_strings(landed.sparkSession, "column_name", RECORD.columns)
    aggregates = [
        expr(f"sum(IF(verdict = {code}, count, 0)) AS {name}")
        for code, name in enumerate(CLEANING_OUTCOMES)
    ]
    return (
        outcome_counts.unionByName(all_fields, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(*aggregates)
    )


def reconcile(landed: DataFrame, projects: DataFrame) -> DataFrame:
    """Compare the projects that a load would write with the stored projects by source hash, per disaster."""
    compared_fields = struct("hash_value", "project_amount")
    latest = last_per_key(
        clean_landed(landed).filter("is_valid"), PROJECT_KEY, ["ingest_seq"]
    )
    joined = latest.select(*PROJECT_KEY, compared_fields.alias("feed")).join(
        projects.select(*PROJECT_KEY, compared_fields.alias("store")),
        list(PROJECT_KEY),
        "full",
    )
    same_hash = col("feed.hash_value") == col("store.hash_value")
    return joined.groupBy("disaster_number").agg(
        count_if(isnull("store")).alias("only_in_feed"),
        count_if(isnull("feed")).alias("only_in_store"),
        count_if(same_hash).alias("same_hash"),
        count_if(~same_hash).alias("other_hash"),
        count_if(isnotnull("feed") & isnotnull("store") & same_hash.isNull()).alias(
            "no_hash"
        ),
        sum_or_zero(
            col("feed.project_amount") - zero_if_null("store.project_amount")
        ).alias("amount_change"),
    )


def find_key_collisions(landed: DataFrame) -> DataFrame:
    """Find project keys where distinct worksheet numbers collide after truncation.

    A load keeps only the last record per key. Invalid records are excluded, since they are never loaded.
    """
    records, _ = to_stored_columns(
        landed.withColumn("sent_as", col("pwNumber")), ["ingest_seq", "sent_as"]
    )
    per_worksheet = (
        clean_and_validate(records)
        # A shorter number was not truncated and cannot collide with one that was.
        .filter(col("is_valid") & (length("sent_as") >= RECORD.widths["pw_number"]))
        .groupBy(*PROJECT_KEY, "sent_as")
        .agg(count("*").alias("records"), F.max("ingest_seq").alias("last_ingest_seq"))
    )
    per_project = per_worksheet.groupBy(*PROJECT_KEY).agg(
        count("*").alias("worksheets"),
        F.sum("records").alias("records"),
        max_by("sent_as", "last_ingest_seq").alias("surviving_pw_number"),
    )
    return per_project.filter("worksheets > 1")


def find_paging_overlaps(pages: DataFrame) -> DataFrame:
    """Count the projects returned on more than one page, for each fetch run with valid records.

    The feed is paginated without a sort order. If the order changes during a run, some projects are
    duplicated and others can be skipped, so a run with overlaps is worth refetching.
    """
    project_occurrences = (
        clean_and_validate(read_reachable_records(pages))
        .filter("is_valid")
        .groupBy("run_id", *PROJECT_KEY)
        .agg(
            count("*").alias("records"),
            (F.min("page_id") != F.max("page_id")).alias("on_several_pages"),
        )
    )
    return project_occurrences.groupBy("run_id").agg(
        F.sum("records").alias("records"),
        count("*").alias("projects"),
        count_if("on_several_pages").alias("overlapping_projects"),
    )


def _summarize_duplicate_keys(records: DataFrame) -> DataFrame:
    """Return one row with the count and earliest ``ingest_seq`` of duplicates (records after the first per key)."""
    keyed = records.select(*PROJECT_KEY, "ingest_seq").dropna()
    # The earliest duplicate is the second record of some key, and the count is all records minus the first per key.
    first_two_per_key = top_n_per_group(keyed, PROJECT_KEY, ["ingest_seq"], 2)
    is_first = col("place") == 1
    return first_two_per_key.agg(
        lit("repeated_key").alias("rule"),
        (row_count(keyed) - count_if(is_first)).alias("violations"),
        F.min(when(~is_first, col("ingest_seq"))).alias("ingest_seq"),
    )


def _cleaning_outcome_index(field: Field) -> Column:
    """Classify a field's raw value as an index into ``CLEANING_OUTCOMES``."""
    raw = col(field.feed_name)
    if field.type == BIGINT:
        loss_outcome = UNREADABLE
        is_lossy = parse_integer(raw).isNull()
    elif field.type == TIMESTAMP:
        loss_outcome = UNREADABLE
        is_lossy = parse_timestamp(raw).isNull()
    elif field.type == MONEY:
        loss_outcome = UNREADABLE
        is_lossy = ~is_decimal_number(raw) | parse_amount(raw).isNull()
    else:
        loss_outcome = TOO_LONG
        is_lossy = exceeds_length(raw, field.width)
    return (
        when(raw.isNull(), MISSING)
        .when(is_null_sentinel(raw), SENTINEL)
        .when(is_lossy, loss_outcome)
        .otherwise(ACCEPTED)
    )
