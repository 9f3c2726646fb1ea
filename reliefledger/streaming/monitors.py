"""Streaming jobs that monitor ingest volume, data quality and regional activity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, window

from reliefledger.functions.money import is_large_project
from reliefledger.functions.text import is_blank, exceeds_length
from reliefledger.operators.ranking import last_per_key
from reliefledger.plans.dimensions import UNKNOWN_PLACE, deduplicate_locations_by_state
from reliefledger.schemas import BIGINT, MONEY, RECORD, TEXT, TIMESTAMP, Field, Table
from reliefledger.storage.warehouse import Release, Warehouse
from reliefledger.streaming.live_table import LiveTable
from reliefledger.streaming.runner import StreamJob, deduplicate_stream

INGEST_HOURS = LiveTable(
    Table(
        "ingest_hours",
        (
            Field("hour_start", TIMESTAMP),
            Field("records", BIGINT),
            Field("blank_keys", BIGINT),
            Field("blank_amounts", BIGINT),
            Field("blank_states", BIGINT),
            Field("long_hashes", BIGINT),
            Field("last_ingest_seq", BIGINT),
        ),
        key=("hour_start",),
    ),
    # The stream emits running totals, so the row with the highest record count is the latest for each hour.
    lambda rows: last_per_key(rows, ["hour_start"], ["records"]),
)


def _combine_weeks(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "window_end", "region").agg(
        F.sum("updates").alias("updates"),
        F.sum("large_updates").alias("large_updates"),
        F.max("max_amount").alias("max_amount"),
    )


REGIONAL_WEEKS = LiveTable(
    Table(
        "regional_weeks",
        (
            Field("window_start", TIMESTAMP),
            Field("window_end", TIMESTAMP),
            Field("region", TEXT),
            Field("updates", BIGINT),
            Field("large_updates", BIGINT),
            Field("max_amount", MONEY),
        ),
        key=("window_start", "region"),
    ),
    _combine_weeks,
)


def monitor_ingest(warehouse: Warehouse, landed: DataFrame) -> StreamJob:
    """Count raw records per hour, with separate counts for blank keys, blank values and oversized hashes."""
    hourly_df = landed.groupBy(
        window("received_at", "1 hour")["start"].alias("hour_start")
    ).agg(
        count("*").alias("records"),
        count_if(is_blank(col("disasterNumber")) | is_blank(col("pwNumber"))).alias(
            "blank_keys"
        ),
        count_if(is_blank(col("projectAmount"))).alias("blank_amounts"),
        count_if(is_blank(col("stateAbbreviation"))).alias("blank_states"),
        count_if(exceeds_length(col("hash"), RECORD.widths["hash_value"])).alias(
            "long_hashes"
        ),
        F.max("ingest_seq").alias("last_ingest_seq"),
    )
    warehouse.create_missing(INGEST_HOURS.table)
    return StreamJob(
        warehouse, "monitor_ingest", hourly_df, INGEST_HOURS.apply, stateful=True
    )


def monitor_regions(
    warehouse: Warehouse, updates: DataFrame, location_list: DataFrame
) -> StreamJob:
    """Count distinct updates per region over seven-day sliding windows that start every midnight."""
    regions_df = deduplicate_locations_by_state(location_list).select(
        "state_abbreviation", "region"
    )

    def apply_batch(release: Release, batch_df: DataFrame) -> None:
        # Pre-aggregate by day and state before the join and the fan-out into seven windows.
        day_start = col("received_at").cast("date").cast(TIMESTAMP)
        daily_df = batch_df.groupBy(day_start.alias("day"), "state_abbreviation").agg(
            count("*").alias("updates"),
            count_if(is_large_project(col("project_amount"))).alias("large_updates"),
            F.max("project_amount").alias("max_amount"),
        )
        enriched_df = daily_df.join(regions_df, "state_abbreviation", "left").fillna(
            UNKNOWN_PLACE, "region"
        )
        windowed_df = enriched_df.withColumn("week", window("day", "7 days", "1 day"))
        window_bounds = {
            "window_start": col("week.start"),
            "window_end": col("week.end"),
        }
        REGIONAL_WEEKS.apply(release, windowed_df.withColumns(window_bounds))

    warehouse.create_missing(REGIONAL_WEEKS.table)
    required_columns = [
        "update_id",
        "received_at",
        "state_abbreviation",
        "project_amount",
    ]
    deduplicated_df = deduplicate_stream(
        updates.select(*required_columns), required_columns
    )
    return StreamJob(
        warehouse, "monitor_regions", deduplicated_df, apply_batch, stateful=True
    )
