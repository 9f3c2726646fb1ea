"""Schemas and readers for the input tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit, nullif, split
from pyspark.sql.types import DecimalType, StructField, StructType

from reliefledger.operators.conform import add_missing_columns
from reliefledger.operators.skew import repartition_small_scan
from reliefledger.schemas import (
    ABSENT_FIELDS,
    BIGINT,
    INT,
    MONEY,
    PROJECTS,
    RECORD,
    STORED_NAMES,
    TEXT,
    TIMESTAMP,
    Field,
    Table,
)
from reliefledger.storage.files import ClusterPath

# An export of the project table, used to bootstrap a warehouse.
STORED_PROJECTS = Table("stored_projects", PROJECTS.fields, key=PROJECTS.key)

# Raw responses from the paginated feed, one row per request. Status and body are null on timeout.
FEED_PAGES = Table(
    "feed_pages",
    (
        Field("page_id", BIGINT),
        Field("run_id", BIGINT),
        Field("page_offset", BIGINT),
        Field("fetched_at", TIMESTAMP),
        Field("http_status", INT),
        Field("body", TEXT),
    ),
)

# Raw records as received, with string values and source field names.
FEED_RECORDS = Table(
    "feed_records",
    (
        Field("ingest_seq", BIGINT),
        Field("received_at", TIMESTAMP),
        *(Field(feed_name, TEXT) for feed_name in STORED_NAMES),
    ),
)

# Typed records with at-least-once delivery. Rows with the same update_id are duplicates.
PROJECT_UPDATES = Table(
    "project_updates",
    (Field("update_id", BIGINT), Field("received_at", TIMESTAMP), *RECORD.fields),
)

# Job run outcomes, in the order they were reported. A killed run has no outcome.
RUN_LOG = Table(
    "run_log",
    (
        Field("entry_id", BIGINT),
        Field("process_name", TEXT),
        Field("ended_at", TIMESTAMP),
        Field("outcome", TEXT),
        Field("table_rows", BIGINT),
    ),
)

# Manually maintained seed data for the location dimension. For duplicate entries, the first takes precedence.
LOCATION_LIST = Table(
    "location_list",
    (
        Field("list_pos", BIGINT),
        Field("state", TEXT),
        Field("country_name", TEXT),
        Field("region", TEXT),
        Field("division", TEXT),
    ),
)

# Approximate micro-batch size for a stream that is catching up on a backlog.
MAX_BATCH_BYTES = 64 * 2**30

# Maps each field type to a read type and a sentinel value that cannot occur in real data.
_ABSENT_FIELD_SENTINELS = {
    TEXT: (TEXT, f"'{uuid.uuid4()}'"),
    MONEY: (DecimalType(19, 2), "CAST(1e16 AS DECIMAL(19, 2))"),
    TIMESTAMP: (TIMESTAMP, "TIMESTAMP_NTZ '+290000-01-01 00:00:00'"),
}


def table_path(data_dir: str, table: Table) -> str:
    return f"{data_dir}/{table.name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read a table with its declared schema; missing columns are null. Use ``read_for_merge`` for merge sources."""
    return spark.read.schema(table.schema).parquet(table_path(data_dir, table))


def read_feed_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_scan(read_table(spark, data_dir, FEED_PAGES))


def read_for_merge(spark: SparkSession, data_dir: str, table: Table) -> DataFrame:
    """Read only the columns present in the files, so that a merge can distinguish absent fields from nulls.

    Declared columns use their declared types, and unknown columns are kept so that a load can report them. Files in
    a directory may have different schemas, so each row also lists any fields missing from its file in
    ``ABSENT_FIELDS``. This needs no second scan: Spark fills missing columns with a default, here a sentinel value.
    """
    path = table_path(data_dir, table)
    merged_schema = spark.read.parquet(path, mergeSchema=True).schema
    declared_fields = [
        field for field in table.schema if field.name in merged_schema.names
    ]
    unknown_fields = [
        field for field in merged_schema if field.name not in table.columns
    ]
    if ClusterPath(spark, path).is_file():
        return spark.read.schema(
            StructType([*declared_fields, *unknown_fields])
        ).parquet(path)

    read_fields = []
    value_exprs = {}
    absent_exprs = []
    for field in declared_fields:
        read_type, sentinel = _ABSENT_FIELD_SENTINELS.get(
            field.dataType, (field.dataType, None)
        )
        read_fields.append(
            StructField(
                field.name,
                read_type,
                metadata={"EXISTS_DEFAULT": sentinel} if sentinel else {},
            )
        )
        if sentinel:
            value_exprs[field.name] = expr(f"nullif({field.name}, {sentinel})").cast(
                field.dataType
            )
            absent_exprs.append(
                f"IF({field.name} = {sentinel}, '{STORED_NAMES.get(field.name, field.name)}', NULL)"
            )
    absent_names = split(nullif(concat_ws(",", *map(expr, absent_exprs)), lit("")), ",")
    df = spark.read.schema(StructType([*read_fields, *unknown_fields])).parquet(path)
    return df.withColumns({**value_exprs, ABSENT_FIELDS: absent_names})


def read_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the typed project updates as a merge source."""
    return read_for_merge(spark, data_dir, PROJECT_UPDATES)


def read_feed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records as a merge source."""
    return repartition_small_scan(read_for_merge(spark, data_dir, FEED_RECORDS))


def read_records_with_all_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw feed records with all 25 fields, for audits that treat absent fields as null."""
    return add_missing_columns(read_feed_records(spark, data_dir), FEED_RECORDS)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    table: Table,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Read the table's existing and newly arriving files as a stream."""
    path = table_path(data_dir, table)
    if ClusterPath(spark, path).is_file():
        # The file stream source rejects a single-file path, but accepts a glob that matches only that file.
        path = f"{path[:-1]}[{path[-1]}]"
    return (
        spark.readStream.schema(table.schema)
        .option("maxBytesPerTrigger", max_batch_bytes)
        .parquet(path)
    )
