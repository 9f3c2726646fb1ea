"""Views that provide stable names for the warehouse's changing data directories."""

from __future__ import annotations

import threading
from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from reliefledger.frames import empty_frame

_CATALOG_LOCK = threading.Lock()


def create_database(spark: SparkSession, database: str, location: str) -> bool:
    """Create a catalog database if it does not exist, and return whether it was created."""
    if spark.catalog.databaseExists(database):
        return False
    escaped = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)} LOCATION '{escaped}'"
    )
    return True


def create_or_replace_view(
    spark: SparkSession,
    database: str,
    name: str,
    schema_ddl: str,
    folders: Sequence[str],
) -> None:
    """Create or replace a catalog view over the Parquet ``folders`` with exactly the columns in ``schema_ddl``.

    A view is resolved on every query. A catalog table would go stale, as each session caches its file listing.
    """
    fields = empty_frame(spark, schema_ddl).schema

    def build_select(source_columns: Sequence[str], clause: str) -> str:
        values = [
            _quote_identifier(field.name) if field.name in source_columns else "NULL"
            for field in fields
        ]
        casts = [
            f"CAST({value} AS {f.dataType.simpleString()}) {_quote_identifier(f.name)}"
            for value, f in zip(values, fields)
        ]
        return f"SELECT {', '.join(casts)} {clause}"

    children_by_parent = defaultdict(list)
    for parent, _, child in (folder.rpartition("/") for folder in folders):
        children_by_parent[parent].append(child)
    selects = []
    for parent, children in children_by_parent.items():
        pattern = f"{parent}/{{{','.join(children)}}}"
        merge_schema = len(children) > 1
        source_columns = spark.read.parquet(pattern, mergeSchema=merge_schema).columns
        selects.append(
            build_select(
                source_columns,
                f"FROM parquet.{_quote_identifier(pattern)} WITH ('mergeSchema' = '{merge_schema}')",
            )
        )
    query = " UNION ALL ".join(selects) or build_select([], "WHERE false")
    spark.sql(
        f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{_quote_identifier(name)} AS {query}"
    )


def drop_view(spark: SparkSession, database: str, name: str) -> None:
    spark.sql(
        f"DROP VIEW IF EXISTS {_quote_identifier(database)}.{_quote_identifier(name)}"
    )


@contextmanager
def temporary_views(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> Iterator[None]:
    """Register DataFrames as temporary views, dropping them on exit so they don't shadow the catalog's views."""
    with _CATALOG_LOCK:
        try:
            for name, df in tables.items():
                df.createOrReplaceTempView(name)
            yield
        finally:
            for name in tables:
                spark.catalog.dropTempView(name)


def _quote_identifier(name: str) -> str:
    return f"`{name.replace('`', '``')}`"
