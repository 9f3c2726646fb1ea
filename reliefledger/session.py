"""SparkSession creation and configuration."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    # An amount that overflows its column type must fail the job rather than become null.
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Capturing the Python call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

# Defaults applied when parsing pages, unless the session already sets them.
PAGE_SETTINGS = {
    # JSON allows duplicate keys, with the last value taking precedence. Spark rejects them by default.
    "spark.sql.variant.allowDuplicateKeys": "true",
}

# Defaults applied temporarily while a load cleans its records.
CLEANING_SETTINGS = {
    # Cleaning 25 fields generates a method too large for the JVM to JIT-compile. Above this limit, Spark disables
    # whole-stage codegen for that stage and compiles its expressions individually, which is faster in this case.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}

# Defaults applied temporarily while a load merges a large batch.
LARGE_MERGE_SETTINGS = {
    # Unchanged rows are written by the task that reads them. This open cost prevents files from sharing a task, so
    # each keeps the narrow min/max range that data skipping relies on.
    "spark.sql.files.openCostInBytes": "1g",
}

# Defaults applied by streaming jobs and never reverted. State that never expires belongs on disk, not on the heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def apply_default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> list[str]:
    """Apply the settings that are not already set on the session, and return their keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    return unset_keys


@contextmanager
def filled_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Call ``apply_default_settings`` on entry and unset the applied keys on exit."""
    applied_keys = apply_default_settings(spark, settings)
    try:
        yield
    finally:
        for key in applied_keys:
            spark.conf.unset(key)


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If ``master`` is omitted, ``spark-submit`` determines it."""
    conf = {**SETTINGS, **PAGE_SETTINGS, **CLEANING_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("reliefledger").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()
