"""Checks of the warehouse's string lengths against declared column widths, which Parquet does not enforce."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    struct,
)

from reliefledger.functions.text import exceeds_length
from reliefledger.plans.facts import build_metrics_fact, build_samples_fact
from reliefledger.schemas import (
    DIM_LOCATION,
    FACT_DISASTER_METRICS,
    FACT_PROJECT_SAMPLES,
    PROJECTS,
    Table,
)
from reliefledger.storage.warehouse import Snapshot


def count_width_violations(df: DataFrame, table: Table) -> DataFrame:
    """Compute each string column's non-null count, width violations and maximum length in code points, in one pass."""

    def build_column_stats(name: str, width: int) -> Column:
        return struct(
            lit(table.name).alias("table_name"),
            lit(name).alias("column_name"),
            lit(width).alias("width"),
            count(name).alias("checked"),
            count_if(exceeds_length(col(name), width)).alias("breaches"),
            F.max(length(name)).alias("longest"),
        )

    column_stats = array(
        *(build_column_stats(name, width) for name, width in table.widths.items())
    )
    return df.agg(column_stats.alias("columns")).select(inline("columns"))


def count_warehouse_width_violations(
    snapshot: Snapshot, run_time: datetime
) -> DataFrame:
    """Run ``count_width_violations`` on projects, locations and the rows a refresh would write to both fact tables."""
    projects = snapshot.read(PROJECTS)
    dfs_by_table = {
        PROJECTS: projects,
        DIM_LOCATION: snapshot.read(DIM_LOCATION),
        FACT_DISASTER_METRICS: build_metrics_fact(projects, run_time),
        FACT_PROJECT_SAMPLES: build_samples_fact(projects, run_time),
    }
    return reduce(
        DataFrame.union,
        (count_width_violations(df, table) for table, df in dfs_by_table.items()),
    )
