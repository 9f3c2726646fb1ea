"""Exact quantiles for groups of any size, without sorting the input rows.

Uses the nearest-rank method: quantile q of n values is the value at 1-based rank ceil(q * n).
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    exists,
    expr,
    floor,
    get,
    log1p,
    signum,
    when,
)

from reliefledger.operators.skew import HotKeys, salted_lookup_join
from reliefledger.storage.scratch import materialize

# Histogram bands per natural log unit. Values in the same band differ by less than about 0.1%.
BANDS_PER_LOG_UNIT = 1024


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Build a cumulative histogram with one row per group and value, for low-cardinality values such as days.

    ``copies`` is the value's frequency, ``up_to`` is the cumulative count including that value and ``group_rows``
    is the group size. Frequencies are aggregated before the shuffle, so the cardinality bounds the window size.
    """
    window = Window.partitionBy(*keys)
    histogram = df.groupBy(*keys, value_col).agg(count("*").alias("copies"))
    return histogram.withColumns(
        {
            "up_to": F.sum("copies").over(window.orderBy(value_col)),
            "group_rows": F.sum("copies").over(window),
        }
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Return an aggregate expression for a group's quantile over the output of ``compute_value_ranks``."""
    return F.min(when(col("up_to") >= _quantile_rank(probability), col(value_col)))


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    probabilities: Mapping[str, Fraction],
    hot: HotKeys | None = None,
) -> DataFrame:
    """Compute ``group_rows`` and named quantiles per group for a non-null, high-cardinality column such as an amount.

    The first pass counts rows in narrow histogram bands to find each quantile's band and its rank within
    that band. The second pass ranks only the values in those bands. Neither pass shuffles the input rows.
    """
    band = floor(signum(value_col) * log1p(F.abs(value_col)) * BANDS_PER_LOG_UNIT)
    banded_df = df.withColumn("_band", band)
    preceding_count = col("up_to") - col("copies")
    ranks_in_band = array(
        *(
            _quantile_rank(probability) - preceding_count
            for probability in probabilities.values()
        )
    )
    quantile_bands = (
        compute_value_ranks(banded_df, keys, "_band")
        .filter(exists(ranks_in_band, lambda rank: rank.between(1, col("copies"))))
        .select(
            *keys,
            "_band",
            ranks_in_band.alias("_places"),
            col("group_rows").alias("_size"),
        )
    )
    candidates = salted_lookup_join(
        banded_df,
        materialize(quantile_bands, "quantile-bands"),
        [*keys, "_band"],
        hot=hot,
    )
    quantile_exprs = [
        F.min(
            when(get("_places", index).between(1, col("up_to")), col(value_col))
        ).alias(name)
        for index, name in enumerate(probabilities)
    ]
    ranked_df = compute_value_ranks(
        candidates, [*keys, "_band", "_places", "_size"], value_col
    )
    return ranked_df.groupBy(*keys).agg(
        *quantile_exprs, F.max("_size").alias("group_rows")
    )


def _quantile_rank(probability: Fraction) -> Column:
    return expr(
        f"(group_rows * {probability.numerator} + {probability.denominator - 1}) div {probability.denominator}"
    )
