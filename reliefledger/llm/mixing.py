"""Mix data sources to target weights using weighted random sampling (Efraimidis and Spirakis, 2006)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    get,
    greatest,
    isnan,
    isnull,
    least,
    lit,
    log,
    sequence,
    struct,
    try_divide,
    when,
)

from reliefledger.llm.batches import TokenizedBatch, with_batch_columns
from reliefledger.llm.rows import (
    columns_except,
    with_running_sums,
    deterministic_uniform,
)
from reliefledger.operators.skew import broadcast_if_small, null_safe_join
from reliefledger.storage.scratch import materialize

MIX_COLUMNS = ("source_size", "target", "epochs", "copies")

# Weights keyed by source name, or a sequence assigned round-robin to sources sorted by code point (nulls last).
SourceWeights = Mapping[str | None, float] | Sequence[float]

# Matches letters or digits, optionally joined or surrounded by ordinary prose punctuation.
_PLAIN_WORD = r"""^[("'\p{Pi}¿¡]*[\pL\pM\pN]+([-'’.,][\pL\pM\pN]+)*[)"'\p{Pf}]*[.,;:!?]?[)"'\p{Pf}]*$"""


def plan_mix(
    df: DataFrame,
    weights: SourceWeights,
    *,
    scale: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    size: str = "size",
    quality: str = "quality",
    source: str = "source",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Add each row's number of ``copies`` in the mix, along with its source's size, target and full epoch count.

    A budget of ``scale`` times the total size is allocated to sources by weight. Each source is capped at
    ``max_epochs`` times its own size, and the excess is redistributed to the others. Sources without a positive
    weight get no allocation. Null is treated as its own source.

    Each source first contributes as many full epochs as fit within its target. To fill the remainder, each document
    gets an exponential random key divided by its quality, and whole documents are selected in key order as long as
    they bring the total closer to the target. Each source therefore ends up within half a document of its target.

    Only keys and sizes are sorted. This produces a cutoff key per source, which is applied in a second pass over
    ``df``, so the other columns are never shuffled unless there are too many sources to broadcast.

    Null or negative sizes count as 0. Documents with null, NaN or non-positive quality sort last. Keys depend only
    on ``seed``, the id and the quality, so results are deterministic. Rows with the same id (including null), quality
    and size are selected or excluded together. Existing columns named in ``MIX_COLUMNS`` are replaced. Empty input
    produces empty output.
    """
    uniform = deterministic_uniform(lit(seed), doc_id)
    valid_quality = when((col(quality) > 0) & ~isnan(quality), col(quality))
    sort_cols = {
        "key": coalesce(-log(uniform) / valid_quality, lit(float("inf"))),
        "draw": uniform,
        "size": greatest(size, lit(0)).cast("long"),
    }
    keyed_df = df.select(
        struct(*columns_except(df, MIX_COLUMNS)).alias("row"),
        col(source).alias("source"),
        *(expr.alias(name) for name, expr in sort_cols.items()),
    )
    keys = materialize(keyed_df.drop("row"), "keys")
    targets = compute_source_targets(keys, weights, scale, max_epochs)
    targets = targets.withColumn(
        "epochs", coalesce(floor(try_divide("target", "source_size")), lit(0))
    )
    source_count = targets.count()

    def join_on_source(left: DataFrame, per_source: DataFrame) -> DataFrame:
        return null_safe_join(
            left, broadcast_if_small(per_source, source_count), ["source"], "left"
        )

    cumsums = join_on_source(
        with_running_sums(keys, ["source"], list(sort_cols), {"reached": col("size")}),
        targets,
    )
    selected = cumsums.filter("reached - size / 2 < target - epochs * source_size")
    cutoffs = selected.groupBy("source").agg(F.max(struct(*sort_cols)).alias("cutoff"))
    copies = col("epochs") + when(struct(*sort_cols) <= col("cutoff"), 1).otherwise(0)
    plan = join_on_source(
        keyed_df, materialize(join_on_source(targets, cutoffs), "cutoffs")
    )
    return plan.select(
        "row.*", "source_size", "target", "epochs", copies.alias("copies")
    )


def repeat_rows(plan: DataFrame) -> DataFrame:
    """Explode a mix plan into one row per copy, adding a zero-based ``epoch`` column."""
    epoch = explode(sequence(lit(0), col("copies") - 1))
    return plan.filter("copies > 0").select(
        *columns_except(plan, ["epoch"]), epoch.alias("epoch")
    )


def compute_source_targets(
    df: DataFrame, weights: SourceWeights, scale: float, max_epochs: float
) -> DataFrame:
    """Compute (source, source_size, target) from (source, size) rows without collecting sources to the driver.

    Repeatedly redistributing the excess converges to a single rate per unit of weight (water-filling). Sources reach
    their caps in order of cap-to-weight ratio, so that rate is the maximum of remaining budget / remaining weight
    over all capped prefixes of this order.
    """
    sources = materialize(
        df.groupBy("source").agg(F.sum("size").alias("source_size")), "sources"
    )
    cap = col("source_size") * float(max_epochs)
    capped = _with_source_weights(sources, weights).withColumn(
        "cap", when(col("weight") > 0, cap).otherwise(0.0)
    )
    capped = materialize(
        capped.withColumn("full_at", try_divide("cap", "weight")), "source-caps"
    )
    total_size, total_weight = capped.agg(F.sum("source_size"), F.sum("weight")).first()

    cumsums = with_running_sums(
        capped,
        [],
        ["full_at", "source"],
        {"caps": col("cap"), "weights": col("weight")},
    )
    remaining_budget = (total_size or 0) * float(scale) - (col("caps") - col("cap"))
    remaining_weight = (total_weight or 0) - (col("weights") - col("weight"))
    rate = (
        cumsums.agg(F.max(try_divide(remaining_budget, remaining_weight))).first()[0]
        or 0.0
    )
    return capped.select(
        "source", "source_size", least("cap", col("weight") * rate).alias("target")
    )


def with_size_and_quality(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``size`` (the word count) and a ``quality`` weight (the fraction of words that look like prose)."""

    def compute_metrics(texts: pa.Array) -> dict[str, np.ndarray]:
        words = TokenizedBatch.of(texts)
        plain_word_counts = words.total(
            pc.match_substring_regex(words.distinct, _PLAIN_WORD)
        )
        return {
            "size": words.counts,
            "quality": plain_word_counts / np.maximum(words.counts, 1),
        }

    return with_batch_columns(docs, text, compute_metrics, "size long, quality double")


def _with_source_weights(sources: DataFrame, weights: SourceWeights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            when(col("source").eqNullSafe(name), _weight_literal(value))
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, _weight_literal(0)))
    flagged = sources.withColumn("is_null", isnull("source"))
    ranked = with_running_sums(flagged, [], ["is_null", "source"], {"place": lit(1)})
    index = ((col("place") - 1) % len(weights)).cast("int")
    return ranked.withColumn(
        "weight", get(array(*map(_weight_literal, weights)), index)
    ).drop("is_null", "place")


def _weight_literal(value: float) -> Column:
    return lit(max(float(value), 0.0))
