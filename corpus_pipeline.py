"""Pipeline from raw documents to packed training sequences: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output and the data directory. Every stage except the last
preserves its input columns, including any extra ones. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from reliefledger.llm import mixing, pii, quality, simhash
from reliefledger.llm.pii_examples import generate_synthetic_examples
from reliefledger.llm.queries import (
    MAX_EPOCHS,
    MIX_SCALE,
    SOURCE_WEIGHTS,
    pack_for_training,
)
from reliefledger.llm.tables import read_corpus_table
from reliefledger.operators.skew import repartition_small_scan
from reliefledger.storage.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows rejected by the rules or classifier, including null or empty text. Duplicates get the same result."""
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, sf_dir, "labels")
    )
    return quality.drop_low_quality(repartition_small_scan(docs), model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each SimHash group.

    Exact duplicates are grouped together, as are all texts with no words.
    """
    return simhash.drop_near_duplicates(repartition_small_scan(docs))


def redact_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with tags and update ``n_chars``. Rows without PII, including nulls and duplicates, are unchanged."""
    model = pii.train_span_model(generate_synthetic_examples(docs))
    return pii.redact_personal_data(
        repartition_small_scan(docs), model, length="n_chars"
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source weights.

    Each row appears at most twice and keeps its id. A null source is treated as its own source.
    """
    nested_docs = repartition_small_scan(docs).select(
        struct("*").alias("document"), "doc_id", "source", "text"
    )
    scored_docs = mixing.with_size_and_quality(nested_docs).drop("text")
    plan = mixing.plan_mix(
        scored_docs, SOURCE_WEIGHTS, scale=MIX_SCALE, max_epochs=MAX_EPOCHS
    )
    return mixing.repeat_rows(plan).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack all rows, including duplicates, and return the segments. Null text becomes one EOS token."""
    return pack_for_training(repartition_small_scan(docs))


STAGES = [
    ("quality", filter_by_quality),
    ("near_dedup", drop_near_duplicates),
    ("pii", redact_personal_data),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
