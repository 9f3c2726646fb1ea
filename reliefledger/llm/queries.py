"""Queries that run each corpus operator on a full table in a data directory and summarise its output."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    crc32,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from reliefledger.llm import (
    language,
    mixing,
    neighbours,
    packing,
    pii,
    quality,
    sharding,
    simhash,
    token_counts,
    warc,
)
from reliefledger.llm.encoding import WordEncoder, resolve_tokenizer_path
from reliefledger.llm.pii_examples import generate_synthetic_examples
from reliefledger.llm.tables import read_corpus_table, read_documents
from reliefledger.operators.skew import repartition_small_scan
from reliefledger.storage.scratch import materialize, create_scratch_folder

SHARDS = 40
SHARD_DIMENSIONS = ("source", "lang", "size")

SOURCE_WEIGHTS = (3, 1, 2)
MIX_SCALE = 1.5
MAX_EPOCHS = 2

PACKING_VOCABULARY = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
COUNTING_VOCABULARY = "piece_bpe_32k.model"

NEIGHBOURS = 5
QUERY_STRIDE = 50
LANGUAGE_FOLDS = 5
# Every WARC record requires a capture timestamp, but the pages table has none.
CAPTURED_AT = datetime(2024, 1, 1)


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition documents into 40 shards of equal row count along a Hilbert curve over source, language and size.

    Document size is the UTF-8 byte length of the text plus 16. Null text is treated as empty for both the size
    and the checksum.
    """
    utf8 = coalesce(col("text").cast("binary"), lit(b""))
    metadata_columns = (length(utf8).cast("long") + 16).alias("size"), crc32(
        utf8
    ).alias("text_crc32")
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "source", "lang", *metadata_columns
    )
    metadata_df = materialize(docs, "metadata")
    sharded_df = sharding.assign_shards(
        metadata_df, SHARD_DIMENSIONS, SHARDS, ties=["text_crc32", "doc_id"]
    )
    balance_strategy = lit("rows").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return sharded_df.select(
        "doc_id",
        "size",
        "text_crc32",
        balance_strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mix sources with weights cycling 3, 1, 2, targeting 150 percent of all words and at most two epochs per source."""
    doc_stats = mixing.with_size_and_quality(read_documents(spark, data_dir)).select(
        "doc_id", "source", "size", "quality"
    )
    plan = mixing.plan_mix(
        materialize(doc_stats, "sizes"),
        SOURCE_WEIGHTS,
        scale=MIX_SCALE,
        max_epochs=MAX_EPOCHS,
    )
    sampled_size = (col("copies") * col("size")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_size,
        "source",
        "quality",
        "copies",
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash over 4-word shingles and the minimum id in its connected component.

    Documents are connected if the Hamming distance between their fingerprints is at most 4.
    """
    groups = simhash.find_near_duplicate_groups(read_documents(spark, data_dir))
    return groups.select(
        "doc_id",
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on an 80 percent split. ``rejected`` flags uncertain predictions."""
    held_out = crc32(col("doc_id").cast("string")) % LANGUAGE_FOLDS == 0
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", held_out
    )
    predictions = language.identify_languages(
        repartition_small_scan(docs),
        language.train_identifier(docs.filter("NOT held_out")),
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "cross_entropy", "rejected"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each chunk with a checksum of its token ids."""
    return pack_for_training(read_documents(spark, data_dir)).drop("token_ids")


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` using the packing vocabulary and return each chunk with its ``token_ids`` and their checksum."""
    encoder = WordEncoder(resolve_tokenizer_path(PACKING_VOCABULARY))
    chunks = packing.pack_documents(docs, encoder, end_id=END_OF_DOCUMENT).withColumn(
        "ids_crc32", crc32("token_ids")
    )
    return chunks.select(
        "doc_id",
        "start",
        "length",
        "ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "token_ids",
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five cosine nearest neighbours of each embedding whose id is divisible by 50, excluding itself."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        embeddings, embeddings.filter(col("vec_id") % QUERY_STRIDE == 0), NEIGHBOURS
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to Zstandard-compressed WARC files in scratch space, then read back the records."""
    archive_dir = f"{create_scratch_folder(spark, 'archives')}/pages"
    warc.write_archives(
        read_corpus_table(spark, data_dir, "pages"), archive_dir, CAPTURED_AT
    )
    records = warc.read_archives(spark, archive_dir, payloads=False)
    page_id = warc.page_id_of("record_id").alias("page_id")
    refers_to = warc.page_id_of("refers_to").alias("refers_to")
    return records.select(
        page_id, "payload_bytes", "payload_digest", "record_type", refers_to
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus per-type counts and a hash of the spans flagged ``certain``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    pii_df = pii.find_personal_data(
        repartition_small_scan(docs),
        pii.train_span_model(generate_synthetic_examples(docs)),
    )
    certain_spans = F.filter("spans", lambda span: span["certain"])
    counts = [
        (size(certain_spans) - size(array_remove(certain_spans["kind"], pii_type)))
        .cast("long")
        .alias(f"n_{pii_type}")
        for pii_type in ("email", "ip", "card", "phone")
    ]
    digest = sha2(pii.format_spans(certain_spans), 256).alias("base_sha256")
    return pii_df.select(
        "doc_id", *counts, digest, pii.format_spans(col("spans")).alias("spans")
    )


def unigram_token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's tokens using a unigram model over the 32,000-piece vocabulary."""
    scores = token_counts.read_piece_scores(
        resolve_tokenizer_path(COUNTING_VOCABULARY), ranked=True
    )
    counts_df = token_counts.count_tokens(read_documents(spark, data_dir), scores)
    return counts_df.select("doc_id", "n_words", "n_tokens", "log_prob")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the heuristic rules and a classifier trained on the labelled documents."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = quality.train_quality_model(
        docs, read_corpus_table(spark, data_dir, "labels")
    )
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    result_columns = ("base_failed", "kept", "quality_probability")
    return quality.score_quality(repartition_small_scan(docs), model).select(
        "doc_id", *metric_columns, *result_columns
    )
