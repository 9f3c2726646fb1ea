"""Pack tokenized documents into training sequences using first-fit decreasing bin packing within random groups."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    lit,
    octet_length,
    pmod,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from reliefledger.llm.batches import BATCH_SETTINGS, iter_chunks
from reliefledger.llm.encoding import ID_BYTES, TextEncoder
from reliefledger.llm.rows import MIN_SPLIT_ROWS
from reliefledger.operators.skew import HotKeys
from reliefledger.session import apply_default_settings

SEQUENCE_TOKENS = 2048

# Limits on the average document count and text size per group. Larger groups would barely reduce padding.
GROUP_DOCUMENTS = 2048
GROUP_BYTES = 8 * 2**20

# A sequence id is the group number followed by this many bits for the sequence's index within the group.
_SEQUENCE_BITS = 24
# Larger chunks have a higher share of repeated words. This size fits a whole batch.
_ENCODE_CHUNK_BYTES = 5 * 2**20
_PIECE_COLUMNS = "start long, length long, doc_tokens long, token_ids binary"
_PIECE_SORT_KEYS = [
    ("length", "descending"),
    ("doc_id", "ascending"),
    ("start", "ascending"),
    ("draw", "ascending"),
]


def pack_documents(
    docs: DataFrame,
    encoder: TextEncoder,
    *,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
    group_documents: int = GROUP_DOCUMENTS,
    seed: int = 0,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return one row per packed piece: doc_id, start, length, doc_tokens, token_ids, sequence_id and offset.

    Each document is tokenized and terminated with ``end_id``, so a null or empty text yields only that token.
    A document is split only if it exceeds ``capacity``, into full sequences plus a remainder. ``token_ids`` are
    little-endian uint32 values. Pieces within a sequence are contiguous, but sequence ids are not consecutive.

    Pieces are assigned to groups by a seeded hash and each group is packed independently, with length ties broken
    by id. Results are reproducible across runs. Duplicate rows are all packed and are spread across groups, as are
    the pieces of a long text. Null ids are preserved, other columns are ignored, and empty input returns no rows.
    """
    apply_default_settings(docs.sparkSession, BATCH_SETTINGS)
    texts = docs.select(doc_id, text).toDF("doc_id", "text")
    doc_count, total_bytes = texts.agg(count("*"), F.sum(octet_length("text"))).first()
    group_count = max(
        1,
        math.ceil(doc_count / group_documents),
        math.ceil((total_bytes or 0) / GROUP_BYTES),
    )
    piece_schema = (
        f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_PIECE_COLUMNS}"
    )
    end_token = end_id.to_bytes(ID_BYTES, "little")

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        occurrences = Counter()
        for batch in batches:
            ids = batch["doc_id"]
            for chunk in iter_chunks(batch["text"], _ENCODE_CHUNK_BYTES):
                documents = [tokens + end_token for tokens in encoder.encode(chunk)]
                yield _split_documents(
                    ids[: len(chunk)], documents, capacity, occurrences
                )
                ids = ids[len(chunk) :]

    def pack_group(key: tuple, group: pa.Table) -> pa.Table:
        pieces = group.sort_by(_PIECE_SORT_KEYS)
        bins, offsets = first_fit(pieces["length"].to_pylist(), capacity)
        sequence_ids = (key[0].as_py() << _SEQUENCE_BITS) + np.array(bins, np.int64)
        packed = pieces.drop_columns(["draw", "group"]).append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(offsets, pa.int64()))

    pieces = texts.mapInArrow(tokenize_and_split, f"{piece_schema}, draw long")
    if hot_keys := HotKeys.find(texts, ["doc_id"], MIN_SPLIT_ROWS):
        # Salt hot keys by partition: every task numbers duplicates from 1, which would skew them into a few groups.
        salted_hash = xxhash64("draw", spark_partition_id())
        pieces = pieces.withColumn(
            "draw", when(hot_keys.is_hot, salted_hash).otherwise(col("draw"))
        )
    with_group = pieces.withColumn(
        "group", pmod(xxhash64(lit(seed), "draw", "start"), lit(group_count))
    )
    return with_group.groupBy("group").applyInArrow(
        pack_group, f"{piece_schema}, sequence_id long, offset long"
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Return one row per sequence: ``token_ids`` padded to ``capacity``, and per-piece ``doc_ids`` and ``lengths``."""
    sorted_pieces = sort_array(
        collect_list(struct("offset", "doc_id", "length", "token_ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(sorted_pieces.alias("pieces"))
    tokens = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, piece: concat(acc, piece)
    )
    return sequences.select(
        "sequence_id",
        rpad(
            tokens, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
        ).alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.length").alias("lengths"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> tuple[list[int], list[int]]:
    """Assign each item, in order, to the first bin it fits in, and return the bin indices and offsets.

    The bins are the leaves of a tournament tree in which each node stores the maximum free space in its subtree,
    so one top-down pass finds the bin and one bottom-up pass updates its ancestors.
    """
    leaf_count = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * leaf_count)
    bins, offsets = [], []
    for length in lengths:
        node = 1
        while node < leaf_count:
            node = 2 * node + (free_space[2 * node] < length)
        bins.append(node - leaf_count)
        offsets.append(capacity - free_space[node])
        free_space[node] -= length
        while node > 1:
            node //= 2
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets


def _split_documents(
    ids: pa.Array, documents: Sequence[bytes], capacity: int, occurrences: Counter
) -> pa.RecordBatch:
    """Split documents at ``capacity``. ``draw`` is a hash of the id, tokens and their occurrence count in the task."""
    pieces = []
    for row_idx, (doc_id, tokens) in enumerate(zip(ids.to_pylist(), documents)):
        fingerprint = xxhash.xxh64_digest(repr(doc_id).encode() + tokens)
        occurrences[fingerprint] += 1
        row_hash = xxhash.xxh64_intdigest(fingerprint, occurrences[fingerprint]) >> 1
        token_count = len(tokens) // ID_BYTES
        for start in range(0, token_count, capacity):
            piece = tokens[start * ID_BYTES : (start + capacity) * ID_BYTES]
            pieces.append(
                (row_idx, start, len(piece) // ID_BYTES, token_count, piece, row_hash)
            )
    row_indices, *columns = map(pa.array, zip(*pieces))
    return pa.record_batch(
        [ids.take(row_indices), *columns],
        ["doc_id", "start", "length", "doc_tokens", "token_ids", "draw"],
    )
