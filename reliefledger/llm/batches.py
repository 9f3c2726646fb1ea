"""Utilities for processing text in Spark tasks by splitting Arrow batches into cache-sized chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from reliefledger.llm.rows import columns_except
from reliefledger.session import apply_default_settings

# Defaults that the text operators apply unless the session overrides them. Spark's default allows batches
# 16 times as large, and both the JVM and Python retain the memory allocated for their largest batch.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

# Maximum bytes of text per chunk. A text that exceeds the limit gets its own chunk.
CHUNK_BYTES = 2**20
# Fixed overhead added to the size of each text, so that chunks of empty texts are also bounded.
_BYTES_PER_TEXT = 16
# Odd 64-bit multiplier (2**64 divided by the golden ratio) that spreads n-gram hashes across all bits.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

BatchFunction = Callable[[pa.Array], Mapping[str, Sequence]]


def with_batch_columns(
    df: DataFrame,
    text: Column | str,
    batch_fn: BatchFunction,
    schema_ddl: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``batch_fn`` to each chunk of texts and add its output as the columns declared in ``schema_ddl``.

    Only the text column is sent to the Python worker, and only the new columns are sent back.
    """
    apply_default_settings(df.sparkSession, BATCH_SETTINGS)
    schema = StructType.fromDDL(schema_ddl)
    struct = to_arrow_type(schema)

    def process_batch(texts: pa.Array) -> pa.Array:
        results = [
            pa.StructArray.from_arrays(
                [pa.array(values[field.name], field.type) for field in struct],
                fields=struct,
            )
            for values in map(batch_fn, iter_chunks(texts, chunk_bytes))
        ]
        return pa.chunked_array(results, struct).combine_chunks()

    result_col = arrow_udf(process_batch, schema)(text)
    # The generator blocks predicate pushdown. A filter pushed below a plain projection would evaluate the UDF twice.
    return df.select(*columns_except(df, schema.names), inline(array(result_col)))


def arrow_schema(schema_ddl: str) -> pa.Schema:
    """Convert a DDL string to an Arrow schema. Parsing requires a Spark session, so call this on the driver."""
    return to_arrow_schema(StructType.fromDDL(schema_ddl))


def iter_chunks(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield consecutive chunks of whole texts, replacing nulls with empty strings."""
    texts = texts.fill_null("")
    offsets = lengths_to_offsets(pc.binary_length(texts).to_numpy() + _BYTES_PER_TEXT)
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            np.searchsorted(offsets, offsets[start] + max_bytes, side="right") - 1,
        )
        yield texts[start:stop]
        start = stop
    # Workers are reused across tasks, and the next task may need this memory for non-Arrow allocations.
    pa.default_memory_pool().release_unused()


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(
    values: np.ndarray, offsets: np.ndarray, dtype: type = np.int64
) -> np.ndarray:
    """Sum each segment of ``values``, returning 0 for empty segments. The segments must cover all values."""
    sums = np.zeros(len(offsets) - 1, dtype)
    is_nonempty = offsets[1:] > offsets[:-1]
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty], dtype=dtype)
    return sums


def extend_hashes(hashes: np.ndarray | int, symbols: np.ndarray) -> np.ndarray:
    """Return the hash of each n-gram after appending one symbol. The empty n-gram has hash 0."""
    extended = (np.uint64(hashes) + symbols + np.uint64(1)) * _HASH_MULTIPLIER
    extended ^= extended >> np.uint64(29)
    return extended


def hash_ngrams(ngrams: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash for each row of a symbol matrix."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for symbols in ngrams.T:
        hashes = extend_hashes(hashes, symbols)
    return hashes


def iter_char_ngrams(
    texts: pa.Array, order: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (n-gram matrix, per-text row offsets), where each row is the code point n-gram ending at a character.

    Texts are left-padded with spaces. A text longer than one chunk spans multiple matrices.
    """
    offsets = lengths_to_offsets(pc.utf8_length(texts).to_numpy())
    code_points = np.frombuffer(
        (" " * (order - 1) + "".join(texts.to_pylist())).encode("utf-32-le"), "<u4"
    )
    for start in range(0, offsets[-1], CHUNK_BYTES):
        stop = min(start + CHUNK_BYTES, offsets[-1])
        columns = np.stack(
            [code_points[start + shift : stop + shift] for shift in range(order)]
        )
        for char_idx in range(order - 1):
            positions = offsets[:-1] + char_idx
            columns[
                : order - 1 - char_idx,
                positions[(positions >= start) & (positions < stop)] - start,
            ] = ord(" ")
        yield columns.T, np.clip(offsets, start, stop) - start


@dataclass(frozen=True)
class TokenizedBatch:
    """Dictionary-encoded words, split on ASCII whitespace. Text i is ``distinct[ids[bounds[i] : bounds[i + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedBatch:
        token_lists = pc.ascii_split_whitespace(texts)
        tokens = token_lists.flatten()
        offsets = token_lists.offsets.to_numpy()
        is_word = pc.not_equal(tokens, "")
        empty_indices = (
            pc.indices_nonzero(pc.invert(is_word)).to_numpy().astype(np.int64)
        )
        encoded = (
            tokens.filter(is_word) if len(empty_indices) else tokens
        ).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            offsets - np.searchsorted(empty_indices, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, word_values: Sequence, dtype: type = np.int64) -> np.ndarray:
        """Sum ``word_values`` (one value per distinct word) over the words of each text."""
        return segment_sums(
            np.asarray(word_values, dtype)[self.ids], self.bounds, dtype
        )
