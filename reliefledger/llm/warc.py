"""Read and write ``.warc.zst`` archives: a dictionary in a leading skippable frame, then one frame per record.

Reads and writes use Spark's built-in file sources, so they support every file system that Spark does, and
failed or duplicate task attempts leave no partial archives.
"""

from __future__ import annotations

from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    isnotnull,
    lit,
    regexp_extract,
    sha1,
    substring,
    when,
)

from reliefledger.llm.batches import arrow_schema
from reliefledger.llm.rows import MIN_SPLIT_ROWS, deterministic_uniform
from reliefledger.llm.warc_records import format_record, parse_record
from reliefledger.llm.zstd_frames import (
    EMPTY_FRAME,
    ArchiveError,
    build_dictionary_frame,
    decompress_frames,
)
from reliefledger.operators.skew import HotKeys, salted_lookup_join
from reliefledger.storage.files import ClusterPath
from reliefledger.storage.scratch import materialize

SUFFIX = ".warc.zst"
# Below this size a revisit record saves too little to be worth the indirection.
MIN_REVISIT_BYTES = 1_000

DICTIONARY_BYTES = 2**16
# Dictionary training limits: the number of sampled records and the payload bytes per record.
DICTIONARY_RECORDS = 1_000
DICTIONARY_PAYLOAD_BYTES = 2**14

RECORD_COLUMNS = (
    "path string, offset long, length long, record_type string, record_id string, refers_to string, target_uri string, "
    "headers map<string, string>, payload binary, payload_bytes long, payload_digest string, problem string"
)

_BATCH_BYTES = 4 * 2**20
_BATCH_RECORDS = 256


def read_archives(
    spark: SparkSession, path: str, *, payloads: bool = True, strict: bool = True
) -> DataFrame:
    """Read the archives at ``path`` (a file, directory or glob) into one ``RECORD_COLUMNS`` row per record.

    Checksums, mandatory headers, lengths and digests are validated. A corrupt record fails the job or, with
    ``strict=False``, produces a row with only its location and ``problem``. ``offset`` and ``length`` refer to the
    record's frame. A revisit has no payload but reports the size and digest of the original. With
    ``payloads=False``, payloads are validated but not returned. An empty file or directory produces no rows.

    Each task holds one compressed archive (at most 2 GB) in memory and decompresses it a few megabytes at a time.
    """
    schema = arrow_schema(RECORD_COLUMNS)

    def decode_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for batch in batches:
            for file_path, archive in zip(batch["path"].to_pylist(), batch["content"]):
                for offset, length, content in decompress_frames(
                    memoryview(archive.as_buffer())
                ):
                    row = _try_parse_record(content) | {
                        "path": file_path,
                        "offset": offset,
                        "length": length,
                    }
                    if strict and "problem" in row:
                        raise ArchiveError(
                            f"{file_path}, at byte {offset}: {row['problem']}"
                        )
                    rows.append(row if payloads else row | {"payload": None})
                    buffered_bytes += len(rows[-1].get("payload") or b"") + 1_000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter=f"*{SUFFIX}", recursiveFileLookup=True
    )
    return files.select("path", "content").mapInArrow(decode_archives, RECORD_COLUMNS)


def write_archives(
    pages: DataFrame,
    path: str,
    captured_at: datetime,
    *,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    level: int = 3,
    page_id: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one record per row to the new directory ``path``, one archive per task. ``captured_at`` is in UTC.

    The payload is the UTF-8 HTML, with null treated as empty. Identical payloads of at least ``min_revisit_bytes``
    are deduplicated: the page with the largest ID is the response and the others become revisits. Null IDs sort
    lowest, and duplicate rows produce duplicate records. Record IDs are ``urn:page:<id>:<SHA-1>``. A missing URL is
    written as ``about:blank``, and whitespace and control characters in URLs are percent-encoded. Long pages are
    not truncated, other columns are ignored, and empty input produces a directory with no records.
    """
    date = captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = coalesce(col(html).cast("binary"), lit(b""))
    hashed_pages = (
        pages.select(page_id, url, payload)
        .toDF("page_id", "url", "payload")
        .withColumn("digest", sha1("payload"))
    )
    digests = materialize(
        hashed_pages.select("page_id", "digest", F.length("payload").alias("size")),
        "digests",
    )
    responses = (
        digests.filter(col("size") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), count("*").alias("pages"))
        .filter("pages > 1")
    )
    hot_keys = HotKeys.find(digests, ["digest"], MIN_SPLIT_ROWS)
    joined = salted_lookup_join(
        hashed_pages, materialize(responses, "responses"), ["digest"], "left", hot_keys
    )
    is_revisit = isnotnull("response_id") & ~col("page_id").eqNullSafe(
        col("response_id")
    )
    records = joined.select(
        _record_id("page_id"),
        "url",
        "payload",
        when(is_revisit, _record_id("response_id")),
    )
    dictionary = _train_dictionary(hashed_pages, digests.count(), date)

    def encode_records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compression_dict = (
            zstandard.ZstdCompressionDict(dictionary) if dictionary else None
        )
        compressor = zstandard.ZstdCompressor(
            level, dict_data=compression_dict, write_checksum=True
        )
        dictionary_frame = build_dictionary_frame(dictionary) if dictionary else b""
        for batch in batches:
            for start in range(0, len(batch), _BATCH_RECORDS):
                rows = zip(
                    *(
                        column.to_pylist()
                        for column in batch.slice(start, _BATCH_RECORDS).columns
                    )
                )
                serialized = (
                    format_record(record_id, uri, date, body, ref_id)
                    for record_id, uri, body, ref_id in rows
                )
                yield pa.record_batch(
                    {
                        "frames": [
                            b"".join(
                                [
                                    dictionary_frame,
                                    *map(compressor.compress, serialized),
                                ]
                            )
                        ]
                    }
                )
                dictionary_frame = b""

    # The text writer copies bytes unchanged but requires a line separator, so use a skippable frame as the separator.
    frames = records.toDF("record_id", "url", "payload", "refers_to").mapInArrow(
        encode_records, "frames binary"
    )
    writer = frames.select(col("frames").cast("string")).write.option(
        "maxRecordsPerFile", 0
    )
    writer.text(path, compression="none", lineSep=EMPTY_FRAME.decode("ascii"))
    for part_file in ClusterPath(pages.sparkSession, f"{path}/part-*.txt").matches():
        ClusterPath(pages.sparkSession, part_file).rename(
            part_file.removesuffix(".txt") + SUFFIX
        )


def page_id_of(record_id: Column | str) -> Column:
    """Extract the integer page ID from a record ID generated by ``write_archives``, or null if there is none."""
    return regexp_extract(record_id, "^urn:page:(-?[0-9]+):", 1).try_cast("long")


def _record_id(page_id: str) -> Column:
    return concat_ws(
        ":", lit("urn:page"), coalesce(col(page_id).cast("string"), lit("")), "digest"
    )


def _train_dictionary(pages: DataFrame, page_count: int, date: str) -> bytes:
    """Train a compression dictionary on a sample. Return empty bytes (no dictionary) if there are too few records."""
    payload_prefix = substring("payload", 1, DICTIONARY_PAYLOAD_BYTES).alias("payload")
    sample = pages.filter(
        deterministic_uniform("page_id", "url") * page_count < DICTIONARY_RECORDS
    )
    rows = (
        sample.select(_record_id("page_id").alias("id"), "url", payload_prefix)
        .orderBy("id")
        .take(DICTIONARY_RECORDS)
    )
    records = [
        format_record(row.id, row.url, date, bytes(row.payload), None) for row in rows
    ]
    try:
        return zstandard.train_dictionary(
            DICTIONARY_BYTES, records, k=1024, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _try_parse_record(content: bytes | ArchiveError) -> dict:
    if isinstance(content, ArchiveError):
        return {"problem": str(content)}
    try:
        return parse_record(content)
    except ArchiveError as error:
        return {"problem": str(error)}
