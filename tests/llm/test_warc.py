"""Tests for Zstandard-compressed WARC archives. The records are synthetic, and any corruption is deliberate."""

import hashlib
import io
import struct
from datetime import datetime

import pytest
import zstandard

from reliefledger.llm.queries import archived_pages
from reliefledger.llm.sql_checks import ARCHIVED_PAGES_SQL
from reliefledger.llm.warc import page_id_of, read_archives, write_archives
from reliefledger.llm.warc_records import parse_record
from reliefledger.llm.zstd_frames import (
    DICTIONARY_MAGIC,
    ArchiveError,
    decompress_frames,
)
from tests.comparing import assert_same_rows
from tests.llm.corpus import make_df, prose, run_sql, with_conflicting_columns

CAPTURED_AT = datetime(2024, 5, 6)
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:test:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"WARC-Target-URI: <http://example.org/>\r\nNote: folded\r\n\tline\r\nNote: twice\r\n"
    b"WARC-Block-Digest: sha256:%s\r\nContent-Length: 9\r\n\r\nab\r\n\r\ncde\r\n\r\n"
) % hashlib.sha256(b"ab\r\n\r\ncde").hexdigest().encode()


def page(page_id, html):
    return {"page_id": page_id, "url": f"http://example.org/{page_id}", "html": html}


def read_frame_contents(archive):
    return [content for _, _, content in decompress_frames(memoryview(archive))]


def test_round_trip_matches_sql(spark, corpus_dir):
    assert_same_rows(
        archived_pages(spark, corpus_dir).collect(),
        run_sql(corpus_dir, ARCHIVED_PAGES_SQL),
    )


def test_archives_have_leading_dictionary_and_one_standard_frame_per_record(
    spark, tmp_path
):
    html_by_id = {page_id: f"<p>{prose(page_id, 200)}</p>" for page_id in range(200)}
    write_archives(
        make_df(spark, [page(*pair) for pair in html_by_id.items()], "pages"),
        str(tmp_path / "out"),
        CAPTURED_AT,
    )
    rows = (
        read_archives(spark, str(tmp_path / "out"))
        .withColumn("page_id", page_id_of("record_id"))
        .collect()
    )
    assert {row.page_id: row.payload.decode() for row in rows} == html_by_id

    for file in (tmp_path / "out").glob("*.warc.zst"):
        data, frame_spans = file.read_bytes(), sorted(
            (r.offset, r.length) for r in rows if r.path.endswith(file.name)
        )
        magic, size = struct.unpack_from("<II", data)
        dictionary = zstandard.ZstdCompressionDict(
            zstandard.decompress(data[8 : 8 + size])
        )
        decompressor = zstandard.ZstdDecompressor(dict_data=dictionary)
        records = [
            decompressor.decompress(data[start : start + length])
            for start, length in frame_spans
        ]
        assert magic == DICTIONARY_MAGIC and all(
            record.count(b"WARC/1.1\r\n") == 1 for record in records
        )
        assert decompressor.stream_reader(
            io.BytesIO(data), read_across_frames=True
        ).read() == b"".join(records)
        assert all(
            isinstance(content, ArchiveError)
            for content in read_frame_contents(data[8 + size :])
        )


@pytest.mark.parametrize("store", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_frames_without_content_size(store):
    dictionary = zstandard.train_dictionary(
        4096, [prose(i).encode() for i in range(200)]
    )
    compress = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress
    dictionary_bytes = store(dictionary.as_bytes())
    texts = [RECORD, b"\0" * 500_000, prose(0, 50_000).encode()]
    skippable_frame = struct.pack("<II", DICTIONARY_MAGIC - 1, 3) + b"abc"
    archive = (
        struct.pack("<II", DICTIONARY_MAGIC, len(dictionary_bytes))
        + dictionary_bytes
        + skippable_frame.join(map(compress, texts))
    )
    assert read_frame_contents(archive) == texts


def test_parses_folded_repeated_and_mixed_case_headers():
    row = parse_record(RECORD)
    assert (row["target_uri"], row["payload"]) == (
        "http://example.org/",
        b"ab\r\n\r\ncde",
    )
    assert dict(row["headers"])["note"] == "folded line, twice"


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "starts with"),
        (b"Note: twice", b"no colon", "not a header"),
        (b"WARC-Record-ID", b"Other", "lacks warc-record-id"),
        (b"WARC-Target-URI", b"Other", "lacks warc-target-uri"),
        (b"resource", b"revisit", "lacks warc-profile"),
        (b"2020-01-02", b"2020-13-02", "not a date"),
        (b"Length: 9", b"Length: -9", "not a number"),
        (b"Length: 9", b"Length: 2", "Content-Length is 2"),
        (b"Length: 9", b"Length: 99", "Content-Length is 99"),
        (b"cde\r\n\r\n", b"cde\r\n\r\n" + RECORD, "Content-Length is 9"),
        (b"\ncde", b"\ncdX", "does not match"),
        (b"sha256:", b"sha256:?", "cannot be read"),
    ],
)
def test_rejects_malformed_record(right, wrong, complaint):
    with pytest.raises(ArchiveError, match=complaint):
        parse_record(RECORD.replace(right, wrong))


def test_corrupt_frames_raise_in_strict_mode_and_are_flagged_otherwise(spark, tmp_path):
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    (tmp_path / "a.warc.zst").write_bytes(
        valid_frame
        + valid_frame[:-1]
        + bytes([valid_frame[-1] ^ 1])
        + valid_frame
        + valid_frame[:-9]
    )
    (tmp_path / "b.warc.zst").write_bytes(b"not compressed")
    (tmp_path / "c.warc.zst").write_bytes(b"")
    errors = [
        row.problem
        for row in sorted(read_archives(spark, str(tmp_path), strict=False).collect())
    ]
    assert "checksum" in errors.pop(1)
    assert errors == [
        None,
        None,
        "the archive ends inside a frame",
        "not a Zstandard frame",
    ]
    with pytest.raises(Exception, match=f"a.warc.zst, at byte {len(valid_frame)}"):
        read_archives(spark, str(tmp_path / "a.warc.zst")).collect()


def test_handles_skewed_payload_duplicate_rows_null_ids_and_extra_columns(
    spark, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [page(i, "h" * 1000 if i % 3 == 0 else str(i)) for i in range(1500)]
    pages_df = with_conflicting_columns(
        make_df(spark, [*rows, rows[1497], rows[3], page(None, "h" * 1000)], "pages")
    )
    write_archives(pages_df, str(tmp_path / "out"), CAPTURED_AT)
    records_df = read_archives(spark, str(tmp_path / "out")).filter(
        "payload_bytes = 1000"
    )
    counts = (
        records_df.groupBy(
            "record_type", page_id_of("refers_to"), records_df.payload.isNull()
        )
        .count()
        .collect()
    )
    assert_same_rows(
        counts, [("response", None, False, 2), ("revisit", 1497, True, 501)]
    )
