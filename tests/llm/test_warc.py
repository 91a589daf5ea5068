"""Tests for WARC reading and writing. All pages and records are synthetic, and some are deliberately corrupted."""

import io
from datetime import UTC, datetime

import pytest
import zstandard
from pyspark.sql.functions import col

from tests.helpers import assert_same_rows, create_df
from tests.llm.corpus import generate_text
from wakeline.llm.warc import extract_page_id, read_archives, write_archives
from wakeline.llm.warc_format import (
    DICTIONARY_FRAME_MAGIC,
    InvalidRecord,
    parse_record,
    read_archive,
)

RECORD = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nwarc-record-id: <urn:a>\r\nWARC-Date: 2025-03-03T00:00:00Z\r\n"
    b"WARC-Target-URI: http://a.invalid/\r\nNote: two\r\n  lines\r\n"
    b"WARC-Block-Digest: sha1:a9993e364706816aba3e25717850c26c9cd0d89d\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
)
PAGES_SCHEMA = "page_id bigint, url string, html string"


def make_skippable_frame(magic, content):
    return magic + len(content).to_bytes(4, "little") + content


def read(archive, max_record_bytes=10_000):
    return [
        record.error or record.payload
        for record in read_archive(io.BytesIO(archive), max_record_bytes)
    ]


def test_parses_case_insensitive_header_names_and_folded_values():
    record = parse_record(RECORD)
    assert (record.record_type, record.headers["note"], record.payload_bytes) == (
        "resource",
        "two lines",
        3,
    )
    assert record.payload_digest == "sha1:VGMT4NSHA2AWVOR6EVYXQUGCNSONBWE5"


@pytest.mark.parametrize(
    "old, new, fault",
    [
        (b"WARC/1.0", b"WARC/9", "version"),
        (b"Length: 3", b"Length: 2", "does not end"),
        (b"Length: 3", b"Length: 30", "does not end"),
        (b"abc\r\n\r\n", b"abc\r\n\r\n" + RECORD, "does not end"),
        (b"Length: 3", b"Length: -3", "not a number"),
        (b"Note", b"Content-Length", "repeated"),
        (b"Note:", b"Note", "no name"),
        (b"WARC-Date", b"Date", "warc-date is missing"),
        (b"WARC-Target-URI", b"Target", "warc-target-uri is missing"),
        (b"T00:00:00Z", b" noon", "not a UTC time"),
        (b"two", b"\xff", "not UTF-8"),
        (b"\r\nabc", b"\r\nabd", "digest does not match"),
    ],
)
def test_rejects_invalid_records(old, new, fault):
    with pytest.raises(InvalidRecord, match=fault):
        parse_record(RECORD.replace(old, new))


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_raw_or_compressed_dictionary_and_ignores_other_skippable_frames(pack):
    dictionary = zstandard.train_dictionary(
        2000, [RECORD + generate_text(seed, 20).encode() for seed in range(100)]
    )
    record_frame = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dictionary_frame = make_skippable_frame(
        DICTIONARY_FRAME_MAGIC, pack(dictionary.as_bytes())
    )
    extension_frame = make_skippable_frame(b"\x50\x2a\x4d\x18", b"?")
    assert read(dictionary_frame + record_frame + extension_frame + record_frame) == [
        b"abc",
        b"abc",
    ]
    assert "ictionary" in read(record_frame)[0]


def test_reports_corruption_without_losing_valid_records():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupt_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    oversized_frame = zstandard.compress(b"\0" * 10**6)
    results = read(
        valid_frame
        + corrupt_frame
        + valid_frame
        + b"junk" * 40_000
        + valid_frame
        + oversized_frame
        + valid_frame
        + valid_frame[:-9]
    )
    assert results[::2] == [b"abc"] * 4
    for error, expected in zip(
        results[1::2],
        ["checksum", "no frame", "larger than allowed", "ends within"],
        strict=True,
    ):
        assert expected in error
    assert read(b"") == []


def test_pages_round_trip_through_multiple_archives_with_dictionaries(
    spark, tmp_path, sql_settings
):
    sql_settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "50"})
    rows = [
        (
            page_id,
            f"http://a.invalid/{page_id}",
            f"<p>{generate_text(page_id, 80)}\r\n\r\né</p>",
        )
        for page_id in range(400)
    ]
    rows.append((400, "http://a.invalid/long", generate_text(0, 100_000)))
    output_dir = tmp_path / "a [b] 50%"
    write_archives(
        create_df(spark, rows, PAGES_SCHEMA),
        str(output_dir),
        captured_at=datetime(2025, 3, 3, tzinfo=UTC),
        archive_bytes=1,
    )
    assert (
        sum(
            file.read_bytes().startswith(DICTIONARY_FRAME_MAGIC)
            for file in output_dir.iterdir()
        )
        >= 8
    )
    file_to_hide = next(output_dir.iterdir())
    file_to_hide.rename(file_to_hide.with_name("_renamed.warc.zst"))
    headers = col("headers")
    records_df = read_archives(spark, str(output_dir)).filter(
        headers["warc-date"] == "2025-03-03T00:00:00Z"
    )
    pages_df = records_df.select(
        extract_page_id(headers["warc-record-id"]),
        headers["warc-target-uri"],
        col("payload").cast("string"),
    )
    assert_same_rows(pages_df, rows)


def test_revisit_records_require_minimum_payload_size(spark, tmp_path):
    pages = [
        (1, "four"),
        (3, "four"),
        (3, "four"),
        (None, "four"),
        (4, "éa"),
        (5, "éa"),
        (6, None),
    ]
    pages_df = create_df(
        spark,
        [(page_id, None, html, "x") for page_id, html in pages],
        f"{PAGES_SCHEMA}, payload string",
    )
    write_archives(pages_df, str(tmp_path), min_revisit_bytes=4)
    id_columns = (
        extract_page_id(col("headers")[name])
        for name in ("warc-record-id", "warc-refers-to")
    )
    expected = [(page_id, 3, "revisit", 4, None) for page_id in (1, None)] + [
        (3, None, "response", 4, b"four")
    ] * 2
    expected += [
        (page_id, None, "response", 3, "éa".encode()) for page_id in (4, 5)
    ] + [(6, None, "response", 0, b"")]
    assert_same_rows(
        read_archives(spark, str(tmp_path)).select(
            *id_columns, "record_type", "payload_bytes", "payload"
        ),
        expected,
    )


def test_failed_write_leaves_no_archive(spark, tmp_path):
    pages_df = spark.range(40).selectExpr(
        "id AS page_id",
        "'u' AS url",
        "IF(id = 39, raise_error('made-up'), 'x') AS html",
    )
    with pytest.raises(Exception, match="made-up"):
        write_archives(pages_df, str(tmp_path))
    assert read_archives(spark, str(tmp_path)).isEmpty()
