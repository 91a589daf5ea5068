"""Read and write Zstandard-compressed web archives (``.warc.zst``)."""

import io
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    make_valid_utf8,
    regexp_extract,
    sha2,
    struct,
)

from wakeline.files import Folder, resolve_filesystem
from wakeline.llm.tasks import BATCH_BYTES, map_batches
from wakeline.llm.warc_format import (
    format_record,
    labelled_digest,
    read_archive,
    write_archive_dictionary,
)
from wakeline.plans.joins import lookup_join
from wakeline.plans.staging import materialize, staged
from wakeline.sources.log_folder import LogFolder

ARCHIVE_BYTES = 128 * 2**20
MAX_RECORD_BYTES = 256 * 2**20
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORDS = (
    "archive string, offset bigint, error string, record_type string, headers map<string, string>, "
    "payload binary, payload_bytes bigint, payload_digest string"
)

_SUFFIX = ".warc.zst"
_PAGE_URN = "urn:wakeline:page:"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
# Estimated memory overhead per record, excluding the payload.
_HEADER_BYTES = 2000


def read_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read all archives under ``folder`` into one ``RECORDS`` row per record; see :class:`warc_format.Record`.

    Each archive is streamed by one task. Nothing is skipped silently: a frame that is corrupt, does not contain exactly
    one valid record, or decompresses to more than ``max_record_bytes`` produces a row with only its location and an
    ``error``. Returns an empty DataFrame if the folder has no archives.
    """
    root = Folder(spark, folder).path
    archives = materialize(
        LogFolder(spark, folder).files().filter(col("file_path").endswith(_SUFFIX))
    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator:
        (fs, base_path), rows, buffered_bytes = resolve_filesystem(root), [], 0
        for path in (
            path for batch in batches for path in batch["file_path"].to_pylist()
        ):
            with io.BufferedReader(
                fs.open_input_file(f"{base_path}/{path}"), BATCH_BYTES
            ) as stream:
                for record in read_archive(stream, max_record_bytes):
                    rows.append((path, *record))
                    buffered_bytes += _HEADER_BYTES + len(record.payload or b"")
                    if buffered_bytes >= BATCH_BYTES:
                        yield zip(*rows, strict=True)
                        rows, buffered_bytes = [], 0
        if rows:
            yield zip(*rows, strict=True)

    return map_batches(
        archives.repartition(max(1, archives.count())), read_partition, RECORDS
    )


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Add archives of up to roughly ``archive_bytes`` to ``folder``, with one record per ``(page_id, url, html)`` row.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest id is written as a response
    record and the others as revisit records referring to it. All other pages are responses, as are duplicates of that
    highest id. A null ``html`` is treated as empty, a null id sorts lowest, and a page without a URL uses its record id
    as the target URI. ``captured_at`` defaults to the current time.

    Tasks write to a staging directory and only files from attempts that Spark accepted are committed, so executor
    failure cannot drop or duplicate records.
    """
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    payload = coalesce(col("html").cast("binary"), lit(b""))
    page = struct("page_id", make_valid_utf8("url").alias("url"))
    hashed_df = pages.select(
        page.alias("page"), payload.alias("payload"), sha2(payload, 256).alias("sha256")
    )
    originals = hashed_df.filter(length("payload") >= min_revisit_bytes).groupBy(
        "sha256"
    )
    originals = originals.agg(
        F.max("page").alias("original"), count("*").alias("pages")
    ).filter("pages > 1")
    joined_df = lookup_join(hashed_df, originals, ["sha256"]).select(
        "page", "payload", "original"
    )

    target = Folder(pages.sparkSession, folder)
    destination = target.path
    with target.temporary_subfolder() as staging_dir:
        written_df = map_batches(
            joined_df,
            lambda batches: _write_staged_archives(
                batches, staging_dir, date, archive_bytes
            ),
            "name string",
        )
        with staged(written_df) as accepted_df:
            map_batches(
                accepted_df,
                lambda batches: _publish(batches, staging_dir, destination),
                "name string",
            ).count()


def extract_page_id(record_id: Column) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`, or null if there is none."""
    return regexp_extract(record_id, f"^<{_PAGE_URN}(-?[0-9]+)>$", 1).try_cast("bigint")


def _write_staged_archives(
    batches: Iterator[pa.RecordBatch], staging_dir: str, date: str, archive_bytes: int
) -> Iterator:
    """Write archives to ``staging_dir``, training each one's compression dictionary on its first batch of records."""
    fs, staging_path = resolve_filesystem(staging_dir)
    formatted_batches = (
        [_format_page_record(date, **row) for row in batch.to_pylist()]
        for batch in batches
    )
    for first_batch in formatted_batches:
        name = uuid.uuid4().hex
        with fs.open_output_stream(
            f"{staging_path}/{name}", compression=None
        ) as stream:
            compressor = write_archive_dictionary(stream, first_batch)
            for records in chain([first_batch], formatted_batches):
                stream.write(b"".join(map(compressor.compress, records)))
                if stream.tell() >= archive_bytes:
                    break
        yield [[name]]


def _publish(
    batches: Iterator[pa.RecordBatch], staging_dir: str, destination: str
) -> Iterator:
    """Move staged archives to their final paths, skipping any already moved by an earlier attempt."""
    (fs, staging_path), (_, destination_path) = resolve_filesystem(
        staging_dir
    ), resolve_filesystem(destination)
    for batch in batches:
        for name in batch["name"].to_pylist():
            if (
                fs.get_file_info(
                    archive_path := f"{destination_path}/{name}{_SUFFIX}"
                ).type
                == FileType.NotFound
            ):
                fs.move(f"{staging_path}/{name}", archive_path)
        yield batch.columns


def _format_page_record(
    date: str, page: dict, payload: bytes, original: dict | None
) -> bytes:
    http_head = _HTTP_HEAD % len(payload)
    headers = {
        "WARC-Type": "response",
        "WARC-Record-ID": f"<{_urn(page)}>",
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(page),
        "WARC-Payload-Digest": labelled_digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    if original is None or original["page_id"] == page["page_id"]:
        return format_record(headers, http_head + payload)
    revisit_headers = {
        "WARC-Type": "revisit",
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": f"<{_urn(original)}>",
        "WARC-Refers-To-Target-URI": _target_uri(original),
        "WARC-Refers-To-Date": date,
    }
    return format_record(headers | revisit_headers, http_head)


def _urn(page: dict) -> str:
    return (
        uuid.uuid4().urn
        if page["page_id"] is None
        else _PAGE_URN + quote(str(page["page_id"]))
    )


def _target_uri(page: dict) -> str:
    """Return the URL with invalid URI characters (including newlines) percent-encoded, or a URN if it is missing."""
    return quote(page["url"], safe="%/:?#[]@!$&'()*+,;=") if page["url"] else _urn(page)
