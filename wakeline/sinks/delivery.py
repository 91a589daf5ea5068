"""Buffered HTTP delivery to external stores, with retries.

Spark encodes the records and hashes them into a fixed number of buckets (``lanes``). Tasks split each bucket into
size-limited requests. Buffers and labels are derived only from the records, so a retried task sends the same requests
regardless of cluster size. Stores that support labels deduplicate those requests, and keyed writes are idempotent.
"""

import hashlib
import itertools
import json
import sys
import urllib.request
from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import quote, urljoin, urlsplit

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from wakeline.files import resolve_filesystem
from wakeline.sinks.retry import Retry

# Pickle task code by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(sys.modules[Retry.__module__])

BUFFER_BYTES = 2**20
DEFAULT_BUCKETS = 64
MAX_REDIRECTS = 3
RECEIPT_SCHEMA = "destination string, label string, record_count bigint, body_bytes bigint, attempts bigint"


class Request(NamedTuple):
    label: str
    method: str
    path: str
    headers: dict[str, str]
    body: bytes


# Sends a request and returns the response body, if any. Raises if the request fails.
Transport = Callable[[Request], bytes | None]


@dataclass(frozen=True)
class HttpTransport:
    """Sends requests to an HTTP server. Pass credentials in ``headers``.

    A frontend may redirect a request. Redirects are followed with credentials attached, but only to the original
    host or ``trusted_hosts``, and never from HTTPS to HTTP.
    """

    base_url: str
    headers: Mapping[str, str] = field(default_factory=dict, repr=False)
    timeout_seconds: float = 60
    trusted_hosts: Collection[str] = ()

    def __call__(self, request: Request) -> bytes:
        url = self.base_url.rstrip("/") + request.path
        headers = {**self.headers, **request.headers}
        for _ in range(MAX_REDIRECTS + 1):
            http_request = urllib.request.Request(
                url, request.body, headers, method=request.method
            )
            try:
                with urllib.request.urlopen(
                    http_request, timeout=self.timeout_seconds
                ) as response:
                    return response.read()
            except HTTPError as error:
                if error.code not in (
                    HTTPStatus.TEMPORARY_REDIRECT,
                    HTTPStatus.PERMANENT_REDIRECT,
                ):
                    raise
                url = self._trusted(urljoin(url, error.headers["Location"]))
        raise OSError(f"more than {MAX_REDIRECTS} redirects")

    def _trusted(self, url: str) -> str:
        base = urlsplit(self.base_url)
        target = urlsplit(url)
        if target.hostname not in (
            base.hostname,
            *self.trusted_hosts,
        ) or target.scheme not in (base.scheme, "https"):
            raise PermissionError(
                f"refusing a redirect to {target.scheme}://{target.hostname}"
            )
        return url


@dataclass(frozen=True)
class FileTransport:
    """Dry-run transport that writes requests to files. ``folder`` is a shared path with a URI scheme."""

    folder: str

    def __call__(self, request: Request) -> None:
        fs, folder = resolve_filesystem(self.folder)
        fs.create_dir(folder)
        header_lines = [
            f"{request.method} {request.path}",
            *(f"{k}: {v}" for k, v in request.headers.items()),
        ]
        with fs.open_output_stream(f"{folder}/{request.label}.request") as output:
            output.write("\n".join([*header_lines, "", ""]).encode() + request.body)


class Endpoint:
    """Base class for building store-specific requests from buffered JSON records and validating the responses."""

    def request(self, label: str, destination: str, records: list[bytes]) -> Request:
        raise NotImplementedError

    def check(self, response_body: bytes) -> None:
        """Raise if the response body reports a failure despite a successful status code."""


class WideColumnGateway(Endpoint):
    """Builds multi-row puts for a wide-column store's REST gateway. The destination is a table."""

    def request(self, label: str, destination: str, records: list[bytes]) -> Request:
        path = f"/{quote(destination, safe=':')}/rows"
        body = b'{"Row":[' + b",".join(records) + b"]}"
        return Request(label, "PUT", path, {"Content-Type": "application/json"}, body)


class StreamLoad(Endpoint):
    """Builds labelled requests that load JSON lines into a warehouse. The destination is ``database.table``."""

    def request(self, label: str, destination: str, records: list[bytes]) -> Request:
        database, table = (quote(name, safe="") for name in destination.split(".", 1))
        headers = {
            "label": label,
            "format": "json",
            "read_json_by_line": "true",
            "Expect": "100-continue",
        }
        return Request(
            label,
            "PUT",
            f"/api/{database}/{table}/_stream_load",
            headers,
            b"\n".join(records),
        )

    def check(self, response_body: bytes) -> None:
        response = json.loads(response_body)
        already_loaded = response.get("ExistingJobStatus") == "FINISHED"
        if (
            response.get("Status") not in ("Success", "Publish Timeout")
            and not already_loaded
        ):
            raise OSError(f"the load was refused: {response.get('Message')}")


class BrokerProxy(Endpoint):
    """Builds produce requests for a Kafka REST proxy. The destination is a topic."""

    def request(self, label: str, destination: str, records: list[bytes]) -> Request:
        path = f"/topics/{quote(destination, safe='')}"
        body = b'{"records":[' + b",".join(records) + b"]}"
        return Request(
            label,
            "POST",
            path,
            {"Content-Type": "application/vnd.kafka.binary.v2+json"},
            body,
        )

    def check(self, response_body: bytes) -> None:
        response = json.loads(response_body)
        for result in [response, *response.get("offsets", [])]:
            if result.get("error_code"):
                raise OSError(
                    f"a message was refused: {result.get('error') or result.get('message')}"
                )


@dataclass(frozen=True)
class ExternalStore:
    """Writes to an endpoint over a transport, using up to ``writers`` concurrent tasks and at most one per bucket.

    Labels depend on ``lanes`` (the bucket count) and ``buffer_bytes``, so keep both unchanged when retrying a delivery.
    """

    endpoint: Endpoint
    transport: Transport
    writers: int | None = None
    buffer_bytes: int = BUFFER_BYTES
    retry: Retry = Retry()
    lanes: int = DEFAULT_BUCKETS

    def deliver(self, df: DataFrame) -> DataFrame:
        """Send ``(destination, record_id, record)`` rows and return one receipt per request.

        Delivery is lazy: requests are sent when the returned DataFrame is evaluated.
        Records with the same id are ordered by the ``place`` column, if present.
        """
        num_writers = self.writers or df.sparkSession.sparkContext.defaultParallelism
        encoded_df = df.selectExpr(
            f"pmod(xxhash64(record_id), {self.lanes:d}) AS lane",
            "destination",
            "binary(record_id) AS record_id",
            "place" if "place" in df.columns else "0 AS place",
            "binary(record) AS record",
        )
        sorted_df = encoded_df.repartition(
            num_writers, "lane", "destination"
        ).sortWithinPartitions(*encoded_df.columns)
        return sorted_df.drop("place").mapInArrow(self._send_all, RECEIPT_SCHEMA)

    def _send_all(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(*(column.to_pylist() for column in batch.columns))
        )
        buckets = (
            (row[1:] for row in bucket)
            for _, bucket in itertools.groupby(rows, key=lambda row: row[0])
        )
        for label, destination, records in (
            buf for bucket in buckets for buf in buffers(bucket, self.buffer_bytes)
        ):
            request = self.endpoint.request(label, destination, records)
            receipt = {
                "destination": destination,
                "label": label,
                "record_count": len(records),
                "body_bytes": len(request.body),
                "attempts": self.send(request),
            }
            yield pa.RecordBatch.from_pylist([receipt])

    def send(self, request: Request) -> int:
        """Send a request with retries and return the number of attempts."""
        attempts = 0

        def send_once() -> int:
            nonlocal attempts
            attempts += 1
            if (response_body := self.transport(request)) is not None:
                self.endpoint.check(response_body)
            return attempts

        return self.retry.run(send_once)


def buffers(
    rows: Iterable[tuple[str, bytes, bytes]], max_bytes: int
) -> Iterator[tuple[str, str, list[bytes]]]:
    """Batch sorted ``(destination, record_id, record)`` rows into ``(label, destination, records)`` buffers.

    A record larger than ``max_bytes`` gets its own buffer.
    """
    for destination, group in itertools.groupby(rows, key=lambda row: row[0]):
        records = []
        size = 0
        digest = hashlib.sha256(destination.encode())
        for _, record_id, record in group:
            if records and size + len(record) > max_bytes:
                yield digest.hexdigest(), destination, records
                records = []
                size = 0
                digest = hashlib.sha256(digest.digest())
            records.append(record)
            size += len(record) + 1
            digest.update(b"\0" + record_id + b"\0" + record)
        yield digest.hexdigest(), destination, records
