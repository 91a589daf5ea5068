"""Read and write WARC records (ISO 28500) and Zstandard-compressed WARC archives.

An archive may start with a skippable frame containing an optionally compressed dictionary. Each record is one frame.
"""

import base64
import hashlib
import io
import re
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

# Magic numbers for Zstandard frames, skippable frames, and the skippable frame that contains the dictionary.
FRAME_MAGIC = (0xFD2FB528).to_bytes(4, "little")
SKIPPABLE_MAGICS = {
    number.to_bytes(4, "little") for number in range(0x184D2A50, 0x184D2A60)
}
DICTIONARY_FRAME_MAGIC = (0x184D2A5D).to_bytes(4, "little")

DICTIONARY_BYTES = 64 * 2**10
# Headers required on every record, and the record types that also require a target URI.
REQUIRED_HEADERS = ("warc-record-id", "content-length", "warc-date", "warc-type")
TARGETED_TYPES = (
    "response",
    "resource",
    "request",
    "revisit",
    "conversion",
    "continuation",
)

_BLANK_LINE = b"\r\n\r\n"
_DATE = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?", re.ASCII)
_HEADER = re.compile(r"([!-9;-~]+):(.*)", re.DOTALL)
_HTTP_LENGTH = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_READ_BYTES = 2**16


class InvalidRecord(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """A parsed record, or a parse ``error``, at a byte ``offset`` in an archive. Header names are lowercase.

    The payload is the stored body for HTTP messages and the content block for other records. A revisit record
    has no payload; its digest and length are the values it declares for the payload it references.
    """

    offset: int
    error: str | None = None
    record_type: str | None = None
    headers: dict[str, str] | None = None
    payload: bytes | None = None
    payload_bytes: int | None = None
    payload_digest: str | None = None


def labelled_digest(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def format_record(headers: Mapping[str, str], block: bytes) -> bytes:
    fields = {
        **headers,
        "WARC-Block-Digest": labelled_digest(block),
        "Content-Length": len(block),
    }
    header_text = "\r\n".join(
        ["WARC/1.1", *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header_text.encode(), _BLANK_LINE, block, _BLANK_LINE])


def parse_record(data: bytes, offset: int = 0) -> Record:
    """Parse a single record from ``data``, validating its version, headers, length and digests."""
    header_bytes, _, remainder = data.partition(_BLANK_LINE)
    headers = _parse_headers(header_bytes)
    length = int(headers["content-length"])
    if remainder[length:] != _BLANK_LINE:
        raise InvalidRecord("the record does not end where its Content-Length says")
    block = payload = remainder[:length]
    _check_digest(headers, "warc-block-digest", block)

    http_headers = b""
    record_type = headers["warc-type"]
    if headers.get("content-type", "").lower().startswith("application/http"):
        http_headers, payload, *_ = *re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""
    if record_type == "revisit":
        match = _HTTP_LENGTH.search(http_headers)
        return Record(
            offset,
            None,
            record_type,
            headers,
            None,
            match and int(match[1]),
            headers.get("warc-payload-digest"),
        )
    if "warc-truncated" not in headers and "warc-segment-number" not in headers:
        _check_digest(headers, "warc-payload-digest", payload)
    return Record(
        offset,
        None,
        record_type,
        headers,
        payload,
        len(payload),
        labelled_digest(payload),
    )


def _parse_headers(header_bytes: bytes) -> dict[str, str]:
    try:
        version, *lines = re.sub(r"\r\n[ \t]+", " ", header_bytes.decode()).split(
            "\r\n"
        )
    except UnicodeDecodeError:
        raise InvalidRecord("the headers are not UTF-8") from None
    if version not in ("WARC/1.0", "WARC/1.1"):
        raise InvalidRecord("the record does not begin with a known WARC version")
    headers = {}
    for line in lines:
        if not (match := _HEADER.fullmatch(line)):
            raise InvalidRecord("a header line has no name")
        name, value = match[1].lower(), match[2].strip()
        if name in headers and name in REQUIRED_HEADERS:
            raise InvalidRecord(f"{name} is repeated")
        headers[name] = f"{headers[name]}, {value}" if name in headers else value
    for name in (
        *REQUIRED_HEADERS,
        *["warc-target-uri"] * (headers.get("warc-type") in TARGETED_TYPES),
    ):
        if not headers.get(name):
            raise InvalidRecord(f"{name} is missing")
    if not re.fullmatch("[0-9]{1,18}", headers["content-length"]):
        raise InvalidRecord("content-length is not a number")
    if not _DATE.fullmatch(headers["warc-date"]):
        raise InvalidRecord("warc-date is not a UTC time")
    return headers


def _check_digest(headers: Mapping[str, str], name: str, data: bytes) -> None:
    algorithm, _, expected = headers.get(name, "").lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, data).digest()
        if expected.rstrip("=") not in (
            digest.hex(),
            base64.b32encode(digest).decode().lower().rstrip("="),
        ):
            raise InvalidRecord(f"{name} does not match")


def write_archive_dictionary(
    stream: BinaryIO, samples: Sequence[bytes]
) -> zstandard.ZstdCompressor:
    """Train and write a dictionary if there are enough sample records, and return the record compressor."""
    try:
        dictionary = zstandard.train_dictionary(
            DICTIONARY_BYTES, list(samples), k=1024, d=8
        )
    except zstandard.ZstdError:
        return zstandard.ZstdCompressor(write_checksum=True)
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(
        dictionary.as_bytes()
    )
    stream.write(
        DICTIONARY_FRAME_MAGIC + len(compressed).to_bytes(4, "little") + compressed
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, write_checksum=True)


def read_archive(stream: BinaryIO, max_record_bytes: int) -> Iterator[Record]:
    """Yield records from a seekable archive, loading one at a time. Resume at the next frame after corrupt data."""
    decompressor = zstandard.ZstdDecompressor()
    while magic := stream.read(4):
        offset = stream.tell() - len(magic)
        try:
            if magic in SKIPPABLE_MAGICS:
                content = _read_exactly(
                    stream,
                    int.from_bytes(_read_exactly(stream, 4), "little"),
                    max_record_bytes,
                )
                if magic == DICTIONARY_FRAME_MAGIC:
                    decompressor = _build_decompressor(content, max_record_bytes)
                continue
            if magic != FRAME_MAGIC:
                raise InvalidRecord("no frame begins here")
            data = _decompress(
                decompressor, _read_frame(stream, max_record_bytes), max_record_bytes
            )
        except (InvalidRecord, zstandard.ZstdError) as exc:
            yield Record(offset, str(exc))
            _seek_frame(stream, offset + 1)
            continue
        try:
            yield parse_record(data, offset)
        except InvalidRecord as exc:
            yield Record(offset, str(exc))


def _build_decompressor(content: bytes, max_bytes: int) -> zstandard.ZstdDecompressor:
    if content.startswith(FRAME_MAGIC):
        content = _decompress(zstandard.ZstdDecompressor(), content, max_bytes)
    return zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(content))


def _read_frame(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read the frame whose magic number was just consumed, using block sizes to find its end (RFC 8878, 3.1.1)."""
    frame = bytearray(FRAME_MAGIC + _read_exactly(stream, 1))
    frame += _read_exactly(stream, zstandard.frame_header_size(frame) - len(frame))
    has_checksum = zstandard.get_frame_parameters(frame).has_checksum
    is_last = False
    while not is_last:
        frame += _read_exactly(stream, 3)
        header = int.from_bytes(frame[-3:], "little")
        is_last = header & 1
        is_rle_block = header >> 1 & 3 == 1
        frame += _read_exactly(
            stream, 1 if is_rle_block else header >> 3, max_bytes - len(frame)
        )
    return bytes(frame + _read_exactly(stream, 4 * has_checksum))


def _decompress(
    decompressor: zstandard.ZstdDecompressor, frame: bytes, max_bytes: int
) -> bytes:
    """Decompress a frame in chunks, enforcing ``max_bytes`` to guard against decompression bombs."""
    data = bytearray()
    for chunk in decompressor.read_to_iter(
        io.BytesIO(frame), read_size=len(frame), write_size=_READ_BYTES
    ):
        data += chunk
        if len(data) > max_bytes:
            raise InvalidRecord("the frame is larger than allowed")
    return bytes(data)


def _read_exactly(stream: BinaryIO, size: int, max_bytes: int | None = None) -> bytes:
    if max_bytes is not None and size > max_bytes:
        raise InvalidRecord("the frame is larger than allowed")
    data = stream.read(size)
    if len(data) < size:
        raise InvalidRecord("the archive ends within a frame")
    return data


def _seek_frame(stream: BinaryIO, position: int) -> None:
    """Seek to the next frame magic number at or after ``position``, or to EOF if there is none."""
    while True:
        stream.seek(position)
        chunk = stream.read(_READ_BYTES)
        if (magic_index := chunk.find(FRAME_MAGIC)) >= 0:
            stream.seek(position + magic_index)
        if magic_index >= 0 or len(chunk) < _READ_BYTES:
            return
        position += len(chunk) - len(FRAME_MAGIC) + 1
