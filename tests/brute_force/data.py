"""In-memory input tables, record types and parsing helpers shared by the reference implementations."""

import base64
import json
import re
from collections import defaultdict
from dataclasses import dataclass
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache, cached_property

import pyarrow.parquet as pq

EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
MINUTE, HOUR, DAY = 60_000, 3_600_000, 86_400_000


class RawJsonFloat(str):
    """The original text of a JSON number with a fraction or exponent."""


def parse_json_object(text):
    """Parse ``text`` as a strict JSON object, returning None if it is invalid or not an object."""

    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) != len(pairs):
            raise ValueError("repeated name")
        return dict(pairs)

    def reject_non_finite(constant):
        raise ValueError(constant)

    try:
        value = json.loads(
            text,
            object_pairs_hook=reject_duplicate_keys,
            parse_float=RawJsonFloat,
            parse_constant=reject_non_finite,
        )
    except (TypeError, ValueError):
        return None
    return as_object(value)


def as_object(value):
    return value if type(value) is dict else None


def as_string(value):
    return value if type(value) is str else None


def as_integer(value):
    return value if type(value) is int and -(2**63) <= value < 2**63 else None


def as_epoch_ms(value):
    return value if type(value) is int and 0 <= value < 10**13 else None


def format_value(value):
    if value is None:
        return None
    return str(value).lower() if type(value) is bool else str(value)


def texts(row):
    return (
        None
        if as_object(row) is None
        else {name: format_value(value) for name, value in row.items()}
    )


def format_nullable(text):
    return "null" if text is None else text


def format_image(image):
    if image is None:
        return None
    return (
        "{"
        + ", ".join(f"{name}={format_nullable(image[name])}" for name in sorted(image))
        + "}"
    )


def from_epoch_ms(ms):
    return EPOCH + timedelta(milliseconds=ms)


def to_epoch_ms(dt):
    return (dt - EPOCH) // timedelta(milliseconds=1)


def to_utc_date(ms) -> date:
    return from_epoch_ms(ms).date()


def whole(text, bits=64):
    if text is None or not re.fullmatch(r"-?[0-9]+", text):
        return None
    return int(text) if -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1) else None


def small(text):
    return whole(text, 32)


def timestamp(text):
    try:
        return None if whole(text) is None else from_epoch_ms(whole(text))
    except OverflowError:
        return None


def money(text):
    try:
        raw = base64.b64decode(text, validate=True)
    except (TypeError, ValueError):
        return None
    cents = int.from_bytes(raw, "big", signed=True)
    is_padded = len(text) == len(base64.b64encode(raw))
    return (
        Decimal(cents).scaleb(-2)
        if is_padded and 1 <= len(raw) <= 8 and abs(cents) < 10**16
        else None
    )


def encode_value(value):
    """Serialize a source column value to the string format used in CDC row images."""
    if isinstance(value, datetime):
        return str(to_epoch_ms(value))
    if isinstance(value, Decimal):
        cents = int(value * 100)
        num_bytes = (cents if cents >= 0 else ~cents).bit_length() // 8 + 1
        return base64.b64encode(cents.to_bytes(num_bytes, "big", signed=True)).decode()
    return format_value(value)


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def split_nonblank_lines(text):
    return [line for line in re.split(r"\r\n|\r|\n", text or "") if line.strip(" \t")]


def parse_file_number(source):
    match = re.search(r"\.([0-9]{1,18})\Z", as_string(source.get("file")) or "")
    return int(match[1]) if match else None


@dataclass
class Change:
    op: str
    db: str
    table: str
    key: str | None
    position: tuple
    commit: int
    capture: int
    before: dict | None
    after: dict | None
    record: dict
    document: dict

    @property
    def number(self):
        return self.record.get("record_no")

    @property
    def row(self):
        return self.db, self.table, self.key

    @property
    def identity(self):
        return self.row, self.op, self.position

    @property
    def image(self):
        return self.before if self.op == "d" else self.after

    def is_of(self, table):
        return (self.db, self.table) == ("shop", table)


def classify_record(record):
    """Parse a record into a Change, or return a reason code if it is not a valid row change."""
    if record["envelope"] is None:
        return "no_envelope"
    document = parse_json_object(record["envelope"])
    if document is None:
        return "not_object"
    op = document.get("op")
    source = as_object(document.get("source")) or {}
    if op is None and as_string(document.get("historyRecord")) is not None:
        return "schema_change"
    if op not in ("r", "c", "u", "d"):
        return "bad_op"
    db = as_string(source.get("db"))
    table = as_string(source.get("table"))
    if db is None or table is None:
        return "bad_source"
    commit_ms = as_epoch_ms(source.get("ts_ms"))
    capture_ms = as_epoch_ms(document.get("ts_ms"))
    if commit_ms is None or capture_ms is None:
        return "bad_time"
    position = (
        parse_file_number(source),
        as_integer(source.get("pos")),
        -1 if op == "r" else as_integer(source.get("row")),
    )
    if None in position:
        if op != "r":
            return "bad_position"
        position = 0, 0, -1
    before = texts(document.get("before"))
    after = texts(document.get("after"))
    if (before if op == "d" else after) is None:
        return "no_image"
    key_fields = texts(parse_json_object(record.get("record_key")))
    key = (
        ",".join(key_fields[name] for name in sorted(key_fields))
        if key_fields and None not in key_fields.values()
        else None
    )
    return Change(
        op,
        db,
        table,
        key,
        position,
        commit_ms,
        capture_ms,
        before,
        after,
        record,
        document,
    )


def sort_by_log_position(parsed_records):
    return sorted(
        (parsed for parsed in parsed_records if isinstance(parsed, Change)),
        key=lambda c: (c.position, c.number),
    )


def get_latest_changes(changes):
    """Return the latest change for each source row, preserving log order."""
    latest_by_row = {}
    for change in changes:
        if change.key is not None:
            latest_by_row.pop(change.row, None)
            latest_by_row[change.row] = change
    return latest_by_row


def get_live_rows(changes):
    return [
        change for change in get_latest_changes(changes).values() if change.op != "d"
    ]


@dataclass(order=True)
class Event:
    ts: int
    line: str
    id: str
    device: str

    @cached_property
    def document(self):
        return parse_json_object(self.line)

    def part(self, name):
        return as_object(self.document.get(name))

    def field(self, section, name):
        return (self.part(section) or {}).get(name)


def parse_events(lines):
    for line in lines:
        document = parse_json_object(line) or {}
        device_id = as_string(
            (as_object(document.get("common")) or {}).get("device_id")
        )
        ts = as_epoch_ms(document.get("ts"))
        event_id = as_string(document.get("event_id"))
        if None not in (ts, event_id, device_id):
            yield Event(ts, line, event_id, device_id)


class SampleDataset:
    """Lazily loaded, cached Parquet tables from a data directory."""

    def __init__(self, folder):
        self.folder = str(folder)

    @cache
    def table(self, name):
        return pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()

    @cached_property
    def records(self):
        sorted_records = sorted(
            self.table("change_log"), key=lambda record: record["record_no"]
        )
        return [(record, classify_record(record)) for record in sorted_records]

    @cached_property
    def changes(self):
        return sort_by_log_position(parsed for _, parsed in self.records)

    @cached_property
    def distinct(self):
        return sort_by_log_position(
            deliveries[0]
            for deliveries in group_by(self.changes, lambda c: c.identity).values()
        )

    @cached_property
    def edits(self):
        return [change for change in self.distinct if change.op != "r"]

    @cached_property
    def commit_days(self):
        return sorted({to_utc_date(change.commit) for change in self.edits})

    @cached_property
    def snapshot(self):
        return [
            Change(
                "r", "shop", name, str(row["id"]), (0, 0, -1), 0, 0, None, image, {}, {}
            )
            for name in ("cart_info", "sku_info", "user_info")
            for row in sorted(self.table(name), key=lambda row: row["id"])
            for image in [
                {column: encode_value(value) for column, value in row.items()}
            ]
        ]

    @cached_property
    def config_changes(self):
        delivery_groups = group_by(
            self.table("route_changes"), lambda record: record["envelope"]
        ).values()
        return sort_by_log_position(
            classify_record(min(group, key=lambda record: record["record_no"]))
            for group in delivery_groups
        )

    @cached_property
    def cursors(self):
        first_lines = {
            row["file_path"]: re.split(r"[\r\n]", row["cursor_text"] or "")[0]
            for row in self.table("log_cursors")
        }
        return {
            path: int(line) if re.fullmatch(r"[0-9]{1,18}", line) else None
            for path, line in first_lines.items()
        }

    def is_due(self, file):
        cursor = self.cursors.get(file["file_path"])
        return cursor is None or file["modified_ms"] > cursor

    def messages(self, topic=None):
        deduplicated = {
            (row["topic"], row["partition_no"], row["msg_offset"]): row
            for row in self.table("topic_messages")
        }
        return [
            {**row, "text": _decode_utf8(row["msg_value"])}
            for row in deduplicated.values()
            if topic in (None, row["topic"])
        ]

    def topic_lines(self, topic):
        return [
            line
            for message in self.messages(topic)
            for line in split_nonblank_lines(message["text"])
        ]


def _decode_utf8(value):
    try:
        return None if value is None else value.decode()
    except UnicodeDecodeError:
        return None
