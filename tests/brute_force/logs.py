import re
from collections import Counter
from datetime import date, datetime
from itertools import pairwise

from tests.brute_force.data import (
    MINUTE,
    as_integer,
    as_object,
    as_string,
    to_utc_date,
    parse_events,
    group_by,
    parse_json_object,
    split_nonblank_lines,
    from_epoch_ms,
)


def get_json_object_lines(file):
    return [
        line
        for line in split_nonblank_lines(file["file_text"])
        if parse_json_object(line) is not None
    ]


def _parse_distinct_events(lines):
    return [
        min(duplicates)
        for duplicates in group_by(parse_events(lines), lambda event: event.id).values()
    ]


def get_published_lines(data):
    due_files = filter(data.is_due, data.table("log_files"))
    return [
        ("app_log", file["file_path"], line)
        for file in due_files
        for line in get_json_object_lines(file)
    ]


def get_warehouse_events(data):
    return topic_events(data, [line for _, _, line in get_published_lines(data)])


def topic_events(data, more_lines=()):
    for event in _parse_distinct_events([*data.topic_lines("app_log"), *more_lines]):
        common = (
            event.device,
            as_string(event.field("common", "user_id")),
            as_string(event.field("common", "channel")),
        )
        numeric_fields = as_integer(event.field("page", "sku_id")), as_integer(
            event.field("page", "during_ms")
        )
        yield event.id, from_epoch_ms(event.ts), to_utc_date(
            event.ts
        ), *common, as_string(event.field("page", "page_id")), *numeric_fields


def split_event_parts(data):
    for event in _parse_distinct_events(
        line
        for file in data.table("log_files")
        for line in split_nonblank_lines(file["file_text"])
    ):
        parts, actions = [], event.document.get("actions")
        if (page := event.part("page")) is not None:
            parts.append(("page", 0, page.get("page_id"), page.get("sku_id"), None))
        if (error := event.part("err")) is not None:
            parts.append(("error", 0, error.get("msg"), None, error.get("code")))
        for position, action in enumerate(actions if isinstance(actions, list) else []):
            if as_object(action) is not None:
                parts.append(
                    (
                        "action",
                        position,
                        action.get("action_id"),
                        action.get("sku_id"),
                        None,
                    )
                )
        for part_type, position, detail, sku_id, code in parts:
            details = as_string(detail), as_integer(sku_id), as_integer(code)
            yield event.id, part_type, position, from_epoch_ms(
                event.ts
            ), event.device, *details


def log_incremental_ingest(data):
    files = {file["file_path"]: file for file in data.table("log_files")}
    for path in files.keys() | data.cursors.keys():
        file, cursor = files.get(path), data.cursors.get(path)
        if file and data.is_due(file):
            status = "new" if cursor is None else "changed"
            yield path, status, cursor, file["modified_ms"], len(
                split_nonblank_lines(file["file_text"])
            )
        else:
            yield path, "unchanged" if file else "gone", cursor, cursor, 0


def log_delivery_check(data):
    sent_counts = Counter(data.topic_lines("app_log"))
    written_counts = Counter(
        line
        for file in data.table("log_files")
        for line in split_nonblank_lines(file["file_text"])
    )
    for file in data.table("log_files"):
        lines = set(get_json_object_lines(file))
        missing = sum(not sent_counts[line] for line in lines)
        duplicated = sum(sent_counts[line] > written_counts[line] for line in lines)
        status = "pending" if data.is_due(file) else "lost" if missing else "complete"
        yield file["file_path"], len(lines), missing, duplicated, status


def topic_read(data):
    return [
        (msg["partition_no"], msg["msg_offset"], msg["sent_at"], msg["text"])
        for msg in data.messages("app_log")
    ]


def _make_datetime_parser(pattern, parse):
    def convert(value):
        try:
            return (
                parse(value)
                if re.fullmatch(pattern, as_string(value) or "", re.ASCII)
                else None
            )
        except ValueError:
            return None

    return convert


_as_timestamp = _make_datetime_parser(
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d", lambda text: datetime.fromisoformat(text + "Z")
)
WINDOW_FIELDS = {
    "window_start": _as_timestamp,
    "window_end": _as_timestamp,
    "stat_date": _make_datetime_parser(r"\d{4}-\d\d-\d\d", date.fromisoformat),
    "store_id": as_integer,
    "user_count": as_integer,
}


def _parse_window_lines(data):
    """Yield (partition, offset, typed values, error) for each line. Either the values or the error is None."""
    for msg in data.messages("cart_window"):
        position = msg["partition_no"], msg["msg_offset"]
        if msg["text"] is None:
            yield *position, None, ("no_text", None, None)
        for line in split_nonblank_lines(msg["text"]):
            if (row := parse_json_object(line)) is None:
                yield *position, None, ("not_object", None, line)
                continue
            values = {
                name: convert(row.get(name)) for name, convert in WINDOW_FIELDS.items()
            }
            invalid_fields = [
                name
                for name, value in values.items()
                if value is None and row.get(name) is not None
            ]
            yield (
                (*position, None, ("bad_field", invalid_fields[0], line))
                if invalid_fields
                else (*position, values.values(), None)
            )


def json_lines_load(data):
    return [
        (partition, offset, *values)
        for partition, offset, values, _ in _parse_window_lines(data)
        if values
    ]


def _get_start_offsets(data):
    return {
        (row["topic"], row["partition_no"]): row["start_offset"]
        for row in data.table("topic_offsets")
    }


def topic_load_job(data):
    start_offsets = _get_start_offsets(data)
    return [
        row
        for row in json_lines_load(data)
        if row[1] >= start_offsets.get(("cart_window", row[0]), row[1])
    ]


def topic_load_rejects(data):
    return [
        (partition, offset, *error)
        for partition, offset, _, error in _parse_window_lines(data)
        if error
    ]


def _group_messages_by_partition(data):
    return group_by(data.messages(), lambda msg: (msg["topic"], msg["partition_no"]))


def topic_offset_gaps(data):
    for partition, messages in _group_messages_by_partition(data).items():
        for prev_offset, next_offset in pairwise(
            sorted(msg["msg_offset"] for msg in messages)
        ):
            if next_offset - prev_offset > 1:
                yield *partition, prev_offset + 1, next_offset - 1, next_offset - prev_offset - 1


def topic_backlog(data):
    start_offsets = _get_start_offsets(data)
    messages_by_partition = _group_messages_by_partition(data)
    for partition in start_offsets.keys() | messages_by_partition.keys():
        start_offset, messages = (
            start_offsets.get(partition),
            messages_by_partition[partition],
        )
        pending = [
            msg
            for msg in messages
            if start_offset is None or msg["msg_offset"] >= start_offset
        ]
        end_offset = max((msg["msg_offset"] + 1 for msg in messages), default=None)
        metrics = (
            len(messages) - len(pending),
            len(pending),
            sum(len(msg["msg_value"] or b"") for msg in pending),
        )
        yield *partition, start_offset, end_offset, *metrics, min(
            (msg["sent_at"] for msg in pending), default=None
        )


def stream_visit_sessions(data):
    for device, events in group_by(
        parse_events(data.topic_lines("app_log")), lambda e: e.device
    ).items():
        sessions = []
        for event in sorted(events):
            if not sessions or event.ts - sessions[-1][-1].ts > 30 * MINUTE:
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            error_event_ids = {e.id for e in session if e.part("err") is not None}
            yield device, session[0].ts, session[-1].ts, len(
                {e.id for e in session}
            ), len(error_event_ids)
