import re
from datetime import date

from tests.brute_force.data import to_utc_date, group_by, format_image

OP_NAMES = {"r": "READ", "c": "CREATE", "u": "UPDATE", "d": "DELETE"}


def _to_audit_row(change):
    topic_parts = (change.record["topic"] or "").rstrip(".").split(".")
    database, table = topic_parts[1:] if len(topic_parts) == 3 else (None, None)
    images = format_image(change.before), format_image(change.after)
    return (
        f"{change.key}_{change.capture}",
        OP_NAMES[change.op],
        database,
        *images,
        table,
        str(change.capture),
    )


def _time(row):
    return int(row[6]) if re.fullmatch(r"[0-9]{1,13}", row[6] or "") else None


def _add_date_column(rows):
    return [
        (*row, None if _time(row) is None else to_utc_date(_time(row))) for row in rows
    ]


def _get_stored_rows(data):
    return [tuple(row.values()) for row in data.table("audit_store")]


def _get_auditable_changes(data):
    return [c for c in data.changes if c.key is not None and c.op != "r"]


def _upsert_audit_rows(data, changes):
    return _add_date_column(
        {
            row[0]: row
            for row in [*_get_stored_rows(data), *map(_to_audit_row, changes)]
        }.values()
    )


def audit_log_job(data):
    return _upsert_audit_rows(
        data, [c for c in _get_auditable_changes(data) if c.db == "shop"]
    )


def audit_trail_job(data):
    latest_by_identity = {
        c.identity: c
        for c in _get_auditable_changes(data)
        if c.db == "shop" and c.position > (1_000_300, 0, 0)
    }
    for change in latest_by_identity.values():
        audit_id, op, *details = _to_audit_row(change)
        yield change.table, change.key, *change.position, op, audit_id, *details, to_utc_date(
            change.capture
        )


def audited_changes(data):
    """Return the audit trail rows in the stored table's schema."""
    return [
        (row[6], row[5], *row[7:], "shop", *row[:5]) for row in audit_trail_job(data)
    ]


def audit_upsert(data):
    return _upsert_audit_rows(data, _get_auditable_changes(data))


def audit_project(data):
    return map(_to_audit_row, _get_auditable_changes(data))


def cdc_flatten(data):
    for change in data.changes:
        if change.key is not None:
            audit_id, op, database, before, after, table, capture_time = _to_audit_row(
                change
            )
            yield change.number, audit_id, op, database, table, before, after, capture_time


def audit_field_changes(data):
    for change in data.distinct:
        if change.op == "u" and change.before is not None:
            for column in change.before.keys() | change.after.keys():
                if change.before.get(column) != change.after.get(column):
                    yield change.number, column, *change.row, change.before.get(
                        column
                    ), change.after.get(column), change.commit


def audit_id_collisions(data):
    for audit_id, records in group_by(
        _get_auditable_changes(data), lambda c: f"{c.key}_{c.capture}"
    ).items():
        changes = {(c.db, c.table, c.op, c.position) for c in records}
        if len(changes) > 1:
            yield audit_id, len(changes), len(
                {change[:2] for change in changes}
            ), records[-1].number


def apply_retention(rows):
    timestamped_rows = [row for row in rows if _time(row) is not None]
    rows_by_source_key = group_by(
        timestamped_rows, lambda row: (row[2], row[5], row[0].rsplit("_", 1)[0])
    )
    latest_rows = {
        max(entries, key=lambda row: (_time(row), row[0]))
        for entries in rows_by_source_key.values()
    }
    return [
        row
        for row in _add_date_column(rows)
        if not row[7] or row[7] >= date(2025, 2, 28) or row[:7] in latest_rows
    ]


def audit_retention(data):
    return apply_retention(_get_stored_rows(data))
