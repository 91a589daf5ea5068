"""Audit trail transformations that flatten each change into one row of string columns."""

from pyspark.sql import DataFrame

from wakeline.functions.images import differing_fields, image_text
from wakeline.functions.times import parse_epoch_ms, to_utc_date
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    SOURCE_ROW_KEYS,
    SOURCE_TABLE_KEYS,
    deduplicate_changes,
    drop_reads,
    filter_keyed_changes,
)
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate

AUDIT_ID = "concat(key_text, '_', capture_ms)"
AUDIT_DAY = to_utc_date(parse_epoch_ms("ts"))

# Maps each audit table column, in table order, to its source field in a flattened change.
AUDIT_COLUMNS = {
    "id": "id",
    "op": "op",
    "db_name": "database",
    "log_before": "before",
    "log_after": "after",
    "t_name": "tableName",
    "ts": "ts",
}

_OP_NAME = "CASE op WHEN 'r' THEN 'READ' WHEN 'c' THEN 'CREATE' WHEN 'u' THEN 'UPDATE' WHEN 'd' THEN 'DELETE' END"
_TOPIC_PARTS = r"split(trim(TRAILING '.' FROM topic), r'\.')"


def flatten(changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Flatten changes into seven string columns, followed by the select expressions in ``extra_exprs``.

    ``database`` and ``tableName`` come from a topic of the form ``server.database.table`` and are null for
    any other topic. ``id`` is null for a change without a key.
    """
    with_topic_parts = changes.selectExpr(
        "*", f"CASE WHEN size({_TOPIC_PARTS}) = 3 THEN {_TOPIC_PARTS} END AS _names"
    )
    return with_topic_parts.selectExpr(
        f"{AUDIT_ID} AS id",
        f"{_OP_NAME} AS op",
        "_names[1] AS database",
        "_names[2] AS tableName",
        f"{image_text('before')} AS before",
        f"{image_text('after')} AS after",
        "CAST(capture_ms AS STRING) AS ts",
        *extra_exprs,
    )


def to_audit_rows(flat_changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Rename and reorder the columns of flattened changes to match the audit table schema."""
    renamed = (
        f"CAST({field} AS STRING) AS {column}"
        for column, field in AUDIT_COLUMNS.items()
    )
    return flat_changes.selectExpr(*renamed, *extra_exprs)


def edits_to_audit_rows(changes: DataFrame) -> DataFrame:
    """Return an audit row with ``seq`` for every delivered insert, update and delete that has a key."""
    return to_audit_rows(
        flatten(filter_keyed_changes(drop_reads(changes)), "seq"), "seq"
    )


def field_changes(changes: DataFrame) -> DataFrame:
    """Return one row per distinct update and changed field, with the old and new values as strings."""
    # Compare the row images first so that only the changed fields are shuffled.
    changed_fields = differing_fields(
        "array_union(map_keys(before), map_keys(after))", "before", "after"
    )
    diff_expr = (
        f"transform({changed_fields}, name -> "
        "struct(name AS field_name, before[name] AS old_value, after[name] AS new_value)) AS altered"
    )
    updates = deduplicate_changes(
        changes.filter("op = 'u'").selectExpr("*", diff_expr), "commit_ms", "altered"
    )
    return updates.selectExpr("*", "inline(altered)").selectExpr(
        "record_no",
        "field_name",
        *SOURCE_ROW_KEYS,
        "old_value",
        "new_value",
        "commit_ms",
    )


def find_id_collisions(changes: DataFrame) -> DataFrame:
    """Find audit IDs shared by distinct changes. An upsert by ID retains only ``kept_record_no``."""
    distinct_changes = aggregate(
        filter_keyed_changes(drop_reads(changes)),
        [f"{AUDIT_ID} AS id", *SOURCE_TABLE_KEYS, "op", *POSITION_COLUMNS],
        "max(record_no) AS record_no",
    )
    return aggregate(
        distinct_changes,
        ["id"],
        "count(*) AS change_count",
        "count(DISTINCT db_name, table_name) AS table_count",
        "max(struct(file_no, pos, row_no, record_no)).record_no AS kept_record_no",
    ).filter("change_count > 1")


def mark_expired(audit_rows: DataFrame, cutoff_ms: int) -> DataFrame:
    """Add ``is_expired``, true for audit rows older than the cutoff that are not the latest for their source row.

    Rows with an unparseable timestamp never expire.
    """
    with_timestamp = audit_rows.selectExpr("*", f"{parse_epoch_ms('ts')} AS _time")
    latest_entries = aggregate(
        with_timestamp.filter("_time IS NOT NULL"),
        ["db_name", "t_name", r"regexp_replace(id, r'_[^_]*\z', '') AS audited_key"],
        "max(struct(_time, id)) AS entry",
    )
    retained_entries = latest_entries.filter(f"entry._time < {cutoff_ms:d}").selectExpr(
        "db_name", "t_name", "entry.id", "true AS _is_newest"
    )
    return lookup_join(
        with_timestamp, retained_entries, ["db_name", "t_name", "id"]
    ).selectExpr(
        "* EXCEPT (_time, _is_newest)",
        f"(_time < {cutoff_ms:d}) IS TRUE AND _is_newest IS NULL AS is_expired",
    )
