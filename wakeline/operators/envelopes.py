"""Parse raw CDC records into change events.

A record has ``record_no`` (its arrival order), ``envelope`` (Debezium-style JSON) and usually ``topic`` and
``record_key``. Parsing preserves those columns and adds:

``kind``                   ``row_change``, ``schema_change`` or ``reject``
``reason``                 the rejection reason, if any
``op``                     ``r`` snapshot read, ``c`` insert, ``u`` update or ``d`` delete
``db_name, table_name``    the source table
``key_text``               the primary key as a string, null if the record has none
``file_no, pos, row_no``   the log position, sortable through ``seq``
``commit_ms, capture_ms``  when the database committed the change, and when the connector read it
``before, after``          the row images
``doc``                    the full parsed envelope, accessed through ``ENVELOPE``

Row images are computed only in query plans that use them.
"""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.images import key_text
from wakeline.functions.positions import LOG_STAGE, POSITION, Position, make_seq
from wakeline.functions.quoting import is_in, sql_literal
from wakeline.functions.strict_json import (
    as_epoch_ms,
    document,
    evaluate_once,
    with_parsed_json,
)
from wakeline.functions.text import matches_any
from wakeline.plans.reduce import aggregate

ENVELOPE = document("doc")

RECORD_COLUMNS = ["record_no", "received_at", "topic", "record_key", "envelope"]
SOURCE_TABLE_KEYS = ["db_name", "table_name"]
SOURCE_ROW_KEYS = [*SOURCE_TABLE_KEYS, "key_text"]
POSITION_COLUMNS = ["file_no", "pos", "row_no"]
# Deduplication key: records that match on these columns are deliveries of the same change.
CHANGE_KEYS = [*SOURCE_ROW_KEYS, "op", *POSITION_COLUMNS]

IS_ROW_CHANGE = "kind = 'row_change'"
LOG_SEQ = make_seq(LOG_STAGE, *POSITION_COLUMNS, "record_no")

_INTEGER_KEY = r'\A\{"\w+":([1-9][0-9]*)\}\z'
_HAS_ESCAPED_WORD_CHAR = r"envelope RLIKE r'\\u00[3-7]'"
_REJECT_REASON = f"""CASE
    WHEN envelope IS NULL THEN 'no_envelope'
    WHEN doc IS NULL THEN 'not_object'
    WHEN op IS NULL AND {ENVELOPE.string("historyRecord")} IS NOT NULL THEN NULL
    WHEN op IS NULL OR op NOT IN ('r', 'c', 'u', 'd') THEN 'bad_op'
    WHEN db_name IS NULL OR table_name IS NULL THEN 'bad_source'
    WHEN commit_ms IS NULL OR capture_ms IS NULL THEN 'bad_time'
    WHEN file_no IS NULL OR pos IS NULL OR row_no IS NULL THEN 'bad_position'
    WHEN NOT IF(op = 'd', {ENVELOPE.is_object("before")}, {ENVELOPE.is_object("after")}) THEN 'no_image'
END"""


def parse_records(records: DataFrame) -> DataFrame:
    """Parse and classify all records without dropping any. Also supports streaming DataFrames."""
    file_digits = (
        rf"regexp_extract({ENVELOPE.string('source', 'file')}, r'\.([0-9]{{1,18}})\z')"
    )
    extracted = evaluate_once(
        with_parsed_json(_with_parsed_key(records), "envelope", "doc"),
        op=ENVELOPE.text("op"),
        db_name=ENVELOPE.string("source", "db"),
        table_name=ENVELOPE.string("source", "table"),
        key_text=f"coalesce(_plain_key, {key_text(document('_key').fields())})",
        _file_no=f"bigint(nullif({file_digits}, ''))",
        _pos=ENVELOPE.integer("source", "pos"),
        _row_no=ENVELOPE.integer("source", "row"),
        _commit_ms=ENVELOPE.integer("source", "ts_ms"),
        _capture_ms=ENVELOPE.integer("ts_ms"),
    )
    is_read_without_position = "op = 'r' AND (_file_no IS NULL OR _pos IS NULL)"
    normalized = extracted.selectExpr(
        "* EXCEPT (_plain_key, _key, _file_no, _pos, _row_no, _commit_ms, _capture_ms)",
        f"IF({is_read_without_position}, 0, _file_no) AS file_no",
        f"IF({is_read_without_position}, 0, _pos) AS pos",
        "IF(op = 'r', -1, _row_no) AS row_no",
        f"{as_epoch_ms('_commit_ms')} AS commit_ms",
        f"{as_epoch_ms('_capture_ms')} AS capture_ms",
    )
    return evaluate_once(normalized, reason=_REJECT_REASON).selectExpr(
        "*",
        "CASE WHEN reason IS NOT NULL THEN 'reject' WHEN op IS NULL THEN 'schema_change' ELSE 'row_change' END AS kind",
        f"{LOG_SEQ} AS seq",
        f"{ENVELOPE.fields('before')} AS before",
        f"{ENVELOPE.fields('after')} AS after",
    )


def _with_parsed_key(records: DataFrame) -> DataFrame:
    """Extract the common single-integer key into ``_plain_key``, and parse only other keys as JSON into ``_key``."""
    key = "record_key" if "record_key" in records.columns else sql_literal(None)
    with_plain_key = evaluate_once(
        records, _plain_key=f"nullif(regexp_extract({key}, r'{_INTEGER_KEY}'), '')"
    )
    return with_parsed_json(
        with_plain_key, f"IF(_plain_key IS NULL, {key}, NULL)", "_key"
    )


def parse_row_changes(records: DataFrame) -> DataFrame:
    """Parse records and return the valid row changes, including duplicate deliveries."""
    return parse_records(records).filter(IS_ROW_CHANGE)


def table_changes(
    records: DataFrame,
    database: str,
    tables: Sequence[str],
    fields: Sequence[str] | None = None,
) -> DataFrame:
    """Return the row changes for ``tables`` in ``database``. Most other records are filtered out before parsing.

    If ``fields`` is given, images are pruned to those fields (null if missing), so no others are converted or shuffled.
    """
    changes = parse_row_changes(prefilter_records(records, "table", tables))
    changes = changes.filter(
        f"db_name = {sql_literal(database)} AND {is_in('table_name', tables)}"
    )
    if fields is None:
        return changes

    def project_image(image: str) -> str:
        entries = ", ".join(
            f"{sql_literal(name)}, {ENVELOPE.text(image, name)}"
            for name in dict.fromkeys(fields)
        )
        return f"IF({ENVELOPE.is_object(image)}, map({entries}), NULL) AS {image}"

    return changes.selectExpr(
        "* EXCEPT (before, after)", project_image("before"), project_image("after")
    )


def prefilter_records(
    records: DataFrame, field: str, values: Sequence[str] | None = None
) -> DataFrame:
    """Keep records whose envelope may contain a string ``field``, optionally restricted to the given ``values``.

    A regex search is much cheaper than JSON parsing. ASCII word characters appear in JSON either literally or as
    Unicode escapes, and envelopes with such escapes are kept, so there are no false negatives. False positives
    are possible, so the exact filter must still be applied after parsing.
    """
    if not all(
        re.fullmatch(r"\w*", text, re.ASCII) for text in [field, *(values or [])]
    ):
        return records
    pattern = rf'"{field}"\s*:\s*"' + (
        "" if values is None else f'(?:{"|".join(values)})"'
    )
    return records.filter(f"envelope RLIKE r'{pattern}' OR {_HAS_ESCAPED_WORD_CHAR}")


def prefilter_captured(
    records: DataFrame, databases: Sequence[str] = (), tables: Sequence[str] = ()
) -> DataFrame:
    """Filter raw records like :func:`prefilter_records`, using the patterns of :func:`is_captured`.

    Patterns are tested against every ``db`` and ``table`` value in the raw envelope. Names with escapes always pass.
    """
    if not databases and not tables:
        return records
    db_names, table_names = (
        rf"""regexp_extract_all(envelope, r'"{field}"\s*:\s*"([^"]*)')"""
        for field in ("db", "table")
    )
    may_match = rf"contains(concat(db_name, table_name), '\\') OR {is_captured(databases, tables)}"
    return records.filter(
        f"exists({db_names}, db_name -> exists({table_names}, table_name -> {may_match})) OR {_HAS_ESCAPED_WORD_CHAR}"
    )


def is_captured(databases: Sequence[str] = (), tables: Sequence[str] = ()) -> str:
    """Build a SQL predicate that matches changes from the given databases and ``database.table`` names.

    Entries are regular expressions that must match in full. An empty list matches everything.
    """
    qualified_name = "concat(db_name, '.', table_name)"
    return f"({matches_any('db_name', databases)} AND {matches_any(qualified_name, tables)})"


def filter_tables(
    changes: DataFrame, databases: Sequence[str] = (), tables: Sequence[str] = ()
) -> DataFrame:
    """Keep the changes that match :func:`is_captured`."""
    return changes.filter(is_captured(databases, tables))


def filter_after_position(changes: DataFrame, start: Position) -> DataFrame:
    """Keep the changes logged strictly after ``start``."""
    return changes.filter(f"{POSITION} > {start.sql()}")


def get_log_end_position(records: DataFrame) -> Position | None:
    """Return the log position of the latest row change, or ``None`` if there are no row changes."""
    max_position = parse_row_changes(records).selectExpr(f"max({POSITION})").first()[0]
    return max_position and Position(*max_position)


def drop_deletes(changes: DataFrame) -> DataFrame:
    """Drop deletes, keeping snapshot reads, inserts and updates."""
    return changes.filter("op != 'd'")


def drop_reads(changes: DataFrame) -> DataFrame:
    """Drop snapshot reads, keeping inserts, updates and deletes."""
    return changes.filter("op != 'r'")


def filter_keyed_changes(changes: DataFrame) -> DataFrame:
    """Keep the changes that have a primary key."""
    return changes.filter("key_text IS NOT NULL")


def deduplicate_changes(changes: DataFrame, *payload_columns: str) -> DataFrame:
    """Deduplicate on ``CHANGE_KEYS``, keeping the first delivery's ``record_no``, ``seq`` and ``payload_columns``."""
    payload_exprs = [f"min_by({name}, record_no) AS {name}" for name in payload_columns]
    deduped = aggregate(
        changes, CHANGE_KEYS, "min(record_no) AS record_no", *payload_exprs
    )
    return deduped.selectExpr("*", f"{LOG_SEQ} AS seq")


def edits(changes: DataFrame, *payload_columns: str) -> DataFrame:
    """Return the deduplicated inserts, updates and deletes."""
    return deduplicate_changes(drop_reads(changes), *payload_columns)


def get_rejected_records(parsed_records: DataFrame) -> DataFrame:
    """Return each rejected record with its original envelope and first validation failure."""
    return parsed_records.filter("kind = 'reject'").selectExpr(
        "record_no", "reason", "envelope"
    )


def schema_changes(records: DataFrame) -> DataFrame:
    """Return the schema history: each distinct schema change with its DDL statement."""
    schema_records = parse_records(prefilter_records(records, "historyRecord")).filter(
        "kind = 'schema_change'"
    )
    with_history = with_parsed_json(
        schema_records, ENVELOPE.text("historyRecord"), "history"
    )
    metadata_columns = [*SOURCE_TABLE_KEYS, "file_no", "pos", "commit_ms"]
    deduped = aggregate(
        with_history,
        ["envelope", *metadata_columns, f"{document('history').string('ddl')} AS ddl"],
        "min(record_no) AS record_no",
        "count(*) AS deliveries",
    )
    return deduped.selectExpr("record_no", "deliveries", *metadata_columns, "ddl")
