"""Change log replay: source row state, log compaction and net changes."""

from pyspark.sql import DataFrame

from wakeline.functions.images import image_text
from wakeline.functions.positions import POSITION, Position
from wakeline.functions.times import to_utc_date
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    RECORD_COLUMNS,
    SOURCE_ROW_KEYS,
    filter_after_position,
    edits,
    filter_keyed_changes,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.reduce import aggregate, last_per_key


def get_latest_changes(changes: DataFrame, *payload: str) -> DataFrame:
    """Return ``op``, ``seq`` and ``payload`` for each source row's latest change, including deletes."""
    return last_per_key(
        filter_keyed_changes(changes).selectExpr(
            *SOURCE_ROW_KEYS, "op", "seq", *payload
        ),
        SOURCE_ROW_KEYS,
        "seq",
    )


def get_current_rows(changes: DataFrame, *payload: str) -> DataFrame:
    """Return the result of :func:`get_latest_changes`, excluding deleted rows."""
    return get_latest_changes(changes, *payload).filter("op != 'd'")


def tables_as_of(
    snapshot: Snapshot, changes: DataFrame, position: Position
) -> DataFrame:
    """Return every row that existed at ``position``, with its ``image`` and the change that produced it."""
    applied_changes = changes.filter(f"{POSITION} <= {position.sql()}")
    rows = get_current_rows(
        snapshot.followed_by(applied_changes, *SOURCE_ROW_KEYS, "op", "seq", "after"),
        "after",
    )
    position_exprs = (f"seq.{name}" for name in POSITION_COLUMNS)
    return rows.selectExpr(
        *SOURCE_ROW_KEYS, "after AS image", "op AS last_op", *position_exprs
    )


def compact(changes: DataFrame) -> DataFrame:
    """Return the latest record for each source row, with the number of records it supersedes.

    Deletes are retained, so the result can be compacted again with late-arriving records. Records without a key
    cannot be matched to a row and are all retained.
    """
    compacted = aggregate(
        changes,
        [
            *SOURCE_ROW_KEYS,
            "CASE WHEN key_text IS NULL THEN record_no END AS keyless_record",
        ],
        f"max_by(struct({', '.join([*RECORD_COLUMNS, 'op', *POSITION_COLUMNS])}), seq) AS kept",
        "count(*) - 1 AS replaced_count",
    )
    return compacted.selectExpr(*SOURCE_ROW_KEYS, "kept.*", "replaced_count")


def compute_net_changes(row_edits: DataFrame, *group_by: str) -> DataFrame:
    """Reduce edits to one ``net_op`` from ``old_text`` to ``new_text`` per source row and ``group_by`` key.

    Rows that were inserted and then deleted, or that end in their initial state, have no net effect and are omitted.
    """
    first_and_last = aggregate(
        row_edits,
        [*group_by, *SOURCE_ROW_KEYS],
        "min_by(struct(op, before), seq) AS opening",
        "max_by(struct(op, after), seq) AS closing",
        "count(*) AS edit_count",
    )
    return (
        first_and_last.filter("NOT (opening.op = 'c' AND closing.op = 'd')")
        .selectExpr(
            "* EXCEPT (opening, closing, edit_count)",
            "CASE WHEN opening.op = 'c' THEN 'insert' WHEN closing.op = 'd' THEN 'delete' "
            "ELSE 'update' END AS net_op",
            f"CASE WHEN opening.op != 'c' THEN {image_text('opening.before')} END AS old_text",
            f"CASE WHEN closing.op != 'd' THEN {image_text('closing.after')} END AS new_text",
            "edit_count",
        )
        .filter("net_op != 'update' OR NOT (old_text <=> new_text)")
    )


def daily_net_changes(changes: DataFrame) -> DataFrame:
    """Return one net insert, update or delete per source row and commit day, for incremental loads."""
    row_edits = edits(filter_keyed_changes(changes), "commit_ms", "before", "after")
    return compute_net_changes(row_edits, f"{to_utc_date('commit_ms')} AS commit_day")


def rollback_plan(changes: DataFrame, position: Position) -> DataFrame:
    """Build the compensating changes that restore every source row to its state at ``position``.

    ``expected_text`` is the row image expected before the rollback, so that conflicting writes can be detected.
    """
    later_edits = edits(
        filter_keyed_changes(filter_after_position(changes, position)),
        "before",
        "after",
    )
    return compute_net_changes(later_edits).selectExpr(
        *SOURCE_ROW_KEYS,
        "CASE net_op WHEN 'insert' THEN 'delete' WHEN 'delete' THEN 'insert' ELSE 'update' END AS undo_op",
        "old_text AS restore_text",
        "new_text AS expected_text",
        "edit_count",
    )
