"""Apply changes to dimension tables stored as sparse string cells.

A cell is keyed by ``target_table``, ``row_key``, ``cell_family`` and ``qualifier`` (a field name). New source
columns need no schema migration. Cells are last-write-wins, so fields missing from a later image are preserved.

A *cell write* is a cell with the ``seq`` of its change. A write with no family or qualifier is a *tombstone*: it
masks the row's earlier cells and is retained so that a late-arriving older change cannot restore them.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.functions.codec import select_typed
from wakeline.functions.positions import MIN_TIEBREAKER, LOG_STAGE, POSITION, make_seq
from wakeline.functions.quoting import is_in, sql_literal
from wakeline.operators.envelopes import POSITION_COLUMNS
from wakeline.operators.replay import get_current_rows
from wakeline.operators.routing import attach_route, routed_key
from wakeline.plans.reduce import aggregate, last_per_key

DIMENSION_ROW_KEYS = ["target_table", "row_key"]
CELL_KEYS = [*DIMENSION_ROW_KEYS, "cell_family", "qualifier"]

# The column family used unless a route overrides it, and the placeholder string for null values.
DEFAULT_FAMILY = "info"
NULL_TEXT = "null"

# Within each row, sort tombstones before cells, with the latest write of each first.
_ROW_WINDOW = "PARTITION BY target_table, row_key ORDER BY cell_family NULLS FIRST, qualifier, seq DESC"
_CELL_ID = "struct(cell_family, qualifier)"


@dataclass(frozen=True)
class CellPolicy:
    """Options for converting routed changes to cells.

    ``select_columns`` writes only a route's ``sink_columns``, in its ``sink_family``. ``null_text`` is stored
    in place of null; ``None`` stores SQL NULL. ``apply_deletes`` writes tombstones for deleted rows, and for the
    old row when a row key changes.
    """

    select_columns: bool = False
    null_text: str | None = NULL_TEXT
    apply_deletes: bool = False


WRITE_EVERYTHING = CellPolicy()
FOLLOW_CONFIG = CellPolicy(select_columns=True, null_text=None, apply_deletes=True)


def to_row_mutations(routed_changes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert routed changes to dimension row mutations: an upsert of ``image``, or a delete if it is null.

    An update that changes the row key produces an upsert for the new key and a delete for the old one.
    """
    new_key_expr = f"CASE WHEN op != 'd' THEN {routed_key('after')} END AS written_key"
    old_key_expr = (
        f"CASE WHEN op IN ('u', 'd') THEN {routed_key('before')} END AS earlier_key"
    )
    mutations_expr = (
        "inline(array(struct(written_key AS row_key, after AS image), "
        "struct(nullif(earlier_key, written_key) AS row_key, NULL AS image)))"
    )
    return (
        routed_changes.selectExpr("*", new_key_expr, old_key_expr)
        .selectExpr("route.target_table", mutations_expr, *extra_exprs)
        .filter("row_key IS NOT NULL")
    )


def to_row_writes(
    routed_changes: DataFrame, policy: CellPolicy = WRITE_EVERYTHING, *extra_exprs: str
) -> DataFrame:
    """Return one row per write allowed by ``policy``, with its ``cell_family`` and the ``image`` to store."""
    if policy.apply_deletes:
        mutations = to_row_mutations(routed_changes, "route", "seq", *extra_exprs)
    else:
        mutations = routed_changes.filter("op != 'd'").selectExpr(
            "route.target_table",
            f"{routed_key('after')} AS row_key",
            "after AS image",
            "route",
            "seq",
            *extra_exprs,
        )
        mutations = mutations.filter("row_key IS NOT NULL")
    family = sql_literal(DEFAULT_FAMILY)
    image = "image"
    if policy.select_columns:
        is_sink_column = "route.sink_columns IS NULL OR array_contains(split(route.sink_columns, ','), name)"
        family = f"coalesce(route.sink_family, {family})"
        image = f"map_filter(image, (name, value) -> {is_sink_column})"
    family = f"CASE WHEN image IS NOT NULL THEN {family} END AS cell_family"
    return mutations.selectExpr(
        *DIMENSION_ROW_KEYS, family, f"{image} AS image", "seq", *extra_exprs
    )


def to_cells(writes: DataFrame, null_text: str | None = NULL_TEXT) -> DataFrame:
    """Explode the ``image`` of each row write into one ``qualifier`` and ``cell_value`` per field."""
    fields = writes.filter("image IS NULL OR size(image) > 0").selectExpr(
        "* EXCEPT (image)", "explode_outer(image) AS (qualifier, value)"
    )
    value = f"CASE WHEN qualifier IS NOT NULL THEN coalesce(value, {sql_literal(null_text)}) END"
    return fields.selectExpr("* EXCEPT (value)", f"{value} AS cell_value")


def to_cell_writes(
    routed_changes: DataFrame, policy: CellPolicy = WRITE_EVERYTHING
) -> DataFrame:
    """Return the latest write per cell from ``routed_changes``.

    An image fully overwrites an earlier one with the same field names, so changes are first deduplicated to the
    latest per row and field set. This reduces hot keys map-side, and only the remaining images are exploded.
    """
    with_field_set = to_row_writes(routed_changes, policy).selectExpr(
        "*", "to_json(sort_array(map_keys(image))) AS shape"
    )
    deduped = last_per_key(
        with_field_set, [*DIMENSION_ROW_KEYS, "cell_family", "shape"], "seq"
    ).drop("shape")
    latest = last_per_key(
        to_cells(deduped, policy.null_text).selectExpr(*CELL_KEYS, "cell_value", "seq"),
        CELL_KEYS,
        "seq",
    )
    return compact_cell_writes(latest) if policy.apply_deletes else latest


def compact_cell_writes(writes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Keep the latest write per cell and the latest tombstone per row, dropping cells that the tombstone masks.

    All writes for a row are shuffled to one task, so there must be few per cell. Use only on pre-reduced writes.
    """
    tombstone_seq = "IF(qualifier IS NULL, seq, NULL)"
    return (
        writes.selectExpr(
            "*",
            f"lag({_CELL_ID}) OVER ({_ROW_WINDOW}) <=> {_CELL_ID} AS is_overwritten",
            f"first({tombstone_seq}) OVER ({_ROW_WINDOW} ROWS UNBOUNDED PRECEDING) > seq AS is_erased",
        )
        .filter("NOT is_overwritten AND is_erased IS NOT TRUE")
        .selectExpr(*CELL_KEYS, "cell_value", "seq", *extra_exprs)
    )


def writes_to_cells(writes: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert compacted cell writes to cells by dropping tombstones and ``seq``."""
    return writes.filter("qualifier IS NOT NULL").selectExpr(
        *CELL_KEYS, "cell_value", *extra_exprs
    )


def changed_cells(existing: DataFrame, writes: DataFrame) -> DataFrame:
    """Return the cells that compacted ``writes`` add to ``existing`` (``insert``) or change in value (``update``).

    The compaction window sorts a superseded write directly after its replacement, so comparing them needs no join.
    """
    combined = existing.selectExpr("*", "false AS is_new").unionByName(
        writes.selectExpr("*", "true AS is_new")
    )
    with_previous = combined.selectExpr(
        "*",
        f"lead({_CELL_ID}) OVER ({_ROW_WINDOW}) <=> {_CELL_ID} AS displaces",
        f"lead(cell_value) OVER ({_ROW_WINDOW}) AS next_value",
    )
    return (
        compact_cell_writes(
            with_previous,
            "is_new",
            "displaces",
            "IF(displaces, next_value, NULL) AS old_value",
        )
        .filter(
            "is_new AND qualifier IS NOT NULL AND NOT (displaces AND old_value <=> cell_value)"
        )
        .selectExpr(
            *CELL_KEYS,
            "IF(displaces, 'update', 'insert') AS merge_action",
            "old_value",
            "cell_value AS new_value",
        )
    )


def backfill_writes(changes: DataFrame, live_routes: DataFrame) -> DataFrame:
    """Build cell writes for rows that existed before their table's current route was inserted or updated.

    Their ``seq`` sorts just before the first change at the route's position: late enough to belong to the newly
    created table, and early enough to be superseded by any change delivered through the route.
    """
    new_routes = live_routes.filter(
        "valid_to IS NULL AND set_by IN ('c', 'u')"
    ).selectExpr("source_table", "route", "valid_from AS since")
    prior_changes = attach_route(changes, new_routes).filter(
        f"seq.stage < {LOG_STAGE} OR {POSITION} < since"
    )
    row_writes = to_row_writes(
        get_current_rows(prior_changes, "after", "route", "since"),
        WRITE_EVERYTHING,
        "since",
    )
    backfill_seq = make_seq(
        LOG_STAGE, *(f"since.{name}" for name in POSITION_COLUMNS), MIN_TIEBREAKER
    )
    latest_writes = last_per_key(row_writes, DIMENSION_ROW_KEYS, "seq")
    return to_cells(latest_writes).selectExpr(
        *CELL_KEYS, "cell_value", f"{backfill_seq} AS seq"
    )


def filter_cells_by_family(
    cells: DataFrame, target_table: str, family: str = DEFAULT_FAMILY
) -> DataFrame:
    """Filter cells to one column family of one dimension table."""
    return cells.filter(
        f"target_table = {sql_literal(target_table)} AND cell_family = {sql_literal(family)}"
    )


def group_cells_by_row(cells: DataFrame, qualifiers: list[str]) -> DataFrame:
    """Group one family's cells by ``row_key`` into an ``image`` of the given qualifiers and a total cell count."""
    entry_expr = f"CASE WHEN {is_in('qualifier', qualifiers)} THEN struct(qualifier, cell_value) END"
    image_expr = f"map_from_entries(collect_list({entry_expr})) AS image"
    return aggregate(cells, ["row_key"], image_expr, "count(*) AS cell_count")


def to_wide_table(
    cells: DataFrame,
    target_table: str,
    schema: StructType,
    family: str = DEFAULT_FAMILY,
) -> DataFrame:
    """Pivot one dimension into a typed table with ``row_key``, the ``schema`` columns and ``cell_count``."""
    rows = group_cells_by_row(
        filter_cells_by_family(cells, target_table, family), schema.names
    )
    with_nulls = f"transform_values(image, (name, value) -> nullif(value, {sql_literal(NULL_TEXT)})) AS image"
    typed = select_typed(
        rows.selectExpr("* EXCEPT (image)", with_nulls),
        "image",
        schema,
        "row_key",
        "cell_count",
    )
    return typed.selectExpr("* EXCEPT (cell_count)", "cell_count")
