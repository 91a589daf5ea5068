"""Data quality checks for the change feed: missing changes, late arrivals, orphan rows and schema profiling."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from wakeline.functions.images import differing_fields
from wakeline.functions.positions import LOG_SEGMENT, POSITION
from wakeline.functions.quoting import sql_literal
from wakeline.functions.strict_json import JsonAccessor
from wakeline.operators.envelopes import (
    ENVELOPE,
    SOURCE_ROW_KEYS,
    SOURCE_TABLE_KEYS,
    deduplicate_changes,
    drop_reads,
    filter_keyed_changes,
    parse_row_changes,
)
from wakeline.operators.replay import get_latest_changes
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import (
    running_max,
    with_previous,
    with_quantile,
    with_running,
)
from wakeline.plans.staging import materialize


class ForeignKey(NamedTuple):
    """A field of ``table`` that references the primary key of ``parent_table``."""

    table: str
    field: str
    parent_table: str


def find_continuity_breaks(snapshot: Snapshot, changes: DataFrame) -> DataFrame:
    """Find edits that are inconsistent with the row's previous state, which indicates a missing change."""
    deduplicated = deduplicate_changes(filter_keyed_changes(changes), "before", "after")
    history = snapshot.followed_by(
        deduplicated, *SOURCE_ROW_KEYS, "record_no", "seq", "op", "before", "after"
    )
    lagged = with_previous(
        history, SOURCE_ROW_KEYS, ["seq"], LOG_SEGMENT, "struct(op, record_no, after)"
    )
    common_fields = "array_intersect(map_keys(before), map_keys(previous.after))"
    compared = drop_reads(lagged).selectExpr(
        "*",
        f"{differing_fields(common_fields, 'before', 'previous.after')} AS differing",
    )
    problem_expr = """CASE
        WHEN op = 'c' THEN IF(previous.op != 'd', 'insert_over_row', NULL)
        WHEN previous IS NULL OR previous.op = 'd' THEN 'missing_row'
        WHEN size(differing) > 0 THEN 'image_mismatch'
    END"""
    return (
        compared.selectExpr("*", f"{problem_expr} AS problem")
        .filter("problem IS NOT NULL")
        .selectExpr(
            "record_no",
            *SOURCE_ROW_KEYS,
            "problem",
            "previous.record_no AS previous_record_no",
            "IF(problem = 'image_mismatch', array_join(sort_array(differing), ','), NULL) AS field_names",
        )
    )


def summarize_late_arrivals(records: DataFrame) -> DataFrame:
    """Summarize out-of-order arrivals per table.

    ``overtaken_count`` counts records that arrived after a later change to the same row. ``wrong_row_count`` counts
    rows whose last arrival is such a record: applying changes in arrival order would leave them stale.
    """
    arrivals = filter_keyed_changes(
        parse_row_changes(with_quantile(records, "record_no", "stretch"))
    ).selectExpr(
        *SOURCE_ROW_KEYS,
        "record_no",
        "stretch",
        f"{POSITION} AS position",
        "unix_millis(received_at) - capture_ms AS delay_ms",
    )
    with_max_position = with_running(
        arrivals,
        SOURCE_ROW_KEYS,
        ["record_no"],
        "stretch",
        furthest=running_max("position"),
    )
    row_stats = aggregate(
        with_max_position,
        SOURCE_ROW_KEYS,
        "count(*) AS record_count",
        "count_if(furthest > position) AS overtaken_count",
        "max_by(furthest > position, record_no) AS is_wrong",
        "max(delay_ms) AS delay_ms",
    )
    return aggregate(
        row_stats,
        SOURCE_TABLE_KEYS,
        "sum(record_count) AS record_count",
        "count(*) AS row_count",
        "sum(overtaken_count) AS overtaken_count",
        "count_if(is_wrong) AS wrong_row_count",
        "max(delay_ms) AS max_delay_ms",
    )


def find_orphan_rows(
    changes: DataFrame, foreign_keys: Sequence[ForeignKey]
) -> DataFrame:
    """Find foreign keys of current rows whose parent is ``deleted`` or ``unknown``, given one database's changes."""
    reference_structs = ", ".join(
        f"struct({sql_literal(key.field)} AS field_name, {sql_literal(key.parent_table)} AS parent_table, "
        f"parent_keys[{index}] AS parent_key)"
        for index, key in enumerate(foreign_keys)
    )
    parent_keys = ", ".join(
        f"IF(table_name = {sql_literal(key.table)}, after[{sql_literal(key.field)}], NULL)"
        for key in foreign_keys
    )
    latest = materialize(
        get_latest_changes(changes, f"array({parent_keys}) AS parent_keys").drop(
            "db_name", "seq"
        )
    )
    children = latest.filter("op != 'd'").selectExpr(
        "table_name", "key_text", f"inline(array({reference_structs}))"
    )
    parents = latest.selectExpr(
        "table_name AS parent_table", "key_text AS parent_key", "op = 'd' AS is_deleted"
    )
    return (
        lookup_join(
            children.filter("parent_key IS NOT NULL"),
            parents,
            ["parent_table", "parent_key"],
        )
        .filter("is_deleted IS NOT FALSE")
        .selectExpr(
            "* EXCEPT (is_deleted)", "IF(is_deleted, 'deleted', 'unknown') AS problem"
        )
    )


def schema_profile(changes: DataFrame) -> DataFrame:
    """Profile each table's fields from deduplicated changes: presence, types, and first and last commit times."""
    value = JsonAccessor("field.value")
    fields_expr = (
        f"transform(map_entries(IF(op = 'd', {ENVELOPE.members('before')}, {ENVELOPE.members('after')})), "
        f"field -> struct(field.key AS name, {value.type_name()} AS type, length({value.string()}) AS length))"
    )
    deduplicated = deduplicate_changes(
        changes.selectExpr("*", f"{fields_expr} AS fields"), "commit_ms", "fields"
    )
    profile = aggregate(
        deduplicated.selectExpr(
            *SOURCE_TABLE_KEYS,
            "commit_ms",
            "posexplode_outer(fields) AS (place, field)",
        ),
        [*SOURCE_TABLE_KEYS, "field.name AS field_name"],
        "count_if(place IS NULL OR place = 0) AS images_begun",
        "count(*) AS present_count",
        "count_if(field.type = 'VOID') AS null_count",
        "count_if(field.type = 'STRING') AS string_count",
        "count_if(field.type = 'BIGINT') AS integer_count",
        "count_if(field.type NOT IN ('VOID', 'STRING', 'BIGINT')) AS other_count",
        "bigint(max(field.length)) AS max_length",
        "min(commit_ms) AS first_commit_ms",
        "max(commit_ms) AS last_commit_ms",
    )
    leading_columns = [*SOURCE_TABLE_KEYS, "field_name", "present_count"]
    return profile.selectExpr(
        *leading_columns,
        "sum(images_begun) OVER (PARTITION BY db_name, table_name) - present_count AS absent_count",
        f"* EXCEPT ({', '.join(leading_columns)}, images_begun)",
    ).filter("field_name IS NOT NULL")
