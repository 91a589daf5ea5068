"""Data quality checks for the dimension sync's configuration, record counts and output tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from wakeline.functions.codec import encode_image
from wakeline.functions.quoting import identifier, is_in, sql_literal
from wakeline.functions.times import to_utc_date
from wakeline.operators.cells import (
    DIMENSION_ROW_KEYS,
    NULL_TEXT,
    filter_cells_by_family,
    group_cells_by_row,
    to_row_mutations,
)
from wakeline.operators.envelopes import (
    IS_ROW_CHANGE,
    SOURCE_ROW_KEYS,
    deduplicate_changes,
    is_captured,
    filter_keyed_changes,
)
from wakeline.operators.routing import attach_route, route_writes, routed_key
from wakeline.plans.graphs import connected_components
from wakeline.plans.joins import lookup_join, semi_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import materialize


def validate_routes(routes: DataFrame, changes: DataFrame) -> DataFrame:
    """Validate each route against the changes it would receive.

    ``unknown_columns`` are configured but never observed; ``unlisted_columns`` are observed but not configured.
    """
    field_set_counts = aggregate(
        route_writes(changes, routes),
        ["table_name AS source_table", "map_keys(after) AS names"],
        "count(*) AS change_count",
        "count_if(row_key IS NULL) AS keyless_count",
    )
    # Count only the first exploded row of each field set to avoid double counting.
    table_stats = aggregate(
        field_set_counts.selectExpr("*", "posexplode_outer(names) AS (place, name)"),
        ["source_table"],
        "sum(IF(place > 0, 0, change_count)) AS change_count",
        "sum(IF(place > 0, 0, keyless_count)) AS keyless_count",
        "collect_set(name) AS seen",
    )
    route_configs = routes.selectExpr(
        "source_table",
        "route.target_table",
        "count(*) OVER (PARTITION BY route.target_table) > 1 AS shared_target",
        "array_remove(split(coalesce(route.sink_columns, ''), ','), '') AS listed",
    )
    observed_columns = "coalesce(seen, array())"
    return lookup_join(route_configs, table_stats, ["source_table"]).selectExpr(
        "source_table",
        "target_table",
        "shared_target",
        "coalesce(change_count, 0) AS change_count",
        "coalesce(keyless_count, 0) AS keyless_count",
        f"array_join(sort_array(array_except(listed, {observed_columns})), ',') AS unknown_columns",
        f"array_join(sort_array(array_except({observed_columns}, listed)), ',') AS unlisted_columns",
    )


def build_sync_report(
    parsed_records: DataFrame, routes: DataFrame, databases: Sequence[str]
) -> DataFrame:
    """Count all delivered records by arrival day, table and sync outcome."""
    outcome = f"""CASE
        WHEN NOT ({IS_ROW_CHANGE}) THEN kind
        WHEN NOT {is_captured(databases)} THEN 'filtered'
        WHEN route IS NULL THEN 'unrouted'
        WHEN op = 'd' THEN 'delete_ignored'
        WHEN {routed_key("after")} IS NULL THEN 'keyless'
        ELSE 'written'
    END"""
    classified = attach_route(parsed_records, routes, how="left").selectExpr(
        f"{to_utc_date('unix_millis(received_at)')} AS arrival_day",
        f"IF({IS_ROW_CHANGE}, table_name, '') AS table_name",
        f"{outcome} AS outcome",
        "size(after) AS field_count",
    )
    return aggregate(
        classified,
        ["arrival_day", "table_name", "outcome"],
        "count(*) AS record_count",
        "sum(IF(outcome = 'written', field_count, 0)) AS cell_count",
    )


def find_stale_rows(
    changes: DataFrame, routes: DataFrame, cells: DataFrame
) -> DataFrame:
    """Find dimension rows that were ``deleted`` or ``rekeyed`` at the source but remain if the sync ignores deletes."""
    mutations = to_row_mutations(
        attach_route(changes, routes), "op", "record_no", "seq"
    )
    removed_rows = aggregate(
        mutations.selectExpr("* EXCEPT (image)", "image IS NOT NULL AS is_write"),
        DIMENSION_ROW_KEYS,
        "max_by(struct(is_write, op, record_no), seq) AS last_act",
        "bool_or(is_write) AS was_written",
    ).filter("NOT last_act.is_write")
    stored_keys = cells.selectExpr(*DIMENSION_ROW_KEYS, "true AS is_stored").distinct()
    return (
        lookup_join(removed_rows, stored_keys, DIMENSION_ROW_KEYS)
        .filter("was_written OR is_stored")
        .selectExpr(
            *DIMENSION_ROW_KEYS,
            "IF(last_act.op = 'd', 'deleted', 'rekeyed') AS reason",
            "last_act.record_no",
        )
    )


def find_key_collisions(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Find dimension rows written by multiple source rows, and report the source of the latest write."""
    writes = deduplicate_changes(
        route_writes(filter_keyed_changes(changes), routes), *DIMENSION_ROW_KEYS
    ).filter("row_key IS NOT NULL")
    sources = aggregate(
        writes,
        [*DIMENSION_ROW_KEYS, *SOURCE_ROW_KEYS],
        "count(*) AS write_count",
        "max(seq) AS seq",
    )
    source_struct = "struct(db_name AS winner_db, table_name AS winner_table, key_text AS winner_key)"
    collisions = aggregate(
        sources,
        DIMENSION_ROW_KEYS,
        "count(*) AS source_count",
        "count(DISTINCT db_name) AS db_count",
        "sum(write_count) AS write_count",
        f"max_by({source_struct}, seq) AS winner",
    ).filter("source_count > 1")
    return collisions.selectExpr("* EXCEPT (winner)", "winner.*")


def key_lineage(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Group row keys linked by renames into connected components, so that any old key resolves to the latest one."""
    updates = route_writes(changes.filter("op = 'u'"), routes).selectExpr(
        "*", f"{routed_key('before')} AS old_key"
    )
    deduped = deduplicate_changes(updates, *DIMENSION_ROW_KEYS, "old_key")
    renames = materialize(
        deduped.filter("old_key != row_key").selectExpr(
            *DIMENSION_ROW_KEYS, "old_key", "seq"
        )
    )

    def make_node_id(key: str) -> str:
        return f"to_json(array(target_table, {key}))"

    components = connected_components(
        renames.selectExpr(
            f"{make_node_id('old_key')} AS a", f"{make_node_id('row_key')} AS b"
        )
    )
    key_occurrences = renames.selectExpr(
        "target_table",
        "inline(array(struct(row_key, seq), struct(old_key AS row_key, NULL AS seq)))",
    )
    keys = aggregate(
        key_occurrences,
        DIMENSION_ROW_KEYS,
        "max(seq) AS taken_at",
        f"{make_node_id('row_key')} AS node",
    )
    component_keys = materialize(lookup_join(keys, components, ["node"]).drop("node"))
    component_stats = aggregate(
        component_keys,
        ["component"],
        "min(row_key) AS family_key",
        "count(*) AS family_size",
        "max_by(row_key, taken_at) AS latest_key",
    )
    return lookup_join(component_keys, component_stats, ["component"]).drop(
        "component", "taken_at"
    )


def reconcile(
    source: DataFrame, cells: DataFrame, target_table: str, key_column: str = "id"
) -> DataFrame:
    """Return all row and cell mismatches between the dimension ``target_table`` and its ``source`` table."""
    stored_cells = filter_cells_by_family(cells, target_table)
    image_expr = f"transform_values({encode_image(source.schema)}, (name, it) -> coalesce(it, {sql_literal(NULL_TEXT)}))"
    expected = source.selectExpr(
        f"CAST({identifier(key_column)} AS STRING) AS row_key",
        f"{image_expr} AS expected",
    )
    joined = expected.join(
        group_cells_by_row(stored_cells, source.columns), "row_key", "full"
    )

    # A row present on only one side is reported once, with an empty qualifier.
    diff_expr = (
        "IF(expected IS NULL OR image IS NULL, map('', NULL), "
        "map_filter(expected, (name, it) -> NOT (it <=> image[name])))"
    )
    issue = """CASE
        WHEN image IS NULL THEN 'missing_row'
        WHEN expected IS NULL THEN 'extra_row'
        WHEN map_contains_key(image, qualifier) THEN 'different'
        ELSE 'missing_cell'
    END"""
    mismatches = joined.selectExpr(
        "*", f"explode({diff_expr}) AS (qualifier, source_value)"
    ).selectExpr(
        "row_key",
        "qualifier",
        f"{issue} AS issue",
        "source_value",
        "image[qualifier] AS stored_value",
    )
    unknown_cells = stored_cells.filter(f"NOT {is_in('qualifier', source.columns)}")
    extra_cells = semi_join(unknown_cells, expected.selectExpr("row_key")).selectExpr(
        "row_key", "qualifier", "'extra_cell' AS issue", "cell_value AS stored_value"
    )
    return mismatches.unionByName(extra_cells, allowMissingColumns=True).selectExpr(
        f"{sql_literal(target_table)} AS target_table", "*"
    )
