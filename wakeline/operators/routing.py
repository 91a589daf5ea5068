"""Route each source table's changes to a target dimension table and row key.

A *route table* has ``source_table`` and a struct ``route`` of ``target_table``, ``sink_columns``,
``sink_family`` and ``sink_row_key``. A live route table also has each row's validity range of log positions.

Route tables are built without joins, so Spark estimates their size from the size of the config files and
broadcasts them whenever the estimate is under the broadcast threshold.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.images import IMAGE, extract_row_key
from wakeline.functions.positions import POSITION, Position
from wakeline.functions.quoting import sql_literal
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    drop_deletes,
    parse_row_changes,
    prefilter_records,
)
from wakeline.plans.reduce import aggregate, last_per_key

DEFAULT_NAMESPACE = "dw"
MAX_PREFILTER_TABLES = 500
SINK_FIELDS = ["sink_table", "sink_columns", "sink_family", "sink_row_key"]


def deduplicate_config(config: DataFrame) -> DataFrame:
    """Return one config row per source table, with the number of ``candidates`` it was chosen from.

    Rows without a source or sink table are ignored. Among duplicates the greatest row is kept, so the result does
    not depend on read order.
    """
    deduplicated = aggregate(
        config.filter("source_table IS NOT NULL AND sink_table IS NOT NULL"),
        ["source_table"],
        "max(struct(sink_table, sink_row_key, sink_family, sink_columns)) AS best",
        "count(*) AS candidates",
    )
    return deduplicated.selectExpr(
        "source_table", *(f"best.{name}" for name in SINK_FIELDS), "candidates"
    )


def startup_routes(config: DataFrame, namespace: str = DEFAULT_NAMESPACE) -> DataFrame:
    """Build a static route table from the given config."""
    return deduplicate_config(config).selectExpr("source_table", _route(namespace))


def config_changes(records: DataFrame) -> DataFrame:
    """Parse the config table's row changes, deduplicating identical envelopes to the lowest ``record_no``."""
    return parse_row_changes(
        aggregate(records, ["envelope"], "min(record_no) AS record_no")
    )


def clean_config_changes(changes: DataFrame) -> DataFrame:
    """Select each config change's record number, op, position and row image (the before image for a delete)."""
    return changes.selectExpr("record_no", "op", *POSITION_COLUMNS, f"{IMAGE} AS image")


def config_steps(changes: DataFrame) -> DataFrame:
    """Explode config changes into steps: one that removes the old config row, then one that sets the new row.

    Sort by ``step_order`` to apply them in order.
    """
    steps_expr = "inline(array(struct(false AS is_set, before AS image), struct(true AS is_set, after AS image)))"
    return (
        changes.selectExpr("record_no", "op", "seq", steps_expr)
        .filter("IF(is_set, op != 'd', op IN ('u', 'd'))")
        .selectExpr(
            "* EXCEPT (image)",
            "struct(seq, is_set) AS step_order",
            *(f"image['{name}'] AS {name}" for name in ["source_table", *SINK_FIELDS]),
        )
    )


def config_entries(changes: DataFrame) -> DataFrame:
    """Return the active config rows after ``changes``, each with the op and position that set it."""
    steps = config_steps(changes).filter("source_table IS NOT NULL")
    return (
        last_per_key(steps, ["source_table"], "step_order")
        .filter("is_set")
        .selectExpr(
            "source_table",
            *SINK_FIELDS,
            "op",
            *(f"seq.{name}" for name in POSITION_COLUMNS),
        )
    )


def config_as_of(
    config: DataFrame, changes: DataFrame, position: Position
) -> DataFrame:
    """Return the startup config with all changes up to and including ``position`` applied."""
    steps = config_steps(changes).filter(
        f"source_table IS NOT NULL AND {POSITION} <= {position.sql()}"
    )
    history = deduplicate_config(config).unionByName(steps, allowMissingColumns=True)
    latest = last_per_key(history, ["source_table"], "struct(step_order)")
    return latest.filter("is_set IS NOT FALSE").select("source_table", *SINK_FIELDS)


def live_routes(
    initial_routes: DataFrame, changes: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Build the live route table by applying each config change to ``initial_routes`` from its log position on.

    A row is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive); null means unbounded.
    ``set_by`` is the op of the config change that produced the row.
    """
    steps = config_steps(changes).selectExpr(
        "source_table",
        _route(namespace),
        f"{POSITION} AS valid_from",
        "op AS set_by",
        "step_order",
        "is_set AND sink_table IS NOT NULL AS has_route",
    )
    next_valid_from = "lead(valid_from) OVER (PARTITION BY source_table ORDER BY step_order NULLS FIRST)"
    return (
        initial_routes.unionByName(
            steps.filter("source_table IS NOT NULL"), allowMissingColumns=True
        )
        .selectExpr(
            "source_table",
            "route",
            "valid_from",
            f"{next_valid_from} AS valid_to",
            "set_by",
            "has_route",
        )
        .filter("has_route IS NOT FALSE")
        .drop("has_route")
    )


def prefilter_routed(records: DataFrame, routes: DataFrame) -> DataFrame:
    """Drop most records of unrouted tables before parsing."""
    tables = (
        routes.select("source_table")
        .distinct()
        .limit(MAX_PREFILTER_TABLES + 1)
        .collect()
    )
    if len(tables) > MAX_PREFILTER_TABLES:
        return records
    return prefilter_records(
        records, "table", sorted(row.source_table for row in tables)
    )


def attach_route(
    changes: DataFrame, routes: DataFrame, how: str = "inner", route_col: str = "route"
) -> DataFrame:
    """Join each change to its table's route. For a live route table, use the route valid at the change's position."""
    condition = "table_name = source_table"
    if "valid_from" in routes.columns:
        condition += (
            f" AND (valid_from IS NULL OR {POSITION} >= valid_from)"
            f" AND (valid_to IS NULL OR {POSITION} < valid_to)"
        )
    joined = changes.join(
        routes.withColumnRenamed("route", route_col), expr(condition), how
    )
    return joined.drop("source_table", "valid_from", "valid_to", "set_by")


def find_unrouted_changes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the changes that match no route."""
    return attach_route(changes, routes, how="left_anti")


def routed_key(image: str, route_col: str = "route") -> str:
    """Return a SQL expression for an image's row key under an attached route; null if it has none."""
    return extract_row_key(image, f"{route_col}.sink_row_key")


def route_writes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Return the routed non-delete changes with their ``target_table`` and nullable ``row_key``."""
    routed = attach_route(drop_deletes(changes), routes)
    return routed.selectExpr(
        "*", "route.target_table", f"{routed_key('after')} AS row_key"
    )


def compare_routing(
    changes: DataFrame, live_df: DataFrame, startup_df: DataFrame
) -> DataFrame:
    """Compare target table and row key under the live and startup routes, for changes that match either."""
    images = changes.selectExpr("record_no", "table_name", "seq", f"{IMAGE} AS image")
    joined = attach_route(
        attach_route(images, live_df, "left", "live"), startup_df, "left", "startup"
    )
    return (
        joined.filter("live IS NOT NULL OR startup IS NOT NULL")
        .selectExpr(
            "record_no",
            "table_name",
            "live.target_table AS live_target",
            f"{routed_key('image', 'live')} AS live_row_key",
            "startup.target_table AS startup_target",
            f"{routed_key('image', 'startup')} AS startup_row_key",
        )
        .selectExpr(
            "*",
            "NOT (live_target <=> startup_target AND live_row_key <=> startup_row_key) AS differs",
        )
    )


def target_table(namespace: str) -> str:
    """Return a SQL expression for the namespace-qualified name of the dimension table in ``sink_table``."""
    return f"concat({sql_literal(namespace + ':')}, sink_table)"


def _route(namespace: str) -> str:
    fields = f"{target_table(namespace)} AS target_table, sink_columns, sink_family, sink_row_key"
    return f"struct({fields}) AS route"
