"""Dimension table lifecycle: create and drop actions derived from routing config changes."""

from pyspark.sql import DataFrame

from wakeline.functions.positions import LOG_SEGMENT, POSITION
from wakeline.operators.envelopes import POSITION_COLUMNS
from wakeline.operators.routing import DEFAULT_NAMESPACE, config_steps, target_table
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import running_sum, with_running


def table_actions(
    config_changes: DataFrame, namespace: str = DEFAULT_NAMESPACE
) -> DataFrame:
    """Emit a ``drop`` for each removed config row and a ``create`` for each new one, sortable by ``step_order``.

    An update emits both, so it truncates the table even if the target is unchanged.
    """
    return (
        config_steps(config_changes)
        .filter("sink_table IS NOT NULL")
        .selectExpr(
            "record_no",
            "seq",
            "step_order",
            "IF(is_set, 'create', 'drop') AS table_action",
            f"{target_table(namespace)} AS target_table",
        )
    )


def table_states(actions: DataFrame) -> DataFrame:
    """Return the positions of each target table's last drop and first subsequent create, if any."""
    last_drop_expr = "max(CASE WHEN table_action = 'drop' THEN step_order END) OVER (PARTITION BY target_table)"
    is_active_create = (
        "table_action = 'create' AND (last_drop IS NULL OR step_order > last_drop)"
    )
    return aggregate(
        actions.selectExpr("*", f"{last_drop_expr} AS last_drop"),
        ["target_table"],
        f"max(CASE WHEN table_action = 'drop' THEN {POSITION} END) AS dropped_at",
        f"min(CASE WHEN {is_active_create} THEN {POSITION} END) AS created_at",
    )


def action_report(actions: DataFrame, cells: DataFrame) -> DataFrame:
    """Number the actions in order and report how many stored ``cells`` each one deletes."""
    numbered = with_running(
        actions, [], ["step_order"], LOG_SEGMENT, action_no=running_sum("1")
    )
    cell_counts = aggregate(cells, ["target_table"], "count(*) AS cell_count")
    row_number_expr = "row_number() OVER (PARTITION BY target_table, table_action ORDER BY step_order)"
    return lookup_join(numbered, cell_counts, ["target_table"]).selectExpr(
        "action_no",
        "record_no",
        *(f"seq.{name}" for name in POSITION_COLUMNS),
        "table_action",
        "target_table",
        f"IF(table_action = 'drop' AND {row_number_expr} = 1, coalesce(cell_count, 0), 0) AS cells_lost",
    )
