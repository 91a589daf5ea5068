"""Source row history: SCD Type 2 versions, daily snapshots and point-in-time lookups."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.functions.codec import decode, select_typed
from wakeline.functions.positions import LOG_SEGMENT, POSITION
from wakeline.functions.quoting import identifier, sql_literal
from wakeline.functions.times import date_array, to_utc_date
from wakeline.operators.envelopes import filter_keyed_changes
from wakeline.plans.reduce import aggregate, last_per_key
from wakeline.plans.sequences import (
    running_last,
    running_sum,
    with_previous,
    with_running,
)


def versions(changes: DataFrame, tracked_schema: StructType) -> DataFrame:
    """Build an SCD Type 2 dimension from one table's deduplicated changes.

    A version lasts until the row is deleted or the serialized value of a ``tracked_schema`` field changes. It is
    valid from the commit time of the change that opened it to that of the change that closed it, if any.
    """
    states = filter_keyed_changes(changes).selectExpr(
        "key_text",
        "seq",
        "commit_ms",
        f"CASE WHEN op != 'd' THEN {_after_value_texts(tracked_schema)} END AS state",
    )
    transitions = with_previous(
        states, ["key_text"], ["seq"], LOG_SEGMENT, "state"
    ).filter("NOT (state <=> previous)")
    transitions = transitions.selectExpr(
        "* EXCEPT (previous)",
        "int(state IS NOT NULL) AS opens",
        "previous IS NOT NULL AS closes",
    )
    numbered = with_running(
        transitions, ["key_text"], ["seq"], LOG_SEGMENT, opened=running_sum("opens")
    )
    bounds_expr = (
        "inline(array(struct(true AS is_start, IF(opens = 1, opened, NULL) AS version_no), "
        "struct(false AS is_start, IF(closes, opened - opens, NULL) AS version_no)))"
    )
    periods = aggregate(
        numbered.selectExpr("key_text", "commit_ms", "state", bounds_expr).filter(
            "version_no IS NOT NULL"
        ),
        ["key_text", "version_no"],
        "any_value(state) FILTER (WHERE is_start) AS state",
        "max(commit_ms) FILTER (WHERE is_start) AS valid_from_ms",
        "max(commit_ms) FILTER (WHERE NOT is_start) AS valid_to_ms",
    )
    return periods.selectExpr(
        "key_text",
        "version_no",
        *_typed("state", tracked_schema),
        "valid_from_ms",
        "valid_to_ms",
    )


def build_daily_snapshots(
    changes: DataFrame, days: Sequence[date], schema: StructType
) -> DataFrame:
    """Build a typed snapshot for each of ``days`` from one table's deduplicated changes committed by end of day.

    Changes are first reduced to one per row and day, so each window partition has at most one entry
    per day, even for hot keys.
    """
    dated = filter_keyed_changes(changes).selectExpr(
        "key_text", f"{to_utc_date('commit_ms')} AS day", "seq", "op", "after"
    )
    day_window = "OVER (PARTITION BY key_text ORDER BY day)"
    periods = last_per_key(dated, ["key_text", "day"], "seq").selectExpr(
        "key_text",
        "day",
        f"lead(day) {day_window} AS next_day",
        f"max_by(struct(day, op, after), seq) {day_window} AS state",
    )
    days_expr = f"filter({date_array(days)}, it -> it >= day AND (next_day IS NULL OR it < next_day))"
    leading_columns = f"{days_expr} AS _days", "state.day AS _changed_on", "key_text"
    typed = select_typed(
        periods.filter("state.op != 'd'"), "state.after", schema, *leading_columns
    )
    return typed.selectExpr(
        "explode(_days) AS snapshot_day", "* EXCEPT (_days)"
    ).selectExpr(
        "* EXCEPT (_changed_on)", "_changed_on = snapshot_day AS changed_today"
    )


def lookup_as_of(
    probes: DataFrame, changes: DataFrame, schemas: Mapping[str, StructType]
) -> DataFrame:
    """Enrich each probe with the latest state of its source row strictly before the probe's position.

    ``probes`` must have ``table_name``, ``key_text`` and a unique ``seq``. The result adds ``found`` and the columns
    of all ``schemas``, populated only for the probe's table. ``changes`` must come from a single database.

    Instead of a join, probes and versions are unioned and sorted per key, and the latest version is
    forward-filled. The cost of a hot key is therefore the sum of its probes and versions, not their product.
    """
    table_cases = " ".join(
        f"WHEN {sql_literal(table)} THEN {_after_value_texts(schema)}"
        for table, schema in schemas.items()
    )
    keys = ["table_name", "key_text"]
    position_expr = f"struct(seq.stage, {POSITION} AS position) AS _place"
    state_expr = f"struct(op != 'd' AS is_alive, CASE table_name {table_cases} END AS texts) AS _state"
    states = last_per_key(
        filter_keyed_changes(changes).selectExpr(
            *keys, position_expr, "seq", state_expr
        ),
        [*keys, "_place"],
        "seq",
    )
    combined = probes.selectExpr("*", position_expr).unionByName(
        states, allowMissingColumns=True
    )
    order_by = ["_place", "_state IS NOT NULL", "seq.tie"]
    forward_filled = with_running(
        combined, keys, order_by, LOG_SEGMENT, _seen=running_last("_state")
    )
    columns = [
        column
        for table, schema in schemas.items()
        for column in _typed(
            f"IF(_seen.is_alive AND table_name = {sql_literal(table)}, _seen.texts, NULL)",
            schema,
        )
    ]
    return forward_filled.filter("_state IS NULL").selectExpr(
        *map(identifier, probes.columns), "_seen.is_alive IS TRUE AS found", *columns
    )


def _after_value_texts(schema: StructType) -> str:
    """Build a SQL array of the serialized ``after`` values for the fields in ``schema``."""
    return f"array({', '.join(f'after[{sql_literal(name)}]' for name in schema.names)})"


def _typed(values_expr: str, schema: StructType) -> list[str]:
    return [
        f"{decode(f'{values_expr}[{index}]', field.dataType)} AS {identifier(field.name)}"
        for index, field in enumerate(schema)
    ]
