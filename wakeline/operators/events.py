"""Application events: log lines that are JSON objects with an ``event_id``, a device ID and a timestamp."""

from pyspark.sql import DataFrame

from wakeline.functions.strict_json import (
    JsonAccessor,
    as_epoch_ms,
    document,
    evaluate_once,
    with_parsed_json,
)
from wakeline.functions.times import to_utc_date
from wakeline.plans.reduce import first_per_key

# Sort key for deduplication: among lines with the same event ID, the first in this order is kept.
EVENT_PRECEDENCE = "struct(event_time, line)"

_EVENT = document("_event")
_ACTION = JsonAccessor("action")


def parse_events(df: DataFrame) -> DataFrame:
    """Add ``is_event`` and the event fields parsed from ``line``. Optional fields of the wrong type become null.

    ``page`` and ``err`` are structs. ``actions`` is an array of structs with null for non-object elements.
    """
    parsed = evaluate_once(
        with_parsed_json(df, "line", "_event"),
        event_id=_EVENT.string("event_id"),
        device_id=_EVENT.string("common", "device_id"),
        _ts=_EVENT.integer("ts"),
    ).selectExpr("* EXCEPT (_ts)", f"{as_epoch_ms('_ts')} AS ts")
    page_expr = (
        f"struct({_EVENT.string('page', 'page_id')} AS page_id, {_EVENT.integer('page', 'sku_id')} AS sku_id, "
        f"{_EVENT.integer('page', 'during_ms')} AS during_ms)"
    )
    error_expr = f"struct({_EVENT.integer('err', 'code')} AS code, {_EVENT.string('err', 'msg')} AS msg)"
    action_expr = f"struct({_ACTION.string('action_id')} AS action_id, {_ACTION.integer('sku_id')} AS sku_id)"
    return parsed.selectExpr(
        "* EXCEPT (_event)",
        "event_id IS NOT NULL AND device_id IS NOT NULL AND ts IS NOT NULL AS is_event",
        "timestamp_millis(ts) AS event_time",
        f"{to_utc_date('ts')} AS event_day",
        f"{_EVENT.string('common', 'user_id')} AS user_id",
        f"{_EVENT.string('common', 'channel')} AS channel",
        f"IF({_EVENT.is_object('page')}, {page_expr}, NULL) AS page",
        f"IF({_EVENT.is_object('err')}, {error_expr}, NULL) AS err",
        f"transform({_EVENT.items('actions')}, action -> IF({_ACTION.is_object()}, {action_expr}, NULL)) AS actions",
    )


def events(df: DataFrame) -> DataFrame:
    """Parse log lines and keep only valid events."""
    return parse_events(df).filter("is_event")


def deduplicate_events(parsed_events: DataFrame, *columns: str) -> DataFrame:
    """Keep the earliest record per event, returning ``event_id``, ``event_time`` and ``columns``."""
    projected = parsed_events.selectExpr("event_id", "event_time", "line", *columns)
    return first_per_key(projected, ["event_id"], EVENT_PRECEDENCE).drop("line")


def split_events(parsed_events: DataFrame) -> DataFrame:
    """Explode each event into one row per ``page``, ``error`` and ``action``. ``item_no`` is an action's index."""

    def build_item_struct(
        kind: str, source: str, item_no: str, detail: str, sku_id: str, error_code: str
    ) -> str:
        return (
            f"struct(IF({source} IS NULL, NULL, '{kind}') AS kind, {item_no} AS item_no, {detail} AS detail, "
            f"bigint({sku_id}) AS sku_id, bigint({error_code}) AS error_code)"
        )

    page_expr = build_item_struct(
        "page", "page", "0", "page.page_id", "page.sku_id", "NULL"
    )
    error_expr = build_item_struct("error", "err", "0", "err.msg", "NULL", "err.code")
    action_expr = build_item_struct(
        "action", "it", "place", "it.action_id", "it.sku_id", "NULL"
    )
    items_expr = f"inline(concat(array({page_expr}, {error_expr}), coalesce(transform(actions, (it, place) -> {action_expr}), array())))"
    return (
        deduplicate_events(
            parsed_events, "event_day", "device_id", "page", "err", "actions"
        )
        .selectExpr("* EXCEPT (page, err, actions)", items_expr)
        .filter("kind IS NOT NULL")
        .selectExpr(
            "event_id",
            "kind",
            "item_no",
            "event_time",
            "device_id",
            "detail",
            "sku_id",
            "error_code",
            "event_day",
        )
    )
