"""Sessionize device events and attribute cart inserts to product views."""

from pyspark.sql import DataFrame

from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import running_last, running_sum, with_running

USER_PRODUCT_KEYS = ["user_id", "sku_id"]


def sessions(events: DataFrame, gap_ms: int) -> DataFrame:
    """Group ``(device_id, ts, event_id, has_error)`` into sessions, split at inactivity gaps of over ``gap_ms``.

    No such gap fits inside a time bucket of ``gap_ms``, so session boundaries depend only on each bucket's first and
    last timestamps. The window function therefore processes only one row per bucket, even for a hot device.
    """
    bucketed = events.selectExpr("*", f"ts DIV {gap_ms:d} AS slot")
    buckets = aggregate(
        bucketed, ["device_id", "slot"], "min(ts) AS first_ms", "max(ts) AS last_ms"
    )
    window = "OVER (PARTITION BY device_id ORDER BY slot)"
    session_starts = buckets.selectExpr(
        "*", f"first_ms - lag(last_ms) {window} <= {gap_ms:d} AS continues"
    ).selectExpr(
        "device_id", "slot", f"max(IF(continues, NULL, first_ms)) {window} AS start_ms"
    )
    deduplicated = aggregate(
        lookup_join(bucketed, session_starts, ["device_id", "slot"]),
        ["device_id", "start_ms", "event_id"],
        "max(ts) AS ts",
        "bool_or(has_error) AS has_error",
    )
    return aggregate(
        deduplicated,
        ["device_id", "start_ms"],
        "max(ts) AS end_ms",
        "count(*) AS event_count",
        "count_if(has_error) AS error_count",
    )


def attribute_views(inserts: DataFrame, views: DataFrame, window_ms: int) -> DataFrame:
    """Attribute each cart insert to its user's views of the product in the ``window_ms`` up to its ``commit_ms``.

    ``views`` are ``(user_id, sku_id, ts, event_id)`` without nulls. Adds ``view_count``, the number of distinct
    event ids, and the latest view's ``view_event_id`` and ``lead_ms``.

    A range join would pair every insert with every view near it. Instead each event contributes +1 when it enters
    the window and -1 when it leaves, and each insert looks up the running sum at its commit time.
    """
    buckets = aggregate(
        views,
        [*USER_PRODUCT_KEYS, "event_id", f"ts DIV {window_ms:d} AS slot"],
        "min(ts) AS first_ms",
        "max(ts) AS last_ms",
    )
    next_seen_ms = (
        "lead(first_ms) OVER (PARTITION BY user_id, sku_id, event_id ORDER BY slot)"
    )
    deltas = buckets.selectExpr(
        "*", f"least(last_ms + {window_ms:d} + 1, {next_seen_ms}) AS end_ms"
    ).selectExpr(
        *USER_PRODUCT_KEYS,
        "inline(array(struct(first_ms AS ts, 1 AS step), struct(end_ms AS ts, -1 AS step)))",
    )
    points = deltas.unionByName(
        views.selectExpr(*USER_PRODUCT_KEYS, "ts", "event_id"), allowMissingColumns=True
    )
    points = points.unionByName(
        inserts.selectExpr(*USER_PRODUCT_KEYS, "commit_ms AS ts", "true AS is_asked"),
        allowMissingColumns=True,
    )
    points_by_ts = aggregate(
        points,
        [*USER_PRODUCT_KEYS, "ts"],
        "sum(step) AS step",
        "max(event_id) AS event_id",
        "bool_or(is_asked) AS is_asked",
    )
    timeline = with_running(
        points_by_ts,
        USER_PRODUCT_KEYS,
        ["ts"],
        f"ts DIV {window_ms:d}",
        view_count=running_sum("step"),
        latest=running_last("IF(event_id IS NULL, NULL, struct(ts, event_id))"),
    )
    attributions = timeline.filter("is_asked").selectExpr(
        *USER_PRODUCT_KEYS,
        "ts AS commit_ms",
        "view_count",
        "IF(view_count > 0, latest.event_id, NULL) AS view_event_id",
        "IF(view_count > 0, ts - latest.ts, NULL) AS lead_ms",
    )
    return lookup_join(inserts, attributions, [*USER_PRODUCT_KEYS, "commit_ms"])
