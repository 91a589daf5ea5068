"""Per-table change volume over time: anomaly detection, forecasts and inactive periods.

Everything here works on aggregates per table and time bucket, whose size scales with the time range, not the traffic.
"""

from datetime import date

from pyspark.sql import DataFrame

from wakeline.functions.times import (
    DAY_MS,
    HOUR_MS,
    MAX_DAYS,
    date_array,
    floor_to_window,
    to_utc_date,
)
from wakeline.operators.envelopes import SOURCE_TABLE_KEYS, edits
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import collect_small, materialize

_HOUR_OF_DAY_WINDOW = "OVER (PARTITION BY db_name, table_name, hour_of_day)"


def commit_days(changes: DataFrame) -> list[date]:
    """Return the sorted dates on which at least one edit was committed."""
    return _collect_days(edits(changes, "commit_ms"), "commit_ms")


def hourly_counts(changes: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return each table's zero-filled ``edit_count`` for every hour of every commit day, and the list of days."""
    group_keys = [
        *SOURCE_TABLE_KEYS,
        f"{floor_to_window('commit_ms', HOUR_MS)} AS hour_ms",
    ]
    counts = materialize(
        aggregate(edits(changes, "commit_ms"), group_keys, "count(*) AS edit_count")
    )
    days = _collect_days(counts, "hour_ms")
    time_spine = (
        counts.selectExpr(*SOURCE_TABLE_KEYS)
        .distinct()
        .selectExpr("*", f"explode({date_array(days)}) AS day")
        .selectExpr("*", "explode(sequence(0, 23)) AS hour_of_day")
        .selectExpr(
            "*", f"unix_date(day) * {DAY_MS}L + hour_of_day * {HOUR_MS}L AS hour_ms"
        )
    )
    filled_counts = lookup_join(
        time_spine, counts, [*SOURCE_TABLE_KEYS, "hour_ms"]
    ).selectExpr(
        *SOURCE_TABLE_KEYS,
        "day",
        "hour_of_day",
        "timestamp_millis(hour_ms) AS hour_start",
        "coalesce(edit_count, 0) AS edit_count",
    )
    return filled_counts, days


def detect_anomalies(
    changes: DataFrame, min_difference: float = 5, mad_multiplier: float = 5
) -> DataFrame:
    """Find hours whose edit count is far above (``surge``) or below (``drop``) the table's hour-of-day baseline.

    The baseline is the median across days and ``spread`` is the median absolute deviation (MAD), both robust to
    outliers. An hour must deviate by more than both ``min_difference`` and ``mad_multiplier`` times the MAD.
    """
    counts, _ = hourly_counts(changes)
    return (
        _with_baseline_count(counts)
        .filter(
            f"abs(edit_count - usual_count) > greatest({min_difference:g}D, {mad_multiplier:g}D * spread)"
        )
        .selectExpr(
            "* EXCEPT (day, hour_of_day)",
            "IF(edit_count > usual_count, 'surge', 'drop') AS direction",
        )
    )


def fit_daily_seasonality(counts: DataFrame) -> DataFrame:
    """Compute a ``forecast`` per table and hour of day from hourly counts. Tables without edits are omitted.

    The forecast is the mean for that hour after capping spikes from bulk operations, which would otherwise inflate
    it permanently. The cap allows for the observed spread and for the noise of small counts.
    """
    cap = "usual_count + 3 * greatest(1.5D * spread, sqrt(usual_count + 1))"
    seasonality = aggregate(
        _with_baseline_count(counts),
        [*SOURCE_TABLE_KEYS, "hour_of_day"],
        f"sum(least(edit_count, ceil({cap}))) / count(*) AS forecast",
    )
    has_edits = "max(forecast) OVER (PARTITION BY db_name, table_name) > 0 AS has_edits"
    return seasonality.selectExpr("*", has_edits).filter("has_edits").drop("has_edits")


def backtest_forecast(changes: DataFrame, holdout_days: int = 2) -> DataFrame:
    """Return hourly forecasts and actual counts for the last ``holdout_days`` commit days, fitting on earlier days."""
    counts, days = hourly_counts(changes)
    is_holdout = f"array_contains({date_array(days[::-1][:holdout_days])}, day)"
    seasonality = fit_daily_seasonality(counts.filter(f"NOT {is_holdout}"))
    forecasts = lookup_join(
        counts.filter(is_holdout),
        seasonality,
        [*SOURCE_TABLE_KEYS, "hour_of_day"],
        "inner",
    )
    return forecasts.selectExpr(
        *SOURCE_TABLE_KEYS, "hour_start", "edit_count AS actual_count", "forecast"
    )


def activity_spans(row_edits: DataFrame, gap_ms: int, *extra_keys: str) -> DataFrame:
    """Return each table's first and last commit time per ``gap_ms`` bucket. A longer gap cannot fit in a bucket."""
    group_keys = [*extra_keys, *SOURCE_TABLE_KEYS, f"commit_ms DIV {gap_ms:d} AS slot"]
    return aggregate(
        row_edits, group_keys, "min(commit_ms) AS first_ms", "max(commit_ms) AS last_ms"
    )


def find_activity_gaps(spans: DataFrame, gap_ms: int) -> DataFrame:
    """Find each table's gaps over ``gap_ms`` in :func:`activity_spans`, plus the open-ended gap after its last edit."""
    buckets = aggregate(
        spans,
        [*SOURCE_TABLE_KEYS, "slot"],
        "min(first_ms) AS first_ms",
        "max(last_ms) AS last_ms",
    )
    return buckets.selectExpr(
        *SOURCE_TABLE_KEYS,
        "last_ms AS silent_from_ms",
        "lead(first_ms) OVER (PARTITION BY db_name, table_name ORDER BY slot) AS silent_to_ms",
    ).filter(f"silent_to_ms IS NULL OR silent_to_ms - silent_from_ms > {gap_ms:d}")


def find_inactive_periods(activity_gaps: DataFrame, gap_ms: int) -> DataFrame:
    """Filter the output of :func:`find_activity_gaps` to gaps longer than ``gap_ms``.

    An open-ended gap is measured up to the latest edit of any table.
    """
    return (
        activity_gaps.withColumn(
            "now_ms", activity_gaps.selectExpr("max(silent_from_ms)").scalar()
        )
        .filter(f"coalesce(silent_to_ms, now_ms) - silent_from_ms > {gap_ms:d}")
        .drop("now_ms")
    )


def _collect_days(df: DataFrame, epoch_ms_col: str) -> list[date]:
    distinct_days = df.selectExpr(to_utc_date(epoch_ms_col)).distinct()
    return sorted(
        day for (day,) in collect_small(distinct_days, MAX_DAYS, "commit days")
    )


def _with_baseline_count(counts: DataFrame) -> DataFrame:
    return counts.selectExpr(
        "*", f"median(edit_count) {_HOUR_OF_DAY_WINDOW} AS usual_count"
    ).selectExpr(
        "*", f"median(abs(edit_count - usual_count)) {_HOUR_OF_DAY_WINDOW} AS spread"
    )
