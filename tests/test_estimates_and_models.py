"""Check that approximate results stay within error bounds and models beat a simple baseline on held-out data."""

import math
from datetime import date
from decimal import Decimal
from operator import itemgetter
from statistics import mean

import pytest
from pyspark.ml import PipelineModel

from tests.brute_force.carts import label_cart_inserts
from tests.brute_force.data import DAY, HOUR, to_utc_date, group_by, money
from tests.brute_force.monitoring import build_hourly_series
from tests.helpers import make_change_record, create_df, records, collect_rows
from wakeline.operators import estimates, order_model, volume
from wakeline.operators.envelopes import parse_row_changes
from wakeline.queries import carts, monitoring


def approx_count(count):
    return pytest.approx(count, rel=0.05, abs=2)


def index_by_key(df, key_length):
    rows = collect_rows(df)
    rows_by_key = {row[:key_length]: row[key_length:] for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def test_changed_rows_per_day_and_overall(spark, odd):
    changes = [
        change for change in odd.changes if change.op != "r" and change.key is not None
    ]
    groups = group_by(
        changes,
        lambda change: (change.db, change.table, str(to_utc_date(change.commit))),
    )
    groups |= group_by(changes, lambda change: (change.db, change.table, "all"))
    expected = {
        key: (len(group), approx_count(len({change.key for change in group})))
        for key, group in groups.items()
    }
    assert (
        index_by_key(monitoring.approx_changed_rows(spark, odd.folder), 3) == expected
    )


def generate_changes(spark, count):
    """Generate updates where day n has 30,000 keys starting at 10,000 * n and shuffled lags of 0 to 29,999 ms."""
    return spark.range(count).selectExpr(
        "'shop' AS db_name",
        "'item' AS table_name",
        "'u' AS op",
        "string(id DIV 30000 * 10000 + id % 30000) AS key_text",
        f"id DIV 30000 * {DAY} AS commit_ms",
        "commit_ms + id * 7919 % 30000 AS capture_ms",
    )


def test_daily_sketches_estimate_changed_rows_over_date_range(spark):
    sketches_df = estimates.daily_row_sketches(generate_changes(spark, 150_000))
    estimate_df = estimates.estimate_changed_rows_between(
        sketches_df, date(1970, 1, 2), date(1970, 1, 4)
    )
    assert collect_rows(estimate_df) == [("shop", "item", 90_000, approx_count(50_000))]


def test_large_group_percentile_rank_error_is_within_half_percent(spark):
    ((*_, count, p50, p95, p99, max_lag),) = collect_rows(
        estimates.capture_lag(generate_changes(spark, 30_000))
    )
    assert (count, max_lag) == (30_000, 29_999)
    assert [p50, p95, p99] == pytest.approx([15_000, 28_500, 29_700], abs=150)


def test_capture_lag_per_table_and_day(spark, odd):
    groups = group_by(
        [c for c in odd.changes if c.op != "r"],
        lambda c: (c.db, c.table, to_utc_date(c.commit)),
    )
    actual = index_by_key(monitoring.approx_capture_lag(spark, odd.folder), 3)
    assert actual.keys() == groups.keys()
    for key, (count, *percentiles, max_lag) in actual.items():
        lags = sorted(c.capture - c.commit for c in groups[key])
        assert (count, max_lag) == (len(lags), lags[-1])
        for quantile, lag in zip((0.5, 0.95, 0.99), percentiles):
            assert (
                lag
                in lags[
                    max(0, math.floor((quantile - 0.005) * count) - 1) : math.ceil(
                        (quantile + 0.005) * count
                    )
                ]
            )


def test_dimension_profile(spark, odd):
    expected = {}
    for key, cells in group_by(
        odd.table("dim_store"), itemgetter("target_table", "cell_family", "qualifier")
    ).items():
        values = [cell["cell_value"] for cell in cells]
        max_bytes = max(len(value.encode()) for value in values)
        expected[key] = (
            len(values),
            values.count("null"),
            max_bytes,
            approx_count(len(set(values) - {"null"})),
        )
    assert index_by_key(monitoring.approx_dim_profile(spark, odd.folder), 3) == expected


def test_forecast_beats_hourly_mean_on_held_out_days(spark, large_sample):
    actual = index_by_key(
        monitoring.change_volume_forecast(spark, large_sample.folder), 3
    )
    baseline = {
        (*table, start): (count, mean(count for _, count in series[:-2]))
        for table, series in build_hourly_series(large_sample)
        for start, count in series[-2:]
    }
    assert {key: row[0] for key, row in actual.items()} == {
        key: row[0] for key, row in baseline.items()
    }
    assert all(forecast >= 0 for _, forecast in actual.values())
    error, baseline_error = (
        sum(abs(count - forecast) for count, forecast in result.values())
        for result in (actual, baseline)
    )
    assert error <= baseline_error


def test_forecast_ignores_held_out_days_and_dampens_outliers(spark):
    daily_counts = [2, 2, 200, 2, 50, 60]
    commit_times = [
        day * DAY + 9 * HOUR
        for day, count in enumerate(daily_counts)
        for _ in range(count)
    ]
    change_log = [
        make_change_record("c", pos, {"id": 1}, commit_ms=ms)
        for pos, ms in enumerate(commit_times)
    ]
    change_log.append(
        make_change_record(
            "c", 0, {"id": 1}, table="unseen in training", commit_ms=5 * DAY
        )
    )
    forecasts = collect_rows(
        volume.backtest_forecast(parse_row_changes(records(spark, change_log)))
    )
    assert len(forecasts) == 48
    assert sorted(row[3:] for row in forecasts if row[3:] != (0, 0)) == [
        (50, 3.5),
        (60, 3.5),
    ]


def compute_roc_auc(predictions):
    positives, negatives = (
        [score for label, score in predictions if label is target]
        for target in (True, False)
    )
    return mean(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )


def test_order_model_auc_beats_price_baseline_on_held_out_data(spark, large_sample):
    actual = index_by_key(carts.cart_order_model(spark, large_sample.folder), 1)
    holdout = [
        (c, label)
        for c, label in label_cart_inserts(large_sample)
        if to_utc_date(c.commit) >= date(2025, 3, 13)
    ]
    assert {key: row[0] for key, row in actual.items()} == {
        (c.key,): label for c, label in holdout
    }
    price_baseline = [
        (label, -(money(c.after.get("cart_price")) or 0)) for c, label in holdout
    ]
    assert compute_roc_auc(actual.values()) >= compute_roc_auc(price_baseline)


def test_order_model_scores_cart_lines_with_edge_case_values(spark, odd):
    actual = collect_rows(carts.cart_order_model(spark, odd.folder))
    holdout = [
        (c.key, label)
        for c, label in label_cart_inserts(odd)
        if to_utc_date(c.commit) >= date(2025, 3, 13)
    ]
    assert sorted(row[:2] for row in actual) == sorted(holdout)
    assert all(0 <= row[2] <= 1 for row in actual)


def test_single_class_model_predicts_smoothed_rate_after_reload(spark, tmp_path):
    schema = "key_text string, ordered boolean, added_ms long, price decimal(16,2), quantity int, user_id string"
    lines_df = create_df(
        spark,
        [("1", True, 0, Decimal(1), 1, "7"), ("2", True, 0, None, None, None)],
        schema,
    )
    order_model.train(lines_df).save(f"{tmp_path}/model")
    scored_df = order_model.score(PipelineModel.load(f"{tmp_path}/model"), lines_df)
    assert collect_rows(scored_df.select("score")) == [(0.75,), (0.75,)]
