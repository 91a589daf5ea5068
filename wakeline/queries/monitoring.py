"""Monitoring and sizing queries for the shop's ingestion pipeline."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import estimates, volume
from wakeline.plans.staging import scratch_folder
from wakeline.queries.shop import Shop, run_until_caught_up
from wakeline.sinks.table import store
from wakeline.streaming.monitors import ChangeRates, TableSilences


def stream_change_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count inserts, updates and deletes per table in one-hour windows that slide every 15 minutes."""
    job = ChangeRates(spark, scratch_folder(spark, "rates"))
    return run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))


def stream_table_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than 30 minutes in which a table had no changes."""
    job = TableSilences(spark, scratch_folder(spark, "silences"))
    return run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))


def change_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect hours in which a table's change volume was unusually high or low."""
    return volume.detect_anomalies(Shop(spark, data_dir).changes())


def change_volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a forecast of each table's hourly change volume, holding out the last two days."""
    return volume.backtest_forecast(Shop(spark, data_dir).changes())


def approx_changed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed rows per table, daily and overall, from stored daily sketches."""
    sketches = estimates.daily_row_sketches(Shop(spark, data_dir).changes())
    return estimates.estimate_changed_rows(
        store(sketches, scratch_folder(spark, "row-sketches"))
    )


def approx_capture_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate commit-to-capture lag percentiles per table and day."""
    return estimates.capture_lag(Shop(spark, data_dir).changes())


def approx_hot_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hot rows that account for at least one percent of their table's writes."""
    return estimates.find_hot_rows(Shop(spark, data_dir).changes())


def approx_dim_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness, nulls, maximum length and cardinality of every stored dimension column."""
    return estimates.dimension_profile(Shop(spark, data_dir).table("dim_store"))
