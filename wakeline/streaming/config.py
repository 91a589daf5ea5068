"""Consume the routing config's change log."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.routing import (
    clean_config_changes,
    config_changes,
    config_entries,
)
from wakeline.plans.staging import cached, run_concurrently
from wakeline.sinks.keyed_tables import EarliestTable
from wakeline.sinks.table import Batch, Table
from wakeline.sources import layouts
from wakeline.streaming.job import StreamJob

_POSITION_SCHEMA = "file_no bigint, pos bigint, row_no bigint"


class ConfigLog(EarliestTable):
    """Stores the deduplicated history of config records.

    A late-arriving record can belong anywhere in the history. The history is small, so derived state is
    recomputed from the full log.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "record_no bigint, envelope string",
            ["envelope"],
            order="record_no",
        )

    def take(self, records: DataFrame, batch: Batch) -> DataFrame:
        """Merge ``records`` into the log and return all config changes seen so far."""
        self.merge(records.selectExpr("record_no", "envelope"), batch)
        return config_changes(self.read()).drop("doc")


class ConfigState(StreamJob):
    """Materializes the current config from its change log. ``cleaned`` stores the underlying changes."""

    def __init__(self, spark: SparkSession, target: str):
        self.spark = spark
        self.log = ConfigLog(spark, f"{target}/log")
        self.entries = Table(
            spark,
            f"{target}/entries",
            f"{layouts.ROUTE_CONFIG}, op string, {_POSITION_SCHEMA}",
        )
        self.cleaned = Table(
            spark,
            f"{target}/cleaned",
            f"record_no bigint, op string, {_POSITION_SCHEMA}, image map<string,string>",
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        with cached(self.log.take(df, batch)) as changes:
            run_concurrently(
                self.spark,
                lambda: self.cleaned.replace(clean_config_changes(changes), batch),
                lambda: self.entries.replace(config_entries(changes), batch),
            )

    def read(self) -> DataFrame:
        return self.entries.read()
