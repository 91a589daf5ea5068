"""Read inputs stored in one folder as ``<name>.parquet``, each a single file or a folder of files."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import escape_glob
from wakeline.plans.staging import repartition_small_scan
from wakeline.sources import layouts
from wakeline.sources.parquet import parquet_stream

_SCHEMAS = {
    "change_log": layouts.CHANGE_RECORDS,
    "migration_log": layouts.CHANGE_RECORDS,
    "route_changes": layouts.CONFIG_RECORDS,
    "route_config": layouts.ROUTE_CONFIG,
    "dim_store": layouts.CELLS,
    "audit_store": layouts.AUDIT_ROWS,
    "log_files": layouts.LOG_FILES,
    "log_cursors": layouts.LOG_CURSORS,
    "topic_messages": layouts.MESSAGES,
    "topic_offsets": layouts.START_OFFSETS,
}


class DataFolder:
    """Batch and streaming reader for the tables in one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def table(self, name: str) -> DataFrame:
        """Read a table with its predefined schema. Source tables have none, so their schema is inferred."""
        reader = (
            self.spark.read.schema(_SCHEMAS[name])
            if name in _SCHEMAS
            else self.spark.read
        )
        return reader.parquet(escape_glob(f"{self.path}/{name}.parquet"))

    def tables(self, *names: str) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in names}

    def stream(self, name: str) -> DataFrame:
        return parquet_stream(self.spark, f"{self.path}/{name}.parquet", _SCHEMAS[name])

    def change_log(self) -> DataFrame:
        return repartition_small_scan(self.table("change_log"), "record_no")

    def topic_messages(self) -> DataFrame:
        return repartition_small_scan(self.table("topic_messages"))
