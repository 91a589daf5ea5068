"""Input address resolution, so that the same job can run against live systems or Parquet files."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from wakeline.sinks.topics import KafkaTopics, StoredTopics, Topics
from wakeline.sources import jdbc, kafka, layouts
from wakeline.sources.parquet import parquet_stream

_KAFKA_PREFIX = "kafka://"


@dataclass(frozen=True)
class Addresses:
    """Resolves addresses to data sources. Anything that is not a Kafka or JDBC address is treated as a Parquet path."""

    spark: SparkSession
    kafka_options: Mapping[str, str] = field(default_factory=dict, repr=False)
    jdbc_options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def table(self, address: str) -> DataFrame:
        """Read a Parquet path or ``jdbc:...#table``. Use ``jdbc:...#table:key`` to read key ranges in parallel."""
        if not address.startswith("jdbc:"):
            return self.spark.read.parquet(address)
        url, _, table_spec = address.rpartition("#")
        if not url:
            raise ValueError("a JDBC address must end with #table or #table:key")
        table, _, partition_column = table_spec.partition(":")
        return jdbc.read_table(
            self.spark, url, table, partition_column or None, self.jdbc_options
        )

    def topics(self, address: str) -> Topics:
        """Return the topic backend for a Parquet path or ``kafka://servers``."""
        if address.startswith(_KAFKA_PREFIX):
            return KafkaTopics(
                self.spark, address.removeprefix(_KAFKA_PREFIX), self.kafka_options
            )
        return StoredTopics(self.spark, address)

    def change_records(self, address: str, streaming: bool = True) -> DataFrame:
        """Read change records from a Parquet path or ``kafka://servers/pattern``, where ``pattern`` is a topic regex."""
        if address.startswith(_KAFKA_PREFIX):
            servers, _, pattern = address.removeprefix(_KAFKA_PREFIX).partition("/")
            topics = self.topics(_KAFKA_PREFIX + servers)
            return kafka.as_change_records(
                topics.stream(pattern) if streaming else topics.read(pattern)
            )
        if streaming:
            return parquet_stream(self.spark, address, layouts.CHANGE_RECORDS)
        return self.spark.read.schema(layouts.CHANGE_RECORDS).parquet(address)
