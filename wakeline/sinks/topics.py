"""Publish to and read from topics backed by Kafka or Parquet.

Both backends accept rows of ``topic``, ``msg_key``, ``msg_value`` and an optional string map ``headers``, and
return messages in the ``MESSAGES`` schema with their headers. Delivery is at-least-once.

An optional ``segment`` header holds a number that increases over time, such as a log file number. It is exposed as a
column of the same name, and filtering on it enables data skipping in Parquet-backed topics.
"""

from collections.abc import Mapping, Sequence
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from wakeline.files import Folder, escape_glob
from wakeline.functions.text import matches_any
from wakeline.operators.messages import TOPIC_PARTITION, end_offsets
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import numbering
from wakeline.plans.staging import run_concurrently
from wakeline.sinks.table import Table
from wakeline.sources import kafka, layouts
from wakeline.sources.parquet import parquet_stream

DEFAULT_PARTITIONS = 12

_STORED_SCHEMA = f"{layouts.MESSAGES}, headers map<string,string>, segment bigint"
_SEGMENT_EXPR = "try_cast(headers['segment'] AS BIGINT) AS segment"


class Topics(Protocol):
    def publish(self, messages_df: DataFrame, order_by: Sequence[str]) -> None:
        """Publish messages, ordered within each key by the ``order_by`` columns."""

    def read(self, pattern: str = ".*") -> DataFrame:
        """Read the messages currently in the topics that match the regex ``pattern``."""

    def stream(self, pattern: str = ".*") -> DataFrame:
        """Stream the topics that match the regex ``pattern``, starting from the earliest offsets."""


class StoredTopics:
    """Parquet-backed topics with Kafka-style partitions and offsets. Supports a single writer.

    End offsets are tracked in a small table so that publishing does not scan existing messages. That table is marked
    stale during a write; if a failure leaves it stale, the offsets are recomputed from the messages.
    """

    def __init__(
        self, spark: SparkSession, path: str, partitions: int = DEFAULT_PARTITIONS
    ):
        self.spark = spark
        self.partitions = partitions
        self._folder = Folder(spark, path)
        if not self._folder.exists():
            self._folder.create()
        self._ends = Table(
            spark, f"{self._folder.path}/_offsets", layouts.START_OFFSETS
        )

    def load(self, messages_df: DataFrame) -> None:
        """Append messages that already have partitions and offsets assigned."""
        columns = [
            *TOPIC_PARTITION,
            "msg_offset",
            "sent_at",
            "msg_key",
            "msg_value",
            "headers",
            _SEGMENT_EXPR,
        ]
        offsets_df = self.end_offsets().unionByName(end_offsets(messages_df))
        self._ends.set_properties(is_current=False)
        run_concurrently(
            self.spark,
            lambda: _serialize_messages(messages_df)
            .selectExpr(*columns)
            .write.mode("append")
            .parquet(self._folder.path),
            lambda: self._ends.replace(
                aggregate(
                    offsets_df, TOPIC_PARTITION, "max(start_offset) AS start_offset"
                )
            ),
        )
        self._ends.set_properties(is_current=True)

    def end_offsets(self) -> DataFrame:
        """Return the next offset to assign in each partition, as ``start_offset``."""
        return (
            self._ends.read()
            if self._ends.properties.get("is_current")
            else end_offsets(self.read())
        )

    def publish(self, messages_df: DataFrame, order_by: Sequence[str]) -> None:
        partitioned_df = _serialize_messages(messages_df).selectExpr(
            "*", f"pmod(xxhash64(msg_key), {self.partitions:d}) AS partition_no"
        )
        offsets_df = self.end_offsets().withColumnRenamed("start_offset", "start")
        with numbering(
            partitioned_df, TOPIC_PARTITION, order_by, "msg_offset", starts=offsets_df
        ) as numbered_df:
            self.load(numbered_df.selectExpr("*", "current_timestamp() AS sent_at"))

    def read(self, pattern: str = ".*") -> DataFrame:
        messages_df = self.spark.read.schema(_STORED_SCHEMA).parquet(
            escape_glob(self._folder.path)
        )
        return messages_df.filter(_topic_filter(pattern))

    def stream(self, pattern: str = ".*") -> DataFrame:
        return parquet_stream(self.spark, self._folder.path, _STORED_SCHEMA).filter(
            _topic_filter(pattern)
        )


class KafkaTopics:
    """Topics on a Kafka cluster. Requires Spark's Kafka connector; ``options`` are passed through to it."""

    def __init__(
        self,
        spark: SparkSession,
        bootstrap_servers: str,
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.options = {"kafka.bootstrap.servers": bootstrap_servers, **(options or {})}

    def publish(self, messages_df: DataFrame, order_by: Sequence[str]) -> None:
        to_producer_records(messages_df, order_by).write.format("kafka").options(
            **self.options
        ).save()

    def read(self, pattern: str = ".*") -> DataFrame:
        return kafka.read_messages(self.spark.read, pattern, self.options).selectExpr(
            "*", _SEGMENT_EXPR
        )

    def stream(self, pattern: str = ".*") -> DataFrame:
        """Stream matching topics. ``maxOffsetsPerTrigger`` scales with cluster size unless set in the options."""
        batch_size = (
            kafka.BATCH_MESSAGES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        options = {"maxOffsetsPerTrigger": str(batch_size), **self.options}
        return kafka.read_messages(self.spark.readStream, pattern, options).selectExpr(
            "*", _SEGMENT_EXPR
        )


def to_producer_records(messages_df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Convert messages to the schema expected by Spark's Kafka sink.

    Kafka only preserves order per producer, so all messages for a key are sent in order by a single task. Messages
    with a null key need no ordering and are salted to spread them across tasks.
    """
    salt = expr(f"IF(msg_key IS NULL, xxhash64({', '.join(order_by)}), NULL)")
    headers_expr = "transform(map_entries(headers), it -> struct(it.key, binary(it.value) AS value)) AS headers"
    sorted_df = (
        _serialize_messages(messages_df)
        .repartition("topic", "msg_key", salt)
        .sortWithinPartitions(*order_by)
    )
    return sorted_df.selectExpr(
        "topic", "msg_key AS key", "msg_value AS value", headers_expr
    )


def _topic_filter(pattern: str) -> str:
    return matches_any("topic", [f"(?s){pattern}"])


def _serialize_messages(messages_df: DataFrame) -> DataFrame:
    if "headers" not in messages_df.columns:
        messages_df = messages_df.selectExpr(
            "*", "CAST(NULL AS MAP<STRING, STRING>) AS headers"
        )
    return messages_df.selectExpr(
        "* EXCEPT (msg_key, msg_value)",
        "binary(msg_key) AS msg_key",
        "binary(msg_value) AS msg_value",
    )
