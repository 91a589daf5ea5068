"""Jobs that ingest topic messages into tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.operators.events import EVENT_PRECEDENCE, parse_events
from wakeline.operators.json_lines import (
    validate_messages,
    select_valid_rows,
    select_rejected_lines,
)
from wakeline.operators.messages import (
    MESSAGE_TEXT,
    OFFSET_BLOCK,
    deduplicate_messages,
    filter_from_offsets,
    explode_message_lines,
    filter_by_topic,
)
from wakeline.plans.staging import cached, run_concurrently
from wakeline.sinks.keyed_tables import EarliestTable
from wakeline.sinks.retry import Retry
from wakeline.sinks.table import Batch, Table
from wakeline.streaming.job import TopicJob

_OFFSET_COLUMNS = ["partition_no", "msg_offset"]


class MessageTable:
    """Stores rows derived from one topic's messages, writing each message's rows at most once.

    Redelivered messages are detected by partition and offset, scanning only the matching offset blocks.
    """

    def __init__(self, spark: SparkSession, path: str, columns: str):
        schema = (
            f"partition_no bigint, msg_offset bigint, {columns}, offset_block bigint"
        )
        self._table = Table(spark, path, schema, cluster_by=["offset_block"])

    def append(self, df: DataFrame, batch: Batch) -> None:
        bucketed_rows = df.selectExpr("*", f"{OFFSET_BLOCK} AS offset_block")
        self._table.append_new(bucketed_rows, [*_OFFSET_COLUMNS, "offset_block"], batch)

    def read(self) -> DataFrame:
        return self._table.read().drop("offset_block")


class TopicArchive(TopicJob):
    """Archives a topic's deduplicated messages as text. Values that are not valid UTF-8 are stored as null."""

    def __init__(self, spark: SparkSession, target: str, topic: str):
        self.topic = topic
        self.table = MessageTable(spark, target, "sent_at timestamp, message string")

    def apply(self, df: DataFrame, batch: Batch) -> None:
        decoded = deduplicate_messages(
            filter_by_topic(df, self.topic), "sent_at", f"{MESSAGE_TEXT} AS message"
        )
        with cached(decoded.drop("topic")) as messages:
            self.table.append(messages, batch)

    def read(self) -> DataFrame:
        return self.table.read()


class TopicLoad(TopicJob):
    """Loads a topic's JSON lines into a table with the given ``schema``, sending invalid lines to ``quarantine``.

    ``start_offsets`` sets the starting offset for each partition. Writes are append-only.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        topic: str,
        schema: StructType,
        start_offsets: DataFrame | None = None,
        retry: Retry = Retry(),
    ):
        self.spark = spark
        self.topic = topic
        self.schema = schema
        self.start_offsets = start_offsets
        self.retry = retry
        self.table = MessageTable(spark, f"{target}/rows", schema.toDDL())
        self.quarantine = MessageTable(
            spark,
            f"{target}/quarantine",
            "reason string, field_name string, line_text string",
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        messages = filter_by_topic(df, self.topic)
        if self.start_offsets is not None:
            messages = filter_from_offsets(messages, self.start_offsets)
        with cached(validate_messages(messages, self.schema)) as lines:
            run_concurrently(
                self.spark,
                lambda: self.retry.run(
                    lambda: self.table.append(
                        select_valid_rows(lines, *_OFFSET_COLUMNS), batch
                    )
                ),
                lambda: self.retry.run(
                    lambda: self.quarantine.append(
                        select_rejected_lines(lines, *_OFFSET_COLUMNS), batch
                    )
                ),
            )

    def read(self) -> DataFrame:
        return self.table.read()


class EventLoad(TopicJob):
    """Merges events from a log topic into a table partitioned by day, deduplicating on ``event_id``."""

    def __init__(self, spark: SparkSession, target: str, topic: str):
        self.spark, self.topic = spark, topic
        self.table = EarliestTable(
            spark,
            f"{target}/events",
            "event_id string, event_time timestamp, event_day date, device_id string, user_id string, "
            "channel string, page_id string, sku_id bigint, during_ms bigint, line string",
            ["event_id"],
            order=EVENT_PRECEDENCE,
            partition_by=["event_day"],
        )
        self.quarantine = MessageTable(
            spark, f"{target}/quarantine", "line_no int, line string"
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        event_columns = [
            "event_id",
            "event_time",
            "event_day",
            "device_id",
            "user_id",
            "channel",
        ]
        parsed = parse_events(explode_message_lines(filter_by_topic(df, self.topic)))
        with cached(
            parsed.selectExpr(
                *_OFFSET_COLUMNS, "line_no", "line", "is_event", *event_columns, "page"
            )
        ) as lines:
            events = lines.filter("is_event").selectExpr(
                *event_columns, "page.*", "line"
            )
            invalid_lines = (
                lines.filter("NOT is_event")
                .selectExpr(*_OFFSET_COLUMNS, "line_no", "line")
                .distinct()
            )
            run_concurrently(
                self.spark,
                lambda: self.table.merge(events, batch),
                lambda: self.quarantine.append(invalid_lines, batch),
            )

    def read(self) -> DataFrame:
        return self.table.read().drop("line")
