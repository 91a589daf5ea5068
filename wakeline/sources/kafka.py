"""Read Kafka topics as messages or change records. Requires Spark's Kafka connector."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql.streaming import DataStreamReader

from wakeline.functions.text import decode_utf8

BATCH_MESSAGES_PER_CORE = 250_000

_PARTITION_BITS = 16


def read_messages(
    reader: DataFrameReader | DataStreamReader, pattern: str, options: Mapping[str, str]
) -> DataFrame:
    """Read the topics that match ``pattern``, from the earliest offsets unless overridden in ``options``."""
    kafka_options = {
        "subscribePattern": pattern,
        "startingOffsets": "earliest",
        "includeHeaders": "true",
        **options,
    }
    return as_messages(reader.format("kafka").options(**kafka_options).load())


def as_messages(kafka_df: DataFrame) -> DataFrame:
    """Map the columns of Spark's Kafka source to the message schema."""
    # Header keys can repeat; keep the first value for each key.
    deduplicated_headers = "filter(headers, (it, place) -> array_position(headers.key, it.key) = place + 1)"
    return kafka_df.selectExpr(
        "topic",
        "bigint(partition) AS partition_no",
        "offset AS msg_offset",
        "timestamp AS sent_at",
        "key AS msg_key",
        "value AS msg_value",
        f"CAST(map_from_entries({deduplicated_headers}) AS MAP<STRING, STRING>) AS headers",
    )


def as_change_records(messages_df: DataFrame) -> DataFrame:
    """Convert messages from a CDC connector to change records.

    ``record_no`` is unique within a topic and increases with the offset. Duplicate deliveries of a change share
    a key and therefore a partition, so ``record_no`` reflects their arrival order.
    """
    return messages_df.selectExpr(
        f"shiftleft(msg_offset, {_PARTITION_BITS}) + partition_no AS record_no",
        "sent_at AS received_at",
        "topic",
        f"{decode_utf8('msg_key')} AS record_key",
        f"{decode_utf8('msg_value')} AS envelope",
    )
