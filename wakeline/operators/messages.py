"""Text decoding and offset checks for topic messages."""

from pyspark.sql import DataFrame

from wakeline.functions.quoting import sql_literal
from wakeline.functions.text import lines, decode_utf8
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import with_previous

TOPIC_PARTITION = ["topic", "partition_no"]
MESSAGE_KEYS = [*TOPIC_PARTITION, "msg_offset"]

MESSAGE_TEXT = decode_utf8("msg_value")
# Each block covers 65,536 consecutive offsets.
OFFSET_BLOCK = "shiftright(msg_offset, 16)"


def filter_by_topic(messages: DataFrame, topic: str) -> DataFrame:
    return messages.filter(f"topic = {sql_literal(topic)}")


def deduplicate_messages(messages: DataFrame, *payload: str) -> DataFrame:
    """Select the message keys and ``payload`` expressions, dropping duplicate reads of a message."""
    return messages.selectExpr(*MESSAGE_KEYS, *payload).distinct()


def explode_message_lines(messages: DataFrame) -> DataFrame:
    """Explode each message into one row per ``line``, skipping messages without text."""
    return messages.selectExpr(
        *MESSAGE_KEYS, f"posexplode({lines(MESSAGE_TEXT)}) AS (line_no, line)"
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return each partition's ``start_offset`` for a consumer resuming after ``messages``."""
    return aggregate(messages, TOPIC_PARTITION, "max(msg_offset) + 1 AS start_offset")


def filter_from_offsets(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Keep messages at or after their partition's ``start_offset``. Partitions without one are kept in full."""
    joined = lookup_join(messages, start_offsets, TOPIC_PARTITION)
    return joined.filter("start_offset IS NULL OR msg_offset >= start_offset").drop(
        "start_offset"
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the ranges of missing offsets between messages in each partition.

    Offsets are packed into 64-bit bitmaps before the shuffle, and only each bitmap's run boundaries are sorted.
    """
    bitmaps = aggregate(
        messages,
        [*TOPIC_PARTITION, "msg_offset & -64 AS base"],
        "bit_or(shiftleft(1L, int(msg_offset & 63))) AS present",
    ).selectExpr(
        "*",
        "present & ~shiftleft(present, 1) AS starts",
        "present & ~shiftrightunsigned(present, 1) AS ends",
    )
    run_boundaries = (
        bitmaps.selectExpr("*", "explode(sequence(0, 63)) AS place")
        .filter("bit_get(starts | ends, place) = 1")
        .selectExpr(
            *TOPIC_PARTITION,
            "base + place AS msg_offset",
            "bit_get(starts, place) = 1 AS starts_run",
        )
    )
    lagged = with_previous(
        run_boundaries, TOPIC_PARTITION, ["msg_offset"], OFFSET_BLOCK, "msg_offset"
    )
    return lagged.filter("starts_run AND previous + 1 < msg_offset").selectExpr(
        *TOPIC_PARTITION,
        "previous + 1 AS first_missing",
        "msg_offset - 1 AS last_missing",
        "msg_offset - 1 - previous AS missing_count",
    )


def compute_backlog(messages: DataFrame, start_offsets: DataFrame) -> DataFrame:
    """Summarize skipped and pending messages per partition for a consumer starting at ``start_offsets``."""
    message_sizes = deduplicate_messages(
        messages, "sent_at", "octet_length(msg_value) AS bytes"
    )
    is_skipped = "(msg_offset < start_offset) IS TRUE"
    totals = aggregate(
        lookup_join(message_sizes, start_offsets, TOPIC_PARTITION),
        TOPIC_PARTITION,
        "max(msg_offset) + 1 AS end_offset",
        f"count_if({is_skipped}) AS skipped_count",
        f"count_if(NOT {is_skipped}) AS pending_count",
        f"sum(bytes) FILTER (WHERE NOT {is_skipped}) AS pending_bytes",
        f"min(sent_at) FILTER (WHERE NOT {is_skipped}) AS oldest_pending",
    )
    metric_exprs = (
        f"coalesce({name}, 0) AS {name}"
        for name in ("skipped_count", "pending_count", "pending_bytes")
    )
    return totals.join(start_offsets, TOPIC_PARTITION, "full").selectExpr(
        *TOPIC_PARTITION, "start_offset", "end_offset", *metric_exprs, "oldest_pending"
    )
