"""Queries for the shop's application logs and topics."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.jobs.logs import advance_cursors, publish_lines
from wakeline.operators import json_lines, log_files, messages
from wakeline.operators.events import events
from wakeline.operators.templates import error_templates
from wakeline.plans.staging import scratch_folder
from wakeline.queries.shop import (
    LOG_TOPIC,
    WINDOW_COLUMNS,
    WINDOW_TOPIC,
    Shop,
    columns,
    run_until_caught_up,
)
from wakeline.sinks.cursors import CursorTable
from wakeline.sinks.table import store
from wakeline.sinks.topics import StoredTopics
from wakeline.streaming.topics import TopicArchive, TopicLoad
from wakeline.streaming.visits import VisitSessions


def log_incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Determine which log files need to be read and return their updated cursors."""
    shop = Shop(spark, data_dir)
    new_cursors = CursorTable(spark, scratch_folder(spark, "cursors"))
    return advance_cursors(shop.table("log_files"), shop.cursors(), new_cursors)


def log_delivery_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report lines that are missing or duplicated in the log topic, per log file."""
    shop = Shop(spark, data_dir)
    delivered_df = messages.filter_by_topic(shop.topic_messages(), LOG_TOPIC)
    return log_files.check_delivery(
        shop.table("log_files"), shop.cursors(), delivered_df
    )


def log_error_templates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract recurring error message templates from the logs and flag new ones."""
    return error_templates(
        events(log_files.explode_file_lines(Shop(spark, data_dir).table("log_files")))
    )


def topic_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the log topic as text, starting from the earliest offsets."""
    job = TopicArchive(spark, scratch_folder(spark, "archive"), LOG_TOPIC)
    return run_until_caught_up(job, Shop(spark, data_dir).stream("topic_messages"))


def topic_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the JSON lines of all log files to a new topic, keeping each file's lines ordered in one partition."""
    topics = StoredTopics(spark, scratch_folder(spark, "topics"))
    lines_df = json_lines.mark_objects(
        log_files.explode_file_lines(Shop(spark, data_dir).table("log_files"))
    )
    publish_lines(lines_df.filter("is_object"), "line_no", topics, LOG_TOPIC)
    return topics.read().selectExpr(
        *messages.MESSAGE_KEYS,
        "string(msg_key) AS file_path",
        "string(msg_value) AS message"
    )


def topic_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the cart window topic into its warehouse table, starting from the stored offsets."""
    shop = Shop(spark, data_dir)
    output_dir = scratch_folder(spark, "cart-windows")
    job = TopicLoad(
        spark,
        output_dir,
        WINDOW_TOPIC,
        columns(WINDOW_COLUMNS),
        shop.table("topic_offsets"),
    )
    return run_until_caught_up(job, shop.stream("topic_messages"))


def json_lines_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the entire cart window topic into its warehouse table in one batch."""
    valid_df = json_lines.select_valid_rows(
        _validate_window_messages(spark, data_dir), "partition_no", "msg_offset"
    )
    return store(valid_df, scratch_folder(spark, "cart-windows"))


def topic_load_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the cart window messages that fail validation against the warehouse schema."""
    rejected_df = json_lines.select_rejected_lines(
        _validate_window_messages(spark, data_dir), "partition_no", "msg_offset"
    )
    return store(rejected_df, scratch_folder(spark, "quarantine"))


def _validate_window_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages_df = messages.filter_by_topic(
        Shop(spark, data_dir).table("topic_messages"), WINDOW_TOPIC
    )
    return json_lines.validate_messages(messages_df, columns(WINDOW_COLUMNS))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the missing offset ranges in each partition."""
    return messages.find_offset_gaps(Shop(spark, data_dir).table("topic_messages"))


def topic_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the loader's skipped messages and consumer lag per partition."""
    shop = Shop(spark, data_dir)
    return messages.compute_backlog(
        shop.table("topic_messages"), shop.table("topic_offsets")
    )


def stream_visit_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the log topic's events by device."""
    job = VisitSessions(spark, scratch_folder(spark, "visits"), LOG_TOPIC)
    return run_until_caught_up(job, Shop(spark, data_dir).stream("topic_messages"))
