"""Ingest application log files into topics and tables."""

import math

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.quoting import sql_literal
from wakeline.functions.text import escape_regex
from wakeline.operators.events import parse_events, split_events
from wakeline.operators.json_lines import mark_objects
from wakeline.operators.log_files import find_pending_files, plan_ingest
from wakeline.plans.staging import cached, run_concurrently, materialize, staged
from wakeline.sinks.cursors import CursorTable
from wakeline.sinks.table import Table, store
from wakeline.sinks.topics import Topics
from wakeline.sources.log_folder import LogFolder
from wakeline.streaming.topics import EventLoad

FILES_PER_BATCH = 50_000

_HASH_BUCKETS = 2**32


def publish_lines(lines: DataFrame, order_col: str, topics: Topics, topic: str) -> None:
    """Publish each ``line`` keyed by its ``file_path``, so that a file's lines stay ordered by ``order_col``."""
    messages = lines.selectExpr(
        f"{sql_literal(topic)} AS topic",
        "file_path AS msg_key",
        "line AS msg_value",
        order_col,
    )
    topics.publish(messages, ["msg_key", order_col])


class LogPublisher:
    """Publishes the JSON lines of every log file modified since its cursor to a topic.

    A modified file is published in full. Its cursor advances only after its lines are in the topic, and only to the
    modification time observed before the read, so neither a failure nor a concurrent write can lose a line.
    ``state_path`` holds the cursors and the quarantined lines that are not JSON objects.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        state_path: str,
        topics: Topics,
        topic: str,
    ):
        self.spark = spark
        self.folder = folder
        self.topics = topics
        self.topic = topic
        self.cursors = CursorTable(spark, f"{state_path}/cursors")
        self.set_aside = Table(
            spark,
            f"{state_path}/set_aside",
            "file_path string, modified_ms bigint, line string",
        )

    def run(self, files_per_step: int = FILES_PER_BATCH) -> int:
        """Publish the pending files and return their count.

        The folder is listed once, and pending files are published in batches of about ``files_per_step``. Each batch
        commits its cursors, so an interrupted run resumes after the last completed batch.
        """
        log_folder = LogFolder(self.spark, self.folder)
        bucket_expr = f"pmod(xxhash64(file_path), {_HASH_BUCKETS}) AS lot"
        bucketed_files = find_pending_files(
            log_folder.files(), self.cursors.read()
        ).selectExpr("*", bucket_expr)
        with staged(bucketed_files.sortWithinPartitions("lot")) as pending_files:
            pending_count = pending_files.count()
            num_batches = math.ceil(pending_count / files_per_step)
            for batch in range(num_batches):
                files = pending_files.filter(
                    f"lot >= {_HASH_BUCKETS * batch // num_batches} AND lot < {_HASH_BUCKETS * (batch + 1) // num_batches}"
                )
                self._publish(log_folder.lines(files))
                self.cursors.append(
                    files.selectExpr("file_path", "modified_ms AS cursor_ms")
                )
        return pending_count

    def _publish(self, lines: DataFrame) -> None:
        with cached(mark_objects(lines)) as flagged_df:
            invalid_df = (
                flagged_df.filter("NOT is_object")
                .select("file_path", "modified_ms", "line")
                .hint("rebalance")
            )
            run_concurrently(
                self.spark,
                lambda: publish_lines(
                    flagged_df.filter("is_object"),
                    "line_order",
                    self.topics,
                    self.topic,
                ),
                lambda: self.set_aside.append_new(
                    invalid_df, ["file_path", "modified_ms"]
                ),
            )


def load_logs_to_warehouse(
    publisher: LogPublisher, output_path: str, checkpoint: str
) -> DataFrame:
    """Publish the pending files, then load all messages in their topic into a deduplicated event table.

    The two stages track their progress separately, in the cursors and in ``checkpoint``.
    """
    publisher.run()
    messages = publisher.topics.stream(escape_regex(publisher.topic))
    return EventLoad(publisher.spark, output_path, publisher.topic).run(
        messages, checkpoint=checkpoint
    )


def split_log_tables(lines: DataFrame, output_path: str) -> DataFrame:
    """Write the events in ``(file_path, line)`` rows to page, action and error tables, and return their union.

    The tables are written to ``tables/kind=...``, each partitioned by event day. Other lines go to ``quarantine``.
    """
    tables = Table(
        lines.sparkSession, f"{output_path}/tables", partition_by=["kind", "event_day"]
    )
    with staged(
        parse_events(lines.select("file_path", "line")).drop("user_id", "channel")
    ) as parsed_df:
        run_concurrently(
            lines.sparkSession,
            lambda: tables.replace(split_events(parsed_df.filter("is_event"))),
            lambda: store(
                parsed_df.filter("NOT is_event").select("file_path", "line"),
                f"{output_path}/quarantine",
            ),
        )
    return tables.read()


def advance_cursors(
    files: DataFrame, old_cursors: DataFrame, cursor_table: CursorTable
) -> DataFrame:
    """Plan which files to ingest from a table of whole files, save the new cursors and return the plan."""
    plan = materialize(plan_ingest(files, old_cursors))
    cursor_table.append(
        plan.filter("new_cursor IS NOT NULL").selectExpr(
            "file_path", "new_cursor AS cursor_ms"
        )
    )
    return plan
