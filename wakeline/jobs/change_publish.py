"""Publish changes that are not routed to any dimension table."""

from pyspark.sql import DataFrame

from wakeline.functions.quoting import sql_literal
from wakeline.functions.text import escape_regex
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    deduplicate_changes,
    parse_row_changes,
)
from wakeline.operators.routing import find_unrouted_changes
from wakeline.plans.joins import lookup_join
from wakeline.plans.staging import cached
from wakeline.sinks.topics import Topics

TOPIC_PREFIX = "ods_"


def publish_changes(
    records: DataFrame,
    routes: DataFrame,
    database: str,
    topics: Topics,
    prefix: str = TOPIC_PREFIX,
) -> None:
    """Publish a database's deduplicated, unrouted changes to per-table topics, keyed by row and in log order.

    The ``change`` header identifies each change, so reruns and overlapping runs publish only missing messages.
    The ``segment`` header holds the log file number, which limits the comparison to the range of files in
    ``records``. The ``record_no`` header identifies the source record that was published.
    """
    changes = find_unrouted_changes(
        parse_row_changes(records).filter(f"db_name = {sql_literal(database)}"), routes
    )
    sort_columns = [*POSITION_COLUMNS, "record_no"]
    messages = deduplicate_changes(changes, "envelope").selectExpr(
        f"concat({sql_literal(prefix)}, table_name) AS topic",
        "binary(key_text) AS msg_key",
        "envelope AS msg_value",
        "concat_ws(':', op, file_no, pos, row_no) AS change",
        *sort_columns,
    )
    with cached(messages):
        min_file_no, max_file_no = messages.selectExpr(
            "coalesce(min(file_no), 0)", "coalesce(max(file_no), 0)"
        ).first()
        published_df = topics.read(f"{escape_regex(prefix)}.*").filter(
            f"segment BETWEEN {min_file_no} AND {max_file_no}"
        )
        published_keys = published_df.selectExpr(
            "topic", "msg_key", "headers['change'] AS change"
        )
        unpublished_df = lookup_join(
            messages, published_keys, published_keys.columns, "left_anti"
        )
        headers = "map('change', change, 'segment', string(file_no), 'record_no', string(record_no)) AS headers"
        topics.publish(
            unpublished_df.selectExpr("* EXCEPT (change)", headers), sort_columns
        )
