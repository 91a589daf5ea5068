"""Schemas of the raw inputs and of the stores written by previous runs."""

CHANGE_RECORDS = "record_no bigint, received_at timestamp, topic string, record_key string, envelope string"
CONFIG_RECORDS = "record_no bigint, received_at timestamp, envelope string"
ROUTE_CONFIG = "source_table string, sink_table string, sink_columns string, sink_family string, sink_row_key string"
CELLS = "target_table string, row_key string, cell_family string, qualifier string, cell_value string"
AUDIT_ROWS = "id string, op string, db_name string, log_before string, log_after string, t_name string, ts string"
LOG_FILES = "file_path string, modified_ms bigint, file_text string"
LOG_CURSORS = "file_path string, cursor_text string"
MESSAGES = (
    "topic string, partition_no bigint, msg_offset bigint, sent_at timestamp, "
    "msg_key binary, msg_value binary"
)
START_OFFSETS = "topic string, partition_no bigint, start_offset bigint"
