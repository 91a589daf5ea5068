"""Convert cells, table rows and log lines to the record formats of external stores.

Each builder returns ``(destination, record_id, record)`` for :meth:`ExternalStore.deliver`.
"""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import BinaryType

from wakeline.functions.codec import encode
from wakeline.functions.quoting import identifier, sql_literal
from wakeline.sinks.delivery import ExternalStore
from wakeline.sinks.table import Batch, Table

_WAREHOUSE_JSON_OPTIONS = "map('timestampFormat', 'yyyy-MM-dd HH:mm:ss', 'timeZone', 'UTC', 'ignoreNullFields', 'false')"


def build_cell_puts(cells: DataFrame) -> DataFrame:
    """Format cells as put rows for a wide-column gateway. Cells must be unique because requests are unordered."""
    column_expr = "concat(cell_family, ':', qualifier)"
    cell_expr = f"named_struct('column', {_encode_base64(column_expr)}, '$', {_encode_base64('cell_value')})"
    return cells.selectExpr(
        "target_table AS destination",
        "row_key AS record_id",
        f"to_json(named_struct('key', {_encode_base64('row_key')}, 'Cell', array({cell_expr}))) AS record",
    )


def build_warehouse_lines(
    df: DataFrame, table: str, record_id: str, *columns: str
) -> DataFrame:
    """Serialize ``columns`` as JSON lines for ``table``. ``record_id`` distinguishes otherwise identical rows."""
    json_expr = f"to_json(struct({', '.join(map(identifier, columns))}), {_WAREHOUSE_JSON_OPTIONS})"
    return df.selectExpr(
        f"{sql_literal(table)} AS destination",
        f"{record_id} AS record_id",
        f"{json_expr} AS record",
    )


def build_broker_records(lines: DataFrame, topic: str) -> DataFrame:
    """Convert ``(file_path, line_no, line)`` to messages for ``topic``, keyed by file and ordered by line number."""
    return lines.selectExpr(
        f"{sql_literal(topic)} AS destination",
        "file_path AS record_id",
        "line_no AS place",
        f"to_json(named_struct('key', {_encode_base64('file_path')}, 'value', {_encode_base64('line')})) AS record",
    )


def deliver_all(
    deliveries: Mapping[str, tuple[ExternalStore, DataFrame]],
    receipts: Table,
    batch: Batch,
) -> None:
    """Deliver each store's records and save the receipts. A ``batch`` that already has receipts is not resent."""
    receipt_dfs = [
        store.deliver(records).selectExpr(f"{sql_literal(name)} AS store", "*")
        for name, (store, records) in deliveries.items()
    ]
    receipts.append(reduce(DataFrame.unionByName, receipt_dfs), batch)


def _encode_base64(text_expr: str) -> str:
    return encode(f"binary({text_expr})", BinaryType())
