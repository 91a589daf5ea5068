"""Delivery of the shop's data to external stores."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import Folder
from wakeline.jobs.external_delivery import (
    build_broker_records,
    build_cell_puts,
    deliver_all,
    build_warehouse_lines,
)
from wakeline.operators import audit, cells, json_lines
from wakeline.operators.log_files import explode_file_lines
from wakeline.operators.messages import filter_by_topic
from wakeline.operators.routing import attach_route
from wakeline.plans.reduce import aggregate, last_per_key
from wakeline.plans.staging import scratch_folder
from wakeline.queries.shop import LOG_TOPIC, WINDOW_COLUMNS, WINDOW_TOPIC, Shop, columns
from wakeline.sinks.delivery import (
    BrokerProxy,
    ExternalStore,
    FileTransport,
    StreamLoad,
    Transport,
    WideColumnGateway,
)
from wakeline.sinks.table import Batch, Table

AUDIT_TABLE = "dw.change_audit"
WINDOW_TABLE = "dw.cart_window"


def build_deliveries(
    shop: Shop, wide_column: Transport, warehouse: Transport, broker: Transport
) -> dict[str, tuple[ExternalStore, DataFrame]]:
    """Pair each external store with its payload: dimension cells, audit and window rows, or log lines."""
    cells_df = cells.writes_to_cells(
        cells.to_cell_writes(
            attach_route(shop.routable_changes(), shop.startup_routes())
        )
    )
    audit_df = last_per_key(audit.edits_to_audit_rows(shop.changes()), ["id"], "seq")
    window_schema = columns(WINDOW_COLUMNS)
    validated_df = json_lines.validate_messages(
        filter_by_topic(shop.table("topic_messages"), WINDOW_TOPIC), window_schema
    )
    windows_df = json_lines.select_valid_rows(
        validated_df, "concat(partition_no, ':', msg_offset) AS origin"
    )
    warehouse_lines_df = build_warehouse_lines(
        audit_df, AUDIT_TABLE, "id", *audit.AUDIT_COLUMNS
    ).unionByName(
        build_warehouse_lines(windows_df, WINDOW_TABLE, "origin", *window_schema.names)
    )
    log_lines_df = json_lines.mark_objects(
        explode_file_lines(shop.table("log_files"))
    ).filter("is_object")
    return {
        "wide_column": (
            ExternalStore(WideColumnGateway(), wide_column),
            build_cell_puts(cells_df),
        ),
        "warehouse": (ExternalStore(StreamLoad(), warehouse), warehouse_lines_df),
        "broker": (
            ExternalStore(BrokerProxy(), broker),
            build_broker_records(log_lines_df, LOG_TOPIC),
        ),
    }


def external_store_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the delivery and return totals per store and destination.

    Requests are built and buffered as for live stores, but written to a directory. To send them, pass each
    store's ``HttpTransport`` to :func:`build_deliveries`.
    """
    transport = FileTransport(Folder(spark, scratch_folder(spark, "requests")).path)
    receipts = Table(spark, scratch_folder(spark, "receipts"))
    deliver_all(
        build_deliveries(Shop(spark, data_dir), transport, transport, transport),
        receipts,
        Batch("backlog"),
    )
    return aggregate(
        receipts.read(),
        ["store", "destination"],
        "sum(record_count) AS record_count",
        "count(*) AS request_count",
        "sum(body_bytes) AS body_bytes",
        "sum(attempts - 1) AS retry_count",
    )
