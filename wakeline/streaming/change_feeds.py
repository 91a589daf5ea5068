"""Jobs that ingest the CDC stream: filtered, deduplicated, or applied to a typed replica."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions.codec import select_typed
from wakeline.functions.images import key_bucket
from wakeline.functions.positions import SEQ_TYPE, Position
from wakeline.operators.envelopes import (
    CHANGE_KEYS,
    RECORD_COLUMNS,
    filter_after_position,
    deduplicate_changes,
    filter_tables,
    filter_keyed_changes,
    parse_row_changes,
    prefilter_captured,
    table_changes,
)
from wakeline.operators.snapshot import DEFAULT_KEY, Snapshot
from wakeline.plans.reduce import aggregate
from wakeline.sinks.keyed_tables import KeyedTable, LatestTable
from wakeline.sinks.table import Batch, Table
from wakeline.sources import layouts
from wakeline.streaming.job import StreamJob

IDENTITY_SCHEMA = "db_name string, table_name string, key_text string, op string, file_no bigint, pos bigint, row_no bigint"


class ChangeLedger(KeyedTable):
    """Stores deduplicated changes, each with the ``record_no`` and payload columns of its first delivery.

    A duplicate has the same log position as the original, so a lookup only reads the batch's ``file_no`` values.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        payload_schema: str,
        cluster_by: Sequence[str] = (),
    ):
        schema = f"{IDENTITY_SCHEMA}, record_no bigint, {payload_schema}"
        super().__init__(
            spark, path, schema, CHANGE_KEYS, cluster_by=["file_no", *cluster_by]
        )
        self._payload = StructType.fromDDL(payload_schema).names

    def fold(self, df: DataFrame) -> DataFrame:
        return deduplicate_changes(df, *self._payload).drop("seq")


class ChangeStream(StreamJob):
    """Appends change records for the selected databases and tables, optionally only those after a log position."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        databases: Sequence[str] = (),
        tables: Sequence[str] = (),
        after: Position | None = None,
    ):
        self.databases = databases
        self.tables = tables
        self.after = after
        self.table = Table(
            spark, target, f"{layouts.CHANGE_RECORDS}, {IDENTITY_SCHEMA}"
        )

    def load_snapshot(self, snapshot: Snapshot) -> None:
        """Bootstrap the table with snapshot rows as read events. Each source table is loaded only once."""
        loaded_markers = self.table.properties.get("snapshots", [])
        if (pending := snapshot.without(loaded_markers)).tables:
            self._append(
                parse_row_changes(pending.records()),
                snapshots=loaded_markers + pending.markers,
            )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        changes = parse_row_changes(prefilter_captured(df, self.databases, self.tables))
        self._append(
            (
                changes
                if self.after is None
                else filter_after_position(changes, self.after)
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(
        self, changes: DataFrame, batch: Batch | None = None, **properties
    ) -> None:
        filtered_changes = filter_tables(changes, self.databases, self.tables)
        self.table.append(
            filtered_changes.selectExpr(*RECORD_COLUMNS, *CHANGE_KEYS),
            batch,
            **properties,
        )


class _DeliveryCounts(KeyedTable):
    def fold(self, df: DataFrame) -> DataFrame:
        return aggregate(
            df,
            CHANGE_KEYS,
            "min(record_no) AS record_no",
            "min_by(capture_ms, record_no) AS capture_ms",
            "sum(deliveries) AS deliveries",
        )


class ChangeDedup(StreamJob):
    """Deduplicates an at-least-once feed into a table with one row per change and its delivery count."""

    def __init__(self, spark: SparkSession, target: str):
        schema = (
            f"{IDENTITY_SCHEMA}, record_no bigint, capture_ms bigint, deliveries bigint"
        )
        self.table = _DeliveryCounts(
            spark, target, schema, CHANGE_KEYS, cluster_by=["file_no"]
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self.table.merge(
            parse_row_changes(df).selectExpr("*", "1L AS deliveries"), batch
        )

    def read(self) -> DataFrame:
        return self.table.read().selectExpr(
            "record_no", *CHANGE_KEYS, "capture_ms", "deliveries"
        )


class TableMirror(StreamJob):
    """Maintains a typed replica of one source table, keyed by ``key_text``.

    A deleted row is kept as a tombstone with its log position, so a late-arriving older change cannot restore it.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        database: str,
        table: str,
        schema: StructType,
    ):
        self.database = database
        self.table_name = table
        self.schema = schema
        replica_schema = f"key_text string, _block bigint, _seq {SEQ_TYPE}, _is_alive boolean, {schema.toDDL()}"
        self.table = LatestTable(
            spark,
            target,
            replica_schema,
            ["key_text", "_block"],
            order="_seq",
            cluster_by=["_block"],
        )

    def load_snapshot(
        self, df: DataFrame, key_columns: Sequence[str] = DEFAULT_KEY
    ) -> None:
        """Load an initial snapshot that precedes the change log. Subsequent calls are no-ops."""
        snapshot = Snapshot(
            self.database, {self.table_name: df}, {self.table_name: key_columns}
        )
        self._merge(
            self._typed(snapshot.changes("key_text", "seq", "op", "after")),
            Batch("snapshot"),
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self._merge(
            self._typed(
                table_changes(df, self.database, [self.table_name], self.schema.names)
            ),
            batch,
        )

    def read(self) -> DataFrame:
        return self.table.read().filter("_is_alive").drop("_block", "_seq", "_is_alive")

    def _typed(self, changes: DataFrame) -> DataFrame:
        metadata_exprs = (
            f"{key_bucket('key_text')} AS _block",
            "seq AS _seq",
            "op != 'd' AS _is_alive",
        )
        return select_typed(
            filter_keyed_changes(changes),
            "after",
            self.schema,
            "key_text",
            *metadata_exprs,
        )

    def _merge(self, typed_changes: DataFrame, batch: Batch) -> None:
        self.table.merge(typed_changes, batch)
