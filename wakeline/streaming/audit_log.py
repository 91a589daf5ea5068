"""Streaming job that records every change in the audit table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.positions import POSITION, Position
from wakeline.operators.audit import to_audit_rows, flatten
from wakeline.operators.envelopes import IS_ROW_CHANGE, is_captured, parse_records
from wakeline.plans.staging import cached, run_concurrently
from wakeline.sinks.audit_table import CHANGE_COLUMNS, AuditKey, AuditTable
from wakeline.sinks.set_aside import QuarantineTable, quarantine_unless
from wakeline.sinks.table import Batch, Table
from wakeline.streaming.job import StreamJob


class AuditLog(StreamJob):
    """Upserts one audit row per insert, update and delete in the selected databases and tables.

    Snapshot reads are not changes and are skipped. Schema changes, invalid records and keyless changes are quarantined.

    Records logged at or before ``start`` are skipped. ``start`` is a log position or a callable that returns one, such
    as the current end of the log. It is persisted on the first run and reused by all later runs.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        databases: Sequence[str] = (),
        tables: Sequence[str] = (),
        key: AuditKey = AuditKey.ID,
        start: Position | Callable[[], Position | None] | None = None,
    ):
        self.spark = spark
        self.table = AuditTable(spark, f"{target}/audit", key)
        self.set_aside = QuarantineTable(spark, f"{target}/set_aside")
        self._is_captured = is_captured(databases, tables)
        settings = Table(spark, f"{target}/settings")
        if "start" not in settings.properties:
            settings.set_properties(start=start() if callable(start) else start)
        self.after = settings.properties["start"] and Position(
            *settings.properties["start"]
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        filtered_df = parse_records(df).filter(
            f"NOT ({IS_ROW_CHANGE}) OR op != 'r' AND {self._is_captured}"
        )
        if self.after is not None:
            filtered_df = filtered_df.filter(
                f"file_no IS NULL OR pos IS NULL OR {POSITION} > {self.after.sql()}"
            )
        extra_columns = (
            [*CHANGE_COLUMNS, "seq"] if self.table.key is AuditKey.CHANGE else ["seq"]
        )
        with_source_df = filtered_df.selectExpr("*", "db_name AS source_db")
        flat_df = flatten(
            with_source_df, *extra_columns, quarantine_unless("key_text IS NOT NULL")
        )
        with cached(flat_df):
            run_concurrently(
                self.spark,
                lambda: self.table.upsert(
                    to_audit_rows(flat_df.filter("set_aside IS NULL"), *extra_columns),
                    batch,
                ),
                lambda: self.set_aside.take(flat_df, batch),
            )

    def read(self) -> DataFrame:
        return self.table.read()
