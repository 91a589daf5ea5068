"""Jobs that monitor change rates and table inactivity in the CDC stream."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import HOUR_MS, MINUTE_MS, floor_to_window
from wakeline.operators.envelopes import (
    SOURCE_TABLE_KEYS,
    drop_reads,
    parse_row_changes,
)
from wakeline.operators.volume import (
    activity_spans,
    find_activity_gaps,
    find_inactive_periods,
)
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached
from wakeline.sinks.keyed_tables import ResultTable, SumTable
from wakeline.sinks.table import Batch
from wakeline.streaming.change_feeds import ChangeLedger
from wakeline.streaming.job import StreamJob

_OP_COUNTS = {"c": "insert_count", "u": "update_count", "d": "delete_count"}


class ChangeRates(StreamJob):
    """Counts each table's distinct inserts, updates and deletes in sliding windows of commit time."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        window_ms: int = HOUR_MS,
        slide_ms: int = 15 * MINUTE_MS,
    ):
        if window_ms % slide_ms:
            raise ValueError("the window must last a whole number of slides")
        self.window_ms = window_ms
        self.slide_ms = slide_ms
        self.edits = ChangeLedger(spark, f"{target}/edits", "commit_ms bigint")
        counts_schema = ", ".join(f"{name} bigint" for name in _OP_COUNTS.values())
        self.windows = SumTable(
            spark,
            f"{target}/windows",
            f"window_start timestamp, db_name string, table_name string, {counts_schema}",
            ["window_start", *SOURCE_TABLE_KEYS],
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        with self.edits.revising(drop_reads(parse_row_changes(df)), batch) as deltas:
            # Pre-aggregate by slide interval so that only the counts are exploded into overlapping windows.
            slide_counts = aggregate(
                deltas,
                [
                    *SOURCE_TABLE_KEYS,
                    f"{floor_to_window('commit_ms', self.slide_ms)} AS slide",
                ],
                *(
                    f"sum(IF(op = '{op}', weight, 0)) AS {name}"
                    for op, name in _OP_COUNTS.items()
                ),
            )
            window_starts_expr = f"sequence(slide - {self.window_ms - self.slide_ms}, slide, {self.slide_ms}L)"
            windows = slide_counts.selectExpr(
                "* EXCEPT (slide)", f"explode({window_starts_expr}) AS start_ms"
            )
            self.windows.merge(
                windows.selectExpr("*", "timestamp_millis(start_ms) AS window_start"),
                batch,
            )

    def read(self) -> DataFrame:
        return self.windows.read()


class TableSilences(StreamJob):
    """Maintains an alert for every period longer than ``gap_ms`` in which a table had no changes.

    Each batch recomputes the activity spans of the affected log files, then the alerts from the earliest commit in
    those files onward. A late-arriving change therefore shortens, splits or retracts the alert it falls within.
    """

    def __init__(self, spark: SparkSession, target: str, gap_ms: int = 30 * MINUTE_MS):
        self.gap_ms = gap_ms
        table_key_schema = "db_name string, table_name string"
        self.edits = ChangeLedger(spark, f"{target}/edits", "commit_ms bigint")
        self.spans = ResultTable(
            spark,
            f"{target}/spans",
            f"file_no bigint, {table_key_schema}, slot bigint, first_ms bigint, last_ms bigint",
            ["file_no", *SOURCE_TABLE_KEYS, "slot"],
            cluster_by=["file_no"],
        )
        alert_schema = f"{table_key_schema}, silent_from_ms bigint, silent_to_ms bigint"
        self.alerts = ResultTable(
            spark,
            f"{target}/alerts",
            alert_schema,
            [*SOURCE_TABLE_KEYS, "silent_from_ms"],
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        with cached(
            self.edits.fold(drop_reads(parse_row_changes(df)))
        ) as batch_changes:
            self.edits.append(batch_changes, batch)
            log_files = batch_changes.select("file_no")
            old_spans = self.spans.current(among=log_files)
            with cached(
                activity_spans(self.edits.read(among=log_files), self.gap_ms, "file_no")
            ) as new_spans:
                first_slot = (
                    old_spans.unionByName(new_spans).selectExpr("min(slot)").first()[0]
                )
                self.spans.upsert(
                    new_spans, batch, remove=old_spans, first_changed_slot=first_slot
                )
        if (first_slot := self.spans.properties["first_changed_slot"]) is not None:
            self._alert_from(first_slot - 1, batch)

    def read(self) -> DataFrame:
        return find_inactive_periods(self.alerts.current(), self.gap_ms)

    def _alert_from(self, slot: int, batch: Batch) -> None:
        """Recompute alerts from ``slot`` onward, where ``slot`` is a time bucket the batch did not change.

        Any gap spanning that whole bucket is long enough to have been stored already, so its start is known.
        """
        affected_alerts = self.alerts.current(
            where=f"silent_to_ms IS NULL OR silent_to_ms >= {slot * self.gap_ms}"
        )
        gap_starts = activity_spans(
            affected_alerts.withColumnRenamed("silent_from_ms", "commit_ms"),
            self.gap_ms,
        )
        recent_spans = self.spans.current(where=f"slot >= {slot}").drop("file_no")
        spans = recent_spans.unionByName(gap_starts.filter(f"slot < {slot}"))
        self.alerts.upsert(
            find_activity_gaps(spans, self.gap_ms), batch, remove=affected_alerts
        )
