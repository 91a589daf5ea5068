"""Audit table sink."""

from collections.abc import Collection
from datetime import date
from enum import StrEnum

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.positions import SEQ_TYPE, STORED_STAGE, make_seq
from wakeline.functions.times import MAX_DAYS, date_array, parse_epoch_ms, to_utc_date
from wakeline.operators.audit import AUDIT_COLUMNS, AUDIT_DAY, mark_expired
from wakeline.operators.envelopes import POSITION_COLUMNS
from wakeline.plans.staging import collect_small
from wakeline.sinks.keyed_tables import LatestTable
from wakeline.sinks.table import Batch
from wakeline.sources import layouts

# An id ends with its row's timestamp. Partition by that date so that all versions of an id share a
# partition, even if a row's `ts` is corrupt.
_ID_TIME = parse_epoch_ms("substring_index(id, '_', -1)")
_PARTITION_EXPR = f"coalesce({to_utc_date(_ID_TIME)}, {AUDIT_DAY}) AS day"

# Together with `op`, these columns uniquely identify a change.
CHANGE_COLUMNS = ["source_db", "table_name", "key_text", *POSITION_COLUMNS]
_CHANGE_SCHEMA = "source_db string, table_name string, key_text string, file_no bigint, pos bigint, row_no bigint"


class AuditKey(StrEnum):
    """Deduplication key for audit rows. Distinct changes can share an ``id``, while redeliveries get different ids."""

    ID = "id"
    CHANGE = "change"


class AuditTable:
    """Audit rows, unique by ``key`` and partitioned by day. Keyed by change, they also have the ``CHANGE_COLUMNS``."""

    def __init__(self, spark: SparkSession, path: str, key: AuditKey = AuditKey.ID):
        self.key = AuditKey(key)
        schema = layouts.AUDIT_ROWS
        keys = ["day", "id"]
        clustering = []
        self._extra_columns = []
        if self.key is AuditKey.CHANGE:
            schema = f"{schema}, {_CHANGE_SCHEMA}"
            keys = [*CHANGE_COLUMNS, "op"]
            clustering = ["file_no"]
            self._extra_columns = CHANGE_COLUMNS
        self._rows = LatestTable(
            spark,
            path,
            f"{schema}, seq {SEQ_TYPE}, day date",
            keys,
            "seq",
            partition_by=["day"],
            cluster_by=clustering,
        )

    def seed(self, df: DataFrame) -> None:
        """Import the rows of an existing audit table once. Any later write takes precedence."""
        seq_expr = f"{make_seq(STORED_STAGE, 0, 0, 0, 0)} AS seq"
        self._rows.append(
            df.selectExpr(
                *AUDIT_COLUMNS, *self._extra_columns, seq_expr, _PARTITION_EXPR
            ),
            Batch("seed"),
        )

    def upsert(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Upsert audit rows, keeping the row with the highest ``seq`` for each key."""
        self._rows.merge(
            df.selectExpr(*AUDIT_COLUMNS, *self._extra_columns, "seq", _PARTITION_EXPR),
            batch,
        )

    def read(self, days: Collection[date | None] | None = None) -> DataFrame:
        """Read audit rows with their ``audit_day``, optionally limited to the partitions in ``days``."""
        df = self._rows.read(
            where=None if days is None else _day_partition_filter(days)
        )
        return df.selectExpr(
            *AUDIT_COLUMNS, f"{AUDIT_DAY} AS audit_day", *self._extra_columns
        )

    def expire(self, cutoff_ms: int) -> None:
        """Delete entries older than the cutoff, except the latest entry for each audited row.

        Only partitions with expired entries are rewritten. Their old files remain until :meth:`vacuum`.
        """
        flagged_df = mark_expired(self._rows.read(), cutoff_ms)
        expired_df = flagged_df.filter("is_expired")
        if self.key is AuditKey.CHANGE:
            # A superseded delivery may be in another day's partition and must not reappear.
            expired_df = self._rows.versions(among=expired_df.select(*self._rows.keys))
        days = [
            row.day
            for row in collect_small(
                expired_df.select("day").distinct(), MAX_DAYS + 1, "days"
            )
        ]
        if days:
            retained_df = flagged_df.filter(
                f"{_day_partition_filter(days)} AND NOT is_expired"
            )
            self._rows.replace(retained_df.drop("is_expired"), only=days)

    def vacuum(self) -> list[str]:
        """See :meth:`Table.vacuum`."""
        return self._rows.vacuum()


def _day_partition_filter(days: Collection[date | None]) -> str:
    date_filter = (
        f"array_contains({date_array(day for day in days if day is not None)}, day)"
    )
    return f"(day IS NULL OR {date_filter})" if None in days else date_filter
