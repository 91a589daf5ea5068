"""Quarantine table for change records that a job cannot process."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.envelopes import IS_ROW_CHANGE, RECORD_COLUMNS
from wakeline.sinks.table import Batch, Table
from wakeline.sources import layouts

# Quarantine entry for a parsed record: the original record plus its kind and the quarantine reason.
QUARANTINE_ENTRY = (
    f"struct({', '.join(RECORD_COLUMNS)}, IF({IS_ROW_CHANGE}, 'no_key', reason) AS reason, "
    f"IF({IS_ROW_CHANGE}, 'keyless', kind) AS kind)"
)


def quarantine_unless(valid_expr: str) -> str:
    """Build the ``set_aside`` select expression: null for valid row changes, otherwise a quarantine entry."""
    return f"CASE WHEN {IS_ROW_CHANGE} AND ({valid_expr}) THEN NULL ELSE {QUARANTINE_ENTRY} END AS set_aside"


class QuarantineTable(Table):
    """Stores records for inspection and replay, partitioned into ``schema_change``, ``reject`` and ``keyless``."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            f"{layouts.CHANGE_RECORDS}, reason string, kind string",
            ["kind"],
        )

    def take(self, df: DataFrame, batch: Batch | None = None) -> None:
        """Append the quarantine entries from the ``set_aside`` column of ``df``."""
        self.append(entries(df), batch)


def entries(df: DataFrame) -> DataFrame:
    """Extract quarantine entries by flattening the non-null ``set_aside`` structs."""
    return df.filter("set_aside IS NOT NULL").selectExpr("set_aside.*")
