"""Maintenance jobs for dimension tables."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.operators.cells import DIMENSION_ROW_KEYS, backfill_writes, to_cell_writes
from wakeline.operators.dimension_checks import find_stale_rows
from wakeline.operators.history import build_daily_snapshots
from wakeline.operators.routing import attach_route
from wakeline.plans.joins import anti_join
from wakeline.plans.staging import materialize
from wakeline.sinks.dimension_store import DimensionStore
from wakeline.sinks.table import Table, store


def merge_backlog(
    dimension_store: DimensionStore, changes: DataFrame, routes: DataFrame
) -> DataFrame:
    """Upsert a backlog of changes in one commit and return the inserted or updated cells."""
    return dimension_store.revise(build_backlog_writes(changes, routes))


def build_backlog_writes(changes: DataFrame, routes: DataFrame) -> DataFrame:
    """Build and materialize the cell writes for a backlog without accessing the dimension tables."""
    return materialize(to_cell_writes(attach_route(changes, routes)))


def backfill(
    dimension_store: DimensionStore, changes: DataFrame, active_routes: DataFrame
) -> None:
    """Backfill newly routed and recreated targets with the rows that existed before their route took effect."""
    dimension_store.write(backfill_writes(changes, active_routes))


def purge_stale_rows(
    cells: DataFrame, changes: DataFrame, routes: DataFrame, output_path: str
) -> DataFrame:
    """Write ``cells`` without the rows that were deleted or rekeyed at the source, and return the purged rows."""
    stale_df = materialize(find_stale_rows(changes, routes, cells))
    store(
        anti_join(cells, stale_df.selectExpr(*DIMENSION_ROW_KEYS)),
        output_path,
        ["target_table"],
    )
    return stale_df


def write_daily_snapshots(
    changes: DataFrame, days: Sequence[date], schema: StructType, output_path: str
) -> DataFrame:
    """Write a snapshot of one table for each of ``days``, overwriting only those partitions."""
    table = Table(changes.sparkSession, output_path, partition_by=["snapshot_day"])
    table.replace(build_daily_snapshots(changes, days, schema), only=days)
    return table.read()
