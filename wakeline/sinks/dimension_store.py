"""Dimension table storage: cells partitioned by target table, plus a catalog of the targets."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.images import key_bucket
from wakeline.functions.positions import (
    ORIGIN,
    POSITION,
    POSITION_TYPE,
    SEQ_TYPE,
    STORED_STAGE,
    make_seq,
)
from wakeline.functions.quoting import is_in
from wakeline.operators.cells import (
    CELL_KEYS,
    DIMENSION_ROW_KEYS,
    changed_cells,
    compact_cell_writes,
    writes_to_cells,
)
from wakeline.operators.lifecycle import table_states
from wakeline.plans.joins import lookup_join, anti_join
from wakeline.plans.staging import collect_small, run_concurrently, materialize
from wakeline.sinks.keyed_tables import KeyedTable
from wakeline.sinks.table import Batch, Table
from wakeline.sources import layouts

MAX_TARGETS = 100_000


def _with_key_block(df: DataFrame) -> DataFrame:
    return df.selectExpr("*", f"{key_bucket('row_key')} AS block")


class _CellTable(KeyedTable):
    def fold(self, df: DataFrame) -> DataFrame:
        return _with_key_block(compact_cell_writes(df))


class DimensionStore:
    """Dimension tables whose contents are independent of the order in which writes and table actions arrive.

    Each cell records the log position of its write. A dropped target exposes only cells written since it was
    recreated, so it does not matter whether the config log runs ahead of or behind the change log.
    Cells are clustered by row key bucket (``block``), so lookups read only the relevant targets and buckets.
    """

    def __init__(self, spark: SparkSession, path: str):
        schema = f"{layouts.CELLS}, seq {SEQ_TYPE}, block bigint"
        self._cells = _CellTable(
            spark,
            f"{path}/cells",
            schema,
            [*CELL_KEYS, "block"],
            partition_by=["target_table"],
            cluster_by=["block"],
            gather=False,
        )
        self._catalog = Table(
            spark,
            f"{path}/catalog",
            f"target_table string, dropped_at {POSITION_TYPE}, created_at {POSITION_TYPE}",
        )

    def seed(self, cells: DataFrame) -> None:
        """Import the cells of an existing store once. Any later write takes precedence."""
        seed_df = cells.selectExpr(
            *CELL_KEYS, "cell_value", f"{make_seq(STORED_STAGE, 0, 0, 0, 0)} AS seq"
        )
        self.write(seed_df, Batch("seed"))

    def write(self, cell_writes: DataFrame, batch: Batch | None = None) -> None:
        """Upsert cell writes (at most one per cell) in one commit, skipping those superseded by a known table drop."""
        if not self._cells.has_taken(batch):
            self._cells.append(
                _with_key_block(self._since(cell_writes, "dropped_at")), batch
            )

    def revise(self, cell_writes: DataFrame) -> DataFrame:
        """Upsert materialized cell writes using :meth:`write` and return the inserted or updated cells."""
        # This read is pinned to the current table version, so it need not be evaluated before the write.
        current_df = self._rows(among=cell_writes.selectExpr(*DIMENSION_ROW_KEYS))
        diff_df = changed_cells(
            self._since(current_df, "created_at"),
            self._since(cell_writes, "created_at"),
        )
        return run_concurrently(
            current_df.sparkSession,
            lambda: materialize(diff_df),
            lambda: self.write(cell_writes),
        )[0]

    def rebuild(self, targets: Collection[str], cell_writes: DataFrame) -> None:
        """Overwrite the contents of ``targets`` with the given cell writes."""
        self._cells.replace(_with_key_block(cell_writes), only=targets)

    def apply_actions(self, actions: DataFrame) -> None:
        """Create and drop targets from the full table action history. Dropping an unknown target is not an error."""
        known_drops = self._catalog.read().selectExpr("target_table", "dropped_at")
        self._catalog.replace(table_states(actions))
        if not self._cells.has_files():
            return
        new_drops = anti_join(
            self._catalog.read().filter("dropped_at IS NOT NULL"), known_drops
        )
        targets = [
            row.target_table
            for row in collect_small(new_drops, MAX_TARGETS, "dropped targets")
        ]
        if targets:
            current_df = self._rows().filter(is_in("target_table", targets))
            self.rebuild(targets, self._since(current_df, "dropped_at"))

    def compact(self) -> None:
        """Compact the cells into a single write so that they can be read without a shuffle."""
        self._cells.compact()

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read all cells, or only those matching ``among``. Filter on ``target_table`` to read a single table."""
        return writes_to_cells(self._since(self._rows(among), "created_at"))

    def read_with_origins(self) -> DataFrame:
        """Read all cells with the ``origin`` of each value: ``stored``, ``snapshot`` or ``log``."""
        return writes_to_cells(
            self._since(self._rows(), "created_at"), f"{ORIGIN} AS origin"
        )

    def targets(self) -> DataFrame:
        """Return the names of all existing target tables, including empty ones."""
        created_df = self._catalog.read().filter("created_at IS NOT NULL")
        return (
            created_df.select("target_table")
            .union(self.read().select("target_table"))
            .distinct()
        )

    def _rows(self, among: DataFrame | None = None) -> DataFrame:
        has_row_key = among is not None and "row_key" in among.columns
        return self._cells.read(_with_key_block(among) if has_row_key else among).drop(
            "block"
        )

    def _since(self, cells: DataFrame, cutoff_column: str) -> DataFrame:
        """For previously dropped targets, keep only cells written at or after the catalog's ``cutoff_column``."""
        if not self._catalog.has_files():
            return cells
        return (
            lookup_join(cells, self._catalog.read(), ["target_table"])
            .filter(
                f"dropped_at IS NULL OR seq.stage > {STORED_STAGE} AND {POSITION} >= {cutoff_column}"
            )
            .drop("dropped_at", "created_at")
        )
