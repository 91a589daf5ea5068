"""Incrementally maintain a denormalized table as its main table and lookup tables change."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions.codec import select_typed
from wakeline.functions.images import key_bucket
from wakeline.functions.positions import SEQ_TYPE
from wakeline.functions.quoting import identifier, is_in, sql_literal
from wakeline.operators.envelopes import filter_keyed_changes, table_changes
from wakeline.operators.snapshot import DEFAULT_KEY, Snapshot
from wakeline.plans.joins import lookup_join
from wakeline.plans.staging import cached
from wakeline.sinks.keyed_tables import LatestTable, ResultTable
from wakeline.sinks.table import Batch
from wakeline.streaming.job import StreamJob

_ROW_KEY_COLUMNS = ["key_text", "block"]


class Join(NamedTuple):
    """A lookup join to ``table`` on the string foreign key ``key``. ``texts`` maps output columns to lookup fields."""

    table: str
    key: str
    texts: Mapping[str, str]


class WideTable(StreamJob):
    """Maintains one denormalized row per non-deleted row of ``table``.

    Each row contains the ``typed_schema`` fields, the ``text_columns`` (a mapping of output column to source field),
    and the columns added by ``joins``. A join may use a column from an earlier join, and yields nulls if the lookup
    row is missing or deleted.

    Each batch first updates the latest state of each source row, then rebuilds the wide rows that changed or that
    reference a changed row, so either side of a join can arrive first.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        database: str,
        table: str,
        typed_schema: StructType,
        text_columns: Mapping[str, str],
        joins: Sequence[Join],
    ):
        self.database, self.table_name = database, table
        self.typed = typed_schema
        self.texts = text_columns
        self.joins = joins
        all_text_columns = {
            **text_columns,
            **{column: field for join in joins for column, field in join.texts.items()},
        }
        self._fields = [*typed_schema.names, *all_text_columns.values()]
        self.states = LatestTable(
            spark,
            f"{target}/states",
            f"table_name string, key_text string, block bigint, seq {SEQ_TYPE}, image map<string,string>",
            ["table_name", *_ROW_KEY_COLUMNS],
            order="seq",
            partition_by=["table_name"],
            cluster_by=["block"],
            gather=False,
        )
        columns = [
            "key_text string, block bigint",
            typed_schema.toDDL(),
            *(f"{identifier(name)} string" for name in all_text_columns),
        ]
        self.table = ResultTable(
            spark,
            f"{target}/rows",
            ", ".join(columns),
            _ROW_KEY_COLUMNS,
            cluster_by=["block"],
        )

    def load_snapshot(
        self, df: DataFrame, key_columns: Sequence[str] = DEFAULT_KEY
    ) -> None:
        """Load an initial snapshot of the main table that precedes the change log. Subsequent calls are no-ops."""
        snapshot = Snapshot(
            self.database, {self.table_name: df}, {self.table_name: key_columns}
        )
        self._take(
            snapshot.changes("table_name", "key_text", "seq", "op", "after"),
            Batch("snapshot"),
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        tables = sorted({self.table_name, *(join.table for join in self.joins)})
        self._take(table_changes(df, self.database, tables, self._fields), batch)

    def read(self) -> DataFrame:
        return self.table.current().drop("block")

    def _take(self, changes: DataFrame, batch: Batch) -> None:
        if self.table.has_taken(batch):
            return
        # Keep deletes as tombstones (log position, null image) so a late-arriving older change cannot restore the row.
        image_expr = f"IF(op = 'd', NULL, map_filter(after, (name, value) -> {is_in('name', self._fields)})) AS image"
        states = filter_keyed_changes(changes).selectExpr(
            "table_name",
            "key_text",
            f"{key_bucket('key_text')} AS block",
            "seq",
            image_expr,
        )
        with cached(self.states.fold(states)) as changed_rows:
            self.states.append(changed_rows, batch)
            with cached(self._affected_by(changed_rows)) as affected_keys:
                self.table.upsert(
                    self._joined(affected_keys), batch, remove=affected_keys
                )

    def _affected_by(self, changed_rows: DataFrame) -> DataFrame:
        affected_keys = changed_rows.filter(_table_filter(self.table_name)).select(
            *_ROW_KEY_COLUMNS
        )
        if self.table.has_files():
            for join in self.joins:
                join_keys = changed_rows.filter(_table_filter(join.table)).selectExpr(
                    f"key_text AS {identifier(join.key)}"
                )
                affected_keys = affected_keys.unionByName(
                    self.table.versions(among=join_keys).select(*_ROW_KEY_COLUMNS)
                )
        return affected_keys.distinct()

    def _joined(self, keys: DataFrame) -> DataFrame:
        main_states = self.states.read(
            among=keys.selectExpr(
                f"{sql_literal(self.table_name)} AS table_name", *_ROW_KEY_COLUMNS
            )
        )
        wide_rows = select_typed(
            main_states.filter("image IS NOT NULL"),
            "image",
            self.typed,
            *_ROW_KEY_COLUMNS,
            *_text_column_exprs(self.texts),
        )
        wide_rows = wide_rows.select(
            *_ROW_KEY_COLUMNS, *map(identifier, [*self.typed.names, *self.texts])
        )
        for join in self.joins:
            lookup_states = self.states.read().filter(
                f"{_table_filter(join.table)} AND image IS NOT NULL"
            )
            lookup_rows = lookup_states.selectExpr(
                f"key_text AS {identifier(join.key)}", *_text_column_exprs(join.texts)
            )
            wide_rows = lookup_join(wide_rows, lookup_rows, [join.key])
        return wide_rows


def _table_filter(table: str) -> str:
    return f"table_name = {sql_literal(table)}"


def _text_column_exprs(text_columns: Mapping[str, str]) -> list[str]:
    return [
        f"image[{sql_literal(field)}] AS {identifier(column)}"
        for column, field in text_columns.items()
    ]
