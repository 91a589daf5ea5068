"""Schema evolution for typed replicas: table names and columns follow the source's DDL."""

from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructType

from wakeline.functions.codec import convert_type, decode, parse_integer
from wakeline.functions.ddl import (
    ColumnChange,
    ColumnType,
    TableChange,
    InvalidStatementError,
)
from wakeline.functions.positions import POSITION, Position
from wakeline.functions.quoting import identifier, sql_literal


class SchemaVersion(NamedTuple):
    """A table name, or a column name and type, valid from log position ``since`` (from the beginning if None)."""

    since: Position | None
    name: str
    column_type: ColumnType | None = None


class ColumnHistory(NamedTuple):
    """A column's history of renames and type changes. Rows that predate the column get ``default``."""

    eras: tuple[SchemaVersion, ...]
    default: str | None = None


class TableHistory(NamedTuple):
    """A table's rename history and current columns.

    If ``is_observed`` is set, the columns were inferred from change records, so DDL statements may override them.
    """

    eras: tuple[SchemaVersion, ...]
    columns: tuple[ColumnHistory, ...] = ()
    is_observed: bool = False

    @classmethod
    def from_the_beginning(
        cls, name: str, schema: StructType, is_observed: bool = False
    ) -> "TableHistory":
        columns = (
            ColumnHistory(
                (SchemaVersion(None, field.name, ColumnType(field.dataType)),)
            )
            for field in schema
        )
        return cls((SchemaVersion(None, name),), tuple(columns), is_observed)

    def owns(self) -> str:
        """Return a SQL predicate on ``table_name`` and ``seq`` matching only this table, even if a name is reused."""
        conditions = (
            f"table_name = {sql_literal(version.name)}"
            + (f" AND {POSITION} >= {version.since.sql()}" if version.since else "")
            + (f" AND {POSITION} < {next_version.since.sql()}" if next_version else "")
            for version, next_version in zip(
                self.eras, [*self.eras[1:], None], strict=True
            )
        )
        return f"({' OR '.join(conditions)})"

    def altered(self, change: ColumnChange, position: Position) -> "TableHistory":
        column, conflicting = self._find(change.old_name), self._find(change.new_name)
        if not self.is_observed and change.old_name and column is None:
            raise InvalidStatementError(f"no column {change.old_name}")
        if not self.is_observed and conflicting not in (None, column):
            raise InvalidStatementError(f"column {change.new_name} exists")
        column, updated = column or conflicting, None
        if change.new_name and column:
            version = SchemaVersion(
                position,
                change.new_name,
                change.column_type or column.eras[-1].column_type,
            )
            updated = column._replace(eras=(*column.eras, version))
        elif change.column_type:
            updated = ColumnHistory(
                (SchemaVersion(position, change.new_name, change.column_type),),
                change.default,
            )
        columns = [
            updated if col is column else col
            for col in self.columns
            if col is column or col is not conflicting
        ]
        return self._replace(
            columns=tuple(filter(None, columns if column else [*columns, updated]))
        )

    def _find(self, name: str | None) -> ColumnHistory | None:
        return next(
            (
                col
                for col in self.columns
                if name and col.eras[-1].name.lower() == name.lower()
            ),
            None,
        )


def apply_ddl_statement(
    tables: Mapping[str, TableHistory],
    changes: Iterable[TableChange],
    position: Position,
) -> dict[str, TableHistory]:
    """Return the tables by name after one DDL statement. As in the source, it applies atomically or raises."""
    tables = dict(tables)
    for old_name, new_name, column_changes, ignore_if_exists in changes:
        if new_name is None:
            tables.pop(old_name, None)
        elif new_name != old_name and new_name in tables:
            if not ignore_if_exists:
                raise InvalidStatementError(f"table {new_name} exists")
        elif old_name is not None and old_name not in tables:
            raise InvalidStatementError(f"no table {old_name}")
        else:
            table = tables.pop(old_name, TableHistory(()))
            if new_name != old_name:
                table = table._replace(
                    eras=(*table.eras, SchemaVersion(position, new_name))
                )
            for column_change in column_changes:
                table = table.altered(column_change, position)
            tables[new_name] = table
    return tables


def evolved_replica(latest_changes: DataFrame, history: TableHistory) -> DataFrame:
    """Project the latest change of each row in one table onto the table's current schema.

    Schema changes do not rewrite data. A row's latest image is decoded with the names and types valid at its log
    position, then converted through each later schema version, just as the source converted the stored row.
    """
    return latest_changes.selectExpr(
        "key_text", *map(_current_column_value, history.columns)
    )


def _current_column_value(column: ColumnHistory) -> str:
    value = sql_literal(column.default)
    value_type = StringType()
    for since, name, (data_type, is_digit_string, _) in column.eras:
        raw = f"after[{sql_literal(name)}]"
        decoded = (
            parse_integer(raw, data_type.simpleString())
            if is_digit_string
            else decode(raw, data_type)
        )
        converted = convert_type(value, value_type, data_type)
        value = (
            decoded
            if since is None
            else f"IF({POSITION} >= {since.sql()}, {decoded}, {converted})"
        )
        value_type = data_type
    return f"{value} AS {identifier(column.eras[-1].name)}"
