"""Convert existing source rows to snapshot-read changes, so the initial load and the log are processed alike."""

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructType

from wakeline.functions.codec import decode, encode_image, encode_struct
from wakeline.functions.images import key_text
from wakeline.functions.positions import (
    BEFORE_LOG_STAGE,
    LOG_STAGE,
    SNAPSHOT_POSITION,
    Position,
    make_seq,
)
from wakeline.functions.quoting import sql_literal

DEFAULT_KEY = ("id",)

_FIRST_RECORD_NO = -(2**62)
_KEEP_NULLS = "map('ignoreNullFields', 'false')"


@dataclass(frozen=True)
class Snapshot:
    """Tables of one database as of a log ``position``, by default before the start of the log.

    ``tables`` may be any DataFrames, such as partitioned JDBC reads. ``keys`` names the primary key columns
    of tables that are not keyed by ``id``. Capture the position before reading the tables: changes at or after it
    override the snapshot, and the snapshot overrides all earlier changes.
    """

    database: str
    tables: Mapping[str, DataFrame]
    keys: Mapping[str, Sequence[str]] = field(default_factory=dict)
    position: Position = SNAPSHOT_POSITION

    @property
    def markers(self) -> list[str]:
        """One marker per table, which a job can store to record that it has loaded that table's snapshot."""
        return [
            f"{self.database}.{name} at {self.position.file_no}:{self.position.pos}"
            for name in self.tables
        ]

    def without(self, markers: Collection[str]) -> "Snapshot":
        """Return a copy without the tables that ``markers`` records as already loaded."""
        marked_tables = zip(self.markers, self.tables.items(), strict=True)
        return replace(
            self,
            tables=dict(
                table for marker, table in marked_tables if marker not in markers
            ),
        )

    def changes(self, *columns: str) -> DataFrame:
        """Return every row as an ``r`` change with the given parsed-record columns (all of them by default).

        The rows sort before the logged changes at the same position, by table name and key. ``record_no`` is null,
        and ``commit_ms`` and ``capture_ms`` are 0.
        """
        table_dfs = []
        for name in self.tables:
            column_exprs = self._expressions(name)
            select_exprs = (
                f"{column_exprs[column]} AS {column}"
                for column in columns or column_exprs
            )
            table_dfs.append(self.tables[name].selectExpr(*select_exprs))
        return reduce(DataFrame.unionByName, table_dfs)

    def records(self) -> DataFrame:
        """Return every row as a change record with a JSON envelope and a ``record_no`` below any log record's."""
        return self.changes("topic", "record_key", "envelope").selectExpr(
            f"{_FIRST_RECORD_NO} + monotonically_increasing_id() AS record_no",
            "current_timestamp() AS received_at",
            "*",
        )

    def followed_by(self, changes: DataFrame, *columns: str) -> DataFrame:
        """Union the snapshot's changes with the logged ``changes``, selecting the given columns."""
        return self.changes(*columns).unionByName(changes.selectExpr(*columns))

    def _expressions(self, name: str) -> dict[str, str]:
        schema = self.tables[name].schema
        key_schema = StructType(
            [schema[column] for column in self.keys.get(name, DEFAULT_KEY)]
        )
        key_expr = key_text(encode_image(key_schema))
        database = sql_literal(self.database)
        table = sql_literal(name)
        position = self.position._replace(row_no=SNAPSHOT_POSITION.row_no)
        stage, file = (
            (BEFORE_LOG_STAGE, "")
            if position == SNAPSHOT_POSITION
            else (LOG_STAGE, f".{position.file_no:d}")
        )
        tiebreaker = f"coalesce({decode(key_expr, LongType())}, xxhash64({key_expr}))"
        source = (
            f"named_struct('db', {database}, 'table', {table}, 'snapshot', 'true', "
            f"'file', '{file}', 'pos', {position.pos:d}, 'row', 0, 'ts_ms', 0)"
        )
        envelope = (
            f"named_struct('before', {sql_literal(None)}, 'after', {encode_struct(schema)}, "
            f"'source', {source}, 'op', 'r', 'ts_ms', 0)"
        )
        return {
            "record_no": "CAST(NULL AS BIGINT)",
            "received_at": "CAST(NULL AS TIMESTAMP_LTZ)",
            "topic": sql_literal(f"snapshot.{self.database}.{name}"),
            "record_key": f"to_json({encode_struct(key_schema)}, {_KEEP_NULLS})",
            "envelope": f"to_json({envelope}, {_KEEP_NULLS})",
            "kind": "'row_change'",
            "reason": sql_literal(None),
            "op": "'r'",
            "db_name": database,
            "table_name": table,
            "key_text": key_expr,
            **{column: f"{value}L" for column, value in position._asdict().items()},
            "commit_ms": "0L",
            "capture_ms": "0L",
            "seq": make_seq(stage, *position, tiebreaker, snapshot_of=name),
            "before": "CAST(NULL AS MAP<STRING, STRING>)",
            "after": encode_image(schema),
        }
