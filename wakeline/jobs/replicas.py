"""Typed replicas of source tables with schema evolution."""

from collections.abc import Mapping
from functools import partial
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StringType, StructField, StructType

from wakeline.functions.ddl import (
    MAX_DECIMAL_DIGITS,
    TRUNCATE_PATTERN,
    InvalidStatementError,
    parse_table_changes,
)
from wakeline.functions.positions import (
    MIN_TIEBREAKER,
    LOG_STAGE,
    POSITION,
    Position,
    make_seq,
)
from wakeline.functions.quoting import sql_literal
from wakeline.operators.envelopes import SOURCE_ROW_KEYS, schema_changes, table_changes
from wakeline.operators.feed_checks import schema_profile
from wakeline.operators.replay import get_current_rows
from wakeline.operators.schema_evolution import (
    TableHistory,
    apply_ddl_statement,
    evolved_replica,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import collect_small, run_concurrently, staged
from wakeline.sinks.table import Table, store

MAX_FIELDS = 100_000


def replicate(
    snapshot: Snapshot, records: DataFrame, output_path: str
) -> dict[str, DataFrame]:
    """Write a typed replica of each table that is in the snapshot or referenced by a DDL statement in the log.

    Returns the tables that exist at the end of the log, keyed by final name. If a table has neither a snapshot nor a
    ``CREATE TABLE``, its initial schema is inferred from the changes before its first DDL statement. Statements that
    cannot be fully applied are quarantined in the ``set_aside`` table with a reason.
    """
    database = snapshot.database
    with staged(_get_ddl_statements(records, database)) as statements:
        tables, errors = _replay_ddl_statements(statements, snapshot, records)
        error_schema = pa.schema({"record_no": pa.int64(), "reason": pa.string()})
        error_table = pa.table([list(errors), list(errors.values())], error_schema)
        rejected_df = statements.join(
            records.sparkSession.createDataFrame(error_table), "record_no"
        )
        store(
            rejected_df.select("record_no", "file_no", "pos", "ddl", "reason"),
            f"{output_path}/set_aside",
        )

        table_names = sorted(
            {era.name for table in tables.values() for era in table.eras}
        )
        changes = snapshot.followed_by(
            table_changes(records, database, table_names),
            *SOURCE_ROW_KEYS,
            "op",
            "seq",
            "after",
        )
        last_truncates = aggregate(
            _apply_final_table_names(statements, tables),
            ["table_name"],
            "max(seq) AS emptied_at",
        )
        latest_df = lookup_join(
            get_current_rows(_apply_final_table_names(changes, tables), "after"),
            last_truncates,
            ["table_name"],
        )
        replicas = {
            name: Table(
                records.sparkSession, f"{output_path}/table-{quote(name, safe='')}"
            )
            for name in tables
        }
        with staged(
            latest_df.filter(
                "emptied_at IS NULL OR seq > emptied_at"
            ).sortWithinPartitions("table_name")
        ) as active_df:

            def write_replica(name: str) -> None:
                replicas[name].replace(
                    evolved_replica(
                        active_df.filter(f"table_name = {sql_literal(name)}"),
                        tables[name],
                    )
                )

            run_concurrently(
                records.sparkSession, *(partial(write_replica, name) for name in tables)
            )
    return {name: replica.read() for name, replica in replicas.items()}


def _get_ddl_statements(records: DataFrame, database: str) -> DataFrame:
    """Return a database's distinct DDL statements. ``table_name`` is the target of a ``TRUNCATE``, otherwise null."""
    ddl_df = schema_changes(records).filter(f"db_name = {sql_literal(database)}")
    db_expr, table_expr = (
        f"btrim(regexp_extract(ddl, {sql_literal(TRUNCATE_PATTERN)}, {group}), '`')"
        for group in (1, 2)
    )
    is_applicable = f"file_no IS NOT NULL AND pos IS NOT NULL AND {db_expr} IN ('', {sql_literal(database)})"
    return aggregate(
        ddl_df, ["file_no", "pos", "ddl"], "min(record_no) AS record_no"
    ).selectExpr(
        "*",
        f"IF({is_applicable}, nullif({table_expr}, ''), NULL) AS table_name",
        f"{make_seq(LOG_STAGE, 'file_no', 'pos', -1, MIN_TIEBREAKER)} AS seq",
    )


def _replay_ddl_statements(
    statements: DataFrame, snapshot: Snapshot, records: DataFrame
) -> tuple[dict[str, TableHistory], dict[int, str]]:
    """Replay the DDL and return the table histories and errors by record number. Only metadata reaches the driver."""
    parsed_statements, errors = [], {}
    for row in (
        statements.filter("table_name IS NULL")
        .orderBy("seq", "record_no")
        .toLocalIterator()
    ):
        try:
            if None in (row.file_no, row.pos, row.ddl):
                raise InvalidStatementError("no position or text")
            changes = parse_table_changes(row.ddl, snapshot.database)
            parsed_statements.append(
                (row.record_no, Position(row.file_no, row.pos, -1), changes)
            )
        except InvalidStatementError as error:
            errors[row.record_no] = str(error)

    # Map each table name to the position of its first alter or rename, or None if the log first creates or drops it.
    first_ddl_positions = dict.fromkeys(snapshot.tables)
    for _, position, changes in parsed_statements:
        for change in changes:
            first_ddl_positions.setdefault(
                change.old_name, change.new_name and position
            )
            first_ddl_positions.setdefault(change.new_name, None)
    first_truncates = aggregate(
        statements.filter("table_name IS NOT NULL"), ["table_name"], f"min({POSITION})"
    )
    first_ddl_positions = {
        name: Position(*position)
        for name, position in first_truncates.toLocalIterator()
    } | first_ddl_positions
    inference_cutoffs = {
        name: position
        for name, position in first_ddl_positions.items()
        if name and position
    }
    inferred_schemas = _infer_schemas(records, snapshot.database, inference_cutoffs)
    schemas = inferred_schemas | {
        name: table.schema for name, table in snapshot.tables.items()
    }
    tables = {
        name: TableHistory.from_the_beginning(name, schema, name in inferred_schemas)
        for name, schema in schemas.items()
    }

    for record_no, position, changes in parsed_statements:
        typed_columns = [
            column
            for change in changes
            for column in change.columns
            if column.column_type
        ]
        if oversized_columns := [
            column.new_name
            for column in typed_columns
            if column.column_type.is_too_wide
        ]:
            errors[record_no] = (
                f"over {MAX_DECIMAL_DIGITS} digits, so kept as text: {', '.join(oversized_columns)}"
            )
        try:
            tables = apply_ddl_statement(tables, changes, position)
        except InvalidStatementError as error:
            errors[record_no] = str(error)
    return tables, errors


def _apply_final_table_names(
    df: DataFrame, tables: Mapping[str, TableHistory]
) -> DataFrame:
    """Keep the rows that belong to one of ``tables`` and set ``table_name`` to that table's final name."""
    cases = " ".join(
        f"WHEN {table.owns()} THEN {sql_literal(name)}"
        for name, table in tables.items()
    )
    final_name = f"CASE {cases} END" if cases else sql_literal(None)
    return df.selectExpr("* EXCEPT (table_name)", f"{final_name} AS table_name").filter(
        "table_name IS NOT NULL"
    )


def _infer_schemas(
    records: DataFrame, database: str, cutoffs: dict[str, Position]
) -> dict[str, StructType]:
    if not cutoffs:
        return {}
    is_before_cutoff = " OR ".join(
        f"table_name = {sql_literal(name)} AND {POSITION} < {cutoff.sql()}"
        for name, cutoff in cutoffs.items()
    )
    profile = schema_profile(
        table_changes(records, database, list(cutoffs)).filter(is_before_cutoff)
    )
    fields_by_table = {name: {} for name in cutoffs}
    for stats in sorted(
        collect_small(profile, MAX_FIELDS, "fields"), key=lambda row: row.field_name
    ):
        is_integer = (
            stats.integer_count > 0 and stats.string_count + stats.other_count == 0
        )
        field = StructField(
            stats.field_name, LongType() if is_integer else StringType()
        )
        fields_by_table[stats.table_name].setdefault(stats.field_name.lower(), field)
    return {
        name: StructType(list(fields.values()))
        for name, fields in fields_by_table.items()
    }
