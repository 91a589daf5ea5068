"""Run an ingestion job or one of the shop's queries.

RECORDS is a Parquet path or kafka://servers/topic-pattern. TOPICS is a Parquet path or kafka://servers.
TABLE is a Parquet path, jdbc:...#table or jdbc:...#table:key.
"""

import argparse
import inspect
import json
from argparse import ArgumentParser, Namespace
from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import replace
from datetime import datetime
from functools import partial
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.addresses import Addresses
from wakeline.functions.positions import SNAPSHOT_POSITION, Position
from wakeline.functions.text import escape_regex
from wakeline.functions.times import to_epoch_ms
from wakeline.jobs import dimensions
from wakeline.jobs.change_publish import TOPIC_PREFIX, publish_changes
from wakeline.jobs.logs import LogPublisher, load_logs_to_warehouse, split_log_tables
from wakeline.operators.cells import FOLLOW_CONFIG, WRITE_EVERYTHING
from wakeline.operators.envelopes import (
    SOURCE_ROW_KEYS,
    filter_tables,
    get_log_end_position,
    parse_row_changes,
)
from wakeline.operators.messages import end_offsets
from wakeline.operators.routing import (
    DEFAULT_NAMESPACE,
    config_changes,
    live_routes,
    startup_routes,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.queries.catalog import all_queries
from wakeline.sinks.audit_table import AuditKey
from wakeline.sinks.dimension_store import DimensionStore
from wakeline.sinks.table import Batch, Table
from wakeline.sources.log_folder import LogFolder
from wakeline.streaming.audit_log import AuditLog
from wakeline.streaming.change_feeds import ChangeDedup, ChangeStream, TableMirror
from wakeline.streaming.dimension_sync import DimensionSync, LiveDimensionSync
from wakeline.streaming.job import StreamJob, await_all
from wakeline.streaming.monitors import ChangeRates, TableSilences
from wakeline.streaming.topics import TopicArchive, TopicLoad


def dim_sync(inputs: Addresses, args: Namespace) -> None:
    """Load a database snapshot into dimension tables, then apply its change stream."""
    static_sync_factory = partial(
        DimensionSync, restarted_at=args.at and _get_snapshot_position(args)
    )
    job_class, policy = (
        (LiveDimensionSync, FOLLOW_CONFIG)
        if args.live
        else (static_sync_factory, WRITE_EVERYTHING)
    )
    overrides = {
        name: getattr(args, name) for name in ("select_columns", "apply_deletes")
    }
    policy = replace(
        policy,
        **{name: value for name, value in overrides.items() if value is not None},
    )
    job = job_class(
        inputs.table(args.config),
        args.target,
        args.databases,
        args.tables,
        args.namespace,
        policy,
    )
    if args.seed:
        job.store.seed(inputs.table(args.seed))
    for snapshot in _load_snapshots(inputs, args):
        job.load_snapshot(snapshot)
    _run_streaming_job(
        job,
        args,
        inputs.change_records(args.config_changes),
        inputs.change_records(args.changes),
    )


def backfill(inputs: Addresses, args: Namespace) -> None:
    """Backfill newly routed and recreated dimension tables with rows that predate their route."""
    required_columns = [*SOURCE_ROW_KEYS, "op", "seq", "after"]
    changes_df = parse_row_changes(inputs.change_records(args.changes, streaming=False))
    for snapshot in _load_snapshots(inputs, args):
        changes_df = snapshot.followed_by(changes_df, *required_columns)
    config_changes_df = config_changes(
        inputs.change_records(args.config_changes, streaming=False)
    )
    routes = live_routes(
        startup_routes(inputs.table(args.config), args.namespace),
        config_changes_df,
        args.namespace,
    )
    filtered_df = filter_tables(changes_df, args.databases, args.tables)
    dimensions.backfill(DimensionStore(inputs.spark, args.target), filtered_df, routes)


def audit_log(inputs: Addresses, args: Namespace) -> None:
    """Record every change in an audit table."""

    def get_start_position() -> Position | None:
        if args.after:
            return Position(*args.after)
        return (
            get_log_end_position(inputs.change_records(args.changes, streaming=False))
            if args.from_end
            else None
        )

    job = AuditLog(
        inputs.spark,
        args.target,
        args.databases,
        args.tables,
        args.audit_key,
        get_start_position,
    )
    if args.seed:
        job.table.seed(inputs.table(args.seed))
    _run_streaming_job(job, args, inputs.change_records(args.changes))


def audit_expire(inputs: Addresses, args: Namespace) -> None:
    """Expire old rows of an audit table, keeping the latest entry for each audited row."""
    AuditLog(inputs.spark, args.target, key=args.audit_key).table.expire(
        to_epoch_ms(args.before)
    )


def change_stream(inputs: Addresses, args: Namespace) -> None:
    """Append change records from the selected databases and tables to a table."""
    start_after = Position(*args.after) if args.after else None
    job = ChangeStream(
        inputs.spark, args.target, args.databases, args.tables, start_after
    )
    for snapshot in _load_snapshots(inputs, args):
        job.load_snapshot(snapshot)
    _run_streaming_job(job, args, inputs.change_records(args.changes))


def change_dedup(inputs: Addresses, args: Namespace) -> None:
    """Deduplicate an at-least-once change feed into a table."""
    _run_streaming_job(
        ChangeDedup(inputs.spark, args.target),
        args,
        inputs.change_records(args.changes),
    )


def change_rates(inputs: Addresses, args: Namespace) -> None:
    """Count each table's inserts, updates and deletes in sliding windows."""
    _run_streaming_job(
        ChangeRates(inputs.spark, args.target),
        args,
        inputs.change_records(args.changes),
    )


def table_silences(inputs: Addresses, args: Namespace) -> None:
    """Record an alert for each period of inactivity in a table's change feed."""
    _run_streaming_job(
        TableSilences(inputs.spark, args.target),
        args,
        inputs.change_records(args.changes),
    )


def mirror(inputs: Addresses, args: Namespace) -> None:
    """Maintain a typed replica of one source table, starting from its snapshot."""
    (database, table_name, address), key_columns = args.source, args.key.split(",")
    snapshot_df = inputs.table(address)
    job = TableMirror(
        inputs.spark, args.target, database, table_name, snapshot_df.schema
    )
    job.load_snapshot(snapshot_df, key_columns)
    _run_streaming_job(job, args, inputs.change_records(args.changes))


def change_publish(inputs: Addresses, args: Namespace) -> None:
    """Publish changes that are not routed to a dimension, using one topic per table."""
    records_df = inputs.change_records(args.changes, streaming=False)
    routes = startup_routes(inputs.table(args.config))
    publish_changes(
        records_df, routes, args.database, inputs.topics(args.topics), args.prefix
    )


def log_publish(inputs: Addresses, args: Namespace) -> None:
    """Publish the JSON lines of changed log files to a topic."""
    print(f"published {_build_publisher(inputs, args).run()} files")


def log_to_warehouse(inputs: Addresses, args: Namespace) -> None:
    """Publish changed log files to a topic, then load it into a deduplicated events table."""
    load_logs_to_warehouse(_build_publisher(inputs, args), args.target, args.checkpoint)


def log_split(inputs: Addresses, args: Namespace) -> None:
    """Split the events of a log folder into page, action and error tables."""
    split_log_tables(LogFolder(inputs.spark, args.logs).lines(), args.target)


def topic_load(inputs: Addresses, args: Namespace) -> None:
    """Load the JSON lines of a topic into a typed table."""
    job = TopicLoad(
        inputs.spark,
        args.target,
        args.topic,
        StructType.fromDDL(args.schema),
        _load_start_offsets(inputs, args),
    )
    _run_streaming_job(
        job, args, inputs.topics(args.topics).stream(escape_regex(args.topic))
    )


def topic_archive(inputs: Addresses, args: Namespace) -> None:
    """Archive the messages of a topic as text."""
    job = TopicArchive(inputs.spark, args.target, args.topic)
    _run_streaming_job(
        job, args, inputs.topics(args.topics).stream(escape_regex(args.topic))
    )


def query(inputs: Addresses, args: Namespace) -> None:
    """Run one of the shop's queries on a folder of Parquet tables."""
    result_df = all_queries()[args.name](inputs.spark, args.data)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_streaming_job(job: StreamJob, args: Namespace, *streams: DataFrame) -> None:
    if args.interval:
        await_all(
            job.start(*streams, checkpoint=args.checkpoint, interval=args.interval)
        )
    else:
        job.run(*streams, checkpoint=args.checkpoint)


def _load_snapshots(inputs: Addresses, args: Namespace) -> list[Snapshot]:
    tables_by_database = defaultdict(dict)
    for database, table_name, address in args.snapshot:
        tables_by_database[database][table_name] = inputs.table(address)
    primary_keys = {
        table_name: columns.split(",") for table_name, columns in args.primary_key
    }
    return [
        Snapshot(database, tables, primary_keys, _get_snapshot_position(args))
        for database, tables in tables_by_database.items()
    ]


def _get_snapshot_position(args: Namespace) -> Position:
    return (
        Position(*args.at, SNAPSHOT_POSITION.row_no) if args.at else SNAPSHOT_POSITION
    )


def _load_start_offsets(inputs: Addresses, args: Namespace) -> DataFrame | None:
    if args.start_offsets != "latest":
        return inputs.table(args.start_offsets) if args.start_offsets else None
    offsets_table = Table(inputs.spark, f"{args.target}/start_offsets")
    offsets_table.replace(
        end_offsets(inputs.topics(args.topics).read(escape_regex(args.topic))),
        Batch("first start"),
    )
    return offsets_table.read()


def _build_publisher(inputs: Addresses, args: Namespace) -> LogPublisher:
    publisher = LogPublisher(
        inputs.spark, args.logs, args.cursors, inputs.topics(args.topics), args.topic
    )
    if args.seed:
        publisher.cursors.seed(inputs.table(args.seed))
    return publisher


_BOOLEAN_FLAG = argparse.BooleanOptionalAction
_OPTIONS = {
    "changes": dict(metavar="RECORDS", required=True, help="the change log"),
    "config": dict(metavar="TABLE", required=True, help="the routing config"),
    "config-changes": dict(
        metavar="RECORDS", required=True, help="the change log of the routing config"
    ),
    "database": dict(required=True, help="the database to take"),
    "databases": dict(
        metavar="REGEX",
        nargs="*",
        default=[],
        help="the databases to take (default: all)",
    ),
    "tables": dict(
        metavar="REGEX",
        nargs="*",
        default=[],
        help="the database.table names to take (default: all)",
    ),
    "snapshot": dict(
        metavar=("DATABASE", "NAME", "TABLE"),
        nargs=3,
        action="append",
        default=[],
        help="load once",
    ),
    "at": dict(
        metavar=("FILE", "POS"),
        nargs=2,
        type=int,
        help="the log position of the snapshots and the config",
    ),
    "primary-key": dict(
        metavar=("NAME", "COLUMNS"),
        nargs=2,
        action="append",
        default=[],
        help="if it is not id",
    ),
    "source": dict(
        metavar=("DATABASE", "NAME", "TABLE"),
        nargs=3,
        required=True,
        help="the table to replicate",
    ),
    "key": dict(
        metavar="COLUMNS", default="id", help="its primary key (default: %(default)s)"
    ),
    "namespace": dict(
        default=DEFAULT_NAMESPACE,
        help="prefix of the dimension tables (default: %(default)s)",
    ),
    "live": dict(
        action="store_true",
        help="reroute without a restart, keep real nulls, and turn on the next two",
    ),
    "select-columns": dict(
        action=_BOOLEAN_FLAG,
        help="write only the configured columns, in the configured family",
    ),
    "apply-deletes": dict(action=_BOOLEAN_FLAG, help="erase deleted and rekeyed rows"),
    "seed": dict(
        metavar="TABLE",
        help="the cells, audit rows or cursors of an earlier system, taken over once",
    ),
    "after": dict(
        metavar=("FILE", "POS", "ROW"),
        nargs=3,
        type=int,
        help="the log position to start after",
    ),
    "from-end": dict(
        action="store_true",
        help="without --after, start where the log ends at the first run",
    ),
    "audit-key": dict(
        type=AuditKey,
        choices=AuditKey,
        default=AuditKey.ID,
        help="the rows' key (default: id)",
    ),
    "before": dict(
        metavar="TIME",
        type=datetime.fromisoformat,
        required=True,
        help="the cutoff, in UTC by default",
    ),
    "logs": dict(metavar="PATH", required=True, help="the folder of log files"),
    "cursors": dict(
        metavar="PATH", required=True, help="where the files' cursors are kept"
    ),
    "topics": dict(metavar="TOPICS", required=True, help="where the topics are"),
    "topic": dict(required=True, help="the topic's name"),
    "prefix": dict(
        default=TOPIC_PREFIX, help="prefix of the topic names (default: %(default)s)"
    ),
    "schema": dict(
        metavar="DDL",
        required=True,
        help="the table's columns, such as 'id bigint, day date'",
    ),
    "start-offsets": dict(
        metavar="TABLE",
        help="offsets by topic and partition, or 'latest' (default: earliest)",
    ),
    "target": dict(
        metavar="PATH", required=True, help="the folder for the job's tables"
    ),
    "checkpoint": dict(
        metavar="PATH",
        required=True,
        help="where the job keeps its progress for a restart",
    ),
    "interval": dict(
        help="keep running with a batch this often, such as '1 minute' (default: stop when caught up)"
    ),
    "data": dict(metavar="PATH", required=True, help="the folder of input tables"),
    "output": dict(
        metavar="PATH",
        help="a new folder for the result (default: print its first rows)",
    ),
}
_STREAM_OPTIONS = "target checkpoint interval"
_COMMANDS: dict[Callable[[Addresses, Namespace], None], str] = {
    dim_sync: "changes config config-changes databases tables snapshot at primary-key namespace live select-columns "
    f"apply-deletes seed {_STREAM_OPTIONS}",
    backfill: "changes config config-changes databases tables snapshot at primary-key namespace target",
    audit_log: f"changes databases tables audit-key after from-end seed {_STREAM_OPTIONS}",
    audit_expire: "target audit-key before",
    change_stream: f"changes databases tables snapshot at primary-key after {_STREAM_OPTIONS}",
    change_dedup: f"changes {_STREAM_OPTIONS}",
    change_rates: f"changes {_STREAM_OPTIONS}",
    table_silences: f"changes {_STREAM_OPTIONS}",
    mirror: f"changes source key {_STREAM_OPTIONS}",
    change_publish: "changes config database topics prefix",
    log_publish: "logs cursors seed topics topic",
    log_to_warehouse: "logs cursors seed topics topic target checkpoint",
    log_split: "logs target",
    topic_load: f"topics topic schema start-offsets {_STREAM_OPTIONS}",
    topic_archive: f"topics topic {_STREAM_OPTIONS}",
    query: "data output",
}


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="wakeline", description=__doc__)
    parser.add_argument(
        "--connections",
        metavar="FILE",
        type=lambda path: json.loads(Path(path).read_text()),
        default={},
        help='JSON with options and credentials for Spark\'s connectors: {"kafka": {...}, "jdbc": {...}}',
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for action, options in _COMMANDS.items():
        summary = inspect.getdoc(action)
        subparser = subparsers.add_parser(
            action.__name__.replace("_", "-"), help=summary, description=summary
        )
        subparser.set_defaults(action=action)
        if action is query:
            subparser.add_argument(
                "name",
                choices=all_queries(),
                metavar="NAME",
                help="one of: %(choices)s",
            )
        for name in options.split():
            subparser.add_argument(f"--{name}", **_OPTIONS[name])
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    spark = SparkSession.builder.appName(
        f"wakeline {args.action.__name__}"
    ).getOrCreate()
    args.action(
        Addresses(
            spark, args.connections.get("kafka", {}), args.connections.get("jdbc", {})
        ),
        args,
    )
