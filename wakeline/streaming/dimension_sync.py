"""Jobs that keep dimension tables in sync with a source database."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, least

from wakeline.functions.images import IMAGE
from wakeline.functions.positions import POSITION_TYPE, Position
from wakeline.functions.quoting import is_in
from wakeline.operators.cells import (
    FOLLOW_CONFIG,
    WRITE_EVERYTHING,
    CellPolicy,
    to_cell_writes,
)
from wakeline.operators.envelopes import IS_ROW_CHANGE, is_captured, parse_records
from wakeline.operators.lifecycle import table_actions
from wakeline.operators.routing import (
    DEFAULT_NAMESPACE,
    attach_route,
    live_routes,
    routed_key,
    startup_routes,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached, collect_small, run_concurrently, staged
from wakeline.sinks.dimension_store import MAX_TARGETS, DimensionStore
from wakeline.sinks.keyed_tables import build_weighted_delta
from wakeline.sinks.set_aside import QuarantineTable, quarantine_unless
from wakeline.sinks.table import Batch, Table, safe_partition_value
from wakeline.streaming.config import ConfigLog
from wakeline.streaming.job import BatchHandler, StreamJob


class DimensionSync(StreamJob):
    """Routes changes using the startup config and upserts them into dimension tables.

    Reads two streams: the config log and the change log. The config log creates and drops target tables but
    does not affect routing; a new route requires a restart. ``databases`` and ``tables`` are lists of regular
    expressions that filter the changes. If ``restarted_at`` is set, the config applies from that log position
    onward, and late-arriving changes from before it still use the routes from previous runs.
    """

    def __init__(
        self,
        config: DataFrame,
        target: str,
        databases: Sequence[str] = (),
        tables: Sequence[str] = (),
        namespace: str = DEFAULT_NAMESPACE,
        policy: CellPolicy = WRITE_EVERYTHING,
        restarted_at: Position | None = None,
    ):
        self.spark = config.sparkSession
        self.namespace = namespace
        self.policy = policy
        self.store = DimensionStore(self.spark, target)
        self.set_aside = QuarantineTable(self.spark, f"{target}/set_aside")
        self.routes = Table(self.spark, f"{target}/routes")
        self._config_log = ConfigLog(self.spark, f"{target}/config_log")
        self._is_captured = is_captured(databases, tables)
        self._load_routes(
            _to_live_routes(startup_routes(config, namespace), restarted_at),
            restarted_at,
        )

    def handlers(self) -> list[BatchHandler]:
        return [self.apply_config, self.apply]

    def load_snapshot(self, snapshot: Snapshot) -> None:
        """Load the source tables as of the snapshot's log position. Each table is loaded only once."""
        loaded_markers = self.routes.properties.get("snapshots", [])
        if (pending := snapshot.without(loaded_markers)).tables:
            self._write(
                pending.changes(),
                Batch(f"snapshot of {', '.join(sorted(pending.markers))}"),
            )
            self.routes.set_properties(snapshots=loaded_markers + pending.markers)

    def apply_config(self, df: DataFrame, batch: Batch) -> None:
        """Process one batch of the config log."""
        with cached(self._config_log.take(df, batch)) as config_changes:
            self._follow_config(config_changes)

    def apply(self, df: DataFrame, batch: Batch) -> None:
        self._write(parse_records(df), batch)

    def read(self) -> DataFrame:
        return self.store.read()

    def _load_routes(self, routes: DataFrame, valid_from: Position | None) -> None:
        if valid_from is not None and self.routes.has_files():
            old_routes = self.routes.read().filter(
                f"valid_from IS NULL OR valid_from < {valid_from.sql()}"
            )
            routes = routes.unionByName(
                old_routes.withColumn(
                    "valid_to", least("valid_to", expr(valid_from.sql()))
                )
            )
        self.routes.replace(routes)

    def _follow_config(self, config_changes: DataFrame) -> None:
        self.store.apply_actions(table_actions(config_changes, self.namespace))

    def _write(self, parsed: DataFrame, batch: Batch) -> None:
        """Parse once for all tables by staging to Parquet, which allows column pruning and bounded input splits.

        Caching would store row images uncompressed, at many times the log's size, in partitions that cannot be split.
        """
        with staged(
            self._route(parsed).filter("route IS NOT NULL OR set_aside IS NOT NULL")
        ) as records:
            self._upsert(records, batch)

    def _route(self, parsed: DataFrame) -> DataFrame:
        """Return the captured changes with their ``route`` (null if unmatched), plus the records to quarantine."""
        filtered_records = parsed.filter(
            f"NOT ({IS_ROW_CHANGE}) OR {self._is_captured}"
        )
        is_ignored = (
            "route IS NULL"
            if self.policy.apply_deletes
            else "route IS NULL OR op = 'd'"
        )
        image_columns = ["before", "after"] if self.policy.apply_deletes else ["after"]
        return attach_route(
            filtered_records, self.routes.read(), how="left"
        ).selectExpr(
            "table_name",
            "op",
            "seq",
            *image_columns,
            f"{IS_ROW_CHANGE} AS is_change",
            "route",
            quarantine_unless(f"{is_ignored} OR {routed_key(IMAGE)} IS NOT NULL"),
        )

    def _upsert(self, records: DataFrame, batch: Batch) -> None:
        routed_changes = records.filter("is_change AND route IS NOT NULL")
        run_concurrently(
            self.spark,
            lambda: self.store.write(
                to_cell_writes(routed_changes, self.policy), batch
            ),
            lambda: self.set_aside.take(records, batch),
        )


class LiveDimensionSync(DimensionSync):
    """Syncs dimension tables with dynamic routing: each change uses the route in effect at its log position.

    A config change may arrive after the row changes it applies to. The job therefore keeps a journal of parsed
    changes, partitioned by source table, and replays it to rebuild the old and new targets of misrouted changes.
    The startup config is used only on the first run; after that, all route updates come from the config log.
    """

    def __init__(
        self,
        config: DataFrame,
        target: str,
        databases: Sequence[str] = (),
        tables: Sequence[str] = (),
        namespace: str = DEFAULT_NAMESPACE,
        policy: CellPolicy = FOLLOW_CONFIG,
    ):
        super().__init__(config, target, databases, tables, namespace, policy)
        # A batch can be skewed toward one table, so write from its input splits without repartitioning.
        self._journal = Table(
            self.spark, f"{target}/journal", partition_by=["source"], gather=False
        )

    def _load_routes(self, routes: DataFrame, valid_from: Position | None) -> None:
        self.routes.replace(routes, Batch("start-up"))

    def _follow_config(self, config_changes: DataFrame) -> None:
        old_routes = self.routes.read()
        initial_routes = old_routes.filter("valid_from IS NULL").select(
            "source_table", "route"
        )
        with cached(
            live_routes(initial_routes, config_changes, self.namespace)
        ) as new_routes:
            if self._journal.has_files():
                self._reroute(old_routes, new_routes)
            self.routes.replace(new_routes)
        super()._follow_config(config_changes)

    def _reroute(self, old_routes: DataFrame, new_routes: DataFrame) -> None:
        """Rebuild the targets of journaled changes whose route differs between ``old_routes`` and ``new_routes``."""
        first_file_no = _first_changed_file_no(old_routes, new_routes)
        if first_file_no is None:
            return
        recent_changes = self._journal.read().filter(f"seq.file_no >= {first_file_no}")
        routed_changes = attach_route(
            attach_route(recent_changes, old_routes, "left", "old"),
            new_routes,
            "left",
            "new",
        )
        affected_targets = (
            routed_changes.filter("NOT (old <=> new)")
            .selectExpr(
                "explode(array_compact(array(old.target_table, new.target_table))) AS target_table"
            )
            .distinct()
        )
        targets = [
            row.target_table
            for row in collect_small(affected_targets, MAX_TARGETS, "rerouted targets")
        ]
        if targets:
            routes = new_routes.filter(is_in("route.target_table", targets))
            history = self._journal.read(
                among=routes.selectExpr(
                    f"{safe_partition_value('source_table')} AS source"
                )
            )
            self.store.rebuild(
                targets, to_cell_writes(attach_route(history, routes), self.policy)
            )

    def _write(self, parsed: DataFrame, batch: Batch) -> None:
        with staged(self._route(parsed)) as records:
            # Commit the journal first: a rebuild after a failure must see every change written to the store.
            changes = records.filter("is_change").drop(
                "is_change", "route", "set_aside"
            )
            self._journal.append(
                changes.selectExpr(
                    "*", f"{safe_partition_value('table_name')} AS source"
                ),
                batch,
            )
            self._upsert(records, batch)


def _to_live_routes(routes: DataFrame, valid_from: Position | None) -> DataFrame:
    """Build a live route table whose routes apply from ``valid_from`` onward, or at all positions if it is None."""
    return routes.selectExpr(
        "*",
        f"CAST({valid_from.sql() if valid_from else 'NULL'} AS {POSITION_TYPE}) AS valid_from",
        f"CAST(NULL AS {POSITION_TYPE}) AS valid_to",
        "CAST(NULL AS STRING) AS set_by",
    )


def _first_changed_file_no(old_routes: DataFrame, new_routes: DataFrame) -> int | None:
    """Return the first log file number where a route starts or ends in only one of the two live route tables."""
    bounds_expr = "inline(array(struct(1 AS step, valid_from AS position), struct(-1 AS step, valid_to AS position)))"
    deltas = build_weighted_delta(old_routes, new_routes).selectExpr(
        "source_table", "route", "weight", bounds_expr
    )
    net_deltas = aggregate(
        deltas, ["source_table", "route", "position"], "sum(step * weight) AS balance"
    )
    return (
        net_deltas.filter("balance != 0").selectExpr("min(position.file_no)").first()[0]
    )
