"""Constants, settings and shared inputs for the shop queries."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from wakeline.functions.positions import SNAPSHOT_POSITION, Position
from wakeline.operators import routing
from wakeline.operators.envelopes import (
    SOURCE_ROW_KEYS,
    deduplicate_changes,
    parse_row_changes,
    table_changes,
)
from wakeline.operators.log_files import parse_cursors
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.staging import scratch_folder
from wakeline.sources.data_folder import DataFolder
from wakeline.streaming.job import StreamJob

DATABASE = "shop"
# Matches the shop database and its numbered shards, but not test copies.
SYNCED_DATABASES = ("shop(_[0-9]+)?",)

PRODUCTS = "sku_info"
USERS = "user_info"
CARTS = "cart_info"
SNAPSHOT_TABLES = (PRODUCTS, USERS, CARTS)
PRODUCT_DIMENSION = "dw:dim_sku"
USER_DIMENSION = "dw:dim_user"

LOG_TOPIC, WINDOW_TOPIC = "app_log", "cart_window"
WINDOW_COLUMNS = "window_start timestamp, window_end timestamp, stat_date date, store_id bigint, user_count bigint"


def columns(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


class Shop(DataFolder):
    """Reads query inputs from the shop's data directory."""

    def changes(self) -> DataFrame:
        """Return row changes from all databases, including duplicate deliveries."""
        return parse_row_changes(self.change_log())

    def changes_of(self, tables: Sequence[str], fields: Sequence[str]) -> DataFrame:
        """Return row changes for ``tables`` in the shop database with the given fields, including duplicates."""
        return table_changes(self.change_log(), DATABASE, tables, fields)

    def routable_changes(self) -> DataFrame:
        """Return row changes for tables with a startup route. The prefilter may let a few others through."""
        return parse_row_changes(
            routing.prefilter_routed(self.change_log(), self.startup_routes())
        )

    def snapshot(
        self, *tables: str, position: Position = SNAPSHOT_POSITION
    ) -> Snapshot:
        return Snapshot(
            DATABASE, self.tables(*tables or SNAPSHOT_TABLES), position=position
        )

    def whole_history(self, tables: Sequence[str], fields: Sequence[str]) -> DataFrame:
        """Return the snapshot rows, where available, and the row changes for ``tables``."""
        snapshot = self.snapshot(*(name for name in tables if name in SNAPSHOT_TABLES))
        return snapshot.followed_by(
            self.changes_of(tables, fields), *SOURCE_ROW_KEYS, "op", "seq", "after"
        )

    def distinct_history(self, table: str, fields: Sequence[str]) -> DataFrame:
        """Return the snapshot rows and deduplicated changes for one table."""
        deduplicated_df = deduplicate_changes(
            self.changes_of([table], fields), "commit_ms", "after"
        )
        return self.snapshot(table).followed_by(
            deduplicated_df, "key_text", "op", "seq", "commit_ms", "after"
        )

    def startup_routes(self) -> DataFrame:
        return routing.startup_routes(self.table("route_config"))

    def config_changes(self) -> DataFrame:
        return routing.config_changes(self.table("route_changes"))

    def live_routes(self) -> DataFrame:
        return routing.live_routes(self.startup_routes(), self.config_changes())

    def cursors(self) -> DataFrame:
        return parse_cursors(self.table("log_cursors"))


def run_until_caught_up(job: StreamJob, *streams: DataFrame, **options) -> DataFrame:
    """Run a streaming job from a new checkpoint until it has caught up."""
    return job.run(
        *streams,
        checkpoint=scratch_folder(streams[0].sparkSession, "checkpoint"),
        **options
    )
