"""Queries for the shop's routing config and dimension tables."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.images import image_text
from wakeline.functions.positions import Position
from wakeline.jobs import dimensions
from wakeline.operators import (
    cells,
    dimension_checks,
    history,
    lifecycle,
    routing,
    volume,
)
from wakeline.operators.envelopes import (
    SOURCE_ROW_KEYS,
    SOURCE_TABLE_KEYS,
    parse_records,
    parse_row_changes,
    prefilter_records,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.staging import run_concurrently, materialize, scratch_folder
from wakeline.queries.shop import (
    DATABASE,
    PRODUCT_DIMENSION,
    PRODUCTS,
    SYNCED_DATABASES,
    USER_DIMENSION,
    USERS,
    Shop,
    columns,
    run_until_caught_up,
)
from wakeline.sinks.dimension_store import DimensionStore
from wakeline.sinks.table import store
from wakeline.streaming.config import ConfigState
from wakeline.streaming.dimension_sync import DimensionSync, LiveDimensionSync
from wakeline.streaming.wide_table import Join, WideTable

PRODUCT_COLUMNS = (
    "sku_name string, price decimal(16,2), stock int, brand_id bigint, category_id bigint, is_sale int, "
    "create_time timestamp, operate_time timestamp"
)
TRACKED_PRODUCT_COLUMNS = "sku_name string, price decimal(16,2), brand_id bigint, category_id bigint, is_sale int"
DAILY_USER_COLUMNS = (
    "login_name string, nick_name string, user_level int, balance decimal(16,2)"
)
RESTART_POSITION = Position(1_000_700, 0, -1)

WIDE_PRODUCT_COLUMNS = "sku_name string, price decimal(16,2)"
PRODUCT_KEYS = {"brand_key": "brand_id", "category_key": "category_id"}
PRODUCT_JOINS = (
    Join("brand", "brand_key", {"brand_name": "brand_name"}),
    Join(
        "category", "category_key", {"category_name": "name", "parent_key": "parent_id"}
    ),
    Join("category", "parent_key", {"parent_name": "name"}),
)


def dim_sync_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync the dimension store from a snapshot and the full change stream, using the startup routes."""
    shop = Shop(spark, data_dir)
    job = DimensionSync(
        shop.table("route_config"),
        scratch_folder(spark, "dimensions"),
        SYNCED_DATABASES,
    )
    return _run_sync_job(
        job, shop, shop.snapshot(), lambda: job.store.seed(shop.table("dim_store"))
    )


def dim_sync_live_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a new dimension store with dynamic routing, selecting the configured columns and applying deletes."""
    shop = Shop(spark, data_dir)
    job = LiveDimensionSync(
        shop.table("route_config"),
        scratch_folder(spark, "dimensions"),
        SYNCED_DATABASES,
    )
    return _run_sync_job(job, shop, shop.snapshot())


def _run_sync_job(
    job: DimensionSync, shop: Shop, snapshot: Snapshot, *extra_loads: Callable[[], None]
) -> DataFrame:
    """Process the config log first to avoid writing to targets it drops. Other inputs can load in any order."""
    loads = [lambda: job.load_snapshot(snapshot), *extra_loads]
    return run_until_caught_up(
        job, shop.stream("route_changes"), shop.stream("change_log"), alongside=loads
    )


def dim_resnapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the sync with reloaded routes and a new snapshot, and return each stored cell with its origin."""
    shop = Shop(spark, data_dir)
    output_dir = scratch_folder(spark, "dimensions")
    config_df = shop.table("route_config")
    DimensionSync(config_df, output_dir, SYNCED_DATABASES).store.seed(
        shop.table("dim_store")
    )
    reloaded_config_df = routing.config_as_of(
        config_df, shop.config_changes(), RESTART_POSITION
    )
    restarted_job = DimensionSync(
        reloaded_config_df, output_dir, SYNCED_DATABASES, restarted_at=RESTART_POSITION
    )
    _run_sync_job(restarted_job, shop, shop.snapshot(position=RESTART_POSITION))
    return restarted_job.store.read_with_origins()


def product_wide_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Denormalize products with their brand, category and parent category names, applying the change stream."""
    shop = Shop(spark, data_dir)
    output_dir = scratch_folder(spark, "wide-products")
    job = WideTable(
        spark,
        output_dir,
        DATABASE,
        PRODUCTS,
        columns(WIDE_PRODUCT_COLUMNS),
        PRODUCT_KEYS,
        PRODUCT_JOINS,
    )
    job.load_snapshot(shop.table(PRODUCTS))
    return run_until_caught_up(job, shop.stream("change_log")).select(
        "key_text",
        "sku_name",
        "price",
        "brand_key",
        "brand_name",
        "category_key",
        "category_name",
        "parent_name",
    )


def config_bootstrap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the routing config to one startup route per source table."""
    return routing.deduplicate_config(Shop(spark, data_dir).table("route_config"))


def config_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reduce each config change to its operation and the relevant row image."""
    cleaned_df = routing.clean_config_changes(Shop(spark, data_dir).config_changes())
    return cleaned_df.selectExpr(
        "* EXCEPT (image)", f"{image_text('image')} AS image_text"
    )


def config_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the active config rows at the end of the config stream."""
    job = ConfigState(spark, scratch_folder(spark, "config"))
    return run_until_caught_up(job, Shop(spark, data_dir).stream("route_changes"))


def config_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each startup route against the changes it would receive."""
    shop = Shop(spark, data_dir)
    return dimension_checks.validate_routes(
        shop.startup_routes(), shop.routable_changes()
    )


def dim_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the config log's table creates and drops, and report the cells removed by each."""
    shop = Shop(spark, data_dir)
    actions_df = materialize(lifecycle.table_actions(shop.config_changes()))
    _seeded_store(shop).apply_actions(actions_df)
    return lifecycle.action_report(actions_df, shop.table("dim_store"))


def dim_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target table, row key and cell count of each change that produces a write."""
    shop = Shop(spark, data_dir)
    return routing.route_writes(
        shop.routable_changes(), shop.startup_routes()
    ).selectExpr(
        "record_no",
        *SOURCE_TABLE_KEYS,
        *cells.DIMENSION_ROW_KEYS,
        "IF(row_key IS NULL, 0L, size(after)) AS cell_count",
    )


def dim_row_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row key, key field and source primary key of each change that produces a write."""
    shop = Shop(spark, data_dir)
    return routing.route_writes(
        shop.routable_changes(), shop.startup_routes()
    ).selectExpr(
        "record_no",
        "target_table",
        "route.sink_row_key AS key_field",
        "row_key",
        "key_text",
    )


def dim_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells written by each change, without merging."""
    shop = Shop(spark, data_dir)
    routed_df = routing.attach_route(shop.routable_changes(), shop.startup_routes())
    writes_df = cells.to_row_writes(routed_df, cells.WRITE_EVERYTHING, "record_no")
    return cells.to_cells(writes_df).selectExpr(
        "record_no", *cells.CELL_KEYS, "cell_value"
    )


def dim_route_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each change's route as of its log position with the startup route of a job that never restarted."""
    shop = Shop(spark, data_dir)
    live_routes = shop.live_routes()
    changes_df = parse_row_changes(
        routing.prefilter_routed(shop.change_log(), live_routes)
    )
    return routing.compare_routing(changes_df, live_routes, shop.startup_routes())


def dim_select_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells for each route's configured columns, in its configured column family."""
    shop = Shop(spark, data_dir)
    routed_df = routing.attach_route(shop.routable_changes(), shop.startup_routes())
    return cells.writes_to_cells(
        cells.to_cell_writes(routed_df, cells.CellPolicy(select_columns=True))
    )


def dim_route_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill newly routed and recreated targets with pre-existing source rows and return the cells."""
    shop = Shop(spark, data_dir)
    dim_store = DimensionStore(spark, scratch_folder(spark, "dimensions"))
    changes_df = shop.snapshot().followed_by(
        shop.changes(), *SOURCE_ROW_KEYS, "op", "seq", "after"
    )
    dimensions.backfill(dim_store, changes_df, shop.live_routes())
    return dim_store.read()


def dim_sync_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the records the sync writes, ignores or rejects, per arrival day and table."""
    shop = Shop(spark, data_dir)
    return dimension_checks.build_sync_report(
        parse_records(shop.change_log()), shop.startup_routes(), SYNCED_DATABASES
    )


def dim_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change log into the stored dimensions and return only the cells that changed."""
    shop = Shop(spark, data_dir)
    dim_store, writes_df = run_concurrently(
        spark,
        lambda: _seeded_store(shop),
        lambda: dimensions.build_backlog_writes(
            shop.routable_changes(), shop.startup_routes()
        ),
    )
    return dim_store.revise(writes_df)


def dim_stale_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Purge and return the dimension rows whose source row was deleted or rekeyed."""
    shop = Shop(spark, data_dir)
    changes_df = shop.routable_changes()
    routes = shop.startup_routes()
    return dimensions.purge_stale_rows(
        shop.table("dim_store"), changes_df, routes, scratch_folder(spark, "purged")
    )


def dim_key_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dimension rows that are overwritten by multiple source rows."""
    shop = Shop(spark, data_dir)
    return dimension_checks.find_key_collisions(
        shop.routable_changes(), shop.startup_routes()
    )


def dim_key_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group row keys connected by renames and return each group with its latest key."""
    shop = Shop(spark, data_dir)
    routes = shop.startup_routes()
    updates_df = prefilter_records(shop.change_log(), "op", ["u"])
    return dimension_checks.key_lineage(
        parse_row_changes(routing.prefilter_routed(updates_df, routes)), routes
    )


def dim_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return mismatches between the stored product and user dimensions and their source tables."""
    shop = Shop(spark, data_dir)
    stored_df = shop.table("dim_store")
    product_diff_df = dimension_checks.reconcile(
        shop.table(PRODUCTS), stored_df, PRODUCT_DIMENSION
    )
    return product_diff_df.unionByName(
        dimension_checks.reconcile(shop.table(USERS), stored_df, USER_DIMENSION)
    )


def dim_wide_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the product dimension into a typed wide table."""
    wide_df = cells.to_wide_table(
        Shop(spark, data_dir).table("dim_store"),
        PRODUCT_DIMENSION,
        columns(PRODUCT_COLUMNS),
    )
    return store(wide_df, scratch_folder(spark, "products"))


def dim_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 product history, with a validity interval for each version."""
    tracked_schema = columns(TRACKED_PRODUCT_COLUMNS)
    versions_df = history.versions(
        Shop(spark, data_dir).distinct_history(PRODUCTS, tracked_schema.names),
        tracked_schema,
    )
    return store(versions_df, scratch_folder(spark, "product-history"))


def dim_daily_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a full end-of-day snapshot of the user table for each day with a commit to any table."""
    shop = Shop(spark, data_dir)
    schema = columns(DAILY_USER_COLUMNS)
    days = volume.commit_days(shop.changes())
    output_dir = scratch_folder(spark, "daily-users")
    return dimensions.write_daily_snapshots(
        shop.distinct_history(USERS, schema.names), days, schema, output_dir
    )


def _seeded_store(shop: Shop) -> DimensionStore:
    dim_store = DimensionStore(shop.spark, scratch_folder(shop.spark, "dimensions"))
    dim_store.seed(shop.table("dim_store"))
    return dim_store
