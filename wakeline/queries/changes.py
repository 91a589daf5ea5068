"""Queries that ingest, replay and validate the shop's change log."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.codec import format_for_display
from wakeline.functions.images import image_text
from wakeline.functions.positions import Position
from wakeline.functions.quoting import identifier, sql_literal
from wakeline.jobs import landing
from wakeline.jobs.change_publish import publish_changes
from wakeline.jobs.replicas import replicate
from wakeline.operators import envelopes, feed_checks, replay, transactions
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    SOURCE_ROW_KEYS,
    SOURCE_TABLE_KEYS,
)
from wakeline.operators.feed_checks import ForeignKey
from wakeline.operators.hierarchy import flatten_hierarchy
from wakeline.plans.staging import scratch_folder
from wakeline.queries.shop import (
    CARTS,
    DATABASE,
    PRODUCTS,
    USERS,
    Shop,
    run_until_caught_up,
)
from wakeline.sinks.table import store, store_by_source_table
from wakeline.sinks.topics import StoredTopics
from wakeline.streaming.change_feeds import ChangeDedup, ChangeStream

INCLUDED_DATABASES = ("shop", "shop_[0-9]+")
INCLUDED_TABLES = (r".*\.(sku|user)_info", r"shop\.cart_info")
START_AFTER_POSITION = Position(999_100)
RESTORE_POINT = Position(1_000_300)

FOREIGN_KEYS = (
    ForeignKey(CARTS, "sku_id", PRODUCTS),
    ForeignKey(CARTS, "user_id", USERS),
    ForeignKey("coupon_use", "user_id", USERS),
    ForeignKey(PRODUCTS, "brand_id", "brand"),
    ForeignKey(PRODUCTS, "category_id", "category"),
    ForeignKey("category", "parent_id", "category"),
)


def cdc_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the source tables as snapshot-read events in JSON envelopes and read them back."""
    records_df = landing.export_snapshot(
        Shop(spark, data_dir).snapshot(), scratch_folder(spark, "snapshot")
    )
    return envelopes.parse_row_changes(records_df).selectExpr(
        *SOURCE_ROW_KEYS, "op", f"{image_text('after')} AS after_text"
    )


def cdc_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the position, timestamps and row images of every delivered row change and land them by source table."""
    landed_df = landing.land_changes(
        Shop(spark, data_dir).change_log(), scratch_folder(spark, "changes")
    )
    image_exprs = (
        f"{image_text(image)} AS {image}_text" for image in ("before", "after")
    )
    return landed_df.selectExpr(
        "record_no",
        "op",
        *SOURCE_ROW_KEYS,
        *POSITION_COLUMNS,
        "commit_ms",
        "capture_ms",
        *image_exprs,
    )


def cdc_table_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter row changes to the included databases and tables."""
    records_df = envelopes.prefilter_captured(
        Shop(spark, data_dir).change_log(), INCLUDED_DATABASES, INCLUDED_TABLES
    )
    filtered_df = envelopes.filter_tables(
        envelopes.parse_row_changes(records_df), INCLUDED_DATABASES, INCLUDED_TABLES
    )
    return filtered_df.selectExpr("record_no", "op", *SOURCE_ROW_KEYS)


def cdc_drop_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row changes without deletes, as seen by an upsert-only consumer."""
    return envelopes.drop_deletes(Shop(spark, data_dir).changes()).selectExpr(
        "record_no", "op", *SOURCE_ROW_KEYS
    )


def cdc_change_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream changes from the included databases and tables into a table, starting after a log position."""
    job = ChangeStream(
        spark,
        scratch_folder(spark, "followed"),
        INCLUDED_DATABASES,
        INCLUDED_TABLES,
        START_AFTER_POSITION,
    )
    changes_df = run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))
    return changes_df.selectExpr(
        "record_no", "op", *SOURCE_TABLE_KEYS, *POSITION_COLUMNS
    )


def stream_change_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the change stream and count how many times each change was delivered."""
    job = ChangeDedup(spark, scratch_folder(spark, "distinct"))
    return run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))


def cdc_split_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split records into row changes, schema changes and rejects, and return each record's classification."""
    classified_df = landing.split_by_kind(
        Shop(spark, data_dir).change_log(), scratch_folder(spark, "split")
    )
    return classified_df.selectExpr("record_no", "kind", "reason")


def cdc_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine records that would crash a consumer and return them with their rejection reasons."""
    classified_df = landing.split_by_kind(
        Shop(spark, data_dir).change_log(), scratch_folder(spark, "split")
    )
    return envelopes.get_rejected_records(classified_df)


def cdc_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schema change history."""
    return envelopes.schema_changes(Shop(spark, data_dir).table("change_log"))


def cdc_tables_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct every captured table as of the restore point."""
    shop = Shop(spark, data_dir)
    restored_df = replay.tables_as_of(shop.snapshot(), shop.changes(), RESTORE_POINT)
    stored_df = store_by_source_table(restored_df, scratch_folder(spark, "restored"))
    return stored_df.selectExpr(
        *SOURCE_ROW_KEYS,
        f"{image_text('image')} AS image_text",
        "last_op",
        *POSITION_COLUMNS,
    )


def cdc_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the change log to the fewest records that replay to the same state."""
    compacted_df = landing.export_compacted_log(
        Shop(spark, data_dir).change_log(), scratch_folder(spark, "compacted")
    )
    return compacted_df.selectExpr(
        "record_no", *SOURCE_ROW_KEYS, "op", *POSITION_COLUMNS, "replaced_count"
    )


def cdc_net_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one net change per row and day, partitioned by commit day."""
    net_changes_df = replay.daily_net_changes(Shop(spark, data_dir).changes())
    return store(net_changes_df, scratch_folder(spark, "net-changes"), ["commit_day"])


def cdc_rollback_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the compensating changes that roll the database back to the restore point."""
    return replay.rollback_plan(Shop(spark, data_dir).changes(), RESTORE_POINT)


def cdc_continuity_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find row changes that indicate an earlier change is missing from the log."""
    shop = Shop(spark, data_dir)
    return feed_checks.find_continuity_breaks(shop.snapshot(), shop.changes())


def cdc_schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each captured table's fields, their JSON types and when they were observed."""
    return feed_checks.schema_profile(Shop(spark, data_dir).changes())


def cdc_late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how far out of order each table's changes arrive."""
    return feed_checks.summarize_late_arrivals(Shop(spark, data_dir).change_log())


def cdc_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find replicated rows whose foreign key references a deleted or missing parent row."""
    tables = sorted(
        {name for fk in FOREIGN_KEYS for name in (fk.table, fk.parent_table)}
    )
    history_df = Shop(spark, data_dir).whole_history(
        tables, [fk.field for fk in FOREIGN_KEYS]
    )
    return feed_checks.find_orphan_rows(history_df, FOREIGN_KEYS)


def cdc_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each source transaction's size, tables and number of missing changes."""
    return transactions.summarize_transactions(Shop(spark, data_dir).changes())


def cdc_replay_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups of row changes that can be replayed in parallel."""
    return transactions.replay_groups(Shop(spark, data_dir).changes())


def category_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the category hierarchy into roots and paths, flagging cycles and missing parents."""
    return flatten_hierarchy(
        Shop(spark, data_dir).changes_of(["category"], ["parent_id"]), "parent_id"
    )


def change_publish_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish changes that are not routed to a dimension, using one topic per table, and return the messages."""
    shop = Shop(spark, data_dir)
    topics = StoredTopics(spark, scratch_folder(spark, "topics"))
    publish_changes(shop.change_log(), shop.startup_routes(), DATABASE, topics)
    return topics.read().selectExpr(
        "bigint(headers['record_no']) AS record_no",
        "topic",
        "string(msg_key) AS message_key",
        "string(msg_value) AS message",
        "partition_no",
        "msg_offset",
    )


def schema_change_apply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all schema changes and return the typed replicas, unpivoted because their schemas differ."""
    shop = Shop(spark, data_dir)
    return _unpivot_replicas(shop, shop.change_log())


def schema_migration_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Like :func:`schema_change_apply`, followed by a migration that creates, renames, truncates and drops tables."""
    shop = Shop(spark, data_dir)
    return _unpivot_replicas(
        shop, shop.change_log().unionByName(shop.table("migration_log"))
    )


def _unpivot_replicas(shop: Shop, records_df: DataFrame) -> DataFrame:
    replicas = replicate(
        shop.snapshot(), records_df, scratch_folder(shop.spark, "replicas")
    )
    return reduce(
        DataFrame.unionByName,
        (_unpivot_replica(name, df) for name, df in replicas.items()),
    )


def _unpivot_replica(table: str, replica_df: DataFrame) -> DataFrame:
    column_structs = ", ".join(
        f"struct({ordinal}, {sql_literal(field.name)}, '{field.dataType.simpleString()}', "
        f"{format_for_display(identifier(field.name), field.dataType)})"
        for ordinal, field in enumerate(replica_df.schema.fields[1:], start=1)
    )
    array_type = "array<struct<column_no:int,column_name:string,column_type:string,value_text:string>>"
    return replica_df.selectExpr(
        f"{sql_literal(table)} AS table_name",
        "key_text",
        f"inline(CAST(array({column_structs}) AS {array_type}))",
    )
