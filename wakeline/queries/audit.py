"""Audit trail queries for the shop."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.positions import Position
from wakeline.functions.times import to_epoch_ms
from wakeline.jobs.landing import export_flat_changes
from wakeline.operators import audit
from wakeline.operators.envelopes import (
    POSITION_COLUMNS,
    parse_row_changes,
    prefilter_records,
)
from wakeline.plans.staging import scratch_folder
from wakeline.queries.shop import DATABASE, Shop, run_until_caught_up
from wakeline.sinks.audit_table import AuditKey, AuditTable
from wakeline.streaming.audit_log import AuditLog

RETENTION_CUTOFF = datetime(2025, 2, 28)
TRAIL_START = Position(1_000_300)


def audit_log_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the shop's change stream into the audit table and return the table."""
    shop = Shop(spark, data_dir)
    job = AuditLog(spark, scratch_folder(spark, "audit"), [DATABASE])
    return run_until_caught_up(
        job,
        shop.stream("change_log"),
        alongside=[lambda: job.table.seed(shop.table("audit_store"))],
    )


def audit_trail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new audit table that records each shop change after the start position exactly once."""
    job = AuditLog(
        spark,
        scratch_folder(spark, "audit"),
        [DATABASE],
        key=AuditKey.CHANGE,
        start=TRAIL_START,
    )
    detail_cols = (
        "id",
        "db_name",
        "log_before",
        "log_after",
        "t_name",
        "ts",
        "audit_day",
    )
    audit_df = run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))
    return audit_df.select(
        "table_name", "key_text", *POSITION_COLUMNS, "op", *detail_cols
    )


def cdc_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten every keyed change record into a message and export the messages as JSON lines."""
    flattened_df = export_flat_changes(
        Shop(spark, data_dir).change_log(), scratch_folder(spark, "flat")
    )
    audit_df = audit.to_audit_rows(flattened_df, "record_no")
    return audit_df.selectExpr(
        "record_no", "id", "op", "db_name", "t_name", "log_before", "log_after", "ts"
    )


def audit_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project every keyed insert, update and delete onto the audit schema, without merging."""
    return audit.edits_to_audit_rows(Shop(spark, data_dir).changes()).drop("seq")


def audit_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the change backlog of all databases into the audit table in one batch and return the table."""
    shop = Shop(spark, data_dir)
    table = _create_seeded_table(shop)
    table.upsert(audit.edits_to_audit_rows(shop.changes()))
    return table.read()


def audit_field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row, old value and new value for each field changed by an update."""
    return audit.field_changes(
        parse_row_changes(
            prefilter_records(Shop(spark, data_dir).change_log(), "op", ["u"])
        )
    )


def audit_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find colliding audit IDs that cause the upsert to overwrite history."""
    return audit.find_id_collisions(Shop(spark, data_dir).changes())


def audit_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expire audit rows older than the retention cutoff, vacuum their files and return the table."""
    table = _create_seeded_table(Shop(spark, data_dir))
    table.expire(to_epoch_ms(RETENTION_CUTOFF))
    table.vacuum()
    return table.read()


def _create_seeded_table(shop: Shop) -> AuditTable:
    table = AuditTable(shop.spark, scratch_folder(shop.spark, "audit"))
    table.seed(shop.table("audit_store"))
    return table
