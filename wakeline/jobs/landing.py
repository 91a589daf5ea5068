"""Land and export the change log in other formats. Exports write to a new folder and fail if it already exists."""

from pyspark.sql import DataFrame

from wakeline.files import escape_glob
from wakeline.operators.audit import flatten
from wakeline.operators.envelopes import (
    CHANGE_KEYS,
    RECORD_COLUMNS,
    parse_records,
    parse_row_changes,
)
from wakeline.operators.replay import compact
from wakeline.operators.snapshot import Snapshot
from wakeline.plans.staging import run_concurrently, materialize
from wakeline.sinks.set_aside import entries, quarantine_unless
from wakeline.sinks.table import store, store_by_source_table


def land_changes(records: DataFrame, output_path: str) -> DataFrame:
    """Write parsed row changes partitioned by source table, with their before and after images as maps."""
    columns = ["record_no", *CHANGE_KEYS, "commit_ms", "capture_ms", "before", "after"]
    return store_by_source_table(
        parse_row_changes(records).selectExpr(*columns), output_path, gather=False
    )


def split_by_kind(records: DataFrame, output_path: str) -> DataFrame:
    """Store the records unchanged in three outputs, ``kind=row_change``, ``schema_change`` and ``reject``."""
    return store(
        parse_records(records).selectExpr(*RECORD_COLUMNS, "reason", "kind"),
        output_path,
        ["kind"],
        gather=False,
    )


def export_snapshot(snapshot: Snapshot, output_path: str) -> DataFrame:
    """Write a snapshot as change records with JSON envelopes and return the written records."""
    records = snapshot.records()
    records.write.parquet(output_path)
    return records.sparkSession.read.schema(records.schema).parquet(
        escape_glob(output_path)
    )


def export_flat_changes(records: DataFrame, output_path: str) -> DataFrame:
    """Write keyed row changes to ``messages`` as flat JSON lines and quarantine all other records in ``set_aside``.

    Returns the flattened changes with their ``record_no``.
    """
    flagged_df = materialize(
        flatten(
            parse_records(records),
            "record_no",
            quarantine_unless("key_text IS NOT NULL"),
        )
    )
    valid_df = flagged_df.filter("set_aside IS NULL").drop("set_aside")
    run_concurrently(
        records.sparkSession,
        lambda: valid_df.drop("record_no").write.json(
            f"{output_path}/messages", ignoreNullFields=True
        ),
        lambda: entries(flagged_df).write.parquet(f"{output_path}/set_aside"),
    )
    return valid_df


def export_compacted_log(records: DataFrame, output_path: str) -> DataFrame:
    """Write a compacted log that replays to the same state, and return its records with their parsed fields."""
    compacted_df = materialize(compact(parse_row_changes(records)))
    compacted_df.selectExpr(*RECORD_COLUMNS).write.parquet(output_path)
    return compacted_df
