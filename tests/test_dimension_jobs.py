"""Tests for the data that the dimension jobs write to their stores."""

from collections import Counter
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest

from tests.brute_force import dimensions as expected
from tests.brute_force.data import DAY
from tests.helpers import (
    assert_same_rows,
    make_change_record,
    failing_commits,
    create_df,
    get_query_plan,
    records,
    collect_rows,
    schema_change,
)
from wakeline.functions.positions import Position
from wakeline.jobs import dimensions
from wakeline.operators.cells import changed_cells
from wakeline.operators.envelopes import parse_row_changes
from wakeline.operators.lifecycle import table_actions
from wakeline.operators.routing import config_changes
from wakeline.operators.snapshot import Snapshot
from wakeline.queries import dimensions as queries
from wakeline.queries.shop import Shop, columns
from wakeline.sinks.dimension_store import DimensionStore
from wakeline.sinks.table import Batch, Table
from wakeline.sources import layouts
from wakeline.streaming.dimension_sync import DimensionSync, LiveDimensionSync

ROUTE = dict(
    source_table="item",
    sink_table="items",
    sink_columns=None,
    sink_family=None,
    sink_row_key="id",
)
RETARGETED_ROUTE = ROUTE | {"sink_table": "goods"}


class SyncHarness:
    """Test harness that passes micro-batches directly to a dimension sync job."""

    def __init__(self, spark, target_dir, job_class, routes=(ROUTE,), **options):
        config = create_df(
            spark, [tuple(route.values()) for route in routes], layouts.ROUTE_CONFIG
        )
        self.spark = spark
        self.job = job_class(config, str(target_dir), namespace="ns", **options)
        self.batches = 0

    def feed(self, changes=(), config=()):
        for handler, log in (
            (self.job.apply_config, config),
            (self.job.apply, changes),
        ):
            if log:
                handler(
                    records(self.spark, log, first_number=100 * self.batches),
                    Batch("test", self.batches),
                )
                self.batches += 1

    def cells(self):
        return {
            (target, key, qualifier): value
            for target, key, _, qualifier, value in collect_rows(self.job.read())
            if qualifier != "id"
        }


def test_basic_sync_retains_deleted_rows_and_cells_missing_from_later_images(
    spark, tmp_path
):
    harness = SyncHarness(spark, tmp_path, DimensionSync)
    harness.feed(
        [
            make_change_record("u", 4, {"id": 1, "b": None}, file_no=1_000_000),
            make_change_record(
                "c", 900, {"id": 1, "a": "x", "b": "y"}, file_no=999_999
            ),
            make_change_record("d", 5, before={"id": 1}, file_no=1_000_000),
            make_change_record("c", 6, {"id": None, "a": "no key"}),
            make_change_record("c", 7, {"id": None}, table="unrouted"),
            schema_change(8, "ALTER TABLE item ADD c INT"),
            (None, None, '{"made up and cut off'),
        ]
    )
    assert harness.cells() == {
        ("ns:items", "1", "a"): "x",
        ("ns:items", "1", "b"): "null",
    }
    quarantined_df = harness.job.set_aside.read().select("record_no", "kind", "reason")
    assert_same_rows(
        quarantined_df,
        [
            (3, "keyless", "no_key"),
            (5, "schema_change", None),
            (6, "reject", "not_object"),
        ],
    )


def test_snapshot_loads_once_and_does_not_overwrite_log_changes(spark, tmp_path):
    harness = SyncHarness(spark, tmp_path, DimensionSync)
    harness.feed([make_change_record("u", 1, {"id": 1, "a": "logged"})])
    for value in ("first", "second"):
        harness.job.load_snapshot(
            Snapshot(
                "shop",
                {
                    "item": create_df(
                        spark, [(1, value), (2, value)], "id int, a string"
                    )
                },
            )
        )
    assert harness.cells() == {
        ("ns:items", "1", "a"): "logged",
        ("ns:items", "2", "a"): "first",
    }


def test_table_added_on_restart_is_snapshotted_once_with_ties_broken_by_table_name(
    spark, tmp_path
):
    def make_snapshot(version, **keys_by_table):
        tables = {
            name: create_df(
                spark, [(key, f"{name} {version}") for key in keys], "id int, a string"
            )
            for name, keys in keys_by_table.items()
        }
        return Snapshot("shop", tables)

    routes = [ROUTE, ROUTE | {"source_table": "article"}]
    for snapshot in (
        make_snapshot(1, item=[1]),
        make_snapshot(2, item=[1], article=[1, 2]),
        make_snapshot(3, item=[1], article=[2, 3]),
    ):
        harness = SyncHarness(spark, tmp_path, DimensionSync, routes)
        harness.job.load_snapshot(snapshot)
    assert harness.cells() == {
        ("ns:items", "1", "a"): "item 1",
        ("ns:items", "2", "a"): "article 2",
    }


def test_restart_snapshot_populates_recreated_target_and_overrides_only_earlier_changes(
    spark, tmp_path
):
    restart_position = Position(1, 20, -1)
    tag_route = ROUTE | {"source_table": "tag", "sink_table": "tags"}
    initial_harness = SyncHarness(spark, tmp_path, DimensionSync, [ROUTE, tag_route])
    initial_harness.job.load_snapshot(
        Snapshot(
            "shop", {"item": create_df(spark, [(9, "dropped")], "id int, a string")}
        )
    )
    harness = SyncHarness(
        spark,
        tmp_path,
        DimensionSync,
        [ROUTE, tag_route | {"sink_table": "labels"}],
        restarted_at=restart_position,
    )
    items_df = create_df(spark, [(1, "snapshot"), (2, "snapshot")], "id int, a string")
    harness.job.load_snapshot(
        Snapshot("shop", {"item": items_df}, position=restart_position)
    )
    log = [
        make_change_record("u", pos, {"id": pos - 18, "a": "log"}, table=table)
        for pos in (19, 20)
        for table in ("item", "tag")
    ]
    harness.feed(log, config=[make_change_record("u", 10, ROUTE, before=ROUTE)])
    cells_from_log = {
        (target, key, "a"): "log"
        for target, key in [("ns:items", "2"), ("ns:tags", "1"), ("ns:labels", "2")]
    }
    assert harness.cells() == cells_from_log | {("ns:items", "1", "a"): "snapshot"}


def test_row_lookup_pushes_down_target_and_key_block_filters(
    spark, tmp_path, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    store = DimensionStore(spark, str(tmp_path))
    cells = [
        (target, str(key), "info", "a", "x")
        for target in ("dw:a", "dw:b")
        for key in (1, 2**17)
    ]
    store.seed(create_df(spark, cells, layouts.CELLS))
    result_df = store.read(
        among=create_df(spark, [cells[3][:2]], "target_table string, row_key string")
    )
    plan = get_query_plan(result_df)
    assert (
        "EqualTo(block,2)" in plan
        and "= dw:b)" in plan.split("PartitionFilters: [")[1].split("]")[0]
    )
    assert_same_rows(result_df, cells[3:])


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", ["dim_resnapshot_job", "product_wide_job"])
def test_resnapshot_and_wide_table_jobs_match_brute_force(spark, sample, name):
    assert_same_rows(
        getattr(queries, name)(spark, sample.folder), getattr(expected, name)(sample)
    )


def test_late_older_change_does_not_restore_deleted_row(spark, tmp_path):
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    deleting_changes = [
        make_change_record("d", 10, before={"id": 1}),
        make_change_record("u", 11, {"id": 3, "a": "rekeyed"}, before={"id": 2}),
    ]
    harness.feed(
        [*deleting_changes, make_change_record("c", 12, {"id": 1, "b": "new life"})]
    )
    harness.job.store.compact()
    harness.feed(
        [
            make_change_record("c", 1, {"id": 1, "a": "old life"}),
            make_change_record("c", 2, {"id": 2, "a": "old key"}),
        ]
    )
    assert harness.cells() == {
        ("ns:items", "1", "b"): "new life",
        ("ns:items", "3", "a"): "rekeyed",
    }


def test_late_config_change_reroutes_previously_written_rows(spark, tmp_path):
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    harness.feed(
        [
            make_change_record("c", 5, {"id": 1, "a": "before"}),
            make_change_record("c", 10, {"id": 2, "a": "at"}),
        ]
    )
    harness.feed(config=[make_change_record("c", 10, RETARGETED_ROUTE)])
    assert harness.cells() == {
        ("ns:items", "1", "a"): "before",
        ("ns:goods", "2", "a"): "at",
    }


def test_rerouting_prunes_journal_partitions_to_affected_tables(
    spark, tmp_path, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    plans = []
    harness.feed(
        [
            make_change_record("c", 10, {"id": 1}),
            make_change_record("c", 11, {"id": 1}, table="other"),
        ]
    )
    with patch.object(
        harness.job.store,
        "rebuild",
        lambda targets, writes: plans.append(get_query_plan(writes)),
    ):
        harness.feed(config=[make_change_record("c", 10, RETARGETED_ROUTE)])
    assert "= item)" in plans[0].split("PartitionFilters: [")[1].split("]")[0]


@pytest.mark.parametrize("failing_table", ["journal", "cells"])
def test_config_change_between_failed_batch_and_retry_loses_no_data(
    spark, tmp_path, failing_table
):
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    harness.feed([make_change_record("c", 11, {"id": 1, "a": "x"})])
    batch_args = records(
        spark,
        [
            make_change_record("c", 5, {"id": 2, "a": "x"}),
            make_change_record("c", 12, {"id": 3, "a": "x"}),
        ],
    ), Batch("data")
    with failing_commits(failing_table, times=1), pytest.raises(OSError):
        harness.job.apply(*batch_args)
    harness.feed(config=[make_change_record("c", 10, RETARGETED_ROUTE)])
    harness.job.apply(*batch_args)
    assert harness.cells().keys() == {
        ("ns:goods", "1", "a"),
        ("ns:items", "2", "a"),
        ("ns:goods", "3", "a"),
    }


def test_backfill_populates_recreated_target_without_overriding_routed_changes(
    spark, tmp_path
):
    historical_changes = [
        make_change_record("c", key, {"id": key, "a": "old", "b": "old"})
        for key in (1, 2, 3)
    ]
    later_changes = [
        make_change_record("u", 10, {"id": 1, "a": "new"}),
        make_change_record("d", 11, before={"id": 2}),
    ]
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    harness.feed(
        historical_changes + later_changes,
        config=[make_change_record("u", 10, ROUTE, before=ROUTE)],
    )
    assert harness.cells() == {("ns:items", "1", "a"): "new"}
    dimensions.backfill(
        harness.job.store,
        parse_row_changes(records(spark, historical_changes + later_changes)),
        harness.job.routes.read(),
    )
    backfilled_cells = {
        ("ns:items", key, qualifier): "old" for key in "13" for qualifier in "ab"
    }
    assert harness.cells() == backfilled_cells | {("ns:items", "1", "a"): "new"}


def test_table_actions_create_preserve_truncate_and_drop_tables(spark, tmp_path):
    def make_route(sink_table):
        return ROUTE | {"sink_table": sink_table}

    store = DimensionStore(spark, str(tmp_path))
    cells = [
        (f"dw:{name}", "1", "info", "a", "x") for name in ("kept", "reset", "gone")
    ]
    store.seed(create_df(spark, cells, layouts.CELLS))
    log = [
        make_change_record("c", 1, make_route("kept")),
        make_change_record("c", 2, make_route("new")),
        make_change_record("u", 3, make_route("reset"), before=make_route("reset")),
        make_change_record("d", 4, before=make_route("gone")),
        make_change_record("d", 5, before=make_route("never there")),
    ]
    store.apply_actions(table_actions(config_changes(records(spark, log))))
    assert_same_rows(store.read(), [("dw:kept", "1", "info", "a", "x")])
    assert_same_rows(store.targets(), [("dw:kept",), ("dw:new",), ("dw:reset",)])
    assert Table(spark, f"{tmp_path}/cells").read().count() == 1


def test_merge_backlog_preserves_unaffected_cells_and_is_idempotent(
    spark, odd, tmp_path
):
    shop = Shop(spark, odd.folder)
    store = DimensionStore(spark, str(tmp_path))
    store.seed(shop.table("dim_store"))
    dimensions.merge_backlog(store, shop.changes(), shop.startup_routes())
    expected_cells = {
        row[:4]: row[4] for row in collect_rows(shop.table("dim_store"))
    } | expected.get_written_cells(odd)
    assert_same_rows(
        store.read(), [(*cell_key, value) for cell_key, value in expected_cells.items()]
    )
    assert dimensions.merge_backlog(
        store, shop.changes(), shop.startup_routes()
    ).isEmpty()


def test_changed_cells_excludes_stale_and_no_op_writes(spark):
    def make_writes_df(*rows):
        cells = [
            ("t", key, qualifier and "info", qualifier, value, seq)
            for key, qualifier, value, seq in rows
        ]
        return create_df(spark, cells, f"{layouts.CELLS}, seq int")

    existing_df = make_writes_df(
        *(
            ("1", qualifier, "old", 5)
            for qualifier in ("altered", "late", "nulled", "same")
        ),
        ("1", "still null", None, 5),
        ("erased", None, None, 5),
    )
    incoming_df = make_writes_df(
        *(("1", qualifier, "new", 6) for qualifier in ("added", "altered")),
        *(("1", qualifier, None, 6) for qualifier in ("nulled", "still null")),
        ("1", "late", "new", 4),
        ("1", "same", "old", 6),
        ("erased", "before", "new", 4),
        ("erased", "since", None, 6),
    )
    assert_same_rows(
        changed_cells(existing_df, incoming_df).select(
            "qualifier", "merge_action", "old_value", "new_value"
        ),
        [
            ("added", "insert", None, "new"),
            ("altered", "update", "old", "new"),
            ("nulled", "update", "old", None),
            ("since", "insert", None, None),
        ],
    )


def test_purge_removes_only_cells_of_stale_rows(spark, odd, tmp_path):
    shop = Shop(spark, odd.folder)
    cells_df = shop.table("dim_store")
    dimensions.purge_stale_rows(
        cells_df, shop.changes(), shop.startup_routes(), str(tmp_path)
    )
    stale_keys = {row[:2] for row in expected.dim_stale_rows(odd)}
    retained_cells = [
        row for row in collect_rows(cells_df) if row[:2] not in stale_keys
    ]
    assert len(retained_cells) < cells_df.count()
    assert_same_rows(Table(spark, str(tmp_path)).read(), retained_cells)


@pytest.mark.parametrize(
    "late_change, second_day", [("u", [("1", "b", True)]), ("d", [])]
)
def test_daily_snapshot_rerun_overwrites_only_the_requested_day(
    spark, tmp_path, late_change, second_day
):
    def write_snapshots(changes, days):
        parsed_df = parse_row_changes(records(spark, changes))
        return collect_rows(
            dimensions.write_daily_snapshots(
                parsed_df, days, columns("name string"), str(tmp_path)
            )
        )

    days = [date(1970, 1, day) for day in (1, 2, 3)]
    insert_record = make_change_record("c", 1, {"id": 1, "name": "a"})
    row_image = {"id": 1, "name": "b"}
    write_snapshots([insert_record], days)
    stored_rows = write_snapshots(
        [
            insert_record,
            make_change_record(
                late_change, 2, row_image, before=row_image, commit_ms=DAY
            ),
        ],
        days[1:2],
    )
    unchanged_rows = [(days[0], "1", "a", True), (days[2], "1", "a", False)]
    assert Counter(stored_rows) == Counter(
        unchanged_rows + [(days[1], *row) for row in second_day]
    )


@pytest.mark.parametrize("job_class", [DimensionSync, LiveDimensionSync])
def test_parsed_batch_is_read_back_in_partitions_of_bounded_size(
    spark, tmp_path, sql_settings, job_class
):
    # Use small files to simulate the row groups of a large file.
    sql_settings(
        {
            "spark.sql.files.maxRecordsPerFile": "50",
            "spark.sql.files.maxPartitionBytes": "64KB",
        }
    )
    harness = SyncHarness(spark, tmp_path, job_class)
    changes = [
        make_change_record("c", item_id, {"id": item_id, "name": f"item {item_id}"})
        for item_id in range(1, 401)
    ]
    original_take = harness.job.set_aside.take
    partition_sizes = []
    input_files = []

    def spy_on_take(df, batch):
        partition_sizes.extend(
            Counter(collect_rows(df.selectExpr("spark_partition_id()"))).values()
        )
        input_files.extend(
            Path(file.removeprefix("file://")) for file in df.inputFiles()
        )
        original_take(df, batch)

    with patch.object(harness.job.set_aside, "take", spy_on_take):
        harness.job.apply(records(spark, changes).coalesce(1), Batch("test"))
    assert sum(partition_sizes) == 400 and max(partition_sizes) <= 50
    assert input_files and not any(file.exists() for file in input_files)
    assert harness.cells() == {
        ("ns:items", str(item_id), "name"): f"item {item_id}"
        for item_id in range(1, 401)
    }


def test_journal_write_avoids_task_skew_for_high_volume_table(spark, tmp_path):
    harness = SyncHarness(spark, tmp_path, LiveDimensionSync)
    changes = [
        make_change_record("c", item_id, {"id": item_id, "name": f"item {item_id}"})
        for item_id in range(1, 401)
    ]
    harness.job.apply(records(spark, changes).coalesce(1).repartition(4), Batch("test"))
    # Each task writes one file per source table.
    file_names_df = (
        Table(spark, f"{tmp_path}/journal").read().selectExpr("input_file_name()")
    )
    assert list(Counter(collect_rows(file_names_df)).values()) == [100] * 4
    assert harness.cells() == {
        ("ns:items", str(item_id), "name"): f"item {item_id}"
        for item_id in range(1, 401)
    }
