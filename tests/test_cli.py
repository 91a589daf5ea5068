"""End-to-end tests for the CLI commands on Parquet inputs."""

from unittest.mock import patch

import pytest

from tests.brute_force import audit, carts, changes, dimensions, logs, monitoring
from tests.helpers import (
    assert_same_rows,
    make_change_record,
    create_df,
    records,
    write_log_file,
)
from wakeline.cli import main
from wakeline.queries.shop import SNAPSHOT_TABLES, WINDOW_COLUMNS
from wakeline.sinks.dimension_store import DimensionStore
from wakeline.sinks.table import Table
from wakeline.sinks.topics import StoredTopics
from wakeline.sources import layouts
from wakeline.streaming.audit_log import AuditLog
from wakeline.streaming.change_feeds import ChangeDedup, TableMirror
from wakeline.streaming.monitors import ChangeRates, TableSilences


@pytest.fixture
def run(spark, sample, tmp_path):
    """Return a CLI runner that expands ``@name`` to a sample table path and ``~name`` to a temporary path."""

    def expand_placeholder(arg):
        paths_by_prefix = {
            "@": f"{sample.folder}/{arg[1:]}.parquet",
            "~": f"{tmp_path}/{arg[1:]}",
        }
        return paths_by_prefix.get(arg[0], arg)

    return lambda command, *extra_args: main(
        [*map(expand_placeholder, command.split()), *extra_args]
    )


def test_dim_sync_is_idempotent(spark, sample, tmp_path, run):
    snapshot_args = " ".join(
        f"--snapshot shop {name} @{name}" for name in SNAPSHOT_TABLES
    )
    for _ in range(2):
        run(
            "dim-sync --changes @change_log --config @route_config --config-changes @route_changes --seed @dim_store "
            f"--databases shop shop_[0-9]+ {snapshot_args} --target ~target --checkpoint ~checkpoint"
        )
    assert_same_rows(
        DimensionStore(spark, f"{tmp_path}/target").read(),
        dimensions.dim_sync_job(sample),
    )


def test_audit_log_and_expiry(spark, sample, tmp_path, run):
    run(
        "audit-log --changes @change_log --databases shop --seed @audit_store --target ~target --checkpoint ~progress"
    )
    job = AuditLog(spark, f"{tmp_path}/target")
    expected_rows = audit.audit_log_job(sample)
    assert_same_rows(job.read(), expected_rows)
    run("audit-expire --target ~target --before 2025-02-28")
    assert_same_rows(
        job.read(), audit.apply_retention([row[:7] for row in expected_rows])
    )


def test_audit_log_from_end_uses_end_position_of_first_run(spark, tmp_path, run):
    for run_index, positions in enumerate([(1, 5), (3, 6, 7)]):
        log_df = records(
            spark,
            [make_change_record("u", pos, {"id": 1}) for pos in positions],
            first_number=10 * run_index,
        )
        log_df.write.mode("append").parquet(f"{tmp_path}/log")
        run(
            "audit-log --changes ~log --from-end --audit-key change --target ~target --checkpoint ~progress"
        )
    assert_same_rows(
        AuditLog(spark, f"{tmp_path}/target", key="change").read().select("pos"),
        [(6,), (7,)],
    )


def test_audit_log_keeps_running_with_trigger_interval(spark, tmp_path, run):
    def process_batches_and_stop(queries):
        (query,) = queries
        try:
            for pos in (1, 5, 6):
                log_df = records(
                    spark, [make_change_record("u", pos, {"id": 1})], first_number=pos
                )
                log_df.write.mode("append").parquet(f"{tmp_path}/log")
                query.processAllAvailable()
        finally:
            query.stop()

    (tmp_path / "log").mkdir()
    with patch("wakeline.cli.await_all", process_batches_and_stop):
        run(
            "audit-log --changes ~log --audit-key change --target ~t --checkpoint ~progress --interval",
            "1 second",
        )
    assert_same_rows(
        AuditLog(spark, f"{tmp_path}/t", key="change").read().select("pos"),
        [(1,), (5,), (6,)],
    )


def test_backfill(spark, sample, tmp_path, run):
    snapshot_args = " ".join(
        f"--snapshot shop {name} @{name}" for name in SNAPSHOT_TABLES
    )
    run(
        f"backfill --changes @change_log --config @route_config --config-changes @route_changes {snapshot_args} --target ~t"
    )
    assert_same_rows(
        DimensionStore(spark, f"{tmp_path}/t").read(),
        dimensions.dim_route_backfill(sample),
    )


def test_topic_load_and_archive(spark, sample, tmp_path, run):
    source_args = "--topics @topic_messages --topic"
    run(
        f"topic-load {source_args} cart_window --start-offsets @topic_offsets --target ~load --checkpoint ~a --schema",
        WINDOW_COLUMNS,
    )
    run(f"topic-archive {source_args} app_log --target ~archive --checkpoint ~b")
    assert_same_rows(
        Table(spark, f"{tmp_path}/load/rows").read().drop("offset_block"),
        logs.topic_load_job(sample),
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/archive").read().drop("offset_block"),
        logs.topic_read(sample),
    )


def test_log_commands(spark, tmp_path, run):
    write_log_file(
        tmp_path / "logs",
        "a.log",
        '{"event_id":"e","ts":1,"common":{"device_id":"d"},"page":{}}',
        1,
    )
    source_args = "--logs ~logs --cursors ~cursors --topics ~topics --topic events"
    run(f"log-publish {source_args}")
    run(f"log-to-warehouse {source_args} --target ~warehouse --checkpoint ~checkpoint")
    run("log-split --logs ~logs --target ~split")
    assert StoredTopics(spark, f"{tmp_path}/topics").read().count() == 1
    assert_same_rows(
        Table(spark, f"{tmp_path}/warehouse/events").read().select("event_id"), [("e",)]
    )
    assert_same_rows(
        Table(spark, f"{tmp_path}/split/tables").read().select("event_id", "kind"),
        [("e", "page")],
    )


def test_change_stream_with_snapshot_and_start_position(spark, sample, tmp_path, run):
    run(
        "change-stream --changes @change_log --tables shop.sku_info --snapshot shop sku_info @sku_info "
        "--after 999500 0 0 --target ~target --checkpoint ~checkpoint"
    )
    streamed_changes = sample.snapshot + [
        change for change in sample.changes if change.position > (999_500, 0, 0)
    ]
    expected_rows = [
        (change.op, change.key, change.position[0])
        for change in streamed_changes
        if change.is_of("sku_info")
    ]
    assert_same_rows(
        Table(spark, f"{tmp_path}/target").read().select("op", "key_text", "file_no"),
        expected_rows,
    )


def test_topic_load_resolves_latest_offsets_on_first_run_only(spark, tmp_path, run):
    topics = StoredTopics(spark, f"{tmp_path}/topics")
    command = "topic-load --topics ~topics --topic t --start-offsets latest --target ~t --checkpoint ~checkpoint"
    for offset in (1, 2):
        topics.load(
            create_df(
                spark,
                [("t", 0, offset, None, None, b'{"n":%d}' % offset)],
                layouts.MESSAGES,
            )
        )
        run(command, "--schema", "n int")
    assert_same_rows(Table(spark, f"{tmp_path}/t/rows").read().select("n"), [(2,)])


@pytest.mark.parametrize(
    "command, job_class, brute_force",
    [
        ("change-dedup", ChangeDedup, changes.stream_change_dedup),
        ("change-rates", ChangeRates, monitoring.stream_change_rates),
        ("table-silences", TableSilences, monitoring.stream_table_silences),
    ],
)
def test_change_stream_commands_match_brute_force(
    spark, sample, tmp_path, run, command, job_class, brute_force
):
    run(f"{command} --changes @change_log --target ~target --checkpoint ~checkpoint")
    assert_same_rows(job_class(spark, f"{tmp_path}/target").read(), brute_force(sample))


def test_mirror(spark, sample, tmp_path, run):
    run(
        "mirror --changes @change_log --source shop cart_info @cart_info --target ~target --checkpoint ~checkpoint"
    )
    schema = spark.read.parquet(f"{sample.folder}/cart_info.parquet").schema
    replica_df = TableMirror(
        spark, f"{tmp_path}/target", "shop", "cart_info", schema
    ).read()
    assert_same_rows(replica_df.drop("id"), carts.cart_mirror(sample))


def test_change_publish(spark, tmp_path, run):
    run(
        "change-publish --changes @change_log --config @route_config --database shop --topics ~topics --prefix raw."
    )
    assert (
        not StoredTopics(spark, f"{tmp_path}/topics").read(r"raw\.cart_info").isEmpty()
    )


def test_query(spark, sample, tmp_path, run):
    run("query config_bootstrap --output ~result --data", sample.folder)
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/result"), dimensions.config_bootstrap(sample)
    )
    with pytest.raises(SystemExit):
        run("query no_such_query --data", sample.folder)
