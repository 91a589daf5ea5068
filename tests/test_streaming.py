"""Streaming jobs reach the same result however their input is cut up, reordered and interrupted.

Each job gets the odd tables in three random portions and is restarted for each. While it works on the second,
every table's commit fails once, so the job has to resume from each state that a crash can leave.
"""

import os
import random
import time
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.brute_force import audit, carts, changes, dimensions, logs, monitoring
from tests.helpers import assert_same_rows, create_df, get_query_plan
from wakeline.files import Folder
from wakeline.operators.carts import Link
from wakeline.queries.audit import TRAIL_START
from wakeline.queries.changes import (
    START_AFTER_POSITION,
    INCLUDED_DATABASES,
    INCLUDED_TABLES,
)
from wakeline.queries.dimensions import (
    PRODUCT_JOINS,
    PRODUCT_KEYS,
    WIDE_PRODUCT_COLUMNS,
)
from wakeline.queries.shop import SYNCED_DATABASES, WINDOW_COLUMNS, Shop, columns
from wakeline.sinks.retry import Retry
from wakeline.sources.data_folder import DataFolder
from wakeline.streaming.audit_log import AuditLog
from wakeline.streaming.carts import CartAddUsers, CartLookup, CartOutcomes, CartTotals
from wakeline.streaming.change_feeds import ChangeDedup, ChangeStream, TableMirror
from wakeline.streaming.config import ConfigState
from wakeline.streaming.dimension_sync import DimensionSync, LiveDimensionSync
from wakeline.streaming.job import await_all
from wakeline.streaming.monitors import ChangeRates, TableSilences
from wakeline.streaming.topics import EventLoad, TopicArchive, TopicLoad
from wakeline.streaming.visits import ViewToCart, VisitSessions
from wakeline.streaming.wide_table import WideTable

CHANGES = "change_log"
CONFIG = "route_changes"
MESSAGES = "topic_messages"
CART = "shop", "cart_info"


def make_job_factory(job_class, *arguments):
    return lambda shop, target: job_class(shop.spark, target, *arguments)


def dimension_sync(shop, target):
    job = DimensionSync(shop.table("route_config"), target, SYNCED_DATABASES)
    job.store.seed(shop.table("dim_store"))
    job.load_snapshot(shop.snapshot())
    return job


def live_dimension_sync(shop, target):
    job = LiveDimensionSync(shop.table("route_config"), target, SYNCED_DATABASES)
    job.load_snapshot(shop.snapshot())
    return job


def audit_log(shop, target):
    job = AuditLog(shop.spark, target, ["shop"])
    job.table.seed(shop.table("audit_store"))
    return job


def cart_mirror(shop, target):
    job = TableMirror(
        shop.spark, target, *CART, shop.table("cart_info").drop("id").schema
    )
    job.load_snapshot(shop.table("cart_info"))
    return job


def cart_totals(shop, target):
    job = CartTotals(shop.spark, target, *CART)
    job.load_snapshot(shop.table("cart_info"))
    return job


def cart_lookup(shop, target):
    links = [
        Link(
            "sku",
            "sku_id",
            "dw:dim_sku",
            columns("sku_name string, brand_id bigint, category_id bigint"),
        ),
        Link("user", "user_id", "dw:dim_user", columns("user_level int")),
    ]
    return CartLookup(shop.table("dim_store"), target, *CART, links)


def wide_products(shop, target):
    job = WideTable(
        shop.spark,
        target,
        "shop",
        "sku_info",
        columns(WIDE_PRODUCT_COLUMNS),
        PRODUCT_KEYS,
        PRODUCT_JOINS,
    )
    job.load_snapshot(shop.table("sku_info"))
    return job


def topic_load(shop, target):
    return TopicLoad(
        shop.spark,
        target,
        "cart_window",
        columns(WINDOW_COLUMNS),
        shop.table("topic_offsets"),
        Retry(0),
    )


JOBS = [
    (dimensions.dim_sync_job, dimension_sync, [CONFIG, CHANGES]),
    (dimensions.dim_sync_live_job, live_dimension_sync, [CONFIG, CHANGES]),
    (dimensions.config_state, make_job_factory(ConfigState), [CONFIG]),
    (dimensions.wide_products, wide_products, [CHANGES]),
    (audit.audit_log_job, audit_log, [CHANGES]),
    (
        audit.audited_changes,
        make_job_factory(AuditLog, ["shop"], [], "change", TRAIL_START),
        [CHANGES],
    ),
    (
        changes.followed_records,
        make_job_factory(
            ChangeStream, INCLUDED_DATABASES, INCLUDED_TABLES, START_AFTER_POSITION
        ),
        [CHANGES],
    ),
    (changes.stream_change_dedup, make_job_factory(ChangeDedup), [CHANGES]),
    (monitoring.stream_change_rates, make_job_factory(ChangeRates), [CHANGES]),
    (monitoring.stream_table_silences, make_job_factory(TableSilences), [CHANGES]),
    (carts.cart_mirror, cart_mirror, [CHANGES]),
    (carts.stream_cart_totals, cart_totals, [CHANGES]),
    (carts.stream_cart_lookup, cart_lookup, [CHANGES]),
    (carts.stream_cart_add_users, make_job_factory(CartAddUsers, *CART), [CHANGES]),
    (carts.stream_cart_outcomes, make_job_factory(CartOutcomes, *CART), [CHANGES]),
    (
        carts.stream_view_to_cart,
        make_job_factory(ViewToCart, *CART, "app_log"),
        [MESSAGES, CHANGES],
    ),
    (logs.topic_read, make_job_factory(TopicArchive, "app_log"), [MESSAGES]),
    (logs.topic_load_job, topic_load, [MESSAGES]),
    (logs.topic_events, make_job_factory(EventLoad, "app_log"), [MESSAGES]),
    (
        logs.stream_visit_sessions,
        make_job_factory(VisitSessions, "app_log"),
        [MESSAGES],
    ),
]


def deliver_batch(data, name, inbox, portion, portions):
    table = pq.read_table(f"{data.folder}/{name}.parquet")
    order = random.Random(name).sample(range(len(table)), len(table))
    folder = inbox / f"{name}.parquet"
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(table.take(order[portion::portions]), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / f"{portion}.parquet")


@pytest.fixture(scope="module")
def workspace(tmp_path_factory):
    return tmp_path_factory.mktemp("streams")


@pytest.fixture(scope="module")
def outages():
    """Folders in which each table's next commit fails, with the tables that have had their failure."""
    failed_under = {}
    publish_text = Folder.publish_text

    def publish_or_fail(table, name, text):
        for folder, failed in list(failed_under.items()):
            if f"{folder}/" in table.path and table.path not in failed:
                failed.add(table.path)
                raise OSError("made-up storage failure")
        publish_text(table, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield failed_under


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "brute_force, make_job, inputs", JOBS, ids=[job[0].__name__ for job in JOBS]
)
def test_batches_restarts_and_failures_do_not_matter(
    spark, odd, outages, workspace, brute_force, make_job, inputs
):
    folder = workspace / brute_force.__name__
    failed = set()

    def restart():
        job = make_job(Shop(spark, odd.folder), str(folder / "target"))
        streams = [DataFolder(spark, folder / "inbox").stream(name) for name in inputs]
        return job.run(*streams, checkpoint=folder / "checkpoint")

    def catch_up(portion):
        for name in inputs:
            deliver_batch(odd, name, folder / "inbox", portion, portions=3)
        while True:
            failures = len(failed)
            try:
                return restart()
            except (OSError, StreamingQueryException):
                if len(failed) == failures:
                    raise

    catch_up(0)
    outages[folder] = failed
    catch_up(1)
    del outages[folder]
    assert failed
    assert_same_rows(catch_up(2), brute_force(odd))


def test_a_running_job_follows_both_its_streams_and_stops_as_a_whole(
    spark, odd, tmp_path
):
    job = live_dimension_sync(Shop(spark, odd.folder), f"{tmp_path}/target")
    inbox = DataFolder(spark, tmp_path)
    for name in (CONFIG, CHANGES):
        (tmp_path / f"{name}.parquet").mkdir()
    config, data = job.start(
        inbox.stream(CONFIG),
        inbox.stream(CHANGES),
        checkpoint=tmp_path,
        interval="1 second",
    )
    try:
        for name, query in ((CHANGES, data), (CONFIG, config)):
            deliver_batch(odd, name, tmp_path, portion=0, portions=1)
            query.processAllAvailable()
    finally:
        data.stop()
        await_all([config, data])
    assert not config.isActive
    assert_same_rows(job.read(), dimensions.dim_sync_live_job(odd))


def test_a_file_dated_a_month_back_is_taken_at_a_restart(spark, odd, tmp_path):
    for portion, age in enumerate([0, 30 * 86_400]):
        deliver_batch(odd, CHANGES, tmp_path, portion, portions=2)
        os.utime(
            tmp_path / f"{CHANGES}.parquet/{portion}.parquet", (time.time() - age,) * 2
        )
        job = ChangeDedup(spark, f"{tmp_path}/target")
        job.run(
            DataFolder(spark, tmp_path).stream(CHANGES),
            checkpoint=tmp_path / "checkpoint",
        )
    assert_same_rows(job.read(), changes.stream_change_dedup(odd))


@pytest.mark.parametrize(
    "make_job, inputs", [job[1:] for job in JOBS if MESSAGES in job[2]]
)
def test_the_choice_of_topic_reaches_the_scan(spark, odd, tmp_path, make_job, inputs):
    shop = Shop(spark, odd.folder)
    job = make_job(shop, f"{tmp_path}/target")
    with patch.object(
        job, "handlers", return_value=[lambda rows, batch: None] * len(inputs)
    ):
        queries = job.start(
            *map(shop.stream, inputs), checkpoint=tmp_path, interval="0 seconds"
        )
    try:
        queries[0].processAllAvailable()
        assert f"EqualTo(topic,{job.topic})" in get_query_plan(queries[0])
    finally:
        queries[0].stop()
        await_all(queries)


def test_the_cart_lookup_reads_only_the_key_blocks_of_its_batch(spark, odd, tmp_path):
    job = cart_lookup(Shop(spark, odd.folder), str(tmp_path))
    plan = get_query_plan(
        job.enrich(
            create_df(spark, [("1", str(3 * 2**16))], "sku_key string, user_key string")
        )
    )
    assert "EqualTo(_block,0)" in plan and "EqualTo(_block,3)" in plan
