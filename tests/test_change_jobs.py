"""Tests for the output of the change log jobs."""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal
from unittest.mock import patch

from tests.brute_force import audit as expected_audit
from tests.brute_force import changes as expected
from tests.brute_force.data import DAY, Change, get_live_rows, classify_record, group_by
from tests.brute_force.dimensions import startup_routes
from tests.helpers import (
    assert_same_rows,
    make_change_record,
    create_df,
    get_query_plan,
    records,
    collect_rows,
    schema_change,
)
from wakeline.functions.times import to_epoch_ms
from wakeline.jobs import landing
from wakeline.jobs.change_publish import publish_changes
from wakeline.jobs.replicas import replicate
from wakeline.operators.envelopes import (
    filter_tables,
    parse_row_changes,
    prefilter_captured,
)
from wakeline.operators.snapshot import Snapshot
from wakeline.queries import changes
from wakeline.queries.shop import Shop
from wakeline.sinks.audit_table import AuditKey, AuditTable
from wakeline.sinks.table import Batch, Table
from wakeline.sinks.topics import StoredTopics
from wakeline.streaming.audit_log import AuditLog


def test_landed_changes_are_partitioned_by_table_and_queryable_by_field(
    spark, tmp_path
):
    log = [
        make_change_record("c", 1, {"id": 1, "name": "青"}),
        make_change_record("c", 2, {"id": 2}, table="other"),
    ]
    landed_df = landing.land_changes(records(spark, log), str(tmp_path))
    assert {folder.name for folder in tmp_path.glob("source=*")} == {
        "source=shop.item",
        "source=shop.other",
    }
    assert_same_rows(
        landed_df.selectExpr("table_name", "after['name']"),
        [("item", "青"), ("other", None)],
    )


def test_prefilter_keeps_matching_changes_regardless_of_json_escapes_and_whitespace(
    spark,
):
    def replace_in_envelope(record, old, new):
        return *record[:2], record[2].replace(old, new)

    item_record = make_change_record("c", 1, {"id": 1})
    matching = [
        item_record,
        make_change_record(
            "c", 2, {"id": 2, "db": "other", "table": "other", 'a"table': "other"}
        ),
        *(
            make_change_record("c", 3, {"id": 3}, table=name)
            for name in ('it"em', "it\\em", "it青em")
        ),
        replace_in_envelope(item_record, '"table"', r'"t\u0061ble"'),
        replace_in_envelope(item_record, '"shop"', r'"sh\u006Fp"'),
        replace_in_envelope(item_record, '"db": ', '"db"\n:\t'),
    ]
    non_matching = [
        make_change_record("c", 4, {"id": 4}, table="items"),
        make_change_record("c", 5, {"id": 5}, database="shop_test"),
        (None,) * 3,
    ]
    patterns = ["shop(_[0-9]+)?"], [r"^.*\.it.?em$"]
    prefiltered_df = prefilter_captured(
        records(spark, matching + non_matching), *patterns
    )
    for result_df in (
        prefiltered_df,
        filter_tables(parse_row_changes(prefiltered_df), *patterns),
    ):
        assert_same_rows(result_df.select("record_no"), zip(range(len(matching))))


def test_split_by_kind_preserves_every_record(spark, odd, tmp_path):
    log_df = Shop(spark, odd.folder).change_log()
    assert_same_rows(
        landing.split_by_kind(log_df, str(tmp_path)).select(*log_df.columns),
        collect_rows(log_df),
    )
    assert {folder.name for folder in tmp_path.glob("kind=*")} == {
        "kind=row_change",
        "kind=schema_change",
        "kind=reject",
    }


def test_snapshot_envelopes_preserve_types_and_null_fields(spark, tmp_path):
    stock_df = create_df(
        spark,
        [(2, "x", Decimal("1.28"), None)],
        "b int, a string, price decimal(16,2), note string",
    )
    snapshot = Snapshot("shop", {"stock": stock_df}, keys={"stock": ["b", "a"]})
    (record,) = (
        landing.export_snapshot(snapshot, str(tmp_path / "out")).toArrow().to_pylist()
    )
    parsed = classify_record(record)
    assert (parsed.op, parsed.row, parsed.position) == (
        "r",
        ("shop", "stock", "x,2"),
        (0, 0, -1),
    )
    assert parsed.document["after"] == {"b": 2, "a": "x", "price": "AIA=", "note": None}


def test_flat_export_omits_null_fields_and_quarantines_keyless_changes(spark, tmp_path):
    log = [
        make_change_record(
            "c", 1, {"id": 7, "b": None}, commit_ms=1000, key={"b": 2, "a": 1}
        ),
        make_change_record("c", 2, {"id": None}),
    ]
    landing.export_flat_changes(records(spark, log), str(tmp_path))
    (line,) = collect_rows(spark.read.text(f"{tmp_path}/messages"))
    source_fields = {"database": "shop", "tableName": "item"}
    assert json.loads(*line) == {
        "id": "1,2_1000",
        "op": "CREATE",
        **source_fields,
        "after": "{b=null, id=7}",
        "ts": "1000",
    }
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/set_aside").select("envelope", "kind"),
        [(log[1][2], "keyless")],
    )


def test_incremental_compaction_matches_full_compaction(spark, odd, tmp_path):
    log_df = Shop(spark, odd.folder).change_log()
    landing.export_compacted_log(
        log_df.filter("record_no % 2 = 0"), f"{tmp_path}/first"
    )
    combined_df = spark.read.parquet(f"{tmp_path}/first").unionByName(
        log_df.filter("record_no % 2 != 0")
    )
    landing.export_compacted_log(combined_df, f"{tmp_path}/second")
    expected_record_nos = {row[0] for row in expected.cdc_compact(odd)}
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/second"),
        [row for row in collect_rows(log_df) if row[0] in expected_record_nos],
    )


def get_unrouted_changes(dataset):
    return [
        change
        for change in dataset.distinct
        if change.db == "shop" and change.table not in startup_routes(dataset)
    ]


def test_published_changes_are_partitioned_by_key_with_offsets_in_log_order(spark, odd):
    published = {
        row[0]: row
        for row in collect_rows(changes.change_publish_job(spark, odd.folder))
    }
    ordered_rows = [
        published.pop(change.number) for change in get_unrouted_changes(odd)
    ]
    assert not published
    expected_messages = [
        (change.number, f"ods_{change.table}", change.key, change.record["envelope"])
        for change in get_unrouted_changes(odd)
    ]
    assert [row[:4] for row in ordered_rows] == expected_messages
    assert all(
        len({row[4] for row in rows}) == 1
        for rows in group_by(ordered_rows, lambda row: row[1:3]).values()
    )
    for (_, partition), rows in group_by(
        ordered_rows, lambda row: (row[1], row[4])
    ).items():
        assert 0 <= partition < 12 and [row[5] for row in rows] == list(
            range(len(rows))
        )


def test_overlapping_runs_publish_each_change_once_with_contiguous_offsets(
    spark, odd, tmp_path
):
    shop = Shop(spark, odd.folder)
    topics = StoredTopics(spark, str(tmp_path))
    for predicate in ("record_no % 2 = 0", "true", "true"):
        publish_changes(
            shop.change_log().filter(predicate), shop.startup_routes(), "shop", topics
        )
    messages = collect_rows(topics.read().select("topic", "partition_no", "msg_offset"))
    assert len(messages) == len(get_unrouted_changes(odd))
    for rows in group_by(messages, lambda row: row[:2]).values():
        assert sorted(row[2] for row in rows) == list(range(len(rows)))


def test_publish_deduplication_scans_only_the_input_log_file_range(
    spark, odd, tmp_path, sql_settings
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    topics = StoredTopics(spark, str(tmp_path))
    plans = []
    log_df = records(
        spark,
        [make_change_record("c", 1, {"id": 1}, file_no=file_no) for file_no in (7, 9)],
    )
    with patch.object(
        topics,
        "publish",
        lambda messages, order: plans.append(get_query_plan(messages)),
    ):
        publish_changes(
            log_df, Shop(spark, odd.folder).startup_routes(), "shop", topics
        )
    assert "GreaterThanOrEqual(segment,7), LessThanOrEqual(segment,9)" in plans[0]


def test_audit_log_quarantines_unusable_records(spark, odd, tmp_path):
    job = AuditLog(spark, str(tmp_path), ["shop"], [r"shop\.cart_info"])
    job.apply(Shop(spark, odd.folder).change_log(), Batch("test"))
    expected_quarantined = [
        (record["record_no"],)
        for record, parsed in odd.records
        if not isinstance(parsed, Change)
        or (parsed.is_of("cart_info") and parsed.op != "r" and parsed.key is None)
    ]
    assert_same_rows(job.set_aside.read().select("record_no"), expected_quarantined)


def test_retention_is_idempotent_and_does_not_rewrite_recent_partitions(
    spark, sample, tmp_path
):
    table = AuditTable(spark, str(tmp_path))
    cutoff_ms = to_epoch_ms(datetime(2025, 2, 28))
    table.seed(Shop(spark, sample.folder).table("audit_store"))
    recent_files = {
        file
        for file in table.read().inputFiles()
        if file.split("day=")[1] >= "2025-02-28"
    }
    table.expire(cutoff_ms)
    remaining_files = set(table.read().inputFiles())
    table.expire(cutoff_ms)
    assert recent_files and recent_files <= remaining_files == set(
        table.read().inputFiles()
    )
    retained_rows = expected_audit.audit_retention(sample)
    assert len(retained_rows) < len(sample.table("audit_store"))
    assert_same_rows(table.read(), retained_rows)
    assert table.vacuum() == [] and spark.read.parquet(str(tmp_path)).count() == len(
        retained_rows
    )
    single_day_df = table.read([date(2025, 3, 1)]).filter("audit_day IS NOT NULL")
    assert_same_rows(
        single_day_df, [row for row in retained_rows if row[7] == date(2025, 3, 1)]
    )


def test_expiring_a_change_does_not_restore_its_earlier_delivery(spark, tmp_path):
    job = AuditLog(spark, str(tmp_path), key=AuditKey.CHANGE)
    for batch_id, (pos, day) in enumerate([(1, 9), (1, 2), (2, 8)]):
        job.apply(
            records(
                spark,
                [make_change_record("c", pos, {"id": 1}, commit_ms=day * DAY)],
                batch_id,
            ),
            Batch("test", batch_id),
        )
    job.table.expire(5 * DAY)
    assert_same_rows(job.read().select("pos"), [(2,)])


def test_replicas_apply_table_ddl_and_quarantine_unsupported_statements(
    spark, tmp_path
):
    def make_insert_step(table, key, **fields):
        return lambda pos: make_change_record(
            "c", pos, {"id": key, **fields}, table=table
        )

    def make_ddl_step(ddl):
        return lambda pos: schema_change(pos, ddl)

    unsupported_ddl = [
        "ALTER TABLE item CHANGE id",
        "ALTER TABLE item ADD x INT, DROP y",
        "RENAME TABLE item TO feed",
        "GRANT x",
    ]
    steps = [
        make_ddl_step("CREATE TABLE feed (id BIGINT, PRIMARY KEY (id))"),
        make_insert_step("feed", 1),
        make_ddl_step("/* nightly */ truncate `shop`.`feed`"),
        make_insert_step("feed", 2),
        make_ddl_step("create table next (id bigint, offer decimal(30, 2))"),
        make_insert_step("next", 3),
        make_ddl_step("RENAME TABLE feed TO old, next TO feed"),
        *[make_ddl_step("TRUNCATE TABLE feed")] * 2000,
        make_insert_step("feed", 4, offer="/wAAAAAAAAAAAA=="),
        *(
            make_ddl_step(f"CREATE TABLE IF NOT EXISTS {name} (id INT)")
            for name in ("a", "b", "feed")
        ),
        make_insert_step("b", 5),
        make_ddl_step("DROP TABLE a, b"),
        make_ddl_step("CREATE TABLE b (id INT)"),
        make_ddl_step(
            "/* release */ ALTER TABLE item ADD COLUMN (n INT DEFAULT -1, code BIGINT UNSIGNED)"
        ),
        make_ddl_step(
            excess_precision_ddl := "ALTER TABLE item ADD wide DECIMAL(65, 0)"
        ),
        make_insert_step("item", 6, n=0, code=2**64 - 1, wide="AQ=="),
        *map(make_ddl_step, unsupported_ddl),
    ]
    log_df = records(spark, [step(pos) for pos, step in enumerate(steps, 1)][::-1])
    replicas = replicate(
        Snapshot("shop", {"item": create_df(spark, [(0,)], "id long")}),
        log_df,
        str(tmp_path),
    )
    assert {
        name: sorted(collect_rows(replica_df)) for name, replica_df in replicas.items()
    } == {
        "item": [("0", 0, -1, None, None), ("6", 6, 0, Decimal(2**64 - 1), "AQ==")],
        "old": [("2", 2)],
        "feed": [("4", 4, Decimal(-(2**72)).scaleb(-2))],
        "b": [],
    }
    assert_same_rows(
        Table(spark, f"{tmp_path}/set_aside").read().select("ddl"),
        zip([excess_precision_ddl, *unsupported_ddl]),
    )


def test_shop_replicas_apply_schema_migration(spark, sample):
    columns_df = changes.schema_migration_replay(spark, sample.folder).select(
        "table_name", "column_name", "column_type"
    )
    column_types = {
        (table, column): data_type
        for table, column, data_type in collect_rows(columns_df.distinct())
    }
    assert (
        column_types["sku_info", "barcode"],
        column_types["cart_line", "user_id"],
    ) == ("decimal(20,0)", "bigint")
    assert {
        ("cart_info", "id"),
        ("cart_line", "sku_name"),
        ("fix_done", "id"),
    }.isdisjoint(column_types)


def test_replicas_apply_column_adds_drops_renames_and_type_changes(spark, tmp_path):
    items_df = create_df(
        spark,
        [(1, "one", "12", Decimal("1.28"))],
        "id long, name string, code string, price decimal(16,2)",
    )
    log = [
        make_change_record(
            "c", 1, {"id": 2, "name": "two", "code": "x", "price": "AQ=="}
        ),
        schema_change(
            2,
            "ALTER TABLE `item` CHANGE name title VARCHAR(9), ADD COLUMN level INT DEFAULT 5",
        ),
        make_change_record(
            "c", 3, {"id": 3, "title": "three", "code": "3", "level": None}
        ),
        schema_change(
            4,
            "ALTER TABLE shop.item MODIFY code BIGINT, MODIFY price DECIMAL(16, 3), ADD name TEXT",
        ),
        make_change_record(
            "c",
            5,
            {
                "id": 4,
                "title": "four",
                "code": 4,
                "price": "AQ==",
                "level": 1,
                "name": "reused",
            },
        ),
        schema_change(6, "ALTER TABLE item DROP COLUMN id"),
        schema_change(7, "ALTER TABLE item DROP COLUMN title", database="elsewhere"),
        make_change_record("c", 8, {"id": 1, "old": "gone"}, table="tag"),
        schema_change(9, "TRUNCATE TABLE tag"),
        make_change_record("c", 10, {"id": 2, "old": "kept"}, table="tag"),
        schema_change(11, "ALTER TABLE tag RENAME COLUMN old TO new"),
    ]
    replicas = replicate(
        Snapshot("shop", {"item": items_df}),
        records(spark, log[::-1] + log),
        str(tmp_path),
    )
    expected_types = {
        "title": "string",
        "code": "bigint",
        "price": "decimal(16,3)",
        "level": "int",
        "name": "string",
    }
    assert dict(replicas["item"].dtypes) == {"key_text": "string", **expected_types}
    assert_same_rows(
        replicas["item"],
        [
            ("1", "one", 12, Decimal("1.280"), 5, None),
            ("2", "two", None, Decimal("0.010"), 5, None),
            ("3", "three", 3, None, None, None),
            ("4", "four", 4, Decimal("0.001"), 1, "reused"),
        ],
    )
    assert replicas["tag"].toArrow().to_pylist() == [
        {"key_text": "2", "id": 2, "new": "kept"}
    ]


def test_column_rename_replaces_existing_field_with_the_same_name(spark, tmp_path):
    log = [
        make_change_record(
            "c", 1, {"id": 1, "old": "a", "NEW": "early", "new": "early"}, table="tag"
        ),
        schema_change(2, "ALTER TABLE tag CHANGE old new TEXT"),
    ]
    snapshot = Snapshot("shop", {"item": create_df(spark, [], "id long")})
    replica_df = replicate(snapshot, records(spark, log), str(tmp_path))["tag"]
    assert replica_df.toArrow().to_pylist() == [{"key_text": "1", "id": 1, "new": "a"}]


def test_shop_replicas_contain_all_live_rows_with_the_latest_schema(spark, sample):
    rows_by_table = group_by(
        collect_rows(changes.schema_change_apply(spark, sample.folder)),
        lambda row: row[0],
    )
    columns_by_table = {
        table: {row[3] for row in rows} for table, rows in rows_by_table.items()
    }
    assert (
        "origin_place" in columns_by_table["sku_info"]
        and "legacy_tag" not in columns_by_table["user_info"]
    )
    assert columns_by_table["brand"] & {"logo_file", "logo_path"} == {"logo_file"}
    for table, rows in rows_by_table.items():
        live_keys = [
            change.key
            for change in get_live_rows(sample.snapshot + sample.changes)
            if change.is_of(table)
        ]
        assert Counter(row[1] for row in rows) == dict.fromkeys(
            live_keys, len(columns_by_table[table])
        )
