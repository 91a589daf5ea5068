"""Tests for jobs that process log directories and topics."""

import gzip
import json
import os
from contextlib import nullcontext
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import udf

from tests.brute_force import logs as expected
from tests.brute_force.data import (
    DAY,
    parse_events,
    group_by,
    parse_json_object,
    split_nonblank_lines,
)
from tests.helpers import (
    assert_same_rows,
    failing_commits,
    create_df,
    collect_rows,
    write_log_file,
)
from wakeline.jobs.logs import (
    LogPublisher,
    advance_cursors,
    load_logs_to_warehouse,
    split_log_tables,
)
from wakeline.operators.events import events
from wakeline.operators.json_lines import validate_lines
from wakeline.operators.templates import error_templates
from wakeline.queries import logs
from wakeline.queries.shop import Shop, columns
from wakeline.sinks.cursors import CursorTable
from wakeline.sinks.retry import Retry
from wakeline.sinks.table import Batch, Table
from wakeline.sinks.topics import StoredTopics
from wakeline.sources import layouts
from wakeline.sources.log_folder import LogFolder
from wakeline.streaming.topics import TopicLoad


@pytest.fixture
def publisher(spark, tmp_path):
    (tmp_path / "logs").mkdir()
    topics = StoredTopics(spark, f"{tmp_path}/topics")
    return LogPublisher(
        spark, f"{tmp_path}/logs", f"{tmp_path}/state", topics, "app_log"
    )


@pytest.fixture
def odd_publisher(spark, odd, publisher):
    for file in odd.table("log_files"):
        write_log_file(
            publisher.folder, file["file_path"], file["file_text"], file["modified_ms"]
        )
    publisher.cursors.seed(Shop(spark, odd.folder).table("log_cursors"))
    return publisher


def read_published_messages(publisher):
    return publisher.topics.read().selectExpr(
        "topic", "string(msg_key)", "string(msg_value)"
    )


def test_pending_files_are_published_in_full_only_once(odd, odd_publisher):
    pending_files = list(filter(odd.is_due, odd.table("log_files")))
    assert odd_publisher.run(files_per_step=5) == len(pending_files)
    assert odd_publisher.run() == 0
    assert_same_rows(
        read_published_messages(odd_publisher), expected.get_published_lines(odd)
    )
    invalid_lines = [
        (file["file_path"], line)
        for file in pending_files
        for line in split_nonblank_lines(file["file_text"])
        if parse_json_object(line) is None
    ]
    assert_same_rows(
        odd_publisher.set_aside.read().select("file_path", "line"), invalid_lines
    )


def test_modified_file_is_republished_and_unchanged_file_is_not_read(spark, publisher):
    write_log_file(publisher.folder, "a.log", '{"n":1}', 1000)
    # Deliberately invalid gzip data, so any attempt to read the file fails.
    write_log_file(publisher.folder, "old.log.gz", "not compressed", 1000)
    publisher.cursors.seed(
        create_df(spark, [("old.log.gz", "1000")], layouts.LOG_CURSORS)
    )
    publisher.run()
    write_log_file(publisher.folder, "a.log", '{"n":1}\n{"n":2}', 1001)
    publisher.run()
    messages_df = publisher.topics.read().selectExpr("msg_offset", "string(msg_value)")
    assert_same_rows(messages_df, [(0, '{"n":1}'), (1, '{"n":1}'), (2, '{"n":2}')])
    assert_same_rows(publisher.cursors.read(), [("a.log", 1001), ("old.log.gz", 1000)])


def test_cursors_advance_only_after_successful_publish(publisher):
    write_log_file(publisher.folder, "a.log", "{}", 1000)
    with patch.object(
        StoredTopics, "load", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        publisher.run()
    assert publisher.cursors.read().isEmpty()
    publisher.run()
    assert_same_rows(read_published_messages(publisher), [("app_log", "a.log", "{}")])


@pytest.mark.parametrize("split_bytes", [1, 7, 200])
def test_large_file_is_split_across_partitions_and_preserves_line_order(
    spark, tmp_path, split_bytes
):
    lines = ["é" * (number % 5) + str(number) for number in range(300)]
    text = "".join(
        line + ["\r\n", "\n", "\r", "\n\n"][len(line) % 4] for line in lines
    ).rstrip()
    write_log_file(tmp_path, "large.log", text, 1000)
    actual_df = (
        LogFolder(spark, str(tmp_path), split_bytes)
        .lines()
        .selectExpr("line_order", "line", "spark_partition_id()")
    )
    _, ordered_lines, partition_ids = zip(*sorted(collect_rows(actual_df)), strict=True)
    assert (
        list(ordered_lines) == lines
        and len(set(partition_ids)) == spark.sparkContext.defaultParallelism
    )


def test_large_compressed_file_is_published_in_order(publisher, tmp_path):
    lines = [json.dumps({"n": -number, "filler": "x" * 1000}) for number in range(2500)]
    (tmp_path / "logs/large.log.gz").write_bytes(
        gzip.compress("\r\n".join(lines).encode())
    )
    publisher.run()
    assert_same_rows(
        publisher.topics.read().selectExpr("msg_offset", "string(msg_value)"),
        enumerate(lines),
    )


def make_numbered_messages(spark, start, end):
    return spark.range(start, end).selectExpr(
        "'t' AS topic", "'k' AS msg_key", "string(id) AS msg_value", "id"
    )


def test_publish_evaluates_input_once_without_reading_existing_messages(
    spark, tmp_path
):
    StoredTopics(spark, str(tmp_path)).publish(
        make_numbered_messages(spark, 0, 5), ["id"]
    )
    original_contents = {file: file.read_bytes() for file in tmp_path.glob("*.parquet")}
    for file, content in original_contents.items():
        # Corrupt the file so any attempt to read it fails.
        file.write_bytes(bytes(len(content)))
    eval_count = spark.sparkContext.accumulator(0)
    counting_col = udf(lambda value: eval_count.add(1) or value)("msg_value")
    StoredTopics(spark, str(tmp_path)).publish(
        make_numbered_messages(spark, 5, 50).withColumn("msg_value", counting_col),
        ["id"],
    )
    for file, content in original_contents.items():
        file.write_bytes(content)
    assert eval_count.value == 45
    stored_df = (
        StoredTopics(spark, str(tmp_path))
        .read()
        .selectExpr("msg_offset", "string(msg_value)")
    )
    assert_same_rows(stored_df, enumerate(map(str, range(50))))


def test_offsets_stay_contiguous_after_end_offset_write_failure(spark, tmp_path):
    topics = StoredTopics(spark, str(tmp_path))
    topics.publish(make_numbered_messages(spark, 0, 3), ["id"])
    with patch.object(
        Table, "replace", side_effect=OSError("made-up outage")
    ), pytest.raises(OSError):
        topics.publish(make_numbered_messages(spark, 3, 6), ["id"])
    StoredTopics(spark, str(tmp_path)).publish(
        make_numbered_messages(spark, 6, 9), ["id"]
    )
    assert_same_rows(topics.read().select("msg_offset"), zip(range(9)))


def test_offsets_stay_contiguous_when_end_offsets_commit_but_message_write_fails(
    spark, tmp_path
):
    topics = StoredTopics(spark, f"{tmp_path}/topics")
    write_parquet = DataFrameWriter.parquet

    def fail_message_writes(writer, path):
        if path.endswith("/topics"):
            raise OSError("made-up outage")
        write_parquet(writer, path)

    topics.publish(make_numbered_messages(spark, 0, 3), ["id"])
    with patch.object(DataFrameWriter, "parquet", fail_message_writes), pytest.raises(
        OSError
    ):
        topics.publish(make_numbered_messages(spark, 3, 6), ["id"])
    topics.publish(make_numbered_messages(spark, 3, 6), ["id"])
    assert_same_rows(topics.read().select("msg_offset"), zip(range(6)))


def test_warehouse_load_deduplicates_events_from_republished_files(
    spark, odd, odd_publisher, tmp_path
):
    odd_publisher.topics.load(Shop(spark, odd.folder).table("topic_messages"))
    for _ in range(2):
        events_df = load_logs_to_warehouse(
            odd_publisher, f"{tmp_path}/warehouse", f"{tmp_path}/checkpoint"
        )
        assert_same_rows(events_df, expected.get_warehouse_events(odd))
        for file in filter(odd.is_due, odd.table("log_files")):
            os.utime(f"{odd_publisher.folder}/{file['file_path']}")
    assert (tmp_path / "warehouse/events/event_day=2025-03-12").is_dir()


def test_events_are_split_into_three_tables_partitioned_by_day(
    spark, odd, odd_publisher, tmp_path
):
    parts_df = split_log_tables(
        LogFolder(spark, odd_publisher.folder).lines(), str(tmp_path)
    )
    assert_same_rows(parts_df.drop("event_day"), expected.split_event_parts(odd))
    assert all(
        (tmp_path / f"tables/kind={kind}/event_day=2025-03-12").is_dir()
        for kind in ("page", "action", "error")
    )
    lines = [
        (file["file_path"], line)
        for file in odd.table("log_files")
        for line in split_nonblank_lines(file["file_text"])
    ]
    quarantined = [
        (path, line) for path, line in lines if not any(parse_events([line]))
    ]
    assert_same_rows(Table(spark, f"{tmp_path}/quarantine").read(), quarantined)


def test_planned_cursors_are_persisted(spark, odd, tmp_path):
    shop = Shop(spark, odd.folder)
    cursors = CursorTable(spark, str(tmp_path))
    advance_cursors(shop.table("log_files"), shop.cursors(), cursors)
    ingest_plan = expected.log_incremental_ingest(odd)
    assert_same_rows(
        cursors.read(), [(row[0], row[3]) for row in ingest_plan if row[3] is not None]
    )


def test_publish_writes_each_file_to_one_partition_in_order(spark, odd):
    messages = sorted(collect_rows(logs.topic_publish(spark, odd.folder)))
    messages_by_file = group_by(messages, lambda row: row[3])
    for file in odd.table("log_files"):
        assert [
            row[4] for row in messages_by_file[file["file_path"]]
        ] == expected.get_json_object_lines(file)
        assert len({row[1] for row in messages_by_file[file["file_path"]]}) <= 1
    for rows in group_by(messages, lambda row: row[1]).values():
        assert [row[2] for row in rows] == list(range(len(rows)))


@pytest.mark.parametrize("failures", [3, 4])
def test_failed_load_is_retried_three_times(spark, tmp_path, failures):
    job = TopicLoad(
        spark, str(tmp_path), "t", columns("n int"), retry=Retry(first_pause_seconds=0)
    )
    with failing_commits("rows", failures) as attempts, (
        pytest.raises(OSError) if failures > 3 else nullcontext()
    ):
        job.apply(
            create_df(spark, [("t", 0, 5, None, None, b'{"n":1}')], layouts.MESSAGES),
            Batch("test"),
        )
    assert len(attempts) == 4
    assert_same_rows(job.read(), [] if failures > 3 else [(0, 5, 1)])


def test_lines_are_validated_against_target_schema(spark):
    invalid_field_by_line = {
        '{"name":"x","amount":1.25,"paid":true,"tiny":127,"other":[]}': None,
        '{"name":1}': "name",
        '{"amount":"1.25","paid":1}': "amount",
        '{"amount":1000}': "amount",
        '{"paid":"true"}': "paid",
        '{"tiny":128}': "tiny",
    }
    schema = columns("name string, amount decimal(4,2), paid boolean, tiny tinyint")
    validated_df = validate_lines(
        create_df(spark, [(line,) for line in invalid_field_by_line], "line string"),
        schema,
    )
    assert_same_rows(
        validated_df.select("line", "field_name"), invalid_field_by_line.items()
    )


def test_error_messages_are_grouped_by_source_template(spark):
    # Synthetic messages, keyed by the template they were generated from.
    words = ["alpha", "beta", "gamma", "delta", "omega"]
    messages_by_template = {
        "timeout after <num> ms calling <path>": [
            f"timeout after {n} ms calling /api/{words[n]}" for n in range(3)
        ],
        "image <*> failed (status <num>)": [
            f"image {word}.png  failed (status 404)" for word in words
        ],
        "session <num> expired": [
            "session 3ba5d079ac expired",
            "session abcdefabcd expired",
        ]
        * 2,
        "can't read <text>": [
            "can't read 'a b'" + "\r\n  at some.frame" * 5000,
            "can't read 'c'",
        ],
        "user <*> may not open <*>": [
            f"user {user} may not open {name}" for user in words for name in words
        ],
        "host <*> lost its link to <*>": [
            f"host {word} lost its link to {word[::-1]}" for word in words
        ],
        "disk is full": ["disk is full"],
        "disk is slow": ["disk is slow"],
        "通道 <num> 繁忙": ["通道 8316 繁忙"],
    }
    lines = [
        json.dumps(
            {
                "event_id": f"e{n}",
                "ts": 3 * DAY * ("通" in msg),
                "common": {"device_id": "d"},
                "err": {"msg": msg},
            }
        )
        for n, msg in enumerate(
            message
            for messages in messages_by_template.values()
            for message in messages
        )
    ]
    templates_df = error_templates(
        events(
            create_df(
                spark, [(line,) for line in [*lines, *lines, "junk"]], "line string"
            )
        )
    )
    assert_same_rows(
        templates_df.select("template", "event_count", "message_count", "is_new"),
        [
            (template, len(messages), len(set(messages)), "通" in template)
            for template, messages in messages_by_template.items()
        ],
    )
    assert_same_rows(
        templates_df.filter("traced_count > 0").select("template", "traced_count"),
        [("can't read <text>", 1)],
    )


def test_templates_cover_every_error_message(spark, odd):
    errors = [
        row
        for row in expected.split_event_parts(odd)
        if row[1] == "error" and row[5] is not None
    ]
    assert sum(
        row[1] for row in collect_rows(logs.log_error_templates(spark, odd.folder))
    ) == len(errors)
