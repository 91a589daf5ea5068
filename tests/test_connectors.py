"""Tests for connector reads and writes, limited to what can be verified without the external systems."""

import json
from base64 import b64decode
from collections import Counter
from dataclasses import replace
from unittest.mock import MagicMock, Mock, patch
from urllib.error import HTTPError
from urllib.parse import unquote

import pytest

from tests.brute_force import audit, dimensions, logs
from tests.helpers import assert_same_rows, collect_rows
from wakeline.addresses import Addresses
from wakeline.jobs.external_delivery import build_broker_records, deliver_all
from wakeline.queries.delivery import external_store_delivery, build_deliveries
from wakeline.queries.shop import Shop
from wakeline.sinks.delivery import (
    BrokerProxy,
    ExternalStore,
    HttpTransport,
    Request,
    FileTransport,
    StreamLoad,
    buffers,
)
from wakeline.sinks.retry import Retry
from wakeline.sinks.table import Batch, Table
from wakeline.sinks.topics import KafkaTopics, to_producer_records
from wakeline.sources import jdbc, kafka

REQUEST = Request("label", "PUT", "/path", {"format": "json"}, b"{}")


def read_spooled_requests(spool_dir):
    """Yield (path, body) for each request in a spool directory."""
    for file in spool_dir.glob("*.request"):
        head, body = file.read_bytes().decode().split("\n\n", 1)
        yield head.split()[1], body


def text(encoded):
    return b64decode(encoded, validate=True).decode()


def test_requests_contain_exactly_the_expected_cells_rows_and_lines(
    spark, odd, tmp_path
):
    transports = (
        FileTransport(f"file:{tmp_path}/{name}")
        for name in ("cell store", "warehouse", "broker")
    )
    deliver_all(
        build_deliveries(Shop(spark, odd.folder), *transports),
        Table(spark, f"{tmp_path}/receipts"),
        Batch("test"),
    )

    cells = [
        (
            (
                unquote(path.split("/")[1]),
                text(row["key"]),
                *text(cell["column"]).split(":", 1),
            ),
            text(cell["$"]),
        )
        for path, body in read_spooled_requests(tmp_path / "cell store")
        for row in json.loads(body)["Row"]
        for cell in row["Cell"]
    ]
    assert Counter(cells) == Counter(dimensions.get_written_cells(odd).items())

    warehouse_rows = [
        (path, json.loads(line))
        for path, body in read_spooled_requests(tmp_path / "warehouse")
        for line in body.split("\n")
    ]
    audit_rows = [
        tuple(row.values())
        for path, row in warehouse_rows
        if path == "/api/dw/change_audit/_stream_load"
    ]
    assert Counter(audit_rows) == Counter(
        {row[0]: row for row in audit.audit_project(odd)}.values()
    )
    assert len(warehouse_rows) - len(audit_rows) == len(logs.json_lines_load(odd))

    broker_records = [
        record
        for _, body in read_spooled_requests(tmp_path / "broker")
        for record in json.loads(body)["records"]
    ]
    expected_lines = [
        (file["file_path"], line)
        for file in odd.table("log_files")
        for line in logs.get_json_object_lines(file)
    ]
    assert Counter(
        (text(record["key"]), text(record["value"])) for record in broker_records
    ) == Counter(expected_lines)


def test_dry_run_reports_every_destination(spark, sample):
    counts = {
        row[:2]: row[2]
        for row in collect_rows(external_store_delivery(spark, sample.folder))
    }
    expected_cell_counts = Counter(
        ("wide_column", cell[0]) for cell in dimensions.get_written_cells(sample)
    )
    assert expected_cell_counts.items() < counts.items()
    assert counts["warehouse", "dw.cart_window"] == len(logs.json_lines_load(sample))


def test_redelivery_reuses_labels_and_preserves_duplicate_rows(spark, tmp_path):
    store = ExternalStore(
        StreamLoad(), FileTransport(f"file:{tmp_path}"), writers=3, buffer_bytes=20
    )
    records_df = spark.range(200).selectExpr(
        "'db.t' AS destination", "string(id % 70) AS record_id", "'{}' AS record"
    )
    first_receipts = collect_rows(store.deliver(records_df))
    second_receipts = collect_rows(
        replace(store, writers=4).deliver(records_df.repartition(7))
    )
    assert sorted(first_receipts) == sorted(second_receipts)
    assert sum(body.count("{}") for _, body in read_spooled_requests(tmp_path)) == 200


def test_broker_delivery_preserves_line_order_within_a_file(spark, tmp_path):
    lines_df = spark.range(30).selectExpr(
        "'a.log' AS file_path", "id AS line_no", "string(id) AS line"
    )
    ExternalStore(BrokerProxy(), FileTransport(f"file:{tmp_path}")).deliver(
        build_broker_records(lines_df, "t")
    ).collect()
    ((_, body),) = read_spooled_requests(tmp_path)
    assert [
        int(text(record["value"])) for record in json.loads(body)["records"]
    ] == list(range(30))


def test_request_is_retried_when_broker_rejects_a_message():
    # Mock broker proxy responses.
    responses = (
        b'{"offsets":[{"offset":1},{"error_code":2,"error":"full"}]}',
        b'{"offsets":[{"error_code":null}]}',
    )
    assert (
        ExternalStore(
            BrokerProxy(), Mock(side_effect=responses), retry=Retry(1, 0)
        ).send(REQUEST)
        == 2
    )


def test_redirects_preserve_body_and_are_limited_to_trusted_hosts():
    def make_redirect(url):
        return HTTPError(
            "https://store.invalid/path", 307, "made up", {"Location": url}, None
        )

    transport = HttpTransport("https://store.invalid", trusted_hosts=["node.invalid"])
    with patch(
        "urllib.request.urlopen",
        side_effect=[make_redirect("https://node.invalid:8040/load"), MagicMock()],
    ) as urlopen:
        transport(REQUEST)
    sent_request = urlopen.call_args.args[0]
    assert (sent_request.method, sent_request.full_url, sent_request.data) == (
        "PUT",
        "https://node.invalid:8040/load",
        b"{}",
    )
    for url in ("https://other.invalid/load", "http://node.invalid/load"):
        with patch(
            "urllib.request.urlopen", side_effect=[make_redirect(url)]
        ), pytest.raises(PermissionError):
            transport(REQUEST)


def test_kafka_batch_size_has_an_overridable_default_limit(spark):
    with patch.object(kafka, "read_messages") as read_messages:
        for options in ({}, {"maxOffsetsPerTrigger": "9"}):
            KafkaTopics(spark, "a.invalid:9092", options).stream()
    batch_limits = [
        int(call.args[2]["maxOffsetsPerTrigger"])
        for call in read_messages.call_args_list
    ]
    assert batch_limits == [
        kafka.BATCH_MESSAGES_PER_CORE * spark.sparkContext.defaultParallelism,
        9,
    ]


def test_buffers_are_bounded_and_never_mix_destinations():
    rows = [
        ("a", b"1", b"xxx"),
        ("a", b"2", b"xxx"),
        ("a", b"3", b"x" * 20),
        ("a", b"4", b"x"),
        ("b", b"5", b"x"),
    ]
    buffered_sizes = [
        (destination, [len(record) for record in records])
        for _, destination, records in buffers(rows, max_bytes=8)
    ]
    assert buffered_sizes == [("a", [3, 3]), ("a", [20]), ("a", [1]), ("b", [1])]


def test_network_errors_and_rejected_loads_are_retried_three_times():
    # Mock warehouse responses.
    rejected = b'{"Status":"Fail"}'
    duplicate_label = (
        b'{"Status":"Label Already Exists","ExistingJobStatus":"FINISHED"}'
    )

    def make_store(*responses):
        return ExternalStore(
            StreamLoad(),
            Mock(side_effect=responses),
            retry=Retry(first_pause_seconds=0),
        )

    assert (
        make_store(TimeoutError(), rejected, ConnectionError(), duplicate_label).send(
            REQUEST
        )
        == 4
    )
    with pytest.raises(OSError, match="refused"):
        make_store(*[rejected] * 4, b'{"Status":"Success"}').send(REQUEST)


def test_http_transport_sends_method_body_and_merged_headers():
    with patch("urllib.request.urlopen") as urlopen:
        HttpTransport("https://store.invalid/", {"Tenant": "a"})(REQUEST)
    sent_request = urlopen.call_args.args[0]
    assert (sent_request.method, sent_request.full_url, sent_request.data) == (
        "PUT",
        "https://store.invalid/path",
        b"{}",
    )
    assert sent_request.headers == {"Tenant": "a", "Format": "json"}


def test_kafka_schema_round_trip_preserves_content_and_per_key_order(spark):
    messages_df = spark.range(40).selectExpr(
        "'t' AS topic",
        "string(id % 3) AS msg_key",
        "string(-id) AS msg_value",
        "map('h', 'v') AS headers",
        "-id AS n",
    )
    consumed_df = to_producer_records(messages_df, ["n"]).selectExpr(
        "*",
        "2 AS partition",
        "monotonically_increasing_id() AS offset",
        "current_timestamp() AS timestamp",
    )
    assert_same_rows(
        kafka.as_messages(consumed_df).selectExpr("partition_no", "headers['h']"),
        [(2, "v")] * 40,
    )
    received_rows = sorted(
        collect_rows(kafka.as_change_records(kafka.as_messages(consumed_df)))
    )
    for key in range(3):
        assert [int(row[4]) for row in received_rows if row[3] == str(key)] == sorted(
            range(-key, -40, -3)
        )


def test_address_resolver_selects_connector_by_scheme(spark):
    resolver = Addresses(spark, {"maxOffsetsPerTrigger": "9"}, {"fetchsize": "5"})
    topics = resolver.topics("kafka://a.invalid:9092")
    assert isinstance(topics, KafkaTopics)
    assert topics.options == {
        "kafka.bootstrap.servers": "a.invalid:9092",
        "maxOffsetsPerTrigger": "9",
    }
    with patch.object(jdbc, "read_table") as read_table:
        resolver.table("jdbc:mysql://db.invalid:3306/shop#item:id")
    read_table.assert_called_once_with(
        spark, "jdbc:mysql://db.invalid:3306/shop", "item", "id", {"fetchsize": "5"}
    )


def test_jdbc_partition_count_is_capped_at_max_connections():
    assert jdbc.range_options("id", None, None, 0) == {}
    partition_counts = [
        jdbc.range_options("id", 1, 10**12, row_count)["numPartitions"]
        for row_count in (1, 2_500_000, 10**11)
    ]
    assert partition_counts == ["1", "3", str(jdbc.MAX_CONNECTIONS)]
