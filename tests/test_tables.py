from datetime import date
from pathlib import Path

import pytest

from tests.helpers import assert_same_rows, create_df, get_query_plan
from wakeline.files import Folder
from wakeline.sinks.keyed_tables import LatestTable, ResultTable, SumTable
from wakeline.sinks.table import (
    MAX_PRUNING_VALUES,
    MERGE_FAN_IN,
    Batch,
    Table,
    store_by_source_table,
)

TABLE_SCHEMA = "key string, amount bigint"


@pytest.fixture
def path(tmp_path):
    return str(tmp_path / "a [b] {c}, 50%")


def test_batch_append_is_idempotent_across_restarts(spark, path):
    for batch in (
        Batch("a", 0),
        Batch("a", 1),
        Batch("a", 1),
        Batch("a", 0),
        Batch("b", 0),
    ):
        Table(spark, path).append(create_df(spark, [batch], TABLE_SCHEMA), batch)
    assert_same_rows(Table(spark, path).read(), [("a", 0), ("a", 1), ("b", 0)])


def test_unwritten_table_reads_as_empty_only_with_schema(spark, path):
    empty_df = Table(spark, path, TABLE_SCHEMA).read()
    assert (
        empty_df.dtypes == [("key", "string"), ("amount", "bigint")]
        and empty_df.isEmpty()
    )
    with pytest.raises(FileNotFoundError):
        Table(spark, path).read()


def test_failed_replace_leaves_table_unchanged(spark, path):
    table = Table(spark, path)
    table.append(spark.range(3))
    with pytest.raises(Exception, match="made-up failure"):
        table.replace(
            spark.range(100).selectExpr(
                "IF(id = 99, raise_error('made-up failure'), id) AS id"
            )
        )
    assert_same_rows(Table(spark, path).read(), [(0,), (1,), (2,)])


def test_replace_preserves_reader_snapshot_and_reports_unused_folders(spark, path):
    table = Table(spark, path)
    table.append(spark.range(2))
    snapshot_df = table.read()
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert_same_rows(snapshot_df, [(0,), (1,)])
    assert_same_rows(table.read(), [(10,), (11,)])
    assert len(table.unused_folders()) == 1


@pytest.mark.parametrize(
    "sql_type, values",
    [
        ("string", ["dw:a/b %41", None, "007", "Dw"]),
        ("date", [date(2025, 3, 1), None, date.min]),
    ],
)
def test_replace_overwrites_only_specified_partitions(spark, path, sql_type, values):
    schema = f"key {sql_type}, amount bigint"
    table = Table(spark, path, partition_by=["key"])
    table.append(create_df(spark, [(value, 1) for value in values], schema))
    table.replace(create_df(spark, [(values[0], 2)], schema), only=values[:2])
    assert_same_rows(
        table.read(), [(values[0], 2), *((value, 1) for value in values[2:])]
    )


def test_compaction_of_small_writes_preserves_sums(spark, path):
    table = SumTable(spark, path, TABLE_SCHEMA, ["key"])
    for batch_id in range(MERGE_FAN_IN + 2):
        table.merge(
            create_df(
                spark,
                [("up", 1), (None, batch_id), ("even", (-1) ** batch_id)],
                TABLE_SCHEMA,
            ),
            Batch("a", batch_id),
        )
    assert_same_rows(
        table.read(), [("up", MERGE_FAN_IN + 2), (None, sum(range(MERGE_FAN_IN + 2)))]
    )
    assert len(table.read().inputFiles()) == 3
    assert table.has_taken(Batch("a", MERGE_FAN_IN + 1))


def test_non_key_lookups_return_only_latest_rows(spark, path):
    table = LatestTable(spark, path, TABLE_SCHEMA, ["key"], order="amount")
    table.merge(create_df(spark, [("moved", 1), ("stayed", 1)], TABLE_SCHEMA))
    table.merge(create_df(spark, [("moved", 2), ("stayed", 0)], TABLE_SCHEMA))
    assert_same_rows(
        table.read(among=create_df(spark, [(1,), (1,)], "amount bigint")),
        [("stayed", 1)],
    )
    assert_same_rows(table.read(where="amount < 2"), [("stayed", 1)])


@pytest.mark.parametrize(
    "count, pushed",
    [(1, "EqualTo(block,40)"), (MAX_PRUNING_VALUES + 1, "OrEqual(block,40)")],
)
def test_lookup_pushes_down_cluster_column_filter(
    spark, path, sql_settings, count, pushed
):
    sql_settings({"spark.sql.maxMetadataStringLength": "1000"})
    table = Table(spark, path, cluster_by=["block"])
    table.append(spark.range(10_000).selectExpr("id AS block"))
    result_df = table.read(among=spark.range(40, 40 + count).selectExpr("id AS block"))
    assert_same_rows(result_df, zip(range(40, 40 + count)))
    assert pushed in get_query_plan(result_df)


def test_result_rows_can_be_deleted_and_reinserted(spark, path):
    table = ResultTable(spark, path, TABLE_SCHEMA, ["key"])
    table.upsert(create_df(spark, [("a", 5), ("b", 5), ("c", 5)], TABLE_SCHEMA))
    table.upsert(create_df(spark, [("a", 1)], TABLE_SCHEMA), remove=table.current())
    table.upsert(create_df(spark, [("b", 2)], TABLE_SCHEMA))
    assert_same_rows(table.current(), [("a", 1), ("b", 2)])


def test_rejects_writer_with_mismatched_keys_or_partitioning(spark, path):
    SumTable(spark, path, TABLE_SCHEMA, ["key"], partition_by=["key"]).merge(
        create_df(spark, [("a", 1)], TABLE_SCHEMA)
    )
    for mismatched_table in (
        Table(spark, path, partition_by=["key"]),
        SumTable(spark, path, TABLE_SCHEMA, ["key"]),
    ):
        with pytest.raises(ValueError, match="partitioned by"):
            mismatched_table.compact()


def test_commit_file_is_never_overwritten(spark, path):
    folder = Folder(spark, path)
    folder.publish_text("1.json", "first")
    with pytest.raises(FileExistsError):
        folder.publish_text("1.json", "second")
    assert folder.read_text("1.json") == "first"


def test_vacuum_deletes_only_replaced_folders_written_by_same_instance(spark, path):
    Table(spark, path).append(spark.range(1))
    Path(path, "write_id=foreign").mkdir()
    Path(path, "notes.txt").touch()
    existing_paths = set(Path(path).iterdir())
    table = Table(spark, path)
    for row_count in (2, 3):
        table.replace(spark.range(row_count))
    assert table.vacuum() == table.unused_folders() and len(table.unused_folders()) == 2
    assert (
        all(entry.exists() for entry in existing_paths)
        and len(set(Path(path).iterdir()) - existing_paths) == 1
    )
    assert table.read().count() == 3


def test_long_table_names_map_to_distinct_folders(spark, tmp_path):
    rows = [("shop", "表" * 100 + suffix) for suffix in "ab"]
    assert_same_rows(
        store_by_source_table(
            create_df(spark, rows, "db_name string, table_name string"), str(tmp_path)
        ),
        rows,
    )
    assert len(list(tmp_path.glob("source=*"))) == 2
