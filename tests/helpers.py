"""Helpers for building small test inputs and comparing results."""

import io
import json
import os
from collections import Counter
from contextlib import contextmanager, redirect_stdout
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wakeline.files import Folder
from wakeline.sources import layouts


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame from tuples and a DDL schema string."""
    schema = StructType.fromDDL(schema_ddl)
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows],
        to_arrow_schema(schema),
    )
    return spark.createDataFrame(table, schema)


def collect_rows(df):
    """Collect a DataFrame's rows as tuples, with timestamps in UTC."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def assert_same_rows(df, expected):
    """Assert that the DataFrame contains exactly the expected rows, including duplicates, in any order."""
    actual_counts = Counter(collect_rows(df))
    expected_counts = Counter(expected)
    assert (
        list(actual_counts - expected_counts)[:5],
        list(expected_counts - actual_counts)[:5],
    ) == ([], [])


def get_query_plan(df):
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def make_change_record(
    op,
    pos,
    after=None,
    before=None,
    table="item",
    database="shop",
    file_no=1,
    commit_ms=0,
    key=None,
):
    """Return the topic, key and envelope of a synthetic CDC record. The key defaults to the row image's id."""
    source = {
        "db": database,
        "table": table,
        "file": f"log.{file_no}",
        "pos": pos,
        "row": 0,
        "ts_ms": commit_ms,
    }
    envelope = {
        "op": op,
        "before": before,
        "after": after,
        "source": source,
        "ts_ms": commit_ms,
    }
    key = key or {"id": (after or before).get("id")}
    return f"server.{database}.{table}", json.dumps(key), json.dumps(envelope)


def schema_change(pos, ddl, database="shop"):
    source = {
        "db": database,
        "table": None,
        "file": "log.1",
        "pos": pos,
        "row": 0,
        "ts_ms": 0,
    }
    return (
        "server",
        None,
        json.dumps({"source": source, "historyRecord": json.dumps({"ddl": ddl})}),
    )


def records(spark, changes, first_number=0):
    """Create a DataFrame of change records, numbered in the given arrival order."""
    return create_df(
        spark,
        [(seq, None, *change) for seq, change in enumerate(changes, first_number)],
        layouts.CHANGE_RECORDS,
    )


def write_log_file(folder, name, text, modified_ms):
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    os.utime(path, ns=(modified_ms * 10**6, modified_ms * 10**6))


@contextmanager
def failing_commits(table_name, times):
    """Fail the next ``times`` commits to the table in a folder named ``table_name``. Yield the list of commit attempts."""
    original_publish_text = Folder.publish_text
    attempts = []

    def publish_or_fail(folder, name, text):
        if folder.path.endswith(f"/{table_name}"):
            attempts.append(name)
            if len(attempts) <= times:
                raise OSError("made-up storage failure")
        original_publish_text(folder, name, text)

    with patch.object(Folder, "publish_text", publish_or_fail):
        yield attempts
