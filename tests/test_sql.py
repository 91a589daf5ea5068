"""Compare queries with their reference SQL, run in DuckDB on the realistic sample dataset."""

from pathlib import Path

import duckdb
import pytest

from tests.helpers import assert_same_rows
from wakeline.queries import sql
from wakeline.queries.catalog import all_queries


@pytest.fixture(scope="module")
def database(sample):
    with duckdb.connect() as connection:
        for file in Path(sample.folder).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        yield connection


@pytest.mark.side_by_side
@pytest.mark.parametrize("name", sql.names())
def test_query_matches_reference_sql(spark, sample, database, name):
    actual_df = all_queries()[name](spark, sample.folder)
    with database.cursor() as cursor:
        expected = cursor.sql(sql.load_statement(name))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df, expected.fetchall())
