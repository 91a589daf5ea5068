"""Read database tables with Spark's JDBC source. The JDBC driver JAR must be on the classpath."""

import math
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

ROWS_PER_TASK = 1_000_000
MAX_CONNECTIONS = 64


def read_table(
    spark: SparkSession,
    url: str,
    table: str,
    key: str | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a table, range-partitioning the read on the integer column ``key`` if provided.

    Pass credentials in ``options``. Identifiers are sent to the database as is, without quoting or escaping.
    """
    jdbc_options = {"url": url, "fetchsize": "10000", **(options or {})}
    if key is not None:
        bounds_query = f"SELECT MIN({key}) AS least_key, MAX({key}) AS greatest_key, COUNT(*) AS total FROM {table}"
        jdbc_options |= range_options(
            key,
            *spark.read.format("jdbc")
            .options(**jdbc_options, query=bounds_query)
            .load()
            .first(),
        )
    return spark.read.format("jdbc").options(**jdbc_options, dbtable=table).load()


def range_options(
    key: str, lower_bound: int | None, upper_bound: int | None, row_count: int
) -> dict[str, str]:
    """Build options for a partitioned read, capping connections to avoid overloading the database."""
    if not row_count:
        return {}
    return {
        "partitionColumn": key,
        "lowerBound": str(lower_bound),
        "upperBound": str(upper_bound),
        "numPartitions": str(
            min(MAX_CONNECTIONS, math.ceil(row_count / ROWS_PER_TASK))
        ),
    }
