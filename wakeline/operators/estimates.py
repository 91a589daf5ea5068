"""Size estimates based on sketches, which use fixed space per group regardless of row count."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wakeline.functions.quoting import sql_literal
from wakeline.functions.times import to_utc_date
from wakeline.operators.cells import NULL_TEXT
from wakeline.operators.envelopes import (
    SOURCE_ROW_KEYS,
    SOURCE_TABLE_KEYS,
    drop_reads,
    filter_keyed_changes,
)
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate

# 2^14 HyperLogLog registers give a standard error of 0.8 percent.
_HLL_BITS = 14
# The relative rank error of a percentile is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2000

_TABLE_DAY = [*SOURCE_TABLE_KEYS, f"{to_utc_date('commit_ms')} AS commit_day"]


def daily_row_sketches(changes: DataFrame) -> DataFrame:
    """Return the edit record count and an HLL sketch of the changed row keys per table and day."""
    return aggregate(
        filter_keyed_changes(drop_reads(changes)),
        _TABLE_DAY,
        "count(*) AS record_count",
        f"{_hll_sketch('key_text')} AS sketch",
    )


def estimate_changed_rows_between(
    sketches: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Estimate the number of distinct rows changed per table in an inclusive date range."""
    return _estimate_cardinality(
        sketches.filter(col("commit_day").between(start_date, end_date)),
        SOURCE_TABLE_KEYS,
    )


def estimate_changed_rows(sketches: DataFrame) -> DataFrame:
    """Estimate the number of distinct rows changed per table, both daily and overall (labelled ``all``)."""
    labelled = sketches.selectExpr(
        "*", "explode(array(string(commit_day), 'all')) AS day_label"
    )
    return _estimate_cardinality(labelled, [*SOURCE_TABLE_KEYS, "day_label"])


def capture_lag(changes: DataFrame) -> DataFrame:
    """Compute commit-to-capture lag percentiles per table and day."""
    lag_expr = "capture_ms - commit_ms"
    summary = aggregate(
        drop_reads(changes),
        _TABLE_DAY,
        "count(*) AS record_count",
        f"percentile_approx({lag_expr}, array(0.5D, 0.95D, 0.99D), {_PERCENTILE_ACCURACY}) AS lags",
        f"max({lag_expr}) AS max_ms",
    )
    return summary.selectExpr(
        "* EXCEPT (lags, max_ms)",
        "lags[0] AS p50_ms",
        "lags[1] AS p95_ms",
        "lags[2] AS p99_ms",
        "max_ms",
    )


def find_hot_rows(changes: DataFrame, threshold_divisor: int = 100) -> DataFrame:
    """Return rows that account for at least ``1 / threshold_divisor`` of their table's edit records.

    The counts are exact: parsing costs far more than shuffling a key and a count, so a sketch would save little.
    """
    counts = aggregate(
        filter_keyed_changes(drop_reads(changes)),
        SOURCE_ROW_KEYS,
        "count(*) AS estimated_records",
    )
    totals = aggregate(
        counts, SOURCE_TABLE_KEYS, "sum(estimated_records) AS table_records"
    )
    return lookup_join(counts, totals, SOURCE_TABLE_KEYS).filter(
        f"estimated_records * {threshold_divisor:d} >= table_records"
    )


def dimension_profile(cells: DataFrame) -> DataFrame:
    """Profile each dimension column: cell count, stored null count, maximum byte length and estimated cardinality."""
    value_expr = f"nullif(cell_value, {sql_literal(NULL_TEXT)})"
    return aggregate(
        cells,
        ["target_table", "cell_family", "qualifier"],
        "count(*) AS cell_count",
        f"count_if({value_expr} IS NULL) AS null_count",
        "bigint(max(octet_length(cell_value))) AS max_bytes",
        f"hll_sketch_estimate({_hll_sketch(value_expr)}) AS distinct_values",
    )


def _hll_sketch(expr: str) -> str:
    """Build SQL for an HLL sketch of non-null strings, hashed first because sketches ignore empty strings."""
    return f"hll_sketch_agg(IF({expr} IS NULL, NULL, xxhash64({expr})), {_HLL_BITS})"


def _estimate_cardinality(sketches: DataFrame, keys: list[str]) -> DataFrame:
    estimate_expr = "hll_sketch_estimate(hll_union_agg(sketch)) AS changed_rows"
    return aggregate(sketches, keys, "sum(record_count) AS record_count", estimate_expr)
