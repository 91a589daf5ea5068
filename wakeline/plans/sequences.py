"""Skew-resistant window calculations that never shuffle all rows of a key into one task.

A window partitioned by key would sort the entire history of a hot key in a single task. Instead, the history is
split into *segments*: contiguous ranges of the sort order, such as part of a log file or an hour. Segments are
processed independently, and only their first and last rows are shuffled together to propagate values.

``order`` must be unique within a key. ``segment`` must be non-null and non-decreasing along ``order``.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame

from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached, staged

_FRAME_THROUGH_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_FRAME_BEFORE_CURRENT_ROW = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_SEGMENT_COLUMNS = ("_segment", "_is_first", "_is_last")


class RunningAggregate(NamedTuple):
    """A running aggregate: its input expression, its SQL call, and how to merge in the result of earlier segments."""

    value: str
    call: str
    combine: str


def running_sum(value: str) -> RunningAggregate:
    return RunningAggregate(
        value, "sum({})", "coalesce({carried}, 0) + coalesce({local}, 0)"
    )


def running_max(value: str) -> RunningAggregate:
    return RunningAggregate(value, "max({})", "greatest({carried}, {local})")


def running_last(value: str) -> RunningAggregate:
    """Return an aggregate that forward-fills the latest non-null value."""
    return RunningAggregate(value, "last({}, true)", "coalesce({local}, {carried})")


def with_previous(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], segment: str, value: str
) -> DataFrame:
    """Add a ``previous`` column with ``value`` from the key's preceding row, or null for its first row."""
    segment_window, boundary_window = _build_window_specs(keys, order)
    marked_df = _mark_segments(
        rows,
        segment,
        segment_window,
        f"lag({value}) OVER ({segment_window}) AS _neighbour",
    )
    previous_expr = (
        f"IF(_is_first, lag({value}) OVER ({boundary_window}), _neighbour) AS previous"
    )
    return marked_df.selectExpr("*", previous_expr).drop(
        "_neighbour", *_SEGMENT_COLUMNS
    )


def with_running(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    segment: str,
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add running aggregates over each key's rows up to and including the current one."""
    segment_window, boundary_window = _build_window_specs(keys, order)
    local_exprs = []
    carry_exprs = []
    combine_exprs = []
    temp_cols = []
    for name, agg in aggregates.items():
        local_col = f"_local_{name}"
        carry_col = f"_carried_{name}"
        segment_totals = agg.call.format(f"CASE WHEN _is_last THEN {local_col} END")
        carry_in = (
            f"first({carry_col}) OVER ({segment_window} {_FRAME_THROUGH_CURRENT_ROW})"
        )
        local_exprs.append(
            f"{agg.call.format(agg.value)} OVER ({segment_window} {_FRAME_THROUGH_CURRENT_ROW}) AS {local_col}"
        )
        carry_exprs.append(
            f"{segment_totals} OVER ({boundary_window} {_FRAME_BEFORE_CURRENT_ROW}) AS {carry_col}"
        )
        combine_exprs.append(
            f"{agg.combine.format(carried=carry_in, local=local_col)} AS {name}"
        )
        temp_cols += [local_col, carry_col]
    marked_df = _mark_segments(rows, segment, segment_window, *local_exprs)
    return (
        marked_df.selectExpr("*", *carry_exprs)
        .selectExpr("*", *combine_exprs)
        .drop(*temp_cols, *_SEGMENT_COLUMNS)
    )


def _build_window_specs(keys: Sequence[str], order: Sequence[str]) -> tuple[str, str]:
    """Return the window specs for a single segment and for the boundary rows of all of a key's segments."""
    order_by = f"ORDER BY {', '.join(order)}"
    interior_segment = "CASE WHEN NOT (_is_first OR _is_last) THEN _segment END"
    return (
        f"PARTITION BY {', '.join([*keys, '_segment'])} {order_by}",
        f"PARTITION BY {', '.join([*keys, interior_segment])} {order_by}",
    )


def _mark_segments(
    rows: DataFrame, segment: str, segment_window: str, *extra_exprs: str
) -> DataFrame:
    return rows.selectExpr("*", f"{segment} AS _segment").selectExpr(
        "*",
        f"lag(false, 1, true) OVER ({segment_window}) AS _is_first",
        f"lead(false, 1, true) OVER ({segment_window}) AS _is_last",
        *extra_exprs,
    )


def with_quantile(
    rows: DataFrame, input_col: str, name: str, count: int = 1024
) -> DataFrame:
    """Add a column ``name`` that assigns ``input_col`` to one of ``count`` approximate quantile buckets.

    This provides segments for a sort column of unknown distribution, at the cost of one pass over that column.
    """
    quantiles = rows.approxQuantile(
        input_col, [i / count for i in range(1, count)], 1 / count
    )
    splits = [float("-inf"), *sorted(set(quantiles) or {0.0}), float("inf")]
    return Bucketizer(splits=splits, inputCol=input_col, outputCol=name).transform(rows)


@contextmanager
def numbering(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    name: str,
    starts: DataFrame,
) -> Iterator[DataFrame]:
    """Yield ``rows`` with a gapless per-key row number in column ``name``, counting from the key's ``start`` or 0.

    No segments are needed. Rows are range-partitioned, sorted and staged. Each partition numbers its own rows,
    and only the partitions' row counts are shuffled to compute their offsets. The input is cached because range
    partitioning reads it twice.
    """
    sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
        *keys, *order
    )
    id_exprs = (
        "spark_partition_id() AS _slice",
        "monotonically_increasing_id() AS _serial",
    )
    partition_keys = [*keys, "_slice"]
    preceding_count = (
        f"sum(size) OVER (PARTITION BY {', '.join(keys)} ORDER BY _slice) - size"
    )
    offset_expr = f"coalesce(start, 0) + {preceding_count} - first_serial AS _shift"
    with cached(rows), staged(sorted_df.selectExpr("*", *id_exprs)) as partitioned_df:
        sizes_df = aggregate(
            partitioned_df,
            partition_keys,
            "count(*) AS size",
            "min(_serial) AS first_serial",
        )
        with staged(
            lookup_join(sizes_df, starts, keys).selectExpr(*partition_keys, offset_expr)
        ) as offsets_df:
            yield lookup_join(partitioned_df, offsets_df, partition_keys).selectExpr(
                "* EXCEPT (_slice, _serial, _shift)", f"_serial + _shift AS {name}"
            )
