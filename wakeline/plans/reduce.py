"""Reduce to one row per key using aggregations, so hot keys are combined map-side before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.quoting import identifier


def aggregate(df: DataFrame, keys: Sequence[str], *agg_exprs: str) -> DataFrame:
    """Run ``groupBy(...).agg(...)`` with SQL expression strings, in the style of ``selectExpr``."""
    return df.groupBy(*map(expr, keys)).agg(*map(expr, agg_exprs))


def last_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the maximum ``order_by`` value for each key."""
    return _select_row_per_key("max_by", df, keys, order_by)


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: str) -> DataFrame:
    """Return the row with the minimum ``order_by`` value for each key."""
    return _select_row_per_key("min_by", df, keys, order_by)


def _select_row_per_key(
    agg_func: str, df: DataFrame, keys: Sequence[str], order_by: str
) -> DataFrame:
    columns = df.columns
    value_cols = ", ".join(identifier(name) for name in columns if name not in keys)
    aggregated = aggregate(
        df,
        [*map(identifier, keys)],
        f"{agg_func}(struct({value_cols}), {order_by}) AS _picked",
    )
    return aggregated.selectExpr(
        *(
            identifier(name) if name in keys else f"_picked.{identifier(name)}"
            for name in columns
        )
    )
