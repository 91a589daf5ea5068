"""Many-to-one joins that let adaptive query execution (AQE) handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.quoting import identifier


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has at most one row per join key, using null-safe equality.

    No broadcast is forced. Spark broadcasts ``lookup_df`` if its size is under the session's threshold, and
    otherwise shuffles both sides and splits skewed partitions across tasks. It splits them only when the join
    has its own shuffle on both sides and no downstream step relies on its partitioning. Null-safe equality
    ensures both, even next to an aggregation on the same keys, because it partitions differently.
    """
    aliases = {key: f"_lookup_{index}" for index, key in enumerate(join_keys)}
    condition = " AND ".join(
        f"{identifier(key)} <=> {alias}" for key, alias in aliases.items()
    )
    return df.join(lookup_df.withColumnsRenamed(aliases), expr(condition), how).drop(
        *aliases.values()
    )


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``, joining on all columns of ``keys_df``."""
    return lookup_join(df, keys_df.distinct(), keys_df.columns, "left_anti")
