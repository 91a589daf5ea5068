"""Merge-on-read tables with one row per key, updated without rewriting unaffected rows.

Each batch is reduced by key and appended. Rows that share a key across writes are merged on read and during
compaction, so the cost of a write scales with the batch size rather than the table size.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.plans.joins import semi_join
from wakeline.plans.reduce import aggregate, first_per_key, last_per_key
from wakeline.plans.staging import cached
from wakeline.sinks.table import Batch, Table, group_folders_by_write


def build_weighted_delta(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Build a delta containing the old rows with ``weight`` -1 and the new rows with ``weight`` 1."""
    return before_df.selectExpr("*", "-1L AS weight").unionByName(
        after_df.selectExpr("*", "1L AS weight")
    )


class KeyedTable(Table):
    """Base class. ``fold`` reduces to one row per key, regardless of row order or how rows are split across writes."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options: Any,
    ):
        super().__init__(spark, path, schema, **options)
        self.keys = list(keys)

    def merge(
        self, df: DataFrame, batch: Batch | None = None, **properties: Any
    ) -> None:
        """Merge ``df`` into the table, unless ``batch`` has already been committed."""
        self.append(self.fold(df), batch, **properties)

    def read(
        self, among: DataFrame | None = None, where: str | None = None
    ) -> DataFrame:
        """Read the current rows, optionally filtered by a semi join with ``among`` and the ``where`` predicate.

        Only keys with a matching row in at least one write are merged.
        """
        folders = self._latest().folder_bytes
        df = self._narrow(self._scan(folders), among).filter(where or "true")
        if len(group_folders_by_write(folders)) <= 1:
            return df
        if where is None and (among is None or set(among.columns) <= set(self.keys)):
            return self.fold(df)
        current_df = self.read(among=df.selectExpr(*self.keys)).filter(where or "true")
        return current_df if among is None else semi_join(current_df, among)

    def versions(self, among: DataFrame) -> DataFrame:
        """Read the stored row versions matching ``among`` without merging them, including superseded versions."""
        return super().read(among)

    @contextmanager
    def revising(self, df: DataFrame, batch: Batch) -> Iterator[DataFrame]:
        """Yield the delta that merging ``df`` will produce, then commit the merge at the end of the ``with`` block.

        The delta holds the affected keys' rows before (``weight`` -1) and after (``weight`` 1), which is enough to
        maintain sums over the table incrementally. The table commits last, so a retried batch sees the same delta.
        """
        with cached(self.fold(df)) as reduced_df:
            yield self._revisions(reduced_df)
            self.append(reduced_df, batch)

    def _revisions(self, reduced_df: DataFrame) -> DataFrame:
        if not self.has_files():
            return reduced_df.selectExpr("*", "1L AS weight")
        before_df = self.read(among=reduced_df.selectExpr(*self.keys))
        return build_weighted_delta(
            before_df, self.fold(before_df.unionByName(reduced_df))
        )


class LatestTable(KeyedTable):
    """Keeps the row with the highest ``order`` value for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: str,
        **options: Any,
    ):
        super().__init__(spark, path, schema, keys, **options)
        self.order = order

    def fold(self, df: DataFrame) -> DataFrame:
        return last_per_key(df, self.keys, self.order)


class EarliestTable(KeyedTable):
    """Keeps the row with the lowest ``order`` value for each key."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        order: str,
        **options: Any,
    ):
        super().__init__(spark, path, schema, keys, **options)
        self.order = order

    def fold(self, df: DataFrame) -> DataFrame:
        return first_per_key(df, self.keys, self.order)


class DistinctTable(KeyedTable):
    """Deduplicates rows on all columns."""

    def __init__(self, spark: SparkSession, path: str, schema: str, **options: Any):
        super().__init__(
            spark, path, schema, StructType.fromDDL(schema).names, **options
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return df.distinct()


class SumTable(KeyedTable):
    """Sums all non-key columns by key. Values may be negative; keys whose sums are all zero are dropped."""

    def fold(self, df: DataFrame) -> DataFrame:
        value_fields = [
            field for field in self._schema() if field.name not in self.keys
        ]
        sum_exprs = [
            f"CAST(sum({f.name}) AS {f.dataType.simpleString()}) AS {f.name}"
            for f in value_fields
        ]
        return aggregate(df, self.keys, *sum_exprs).filter(
            " OR ".join(f"{f.name} != 0" for f in value_fields)
        )


class ResultTable(LatestTable):
    """Stores results that a job recomputes. The latest upsert or delete for each key takes precedence."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        **options: Any,
    ):
        versioned_schema = f"{schema}, written_in bigint, is_present boolean"
        super().__init__(
            spark,
            path,
            versioned_schema,
            keys,
            order="struct(written_in, is_present)",
            **options,
        )

    def current(
        self, among: DataFrame | None = None, where: str | None = None
    ) -> DataFrame:
        """Read the current rows as in :meth:`read`, excluding tombstones."""
        return (
            self.read(among, where)
            .filter("is_present")
            .drop("written_in", "is_present")
        )

    def upsert(
        self,
        df: DataFrame,
        batch: Batch | None = None,
        remove: DataFrame | None = None,
        **properties: Any,
    ) -> None:
        """Delete the keys in ``remove`` and upsert ``df`` in a single commit. ``df`` must be unique by key."""
        version_expr = f"{self.version + 1}L AS written_in"
        df = df.selectExpr("*", version_expr, "true AS is_present")
        if remove is not None and self.has_files():
            tombstones = remove.selectExpr(
                *self.keys, version_expr, "false AS is_present"
            )
            df = self.fold(df.unionByName(tombstones, allowMissingColumns=True))
        self.append(df, batch, **properties)
