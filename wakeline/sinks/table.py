"""Parquet tables with atomic commits.

Plain Parquet folders cannot be updated safely: a failed overwrite destroys the table, and a retried
micro-batch appends twice. Here Spark writes each change to new ``<partition>/write_id=<id>`` folders, and a
small numbered file in ``_commits`` then lists the folders that make up the table. Uncommitted writes are
invisible to readers. Files are never overwritten and are only deleted on request, so a DataFrame keeps
reading the snapshot it was created from. A table supports one writer at a time; its appends are thread-safe.
"""

import json
import math
import threading
from collections import defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, expr, inline, isnull, lit
from pyspark.sql.types import StructType

from wakeline.files import Folder, escape_glob
from wakeline.functions.quoting import identifier
from wakeline.plans.joins import semi_join, anti_join

# Compact once this many writes have a similar size, so each row is rewritten a logarithmic number of times.
MERGE_FAN_IN = 8
SMALL_WRITE_BYTES = 16 * 2**20
MAX_PRUNING_VALUES = 4096
MAX_LABEL_LENGTH = 128

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Batch(NamedTuple):
    """Idempotency key that lets a table commit a batch at most once. Numbers must increase for each writer."""

    writer: str
    number: int = 0


@dataclass(frozen=True)
class _CommitMetadata:
    """Table metadata stored in a commit file."""

    number: int = 0
    schema: dict | None = None
    partition_by: list[str] = field(default_factory=list)
    keys: list[str] = field(default_factory=list)
    folder_bytes: dict[str, int] = field(default_factory=dict)
    last_batches: dict[str, int] = field(default_factory=dict)
    properties: dict[str, Any] = field(default_factory=dict)


class Table:
    """A Parquet table with atomic, idempotent appends and overwrites.

    ``schema`` is only needed to read the table before its first write. ``cluster_by`` lists non-null integer
    columns with low cardinality per batch, such as a log file number. Files are sorted by these columns, so
    lookups on them can skip data using Parquet statistics. ``gather`` rebalances rows by the partition columns
    to produce fewer, larger files; it can be disabled for tables with few partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None = None,
        partition_by: Sequence[str] = (),
        cluster_by: Sequence[str] = (),
        gather: bool = True,
    ):
        self.spark = spark
        self.keys: list[str] = []
        self.partition_by = list(partition_by)
        self.cluster_by = list(cluster_by)
        self.gather = gather
        self._declared_schema = schema
        self._folder = Folder(spark, path)
        self._known = _CommitMetadata()
        self._turn = threading.RLock()

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._latest().number

    @property
    def properties(self) -> Mapping[str, Any]:
        """Table properties: small metadata values committed atomically with the data."""
        return self._latest().properties

    def set_properties(self, **properties: Any) -> None:
        """Update table properties in a metadata-only commit."""
        base_commit = self._latest()
        self._publish(base_commit, properties=base_commit.properties | properties)

    def has_files(self) -> bool:
        return bool(self._latest().folder_bytes)

    def has_taken(self, batch: Batch | None) -> bool:
        return (
            batch is not None
            and self._latest().last_batches.get(batch.writer, -1) >= batch.number
        )

    def read(self, among: DataFrame | None = None) -> DataFrame:
        """Read the table, optionally semi-joined with ``among`` on all of that DataFrame's columns."""
        return self._narrow(self._scan(self._latest().folder_bytes), among)

    def append(
        self, df: DataFrame, batch: Batch | None = None, **properties: Any
    ) -> None:
        """Append rows, unless ``batch`` has already been committed."""
        with self._turn:
            if not self.has_taken(batch):
                self._commit(
                    self._gathered(df) if self.gather else df, (), batch, properties
                )
                self._merge_similar_writes()

    def append_new(
        self, df: DataFrame, keys: Sequence[str], batch: Batch | None = None
    ) -> None:
        """Append only the rows whose ``keys`` are not already in the table."""
        if self.has_files():
            existing_df = self.read(among=df.selectExpr(*keys))
            df = anti_join(df, existing_df.selectExpr(*keys))
        self.append(df, batch)

    def replace(
        self, df: DataFrame, batch: Batch | None = None, only: Collection | None = None
    ) -> None:
        """Overwrite the table, or just the partitions whose first partition column has a value in ``only``."""
        if self.has_taken(batch):
            return
        replaced_folders = list(self._latest().folder_bytes)
        if only is not None:
            column = self.partition_by[0]
            partitions = {
                f"{column}={_NULL_PARTITION if value is None else value}"
                for value in only
            }
            replaced_folders = [
                folder
                for folder in replaced_folders
                if unquote(folder.split("/")[0]) in partitions
            ]
        self._commit(self._gathered(df) if self.gather else df, replaced_folders, batch)

    def compact(self) -> None:
        """Rewrite the table as a single write."""
        self._merge(self._latest().folder_bytes)

    def unused_folders(self) -> list[str]:
        """List folders left by replaced or failed writes. They are safe to delete while no job or reader is running."""
        return [f"{self._folder.path}/{folder}" for folder in self._unused()]

    def vacuum(self) -> list[str]:
        """Delete the unreferenced folders written by this instance and return the remaining unreferenced ones.

        This invalidates DataFrames that read earlier versions. It must not run concurrently with a write.
        """
        return [
            f"{self._folder.path}/{folder}"
            for folder in self._unused()
            if not self._folder.remove_own(folder)
        ]

    def fold(self, df: DataFrame) -> DataFrame:
        """Merge rows from multiple writes. The base implementation keeps every row."""
        return df

    def _unused(self) -> list[str]:
        commit = self._latest()
        all_folders = self._folder.find("*/" * len(commit.partition_by) + "write_id=*")
        return [folder for folder in all_folders if folder not in commit.folder_bytes]

    def _narrow(self, df: DataFrame, among: DataFrame | None) -> DataFrame:
        if among is None or not self.has_files():
            return df
        for condition in _build_pruning_filters(
            among,
            [c for c in self.partition_by + self.cluster_by if c in among.columns],
        ):
            df = df.filter(condition)
        return semi_join(df, among)

    def _scan(self, folders: Collection[str]) -> DataFrame:
        schema = self._schema()
        if not folders:
            return (
                self.spark.range(1)
                .select(inline(array(lit(None).cast(schema))))
                .limit(0)
            )
        paths = [escape_glob(f"{self._folder.path}/{folder}") for folder in folders]
        df = (
            self.spark.read.schema(schema)
            .option("basePath", self._folder.path)
            .parquet(*paths)
        )
        return df.selectExpr(*map(identifier, schema.names))

    def _schema(self) -> StructType:
        if schema_json := self._latest().schema:
            return StructType.fromJson(schema_json)
        if self._declared_schema is None:
            raise FileNotFoundError(f"no table has been written at {self._folder.path}")
        return StructType.fromDDL(self._declared_schema)

    def _merge_similar_writes(self) -> None:
        size_tiers = defaultdict(list)
        for write in group_folders_by_write(self._latest().folder_bytes):
            size_ratio = max(1, sum(write.values()) / SMALL_WRITE_BYTES)
            size_tiers[math.ceil(math.log(size_ratio, MERGE_FAN_IN))].append(write)
        for writes in size_tiers.values():
            if len(writes) >= MERGE_FAN_IN:
                self._merge([folder for write in writes for folder in write])

    def _merge(self, folders: Collection[str]) -> None:
        self._commit(self._gathered(self.fold(self._scan(folders))), folders)

    def _gathered(self, df: DataFrame) -> DataFrame:
        """Rebalance so that small partitions are coalesced into few files and large ones are split across tasks."""
        return df.hint("rebalance", *self.partition_by) if self.partition_by else df

    def _commit(
        self,
        df: DataFrame,
        replaced_folders: Collection[str],
        batch: Batch | None = None,
        properties: Mapping[str, Any] | None = None,
    ) -> None:
        base_commit, replaced_folders = self._latest(), set(replaced_folders)
        if base_commit.schema and (base_commit.partition_by, base_commit.keys) != (
            self.partition_by,
            self.keys,
        ):
            raise ValueError(
                f"{self._folder.path} is partitioned by {base_commit.partition_by} and keyed by {base_commit.keys}"
            )
        retained = {
            folder: size
            for folder, size in base_commit.folder_bytes.items()
            if folder not in replaced_folders
        }
        self._publish(
            base_commit,
            schema=df.schema.toNullable().jsonValue(),
            partition_by=self.partition_by,
            keys=self.keys,
            folder_bytes=retained | self._write(df),
            last_batches=base_commit.last_batches
            | ({batch.writer: batch.number} if batch else {}),
            properties=base_commit.properties | dict(properties or {}),
        )

    def _publish(self, base_commit: _CommitMetadata, **changes: Any) -> None:
        commit = replace(base_commit, number=base_commit.number + 1, **changes)
        self._folder.publish_text(
            _commit_file(commit.number), json.dumps(asdict(commit))
        )
        self._known = commit

    def _write(self, df: DataFrame) -> dict[str, int]:
        write_id = self._folder.coin_name("write_id=w").removeprefix("write_id=")
        partition_columns = [*self.partition_by, "write_id"]
        df = df.selectExpr("*", f"'{write_id}' AS write_id")
        if self.cluster_by:
            df = df.sortWithinPartitions(*partition_columns, *self.cluster_by)
        df.write.mode("append").partitionBy(*partition_columns).parquet(
            self._folder.path
        )
        folders = self._folder.find(
            "*/" * len(self.partition_by) + f"write_id={write_id}"
        )
        return {folder: self._folder.size(folder) for folder in folders}

    def _latest(self) -> _CommitMetadata:
        """Return the latest commit. Numbers are contiguous, so an exponential search avoids listing the folder."""
        with self._turn:
            version, step = self._known.number, 1
            while step:
                if self._folder.exists(_commit_file(version + step)):
                    version, step = version + step, step * 2
                else:
                    step //= 2
            if version > self._known.number:
                self._known = _CommitMetadata(
                    **json.loads(self._folder.read_text(_commit_file(version)))
                )
            return self._known


def group_folders_by_write(folder_bytes: Mapping[str, int]) -> list[dict[str, int]]:
    """Group a table's folders and their sizes by write ID."""
    writes = defaultdict(dict)
    for folder, size in folder_bytes.items():
        writes[folder.rpartition("=")[2]][folder] = size
    return list(writes.values())


def _build_pruning_filters(among: DataFrame, columns: Sequence[str]) -> list[Column]:
    """Build filters for partition pruning and Parquet pushdown: an IN list for few values, otherwise a range."""
    if not columns:
        return []
    distinct_df = among.select(*columns).distinct()
    distinct_rows = distinct_df.limit(MAX_PRUNING_VALUES + 1).collect()
    if len(distinct_rows) <= MAX_PRUNING_VALUES:
        return [
            _build_in_filter(column, {row[column] for row in distinct_rows})
            for column in columns
        ]
    if len(columns) > 1:
        return [
            condition
            for column in columns
            for condition in _build_pruning_filters(among, [column])
        ]
    column = col(columns[0])
    min_value, max_value, has_null = distinct_df.select(
        F.min(column), F.max(column), bool_or(column.isNull())
    ).first()
    return [column.between(min_value, max_value) | (column.isNull() & has_null)]


def _build_in_filter(column: str, values: set) -> Column:
    """Build a null-safe IN filter. Integer lists can be long, so they are sent as SQL to avoid a JVM call per value."""
    non_null_values = values - {None}
    if non_null_values and all(type(value) is int for value in non_null_values):
        in_filter = expr(
            f"{identifier(column)} IN ({', '.join(map(str, non_null_values))})"
        )
    else:
        in_filter = col(column).isin(non_null_values)
    return in_filter | (isnull(column) & (None in values))


def _commit_file(version: int) -> str:
    return f"_commits/{version:012d}.json"


def store(
    df: DataFrame, path: str, partition_by: Sequence[str] = (), gather: bool = True
) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    table = Table(df.sparkSession, path, partition_by=partition_by, gather=gather)
    table.replace(df)
    return table.read()


def safe_partition_value(name_expr: str) -> str:
    """Return SQL for a path-safe partition value: empty names get a placeholder, long ones a prefix plus a hash."""
    encoded = f"coalesce(nullif(url_encode({name_expr}), ''), '%')"
    return f"IF(length({encoded}) > {MAX_LABEL_LENGTH}, concat(left({encoded}, {MAX_LABEL_LENGTH}), md5({name_expr})), {encoded})"


def store_by_source_table(df: DataFrame, path: str, gather: bool = True) -> DataFrame:
    """Like :func:`store`, with one partition per ``db_name`` and ``table_name``."""
    partition_expr = safe_partition_value("concat(db_name, '.', table_name)")
    return store(
        df.selectExpr("*", f"{partition_expr} AS source"), path, ["source"], gather
    ).drop("source")
