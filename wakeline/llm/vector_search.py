"""Exact top-k search by inner product with a vector-approximation file (Weber, Schek and Blott, 1998).

Each dimension is quantized into equal-frequency cells, and a vector is approximated by its cell in each dimension. With
the negated inner product as distance, the cells give lower and upper bounds on each vector's distance from a query. A
search scans the approximations, prunes vectors beyond the kth smallest upper bound, and then reads exact vectors in
lower-bound order until the next bound exceeds the kth best distance so far.

Query blocks are paired with vector blocks in tasks of bounded size, and the per-block top-k are merged for each query.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    desc,
    expr,
    forall,
    greatest,
    least,
    lit,
    percentile_approx,
    posexplode,
    row_number,
)
from pyspark.sql.types import IntegralType

from wakeline.llm.arrays import slice_by_size
from wakeline.llm.tasks import with_computed_columns
from wakeline.llm.texts import binary_array, flatten_bytes
from wakeline.plans.staging import collect_small, materialize

CELLS = 64
MAX_DIMENSIONS = 16_384
# Components per vector block, components per query block, and distance bounds held in memory at once.
BLOCK_VALUES = 2**19
QUERY_BLOCK_VALUES = 2**17
BOUNDS_AT_ONCE = 2**20

_INT64_MAX = np.iinfo(np.int64).max


class ApproximationFile(NamedTuple):
    """Materialized ``(vec_id, vector, cells)`` rows. ``marks`` holds the cell boundaries, one row per dimension."""

    rows: DataFrame
    marks: np.ndarray


def is_finite(vector_col: str) -> Column:
    """Return whether a vector is non-null and has no null, infinite or NaN components."""
    return coalesce(
        forall(vector_col, lambda value: F.abs(value.cast("double")) < math.inf),
        lit(False),
    )


def index_vectors(
    vectors: DataFrame, vector_col: str = "embedding"
) -> ApproximationFile:
    """Index every row with an integer ``vec_id`` and a finite vector, skipping all other rows.

    Integer components are cast to bigint and all others to double. Short or empty vectors are treated as zero-padded
    to the longest length. Duplicate rows are all indexed. Cell boundaries are fitted on all vectors.
    """
    is_integral = isinstance(
        vectors.schema[vector_col].dataType.elementType, IntegralType
    )
    valid_df = _select_valid_vectors(
        vectors, vector_col, "array<bigint>" if is_integral else "array<double>"
    )
    values_df = valid_df.select(
        posexplode(col("vector").cast("array<double>")).alias("dimension", "value")
    )
    quantiles = percentile_approx(
        "value", [cell / CELLS for cell in range(1, CELLS)], 4 * CELLS
    )
    # The range must include zero because short vectors are zero-padded.
    min_value = least(F.min("value"), lit(0.0))
    max_value = greatest(F.max("value"), lit(0.0))
    marks_df = values_df.groupBy("dimension").agg(
        concat(array(min_value), quantiles, array(max_value))
    )
    mark_rows = sorted(collect_small(marks_df, MAX_DIMENSIONS, "dimensions"))
    marks = (
        np.array([marks for _, marks in mark_rows])
        if mark_rows
        else np.zeros((1, CELLS + 1))
    )

    def quantize(batch: pa.Array) -> list[pa.Array]:
        columns = _to_matrix(batch, len(marks)).T
        cells = np.array(list(map(np.searchsorted, marks[:, 1:-1], columns)), np.uint8)
        return [binary_array(cells.T.ravel(), len(marks) * np.arange(len(batch) + 1))]

    return ApproximationFile(
        materialize(
            with_computed_columns(valid_df, quantize, "cells binary", col("vector"))
        ),
        marks,
    )


def search(
    index: ApproximationFile,
    queries: DataFrame,
    k: int,
    vector_col: str = "embedding",
    skip_own_id: bool = False,
    block_values: int = BLOCK_VALUES,
) -> DataFrame:
    """Return up to ``k`` highest inner products per query as ``(query_id, rank, vec_id, score)`` rows.

    Queries have the same columns as the indexed input and are cast to its vector type. Ties go to the smaller
    ``vec_id``. ``skip_own_id`` excludes rows with the query's own id. Queries are deduplicated by id, keeping the
    smallest vector. Integer scores saturate on 64-bit overflow.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    marks = index.marks
    vector_type = index.rows.schema["vector"].dataType
    queries = materialize(
        _select_valid_vectors(queries, vector_col, vector_type)
        .groupBy("vec_id")
        .agg(F.min("vector").alias("vector"))
    )
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(1, math.ceil(index.rows.count() * len(marks) / block_values))
    num_query_blocks = max(
        math.ceil(parallelism / num_blocks),
        math.ceil(queries.count() * len(marks) / QUERY_BLOCK_VALUES),
    )

    def group_by_tile(df: DataFrame, tile_expr: str, num_replicas: int):
        replicated_df = df.selectExpr(
            "*", f"explode(sequence(0, {num_replicas - 1})) AS facing"
        ).withColumn("tile", expr(tile_expr))
        return replicated_df.drop("facing").groupBy("tile")

    def search_tile(vector_block: pa.Table, query_block: pa.Table) -> pa.Table:
        return VectorBlock(vector_block, marks).search(query_block, k, skip_own_id)

    vector_tiles = group_by_tile(
        index.rows,
        f"pmod(xxhash64(vec_id, vector), {num_blocks}) * {num_query_blocks}L + facing",
        num_query_blocks,
    )
    query_tiles = group_by_tile(
        queries,
        f"facing * {num_query_blocks}L + pmod(xxhash64(vec_id), {num_query_blocks})",
        num_blocks,
    )
    schema = f"query_id bigint, vec_id bigint, score {vector_type.elementType.simpleString()}"
    candidates_df = vector_tiles.cogroup(query_tiles).applyInArrow(search_tile, schema)
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(col("rank") <= k)


class VectorBlock:
    """An in-memory block of an approximation file. ``reads`` counts the exact vectors read by searches."""

    def __init__(self, rows: pa.Table, marks: np.ndarray):
        cells = flatten_bytes(rows["cells"])[0].reshape(len(rows), len(marks))
        dimensions = np.arange(len(marks))
        self._corners = np.hstack(
            [marks[dimensions, cells + 1], marks[dimensions, cells]]
        ).T
        self._magnitudes = np.abs(marks).max(axis=1)
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows["vector"], len(marks))
        self._whole = self._vectors.dtype.kind == "i"
        self.reads = 0

    def search(self, queries: pa.Table, k: int, skip_own_id: bool) -> pa.Table:
        ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries["vector"], len(self._magnitudes))
        results = [(ids[:0], ids[:0], vectors[:0, 0])]
        for chunk in slice_by_size(np.full(len(ids), len(self._ids)), BOUNDS_AT_ONCE):
            bounds = self._distance_bounds(vectors[chunk])
            for query_id, query, lower, upper in zip(
                ids[chunk], vectors[chunk], *bounds, strict=True
            ):
                eligible = (
                    self._ids != query_id
                    if skip_own_id
                    else np.ones(len(self._ids), bool)
                )
                upper = upper[eligible]
                threshold = (
                    np.partition(upper, k - 1)[k - 1] if len(upper) >= k else np.inf
                )
                rows, distances = self._nearest(
                    query, np.flatnonzero(eligible & (lower <= threshold)), lower, k
                )
                results.append(
                    (np.full(len(rows), query_id), self._ids[rows], -distances)
                )
        return pa.table(
            list(map(np.concatenate, zip(*results, strict=True))),
            ["query_id", "vec_id", "score"],
        )

    def _distance_bounds(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Compute lower and upper bounds per query-vector pair from cells alone, widened for floating-point error."""
        positive = np.maximum(queries, 0.0)
        negative = np.minimum(queries, 0.0)
        error = (
            4
            * len(self._corners)
            * np.finfo(float).eps
            * ((positive - negative) @ self._magnitudes)[:, None]
        )
        lower = -np.hstack([positive, negative]) @ self._corners - error
        upper = -np.hstack([negative, positive]) @ self._corners + error
        if self._whole:
            return np.minimum(lower, _INT64_MAX, out=lower), np.maximum(
                upper, -_INT64_MAX, out=upper
            )
        return lower, upper

    def _nearest(
        self, query: np.ndarray, candidates: np.ndarray, lower: np.ndarray, k: int
    ) -> tuple[np.ndarray, ...]:
        """Score candidates in lower-bound order, doubling the batch size, until none left can beat or tie the top k."""
        pending = candidates[np.argsort(lower[candidates])]
        batch_size = 2 * k
        rows, distances = pending[:0], query[:0]
        while len(pending) and (len(rows) < k or lower[pending[0]] <= distances[-1]):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = 2 * batch_size
            rows = np.append(rows, batch)
            distances = np.append(distances, self._distances(query, batch))
            top_k = np.lexsort((self._ids[rows], distances))[:k]
            rows, distances = rows[top_k], distances[top_k]
        return rows, distances

    def _distances(self, query: np.ndarray, rows: np.ndarray) -> np.ndarray:
        self.reads += len(rows)
        if (
            self._whole
            and np.abs(query.astype(float)) @ self._magnitudes > _INT64_MAX / 2
        ):
            products = self._vectors[rows].astype(object) @ query.astype(object)
            return -np.clip(products, -_INT64_MAX, _INT64_MAX).astype(np.int64)
        return -(self._vectors[rows] * query).sum(axis=1)


def _select_valid_vectors(
    vectors: DataFrame, vector_col: str, vector_type
) -> DataFrame:
    valid_df = vectors.filter(col("vec_id").isNotNull() & is_finite(vector_col))
    return valid_df.select(
        col("vec_id").cast("bigint"), col(vector_col).cast(vector_type).alias("vector")
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors, zero-padded or truncated to ``width``. Truncated components would only be multiplied by zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    values = vectors.flatten().to_numpy()
    lengths = vectors.value_lengths().to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]
