"""Apply NumPy and Arrow functions to Spark DataFrames in bounded-size batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    inline,
    lit,
    make_valid_utf8,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from wakeline.functions.quoting import identifier

BATCH_BYTES = 4 * 2**20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set a small Arrow batch size unless one is already configured. Processing a batch uses 30x its size in memory."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def sanitize_text(column_name: str = "text") -> Column:
    """Make a text column safe for Python by replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return coalesce(
        make_valid_utf8(col(identifier(column_name)).cast("string")), lit("")
    )


def with_computed_columns(
    df: DataFrame, func: Callable[..., Sequence], schema_ddl: str, *inputs: Column
) -> DataFrame:
    """Add the columns in ``schema_ddl``, replacing any with the same names. Only ``inputs`` leave the JVM.

    ``func`` takes one Arrow array per input and returns one sequence per new column.
    """
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def compute_struct(*arrays: pa.Array) -> pa.Array:
        columns = [
            pa.array(values, field.type)
            for values, field in zip(func(*arrays), fields, strict=True)
        ]
        return pa.StructArray.from_arrays(columns, fields=fields)

    passthrough_columns = [
        identifier(name) for name in df.columns if name.lower() not in schema.names
    ]
    # Wrap the UDF in a generator so it is evaluated only once, even if a downstream filter uses its result.
    return df.select(
        *passthrough_columns, inline(array(arrow_udf(compute_struct, schema)(*inputs)))
    )


def map_batches(
    df: DataFrame, func: Callable[[Iterator[pa.RecordBatch]], Iterable], schema_ddl: str
) -> DataFrame:
    """Apply ``mapInArrow`` with a function that yields each batch as one sequence per column of ``schema_ddl``."""
    limit_arrow_batch_size(df.sparkSession)
    schema = StructType.fromDDL(schema_ddl)
    fields = list(to_arrow_type(schema))

    def process_batches(batches):
        for columns in func(batches):
            arrays = [
                pa.array(values, field.type)
                for values, field in zip(columns, fields, strict=True)
            ]
            yield pa.record_batch(arrays, schema=pa.schema(fields))

    return df.mapInArrow(process_batches, schema)


def map_small_groups(
    df: DataFrame,
    group_keys: Sequence[str],
    sort_keys: Sequence[str],
    func: Callable[[pa.RecordBatch, np.ndarray], Iterable],
    schema_ddl: str,
) -> DataFrame:
    """Apply ``func`` to batches of complete, sorted groups, passing each batch and its group offsets.

    Unlike ``applyInArrow``, this has no per-group overhead. Group keys must be integers and group sizes bounded.
    """

    def get_group_offsets(batch: pa.RecordBatch) -> np.ndarray:
        key_changed = np.any(
            [np.diff(batch[key].to_numpy()) != 0 for key in group_keys], axis=0
        )
        return np.concatenate([[0], np.flatnonzero(key_changed) + 1, [batch.num_rows]])

    def process_groups(batches):
        pending = []
        for batch in batches:
            batch = pa.concat_batches([*pending, batch])
            offsets = get_group_offsets(batch)[:-1]
            pending = [batch.slice(offsets[-1])]
            if offsets[-1]:
                yield from func(batch.slice(0, offsets[-1]), offsets)
        for batch in pending:
            yield from func(batch, get_group_offsets(batch))

    return map_batches(
        df.repartition(*group_keys).sortWithinPartitions(*group_keys, *sort_keys),
        process_groups,
        schema_ddl,
    )
