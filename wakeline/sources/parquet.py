"""Streaming source for Parquet files."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.files import escape_glob

BATCH_BYTES_PER_CORE = 256 * 2**20
# By default Spark ignores files over a week older than the newest one, which could skip restored or backfilled files.
_MAX_FILE_AGE = "3650000d"


def parquet_stream(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Stream a folder of incoming Parquet files, or a single file.

    The micro-batch size limit scales with cluster size, so the data cached per core stays bounded during a backlog.
    Files are never skipped because of their age.
    """
    parent, slash, name = str(path).rstrip("/").rpartition("/")
    # The file stream source rejects a single file path, but accepts a glob that matches only that file.
    pattern = f"{escape_glob(parent)}{slash}{{{escape_glob(name)}}}"
    batch_bytes = BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    reader = spark.readStream.schema(schema).options(
        maxBytesPerTrigger=batch_bytes, maxFileAge=_MAX_FILE_AGE
    )
    return reader.parquet(pattern)
