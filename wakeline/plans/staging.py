"""Utilities for repartitioning, caching, materializing and collecting intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from functools import cache
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession

from wakeline.files import Folder, escape_glob

MAX_TASKS_PER_SPLIT = 8
MAX_CONCURRENT_ACTIONS = 8

_SUBFOLDER = "wakeline"


def shared_folder(spark: SparkSession) -> str:
    """The folder that every machine of the cluster can reach, as named by ``spark.checkpoint.dir``.

    Only a session on a single machine may go without the setting; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    temp_dir = tempfile.mkdtemp(prefix="wakeline-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return Path(temp_dir).as_uri()


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/{_SUBFOLDER}/{prefix}-{uuid.uuid4().hex}"


def temporary_folder(spark: SparkSession) -> AbstractContextManager[str]:
    """Return a context manager for a new subdirectory of the shared directory that is deleted on exit."""
    return Folder(spark, f"{shared_folder(spark)}/{_SUBFOLDER}").temporary_subfolder()


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly compute ``rows`` and truncate the lineage, in a way that survives executor loss.

    The data is written as Parquet rather than checkpointed, so that downstream steps can prune columns
    and Spark plans joins with the actual size instead of an estimate.
    """
    return _write_and_reload(rows, scratch_folder(rows.sparkSession, "stage"))


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Like :func:`materialize`, but delete the staged files when the ``with`` block exits."""
    with temporary_folder(rows.sparkSession) as temp_dir:
        yield _write_and_reload(rows, f"{temp_dir}/rows")


def _write_and_reload(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_small_scan(rows: DataFrame, *keys: str) -> DataFrame:
    """Repartition a scan to parallelize parsing, but only if it would leave at least half of the cores idle."""
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    num_splits = rows.rdd.getNumPartitions()
    if not 0 < 2 * num_splits <= num_cores:
        return rows
    return rows.repartition(min(num_cores, MAX_TASKS_PER_SPLIT * num_splits), *keys)


def collect_small(rows: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect ``rows`` to the driver. Raise rather than truncate if there are more than ``max_rows``."""
    collected = rows.limit(max_rows + 1).collect()
    if len(collected) > max_rows:
        raise ValueError(f"expected at most {max_rows} {description}")
    return collected


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently, so that small writes do not queue behind large ones.

    Results are returned in input order. All actions finish before this function returns or raises.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
