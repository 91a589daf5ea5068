"""Read line-oriented log files from a folder tree.

Spark's built-in file sources are unsuitable for logs: they skip names that start with ``.`` or ``_``, fail on names
containing a colon, strip byte order marks, and hold the entire listing on the driver. Here executor tasks list the
folders and read the raw bytes, which Spark then splits into lines.
"""

import io
import math
import sys
from collections.abc import Iterator
from functools import partial
from itertools import batched

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from wakeline.files import Folder, resolve_filesystem
from wakeline.functions.text import is_not_blank
from wakeline.plans.staging import materialize

cloudpickle.register_pickle_by_value(sys.modules[__name__])

TASK_BYTES = 128 * 2**20
# Number of folder levels that are each followed by a repartition. Deeper levels are listed recursively within a task.
DISTRIBUTED_LISTING_LEVELS = 2
# These files are decompressed on read and are not splittable.
COMPRESSED_EXTENSIONS = (".gz", ".bz2", ".zst", ".lz4")

_CHUNK_BYTES = 2**20
# Estimated cost of opening a file, as the number of bytes that could be read in the same time.
_OPEN_COST_BYTES = 2**18
_ENTRY_SCHEMA = "file_path string, is_folder boolean, modified_ms bigint, size bigint"
_CHUNK_SCHEMA = "file_path string, modified_ms bigint, start bigint, content binary"


class LogFolder:
    """Reads every file under a folder, regardless of name. Files larger than ``split_bytes`` are split across tasks."""

    def __init__(self, spark: SparkSession, path: str, split_bytes: int = TASK_BYTES):
        self.spark, self.split_bytes = spark, split_bytes
        self._root = Folder(spark, path).path

    def files(self) -> DataFrame:
        """Return each file's relative ``file_path``, ``modified_ms`` and ``size``. Each evaluation lists the folder."""
        entries_df = self.spark.range(0, 1, numPartitions=1).selectExpr(
            "'' AS file_path", "true AS is_folder", "0L AS modified_ms", "0L AS size"
        )
        for _ in range(DISTRIBUTED_LISTING_LEVELS):
            entries_df = entries_df.mapInArrow(
                partial(_expand_folders, self._root, False), _ENTRY_SCHEMA
            )
            entries_df = entries_df.repartition(
                self.spark.sparkContext.defaultParallelism, "file_path"
            )
        return entries_df.mapInArrow(
            partial(_expand_folders, self._root, True), _ENTRY_SCHEMA
        ).drop("is_folder")

    def lines(self, files_df: DataFrame | None = None) -> DataFrame:
        """Return each non-blank ``line`` with its ``file_path``, ``modified_ms`` and ``line_order`` within the file.

        Pass materialized rows from :meth:`files` to read only those files without listing the folder again.
        """
        files_df = materialize(self.files()) if files_df is None else files_df
        cost_bytes = files_df.selectExpr(
            f"coalesce(sum(size + {_OPEN_COST_BYTES}), 0)"
        ).first()[0]
        num_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(cost_bytes / TASK_BYTES),
        )
        is_compressed = " OR ".join(
            f"endswith(file_path, '{suffix}')" for suffix in COMPRESSED_EXTENSIONS
        )
        splits_df = (
            files_df.selectExpr(
                "*",
                f"IF({is_compressed}, 0, greatest(size - 1, 0) DIV {self.split_bytes}) AS last",
            )
            .selectExpr("*", "explode(sequence(0, last)) AS split")
            .selectExpr(
                "file_path",
                "modified_ms",
                f"split * {self.split_bytes} AS start",
                f"IF(split < last, (split + 1) * {self.split_bytes}, NULL) AS end",
            )
        )
        chunks_df = splits_df.repartition(
            num_partitions, "file_path", "start"
        ).mapInArrow(partial(_read_splits, self._root), _CHUNK_SCHEMA)
        lines_df = chunks_df.selectExpr(
            "*", r"posexplode(split(string(content), r'[\r\n]')) AS (place, line)"
        )
        return lines_df.filter(is_not_blank("line")).selectExpr(
            "file_path", "modified_ms", "start + place AS line_order", "line"
        )


def _expand_folders(
    root: str, to_any_depth: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Replace each folder entry with its contents, recursively if ``to_any_depth`` is set."""
    fs, base_path = resolve_filesystem(root)

    def list_entries(folder: str) -> Iterator[dict]:
        for info in fs.get_file_info(FileSelector(f"{base_path}/{folder}".rstrip("/"))):
            path = info.path[len(base_path) + 1 :]
            if info.type == FileType.File:
                yield dict(
                    file_path=path,
                    is_folder=False,
                    modified_ms=info.mtime_ns // 10**6,
                    size=info.size,
                )
            elif info.type == FileType.Directory and to_any_depth:
                yield from list_entries(path)
            elif info.type == FileType.Directory:
                yield dict(file_path=path, is_folder=True, modified_ms=0, size=0)

    inputs = (entry for batch in batches for entry in batch.to_pylist())
    expanded = (
        e
        for entry in inputs
        for e in (list_entries(entry["file_path"]) if entry["is_folder"] else [entry])
    )
    return (
        pa.RecordBatch.from_pylist(list(entries))
        for entries in batched(expanded, 10_000)
    )


def _read_splits(
    root: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Read file splits in chunks aligned to line boundaries."""
    (fs, base_path), rows, buffered_bytes = resolve_filesystem(root), [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        path = f"{base_path}/{split['file_path']}"
        end = split.pop("end") or sys.maxsize
        with (
            fs.open_input_stream(path)
            if path.endswith(COMPRESSED_EXTENSIONS)
            else fs.open_input_file(path)
        ) as file:
            for start, content in _read_chunks(file, split["start"], end):
                rows.append(split | {"start": start, "content": content})
                buffered_bytes += len(content)
                if buffered_bytes >= _CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(rows)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows)


def _read_chunks(
    file: pa.NativeFile, start: int, end: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a split's chunks with their offsets. A line that crosses a boundary belongs to the split it starts in."""
    if start:
        file.seek(start - 1)
    # Latin-1 maps each byte to one character, so all newline styles are detected without altering the data.
    reader = io.TextIOWrapper(file, "latin-1", newline="")
    offset = start - 1 + len(reader.readline()) if start else 0
    while offset < end and (
        chunk := reader.read(min(_CHUNK_BYTES, end - 1 - offset)) + reader.readline()
    ):
        yield offset, chunk.encode("latin-1")
        offset += len(chunk)
