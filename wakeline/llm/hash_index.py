"""An extendible hash index of byte strings, stored in a folder shared by all executors.

The *directory* maps the leading bits of a hash to a bucket, and each bucket is a Parquet file of its distinct keys.
Before a batch is inserted, every bucket that would overflow is split on one more bit, doubling the directory if the
bucket is already at the global depth. A single task per bucket then merges the batch's keys in that hash range into a
new file. Hash collisions are resolved by chaining and comparing the key bytes.

Files are immutable. A batch is committed when its directory is written, so a failed batch has no effect.
"""

import hashlib
import math
import secrets
from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from wakeline.files import Folder, resolve_filesystem
from wakeline.llm.shared_files import written_whole
from wakeline.llm.tasks import map_batches
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached, materialize

HASH_BITS = 62
BUCKET_BYTES = 32 * 2**20
# The directory has 2 ** depth slots, which bounds the data collected to the driver and sent to tasks. At MAX_DEPTH,
# buckets grow instead of splitting.
FIRST_DEPTH, MAX_DEPTH = 3, 22
# Memory overhead per entry, excluding its key.
ENTRY_BYTES = 300
COMBINER_BYTES = 8 * 2**20

_ROUTED_SCHEMA = (
    "bucket int, hash bigint, key binary, doc_id bigint, rank bigint, copies bigint"
)
_MERGED_SCHEMA = "bucket int, bucket_bytes bigint, sha256 string, doc_id bigint, rank bigint, copies bigint"


class Entry(NamedTuple):
    """A key, its occurrence count, and its canonical document (highest rank, ties broken by lowest id)."""

    hash: int
    key: bytes
    doc_id: int | None
    rank: int
    copies: int

    def merged(self, other: "Entry") -> "Entry":
        canonical = min(
            self,
            other,
            key=lambda entry: (-entry.rank, entry.doc_id is None, entry.doc_id or 0),
        )
        return canonical._replace(copies=self.copies + other.copies)


class ChainedHashTable:
    """A hash table of distinct keys that resolves collisions by separate chaining."""

    def __init__(self, entries: Iterable[Entry] = ()):
        self.by_hash: dict[int, list[Entry]] = defaultdict(list)
        self.size = 0
        for entry in entries:
            self.add(entry)

    def __iter__(self) -> Iterator[Entry]:
        return (entry for chain in self.by_hash.values() for entry in chain)

    def add(self, entry: Entry) -> int:
        """Upsert an entry, merging it with any existing entry for the same key, and return its index in the chain."""
        chain = self.by_hash[entry.hash]
        for index, existing in enumerate(chain):
            if existing.key == entry.key:
                chain[index] = existing.merged(entry)
                return index
        chain.append(entry)
        self.size += len(entry.key) + ENTRY_BYTES
        return len(chain) - 1


class Directory(NamedTuple):
    """Maps each slot to its bucket's local depth, file id (0 if none), and the slot's share of the bucket's bytes.

    A bucket's id is its first slot. Both halves of a split bucket share the original file until they are rewritten.
    """

    depths: np.ndarray
    files: np.ndarray
    sizes: np.ndarray

    @classmethod
    def empty(cls) -> "Directory":
        num_slots = 2**FIRST_DEPTH
        return cls(
            np.full(num_slots, FIRST_DEPTH, np.int8),
            np.zeros(num_slots, np.int64),
            np.zeros(num_slots, np.float32),
        )

    @property
    def depth(self) -> int:
        return len(self.depths).bit_length() - 1

    def spans(self, slots) -> np.ndarray:
        """Return the number of slots spanned by each slot's bucket."""
        return np.int64(1) << self.depth - self.depths[slots]

    def buckets(self, slots: np.ndarray | None = None) -> np.ndarray:
        """Return the bucket id of each given slot (all slots by default)."""
        slots = np.arange(len(self.depths)) if slots is None else slots
        return slots - slots % self.spans(slots)

    def hash_range(self, bucket: int) -> range:
        shift = HASH_BITS - self.depth
        return range(bucket << shift, bucket + int(self.spans(bucket)) << shift)

    def doubled(self) -> "Directory":
        return Directory(
            self.depths.repeat(2), self.files.repeat(2), self.sizes.repeat(2) / 2
        )

    def with_room_for(
        self, incoming_bytes: np.ndarray, bucket_bytes: int
    ) -> "Directory":
        """Split buckets until each fits its share of ``incoming_bytes`` (per hash range) or covers a single range."""
        directory = self
        while True:
            buckets = directory.buckets()
            slot_bytes = directory.sizes + incoming_bytes.reshape(len(buckets), -1).sum(
                axis=1
            )
            overflows = np.bincount(buckets, slot_bytes)[buckets] > bucket_bytes
            should_split = overflows & (
                directory.depths < math.log2(len(incoming_bytes))
            )
            if not should_split.any():
                return directory
            if directory.depths[should_split].max() == directory.depth:
                directory = directory.doubled()
            else:
                directory = directory._replace(depths=directory.depths + should_split)

    def with_written(
        self, buckets: np.ndarray, sizes: np.ndarray, base_file_id: int
    ) -> "Directory":
        """Return a directory in which each given bucket has its new size and the file id ``base_file_id + bucket``."""
        slot_buckets = self.buckets()
        written_bytes = np.zeros(len(self.depths))
        written_bytes[buckets] = sizes
        slot_bytes = (written_bytes[slot_buckets] / self.spans(slot_buckets)).astype(
            np.float32
        )
        changed = slot_bytes > 0
        files = np.where(changed, base_file_id + slot_buckets, self.files)
        return Directory(self.depths, files, np.where(changed, slot_bytes, self.sizes))


class HashIndex:
    """An extendible hash index stored under ``path``. Concurrent writers are not supported."""

    def __init__(
        self, spark: SparkSession, path: str, bucket_bytes: int = BUCKET_BYTES
    ):
        self._folder = Folder(spark, path)
        self._bucket_bytes = bucket_bytes

    def directory(self) -> Directory:
        if not (versions := self._versions()):
            return Directory.empty()
        table = _read_parquet(f"{self._folder.path}/{max(versions)}")
        return Directory(*(table[name].to_numpy() for name in Directory._fields))

    def add(self, keys_df: DataFrame, sizes_df: DataFrame) -> DataFrame:
        """Upsert ``(hash, key, doc_id, rank)`` rows. ``sizes_df`` holds only ``(hash, bytes)`` for the same rows.

        Hashes must be less than ``2 ** HASH_BITS``. Returns one row per distinct key in the batch, with its ``sha256``,
        the ``doc_id`` and ``rank`` of its canonical document, and its ``copies``, computed over all batches so far.
        """
        self._folder.create()
        version = len(self._versions())
        folder = self._folder.path
        directory = self._with_room_for(sizes_df)
        base_file_id = 1 + secrets.randbits(HASH_BITS)

        entries_df = keys_df.select(
            "hash", "key", "doc_id", "rank", lit(1).alias("copies")
        )
        routed_df = map_batches(
            entries_df,
            lambda batches: _combine_and_route(batches, directory),
            _ROUTED_SCHEMA,
        )
        partitioned_df = routed_df.repartition(
            len(np.unique(directory.buckets())), "bucket"
        ).sortWithinPartitions("bucket")
        merged_df = materialize(
            map_batches(
                partitioned_df,
                lambda batches: _merge_buckets(
                    batches, directory, folder, base_file_id
                ),
                _MERGED_SCHEMA,
            )
        )

        bucket_sizes = merged_df.select("bucket", "bucket_bytes").distinct().toArrow()
        new_directory = directory.with_written(
            bucket_sizes["bucket"].to_numpy(),
            bucket_sizes["bucket_bytes"].to_numpy(),
            base_file_id,
        )
        with written_whole(f"{folder}/directory-{version:08}.parquet") as stream:
            pq.write_table(pa.table(new_directory._asdict()), stream)
        return merged_df.drop("bucket", "bucket_bytes")

    def _versions(self) -> list[str]:
        return self._folder.find("directory-*.parquet")

    def _with_room_for(self, sizes_df: DataFrame) -> Directory:
        """Split buckets to fit a batch. Sizes are deduplicated by hash so that hot keys don't cause needless splits."""
        directory = self.directory()
        with cached(
            aggregate(sizes_df, ["hash"], f"max(bytes) + {ENTRY_BYTES} AS bytes")
        ) as distinct_df:
            total_bytes = directory.sizes.sum() + (
                distinct_df.agg(F.sum("bytes")).first()[0] or 0
            )
            depth = min(
                MAX_DEPTH,
                max(
                    directory.depth,
                    math.ceil(total_bytes / self._bucket_bytes).bit_length(),
                )
                + 2,
            )
            slot_expr = f"shiftright(hash, {HASH_BITS - depth}) AS slot"
            slot_sizes = aggregate(
                distinct_df, [slot_expr], "sum(bytes) AS bytes"
            ).toArrow()
        incoming_bytes = np.bincount(
            slot_sizes["slot"].to_numpy(), slot_sizes["bytes"].to_numpy(), 2**depth
        )
        return directory.with_room_for(incoming_bytes, self._bucket_bytes)


def _combine_and_route(
    batches: Iterator[pa.RecordBatch], directory: Directory
) -> Iterator[tuple]:
    """Combine duplicate keys map-side and assign buckets. When the buffer fills up, repeated keys are flushed last."""

    def assign_buckets(entries: list[Entry]) -> Iterator[tuple]:
        if entries:
            hashes, *other_columns = zip(*entries, strict=True)
            yield directory.buckets(
                np.array(hashes) >> HASH_BITS - directory.depth
            ), hashes, *other_columns

    hash_table = ChainedHashTable()
    for batch in batches:
        for entry in _iter_entries(batch):
            hash_table.add(entry)
        if hash_table.size > COMBINER_BYTES:
            yield from assign_buckets(
                [entry for entry in hash_table if entry.copies == 1]
            )
            hash_table = ChainedHashTable(
                entry for entry in hash_table if entry.copies > 1
            )
            if hash_table.size > COMBINER_BYTES // 2:
                yield from assign_buckets(list(hash_table))
                hash_table = ChainedHashTable()
    yield from assign_buckets(list(hash_table))


def _merge_buckets(
    batches: Iterator[pa.RecordBatch],
    directory: Directory,
    folder: str,
    base_file_id: int,
) -> Iterator[tuple]:
    """For each bucket, merge the incoming entries with the stored ones and write the result to a new file."""
    rows = (
        row
        for batch in batches
        for row in zip(batch["bucket"].to_pylist(), _iter_entries(batch), strict=True)
    )
    for bucket, incoming_rows in groupby(rows, itemgetter(0)):
        hash_table, hash_range = ChainedHashTable(), directory.hash_range(bucket)
        if directory.files[bucket]:
            range_filters = [
                ("hash", ">=", hash_range.start),
                ("hash", "<", hash_range.stop),
            ]
            hash_table = ChainedHashTable(
                _iter_entries(
                    _read_parquet(
                        _bucket_path(folder, directory.files[bucket]), range_filters
                    )
                )
            )
        upserted = {(entry.hash, hash_table.add(entry)) for _, entry in incoming_rows}

        columns = dict(zip(Entry._fields, zip(*hash_table, strict=True), strict=True))
        schema = pa.schema(
            (name, pa.large_binary() if name == "key" else pa.int64())
            for name in Entry._fields
        )
        with written_whole(_bucket_path(folder, base_file_id + bucket)) as stream:
            pq.write_table(
                pa.table(columns, schema),
                stream,
                compression="zstd",
                use_dictionary=False,
            )

        _, keys, *value_columns = zip(
            *(hash_table.by_hash[key_hash][index] for key_hash, index in upserted),
            strict=True,
        )
        digests = [hashlib.sha256(key).hexdigest() for key in keys]
        yield [bucket] * len(keys), [hash_table.size] * len(
            keys
        ), digests, *value_columns


def _iter_entries(rows: pa.RecordBatch | pa.Table) -> Iterator[Entry]:
    return map(Entry, *(rows[name].to_pylist() for name in Entry._fields))


def _bucket_path(folder: str, file_id: int) -> str:
    return f"{folder}/bucket-{file_id:016x}.parquet"


def _read_parquet(path: str, filters: list | None = None) -> pa.Table:
    filesystem, resolved_path = resolve_filesystem(path)
    return pq.read_table(resolved_path, filesystem=filesystem, filters=filters)
