"""Exact deduplication using an extendible hash index, which can be persisted to deduplicate later batches."""

from contextlib import ExitStack
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    char_length,
    coalesce,
    col,
    lit,
    octet_length,
    replace,
    sha2,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wakeline.llm.hash_index import HASH_BITS, HashIndex
from wakeline.llm.selection import select_one_row_per_identity
from wakeline.plans.joins import lookup_join
from wakeline.plans.staging import materialize, temporary_folder


def remove_whitespace(text_col: str = "text") -> Column:
    """Remove all ASCII whitespace to build a whitespace-insensitive deduplication key."""
    return reduce(
        lambda acc, char: replace(acc, lit(char)), " \t\n\v\f\r", col(text_col)
    )


def find_exact_duplicates(
    docs: DataFrame, key: Column | str = "text", index: HashIndex | None = None
) -> DataFrame:
    """Group rows by the bytes of ``key`` and return ``(doc_id, keep_id, group_size, kept, text_sha256)`` per row.

    Each group keeps the row with the longest ``text`` in characters, breaking ties by lowest integer ``doc_id``, nulls
    last. A null text or key is treated as empty. Identical rows all count toward the group size, and all are marked as
    kept if their id is kept. ``text_sha256`` is the digest of the key. If ``index`` is given, the rows are added to it
    and the groups include all previously indexed rows.
    """
    digests, groups = _group_by_digest(docs, key, index)
    groups = groups.selectExpr("sha256", "doc_id AS keep_id", "copies AS group_size")
    return lookup_join(digests, groups, ["sha256"]).selectExpr(
        "doc_id",
        "keep_id",
        "group_size",
        "doc_id <=> keep_id AS kept",
        "sha256 AS text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame, key: Column | str = "text", index: HashIndex | None = None
) -> DataFrame:
    """Return the rows that :func:`find_exact_duplicates` keeps, unchanged. Identical rows are returned once."""
    _, groups = _group_by_digest(docs, key, index)
    columns = _build_index_columns(key)
    join_key = struct(
        *(columns[name].alias(name) for name in ("doc_id", "rank", "sha256"))
    )
    return select_one_row_per_identity(
        docs, join_key, groups.select(struct("doc_id", "rank", "sha256"))
    )


def _build_index_columns(key: Column | str) -> dict[str, Column]:
    key_bytes = coalesce(key, lit("")).cast("binary")
    return {
        "doc_id": col("doc_id").cast("bigint"),
        "rank": coalesce(char_length("text"), lit(0)).cast("bigint"),
        "key": key_bytes,
        "hash": shiftrightunsigned(xxhash64(key_bytes), 64 - HASH_BITS),
        "bytes": octet_length(key_bytes).cast("bigint"),
        "sha256": sha2(key_bytes, 256),
    }


def _group_by_digest(
    docs: DataFrame, key: Column | str, index: HashIndex | None
) -> tuple[DataFrame, DataFrame]:
    """Return each row's id and digest, and the index entry per digest. Groups are never shuffled into a single task."""
    keys = docs.select(
        *(column.alias(name) for name, column in _build_index_columns(key).items())
    )
    digests = materialize(keys.select("doc_id", "sha256", "hash", "bytes"))
    with ExitStack() as stack:
        index = index or HashIndex(
            docs.sparkSession, stack.enter_context(temporary_folder(docs.sparkSession))
        )
        return digests.select("doc_id", "sha256"), index.add(keys, digests)
