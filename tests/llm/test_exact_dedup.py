import hashlib
from collections import Counter

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df
from wakeline.llm.exact_dedup import (
    drop_exact_duplicates,
    find_exact_duplicates,
    remove_whitespace,
)
from wakeline.llm.hash_index import FIRST_DEPTH, HASH_BITS, Directory, HashIndex


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_directory_doubles_and_splits_only_overflowing_buckets():
    incoming_bytes = np.zeros(64)
    incoming_bytes[[0, 3]] = 6
    directory = Directory.empty().with_room_for(incoming_bytes, bucket_bytes=10)
    assert list(directory.depths) == [5, 5, 4, 4] + [3] * 28
    hash_ranges = [
        directory.hash_range(int(bucket)) for bucket in np.unique(directory.buckets())
    ]
    assert [r.start for r in hash_ranges] + [2**HASH_BITS] == [0] + [
        r.stop for r in hash_ranges
    ]


def test_resolves_hash_collisions_by_key_bytes(spark, tmp_path):
    keys_df = spark.range(60).selectExpr(
        "id % 2 AS hash", "binary(string(id % 6)) AS key", "id AS doc_id", "0L AS rank"
    )
    entries_df = HashIndex(spark, str(tmp_path)).add(
        keys_df, keys_df.selectExpr("hash", "1L AS bytes")
    )
    assert_same_rows(
        entries_df, [(sha256(str(doc_id)), doc_id, 0, 10) for doc_id in range(6)]
    )


def test_persistent_index_grows_deduplicates_across_batches_and_ignores_failed_batch(
    spark, tmp_path
):
    def make_batch(start, end, text_expr="string(id % 400)"):
        return spark.range(start, end).selectExpr(
            "id AS doc_id", f"{text_expr} AS text"
        )

    def open_index():
        return HashIndex(spark, f"{tmp_path}/an index 100%", bucket_bytes=6000)

    find_exact_duplicates(make_batch(0, 50), index=open_index())
    assert open_index().directory().depth == FIRST_DEPTH
    failing_df = spark.range(9).selectExpr(
        "id AS hash",
        "binary(raise_error('made-up failure')) AS key",
        "id AS doc_id",
        "id AS rank",
    )
    with pytest.raises(Exception, match="made-up failure"):
        open_index().add(failing_df, failing_df.selectExpr("hash", "1L AS bytes"))
    result_df = find_exact_duplicates(make_batch(50, 450), index=open_index()).select(
        "doc_id", "keep_id", "group_size"
    )
    assert_same_rows(
        result_df,
        [(doc_id, doc_id % 400, 1 + (doc_id >= 400)) for doc_id in range(50, 450)],
    )
    assert open_index().directory().depth > FIRST_DEPTH
    assert_same_rows(
        drop_exact_duplicates(
            make_batch(1000, 1402, "string(id - 1000)"), index=open_index()
        ),
        [(1400, "400"), (1401, "401")],
    )


def test_handles_nulls_ties_duplicate_rows_and_extra_columns(spark):
    rows = [
        (5, "a b", 1),
        (4, "ab", 1),
        (6, "a\tb", 1),
        (None, "ab ", 1),
        (7, None, 1),
        (8, "", 1),
        (None, "c", None),
    ]
    docs = create_df(
        spark,
        [*rows, rows[0], (9, "a\xa0b", 1)],
        "doc_id bigint, text string, sha256 int",
    )
    expected = [
        (doc_id, 5, 5, doc_id == 5, sha256("ab")) for doc_id in (5, 5, 4, 6, None)
    ]
    expected += [(7, 7, 2, True, sha256("")), (8, 7, 2, False, sha256(""))]
    expected += [(None, None, 1, True, sha256("c")), (9, 9, 1, True, sha256("a\xa0b"))]
    assert_same_rows(find_exact_duplicates(docs, remove_whitespace()), expected)
    assert_same_rows(
        drop_exact_duplicates(docs, remove_whitespace()),
        [rows[0], rows[4], rows[6], (9, "a\xa0b", 1)],
    )


def test_handles_skewed_key_with_combiner_overflow(spark):
    text_expr = "repeat(IF(id % 3 = 0, 'hot', concat(id DIV 3, ' ')), 2000)"
    docs = spark.range(0, 6000, numPartitions=1).selectExpr(
        "id AS doc_id", f"{text_expr} AS text"
    )
    group_sizes_df = (
        find_exact_duplicates(docs).filter("kept").groupBy("group_size").count()
    )
    assert Counter(dict(group_sizes_df.collect())) == {2000: 1, 2: 2000}
