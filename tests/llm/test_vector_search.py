import math

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from wakeline.llm.vector_search import VectorBlock, index_vectors, search


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        scores = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(np.random.default_rng(0).normal(size=(3000, 16)).tolist()))


@pytest.fixture(scope="module")
def index(spark, rows):
    return index_vectors(
        create_df(spark, rows, "vec_id bigint, embedding array<double>")
    )


def test_search_has_full_recall_across_blocks(index, rows):
    result_df = search(
        index,
        index.rows.filter("vec_id % 100 = 0"),
        10,
        "vector",
        skip_own_id=True,
        block_values=10_000,
    )
    assert sorted(collect_rows(result_df)) == [
        pytest.approx(row) for row in brute_force_top_k(rows, rows[::100], 10)
    ]


def test_search_reads_few_full_precision_vectors(index):
    index_table = index.rows.toArrow()
    block = VectorBlock(index_table, index.marks)
    block.search(index_table[:50], 10, skip_own_id=False)
    assert 10 <= block.reads / 50 < 0.05 * len(index_table)


def test_breaks_ties_by_lowest_id_with_many_duplicate_vectors(spark):
    random_vectors = np.random.default_rng(1).integers(-2, 3, size=(600, 4)).tolist()
    rows = [
        (vec_id, [2, 2, 2, 2] if vec_id % 3 == 0 else vector)
        for vec_id, vector in enumerate(random_vectors)
    ]
    vectors_df = create_df(spark, rows, "vec_id bigint, embedding array<int>")
    result_df = search(
        index_vectors(vectors_df),
        vectors_df.filter("vec_id % 20 = 0"),
        7,
        skip_own_id=True,
        block_values=1000,
    )
    assert_same_rows(result_df, brute_force_top_k(rows, rows[::20], 7))


def test_handles_short_duplicate_overflowing_and_invalid_vectors(spark):
    rows = [
        (1, [2**62, 1]),
        (2, [3]),
        (2, [3]),
        (3, []),
        (4, [-(2**62), 0]),
        (5, [1, -(2**62)]),
        (6, None),
        (None, [1]),
    ]
    vectors_df = create_df(
        spark,
        [(*row, "x") for row in rows],
        "vec_id int, embedding array<bigint>, cells string",
    )
    queries_df = create_df(
        spark,
        [(9, [4, 1, 7]), (9, [5]), (8, [None])],
        "vec_id int, embedding array<int>",
    )
    expected_hits = [
        (1, 2**63 - 1),
        (2, 12),
        (2, 12),
        (3, 0),
        (5, 4 - 2**62),
        (4, 1 - 2**63),
    ]
    assert_same_rows(
        search(index_vectors(vectors_df), queries_df, 20),
        [(9, rank, *hit) for rank, hit in enumerate(expected_hits, 1)],
    )


def test_index_without_valid_vectors_returns_no_results(spark):
    schema = "vec_id int, embedding array<float>"
    index = index_vectors(create_df(spark, [(1, [math.nan]), (2, [math.inf])], schema))
    assert search(index, create_df(spark, [(3, [1.0])], schema), 5).isEmpty()
