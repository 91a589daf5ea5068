import random

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, create_df
from tests.llm.brute_force import find_near_duplicates_pairwise
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text, replace_words
from wakeline.llm.minhash import SIGNATURE_TYPE, SimilarityConfig, least_matches
from wakeline.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from wakeline.llm.texts import flatten_bytes


def make_numbered_text(prefix, num_shingles):
    return " ".join(f"{prefix}-{i}" for i in range(num_shingles + 4))


def test_pruning_bound_is_where_posterior_reaches_miss_probability():
    similarity = np.linspace(0, 1, 200_001)

    def posterior_above_threshold(matches):
        density = similarity**matches * (1 - similarity) ** (64 - matches)
        return density[similarity >= 0.8].sum() / density.sum()

    bound = least_matches(64, 0.8, 1e-4)
    assert (
        posterior_above_threshold(bound - 1) < 1e-4 <= posterior_above_threshold(bound)
    )


@pytest.mark.parametrize("shared, least, most", [(80, 0.99, 1), (45, 0, 0.01)])
def test_retains_pairs_at_threshold_and_prunes_dissimilar_pairs(shared, least, most):
    config = SimilarityConfig(0.8, miss_probability=0.01)
    num_pairs = 1000
    texts = [
        make_numbered_text(pair_id, size)
        for pair_id in range(num_pairs)
        for size in (100, shared)
    ]
    signatures = (
        flatten_bytes(config.sketch(pa.array(texts))[2])[0]
        .view(SIGNATURE_TYPE)
        .reshape(len(texts), -1)
    )
    left, _ = config.plausible(
        signatures, np.arange(0, 2 * num_pairs, 2), np.arange(1, 2 * num_pairs, 2)
    )
    assert least <= len(left) / num_pairs <= most
    assert (signatures[::2] == signatures[1::2]).mean() == pytest.approx(
        shared / 100, abs=0.01
    )


def make_near_threshold_corpus():
    """Build a corpus with a cluster near the similarity threshold, a transitive chain, and pairs at and just below the threshold."""
    rng = random.Random(0)
    base = generate_text(0, 100)
    cluster = [
        replace_words(base, *rng.sample(range(5, 100, 6), rng.choice([2, 3, 4])))
        for _ in range(250)
    ]
    chain = [
        replace_words(generate_text(1, 100), *range(5, 6 * num_edits, 6))
        for num_edits in range(16)
    ]
    boundary_texts = [
        make_numbered_text("on", 100),
        make_numbered_text("on", 85),
        make_numbered_text("under", 100),
        make_numbered_text("under", 84),
    ]
    texts = [
        *cluster,
        *chain,
        *boundary_texts,
        *EDGE_CASE_TEXTS * 2,
        "go " * 7,
        *[cluster[0].upper()] * 150,
    ]
    return list(enumerate(rng.sample(texts, len(texts))))


@pytest.mark.side_by_side
@pytest.mark.parametrize("chunk_shingles", [1000, 2**18])
def test_matches_pairwise_reference_regardless_of_chunk_size(spark, chunk_shingles):
    rows = make_near_threshold_corpus()
    result_df = find_near_duplicates(
        create_df(spark, rows, "doc_id bigint, text string"),
        SimilarityConfig(0.85),
        chunk_shingles,
    )
    assert_same_rows(result_df, find_near_duplicates_pairwise(rows, 0.85))


def test_keeps_one_unchanged_row_per_component(spark):
    long_text = generate_text(0, 30_000)
    other_text = generate_text(1, 50)
    expected = [
        (1, replace_words(long_text, 9), 7),
        (1, other_text, 7),
        (None, "only one", 7),
        (5, None, None),
        (6, None, 7),
    ]
    duplicates = [(2, long_text, 7), (None, long_text, 7), expected[1], expected[2]]
    assert_same_rows(
        drop_near_duplicates(
            create_df(
                spark, expected + duplicates, "doc_id bigint, text string, identity int"
            )
        ),
        expected,
    )
