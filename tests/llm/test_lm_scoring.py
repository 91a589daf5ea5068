import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from tests.helpers import create_df, get_query_plan, collect_rows
from tests.llm.brute_force import NgramModel
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from wakeline.llm.lm_scoring import Smoothing, score_texts
from wakeline.llm.ngram_counts import TokenBlock, pack_texts
from wakeline.llm.texts import extract_words

TEXTS = [
    *EDGE_CASE_TEXTS * 2,
    *(generate_text(seed % 25, 10 * seed, "a b c") for seed in range(40)),
    "go " * 20_000,
]
INPUT_SCHEMA = "doc_id bigint, text string, block boolean"


def test_probabilities_sum_to_one_for_each_history():
    model = NgramModel(TEXTS, 3, Smoothing())
    for history in [
        (),
        (None,),
        ("a",),
        (None, "a"),
        ("a", "b"),
        ("go", "go"),
        ("unseen", "a"),
    ]:
        assert sum(
            model.probability(history, token)
            for token in [*model.vocabulary, "unknown"]
        ) == pytest.approx(1)


@pytest.mark.parametrize("distinct_words", [0, 1, 70_000])
def test_packed_texts_round_trip_to_same_tokens(distinct_words):
    text = " ".join(map(str, range(distinct_words)))
    texts = pa.array(["", text, " ", text, ""])
    block = TokenBlock(*pack_texts(texts), np.ones(len(texts), bool), None, 0)
    words = extract_words(texts)
    assert (
        block.tokens.tolist()
        == np.insert(words.codes, words.offsets[1:], distinct_words).tolist()
    )
    assert np.diff(block.offsets).tolist() == [
        1,
        distinct_words + 1,
        1,
        distinct_words + 1,
        1,
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("order", [1, 2, 4])
def test_automaton_scores_match_recursive_interpolation(spark, order):
    rows = [(doc_id, text, doc_id % 4 != 0) for doc_id, text in enumerate(TEXTS)]
    model = NgramModel(
        [text for _, text, is_train in rows if is_train], order, Smoothing()
    )
    actual = sorted(
        collect_rows(
            score_texts(
                create_df(spark, rows, INPUT_SCHEMA),
                col("block"),
                order,
                block_bytes=20_000,
            )
        )
    )
    assert [row[:2] for row in actual] == [
        (doc_id, is_train) for doc_id, _, is_train in rows
    ]
    for row, text in zip(actual, TEXTS, strict=True):
        assert row[2:] == pytest.approx(model.describe(text), rel=1e-9)


def test_counts_rows_with_null_or_duplicate_ids_and_shuffles_texts_once(spark):
    rows = [(None, "a b", True), (1, "a b", True), (1, "a b", True), (1, "a b", None)]
    scored_df = score_texts(create_df(spark, rows, INPUT_SCHEMA), col("block"))
    expected = NgramModel(["a b"] * 3, 3, Smoothing()).describe("a b")
    assert [row[2:] for row in collect_rows(scored_df)] == [pytest.approx(expected)] * 4
    assert get_query_plan(scored_df).split("== Initial Plan ==")[0].count("Scan") <= 1


def test_all_tokens_are_unknown_without_training_rows(spark):
    scored_df = score_texts(
        create_df(spark, [(1, "a b", False)], INPUT_SCHEMA), col("block"), order=2
    )
    assert collect_rows(scored_df) == [(1, False, 3, 0, 0, 0, 0)]
