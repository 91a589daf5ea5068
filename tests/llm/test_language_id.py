import math

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import assert_same_rows, create_df, collect_rows
from tests.llm.corpus import generate_text
from wakeline.llm.language_id import (
    LanguageModels,
    PieceTrie,
    identify_languages,
    filter_by_language,
    train_language_models,
    extract_letter_runs,
)
from wakeline.llm.queries import language_pieces

PIECES = [
    *(bytes([byte]) for byte in range(256)),
    b" a",
    b"ab",
    b"ba",
    b"abab",
    b" aba",
    "é".encode(),
]
# Syllables for synthetic languages. The first two share an alphabet.
SYLLABLES = {"aa": "the ing er an", "bb": "het gin re na", "cc": "да не ко ро"}


def enumerate_segmentations(data):
    if not data:
        return [[]]
    prefix_matches = [
        (piece_id, piece)
        for piece_id, piece in enumerate(PIECES)
        if data.startswith(piece)
    ]
    return [
        [piece_id, *rest]
        for piece_id, piece in prefix_matches
        for rest in enumerate_segmentations(data[len(piece) :])
    ]


@pytest.fixture(scope="module")
def models(spark):
    rows = [
        (generate_text(seed, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(40)
    ]
    train_df = create_df(
        spark, [*rows, (None, "aa"), ("ignored", None)], "text string, lang string"
    )
    return train_language_models(
        train_df, language_pieces(), texts_per_language=20, iterations=2
    )


def test_forward_algorithm_sums_over_all_segmentations():
    probabilities = np.random.default_rng(0).random((len(PIECES), 2))
    models = LanguageModels(
        PieceTrie(PIECES), ["x", "y"], np.zeros(2), np.log(probabilities)
    )
    actual = models.log_likelihoods(
        extract_letter_runs(pa.array(["Ababab, bÉ 7 ababab", ""]))
    )
    expected = sum(
        probabilities[path].prod(axis=0)
        for path in enumerate_segmentations(" ababab bé ababab".encode())
    )
    assert actual == pytest.approx(np.log([expected, [1, 1]]))


def test_expected_piece_counts_are_weighted_over_all_segmentations():
    probabilities = np.random.default_rng(1).random(len(PIECES))
    ((_, lattice),) = PieceTrie(PIECES).lattices(pa.array(["ababa", "b"]), 100)
    actual = np.bincount(
        lattice.pieces,
        lattice.edge_posteriors(np.log(probabilities[lattice.pieces])),
        len(PIECES),
    )
    expected = sum(
        np.average(
            [np.bincount(path, minlength=len(PIECES)) for path in paths],
            0,
            [probabilities[path].prod() for path in paths],
        )
        for paths in (
            enumerate_segmentations(b" ababa"),
            enumerate_segmentations(b" b"),
        )
    )
    assert actual == pytest.approx(expected)


def test_identifies_language_of_unseen_documents_from_full_text(spark, models):
    rows = [
        (generate_text(seed, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for seed in range(100, 120)
    ]
    rows += [
        (
            generate_text(0, 300, SYLLABLES["aa"])
            + " "
            + generate_text(0, 20_000, SYLLABLES["bb"]),
            "bb",
        ),
        ("корода" * 1000, "cc"),
    ]
    result_df = identify_languages(
        create_df(spark, rows * 2, "text string, lang_pred string"), models
    )
    assert_same_rows(
        result_df.filter("lang_score BETWEEN 0.99 AND 1").drop("lang_score"), rows * 2
    )


def test_texts_without_letters_are_undetermined(spark, models):
    texts = [None, "", " 12 !", "́", "\U0001f600"]
    result_df = identify_languages(create_df(spark, zip(texts), "text string"), models)
    assert collect_rows(result_df) == [(text, "und", 0) for text in texts]


def test_ties_resolve_to_first_language():
    uniform_models = LanguageModels(
        PieceTrie(PIECES),
        ["x", "y"],
        np.zeros(2),
        np.full((len(PIECES), 2), -math.log(len(PIECES))),
    )
    assert [list(column) for column in uniform_models.predict(pa.array(["ab"]))] == [
        ["x"],
        [0.5],
    ]


def test_filter_returns_matching_rows_unchanged(spark, models):
    rows = [
        (generate_text(1, 9, syllables), "mine", 1) for syllables in SYLLABLES.values()
    ] + [(None, None, 2), ("42", "", 3)]
    docs = create_df(spark, rows, "text string, lang_pred string, row int")
    assert_same_rows(filter_by_language(docs, models), rows[:3])
    assert_same_rows(filter_by_language(docs, models, languages=["bb"]), rows[1:2])


def test_empty_models_predict_undetermined_and_drop_only_texts_without_letters(spark):
    docs = create_df(spark, [("word", None), ("42", None)], "text string, lang string")
    empty_models = train_language_models(docs, PIECES)
    assert_same_rows(
        identify_languages(docs, empty_models).select("lang_pred", "lang_score"),
        [("und", 0)] * 2,
    )
    assert_same_rows(filter_by_language(docs, empty_models), [("word", None)])
