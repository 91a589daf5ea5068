"""Tests for toxicity scoring. All insults and threats are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import create_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from wakeline.llm.toxicity import (
    ClauseScorer,
    InsultWeights,
    learn_insults,
    score_toxicity,
)
from wakeline.llm.transducers import Transducer


@pytest.fixture(scope="module")
def toxicity():
    scorer = ClauseScorer()
    return lambda text: scorer.score(pa.array([text]))[0][0]


def test_composed_transducer_matches_sequential_runs():
    rng = np.random.default_rng(0)
    first, second = (
        Transducer(*rng.integers(4, size=(2, 4, 4)), rng.random((4, 4)))
        for _ in range(2)
    )
    symbols = rng.integers(4, size=60)
    offsets = np.array([0, 1, 1, 25, 60])
    intermediate_symbols, first_weights = first.run(symbols, offsets)
    outputs, second_weights = second.run(intermediate_symbols, offsets)
    composed_outputs, composed_weights = first.compose(second).run(symbols, offsets)
    assert list(composed_outputs) == list(outputs)
    assert composed_weights == pytest.approx(first_weights + second_weights)


@pytest.mark.parametrize(
    "toxic, harmless",
    [
        ("You are trash.", "You should take out the trash."),
        ("You are an IDIOT", "You are not an idiot"),
        ("No, you’re stupid.", "I don’t think you’re stupid."),
        ("I will hurt you.", "I will never hurt you."),
        ("We'll kill him", "We'll kill the process"),
        ("I am going to shoot you", "Smoking can kill you"),
        ("He is a moron.", "He called me a moron."),
        ('He wrote "hello" and you are a loser', 'He wrote, "you are a loser"'),
        ("It is not. You idiot", "You. Trash"),
        ("Du bist ein Dummkopf", "Du bist kein Dummkopf"),
        ("«Bonjour» espèce d’idiot", "«Espèce d’idiot»"),
        ("Voilà l'idiot", "Tu n'es pas idiot"),
    ],
)
def test_toxicity_depends_on_clause_context(toxicity, toxic, harmless):
    assert toxicity(toxic) >= 0.5 > toxicity(harmless)


def test_targets_intensifiers_and_repeated_insults_increase_score(toxicity):
    scores = [
        toxicity(text)
        for text in (
            '"idiot"',
            "idiot",
            "you idiot",
            "you utter idiot",
            "you utter idiot and loser",
        )
    ]
    assert 0 < scores[0] and scores == sorted(set(scores)) and scores[-1] < 1


def test_clause_spans_use_character_offsets_at_any_position(spark):
    toxic_text = f"青竹 é. Je vais te tuer! {generate_text(0, 40_000)}\nWhat a moron"
    rows = [(text, "old") for text in [*EDGE_CASE_TEXTS, toxic_text, toxic_text]]
    *clean_rows, toxic_row, duplicate_row = collect_rows(
        score_toxicity(create_df(spark, rows, "text string, toxicity string"))
    )
    assert (
        clean_rows == [(text, 0, []) for text in EDGE_CASE_TEXTS]
        and toxic_row == duplicate_row
    )
    clauses = [
        (toxic_text[span["start"] :][: span["length"]], span["kind"])
        for span in toxic_row[2]
    ]
    assert clauses == [("Je vais te tuer", "threat"), ("What a moron", "insult")]


def test_learns_words_and_stems_ignoring_duplicate_documents(spark):
    def make_text(seed, word):
        return f"{generate_text(seed, 20)} {word} {generate_text(-seed - 1000, 20)}"

    clean = [make_text(seed, "clown") for seed in range(200)]
    toxic = [make_text(200 + seed, "zorg") for seed in range(10)] + [
        make_text(300 + ord(suffix), f"blarg{suffix}") for suffix in "abcdefgh"
    ]
    toxic += [make_text(500, "zorg innocent")] * 30
    docs_df = create_df(
        spark,
        [*enumerate(clean + toxic), (None, "zorg"), (900, None)],
        "doc_id bigint, text string",
    )
    labels = [
        (doc_id, int(doc_id >= len(clean))) for doc_id in range(len(clean + toxic))
    ]
    labels = create_df(
        spark,
        [*labels, *labels[:5], (None, 0), (900, 1), (0, None)],
        "doc_id bigint, toxic int",
    )
    scorer = ClauseScorer(learn_insults(docs_df, labels))
    scores, _ = scorer.score(
        pa.array(
            [
                "a zorg",
                "a blargz",
                "not a zorg",
                "innocent",
                "a clown",
                generate_text(999, 500),
            ]
        )
    )
    assert list(scores >= 0.5) == [True, True, False, False, False, False]
    assert learn_insults(docs_df, labels.filter("toxic = 0")) == InsultWeights({}, {})
