"""Tests for the corpus queries on realistic, edge-case and empty tables."""

import base64
import hashlib
import struct
import zlib
from pathlib import Path
from statistics import mean

import duckdb
import pytest

from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows, collect_rows
from tests.llm.brute_force import NgramModel, compute_mix_targets
from tests.llm.corpus import tokenize_words
from wakeline.llm import queries, sql
from wakeline.llm.lm_scoring import Smoothing
from wakeline.queries.catalog import discover_queries


def fold(doc_id, num_folds):
    return zlib.crc32(str(doc_id).encode()) % num_folds


def join_with_documents(result_df, dataset):
    """Pair each document with its result row, asserting a one-to-one match on doc_id."""
    pairs = list(
        zip(
            sorted(dataset.table("documents"), key=lambda doc: doc["doc_id"]),
            sorted(collect_rows(result_df)),
            strict=True,
        )
    )
    assert all(doc["doc_id"] == row[0] for doc, row in pairs)
    return pairs


@pytest.mark.side_by_side
@pytest.mark.parametrize("is_odd", [False, True])
@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_copy_groups, sql.EXACT_COPY_GROUPS),
        (queries.near_duplicate_components, sql.NEAR_DUPLICATE_COMPONENTS),
        (queries.nearest_embeddings, sql.NEAREST_EMBEDDINGS),
    ],
    ids=["copies", "near duplicates", "embeddings"],
)
def test_query_matches_reference_sql(
    spark, sample, odd_corpus, query, statement, is_odd
):
    data_dir = (odd_corpus if is_odd else sample).folder
    with duckdb.connect() as conn:
        for file in Path(data_dir).glob("*.parquet"):
            conn.read_parquet(str(file)).create_view(file.stem)
        result_df = query(spark, data_dir)
        expected = conn.sql(statement)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.side_by_side
@pytest.mark.parametrize("query", discover_queries(queries).values())
def test_empty_tables_return_no_rows(spark, empty_corpus, query):
    assert collect_rows(query(spark, empty_corpus.folder)) == []


def test_toxicity_scores_have_high_recall_and_low_false_positive_rate(
    spark, large_sample
):
    labels = {label["doc_id"]: label["toxic"] for label in large_sample.table("labels")}
    rows = [
        row
        for _, row in join_with_documents(
            queries.toxicity_scores(spark, large_sample.folder), large_sample
        )
    ]
    assert all(
        row[1] == (fold(row[0], 5) == 0) and row[3] == (row[2] >= 0.5) for row in rows
    )
    rows_by_label = group_by(
        [row for row in rows if row[1] and row[0] in labels], lambda row: labels[row[0]]
    )
    assert (
        mean(row[3] for row in rows_by_label[1]) >= 0.8
        and mean(row[3] for row in rows_by_label[0]) <= 0.03
    )


def test_language_predictions_are_accurate_on_held_out_documents(spark, large_sample):
    pairs = join_with_documents(
        queries.language_predictions(spark, large_sample.folder), large_sample
    )
    assert all(row[1] == (fold(row[0], 4) == 2) for _, row in pairs)
    assert mean(row[2] == doc["lang"] for doc, row in pairs if row[1]) >= 0.97


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    "query, column", [(queries.toxicity_scores, 2), (queries.language_predictions, 3)]
)
def test_every_edge_case_document_gets_a_score(spark, odd_corpus, query, column):
    assert all(
        0 <= row[column] <= 1
        for _, row in join_with_documents(query(spark, odd_corpus.folder), odd_corpus)
    )


def test_source_mix_meets_redistributed_targets(spark, odd_corpus):
    targets = compute_mix_targets(odd_corpus.table("documents"), (5, 2, 1), 1.5, 2)
    pairs = join_with_documents(
        queries.source_mix(spark, odd_corpus.folder), odd_corpus
    )
    for doc, (_, doc_size, source_size, target, sampled_size, *_) in pairs:
        assert (doc_size, source_size, target) == pytest.approx(
            (len(tokenize_words(doc["text"])), *targets[doc["source"]])
        )
        assert sampled_size in (0, doc_size, 2 * doc_size)
    for source, group in group_by(pairs, lambda pair: pair[0]["source"]).items():
        assert abs(sum(row[4] for _, row in group) - targets[source][1]) <= max(
            row[1] for _, row in group
        )


def test_language_model_matches_reference_and_beats_unigram_baseline_on_held_out_documents(
    spark, sample
):
    reference_model = NgramModel(
        [
            doc["text"]
            for doc in sample.table("documents")
            if fold(doc["doc_id"], 7) != 2
        ],
        3,
        Smoothing(),
    )
    pairs = join_with_documents(
        queries.language_model_scores(spark, sample.folder), sample
    )
    for doc, row in pairs:
        assert row[1] == (fold(row[0], 7) == 2) and row[2:] == pytest.approx(
            reference_model.describe(doc["text"]), rel=1e-9
        )
    assert sum(row[6] - row[5] for _, row in pairs if row[1]) > 0


def test_encoding_digests_match_hashes_of_tiktoken_ids_and_text(
    spark, odd_corpus, tiktoken_ids
):
    def make_expected_row(doc):
        token_ids = tiktoken_ids(doc["text"])
        payloads = (
            struct.pack(f"<{len(token_ids)}I", *token_ids),
            (doc["text"] or "").encode(),
        )
        return (
            doc["doc_id"],
            len(token_ids),
            *(hashlib.sha256(payload).hexdigest() for payload in payloads),
        )

    assert_same_rows(
        queries.encoding_digests(spark, odd_corpus.folder),
        map(make_expected_row, odd_corpus.table("documents")),
    )


def test_every_page_is_archived_as_a_response_or_a_revisit(spark, odd_corpus):
    expected = []
    for payload, pages in group_by(
        odd_corpus.table("pages"), lambda page: (page["html"] or "").encode()
    ).items():
        *revisit_ids, response_id = sorted(page["page_id"] for page in pages)
        metadata = (
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        expected += [
            (response_id, *metadata, "response", None, None),
            *(
                (page_id, *metadata, "revisit", response_id, None)
                for page_id in revisit_ids
            ),
        ]
    assert_same_rows(queries.archived_pages(spark, odd_corpus.folder), expected)
