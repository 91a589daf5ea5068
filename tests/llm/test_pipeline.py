from collections import Counter
from unittest.mock import Mock, patch

import pytest
from pyspark.errors import SparkRuntimeException

import corpus_pipeline
from tests.brute_force.data import group_by
from tests.helpers import assert_same_rows
from tests.llm.brute_force import compute_mix_targets, find_near_duplicates_pairwise
from tests.llm.corpus import tokenize_words
from wakeline.plans.staging import materialize


@pytest.fixture(scope="module")
def steps(spark, sample):
    """Each stage's input and output rows, for the sample documents plus edge-case rows and a conflicting column name."""
    docs = spark.read.parquet(f"{sample.folder}/documents.parquet")
    edge_case_df = docs.filter("doc_id < 3").selectExpr(
        "-1 - doc_id",
        "elt(int(doc_id) + 1, NULL, '42', text || ' ')",
        "NULL",
        "NULL",
        "NULL",
    )
    docs = (
        docs.union(edge_case_df)
        .union(docs.filter("doc_id = 9"))
        .selectExpr("*", "'mine' AS size")
    )
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        input_df = docs
        docs = materialize(stage(spark, docs, sample.folder))
        results[name] = input_df.collect(), docs.collect()
    return results


def test_language_id_drops_only_undetermined_texts(steps):
    before, after = steps["language_id"]
    assert Counter(after) == Counter(
        doc for doc in before if doc.text not in (None, "42")
    )


def test_exact_dedup_keeps_longest_document_per_group(steps):
    before, after = steps["exact_dedup"]
    groups = group_by(before, lambda doc: b"".join(doc.text.encode().split())).values()
    assert Counter(after) == Counter(
        min(group, key=lambda doc: (-len(doc.text), doc.doc_id)) for group in groups
    )
    assert len(after) < len(before)


def test_near_dedup_keeps_one_document_per_component(steps):
    before, after = steps["near_dedup"]
    expected_ids = {
        row[0]
        for row in find_near_duplicates_pairwise(
            [(doc.doc_id, doc.text) for doc in before], 0.8
        )
        if row[3]
    }
    assert Counter(after) == Counter(
        doc for doc in before if doc.doc_id in expected_ids
    )
    assert len(after) < len(before)


def test_mixing_upsamples_and_downsamples_whole_documents(steps):
    before, after = steps["mixing"]
    assert set(after) < set(before) and max(Counter(after).values()) == 2
    for source, (_, target) in compute_mix_targets(before, (5, 2, 1), 1.5, 2).items():
        word_count = sum(
            len(tokenize_words(doc.text)) for doc in after if doc.source == source
        )
        assert abs(word_count - target) < max(
            len(tokenize_words(doc.text)) for doc in before if doc.source == source
        )


def test_byte_bpe_encodes_every_mixed_row(steps, tiktoken_ids):
    before, after = steps["byte_bpe"]
    expected = sorted((doc.doc_id, tiktoken_ids(doc.text), True) for doc in before)
    assert (
        sorted((row.doc_id, row.token_ids, row.lossless) for row in after) == expected
    )


def test_all_stages_handle_empty_corpus(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus.folder).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, sample, tmp_path):
    first_stage = Mock(return_value=spark.range(3))
    failing_df = spark.range(1).selectExpr(
        "bigint(raise_error('made-up failure')) AS n_tokens"
    )
    second_stage = Mock(side_effect=[failing_df, spark.range(2).toDF("n_tokens")])
    argv = ["--data", sample.folder, "--target", str(tmp_path)]
    with patch.object(
        corpus_pipeline, "STAGES", [("first", first_stage), ("second", second_stage)]
    ):
        with pytest.raises(SparkRuntimeException, match="made-up failure"):
            corpus_pipeline.main(argv)
        corpus_pipeline.main(argv)
    assert first_stage.call_count == 1
    assert_same_rows(second_stage.call_args.args[1], zip(range(3)))
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/{(tmp_path / 'second.done').read_text()}"),
        zip(range(2)),
    )
