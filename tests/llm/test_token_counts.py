import random

from pyspark.sql.functions import col

from tests.helpers import create_df, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from wakeline.llm.token_counts import apply_edits, count_tokens
from wakeline.plans.staging import materialize

EDITS_TYPE = "array<struct<start: int, length: int, replacement: string>>"


def count_and_apply_edits(spark, tokenizer, rows):
    return apply_edits(
        count_tokens(
            create_df(spark, rows, f"text string, edits {EDITS_TYPE}"), tokenizer
        ),
        tokenizer,
    )


def test_count_tokens_matches_tiktoken_and_overwrites_existing_column(
    spark, tokenizer, tiktoken_ids
):
    docs_df = create_df(
        spark,
        [(text, "old") for text in EDGE_CASE_TEXTS * 2],
        "text string, n_tokens string",
    )
    counts_df = count_tokens(docs_df, tokenizer).select("text", "n_tokens")
    assert collect_rows(counts_df) == [
        (text, len(tiktoken_ids(text))) for text in EDGE_CASE_TEXTS * 2
    ]


def test_materialized_token_trees_stay_exact_when_edits_shift_pre_token_boundaries(
    spark, tokenizer, tiktoken_ids
):
    rng, num_revisions = random.Random(0), 4

    def make_random_text(*lengths):
        return "".join(
            rng.choices(
                ["a", "l", "r", "e", "'", "'", " ", " ", "\n", "1", ".", "é"],
                k=rng.choice(lengths),
            )
        )

    rows, expected = [], []
    for doc_id in range(1500):
        text = original = make_random_text(0, 1, 40, 150, 400)
        history = []
        for _ in range(num_revisions):
            starts = sorted(rng.choices(range(len(text) + 1), k=rng.choice([1, 2, 8])))
            max_lengths = [
                next_start - start
                for start, next_start in zip(
                    starts, [*starts[1:], len(text)], strict=True
                )
            ]
            lengths = [
                min(max_length, rng.choice([0, 1, 2, 999]))
                for max_length in max_lengths
            ]
            history.append(
                [
                    (*span, make_random_text(0, 1, 1, 2, 120))
                    for span in zip(starts, lengths, strict=True)
                ]
            )
            for start, length, replacement in reversed(history[-1]):
                text = text[:start] + replacement + text[start + length :]
        rows.append((doc_id, original, history))
        expected.append((doc_id, text, len(tiktoken_ids(text))))

    docs_df = materialize(
        count_tokens(
            create_df(spark, rows, f"id int, text string, history array<{EDITS_TYPE}>"),
            tokenizer,
        )
    )
    for revision in range(num_revisions):
        docs_df = apply_edits(
            docs_df.withColumn("edits", col("history")[revision]), tokenizer
        )
    actual = sorted(
        collect_rows(docs_df.select("id", "text", "n_tokens", "token_tree"))
    )
    assert [row[:3] for row in actual] == expected
    for sums in (sums for row in actual for sums in row[3].values()):
        assert all(
            sums[node] == sums[2 * node] + sums[2 * node + 1]
            for node in range(1, len(sums) // 2)
        )


def test_small_edits_to_long_text_reencode_few_characters(
    spark, tokenizer, tiktoken_ids
):
    edited_df = count_and_apply_edits(
        spark,
        tokenizer,
        [
            (
                generate_text(0, 50_000),
                [(0, 1, "X"), (100_000, 3, "some more"), (10**7, 0, "!")],
            )
        ],
    )
    ((text, n_tokens, reencoded_chars),) = collect_rows(
        edited_df.select("text", "n_tokens", "reencoded_chars")
    )
    assert n_tokens == len(tiktoken_ids(text)) and reencoded_chars < 1000


def test_handles_null_overlapping_and_out_of_bounds_edits(
    spark, tokenizer, tiktoken_ids
):
    cases = [
        (None, [(0, 5, "new")], "new"),
        ("abc def", None, "abc def"),
        ("abc def", [None, (None, 1, "x")], "abc def"),
        ("abc def", [(1, None, "x"), (4, 2, None)], "axbc f"),
        ("abc def", [(2, 3, "Y"), (1, 3, "X")], "aXYef"),
        ("abc def", [(3, 0, "1"), (3, 0, "2")], "abc12 def"),
        ("abc def", [(-2, 3, ""), (99, -1, "!")], "bc def!"),
        ("abc def", [(0, 99, "")], ""),
    ]
    edited_df = count_and_apply_edits(
        spark, tokenizer, [case[:2] for case in cases]
    ).select("text", "n_tokens")
    assert collect_rows(edited_df) == [
        (expected, len(tiktoken_ids(expected))) for _, _, expected in cases
    ]
    assert count_and_apply_edits(spark, tokenizer, []).isEmpty()


def test_rebuilds_missing_or_stale_token_tree(spark, tokenizer, tiktoken_ids):
    counts_df = count_tokens(
        create_df(
            spark, [("a", None), ("b", None)], f"text string, edits {EDITS_TYPE}"
        ),
        tokenizer,
    )
    stale_df = counts_df.selectExpr(
        "'another text' AS text",
        "IF(text = 'a', NULL, token_tree) AS token_tree",
        "edits",
    )
    assert (
        collect_rows(apply_edits(stale_df, tokenizer).select("n_tokens"))
        == [(len(tiktoken_ids("another text")),)] * 2
    )
