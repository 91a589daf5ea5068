import sys
from itertools import batched, chain, product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import create_df, get_query_plan, collect_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text
from wakeline.llm.byte_bpe import (
    BUCKET_WIDTHS,
    BytePairEncoding,
    decode_ids,
    encode_texts,
)
from wakeline.llm.pre_tokens import SPLIT_PATTERN, split_texts
from wakeline.llm.vocabulary import read_vocabulary

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def test_pre_tokenization_matches_regex_for_all_short_texts():
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("'sl1. \n\u2003", repeat=length)
    ]
    assert split_texts(pa.array(texts)).to_pylist() == list(
        map(SPLIT_PATTERN.findall, texts)
    )


@settings(deadline=None, max_examples=60)
@given(st.lists(st.text() | st.text("ab'sl 1.\n"), max_size=8))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, tiktoken_ids, texts):
    encoded = tokenizer.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == list(map(tiktoken_ids, texts))
    assert tokenizer.decode(encoded).to_pylist() == [text.encode() for text in texts]


def test_unicode_character_classes_match_tiktoken(tokenizer, tiktoken_ids):
    # A contraction stays intact after a letter, numeral or whitespace; any other character absorbs its apostrophe.
    characters = map(chr, chain(range(0xD800), range(0xE000, sys.maxunicode + 1)))
    for text in map("'s".join, batched(characters, 2**16)):
        assert tokenizer.encode(pa.array([text])).values.equals(
            pa.array(tiktoken_ids(text), pa.int32())
        )


def test_encodes_words_at_bucket_boundaries_and_beyond_max_width(
    tokenizer, tiktoken_ids
):
    letters = generate_text(0, 8000).replace(" ", "")
    lengths = [
        *(width + offset for width in BUCKET_WIDTHS for offset in (0, 1)),
        30_000,
    ]
    texts = [
        text
        for length in lengths
        for text in (letters[:length], " " + "=" * (length - 1))
    ]
    assert tokenizer.encode(pa.array(texts)).to_pylist() == list(
        map(tiktoken_ids, texts)
    )


def test_merges_leftmost_lowest_rank_pair_first():
    bpe = BytePairEncoding([*BYTE_TOKENS, b"bc", b"aa", b"ab"])
    assert bpe.encode(pa.array(["aaa", "abc", "aaab"])).to_pylist() == [
        [257, 97],
        [97, 256],
        [257, 258],
    ]


def test_round_trip_preserves_other_columns_without_shuffle(
    spark, tokenizer, tiktoken_ids
):
    docs = create_df(
        spark,
        [(text, "old", 1) for text in EDGE_CASE_TEXTS * 2],
        "body string, Token_Ids string, `a.b` int",
    )
    decoded_df = decode_ids(encode_texts(docs, tokenizer, "body"), tokenizer)
    assert collect_rows(decoded_df) == [
        (text, 1, tiktoken_ids(text), (text or "").encode())
        for text in EDGE_CASE_TEXTS * 2
    ]
    assert "Exchange" not in get_query_plan(decoded_df)


def test_encodes_invalid_utf8_as_replacement_character(spark, tokenizer, tiktoken_ids):
    # The text is deliberately invalid UTF-8.
    docs = spark.range(1).selectExpr("string(x'61FF62') AS text")
    assert collect_rows(encode_texts(docs, tokenizer).select("token_ids")) == [
        (tiktoken_ids("a�b"),)
    ]


def test_null_and_unknown_ids_decode_to_null(spark, tokenizer):
    ids_df = create_df(
        spark,
        [(None,), ([],), ([64, None],), ([-1],), ([50_256],), ([2**40],), ([64],)],
        "ids array<bigint>",
    )
    assert [row[1] for row in collect_rows(decode_ids(ids_df, tokenizer, "ids"))] == [
        None,
        b"",
        None,
        None,
        None,
        None,
        b"a",
    ]
    packed_df = create_df(
        spark, zip([None, b"", b"@\0\0", b"\xff" * 4, b"@\0\0\0"]), "token_ids binary"
    )
    assert [row[1] for row in collect_rows(decode_ids(packed_df, tokenizer))] == [
        None,
        b"",
        None,
        None,
        b"a",
    ]


@pytest.mark.parametrize(
    "content, fault", [("YQ== 0\nYg== 2", "without gaps"), ("YQ== 0", "every byte")]
)
def test_rejects_incomplete_rank_files(tmp_path, content, fault):
    (tmp_path / "ranks").write_text(content)
    with pytest.raises(ValueError, match=fault):
        read_vocabulary("ranks", str(tmp_path))
