import base64
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from tests.brute_force.data import (
    encode_value,
    format_image,
    parse_json_object,
    money,
    small,
    timestamp,
    whole,
)
from tests.helpers import assert_same_rows, create_df, collect_rows
from wakeline.functions import codec, images
from wakeline.functions.ddl import InvalidStatementError, parse_table_changes
from wakeline.functions.quoting import identifier, sql_literal
from wakeline.functions.strict_json import document, with_parsed_json
from wakeline.functions.text import escape_regex, lines, matches_any

# Each example is an entire column of values, so a few examples give enough coverage.
few_examples = settings(max_examples=4, deadline=None, database=None, derandomize=True)


def evaluate(spark, values, sql_type, *expressions):
    return collect_rows(
        create_df(spark, [(value,) for value in values], f"it {sql_type}").selectExpr(
            *expressions
        )
    )


def test_parser_accepts_only_a_single_strict_json_object(spark):
    valid = ["{}", ' {"a" : 1}\n', '{"a":{"a":1},"A":2}']
    invalid = [
        None,
        "",
        "null",
        "[{}]",
        "{} x",
        "{}{}",
        "{},{}",
        "{},0]",
        '{"a":1,"a":1}',
        '{"a":[{"b":1,"b":2}]}',
    ]
    nonstandard = [
        "{'a':1}",
        "{a:1}",
        '{"a":NaN}',
        '{"a":01}',
        '{"a":1,}',
        '{"a":"\t"}',
        "﻿{}",
    ]
    input_df = create_df(
        spark, [(text,) for text in valid + invalid + nonstandard], "text string"
    )
    parsed_df = with_parsed_json(input_df, "text", "doc").selectExpr(
        "text", "doc IS NOT NULL"
    )
    assert_same_rows(
        parsed_df, [(text, text in valid) for text in valid + invalid + nonstandard]
    )
    assert [
        text
        for text in valid + invalid + nonstandard
        if parse_json_object(text) is not None
    ] == valid


def test_field_access_checks_json_type(spark):
    cases = {
        '"12"': ("12", "12", None),
        "12": ("12", None, 12),
        "1.5": ("1.5", None, None),
        "true": ("true", None, None),
        "null": (None, None, None),
        "9223372036854775808": ("9223372036854775808", None, None),
        "12345678901234567890.12": ("12345678901234567890.12", None, None),
        r'"青\n"': ("青\n", "青\n", None),
    }
    input_df = create_df(spark, [(value,) for value in cases], "value string")
    parsed_df = with_parsed_json(input_df, """concat('{"a.b":', value, '}')""", "doc")
    doc = document("doc")
    actual_df = parsed_df.selectExpr(
        "value", doc.text("a.b"), doc.string("a.b"), doc.integer("a.b")
    )
    assert_same_rows(
        actual_df, [(value, *expected) for value, expected in cases.items()]
    )


@few_examples
@given(st.lists(st.integers(-(10**16) + 1, 10**16 - 1), min_size=50))
def test_decimals_use_minimal_encoding_and_round_trip(spark, unscaled_values):
    boundary_values = [
        sign * 2**bits + offset
        for sign in (1, -1)
        for bits in range(53)
        for offset in (-1, 0)
    ]
    amounts = [Decimal(cents).scaleb(-2) for cents in unscaled_values + boundary_values]
    price_type = DecimalType(16, 2)
    encode_expr = codec.encode("it", price_type)
    actual = evaluate(
        spark,
        amounts,
        "decimal(16,2)",
        encode_expr,
        codec.decode(encode_expr, price_type),
    )
    assert actual == [(encode_value(amount), amount) for amount in amounts]


def test_decimal_encoding_raises_on_overflow(spark):
    with pytest.raises(Exception, match="more than 8 bytes"):
        evaluate(
            spark,
            [Decimal(2**63)],
            "decimal(20,0)",
            codec.encode("it", DecimalType(20, 0)),
        )


@pytest.mark.parametrize(
    "data_type, value",
    [
        (TimestampType(), datetime(1969, 12, 31, 23, 59, 59, 999000, timezone.utc)),
        (TimestampNTZType(), datetime(2025, 3, 9, 2, 30, 0, 1000)),
        (DateType(), date(1, 1, 1)),
        (BinaryType(), bytes(range(256))),
        (BooleanType(), False),
        (DoubleType(), 1e-7),
        (DecimalType(10, 0), Decimal(-129)),
    ],
)
def test_other_types_round_trip(spark, data_type, value):
    decode_expr = codec.decode(f"string({codec.encode('it', data_type)})", data_type)
    assert evaluate(spark, [value, None], data_type.simpleString(), decode_expr) == [
        (value,),
        (None,),
    ]


@pytest.mark.parametrize(
    "value, old_type, new_type, converted",
    [
        (
            datetime(2025, 3, 9, 1, tzinfo=timezone.utc),
            TimestampType(),
            DateType(),
            date(2025, 3, 9),
        ),
        (
            date(2025, 3, 9),
            DateType(),
            TimestampType(),
            datetime(2025, 3, 9, tzinfo=timezone.utc),
        ),
        (2**40, LongType(), IntegerType(), None),
        (7, LongType(), DateType(), None),
        (1, IntegerType(), BooleanType(), True),
        (b"text", BinaryType(), StringType(), "text"),
    ],
)
def test_conversion_between_column_types(spark, value, old_type, new_type, converted):
    assert evaluate(
        spark,
        [value],
        old_type.simpleString(),
        codec.convert_type("it", old_type, new_type),
    ) == [(converted,)]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_invalid_text_decodes_to_null(spark, sql_settings, ansi):
    sql_settings({"spark.sql.ansi.enabled": ansi})
    numbers = [
        "7",
        "-7",
        "007",
        "+7",
        " 7",
        "7\n",
        "7.0",
        "1e3",
        "٧",
        "-",
        "",
        str(2**31),
        str(2**63),
        "9" * 16,
    ]
    base64_texts = [
        "AA==",
        "AA",
        "AA=",
        "AA==\n",
        "A A=",
        "f/////////8=",
        "AAAAAAAAAAAA",
        "I4byb8EAAA==",
        "====",
    ]
    parsers = {
        IntegerType(): small,
        LongType(): whole,
        TimestampType(): timestamp,
        DecimalType(16, 2): money,
    }
    actual = evaluate(
        spark,
        numbers + base64_texts,
        "string",
        *(codec.decode("it", data_type) for data_type in parsers),
    )
    assert actual == [
        tuple(parse(text) for parse in parsers.values())
        for text in numbers + base64_texts
    ]


def test_image_text_sorts_by_code_point(spark):
    examples = [{"\U0001f600": "1", "￮": None, "b": "", "B": "x, y"}, {}, None]
    actual = evaluate(spark, examples, "map<string,string>", images.image_text("it"))
    assert actual == [(format_image(image),) for image in examples]


@few_examples
@given(st.lists(st.text(), min_size=10, max_size=20))
def test_quoting_preserves_arbitrary_text(spark, generated_texts):
    texts = [*generated_texts, "it's", "\\", "${spark.master}", "`", r"\E.*"]
    actual_df = spark.range(1).selectExpr(
        *(
            f"{sql_literal(text)} AS {identifier(f'`{n}')}"
            for n, text in enumerate(texts)
        )
    )
    assert list(actual_df.first()) == texts
    assert all(
        spark.range(1)
        .selectExpr(
            *(matches_any(sql_literal(text), [escape_regex(text)]) for text in texts)
        )
        .first()
    )


def test_patterns_require_full_match(spark):
    names = ["shop", "shop_2", "shop_test", "Shop", "shop\n", "my_shop"]
    actual = evaluate(
        spark,
        names,
        "string",
        matches_any("it", ["shop|other", "shop_[0-9]+"]),
        matches_any("it", []),
    )
    assert actual == [(name in names[:2], True) for name in names]
    with pytest.raises(TypeError):
        matches_any("it", "shop")


def test_lines_splits_on_any_line_ending_and_skips_blank_lines(spark):
    assert evaluate(spark, ["a\r\n \t\rb \n\n c\x0b", ""], "string", lines("it")) == [
        (["a", "b ", " c\x0b"],),
        ([],),
    ]


@pytest.mark.parametrize(
    "ddl, expected",
    [
        (
            "ALTER TABLE `t` ADD COLUMN c VARCHAR(64) NULL",
            [(None, "c", StringType(), None)],
        ),
        ("alter table db.t drop c;", [("c", None, None, None)]),
        (
            "ALTER TABLE t CHANGE a `b c` DATETIME(3)",
            [("a", "b c", TimestampType(), None)],
        ),
        ("ALTER TABLE t RENAME COLUMN a TO b", [("a", "b", None, None)]),
        (
            "ALTER TABLE t\n MODIFY p DECIMAL(10, 3) DEFAULT 1.5, ADD INDEX i (a, b), ADD key_no INT, DROP KEY k",
            [
                ("p", "p", DecimalType(10, 3), "1.5"),
                (None, "key_no", IntegerType(), None),
            ],
        ),
        (
            "ALTER TABLE t ADD e ENUM('a)', 'b') COMMENT 'default 1' DEFAULT 'a'',b'",
            [(None, "e", StringType(), "a',b")],
        ),
        (
            "CREATE TABLE t (a INT(10) UNSIGNED, KEY k (a)) COMMENT='(b INT)'",
            [(None, "a", LongType(), None)],
        ),
        ("ALTER TABLE t COMMENT = 'later, DROP COLUMN c' /* , DROP d */", []),
    ],
)
def test_parses_column_changes(ddl, expected):
    (table,) = parse_table_changes(ddl, "db")
    assert [
        (old, new, col_type and col_type.data_type, default)
        for old, new, col_type, default in table.columns
    ] == expected


@pytest.mark.parametrize(
    "spelled, value",
    [
        (r"'it\'s'", "it's"),
        (r"'a\\nb\n'", "a\\nb\n"),
        (r"'5\% \q'", r"5\% q"),
        ("\"a''b\"", "a''b"),
        ("''", ""),
    ],
)
def test_quoted_default_is_unescaped(spelled, value):
    (table,) = parse_table_changes(
        f"ALTER TABLE t ADD note TEXT DEFAULT {spelled}", "db"
    )
    assert table.columns[0].default == value


@pytest.mark.parametrize(
    "ddl, expected",
    [
        ("DROP TABLE IF EXISTS a, `db`.`b c`, other.d", [("a", None), ("b c", None)]),
        (
            "rename table a to b, c TO a, b TO other.b",
            [("a", "b"), ("c", "a"), ("b", None)],
        ),
        ("ALTER TABLE a RENAME TO b", [("a", "b")]),
        ("CREATE UNIQUE INDEX i ON a (b)", []),
    ],
)
def test_parses_table_changes(ddl, expected):
    assert [change[:2] for change in parse_table_changes(ddl, "db")] == expected


@pytest.mark.parametrize(
    "ddl",
    [
        "",
        "CREATE TABLE t (a INT",
        "CREATE TABLE t LIKE u",
        "ALTER TABLE t ADD COLUMN c",
    ],
)
def test_rejects_truncated_or_unsupported_ddl(ddl):
    with pytest.raises(InvalidStatementError):
        parse_table_changes(ddl, "db")


def test_decodes_decimals_up_to_16_bytes(spark):
    numbers = [0, -1, 2**64, -(2**64) - 1, 10**38 - 1, 1 - 10**38, 10**38, -(2**127)]
    encoded = [
        base64.b64encode(
            n.to_bytes(min(16, n.bit_length() // 8 + 1), signed=True)
        ).decode()
        for n in numbers
    ]
    actual = evaluate(spark, encoded, "string", codec.decode("it", DecimalType(38, 3)))
    assert actual == [
        (Decimal(f"{n}E-3") if abs(n) < 10**38 else None,) for n in numbers
    ]
