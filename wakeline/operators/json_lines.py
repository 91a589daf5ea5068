"""Validation of line-delimited JSON against a warehouse table schema.

Fields may be missing or null, and fields not in the schema are ignored. A value of the wrong JSON type is
never coerced: the line is rejected and the field is reported, so that producer bugs are visible.
"""

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BooleanType,
    DateType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wakeline.functions.quoting import identifier, sql_literal
from wakeline.functions.strict_json import document, evaluate_once, with_parsed_json
from wakeline.functions.text import lines
from wakeline.operators.messages import MESSAGE_KEYS, MESSAGE_TEXT, deduplicate_messages

_LINE = document("_line")
_DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"


def mark_objects(df: DataFrame) -> DataFrame:
    """Add an ``is_object`` flag indicating whether ``line`` is a JSON object."""
    parsed = with_parsed_json(df, "line", "_line")
    return parsed.selectExpr("* EXCEPT (_line)", "_line IS NOT NULL AS is_object")


def validate_lines(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse ``line`` into a ``loaded`` struct matching ``schema``, adding a rejection ``reason`` if it is invalid.

    Reasons are ``no_text``, ``not_object`` and ``bad_field``; for the last, ``field_name`` is the first invalid field.
    """
    typed_fields = ", ".join(
        f"{_typed_value(field)} AS {identifier(field.name)}" for field in schema
    )
    invalid_field_cases = " ".join(
        f"WHEN loaded.{identifier(name)} IS NULL AND {_LINE.text(name)} IS NOT NULL THEN {sql_literal(name)}"
        for name in schema.names
    )
    reason_expr = """CASE
        WHEN line IS NULL THEN 'no_text'
        WHEN _line IS NULL THEN 'not_object'
        WHEN field_name IS NOT NULL THEN 'bad_field'
    END"""
    return (
        evaluate_once(
            with_parsed_json(df, "line", "_line"), loaded=f"struct({typed_fields})"
        )
        .selectExpr("*", f"CASE {invalid_field_cases} END AS field_name")
        .selectExpr("* EXCEPT (_line)", f"{reason_expr} AS reason")
    )


def validate_messages(messages: DataFrame, schema: StructType) -> DataFrame:
    """Apply :func:`validate_lines` to the lines of each distinct message. A message without text is one null line."""
    deduplicated = deduplicate_messages(messages, f"{MESSAGE_TEXT} AS text")
    exploded = deduplicated.selectExpr(
        *MESSAGE_KEYS, f"explode(coalesce({lines('text')}, array(text))) AS line"
    )
    return validate_lines(exploded, schema)


def select_valid_rows(validated: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by the typed fields of each valid line."""
    return validated.filter("reason IS NULL").selectExpr(*columns, "loaded.*")


def select_rejected_lines(validated: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` followed by the reason, field name and original text of each rejected line."""
    return validated.filter("reason IS NOT NULL").selectExpr(
        *columns, "reason", "field_name", "line AS line_text"
    )


def _typed_value(field: StructField) -> str:
    """Build SQL for a field's typed value, or null if invalid. Timestamps are ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    string_expr = _LINE.string(field.name)
    sql_type = field.dataType.simpleString()

    def extract_full_match(pattern: str) -> str:
        return rf"regexp_substr({string_expr}, r'\A{pattern}\z')"

    match field.dataType:
        case StringType():
            return string_expr
        case BooleanType():
            return _LINE.boolean(field.name)
        case IntegralType():
            return f"try_cast({_LINE.integer(field.name)} AS {sql_type})"
        case FractionalType():
            return f"CASE WHEN {string_expr} IS NULL THEN try_cast({_LINE.text(field.name)} AS {sql_type}) END"
        case DateType():
            return f"try_cast({extract_full_match(_DATE)} AS DATE)"
        case TimestampType():
            return f"try_cast(concat({extract_full_match(f'{_DATE} {_TIME}')}, 'Z') AS TIMESTAMP_LTZ)"
        case TimestampNTZType():
            return (
                f"try_cast({extract_full_match(f'{_DATE} {_TIME}')} AS TIMESTAMP_NTZ)"
            )
        case _:
            raise ValueError(
                f"column {field.name} has type {sql_type}, which JSON lines cannot fill"
            )
