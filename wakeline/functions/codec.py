"""Conversion between typed columns and their serialized values in change envelopes.

Envelopes follow the Debezium conventions: timestamps are epoch milliseconds, dates are epoch days, bytes are
Base64, and decimals are Base64 of the shortest big-endian two's-complement form of their unscaled value.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from wakeline.functions.quoting import identifier, sql_literal

# Years 1 to 9999, the range that Spark supports for dates and timestamps.
_TIMESTAMP_RANGE_MS = (-62_135_596_800_000, 253_402_300_799_999)
_DATE_RANGE_DAYS = (-719_162, 2_932_896)
_LOCAL_EPOCH = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"

_BASE64_CHAR = "[A-Za-z0-9+/]"
_BASE64_OF_1_TO_8_BYTES = rf"\A(?:(?:{_BASE64_CHAR}{{4}}){{1,2}}|(?:{_BASE64_CHAR}{{4}}){{0,2}}(?:{_BASE64_CHAR}{{2}}==|{_BASE64_CHAR}{{3}}=))\z"
_BASE64_OF_1_TO_16_BYTES = rf"\A(?:(?:{_BASE64_CHAR}{{4}}){{0,4}}(?:{_BASE64_CHAR}{{4}}|{_BASE64_CHAR}{{3}}=)|(?:{_BASE64_CHAR}{{4}}){{0,5}}{_BASE64_CHAR}{{2}}==)\z"
_DIGITS_IN_8_BYTES = 18
_REDUNDANT_SIGN_BYTES = r"\A(?:(?:00)+(?=[0-7])|(?:FF)+(?=[89A-F]))"


def encode(value: str, data_type: DataType) -> str:
    """Encode a typed value as the string, number or boolean that represents it in an envelope."""
    match data_type:
        case DecimalType():
            return _encode_decimal(value, data_type.scale)
        case TimestampType():
            return f"unix_millis({value})"
        case TimestampNTZType():
            return f"bigint(floor(CAST({value} - {_LOCAL_EPOCH} AS DECIMAL(20, 6)) * 1000))"
        case DateType():
            return f"unix_date({value})"
        case BinaryType():
            return rf"replace(base64({value}), '\r\n')"
        case _:
            return value


def decode(text: str, data_type: DataType) -> str:
    """Decode a string to ``data_type``, returning null if it is invalid or out of range."""
    match data_type:
        case StringType():
            return text
        case IntegralType():
            return parse_integer(text, data_type.simpleString())
        case DecimalType():
            return _decode_decimal(text, data_type)
        case FloatType() | DoubleType():
            return f"try_cast({text} AS {data_type.simpleString()})"
        case BooleanType():
            return f"CASE WHEN {text} IN ('true', '1') THEN true WHEN {text} IN ('false', '0') THEN false END"
        case TimestampType():
            return f"timestamp_millis({_parse_bounded_integer(text, *_TIMESTAMP_RANGE_MS)})"
        case TimestampNTZType():
            seconds = f"{_parse_bounded_integer(text, *_TIMESTAMP_RANGE_MS)} * 0.001"
            return f"({_LOCAL_EPOCH} + make_dt_interval(0, 0, 0, {seconds}))"
        case DateType():
            return f"date_from_unix_date(CAST({_parse_bounded_integer(text, *_DATE_RANGE_DAYS)} AS INT))"
        case BinaryType():
            return f"try_to_binary({text}, 'base64')"
        case _:
            raise ValueError(
                f"change images cannot hold values of type {data_type.simpleString()}"
            )


def format_for_display(value: str, data_type: DataType) -> str:
    """Format a typed value as a human-readable string, with timestamps in UTC and bytes in hexadecimal."""
    match data_type:
        case TimestampType():
            return (
                f"string({decode(f'string(unix_millis({value}))', TimestampNTZType())})"
            )
        case BinaryType():
            return f"hex({value})"
        case _:
            return f"string({value})"


def convert_type(value: str, old_type: DataType, new_type: DataType) -> str:
    """Cast a value to ``new_type``, returning null on failure. Timestamps are interpreted as UTC."""
    if old_type == new_type:
        return value
    if not all(
        isinstance(data_type, (NumericType, BooleanType))
        for data_type in (old_type, new_type)
    ):
        value = (
            f"string({value})"
            if old_type == BinaryType()
            else format_for_display(value, old_type)
        )
    if new_type == TimestampType():
        return f"timestamp_millis({encode(f'try_cast({value} AS TIMESTAMP_NTZ)', TimestampNTZType())})"
    return f"try_cast({value} AS {new_type.simpleString()})"


def select_typed(
    df: DataFrame, image: str, schema: StructType, *leading_exprs: str
) -> DataFrame:
    """Select ``leading_exprs``, followed by each field of ``schema`` decoded from a row image."""
    # Extract the raw strings in a separate projection, because decoding references each one several times.
    raw_df = df.selectExpr(
        *leading_exprs,
        *(
            f"{image}[{sql_literal(name)}] AS {identifier(name)}"
            for name in schema.names
        ),
    )
    return raw_df.withColumns(
        {
            field.name: expr(decode(identifier(field.name), field.dataType))
            for field in schema
        }
    )


def encode_image(schema: StructType) -> str:
    """Encode the columns of ``schema`` as a row image."""
    entries = (
        f"{sql_literal(field.name)}, CAST({encode(identifier(field.name), field.dataType)} AS STRING)"
        for field in schema
    )
    return f"map({', '.join(entries)})"


def encode_struct(schema: StructType) -> str:
    """Encode the columns of ``schema`` as a struct that ``to_json`` serializes to an envelope's row object."""
    entries = (
        f"{sql_literal(field.name)}, {encode(identifier(field.name), field.dataType)}"
        for field in schema
    )
    return f"named_struct({', '.join(entries)})"


def parse_integer(text: str, sql_type: str) -> str:
    """Parse digits with an optional minus sign as ``sql_type``, returning null on any other input or overflow."""
    return rf"CASE WHEN {text} RLIKE r'\A-?[0-9]+\z' THEN try_cast({text} AS {sql_type}) END"


def _parse_bounded_integer(text: str, min_value: int, max_value: int) -> str:
    in_range = f"try_cast({text} AS BIGINT) BETWEEN {min_value} AND {max_value}"
    return f"CASE WHEN {in_range} THEN {parse_integer(text, 'BIGINT')} END"


def _encode_decimal(value: str, scale: int) -> str:
    overflow_error = "raise_error('cannot encode a decimal whose unscaled value needs more than 8 bytes')"
    unscaled = (
        f"coalesce(try_cast({value} * {10**scale}BD AS BIGINT), {overflow_error})"
    )
    minimal_hex = f"regexp_replace(lpad(hex({unscaled}), 16, '0'), r'{_REDUNDANT_SIGN_BYTES}', '')"
    return f"CASE WHEN {value} IS NOT NULL THEN base64(unhex({minimal_hex})) END"


def _decode_decimal(text: str, data_type: DecimalType) -> str:
    hex_digits = f"hex(unbase64({text}))"
    if data_type.precision > _DIGITS_IN_8_BYTES:
        sign_extended = f"lpad({hex_digits}, 32, IF({hex_digits} >= '8', 'F', '0'))"
        high = f"conv(left({sign_extended}, 16), 16, -10)"
        low = f"conv(right({sign_extended}, 16), 16, 10)"
        # For negative values, make both halves non-positive so no intermediate needs more digits than the result.
        borrow = f"int({hex_digits} >= '8')"
        unscaled = (
            f"try_add(try_multiply(CAST({high} AS DECIMAL(19, 0)) + {borrow}, {2**64}BD), "
            f"CAST({low} AS DECIMAL(20, 0)) - {borrow} * {2**64}BD)"
        )
        value = f"try_cast(concat({unscaled}, 'E-{data_type.scale}') AS {data_type.simpleString()})"
        return f"CASE WHEN {text} RLIKE r'{_BASE64_OF_1_TO_16_BYTES}' THEN {value} END"
    sign_extended = f"lpad({hex_digits}, 16, IF({hex_digits} >= '8', 'F', '0'))"
    value = f"CAST(conv({sign_extended}, 16, -10) AS DECIMAL(19, 0)) * 1E-{data_type.scale}BD"
    return (
        f"CASE WHEN {text} RLIKE r'{_BASE64_OF_1_TO_8_BYTES}' "
        f"THEN try_cast({value} AS {data_type.simpleString()}) END"
    )
