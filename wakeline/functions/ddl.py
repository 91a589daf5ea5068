"""Parsing of MySQL DDL statements into table and column changes. Indexes, constraints and options are ignored."""

import re
from typing import NamedTuple

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    TimestampType,
)

MAX_DECIMAL_DIGITS = 38

# Maps non-string MySQL types to Spark types that cover their full range.
_TYPES = {
    ("bool", "boolean"): BooleanType(),
    ("tinyint", "smallint", "mediumint", "year", "int", "integer"): IntegerType(),
    ("bigint",): LongType(),
    ("float", "double", "real"): DoubleType(),
    ("date",): DateType(),
    ("datetime", "timestamp"): TimestampType(),
    ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob"): BinaryType(),
}
_UNSIGNED_TYPES = {
    "int": LongType(),
    "integer": LongType(),
    "bigint": DecimalType(20, 0),
}
# Backslash escape sequences in MySQL strings. Any other escaped character maps to itself.
_ESCAPES = {
    "0": "\0",
    "b": "\b",
    "n": "\n",
    "r": "\r",
    "t": "\t",
    "Z": "\x1a",
    "%": r"\%",
    "_": r"\_",
}

_IDENTIFIER = r"(?:`[^`]+`|\w+\b)"
_TABLE_IDENTIFIER = rf"(?:{_IDENTIFIER}\.)?{_IDENTIFIER}"
_STRING_LITERAL = r"""(?:'(?:[^'\\]|\\.|'')*+'|"(?:[^"\\]|\\.|"")*+")"""
_NON_COLUMN_KEYWORD = r"(?:INDEX|KEY|PRIMARY|UNIQUE|FOREIGN|CONSTRAINT|CHECK|FULLTEXT|SPATIAL|PARTITION)\b"
_TABLE_OPTION = (
    r"(?:ALTER|COMMENT|ENGINE|AUTO_INCREMENT|ALGORITHM|LOCK|ROW_FORMAT|DEFAULT|CHARSET|CHARACTER|COLLATE|CONVERT|"
    r"DISABLE|ENABLE|FORCE)\b"
)
_OPTIONAL_COLUMN_KEYWORD = r"(?:COLUMN\b\s*)?+"
_FLAGS = re.IGNORECASE | re.DOTALL

# Regex for TRUNCATE statements, evaluated by Spark. Captures the optional database name and the table name.
_WHITESPACE_OR_COMMENTS = r"(?>\s|/\*.*?\*/)*+"
TRUNCATE_PATTERN = rf"(?isU)\A{_WHITESPACE_OR_COMMENTS}TRUNCATE\b{_WHITESPACE_OR_COMMENTS}(?:TABLE\b{_WHITESPACE_OR_COMMENTS})?+(?:({_IDENTIFIER})\.)?({_IDENTIFIER}){_WHITESPACE_OR_COMMENTS};?{_WHITESPACE_OR_COMMENTS}\z"


class InvalidStatementError(ValueError):
    """Raised when a statement is malformed, unsupported, or inconsistent with the existing tables."""


class ColumnType(NamedTuple):
    """A column's Spark type. Decimals are Base64-encoded unless ``in_digits``, and stay encoded if ``is_too_wide``."""

    data_type: DataType
    in_digits: bool = False
    is_too_wide: bool = False


class ColumnChange(NamedTuple):
    """A column-level schema change.

    ``old_name`` is None for an added column, ``new_name`` for a dropped one, and ``column_type`` for an unchanged type.
    """

    old_name: str | None
    new_name: str | None
    column_type: ColumnType | None = None
    default: str | None = None


class TableChange(NamedTuple):
    """A table-level schema change.

    ``old_name`` is None for a created table and ``new_name`` for a dropped one.
    ``if_possible`` corresponds to ``IF NOT EXISTS``.
    """

    old_name: str | None
    new_name: str | None
    columns: tuple[ColumnChange, ...] = ()
    if_possible: bool = False


def parse_table_changes(ddl: str, database: str) -> list[TableChange]:
    """Parse a DDL statement into ordered changes to the tables of ``database``.

    TRUNCATE is not handled here; see ``TRUNCATE_PATTERN``.
    """
    statement = re.sub(
        rf"({_STRING_LITERAL}|`[^`]*`)|/\*.*?\*/|(?:--\s|#)[^\n]*",
        lambda m: m[1] or " ",
        ddl,
        flags=_FLAGS,
    )
    statement = statement.strip().removesuffix(";").strip()

    def resolve_table_name(table: str) -> str | None:
        qualifier, name = _match_groups(
            rf"(?:({_IDENTIFIER})\.)?({_IDENTIFIER})", table
        )
        return (
            _unquote_identifier(name)
            if _unquote_identifier(qualifier) in (None, database)
            else None
        )

    if match := _match(
        rf"CREATE\s+TABLE\s+(IF\s+NOT\s+EXISTS\s+)?({_TABLE_IDENTIFIER})\s*(\(.*)",
        statement,
    ):
        changes = [
            TableChange(
                None,
                resolve_table_name(match[2]),
                _parse_column_list(match[3]),
                bool(match[1]),
            )
        ]
    elif match := _match(r"DROP\s+TABLE\s+(?:IF\s+EXISTS\s+)?(.+)", statement):
        changes = [
            TableChange(resolve_table_name(table), None)
            for table in _split_top_level(match[1])
        ]
    elif match := _match(r"RENAME\s+TABLE\s+(.+)", statement):
        changes = [
            TableChange(
                *map(
                    resolve_table_name,
                    _match_groups(
                        rf"({_TABLE_IDENTIFIER})\s+TO\s+({_TABLE_IDENTIFIER})", clause
                    ),
                )
            )
            for clause in _split_top_level(match[1])
        ]
    elif match := _match(rf"ALTER\s+TABLE\s+({_TABLE_IDENTIFIER})(.+)", statement):
        new_name = resolve_table_name(match[1])
        column_changes = []
        for clause in _split_top_level(match[2]):
            if rename_match := _match(
                rf"RENAME\s+(?:TO\s+|AS\s+)?({_TABLE_IDENTIFIER})", clause
            ):
                new_name = resolve_table_name(rename_match[1])
            else:
                column_changes += _parse_alter_clause(clause)
        changes = [
            TableChange(resolve_table_name(match[1]), new_name, tuple(column_changes))
        ]
    elif _match(
        r"(?:CREATE|DROP)\s+(?:(?:UNIQUE|FULLTEXT|SPATIAL)\s+)?INDEX\b.+", statement
    ):
        changes = []
    else:
        raise InvalidStatementError("unknown form")
    return [change for change in changes if change.old_name or change.new_name]


def _parse_alter_clause(clause: str) -> tuple[ColumnChange, ...]:
    if _match(
        rf"(?:(?:ADD|DROP|RENAME)\s+{_NON_COLUMN_KEYWORD}|{_TABLE_OPTION}).*", clause
    ):
        return ()
    if match := _match(rf"ADD\b\s*{_OPTIONAL_COLUMN_KEYWORD}(.+)", clause):
        return (
            _parse_column_list(match[1])
            if match[1].startswith("(")
            else (_parse_column_definition(match[1]),)
        )
    if match := _match(rf"DROP\s+{_OPTIONAL_COLUMN_KEYWORD}({_IDENTIFIER})", clause):
        return (ColumnChange(_unquote_identifier(match[1]), None),)
    if match := _match(
        rf"CHANGE\s+{_OPTIONAL_COLUMN_KEYWORD}({_IDENTIFIER})\s*(.+)", clause
    ):
        return (
            _parse_column_definition(match[2])._replace(
                old_name=_unquote_identifier(match[1])
            ),
        )
    if match := _match(
        rf"MODIFY\s+{_OPTIONAL_COLUMN_KEYWORD}(({_IDENTIFIER}).+)", clause
    ):
        return (
            _parse_column_definition(match[1])._replace(
                old_name=_unquote_identifier(match[2])
            ),
        )
    return (
        ColumnChange(
            *map(
                _unquote_identifier,
                _match_groups(
                    rf"RENAME\s+COLUMN\s+({_IDENTIFIER})\s+TO\s+({_IDENTIFIER})", clause
                ),
            )
        ),
    )


def _parse_column_list(text: str) -> tuple[ColumnChange, ...]:
    """Parse the parenthesized column definitions at the start of ``text``."""
    return tuple(
        _parse_column_definition(item)
        for item in _split_top_level(text[1:], end=")")
        if not _match(rf"{_NON_COLUMN_KEYWORD}.*", item)
    )


def _parse_column_definition(text: str) -> ColumnChange:
    name, type_name, type_args, options = _match_groups(
        rf"({_IDENTIFIER})\s+(\w+)\s*(?:\(((?:{_STRING_LITERAL}|[^)'])*)\))?(.*)", text
    )
    is_unsigned = _match(r"\s*UNSIGNED\b.*", options) is not None
    return ColumnChange(
        None,
        _unquote_identifier(name),
        _resolve_column_type(type_name.lower(), type_args, is_unsigned),
        _parse_default_value(options),
    )


def _resolve_column_type(
    type_name: str, type_args: str | None, is_unsigned: bool
) -> ColumnType:
    if type_name in ("decimal", "numeric"):
        precision, scale = (
            int(part or 0)
            for part in _match_groups(
                r"\s*(\d+)\s*(?:,\s*(\d+)\s*)?", type_args or "10"
            )
        )
        if precision < max(scale, 1):
            raise InvalidStatementError("malformed")
        if precision > MAX_DECIMAL_DIGITS:
            return ColumnType(StringType(), is_too_wide=True)
        return ColumnType(DecimalType(precision, scale))
    if is_unsigned and type_name in _UNSIGNED_TYPES:
        return ColumnType(_UNSIGNED_TYPES[type_name], in_digits=type_name == "bigint")
    return ColumnType(
        next(
            (
                data_type
                for type_names, data_type in _TYPES.items()
                if type_name in type_names
            ),
            StringType(),
        )
    )


def _parse_default_value(options: str) -> str | None:
    """Return a column's literal default value as a string, or None if it has none."""
    match = re.match(
        rf"""(?:{_STRING_LITERAL}|[^'"])*?\bDEFAULT\s+({_STRING_LITERAL}|-?[0-9.]+|TRUE|FALSE)""",
        options,
        _FLAGS,
    )
    if match is None:
        return None
    value, quote_char = match[1], match[1][0]
    if quote_char not in "'\"":
        return value.lower()
    return re.sub(
        rf"\\(.)|{quote_char * 2}",
        lambda m: _ESCAPES.get(m[1], m[1] or quote_char),
        value[1:-1],
        flags=re.DOTALL,
    )


def _split_top_level(text: str, end: str = "") -> list[str]:
    """Split on commas outside quotes and parentheses, stopping at the ``end`` token or the end of the input."""
    items, depth = [""], 0
    for token in [*re.findall(rf"{_STRING_LITERAL}|`[^`]*`|.", text, _FLAGS), ""]:
        if depth == 0 and token == end:
            return [item.strip() for item in items]
        depth += (token == "(") - (token == ")")
        if depth == 0 and token == ",":
            items.append("")
        else:
            items[-1] += token
    raise InvalidStatementError("malformed")


def _match(pattern: str, text: str) -> re.Match | None:
    return re.fullmatch(pattern, text, _FLAGS)


def _match_groups(pattern: str, text: str) -> tuple[str | None, ...]:
    if match := _match(pattern, text):
        return match.groups()
    raise InvalidStatementError("malformed")


def _unquote_identifier(name: str | None) -> str | None:
    return name and name.strip("`")
