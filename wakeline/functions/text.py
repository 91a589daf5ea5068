"""SQL expression helpers for line splitting, UTF-8 decoding and regex matching."""

from collections.abc import Sequence

from wakeline.functions.quoting import sql_literal


def lines(text_expr: str) -> str:
    """Split text on line endings (LF, CRLF or CR) and drop blank lines."""
    return rf"filter(split({text_expr}, r'[\r\n]'), piece -> {is_not_blank('piece')})"


def is_not_blank(line_expr: str) -> str:
    """Check whether a line contains anything other than spaces and tabs."""
    return rf"btrim({line_expr}, ' \t') != ''"


def decode_utf8(binary_expr: str) -> str:
    """Decode bytes as UTF-8, yielding null for invalid input."""
    return f"try_validate_utf8(CAST({binary_expr} AS STRING))"


def matches_any(text_expr: str, patterns: Sequence[str]) -> str:
    """Check whether the text fully matches any of the regular expressions. An empty list matches everything."""
    if isinstance(patterns, str):
        raise TypeError(
            "patterns must be a sequence of regular expressions, not one string"
        )
    anchored = [sql_literal(rf"\A(?:{pattern})\z") for pattern in patterns]
    return (
        "(" + " OR ".join(f"{text_expr} RLIKE {pattern}" for pattern in anchored) + ")"
        if anchored
        else "true"
    )


def escape_regex(text: str) -> str:
    """Return a regular expression for Spark and Kafka that matches ``text`` literally."""
    return r"\Q" + text.replace(r"\E", r"\E\\E\Q") + r"\E"
