"""Quoting and escaping of identifiers and literals for SQL expressions."""

from collections.abc import Iterable

_LITERAL_ESCAPES = str.maketrans({"\\": "\\\\", "'": "\\'", "$": "\\u0024"})


def identifier(name: str) -> str:
    """Quote a column name with backticks, escaping any that it contains."""
    return "`" + name.replace("`", "``") + "`"


def sql_literal(text: str | None) -> str:
    """Return a SQL string literal. Dollar signs are escaped to prevent Spark variable substitution."""
    if text is None:
        return "CAST(NULL AS STRING)"
    return "'" + text.translate(_LITERAL_ESCAPES) + "'"


def is_in(expr: str, values: Iterable[str]) -> str:
    """Build an ``IN`` predicate for ``expr``, or ``false`` if ``values`` is empty."""
    literals = ", ".join(sql_literal(value) for value in values)
    return f"{expr} IN ({literals})" if literals else "false"
