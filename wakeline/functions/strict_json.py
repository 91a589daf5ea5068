"""Strict JSON parsing with type-checked field access.

``from_json`` accepts duplicate keys, coerces any value to a string on request and parses fractional numbers as
doubles. Spark's variant parser does none of that, but it stops after the first value and ignores trailing
content. The input is therefore parsed as ``[<text>, <its hash>]``: the hash is the second element only if the
input was exactly one JSON value.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame

from wakeline.functions.quoting import sql_literal
from wakeline.functions.times import MAX_TIME_MS


@dataclass(frozen=True)
class JsonAccessor:
    """Builds SQL expressions that read fields of a variant column. Getters yield null on a JSON type mismatch."""

    column: str
    root: str = "$"

    def variant(self, *path: str) -> str:
        """Extract a value of any type as a variant."""
        return self._get(path, "variant")

    def text(self, *path: str) -> str:
        """Extract the content of a string, or the JSON text of any other value."""
        return self._get(path, "string")

    def string(self, *path: str) -> str:
        """Extract a string. Only strings can be cast to binary, which avoids a separate type check."""
        return f"CAST({self._get(path, 'binary')} AS STRING)"

    def integer(self, *path: str) -> str:
        """Extract a 64-bit integer written without a fraction or exponent."""
        return self._checked(path, "BIGINT")

    def boolean(self, *path: str) -> str:
        return self._checked(path, "BOOLEAN")

    def fields(self, *path: str) -> str:
        """Extract an object as a map from field name to value text."""
        return self._get(path, "map<string,string>")

    def members(self, *path: str) -> str:
        """Extract an object as a map from field name to variant."""
        return self._get(path, "map<string,variant>")

    def items(self, *path: str) -> str:
        """Extract a JSON array as an array of variants."""
        return self._get(path, "array<variant>")

    def type_name(self, *path: str) -> str:
        """Get the type name (``VOID``, ``STRING``, ``BIGINT``, ``DECIMAL(p,s)``, etc.), or null for a missing field."""
        return f"schema_of_variant({self.variant(*path)})"

    def is_object(self, *path: str) -> str:
        return f"({self._get(path, 'struct<>')} IS NOT NULL)"

    def _checked(self, path: tuple[str, ...], sql_type: str) -> str:
        return f"CASE WHEN {self.type_name(*path)} = '{sql_type}' THEN {self._get(path, sql_type)} END"

    def _get(self, path: tuple[str, ...], sql_type: str) -> str:
        path_suffix = "".join(f'["{name}"]' for name in path)
        return f"try_variant_get({self.column}, {sql_literal(self.root + path_suffix)}, '{sql_type}')"


def document(column: str) -> JsonAccessor:
    """Return an accessor for a column added by :func:`with_parsed_json`."""
    return JsonAccessor(column, "$[0]")


def with_parsed_json(df: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Parse ``json_expr`` into ``output_col``, which is null unless the input is exactly one strict JSON object."""
    checksum = f"xxhash64({json_expr})"
    parsed_df = evaluate_once(
        df, _parsed=f"try_parse_json(concat('[', {json_expr}, ',', {checksum}, ']'))"
    )
    is_single_value = f"try_variant_get(_parsed, '$[1]', 'bigint') = {checksum}"
    validated_expr = f"CASE WHEN {is_single_value} AND {document('_parsed').is_object()} THEN _parsed END"
    return parsed_df.selectExpr(
        "* EXCEPT (_parsed)", f"{validated_expr} AS {output_col}"
    )


def evaluate_once(df: DataFrame, /, **expressions: str) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    Catalyst inlines a projected expression into every filter that uses it. It cannot do so with the output of
    a generator, and a generator over a single-element array stays inside whole-stage code generation.
    """
    fields = ", ".join(
        f"{sql_literal(name)}, {expression}" for name, expression in expressions.items()
    )
    return df.selectExpr("*", f"inline(array(named_struct({fields})))")


def as_epoch_ms(int_expr: str) -> str:
    """Return SQL that yields the integer if it is in the valid epoch millisecond range, otherwise null."""
    return f"CASE WHEN {int_expr} BETWEEN 0 AND {MAX_TIME_MS} THEN {int_expr} END"
