"""Cart line enrichment and metrics derived from changes to a shopping cart table."""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import DecimalType, IntegerType, StructType

from wakeline.functions.codec import decode
from wakeline.functions.quoting import identifier, sql_literal
from wakeline.functions.times import floor_to_window, to_utc_date
from wakeline.operators.envelopes import deduplicate_changes
from wakeline.operators.history import lookup_as_of
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate

PRICE_TYPE = DecimalType(16, 2)


def quantity(image: str) -> str:
    return decode(f"{image}['sku_num']", IntegerType())


def price(image: str) -> str:
    return decode(f"{image}['cart_price']", PRICE_TYPE)


IS_ORDER = "(op = 'u' AND after['is_ordered'] <=> '1')"
IS_ADDITION = f"(op = 'c' OR op = 'u' AND {quantity('after')} > {quantity('before')})"


class Link(NamedTuple):
    """A lookup of ``columns`` in ``table``, using a cart line's ``field`` as the foreign key.

    ``name`` is the prefix of the lookup's ``_key`` and ``_found`` output columns.
    """

    name: str
    field: str
    table: str
    columns: StructType


def enrich_inserts_as_of(
    cart_changes: DataFrame, lookup_changes: DataFrame, specs: Sequence[Link]
) -> DataFrame:
    """Enrich each distinct cart insert with the rows it references, as of the insert's log position."""
    lookup_keys = ", ".join(
        f"struct({sql_literal(spec.table)} AS table_name, after[{sql_literal(spec.field)}] AS key_text)"
        for spec in specs
    )
    inserts = cart_changes.filter("op = 'c'").selectExpr(
        "*", f"array({lookup_keys}) AS probes"
    )
    lookup_results = lookup_as_of(
        deduplicate_changes(inserts, "probes").selectExpr(
            "record_no", "seq", "inline(probes)"
        ),
        lookup_changes,
        {spec.table: spec.columns for spec in specs},
    )

    def build_pivot_expr(spec: Link, column: str, alias: str) -> str:
        return f"max({identifier(column)}) FILTER (WHERE table_name = {sql_literal(spec.table)}) AS {identifier(alias)}"

    return aggregate(
        lookup_results,
        ["record_no"],
        *(build_pivot_expr(spec, "key_text", f"{spec.name}_key") for spec in specs),
        *(build_pivot_expr(spec, "found", f"{spec.name}_found") for spec in specs),
        *(
            build_pivot_expr(spec, name, name)
            for spec in specs
            for name in spec.columns.names
        ),
    )


def open_line_amounts(weighted_lines: DataFrame) -> DataFrame:
    """Return each open (not yet ordered) typed cart line's contribution to product totals, scaled by ``weight``."""
    return weighted_lines.filter("is_ordered = 0 AND sku_id IS NOT NULL").selectExpr(
        "sku_id",
        "weight AS line_count",
        "weight * coalesce(sku_num, 0) AS quantity",
        "CAST(coalesce(cart_price * (weight * sku_num), 0) AS DECIMAL(38, 2)) AS amount",
    )


def first_additions(additions: DataFrame) -> DataFrame:
    """Return the earliest ``commit_ms`` per ``user_id`` and ``day_no``."""
    return aggregate(additions, ["user_id", "day_no"], "min(commit_ms) AS commit_ms")


def addition_windows(weighted_first_additions: DataFrame, window_ms: int) -> DataFrame:
    """Return each first addition's contribution to the ``user_count`` of its tumbling window."""
    window_start = floor_to_window("commit_ms", window_ms)
    return weighted_first_additions.selectExpr(
        f"timestamp_millis({window_start}) AS window_start",
        f"timestamp_millis({window_start} + {window_ms:d}) AS window_end",
        f"{to_utc_date('commit_ms')} AS stat_date",
        "weight AS user_count",
    )


def line_outcomes(cart_changes: DataFrame, timeout_ms: int, now_ms: int) -> DataFrame:
    """Classify each cart line by its outcome within ``timeout_ms`` of its first insert.

    The first order or delete within the timeout marks it ``ordered`` or ``removed``. Otherwise it is ``pending``
    until ``now_ms`` passes the deadline, then ``abandoned``. The input must include ``commit_ms`` and ``is_order``.
    """
    first_inserts = aggregate(
        cart_changes.filter("op = 'c'"),
        ["key_text"],
        "min(seq) AS added_at",
        "min_by(commit_ms, seq) AS added_ms",
    )
    within_timeout = lookup_join(
        cart_changes.filter("op = 'd' OR is_order"),
        first_inserts,
        ["key_text"],
        "inner",
    ).filter(f"seq > added_at AND commit_ms <= added_ms + {timeout_ms:d}")
    closing_events = aggregate(
        within_timeout, ["key_text"], "min_by(struct(op, commit_ms), seq) AS closing"
    )
    outcome = f"""CASE
        WHEN closing.op = 'd' THEN 'removed'
        WHEN closing.op = 'u' THEN 'ordered'
        WHEN {now_ms:d} > added_ms + {timeout_ms:d} THEN 'abandoned'
        ELSE 'pending'
    END"""
    return lookup_join(first_inserts, closing_events, ["key_text"]).selectExpr(
        "key_text",
        "added_ms",
        f"{outcome} AS outcome",
        "closing.commit_ms - added_ms AS wait_ms",
    )
