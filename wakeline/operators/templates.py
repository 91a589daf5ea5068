"""Cluster error messages into recurring log templates."""

from pyspark.sql import DataFrame

from wakeline.functions.quoting import sql_literal
from wakeline.functions.times import DAY_MS
from wakeline.operators.events import deduplicate_events
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import materialize

STACK_FRAME = r"[\r\n][ \t]++at [^\r\n]*+"

# (pattern, replacement) pairs that mask the variable parts of a message. Applied in this order.
MASKS = (
    (STACK_FRAME, ""),
    (r"\s++", " "),
    (r"\b[a-z]{2,8}://[^ ]++", "<url>"),
    (r"""(?<!\w)(?:'[^']*+'|"[^"]*+")(?!\w)""", "<text>"),
    (r"(?<![\w/>])(?:/[\w.%-]++)++/?", "<path>"),
    (r"\b(?=[A-Za-z_]*+[0-9])\w++(?:[.:-]\w++)*+|\b[a-f]{8,}+\b", "<num>"),
)
WILDCARD = "<*>"

_TOTALS = (
    "sum(event_count) AS event_count",
    "sum(message_count) AS message_count",
    "sum(traced_count) AS traced_count",
    "min(first_seen) AS first_seen",
    "max(last_seen) AS last_seen",
    "min(example) AS example",
)


def error_templates(
    parsed_events: DataFrame, min_variants: int = 4, new_within_ms: int = DAY_MS
) -> DataFrame:
    """Return one row per error message template, after deduplicating events.

    Stack frames are removed, and numbers, ids, paths and quoted text are masked. Words then become wildcards where
    at least ``min_variants`` messages differ only in those words. ``message_count`` is the number of distinct
    messages for a template, ``example`` the shortest, and ``traced_count`` the number of events with a stack trace.
    ``is_new`` marks templates first seen within ``new_within_ms`` of the latest error.
    """
    errors = deduplicate_events(parsed_events, "err.msg AS message").filter(
        "message IS NOT NULL"
    )
    messages = aggregate(
        errors,
        ["message"],
        "count(*) AS event_count",
        "1L AS message_count",
        f"count_if(message RLIKE {sql_literal(STACK_FRAME)}) AS traced_count",
        "min(event_time) AS first_seen",
        "max(event_time) AS last_seen",
        "struct(length(message) AS length, message) AS example",
    )
    masked = materialize(
        aggregate(messages, [f"{_mask_variables('message')} AS template"], *_TOTALS)
    )
    templates = _merge_alternatives(
        materialize(_merge_rare_words(masked, min_variants)), min_variants
    )
    return templates.withColumn(
        "latest", masked.selectExpr("max(last_seen)").scalar()
    ).selectExpr(
        "* EXCEPT (latest, example)",
        f"unix_millis(latest) - unix_millis(first_seen) < {new_within_ms:d} AS is_new",
        "example.message AS example",
    )


def _mask_variables(expr: str) -> str:
    for pattern, replacement in MASKS:
        expr = f"regexp_replace({expr}, {sql_literal(pattern)}, {sql_literal(replacement)})"
    return f"trim({expr})"


def _merge_rare_words(templates: DataFrame, min_variants: int) -> DataFrame:
    """Merge templates that differ only in rare words, such as file names, at any number of positions.

    This follows Vaarandi, "A data clustering algorithm for mining patterns from event logs" (2003). A word is rare
    if fewer than ``min_variants`` templates of that length have it at that position. Replacing a template's rare
    words with wildcards yields a candidate if most of its words remain. A candidate is accepted if at least
    ``min_variants`` templates share it.
    """
    tokenized = _with_words(templates)
    word_keys = ["length", "place", "word"]
    words = tokenized.selectExpr(
        "id", "size(words) AS length", "posexplode(words) AS (place, word)"
    )
    frequent_words = aggregate(words, word_keys, "count(*) AS uses").filter(
        f"uses >= {min_variants:d}"
    )
    candidates = _apply_wildcards(
        tokenized, lookup_join(words, frequent_words, word_keys, "left_anti")
    ).selectExpr(
        "*", "IF(2 * array_size(places) < size(words), blanked, template) AS candidate"
    )
    support = aggregate(candidates, ["candidate"], "count(*) AS variants")
    template_expr = f"IF(variants >= {min_variants:d}, candidate, template) AS template"
    return aggregate(
        lookup_join(candidates, support, ["candidate"]), [template_expr], *_TOTALS
    )


def _merge_alternatives(templates: DataFrame, min_variants: int) -> DataFrame:
    """Merge groups of at least ``min_variants`` templates that differ in one word, regardless of word frequency.

    Hashing avoids pairwise comparison. A template's hash is the XOR of its (position, word) hashes, so XOR-ing one
    word out gives a hash of the remaining words, which is the same for templates that differ only in that word.
    """
    tokenized = _with_words(templates)
    template_hash = "aggregate(transform(words, (word, place) -> xxhash64(place, word)), 0L, (all, it) -> all ^ it)"
    contexts = (
        tokenized.filter("size(words) > 2")
        .selectExpr("id", "words", f"{template_hash} AS whole")
        .selectExpr("id", "whole", "posexplode(words) AS (place, word)")
        .selectExpr("id", "place", "whole ^ xxhash64(place, word) AS context")
    )
    frequent = aggregate(contexts, ["place", "context"], "count(*) AS variants").filter(
        f"variants >= {min_variants:d}"
    )
    variable_words = lookup_join(contexts, frequent, ["place", "context"], "left_semi")
    return aggregate(
        _apply_wildcards(tokenized, variable_words), ["blanked AS template"], *_TOTALS
    )


def _with_words(templates: DataFrame) -> DataFrame:
    return templates.selectExpr(
        "*", "unhex(sha2(template, 256)) AS id", "split(template, ' ') AS words"
    )


def _apply_wildcards(tokenized: DataFrame, variable_words: DataFrame) -> DataFrame:
    """Add each template's ``variable_words`` positions (``places``) and its text with wildcards there (``blanked``)."""
    positions = aggregate(variable_words, ["id"], "collect_list(place) AS places")
    masked_words = f"transform(words, (word, place) -> IF(array_contains(places, place), '{WILDCARD}', word))"
    return lookup_join(tokenized, positions, ["id"]).selectExpr(
        "*", f"array_join({masked_words}, ' ') AS blanked"
    )
