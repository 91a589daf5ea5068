"""Source mixing to target weights by systematic sampling, using only DataFrame operations.

Each source is assigned a target word count. A cumulative sum of its documents' expected copies starts from a random
offset, and each document is emitted once per integer in its interval of that sum. Documents are sorted by size, with
ties broken randomly, so a source's sampled word count differs from its target by less than its longest document.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    floor,
    greatest,
    isnull,
    least,
    lit,
    pmod,
    regexp_count,
    spark_partition_id,
    struct,
    try_divide,
    when,
    xxhash64,
)

from wakeline.llm.texts import WORD_PATTERN
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.sequences import running_sum, with_running
from wakeline.plans.staging import materialize

# Takes one row per source, with `source` and `source_size` columns, and adds a `weight` column.
WeightFunction = Callable[[DataFrame], DataFrame]

# Sum expected copies as fixed-point decimals so that the result does not depend on partitioning.
_COPIES_TYPE = "decimal(26, 12)"


@dataclass(frozen=True)
class MixtureConfig:
    """Allocates ``total`` times the corpus word count by weight, capping each source at ``max_epochs`` epochs."""

    weights: WeightFunction
    total: float = 1.0
    max_epochs: float = 1.0
    seed: int = 0

    def __post_init__(self):
        if self.total < 0 or self.max_epochs < 0:
            raise ValueError("total and max_epochs must not be negative")


def weights_by_name(
    weights: Mapping[str | None, float], others: float = 0
) -> WeightFunction:
    """Assign weights by source name. ``None`` matches the null source, and unlisted sources default to ``others``."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources_df.withColumn("weight", coalesce(*cases, lit(float(others))))

    return assign_weights


def round_robin_weights(weights: Sequence[float]) -> WeightFunction:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""

    def assign_weights(sources_df: DataFrame) -> DataFrame:
        flagged_df = sources_df.withColumn("unnamed", isnull("source"))
        numbered_df = _with_prefix_sum(flagged_df, [], ["unnamed", "source"], "1")
        weight = lit([float(weight) for weight in weights])[
            (col("prefix_sum") - 1) % len(weights)
        ]
        return numbered_df.select(*sources_df.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``(doc_id, source, size, source_size, target, copies)`` per document, with sizes and targets in words.

    Null or empty text has size 0, and null is treated as a regular source. Sources with no words or no positive weight
    are not sampled. Rows that share a ``doc_id`` (including null) within a source count as one document, with their
    sizes summed. The plan depends only on the rows and the seed, not on row order or partitioning.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0))
    doc_sizes_df = materialize(
        docs_df.groupBy("doc_id", "source").agg(F.sum(word_count).alias("size"))
    )
    sources_df = config.weights(
        aggregate(doc_sizes_df, ["source"], "sum(size) AS source_size")
    )
    targets_df = _with_target_sizes(materialize(sources_df), config)

    expected_copies_df = lookup_join(doc_sizes_df, targets_df, ["source"]).withColumns(
        {
            "expected": expr("coalesce(try_divide(target, source_size), 0)").cast(
                _COPIES_TYPE
            ),
            "shuffled": xxhash64(lit(config.seed), "doc_id"),
        }
    )
    cumulative_df = _with_prefix_sum(
        expected_copies_df, ["source"], ["size", "shuffled", "doc_id"], "expected"
    )
    offset = (pmod(xxhash64(lit(config.seed), "source"), 10**9) / 10**9).cast(
        _COPIES_TYPE
    )
    interval_end = col("prefix_sum").cast(_COPIES_TYPE) + offset
    copies = (floor(interval_end) - floor(interval_end - col("expected"))).cast("int")
    return cumulative_df.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies")
    )


def mix_sources(docs_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each row unchanged, repeated as many times as :func:`plan_mix` samples its document."""
    sampled_df = (
        plan_mix(docs_df, config)
        .filter("copies > 0")
        .select("doc_id", "source", "copies")
    )
    rows_df = docs_df.select("doc_id", "source", struct("*").alias("row"))
    exploded_df = lookup_join(
        rows_df, sampled_df, ["doc_id", "source"], "inner"
    ).selectExpr("row", "explode(sequence(1, copies))")
    return exploded_df.select("row.*")


def _with_target_sizes(sources_df: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return ``(source, source_size, target)``, redistributing excess budget until no more sources hit their cap."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    max_words = col("source_size") * float(config.max_epochs)
    words_per_weight = 0.0
    while True:
        is_capped = max_words < weight * words_per_weight
        remaining_budget = config.total * F.sum("source_size") - F.sum(
            when(is_capped, max_words).otherwise(0)
        )
        next_words_per_weight = sources_df.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources_df.select(
                "source",
                "source_size",
                least(max_words, weight * words_per_weight).alias("target"),
            )
        words_per_weight = next_words_per_weight


def _with_prefix_sum(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], value_expr: str
) -> DataFrame:
    """Add the ``prefix_sum`` of ``value_expr`` per key. Range partitioning spreads skewed keys across tasks."""
    partitioned_df = materialize(
        df.repartitionByRange(*keys, *order_cols).withColumn(
            "slice", spark_partition_id()
        )
    )
    return with_running(
        partitioned_df, keys, order_cols, "slice", prefix_sum=running_sum(value_expr)
    ).drop("slice")
