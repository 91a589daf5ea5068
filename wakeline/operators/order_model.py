"""A Spark ML model that predicts whether a new cart line will be ordered."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from wakeline.functions.times import DAY_MS, HOUR_MS
from wakeline.operators.carts import IS_ORDER, price, quantity
from wakeline.operators.envelopes import edits, filter_keyed_changes
from wakeline.plans.reduce import aggregate

FIELDS = ("cart_price", "sku_num", "user_id", "is_ordered")

# Use only values known at insert time. A small feature set keeps the model stable with limited training data.
FEATURES = {
    "log_price": "signum(price) * log1p(abs(price))",
    "units": "signum(quantity) * sqrt(abs(double(quantity)))",
    "is_guest": r"double((user_id RLIKE r'\A[0-9]+\z') IS NOT TRUE)",
    "is_evening": f"double(added_ms % {DAY_MS} >= {18 * HOUR_MS})",
}


def build_training_examples(cart_changes: DataFrame) -> DataFrame:
    """Return one row per inserted cart line, with its first insert's values and whether a later edit ``ordered`` it."""
    line_expr = (
        f"struct(commit_ms AS added_ms, {price('after')} AS price, {quantity('after')} AS quantity, "
        "after['user_id'] AS user_id)"
    )
    upserts = filter_keyed_changes(cart_changes).filter("op IN ('c', 'u')")
    annotated = upserts.selectExpr(
        "*", f"IF(op = 'c', {line_expr}, NULL) AS line", f"{IS_ORDER} AS is_order"
    )
    cart_lines = aggregate(
        edits(annotated, "line", "is_order"),
        ["key_text"],
        "min_by(line, seq) FILTER (WHERE op = 'c') AS line",
        "(max(seq) FILTER (WHERE is_order) > min(seq) FILTER (WHERE op = 'c')) IS TRUE AS ordered",
    )
    return cart_lines.filter("line IS NOT NULL").selectExpr(
        "key_text", "ordered", "line.*"
    )


def train(examples: DataFrame) -> PipelineModel:
    """Fit a logistic regression pipeline. It computes its own features, so a saved model is self-contained.

    Missing values are imputed with the training mean. If either class has no examples, fall back to a
    constant model that predicts the Laplace-smoothed order rate.
    """
    mean_exprs = (f"coalesce(avg({expr}), 0)" for expr in FEATURES.values())
    total_count, ordered_count, *means = examples.selectExpr(
        "count(*)", "count_if(ordered)", *mean_exprs
    ).first()
    if ordered_count in (0, total_count):
        smoothed_rate = (ordered_count + 1) / (total_count + 2)
        return PipelineModel(
            [
                SQLTransformer(
                    statement=f"SELECT *, {smoothed_rate:.17f}D AS score FROM __THIS__"
                )
            ]
        )
    features = ", ".join(
        f"coalesce({FEATURES[name]}, {mean:.17f}D) AS {name}"
        for name, mean in zip(FEATURES, means)
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {features} FROM __THIS__"),
        VectorAssembler(inputCols=list(FEATURES), outputCol="features"),
        LogisticRegression(regParam=1 / total_count, maxIter=25, tol=1e-4),
    ]
    return Pipeline(stages=stages).fit(
        examples.selectExpr("*", "double(ordered) AS label")
    )


def score(model: PipelineModel, cart_lines: DataFrame) -> DataFrame:
    """Add ``score``, the predicted order probability, to rows with the :func:`build_training_examples` schema."""
    scored = model.transform(cart_lines)
    if "score" not in scored.columns:
        scored = scored.withColumn("score", vector_to_array("probability")[1])
    return scored.select(*cart_lines.columns, "score")
