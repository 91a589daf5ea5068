"""Shopping cart queries."""

from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.times import to_epoch_ms
from wakeline.operators import order_model
from wakeline.operators.carts import Link, enrich_inserts_as_of
from wakeline.operators.envelopes import prefilter_records, table_changes
from wakeline.plans.staging import materialize, scratch_folder
from wakeline.queries.shop import (
    CARTS,
    DATABASE,
    LOG_TOPIC,
    PRODUCT_DIMENSION,
    PRODUCTS,
    USER_DIMENSION,
    USERS,
    Shop,
    columns,
    run_until_caught_up,
)
from wakeline.streaming.carts import CartAddUsers, CartLookup, CartOutcomes, CartTotals
from wakeline.streaming.change_feeds import TableMirror
from wakeline.streaming.visits import ViewToCart

TRAINING_END = datetime(2025, 3, 13)


def cart_mirror(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a typed replica of the cart table from its snapshot and the change stream."""
    shop = Shop(spark, data_dir)
    carts_df = shop.table(CARTS)
    job = TableMirror(
        spark,
        scratch_folder(spark, "carts"),
        DATABASE,
        CARTS,
        carts_df.drop("id").schema,
    )
    job.load_snapshot(carts_df)
    return run_until_caught_up(job, shop.stream("change_log"))


def cart_lookup_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each cart insert with product and user attributes as of its log position."""
    shop = Shop(spark, data_dir)
    lookups = [
        Link(
            "sku",
            "sku_id",
            PRODUCTS,
            columns("price decimal(16,2), category_id bigint"),
        ),
        Link("user", "user_id", USERS, columns("user_level int")),
    ]
    inserts_df = table_changes(
        prefilter_records(shop.change_log(), "op", ["c"]),
        DATABASE,
        [CARTS],
        [spec.field for spec in lookups],
    )
    history_df = shop.whole_history(
        [PRODUCTS, USERS], [name for spec in lookups for name in spec.columns.names]
    )
    return enrich_inserts_as_of(inserts_df, history_df, lookups)


def stream_cart_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the cart change stream with product and user attributes from the stored dimensions."""
    shop = Shop(spark, data_dir)
    lookups = [
        Link(
            "sku",
            "sku_id",
            PRODUCT_DIMENSION,
            columns("sku_name string, brand_id bigint, category_id bigint"),
        ),
        Link("user", "user_id", USER_DIMENSION, columns("user_level int")),
    ]
    job = CartLookup(
        shop.table("dim_store"),
        scratch_folder(spark, "enriched-carts"),
        DATABASE,
        CARTS,
        lookups,
    )
    return run_until_caught_up(job, shop.stream("change_log"))


def stream_cart_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the count, quantity and value of open cart lines per product."""
    shop = Shop(spark, data_dir)
    job = CartTotals(spark, scratch_folder(spark, "cart-totals"), DATABASE, CARTS)
    job.load_snapshot(shop.table(CARTS))
    return run_until_caught_up(job, shop.stream("change_log"))


def stream_cart_add_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users making their first cart addition of the day, per ten-second window."""
    job = CartAddUsers(spark, scratch_folder(spark, "adding-users"), DATABASE, CARTS)
    return run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))


def stream_cart_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each new cart line as ordered, removed or abandoned within a day."""
    job = CartOutcomes(spark, scratch_folder(spark, "cart-outcomes"), DATABASE, CARTS)
    return run_until_caught_up(job, Shop(spark, data_dir).stream("change_log"))


def stream_view_to_cart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each cart insert to the product views from the preceding 30 minutes."""
    shop = Shop(spark, data_dir)
    job = ViewToCart(
        spark, scratch_folder(spark, "view-to-cart"), DATABASE, CARTS, LOG_TOPIC
    )
    return run_until_caught_up(
        job, shop.stream("topic_messages"), shop.stream("change_log")
    )


def cart_order_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a model on earlier cart lines, then load it to score the order probability of recent ones."""
    examples_df = materialize(
        order_model.build_training_examples(
            Shop(spark, data_dir).changes_of([CARTS], order_model.FIELDS)
        )
    )
    is_training = f"added_ms < {to_epoch_ms(TRAINING_END)}"
    model_path = scratch_folder(spark, "order-model")
    order_model.train(examples_df.filter(is_training)).save(model_path)
    scored_df = order_model.score(
        PipelineModel.load(model_path), examples_df.filter(f"NOT {is_training}")
    )
    return scored_df.select("key_text", "ordered", "score")
