"""Streaming jobs that process CDC events from a shopping cart table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wakeline.functions.images import IMAGE, key_bucket
from wakeline.functions.quoting import sql_literal
from wakeline.functions.times import DAY_MS, SECOND_MS
from wakeline.operators import carts
from wakeline.operators.cells import to_wide_table
from wakeline.operators.envelopes import (
    CHANGE_KEYS,
    LOG_SEQ,
    drop_reads,
    edits,
    filter_keyed_changes,
    parse_row_changes,
    table_changes,
)
from wakeline.plans.joins import lookup_join
from wakeline.plans.staging import cached, run_concurrently
from wakeline.sinks.keyed_tables import (
    EarliestTable,
    ResultTable,
    SumTable,
    build_weighted_delta,
)
from wakeline.sinks.table import Batch, Table
from wakeline.streaming.change_feeds import IDENTITY_SCHEMA, ChangeLedger, TableMirror
from wakeline.streaming.job import StreamJob


class CartLookup(StreamJob):
    """Appends every cart change, enriched with attributes from the dimension tables in ``lookups``.

    The dimensions are pivoted once, from a snapshot of ``cells_df`` at startup. Each batch reads only the key buckets
    it references. Unmatched lookups produce nulls.
    """

    def __init__(
        self,
        cells_df: DataFrame,
        target: str,
        database: str,
        table: str,
        lookups: Sequence[carts.Link],
    ):
        self.database = database
        self.table_name = table
        self.links = lookups
        self._dimensions = {}
        for spec in lookups:
            dim_table = Table(
                cells_df.sparkSession,
                f"{target}/dimensions/{spec.name}",
                cluster_by=["_block"],
            )
            dim_df = to_wide_table(cells_df, spec.table, spec.columns)
            dim_table.replace(
                dim_df.selectExpr(
                    "* EXCEPT (cell_count)", f"{key_bucket('row_key')} AS _block"
                )
            )
            self._dimensions[f"{spec.name}_key"] = dim_table
        columns = [f"{key} string" for key in self._dimensions] + [
            spec.columns.toDDL() for spec in lookups
        ]
        self.table = Table(
            cells_df.sparkSession,
            f"{target}/rows",
            f"record_no bigint, op string, {', '.join(columns)}",
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        changes_df = drop_reads(
            table_changes(
                df,
                self.database,
                [self.table_name],
                [spec.field for spec in self.links],
            )
        )
        key_exprs = (
            f"image[{sql_literal(spec.field)}] AS {spec.name}_key"
            for spec in self.links
        )
        with cached(
            changes_df.selectExpr("*", f"{IMAGE} AS image").selectExpr(
                "record_no", "op", *key_exprs
            )
        ) as fact_df:
            self.table.append(self.enrich(fact_df), batch)

    def enrich(self, fact_df: DataFrame) -> DataFrame:
        """Join dimension attributes onto ``fact_df``, which must have a ``<name>_key`` column for each lookup."""
        enriched_df = fact_df
        for key, dim_table in self._dimensions.items():
            dim_df = dim_table.read(
                among=fact_df.selectExpr(f"{key_bucket(key)} AS _block")
            )
            enriched_df = lookup_join(
                enriched_df,
                dim_df.drop("_block").withColumnRenamed("row_key", key),
                [key],
            )
        return enriched_df

    def read(self) -> DataFrame:
        return self.table.read()


class CartTotals(TableMirror):
    """Maintains the count, quantity and amount of open cart lines per product.

    Each batch retracts the old values of the affected lines and adds their new values. The old values come from
    a replica rather than the CDC before images, which are unreliable after a lost or late change.
    """

    def __init__(self, spark: SparkSession, target: str, database: str, table: str):
        line_schema = StructType.fromDDL(
            "sku_id bigint, cart_price decimal(16,2), sku_num int, is_ordered int"
        )
        super().__init__(spark, f"{target}/lines", database, table, line_schema)
        totals_schema = (
            "sku_id bigint, line_count bigint, quantity bigint, amount decimal(38,2)"
        )
        self.totals = SumTable(spark, f"{target}/totals", totals_schema, ["sku_id"])

    def read(self) -> DataFrame:
        return self.totals.read()

    def _merge(self, typed_df: DataFrame, batch: Batch) -> None:
        with self.table.revising(typed_df, batch) as delta_df:
            self.totals.merge(
                carts.open_line_amounts(delta_df.filter("_is_alive")), batch
            )


class CartAddUsers(StreamJob):
    """Counts the users whose first add-to-cart event of the day falls in each time window.

    A late event that predates a user's first event of that day moves the user to the earlier window.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        database: str,
        table: str,
        window_ms: int = 10 * SECOND_MS,
    ):
        self.database = database
        self.table_name = table
        self.window_ms = window_ms
        self.edits = ChangeLedger(
            spark, f"{target}/edits", "commit_ms bigint, added_by string"
        )
        self.additions = SumTable(
            spark,
            f"{target}/additions",
            "user_id string, day_no bigint, commit_ms bigint, additions bigint",
            ["user_id", "day_no", "commit_ms"],
            cluster_by=["day_no"],
        )
        self.windows = SumTable(
            spark,
            f"{target}/windows",
            "window_start timestamp, window_end timestamp, stat_date date, user_count bigint",
            ["window_start", "window_end", "stat_date"],
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        changes_df = drop_reads(
            table_changes(df, self.database, [self.table_name], ["user_id", "sku_num"])
        )
        changes_df = changes_df.selectExpr(
            "*", f"IF({carts.IS_ADDITION}, after['user_id'], NULL) AS added_by"
        )
        with self.edits.revising(changes_df, batch) as delta_df:
            additions_df = delta_df.filter("added_by IS NOT NULL").selectExpr(
                "added_by AS user_id",
                f"commit_ms DIV {DAY_MS} AS day_no",
                "commit_ms",
                "weight AS additions",
            )
            with cached(self.additions.fold(additions_df)) as additions_df:
                before_df = self.additions.read(
                    among=additions_df.select("user_id", "day_no")
                )
                after_df = self.additions.fold(before_df.unionByName(additions_df))
                first_add_delta_df = build_weighted_delta(
                    carts.first_additions(before_df), carts.first_additions(after_df)
                )
                self.windows.merge(
                    carts.addition_windows(first_add_delta_df, self.window_ms), batch
                )
                self.additions.append(additions_df, batch)

    def read(self) -> DataFrame:
        return self.windows.read()


class CartOutcomes(StreamJob):
    """Tracks each new cart line until it is ordered, removed, or abandoned after ``timeout_ms``.

    Event time is the latest commit time across all tables, so an idle or stalled feed triggers no timeouts. Each
    batch recomputes outcomes for the lines it changes and for those whose deadline event time has just crossed.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        database: str,
        table: str,
        timeout_ms: int = DAY_MS,
    ):
        self.spark, self.patience_ms = spark, timeout_ms
        self._is_cart = (
            f"db_name = {sql_literal(database)} AND table_name = {sql_literal(table)}"
        )
        self.edits = ChangeLedger(spark, f"{target}/edits", "commit_ms bigint")
        self.line_edits = EarliestTable(
            spark,
            f"{target}/line_edits",
            f"{IDENTITY_SCHEMA}, record_no bigint, commit_ms bigint, is_order boolean, block bigint",
            [*CHANGE_KEYS, "block"],
            order="record_no",
            cluster_by=["block"],
        )
        outcomes_schema = (
            "key_text string, added_ms bigint, outcome string, wait_ms bigint"
        )
        self.outcomes = ResultTable(
            spark, f"{target}/outcomes", outcomes_schema, ["key_text"]
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        changes_df = parse_row_changes(df).selectExpr(
            "*", f"{self._is_cart} AND {carts.IS_ORDER} AS is_order"
        )
        with cached(edits(changes_df, "commit_ms", "is_order").drop("seq")) as edits_df:
            line_edits_df = (
                filter_keyed_changes(edits_df)
                .filter(self._is_cart)
                .selectExpr("*", f"{key_bucket('key_text')} AS block")
            )
            run_concurrently(
                self.spark,
                lambda: self.edits.append(edits_df.drop("is_order"), batch),
                lambda: self.line_edits.append(line_edits_df, batch),
            )
            self._settle(line_edits_df.select("key_text", "block"), batch)

    def read(self) -> DataFrame:
        return self.outcomes.current()

    def _settle(self, line_keys_df: DataFrame, batch: Batch) -> None:
        previous_ms = self.outcomes.properties.get("now_ms")
        now_ms = self._latest_commit(since=previous_ms or 0)
        if previous_ms is not None:
            start_ms, end_ms = sorted(
                [previous_ms - self.patience_ms, now_ms - self.patience_ms]
            )
            deadline_crossed_df = self.line_edits.read(
                where=f"op = 'c' AND commit_ms BETWEEN {start_ms} AND {end_ms}"
            )
            line_keys_df = line_keys_df.unionByName(
                deadline_crossed_df.select(*line_keys_df.columns)
            )
        history_df = self.line_edits.read(among=line_keys_df).selectExpr(
            "*", f"{LOG_SEQ} AS seq"
        )
        self.outcomes.upsert(
            carts.line_outcomes(history_df, self.patience_ms, now_ms),
            batch,
            now_ms=now_ms,
        )

    def _latest_commit(self, since: int) -> int:
        """Return the max commit time. It drops below ``since`` only if an earlier delivery corrects the previous max."""
        max_commit_ms = (
            self.edits.read(where=f"commit_ms >= {since}")
            .selectExpr("max(commit_ms)")
            .first()[0]
        )
        if max_commit_ms is None:
            return self._latest_commit(0) if since else 0
        return max_commit_ms
