"""Sessionization and attribution jobs for clickstream events from the log topic."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.quoting import sql_literal
from wakeline.functions.times import DAY_MS, MINUTE_MS
from wakeline.operators.envelopes import CHANGE_KEYS, prefilter_records, table_changes
from wakeline.operators.events import events
from wakeline.operators.messages import explode_message_lines, filter_by_topic
from wakeline.operators.visits import USER_PRODUCT_KEYS, attribute_views, sessions
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate
from wakeline.plans.staging import cached
from wakeline.sinks.keyed_tables import DistinctTable, ResultTable
from wakeline.sinks.table import Batch
from wakeline.streaming.change_feeds import IDENTITY_SCHEMA, ChangeLedger
from wakeline.streaming.job import BatchHandler, TopicJob

PRODUCT_PAGE = "detail"


class VisitSessions(TopicJob):
    """Groups each device's events into sessions that end after more than ``gap_ms`` of inactivity.

    Each batch finds the stored sessions near its events and re-sessionizes that time range. A late-arriving
    event can therefore extend a session or merge two sessions.
    """

    def __init__(
        self, spark: SparkSession, target: str, topic: str, gap_ms: int = 30 * MINUTE_MS
    ):
        self.topic, self.gap_ms = topic, gap_ms
        self.events = DistinctTable(
            spark,
            f"{target}/events",
            "device_id string, ts bigint, event_id string, has_error boolean, day_no bigint",
            cluster_by=["day_no"],
        )
        self.sessions = ResultTable(
            spark,
            f"{target}/sessions",
            "device_id string, start_ms bigint, end_ms bigint, event_count bigint, error_count bigint, day_no bigint",
            ["device_id", "start_ms", "day_no"],
            cluster_by=["day_no"],
        )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        parsed = events(
            explode_message_lines(filter_by_topic(df, self.topic))
        ).selectExpr(
            "device_id",
            "ts",
            "event_id",
            "err IS NOT NULL AS has_error",
            f"ts DIV {DAY_MS} AS day_no",
        )
        with cached(parsed.distinct()) as batch_events:
            self.events.append(batch_events, batch)
            if not self.sessions.has_files():
                self.sessions.upsert(self._cut(batch_events), batch)
                return
            with cached(self._visits_near(batch_events)) as affected_sessions:
                with cached(
                    self._events_spanning(batch_events, affected_sessions)
                ) as affected_events:
                    self.sessions.upsert(
                        self._cut(affected_events), batch, remove=affected_sessions
                    )

    def read(self) -> DataFrame:
        return self.sessions.current().drop("day_no")

    def _cut(self, device_events: DataFrame) -> DataFrame:
        return sessions(device_events, self.gap_ms).selectExpr(
            "*", f"start_ms DIV {DAY_MS} AS day_no"
        )

    def _visits_near(self, batch_events: DataFrame) -> DataFrame:
        min_ts = batch_events.selectExpr("coalesce(min(ts), 0)").first()[0]
        candidates = self.sessions.current(
            batch_events.select("device_id"), where=f"end_ms >= {min_ts - self.gap_ms}"
        )
        return lookup_join(
            candidates, _device_time_ranges(batch_events), ["device_id"]
        ).filter(
            f"end_ms >= from_ms - {self.gap_ms} AND start_ms <= to_ms + {self.gap_ms}"
        )

    def _events_spanning(
        self, batch_events: DataFrame, affected_sessions: DataFrame
    ) -> DataFrame:
        session_bounds = affected_sessions.selectExpr(
            "device_id", "explode(array(start_ms, end_ms)) AS ts"
        )
        time_ranges = _device_time_ranges(
            batch_events.select("device_id", "ts").unionByName(session_bounds)
        )
        days_expr = (
            f"explode(sequence(from_ms DIV {DAY_MS}, to_ms DIV {DAY_MS})) AS day_no"
        )
        candidates = self.events.read(
            among=time_ranges.selectExpr("device_id", days_expr)
        )
        return lookup_join(candidates, time_ranges, ["device_id"]).filter(
            "ts BETWEEN from_ms AND to_ms"
        )


def _device_time_ranges(df: DataFrame) -> DataFrame:
    return aggregate(df, ["device_id"], "min(ts) AS from_ms", "max(ts) AS to_ms")


class ViewToCart(TopicJob):
    """Attributes each cart insert to the user's views of that product in the preceding ``window_ms``.

    Reads two streams: topic messages and the change log. Either side may arrive first, so both are stored,
    and each batch of views recomputes attribution for the stored inserts it could affect.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        database: str,
        table: str,
        topic: str,
        window_ms: int = 30 * MINUTE_MS,
    ):
        self.database, self.table_name = database, table
        self.topic, self.window_ms = topic, window_ms
        join_key_schema = "user_id string, sku_id string, slot bigint"
        self.inserts = ChangeLedger(
            spark,
            f"{target}/inserts",
            f"{join_key_schema}, commit_ms bigint",
            cluster_by=["slot"],
        )
        self.views = DistinctTable(
            spark,
            f"{target}/views",
            f"{join_key_schema}, ts bigint, event_id string",
            cluster_by=["slot"],
        )
        self.matches = ResultTable(
            spark,
            f"{target}/matches",
            f"{IDENTITY_SCHEMA}, record_no bigint, view_count bigint, view_event_id string, lead_ms bigint",
            CHANGE_KEYS,
        )

    def handlers(self) -> list[BatchHandler]:
        return [self.apply_messages, self.apply]

    def apply_messages(self, df: DataFrame, batch: Batch) -> None:
        """Process one batch of topic messages."""
        with cached(self._views_in(df)) as views:
            self.views.append(views, batch)
            if self.inserts.has_files():
                self._answer(
                    self.inserts.read(among=_expand_time_buckets(views, "slot + 1")),
                    batch,
                )

    def apply(self, df: DataFrame, batch: Batch) -> None:
        with cached(self._inserts_in(df)) as batch_inserts:
            may_have_duplicates = self.inserts.has_files()
            self.inserts.append(batch_inserts, batch)
            keys = batch_inserts.selectExpr(*CHANGE_KEYS)
            self._answer(
                self.inserts.read(among=keys) if may_have_duplicates else batch_inserts,
                batch,
            )

    def read(self) -> DataFrame:
        return self.matches.current().drop(*CHANGE_KEYS)

    def _answer(self, inserts: DataFrame, batch: Batch) -> None:
        with cached(inserts), cached(
            self.views.read(among=_expand_time_buckets(inserts, "slot - 1"))
        ) as views:
            attributions = attribute_views(inserts, views, self.window_ms)
            self.matches.upsert(
                attributions.drop(*USER_PRODUCT_KEYS, "slot", "commit_ms"), batch
            )

    def _inserts_in(self, records: DataFrame) -> DataFrame:
        changes = table_changes(
            prefilter_records(records, "op", ["c"]),
            self.database,
            [self.table_name],
            USER_PRODUCT_KEYS,
        )
        key_exprs = (f"after['{name}'] AS {name}" for name in USER_PRODUCT_KEYS)
        slot_expr = f"commit_ms DIV {self.window_ms} AS slot"
        return self.inserts.fold(
            changes.filter("op = 'c'").selectExpr("*", *key_exprs, slot_expr)
        )

    def _views_in(self, messages: DataFrame) -> DataFrame:
        views = events(
            explode_message_lines(filter_by_topic(messages, self.topic))
        ).filter(
            f"page.page_id = {sql_literal(PRODUCT_PAGE)} AND user_id IS NOT NULL AND page.sku_id IS NOT NULL"
        )
        return views.selectExpr(
            "user_id",
            "string(page.sku_id) AS sku_id",
            f"ts DIV {self.window_ms} AS slot",
            "ts",
            "event_id",
        ).distinct()


def _expand_time_buckets(df: DataFrame, adjacent_slot_expr: str) -> DataFrame:
    """Return each row's user and product keys for its own time bucket and the adjacent one its window overlaps."""
    return df.selectExpr(
        *USER_PRODUCT_KEYS, f"explode(array(slot, {adjacent_slot_expr})) AS slot"
    )
