"""Base classes and helpers for streaming jobs."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Sequence
from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.operators.messages import filter_by_topic
from wakeline.plans.staging import run_concurrently, repartition_small_scan
from wakeline.sinks.table import Batch

BatchHandler = Callable[[DataFrame, Batch], None]


class StreamJob(ABC):
    """Base class for jobs that update tables from one or more streams, one micro-batch at a time.

    After a failure, Spark replays the incomplete batch. Tables track which batches they have committed, so a
    handler only needs to order its commits so that it can resume after any write.
    """

    @abstractmethod
    def apply(self, df: DataFrame, batch: Batch) -> None:
        """Process one batch of the job's main stream. Must be idempotent."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's current result."""

    def handlers(self) -> list[BatchHandler]:
        """Return one batch handler per input stream. Handlers never run concurrently."""
        return [self.apply]

    def wanted(self, *streams: DataFrame) -> Sequence[DataFrame]:
        """Filter the input streams. Unlike filters in a handler, these can be pushed down to the source."""
        return streams

    def run(
        self,
        *streams: DataFrame,
        checkpoint: str,
        alongside: Sequence[Callable[[], None]] = (),
    ) -> DataFrame:
        """Start or resume from ``checkpoint``, process all available data, and return the result.

        Streams are processed sequentially. The ``alongside`` actions run concurrently with the last stream, so they
        must not depend on execution order.
        """
        for stream_no, query in enumerate(
            self._start(streams, checkpoint, availableNow=True), start=1
        ):
            concurrent_actions = alongside if stream_no == len(streams) else ()
            run_concurrently(
                streams[0].sparkSession, query.awaitTermination, *concurrent_actions
            )
        return self.read()

    def start(
        self, *streams: DataFrame, checkpoint: str, interval: str
    ) -> list[StreamingQuery]:
        """Start or resume from ``checkpoint``, triggering a micro-batch every ``interval`` in the background."""
        return list(self._start(streams, checkpoint, processingTime=interval))

    def _start(
        self, streams: Sequence[DataFrame], checkpoint: str, **trigger
    ) -> Iterator[StreamingQuery]:
        lock = threading.Lock()
        for index, (stream, handler) in enumerate(
            list(zip(self.wanted(*streams), self.handlers(), strict=True))
        ):
            writer = stream.writeStream.foreachBatch(
                _for_each_batch(handler, lock)
            ).trigger(**trigger)
            yield writer.option(
                "checkpointLocation", f"{checkpoint}/stream-{index}"
            ).start()


class TopicJob(StreamJob):
    """Base class for jobs whose first input is a message stream, which is filtered to ``topic``."""

    topic: str

    def wanted(
        self, messages: DataFrame, *other_streams: DataFrame
    ) -> Sequence[DataFrame]:
        return filter_by_topic(messages, self.topic), *other_streams


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait until any of a job's queries stops or fails, then stop the others."""
    try:
        for query in cycle(queries):
            if query.awaitTermination(timeout=1):
                return
    finally:
        for query in queries:
            query.stop()


def _for_each_batch(
    handler: BatchHandler, lock: threading.Lock
) -> Callable[[DataFrame, int], None]:
    def process_batch(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        # Avoid writing a small cached batch as many tiny files. This only affects the stream's cloned session.
        spark.conf.set(
            "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning", "true"
        )
        # Scope batch IDs by query ID: a new checkpoint resets the batch IDs and also gets a new query ID.
        query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
        with lock:
            handler(repartition_small_scan(df), Batch(f"stream {query_id}", batch_id))

    return process_batch
