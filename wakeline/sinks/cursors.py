"""Persistent storage for log file cursors."""

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators.log_files import parse_cursors
from wakeline.sinks.keyed_tables import LatestTable
from wakeline.sinks.table import Batch


class CursorTable(LatestTable):
    """Keeps the highest ``cursor_ms`` for each ``file_path``, so cursors never move backwards."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(
            spark,
            path,
            "file_path string, cursor_ms bigint",
            ["file_path"],
            order="cursor_ms",
        )

    def seed(self, cursor_files: DataFrame) -> None:
        """Import cursors from ``(file_path, cursor_text)`` rows once, skipping any that cannot be parsed."""
        self.append(
            parse_cursors(cursor_files).filter("cursor_ms IS NOT NULL"), Batch("seed")
        )
