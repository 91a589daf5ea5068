"""Incremental log file ingestion. A cursor stores a file's modification time as of when it was last sent."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wakeline.functions.text import lines
from wakeline.operators.json_lines import mark_objects
from wakeline.operators.messages import deduplicate_messages, explode_message_lines
from wakeline.plans.joins import lookup_join
from wakeline.plans.reduce import aggregate

LINES_PER_CHUNK = 1024
NEEDS_INGEST = "(cursor_ms IS NULL OR modified_ms > cursor_ms)"

# Compare lines by digest to avoid shuffling their full text.
_DIGEST = "unhex(sha2(line, 256)) AS digest"


def parse_cursors(cursor_files: DataFrame) -> DataFrame:
    """Parse ``cursor_ms`` from the first line of each ``cursor_text``; null unless that line is 1 to 18 digits."""
    digits_expr = r"regexp_extract(cursor_text, r'\A([0-9]{1,18})(?:[\r\n]|\z)')"
    return cursor_files.selectExpr(
        "file_path", f"bigint(nullif({digits_expr}, '')) AS cursor_ms"
    )


def explode_file_lines(files: DataFrame) -> DataFrame:
    """Explode ``file_text`` into one row per ``line``, repartitioning so large files are parsed in parallel."""
    exploded = files.selectExpr(
        "* EXCEPT (file_text)", f"posexplode({lines('file_text')}) AS (line_no, line)"
    )
    num_partitions = max(
        files.sparkSession.sparkContext.defaultParallelism, files.rdd.getNumPartitions()
    )
    return exploded.repartition(
        num_partitions, "file_path", expr(f"line_no DIV {LINES_PER_CHUNK}")
    )


def find_pending_files(files: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return files that have no cursor or were modified after their cursor."""
    return (
        lookup_join(files, cursors, ["file_path"])
        .filter(NEEDS_INGEST)
        .drop("cursor_ms")
    )


def plan_ingest(files: DataFrame, cursors: DataFrame) -> DataFrame:
    """Return the ingestion status, number of lines to read, and old and new cursors for each known path."""
    line_counts = files.selectExpr(
        "file_path", "modified_ms", f"size({lines('file_text')}) AS line_count"
    )
    status_expr = """CASE
        WHEN modified_ms IS NULL THEN 'gone'
        WHEN cursor_ms IS NULL THEN 'new'
        WHEN modified_ms > cursor_ms THEN 'changed'
        ELSE 'unchanged'
    END"""
    return line_counts.join(cursors, "file_path", "full").selectExpr(
        "file_path",
        f"{status_expr} AS status",
        "cursor_ms AS old_cursor",
        "greatest(cursor_ms, modified_ms) AS new_cursor",
        f"IF(modified_ms IS NOT NULL AND {NEEDS_INGEST}, line_count, 0L) AS lines_read",
    )


def check_delivery(
    files: DataFrame, cursors: DataFrame, messages: DataFrame
) -> DataFrame:
    """Count each file's distinct JSON lines that are missing from ``messages`` or were sent more often than written."""
    json_objects = mark_objects(explode_file_lines(files)).filter("is_object")
    file_digests = aggregate(
        json_objects, ["file_path", _DIGEST], "count(*) AS written"
    )
    message_digests = deduplicate_messages(
        explode_message_lines(messages), "line_no", _DIGEST
    )
    occurrences = file_digests.selectExpr(
        "digest", "written", "0L AS sent"
    ).unionByName(message_digests.selectExpr("digest", "0L AS written", "1L AS sent"))
    digest_counts = aggregate(
        occurrences, ["digest"], "sum(written) AS written", "sum(sent) AS sent"
    )
    mismatches = digest_counts.filter("written > 0 AND (sent = 0 OR sent > written)")
    delivery_counts = aggregate(
        lookup_join(
            file_digests,
            mismatches.selectExpr("digest", "sent = 0 AS is_missing"),
            ["digest"],
        ),
        ["file_path"],
        "count_if(written > 0) AS line_count",
        "count_if(is_missing) AS missing_count",
        "count_if(NOT is_missing) AS surplus_count",
    )
    files_with_cursors = lookup_join(
        files.selectExpr("file_path", "modified_ms"), cursors, ["file_path"]
    )
    return lookup_join(files_with_cursors, delivery_counts, ["file_path"]).selectExpr(
        "file_path",
        *(
            f"coalesce({name}, 0) AS {name}"
            for name in ("line_count", "missing_count", "surplus_count")
        ),
        f"CASE WHEN {NEEDS_INGEST} THEN 'pending' WHEN missing_count > 0 THEN 'lost' ELSE 'complete' END AS status",
    )
