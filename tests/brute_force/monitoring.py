from collections import Counter
from datetime import datetime, time, timezone
from itertools import pairwise
from statistics import median

from tests.brute_force.data import HOUR, MINUTE, group_by, from_epoch_ms


def _group_edits_by_table(data):
    return group_by(data.edits, lambda edit: (edit.db, edit.table)).items()


def stream_change_rates(data):
    slide = 15 * MINUTE
    windowed_edits = [
        ((edit.commit // slide - lag) * slide, edit)
        for edit in data.edits
        for lag in range(4)
    ]
    for (start, *table), group in group_by(
        windowed_edits, lambda entry: (entry[0], entry[1].db, entry[1].table)
    ).items():
        yield from_epoch_ms(start), *table, *(
            sum(edit.op == op for _, edit in group) for op in "cud"
        )


def stream_table_silences(data):
    latest_commit = max((edit.commit for edit in data.edits), default=0)
    for table, edits in _group_edits_by_table(data):
        for start, end in pairwise([*sorted({edit.commit for edit in edits}), None]):
            if (latest_commit if end is None else end) - start > 30 * MINUTE:
                yield *table, start, end


def build_hourly_series(data):
    """Yield a series per table and hour of the day, with one (hour start, edit count) pair per commit day."""
    for table, edits in _group_edits_by_table(data):
        counts = Counter(from_epoch_ms(edit.commit // HOUR * HOUR) for edit in edits)
        for hour in range(24):
            hour_starts = [
                datetime.combine(day, time(hour), timezone.utc)
                for day in data.commit_days
            ]
            yield table, [(start, counts[start]) for start in hour_starts]


def change_volume_anomalies(data):
    for table, series in build_hourly_series(data):
        baseline = median(count for _, count in series)
        median_abs_deviation = median(abs(count - baseline) for _, count in series)
        for start, count in series:
            if abs(count - baseline) > max(5, 5 * median_abs_deviation):
                yield *table, start, count, baseline, median_abs_deviation, (
                    "surge" if count > baseline else "drop"
                )


def approx_hot_rows(data):
    counts = Counter(
        change.row
        for change in data.changes
        if change.op != "r" and change.key is not None
    )
    for table, rows in group_by(counts, lambda row: row[:2]).items():
        total = sum(counts[row] for row in rows)
        yield from (
            (*table, row[2], counts[row], total)
            for row in rows
            if counts[row] * 100 >= total
        )
