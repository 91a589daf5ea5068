import re
from collections import Counter
from itertools import accumulate

from tests.brute_force.data import (
    Change,
    get_live_rows,
    as_integer,
    as_object,
    as_string,
    as_epoch_ms,
    to_utc_date,
    parse_file_number,
    group_by,
    format_image,
    parse_json_object,
    get_latest_changes,
    to_epoch_ms,
)

RESTORE_POINT = (1000300, 0, 0)


def _filter_keyed_changes(changes):
    return [change for change in changes if change.key is not None]


def _matches_table_filter(change):
    db_match = re.fullmatch(r"shop|shop_[0-9]+", change.db)
    return db_match and re.fullmatch(
        r".*\.(sku|user)_info|shop\.cart_info", f"{change.db}.{change.table}"
    )


def cdc_snapshot(data):
    return [(*c.row, "r", format_image(c.after)) for c in data.snapshot]


def cdc_parse(data):
    return [
        (
            c.number,
            c.op,
            *c.row,
            *c.position,
            c.commit,
            c.capture,
            format_image(c.before),
            format_image(c.after),
        )
        for c in data.changes
    ]


def cdc_table_filter(data):
    return [(c.number, c.op, *c.row) for c in data.changes if _matches_table_filter(c)]


def cdc_drop_deletes(data):
    return [(c.number, c.op, *c.row) for c in data.changes if c.op != "d"]


def _get_streamed_changes(data):
    return [
        c
        for c in data.changes
        if _matches_table_filter(c) and c.position > (999100, 0, 0)
    ]


def cdc_change_stream(data):
    return [
        (c.number, c.op, c.db, c.table, *c.position)
        for c in _get_streamed_changes(data)
    ]


def followed_records(data):
    return [
        (*c.record.values(), *c.row, c.op, *c.position)
        for c in _get_streamed_changes(data)
    ]


def stream_change_dedup(data):
    delivery_counts = Counter(c.identity for c in data.changes)
    return [
        (c.number, *c.row, c.op, *c.position, c.capture, delivery_counts[c.identity])
        for c in data.distinct
    ]


def cdc_split_schema_changes(data):
    for record, parsed in data.records:
        kind = (
            "row_change"
            if isinstance(parsed, Change)
            else parsed if parsed == "schema_change" else "reject"
        )
        yield record["record_no"], kind, parsed if kind == "reject" else None


def cdc_rejects(data):
    rejects = [
        (record, parsed)
        for record, parsed in data.records
        if isinstance(parsed, str) and parsed != "schema_change"
    ]
    return [
        (record["record_no"], reason, record["envelope"]) for record, reason in rejects
    ]


def cdc_schema_changes(data):
    records = [record for record, parsed in data.records if parsed == "schema_change"]
    for envelope, deliveries in group_by(
        records, lambda record: record["envelope"]
    ).items():
        document = parse_json_object(envelope)
        source = as_object(document.get("source")) or {}
        table_id = as_string(source.get("db")), as_string(source.get("table"))
        log_metadata = (
            parse_file_number(source),
            as_integer(source.get("pos")),
            as_epoch_ms(source.get("ts_ms")),
        )
        ddl = as_string((parse_json_object(document["historyRecord"]) or {}).get("ddl"))
        yield deliveries[0]["record_no"], len(deliveries), *table_id, *log_metadata, ddl


def cdc_tables_as_of(data):
    rows = get_live_rows(
        data.snapshot + [c for c in data.changes if c.position <= RESTORE_POINT]
    )
    return [(*c.row, format_image(c.after), c.op, *c.position) for c in rows]


def cdc_compact(data):
    for group in group_by(
        data.changes, lambda c: c.number if c.key is None else c.row
    ).values():
        yield group[-1].number, *group[-1].row, group[-1].op, *group[-1].position, len(
            group
        ) - 1


def _compute_net_change(changes):
    first, last = changes[0], changes[-1]
    before = None if first.op == "c" else format_image(first.before)
    after = None if last.op == "d" else format_image(last.after)
    op = "insert" if first.op == "c" else "delete" if last.op == "d" else "update"
    if (first.op, last.op) == ("c", "d") or (op == "update" and before == after):
        return None
    return op, before, after, len(changes)


def cdc_net_changes(data):
    for group_key, changes in group_by(
        _filter_keyed_changes(data.edits), lambda c: (to_utc_date(c.commit), *c.row)
    ).items():
        if net_change := _compute_net_change(changes):
            yield *group_key, *net_change


def cdc_rollback_plan(data):
    later_changes = [
        c for c in _filter_keyed_changes(data.edits) if c.position > RESTORE_POINT
    ]
    for row_id, changes in group_by(later_changes, lambda c: c.row).items():
        if net_change := _compute_net_change(changes):
            yield *row_id, {"insert": "delete", "delete": "insert", "update": "update"}[
                net_change[0]
            ], *net_change[1:]


def cdc_continuity_breaks(data):
    for row_id, history in group_by(
        data.snapshot + _filter_keyed_changes(data.distinct), lambda c: c.row
    ).items():
        for previous, change in zip([None, *history], history):
            row_exists = previous is not None and previous.op != "d"
            previous_record_no = previous and previous.number
            if change.op == "c" and row_exists:
                yield change.number, *row_id, "insert_over_row", previous_record_no, None
            elif change.op in "ud" and not row_exists:
                yield change.number, *row_id, "missing_row", previous_record_no, None
            elif change.op in "ud":
                before = change.before or {}
                mismatched_columns = sorted(
                    name
                    for name in before
                    if previous.after.get(name, before[name]) != before[name]
                )
                if mismatched_columns:
                    yield change.number, *row_id, "image_mismatch", previous_record_no, ",".join(
                        mismatched_columns
                    )


def cdc_schema_profile(data):
    for table_id, changes in group_by(data.distinct, lambda c: (c.db, c.table)).items():
        for column in {name for c in changes for name in c.image}:
            changes_with_column = [c for c in changes if column in c.image]
            values = [
                c.document["before" if c.op == "d" else "after"][column]
                for c in changes_with_column
            ]
            strings = [value for value in values if as_string(value) is not None]
            type_counts = (
                values.count(None),
                len(strings),
                sum(as_integer(value) is not None for value in values),
            )
            commit_times = [c.commit for c in changes_with_column]
            counts = (
                len(changes_with_column),
                len(changes) - len(changes_with_column),
                *type_counts,
                len(values) - sum(type_counts),
            )
            yield *table_id, column, *counts, max(map(len, strings), default=None), min(
                commit_times
            ), max(commit_times)


def cdc_late_arrivals(data):
    for table_id, changes in group_by(
        _filter_keyed_changes(data.changes), lambda c: (c.db, c.table)
    ).items():
        arrivals_by_key = group_by(
            sorted(changes, key=lambda c: c.number), lambda c: c.key
        )
        late_flags = []
        for arrivals in arrivals_by_key.values():
            high_watermarks = accumulate((c.position for c in arrivals), max)
            late_flags.append(
                [
                    watermark > c.position
                    for watermark, c in zip(high_watermarks, arrivals)
                ]
            )
        max_delay_ms = max(
            to_epoch_ms(c.record["received_at"]) - c.capture for c in changes
        )
        yield *table_id, len(changes), len(arrivals_by_key), sum(
            map(sum, late_flags)
        ), sum(flags[-1] for flags in late_flags), max_delay_ms


def cdc_orphan_rows(data):
    foreign_keys = [
        ("cart_info", "sku_id", "sku_info"),
        ("cart_info", "user_id", "user_info"),
        ("coupon_use", "user_id", "user_info"),
        ("sku_info", "brand_id", "brand"),
        ("sku_info", "category_id", "category"),
        ("category", "parent_id", "category"),
    ]
    latest_changes = get_latest_changes(data.snapshot + data.changes)
    for table, column, parent_table in foreign_keys:
        for child in latest_changes.values():
            if (
                child.is_of(table)
                and child.op != "d"
                and (key := child.after.get(column)) is not None
            ):
                parent = latest_changes.get(("shop", parent_table, key))
                if parent is None or parent.op == "d":
                    yield table, child.key, column, parent_table, key, (
                        "deleted" if parent else "unknown"
                    )


def _get_transaction_field(change, name):
    return (as_object(change.document.get("transaction")) or {}).get(name)


def cdc_transactions(data):
    for txn_id, changes in group_by(
        data.edits, lambda c: as_string(_get_transaction_field(c, "id"))
    ).items():
        if txn_id is not None:
            seq_nos = {
                seq_no
                for c in changes
                if (seq_no := as_integer(_get_transaction_field(c, "total_order")) or 0)
                >= 1
            }
            tables = ",".join(sorted({f"{c.db}.{c.table}" for c in changes}))
            op_counts = [sum(c.op == op for c in changes) for op in "cud"]
            yield txn_id, *op_counts, tables, min(c.commit for c in changes), max(
                seq_nos, default=0
            ) - len(seq_nos)


def find_connected_components(edges):
    """Map each node in ``edges`` to the set of nodes in its connected component, using flood fill."""
    adjacency = group_by(
        [*edges, *(edge[::-1] for edge in edges)], lambda edge: edge[0]
    )
    components = {}
    for start in adjacency:
        if start not in components:
            members, frontier = {start}, [start]
            while frontier:
                unvisited = {
                    neighbour for _, neighbour in adjacency[frontier.pop()]
                } - members
                members |= unvisited
                frontier += unvisited
            components |= dict.fromkeys(members, frozenset(members))
    return components


def cdc_replay_groups(data):
    change_txn_pairs = [
        (c, as_string(_get_transaction_field(c, "id")))
        for c in _filter_keyed_changes(data.edits)
    ]
    components = find_connected_components(
        [(c.row, c.row if txn_id is None else txn_id) for c, txn_id in change_txn_pairs]
    )
    for group in group_by(
        change_txn_pairs, lambda pair: components[pair[0].row]
    ).values():
        row_ids = {c.row for c, _ in group}
        txn_ids = {txn_id for _, txn_id in group} - {None}
        yield min(c.number for c, _ in group), len(group), len(row_ids), len(txn_ids)


def category_paths(data):
    parents = {
        c.key: c.after.get("parent_id")
        for c in get_live_rows(data.changes)
        if c.is_of("category")
    }
    for node in parents:
        path = [node]
        while parents[path[-1]] in parents and len(path) <= len(parents):
            path.append(parents[path[-1]])
        if parents[path[-1]] is None:
            yield node, "rooted", path[-1], len(path) - 1, "/".join(reversed(path))
        else:
            yield node, (
                "cyclic" if len(path) > len(parents) else "orphaned"
            ), None, None, None
