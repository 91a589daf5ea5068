from collections import Counter
from decimal import Decimal, localcontext

from tests.brute_force.data import (
    DAY,
    MINUTE,
    get_live_rows,
    as_integer,
    as_string,
    to_utc_date,
    parse_events,
    group_by,
    from_epoch_ms,
    money,
    small,
    timestamp,
    format_value,
    whole,
)
from tests.brute_force.dimensions import get_stored_rows, typed, drop_null_strings


def _filter_cart_changes(changes, ops="rcud"):
    return [c for c in changes if c.is_of("cart_info") and c.op in ops]


def _is_order_update(edit):
    return edit.op == "u" and edit.after.get("is_ordered") == "1"


def _get_cart_line_histories(data):
    """Yield the first insert and all subsequent changes for each inserted cart line."""
    for key, changes in group_by(
        _filter_cart_changes(data.edits), lambda c: c.key
    ).items():
        ops = [c.op for c in changes]
        if key is not None and "c" in ops:
            yield changes[ops.index("c")], changes[ops.index("c") + 1 :]


def label_cart_inserts(data):
    return [
        (insert, any(map(_is_order_update, later_changes)))
        for insert, later_changes in _get_cart_line_histories(data)
    ]


def cart_mirror(data):
    parsers = dict(
        user_id=str,
        sku_id=whole,
        cart_price=money,
        sku_num=small,
        sku_name=str,
        is_ordered=small,
    )
    timestamp_parsers = dict.fromkeys(
        ["create_time", "operate_time", "order_time"], timestamp
    )
    return [
        (c.key, *typed(c.after, **parsers, **timestamp_parsers))
        for c in _filter_cart_changes(get_live_rows(data.snapshot + data.changes))
    ]


def cart_lookup_as_of(data):
    histories = group_by(data.snapshot + data.changes, lambda c: c.row)

    def get_row_as_of(table, key, position):
        history = reversed(histories.get(("shop", table, key), []))
        latest = next((c for c in history if c.position < position), None)
        return latest.after if key is not None and latest and latest.op != "d" else None

    for insert in _filter_cart_changes(data.distinct, "c"):
        sku_key = insert.after.get("sku_id")
        user_key = insert.after.get("user_id")
        sku = get_row_as_of("sku_info", sku_key, insert.position)
        user = get_row_as_of("user_info", user_key, insert.position)
        values = *typed(sku or {}, price=money, category_id=whole), *typed(
            user or {}, user_level=small
        )
        yield insert.number, sku_key, user_key, sku is not None, user is not None, *values


def stream_cart_lookup(data):
    products = get_stored_rows(data, "dw:dim_sku")
    users = get_stored_rows(data, "dw:dim_user")
    for change in _filter_cart_changes(data.changes, "cud"):
        sku_key = change.image.get("sku_id")
        user_key = change.image.get("user_id")
        sku = typed(
            drop_null_strings(products.get(sku_key, {})),
            sku_name=str,
            brand_id=whole,
            category_id=whole,
        )
        user = typed(drop_null_strings(users.get(user_key, {})), user_level=small)
        yield change.number, change.op, sku_key, user_key, *sku, *user


def stream_cart_totals(data):
    open_lines = [
        line for line in cart_mirror(data) if line[6] == 0 and line[2] is not None
    ]
    for sku_id, lines in group_by(open_lines, lambda line: line[2]).items():
        with localcontext(prec=60):
            amount = sum(
                ((line[3] or 0) * (line[4] or 0) for line in lines), Decimal(0)
            )
        yield sku_id, len(lines), sum(line[4] or 0 for line in lines), amount


def stream_cart_add_users(data):
    def is_cart_addition(change):
        old_qty = small((change.before or {}).get("sku_num"))
        new_qty = small(change.after.get("sku_num"))
        return change.op == "c" or (
            None not in (old_qty, new_qty) and new_qty > old_qty
        )

    additions = [
        c
        for c in _filter_cart_changes(data.edits, "cu")
        if is_cart_addition(c) and c.after.get("user_id") is not None
    ]
    by_user_day = group_by(
        additions, lambda c: (c.after["user_id"], to_utc_date(c.commit))
    )
    window_counts = Counter(
        min(c.commit for c in changes) // 10_000 * 10_000
        for changes in by_user_day.values()
    )
    return [
        (from_epoch_ms(start), from_epoch_ms(start + 10_000), to_utc_date(start), count)
        for start, count in window_counts.items()
    ]


def stream_cart_outcomes(data):
    max_commit_ms = max((c.commit for c in data.edits), default=0)
    for insert, later_changes in _get_cart_line_histories(data):
        deadline = insert.commit + DAY
        terminal_change = next(
            (
                c
                for c in later_changes
                if c.commit <= deadline and (c.op == "d" or _is_order_update(c))
            ),
            None,
        )
        if terminal_change:
            outcome = (
                "removed" if terminal_change.op == "d" else "ordered"
            ), terminal_change.commit - insert.commit
        else:
            outcome = "abandoned" if max_commit_ms > deadline else "pending", None
        yield insert.key, insert.commit, *outcome


def stream_view_to_cart(data):
    def get_join_key(view):
        return as_string(view.field("common", "user_id")), format_value(
            as_integer(view.field("page", "sku_id"))
        )

    detail_views = [
        event
        for event in parse_events(data.topic_lines("app_log"))
        if event.field("page", "page_id") == "detail"
    ]
    views_by_key = group_by(detail_views, get_join_key)
    for insert in _filter_cart_changes(data.distinct, "c"):
        join_key = insert.after.get("user_id"), insert.after.get("sku_id")
        matches = [
            (view.ts, view.id)
            for view in views_by_key[join_key]
            if None not in join_key and 0 <= insert.commit - view.ts <= 30 * MINUTE
        ]
        latest = (
            (max(matches)[1], insert.commit - max(matches)[0])
            if matches
            else (None, None)
        )
        yield insert.number, len({event_id for _, event_id in matches}), *latest
