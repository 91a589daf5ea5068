import re
from collections import Counter
from dataclasses import replace

from tests.brute_force.changes import find_connected_components
from tests.brute_force.data import (
    Change,
    get_live_rows,
    to_utc_date,
    group_by,
    format_image,
    money,
    format_nullable,
    small,
    timestamp,
    whole,
)

SINK_FIELDS = ("sink_table", "sink_columns", "sink_family", "sink_row_key")


def _get_candidate_routes(data):
    valid_routes = [
        route
        for route in data.table("route_config")
        if None not in (route["source_table"], route["sink_table"])
    ]
    return group_by(valid_routes, lambda route: route["source_table"])


def startup_routes(data):
    def get_sort_key(route):
        sort_fields = "sink_table", "sink_row_key", "sink_family", "sink_columns"
        return [(route[name] is not None, route[name] or "") for name in sort_fields]

    return {
        table: max(routes, key=get_sort_key)
        for table, routes in _get_candidate_routes(data).items()
    }


def _apply_config_changes(entries, config_changes):
    """Apply config changes to a copy of ``entries``, which maps source table to (config row, originating change)."""
    entries = dict(entries)
    for change in config_changes:
        if change.op in "ud":
            entries.pop((change.before or {}).get("source_table"), None)
        if change.op != "d" and change.after.get("source_table") is not None:
            entries[change.after["source_table"]] = change.after, change
    return entries


def _get_live_config_entries(data, config_changes):
    startup_entries = {
        table: (route, None) for table, route in startup_routes(data).items()
    }
    entries = _apply_config_changes(startup_entries, config_changes)
    return {
        table: entry
        for table, entry in entries.items()
        if entry[0].get("sink_table") is not None
    }


def _with_live_route(data, changes):
    config_changes = data.config_changes
    config_versions = [
        _get_live_config_entries(data, config_changes[:count])
        for count in range(len(config_changes) + 1)
    ]
    for change in changes:
        entries = config_versions[
            sum(c.position <= change.position for c in config_changes)
        ]
        yield change, entries.get(change.table, (None,))[0]


def _route_changes(data, changes, ops="rcu"):
    routes = startup_routes(data)
    return [(c, routes[c.table]) for c in changes if c.table in routes and c.op in ops]


def _get_target_table(route):
    return route and "dw:" + route["sink_table"]


def _get_row_key(route, image):
    return (route and image and image.get(route.get("sink_row_key"))) or None


def _is_synced(change):
    return re.fullmatch(r"shop(_[0-9]+)?", change.db)


def _get_lifecycle_actions(data):
    for change in data.config_changes:
        if change.op in "ud" and (change.before or {}).get("sink_table") is not None:
            yield change, "drop", _get_target_table(change.before)
        if change.op != "d" and change.after.get("sink_table") is not None:
            yield change, "create", _get_target_table(change.after)


def _get_recreation_positions(data):
    """Map each dropped target table to the log position where it was recreated after its last drop.

    Only writes at or after that position are retained. None means the table was not recreated and retains no writes.
    """
    recreation_positions = {}
    for change, action, target in _get_lifecycle_actions(data):
        if action == "drop":
            recreation_positions[target] = None
        elif target in recreation_positions and recreation_positions[target] is None:
            recreation_positions[target] = change.position
    return recreation_positions


def _is_write_retained(change, target, recreation_positions):
    return target not in recreation_positions or (
        recreation_positions[target] is not None
        and change.position >= recreation_positions[target]
    )


def _get_stored_cells(data):
    return {
        tuple(row.values())[:4]: row["cell_value"] for row in data.table("dim_store")
    }


def _build_all_cells(change, route):
    key = _get_row_key(route, change.after)
    return {
        (_get_target_table(route), key, "info", name): format_nullable(value)
        for name, value in change.after.items()
        if key
    }


def _build_selected_cells(change, route):
    key = _get_row_key(route, change.after)
    sink_columns = route.get("sink_columns")
    family = route.get("sink_family")
    return {
        (
            _get_target_table(route),
            key,
            "info" if family is None else family,
            name,
        ): value
        for name, value in change.after.items()
        if key and (sink_columns is None or name in sink_columns.split(","))
    }


def _rows(cells):
    return [(*cell, value) for cell, value in cells.items()]


def get_written_cells(data):
    return {
        cell: value
        for write in _route_changes(data, data.changes)
        for cell, value in _build_all_cells(*write).items()
    }


def dim_sync_job(data):
    recreation_positions = _get_recreation_positions(data)
    cells = {
        cell: value
        for cell, value in _get_stored_cells(data).items()
        if cell[0] not in recreation_positions
    }
    for change, route in _route_changes(data, data.snapshot + data.changes):
        if _is_synced(change) and _is_write_retained(
            change, _get_target_table(route), recreation_positions
        ):
            cells |= _build_all_cells(change, route)
    return _rows(cells)


def dim_resnapshot_job(data):
    restart_position = (1_000_700, 0, -1)
    recreation_positions = _get_recreation_positions(data)
    reloaded_config = _get_live_config_entries(
        data, [c for c in data.config_changes if c.position <= restart_position]
    )
    post_restart_changes = [
        replace(c, position=restart_position) for c in data.snapshot
    ]
    post_restart_changes += [c for c in data.changes if c.position >= restart_position]
    writes = _route_changes(
        data, [c for c in data.changes if c.position < restart_position]
    )
    writes += [
        (c, reloaded_config[c.table][0])
        for c in post_restart_changes
        if c.table in reloaded_config and c.op != "d"
    ]
    cells = {
        cell: (value, "stored")
        for cell, value in _get_stored_cells(data).items()
        if cell[0] not in recreation_positions
    }
    for change, route in writes:
        if _is_synced(change) and _is_write_retained(
            change, _get_target_table(route), recreation_positions
        ):
            origin = "snapshot" if change.number is None else "log"
            cells |= {
                cell: (value, origin)
                for cell, value in _build_all_cells(change, route).items()
            }
    return [(*cell, *content) for cell, content in cells.items()]


def wide_products(data):
    live_rows = {
        (c.table, c.key): c.after
        for c in get_live_rows(data.snapshot + data.changes)
        if c.db == "shop"
    }
    for (table, key), product in live_rows.items():
        if table == "sku_info":
            join_keys = product.get("brand_id"), product.get("category_id")
            brand = live_rows.get(("brand", join_keys[0]), {})
            category = live_rows.get(("category", join_keys[1]), {})
            parent = live_rows.get(("category", category.get("parent_id")), {})
            joined_values = (
                brand.get("brand_name"),
                category.get("name"),
                category.get("parent_id"),
                parent.get("name"),
            )
            yield key, product.get("sku_name"), money(
                product.get("price")
            ), *join_keys, *joined_values


def product_wide_job(data):
    return [(*row[:4], row[5], row[4], row[6], row[8]) for row in wide_products(data)]


def dim_sync_live_job(data):
    recreation_positions = _get_recreation_positions(data)
    rows = {}
    for change, route in _with_live_route(data, data.snapshot + data.changes):
        if (
            route
            and _is_synced(change)
            and _is_write_retained(
                change, _get_target_table(route), recreation_positions
            )
        ):
            old_key = _get_row_key(route, change.before)
            new_key = _get_row_key(route, change.after)
            if change.op == "d" or (change.op == "u" and old_key != new_key):
                rows.pop((_get_target_table(route), old_key), None)
            if change.op != "d":
                rows.setdefault((_get_target_table(route), new_key), {}).update(
                    _build_selected_cells(change, route)
                )
    return [row for cells in rows.values() for row in _rows(cells)]


def config_bootstrap(data):
    for table, route in startup_routes(data).items():
        yield table, *map(route.get, SINK_FIELDS), len(
            _get_candidate_routes(data)[table]
        )


def config_clean(data):
    return [
        (c.number, c.op, *c.position, format_image(c.image))
        for c in data.config_changes
    ]


def config_state(data):
    for table, (row, change) in _apply_config_changes({}, data.config_changes).items():
        yield table, *map(row.get, SINK_FIELDS), change.op, *change.position


def config_validate(data):
    routes = startup_routes(data)
    for table, route in routes.items():
        images = [c.after for c in data.changes if c.table == table and c.op != "d"]
        configured_columns = set((route["sink_columns"] or "").split(",")) - {""}
        observed_columns = set().union(*images)
        is_shared_target = (
            sum(
                _get_target_table(other) == _get_target_table(route)
                for other in routes.values()
            )
            > 1
        )
        counts = len(images), sum(
            _get_row_key(route, image) is None for image in images
        )
        column_diffs = ",".join(
            sorted(configured_columns - observed_columns)
        ), ",".join(sorted(observed_columns - configured_columns))
        yield table, _get_target_table(route), is_shared_target, *counts, *column_diffs


def dim_table_lifecycle(data):
    cell_counts = Counter(cell[0] for cell in _get_stored_cells(data))
    for seq_no, (change, action, target) in enumerate(
        _get_lifecycle_actions(data), start=1
    ):
        yield seq_no, change.number, *change.position, action, target, (
            cell_counts.pop(target, 0) if action == "drop" else 0
        )


def dim_route(data):
    for change, route in _route_changes(data, data.changes):
        yield change.number, change.db, change.table, _get_target_table(
            route
        ), _get_row_key(route, change.after), len(_build_all_cells(change, route))


def dim_row_key(data):
    for change, route in _route_changes(data, data.changes):
        yield change.number, _get_target_table(route), route[
            "sink_row_key"
        ], _get_row_key(route, change.after), change.key


def dim_cells(data):
    return [
        (c.number, *row)
        for c, route in _route_changes(data, data.changes)
        for row in _rows(_build_all_cells(c, route))
    ]


def dim_route_live(data):
    routes = startup_routes(data)
    for change, live_route in _with_live_route(data, data.changes):
        live_dest, startup_dest = (
            (_get_target_table(route), _get_row_key(route, change.image))
            for route in (live_route, routes.get(change.table))
        )
        if live_dest[0] or startup_dest[0]:
            yield change.number, change.table, *live_dest, *startup_dest, live_dest != startup_dest


def dim_select_columns(data):
    writes = _route_changes(data, data.changes)
    return _rows(
        {
            cell: format_nullable(value)
            for write in writes
            for cell, value in _build_selected_cells(*write).items()
        }
    )


def dim_route_backfill(data):
    entries = _get_live_config_entries(data, data.config_changes)
    changed_routes = {
        table: (route, c.position)
        for table, (route, c) in entries.items()
        if c and c.op in "cu"
    }
    earlier_changes = [
        c
        for c in data.snapshot + data.changes
        if c.table in changed_routes and c.position < changed_routes[c.table][1]
    ]
    latest_cells_by_row = {}
    for change in get_live_rows(earlier_changes):
        route = changed_routes[change.table][0]
        latest_cells_by_row[
            _get_target_table(route), _get_row_key(route, change.after)
        ] = _build_all_cells(change, route)
    return [row for cells in latest_cells_by_row.values() for row in _rows(cells)]


def dim_sync_ledger(data):
    routes, entries = startup_routes(data), []
    for record, change in data.records:
        if not isinstance(change, Change):
            outcome = "schema_change" if change == "schema_change" else "reject"
        elif not _is_synced(change):
            outcome = "filtered"
        elif change.table not in routes:
            outcome = "unrouted"
        elif change.op == "d":
            outcome = "delete_ignored"
        else:
            outcome = (
                "written"
                if _get_row_key(routes[change.table], change.after)
                else "keyless"
            )
        group_key = record["received_at"].date(), getattr(change, "table", ""), outcome
        entries.append((group_key, len(change.after) if outcome == "written" else 0))
    return [
        (*key, len(group), sum(cell_count for _, cell_count in group))
        for key, group in group_by(entries, lambda entry: entry[0]).items()
    ]


def dim_upsert(data):
    stored_cells = _get_stored_cells(data)
    for cell, value in get_written_cells(data).items():
        if stored_cells.get(cell) != value:
            yield *cell, (
                "update" if cell in stored_cells else "insert"
            ), stored_cells.get(cell), value


def dim_stale_rows(data):
    known_row_ids = {cell[:2] for cell in _get_stored_cells(data)}
    removals = {}
    for change, route in _route_changes(data, data.changes, "rcud"):
        old_key = _get_row_key(route, change.before)
        new_key = _get_row_key(route, change.after)
        if old_key and (change.op == "d" or (change.op == "u" and old_key != new_key)):
            removals[_get_target_table(route), old_key] = (
                "deleted" if change.op == "d" else "rekeyed"
            ), change.number
        if new_key and change.op != "d":
            known_row_ids.add((_get_target_table(route), new_key))
            removals.pop((_get_target_table(route), new_key), None)
    return [
        (*row_id, *removal)
        for row_id, removal in removals.items()
        if row_id in known_row_ids
    ]


def dim_key_collisions(data):
    writes = [
        (c, (_get_target_table(route), _get_row_key(route, c.after)))
        for c, route in _route_changes(data, data.distinct)
    ]
    keyed_writes = [
        (c, row_id) for c, row_id in writes if c.key is not None and row_id[1]
    ]
    for row_id, group in group_by(keyed_writes, lambda write: write[1]).items():
        sources = {c.row for c, _ in group}
        if len(sources) > 1:
            yield *row_id, len(sources), len({source[0] for source in sources}), len(
                group
            ), *group[-1][0].row


def dim_key_lineage(data):
    key_pairs = [
        tuple(
            (_get_target_table(route), _get_row_key(route, image))
            for image in (c.before, c.after)
        )
        for c, route in _route_changes(data, data.distinct, "u")
    ]
    renames = [(old, new) for old, new in key_pairs if old[1] and new[1] and old != new]
    components = find_connected_components(renames)
    latest_keys = {components[new]: new[1] for _, new in renames}
    return [
        (*row_id, min(component)[1], len(component), latest_keys[component])
        for row_id, component in components.items()
    ]


def get_stored_rows(data, target):
    rows = {}
    for (table, key, family, name), value in _get_stored_cells(data).items():
        if (table, family) == (target, "info"):
            rows.setdefault(key, {})[name] = value
    return rows


def drop_null_strings(row):
    return {name: value for name, value in row.items() if value != "null"}


def dim_reconcile(data):
    for table, target in (("sku_info", "dw:dim_sku"), ("user_info", "dw:dim_user")):
        source_rows = {c.key: c.after for c in data.snapshot if c.table == table}
        stored_rows = get_stored_rows(data, target)
        for key in source_rows.keys() ^ stored_rows.keys():
            yield target, key, "", (
                "missing_row" if key in source_rows else "extra_row"
            ), None, None
        for key in source_rows.keys() & stored_rows.keys():
            for column in source_rows[key].keys() | stored_rows[key].keys():
                expected = (
                    format_nullable(source_rows[key][column])
                    if column in source_rows[key]
                    else None
                )
                if expected != (actual := stored_rows[key].get(column)):
                    issue = (
                        "missing_cell"
                        if actual is None
                        else "extra_cell" if expected is None else "different"
                    )
                    yield target, key, column, issue, expected, actual


def typed(image, **parsers):
    return [
        image.get(name) if parse is str else parse(image.get(name))
        for name, parse in parsers.items()
    ]


def dim_wide_view(data):
    parsers = dict(
        sku_name=str,
        price=money,
        stock=small,
        brand_id=whole,
        category_id=whole,
        is_sale=small,
    )
    for key, row in get_stored_rows(data, "dw:dim_sku").items():
        yield key, *typed(
            drop_null_strings(row),
            **parsers,
            create_time=timestamp,
            operate_time=timestamp,
        ), len(row)


def _group_changes_by_key(data, table):
    changes = [
        c for c in data.snapshot + data.distinct if c.is_of(table) and c.key is not None
    ]
    return group_by(changes, lambda c: c.key).items()


def dim_history(data):
    parsers = dict(
        sku_name=str, price=money, brand_id=whole, category_id=whole, is_sale=small
    )
    for key, changes in _group_changes_by_key(data, "sku_info"):
        versions, current_values = [], None
        for change in changes:
            new_values = (
                None
                if change.op == "d"
                else [change.after.get(name) for name in parsers]
            )
            if current_values is not None and new_values != current_values:
                versions[-1][-1] = change.commit
            if new_values is not None and new_values != current_values:
                versions.append(
                    [
                        key,
                        len(versions) + 1,
                        *typed(change.after, **parsers),
                        change.commit,
                        None,
                    ]
                )
            current_values = new_values
        yield from map(tuple, versions)


def dim_daily_snapshots(data):
    for key, changes in _group_changes_by_key(data, "user_info"):
        for day in data.commit_days:
            changes_to_date = [c for c in changes if to_utc_date(c.commit) <= day]
            if changes_to_date and changes_to_date[-1].op != "d":
                values = typed(
                    changes_to_date[-1].after,
                    login_name=str,
                    nick_name=str,
                    user_level=small,
                    balance=money,
                )
                yield day, key, *values, to_utc_date(changes_to_date[-1].commit) == day
