"""Generate small input tables that cover the edge cases their schemas allow.

All content is synthetic test data, including the corrupted text. Values come from low-cardinality domains so that
keys, positions and timestamps collide frequently, and they exercise the jobs' boundary conditions.
"""

import copy
import json
import random
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.brute_force.data import DAY, HOUR, MINUTE, encode_value, from_epoch_ms

_TYPES = {
    "text": pa.string(),
    "int": pa.int32(),
    "long": pa.int64(),
    "time": pa.timestamp("us", "UTC"),
    "money": pa.decimal128(16, 2),
    "bytes": pa.binary(),
}
_AUDIT_COLUMNS = "create_time:time operate_time:time"
TABLE_SCHEMAS = {
    "change_log": "record_no:long received_at:time topic record_key envelope",
    "migration_log": "record_no:long received_at:time topic record_key envelope",
    "sku_info": "id:long sku_name price:money stock:int brand_id:long category_id:long is_sale:int sku_desc "
    + _AUDIT_COLUMNS,
    "user_info": f"id:long login_name nick_name user_level:int balance:money legacy_tag {_AUDIT_COLUMNS}",
    "cart_info": f"id:long user_id sku_id:long cart_price:money sku_num:int sku_name is_ordered:int {_AUDIT_COLUMNS} "
    "order_time:time",
    "route_config": "source_table sink_table sink_columns sink_family sink_row_key",
    "route_changes": "record_no:long received_at:time envelope",
    "dim_store": "target_table row_key cell_family qualifier cell_value",
    "audit_store": "id op db_name log_before log_after t_name ts",
    "log_files": "file_path modified_ms:long file_text",
    "log_cursors": "file_path cursor_text",
    "topic_messages": "topic partition_no:long msg_offset:long sent_at:time msg_key:bytes msg_value:bytes",
    "topic_offsets": "topic partition_no:long start_offset:long",
}
_CDC_ONLY_SCHEMAS = {
    "category": "id:long name parent_id:long",
    "brand": "id:long name",
    "coupon_use": "id:long user_id:long",
    "pickup_point": "id:long name",
    "": "id:long",
    "表/a.b%20{x}": "id:long name",
}

START_MS = 1_741_737_600_000  # 2025-03-12 00:00 UTC
TEXTS = [
    "a",
    "A",
    "",
    " a ",
    "null",
    "NULL",
    "7",
    "青竹",
    "\U0001f600",
    "￮",
    'q"\\\n\t',
    "a, b=c}",
    "${x}",
]
EDGE_CASE_VALUES = [
    None,
    True,
    0.5,
    0.00000001,
    2**63,
    -(2**31) - 1,
    "007",
    "-3",
    "+3",
    " 3",
    "3\n",
    "AQ",
    "AAAAAAAAAAAA",
]
INVALID_JSON_OBJECTS = [
    "",
    " ",
    "null",
    "[]",
    "7",
    '{"a":1} x',
    '{"a":1}{"a":1}',
    '{"a":1,"a":2}',
    "{'a':1}",
    '{"a":1},0]',
]


def columns(schema_spec):
    return [
        (name, dtype or "text")
        for name, _, dtype in (column.partition(":") for column in schema_spec.split())
    ]


def write_tables(tables, output_dir):
    """Write every table in ``TABLE_SCHEMAS`` as Parquet. Tables missing from ``tables`` are written with no rows."""
    Path(output_dir).mkdir(parents=True, exist_ok=True)
    for name, schema_spec in TABLE_SCHEMAS.items():
        schema = pa.schema(
            [(column, _TYPES[dtype]) for column, dtype in columns(schema_spec)]
        )
        rows = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), f"{output_dir}/{name}.parquet"
        )


class EdgeCaseTableGenerator(random.Random):
    """Generate edge-case tables from a seed. Timestamps are occasionally sampled from ``extreme_times``."""

    def __init__(self, seed, extreme_times=(0,)):
        super().__init__(seed)
        self.extreme_times = extreme_times

    def tables(self):
        lines = [self.log_line() for _ in range(260)]
        files = self.log_files(lines)
        tables = {
            name: self.source_table(name)
            for name in ("sku_info", "user_info", "cart_info")
        } | {
            "change_log": self.numbered(self.change_log()),
            "route_config": self.route_config(),
            "route_changes": self.numbered(self.route_changes()),
            "dim_store": self.dim_store(),
            "audit_store": self.audit_store(),
            "log_files": files + self.unusual_log_files(),
            "log_cursors": self.log_cursors(files),
            "topic_messages": self.topic_messages(lines),
            "topic_offsets": [
                ("cart_window", 0, 2**20),
                ("cart_window", 9, 5),
                ("app_log", 1, 2**40),
            ],
        }
        return {name: self.sample(rows, len(rows)) for name, rows in tables.items()}

    def usually(self, value, *alternatives, share=0.85):
        return value if self.random() < share else self.choice(alternatives)

    def numbered(self, records):
        shuffled = self.sample(records, len(records))
        return [
            (i**3 - 50, from_epoch_ms(START_MS + i * 7 * MINUTE), *record)
            for i, record in enumerate(shuffled)
        ]

    def dumps(self, value):
        """Serialize to JSON with random spacing, escaping and field order, writing 1e-08 in decimal notation."""
        fields = dict(self.sample(list(value.items()), len(value)))
        separators = self.usually((",", ":"), (" , ", " :\t"))
        text = json.dumps(
            fields, ensure_ascii=self.random() < 0.3, separators=separators
        )
        text = text.replace("1e-08", "0.00000001")
        return self.usually(text, f" {text} ", text.replace("_", "\\u005f"))

    def time(self):
        jitter_ms = self.choice([0, 0, 1, -1, 9_999, 10_000, 29 * MINUTE])
        offset_ms = (
            self.choice([0, 0, 1, 1, 2, 4]) * DAY
            + self.choice([0, 0, 1, 2, 3, 6]) * HOUR // 2
        )
        return self.usually(
            START_MS + offset_ms + jitter_ms, *self.extreme_times, share=0.995
        )

    def value(self, column, dtype):
        if column == "user_id" and dtype == "text":
            return self.usually(str(self.randint(1, 3)), "guest-1", "", "01", "11")
        values_by_type = {
            "text": TEXTS[:2] * 8 + TEXTS,
            "int": [0, 0, 1, 1, 2, 2**31 - 1],
            "long": (
                range(1, 16) if column == "parent_id" else [1, 1, 1, 2, 2, 3, 9, 40]
            ),
            "time": [
                from_epoch_ms(START_MS),
                from_epoch_ms(-0.5),
                from_epoch_ms(START_MS + 0.999),
            ],
            "money": [
                Decimal(amount)
                for amount in (
                    "0.00",
                    "1.27",
                    "1.28",
                    "-0.01",
                    "-1.29",
                    "99999999999999.99",
                )
            ],
        }
        return self.usually(
            self.choice(values_by_type[dtype]),
            None,
            share=0.8 if column == "parent_id" else 0.93,
        )

    def source_table(self, name):
        return [
            (key, *(self.value(*field) for field in columns(TABLE_SCHEMAS[name])[1:]))
            for key in (-1, 0, 1, 2, 3, 4, 10, 77)
        ]

    def image(self, table, key):
        image = {}
        for name, dtype in columns((TABLE_SCHEMAS | _CDC_ONLY_SCHEMAS)[table]):
            value = (
                self.usually(key, self.randint(1, 30))
                if name == "id"
                else self.value(name, dtype)
            )
            if value is not None and dtype in ("time", "money"):
                value = (
                    int(encode_value(value)) if dtype == "time" else encode_value(value)
                )
            if self.random() < 0.95:
                image[name] = self.usually(
                    value, *EDGE_CASE_VALUES, 10**17, "null", "", share=0.93
                )
        return self.usually(
            image,
            {},
            image | {self.choice(TEXTS): 1},
            image | {"source": "x", "op": "d"},
            share=0.9,
        )

    def envelope(self, op, database, table, before, after):
        source = {
            "db": database,
            "table": table,
            "file": f"bin.log.{self.choice([999_099, 999_100, 999_999, 1_000_000, 1_000_300, 1_000_301])}",
            "pos": self.choice([0, 0, 4, 5, 6, 2**24 - 1, 2**24, 2**40]),
            "row": self.choice([0, 0, 1, 10]),
            "ts_ms": self.time(),
        }
        if op == "r":
            source |= self.choice(
                [{"file": "", "ts_ms": 0}, {"pos": None}, {"row": "x"}]
            )
        return {
            "op": op,
            "before": self.usually(
                before if op in "ud" else None, None, before, "x", share=0.93
            ),
            "after": self.usually(
                None if op == "d" else after, None, after, [], share=0.95
            ),
            "source": source,
            "ts_ms": self.time(),
            "transaction": self.usually(
                {
                    "id": self.usually(f"t{self.randint(1, 1500)}", 7, None, ""),
                    "total_order": self.choice([1, 2, 5, 0, -1, "9", 2.5]),
                },
                None,
                share=0.3,
            ),
        }

    def damaged(self, envelope):
        """Serialize the envelope, occasionally substituting a malformed record or a schema change event."""
        if self.random() < 0.9:
            return self.dumps(envelope)
        corrupted = copy.deepcopy(envelope)
        target = self.choice([corrupted, corrupted["source"], corrupted["source"]])
        invalid_binlog_names = ["log.", "12", "a.1\n", "a." + "1" * 19]
        target[self.choice(list(target))] = self.choice(
            [*EDGE_CASE_VALUES, *invalid_binlog_names, "U", -1, 10**13]
        )
        history_record = self.choice(
            ['{"ddl":"ALTER TABLE t\\nADD c INT"}', '{"ddl":7}', "{", 7]
        )
        schema_change = json.dumps(
            {"source": corrupted["source"], "historyRecord": history_record, "op": None}
        )
        payloads = [self.dumps(corrupted)] * 5 + [schema_change] * 2
        return self.choice(
            [
                *payloads,
                None,
                self.dumps(envelope)[:-9],
                self.choice(INVALID_JSON_OBJECTS),
            ]
        )

    def change_log(self):
        records = []
        for _ in range(900):
            table = self.choice(
                ["cart_info"] * 8
                + ["sku_info", "user_info", "category"] * 3
                + list(_CDC_ONLY_SCHEMAS)
            )
            database = self.usually(
                "shop", "shop_2", "shop_2", "shop_test", "Shop", "shop_", ""
            )
            key = self.usually(
                self.randint(1, 60 if table == "cart_info" else 14), 1, share=0.7
            )
            before = self.image(table, key)
            after = self.choice([self.image(table, key), before, before | {"stock": 5}])
            envelope = self.envelope(
                self.choice("rccuuuud"), database, table, before, after
            )
            edge_case_keys = [
                {"id": str(key)},
                {"b": 1, "a": key},
                {"id": None},
                {"id": ""},
                {"id": "1_2"},
                {"id": -1},
                {},
            ]
            record_key = self.usually(
                self.dumps({"id": key}),
                None,
                *INVALID_JSON_OBJECTS[4:],
                *map(self.dumps, edge_case_keys),
            )
            topic = self.usually(
                f"src.{database}.{table}",
                None,
                "a.b",
                "a.b.c..",
                ".b.c",
                "a..c",
                "a.b.c.d",
                "",
            )
            records.append((topic, record_key, self.damaged(envelope)))
            while self.random() < 0.15:
                overrides = {
                    "after": self.image(table, key),
                    "source": envelope["source"] | {"ts_ms": self.time()},
                }
                redelivered = envelope | self.choice(
                    [{"ts_ms": self.time()}, overrides]
                )
                records.append(
                    self.choice(
                        [records[-1], (topic, record_key, self.dumps(redelivered))]
                    )
                )
        return records

    def route(self):
        return {
            "source_table": self.choice(
                [*_CDC_ONLY_SCHEMAS, "cart_info", "user_info", "Brand", None]
            ),
            "sink_table": self.choice(
                [
                    "dim_a",
                    "dim_b",
                    "dim_b ",
                    "dim_d",
                    "dim_user",
                    "维 /{%41}*",
                    "",
                    None,
                ]
            ),
            "sink_columns": self.choice(
                [None, None, "", "id,name,name,sku_id,", "name, id,nick_name,nothing"]
            ),
            "sink_family": self.choice([None, "info", "base", ""]),
            "sink_row_key": self.usually("id", "ID", "name", None),
        }

    def route_config(self):
        fixed_routes = [
            ("sku_info", "dim_sku", "id,price", None, "id"),
            ("user_info", "dim_sku", None, "info", "id"),
        ]
        random_routes = [tuple(self.route().values()) for _ in range(9)]
        return (
            fixed_routes
            + fixed_routes[:1]
            + [route for route in random_routes if route[0] != "cart_info"]
        )

    def route_changes(self):
        envelopes = []
        for _ in range(20):
            before = self.route()
            after = self.choice([self.route(), before | {"sink_columns": None}])
            envelopes.append(
                self.damaged(
                    self.envelope(
                        self.choice("rcccuud"), "conf", "routes", before, after
                    )
                )
            )
        return [(envelope,) for envelope in envelopes + self.sample(envelopes, 5)]

    def dim_store(self):
        qualifiers = [
            name
            for table in ("sku_info", "user_info")
            for name, _ in columns(TABLE_SCHEMAS[table])
        ] + ["", "name"]
        cells = {
            (
                self.choice(
                    [
                        "dw:dim_sku",
                        "dw:dim_sku",
                        "dw:dim_user",
                        "dw:dim_a",
                        "dw:维 /{%41}*",
                        "retired",
                    ]
                ),
                self.choice(["1", "2", "3", "9", "01", "-1", "", "guest-1"]),
                self.usually("info", "base", ""),
                self.choice(qualifiers),
            ): self.choice(
                [
                    "1",
                    "2",
                    "AIA=",
                    "/w==",
                    str(START_MS),
                    "9" * 19,
                    "-" + "9" * 15,
                    *TEXTS,
                ]
            )
            for _ in range(500)
        }
        return [(*cell_key, value) for cell_key, value in cells.items()]

    def audit_store(self):
        rows = {}
        for _ in range(120):
            ts_ms = self.choice(
                [
                    self.time(),
                    START_MS - 12 * DAY - self.choice([0, 1, 2, DAY, 9 * DAY]),
                ]
            )
            audit_id = self.usually(
                f"{self.choice([1, 2, 3, '1_2', ''])}_{ts_ms}",
                "plain",
                "1_",
                "1_x",
                "1",
                "2_0",
            )
            ts = self.usually(
                str(ts_ms), None, "", "-1", "1" * 14, f"{ts_ms} ", "0012", str(START_MS)
            )
            db_and_table = self.usually("shop", None), self.choice(
                ["sku_info", "brand", "a", "b", None]
            )
            rows[audit_id] = (
                audit_id,
                self.usually("UPDATE", None),
                db_and_table[0],
                None,
                "{id=1}",
                db_and_table[1],
                ts,
            )
        return list(rows.values())

    def log_line(self):
        def maybe_corrupt(value):
            return self.usually(value, None, "7", 7, 1.5, [], {}, share=0.93)

        event = {
            "event_id": maybe_corrupt(f"e{self.randint(1, 120)}"),
            "ts": maybe_corrupt(self.time()),
            "common": maybe_corrupt(
                {
                    "device_id": maybe_corrupt(self.choice("aaabc")),
                    "user_id": maybe_corrupt(self.choice("123")),
                    "channel": "x",
                }
            ),
            "page": maybe_corrupt(
                {
                    "page_id": maybe_corrupt("detail"),
                    "sku_id": maybe_corrupt(self.randint(1, 3)),
                    "during_ms": maybe_corrupt(5),
                }
            ),
            "err": self.usually(
                None,
                {"code": maybe_corrupt(500), "msg": maybe_corrupt(self.choice(TEXTS))},
                "x",
                share=0.6,
            ),
            "actions": maybe_corrupt(
                [
                    maybe_corrupt(
                        {"action_id": maybe_corrupt("tap"), "sku_id": maybe_corrupt(1)}
                    )
                    for _ in range(self.randint(0, 3))
                ]
            ),
        }
        return self.usually(
            self.dumps(event),
            *INVALID_JSON_OBJECTS,
            "{}",
            " \t",
            " ",
            '{"a":" \x85"}',
            "\x0b",
        )

    def window_line(self):
        invalid_timestamps = (
            "2025-02-30 00:00:00",
            "2025-03-03T00:00:00",
            "2025-03-03 24:00:00",
            "2025-03-03 00:00:60",
        )
        edge_case_timestamps = [
            *invalid_timestamps,
            "0000-01-01 00:00:00",
            "0001-01-01 00:00:00",
            "2025-03-03 00:00:00\n",
            5,
            None,
        ]
        row = {
            "window_start": self.usually("2025-03-09 02:30:00", *edge_case_timestamps),
            "window_end": self.usually("2024-02-29 23:59:59", *edge_case_timestamps),
            "stat_date": self.usually(
                "2025-03-03", "2025-3-3", "2025-02-29", "1582-10-10", "", {}, None
            ),
            "store_id": self.usually(1, *EDGE_CASE_VALUES),
            self.usually("user_count", "User_Count", "deleted"): self.usually(
                2, *EDGE_CASE_VALUES
            ),
        }
        return self.usually(self.dumps(row), *INVALID_JSON_OBJECTS, "{}")

    def joined(self, lines):
        text = "".join(
            line + self.choice(["\n", "\n", "\r\n", "\r", "\n\n"]) for line in lines
        )
        return self.choice([text, text.rstrip("\r\n")])

    def log_files(self, lines):
        paths = [
            "a.log",
            "n1/a.log",
            "n1/b c.log",
            "n1/%20+é.log",
            "日志/x=1/[a]{b}*.log",
            "it's#?",
            "g",
            "h",
            "i",
            "j",
        ]
        files = [
            (path, START_MS + i, self.joined(self.choices(lines, k=30)))
            for i, path in enumerate(paths)
        ]
        return files + [
            ("empty.log", START_MS, ""),
            ("blank.log", START_MS, " \n\t\r\n"),
        ]

    @staticmethod
    def unusual_log_files():
        """Return files that Spark's built-in data sources would skip, fail on or alter."""
        format_event = (
            '{{"event_id":"{}","ts":1,"common":{{"device_id":"d"}},"page":{{}}}}'.format
        )
        paths = [
            "_b.log",
            ".c.log",
            "_old/d.log",
            "a/b/c/.d/e.log",
            "app-2025-03-03T10:00.log",
            "x.log._COPYING_",
        ]
        text_with_bom = f"\ufeff{format_event('m')}\n{format_event('n')}"
        return [
            *((path, START_MS, format_event(path)) for path in paths),
            ("byte order mark.log", START_MS, text_with_bom),
        ]

    def log_cursors(self, files):
        def make_cursor_text(ms):
            return self.choice(
                [
                    f"{ms}",
                    f"{ms}\r\nx",
                    f"{ms + 1}\n",
                    f"{ms - 1}",
                    f"{ms} ",
                    f"\n{ms}",
                    "1" * 19,
                    None,
                ]
            )

        return [(path, make_cursor_text(ms)) for path, ms, _ in files[1:]] + [
            ("gone.log", "5"),
            ("lost.log", ""),
        ]

    def topic_messages(self, lines):
        messages = {}
        for _ in range(450):
            topic = self.usually(
                self.choice(["app_log", "app_log", "cart_window"]), "App_Log"
            )
            topic_partition_offset = (
                topic,
                self.randint(0, 2),
                self.choice([0, 2**20 - 20, 2**33]) + self.randint(0, 40),
            )
            num_lines = self.usually(1, 0, 3)
            message_lines = (
                [self.window_line()] * num_lines
                if topic == "cart_window"
                else self.choices(lines, k=num_lines)
            )
            value = self.usually(
                self.joined(message_lines).encode(),
                None,
                b"\xff{}",
                b"\xed\xa0\x80",
                share=0.95,
            )
            messages[topic_partition_offset] = (
                *topic_partition_offset,
                from_epoch_ms(self.time()),
                self.choice([None, b"k"]),
                value,
            )
        return [*messages.values(), *self.choices(list(messages.values()), k=60)]
