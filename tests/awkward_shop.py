"""Generate random shop data with frequent id and timestamp collisions to cover edge cases.

All names, phone numbers and malformed payloads are synthetic test data.
"""

from __future__ import annotations

import json
import random
from collections.abc import Callable
from urllib.parse import quote_plus

from tests.tables import at, epoch_ms
from tillflow.sources.schemas import CATEGORY_IDS, JSON_NAMES, RECORD_TABLES

DAY_SECONDS = 86_400
MIDS = ["hot"] * 6 + ["a", "A", "a ", "", "10", "9", "é", "￮", "😀", None]
UIDS = ["1", "1", "2", "3", "4", "5", "10", "", "a", None]
SKUS = ["1", "1", "1", *map(str, range(2, 16)), "", None]
AMOUNTS = [
    "12.50",
    "7.5",
    "-3",
    "0.01",
    "25",
    "999999999999.99",
    "1.234",
    "1e3",
    " 5",
    "",
    None,
]
TITLES = [
    "Smart LAMP",
    "smart\tclamp smart",
    "Floor　Lamp 银色",
    " É  lamp\n",
    "",
    None,
]
BIRTHDAYS = [
    "2004-02-20",
    "2004-02-21",
    "1994-02-22",
    "2025-06-01",
    "1000-01-01",
    "2001-02-29",
    None,
]
PHRASES = [
    "智能",
    "台灯",
    "智能台",
    "能台灯",
    "护眼",
    "新款",
    *"的小大白一鿿",
    " Pro2",
    "Ｘ",
    "𠀀",
    "，",
]
MALFORMED_PAYLOADS = [
    None,
    "",
    "{broken",
    "[]",
    '"ping"',
    "null",
    '{"id":"1","mid":"a"} x',
    '[{"mid":"a"}]',
]


class _ShopDataGenerator:
    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)
        self.pick = self.random.choice

    def instant(self) -> float:
        """Return an offset in seconds, biased toward ties and window, gap or timeout boundaries."""
        day = self.pick([-1, -1, 0, 0, 0, 0, 1, 3, 8, 40])
        offset = self.pick(
            [0, 0, 0, -5, 5, 60, 295, 300, 305, 900, 1800, 3600, 3600, 7200]
        )
        return day * DAY_SECONDS + offset + self.pick([0, 0, 0, 0.001, -0.001, 1, 2.5])

    def time_text(self) -> str | None:
        if self.random.random() < 0.15:
            return self.pick(
                ["2024-02-30 10:00:00", "2024-02-15 24:00:00", "2024-02-15", "", None]
            )
        if self.random.random() < 0.06:
            return self.pick(
                ["0001-01-01 00:00:00", "1582-10-10 12:00:00", "9999-12-31 23:59:59"]
            )
        return at(self.instant()).strftime("%Y-%m-%d %H:%M:%S")

    def some_id(self, num_ids: int) -> str | None:
        return self.pick([*map(str, range(num_ids)), "1", "1", "", None])

    def startup(self) -> dict:
        attributes = {
            name: self.pick(["x", "y", "", None]) for name in ("area", "os", "ch", "vs")
        }
        mid, uid = self.pick(MIDS), self.pick(UIDS)
        if self.random.random() < 0.3:
            chain_index = self.random.randrange(25)
            mid = f"chain{chain_index}"
            uid = f"link{chain_index + self.pick([0, 1])}"
        return {
            "mid": mid,
            "uid": uid,
            "log_type": "startup",
            "ts": epoch_ms(self.instant()),
            **attributes,
        }

    def event(self) -> dict:
        return self.startup() | {
            "log_type": self.pick(["event", "event", "Startup", None]),
            "evid": self.pick(
                ["coupon"] * 14 + ["clickItem", "addCart", "addFavor", "Coupon", None]
            ),
            "pgid": self.some_id(4),
            "npgid": self.some_id(6),
            "itemid": self.pick(SKUS),
        }

    def new_order(self) -> dict:
        return {
            "id": self.some_id(40),
            "province_id": self.pick(["1", "2", "02", None]),
            "consignee_tel": self.pick(["00012345678", "12", "", "😀😀😀😀😀", None]),
            "order_status": self.pick(["1", "1", "1", "2", "2", "5", "6", "", None]),
            "user_id": self.pick(UIDS),
            "total_amount": self.pick(AMOUNTS),
            "create_time": self.time_text(),
            "expire_time": self.time_text(),
            "parent_order_id": self.some_id(50),
        }

    def order_detail(self) -> dict:
        return {
            "id": self.some_id(150),
            "order_id": self.some_id(44),
            "sku_id": self.pick(SKUS),
            "sku_name": self.pick(TITLES),
            "order_price": self.pick(AMOUNTS),
            "sku_num": self.pick(["1", "1", "2", "007", "999999", "-1", "1.0", None]),
        }

    def user_info(self) -> dict:
        return {
            "id": self.pick(UIDS[:-2] + [None]),
            "user_level": self.pick(["1", "1", "1", "", None]),
            "birthday": self.pick(BIRTHDAYS),
            "gender": self.pick(["M", "M", "F", "m", None]),
        }

    def title(self) -> dict:
        text = "".join(self.random.choices(PHRASES, k=self.pick([0, 1, 4, 8, 30])))
        return {"id": self.some_id(160), "title": self.pick([text] * 12 + [None])}

    def payload(self, topic: str) -> str | None:
        if self.random.random() < 0.06 or topic not in RECORD_TABLES:
            return self.pick([*MALFORMED_PAYLOADS, "{}"])
        record = {
            JSON_NAMES.get(name, name): v for name, v in getattr(self, topic)().items()
        }
        if self.random.random() < 0.2:
            record |= {
                "ts": self.pick([-5, "17", "soon", None]),
                "ext": {"ts": [1.5, "a&b"]},
            }
        if topic == "startup" and self.random.random() < 0.2:
            record["mid"] = f"new{self.random.randrange(5)}"
        return json.dumps(
            record, indent=self.pick([None, 1]), ensure_ascii=self.pick([True, False])
        )

    def message(self) -> dict:
        topic = self.pick(
            [*RECORD_TABLES, "event", "event", "new_order", "order_detail", "other"]
        )
        return {"topic": topic, "payload": self.payload(topic)}

    def request(self) -> dict:
        log = self.payload(self.pick(["startup", "event"])) or ""
        encoded = f"log={quote_plus(log)}"
        edge_cases = [
            f"log={log}",
            f"blog=1&{encoded}&log=2",
            f"log&{encoded}",
            encoded + "%+1",
            None,
        ]
        client_time = self.pick([str(epoch_ms(self.instant()))] * 4 + ["-1", "", None])
        return {
            "body": self.pick([encoded] * 8 + edge_cases),
            "client_time": client_time,
        }

    def image(self, table: str | None) -> list[dict] | None:
        row_factories = {
            "order_info": self.new_order,
            "order_detail": self.order_detail,
        }
        columns = list(row_factories.get(table, self.user_info)().items())
        columns += self.pick([[]] * 6 + [[("id", self.some_id(40))], [(None, "x")]])
        row_image = [{"col_name": name, "col_value": value} for name, value in columns]
        return self.pick([row_image] * 15 + [[], None])

    def entry(self) -> dict:
        table = self.pick(
            ["order_info"] * 4 + ["order_detail"] * 3 + ["user_info", "", None]
        )
        row_changes = [
            {"before_cols": self.image(table), "after_cols": self.image(table)}
            for _ in range(self.pick([0, 1, 1, 1, 3]))
        ]
        return {
            "entry_type": self.pick(["ROWDATA"] * 9 + ["HEARTBEAT"]),
            "source_db": self.pick(["shop"] * 12 + ["Shop", None]),
            "source_table": table,
            "change_type": self.pick(
                ["INSERT"] * 6 + ["UPDATE", "UPDATE", "DELETE", "ALTER", None]
            ),
            "row_changes": self.pick([row_changes] * 15 + [None]),
        }

    def feed(
        self, make_row: Callable[[], dict], num_rows: int, repeats: int = 0
    ) -> list[dict]:
        """Return shuffled rows with `seq` assigned in arrival order, plus `repeats` duplicates."""
        arrival_times = sorted(at(self.instant()) for _ in range(num_rows))
        rows = [
            {
                "seq": 100_003 * index,
                "arrived_at": timestamp,
                "received_at": timestamp,
                **make_row(),
            }
            for index, timestamp in enumerate(arrival_times)
        ]
        rows += self.random.sample(rows, repeats)
        self.random.shuffle(rows)
        return rows


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    generator = _ShopDataGenerator(seed)
    row_counts = {
        "startup": 250,
        "event": 500,
        "new_order": 90,
        "order_detail": 220,
        "user_info": 90,
    }
    records = {
        table: generator.feed(getattr(generator, topic), row_counts[topic], repeats=15)
        for topic, table in RECORD_TABLES.items()
    }
    sku_columns = ["sku_name", "sku_tm_id", *CATEGORY_IDS]
    return records | {
        "log_requests": generator.feed(generator.request, 400),
        "topic_messages": generator.feed(generator.message, 1000),
        "change_entries": generator.feed(generator.entry, 500, repeats=25),
        "sku_info": [
            {
                "sku_id": str(sku),
                **{name: generator.pick(["x", "y", None]) for name in sku_columns},
            }
            for sku in range(1, 13)
        ],
        "provinces": [
            {"province_id": code, "province_name": f"P{code}"} for code in "123"
        ],
        "device_reviews": [
            {"mid": mid, "reviewed_at": at(0), "abusive": abusive}
            for mid, abusive in [
                ("hot", 0),
                ("a", 1),
                ("9", None),
                ("chain3", 1),
                ("absent", 1),
            ]
        ],
        "line_titles": generator.feed(generator.title, 250, repeats=15),
        "search_words": [
            {"word_id": word_id, "word": word, "added_at": at(seconds)}
            for word_id, (word, seconds) in enumerate(
                [
                    ("智能", -1),
                    ("台灯", -0.001),
                    ("台灯", 5),
                    ("智能台", 0),
                    ("能台灯", 9),
                    ("的小", 9),
                ]
                + [
                    (word, 9)
                    for word in (
                        None,
                        "",
                        "白",
                        " 护眼",
                        "新款 Pro2",
                        "智能台灯智能台灯",
                    )
                ]
            )
        ],
    }
