"""Explicit schemas for all inputs. Schemas are never inferred from files."""

from __future__ import annotations

STARTUP = "startup"
EVENT = "event"
NEW_ORDER = "new_order"
ORDER_DETAIL = "order_detail"
USER_INFO = "user_info"

# Event types in the event log's `evid` field.
VIEW = "clickItem"
CART = "addCart"
FAVOURITE = "addFavor"
COMMENT = "addComment"
COUPON = "coupon"

# Each topic's fields, in the column order of its record table.
TOPIC_FIELDS = {
    STARTUP: "mid uid appid area os ch log_type vs ts".split(),
    EVENT: "mid uid appid area os log_type evid pgid npgid itemid ts".split(),
    NEW_ORDER: """id province_id consignee order_comment consignee_tel order_status payment_way
        user_id img_url total_amount expire_time delivery_address create_time operate_time
        tracking_no parent_order_id out_trade_no trade_body""".split(),
    ORDER_DETAIL: "id order_id sku_name sku_id order_price img_url sku_num".split(),
    USER_INFO: "id login_name user_level birthday gender".split(),
}

# Maps column names to JSON field names where they differ.
JSON_NAMES = {"log_type": "type"}

RECORD_TABLES = {
    STARTUP: "startup_logs",
    EVENT: "event_logs",
    NEW_ORDER: "order_info",
    ORDER_DETAIL: "order_detail",
    USER_INFO: "user_info",
}

CATEGORY_IDS = [f"sku_category{level}_id" for level in (1, 2, 3)]
CATEGORY_NAMES = [f"sku_category{level}_name" for level in (1, 2, 3)]

_ROW_IMAGE_TYPE = "array<struct<col_name: string, col_value: string>>"


def columns_ddl(names: list[str], **types: str) -> str:
    """Build a DDL schema string. Columns default to `string` unless overridden in `types`."""
    return ", ".join(f"{name} {types.get(name, 'string')}" for name in names)


INPUT_SCHEMAS = {
    "log_requests": "seq bigint, received_at timestamp, client_time string, body string",
    "change_entries": f"""seq bigint, arrived_at timestamp, entry_type string, source_db string,
        source_table string, change_type string,
        row_changes array<struct<before_cols: {_ROW_IMAGE_TYPE}, after_cols: {_ROW_IMAGE_TYPE}>>""",
    # `row_no` orders the messages from a single CDC entry, and is absent from other feeds.
    # `topic` comes last, where Spark puts it when the feed is partitioned by topic.
    "topic_messages": "seq bigint, row_no int, arrived_at timestamp, payload string, topic string",
    **{
        table: f"seq bigint, arrived_at timestamp, {columns_ddl(TOPIC_FIELDS[topic], ts='bigint')}"
        for topic, table in RECORD_TABLES.items()
    },
    "sku_info": columns_ddl(
        ["sku_id", "sku_name", "sku_tm_id", *CATEGORY_IDS, *CATEGORY_NAMES, "spu_id"]
    ),
    "provinces": "province_id string, province_name string",
    "device_reviews": "mid string, reviewed_at timestamp, abusive int",
    "line_titles": "seq bigint, arrived_at timestamp, id string, title string",
    "search_words": "word_id bigint, word string, added_at timestamp",
}
