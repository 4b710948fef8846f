"""Specs for shared tables: those written by both streaming and batch jobs, or read by several jobs.

A table used by a single job is declared alongside that job.

Historical records and live topics have independent sequence numbers. Where a table receives rows
from both, `live` identifies the source and gives rows from the live topics precedence.
"""

from __future__ import annotations

from tillflow.functions.values import MONEY
from tillflow.sources.schemas import NEW_ORDER, TOPIC_FIELDS, USER_INFO, columns_ddl
from tillflow.sources.table import TableSpec

DAILY_ACTIVE = TableSpec(
    "daily_active",
    """log_date date, mid string, uid string, appid string, area string, os string, ch string,
    log_type string, vs string, log_hour string, ts bigint""",
    tracking="live boolean, backfilled boolean, seq bigint",
    day="log_date",
    key=("log_date", "mid"),
    version=("ts", "backfilled", "seq"),
    first_wins=True,
)

ORDERS = TableSpec(
    "orders",
    columns_ddl(
        [*TOPIC_FIELDS[NEW_ORDER], "create_date", "create_hour"],
        total_amount=MONEY,
        create_date="date",
    ),
    tracking="live boolean, seq bigint, row_no int",
    day="create_date",
    key=("id",),
    version=("live", "seq", "row_no"),
    movable=True,
)

USERS = TableSpec(
    "users",
    columns_ddl(TOPIC_FIELDS[USER_INFO]),
    tracking="live boolean, seq bigint, row_no int",
    key=("id",),
    version=("live", "seq", "row_no"),
)

SALES = TableSpec(
    "sales",
    f"""order_detail_id string, order_id string, order_status string, create_time string,
    user_id string, sku_id string, user_gender string, user_age int, user_level string,
    sku_price {MONEY}, sku_name string, sku_num bigint, province_id string, dt date""",
    tracking="""live boolean, line_seq bigint, line_row int, order_seq bigint, order_row int,
    order_arrived_us bigint, buyer_version array<bigint>""",
    day="dt",
    key=("order_detail_id",),
    version=("live", "line_seq", "line_row", "order_seq", "order_row", "buyer_version"),
    movable=True,
)

# Each term entry inherits the version of its source sale.
SALE_VERSION = ("live", "line_seq", "line_row", "order_seq", "order_row")
SALE_TERMS = TableSpec(
    "sale_terms",
    "dt date, term string, order_detail_id string, sku_id string",
    tracking="live boolean, line_seq bigint, line_row int, order_seq bigint, order_row int",
    day="dt",
    key=("dt", "term", "order_detail_id"),
    version=SALE_VERSION,
)

PROVINCE_UNITS = TableSpec(
    "province_units",
    "province_id string, sales bigint, units bigint",
    tracking="batch string, written_ns bigint",
    key=("province_id",),
    version=("written_ns",),
)

COUPON_ALERTS = TableSpec(
    "coupon_alerts",
    """alert_id string, mid string, uids array<string>, item_ids array<string>,
    events array<string>, ts bigint""",
    tracking="live boolean, dt date",
    day="dt",
    key=("alert_id",),
    version=("live", "ts"),
)


def build_quarantine_spec(job: str) -> TableSpec:
    """Return the quarantine table spec for messages rejected by `job` and their rejection reasons."""
    return TableSpec(
        f"quarantine/{job}",
        "seq bigint, row_no int, arrived_at timestamp, topic string, reason string, payload string",
        key=("topic", "seq", "row_no"),
    )
