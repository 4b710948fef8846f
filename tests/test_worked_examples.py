"""Tests for reports on small inputs with hand-calculated expected results."""

from __future__ import annotations

from datetime import date

from tests.tables import at, message, epoch_ms, collect_sorted, write_tables
from tillflow.plans.behaviour import shopping_funnel
from tillflow.plans.feed_health import late_arrival_restatement
from tillflow.plans.orders import net_order_amount_daily
from tillflow.streaming.events import live_coupon_conversion
from tillflow.streaming.orders import live_unpaid_orders

DAY_SECONDS = 86_400
FIRST = date(2024, 2, 15)
SECOND = date(2024, 2, 16)


def format_timestamp(seconds: float) -> str:
    return f"{at(seconds):%Y-%m-%d %H:%M:%S}"


def with_arrival_metadata(*rows: tuple[float, dict]) -> list[dict]:
    return [
        {"seq": seq, "arrived_at": at(seconds), **row}
        for seq, (seconds, row) in enumerate(rows)
    ]


def change(change_type: str, order_id: str, **columns: str) -> dict:
    image = [
        {"col_name": name, "col_value": v}
        for name, v in {"id": order_id, **columns}.items()
    ]
    return {
        "entry_type": "ROWDATA",
        "source_db": "shop",
        "source_table": "order_info",
        "change_type": change_type,
        "row_changes": [
            {"before_cols" if change_type == "DELETE" else "after_cols": image}
        ],
    }


def test_midnight_snapshot_excludes_late_arrivals_and_later_corrections(
    spark, tmp_path
):
    def make_order(order_id, seconds, amount):
        return {
            "id": order_id,
            "create_time": format_timestamp(seconds),
            "total_amount": amount,
        }

    data_dir = write_tables(
        tmp_path,
        startup_logs=with_arrival_metadata(
            (DAY_SECONDS - 0.001, {"mid": "in time", "ts": epoch_ms(5)}),
            (DAY_SECONDS, {"mid": "late", "ts": epoch_ms(5)}),
            (DAY_SECONDS, {"mid": "in time", "ts": epoch_ms(6)}),
        ),
        order_info=with_arrival_metadata(
            (10, make_order("moved", 10, "10")),
            (20, make_order("kept", 20, "1.50")),
            (DAY_SECONDS + 5, make_order("moved", DAY_SECONDS + 1, "30")),
            (DAY_SECONDS + 6, make_order("late", 30, "100")),
        ),
    )
    assert collect_sorted(late_arrival_restatement(spark, data_dir)) == [
        (FIRST, 1, 2, 11.5, 101.5),
        (SECOND, 0, 0, 30.0, 30.0),
    ]


def test_net_amount_excludes_orders_based_on_latest_change_only(spark, tmp_path):
    amounts = {
        "kept": "1",
        "refunded": "20",
        "revived": "300",
        "deleted": "4000",
        "odd": "x",
    }
    changes = [
        *(
            change("INSERT", k, create_time=format_timestamp(0), total_amount=v)
            for k, v in amounts.items()
        ),
        change("UPDATE", "refunded", order_status="6"),
        change("UPDATE", "revived", order_status="5"),
        change("UPDATE", "revived", order_status="2", total_amount="0"),
        change("DELETE", "deleted"),
    ]
    data_dir = write_tables(
        tmp_path, change_entries=with_arrival_metadata(*enumerate(changes)) * 2
    )
    assert collect_sorted(net_order_amount_daily(spark, data_dir)) == [
        (FIRST, 5, 4321.0, 2, 301.0)
    ]


def test_order_is_reported_unpaid_unless_paid_by_deadline(spark, tmp_path):
    def make_insert(order_id, deadline, status="1"):
        return change(
            "INSERT",
            order_id,
            order_status=status,
            expire_time=format_timestamp(deadline),
        )

    entries = with_arrival_metadata(
        *(
            (0, make_insert(name, 100))
            for name in ("just paid", "paid late", "cancelled", "renewed")
        ),
        (0, make_insert("prepaid", 100, status="2")),
        (0, make_insert("not due", 200)),
        (50, change("UPDATE", "cancelled", order_status="5")),
        (60, make_insert("renewed", 900)),
        (100, change("UPDATE", "just paid", order_status="2")),
        (100.001, change("UPDATE", "paid late", order_status="2")),
        (200, {"entry_type": "HEARTBEAT"}),
    )
    unpaid_df = live_unpaid_orders(
        spark, write_tables(tmp_path, change_entries=entries)
    )
    assert collect_sorted(unpaid_df, "order_id") == [
        ("cancelled",),
        ("paid late",),
        ("renewed",),
    ]


def test_coupon_claim_converts_on_first_order_within_one_hour(spark, tmp_path):
    def make_claim(seq, seconds, uid):
        return message(seq, seconds, "event", evid="coupon", uid=uid)

    def make_order(seq, seconds, uid):
        return message(
            seq,
            seconds,
            "new_order",
            id=f"o{seq}",
            user_id=uid,
            create_time=format_timestamp(0),
        )

    messages = [
        make_order(1, -1, "a"),
        make_claim(2, 0, "a"),
        make_claim(3, 0, "b"),
        make_claim(4, 0, "c"),
    ]
    messages += [make_claim(5, 2, "a"), make_order(6, 2, "a"), make_order(7, 2, "a")]
    messages += [make_order(8, 3600, "b"), make_order(9, 3600.001, "c")]
    conversions_df = live_coupon_conversion(
        spark, write_tables(tmp_path, topic_messages=messages)
    )
    assert collect_sorted(conversions_df, "claim_seq", "order_id", "wait_ms") == [
        (2, "o6", 2000),
        (3, "o8", 3_600_000),
        (4, None, None),
        (5, "o6", 0),
    ]


def test_funnel_requires_strictly_ordered_steps_on_same_day(spark, tmp_path):
    # View, add-to-cart and order times for each user, in seconds.
    journeys = {
        "all the way": (1, 2, 3),
        "orders at once": (1, 2, 2),
        "orders next day": (1, 2, DAY_SECONDS),
        "carts at once": (1, 1, 3),
        "carts first": (2, 1, 3),
    }
    events = [
        (0, {"uid": uid, "evid": evid, "ts": epoch_ms(seconds)})
        for uid, times in journeys.items()
        for evid, seconds in zip(["clickItem", "addCart"], times)
    ]
    orders = [
        (0, {"id": uid, "user_id": uid, "create_time": format_timestamp(times[2])})
        for uid, times in journeys.items()
    ]
    data_dir = write_tables(
        tmp_path,
        event_logs=with_arrival_metadata(*events),
        order_info=with_arrival_metadata(*orders),
    )
    assert collect_sorted(shopping_funnel(spark, data_dir)) == [(FIRST, 5, 3, 1, 0.2)]
