"""Test the coupon alert rule on worked examples and against a brute-force reference."""

from __future__ import annotations

import random

import pytest

from tests.tables import make_df, collect_sorted
from tillflow.operators.alerts import CouponRule, coupon_alerts, build_alert_episodes

EVENT_SCHEMA = (
    "seq bigint, mid string, ts bigint, evid string, uid string, itemid string"
)


def test_alert_episodes_match_worked_examples(spark):
    scenarios = {
        "plain": "u1@1 u2@11 addCart@16 u3@21",
        "two accounts": "u1@1 u1@2 u2@3",
        "viewed at once": "u1@1 u2@2 u3@3 clickItem@4",
        "viewed later": "u1@0 u2@1 u3@2 clickItem@12",
        "view ages out": "clickItem@0 u1@100 u2@101 u3@102",
        "a full window apart": "u1@0 u2@150 u3@300",
    }
    rows = []
    for mid, scenario in scenarios.items():
        for token, second in (step.split("@") for step in scenario.split()):
            evid, uid = ("coupon", token) if token.startswith("u") else (token, None)
            rows.append((len(rows), mid, int(second) * 1000, evid, uid, None))
    assert collect_sorted(build_alert_episodes(make_df(spark, EVENT_SCHEMA, rows))) == [
        ("plain", 25_000, 300_000, 56, 3),
        ("view ages out", 305_000, 400_000, 20, 3),
        ("viewed later", 5_000, 10_000, 2, 3),
    ]


def reference_alerts(events: list[tuple], rule: CouponRule) -> list[tuple]:
    alerts = {}
    sorted_events = sorted(set(events), key=lambda event: (event[2], event[0]))
    for mid in {event[1] for event in events} - {None}:
        for end in range(-1_200_000, 2_400_000, rule.slide_ms):
            window_events = [
                e
                for e in sorted_events
                if e[1] == mid and end - rule.window_ms <= e[2] < end
            ]
            actions = [e[3] for e in window_events if e[3] is not None]
            uids, items = (
                sorted({e[i] for e in window_events if e[3] == "coupon"} - {None})
                for i in (4, 5)
            )
            if len(uids) >= rule.min_accounts and "clickItem" not in actions:
                alerts[f"{mid}_{end // 60_000}"] = (mid, uids, items, actions, end)
    return sorted((alert_id, *alert) for alert_id, alert in alerts.items())


@pytest.mark.parametrize(
    "rule", [CouponRule(), CouponRule(20, 20, 1), CouponRule(90, 2, 2)]
)
def test_alerts_match_brute_force(spark, rule):
    rng = random.Random(5)
    events = [
        (
            seq,
            rng.choice(["hot", "hot", "b", "", None]),
            rng.randrange(-200, 200) * 5_000 + rng.choice([0, 0, 1, 4_999]),
            rng.choice(["coupon"] * 12 + ["clickItem", "addCart", None]),
            rng.choice([*"12345", None]),
            rng.choice(["9", "10", None]),
        )
        for seq in range(200)
    ]
    events += events[:20]
    expected = reference_alerts(events, rule)
    assert expected
    assert (
        collect_sorted(
            coupon_alerts(make_df(spark, EVENT_SCHEMA, events), rule).drop("dt")
        )
        == expected
    )


@pytest.mark.parametrize("numbers", [(300, 7, 3), (12, 5, 3), (300, 5, 0)])
def test_invalid_rules_are_rejected(numbers):
    with pytest.raises(ValueError):
        CouponRule(*numbers)
