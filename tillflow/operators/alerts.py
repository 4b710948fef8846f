"""Detect coupon abuse: many accounts claim coupons on one device, and no product is viewed.

The rule is defined on sliding windows, but events are not exploded into each of their windows.
Window ends are grouped into blocks of one window length. An event then falls in the last windows of
one block and the first windows of the next, so an account's coverage of a block reduces to two
bounds: it is present `until` one window end, and again `since` another. These are aggregated before
the shuffle, and no downstream group is larger than the number of windows in a block.

Events have the columns `seq`, `ts` (epoch milliseconds), `mid`, `uid`, `evid` and `itemid`.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE_MS, SECOND_MS, day_of, interval_index
from tillflow.operators.joins import join_lookup
from tillflow.sources.schemas import COUPON, VIEW
from tillflow.sources.scratch import Staged

_DEVICE_BLOCK_KEY = ["mid", "block"]


@dataclass(frozen=True)
class CouponRule:
    """Sliding window and threshold settings for coupon abuse alerts.

    A window `[end - window, end)` alerts if at least `min_accounts` accounts claim a coupon in it
    and no product is viewed.
    """

    window_seconds: int = 300
    slide_seconds: int = 5
    min_accounts: int = 3

    def __post_init__(self) -> None:
        if min(self.window_seconds, self.slide_seconds, self.min_accounts) < 1:
            raise ValueError(
                "the window, its slide and the number of accounts must be positive"
            )
        if self.window_seconds % self.slide_seconds or 60 % self.slide_seconds:
            raise ValueError("the slide must divide both the window and a minute")

    @property
    def window_ms(self) -> int:
        """The window duration in milliseconds."""
        return self.window_seconds * SECOND_MS

    @property
    def slide_ms(self) -> int:
        """The slide interval in milliseconds."""
        return self.slide_seconds * SECOND_MS


def stage_candidate_events(
    events: DataFrame, min_accounts: int, *extra_cols: str
) -> Staged:
    """Stage the events of devices with coupon claims from at least `min_accounts` accounts overall.

    Over a long history few devices pass this filter, and the rule reads its input several times.
    """
    claims = (
        events.filter(F.col("evid") == COUPON).select("mid", "uid").dropna().distinct()
    )
    projected = events.select("seq", "ts", "mid", "uid", "evid", "itemid", *extra_cols)
    with Staged(
        claims.groupBy("mid").count().filter(F.col("count") >= min_accounts)
    ) as candidates:
        return Staged(join_lookup(projected, candidates.rows, "mid", "left_semi"))


def _get_window_coverage(events: DataFrame, rule: CouponRule, *keys: str) -> DataFrame:
    """Find the windows with events per `keys` and `block`: `end < until` or `end >= since`."""
    first_end = (interval_index("ts", rule.slide_ms) + 1) * rule.slide_ms
    block = interval_index(first_end, rule.window_ms) * rule.window_ms
    next_block = block + rule.window_ms
    current_coverage = F.struct(
        block.alias("block"), block.alias("until"), first_end.alias("since")
    )
    next_coverage = F.struct(
        next_block.alias("block"),
        (first_end + rule.window_ms).alias("until"),
        (next_block + rule.window_ms).alias("since"),
    )
    return (
        events.dropna(subset=list(keys))
        .select(*keys, F.inline(F.array(current_coverage, next_coverage)))
        .groupBy(*keys, "block")
        .agg(F.max("until").alias("until"), F.min("since").alias("since"))
    )


def _get_claim_coverage(events: DataFrame, rule: CouponRule) -> DataFrame:
    return _get_window_coverage(
        events.filter(F.col("evid") == COUPON), rule, "mid", "uid"
    )


def find_alert_runs(events: DataFrame, rule: CouponRule = CouponRule()) -> DataFrame:
    """Find all alerting windows, as runs of consecutive windows with the same account count.

    Returns `mid`, `block`, `first_end`, `last_end` and `accounts`. Runs don't overlap.
    """
    deltas = [
        (F.col("block"), 1),
        (F.col("until"), -1),
        (F.greatest("until", "since"), 1),
    ]
    changes = F.array(
        *(F.struct(ts.alias("at"), F.lit(delta).alias("by")) for ts, delta in deltas)
    )
    block_window = Window.partitionBy(*_DEVICE_BLOCK_KEY).orderBy("at")
    stop = F.coalesce(F.lead("at").over(block_window), F.col("block") + rule.window_ms)
    candidate_runs = (
        _get_claim_coverage(events, rule)
        .select(*_DEVICE_BLOCK_KEY, F.inline(changes))
        .groupBy(*_DEVICE_BLOCK_KEY, "at")
        .agg(F.sum("by").alias("by"))
        .filter((F.col("by") != 0) & (F.col("at") < F.col("block") + rule.window_ms))
        .withColumns({"accounts": F.sum("by").over(block_window), "stop": stop})
        .filter(F.col("accounts") >= rule.min_accounts)
    )
    view_coverage = _get_window_coverage(
        events.filter(F.col("evid") == VIEW), rule, "mid"
    )
    return (
        candidate_runs.join(view_coverage, _DEVICE_BLOCK_KEY, "left")
        .select(
            *_DEVICE_BLOCK_KEY,
            F.greatest("at", "until").alias("first_end"),
            (F.least("stop", "since") - rule.slide_ms).alias("last_end"),
            "accounts",
        )
        .filter(F.col("first_end") <= F.col("last_end"))
    )


def coupon_alerts(
    events: DataFrame,
    rule: CouponRule = CouponRule(),
    order_by: Sequence[str] = ("ts", "seq"),
    max_window_end: int | None = None,
) -> DataFrame:
    """Return one alert per device and minute: the latest alerting window and its event details.

    Details are collected for these windows only, with events sorted by `order_by`. When streaming,
    `max_window_end` is the end of the last complete window, and later windows are ignored.
    """
    minutes = F.sequence(
        interval_index("first_end", MINUTE_MS), interval_index("last_end", MINUTE_MS)
    )
    minute_last_end = (F.col("minute") + 1) * MINUTE_MS - rule.slide_ms
    end_bucket = interval_index("end", rule.window_ms)
    windows = (
        find_alert_runs(events, rule)
        .withColumn("last_end", F.least("last_end", F.lit(max_window_end)))
        .filter(F.col("first_end") <= F.col("last_end"))
        .withColumn("minute", F.explode(minutes))
        .groupBy("mid", "minute")
        .agg(F.max(F.least("last_end", minute_last_end)).alias("end"))
        .withColumn("span", F.explode(F.array(end_bucket - 1, end_bucket)))
    )
    bucketed = events.withColumn("span", interval_index("ts", rule.window_ms)).dropna(
        subset="evid"
    )
    is_claim = F.col("evid") == COUPON
    return (
        join_lookup(bucketed, windows, ["mid", "span"], "inner")
        .filter(
            (F.col("ts") >= F.col("end") - rule.window_ms)
            & (F.col("ts") < F.col("end"))
        )
        .groupBy(F.concat_ws("_", "mid", "minute").alias("alert_id"), "mid", "end")
        .agg(
            F.sort_array(F.collect_set(F.when(is_claim, F.col("uid")))).alias("uids"),
            F.sort_array(F.collect_set(F.when(is_claim, F.col("itemid")))).alias(
                "item_ids"
            ),
            F.sort_array(F.collect_set(F.struct(*order_by, "evid")))["evid"].alias(
                "events"
            ),
        )
        .withColumns({"ts": F.col("end"), "dt": day_of("end")})
        .drop("end")
    )


def build_alert_episodes(
    events: DataFrame, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Merge each device's consecutive alerting windows into episodes.

    A device has at most one run per window end, so its partition size is bounded by the length of
    the history rather than by its event volume.
    """
    device_window = Window.partitionBy("mid").orderBy("first_end")
    is_contiguous = (
        F.lag("last_end")
        .over(device_window)
        .eqNullSafe(F.col("first_end") - rule.slide_ms)
    )
    num_windows = (
        interval_index(F.max("last_end") - F.min("first_end"), rule.slide_ms) + 1
    )
    return (
        find_alert_runs(events, rule)
        .withColumn("opens", ~is_contiguous)
        .withColumn("episode", F.count_if("opens").over(device_window))
        .groupBy("mid", "episode")
        .agg(
            F.min("first_end").alias("first_end"),
            F.max("last_end").alias("last_end"),
            num_windows.alias("windows"),
            F.max("accounts").alias("peak_accounts"),
        )
        .drop("episode")
    )


def find_alerted_accounts(
    events: DataFrame, rule: CouponRule = CouponRule()
) -> DataFrame:
    """Return each `uid` that claimed a coupon in an alerting window.

    `flagged_ts` is the end of its first such window, and `devices` counts the devices involved.
    """
    first_overlap_end = F.when(
        F.col("first_end") < F.col("until"), F.col("first_end")
    ).when(F.col("last_end") >= F.col("since"), F.greatest("first_end", "since"))
    return (
        join_lookup(
            _get_claim_coverage(events, rule),
            find_alert_runs(events, rule),
            _DEVICE_BLOCK_KEY,
            "inner",
        )
        .withColumn("end", first_overlap_end)
        .dropna(subset="end")
        .groupBy("uid")
        .agg(F.min("end").alias("flagged_ts"), F.count_distinct("mid").alias("devices"))
    )
