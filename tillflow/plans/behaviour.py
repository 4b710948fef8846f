"""User behaviour reports: sessions, page transitions, the funnel and product engagement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import MINUTE_MS, day_of, interval_index
from tillflow.functions.values import parse_time, sum_or_zero
from tillflow.operators.graph import compute_pagerank
from tillflow.operators.joins import repartition_messages, join_lookup
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import deduplicate_messages
from tillflow.plans.records import read_events, read_orders, read_sales
from tillflow.sources.schemas import CART, COMMENT, COUPON, FAVOURITE, VIEW
from tillflow.sources.scratch import Staged

_DEVICE_SLOT_KEY = ["mid", "slot"]


def device_sessions(
    spark: SparkSession, data_dir: str, pause_minutes: int = 30
) -> DataFrame:
    """Split each device's events into sessions at inactivity gaps longer than `pause_minutes`.

    Events are bucketed into time slots as long as the session gap, so a slot never spans two
    sessions. To limit skew, the per-device window sorts one row per slot instead of raw events.
    Sessions are aggregated from slots; only multi-account sessions are joined back to the events
    to count distinct accounts.
    """
    session_gap_ms = pause_minutes * MINUTE_MS
    events = read_events(spark, data_dir).filter(F.col("mid").isNotNull())
    events = events.withColumn("slot", interval_index("ts", session_gap_ms))
    device_window = Window.partitionBy("mid").orderBy("slot")
    idle_ms = F.col("first_ts") - F.lag("last_ts").over(device_window)
    min_uid = F.min("least_uid")
    max_uid = F.max("greatest_uid")
    sessions = Staged(
        _aggregate_slots(events)
        .withColumn(
            "opened",
            F.when(idle_ms.isNull() | (idle_ms > session_gap_ms), F.col("first_ts")),
        )
        .withColumn("start_ts", F.max("opened").over(device_window))
        .groupBy("mid", "start_ts")
        .agg(
            F.max("last_ts").alias("end_ts"),
            F.sum("events").alias("events"),
            F.sum("coupons").alias("coupons"),
            F.when(min_uid.isNull(), 0)
            .when(min_uid == max_uid, 1)
            .cast("bigint")
            .alias("accounts"),
            F.min_by("entry_page", "slot").alias("entry_page"),
            F.max_by("exit_page", "slot").alias("exit_page"),
        )
    ).rows
    multi_account_sessions = sessions.filter(F.col("accounts").isNull()).drop(
        "accounts"
    )
    return sessions.dropna(subset="accounts").unionByName(
        _with_account_counts(multi_account_sessions, events, session_gap_ms)
    )


def _aggregate_slots(events: DataFrame) -> DataFrame:
    is_claim = (F.col("evid") == COUPON).alias("claimed")
    projected = events.select("seq", *_DEVICE_SLOT_KEY, "ts", "uid", "pgid", is_claim)
    repartitioned = repartition_messages(projected, _DEVICE_SLOT_KEY)
    deduplicated = deduplicate_messages(
        repartitioned, *projected.drop("seq").columns, sorted_by=_DEVICE_SLOT_KEY
    )
    sort_key = F.struct("ts", "seq")
    return deduplicated.groupBy(*_DEVICE_SLOT_KEY).agg(
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.count("*").alias("events"),
        F.count_if("claimed").alias("coupons"),
        F.min("uid").alias("least_uid"),
        F.max("uid").alias("greatest_uid"),
        F.min_by("pgid", sort_key).alias("entry_page"),
        F.max_by("pgid", sort_key).alias("exit_page"),
    )


def _with_account_counts(
    sessions: DataFrame, events: DataFrame, slot_ms: int
) -> DataFrame:
    """Add a distinct `accounts` count to each session, dropping sessions with no accounts."""
    slots = F.sequence(
        interval_index("start_ts", slot_ms), interval_index("end_ts", slot_ms)
    )
    slot_accounts = (
        events.select(*_DEVICE_SLOT_KEY, "uid")
        .filter(F.col("uid").isNotNull())
        .distinct()
    )
    session_accounts = join_lookup(
        slot_accounts,
        sessions.withColumn("slot", F.explode(slots)),
        _DEVICE_SLOT_KEY,
        "inner",
    )
    return session_accounts.groupBy(*sessions.columns).agg(
        F.count_distinct("uid").alias("accounts")
    )


def _read_page_transitions(
    spark: SparkSession, data_dir: str, *columns: str
) -> DataFrame:
    transitions = read_events(spark, data_dir).filter(
        "pgid IS NOT NULL AND npgid IS NOT NULL"
    )
    return deduplicate_messages(transitions, "pgid", "npgid", *columns)


def page_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transition count, distinct devices and transition probability per page pair."""
    edges = Staged(
        _read_page_transitions(spark, data_dir, "mid")
        .groupBy("pgid", "npgid")
        .agg(F.count("*").alias("moves"), F.count_distinct("mid").alias("devices"))
    ).rows
    outgoing_totals = edges.groupBy("pgid").agg(F.sum("moves").alias("leaving"))
    share = F.col("moves") / F.col("leaving")
    return (
        join_lookup(edges, outgoing_totals, "pgid", "inner")
        .withColumn("share", share)
        .drop("leaving")
    )


def page_importance(
    spark: SparkSession, data_dir: str, damping: float = 0.85, tolerance: float = 1e-8
) -> DataFrame:
    """Compute each page's PageRank, weighting edges by observed transition counts."""
    edges = Staged(
        _read_page_transitions(spark, data_dir)
        .groupBy(F.col("pgid").alias("source"), F.col("npgid").alias("target"))
        .agg(F.count("*").alias("weight"))
    ).rows
    incoming_weights = edges.selectExpr("target AS node", "weight")
    return (
        union_by_name([compute_pagerank(edges, damping, tolerance), incoming_weights])
        .groupBy(F.col("node").alias("page"))
        .agg(
            F.max("share").alias("importance"), sum_or_zero("weight").alias("moves_in")
        )
    )


def shopping_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts per day that viewed a product, then added to the cart, then ordered."""
    account_day_key = ["dt", "uid"]
    events = read_events(spark, data_dir).filter(F.col("uid").isNotNull())
    events = events.withColumn("dt", day_of("ts"))
    views = events.filter(F.col("evid") == VIEW)
    first_views = views.groupBy(*account_day_key).agg(F.min("ts").alias("view"))
    cart_adds = events.filter(F.col("evid") == CART).select(
        *account_day_key, F.col("ts").alias("cart")
    )
    adds_after_view = join_lookup(
        cart_adds, first_views, account_day_key, "inner"
    ).filter(F.col("cart") > F.col("view"))
    orders = read_orders(spark, data_dir).select(
        F.col("create_date").alias("dt"),
        F.col("user_id").alias("uid"),
        F.unix_millis(parse_time("create_time")).alias("order"),
    )
    return (
        union_by_name([first_views, adds_after_view, orders])
        .groupBy(*account_day_key)
        .agg(
            F.min("view").alias("view"),
            F.min("cart").alias("cart"),
            F.max("order").alias("order"),
        )
        .dropna(subset="view")
        .groupBy("dt")
        .agg(
            F.count("*").alias("viewed"),
            F.count("cart").alias("carted"),
            F.count_if(F.col("order") > F.col("cart")).alias("ordered"),
        )
        .withColumn("conversion", F.col("ordered") / F.col("viewed"))
    )


def item_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count views, cart adds, favourites, comments, coupon claims and units sold per product."""
    evid = F.col("evid")
    events = deduplicate_messages(
        read_events(spark, data_dir),
        F.col("itemid").alias("sku_id"),
        evid,
        F.when(evid == VIEW, F.col("mid")).alias("viewer"),
    )
    actions = {
        "cart_adds": CART,
        "favourites": FAVOURITE,
        "comments": COMMENT,
        "coupons": COUPON,
    }
    return (
        union_by_name([events, read_sales(spark, data_dir).select("sku_id", "sku_num")])
        .filter(F.col("sku_id").isNotNull())
        .groupBy("sku_id")
        .agg(
            F.count_if(evid == VIEW).alias("views"),
            F.count_distinct("viewer").alias("viewers"),
            *(
                F.count_if(evid == action).alias(name)
                for name, action in actions.items()
            ),
            sum_or_zero("sku_num").alias("units"),
        )
        .withColumn("units_per_view", F.try_divide("units", "views"))
    )
