"""Streaming jobs that join orders with their order lines and report unmatched messages."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillflow.functions.times import utc_day
from tillflow.operators.decoding import (
    filter_valid_records,
    with_history_version_columns,
    decode_and_validate,
    with_rejection_reason,
)
from tillflow.operators.joins import semi_join, semi_join_by_key_list
from tillflow.operators.orders import clean_lines, clean_orders
from tillflow.operators.sales import (
    StreamJoinConfig,
    join_by_arrival_time,
    with_buyer_as_of_arrival,
)
from tillflow.operators.search import build_postings
from tillflow.operators.series import union_by_name
from tillflow.operators.versions import latest
from tillflow.plans.sales import read_province_map
from tillflow.plans.search import build_search_grid
from tillflow.session import run_concurrently
from tillflow.sources.inputs import read_input
from tillflow.sources.schemas import NEW_ORDER, ORDER_DETAIL, USER_INFO
from tillflow.sources.table import REMOVED, Table, TableSpec
from tillflow.sources.warehouse import PROVINCE_UNITS, SALE_TERMS, SALE_VERSION, SALES
from tillflow.streaming.batches import MicroBatch, foreach_result_batch
from tillflow.streaming.notes import BatchMetadataStore
from tillflow.streaming.runtime import (
    Job,
    JobConfig,
    replay,
    start_job,
    with_arrival_watermark,
)
from tillflow.streaming.totals import apply_changes_to_totals, compute_signed_changes

SALE_PAIRS = "sale_pairs"
SALE_CONSOLE = "sale_console"
_SALE_PAIRS_SPEC = TableSpec(
    SALE_PAIRS,
    """line_seq bigint, order_seq bigint, order_detail_id string, order_id string,
    order_status string, create_time string, user_id string, sku_id string, sku_price double,
    sku_name string, dt date""",
    tracking="line_row int, order_row int",
    day="dt",
    key=("line_seq", "line_row", "order_seq", "order_row"),
)
USER_VERSIONS = TableSpec(
    "sales_user_versions",
    "id string, arrived_at timestamp, gender string, birthday string, user_level string",
    tracking="live boolean, seq bigint, row_no int",
    key=("id", "live", "seq", "row_no"),
)
UNMATCHED_MESSAGES = TableSpec(
    "unmatched_messages",
    "seq bigint, topic string, id string, order_id string, arrived_at timestamp",
    tracking="row_no int, dt date",
    day="dt",
    key=("topic", "seq", "row_no"),
)

_USED_FIELDS = {
    NEW_ORDER: "id province_id consignee_tel order_status user_id total_amount create_time".split(),
    ORDER_DETAIL: "id order_id sku_name sku_id order_price sku_num".split(),
    USER_INFO: "id user_level birthday gender".split(),
}


def _read_feeds(
    spark: SparkSession, config: JobConfig, *extra_topics: str
) -> dict[str, DataFrame]:
    return {
        topic: config.topics(spark, topic)
        for topic in (NEW_ORDER, ORDER_DETAIL, *extra_topics)
    }


def _decode_valid_records(feeds: Mapping[str, DataFrame], topic: str) -> DataFrame:
    return filter_valid_records(
        decode_and_validate(feeds[topic], topic, _USED_FIELDS[topic])
    )


def _join_order_streams(
    feeds: Mapping[str, DataFrame],
    config: JobConfig,
    pairing: StreamJoinConfig,
    how: str,
) -> DataFrame:
    """Join orders to lines. Lines with a null join key can't match, so they never enter state."""
    orders = clean_orders(_decode_valid_records(feeds, NEW_ORDER))
    lines = clean_lines(_decode_valid_records(feeds, ORDER_DETAIL)).filter(
        F.col("order_id").isNotNull()
    )
    return join_by_arrival_time(
        with_arrival_watermark(orders, config),
        with_arrival_watermark(lines, config),
        pairing,
        how,
    )


def start_sale_pairs(
    spark: SparkSession,
    config: JobConfig,
    pairing: StreamJoinConfig = StreamJoinConfig(),
    console: bool = False,
) -> Job:
    """Emit a sale row as soon as an order and one of its lines have both arrived.

    Each matched pair is written once to a table partitioned by day. With `console`, the first rows
    of each batch are printed instead. Invalid and late messages are quarantined in both modes.
    """
    config = config.in_whole_batches()
    feeds = _read_feeds(spark, config)
    messages = with_rejection_reason(union_by_name(feeds.values()))
    joined = _join_order_streams(feeds, config, pairing, "inner")
    sales = joined.withColumn("sku_price", F.col("sku_price").cast("double"))
    table = Table(spark, config.output, _SALE_PAIRS_SPEC)

    def show_batch(batch: MicroBatch) -> None:
        batch.rows.select(*table.published().columns).show(truncate=False)

    def upsert_batch(batch: MicroBatch) -> None:
        table.upsert(batch.rows)

    name, sink = (SALE_CONSOLE, show_batch) if console else (SALE_PAIRS, upsert_batch)
    return start_job(
        spark,
        config,
        **{name: foreach_result_batch(sales, messages, config, name, sink)},
    )


def read_sale_pairs(spark: SparkSession, warehouse: str) -> DataFrame:
    """Read the sale rows written by `start_sale_pairs`."""
    return Table(spark, warehouse, _SALE_PAIRS_SPEC).published()


def sale_detail_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and line topics and return all matched pairs."""
    return read_sale_pairs(
        spark, replay(spark, data_dir, "topic_messages", start_sale_pairs)
    )


class _SaleWriter:
    """Writes batches in which each row is either a joined sale or a user version (in `user`)."""

    def __init__(
        self,
        spark: SparkSession,
        config: JobConfig,
        term_index: bool,
        province_map: bool,
    ) -> None:
        self._config = config
        self.users = Table(spark, config.output, USER_VERSIONS)
        self._sales = Table(spark, config.output, SALES)
        self._terms = Table(spark, config.output, SALE_TERMS)
        self._units = Table(spark, config.output, PROVINCE_UNITS)
        self._notes = BatchMetadataStore(spark, config, "sales")
        enabled = {self._update_index: term_index, self._update_map: province_map}
        self._followers = [updater for updater in enabled if enabled[updater]]

    @staticmethod
    def aggregates() -> dict[str, Column]:
        """Return the aggregate expressions for the batch statistics that `store` uses."""
        return {
            "first_user_us": F.min(F.unix_micros("user.arrived_at")),
            "last_order_us": F.max("order_arrived_us"),
        }

    def store(self, batch: MicroBatch) -> None:
        """Upsert the user versions, then the sales enriched with buyer attributes."""
        latest_order_us = self._notes.before(batch.number).get("newest_order_us", 0)
        sales = batch.rows.filter(F.col("user").isNull())
        if (since_us := batch.stats["first_user_us"]) is not None:
            new_users = batch.rows.filter(F.col("user").isNotNull()).select("user.*")
            self.users.upsert(new_users)
            if since_us <= latest_order_us:
                sales = union_by_name(
                    [sales, self._outdated_sales(new_users, since_us)]
                )
        buyers = semi_join_by_key_list(
            self.users.versions(), sales.selectExpr("user_id AS id"), "id"
        )
        self._store_sales(with_buyer_as_of_arrival(sales, buyers), batch.number)
        latest_order_us = max(latest_order_us, batch.stats["last_order_us"] or 0)
        self._notes.write(batch.number, newest_order_us=latest_order_us)

    def _store_sales(self, sales: DataFrame, batch_id: int) -> None:
        if not self._followers:
            self._sales.upsert(sales)
            return
        with compute_signed_changes(self._sales, sales) as changes:
            tasks = (
                partial(updater, changes.rows, batch_id) for updater in self._followers
            )
            run_concurrently(sales.sparkSession, *tasks)
            self._sales.upsert(changes.rows.filter("sign = 1"))

    def _update_index(self, changes: DataFrame, batch_id: int) -> None:
        """Index the new sale versions and delete postings that exist only in the old versions."""
        sale_window = Window.partitionBy("order_detail_id").orderBy(F.desc("sign"))
        with_new_version = changes.withColumns(
            {name: F.first(name).over(sale_window) for name in SALE_VERSION}
        )
        postings = latest(build_postings(with_new_version), SALE_TERMS.key, ["sign"])
        self._terms.upsert(postings.withColumn(REMOVED, F.col("sign") < 0))

    def _update_map(self, changes: DataFrame, batch_id: int) -> None:
        measures = {"sales": F.lit(1), "units": F.col("sku_num")}
        batch_name = self._config.batch_name(batch_id)
        apply_changes_to_totals(
            self._units, changes.filter("live"), None, batch_name, **measures
        )

    def _outdated_sales(self, new_users: DataFrame, since_us: int) -> DataFrame:
        """Return the stored sales that the new user versions may affect.

        This is usually empty, but a batch boundary can fall between an order and a user version
        with the same arrival time.
        """
        recent_sales = self._sales.versions().filter(
            F.col("order_arrived_us") >= since_us
        )
        return semi_join(
            recent_sales, new_users.selectExpr("id AS user_id"), ["user_id"]
        )


def start_sale_store(
    spark: SparkSession,
    config: JobConfig,
    user_history: DataFrame | None = None,
    pairing: StreamJoinConfig = StreamJoinConfig(),
    term_index: bool = False,
    province_map: bool = False,
) -> Job:
    """Maintain the sale table: one row per order line, with its buyer as of the order's arrival.

    `user_history` is persisted with the user topic's records, so it can be omitted on restart. User
    messages are processed in the same query as the join output to avoid a race condition. With
    `term_index` and `province_map`, each batch also updates the search index and the units sold per
    province. Both are incremental and aren't backfilled, so enable them on the job's first run.
    """
    config = config.in_whole_batches()
    sale_writer = _SaleWriter(spark, config, term_index, province_map)
    if user_history is not None:
        historical_users = with_history_version_columns(
            user_history.dropna(subset="id")
        )
        sale_writer.users.upsert(historical_users.repartitionByRange("id", "seq"))
    feeds = _read_feeds(spark, config, USER_INFO)
    user_messages = _decode_valid_records(feeds, USER_INFO).select(
        F.struct("*").alias("user")
    )
    combined = union_by_name(
        [_join_order_streams(feeds, config, pairing, "inner"), user_messages]
    )
    messages = with_rejection_reason(union_by_name(feeds.values()))
    stream_writer = foreach_result_batch(
        combined,
        messages,
        config,
        "sales",
        sale_writer.store,
        **sale_writer.aggregates(),
    )
    return start_job(spark, config, sales=stream_writer)


def sale_index_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the user history, replay the order, line and user topics, and return the sale table."""
    starter = partial(
        start_sale_store, user_history=read_input(spark, data_dir, "user_info")
    )
    return Table(
        spark, replay(spark, data_dir, "topic_messages", starter), SALES
    ).published()


def live_search_grid(
    spark: SparkSession, data_dir: str, keyword: str = "smart lamp"
) -> DataFrame:
    """Replay the topics into the sale table and its term index, and return the search grid."""
    starter = partial(start_sale_store, term_index=True)
    warehouse = replay(spark, data_dir, "topic_messages", starter)
    return build_search_grid(
        spark, warehouse, read_input(spark, data_dir, "sku_info"), keyword
    )


def live_province_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the topics into the sale table and its province totals, and return the map."""
    starter = partial(start_sale_store, province_map=True)
    warehouse = replay(spark, data_dir, "topic_messages", starter)
    return read_province_map(spark, warehouse, read_input(spark, data_dir, "provinces"))


def start_unmatched_messages(
    spark: SparkSession,
    config: JobConfig,
    pairing: StreamJoinConfig = StreamJoinConfig(),
) -> Job:
    """Report orders and lines that are still unmatched when their join window expires.

    Lines with a null `order_id` can never match, so they bypass the join and are reported directly.
    """
    config = config.in_whole_batches()
    feeds = _read_feeds(spark, config)
    table = Table(spark, config.output, UNMATCHED_MESSAGES)
    is_order = F.col("line_seq").isNull()
    candidates = (
        _join_order_streams(feeds, config, pairing, "full_outer")
        .filter(is_order | F.col("order_seq").isNull())
        .select(
            F.when(is_order, NEW_ORDER).otherwise(ORDER_DETAIL).alias("topic"),
            F.coalesce("line_seq", "order_seq").alias("seq"),
            F.coalesce("line_row", "order_row").alias("row_no"),
            F.coalesce("order_detail_id", "order_id").alias("id"),
            F.coalesce("line_order_id", "order_id").alias("order_id"),
            F.coalesce("line_arrived_at", "order_arrived_at").alias("arrived_at"),
        )
    )

    def upsert_unmatched(batch: MicroBatch) -> None:
        # An order's salted copies expire together. It is unmatched only if every copy is unmatched.
        num_copies = F.when(F.col("topic") == NEW_ORDER, pairing.spread).otherwise(1)
        unmatched = (
            batch.rows.groupBy(*candidates.columns)
            .count()
            .filter(F.col("count") >= num_copies)
        )
        table.upsert(unmatched.withColumn("dt", utc_day("arrived_at")))

    lines = decode_and_validate(feeds[ORDER_DETAIL], ORDER_DETAIL, ["order_id"])
    null_key_lines = lines.filter("reason IS NULL AND order_id IS NULL").select(
        *candidates.columns
    )
    combined = union_by_name([candidates, null_key_lines])
    messages = union_by_name(feeds.values())
    writer = foreach_result_batch(
        combined, messages, config, "unmatched_messages", upsert_unmatched
    )
    return start_job(spark, config, unmatched_messages=writer)


def live_unmatched_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the order and line topics and return the unmatched messages."""
    warehouse = replay(spark, data_dir, "topic_messages", start_unmatched_messages)
    return Table(spark, warehouse, UNMATCHED_MESSAGES).published()
